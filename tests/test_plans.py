"""Plan checks: pruned scans, no Python evaluation and no cartesian products in the core jobs."""

import contextlib
import io
import os

import pytest

from presswatch.plans import actors, corpus, coverage, geo, tone
from tests.conftest import data_root

CORE = [coverage.coverage_by_actor_country, coverage.coverage_by_publisher_country, corpus.topic_events,
        tone.daily_median_tone, tone.tone_by_actor_country, actors.top_actors, actors.daily_top_actors,
        geo.country_median_share]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", CORE, ids=[j.__name__ for j in CORE])
def test_core_plan_shape(spark, job):
    plan = _plan(job(spark, os.path.join(data_root(), "sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "gcam"):
        assert bad not in plan, bad


def test_coverage_reads_only_url_and_themes_of_documents(spark):
    plan = _plan(coverage.coverage_by_actor_country(spark, os.path.join(data_root(), "sf0.01")))
    assert "struct<doc_url:string,themes:string>" in plan
