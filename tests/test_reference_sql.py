"""Every job with reference SQL returns exactly what the SQL returns, on dirty and larger tables."""

import importlib
import os

import pytest

from tests.compare import assert_same
from tests.conftest import data_root

MODULES = ["corpus", "coverage", "geo", "tone", "actors", "graph", "stats", "feeds", "incremental", "streams",
           "comparisons", "study", "summaries", "stories"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"presswatch.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_") and hasattr(mod, attr[:-4].lower()):
                out.append((m, attr[:-4].lower()))
    return out


CASES = _cases()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, module, name, folder):
    tables = os.path.join(data_root(), folder)
    mod = importlib.import_module(f"presswatch.plans.{module}")
    df = getattr(mod, name)(spark, tables)
    assert_same(df, tables, getattr(mod, name.upper() + "_SQL"), float_tol=1e-7)


def test_every_job_with_sql_is_covered():
    assert len(CASES) >= 50
