"""Robust fits resist outliers; bands, samples and approximations keep their promises."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from presswatch.operators import stats
from presswatch.plans import stats as stats_plans
from presswatch.plans import tone as tone_plans
from tests.conftest import data_root


def test_huber_resists_planted_outlier():
    x = np.arange(20, dtype=float)
    y = 2.0 * x + 1.0 + np.sin(x) * 0.1
    y[5] = 500.0
    a, b = stats.huber_fit(x[None, :], y[None, :])
    assert b[0] == pytest.approx(2.0, abs=0.05)
    ols = np.polyfit(x, y, 1)[0]
    assert abs(ols - 2.0) > abs(b[0] - 2.0)


def test_huber_solution_is_fixed_point():
    rng = np.random.default_rng(3)
    x = rng.normal(size=40)
    y = 0.5 * x + rng.standard_t(2, size=40)
    a, b = stats.huber_fit(x[None, :], y[None, :])
    r = y - (a[0] + b[0] * x)
    s = np.median(np.abs(r)) / 0.6745
    psi = np.clip(r / s, -1.345, 1.345)
    assert abs(psi.sum()) < 1e-6 and abs((psi * x).sum()) < 1e-6


def test_band_brackets_fit(spark):
    rng = np.random.default_rng(1)
    x = rng.uniform(0, 1, 30)
    pdf = pd.DataFrame({"viewpoint": "actor", "metric": "share", "indicator": "hdi", "scope": "world",
                        "iso2": [f"C{i}" for i in range(30)], "x": x, "y": 3 * x + rng.normal(0, 0.1, 30)})
    band = stats.regression_band(spark.createDataFrame(pdf), resamples=300).toPandas()
    assert len(band) == 100 and list(band["grid"]) == list(range(1, 101))
    assert (band["lower"] <= band["upper"]).all()
    assert ((band["lower"] <= band["fit"] + 1e-9) & (band["fit"] <= band["upper"] + 1e-9)).mean() > 0.95


def test_sample_is_reproducible(spark):
    tables = os.path.join(data_root(), "sf0.01")
    a = stats_plans.sample_country_days(spark, tables, 10, 5).collect()
    b = stats_plans.sample_country_days(spark, tables, 10, 5).collect()
    assert len(a) == 10 and sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_approx_median_within_rank_bound(spark):
    tables = os.path.join(data_root(), "sf0.01")
    approx = {r["day"]: r["approx_median_tone"] for r in stats_plans.approx_daily_median_tone(spark, tables).collect()}
    rows = tone_plans.mention_tone(spark, tables).where(F.col("day").isNotNull()).toPandas()
    for day, grp in rows.groupby("day"):
        vals = np.sort(grp["tone"].to_numpy())
        n = len(vals)
        v = approx[day]
        ranks = np.nonzero(np.isclose(vals, v))[0] + 1
        assert len(ranks) and min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitter_bounds(spark):
    tables = os.path.join(data_root(), "sf0.01")
    got = {(r["kind"], r["actor"]): r["approx_n"] for r in stats_plans.approx_top_actors(spark, tables).collect()}
    from presswatch.plans import actors
    exact = actors.actor_counts(spark, tables).toPandas()
    for kind, grp in exact.groupby("kind"):
        total = grp["n"].sum()
        for actor, n in zip(grp["actor"], grp["n"]):
            if n >= 0.001 * total:
                assert (kind, actor) in got
            if n < 0.0005 * total:
                assert (kind, actor) not in got
            if (kind, actor) in got:
                assert n <= got[(kind, actor)] <= n + 0.0005 * total
