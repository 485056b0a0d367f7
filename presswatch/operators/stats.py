"""Statistics over country-level results: profiles, histograms, samples and fits.

Summaries are single aggregates.  The robust fits are per (viewpoint, metric,
indicator, scope) group of at most a few hundred countries: each group is one
``applyInPandas`` call that runs iteratively reweighted least squares (and the
bootstrap resamples of that fit, vectorised) in NumPy, so Spark spreads the
groups over tasks and no group grows with the feed size.
"""

from __future__ import annotations

import sys
import zlib
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_COLUMNS = ("total_mentions", "topic_mentions", "share")
FIT_KEYS = ["viewpoint", "metric", "indicator", "scope"]
INDICATORS = ("hdi", "epi", "gdp_per_capita")
HUBER_T = 1.345
MAD_SCALE = 0.6745


def coverage_profile(rows: DataFrame, columns=PROFILE_COLUMNS) -> DataFrame:
    """count, mean, sample sd, min, interpolated quartiles and max of each column, in one pass."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"),
                 F.percentile(x, F.lit(0.25)).alias(f"{c}__q1"), F.percentile(x, F.lit(0.5)).alias(f"{c}__q2"),
                 F.percentile(x, F.lit(0.75)).alias(f"{c}__q3"), F.max(x).alias(f"{c}__max")]
    one = rows.agg(*aggs)
    stats = ["count", "mean", "stddev", "min", "q1", "q2", "q3", "max"]
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), *[F.col(f"{c}__{s}").alias(s) for s in stats]) for c in columns]))
    return one.select(cells.alias("p")).select(
        "p.column", F.col("p.count").cast("bigint").alias("count"), "p.mean", "p.stddev", "p.min",
        "p.q1", "p.q2", "p.q3", "p.max")


def volume_histogram(rows: DataFrame, column: str = "total_mentions", bins: int = 50) -> DataFrame:
    """Equal-width bins between min and max (max in the last bin; all in bin 1 if constant).

    The min and max come from a one-row aggregate joined back by broadcast (one
    row is a proven size), so the histogram is a single lazy plan.
    """
    x = F.col(column).cast("double")
    rng = rows.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).withColumn("_k", F.lit(1))
    vals = rows.select(x.alias("v")).where(F.col("v").isNotNull()).withColumn("_k", F.lit(1))
    j = vals.join(F.broadcast(rng), "_k")
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))).cast("int") + 1, F.lit(bins)))
    per = j.select(b.alias("bin"), "lo", "hi").groupBy("bin", "lo", "hi").agg(F.count("*").alias("n"))
    w = F.when(F.col("hi") == F.col("lo"), F.lit(0.0)).otherwise(width)
    return per.select(F.col("bin").cast("int"), (F.col("lo") + (F.col("bin") - 1) * w).alias("low"),
                      (F.col("lo") + F.col("bin") * w).alias("high"), "n")


def sample_rows(rows: DataFrame, n: int = 10, seed: int = 0, key=("fips", "day")) -> DataFrame:
    """A reproducible sample of n distinct rows: the n smallest seeded hashes (a top-n, no sort)."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    return rows.distinct().withColumn("_h", h).orderBy("_h", *key).limit(n).drop("_h")


def long_fit_rows(metrics: DataFrame) -> DataFrame:
    """Country metrics in long form: one row per fit group and country with (x, y).

    actor: metrics share and median_tone, scopes 'world' and 'Europe', only
    countries complete in every metric and indicator.  publisher: metric share,
    scopes 'world' and each region, rows with both x and y present.
    Oceania is left out, countries of unknown region kept.
    """
    base = metrics.where(~F.col("region").eqNullSafe(F.lit("Oceania")))
    actor = base.where((F.col("viewpoint") == "actor") & reduce(
        lambda a, b: a & b, [F.col(c).isNotNull() for c in ("share", "median_tone") + INDICATORS]))
    publisher = base.where(F.col("viewpoint") == "publisher")

    def melt(df: DataFrame, metrics_: tuple[str, ...]) -> DataFrame:
        cells = F.explode(F.array(*[
            F.struct(F.lit(mt).alias("metric"), F.lit(ind).alias("indicator"),
                     F.col(ind).cast("double").alias("x"), F.col(mt).cast("double").alias("y"))
            for mt in metrics_ for ind in INDICATORS]))
        return df.select("viewpoint", "iso2", "region", cells.alias("c")).select(
            "viewpoint", "iso2", "region", "c.metric", "c.indicator", "c.x", "c.y")

    a = melt(actor, ("share", "median_tone"))
    a = a.withColumn("scopes", F.when(F.col("region") == "Europe", F.array(F.lit("world"), F.lit("Europe")))
                     .otherwise(F.array(F.lit("world"))))
    p = melt(publisher, ("share",)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    p = p.withColumn("scopes", F.when(F.col("region").isNotNull(), F.array(F.lit("world"), F.col("region")))
                     .otherwise(F.array(F.lit("world"))))
    both = a.unionByName(p)
    return both.select("viewpoint", "metric", "indicator", F.explode("scopes").alias("scope"), "iso2", "x", "y")


def least_squares(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted least-squares line (a, b) of every row."""
    total = w.sum(1)
    mx, my = (w * x).sum(1) / total, (w * y).sum(1) / total
    with np.errstate(divide="ignore", invalid="ignore"):
        b = (w * (x - mx[:, None]) * (y - my[:, None])).sum(1) / (w * (x - mx[:, None]) ** 2).sum(1)
    return my - b * mx, b


def residuals(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return y - a[:, None] - b[:, None] * x


def solved_line(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The line at which the Huber equations hold if every point keeps its side: outlying above, outlying below or near.

    The scale is a middle residual, so with the sides fixed it is linear in a and b, as the equations are.
    """
    r = residuals(x, y, a, b)
    middle = np.argsort(np.abs(r), axis=1)[:, [(x.shape[1] - 1) // 2, x.shape[1] // 2]]
    side = np.sign(r)
    of_y, of_a, of_b = (np.take_along_axis(side * v, middle, 1).mean(1) / MAD_SCALE for v in (y, -np.ones_like(x), -x))
    outlying = np.abs(r) > HUBER_T * (of_y + of_a * a + of_b * b)[:, None]

    def equation(weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        near, far = np.where(outlying, 0, weight), HUBER_T * np.where(outlying, side * weight, 0).sum(1)
        return (near * y).sum(1) + far * of_y, far * of_a - near.sum(1), far * of_b - (near * x).sum(1)

    (c1, a1, b1), (c2, a2, b2) = equation(np.ones_like(x)), equation(x)
    with np.errstate(divide="ignore", invalid="ignore"):
        det = a1 * b2 - a2 * b1
        return (c2 * b1 - c1 * b2) / det, (c1 * a2 - c2 * a1) / det


def is_solution(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    r = residuals(x, y, a, b)
    with np.errstate(divide="ignore", invalid="ignore"):
        pull = np.clip(r * MAD_SCALE / np.median(np.abs(r), axis=1)[:, None], -HUBER_T, HUBER_T)
        return np.isfinite(a) & (np.maximum(np.abs(pull.sum(1)), np.abs((pull * x).sum(1))) < 1e-10 * x.shape[1])


def line_of_half(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, exact): the line through the nearer half of the points, if they lie on one."""
    half = np.argsort(np.abs(residuals(x, y, a, b)), axis=1)[:, :x.shape[1] // 2 + 1]
    x, y = np.take_along_axis(x, half, 1), np.take_along_axis(y, half, 1)
    a, b = least_squares(x, y, np.ones_like(x))
    return a, b, np.abs(residuals(x, y, a, b)).max(1) < 1e-9


def huber_fit(x: np.ndarray, y: np.ndarray, steps: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Huber M-estimate (a, b) of y = a + b x for every row, with scale median(|r|)/0.6745 at the solution.

    x and y have shape (fits, points), and x is not constant.  Reweighted least squares leads to the
    neighbourhood of the solution; from ``steps`` steps on, the equations are also
    solved outright, and a fit ends when they hold.  It ends too when more than half of its points lie on the line.
    """
    x, y = np.atleast_2d(x).astype(float), np.atleast_2d(y).astype(float)
    x0, y0, x_size, y_size = x.mean(1), y.mean(1), x.std(1), y.std(1)
    y_size = np.where(y_size > 0, y_size, 1.0)
    x, y = (x - x0[:, None]) / x_size[:, None], (y - y0[:, None]) / y_size[:, None]
    found = np.zeros((2, len(x)))
    left, w = np.arange(len(x)), np.ones_like(x)
    for step in count(1):
        u, v = x[left], y[left]
        a, b = least_squares(u, v, w)
        if not np.isfinite(a).all():
            raise ArithmeticError("a robust fit diverges")
        scale = np.median(np.abs(residuals(u, v, a, b)), axis=1) / MAD_SCALE
        with np.errstate(divide="ignore", invalid="ignore"):
            w = np.fmin(1.0, HUBER_T * scale[:, None] / np.abs(residuals(u, v, a, b)))
        done = scale < 1e-9
        if step >= steps:
            half_a, half_b, exact = line_of_half(u, v, a, b)
            exact &= ~done & (scale < 0.01)
            solved_a, solved_b = solved_line(u, v, a, b)
            solved = is_solution(u, v, solved_a, solved_b) & ~done & ~exact
            a, b = np.select([exact, solved], [half_a, solved_a], a), np.select([exact, solved], [half_b, solved_b], b)
            done |= exact | solved
        found[:, left[done]] = a[done], b[done]
        left, w = left[~done], w[~done]
        if not len(left):
            break
    slope = found[1] * y_size / x_size
    return y0 + found[0] * y_size - slope * x0, slope


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    key = {k: pdf[k].iloc[0] for k in FIT_KEYS}
    x, y = pdf["x"].to_numpy(float), pdf["y"].to_numpy(float)
    n = len(pdf)
    slope = intercept = None
    if n >= 3 and np.ptp(x) > 0:
        a, b = huber_fit(x[None, :], y[None, :])
        slope, intercept = float(b[0]), float(a[0])
    return pd.DataFrame([{**key, "slope": slope, "intercept": intercept, "n": n}])


def robust_fits(long_rows: DataFrame) -> DataFrame:
    schema = "viewpoint string, metric string, indicator string, scope string, slope double, intercept double, n bigint"
    return long_rows.groupBy(*FIT_KEYS).applyInPandas(_fit_group, schema)


def _band_group(resamples: int, grid: int, seed: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        key = {k: pdf[k].iloc[0] for k in FIT_KEYS}
        x, y = pdf["x"].to_numpy(float), pdf["y"].to_numpy(float)
        n = len(pdf)
        if n < 3 or np.ptp(x) <= 0:
            return pd.DataFrame(columns=FIT_KEYS + ["grid", "x", "fit", "lower", "upper"])
        a0, b0 = huber_fit(x[None, :], y[None, :])
        h = zlib.crc32("|".join(str(v) for v in key.values()).encode("utf-8"))
        rng = np.random.default_rng([seed, h])
        idx = rng.integers(0, n, size=(resamples, n))
        xa, ya = x[idx], y[idx]
        ok = np.ptp(xa, axis=1) > 0
        a, b = huber_fit(xa[ok], ya[ok])
        gx = np.linspace(x.min(), x.max(), grid)
        lines = a[:, None] + b[:, None] * gx[None, :]
        lines = lines[np.isfinite(lines).all(axis=1)]
        lo, hi = np.percentile(lines, [2.5, 97.5], axis=0)
        out = pd.DataFrame({"grid": np.arange(1, grid + 1, dtype="int32"), "x": gx,
                            "fit": a0[0] + b0[0] * gx, "lower": lo, "upper": hi})
        for k, v in key.items():
            out[k] = v
        return out[FIT_KEYS + ["grid", "x", "fit", "lower", "upper"]]

    return run


def regression_band(long_rows: DataFrame, resamples: int = 1000, grid: int = 100, seed: int = 7) -> DataFrame:
    """95% percentile-bootstrap band of each robust line on a 100-point x grid."""
    schema = ("viewpoint string, metric string, indicator string, scope string, grid int, x double, "
              "fit double, lower double, upper double")
    return long_rows.groupBy(*FIT_KEYS).applyInPandas(_band_group(resamples, grid, seed), schema)


def indicator_correlation(long_rows: DataFrame) -> DataFrame:
    """Pearson r = covar_samp / (sd_x sd_y) per fit group; null when n < 2 or a side is constant."""
    g = long_rows.groupBy(*FIT_KEYS).agg(
        F.covar_samp("x", "y").alias("c"), F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"),
        F.count("*").alias("n"))
    r = F.when((F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
               F.col("c") / (F.col("sx") * F.col("sy")))
    return g.select(*FIT_KEYS, r.alias("r"), "n")


# Ship this module's pandas functions with the task by value, so executors run
# them without the package installed on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
