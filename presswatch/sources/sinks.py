"""Sinks: single-file exports, stage tables, keyed upserts and month-partitioned stores.

Keyed tables are Parquet datasets partitioned by month.  Merging a batch appends
new keys, or rewrites only the months whose keys change, after a reliable
checkpoint of the merged rows, so the write never reads the files it replaces.  Day-keyed stores are written per
(day, batch) partition, so writing a batch again replaces exactly its own files.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from presswatch.session import work_root, written_once

DYNAMIC = {"partitionOverwriteMode": "dynamic"}


# Job outputs named by the caller are never replaced: writing to an existing
# path fails instead.  Only partitions the library itself manages (per-batch
# folders, keyed months, recomputed months) are overwritten in place.
NEW_ONLY = "errorifexists"


def export_single_csv(df: DataFrame, path: str, sort_by: list[str] | None = None, mode: str = NEW_ONLY) -> None:
    """Write a small (already aggregated) result as one CSV file with a header."""
    one = df.repartition(1)
    if sort_by:
        one = one.sortWithinPartitions(*sort_by)
    one.write.mode(mode).option("header", True).csv(path)


def export_csv(df: DataFrame, path: str, mode: str = NEW_ONLY) -> None:
    """Write a CSV dataset with a header, one file per partition (for row-level results)."""
    df.write.mode(mode).option("header", True).csv(path)


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = NEW_ONLY) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored_once(spark: SparkSession, build: Callable[[], DataFrame], path: str) -> DataFrame:
    """The table that ``build`` gives, written on the first run and read back on later ones.

    A table whose writing was cut short lacks its mark of success; it is left alone and another is written beside it.
    """
    def there(name: str) -> bool:
        try:
            spark.read.format("binaryFile").load(name)
            return True
        except AnalysisException:
            return False

    for attempt in count():
        table = f"{path}/{attempt}"
        if not there(table):
            write_stage(build(), table)
        if there(f"{table}/_SUCCESS"):
            return spark.read.parquet(table)


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when there is none.

    With a schema, a dataset that holds no rows yet (no data files) reads as empty.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException:
        return None


def merge_rows(rows: DataFrame, path: str, key: str, period: Column, period_of_key: bool = False,
               one_per_key: bool = False) -> None:
    """Merge delivered rows into the table at ``path``, which holds each key once, as it was delivered last.

    ``period``, say the month of delivery, partitions the table; a key stays in the
    period that it was first stored in.  New keys are appended.  Only periods with rows
    that differ from their stored copy are rewritten, so merging a batch again changes
    nothing.  No key (null) counts as one key.  Of several copies in one batch the
    greatest is kept.  ``period_of_key`` says that the period follows from the key
    alone; then only the batch's own periods are read, else the keys of all.
    ``one_per_key`` says that the batch has no copies, which saves shuffling it to look for them.
    """
    spark, columns = rows.sparkSession, rows.columns
    single = rows if one_per_key else (
        rows.groupBy(F.col(key).alias("the_key")).agg(F.max(F.struct(*columns)).alias("row")).select("row.*"))
    own_period = F.coalesce(period.cast("string"), F.lit("none"))
    new = single.withColumn("period", own_period)
    stored = read_if_exists(spark, path, new.schema)
    if stored is None:
        new.write.partitionBy("period").parquet(path)
        return
    # Asked of the delivered rows, this reads only the columns behind the key or period.
    held = rows.select(own_period.alias("period")) if period_of_key else stored.join(
        rows.select(F.col(key).alias("k")), F.col(key).eqNullSafe(F.col("k")), "left_semi")
    periods = [r["period"] for r in held.select("period").distinct().collect()]
    known = stored.where(F.col("period").isin(periods)).select(
        F.col(key).alias("known_key"), F.struct(*columns).alias("known"), F.col("period").alias("known_period"))
    if known.isEmpty():  # all keys are new
        new.write.mode("append").partitionBy("period").parquet(path)
        return
    changed = written_once(
        new.join(known, F.col(key).eqNullSafe(F.col("known_key")), "left").where(~F.struct(*columns).eqNullSafe(F.col("known")))
        .select(*columns, F.coalesce("known_period", "period").alias("period"), F.col("known_period").isNotNull().alias("again")))
    stale = [r["period"] for r in changed.where("again").select("period").distinct().collect()]
    if stale:
        replaced = changed.where("again").select(F.col(key).alias("k"))
        kept = stored.where(F.col("period").isin(stale)).join(replaced, F.col(key).eqNullSafe(F.col("k")), "left_anti")
        merged = written_once(kept.unionByName(changed.where("again").drop("again")))
        merged.write.mode("overwrite").options(**DYNAMIC).partitionBy("period").parquet(path)
    changed.where("not again").drop("again").write.mode("append").partitionBy("period").parquet(path)


def merge_newest(rows: DataFrame, path: str, key: str, version: list[str], day: str) -> None:
    """Merge rows into the table at ``path``, which holds each key once, in its newest ``version``.

    The table also keeps ``first_day``, the earliest ``day`` that brought the key.  A key stays in
    the month partition that it was first stored in.  Only partitions with keys that
    change are rewritten; merging rows again rewrites nothing.
    """
    def newest(versions: DataFrame) -> DataFrame:
        kept = [c for c in rows.columns if c != day]
        return versions.groupBy(key).agg(
            F.max_by(F.struct(*kept), F.struct(*version)).alias("row"), F.min("first_day").alias("first_day"),
            F.min("period").alias("period")).select("row.*", "first_day", "period")

    work_root(rows.sparkSession)
    month = F.date_format(day, "yyyy-MM")
    fresh = newest(rows.withColumn("first_day", F.col(day)).withColumn("period", month))
    stored = read_if_exists(rows.sparkSession, path, fresh.schema)
    if stored is None:
        fresh.write.partitionBy("period").parquet(path)
        return
    known = stored.select(key, F.struct(*version).alias("known_version"), F.col("first_day").alias("known_day"),
                          F.col("period").alias("known_period"))
    changed = (fresh.join(known, key, "left")
               .where(F.col("known_day").isNull() | (F.struct(*version) > F.col("known_version"))
                      | (F.col("first_day") < F.col("known_day")))
               .withColumn("period", F.coalesce("known_period", "period")).select(fresh.columns).checkpoint())
    periods = [r["period"] for r in changed.select("period").distinct().collect()]
    if periods:
        merged = newest(stored.where(F.col("period").isin(periods)).unionByName(changed)).checkpoint()
        merged.write.mode("overwrite").options(**DYNAMIC).partitionBy("period").parquet(path)


def _period(rows: DataFrame) -> DataFrame:
    return rows.withColumn("period", F.trunc("day", "month"))


def append_day_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store rows with a ``day`` under (month, batch) partitions.

    Rewriting a batch replaces only its own files, so a replayed batch is
    never stored twice; month partitions keep the file count low while still
    pruning reads to the months a batch touches.
    """
    (_period(rows).withColumn("batch", F.lit(int(batch_id))).write.mode("overwrite").options(**DYNAMIC)
     .partitionBy("period", "batch").parquet(path))


def touched_days(rows: DataFrame) -> list:
    """The distinct months (first days) a batch's rows fall in; bounded by the batch's time span."""
    return [r["period"] for r in _period(rows).select("period").distinct().collect()]


def period_filter(periods: list) -> Column:
    known = [d for d in periods if d is not None]
    cond = F.col("period").isin(known) if known else F.lit(False)
    if any(d is None for d in periods):
        cond = cond | F.col("period").isNull()
    return cond


def read_days(spark: SparkSession, path: str, periods: list) -> DataFrame:
    """Stored rows of the given months (partition pruning), with their ``day``."""
    return spark.read.parquet(path).where(period_filter(periods)).drop("batch", "period")


def replace_days(result: DataFrame, path: str) -> None:
    """Replace, in the result table at ``path``, the months present in ``result``."""
    _period(result).write.mode("overwrite").options(**DYNAMIC).partitionBy("period").parquet(path)


def replace_months(rows: DataFrame, path: str) -> None:
    """Put ``rows``, partitioned by their ``month``, in place of the same months in the table at ``path``."""
    rows.write.mode("overwrite").options(**DYNAMIC).partitionBy("month").parquet(path)


def replace_rows_of_days(result: DataFrame, days: DataFrame, path: str) -> None:
    """Put ``result`` in place of the rows of ``days`` in the table at ``path``; months without such a day stay untouched."""
    work_root(result.sparkSession)
    new = _period(result)
    stored = read_if_exists(result.sparkSession, path, new.schema)
    if stored is not None:
        touched = _period(days)
        others = stored.where(period_filter([r["period"] for r in touched.select("period").distinct().collect()]))
        gone = F.broadcast(days.select(F.col("day").alias("gone")))
        new = new.unionByName(others.join(gone, F.col("day").eqNullSafe(F.col("gone")), "left_anti"))
    new.checkpoint().write.mode("overwrite").options(**DYNAMIC).partitionBy("period").parquet(path)
