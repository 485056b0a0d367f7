"""Run a streaming query to the end of the available input, resumably."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over the Parquet files of one table in a folder of tables."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A pattern matches a table that is one file as well as one that is a folder of files.
    return reader.parquet(f"{path[:-1]}[t]")


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None) -> None:
    """Process everything available now, batch by batch, then stop.

    Progress lives in ``checkpoint``: running again with the same folder resumes
    after the last committed batch, and a batch that was cut short is replayed.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
