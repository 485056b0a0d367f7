"""Read the feed tables and lookups from a folder of Parquet tables.

Each table is one Parquet dataset named ``<table>.parquet`` inside the folder.
Readers return lazy DataFrames; column pruning and filters reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswatch.sources.feeds import STORED_FIELDS

TABLE_NAMES = (
    "gkg_records",
    "mention_records",
    "event_records",
    "feed_lines",
    "domain_lookup",
    "country_list",
    "fips_codes",
    "hdi_scores",
    "epi_scores",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


@dataclass
class Tables:
    """Lazy handles on every table of one feed folder."""

    spark: SparkSession
    tables_dir: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def gkg(self) -> DataFrame:
        return self._read("gkg_records")

    @cached_property
    def mentions(self) -> DataFrame:
        # Mentions have no key: rows equal in these columns are one mention, whatever else a stored table holds.
        return self._read("mention_records").select(*STORED_FIELDS["mentions"][1])

    @cached_property
    def events(self) -> DataFrame:
        return self._read("event_records")

    @cached_property
    def feed_lines(self) -> DataFrame:
        return self._read("feed_lines")

    @cached_property
    def domains(self) -> DataFrame:
        return self._read("domain_lookup")

    @cached_property
    def country_list(self) -> DataFrame:
        return self._read("country_list")

    @cached_property
    def fips_codes(self) -> DataFrame:
        return self._read("fips_codes")

    @cached_property
    def hdi(self) -> DataFrame:
        return self._read("hdi_scores")

    @cached_property
    def epi(self) -> DataFrame:
        return self._read("epi_scores")


# Declared schemas of the header CSV/TSV lookups, as distributed with the feeds.
LOOKUP_SCHEMAS = {
    "domain_lookup": ("domain string, fips string, country string", "\t"),
    "country_list": ("country string, iso2 string, iso3 string, region string", ";"),
    "fips_codes": ("fips string, iso2 string, name string", ","),
    "hdi_scores": ("hdi_rank bigint, country string, iso3 string, hdi_2015 double, hdi_2016 double, "
                   "hdi_2017 double", ","),
    "epi_scores": ("iso3 string, country string, gdp_per_capita double, epi_score double", ","),
}


def read_lookup_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A lookup from a header CSV/TSV file, its columns found by header name and cast to their declared types.

    Values such as 'NA' stay text; empty fields become null.
    """
    schema, sep = LOOKUP_SCHEMAS[name]
    rows = spark.read.option("header", True).option("sep", sep).csv(path)
    return rows.select(*[F.col(column).try_cast(kind).alias(column) for column, kind in map(str.split, schema.split(", "))])


def read_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an exported result CSV (with header) back with a declared schema."""
    return spark.read.schema(schema).option("header", True).csv(path)
