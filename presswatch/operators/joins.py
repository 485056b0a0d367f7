"""Join helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

def distinct_domains(domains: DataFrame) -> DataFrame:
    """The distinct (domain, fips, country) rows of the publisher lookup."""
    return domains.select("domain", "fips", "country").distinct()


def locate_by_source(df: DataFrame, domains: DataFrame, source_col: str = "source") -> DataFrame:
    """Left-join each row to every distinct (fips, country) whose domain equals its source.

    Matching is exact and case-sensitive; unmatched rows stay once with null
    fips and country, and a host listed under two countries gives two rows.
    """
    lookup = distinct_domains(domains)
    joined = df.join(lookup, df[source_col] == lookup["domain"], "left")
    return joined.drop(lookup["domain"])
