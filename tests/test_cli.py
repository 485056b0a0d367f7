"""The batch command line writes the documented outputs and never replaces an existing one."""

import csv
import os

import pytest

from presswatch.cli import main
from presswatch.plans import coverage
from tests.conftest import data_root


def _csv_files(folder):
    return [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".csv")]


def test_coverage_export_is_one_csv_with_header(spark, tmp_path):
    tables = os.path.join(data_root(), "odd")
    out = str(tmp_path / "coverage")
    main(["coverage_by_actor_country", "--input", tables, "--output", out])
    files = _csv_files(out)
    assert len(files) == 1
    with open(files[0], newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["fips", "day", "total_mentions", "topic_mentions", "share"]
    assert len(rows) - 1 == coverage.coverage_by_actor_country(spark, tables).count()
    with pytest.raises(Exception):
        main(["coverage_by_actor_country", "--input", tables, "--output", out])


def test_top_actors_one_file_per_kind(spark, tmp_path):
    tables = os.path.join(data_root(), "odd")
    out = str(tmp_path / "top")
    main(["top_actors", "--input", tables, "--output", out, "--param", "k=5"])
    for kind in ("person", "organization", "location"):
        files = _csv_files(os.path.join(out, kind))
        assert len(files) == 1
        with open(files[0], newline="") as fh:
            rows = list(csv.reader(fh))
        assert rows[0] == ["kind", "rank", "actor", "n"] and 1 <= len(rows) - 1 <= 5
        assert all(r[0] == kind for r in rows[1:])
