"""Every analysis with an exact answer returns the rows its SQL statement
gives in DuckDB over the same tables, on clean and on dirty data."""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_rows, spark_rows
from roadlens.plans import jobs
from roadlens.plans.expected_sql import expected_sql

STATEMENTS = expected_sql()
DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_expected_sql(spark, data_root, dataset, name):
    folder = os.path.join(data_root, dataset)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    got = spark_rows(getattr(jobs, name)(spark, folder))
    want = duckdb_rows(folder, STATEMENTS[name])
    assert got == want, diff(got, want)


def test_every_statement_has_a_job():
    assert all(hasattr(jobs, name) for name in STATEMENTS)
