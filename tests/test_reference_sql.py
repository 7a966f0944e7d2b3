"""Each query with reference SQL equals that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from spendlens.plans import jobs
from spendlens.sql import reference_sql
from tests.conftest import normalised_rows

TABLES = ["customer_rows", "transaction_rows", "message_log", "publish_requests", "topic_catalog"]
NOT_COMPARED = {"observed_at"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(request, data_root):
    """The sf0.01 tables, and the small copy with nulls, repeated rows and
    repeated keys, where that copy is present."""
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(spark, duck, sf_dir, name):
    df = getattr(jobs, name)(spark, sf_dir)
    skip = {i for i, c in enumerate(df.columns) if c in NOT_COMPARED}
    got = normalised_rows(df.collect(), skip)
    rel = duck.sql(reference_sql()[name])
    assert [c for c in rel.columns] == df.columns
    expected = normalised_rows(rel.fetchall(), skip)
    assert len(got) == len(expected)
    assert got == expected
