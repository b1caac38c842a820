"""Every query that has a SQL statement beside its code returns what that SQL returns.

The SQL runs in DuckDB over the same Parquet tables, registered as views.
"""

from __future__ import annotations

import pathlib

import duckdb
import pytest

import cambio
from cambio import jobs
from tests.compare import diff
from tests.conftest import data_dir

TABLES = ["instruments", "pair_names", "quote_records", "quote_history", "rate_payloads",
          "market_payloads", "fetch_requests", "fetch_responses"]
SQL_FILES = sorted(pathlib.Path(cambio.__file__).parent.rglob("*.sql"))


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
def test_query_matches_sql(spark, sql_file, tables):
    d = data_dir(tables)
    job = getattr(jobs, sql_file.stem)
    got = job(spark, d).collect()
    want = duckdb_rows(d, sql_file.read_text())
    problems = diff([tuple(r) for r in got], want)
    assert not problems, problems
