"""Each analysis against the SQL stating its expected result, run by DuckDB on the same Parquet tables."""

import duckdb
import pytest

from habitscope import jobs
from habitscope.plans.sql import expected_sql
from habitscope.sources.schema import ALL_TABLES

from .compare import assert_same_rows

SQL = expected_sql()


def _ordered(sql: str) -> bool:
    tail = sql.upper().rsplit(")", 1)[-1]
    return "ORDER BY" in tail


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_expected_sql(spark, data_dir, scale, name):
    folder = data_dir / scale
    if not folder.exists():
        pytest.skip(f"no {scale} tables")
    con = duckdb.connect()
    for table in ALL_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    expected = con.execute(SQL[name])
    expected_columns = [d[0] for d in expected.description]
    expected_rows = expected.fetchall()
    df = getattr(jobs, name)(spark, str(folder))
    assert df.columns == expected_columns
    assert_same_rows(df.collect(), expected_rows, _ordered(SQL[name]))
