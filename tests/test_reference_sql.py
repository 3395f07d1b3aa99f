"""Every job that has reference SQL returns the same rows and columns as
that SQL run by DuckDB over the same tables."""

import pytest

from estatelens.plans import entry_points as E
from estatelens.plans import oracle

from .conftest import data_dir, duckdb_connection, rows_equal, spark_rows

SCALES = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=SCALES)
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(oracle.all_queries()))
def test_job_matches_reference_sql(spark, folder, name):
    sql = oracle.all_queries()[name]
    con = duckdb_connection(folder)
    cursor = con.execute(sql)
    expected_cols = [c[0] for c in cursor.description]
    expected = [tuple(r) for r in cursor.fetchall()]
    df = getattr(E, name)(spark, folder)
    assert df.columns == expected_cols
    diff = rows_equal(spark_rows(df), expected)
    assert diff is None, diff
