import math
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(scale: str) -> str:
    """A folder of the test tables; the root comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from estatelens.session import build_session
    session = build_session("local[4]", app_name="estatelens-tests",
                            shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


def _norm(v):
    import datetime as dt
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else
                 (1, f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row)


def rows_equal(left, right, rel=1e-6, abs_tol=1e-9):
    """Order-insensitive comparison of two row lists with float tolerance.
    Returns None when equal, else a short description of the first
    difference."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_sort_key)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return f"widths differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) \
                    or isinstance(y, float) and isinstance(x, (float, int)):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return f"{ra} vs {rb}"
            elif x != y:
                return f"{ra} vs {rb}"
    return None


def duckdb_connection(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("deeds", "deed_amendments", "projects"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM "
                    f"read_parquet('{folder}/{table}.parquet')")
    return con


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
