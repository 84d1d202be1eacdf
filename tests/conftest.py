import datetime
import math
import os
import tempfile

import pytest


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    from lendscope.session import build_session
    s = build_session("local[*]", shuffle_partitions=8)
    if not s.conf.get("lendscope.store.dir", None):
        s.conf.set("lendscope.store.dir", tempfile.mkdtemp(prefix="lendscope-test-store-"))
    yield s


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duckdb(sql: str, base: str, tables=None):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            name = f[:-8]
            if tables is None or name in tables:
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{f}')")
    rel = con.sql(sql)
    cols = rel.columns
    out = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    con.close()
    return cols, out


def _key(t):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in t)


def assert_same_rows(actual, expected, rel=1e-9):
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, (float, int)):
                # both sides were rounded to 6 decimals, so equal sums taken in a
                # different order may sit one rounding step (1e-6) apart
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=1.5e-6), (ra, re_)
            else:
                assert va == ve, (ra, re_)
