import math
import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = ("statuses", "model_outputs", "annotations", "crawl_list", "host_lists", "news_days", "language_outputs", "post_authors")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from fedtox.session import build_session

    session = build_session("local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


def duck_rows(data_dir, sql):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


class Approx(float):
    """A float equal to another within a relative 1e-9 (sums may differ in the last bits)."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-12)

    def __hash__(self):
        return 0


def _norm(v):
    import datetime as dt
    import decimal

    if isinstance(v, float):
        return None if math.isnan(v) else Approx(v)
    if isinstance(v, decimal.Decimal):
        return Approx(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(df, data_dir, sql, columns=None):
    """The Spark result equals the DuckDB reference query, as multisets of rounded rows."""
    cols, ref = duck_rows(data_dir, sql)
    columns = columns or df.columns
    got = [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]
    idx = [cols.index(c) for c in columns]
    want = [tuple(_norm(r[i]) for i in idx) for r in ref]
    got.sort(key=_key)
    want.sort(key=_key)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
