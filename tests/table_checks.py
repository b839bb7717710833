"""A local Spark session, DuckDB views over the test tables, and row comparison for tests."""

import math
import os
import sys
import tempfile
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = ("order_docs", "order_json", "index_ticks", "quotes", "returns", "companies", "base_prices", "holidays")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tickledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tickledger-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, repr(v)))
    return out


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(actual, expected, rel=1e-9, ordered=False):
    """Multiset (or ordered) equality of row tuples, floats within `rel`."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        e = sorted(e, key=_sort_key)
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def assert_same_in_duckdb(df, folder: str, sql: str, scratch: str, key=None, rel: float = 1e-9):
    """Compare a large Spark result with a DuckDB statement without collecting rows.

    The Spark rows are written to Parquet under `scratch` and compared in
    DuckDB. Without `key`, as multisets (EXCEPT ALL both ways) with doubles
    left out of the comparison; with `key` (unique key columns), row by row,
    doubles within `rel`. Timestamps compare as UTC wall-clock times.
    """
    path = f"{scratch}/actual.parquet"
    df.write.mode("overwrite").parquet(path)
    con = duck(folder)
    con.execute(f"CREATE TABLE actual AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE TABLE expected AS {sql}")

    doubles = [n for n, kind, *_ in con.execute("DESCRIBE expected").fetchall() if kind in ("DOUBLE", "FLOAT")]

    def normalized(table: str) -> str:
        cols = con.execute(f"DESCRIBE {table}").fetchall()
        parts = []
        for name, kind, *_ in cols:
            q = f'"{name}"'
            if name in doubles:
                continue
            if kind.startswith("TIMESTAMP WITH TIME ZONE"):
                parts.append(f"timezone('UTC', {q}) AS {q}")
            else:
                parts.append(q)
        return f"SELECT {', '.join(parts)} FROM {table}"

    n_actual = con.execute("SELECT count(*) FROM actual").fetchall()[0][0]
    n_expected = con.execute("SELECT count(*) FROM expected").fetchall()[0][0]
    assert n_actual == n_expected, f"row counts differ: {n_actual} vs {n_expected}"
    extra = con.execute(f"SELECT count(*) FROM ({normalized('actual')} EXCEPT ALL {normalized('expected')})").fetchall()[0][0]
    missing = con.execute(f"SELECT count(*) FROM ({normalized('expected')} EXCEPT ALL {normalized('actual')})").fetchall()[0][0]
    assert extra == 0 and missing == 0, f"{extra} unexpected and {missing} missing rows"
    if key and doubles:
        on = " AND ".join(f'a."{k}" IS NOT DISTINCT FROM e."{k}"' for k in key)
        differ = " OR ".join(
            f'NOT ((a."{d}" IS NULL AND e."{d}" IS NULL) OR abs(a."{d}" - e."{d}") <= {rel} * greatest(1, abs(e."{d}")))'
            for d in doubles
        )
        a_sql = normalized("actual").replace("SELECT ", "SELECT " + ", ".join(f'"{d}"' for d in doubles) + ", ", 1)
        bad = con.execute(f"SELECT count(*) FROM ({a_sql}) a JOIN expected e ON {on} WHERE {differ}").fetchall()[0][0]
        assert bad == 0, f"{bad} rows with different values"
