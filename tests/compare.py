"""Result comparison for tests: Spark rows against DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["listings", "offer_csv_lines", "window_partials", "stat_lines", "state_snapshots", "window_commits"]


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _close(a, b, rel=1e-9):
    if a[0] == "f" or b[0] == "f":
        x, y = float(a[1]), float(b[1])
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        if math.isinf(x) or math.isinf(y):
            return x == y
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel) for p, q in zip(a[1], b[1]))
    return a == b


def _sort_key(row):
    out = []
    for v in row:
        if v[0] == "f":
            f = v[1]
            out.append((1, "nan" if isinstance(f, float) and math.isnan(f) else round(f, 3)))
        else:
            out.append((0 if v[1] is None else 2, repr(v[1])))
    return out


def rows_of(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def assert_same(spark_rows, duck_rows, key_len: int, rel: float = 1e-9):
    """Same multiset of rows; floats within ``rel``, NaN equal to NaN."""
    a = sorted(spark_rows, key=lambda r: _sort_key(r[:key_len]) + _sort_key(r))
    b = sorted(duck_rows, key=lambda r: _sort_key(r[:key_len]) + _sort_key(r))
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        assert all(_close(x, y, rel) for x, y in zip(ra, rb)), f"{ra} != {rb}"


def check_against_sql(spark_df, tables_dir: str, sql: str, key_len: int, rel: float = 1e-9):
    cols, drows = duck(tables_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    assert_same(rows_of(spark_df), [tuple(_norm(v) for v in r) for r in drows], key_len, rel)


def made_up_feed(spark, rows: int = 2000):
    """Offers invented for a test: two of each seq, a few of them late."""
    return spark.range(rows).selectExpr(
        "id div 2 AS seq", "timestamp_seconds(1700000000 + id div 10 - if(id div 2 % 50 = 7, 90, 0)) AS received_at",
        "float(100000 + id div 2) AS price", "float(20 + id div 2 % 80) AS living_area",
        "concat('d', id div 2 % 5) AS district", "if(id div 2 % 3 = 0, 'flat', 'house') AS type")
