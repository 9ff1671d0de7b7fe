"""Run a SQL statement in DuckDB over a folder of Parquet tables and
compare rows with a Spark result, ignoring order.  Floats compare within a
small tolerance (the engines may sum in different orders)."""

import math
import os

import duckdb


def connect(tables_dir: str):
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')"
            )
    return con


def _key(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 3) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_key(x) for x in v)
    return v


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_rows, sql_rows, tol=1e-6):
    got = sorted((tuple(r) for r in spark_rows), key=lambda r: repr(_key(r)))
    exp = sorted((tuple(r) for r in sql_rows), key=lambda r: repr(_key(r)))
    assert len(got) == len(exp), (len(got), len(exp))
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"
