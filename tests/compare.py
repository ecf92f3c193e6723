"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = (
    "dotations",
    "dotations_saisies",
    "fonds_vert",
    "ademe_aides",
    "dossier_overrides",
    "anct_zonages",
    "ofgl_communes",
    "filosofi_revenus",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def canon(v, digits: int = 12):
    """A hashable, tolerance-rounded form of a value (nested values included)."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dict):
        return tuple(sorted(((canon(k), canon(x, digits)) for k, x in v.items()), key=lambda p: str(p[0])))
    if hasattr(v, "asDict"):
        return canon(v.asDict(recursive=False), digits)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, digits) for x in v)
    return v


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(canon(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_rows(con, sql: str, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    out = Counter()
    for row in rel.fetchall():
        out[tuple(canon(_plain(row[i])) for i in idx)] += 1
    return out


def _plain(v):
    if isinstance(v, dict) and set(v) == {"key", "value"}:
        return dict(zip(v["key"], v["value"]))
    return v


def close(a, b, rel: float = 1e-12) -> bool:
    """Equal up to a relative tolerance on floats, recursively."""
    if isinstance(a, int) and isinstance(b, int):
        return a == b
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return close(float(a), float(b), rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _pair_up(extra: Counter, missing: Counter) -> bool:
    """Match leftover rows that differ only by float noise."""
    left = [r for r, n in extra.items() for _ in range(n)]
    right = [r for r, n in missing.items() for _ in range(n)]
    if len(left) != len(right) or len(left) > 5000:
        return False
    for row in left:
        for i, cand in enumerate(right):
            if close(row, cand, 4e-12):
                right.pop(i)
                break
        else:
            return False
    return not right


def assert_same(df, con, sql: str, columns=None, show: int = 5) -> None:
    cols = columns or df.columns
    got = spark_rows(df, cols)
    want = duck_rows(con, sql, cols)
    if got != want and not _pair_up(got - want, want - got):
        extra = list((got - want).items())[:show]
        missing = list((want - got).items())[:show]
        raise AssertionError(
            f"rows differ: {sum(got.values())} vs {sum(want.values())}\n"
            f"only in Spark: {extra}\nonly in SQL: {missing}"
        )
