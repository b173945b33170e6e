"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("player_docs", "raw_players", "raw_season_stats", "teams", "award_winners",
          "cup_champions", "cohort_members")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("num", str(v.normalize()) if v == v.to_integral() else format(v.normalize(), "f"))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("float", round(v, 9))
    if isinstance(v, int):
        return ("num", str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple(("~",) if v is None else (("float", round(v[1], 4)) if isinstance(v, tuple) and v and v[0] == "float" else v)
                 for v in row)


def _close_enough(got, expected, tol) -> bool:
    """Pairwise comparison after sorting, with a relative tolerance on floats."""
    try:
        a, b = sorted(got, key=lambda r: repr(_sort_key(r))), sorted(expected, key=lambda r: repr(_sort_key(r)))
    except TypeError:
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, tuple) and isinstance(y, tuple) and x and y and x[0] == y[0] == "float":
                if not math.isclose(x[1], y[1], rel_tol=tol, abs_tol=tol):
                    return False
            elif x != y:
                return False
    return True


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def assert_same_rows(spark_df, con, sql: str, float_tol: float = 1e-6) -> None:
    cols, expected = rows_of_duck(con, sql)
    assert list(spark_df.columns) == cols, f"columns differ:\n{spark_df.columns}\n{cols}"
    got = rows_of_spark(spark_df)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    cg, ce = Counter(got), Counter(expected)
    if cg == ce:
        return
    if _close_enough(got, expected, float_tol):
        return
    missing = list((ce - cg).elements())[:5]
    extra = list((cg - ce).elements())[:5]
    raise AssertionError(f"rows differ\nexpected-not-got: {missing}\ngot-not-expected: {extra}")
