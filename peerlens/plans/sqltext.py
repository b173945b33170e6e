"""Helpers for the DuckDB reference SQL kept beside each model.

The reference SQL states what a model returns in plain SQL over the raw
tables (registered as views under their own names). Tests run it in DuckDB
and compare with the Spark result. DuckDB divides decimals in floating point,
so exact rounded rates are written in integer arithmetic here.
"""

from __future__ import annotations


def rate_sql(num: str, den: str, scale: int = 3) -> str:
    """num / den rounded half away from zero to ``scale`` places, exact; NULL when den is 0."""
    k = 10 ** scale
    unit = "0." + "0" * (scale - 1) + "1"
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    q = f"sign({n}) * ((2 * {k} * abs({n}) + {d}) // (2 * {d}))"
    return (f"CASE WHEN {d} = 0 OR {d} IS NULL THEN NULL "
            f"ELSE CAST(CAST({q} AS DECIMAL(38,0)) * {unit} AS DECIMAL(18,{scale})) END")


def with_ctes(ctes: list[tuple[str, str]], body: str) -> str:
    """``WITH name AS (...), ... body`` from (name, select) pairs, in the given order."""
    seen: dict[str, str] = {}
    for name, sql in ctes:
        seen.setdefault(name, sql)
    parts = [f"{name} AS (\n{sql}\n)" for name, sql in seen.items()]
    return "WITH " + ",\n".join(parts) + "\n" + body
