"""Column expressions shared by the models.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Position codes and their display labels; any other code passes through.
POSITION_LABELS = {
    "C": "Center",
    "LW": "Left Wing",
    "RW": "Right Wing",
    "D": "Defenseman",
    "G": "Goalie",
}

# Birth-country codes and their display labels; any other code passes through.
COUNTRY_LABELS = {
    "CAN": "Canada",
    "USA": "United States",
    "SWE": "Sweden",
    "FIN": "Finland",
    "RUS": "Russia",
    "CZE": "Czech Republic",
    "SVK": "Slovakia",
}

# The two awards the career fact counts.
MVP_AWARD = "Hart Trophy"
SCORING_TITLE_AWARD = "Art Ross Trophy"

# Counters of a season line that staging fills with 0 when missing.
ZERO_FILLED_COUNTERS = (
    "games_played", "goals", "assists", "points", "penalty_minutes", "power_play_goals",
    "power_play_points", "short_handed_goals", "game_winning_goals", "shots",
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Exact, case-sensitive code-to-label lookup; unknown codes pass through."""
    src = col_of(c)
    expr = None
    for code, label in mapping.items():
        expr = (F.when(src == F.lit(code), F.lit(label)) if expr is None
                else expr.when(src == F.lit(code), F.lit(label)))
    return src if expr is None else expr.otherwise(src)


def exact_rate(num: str | Column, den: str | Column, scale: int = 3) -> Column:
    """num / den computed in exact decimals and rounded half away from zero.

    A zero or NULL denominator gives NULL. Both sides are widened to
    ``decimal(20,0)`` so even 64-bit sums divide exactly before rounding.
    """
    n = col_of(num).cast("decimal(20,0)")
    d = F.nullif(col_of(den), F.lit(0)).cast("decimal(20,0)")
    return F.round(n / d, scale).cast(f"decimal(18,{scale})")


def season_end_year(season_code: str | Column) -> Column:
    """Integer of the last four characters of the season code (19791980 -> 1980)."""
    return F.right(col_of(season_code), F.lit(4)).cast("int")


def season_code_text(season: str | Column) -> Column:
    """Season number written as a plain decimal integer."""
    return col_of(season).cast("long").cast("string")


_OUTER_WHITESPACE = r"(?U)^\s+|\s+$"


def strip_outer_whitespace(c: str | Column) -> Column:
    return F.regexp_replace(col_of(c), _OUTER_WHITESPACE, "")


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space and last name (each defaulting to empty), outer whitespace removed."""
    joined = F.concat(F.coalesce(col_of(first), F.lit("")), F.lit(" "),
                      F.coalesce(col_of(last), F.lit("")))
    return strip_outer_whitespace(joined)


def strict_date(text: str | Column) -> Column:
    """Date of a ``yyyy-MM-dd`` text; anything else (a bare year, empty, invalid) is NULL."""
    t = col_of(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def is_focal(player_id: str | Column, focal_id: int) -> Column:
    """True exactly for the focal id; never NULL."""
    return F.coalesce(col_of(player_id) == F.lit(focal_id), F.lit(False))


def null_to_zero(c: str | Column) -> Column:
    return F.coalesce(col_of(c), F.lit(0))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(micros_per_day)).cast("int"))
