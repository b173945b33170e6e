"""Dimension models: readable labels for players and display names for teams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.columns import COUNTRY_LABELS, POSITION_LABELS, decode


def dim_players(stg_players: DataFrame) -> DataFrame:
    """Staged profiles plus position and birth-country labels (exact-code lookups)."""
    return stg_players.select(
        "player_id", "full_name", "first_name", "last_name", "position", "shoots_catches",
        "birth_date", "birth_city", "birth_country", "height_inches", "weight_lbs", "headshot_url",
        "is_active",
        decode("position", POSITION_LABELS).alias("position_label"),
        decode("birth_country", COUNTRY_LABELS).alias("birth_country_label"),
    )


def dim_teams(stg_teams: DataFrame) -> DataFrame:
    """Staged teams plus ``full_team_name`` = city, a space, team name (NULL if either is NULL).

    Team names already contain the city, so the display name repeats it; the
    words are deliberately not de-duplicated.
    """
    return stg_teams.withColumn(
        "full_team_name", F.concat(F.col("city"), F.lit(" "), F.col("team_name"))
    )


def _case_sql(column: str, mapping: dict[str, str]) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {column} {whens} ELSE {column} END"


DIM_PLAYERS_SQL = f"""
SELECT player_id, full_name, first_name, last_name, position, shoots_catches, birth_date,
       birth_city, birth_country, height_inches, weight_lbs, headshot_url, is_active,
       {_case_sql('position', POSITION_LABELS)} AS position_label,
       {_case_sql('birth_country', COUNTRY_LABELS)} AS birth_country_label
FROM stg_players
"""

DIM_TEAMS_SQL = """
SELECT *, city || ' ' || team_name AS full_team_name
FROM stg_teams
"""

DIMENSION_CTES = [("dim_players", DIM_PLAYERS_SQL), ("dim_teams", DIM_TEAMS_SQL)]
