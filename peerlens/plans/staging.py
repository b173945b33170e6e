"""Staging models: type the raw inputs and drop unusable rows.

All four are narrow (filter + project) and run inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.columns import (
    ZERO_FILLED_COUNTERS,
    null_to_zero,
    season_code_text,
    season_end_year,
    strict_date,
)


def stg_players(raw_players: DataFrame) -> DataFrame:
    """Profiles with a player id, birth date parsed strictly; repeats stay."""
    return raw_players.where(F.col("player_id").isNotNull()).select(
        "player_id", "first_name", "last_name", "full_name", "position", "shoots_catches",
        strict_date("birth_date").alias("birth_date"),
        "birth_city", "birth_country", "height_inches", "weight_lbs", "headshot_url", "is_active",
    )


def stg_player_season_stats(raw_season_stats: DataFrame) -> DataFrame:
    """Played season lines: id present and raw games_played > 0.

    The filter reads the raw games count, so zero, negative and NULL all go
    before zero-filling. Points are taken as delivered, never recomputed.
    """
    played = raw_season_stats.where(F.col("player_id").isNotNull() & (F.col("games_played") > 0))
    code = season_code_text("season")
    counters = {c: null_to_zero(c).cast("int").alias(c) for c in ZERO_FILLED_COUNTERS}
    return played.select(
        "player_id", "player_name", "position",
        season_end_year(code).alias("season_year"),
        code.alias("season_code"),
        "team_name",
        counters["games_played"], counters["goals"], counters["assists"], counters["points"],
        "plus_minus",
        counters["penalty_minutes"], counters["power_play_goals"], counters["power_play_points"],
        counters["short_handed_goals"], counters["game_winning_goals"], counters["shots"],
        F.col("shooting_pct").cast("decimal(5,2)").alias("shooting_pct"),
    )


def stg_teams(teams: DataFrame) -> DataFrame:
    """Teams with an abbreviation; repeated names stay."""
    return teams.where(F.col("team_abbr").isNotNull()).select(
        "team_abbr", "team_name", "city", "conference", "division", "primary_color", "secondary_color",
    )


def stg_award_winners(award_winners: DataFrame) -> DataFrame:
    """Awards with a name; NULL years and winners stay."""
    return award_winners.where(F.col("award_name").isNotNull()).select(
        "award_name", F.col("season_year").cast("int").alias("season_year"), "winner", "team",
        F.col("points_that_season").cast("int").alias("points_that_season"),
    )


# --- reference SQL (DuckDB, over the raw tables) -------------------------------

STG_PLAYERS_SQL = """
SELECT player_id, first_name, last_name, full_name, position, shoots_catches,
       CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END AS birth_date,
       birth_city, birth_country, height_inches, weight_lbs, headshot_url, is_active
FROM raw_players
WHERE player_id IS NOT NULL
"""

STG_PLAYER_SEASON_STATS_SQL = """
SELECT player_id, player_name, position,
       CAST(right(CAST(season AS VARCHAR), 4) AS INTEGER) AS season_year,
       CAST(season AS VARCHAR) AS season_code,
       team_name,
       CAST(coalesce(games_played, 0) AS INTEGER) AS games_played,
       CAST(coalesce(goals, 0) AS INTEGER) AS goals,
       CAST(coalesce(assists, 0) AS INTEGER) AS assists,
       CAST(coalesce(points, 0) AS INTEGER) AS points,
       plus_minus,
       CAST(coalesce(penalty_minutes, 0) AS INTEGER) AS penalty_minutes,
       CAST(coalesce(power_play_goals, 0) AS INTEGER) AS power_play_goals,
       CAST(coalesce(power_play_points, 0) AS INTEGER) AS power_play_points,
       CAST(coalesce(short_handed_goals, 0) AS INTEGER) AS short_handed_goals,
       CAST(coalesce(game_winning_goals, 0) AS INTEGER) AS game_winning_goals,
       CAST(coalesce(shots, 0) AS INTEGER) AS shots,
       CAST(CAST(shooting_pct AS VARCHAR) AS DECIMAL(5,2)) AS shooting_pct
FROM raw_season_stats
WHERE player_id IS NOT NULL AND games_played > 0
"""

STG_TEAMS_SQL = """
SELECT team_abbr, team_name, city, conference, division, primary_color, secondary_color
FROM teams
WHERE team_abbr IS NOT NULL
"""

STG_AWARD_WINNERS_SQL = """
SELECT award_name, CAST(season_year AS INTEGER) AS season_year, winner, team,
       CAST(points_that_season AS INTEGER) AS points_that_season
FROM award_winners
WHERE award_name IS NOT NULL
"""

STAGING_CTES = [
    ("stg_players", STG_PLAYERS_SQL),
    ("stg_player_season_stats", STG_PLAYER_SEASON_STATS_SQL),
    ("stg_teams", STG_TEAMS_SQL),
    ("stg_award_winners", STG_AWARD_WINNERS_SQL),
]
