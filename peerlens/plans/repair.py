"""Mends the season table's grain and rebuilds careers from it.

The raw table is said to hold one row per player and season, but it repeats
rows, splits seasons between teams and has lines without a season. The mended
seasons are stored and checked; careers are sums of the stored rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.functions.columns import MVP_AWARD, SCORING_TITLE_AWARD, exact_rate
from peerlens.operators.ranking import broadcast_if_small
from peerlens.plans.awards import RESOLVE_AWARD_WINNERS_SQL, resolve_award_winners
from peerlens.plans.seasons import attach_ranks
from peerlens.plans.sqltext import rate_sql, with_ctes
from peerlens.plans.staging import STAGING_CTES, stg_player_season_stats
from peerlens.session import checkpoint_root
from peerlens.sources.sinks import write_parquet

SEASON_KEY = ("player_id", "season_year")


class RepeatedKey(RuntimeError):
    """Raised when stored rows that should be identified by a key are not."""


@dataclass
class RepairedSeasons:
    """What a repair has stored: one row per player and season, and the lines set aside."""

    seasons: DataFrame
    quarantine: DataFrame


def mended_seasons(lines: DataFrame) -> DataFrame:
    """One row per player and season: sums over its lines, the teams in order, and one of its names."""
    return lines.groupBy(*SEASON_KEY).agg(
        F.min("player_name").alias("player_name"), F.array_sort(F.collect_set("team_name")).alias("teams"),
        *[F.sum(c).alias(c) for c in ("games_played", "goals", "assists", "points")])


def check_key(stored: DataFrame, key: tuple[str, ...]) -> None:
    """Fails unless the key has no NULL and no value twice."""
    wrong = stored.groupBy(*key).count().where((F.col("count") > 1) | F.greatest(*[F.col(c).isNull() for c in key])).limit(5).collect()
    if wrong:
        raise RepeatedKey(f"{', '.join(key)} must identify each row, but not so for {[tuple(r)[:-1] for r in wrong]}")


def run_season_repair(raw_season_stats: DataFrame, target_dir: str) -> RepairedSeasons:
    """Stores the mended seasons and a quarantine of staged lines without a season, and checks the stored key.

    Copies of a raw row count once, whatever their number.
    """
    root = target_dir.rstrip("/")
    lines = stg_player_season_stats(raw_season_stats.distinct())
    quarantine = write_parquet(lines.where(F.col("season_year").isNull()), f"{root}/quarantine")
    # All seasons of a player go to one file, so that sums by player are nearly done before anything is shuffled.
    seasons = write_parquet(mended_seasons(lines.where(F.col("season_year").isNotNull())).repartition("player_id"), f"{root}/seasons")
    check_key(seasons, SEASON_KEY)
    return RepairedSeasons(seasons, quarantine)


def repaired_leaderboard(seasons: DataFrame, resolved_awards: DataFrame, milestone_points: int = 100) -> DataFrame:
    """One row per player: career sums of the mended seasons, trophies matched by id, and the all-time rank."""
    checkpoint_root(seasons.sparkSession)
    careers = seasons.groupBy("player_id").agg(
        F.min("player_name").alias("player_name"), F.min("season_year").alias("first_season"), F.max("season_year").alias("last_season"),
        F.count(F.lit(1)).alias("seasons_played"),
        *[F.sum(c).alias(f"career_{name}") for name, c in (("games", "games_played"), ("goals", "goals"), ("assists", "assists"), ("points", "points"))],
        F.max("points").alias("best_season_points"), F.count_if(F.col("points") >= milestone_points).alias("seasons_100_plus_points"),
    ).withColumn("points_per_game", exact_rate("career_points", "career_games")).checkpoint()
    trophies = resolved_awards.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.count_if(F.col("award_name") == MVP_AWARD).alias("hart_trophies"), F.count_if(F.col("award_name") == SCORING_TITLE_AWARD).alias("art_ross_trophies"))
    joined = careers.join(broadcast_if_small(trophies), "player_id", "left").fillna(0, ["hart_trophies", "art_ross_trophies"])
    return attach_ranks(joined, {"career_points": {"rank": "all_time_points_rank"}}, source=careers)


def run_repaired_leaderboard(raw_season_stats: DataFrame, stg_awards: DataFrame, target_dir: str) -> DataFrame:
    """The whole repair, from raw season lines and staged awards to the leaderboard."""
    repaired = run_season_repair(raw_season_stats, target_dir)
    return repaired_leaderboard(repaired.seasons, resolve_award_winners(stg_awards, stg_player_season_stats(raw_season_stats)))


def player_pages(seasons: DataFrame, leaderboard: DataFrame, resolved_awards: DataFrame) -> DataFrame:
    """One document per player: the career card, its seasons with their ranks, and its awards, both in order."""
    ranked = attach_ranks(seasons, {"points": {"rank": "points_rank"}}, by=["season_year"])
    own_seasons = ranked.groupBy("player_id").agg(F.array_sort(F.collect_list(F.struct(
        "season_year", "teams", "games_played", "goals", "assists", "points", "points_rank"))).alias("seasons"))
    # Structs sort by their fields, and a NULL year before all others in an ascending sort.
    own_awards = resolved_awards.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.sort_array(F.collect_list(F.struct("season_year", "award_name"))).alias("_awards"))
    awards = F.transform(F.coalesce("_awards", F.array()), lambda a: F.struct(a["award_name"].alias("award_name"), a["season_year"].alias("season_year")))
    card = ("player_id", "player_name", "seasons_played", "career_games", "career_goals", "career_assists", "career_points", "points_per_game", "all_time_points_rank")
    return (leaderboard.select(*card).join(own_seasons, "player_id").join(broadcast_if_small(own_awards), "player_id", "left")
            .select(*card, "seasons", awards.alias("awards")))


def run_player_pages(raw_season_stats: DataFrame, stg_awards: DataFrame, target_dir: str) -> DataFrame:
    """Repairs the seasons, and stores a document for each player of the leaderboard."""
    repaired = run_season_repair(raw_season_stats, target_dir)
    awards = resolve_award_winners(stg_awards, stg_player_season_stats(raw_season_stats)).checkpoint()
    pages = player_pages(repaired.seasons, repaired_leaderboard(repaired.seasons, awards), awards)
    return write_parquet(pages, f"{target_dir.rstrip('/')}/pages")


# --- reference SQL (DuckDB; the staged lines must come from distinct raw rows) ---------

# Follows the statement that matches award winners, as ``matched``.
REPAIRED_LEADERBOARD_SQL = f"""
, seasons AS (
    SELECT player_id, season_year, min(player_name) AS player_name, sum(games_played) AS games_played, sum(goals) AS goals,
           sum(assists) AS assists, sum(points) AS points
    FROM stg_player_season_stats WHERE season_year IS NOT NULL GROUP BY player_id, season_year)
SELECT own.player_id, min(own.player_name) AS player_name, min(own.season_year) AS first_season, max(own.season_year) AS last_season,
       count(*) AS seasons_played, CAST(sum(own.games_played) AS BIGINT) AS career_games, CAST(sum(own.goals) AS BIGINT) AS career_goals,
       CAST(sum(own.assists) AS BIGINT) AS career_assists, CAST(sum(own.points) AS BIGINT) AS career_points,
       CAST(max(own.points) AS BIGINT) AS best_season_points, count(*) FILTER (WHERE own.points >= 100) AS seasons_100_plus_points,
       {rate_sql('sum(own.points)', 'sum(own.games_played)')} AS points_per_game,
       (SELECT count(*) FROM matched m WHERE m.player_id = own.player_id AND m.award_name = 'Hart Trophy') AS hart_trophies,
       (SELECT count(*) FROM matched m WHERE m.player_id = own.player_id AND m.award_name = 'Art Ross Trophy') AS art_ross_trophies,
       (SELECT 1 + count(*) FROM (SELECT sum(points) AS points FROM seasons GROUP BY player_id) o WHERE o.points > sum(own.points)) AS all_time_points_rank
FROM seasons own
GROUP BY own.player_id
"""


def repaired_leaderboard_sql() -> str:
    """A full reference query over the raw tables."""
    ctes = [(name, sql.replace("FROM raw_season_stats", "FROM (SELECT DISTINCT * FROM raw_season_stats)")) for name, sql in STAGING_CTES]
    steps, last = RESOLVE_AWARD_WINNERS_SQL.rsplit("\nSELECT a.award_name", 1)
    return with_ctes(ctes, f"{steps}, matched AS (SELECT a.award_name{last}){REPAIRED_LEADERBOARD_SQL}")
