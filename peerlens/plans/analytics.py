"""Analytic questions over the season and career models.

Every ranking here is a histogram rank (``attach_ranks``), every per-season or
per-team figure is a partial aggregate, and the only windows run over tables
already reduced to one row per (player, season), whose size per player is
bounded by the number of seasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlens.operators.ranking import broadcast_if_small, join_on_keys
from peerlens.plans import careers as C
from peerlens.plans.careers import CAREER_KEYS
from peerlens.plans.seasons import attach_ranks


def season_top_scorers(benchmarks: DataFrame, top_n: int = 3) -> DataFrame:
    """Lines ranked within the top ``top_n`` of their season by points, ties included."""
    return benchmarks.where(F.col("points_rank") <= top_n).select(
        "season_year", "points_rank", "player_id", "player_name", "team_name", "points",
        "margin_above_2nd_place",
    )


def season_leader_summary(benchmarks: DataFrame) -> DataFrame:
    """One row per season: field size, top score, leaders, their margin and mean points."""
    led = F.col("points_rank") == 1
    n = F.count(F.lit(1))
    return benchmarks.groupBy("season_year").agg(
        n.alias("n_lines"),
        F.countDistinct("player_id").alias("n_players"),
        F.max("points").alias("top_points"),
        F.array_sort(F.collect_set(F.when(led, F.col("player_id")))).alias("leader_ids"),
        F.count_if(led).alias("n_leader_lines"),
        F.max(F.when(led, F.col("margin_above_2nd_place"))).alias("margin"),
        (F.sum("points") / n).cast("double").alias("mean_points"),
    )


def dominance_by_season(benchmarks: DataFrame, focal_id: int) -> DataFrame:
    """Per season: how much of all scoring the best line and the focal player took.

    ``top_line_share`` is the best line's points over all points scored in the
    season; ``focal_points`` sums the focal player's lines (NULL when it had
    none) and ``focal_best_rank`` is its best line's rank. Shares are NULL
    when a season scored no points. One partial aggregate per season.
    """
    is_focal = F.col("player_id") == F.lit(focal_id)
    per_season = benchmarks.groupBy("season_year").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("points").cast("long").alias("season_points"),
        F.max("points").alias("top_line_points"),
        F.sum(F.when(is_focal, F.col("points"))).cast("long").alias("focal_points"),
        F.min(F.when(is_focal, F.col("points_rank"))).alias("focal_best_rank"),
    )
    total = F.nullif(F.col("season_points"), F.lit(0)).cast("double")
    return per_season.select(
        "season_year", "n_lines", "season_points", "top_line_points",
        (F.col("top_line_points") / total).alias("top_line_share"),
        "focal_points",
        (F.col("focal_points") / total).alias("focal_share"),
        "focal_best_rank",
    )


def best_rival(careers: DataFrame, focal_id: int) -> int | None:
    """The id with the most career points other than the focal player (smaller id on ties)."""
    row = (careers.where(F.col("player_id") != F.lit(focal_id))
           .groupBy("player_id").agg(F.max("career_points").alias("_best"))
           .where(F.col("_best").isNotNull())
           .orderBy(F.col("_best").desc(), "player_id").limit(1).collect())
    return row[0]["player_id"] if row else None


def rival_head_to_head(benchmarks: DataFrame, focal_id: int, rival_id: int | None) -> DataFrame:
    """Season by season, two players side by side: points, best rank and the gap.

    Seasons where either player had a line are kept; the other side is NULL
    when it did not play. ``points_gap`` is the first player's points minus
    the second's. Only the two players' lines are read, then one small
    aggregate per season.
    """
    def side(pid, col: str) -> Column:
        return F.when(F.col("player_id") == F.lit(pid), F.col(col))

    pair = benchmarks.where(F.col("player_id").isin(focal_id, rival_id) if rival_id is not None
                            else F.col("player_id") == F.lit(focal_id))
    per_season = pair.groupBy("season_year").agg(
        F.sum(side(focal_id, "points")).cast("long").alias("player_points"),
        F.min(side(focal_id, "points_rank")).alias("player_best_rank"),
        F.sum(side(rival_id, "points")).cast("long").alias("rival_points"),
        F.min(side(rival_id, "points_rank")).alias("rival_best_rank"),
    )
    return per_season.select(
        "season_year", F.lit(focal_id).cast("long").alias("player_id"), "player_points", "player_best_rank",
        F.lit(rival_id).cast("long").alias("rival_id"), "rival_points", "rival_best_rank",
        (F.col("player_points") - F.col("rival_points")).alias("points_gap"),
    )


def milestone_streaks(stg_seasons: DataFrame, milestone_points: int = 100) -> DataFrame:
    """Each player's longest run of consecutive seasons with a line of at least ``milestone_points``.

    Seasons are first reduced to distinct (player, year) pairs, so the
    gaps-and-islands window per player holds at most one row per season.
    """
    years = (stg_seasons.where(F.col("season_year").isNotNull() & (F.col("points") >= milestone_points))
             .select("player_id", "season_year").distinct())
    w = Window.partitionBy("player_id").orderBy("season_year")
    islands = years.withColumn("_island", F.col("season_year") - F.row_number().over(w))
    runs = islands.groupBy("player_id", "_island").agg(
        F.count(F.lit(1)).cast("int").alias("length"),
        F.min("season_year").alias("start"),
        F.max("season_year").alias("end"),
    )
    best = runs.groupBy("player_id").agg(
        F.min(F.struct((-F.col("length")).alias("neg_length"), "start", "end")).alias("_best"),
        F.sum("length").cast("int").alias("n_100_seasons"),
    )
    return best.select(
        "player_id",
        (-F.col("_best.neg_length")).cast("int").alias("longest_streak"),
        F.col("_best.start").alias("streak_start"),
        F.col("_best.end").alias("streak_end"),
        "n_100_seasons",
    )


def team_season_totals(stg_seasons: DataFrame) -> DataFrame:
    """Scoring totals per (season, exact team name); NULLs group together."""
    return stg_seasons.groupBy("season_year", "team_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("player_id").alias("n_players"),
        F.sum("goals").cast("long").alias("goals"),
        F.sum("assists").cast("long").alias("assists"),
        F.sum("points").cast("long").alias("points"),
        F.max("points").alias("best_points"),
    )


def country_career_summary(career_fact_df: DataFrame) -> DataFrame:
    """Careers per birth-country label: count, total points, best career and its holders, trophies."""
    label = "birth_country_label"
    groups = career_fact_df.groupBy(label).agg(
        F.count(F.lit(1)).alias("n_careers"),
        F.sum("career_points").cast("long").alias("total_points"),
        F.max("career_points").alias("best_career_points"),
        F.sum(F.col("hart_trophies") + F.col("art_ross_trophies")).cast("long").alias("trophies"),
    )
    best = broadcast_if_small(groups.select(label, F.col("best_career_points").alias("_best")))
    holders = join_on_keys(career_fact_df.select(label, "player_id", "career_points"), best, [label], "inner")
    holders = holders.where(F.col("career_points") == F.col("_best")).groupBy(label).agg(
        F.array_sort(F.collect_set("player_id")).alias("best_player_ids"))
    out = join_on_keys(groups, holders, [label], "left")
    return out.select(label, "n_careers", "total_points", "best_career_points", "best_player_ids", "trophies")


def position_leaderboard(careers: DataFrame) -> DataFrame:
    """All-time points rank within each position label (NULL label is one group)."""
    ranked = attach_ranks(careers.select(*CAREER_KEYS, "career_points"),
                          {"career_points": {"rank": "position_points_rank", "top": "_top"}},
                          by=["position_label"])
    return ranked.select(
        *CAREER_KEYS, "career_points", "position_points_rank",
        (F.col("_top") - F.col("career_points")).alias("points_behind_position_leader"),
    )


def decade_leaderboard(careers: DataFrame) -> DataFrame:
    """Points and points-per-game ranks among careers that began in the same decade."""
    base = careers.select(
        *CAREER_KEYS,
        (F.floor(F.col("first_season") / 10) * 10).cast("int").alias("debut_decade"),
        "career_points", "points_per_game",
    )
    ranked = attach_ranks(base, {"career_points": {"rank": "decade_points_rank"},
                                 "points_per_game": {"rank": "decade_ppg_rank"}}, by=["debut_decade"])
    return ranked.select(*CAREER_KEYS, "debut_decade", "career_points", "points_per_game",
                         "decade_points_rank", "decade_ppg_rank")


def season_points(stg_seasons: DataFrame) -> DataFrame:
    """Per (player, season year): summed points over all of the season's lines."""
    return (stg_seasons.where(F.col("season_year").isNotNull())
            .groupBy("player_id", "season_year").agg(F.sum("points").cast("long").alias("points")))


def biggest_yoy_jumps(stg_seasons: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` largest rises over a player's previous season, ties at the cut included."""
    per_season = season_points(stg_seasons)
    # One row per (player, season year): each window partition is bounded by the seasons.
    w = Window.partitionBy("player_id").orderBy("season_year")
    jumps = per_season.select(
        "player_id", "season_year",
        F.lag("season_year").over(w).alias("previous_season_year"),
        "points",
        F.lag("points").over(w).alias("previous_points"),
    ).where(F.col("previous_season_year").isNotNull())
    jumps = jumps.withColumn("jump", F.col("points") - F.col("previous_points"))
    # The n-th largest jump, from a bounded top-n; every jump at or above it is kept.
    cut = jumps.orderBy(F.col("jump").desc()).limit(top_n).agg(F.min("jump")).first()[0]
    cols = ("player_id", "season_year", "previous_season_year", "points", "previous_points", "jump")
    if cut is None:
        return jumps.where(F.lit(False)).select(*cols)
    return jumps.where(F.col("jump") >= F.lit(cut)).select(*cols)


def age_scoring_curve(stg_seasons: DataFrame, stg_players: DataFrame) -> DataFrame:
    """Scoring rate by age at season end (season year minus birth year)."""
    births = (stg_players.where(F.col("birth_date").isNotNull()).groupBy("player_id")
              .agg(F.year(F.min("birth_date")).alias("_birth_year")))
    # A player has one age in each season, so an age has as many players as it has player-seasons.
    seasons = stg_seasons.where(F.col("season_year").isNotNull()).groupBy("player_id", "season_year").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("games_played").alias("_games"), F.sum("points").alias("_points"))
    return seasons.join(births, "player_id").groupBy((F.col("season_year") - F.col("_birth_year")).cast("int").alias("age")).agg(
        F.sum("_lines").alias("n_lines"),
        F.count(F.lit(1)).alias("n_players"),
        F.sum("_games").cast("long").alias("games"),
        F.sum("_points").cast("long").alias("points"),
    ).withColumn("points_per_game", (F.col("points") / F.col("games")).cast("double"))


def season_z_scores(stg_seasons: DataFrame) -> DataFrame:
    """Each line's points in population standard deviations from its season's mean."""
    stats = stg_seasons.groupBy("season_year").agg(
        F.avg("points").cast("double").alias("mean_points"),
        F.stddev_pop("points").cast("double").alias("sd_points"),
    )
    joined = join_on_keys(stg_seasons.select("player_id", "season_year", "team_name", "points"),
                          broadcast_if_small(stats), ["season_year"])
    z = F.when(F.col("sd_points") != 0, (F.col("points") - F.col("mean_points")) / F.col("sd_points"))
    return joined.select("player_id", "season_year", "team_name", "points", "mean_points", "sd_points",
                         z.alias("z_score"))


def career_best_seasons(benchmarks: DataFrame) -> DataFrame:
    """Each player's best line(s) by points, with the season rank; ties all kept."""
    best = benchmarks.groupBy("player_id").agg(F.max("points").alias("_best")).withColumnRenamed("player_id", "_pid")
    joined = benchmarks.join(best, (benchmarks["player_id"] == best["_pid"]) & (benchmarks["points"] == best["_best"]))
    return joined.select("player_id", "player_name", "season_year", "team_name", "points", "points_rank")


def trophy_leaderboard(award_counts_df: DataFrame) -> DataFrame:
    """Award winners ranked by their total of the two counted trophies."""
    totals = award_counts_df.withColumn("total_trophies", F.col("hart_trophies") + F.col("art_ross_trophies"))
    ranked = attach_ranks(totals, {"total_trophies": {"rank": "trophy_rank"}})
    return ranked.select("player_name", "hart_trophies", "art_ross_trophies", "total_trophies", "trophy_rank")


def focal_championship_seasons(benchmarks: DataFrame, cups: DataFrame, focal_id: int) -> DataFrame:
    """The focal player's lines in seasons whose champion had the focal player on its roster."""
    won = cups.where(F.col("focal_on_roster")).select("season_year").distinct()
    lines = benchmarks.where(F.col("player_id") == F.lit(focal_id))
    return lines.join(broadcast_if_small(won), "season_year", "left_semi").select(
        "season_year", "team_name", "points", "points_rank", "points_behind_season_leader",
        "margin_above_2nd_place",
    )


def cohort_leaderboard(
    cohort_members: DataFrame,
    stg_seasons: DataFrame,
    dim_players: DataFrame,
    dim_teams: DataFrame,
    stg_awards: DataFrame,
    cohort_id: int,
) -> DataFrame:
    """All-time leaderboard of one comparison list: careers and ranks among members only."""
    members = cohort_members.where(F.col("cohort_id") == F.lit(cohort_id)).select("player_id").distinct()
    lines = stg_seasons.join(broadcast_if_small(members), "player_id", "left_semi")
    fact = C.career_fact(C.career_totals(lines, dim_players, dim_teams), C.award_counts(stg_awards))
    ranked = attach_ranks(fact, {"career_points": {"rank": "cohort_points_rank"}})
    return ranked.select(*CAREER_KEYS, "career_points", "career_goals", "career_assists", "points_per_game",
                         "hart_trophies", "art_ross_trophies", "cohort_points_rank")


# --- reference SQL (DuckDB, bodies over the model CTE chain) -------------------

SEASON_TOP_SCORERS_SQL = """
SELECT season_year, points_rank, player_id, player_name, team_name, points, margin_above_2nd_place
FROM int_player_peer_benchmarks WHERE points_rank <= 3
"""

SEASON_LEADER_SUMMARY_SQL = """
SELECT season_year, count(*) AS n_lines, count(DISTINCT player_id) AS n_players,
       max(points) AS top_points,
       list_sort(list(DISTINCT player_id) FILTER (WHERE points_rank = 1)) AS leader_ids,
       count(*) FILTER (WHERE points_rank = 1) AS n_leader_lines,
       max(margin_above_2nd_place) FILTER (WHERE points_rank = 1) AS margin,
       sum(points) / count(*) AS mean_points
FROM int_player_peer_benchmarks GROUP BY season_year
"""

MILESTONE_STREAKS_SQL = """
SELECT player_id, CAST(len AS INTEGER) AS longest_streak, s AS streak_start, e AS streak_end,
       CAST(n AS INTEGER) AS n_100_seasons
FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY len DESC, s) AS rn,
         sum(len) OVER (PARTITION BY player_id) AS n
  FROM (
    SELECT player_id, g, count(*) AS len, min(season_year) AS s, max(season_year) AS e
    FROM (
      SELECT player_id, season_year,
             season_year - row_number() OVER (PARTITION BY player_id ORDER BY season_year) AS g
      FROM (SELECT DISTINCT player_id, season_year FROM stg_player_season_stats
            WHERE season_year IS NOT NULL AND points >= 100)
    ) GROUP BY player_id, g
  )
) WHERE rn = 1
"""

TEAM_SEASON_TOTALS_SQL = """
SELECT season_year, team_name, count(*) AS n_lines, count(DISTINCT player_id) AS n_players,
       CAST(sum(goals) AS BIGINT) AS goals, CAST(sum(assists) AS BIGINT) AS assists,
       CAST(sum(points) AS BIGINT) AS points, max(points) AS best_points
FROM stg_player_season_stats GROUP BY season_year, team_name
"""

COUNTRY_CAREER_SUMMARY_SQL = """
SELECT g.birth_country_label, g.n_careers, g.total_points, g.best_career_points,
       (SELECT list_sort(list(DISTINCT f.player_id)) FROM fct_player_career f
        WHERE f.birth_country_label IS NOT DISTINCT FROM g.birth_country_label
          AND f.career_points = g.best_career_points) AS best_player_ids,
       g.trophies
FROM (SELECT birth_country_label, count(*) AS n_careers, CAST(sum(career_points) AS BIGINT) AS total_points,
             max(career_points) AS best_career_points,
             CAST(sum(hart_trophies + art_ross_trophies) AS BIGINT) AS trophies
      FROM fct_player_career GROUP BY birth_country_label) g
"""

POSITION_LEADERBOARD_SQL = """
SELECT player_id, player_name, position_label, birth_country_label, headshot_url, career_points,
       CAST(rank() OVER (PARTITION BY position_label ORDER BY career_points DESC NULLS FIRST) AS BIGINT) AS position_points_rank,
       max(career_points) OVER (PARTITION BY position_label) - career_points AS points_behind_position_leader
FROM int_player_career_totals
"""

DECADE_LEADERBOARD_SQL = """
SELECT player_id, player_name, position_label, birth_country_label, headshot_url, debut_decade,
       career_points, points_per_game,
       CAST(rank() OVER (PARTITION BY debut_decade ORDER BY career_points DESC NULLS FIRST) AS BIGINT) AS decade_points_rank,
       CAST(rank() OVER (PARTITION BY debut_decade ORDER BY points_per_game DESC NULLS FIRST) AS BIGINT) AS decade_ppg_rank
FROM (SELECT *, CAST(floor(first_season / 10) * 10 AS INTEGER) AS debut_decade FROM int_player_career_totals)
"""

BIGGEST_YOY_JUMPS_SQL = """
SELECT player_id, season_year, previous_season_year, points, previous_points, jump
FROM (
  SELECT *, points - previous_points AS jump
  FROM (
    SELECT player_id, season_year,
           lag(season_year) OVER (PARTITION BY player_id ORDER BY season_year) AS previous_season_year,
           points, lag(points) OVER (PARTITION BY player_id ORDER BY season_year) AS previous_points
    FROM (SELECT player_id, season_year, CAST(sum(points) AS BIGINT) AS points
          FROM stg_player_season_stats WHERE season_year IS NOT NULL GROUP BY player_id, season_year)
  ) WHERE previous_season_year IS NOT NULL
) k
WHERE jump >= (SELECT min(jump) FROM (
  SELECT points - previous_points AS jump FROM (
    SELECT lag(season_year) OVER (PARTITION BY player_id ORDER BY season_year) AS previous_season_year,
           points, lag(points) OVER (PARTITION BY player_id ORDER BY season_year) AS previous_points
    FROM (SELECT player_id, season_year, CAST(sum(points) AS BIGINT) AS points
          FROM stg_player_season_stats WHERE season_year IS NOT NULL GROUP BY player_id, season_year)
  ) WHERE previous_season_year IS NOT NULL ORDER BY jump DESC LIMIT 10))
"""

AGE_SCORING_CURVE_SQL = """
SELECT CAST(s.season_year - b.birth_year AS INTEGER) AS age, count(*) AS n_lines,
       count(DISTINCT s.player_id) AS n_players, CAST(sum(s.games_played) AS BIGINT) AS games,
       CAST(sum(s.points) AS BIGINT) AS points, sum(s.points) / sum(s.games_played) AS points_per_game
FROM stg_player_season_stats s
JOIN (SELECT player_id, year(min(birth_date)) AS birth_year FROM stg_players
      WHERE birth_date IS NOT NULL GROUP BY player_id) b ON s.player_id = b.player_id
WHERE s.season_year IS NOT NULL
GROUP BY 1
"""

SEASON_Z_SCORES_SQL = """
SELECT player_id, season_year, team_name, points,
       avg(points) OVER w AS mean_points, stddev_pop(points) OVER w AS sd_points,
       CASE WHEN stddev_pop(points) OVER w <> 0
            THEN (points - avg(points) OVER w) / stddev_pop(points) OVER w END AS z_score
FROM stg_player_season_stats
WINDOW w AS (PARTITION BY season_year)
"""

CAREER_BEST_SEASONS_SQL = """
SELECT player_id, player_name, season_year, team_name, points, points_rank
FROM (SELECT *, max(points) OVER (PARTITION BY player_id) AS best FROM int_player_peer_benchmarks)
WHERE points = best
"""

TROPHY_LEADERBOARD_SQL = """
SELECT player_name, hart_trophies, art_ross_trophies, hart_trophies + art_ross_trophies AS total_trophies,
       CAST(rank() OVER (ORDER BY hart_trophies + art_ross_trophies DESC NULLS FIRST) AS BIGINT) AS trophy_rank
FROM int_player_award_counts
"""

FOCAL_CHAMPIONSHIP_SEASONS_SQL = """
SELECT season_year, team_name, points, points_rank, points_behind_season_leader, margin_above_2nd_place
FROM int_player_peer_benchmarks
WHERE player_id = {focal_id}
  AND season_year IN (SELECT season_year FROM cup_champions WHERE focal_on_roster)
"""

COHORT_LEADERBOARD_SQL = """
SELECT player_id, player_name, position_label, birth_country_label, headshot_url, career_points,
       career_goals, career_assists, points_per_game, hart_trophies, art_ross_trophies,
       CAST(rank() OVER (ORDER BY career_points DESC NULLS FIRST) AS BIGINT) AS cohort_points_rank
FROM fct_player_career
"""


def cohort_sql(cohort_id: int) -> str:
    """Reference query of the cohort leaderboard: the career chain over member lines only."""
    from peerlens.plans.careers import CAREER_CTES
    from peerlens.plans.sqltext import with_ctes
    from peerlens.plans.staging import STG_PLAYER_SEASON_STATS_SQL

    members = (STG_PLAYER_SEASON_STATS_SQL.rstrip()
               + f"\n  AND player_id IN (SELECT player_id FROM cohort_members WHERE cohort_id = {cohort_id})")
    ctes = [(n, members if n == "stg_player_season_stats" else s) for n, s in CAREER_CTES]
    return with_ctes(ctes, COHORT_LEADERBOARD_SQL)

DOMINANCE_BY_SEASON_SQL = """
SELECT season_year, count(*) AS n_lines, CAST(sum(points) AS BIGINT) AS season_points,
       max(points) AS top_line_points,
       max(points) / CAST(nullif(sum(points), 0) AS DOUBLE) AS top_line_share,
       CAST(sum(points) FILTER (WHERE player_id = {focal_id}) AS BIGINT) AS focal_points,
       sum(points) FILTER (WHERE player_id = {focal_id}) / CAST(nullif(sum(points), 0) AS DOUBLE) AS focal_share,
       min(points_rank) FILTER (WHERE player_id = {focal_id}) AS focal_best_rank
FROM int_player_peer_benchmarks GROUP BY season_year
"""

RIVAL_HEAD_TO_HEAD_SQL = """
SELECT b.season_year, CAST({focal_id} AS BIGINT) AS player_id,
       CAST(sum(b.points) FILTER (WHERE b.player_id = {focal_id}) AS BIGINT) AS player_points,
       min(b.points_rank) FILTER (WHERE b.player_id = {focal_id}) AS player_best_rank,
       CAST(r.rival_id AS BIGINT) AS rival_id,
       CAST(sum(b.points) FILTER (WHERE b.player_id = r.rival_id) AS BIGINT) AS rival_points,
       min(b.points_rank) FILTER (WHERE b.player_id = r.rival_id) AS rival_best_rank,
       CAST(sum(b.points) FILTER (WHERE b.player_id = {focal_id}) AS BIGINT)
         - CAST(sum(b.points) FILTER (WHERE b.player_id = r.rival_id) AS BIGINT) AS points_gap
FROM int_player_peer_benchmarks b,
     (SELECT player_id AS rival_id FROM int_player_career_totals
      WHERE player_id <> {focal_id} AND career_points IS NOT NULL
      GROUP BY player_id ORDER BY max(career_points) DESC, player_id LIMIT 1) r
WHERE b.player_id = {focal_id} OR b.player_id = r.rival_id
GROUP BY b.season_year, r.rival_id
"""
