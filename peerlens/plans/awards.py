"""Matches award winners, who are given by name only, to player ids.

The award table is small and hand-kept. Its names are sent to the season lines,
so only lines of players who share a winner's name are ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.functions.columns import col_of
from peerlens.operators.ranking import DEFAULT_BROADCAST_ROWS, broadcast_if_small, join_on_keys


def comparable_name(name: str | Column) -> Column:
    """A name in lower case without outer white space and with single spaces inside; empty if nothing is left, never NULL."""
    return F.coalesce(F.lower(F.trim(F.regexp_replace(col_of(name), r"(?U)\s+", " "))), F.lit(""))


def resolve_award_winners(stg_awards: DataFrame, stg_seasons: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Each award with the one player that its winner's name stands for.

    All players with a line under that name are candidates. Of several, those
    with any line in the award's season remain, if there are such.
    ``status`` is ``matched`` for one candidate, ``ambiguous`` for several and
    ``unmatched`` for none; only a matched award has a ``player_id``. Repeated
    awards stay.
    """
    awards = stg_awards.select("award_name", "season_year", "winner", comparable_name("winner").alias("_name"))
    asked = awards.where(F.col("_name") != "").select("_name", "season_year").distinct()
    names = broadcast_if_small(asked.select("_name").distinct(), max_broadcast_rows)
    # Comparing names is the dear step, so it runs once for each line: the players found are kept for both joins below,
    # and a name that is never NULL needs no filter before the join, which would work it out again.
    players = broadcast_if_small(stg_seasons.select("player_id", comparable_name("player_name").alias("_name"))
                                 .join(names, "_name").distinct(), max_broadcast_rows)
    seasons = (stg_seasons.select("player_id", "season_year")
               .join(broadcast_if_small(players.select("player_id").distinct(), max_broadcast_rows), "player_id")
               .distinct().withColumn("_played", F.lit(True)))
    candidates = join_on_keys(asked.join(players, "_name"), seasons.where(F.col("season_year").isNotNull()), ["player_id", "season_year"])
    found = candidates.groupBy("_name", "season_year").agg(
        F.count(F.lit(1)).alias("_all"), F.count("_played").alias("_then"),
        F.min("player_id").alias("_any"), F.min(F.when(F.col("_played"), F.col("player_id"))).alias("_any_then"))
    narrowed = (F.col("_all") > 1) & (F.col("_then") > 0)
    number = F.when(narrowed, F.col("_then")).otherwise(F.coalesce("_all", F.lit(0)))
    return join_on_keys(awards, found, ["_name", "season_year"]).select(
        "award_name", "season_year", "winner",
        F.when(number == 1, F.when(narrowed, F.col("_any_then")).otherwise(F.col("_any"))).alias("player_id"),
        number.cast("long").alias("n_candidates"),
        F.when(number == 1, "matched").when(number > 1, "ambiguous").otherwise("unmatched").alias("status"))


# --- reference SQL (DuckDB, over the staged season lines and awards) ---------------

_NAME_SQL = r"nullif(lower(regexp_replace(regexp_replace({0}, '^[\s\p{{Z}}\x0B\x85]+|[\s\p{{Z}}\x0B\x85]+$', '', 'g'), '[\s\p{{Z}}\x0B\x85]+', ' ', 'g')), '')"

RESOLVE_AWARD_WINNERS_SQL = f"""
, named AS (SELECT DISTINCT player_id, {_NAME_SQL.format('player_name')} AS name FROM stg_player_season_stats),
awards AS (SELECT row_number() OVER () AS id, award_name, season_year, winner, {_NAME_SQL.format('winner')} AS name FROM stg_award_winners),
candidates AS (
    SELECT a.id, n.player_id,
           EXISTS (SELECT 1 FROM stg_player_season_stats s WHERE s.player_id = n.player_id AND s.season_year = a.season_year) AS played
    FROM awards a JOIN named n ON n.name = a.name),
remaining AS (
    SELECT c.id, c.player_id FROM candidates c
    WHERE c.played OR NOT EXISTS (SELECT 1 FROM candidates o WHERE o.id = c.id AND o.played)
       OR (SELECT count(*) FROM candidates o WHERE o.id = c.id) = 1)
SELECT a.award_name, a.season_year, a.winner,
       CASE WHEN count(r.player_id) = 1 THEN min(r.player_id) END AS player_id,
       count(r.player_id) AS n_candidates,
       CASE count(r.player_id) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status
FROM awards a LEFT JOIN remaining r ON r.id = a.id
GROUP BY a.id, a.award_name, a.season_year, a.winner
"""
