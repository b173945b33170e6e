"""Comparable careers: the nearest careers by per-game scoring rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlens.operators.neighbours import nearest_neighbours

RATES = ("goals_per_game", "assists_per_game", "points_per_game")
# Rates carry three decimals; as thousandths they are exact integers, so
# distances and their ties are exact.
RATE_UNITS = 1000
NEIGHBOURS = 5


def similar_careers(career_totals: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """For each career, its k nearest careers by (goals, assists, points) per game.

    Only careers whose player id is carried by a single career row take part,
    so that a neighbour id names one career. Neighbours are ordered by
    Euclidean distance, then by smaller player id; a career without rates has
    no distance to anyone and such neighbours come last, by id.
    """
    single = career_totals.groupBy("player_id").agg(F.count(F.lit(1)).alias("_rows")).where("_rows = 1")
    careers = career_totals.join(single.select("player_id"), "player_id", "left_semi").select(
        "player_id", *[(F.col(r) * RATE_UNITS).cast("long").alias(r) for r in RATES])
    found = nearest_neighbours(careers, "player_id", RATES, k)
    return found.select(
        F.col("player_id").cast("long"), "neighbour_rank", "neighbour_id",
        (F.sqrt(F.col("distance2").cast("double")) / RATE_UNITS).alias("distance"))


# --- reference SQL (DuckDB, body over the career CTEs) ----------------------------------

SIMILAR_CAREERS_SQL = """
SELECT player_id, CAST(rn AS INTEGER) AS neighbour_rank, neighbour_id, sqrt(d2) / 1000.0 AS distance
FROM (
  SELECT x.player_id, y.player_id AS neighbour_id,
         (x.g - y.g) * (x.g - y.g) + (x.a - y.a) * (x.a - y.a) + (x.p - y.p) * (x.p - y.p) AS d2,
         row_number() OVER (PARTITION BY x.player_id ORDER BY
           (x.g - y.g) * (x.g - y.g) + (x.a - y.a) * (x.a - y.a) + (x.p - y.p) * (x.p - y.p) ASC NULLS LAST,
           y.player_id) AS rn
  FROM (SELECT player_id,
               CAST(round(goals_per_game * 1000) AS BIGINT) AS g,
               CAST(round(assists_per_game * 1000) AS BIGINT) AS a,
               CAST(round(points_per_game * 1000) AS BIGINT) AS p
        FROM int_player_career_totals
        WHERE player_id IN (SELECT player_id FROM int_player_career_totals
                            GROUP BY player_id HAVING count(*) = 1)) AS x
  JOIN (SELECT player_id,
               CAST(round(goals_per_game * 1000) AS BIGINT) AS g,
               CAST(round(assists_per_game * 1000) AS BIGINT) AS a,
               CAST(round(points_per_game * 1000) AS BIGINT) AS p
        FROM int_player_career_totals
        WHERE player_id IN (SELECT player_id FROM int_player_career_totals
                            GROUP BY player_id HAVING count(*) = 1)) AS y
    ON x.player_id <> y.player_id
) AS ranked
WHERE rn <= 5
"""
