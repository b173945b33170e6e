"""Careers across eras: who held the points record when, and careers at a common scoring level.

Plan shape at scale:

* Season lines are summed per player and season once, with partial sums on the
  map side. Everything after that has one row per player-season at most.
* A running total stands from one of a player's seasons to the next one. Totals
  are merged by these two years, of which there are few pairs, so no table has a
  row for every player in every season.
* Season levels and records have one row per season and are collected or
  broadcast; their number is bounded by the years that occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlens.operators.ranking import with_aggregate_row
from peerlens.plans.seasons import attach_ranks
from peerlens.session import checkpoint_root


def season_points(stg_seasons: DataFrame) -> DataFrame:
    """Points per player and season year, repeated lines included."""
    return stg_seasons.groupBy("player_id", "season_year").agg(F.sum("points").alias("points"))


def running_totals(stg_seasons: DataFrame) -> DataFrame:
    """Career points after each of a player's seasons: ``player_id, total``, from year ``since`` to before year ``until`` (NULL: for ever)."""
    by_year = Window.partitionBy("player_id").orderBy("season_year")
    return season_points(stg_seasons.where(F.col("season_year").isNotNull())).select(
        "player_id", F.col("season_year").alias("since"), F.lead("season_year").over(by_year).alias("until"), F.sum("points").over(by_year).alias("total"))


def _stands(year: Column) -> Column:
    return (year >= F.col("since")) & (F.col("until").isNull() | (year < F.col("until")))


def career_record_history(stg_seasons: DataFrame, focal_id: int) -> DataFrame:
    """Who held the all-time points record after each season: one row per season and holder.

    ``next_points`` is the greatest total below the record (NULL if there is
    none) and ``focal_points`` the focal player's total (NULL before the first
    season). A holder is new without a row for the season before. Lines without a
    season year are left out.
    """
    checkpoint_root(stg_seasons.sparkSession)
    totals = running_totals(stg_seasons).checkpoint()
    best = F.row_number().over(Window.partitionBy("since", "until").orderBy(F.desc("total")))
    merged = totals.select("since", "until", "total").distinct().withColumn("_place", best).where("_place <= 2")
    years = totals.agg(F.array_sort(F.collect_set("since")).alias("years"))

    in_each_year = lambda df: with_aggregate_row(df, years).withColumn("season_year", F.explode(F.filter("years", _stands)))
    greatest = F.sort_array(F.collect_set("total"), asc=False)
    records = (in_each_year(merged).groupBy("season_year", "years").agg(greatest.alias("_totals"))
               .select("season_year", F.get("_totals", F.lit(0)).alias("record_points"), F.get("_totals", F.lit(1)).alias("next_points"),
                       F.array_max(F.filter("years", lambda y: y < F.col("season_year"))).alias("_before")))
    focal = in_each_year(totals.where(F.col("player_id") == focal_id)).select("season_year", F.col("total").alias("focal_points"))

    records = F.broadcast(records.join(focal, "season_year", "left"))
    holders = totals.join(records, (F.col("total") == F.col("record_points")) & _stands(F.col("season_year"))).checkpoint()
    earlier = holders.select("player_id", F.col("season_year").alias("_before"), F.lit(False).alias("_new"))
    return holders.join(earlier, ["player_id", "_before"], "left").select(
        "season_year", "player_id", "record_points", "next_points", "focal_points", F.coalesce("_new", F.lit(True)).alias("is_new_holder"))


#: Decimal places of a season's weight. Sums too close to a rounding limit for them are redone in whole fractions.
WEIGHT_PLACES = 12


def _exactly_rounded(batches: Iterator[pa.RecordBatch], weights: dict[int | None, Fraction]) -> Iterator[pa.RecordBatch]:
    """Weighted sums of season points in fractions, rounded half away from zero to one decimal."""
    for batch in batches:
        sums = [sum((s["points"] * weights[s["season_year"]] for s in seasons), Fraction(0)) for seasons in batch.column("_seasons").to_pylist()]
        tenths = [(1 if x >= 0 else -1) * int(abs(x) * 10 + Fraction(1, 2)) for x in sums]
        yield pa.RecordBatch.from_arrays([batch.column("player_id"), batch.column("career_points"), pa.array([Decimal(t) / 10 for t in tenths], pa.decimal128(18, 1))],
                                         ["player_id", "career_points", "adjusted_points"])


def era_adjusted_careers(stg_seasons: DataFrame) -> DataFrame:
    """Career points with each season's points adjusted to the scoring level of all seasons, and both ranks.

    A season's level is its points per game, and so is the overall one; points
    count as many times as the overall level is the season's. A season without
    points gives 0. Lines without a season year are a season of their own. The
    sum is rounded once and exactly: weights have twelve decimals, and the few
    sums that these cannot place are redone in whole fractions.
    """
    spark = stg_seasons.sparkSession
    checkpoint_root(spark)
    levels = stg_seasons.groupBy("season_year").agg(F.sum("points").alias("points"), F.sum("games_played").alias("games")).collect()
    points, games = sum(r.points for r in levels), sum(r.games for r in levels)
    weights = {r.season_year: Fraction(points * r.games, games * r.points) if r.points else Fraction(0) for r in levels}
    # A map of a few hundred constants; its keys are texts, since a key may not be NULL.
    scaled = [(str(year), Decimal(int(w * 10**WEIGHT_PLACES)).scaleb(-WEIGHT_PLACES)) for year, w in weights.items()]
    table = F.broadcast(spark.createDataFrame(scaled, f"_year string, _weight decimal(25,{WEIGHT_PLACES})"))

    seasons = season_points(stg_seasons)
    value = F.col("points").cast("decimal(12,0)") * F.col("_weight")
    sums = seasons.join(table, F.coalesce(F.col("season_year").cast("string"), F.lit("None")) == F.col("_year")).groupBy("player_id").agg(
        F.sum("points").alias("career_points"), F.sum(value).alias("_sum"), F.sum(F.abs("points")).alias("_size"))
    # Each weight is too small by less than one unit, so the true sum lies this close to the one found.
    error = (F.col("_size") + 1).cast("decimal(25,0)") * F.lit(Decimal(1).scaleb(-WEIGHT_PLACES))
    rounded = lambda x: F.round(x, 1).cast("decimal(18,1)")
    sums = sums.select("player_id", "career_points", rounded(F.col("_sum")).alias("adjusted_points"), (rounded(F.col("_sum") - error) == rounded(F.col("_sum") + error)).alias("_sure"))
    unsure = sums.where(~F.col("_sure")).select("player_id", "career_points")
    again = seasons.join(unsure, "player_id").groupBy("player_id", "career_points").agg(F.collect_list(F.struct("season_year", "points")).alias("_seasons"))
    careers = sums.where("_sure").drop("_sure").union(
        again.mapInArrow(lambda b: _exactly_rounded(b, weights), "player_id bigint, career_points bigint, adjusted_points decimal(18,1)")).checkpoint()
    return attach_ranks(careers, {"career_points": {"rank": "points_rank"}, "adjusted_points": {"rank": "adjusted_rank"}}).select(
        "player_id", "career_points", "adjusted_points", "points_rank", "adjusted_rank")


# --- reference SQL (DuckDB, over the staged season lines) ------------------------

# Replays every season: all players' totals after each year that occurs.
CAREER_RECORD_HISTORY_SQL = """
, years AS (SELECT DISTINCT season_year FROM stg_player_season_stats WHERE season_year IS NOT NULL),
totals AS (
    SELECT y.season_year, s.player_id, CAST(sum(s.points) AS BIGINT) AS total
    FROM years y JOIN stg_player_season_stats s ON s.season_year <= y.season_year
    GROUP BY y.season_year, s.player_id),
holders AS (
    SELECT t.season_year, t.player_id, t.total AS record_points
    FROM totals t JOIN (SELECT season_year, max(total) AS total FROM totals GROUP BY season_year) top USING (season_year, total))
SELECT h.season_year, h.player_id, h.record_points,
       (SELECT max(t.total) FROM totals t WHERE t.season_year = h.season_year AND t.total < h.record_points) AS next_points,
       (SELECT t.total FROM totals t WHERE t.season_year = h.season_year AND t.player_id = {focal_id}) AS focal_points,
       NOT EXISTS (SELECT 1 FROM holders b WHERE b.player_id = h.player_id
                   AND b.season_year = (SELECT max(y.season_year) FROM years y WHERE y.season_year < h.season_year)) AS is_new_holder
FROM holders h
"""
