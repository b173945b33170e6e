"""Population context at scale: quantiles and approximate distinct counts.

Points are small integers, so quantiles come from a value histogram: a
partial aggregate to one row per (group, distinct value), then a running
count over that histogram only. A hot season or team costs no more than any
other, and the chosen value sits at the rank nearest to q * n, which keeps
the rank promise even for groups of a few lines (where a sketch's
ceiling-rank choice can miss by one). Distinct players use mergeable
HyperLogLog sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlens.operators.ranking import join_on_keys

CAREER_QUANTILES = (0.5, 0.9, 0.99, 0.999)

# log2 of the HyperLogLog sketch size: small sets are kept as exact coupon
# lists, large ones as 2^14 registers (about 0.8% relative standard error).
DISTINCT_LG_K = 14


def _rank_table(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Per (group, distinct non-NULL value): its rank span ``_lo``..``_hi`` and the group's ``_n``."""
    hist = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    order = Window.partitionBy(*by).orderBy(value) if by else Window.orderBy(value)
    whole = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    hi = F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return hist.select(*by, value, (hi - F.col("_c") + 1).alias("_lo"), hi.alias("_hi"),
                       F.sum("_c").over(whole).alias("_n"))


def _at_rank(q: float) -> Column:
    """Rank nearest to q * n (half up), never below 1."""
    return F.greatest(F.floor(F.lit(q) * F.col("_n") + F.lit(0.5)), F.lit(1))


def approx_career_points_quantiles(careers: DataFrame, quantiles=CAREER_QUANTILES) -> DataFrame:
    """Quantiles of career points over all career rows; one row per quantile."""
    table = _rank_table(careers, "career_points", ())
    picks = table.agg(*[F.max(F.when((F.col("_lo") <= _at_rank(q)) & (_at_rank(q) <= F.col("_hi")),
                                     F.col("career_points"))).alias(f"_v{i}") for i, q in enumerate(quantiles)])
    pairs = F.array(*[F.struct(F.lit(q).cast("double").alias("q"), F.col(f"_v{i}").cast("long").alias("value"))
                      for i, q in enumerate(quantiles)])
    return picks.select(F.inline(pairs))


def approx_season_points_quantiles(stg_seasons: DataFrame) -> DataFrame:
    """Per season: exact line count, median and 90th percentile of line points at the nearest rank."""
    table = _rank_table(stg_seasons, "points", ("season_year",))
    picked = table.groupBy("season_year").agg(*[
        F.max(F.when((F.col("_lo") <= _at_rank(q)) & (_at_rank(q) <= F.col("_hi")), F.col("points"))).alias(name)
        for q, name in ((0.5, "median_points"), (0.9, "p90_points"))])
    lines = stg_seasons.groupBy("season_year").agg(F.count(F.lit(1)).alias("n_lines"))
    return join_on_keys(lines, picked, ["season_year"]).select(
        "season_year", "n_lines", F.col("median_points").cast("int"), F.col("p90_points").cast("int"))


def approx_distinct_players_by_team(stg_seasons: DataFrame) -> DataFrame:
    """Per exact team name: exact line count and approximate distinct players."""
    return stg_seasons.groupBy("team_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("player_id", DISTINCT_LG_K)).alias("approx_players"),
    )
