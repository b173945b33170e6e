"""Streaming roll-ups of raw season lines: career totals and season leaders.

Career totals are a stateful streaming aggregation: Spark keeps one partial
row per career identity in the checkpointed state store, and each trigger
rewrites the current totals table from it (complete mode). The lookups
(profiles, teams) are static sides of stream-static joins.

Season leaders need "all ids holding the maximum", which no built-in
streaming aggregate returns. Each micro-batch is therefore reduced to one
summary row per season (its top score, the ids at that score and its line
count) appended to a log keyed by batch id; the current leaders merge the
summaries: the overall top is the greatest batch top, its leaders are the
union of ids from batches that reached it, and line counts add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from peerlens.operators.ranking import broadcast_if_small, join_on_keys
from peerlens.plans.careers import career_totals
from peerlens.plans.staging import stg_player_season_stats
from peerlens.schemas import RAW_SEASON_STATS
from peerlens.streaming.common import batch_path, read_log


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_career_totals_stream(
    spark: SparkSession,
    source_path: str,
    dim_players: DataFrame,
    dim_teams: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``<out_dir>/career_totals`` equal to the career totals of all lines seen so far."""
    raw = spark.readStream.schema(RAW_SEASON_STATS).parquet(source_path)
    totals = career_totals(stg_player_season_stats(raw), dim_players, dim_teams)
    target = f"{out_dir.rstrip('/')}/career_totals"
    writer = (totals.writeStream.outputMode("complete")
              .foreachBatch(lambda df, _bid: df.write.mode("overwrite").parquet(target))
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now).start()


def read_career_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/career_totals")


LEADER_LOG = T.StructType([
    T.StructField("season_year", T.IntegerType()),
    T.StructField("top_points", T.IntegerType()),
    T.StructField("leader_ids", T.ArrayType(T.LongType())),
    T.StructField("n_lines", T.LongType()),
])


def season_leader_batch(staged: DataFrame) -> DataFrame:
    """One summary row per season of a batch of staged lines."""
    per = staged.groupBy("season_year").agg(F.max("points").alias("top_points"),
                                             F.count(F.lit(1)).alias("n_lines"))
    tops = broadcast_if_small(per.select("season_year", F.col("top_points").alias("_top")))
    at_top = join_on_keys(staged.select("season_year", "player_id", "points"), tops, ["season_year"], "inner")
    ids = (at_top.where(F.col("points") == F.col("_top")).groupBy("season_year")
           .agg(F.array_sort(F.collect_set("player_id")).alias("leader_ids")))
    return join_on_keys(per, ids, ["season_year"], "left").select(*LEADER_LOG.fieldNames())


def start_season_leaders_stream(
    spark: SparkSession, source_path: str, out_dir: str, checkpoint_dir: str, available_now: bool = True,
) -> StreamingQuery:
    """Append per-batch season summaries of the staged lines streaming in."""
    staged = stg_player_season_stats(spark.readStream.schema(RAW_SEASON_STATS).parquet(source_path))

    def write(batch: DataFrame, batch_id: int) -> None:
        season_leader_batch(batch).write.mode("overwrite").parquet(batch_path(out_dir, "season_leaders", batch_id))

    writer = staged.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


def current_season_leaders(spark: SparkSession, out_dir: str) -> DataFrame:
    """Merge the batch summaries into each season's top score, leaders and line count."""
    log = read_log(spark, out_dir, "season_leaders", LEADER_LOG)
    merged = log.groupBy("season_year").agg(F.max("top_points").alias("top_points"),
                                            F.sum("n_lines").cast("long").alias("n_lines"))
    tops = merged.select("season_year", F.col("top_points").alias("_top"))
    at_top = join_on_keys(log, tops, ["season_year"], "inner").where(F.col("top_points") == F.col("_top"))
    ids = at_top.groupBy("season_year").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("leader_ids")))).alias("leader_ids"))
    out = join_on_keys(merged, ids, ["season_year"], "left")
    return out.select("season_year", "top_points", "leader_ids", "n_lines")


# --- reference SQL (DuckDB, body over the staging CTEs) -------------------------

STREAMING_SEASON_LEADERS_SQL = """
SELECT season_year, max(points) AS top_points,
       list_sort(list(DISTINCT player_id) FILTER (WHERE points = best)) AS leader_ids,
       count(*) AS n_lines
FROM (SELECT *, max(points) OVER (PARTITION BY season_year) AS best FROM stg_player_season_stats)
GROUP BY season_year
"""
