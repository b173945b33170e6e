"""Continuous document ingest keeping, per player, the rows of the newest accepted fetch.

Each micro-batch is parsed once and appended, keyed by its batch id, to four
logs: accepted fetches, their regular-season lines (with the element index),
their profiles, and the quarantine. The current raw tables are a view over the
logs: each player's greatest accepted ``fetched_at`` selects the lines and the
profile of that fetch, and re-landed copies collapse on (player, fetch time,
element index). A late, older fetch therefore changes nothing, and the cost of
a micro-batch is proportional to the batch, never to the table.

Progress lives in the query's checkpoint; a replayed batch overwrites its own
log folders, so a restart neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from peerlens.schemas import PLAYER_DOCS, RAW_PLAYERS, RAW_SEASON_STATS
from peerlens.sources import documents as D
from peerlens.streaming.common import batch_path, read_log

FETCH_LOG = T.StructType([T.StructField("player_id", T.LongType()), T.StructField("fetched_at", T.TimestampType())])
LINE_LOG = T.StructType(FETCH_LOG.fields + [T.StructField("line_no", T.IntegerType())] + RAW_SEASON_STATS.fields[1:])
PROFILE_LOG = T.StructType(FETCH_LOG.fields + RAW_PLAYERS.fields[1:])
QUARANTINE = T.StructType(PLAYER_DOCS.fields + [T.StructField("reason", T.StringType())])


def write_document_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Append one micro-batch of landed documents to the ingest logs."""
    parsed = D.parse_documents(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ok = D.accepted(parsed)
        D.rejected(parsed).write.mode("overwrite").parquet(batch_path(out_dir, "quarantine", batch_id))
        ok.select("player_id", "fetched_at").distinct().write.mode("overwrite").parquet(
            batch_path(out_dir, "fetches", batch_id))
        lines = D.explode_seasons(ok, keep=("fetched_at",), position_as="line_no")
        lines.select(*LINE_LOG.fieldNames()).write.mode("overwrite").parquet(batch_path(out_dir, "lines", batch_id))
        profiles = D.extract_profiles(ok, keep=("fetched_at",))
        profiles.select(*PROFILE_LOG.fieldNames()).write.mode("overwrite").parquet(
            batch_path(out_dir, "profiles", batch_id))
    finally:
        parsed.unpersist()


def start_document_stream(
    spark: SparkSession, source_path: str, out_dir: str, checkpoint_dir: str, available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ingesting documents landing under ``source_path`` (Parquet files)."""
    stream = spark.readStream.schema(PLAYER_DOCS).parquet(source_path)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: write_document_batch(df, bid, out_dir))
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _latest_fetches(spark: SparkSession, out_dir: str) -> DataFrame:
    return (read_log(spark, out_dir, "fetches", FETCH_LOG)
            .groupBy("player_id").agg(F.max("fetched_at").alias("fetched_at")))


def current_season_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Raw season rows of every player's newest accepted fetch."""
    lines = read_log(spark, out_dir, "lines", LINE_LOG)
    current = lines.join(_latest_fetches(spark, out_dir), ["player_id", "fetched_at"], "left_semi")
    return current.dropDuplicates(["player_id", "fetched_at", "line_no"]).select(*RAW_SEASON_STATS.fieldNames())


def current_profiles(spark: SparkSession, out_dir: str) -> DataFrame:
    """One raw profile per player: the profile of its newest accepted fetch."""
    profiles = read_log(spark, out_dir, "profiles", PROFILE_LOG)
    current = profiles.join(_latest_fetches(spark, out_dir), ["player_id", "fetched_at"], "left_semi")
    return current.dropDuplicates(["player_id", "fetched_at"]).select(*RAW_PLAYERS.fieldNames())


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_log(spark, out_dir, "quarantine", QUARANTINE)
