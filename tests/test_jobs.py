"""Jobs that store their results: separate runs, merges and the database copy."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from peerlens import entrypoints as jobs
from peerlens.plans.models import Models
from peerlens.sources.tables import Inputs


def _rows(df):
    return sorted(df.collect(), key=repr)


def test_results_of_two_runs_stay_readable(spark, data_root):
    folders = [os.path.join(data_root, scale) for scale in ("sf0.001", "sf0.01")]
    stored = [jobs.dim_players(spark, folder) for folder in folders]
    for folder, result in zip(folders, stored):
        assert result.count() == Models(Inputs(spark, folder), 1).dim_players.count()


def test_refreshed_leaderboard_holds_the_merged_careers(spark, small_dir):
    merged = jobs.upsert_player_documents(spark, small_dir).where("player_id IS NOT NULL AND games_played > 0")
    points = {r.player_id: r.points for r in merged.groupBy("player_id").agg(F.sum("points").alias("points")).collect()}
    board = jobs.refresh_after_upsert(spark, small_dir)
    assert {r.player_id for r in board.collect()} == set(points)
    single = board.groupBy("player_id").agg(F.count(F.lit(1)).alias("n"), F.max("career_points").alias("points"),
                                            F.max("seasons_played").alias("lines")).where("n = 1")
    lines = {r.player_id: r["count"] for r in merged.groupBy("player_id").count().collect()}
    plain = [r for r in single.collect() if r.lines == lines[r.player_id]]  # careers without repeated profiles or teams
    assert len(plain) > 10 and all(r.points == points[r.player_id] for r in plain)


def test_database_copy_equals_the_loaded_season_lines(spark, small_dir):
    stored = jobs.database_replace_raw_tables(spark, small_dir)
    loaded = jobs.load_player_documents(spark, small_dir)
    assert stored.rdd.getNumPartitions() > 1
    assert _rows(stored.select(loaded.columns)) == _rows(loaded)
