"""Streaming jobs resume after a stop without losing or doubling rows."""

from __future__ import annotations

import collections
import os
from peerlens.plans.staging import stg_player_season_stats
from peerlens.streaming import careers as SC


def test_season_leaders_stream_equals_batch(spark, small_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(small_dir, "raw_season_stats.parquet"))
    source = tmp_path / "source"
    source.mkdir()
    for i, part in enumerate(raw.randomSplit([0.3, 0.3, 0.4], seed=5)):
        part.write.parquet(str(source / f"part-{i}"))
        SC.start_season_leaders_stream(spark, f"{source}/*", str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    got = {r.season_year: (r.top_points, list(r.leader_ids), r.n_lines)
           for r in SC.current_season_leaders(spark, str(tmp_path / "out")).collect()}
    expected = {r.season_year: (r.top_points, list(r.leader_ids), r.n_lines)
                for r in SC.season_leader_batch(stg_player_season_stats(raw)).collect()}
    assert got == expected
