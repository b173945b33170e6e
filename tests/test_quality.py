"""Column checks report seeded violations; the build job skips dependants of failed models."""

from __future__ import annotations

import re

from pyspark.sql.classic.dataframe import DataFrame

from fixtures import tables
from peerlens.plans.build import run_build
from peerlens.plans.models import Models
from peerlens.plans.quality import CHECKS, _suspects, data_quality_report, exact_duplicate_season_rows, season_grain_duplicates
from peerlens.plans.staging import stg_player_season_stats
from peerlens.schemas import RAW_PLAYERS, RAW_SEASON_STATS, TEAMS
from peerlens.sources.tables import Inputs


def test_there_are_57_checks():
    assert len(CHECKS) == 57
    assert {c.kind for c in CHECKS} == {"nn", "uq", "av"}


def test_clean_fixture_passes_every_check(spark):
    m = Models(Inputs(spark, "unused", overrides=tables(spark)), 1)
    failing = [r for r in data_quality_report(m).collect() if r.failures]
    assert failing == []


def test_checks_store_no_whole_rows(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, *a: stored.append(df.columns) or df)
    assert data_quality_report(Models(Inputs(spark, "unused", overrides=tables(spark)), 1)).count() == 57
    assert stored == []


def test_only_suspect_lines_are_joined(spark):
    m = Models(Inputs(spark, "unused", overrides=tables(spark)), 1)
    for name in ("int_player_season_enriched", "int_player_peer_benchmarks", "fct_player_season_stats"):
        checks = {i: c for i, c in enumerate(CHECKS) if c.model == name}
        plan = _suspects(m.get(name), checks)._jdf.queryExecution().optimizedPlan().toString()
        assert re.search(r"Join(?s:.*)Filter .*\bisnull\(", plan)


def test_seeded_violations_are_reported(spark):
    t = tables(spark)
    # Invented dirty rows: a repeated id with a NULL name, and an unknown conference.
    t["raw_players"] = t["raw_players"].unionByName(
        spark.createDataFrame([(1, None, None, None, "C", "L", None, None, "CAN", 70, 180, None, True)], RAW_PLAYERS))
    t["teams"] = t["teams"].unionByName(
        spark.createDataFrame([("NOR", "North", "North", "Northern", "Top", "#000005", "#000006")], TEAMS))
    m = Models(Inputs(spark, "unused", overrides=t), 1)
    report = {(r.model, r.column_name, r.check_kind): r.failures for r in data_quality_report(m).collect()}
    assert report[("stg_players", "player_id", "uq")] == 1
    assert report[("stg_players", "full_name", "nn")] == 1
    assert report[("stg_teams", "conference", "av")] == 1


def test_build_skips_dependants_of_a_failed_model(spark, tmp_path):
    t = tables(spark)
    t["teams"] = t["teams"].unionByName(
        spark.createDataFrame([("NOR", "North", "North", "Northern", "Top", "#000005", "#000006")], TEAMS))
    m = Models(Inputs(spark, "unused", overrides=t), 1)
    status = {r.model: (r.status, r.row_count) for r in run_build(m, str(tmp_path / "wh")).collect()}
    assert status["stg_teams"] == ("built", 3)
    assert status["dim_teams"][0] == "skipped" and status["dim_teams"][1] is None
    assert status["int_player_season_enriched"][0] == "skipped"
    assert status["int_player_award_counts"][0] == "built"
    assert status["dim_players"] == ("built", 4)


def _lines(spark, keys):
    # Invented lines: (player, season, team).
    return spark.createDataFrame([(p, None, "C", s, t, 1, 0, 0, 0, None, 0, 0, 0, 0, 0, 0, None) for p, s, t in keys], RAW_SEASON_STATS)


def _groups_only_repeats(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return 0 <= plan.index("Aggregate") < plan.find("LeftSemi")


def test_only_lines_with_a_repeated_hash_are_grouped_whole(spark):
    found = exact_duplicate_season_rows(_lines(spark, [(1, 20002001, "A"), (1, 20002001, "A"), (1, 20002001, None), (None, None, "B"), (None, None, "B"), (None, None, "B")]))
    assert {(r.player_id, r.season, r.team_name): r.copies for r in found.collect()} == {(1, 20002001, "A"): 2, (None, None, "B"): 3}
    assert _groups_only_repeats(found)


def test_only_repeated_player_seasons_are_grouped_whole(spark):
    lines = _lines(spark, [(1, 20002001, "A"), (1, 20002001, "A"), (1, 20002001, None), (1, 20012002, "A"), (2, None, "B"), (2, None, "C"), (3, None, "B")])
    found = season_grain_duplicates(stg_player_season_stats(lines))
    assert {tuple(r) for r in found.collect()} == {(1, 2001, 3, 1, 1), (2, None, 2, 2, 0)}
    assert _groups_only_repeats(found)
