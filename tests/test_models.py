"""Golden values of the season and career models on the hand-made fixture (focal id 1)."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from fixtures import PROFILES, SEASON_LINES, TEAMS_ROWS, tables
from peerlens.plans.models import Models
from peerlens.schemas import RAW_PLAYERS, TEAMS
from peerlens.sources.tables import Inputs


def _models(spark, lines=SEASON_LINES, focal_id=1):
    return Models(Inputs(spark, "unused", overrides=tables(spark, lines)), focal_id)


@pytest.fixture(scope="module")
def m(spark):
    return _models(spark)


def test_staging_drops_unplayed_and_keyless_lines(m):
    rows = m.stg_player_season_stats.collect()
    assert len(rows) == 8
    zero_filled = [r for r in rows if r.player_id == 3 and r.season_year == 2002]
    assert zero_filled[0].points == 0 and zero_filled[0].goals == 0


def test_season_benchmarks(m):
    got = {(r.player_id, r.season_year): r for r in m.int_player_peer_benchmarks.collect()}
    expected = {
        (1, 2001): ("1.500", 1, 0, 20), (2, 2001): ("1.250", 2, 20, None), (3, 2001): ("0.063", 3, 119, None),
        (1, 2002): ("1.238", 1, 0, 9), (2, 2002): ("1.238", 1, 0, 9), (4, 2002): ("1.286", 3, 9, None),
        (3, 2002): ("0.000", 4, 99, None), (1, 2004): ("4.038", 1, 0, None),
    }
    assert set(got) == set(expected)
    for key, (ppg, rank, behind, margin) in expected.items():
        r = got[key]
        assert (r.points_per_game, r.points_rank, r.points_behind_season_leader, r.margin_above_2nd_place) == \
            (Decimal(ppg), rank, behind, margin), key


def test_season_fact_year_over_year(m):
    got = {(r.player_id, r.season_year): r.points_yoy_delta for r in m.fct_player_season_stats.collect()}
    assert got == {(1, 2001): None, (2, 2001): None, (3, 2001): None, (1, 2002): -21, (2, 2002): -1,
                   (4, 2002): None, (3, 2002): -1, (1, 2004): 224}


def test_career_totals_and_leaderboard(m):
    got = {r.player_id: r for r in m.fct_player_dominance.collect()}
    expected = {1: (3, 240, 329, 542, "2.258", 2, 1, 0, -213), 2: (2, 160, 99, 199, "1.244", 1, 2, 343, 130),
                4: (1, 70, 60, 90, "1.286", 0, 3, 452, 239), 3: (2, 26, 0, 1, "0.038", 0, 4, 541, 328)}
    for pid, (sp, games, assists, points, ppg, hundreds, rank, behind, gap) in expected.items():
        r = got[pid]
        assert (r.seasons_played, r.career_games, r.career_assists, r.career_points, r.points_per_game,
                r.seasons_100_plus_points, r.all_time_points_rank, r.points_behind_leader,
                r.assists_only_gap) == (sp, games, assists, points, Decimal(ppg), hundreds, rank, behind, gap)
    assert [pid for pid, r in got.items() if r.is_focal] == [1]


def test_focal_case(m):
    rows = m.mart_focal_case.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.seasons_led_scoring, r.avg_margin_when_led, r.largest_margin_above_2nd,
            r.seasons_top_3_scoring, r.assists_vs_runner_up_gap, r.runner_up_career_points) == \
        (3, Decimal("14.5"), 20, 3, 130, 199)
    assert (r.hart_trophies, r.art_ross_trophies, r.stanley_cups) == (1, 1, 2)


def test_focal_without_seasons_gives_no_row(spark):
    assert _models(spark, focal_id=5).mart_focal_case.count() == 0


def test_focal_with_no_lead_has_null_margins(spark):
    r = _models(spark, focal_id=3).mart_focal_case.first()
    assert r.seasons_led_scoring == 0 and r.avg_margin_when_led is None and r.runner_up_career_points == 542


def test_split_season_counts_twice_but_fact_keeps_lines(spark):
    lines = SEASON_LINES + [(2, 20002001, "Alpha", 10, 1, 1, 2)]
    m = _models(spark, lines)
    career = m.int_player_career_totals.where("player_id = 2").first()
    assert career.seasons_played == 3
    assert m.fct_player_season_stats.where("player_id = 2 AND season_year = 2001").count() == 2


def test_labels_and_team_names(m):
    dims = {r.player_id: r for r in m.dim_players.collect()}
    assert dims[2].position_label == "R" and dims[2].birth_country_label == "DEU"
    assert dims[1].position_label == "Center" and dims[1].birth_country_label == "Canada"
    assert dims[2].birth_date is None and dims[3].birth_date is None
    assert {r.full_team_name for r in m.dim_teams.collect()} == {"Alpha Alpha", "Beta Beta"}


def test_unknown_team_and_missing_profile_keep_null_context(m):
    e = m.int_player_season_enriched
    assert e.where("team_name = 'Gone' AND conference IS NULL").count() == 2
    assert e.where("player_id = 4 AND position_label IS NULL").count() == 1


def test_results_do_not_depend_on_partitioning(spark, m):
    shuffled = tables(spark)
    shuffled["raw_season_stats"] = shuffled["raw_season_stats"].repartition(7)
    other = Models(Inputs(spark, "unused", overrides=shuffled), 1)
    cols = ["player_id", "all_time_points_rank", "points_per_game"]
    assert sorted(other.fct_player_dominance.select(cols).collect()) == sorted(m.fct_player_dominance.select(cols).collect())


def test_career_sums_equal_season_sums(m):
    season_points = m.int_player_season_enriched.agg(F.sum("points")).first()[0]
    career_points = m.int_player_career_totals.agg(F.sum("career_points")).first()[0]
    assert season_points == career_points


def _with_repeats(spark):
    """Invented repeats: one line 25 times, player 1's profile twice and once with another photo, team Alpha twice."""
    data = tables(spark, SEASON_LINES + [(1, 20002001, "Alpha", 80, 50, 70, 120)] * 24)
    profile = PROFILES[0]
    other_photo = (*profile[:11], "photo", profile[12])
    data["raw_players"] = spark.createDataFrame([*PROFILES, profile, other_photo], RAW_PLAYERS)
    data["teams"] = spark.createDataFrame([*TEAMS_ROWS, ("AL2", *TEAMS_ROWS[0][1:])], TEAMS)
    return Models(Inputs(spark, "unused", overrides=data), 1)


def test_career_sums_count_every_match_of_repeated_profiles_and_teams(spark):
    got = {(r.player_id, r.headshot_url): (r.seasons_played, r.career_games, r.career_points, r.seasons_100_plus_points)
           for r in _with_repeats(spark).int_player_career_totals.collect()}
    # Player 1 has 27 lines (25 of 120 points, 99 and 323); two team rows double them, two equal profiles double them again.
    assert got[(1, None)] == (27 * 4, 80 * 27 * 4, (25 * 120 + 99 + 323) * 4, 26 * 4)
    assert got[(1, "photo")] == (27 * 2, 80 * 27 * 2, (25 * 120 + 99 + 323) * 2, 26 * 2)
    assert got[(4, None)] == (2, 140, 180, 0)


def test_career_lines_are_summed_before_they_move(m):
    plan = m.int_player_career_totals._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")  # the join on players stands above the sums


def test_season_fact_stores_no_lines_on_its_way(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, *a: stored.append(df.columns) or df)
    fact = _models(spark).fct_player_season_stats
    assert fact.count() == 8 and stored == []
