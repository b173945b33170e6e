"""Per-season dominance shares and the head-to-head, against golden values and their SQL."""

from __future__ import annotations

import pytest

import compare
from fixtures import tables
from peerlens.plans import analytics as A
from peerlens.plans.models import Models
from peerlens.sources.tables import Inputs


@pytest.fixture(scope="module")
def m(spark):
    return Models(Inputs(spark, "unused", overrides=tables(spark)), 1)


def test_shares_on_the_fixture(m):
    got = {r.season_year: r for r in A.dominance_by_season(m.int_player_peer_benchmarks, 1).collect()}
    lines = {}
    for r in m.int_player_peer_benchmarks.collect():
        lines.setdefault(r.season_year, []).append(r)
    assert set(got) == set(lines)
    for year, rows in lines.items():
        total = sum(r.points for r in rows)
        mine = [r for r in rows if r.player_id == 1]
        row = got[year]
        assert row.season_points == total and row.top_line_points == max(r.points for r in rows)
        assert row.top_line_share == (max(r.points for r in rows) / total if total else None)
        assert row.focal_points == (sum(r.points for r in mine) if mine else None)
        assert row.focal_best_rank == (min(r.points_rank for r in mine) if mine else None)


def test_head_to_head_on_the_fixture(m):
    rival = A.best_rival(m.int_player_career_totals, 1)
    got = {r.season_year: r for r in A.rival_head_to_head(m.int_player_peer_benchmarks, 1, rival).collect()}
    both = [r for r in m.int_player_peer_benchmarks.collect() if r.player_id in (1, rival)]
    assert set(got) == {r.season_year for r in both}
    for year, row in got.items():
        mine = [r.points for r in both if r.season_year == year and r.player_id == 1]
        theirs = [r.points for r in both if r.season_year == year and r.player_id == rival]
        assert row.player_points == (sum(mine) if mine else None)
        assert row.rival_points == (sum(theirs) if theirs else None)
        expected_gap = sum(mine) - sum(theirs) if mine and theirs else None
        assert row.points_gap == expected_gap
