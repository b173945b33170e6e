"""Approximate population reports against exact brute-force answers."""

from __future__ import annotations

import bisect
import collections
import os

import pytest

from peerlens.plans import population as P
from peerlens.plans.models import Models
from peerlens.sources.tables import Inputs


@pytest.fixture(scope="module")
def m(spark, data_root):
    return Models(Inputs(spark, os.path.join(data_root, "sf0.01")), 1)


def _rank_ok(values_sorted, value, q, slack=0.01):
    """Some position of ``value`` lies within slack*n of q*n, or at the nearest whole rank.

    A rank is a whole number, so when n is small the nearest rank may be up
    to half a position from q*n; no value can do better there.
    """
    n = len(values_sorted)
    lo = bisect.bisect_left(values_sorted, value) + 1
    hi = bisect.bisect_right(values_sorted, value)
    tol = max(slack * n, 0.5)
    return lo <= hi and lo <= q * n + tol and hi >= q * n - tol


def test_career_quantiles_are_within_one_percent_of_rank(m):
    values = sorted(r.career_points for r in m.int_player_career_totals.select("career_points").collect())
    got = {r.q: r.value for r in P.approx_career_points_quantiles(m.int_player_career_totals).collect()}
    assert set(got) == set(P.CAREER_QUANTILES)
    for q, v in got.items():
        assert _rank_ok(values, v, q), q


def test_season_quantiles_are_within_one_percent_of_rank(m):
    by_season = collections.defaultdict(list)
    for r in m.stg_player_season_stats.select("season_year", "points").collect():
        by_season[r.season_year].append(r.points)
    rows = P.approx_season_points_quantiles(m.stg_player_season_stats).collect()
    assert {r.season_year for r in rows} == set(by_season)
    for r in rows:
        values = sorted(by_season[r.season_year])
        assert r.n_lines == len(values)
        assert _rank_ok(values, r.median_points, 0.5) and _rank_ok(values, r.p90_points, 0.9), r.season_year


def test_distinct_players_are_within_five_percent(m):
    players = collections.defaultdict(set)
    lines = collections.Counter()
    for r in m.stg_player_season_stats.select("team_name", "player_id").collect():
        players[r.team_name].add(r.player_id)
        lines[r.team_name] += 1
    rows = P.approx_distinct_players_by_team(m.stg_player_season_stats).collect()
    assert {r.team_name for r in rows} == set(players)
    for r in rows:
        exact = len({p for p in players[r.team_name] if p is not None})
        assert r.n_lines == lines[r.team_name]
        assert abs(r.approx_players - exact) <= 0.05 * exact, r.team_name
