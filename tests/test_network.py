"""Teammate networks: components and counts on small invented rosters."""

from __future__ import annotations

from pyspark.sql.classic.dataframe import DataFrame

from peerlens.operators.graph import large_group_components, membership_components
from peerlens.schemas import RAW_SEASON_STATS
from peerlens.plans.staging import stg_player_season_stats

# Invented memberships: (player, season, team).
LINES = [
    (1, 20002001, "A"), (2, 20002001, "A"), (2, 20012002, "B"), (3, 20012002, "B"),
    (4, 20002001, "C"), (5, 20002001, "C"), (5, 20002001, "C"),
    (6, 20002001, "a"), (7, None, "A"), (8, 20002001, None),
]


def _staged(spark):
    rows = [(p, "x", "C", s, t, 1, 0, 0, 0, None, 0, 0, 0, 0, 0, 0, None) for p, s, t in LINES]
    return stg_player_season_stats(spark.createDataFrame(rows, RAW_SEASON_STATS))


def _brute_force(lines):
    """Distinct team-seasons and distinct teammates per player, by plain set unions."""
    rosters, groups = {}, {}
    for p, s, t in lines:
        if s is None or t is None:
            continue
        rosters.setdefault((s, t), set()).add(p)
        groups.setdefault(p, set()).add((s, t))
    return {p: (len(g), len(set().union(*(rosters[k] for k in g)) - {p})) for p, g in groups.items()}


def test_a_long_chain_of_rosters_is_one_component_in_few_rounds(spark, monkeypatch):
    # Invented chain: player n shares one team-season with player n + 1.
    lines = [(p, k, "CHAIN") for k in range(1500) for p in (k + 1, k + 2)]
    rounds = []
    kept = DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, *a: rounds.append(1) or kept(df, *a))
    edges = spark.createDataFrame(lines, "player_id long, season long, team string")
    got = membership_components(edges, "player_id", ["season", "team"]).collect()
    assert len(got) == 1501 and {r.component_id for r in got} == {1}
    assert len(rounds) < 30


def test_rounds_work_on_no_more_members_than_groups(spark, monkeypatch):
    # Invented rosters: 300 players in three teams, two of which share a player.
    lines = [(p, 1, "ABC"[p % 3]) for p in range(300)] + [(1, 1, "C")]
    labels = []
    kept = DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, *a: ("label" in df.columns and labels.append(df.count())) or kept(df, *a))
    got = large_group_components(spark.createDataFrame(lines, "player_id long, season long, team string"), "player_id", ["season", "team"]).collect()
    assert {r.player_id: r.component_id for r in got} == {p: (0, 1, 1)[p % 3] for p in range(300)}
    assert labels and max(labels) <= 3
