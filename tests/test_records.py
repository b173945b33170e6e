"""Record history and era-adjusted careers against hand-worked values, a plain replay and exact fractions."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction

import pytest

import compare
from fixtures import raw_season_rows
from peerlens import entrypoints as E
from peerlens.plans import records
from peerlens.plans.staging import stg_player_season_stats
from peerlens.schemas import RAW_SEASON_STATS


def staged(spark, lines):
    """Lines of (player, season, games, points); the values are invented."""
    rows = raw_season_rows([(p, season, "Alpha", games, 0, 0, points) for p, season, games, points in lines])
    return stg_player_season_stats(spark.createDataFrame(rows, RAW_SEASON_STATS))


def history(df, focal=1):
    return {(r.season_year, r.player_id): tuple(r)[2:] for r in records.career_record_history(df, focal).collect()}


def test_record_changes_hands(spark):
    lines = [(1, 20002001, 80, 50), (2, 20002001, 80, 50), (3, 20002001, 80, 20), (1, 20012002, 40, 5), (1, 20012002, 40, 5), (3, 20022003, 80, 45), (2, 20032004, 80, 15), (1, None, 80, 500)]
    assert history(staged(spark, lines)) == {
        (2001, 1): (50, 20, 50, True), (2001, 2): (50, 20, 50, True),
        (2002, 1): (60, 50, 60, False),
        (2003, 3): (65, 60, 60, True),
        (2004, 2): (65, 60, 60, True), (2004, 3): (65, 60, 60, False)}


def test_record_without_rival_or_focal_player(spark):
    assert history(staged(spark, [(2, 20002001, 80, 0), (2, 20022003, 80, 7)])) == {(2001, 2): (0, None, None, True), (2003, 2): (7, None, None, False)}
    assert history(staged(spark, []).limit(0)) == {}


def test_totals_that_fall(spark):
    assert history(staged(spark, [(1, 20002001, 80, 9), (2, 20002001, 80, 8), (1, 20012002, 80, -5)])) == {
        (2001, 1): (9, 8, 9, True), (2002, 2): (8, 4, 4, True)}


def plain_adjusted(rows):
    """Exact fractions; ``rows`` are (player, season, games, points)."""
    season, career, adjusted = defaultdict(lambda: [0, 0]), defaultdict(int), defaultdict(Fraction)
    for _, year, games, points in rows:
        season[year][0] += points
        season[year][1] += games
    points, games = (sum(x[k] for x in season.values()) for k in (0, 1))
    for player, year, _, own in rows:
        career[player] += own
        adjusted[player] += own * Fraction(points, games) * Fraction(season[year][1], season[year][0]) if season[year][0] else 0
    tenths = {p: int(abs(x) * 10 + Fraction(1, 2)) * (1 if x >= 0 else -1) for p, x in adjusted.items()}
    rank = lambda values, p: 1 + sum(v > values[p] for v in values.values())
    return {p: (career[p], Fraction(tenths[p], 10), rank(career, p), rank(tenths, p)) for p in career}


def adjusted(df):
    return {r.player_id: (r.career_points, Fraction(r.adjusted_points), r.points_rank, r.adjusted_rank) for r in records.era_adjusted_careers(df).collect()}


@pytest.mark.parametrize("seed", range(3))
def test_adjusted_points_are_exact(spark, seed):
    rng = random.Random(seed)
    lines = [(rng.randint(1, 60), rng.choice([None, *(10001 * y + 1 for y in range(1990, 2002))]), rng.choice([1, 2, 4, 5, 8]), rng.choice([0, 1, 2, 3, 5, 8, 40])) for _ in range(250)]
    assert adjusted(staged(spark, lines)) == plain_adjusted(lines)


def test_sums_halfway_between_tenths_are_rounded_up(spark):
    # Levels are 2 and 1 points a game, and 5/4 overall; so 2 points of the first season count 2 * 5/8 = 1.25.
    lines = [(1, 20002001, 1, 2), (2, 20002001, 1, 2), (3, 20012002, 3, 3), (4, 20012002, 3, 3)]
    assert adjusted(staged(spark, lines)) == {1: (2, Fraction(13, 10), 3, 3), 2: (2, Fraction(13, 10), 3, 3), 3: (3, Fraction(38, 10), 1, 1), 4: (3, Fraction(38, 10), 1, 1)}


def test_equal_levels_change_nothing(spark):
    lines = [(p, 10001 * y + 1, 3 * p, 2 * p) for p in range(1, 9) for y in range(1990, 1999)]
    assert all(points == own for points, own, _, _ in adjusted(staged(spark, lines)).values())


def test_seasons_without_points(spark):
    assert adjusted(staged(spark, [(1, 20002001, 5, 0)])) == {1: (0, 0, 1, 1)}


def test_adjusted_careers_of_the_small_tables(spark, small_dir):
    df = E.models(spark, small_dir).stg_player_season_stats
    rows = [tuple(r) for r in df.select("player_id", "season_year", "games_played", "points").collect()]
    assert adjusted(df) == plain_adjusted(rows)
