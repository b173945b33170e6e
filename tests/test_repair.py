"""Award winners matched by name, mended seasons and what is built from them; names and numbers are invented."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import compare
from peerlens import entrypoints as E
from peerlens.plans import awards, repair
from peerlens.plans.staging import stg_award_winners, stg_player_season_stats
from peerlens.schemas import AWARD_WINNERS, RAW_SEASON_STATS


def line(player, name, season, team="Alpha", games=10, goals=1, assists=2, points=3):
    return (player, name, "C", season, team, games, goals, assists, points, None, 0, 0, 0, 0, 0, 10, 0.1)


LINES = [
    line(1, "Ada  One", 20002001, points=60), line(1, "Ada One", 20002001, "Beta", points=45), line(1, "A. One", 20012002, points=7),
    line(2, "Bo Two", 20002001, points=105), line(3, "BO TWO ", 20012002, points=9), line(3, "Bo Two", None, points=99), line(4, "Éva Fór", 20012002, None, points=9),
    line(5, None, 20012002, games=0), line(6, " ", 20022003, points=1),
]
AWARDS = [
    ("Hart Trophy", 2001, "ada one", "ALP", None), ("Hart Trophy", 2001, "ada one", "ALP", None), ("Art Ross Trophy", 2001, " Bo Two", "ALP", 105),
    ("Art Ross Trophy", 2002, "bo  two", "ALP", 9), ("Hart Trophy", 2003, "Bo Two", "ALP", None), ("Hart Trophy", None, "Bo Two", "ALP", None),
    ("Hart Trophy", 2002, "éva FÓR", "ALP", None), ("Hart Trophy", 2002, "Eva For", "ALP", None), ("Other", 2002, " ", None, None), ("Other", 2002, None, None, None),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(LINES, RAW_SEASON_STATS)


@pytest.fixture(scope="module")
def won(spark):
    return stg_award_winners(spark.createDataFrame(AWARDS, AWARD_WINNERS))


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_every_status(raw, won):
    assert found(awards.resolve_award_winners(won, stg_player_season_stats(raw))) == sorted([
        ("Hart Trophy", 2001, "ada one", 1, 1, "matched"), ("Hart Trophy", 2001, "ada one", 1, 1, "matched"),
        ("Art Ross Trophy", 2001, " Bo Two", 2, 1, "matched"), ("Art Ross Trophy", 2002, "bo  two", 3, 1, "matched"),
        ("Hart Trophy", 2003, "Bo Two", None, 2, "ambiguous"), ("Hart Trophy", None, "Bo Two", None, 2, "ambiguous"),
        ("Hart Trophy", 2002, "éva FÓR", 4, 1, "matched"), ("Hart Trophy", 2002, "Eva For", None, 0, "unmatched"),
        ("Other", 2002, " ", None, 0, "unmatched"), ("Other", 2002, None, None, 0, "unmatched")], key=repr)


@pytest.mark.parametrize("change", [lambda c: F.translate(c, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), lambda c: F.concat(F.lit(" \t"), c, F.lit("  "))])
def test_letter_case_and_outer_spaces_change_no_match(spark, small_dir, change):
    m = E.models(spark, small_dir)
    outcome = lambda won: found(awards.resolve_award_winners(won, m.stg_player_season_stats).drop("winner"))
    assert outcome(m.stg_award_winners) == outcome(m.stg_award_winners.withColumn("winner", change(F.col("winner"))))


def test_names_of_season_lines_are_compared_once(spark, raw, won):
    compared = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        compared.add(1)
        return name

    lines = stg_player_season_stats(raw)
    awards.resolve_award_winners(won, lines.withColumn("player_name", counted("player_name"))).collect()
    assert compared.value == lines.count()


def test_seasons_of_a_player_are_stored_together(spark, tmp_path):
    lines = spark.createDataFrame([line(p, "Ada One", 20002001 + 10001 * i) for p in range(5) for i in range(10)], RAW_SEASON_STATS)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        seasons = repair.run_season_repair(lines, str(tmp_path)).seasons
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert seasons.select("player_id", F.input_file_name()).distinct().count() == 5


def test_leaderboard_by_hand(spark, raw, won, tmp_path):
    board = {r.player_id: r for r in repair.run_repaired_leaderboard(raw, won, str(tmp_path / "a")).collect()}
    assert set(board) == {1, 2, 3, 4, 6}
    assert tuple(board[1])[2:] == (2001, 2002, 2, 30, 3, 6, 112, 105, 1, Decimal("3.733"), 2, 0, 1)
    assert tuple(board[3])[2:] == (2002, 2002, 1, 10, 1, 2, 9, 9, 0, Decimal("0.900"), 0, 1, 3)
    assert [board[p].all_time_points_rank for p in (1, 2, 3, 4, 6)] == [1, 2, 3, 3, 5]
    assert [r.player_id for r in spark.read.parquet(str(tmp_path / "a" / "quarantine")).collect()] == [3]


def test_repeated_raw_rows_change_nothing(raw, won, tmp_path):
    once, often = (found(repair.run_repaired_leaderboard(df, won, str(tmp_path / name))) for name, df in (("a", raw), ("b", raw.union(raw).union(raw.limit(3)))))
    assert once == often


def test_a_stored_key_is_checked(spark):
    repair.check_key(spark.createDataFrame([(1, 2001), (1, 2002)], "player_id long, season_year int"), repair.SEASON_KEY)
    for wrong in ((1, 2001), (None, 2003)):
        with pytest.raises(repair.RepeatedKey):
            repair.check_key(spark.createDataFrame([(1, 2001), wrong], "player_id long, season_year int"), repair.SEASON_KEY)


def test_pages(raw, won, tmp_path):
    pages = {r.player_id: r.asDict(recursive=True) for r in repair.run_player_pages(raw, won, str(tmp_path)).collect()}
    assert pages[1]["seasons"] == [
        {"season_year": 2001, "teams": ["Alpha", "Beta"], "games_played": 20, "goals": 2, "assists": 4, "points": 105, "points_rank": 1},
        {"season_year": 2002, "teams": ["Alpha"], "games_played": 10, "goals": 1, "assists": 2, "points": 7, "points_rank": 3}]
    assert pages[1]["awards"] == [{"award_name": "Hart Trophy", "season_year": 2001}] * 2
    assert pages[4]["seasons"][0]["teams"] == [] and pages[6]["awards"] == []
    for page in pages.values():
        assert len(page["seasons"]) == page["seasons_played"] and sum(s["points"] for s in page["seasons"]) == page["career_points"]
