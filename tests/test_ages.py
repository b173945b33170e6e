"""The scoring curve by age counts every line, and each player once per age."""

from __future__ import annotations

from peerlens.plans.analytics import age_scoring_curve


def test_lines_are_summed_before_players_are_counted(spark):
    lines = spark.createDataFrame(
        [(1, 2000, 10, 5), (1, 2000, 10, 5), (1, 2001, 20, 9), (2, 2001, 30, 6), (2, None, 40, 7), (3, 2001, 50, 8), (4, 2001, 60, 9)],
        "player_id long, season_year int, games_played int, points int")
    players = spark.createDataFrame([(1, "1980-05-01"), (1, "1981-01-01"), (2, "1981-02-03"), (3, None)], "player_id long, birth_date string")
    curve = age_scoring_curve(lines, players.selectExpr("player_id", "cast(birth_date as date) as birth_date"))
    assert {tuple(r) for r in curve.collect()} == {(20, 3, 2, 50, 16, 16 / 50), (21, 1, 1, 20, 9, 9 / 20)}
    # Distinct counts would hold a row for each player of each age beside the lines.
    assert "distinct" not in curve._jdf.queryExecution().analyzed().toString().lower()
