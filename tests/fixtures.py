"""Small hand-made inputs for golden tests (all names and numbers are invented)."""

from __future__ import annotations

from pyspark.sql import SparkSession

from peerlens.schemas import AWARD_WINNERS, CUP_CHAMPIONS, RAW_PLAYERS, RAW_SEASON_STATS, TEAMS

# Invented season lines: (player_id, season, team, games, goals, assists, points).
# Player 4 has no profile, player 5 has a profile but no lines, "Gone" is no team.
SEASON_LINES = [
    (1, 20002001, "Alpha", 80, 50, 70, 120),
    (2, 20002001, "Beta", 80, 60, 40, 100),
    (3, 20002001, "Gone", 16, 1, 0, 1),
    (1, 20012002, "Alpha", 80, 40, 59, 99),
    (2, 20012002, "Beta", 80, 40, 59, 99),
    (4, 20012002, "Alpha", 70, 30, 60, 90),
    (3, 20012002, "Gone", 10, None, None, None),
    (1, 20032004, "Alpha", 80, 123, 200, 323),
    (2, 20022003, "Beta", 0, 0, 0, 0),
    (3, 20022003, "Beta", None, 1, 1, 2),
    (None, 20022003, "Beta", 5, 1, 1, 2),
]

PROFILES = [
    (1, "Ada", "One", "Ada One", "C", "L", "1980-01-01", "Town", "CAN", 70, 180, None, True),
    (2, "Bo", "Two", "Bo Two", "R", "R", "1981", "Town", "DEU", 71, 181, None, False),
    (3, "Cy", "Three", "Cy Three", "D", "L", "", "Town", "SWE", 72, 182, None, False),
    (5, "Di", "Five", "Di Five", "G", "L", None, "Town", "FIN", 73, 183, None, False),
]

TEAMS_ROWS = [
    ("ALP", "Alpha", "Alpha", "Eastern", "North", "#000001", "#000002"),
    ("BET", "Beta", "Beta", "Western", "South", "#000003", "#000004"),
]

AWARDS = [
    ("Art Ross Trophy", 2001, "Player 1", "ALP", 120),
    ("Hart Trophy", 2001, "Player 1", "ALP", None),
    ("Hart Trophy", 2002, "Player 2", "BET", None),
]

CUPS = [(2001, "Alpha", True), (2002, "Beta", False), (2004, "Alpha", True)]


def raw_season_rows(lines=SEASON_LINES) -> list[tuple]:
    out = []
    for pid, season, team, gp, g, a, p in lines:
        out.append((pid, f"Player {pid}", "C", season, team, gp, g, a, p, None, 0, 0, 0, 0, 0, 10, 0.1))
    return out


def tables(spark: SparkSession, lines=SEASON_LINES) -> dict:
    return {
        "raw_season_stats": spark.createDataFrame(raw_season_rows(lines), RAW_SEASON_STATS),
        "raw_players": spark.createDataFrame(PROFILES, RAW_PLAYERS),
        "teams": spark.createDataFrame(TEAMS_ROWS, TEAMS),
        "award_winners": spark.createDataFrame(AWARDS, AWARD_WINNERS),
        "cup_champions": spark.createDataFrame(CUPS, CUP_CHAMPIONS),
    }
