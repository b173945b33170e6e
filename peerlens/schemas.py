"""Declared types of every input: raw tables, lookups and player documents.

Nothing is inferred: each reader casts to these types, and the document parser
rejects a payload whose JSON types differ from them.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STRING, INT, LONG, DOUBLE, BOOL = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TIMESTAMP = T.TimestampType()

PLAYER_DOCS = _struct(("player_id", LONG), ("payload", STRING), ("fetched_at", TIMESTAMP))

RAW_PLAYERS = _struct(
    ("player_id", LONG), ("first_name", STRING), ("last_name", STRING), ("full_name", STRING),
    ("position", STRING), ("shoots_catches", STRING), ("birth_date", STRING), ("birth_city", STRING),
    ("birth_country", STRING), ("height_inches", INT), ("weight_lbs", INT), ("headshot_url", STRING),
    ("is_active", BOOL),
)

RAW_SEASON_STATS = _struct(
    ("player_id", LONG), ("player_name", STRING), ("position", STRING), ("season", LONG),
    ("team_name", STRING), ("games_played", INT), ("goals", INT), ("assists", INT), ("points", INT),
    ("plus_minus", INT), ("penalty_minutes", INT), ("power_play_goals", INT),
    ("power_play_points", INT), ("short_handed_goals", INT), ("game_winning_goals", INT),
    ("shots", INT), ("shooting_pct", DOUBLE),
)

TEAMS = _struct(
    ("team_abbr", STRING), ("team_name", STRING), ("city", STRING), ("conference", STRING),
    ("division", STRING), ("primary_color", STRING), ("secondary_color", STRING),
)

AWARD_WINNERS = _struct(
    ("award_name", STRING), ("season_year", INT), ("winner", STRING), ("team", STRING),
    ("points_that_season", INT),
)

CUP_CHAMPIONS = _struct(("season_year", INT), ("champion", STRING), ("focal_on_roster", BOOL))

COHORT_MEMBERS = _struct(
    ("cohort_id", LONG), ("cohort_name", STRING), ("player_id", LONG), ("added_at", TIMESTAMP),
)

INPUT_TABLES: dict[str, T.StructType] = {
    "player_docs": PLAYER_DOCS,
    "raw_players": RAW_PLAYERS,
    "raw_season_stats": RAW_SEASON_STATS,
    "teams": TEAMS,
    "award_winners": AWARD_WINNERS,
    "cup_champions": CUP_CHAMPIONS,
    "cohort_members": COHORT_MEMBERS,
}

# --- player document -------------------------------------------------------

_DEFAULT_WRAPPER = _struct(("default", STRING))

SEASON_TOTAL_ELEMENT = _struct(
    ("gameTypeId", INT), ("leagueAbbrev", STRING), ("season", LONG), ("teamName", _DEFAULT_WRAPPER),
    ("gamesPlayed", INT), ("goals", INT), ("assists", INT), ("points", INT), ("plusMinus", INT),
    ("pim", INT), ("powerPlayGoals", INT), ("powerPlayPoints", INT), ("shorthandedGoals", INT),
    ("gameWinningGoals", INT), ("shots", INT), ("shootingPctg", DOUBLE),
)

CORRUPT_FIELD = "_corrupt_payload"
END_FIELD = "_endOfDocument"

PLAYER_DOCUMENT = _struct(
    ("firstName", _DEFAULT_WRAPPER), ("lastName", _DEFAULT_WRAPPER), ("position", STRING),
    ("shootsCatches", STRING), ("birthDate", STRING), ("birthCity", _DEFAULT_WRAPPER),
    ("birthCountry", STRING), ("heightInInches", INT), ("weightInPounds", INT), ("headshot", STRING),
    ("isActive", BOOL), ("seasonTotals", T.ArrayType(SEASON_TOTAL_ELEMENT, True)),
    (END_FIELD, BOOL),
)

# A document as it is parsed: in a list, followed by an element that marks its end.
WRAPPED_DOCUMENT = _struct(("documents", T.ArrayType(PLAYER_DOCUMENT, True)), (CORRUPT_FIELD, STRING))

# String-typed document fields; a JSON number, object or array in one of them
# is a type error even though Spark's JSON reader would render it as text.
DOCUMENT_STRING_FIELDS = ("position", "shootsCatches", "birthDate", "birthCountry", "headshot")
DOCUMENT_WRAPPED_FIELDS = ("firstName", "lastName", "birthCity")
ELEMENT_STRING_FIELDS = ("leagueAbbrev",)
ELEMENT_WRAPPED_FIELDS = ("teamName",)
