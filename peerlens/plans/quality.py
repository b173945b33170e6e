"""Data-quality checks and investigations.

The column checks (not NULL, unique, accepted values) return violation counts
from one pass over each model. The investigations each answer one question the
checks raise, such as which player-seasons break the claimed grain or which
team names fall out of the team join. All of them pre-aggregate before any
join, so a hot key or a block of copies shrinks to one row per task before it
moves.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlens.functions.columns import SCORING_TITLE_AWARD
from peerlens.operators.ranking import broadcast_if_small, join_on_keys


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str  # "nn" not NULL, "uq" unique, "av" accepted values
    values: tuple[str, ...] = ()


def _checks() -> list[Check]:
    out: list[Check] = []

    def add(model, nn=(), uq=(), av=()):
        out.extend(Check(model, c, "nn") for c in nn)
        out.extend(Check(model, c, "uq") for c in uq)
        out.extend(Check(model, c, "av", tuple(v)) for c, v in av)

    conferences = ("conference", ("Eastern", "Western"))
    add("stg_players", nn=("player_id", "full_name"), uq=("player_id",))
    add("stg_player_season_stats", nn=("player_id", "season_year", "games_played"))
    add("stg_teams", nn=("team_abbr", "conference", "division"), uq=("team_abbr",), av=(conferences,))
    add("stg_award_winners", nn=("award_name", "season_year", "winner"),
        av=(("award_name", ("Art Ross Trophy", "Hart Trophy")),))
    add("dim_players", nn=("player_id", "full_name"), uq=("player_id",))
    add("dim_teams", nn=("team_abbr", "team_name", "conference", "division"), uq=("team_abbr",), av=(conferences,))
    add("int_player_season_enriched", nn=("player_id", "season_year"))
    add("int_player_career_totals", nn=("player_id", "career_games", "career_points"), uq=("player_id",))
    add("int_player_award_counts", nn=("player_name", "hart_trophies", "art_ross_trophies"), uq=("player_name",))
    add("int_player_peer_benchmarks", nn=("player_id", "season_year"))
    add("fct_player_season_stats", nn=("player_id", "season_year"))
    add("fct_player_career", nn=("player_id", "career_points", "hart_trophies", "art_ross_trophies"),
        uq=("player_id",))
    add("fct_player_dominance", nn=("player_id", "all_time_points_rank", "is_focal"), uq=("player_id",))
    add("mart_greats_comparison", nn=("player_id", "all_time_points_rank", "is_focal"), uq=("player_id",))
    add("mart_focal_case", nn=("player_id", "career_points", "career_assists", "hart_trophies",
                               "art_ross_trophies", "stanley_cups"))
    return out


# The project's 57 column checks.
CHECKS: list[Check] = _checks()


def _suspects(df: DataFrame, checks: dict[int, Check]) -> DataFrame:
    """Values that may break a check, with its number: NULLs, values outside a list, and all values that should be unique.

    Each row of the model is read once, whatever the number of checks. Rows that break none are left out by a filter of their own,
    which Spark moves below the model's joins where the checked columns come from one side.
    """
    suspects = {}
    for number, c in checks.items():
        value = F.col(c.column)
        suspects[number] = value.isNull() if c.kind == "nn" else value.isNotNull() & ~value.isin(*c.values) if c.kind == "av" else value.isNotNull()
    found = [F.when(suspect, F.struct(F.lit(number).alias("_check"), F.col(checks[number].column).cast("string").alias("_value")))
             for number, suspect in suspects.items()]
    return df.where(reduce(Column.__or__, suspects.values())).select(F.inline(F.array_compact(F.array(*found))))


def _count_failures(suspects: DataFrame, checks: dict[int, Check]) -> DataFrame:
    """Failures of each check: NULL rows, distinct unlisted values, and distinct repeated values."""
    kind_is = lambda kind: F.col("_check").isin([number for number, c in checks.items() if c.kind == kind])
    failures = F.when(kind_is("nn"), F.col("_rows")).when(kind_is("av"), 1).otherwise((F.col("_rows") > 1).cast("int"))
    counts = (suspects.groupBy("_check", "_value").agg(F.count(F.lit(1)).alias("_rows"))
              .groupBy("_check").agg(F.sum(failures).alias("_failures")))
    names = suspects.sparkSession.createDataFrame([(number, c.model, c.column, c.kind) for number, c in checks.items()],
                                                  "_check int, model string, column_name string, check_kind string")
    # No more rows than there are checks.
    return names.join(F.broadcast(counts), "_check", "left").select(
        "model", "column_name", "check_kind", F.coalesce("_failures", F.lit(0)).cast("long").alias("failures"))


def model_check_report(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Violation counts of one model's checks."""
    numbered = dict(enumerate(checks))
    return _count_failures(_suspects(df, numbered), numbered)


def data_quality_report(models) -> DataFrame:
    """All checks over all models (``models`` is a ``peerlens.plans.models.Models``), counted together."""
    numbered = dict(enumerate(CHECKS))
    parts = [_suspects(models.get(m), {i: c for i, c in numbered.items() if c.model == m}) for m in dict.fromkeys(c.model for c in CHECKS)]
    return _count_failures(reduce(DataFrame.unionByName, parts), numbered)


# --- investigations -------------------------------------------------------------


def _with_repeated_key(rows: DataFrame, *key: str) -> DataFrame:
    """Rows whose key comes more than once. Only keys are held in memory to find them, and most rows are left out by that."""
    repeated = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1).select(*key)
    return join_on_keys(rows, broadcast_if_small(repeated), key, "left_semi")


def season_grain_duplicates(stg_seasons: DataFrame) -> DataFrame:
    """Player-seasons with more than one staged line: lines, distinct teams, exact copies."""
    copies = _with_repeated_key(stg_seasons, "player_id", "season_year").groupBy(*stg_seasons.columns).agg(F.count(F.lit(1)).alias("_copies"))
    grouped = copies.groupBy("player_id", "season_year").agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.countDistinct("team_name").alias("n_teams"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("n_exact_copies"),
    )
    return grouped.where(F.col("n_rows") > 1)


def orphan_season_rows(stg_seasons: DataFrame, stg_players: DataFrame) -> DataFrame:
    """Players with staged season lines but no staged profile."""
    per_player = stg_seasons.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("points").cast("long").alias("career_points"))
    profiled = stg_players.select("player_id").distinct()
    return per_player.join(profiled, "player_id", "left_anti")


def unmatched_team_names(stg_seasons: DataFrame, stg_teams: DataFrame) -> DataFrame:
    """Team names on season lines with no exactly equal name in the team lookup (NULL included)."""
    per_name = stg_seasons.groupBy("team_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("player_id").alias("n_players"))
    known = broadcast_if_small(stg_teams.select("team_name").distinct())
    return per_name.join(known, "team_name", "left_anti")


def unmatched_award_winners(award_counts_df: DataFrame, careers: DataFrame) -> DataFrame:
    """Winner names matching no career name exactly; the NULL name is always listed."""
    names = careers.select("player_name").where(F.col("player_name").isNotNull()).distinct()
    return award_counts_df.join(names, "player_name", "left_anti").select(
        "player_name", "hart_trophies", "art_ross_trophies")


def points_consistency_check(stg_seasons: DataFrame) -> DataFrame:
    """Staged lines whose points differ from goals plus assists."""
    diff = F.col("points") - F.col("goals") - F.col("assists")
    return stg_seasons.where(diff != 0).select(
        "player_id", "season_year", "team_name", "goals", "assists", "points", diff.alias("difference"))


def exact_duplicate_season_rows(raw_seasons: DataFrame) -> DataFrame:
    """Raw lines loaded more than once, identical in every column (NULL equal to NULL)."""
    # Equal lines have equal hashes; lines that only share a hash are told apart by their columns.
    hashed = raw_seasons.withColumn("_hash", F.xxhash64(*raw_seasons.columns))
    return (_with_repeated_key(hashed, "_hash").groupBy(*raw_seasons.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def player_name_collisions(careers: DataFrame) -> DataFrame:
    """Career names carried by two or more player ids."""
    grouped = careers.where(F.col("player_name").isNotNull()).groupBy("player_name").agg(
        F.countDistinct("player_id").alias("n_players"),
        F.array_sort(F.collect_set("player_id")).alias("player_ids"),
    )
    return grouped.where(F.col("n_players") >= 2)


def award_leader_consistency(stg_awards: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Each scoring-title award against the season's computed points leader."""
    titles = stg_awards.where(F.col("award_name") == F.lit(SCORING_TITLE_AWARD)).select("season_year", "winner")
    tops = benchmarks.groupBy("season_year").agg(F.max("points").alias("season_top_points"))
    keys = broadcast_if_small(titles.distinct().select(F.col("season_year").alias("_sy"), F.col("winner").alias("_w")))
    winner_lines = benchmarks.join(
        keys, (benchmarks["season_year"] == keys["_sy"]) & (benchmarks["player_name"] == keys["_w"]))
    winner_best = winner_lines.groupBy("_sy", "_w").agg(F.max("points").alias("winner_best_points"))
    out = titles.join(tops, "season_year", "left")
    out = out.join(winner_best, (out["season_year"] == winner_best["_sy"]) & (out["winner"] == winner_best["_w"]), "left")
    consistent = F.coalesce(F.col("season_top_points") == F.col("winner_best_points"), F.lit(False))
    return out.select("season_year", "winner", "season_top_points", "winner_best_points",
                      consistent.alias("is_consistent"))


def shooting_pct_scale_check(stg_seasons: DataFrame) -> DataFrame:
    """Per season: staged shooting percentages as fractions, percentages, missing or negative."""
    pct = F.col("shooting_pct")
    return stg_seasons.groupBy("season_year").agg(
        F.count_if((pct >= 0) & (pct <= 1)).alias("n_fraction"),
        F.count_if(pct > 1).alias("n_percent"),
        F.count_if(pct.isNull()).alias("n_null"),
        F.count_if(pct < 0).alias("n_negative"),
    )


def profile_conflicts(stg_players: DataFrame) -> DataFrame:
    """Player ids on more than one staged profile row, with the columns that disagree.

    Copies are collapsed first; a column disagrees when its minimum and
    maximum differ, or when NULL and non-NULL values are mixed.
    """
    cols = stg_players.columns
    versions = stg_players.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [F.sum("_copies").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")]
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"_min{i}"), F.max(c).alias(f"_max{i}"), F.count_if(F.col(c).isNull()).alias(f"_nul{i}")]
    per_id = versions.groupBy("player_id").agg(*aggs).where(F.col("n_rows") > 1)

    def differs(i: int) -> Column:
        mixed_null = (F.col(f"_nul{i}") > 0) & F.col(f"_min{i}").isNotNull()
        return (F.col(f"_min{i}") != F.col(f"_max{i}")) | mixed_null

    names = F.array(*[F.when(differs(i), F.lit(c)) for i, c in sorted(enumerate(cols), key=lambda x: x[1])])
    return per_id.select("player_id", "n_rows", "n_versions",
                         F.filter(names, lambda x: x.isNotNull()).alias("differing_columns"))


# --- reference SQL (DuckDB, bodies over the model CTE chain) -------------------

SEASON_GRAIN_DUPLICATES_SQL = """
SELECT player_id, season_year, CAST(sum(k) AS BIGINT) AS n_rows, count(DISTINCT team_name) AS n_teams,
       CAST(sum(k) - count(*) AS BIGINT) AS n_exact_copies
FROM (SELECT *, count(*) AS k FROM stg_player_season_stats GROUP BY ALL)
GROUP BY player_id, season_year HAVING sum(k) > 1
"""

ORPHAN_SEASON_ROWS_SQL = """
SELECT player_id, count(*) AS n_rows, CAST(sum(points) AS BIGINT) AS career_points
FROM stg_player_season_stats
WHERE player_id NOT IN (SELECT player_id FROM stg_players)
GROUP BY player_id
"""

UNMATCHED_TEAM_NAMES_SQL = """
SELECT team_name, count(*) AS n_rows, count(DISTINCT player_id) AS n_players
FROM stg_player_season_stats s
WHERE NOT EXISTS (SELECT 1 FROM stg_teams t WHERE t.team_name = s.team_name)
GROUP BY team_name
"""

UNMATCHED_AWARD_WINNERS_SQL = """
SELECT player_name, hart_trophies, art_ross_trophies
FROM int_player_award_counts a
WHERE NOT EXISTS (SELECT 1 FROM int_player_career_totals c WHERE c.player_name = a.player_name)
"""

POINTS_CONSISTENCY_CHECK_SQL = """
SELECT player_id, season_year, team_name, goals, assists, points, points - goals - assists AS difference
FROM stg_player_season_stats WHERE points - goals - assists <> 0
"""

EXACT_DUPLICATE_SEASON_ROWS_SQL = """
SELECT *, count(*) AS copies FROM raw_season_stats GROUP BY ALL HAVING count(*) > 1
"""

PLAYER_NAME_COLLISIONS_SQL = """
SELECT player_name, count(DISTINCT player_id) AS n_players, list_sort(list(DISTINCT player_id)) AS player_ids
FROM int_player_career_totals WHERE player_name IS NOT NULL
GROUP BY player_name HAVING count(DISTINCT player_id) >= 2
"""

AWARD_LEADER_CONSISTENCY_SQL = """
SELECT season_year, winner, season_top_points, winner_best_points,
       coalesce(season_top_points = winner_best_points, false) AS is_consistent
FROM (
  SELECT a.season_year, a.winner,
         (SELECT max(points) FROM int_player_peer_benchmarks b WHERE b.season_year = a.season_year) AS season_top_points,
         (SELECT max(points) FROM int_player_peer_benchmarks b
          WHERE b.season_year = a.season_year AND b.player_name = a.winner) AS winner_best_points
  FROM stg_award_winners a WHERE a.award_name = 'Art Ross Trophy'
)
"""

SHOOTING_PCT_SCALE_CHECK_SQL = """
SELECT season_year,
       count(*) FILTER (WHERE shooting_pct >= 0 AND shooting_pct <= 1) AS n_fraction,
       count(*) FILTER (WHERE shooting_pct > 1) AS n_percent,
       count(*) FILTER (WHERE shooting_pct IS NULL) AS n_null,
       count(*) FILTER (WHERE shooting_pct < 0) AS n_negative
FROM stg_player_season_stats GROUP BY season_year
"""

_PROFILE_COLUMNS = ("player_id", "first_name", "last_name", "full_name", "position", "shoots_catches",
                    "birth_date", "birth_city", "birth_country", "height_inches", "weight_lbs",
                    "headshot_url", "is_active")

PROFILE_CONFLICTS_SQL = f"""
SELECT player_id, CAST(sum(k) AS BIGINT) AS n_rows, count(*) AS n_versions,
       list_filter([{", ".join(
           f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"
           for c in sorted(_PROFILE_COLUMNS))}], lambda x: x IS NOT NULL) AS differing_columns
FROM (SELECT *, count(*) AS k FROM stg_players GROUP BY ALL)
GROUP BY player_id HAVING sum(k) > 1
"""


def _check_sql(c: Check) -> str:
    head = f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, '{c.kind}' AS check_kind"
    if c.kind == "nn":
        return f"{head}, CAST(count(*) FILTER (WHERE {c.column} IS NULL) AS BIGINT) AS failures FROM {c.model}"
    if c.kind == "uq":
        return (f"{head}, CAST(count(*) AS BIGINT) AS failures FROM "
                f"(SELECT {c.column} FROM {c.model} WHERE {c.column} IS NOT NULL GROUP BY {c.column} HAVING count(*) > 1)")
    listed = ", ".join(f"'{v}'" for v in c.values)
    return (f"{head}, CAST(count(DISTINCT {c.column}) FILTER (WHERE {c.column} NOT IN ({listed})) AS BIGINT)"
            f" AS failures FROM {c.model}")


DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_check_sql(c) for c in CHECKS)
