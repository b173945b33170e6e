"""Runnable jobs: one function per published result, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``. Jobs
that the data contract says must store or publish their result do so under
the session's shared folder (``spark.checkpoint.dir``) and return the stored
table; the others return a lazy DataFrame. Each run writes a folder of its own,
so results of earlier runs stay readable; table names point at the latest run.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from peerlens.plans import analytics as A
from peerlens.plans import awards
from peerlens.plans import careers as careers_plan
from peerlens.plans import ingest
from peerlens.plans import learning as L
from peerlens.plans import network as N
from peerlens.plans import population as P
from peerlens.plans import quality as Q
from peerlens.plans import records, repair
from peerlens.plans import seasons as seasons_plan
from peerlens.plans import similarity
from peerlens.plans.build import run_build
from peerlens.plans.models import MODEL_LAYERS, MODEL_SORT, Models
from peerlens.session import checkpoint_root, new_run_dir
from peerlens.sources import documents as D
from peerlens.sources.sinks import publish_view, store_table, write_parquet
from peerlens.sources.tables import Inputs, table_path
from peerlens.streaming import careers as SC
from peerlens.streaming import documents as SD
from peerlens.streaming.common import table_source

# The player the dominance models are about in the bundled data set.
FOCAL_ID = 8400001


def models(spark: SparkSession, data_dir: str, focal_id: int = FOCAL_ID) -> Models:
    return Models(Inputs(spark, data_dir), focal_id)


def publish_model(spark: SparkSession, m: Models, name: str) -> DataFrame:
    """Store a table model (sorted where its readers expect it) or publish a view model."""
    kind, layer = MODEL_LAYERS[name]
    df = m.get(name)
    if kind == "table":
        return store_table(df, layer, name, new_run_dir(spark, "models"), MODEL_SORT.get(name, ()))
    return publish_view(df, name)


def _model_job(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return publish_model(spark, models(spark, data_dir), name)

    run.__name__ = name
    run.__doc__ = f"Build and publish the ``{name}`` model from the tables in ``data_dir``."
    return run


stg_players = _model_job("stg_players")
stg_player_season_stats = _model_job("stg_player_season_stats")
stg_teams = _model_job("stg_teams")
stg_award_winners = _model_job("stg_award_winners")
dim_players = _model_job("dim_players")
dim_teams = _model_job("dim_teams")
int_player_season_enriched = _model_job("int_player_season_enriched")
int_player_career_totals = _model_job("int_player_career_totals")
int_player_award_counts = _model_job("int_player_award_counts")
int_player_peer_benchmarks = _model_job("int_player_peer_benchmarks")
fct_player_season_stats = _model_job("fct_player_season_stats")
fct_player_career = _model_job("fct_player_career")
fct_player_dominance = _model_job("fct_player_dominance")
mart_greats_comparison = _model_job("mart_greats_comparison")
mart_focal_case = _model_job("mart_focal_case")


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time leaderboard without storing it: who leads, and how far behind is everyone else."""
    return models(spark, data_dir).fct_player_dominance


# --- ingest -------------------------------------------------------------------


def _parsed_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.parse_documents(Inputs(spark, data_dir).player_docs)


def load_player_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole ingest job; returns the new raw season table as written."""
    report = ingest.run_load(Inputs(spark, data_dir).player_docs, new_run_dir(spark, "load_player_documents"))
    return report.seasons


def raw_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads all landed documents and reports the rows written to each raw table."""
    return ingest.run_load_report(Inputs(spark, data_dir).player_docs, new_run_dir(spark, "raw_load_report"))


def extract_player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw profile row per accepted document row."""
    return D.extract_profiles(D.accepted(_parsed_docs(spark, data_dir)))


def quarantine_bad_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected document rows with a reason, written to the quarantine folder."""
    path = f"{new_run_dir(spark, 'quarantine_bad_documents')}/quarantine"
    return write_parquet(D.rejected(_parsed_docs(spark, data_dir)), path)


def document_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines yielded per accepted document, as written by the load job's audit."""
    report = ingest.run_load(Inputs(spark, data_dir).player_docs, new_run_dir(spark, "document_load_audit"))
    return report.audit


def latest_document_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's most recent accepted fetch."""
    return ingest.latest_documents(_parsed_docs(spark, data_dir))


def upsert_player_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed documents into the raw tables; returns the merged season table."""
    inputs = Inputs(spark, data_dir)
    _, seasons_df = ingest.run_upsert(inputs.player_docs, inputs.raw_players, inputs.raw_season_stats,
                                      new_run_dir(spark, "upsert_player_documents"))
    return seasons_df


def document_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season lines added, removed or changed by each new fetch of a player."""
    return ingest.change_log(_parsed_docs(spark, data_dir))


def daily_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: documents arrived, accepted, rejected, players and season lines."""
    return ingest.daily_summary(_parsed_docs(spark, data_dir))


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the three growing raw tables."""
    inputs = Inputs(spark, data_dir)
    return ingest.null_profile({
        "player_docs": inputs.player_docs,
        "raw_players": inputs.raw_players,
        "raw_season_stats": inputs.raw_season_stats,
    })


def load_lookup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three typed lookups as tables and report rows loaded."""
    sources = {name: (table_path(data_dir, name), "parquet") for name in ingest.LOOKUP_SCHEMAS}
    return ingest.run_load_lookups(spark, sources, new_run_dir(spark, "load_lookup_tables"))


def _local_path(uri: str) -> str:
    return uri[len("file:"):] if uri.startswith("file:") else uri


def database_replace_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the raw tables in a relational database (embedded Derby for local runs).

    Embedded Derby lives inside this JVM, so it only suits local runs; on a
    cluster call ``ingest.run_database_replace`` with the real database URL.
    """
    base = _local_path(new_run_dir(spark, "database_replace_raw_tables"))
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", f"{base}-derby.log")
    url = f"jdbc:derby:{base}/db;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    return ingest.run_database_replace(Inputs(spark, data_dir).player_docs, url, props, schema="raw")


def refresh_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed documents, then rebuild and store the all-time leaderboard from the merged tables."""
    inputs = Inputs(spark, data_dir)
    root = new_run_dir(spark, "refresh_after_upsert")
    players, seasons_df = ingest.run_upsert(inputs.player_docs, inputs.raw_players, inputs.raw_season_stats, root)
    merged = Inputs(spark, data_dir, overrides={"raw_players": players, "raw_season_stats": seasons_df})
    m = Models(merged, FOCAL_ID)
    return store_table(m.fct_player_dominance, "analytics", "refreshed_player_dominance",
                       f"{root}/warehouse", ("all_time_points_rank",))


# --- analytics ----------------------------------------------------------------

# The comparison list the registered cohort leaderboard is drawn for.
COHORT_ID = 1


def season_benchmark_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched lines joined to benchmark lines on player and season, k x k fan-out kept."""
    m = models(spark, data_dir)
    return seasons_plan.benchmark_fanout(m.int_player_season_enriched, m.int_player_peer_benchmarks)


def focal_case_all_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row dominance case for every player at once."""
    m = models(spark, data_dir)
    return careers_plan.focal_case_for_all(m.int_player_career_totals, m.points_benchmarks)


def season_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three scorers of every season, ties included."""
    return A.season_top_scorers(models(spark, data_dir).points_benchmarks)


def season_leader_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per season: its field and its scoring leaders."""
    return A.season_leader_summary(models(spark, data_dir).points_benchmarks)


def milestone_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive 100-point seasons per player."""
    return A.milestone_streaks(models(spark, data_dir).stg_player_season_stats)


def team_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring totals of every team in every season."""
    return A.team_season_totals(models(spark, data_dir).stg_player_season_stats)


def country_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career output by birth country."""
    return A.country_career_summary(models(spark, data_dir).fct_player_career)


def position_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time points ranking within each position label."""
    return A.position_leaderboard(models(spark, data_dir).int_player_career_totals)


def decade_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time ranking among players who started in the same decade."""
    return A.decade_leaderboard(models(spark, data_dir).int_player_career_totals)


def biggest_yoy_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest season-over-season rises in points, ties included."""
    return A.biggest_yoy_jumps(models(spark, data_dir).stg_player_season_stats)


def age_scoring_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring rate by age at season end."""
    m = models(spark, data_dir)
    return A.age_scoring_curve(m.stg_player_season_stats, m.stg_players)


def season_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's points in standard deviations above its season's mean."""
    return A.season_z_scores(models(spark, data_dir).stg_player_season_stats)


def career_best_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's best season line with its season rank."""
    return A.career_best_seasons(models(spark, data_dir).points_benchmarks)


def trophy_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Award winners ranked by total counted trophies."""
    return A.trophy_leaderboard(models(spark, data_dir).int_player_award_counts)


def focal_championship_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focal player's lines in seasons won with the focal player on the roster."""
    m = models(spark, data_dir)
    return A.focal_championship_seasons(m.points_benchmarks, m.inputs.cup_champions, FOCAL_ID)


def dominance_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, the share of all points taken by the best line and by the focal player."""
    return A.dominance_by_season(models(spark, data_dir).points_benchmarks, FOCAL_ID)


def rival_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focal player against the best other career, season by season."""
    m = models(spark, data_dir)
    return A.rival_head_to_head(m.points_benchmarks, FOCAL_ID,
                                A.best_rival(m.int_player_career_totals, FOCAL_ID))


def cohort_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time leaderboard of one comparison list."""
    m = models(spark, data_dir)
    return A.cohort_leaderboard(m.inputs.cohort_members, m.stg_player_season_stats, m.dim_players,
                                m.dim_teams, m.stg_award_winners, COHORT_ID)


def career_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who held the all-time points record after each season, by what lead, and where the focal player stood."""
    return records.career_record_history(models(spark, data_dir).stg_player_season_stats, FOCAL_ID)


def era_adjusted_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Careers with every season's points adjusted to a common scoring level."""
    return records.era_adjusted_careers(models(spark, data_dir).stg_player_season_stats)


def resolve_award_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each award with the player id that its winner's name stands for."""
    m = models(spark, data_dir)
    return awards.resolve_award_winners(m.stg_award_winners, m.stg_player_season_stats)


def repaired_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mends and stores the seasons, and ranks the careers built from them."""
    m = models(spark, data_dir)
    return repair.run_repaired_leaderboard(m.inputs.raw_season_stats, m.stg_award_winners, new_run_dir(spark, "repaired_leaderboard"))


def publish_player_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores one nested document per player, and points ``player_pages`` at them."""
    m = models(spark, data_dir)
    pages = repair.run_player_pages(m.inputs.raw_season_stats, m.stg_award_winners, new_run_dir(spark, "publish_player_pages"))
    return publish_view(pages, "player_pages")


# --- data quality ---------------------------------------------------------------


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 57 column checks over every model, with violation counts."""
    return Q.data_quality_report(models(spark, data_dir))


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild, store, publish and check all fifteen models; report each model's status."""
    return run_build(models(spark, data_dir), f"{new_run_dir(spark, 'build_models')}/warehouse")


def season_grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-seasons with more than one staged line."""
    return Q.season_grain_duplicates(models(spark, data_dir).stg_player_season_stats)


def orphan_season_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players with season lines but no profile."""
    m = models(spark, data_dir)
    return Q.orphan_season_rows(m.stg_player_season_stats, m.stg_players)


def unmatched_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team names on season lines missing from the team lookup."""
    m = models(spark, data_dir)
    return Q.unmatched_team_names(m.stg_player_season_stats, m.stg_teams)


def unmatched_award_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Award winner names matching no career name."""
    m = models(spark, data_dir)
    return Q.unmatched_award_winners(m.int_player_award_counts, m.int_player_career_totals)


def points_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines whose points differ from goals plus assists."""
    return Q.points_consistency_check(models(spark, data_dir).stg_player_season_stats)


def exact_duplicate_season_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw season lines loaded more than once."""
    return Q.exact_duplicate_season_rows(Inputs(spark, data_dir).raw_season_stats)


def player_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career names carried by more than one player id."""
    return Q.player_name_collisions(models(spark, data_dir).int_player_career_totals)


def award_leader_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring-title awards checked against each season's computed leader."""
    m = models(spark, data_dir)
    return Q.award_leader_consistency(m.stg_award_winners, m.points_benchmarks)


def shooting_pct_scale_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How shooting percentage arrives per season."""
    return Q.shooting_pct_scale_check(models(spark, data_dir).stg_player_season_stats)


def profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player ids on several staged profile rows, and the columns that disagree."""
    return Q.profile_conflicts(models(spark, data_dir).stg_players)


# --- streaming ------------------------------------------------------------------


def _stream_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """Checkpoint and output folder of a streaming job, one per input folder so reruns resume."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/peerlens/streams/{job}/{key}"


def stream_player_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed documents as a stream; returns the current raw season rows."""
    root = _stream_root(spark, "stream_player_documents", data_dir)
    query = SD.start_document_stream(spark, table_source(data_dir, "player_docs"), f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return SD.current_season_lines(spark, f"{root}/out")


def streaming_career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career totals kept current as raw season lines stream in."""
    root = _stream_root(spark, "streaming_career_totals", data_dir)
    m = models(spark, data_dir)
    query = SC.start_career_totals_stream(spark, table_source(data_dir, "raw_season_stats"), m.dim_players,
                                          m.dim_teams, f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return SC.read_career_totals(spark, f"{root}/out")


def streaming_season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's top score and leaders, maintained as season lines stream in."""
    root = _stream_root(spark, "streaming_season_leaders", data_dir)
    query = SC.start_season_leaders_stream(spark, table_source(data_dir, "raw_season_stats"), f"{root}/out",
                                           f"{root}/checkpoint")
    query.awaitTermination()
    return SC.current_season_leaders(spark, f"{root}/out")


# --- population, networks, learning -------------------------------------------------


def approx_career_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of career points."""
    return P.approx_career_points_quantiles(models(spark, data_dir).int_player_career_totals)


def approx_season_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line points per season."""
    return P.approx_season_points_quantiles(models(spark, data_dir).stg_player_season_stats)


def approx_distinct_players_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct players per team name."""
    return P.approx_distinct_players_by_team(models(spark, data_dir).stg_player_season_stats)


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected networks of teammates."""
    return N.teammate_components(models(spark, data_dir).stg_player_season_stats)


def teammate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct team-seasons and distinct teammates per player."""
    return N.teammate_counts(models(spark, data_dir).stg_player_season_stats)


def similar_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest careers by per-game scoring rates, for every career."""
    return similarity.similar_careers(models(spark, data_dir).int_player_career_totals)


def career_archetype_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career archetypes from the shape of season-by-season scoring."""
    return L.career_archetype_clusters(models(spark, data_dir).stg_player_season_stats)


def next_season_points_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-season points forecasts for every player-season with a following season."""
    return L.next_season_points_model(models(spark, data_dir).stg_player_season_stats)


def position_group_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position group predicted from career scoring, for every labelled player."""
    m = models(spark, data_dir)
    return L.position_group_classifier(m.int_player_career_totals, m.stg_players)
