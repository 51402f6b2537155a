"""Runnable jobs: each takes a session and the folder of landed tables.

A job opens the warehouse over ``root`` (every table is read from there and
rebuilt from raw), applies one operator and returns its DataFrame without
collecting it. Parameters have the defaults a weekly report uses.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parline.operators import adjusted, fields, forecast, golfers, standings
from parline.operators import health as H
from parline.operators import ingest as I
from parline.operators import model as M
from parline.operators import quality as Q
from parline.operators import reports as R
from parline.operators import schedules as S
from parline import session
from parline.functions import sql as sqlf
from parline.plans import weekly
from parline.operators.quarantine import version_changes
from parline.plans.warehouse import Warehouse, landed_state
from parline.sources import dashboard, exports, published, versions
from parline.sources.tables import LandedTables, table_path
from parline.streaming import ingest as stream_ingest
from parline.streaming import logs, outcomes


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse.open(spark, root)


# ------------------------------------------------------------------ model


def checkpoint_state_batch(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).checkpoint_state


def completed_results(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).completed_results


def completed_league_events(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).completed_league_events


def league_player_results(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).league_player_results


def event_meta(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).event_meta


# ---------------------------------------------------------------- reports


def player_season_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.player_season_summary(_wh(spark, root).player_results)


def season_leaders(spark: SparkSession, root: str, season: str = "2026", k: int = 15) -> DataFrame:
    return R.season_leaders(R.player_season_summary(_wh(spark, root).player_results), season, k)


def best_seasons(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    return R.best_seasons(R.player_season_summary(_wh(spark, root).player_results), k)


def career_summary(spark: SparkSession, root: str, seasons: Iterable[str] | None = None) -> DataFrame:
    return R.career_summary(_wh(spark, root).player_results, seasons)


def metric_leaders(
    spark: SparkSession, root: str, metric: str = "wins", k: int = 10, min_starts: int = 25,
    seasons: Iterable[str] | None = None,
) -> DataFrame:
    return R.metric_leaders(R.career_summary(_wh(spark, root).player_results, seasons), metric, k, min_starts)


def standings_page(
    spark: SparkSession, root: str, org_id: str = "1", seasons: Iterable[str] | None = None,
    sort: str = "wins", descending: bool = True, page: int = 1, size: int = 8,
) -> DataFrame:
    career = R.career_summary(_wh(spark, root).player_results, seasons)
    return R.standings_page(career, org_id, sort, descending, page, size)


def latest_winners(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return R.latest_winners(_wh(spark, root).player_results, k)


def lowest_winning_scores(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    return R.lowest_winning_scores(_wh(spark, root).player_results, k)


def available_seasons(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return R.available_seasons(w.player_results, w.team_results)


def player_seasons(spark: SparkSession, root: str) -> DataFrame:
    return R.player_seasons(_wh(spark, root).player_results)


def event_catalog(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return R.event_catalog(w.player_results, w.team_results)


def recent_events(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    w = _wh(spark, root)
    return R.recent_events(R.event_catalog(w.player_results, w.team_results), k)


def overview_metrics(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    pr, tr = w.player_results, w.team_results
    return R.overview_metrics(pr, tr, R.event_catalog(pr, tr))


def event_winners(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return R.event_winners(w.player_results, w.team_results)


def team_winners(spark: SparkSession, root: str) -> DataFrame:
    return R.team_winners(_wh(spark, root).team_results)


def results_with_country(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return R.results_with_country(w.player_results, w.league_countries, w.player_directory)


def wins_by_country(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    w = _wh(spark, root)
    lookup = R.country_lookup(w.league_countries, w.player_directory)
    rows = w.player_results.join(lookup, "player_id", "left")
    return R.wins_by_country(rows, k)


def finish_trend(spark: SparkSession, root: str) -> DataFrame:
    return R.finish_trend(_wh(spark, root).player_results)


def event_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return R.event_leaderboard(w.player_results, w.round_results)


def player_history(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return R.player_history(w.player_results, w.round_results)


def sort_results(spark: SparkSession, root: str, sort: str = "score_to_par", descending: bool = False) -> DataFrame:
    w = _wh(spark, root)
    return R.sort_results(R.event_leaderboard(w.player_results, w.round_results), sort, descending)


def team_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return R.team_leaderboard(_wh(spark, root).team_results)


def select_results(
    spark: SparkSession, root: str, org_id: str = "1", seasons: Iterable[str] | None = None,
    player_id: str | None = None, tournament_id: str | None = None,
) -> DataFrame:
    return R.select_results(_wh(spark, root).player_results, org_id, seasons, player_id, tournament_id)


def search_results(spark: SparkSession, root: str, term: str = "son") -> DataFrame:
    w = _wh(spark, root)
    return R.search_results(w.player_results, w.team_results, term)


def player_identities(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return R.player_identities(w.primary_player_results, w.team_results)


def tournament_identities(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return R.tournament_identities(w.primary_player_results, w.team_results)


def country_codes(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    ids = R.player_identities(w.primary_player_results, w.team_results)
    return R.country_codes(w.player_directory, ids, w.league_countries)


def missing_assets(spark: SparkSession, root: str) -> DataFrame:
    """IDs that still need an image, by the image cache's log."""
    w = _wh(spark, root)
    ids = R.player_identities(w.primary_player_results, w.team_results)
    tours = R.tournament_identities(w.primary_player_results, w.team_results)
    return R.missing_assets(ids, tours, w.tables["asset_manifest"])


def lowest_rounds(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    w = _wh(spark, root)
    return R.lowest_rounds(w.round_results, w.player_results, k)


def player_scoring(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return R.player_scoring(w.player_results, w.round_results)


def player_cards(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return R.player_cards(w.player_results, w.round_results)


def course_difficulty(spark: SparkSession, root: str, min_rounds: int = 50) -> DataFrame:
    return R.course_difficulty(_wh(spark, root).round_results, min_rounds)


def round_profile(spark: SparkSession, root: str) -> DataFrame:
    return R.round_profile(_wh(spark, root).round_results)


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    return R.score_distribution(_wh(spark, root).round_results)


def outcome_mix(spark: SparkSession, root: str) -> DataFrame:
    return R.outcome_mix(_wh(spark, root).player_results)


def season_timeline(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return R.season_timeline(w.player_results, w.event_meta)


def event_header(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return R.event_header(w.player_results, w.event_meta)


def tournament_summary(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return R.tournament_summary(w.player_results, w.team_results, w.round_results, w.event_meta)


DEFAULT_AS_OF = dt.date(2026, 11, 30)


# ---------------------------------------------------------------- quality


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).quality_gate()


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).constraint_violations()


def quality_profile(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return Q.quality_profile(w.player_results, w.tables["result_rows"], w.excluded_raw_rows, w.checkpoint_state)


# ----------------------------------------------------------------- health


def excluded_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).excluded_raw_rows


def checkpoint_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return H.checkpoint_reconciliation(w.checkpoint_state, w.player_results, w.team_results)


def scheduled_events(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).scheduled_events


def schedule_coverage(spark: SparkSession, root: str, today: dt.date = DEFAULT_AS_OF) -> DataFrame:
    w = _wh(spark, root)
    return H.schedule_coverage(w.scheduled_events, w.checkpoint_state, today)


def coverage_summary(spark: SparkSession, root: str, today: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return H.coverage_summary(schedule_coverage(spark, root, today))


def next_events(spark: SparkSession, root: str, today: dt.date = DEFAULT_AS_OF, k: int = 4) -> DataFrame:
    return H.next_events(schedule_coverage(spark, root, today), k)


def ingestion_runs(spark: SparkSession, root: str) -> DataFrame:
    return H.ingestion_runs(_wh(spark, root).tables["result_rows"])


def schedule_freshness(spark: SparkSession, root: str) -> DataFrame:
    return H.schedule_freshness(_wh(spark, root).tables["schedule_fetches"])


def dataset_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return H.dataset_fingerprint(w.player_results, w.team_results, w.tables["schedule_fetches"])


def warehouse_inventory(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return H.warehouse_inventory(
        w.tables["result_rows"], w.checkpoint_state, w.completed_results, w.player_results, w.team_results,
        w.round_results, w.excluded_raw_rows, w.scheduled_events, w.completed_league_events, w.player_directory,
    )


# -------------------------------------------------------------- schedules


def validate_schedules(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).schedule_verdicts.select(*S_VERDICT_COLUMNS)


def eligible_events(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return S.eligible_events(_wh(spark, root).scheduled_events, as_of)


def pending_events(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, retry_failed: bool = False,
    limit: int | None = None,
) -> DataFrame:
    w = _wh(spark, root)
    return S.pending_events(S.eligible_events(w.scheduled_events, as_of), w.checkpoint_state, retry_failed, limit)


S_VERDICT_COLUMNS = ["source", "response_id", "org_id", "season_year", "fetched_at", "rule", "events"]


# ----------------------------------------------------------------- ingest


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).responses.select(*I.RESPONSE_COLUMNS)


def triage_responses(spark: SparkSession, root: str, max_requests: int = 10) -> DataFrame:
    return _wh(spark, root).triaged(max_requests).select("response_id", "run_id", "feed", "n", "verdict")


def validate_leaderboards(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).leaderboard_verdicts.select("response_id", "rule", "entries", "official")


def validate_league_events(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).league_verdicts.select(*I.LEAGUE_VERDICT_COLUMNS)


def event_outcomes(spark: SparkSession, root: str, max_requests: int = 10) -> DataFrame:
    return _wh(spark, root).event_outcomes(max_requests).select(*I.OUTCOME_COLUMNS)


def split_leaderboards(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return I.split_leaderboards(w.responses, w.event_outcomes(), w.scheduled_events_json).select(*I.SPLIT_COLUMNS)


def league_event_ids(spark: SparkSession, root: str) -> DataFrame:
    return I.league_event_ids(_wh(spark, root).responses).select(
        "response_id", "league", "season_year", "item_no", "event_id"
    )


# -------------------------------------------------------------- streaming


def checkpoint_state(spark: SparkSession, root: str) -> DataFrame:
    """Primary load state maintained from the checkpoint log read as a stream."""
    out = session.new_run_dir(spark, "checkpoint_state")
    return logs.checkpoint_state_stream(spark, table_path(root, "event_checkpoints"), out)


def league_checkpoint_state(spark: SparkSession, root: str) -> DataFrame:
    out = session.new_run_dir(spark, "league_checkpoint_state")
    return logs.league_checkpoint_state_stream(spark, table_path(root, "league_checkpoints"), out)


def run_outcome_totals(spark: SparkSession, root: str, max_requests: int = 10) -> DataFrame:
    """Outcome totals per run, maintained from the response log as a stream."""
    out = session.new_run_dir(spark, "run_outcome_totals")
    scheduled = _wh(spark, root).scheduled_events
    return outcomes.run_outcome_totals_stream(spark, table_path(root, "landed_responses"), scheduled, out, max_requests)


# ------------------------------------------------------- publish and read


def publish(spark: SparkSession, root: str, store: str | None = None) -> published.PublishResult:
    """Rebuild, check and publish every analytics table under ``store``."""
    store = store or session.new_run_dir(spark, "analytics")
    return published.publish_analytics(_wh(spark, root), store)


def publish_player_results(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and check all analytics tables as one new version; the version
    becomes current only when every check is zero. Returns the player results
    as written."""
    return publish(spark, root).tables["player_results"]


def publish_team_results(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, root).tables["team_results"]


def publish_round_results(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, root).tables["round_results"]


def publish_player_directory(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, root).tables["player_directory"]


def publish_league_countries(spark: SparkSession, root: str) -> DataFrame:
    return publish(spark, root).tables["league_countries"]


def read_published(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publish into ``store`` (a fresh one by default), then read every table
    back from the one current version. One row per table with its row count,
    the version and whether a version is current; when the gate blocked the
    rebuild nothing is current and the tables read as empty."""
    result = publish(spark, root, store)
    store_root = result.path.rsplit("/versions/", 1)[0]
    tables = published.read_published(spark, store_root)
    current = published.current_version(spark, store_root)
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows",
            F.lit(current).cast("string").alias("version"),
            F.lit(", ".join(sorted(result.failing)) or None).cast("string").alias("blocked_by"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_sql_views(spark: SparkSession, root: str, season: str = "2026", k: int = 15) -> DataFrame:
    """Register the parsing functions and the analytics tables for ad-hoc SQL,
    then run the season-leaders statement against the views."""
    w = _wh(spark, root)
    sqlf.register_sql(spark, {
        "player_results": w.player_results, "team_results": w.team_results,
        "round_results": w.round_results, "event_meta": w.event_meta,
        "player_directory": w.player_directory, "league_countries": w.league_countries,
        "completed_results": w.completed_results, "checkpoint_state": w.checkpoint_state,
    })
    return spark.sql(sqlf.SEASON_LEADERS_VIEW_SQL, args={"season": season, "k": int(k)})


# ---------------------------------------------------------------- exports


def _lookup(w: Warehouse) -> DataFrame:
    return R.country_lookup(w.league_countries, w.player_directory).select("player_id", "country")


def export_standings_csv(
    spark: SparkSession, root: str, org_id: str = "1", seasons: Iterable[str] | None = None,
    out: str | None = None, single_file: bool = False,
) -> DataFrame:
    w = _wh(spark, root)
    rows = R.standings_export_rows(w.player_results, _lookup(w), org_id, seasons)
    path = exports.export_csv(rows, out or session.new_run_dir(spark, "standings_csv"), single_file)
    return exports.read_csv(spark, path, R.STANDINGS_EXPORT_COLUMNS)


def latest_event_key(w: Warehouse, org_id: str = "1") -> dict:
    """The latest event of a tour's newest season (a lookup of one row)."""
    events = R.event_catalog(w.player_results, w.team_results).filter(F.col("org_id") == org_id)
    order = [F.desc("season_year"), F.col("event_end_date").desc_nulls_last(), "tournament_name", "tournament_id"]
    row = events.orderBy(*order).first()
    return {c: row[c] if row else None for c in ("org_id", "season_year", "tournament_id")}


def export_event_csv(
    spark: SparkSession, root: str, org_id: str = "1", season_year: str | None = None,
    tournament_id: str | None = None, out: str | None = None, single_file: bool = False,
) -> DataFrame:
    """One event's leaderboard as CSV; without an event, the tour's latest."""
    w = _wh(spark, root)
    key = (
        {"org_id": org_id, "season_year": season_year, "tournament_id": tournament_id}
        if tournament_id is not None else latest_event_key(w, org_id)
    )
    rows = R.event_export_rows(w.player_results, w.team_results, _lookup(w), key)
    path = exports.export_csv(rows, out or session.new_run_dir(spark, "event_csv"), single_file)
    return exports.read_csv(spark, path, R.EVENT_EXPORT_COLUMNS)


def export_history_csv(
    spark: SparkSession, root: str, org_id: str = "1", player_id: str | None = None,
    out: str | None = None, single_file: bool = False,
) -> DataFrame:
    """One player's history as CSV; without a player, the best-placed one of
    the first event of the tour's newest season."""
    w = _wh(spark, root)
    if player_id is None:
        order = [F.desc("season_year"), F.col("event_end_date").asc_nulls_last(), "tournament_id", F.col("finish_rank").asc_nulls_last(), "player_name", "player_id"]
        first = w.player_results.filter(F.col("org_id") == org_id).orderBy(*order).first()
        player_id = first["player_id"] if first else None
    rows = R.history_export_rows(w.player_results, org_id, player_id)
    path = exports.export_csv(rows, out or session.new_run_dir(spark, "history_csv"), single_file)
    return exports.read_csv(spark, path, R.HISTORY_EXPORT_COLUMNS)


def export_results_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    pr = _wh(spark, root).player_results
    path = exports.export_json(pr, out or session.new_run_dir(spark, "results_json"))
    schema = published.PUBLISHED["player_results"][0]
    return exports.read_json(spark, path, schema).select(*schema.names)


# ------------------------------------------------------------ weekly loads


def ingest_primary_week(spark: SparkSession, root: str, store: str | None = None, max_requests: int = 10) -> DataFrame:
    """Weekly primary load of the landed responses into a raw store."""
    store = store or session.new_run_dir(spark, "store")
    return weekly.ingest_primary(spark, root, store, max_requests=max_requests)


def backfill_primary_season(
    spark: SparkSession, root: str, org_id: str = "1", season_year: str = "2026",
    as_of: dt.date = DEFAULT_AS_OF, limit: int | None = None, retry_failed: bool = False,
    max_requests: int = 60, store: str | None = None,
) -> DataFrame:
    """Manual backfill of one tour and season with a larger request cap."""
    store = store or session.new_run_dir(spark, "store")
    return weekly.ingest_primary(
        spark, root, store, max_requests=max_requests, as_of=as_of, retry_failed=retry_failed,
        limit=limit, org_id=org_id, season_year=season_year, manual=True,
    )


def ingest_league_week(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    store = store or session.new_run_dir(spark, "store")
    return weekly.ingest_league(spark, root, store)


def retry_league_events(
    spark: SparkSession, root: str, leagues: tuple[str, ...] = ("eur", "liv", "ntw", "champions-tour"),
    seasons: tuple[str, ...] = ("2026",), limit: int | None = None, store: str | None = None,
) -> DataFrame:
    """Manual backfill of secondary leagues and seasons that tries failed events again."""
    store = store or session.new_run_dir(spark, "store")
    return weekly.ingest_league(spark, root, store, leagues=leagues, seasons=seasons, limit=limit, manual=True)


def load_directory_snapshot(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    store = store or session.new_run_dir(spark, "store")
    players, _ = weekly.load_directory_snapshot(spark, root, store)
    return players


def refresh_schedule_cache(spark: SparkSession, root: str, refresh: bool = False, store: str | None = None) -> DataFrame:
    store = store or session.new_run_dir(spark, "store")
    return weekly.refresh_schedule_cache(spark, root, store, refresh)


def weekly_run(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    store = store or session.new_run_dir(spark, "store")
    return weekly.weekly_run(spark, root, store)


def incremental_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load new landed responses of both feeds from the response log stream."""
    store = store or session.new_run_dir(spark, "store")
    return stream_ingest.incremental_ingest(spark, root, store)


def player_form(spark: SparkSession, root: str, starts: int = 5) -> DataFrame:
    """Recent form per tour and player over the last ranked starts."""
    return R.player_form(_wh(spark, root).player_results, starts)


# ------------------------------------------------------------- comparisons


def course_history(spark: SparkSession, root: str) -> DataFrame:
    """How each course played in each season."""
    w = _wh(spark, root)
    return fields.course_history(w.player_results, w.round_results)


def field_strength(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Share of each event's field that stood among the tour's best before it."""
    return fields.field_strength(_wh(spark, root).player_results, k)


def adjusted_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Scoring averages adjusted for course, day and field."""
    return adjusted.adjusted_scoring(_wh(spark, root).round_results)


def player_links(spark: SparkSession, root: str) -> DataFrame:
    """The same golfer's player IDs in both feeds."""
    w = _wh(spark, root)
    return golfers.player_links(w.player_results, R.country_lookup(w.league_countries, w.player_directory))


def cross_tour_careers(spark: SparkSession, root: str) -> DataFrame:
    """Career totals per golfer over all tours of both feeds."""
    return golfers.cross_tour_careers(_wh(spark, root).player_results, player_links(spark, root))


def round_standings(spark: SparkSession, root: str) -> DataFrame:
    """Standings of every primary event after each round."""
    w = _wh(spark, root)
    return standings.round_standings(w.completed_entries, w.event_meta)


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Any two players of a tour over the events that both played."""
    return standings.head_to_head(_wh(spark, root).player_results)


def cut_forecast(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Forecasts of who makes the cut, for each tour's newest season.

    Keeps under ``store`` the rated results, the forecasts of all seasons, what was learned
    (``ratings`` and ``tours``, for new entry lists) and the ``errors`` beside
    those of the plain share of made cuts."""
    w, store = _wh(spark, root), store or session.new_run_dir(spark, "cut_forecast")
    forecast.rated_results(w.primary_player_results, w.round_results, w.event_meta).write.parquet(f"{store}/results")
    results = spark.read.parquet(f"{store}/results")
    forecast.past_forecasts(results).write.parquet(f"{store}/forecasts")
    past = spark.read.parquet(f"{store}/forecasts")
    ratings, tours = forecast.learned(results, past)
    for name, table in (("ratings", ratings), ("tours", tours), ("errors", forecast.forecast_errors(past))):
        table.write.parquet(f"{store}/{name}")
    newest = w.primary_player_results.groupBy("org_id").agg(F.max("season_year").alias("season_year"))
    return past.join(newest, ["org_id", "season_year"], "left_semi").select(*M.EVENT_KEY, "player_id", "earlier_starts", "probability", "made_cut")


def directory_history(spark: SparkSession, root: str) -> DataFrame:
    """Names and countries of every player over all directory snapshots."""
    return M.directory_history(_wh(spark, root).tables["directory_rows"])


# ---------------------------------------------- publishing event by event


def publish_with_quarantine(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publish all events that pass the checks; one verdict per event."""
    return published.publish_with_quarantine(_wh(spark, root), store or session.new_run_dir(spark, "analytics"))


def dashboard_files(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write the dashboard's files from the published version. With a ``store``
    of its own the landed tables are published again only when they changed."""
    store = store or session.new_run_dir(spark, "analytics")
    landed = landed_state(spark, root)
    if landed not in versions.list_dir(spark, f"{store}/_landed"):
        publish_with_quarantine(spark, root, store)
        versions.write_text(spark, f"{store}/_landed/{landed}", published.current_version(spark, store))
    path = dashboard.write_dashboard_files(spark, store, _wh(spark, root).tables["schedule_fetches"])
    return dashboard.dashboard_summary(spark, path)


def _loaded_until(spark: SparkSession, root: str, since: dt.datetime | None, persist: bool = False) -> Warehouse:
    """The warehouse by the load logs as they stood at ``since``, by default a
    week before the latest complete load."""
    w = _wh(spark, root)
    logs_read = {name: w.tables[name] for name in ("event_checkpoints", "league_checkpoints")}
    if since is None:
        writes = [log.filter(F.col("status") == "complete").select("updated_at") for log in logs_read.values()]
        latest = writes[0].union(writes[1]).agg((F.max("updated_at") - F.expr("interval 7 days")).alias("since"))
    else:
        latest = spark.createDataFrame([(since,)], "since timestamp")
    then = LandedTables(spark, root)
    for name, log in logs_read.items():
        then.override(name, log.join(F.broadcast(latest), F.col("updated_at") <= F.col("since")).drop("since"))
    return Warehouse(spark, then, persist)


def published_changes(spark: SparkSession, root: str, since: dt.datetime | None = None, store: str | None = None) -> DataFrame:
    """Player results added, removed or corrected since a given time, by default
    in the week before the latest complete load.

    The old version is built from the load logs as they stood then. Both versions
    are written as published tables, and these are compared."""
    store = store or session.new_run_dir(spark, "changes")
    for name, tables in (("new", _wh(spark, root)), ("old", _loaded_until(spark, root, since))):
        published.write_tables({"player_results": tables.player_results}, f"{store}/{name}")
    old, new = (published.read_version(spark, f"{store}/{name}")["player_results"] for name in ("old", "new"))
    return version_changes(old, new)


def publish_changed_events(spark: SparkSession, root: str, since: dt.datetime | None = None, store: str | None = None) -> DataFrame:
    """Bring the published version up to date, rebuilding only events whose load changed.

    A store without a version first gets the one that the load logs gave at
    ``since``, by default a week before the latest complete load."""
    store = store or session.new_run_dir(spark, "analytics")
    if published.current_version(spark, store) is None:
        # Each published table is built from the same entries, so these are read once and kept meanwhile.
        then = _loaded_until(spark, root, since, persist=True)
        try:
            published.publish_with_quarantine(then, store)
        except Q.QualityError:
            pass  # No event passed by then, so all are new.
        finally:
            then.release()
    return published.publish_changed_events(_wh(spark, root), store)
