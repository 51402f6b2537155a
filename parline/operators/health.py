"""Pipeline-health reports: coverage, reconciliation, inventory and freshness.

Warehouse-wide measures are one aggregate per table joined as one-row frames,
so each table is scanned once however many measures come from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parline.functions import scalars as X
from parline.operators import model as M
from parline.operators.model import EVENT_KEY
from parline.operators.ordering import asc, top_k


def excluded_raw_rows(raw: DataFrame, state: DataFrame) -> DataFrame:
    """Raw primary rows that never reach analytics, with a coarse reason.

    A raw row is excluded exactly when it matches no complete checkpoint on
    run ID and payload event key, so this is an anti join against the
    checkpoint side (one row per event, broadcast while small) rather than a
    join of the raw table with the completed rows."""
    done = state.filter(F.col("status") == "complete").select(
        F.col("source_run_id").alias("c_run"), F.col("org_id").alias("c_org"),
        F.col("season_year").alias("c_season"), F.col("tournament_id").alias("c_tid"),
    )
    p = M.parsed_results(raw)
    out = p.join(
        done,
        (p.source_run_id == done.c_run) & (p.p_org_id == done.c_org)
        & (p.p_season_year == done.c_season) & (p.p_tournament_id == done.c_tid),
        "left_anti",
    ).select("id", "source_run_id", "ingested_at")
    runs = state.select("source_run_id").filter(F.col("source_run_id").isNotNull()).distinct()
    flagged = out.join(runs.withColumn("has_checkpoint", F.lit(True)), "source_run_id", "left")
    return flagged.select(
        "id", "source_run_id", "ingested_at",
        F.when(F.col("has_checkpoint").isNull(), F.lit("no_checkpoint")).otherwise(F.lit("not_matching")).alias("reason"),
    )


def checkpoint_reconciliation(state: DataFrame, pr: DataFrame, tr: DataFrame) -> DataFrame:
    """Each checkpoint beside its published player and team counts."""
    p = pr.groupBy(*EVENT_KEY).agg(F.count(F.lit(1)).alias("player_rows"))
    t = tr.groupBy(*EVENT_KEY).agg(F.count(F.lit(1)).alias("team_rows"))
    j = state.join(p, EVENT_KEY, "left").join(t, EVENT_KEY, "left")
    pc = F.coalesce("player_rows", F.lit(0)).cast("bigint")
    tc = F.coalesce("team_rows", F.lit(0)).cast("bigint")
    return j.select(
        *EVENT_KEY, "status", "row_count", pc.alias("player_rows"), tc.alias("team_rows"),
        (F.col("row_count") == pc + tc).alias("matches"),
    )


def schedule_coverage(scheduled: DataFrame, state: DataFrame, today: dt.date) -> DataFrame:
    """Each scheduled event as loaded, upcoming (ends after ``today``) or missing."""
    done = state.filter(F.col("status") == "complete").select(*EVENT_KEY, F.col("row_count").alias("loaded_rows"))
    j = scheduled.join(done, EVENT_KEY, "left")
    loaded = F.col("loaded_rows").isNotNull()
    state_col = (
        F.when(loaded, F.lit("loaded"))
        .when(F.col("end_date") > F.lit(today), F.lit("upcoming"))
        .otherwise(F.lit("missing"))
    )
    return j.select(
        *EVENT_KEY, "name", "end_date",
        F.coalesce("loaded_rows", F.lit(0)).cast("int").alias("row_count"),
        state_col.alias("state"),
    )


def coverage_summary(coverage: DataFrame) -> DataFrame:
    agg = coverage.groupBy("org_id", "season_year").agg(
        F.count_if(F.col("state") == "loaded").alias("loaded"),
        F.count_if(F.col("state") == "upcoming").alias("upcoming"),
        F.count_if(F.col("state") == "missing").alias("missing"),
        F.count(F.lit(1)).alias("events"),
    )
    return agg.select(
        "org_id", "season_year", "loaded", "upcoming", "missing",
        X.rounded_ratio(F.col("loaded") * 100, F.col("events"), 1, 5).alias("loaded_pct"),
    )


def next_events(coverage: DataFrame, k: int = 4) -> DataFrame:
    rows = coverage.filter(F.col("state") == "upcoming")
    order = [asc("end_date"), asc("org_id"), asc("season_year"), asc("tournament_id")]
    return top_k(rows, order, k).select("row_no", *EVENT_KEY, "name", "end_date")


def ingestion_runs(raw: DataFrame) -> DataFrame:
    """Per load run: rows and first and last load time."""
    return raw.groupBy("source_run_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.min("ingested_at").alias("started"),
        F.max("ingested_at").alias("finished"),
    )


def schedule_freshness(fetches: DataFrame) -> DataFrame:
    return fetches.groupBy("org_id", "season_year").agg(F.max("fetched_at").alias("last_fetched_at"))


def dataset_fingerprint(pr: DataFrame, tr: DataFrame, fetches: DataFrame) -> DataFrame:
    """A change token: two row counts and three latest timestamps."""
    p = pr.agg(F.count(F.lit(1)).alias("player_rows"), F.max("ingested_at").alias("last_player_load"))
    t = tr.agg(F.count(F.lit(1)).alias("team_rows"), F.max("ingested_at").alias("last_team_load"))
    s = fetches.agg(F.max("fetched_at").alias("last_schedule_fetch"))
    return p.crossJoin(t).crossJoin(s).select(
        "player_rows", "team_rows", "last_player_load", "last_team_load", "last_schedule_fetch"
    )


def warehouse_inventory(
    raw: DataFrame, state: DataFrame, completed: DataFrame, pr: DataFrame, tr: DataFrame,
    rr: DataFrame, excluded: DataFrame, scheduled: DataFrame, league_events: DataFrame,
    directory: DataFrame,
) -> DataFrame:
    """One row of warehouse-wide measures, one aggregate per table."""
    parts = [
        raw.agg(
            F.count(F.lit(1)).alias("raw_rows"), F.count_distinct("source_run_id").alias("raw_runs"),
            F.max("ingested_at").alias("last_raw_load"),
        ),
        state.agg(F.count(F.lit(1)).alias("checkpoints"), F.max("updated_at").alias("last_checkpoint")),
        completed.agg(F.count(F.lit(1)).alias("completed_rows")),
        pr.agg(
            F.count(F.lit(1)).alias("player_rows"),
            F.count_distinct("org_id", "player_id").alias("players"),
            F.count_distinct(*EVENT_KEY).alias("events"),
            F.min("event_end_date").alias("first_event_date"),
            F.max("event_end_date").alias("last_event_date"),
        ),
        tr.agg(F.count(F.lit(1)).alias("team_rows")),
        rr.agg(
            F.count_distinct("course_name").alias("courses"), F.count(F.lit(1)).alias("rounds"),
            F.sum("strokes").cast("bigint").alias("total_strokes"),
        ),
        excluded.agg(F.count(F.lit(1)).alias("excluded_rows")),
        scheduled.agg(F.count(F.lit(1)).alias("scheduled_events")),
        league_events.agg(F.count(F.lit(1)).alias("league_events")),
        directory.agg(F.count(F.lit(1)).alias("directory_players")),
    ]
    one = parts[0]
    for p in parts[1:]:
        one = one.crossJoin(p)
    return one.select(
        "raw_rows", "raw_runs", "checkpoints", "completed_rows", "player_rows", "team_rows", "players",
        "events", "courses", "first_event_date", "last_event_date", "last_raw_load", "last_checkpoint",
        "excluded_rows", "scheduled_events", "rounds", "total_strokes", "league_events", "directory_players",
    )
