"""Primary schedules: validation, the current schedule, eligibility, work planning.

A schedule document is validated as a whole with array functions over its
event list (no explode), so one malformed document yields one verdict row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parline.functions import json as J
from parline.functions import scalars as X
from parline.operators.ordering import asc, number_within

SCHEDULE_RULES = (
    "not_object", "wrong_year", "no_schedule", "wrong_tour",
    "bad_tournament_id", "bad_end_date", "duplicate_tournament_id",
)


def schedule_documents(fetches: DataFrame, responses: DataFrame | None) -> DataFrame:
    """Every fetched schedule and every landed schedule response with HTTP 200,
    each with its request (tour and season) and parsed body ``v``."""
    docs = fetches.select(
        F.lit("fetch").alias("source"), F.lit(None).cast("bigint").alias("response_id"),
        "org_id", "season_year", "fetched_at", F.col("payload").alias("body"),
    )
    if responses is not None:
        landed = responses.filter(
            (F.col("feed") == "primary") & (F.col("endpoint") == "schedule") & (F.col("http_status") == 200)
        ).select(
            F.lit("response").alias("source"), "response_id", "org_id", "season_year", "fetched_at", "body",
        )
        docs = docs.unionByName(landed)
    return J.with_document(docs, "body")


def _event_rule(events: Column) -> Column:
    """The first failing rule over the event list, in array order."""
    tids = F.transform(events, lambda e: J.text(e, "$.tournId"))

    def rule(e: Column, i: Column) -> Column:
        tid_node = J.node(e, "$.tournId")
        tid = J.text(e, "$.tournId")
        earlier = F.slice(tids, F.lit(1), i)
        return (
            F.when(~F.coalesce(J.is_string(tid_node) & (tid != ""), F.lit(False)), F.lit("bad_tournament_id"))
            .when(X.event_date(J.node(e, "$.date.end")).isNull(), F.lit("bad_end_date"))
            .when(F.coalesce(F.array_contains(earlier, tid), F.lit(False)), F.lit("duplicate_tournament_id"))
        )

    rules = F.transform(events, rule)
    return F.try_element_at(F.filter(rules, lambda r: r.isNotNull()), F.lit(1))


def validate_schedules(docs: DataFrame) -> DataFrame:
    """One verdict per document: the first failing rule, NULL when valid."""
    v = F.col("v")
    year = J.text(v, "$.year")
    org = J.node(v, "$.orgId")
    events = J.array(v, "$.schedule")
    rule = (
        F.when(v.isNull() | ~J.is_object(v), F.lit("not_object"))
        .when(~year.eqNullSafe(F.col("season_year")), F.lit("wrong_year"))
        .when(events.isNull(), F.lit("no_schedule"))
        .when(org.isNotNull() & ~J.text(v, "$.orgId").eqNullSafe(F.col("org_id")), F.lit("wrong_tour"))
        .otherwise(_event_rule(events))
    )
    return docs.select(
        "source", "response_id", "org_id", "season_year", "fetched_at",
        rule.alias("rule"),
        F.array_size(events).cast("int").alias("events"),
        "body", "v", *_run(docs),
    )


def _run(rows: DataFrame) -> list[str]:
    """``run_id``, where schedules are told apart by the run that uses them."""
    return [c for c in rows.columns if c == "run_id"]


def current_schedules(verdicts: DataFrame) -> DataFrame:
    """Per tour and season, the latest valid fetched schedule (ties: greatest text)."""
    valid = verdicts.filter((F.col("source") == "fetch") & F.col("rule").isNull())
    return valid.groupBy("org_id", "season_year").agg(
        F.max_by("body", F.struct("fetched_at", "body")).alias("body")
    )


SCHEDULED_COLUMNS = [
    "org_id", "season_year", "tournament_id", "name", "format", "end_date", "week_number", "purse",
    "winners_share", "points",
]


def scheduled_events(current: DataFrame, keep_event: bool = False) -> DataFrame:
    """One row per event of each current schedule."""
    ev = current.select(
        *_run(current), "org_id", "season_year", F.explode(J.array(J.parse("body"), "$.schedule")).alias("e")
    )
    e = F.col("e")
    cols = [
        *_run(current), "org_id", "season_year",
        J.text(e, "$.tournId").alias("tournament_id"),
        J.text(e, "$.name").alias("name"),
        J.text(e, "$.format").alias("format"),
        X.event_date(J.node(e, "$.date.end")).alias("end_date"),
        J.text(e, "$.date.weekNumber").alias("week_number"),
        J.number(e, "$.purse").alias("purse"),
        J.number(e, "$.winnersShare").alias("winners_share"),
        J.number(e, "$.fedexCupPoints").alias("points"),
    ]
    if keep_event:
        cols.append(J.to_json(e).alias("event_json"))
    return ev.select(*cols)


def eligible_events(scheduled: DataFrame, as_of: dt.date) -> DataFrame:
    """Events that ended strictly before ``as_of``, numbered in load order."""
    ended = scheduled.filter(F.col("end_date") < F.lit(as_of))
    return number_within(
        ended, ["org_id", "season_year"], [asc("end_date"), asc("tournament_id")], "seq"
    ).select("org_id", "season_year", "tournament_id", "end_date", "seq")


def pending_events(
    eligible: DataFrame, state: DataFrame, retry_failed: bool = False, limit: int | None = None
) -> DataFrame:
    """Eligible events still to fetch. Complete events drop out, failed ones
    too unless ``retry_failed``; deferred and never-tried events stay."""
    last = state.select("org_id", "season_year", "tournament_id", F.col("status").alias("last_status"))
    j = eligible.join(last, ["org_id", "season_year", "tournament_id"], "left")
    keep = F.col("last_status").isNull() | (F.col("last_status") != "complete")
    if not retry_failed:
        keep = keep & (F.col("last_status").isNull() | (F.col("last_status") != "failed"))
    rows = j.filter(keep)
    if limit is not None:
        rows = number_within(rows, ["org_id", "season_year"], [asc("seq")], "_n").filter(F.col("_n") <= limit)
    return rows.select("org_id", "season_year", "tournament_id", "end_date", "seq", "last_status")


def refresh_schedule_cache(verdicts: DataFrame, refresh: bool = False) -> DataFrame:
    """One cached schedule per tour and season. Walking candidates in fetch
    order, a valid candidate fills an empty cache, or replaces it when
    ``refresh`` is set; invalid candidates never do. So the cache is the first
    valid candidate, or the last one with ``refresh``."""
    order = F.struct(
        "fetched_at",
        (F.col("source") == "response").alias("is_response"),
        F.when(F.col("source") == "fetch", F.col("body")).alias("fetch_text"),
        "response_id",
    )
    valid = verdicts.filter(F.col("rule").isNull())
    payload = F.struct("fetched_at", "events", (F.col("source") == "response").alias("from_response"), "body")
    pick = F.max_by(payload, order) if refresh else F.min_by(payload, order)
    cache = valid.groupBy("org_id", "season_year").agg(pick.alias("w"))
    return cache.select(
        "org_id", "season_year", F.col("w.fetched_at").alias("fetched_at"), F.col("w.events").alias("events"),
        F.col("w.from_response").alias("from_response"), F.col("w.body").alias("body"),
    )
