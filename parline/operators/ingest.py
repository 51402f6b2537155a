"""Landed HTTP responses: scan, triage, validation and event outcomes.

A weekly run fetched schedules, leaderboards, listings and events one request
at a time; here the whole response log is one table and every rule is a
column expression or a window over one run's requests. A run holds one
week's requests, so the per-run windows stay small however long the log grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parline.functions import json as J

STOP_PRIMARY = (401, 403, 429)
STOP_LEAGUE = (403, 429)
ERROR_LIMIT = 500


def read_responses(landed: DataFrame) -> DataFrame:
    """Every landed response, none dropped, with its body parsed once and
    flagged valid or not."""
    parsed = J.with_document(landed, "body")
    return parsed.withColumn("body_valid", F.col("v").isNotNull()).withColumn("body_kind", J.kind(F.col("v")))


RESPONSE_COLUMNS = ["response_id", "run_id", "request_seq", "feed", "endpoint", "http_status", "body_valid", "body_kind"]


def triage_responses(responses: DataFrame, max_requests: int = 10) -> DataFrame:
    """Which responses a run may use. In request order a primary run stops at
    the cap, after a counted response reports a quota of 1 or less, or on
    401/403/429; the secondary feed has no cap or quota and stops on 403/429.
    Other errors and invalid bodies fail only their own event."""
    w = Window.partitionBy("run_id").orderBy("request_seq", "response_id")
    primary = F.col("feed") == "primary"
    n = F.row_number().over(w)
    r = responses.withColumn("n", n.cast("int"))
    stop_status = F.when(primary, F.col("http_status").isin(*STOP_PRIMARY)).otherwise(
        F.col("http_status").isin(*STOP_LEAGUE)
    )
    within_cap = F.when(primary, F.col("n") <= max_requests).otherwise(F.lit(True))
    low_quota = primary & F.coalesce(F.col("quota_remaining") <= 1, F.lit(False))
    ends = within_cap & (stop_status | low_quota)
    first_end = F.min(F.when(ends, F.col("n"))).over(Window.partitionBy("run_id"))
    ok = (F.col("http_status") == 200) & F.col("body_valid")
    verdict = (
        F.when(~within_cap | (first_end.isNotNull() & (F.col("n") > first_end)), F.lit("skip"))
        .when(stop_status, F.lit("stop"))
        .when(~ok, F.lit("fail"))
        .otherwise(F.lit("use"))
    )
    return r.withColumn("verdict", verdict)


def _event_in(scheduled: DataFrame) -> list[str]:
    """What a response and its scheduled event share; the run, too, if ``scheduled`` holds several runs' schedules."""
    return [*(c for c in scheduled.columns if c == "run_id"), "org_id", "season_year", "event_id"]


LEADERBOARD_RULES = ("not_object", "wrong_request", "no_rows", "missing_player_id", "bad_team_entry")


def _non_empty(x: Column) -> Column:
    return F.coalesce(x != "", F.lit(False))


# What the rules read of a leaderboard's rows.
ROW_TYPE = "struct<playerId:string,teamId:string,players:array<struct<playerId:string>>>"


def _entry_rule(entry: Column, team_event: Column) -> Column:
    has_player = _non_empty(entry["playerId"])
    members = entry["players"]
    team_ok = (
        _non_empty(entry["teamId"])
        & F.coalesce(F.array_size(members) > 0, F.lit(False))
        & F.coalesce(F.forall(members, lambda m: _non_empty(m["playerId"])), F.lit(False))
    )
    return (
        F.when(has_player, F.lit(None).cast("string"))
        .when(~team_event, F.lit("missing_player_id"))
        .when(team_ok, F.lit(None).cast("string"))
        .otherwise(F.lit("bad_team_entry"))
    )


def validate_leaderboards(responses: DataFrame, scheduled: DataFrame) -> DataFrame:
    """First failing rule per primary leaderboard response (HTTP 200)."""
    docs = responses.filter(
        (F.col("feed") == "primary") & (F.col("endpoint") == "leaderboard") & (F.col("http_status") == 200)
    )
    key = _event_in(scheduled)
    fmt = scheduled.withColumn("event_id", F.col("tournament_id")).select(*key, F.col("format").alias("sched_format")).dropDuplicates(key)
    d = docs.join(fmt, key, "left")
    v = F.col("v")
    rows = J.fields(v, "$.leaderboardRows", f"array<{ROW_TYPE}>")
    team_event = F.coalesce(F.col("sched_format") == "team", F.lit(False))
    entry_rules = F.transform(rows, lambda e: _entry_rule(e, team_event))
    first_bad = F.try_element_at(F.filter(entry_rules, lambda r: r.isNotNull()), F.lit(1))
    same = (
        J.text(v, "$.orgId").eqNullSafe(F.col("org_id"))
        & J.text(v, "$.year").eqNullSafe(F.col("season_year"))
        & J.text(v, "$.tournId").eqNullSafe(F.col("event_id"))
    )
    rule = (
        F.when(v.isNull() | ~F.coalesce(J.is_object(v), F.lit(False)), F.lit("not_object"))
        .when(~same, F.lit("wrong_request"))
        .when(F.coalesce(F.array_size(rows), F.lit(0)) == 0, F.lit("no_rows"))
        .otherwise(first_bad)
    )
    out = d.withColumn("rule", rule)
    valid = F.col("rule").isNull()
    return out.withColumn("entries", F.when(valid, F.array_size(rows)).cast("int")).withColumn(
        "official", F.when(valid, F.coalesce(F.lower(J.text(v, "$.status")) == "official", F.lit(False)))
    )


def validate_league_events(responses: DataFrame) -> DataFrame:
    """Classify each secondary event response in the source's rule order."""
    docs = responses.filter(
        (F.col("feed") == "league") & (F.col("endpoint") == "event") & (F.col("http_status") == 200)
        & F.col("body_valid")
    )
    v = F.col("v")
    matched = F.try_element_at(
        F.filter(J.array(v, "$.events"), lambda e: J.text(e, "$.id") == F.col("event_id")), F.lit(1)
    )
    d = docs.withColumn("ev", matched)
    ev = F.col("ev")
    comps = J.array(ev, "$.competitions")
    one_object = F.coalesce((F.array_size(comps) == 1) & J.is_object(F.try_element_at(comps, F.lit(1))), F.lit(False))
    competitors = J.array(ev, "$.competitions[0].competitors")
    athlete_missing = F.exists(competitors, lambda c: ~_non_empty(J.text(c, "$.athlete.id")))
    rule = (
        F.when(ev.isNull(), F.lit("event_absent"))
        .when(~F.coalesce(J.text(ev, "$.status.type.name") == "STATUS_FINAL", F.lit(False)), F.lit("deferred"))
        .when(~one_object, F.lit("not_stroke_play"))
        .when(F.coalesce(F.array_size(competitors), F.lit(0)) == 0, F.lit("no_competitors"))
        .when(F.coalesce(athlete_missing, F.lit(False)), F.lit("missing_athlete"))
    )
    d = d.withColumn("_r", rule)
    outcome = (
        F.when(F.col("_r").isNull(), F.lit("complete"))
        .when(F.col("_r") == "deferred", F.lit("deferred"))
        .otherwise(F.lit("failed"))
    )
    return d.select(
        "response_id", F.col("org_id").alias("league"), "season_year", "event_id",
        outcome.alias("outcome"),
        F.when(outcome == "failed", F.col("_r")).alias("rule"),
        F.when(outcome == "complete", F.array_size(competitors)).otherwise(F.lit(0)).cast("int").alias("competitors"),
        J.text(ev, "$.name").alias("event_name"),
        "run_id", "ev",
    )


LEAGUE_VERDICT_COLUMNS = ["response_id", "league", "season_year", "event_id", "outcome", "rule", "competitors", "event_name"]

_ERRORS = {
    "not_object": "Response body is not a JSON object.",
    "wrong_request": "Leaderboard does not match the requested tour, season and tournament.",
    "no_rows": "Leaderboard has no rows.",
    "missing_player_id": "A leaderboard row has no player identifier.",
    "bad_team_entry": "A team row lacks a team identifier or identified players.",
    "event_absent": "The requested event is not in the response.",
    "not_stroke_play": "Event is not one individual stroke-play leaderboard.",
    "no_competitors": "Event has no competitors.",
    "missing_athlete": "A competitor has no athlete identifier.",
}


def _error_text(rule: Column) -> Column:
    out = F.lit(None).cast("string")
    expr = None
    for k, msg in _ERRORS.items():
        expr = (F.when(rule == k, F.lit(msg)) if expr is None else expr.when(rule == k, F.lit(msg)))
    return expr.otherwise(out) if expr is not None else out


def event_outcomes(triaged: DataFrame, verdicts: DataFrame, scheduled: DataFrame) -> DataFrame:
    """Outcome of each counted primary leaderboard response: failed when the
    request failed or the body broke a rule, deferred when valid but not yet
    official, else complete. Validation comes before finality."""
    counted = triaged.filter(
        (F.col("feed") == "primary") & (F.col("endpoint") == "leaderboard") & F.col("verdict").isin("use", "fail")
    ).select("response_id", "run_id", "n", "org_id", "season_year", "event_id", "http_status", "body_valid", "verdict", "fetched_at")
    # One verdict per response ID: a response that landed twice has the same body both times.
    checks = verdicts.select("response_id", "rule", "entries", "official").dropDuplicates(["response_id"])
    key = _event_in(scheduled)
    names = scheduled.withColumn("event_id", F.col("tournament_id")).select(*key, F.col("name").alias("sched_name")).dropDuplicates(key)
    j = counted.join(checks, "response_id", "left").join(names, key, "left")
    failed = (F.col("verdict") == "fail") | F.col("rule").isNotNull()
    status = (
        F.when(failed, F.lit("failed"))
        .when(~F.coalesce(F.col("official"), F.lit(False)), F.lit("deferred"))
        .otherwise(F.lit("complete"))
    )
    http_error = F.when(
        F.col("http_status") != 200, F.format_string("HTTP %d from the leaderboard endpoint.", F.col("http_status"))
    ).when(~F.col("body_valid"), F.lit("Response body is not valid JSON."))
    error = (
        F.when(status == "complete", F.lit(None).cast("string"))
        .when(status == "deferred", F.lit("Leaderboard is not final yet."))
        .otherwise(F.coalesce(http_error, _error_text(F.col("rule"))))
    )
    return j.select(
        "response_id",
        "org_id", "season_year", F.col("event_id").alias("tournament_id"),
        F.coalesce("sched_name", "event_id").alias("tournament_name"),
        status.alias("status"),
        F.when(status == "complete", F.col("entries")).otherwise(F.lit(0)).cast("int").alias("row_count"),
        error.alias("error"),
        "run_id", "n", "fetched_at",
    )


OUTCOME_COLUMNS = ["response_id", "org_id", "season_year", "tournament_id", "tournament_name", "status", "row_count", "error"]


def league_outcomes(triaged: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Outcome of each counted secondary event response; an HTTP error or an
    invalid body is a failure."""
    counted = triaged.filter(
        (F.col("feed") == "league") & (F.col("endpoint") == "event") & F.col("verdict").isin("use", "fail")
    ).select(
        "response_id", "run_id", "n", "org_id", "season_year", "event_id", "http_status", "body_valid", "verdict",
        "fetched_at",
    )
    checks = verdicts.select("response_id", "outcome", "rule", "competitors", "event_name", "ev").dropDuplicates(["response_id"])
    j = counted.join(checks, "response_id", "left")
    outcome = F.when(F.col("verdict") == "fail", F.lit("failed")).otherwise(F.coalesce("outcome", F.lit("failed")))
    http_error = F.when(
        F.col("http_status") != 200, F.format_string("HTTP %d from the event endpoint.", F.col("http_status"))
    ).when(~F.col("body_valid"), F.lit("Response body is not valid JSON."))
    error = F.when(outcome == "complete", F.lit(None).cast("string")).when(
        outcome == "deferred", F.lit("Event is not final yet.")
    ).otherwise(F.coalesce(http_error, _error_text(F.col("rule"))))
    return j.select(
        "response_id", "run_id", "n", F.col("org_id").alias("league"), "season_year", "event_id",
        "event_name", outcome.alias("status"),
        F.when(outcome == "complete", F.col("competitors")).otherwise(F.lit(0)).cast("int").alias("row_count"),
        F.substring(error, 1, ERROR_LIMIT).alias("error"),
        "ev", "fetched_at",
    )


def split_leaderboards(responses: DataFrame, outcomes: DataFrame, scheduled_json: DataFrame) -> DataFrame:
    """One record per entry of each complete leaderboard: the tournament
    header (the response without its rows), the entry unchanged, and the
    scheduled event. All three are JSON text."""
    done = outcomes.filter(F.col("status") == "complete").select("response_id")
    docs = responses.join(done, "response_id", "left_semi")
    v = F.col("v")
    header = F.to_json(
        F.to_variant_object(
            F.map_filter(F.try_variant_get(v, "$", "map<string,variant>"), lambda k, x: k != "leaderboardRows")
        )
    )
    key = _event_in(scheduled_json)
    sched = scheduled_json.withColumn("event_id", F.col("tournament_id")).select(*key, F.col("event_json").alias("schedule")).dropDuplicates(key)
    d = docs.join(sched, key, "left")
    exploded = d.select(
        "response_id", "org_id", "season_year", "event_id", header.alias("tournament"), "schedule",
        F.posexplode(J.array(v, "$.leaderboardRows")).alias("entry_no", "e"),
    )
    e = F.col("e")
    return exploded.select(
        "response_id",
        F.col("entry_no").cast("int").alias("entry_no"),
        F.when(_non_empty(J.text(e, "$.playerId")), F.lit("player")).otherwise(F.lit("team")).alias("kind"),
        "tournament",
        J.to_json(e).alias("entry"),
        "schedule",
        "org_id", "season_year", "event_id",
    )


SPLIT_COLUMNS = ["response_id", "entry_no", "kind", "tournament", "entry", "schedule"]


def league_event_ids(responses: DataFrame) -> DataFrame:
    """Event IDs listed by each secondary listing response, in order."""
    docs = responses.filter(
        (F.col("feed") == "league") & (F.col("endpoint") == "listing") & F.col("body_valid")
    )
    items = docs.select(
        "response_id", F.col("org_id").alias("league"), "season_year", "run_id", "n",
        F.posexplode(J.array(F.col("v"), "$.items")).alias("item_no", "item"),
    ) if "n" in docs.columns else docs.select(
        "response_id", F.col("org_id").alias("league"), "season_year", "run_id",
        F.posexplode(J.array(F.col("v"), "$.items")).alias("item_no", "item"),
    )
    ref = J.text(F.col("item"), "$['$ref']")
    at = F.instr(ref, "/events/")
    after = F.when(at > 0, F.expr("substr(_ref, instr(_ref, '/events/') + 8)"))
    with_ref = items.withColumn("_ref", ref)
    return with_ref.select(
        *[c for c in items.columns if c != "item"],
        F.substring_index(after, "?", 1).alias("event_id"),
    ).withColumn("item_no", F.col("item_no").cast("int"))


__all__ = [
    "read_responses", "triage_responses", "validate_leaderboards", "validate_league_events",
    "event_outcomes", "league_outcomes", "split_leaderboards", "league_event_ids",
]
