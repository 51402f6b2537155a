"""Validation, triage and planning rules on small made-up responses."""

from __future__ import annotations

import datetime as dt
import json

from parline.operators import ingest as I
from parline.operators import schedules as S
from parline.plans import weekly
from parline.sources.tables import SCHEMAS
from tests import builders as B

RUN = "run-1"


def _resp(spark, rows):
    """rows: (response_id, request_seq, feed, endpoint, event_id, status, quota, body)."""
    full = [
        (rid, RUN, seq, feed, ep, "1" if feed == "primary" else "eur", "2026", eid, st, q,
         B.T0 + dt.timedelta(seconds=seq), body)
        for rid, seq, feed, ep, eid, st, q, body in rows
    ]
    return I.read_responses(spark.createDataFrame(full, SCHEMAS["landed_responses"]))


def _sched_doc(events, year="2026", org=None):
    doc = {"year": year, "schedule": events}
    if org is not None:
        doc["orgId"] = org
    return json.dumps(doc)


def test_schedule_rules_in_order(spark):
    good = [B.schedule("020", end_ms=1774742400000), B.schedule("006")]
    docs = [
        ("not json", None), ("[1]", None), (_sched_doc(good, year="2024"), None), (json.dumps({"year": "2026"}), None),
        (_sched_doc(good, org="2"), None), (_sched_doc([{"tournId": "", "date": {}}]), None),
        (_sched_doc([{**B.schedule("1"), "date": {"end": None}}]), None),
        (_sched_doc([B.schedule("006"), B.schedule("006")]), None), (_sched_doc(good), None),
    ]
    fetches = spark.createDataFrame(
        [("1", "2026", B.T0 + dt.timedelta(minutes=i), body) for i, (body, _) in enumerate(docs)],
        SCHEMAS["schedule_fetches"],
    )
    got = [r.rule for r in S.validate_schedules(S.schedule_documents(fetches, None)).orderBy("fetched_at").collect()]
    assert got == [
        "not_object", "not_object", "wrong_year", "no_schedule", "wrong_tour", "bad_tournament_id",
        "bad_end_date", "duplicate_tournament_id", None,
    ]


def test_eligible_events_end_strictly_before_as_of(spark):
    events = [B.schedule("020", end_ms=1774742400000), B.schedule("006", end_ms=1768694400000),
              B.schedule("500", end_ms=1788739200000), B.schedule("999", end_ms=1796083200000)]
    fetches = spark.createDataFrame([("1", "2026", B.T0, _sched_doc(events))], SCHEMAS["schedule_fetches"])
    cur = S.current_schedules(S.validate_schedules(S.schedule_documents(fetches, None)))
    got = S.eligible_events(S.scheduled_events(cur), dt.date(2026, 9, 7)).orderBy("seq").collect()
    assert [(r.tournament_id, r.seq) for r in got] == [("006", 1), ("020", 2)]


def _board(rows, year="2026", tid="006", status="Official"):
    return json.dumps({"orgId": "1", "year": year, "tournId": tid, "status": status, "roundId": {"$numberInt": "3"},
                       "leaderboardRows": rows})


def test_leaderboard_rules_and_team_events(spark):
    team = {"teamId": "00119", "position": "1", "total": "-31",
            "players": [{"playerId": "1", "firstName": "A", "lastName": "B"}, {"playerId": "2"}]}
    player = {"playerId": "123", "position": "1", "total": "E"}
    resp = _resp(spark, [
        (1, 1, "primary", "leaderboard", "006", 200, None, _board([team])),
        (2, 2, "primary", "leaderboard", "007", 200, None, _board([team], tid="007")),
        (3, 3, "primary", "leaderboard", "006", 200, None, _board([player], year="2024")),
        (4, 4, "primary", "leaderboard", "006", 200, None, _board([])),
        (5, 5, "primary", "leaderboard", "006", 200, None, _board([player], status="In Progress")),
        (6, 6, "primary", "leaderboard", "007", 200, None, _board([{"teamId": "1", "players": [{"playerId": ""}]}], tid="007")),
    ])
    scheduled = spark.createDataFrame(
        [("1", "2026", "006", "Stroke", "stroke"), ("1", "2026", "007", "Pairs", "team")],
        "org_id string, season_year string, tournament_id string, name string, format string",
    )
    got = {r.response_id: (r.rule, r.entries, r.official) for r in I.validate_leaderboards(resp, scheduled).collect()}
    assert got == {
        1: ("missing_player_id", None, None), 2: (None, 1, True), 3: ("wrong_request", None, None),
        4: ("no_rows", None, None), 5: (None, 1, False), 6: ("bad_team_entry", None, None),
    }


def test_triage_cap_quota_and_blocking_status(spark):
    ok = _board([{"playerId": "1"}])
    resp = _resp(spark, [
        (1, 1, "primary", "leaderboard", "006", 200, 5, ok),
        (2, 2, "primary", "leaderboard", "007", 500, 4, "<html>error</html>"),
        (3, 3, "primary", "leaderboard", "008", 200, 1, ok),
        (4, 4, "primary", "leaderboard", "009", 200, 9, ok),
    ])
    got = [r.verdict for r in I.triage_responses(resp, 10).orderBy("n").collect()]
    assert got == ["use", "fail", "use", "skip"]
    assert [r.verdict for r in I.triage_responses(resp, 1).orderBy("n").collect()] == ["use", "skip", "skip", "skip"]
    stop = _resp(spark, [
        (1, 1, "primary", "leaderboard", "006", 429, None, "{}"),
        (2, 2, "primary", "leaderboard", "007", 200, None, ok),
    ])
    assert [r.verdict for r in I.triage_responses(stop, 10).orderBy("n").collect()] == ["stop", "skip"]


def test_league_event_rules(spark):
    athlete = {"athlete": {"id": "3470"}}

    def ev(eid="1", status="STATUS_FINAL", comps=None):
        return json.dumps({"events": [{"id": eid, "name": "E", "status": {"type": {"name": status}},
                                       "competitions": comps if comps is not None else [{"competitors": [athlete]}]}]})

    resp = _resp(spark, [
        (1, 1, "league", "event", "1", 200, None, ev()),
        (2, 2, "league", "event", "1", 200, None, ev(status="STATUS_IN_PROGRESS")),
        (3, 3, "league", "event", "1", 200, None, ev(comps=[[{"competitors": []}], [{"competitors": []}]])),
        (4, 4, "league", "event", "1", 200, None, ev(comps=[{"competitors": [{"team": {"id": "9"}}]}])),
        (5, 5, "league", "event", "2", 200, None, ev()),
    ])
    got = {r.response_id: (r.outcome, r.rule, r.competitors) for r in I.validate_league_events(resp).collect()}
    assert got == {
        1: ("complete", None, 1), 2: ("deferred", None, 0), 3: ("failed", "not_stroke_play", 0),
        4: ("failed", "missing_athlete", 0), 5: ("failed", "event_absent", 0),
    }


def test_response_validity_flags_trailing_text(spark):
    resp = _resp(spark, [
        (1, 1, "league", "listing", None, 200, None, ' {"items": []} '),
        (2, 2, "league", "listing", None, 200, None, '{"items": []} x'),
        (3, 3, "league", "listing", None, 200, None, '{"items": ['),
        (4, 4, "league", "listing", None, 200, None, "null"),
    ])
    got = {r.response_id: (r.body_valid, r.body_kind) for r in resp.collect()}
    assert got == {1: (True, "object"), 2: (False, None), 3: (False, None), 4: (True, "null")}


def test_listing_event_ids(spark):
    items = {"items": [{"$ref": "http://x.invalid/events/401?lang=en"}, {"$ref": "http://x.invalid/events/402"},
                       {"$ref": "http://x.invalid/other"}, {}]}
    resp = _resp(spark, [(1, 1, "league", "listing", None, 200, None, json.dumps(items))])
    got = [r.event_id for r in I.league_event_ids(resp).orderBy("item_no").collect()]
    assert got == ["401", "402", None, None]


def _page(pid, queries, tag=True):
    data = json.dumps({"props": {"pageProps": {"dehydratedState": {"queries": queries}}}})
    body = f'<script id="__NEXT_DATA__" type="application/json">{data}</script>' if tag else "<html></html>"
    return (pid, B.T0, f"https://x.invalid/{pid}", 200, f"<html>{body}</html>")


def test_directory_page_extraction(spark):
    leaders = {"queryKey": ["currentLeaders"], "state": {"data": {"players": [{"id": "9"}]}}}
    directory = {"queryKey": ["playerDirectory", {"x": 1}], "state": {"data": {"players": [
        {"id": "1", "displayName": "Ana Lee", "country": " Chile", "countryFlag": "chi"}, {"id": "2"}]}}}
    no_id = {"queryKey": ["playerDirectory"], "state": {"data": {"players": [{"displayName": "X"}]}}}
    pages = spark.createDataFrame(
        [_page(1, [leaders, directory]), _page(2, [], tag=False), _page(3, [leaders]), _page(4, [no_id])],
        SCHEMAS["directory_pages"],
    )
    ex = weekly.extract_directory(pages)
    reasons = {r.page_id: r.reason for r in ex.collect()}
    assert reasons == {1: None, 2: "no_next_data_script", 3: "no_player_directory_query", 4: "player_without_id"}
    players = weekly.directory_players(ex).orderBy("player_seq").collect()
    assert [(p.player_id, p.country, p.country_flag) for p in players] == [("1", " Chile", "chi"), ("2", None, None)]


def test_pending_events_keep_deferred_and_limit(spark):
    eligible = spark.createDataFrame(
        [("1", "2026", t, dt.date(2026, 1, i + 1), i + 1) for i, t in enumerate(["a", "b", "c", "d"])],
        "org_id string, season_year string, tournament_id string, end_date date, seq int",
    )
    state = spark.createDataFrame(
        [B.checkpoint(tid="a", status="complete"), B.checkpoint(tid="b", status="failed"),
         B.checkpoint(tid="c", status="deferred")],
        SCHEMAS["event_checkpoints"],
    )
    got = [(r.tournament_id, r.last_status) for r in S.pending_events(eligible, state).orderBy("seq").collect()]
    assert got == [("c", "deferred"), ("d", None)]
    retry = [r.tournament_id for r in S.pending_events(eligible, state, True, 1).collect()]
    assert retry == ["b"]
