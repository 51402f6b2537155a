"""Model rules on small made-up tables: gating, kinds, teams, rounds,
directory snapshots, countries and trends."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from parline.operators import reports as R
from tests import builders as B


def test_completed_results_hide_other_runs_and_snapshots(spark):
    p = B.player_payload("123", "Ana", "Lee", "1", "E")
    rows = [
        B.raw(1, p),
        B.raw(2, p, run="22222222-2222-2222-2222-222222222222"),  # a copy under a run with no checkpoint
        B.raw(3, B.player_payload("124", "Bo", "Ray", "2", "+1", year="2025")),  # payload names another event
    ]
    wh = B.warehouse(spark, result_rows=rows, event_checkpoints=[B.checkpoint(count=1)])
    got = wh.completed_results.select("raw_id", "result_kind").collect()
    assert [(r.raw_id, r.result_kind) for r in got] == [(1, "player")]
    excluded = {r.id: r.reason for r in wh.excluded_raw_rows.collect()}
    assert excluded == {2: "no_checkpoint", 3: "not_matching"}


def test_latest_checkpoint_wins(spark):
    old = B.checkpoint(status="complete", when=B.T0)
    newer = B.checkpoint(status="failed", when=B.T0 + dt.timedelta(days=1))
    late_copy = B.checkpoint(status="deferred", when=B.T0 - dt.timedelta(days=1))
    wh = B.warehouse(spark, event_checkpoints=[old, newer, late_copy, newer])
    rows = wh.checkpoint_state.collect()
    assert len(rows) == 1 and rows[0].status == "failed"


def test_player_row_typing_and_stableford(spark):
    rounds = [B.round_(1, 70, "-1"), B.round_(2, 68, "-3")]
    rows = [
        B.raw(1, B.player_payload("123", "Ana", "Lee", "T4", " e ", rounds=rounds)),
        B.raw(2, B.player_payload("124", "Bo", None, "CUT", "+40", fmt="stableford", tid="007")),
    ]
    ck = [B.checkpoint(count=1), B.checkpoint(tid="007", count=1, run=B.RUN)]
    wh = B.warehouse(spark, result_rows=rows, event_checkpoints=ck)
    pr = {r.player_id: r for r in wh.player_results.collect()}
    assert pr["123"].finish_rank == 4 and pr["123"].score_to_par == 0 and pr["123"].rounds_played == 2
    assert pr["123"].event_end_date == dt.date(2026, 1, 18)
    assert pr["124"].player_name == "Bo" and pr["124"].score_text == "+40" and pr["124"].score_to_par is None
    assert pr["124"].rounds_played == 0
    gate = {r.check_name: r.violations for r in wh.quality_gate().collect()}
    assert gate["unexpected_score_format"] == 0


def test_combined_name_becomes_team_without_rounds(spark):
    rows = [B.raw(1, B.player_payload("9001", "A/", "B", "1", "-10", rounds=[B.round_(1, 65, "-6")]))]
    wh = B.warehouse(spark, result_rows=rows, event_checkpoints=[B.checkpoint(count=1)])
    assert wh.player_results.count() == 0
    assert wh.round_results.count() == 0
    team = wh.team_results.first()
    assert team.team_id == "9001"
    assert [(m.playerId, m.firstName, m.lastName) for m in team.players] == [(None, "", "A"), (None, "", "B")]


def test_explicit_team_keeps_members(spark):
    members = [{"playerId": "1", "firstName": "Ana", "lastName": "Lee"}, {"playerId": 2, "firstName": "Bo", "lastName": "Ray"}]
    rows = [B.raw(1, B.team_payload("00119", members, "1", "-31"))]
    wh = B.warehouse(spark, result_rows=rows, event_checkpoints=[B.checkpoint(count=1)])
    team = wh.team_results.first()
    assert team.team_id == "00119" and team.score_to_par == -31
    assert [m.playerId for m in team.players] == ["1", "2"]
    assert R.team_winners(wh.team_results).count() == 1


def test_round_numbers_and_strokes_from_both_shapes(spark):
    rounds = [{"roundId": 1, "strokes": {"$numberInt": "71"}, "scoreToPar": "E"},
              {"roundId": {"$numberInt": "2"}, "strokes": "70", "scoreToPar": "-1"}]
    rows = [B.raw(1, B.player_payload("123", "Ana", "Lee", "1", "-1", rounds=rounds))]
    wh = B.warehouse(spark, result_rows=rows, event_checkpoints=[B.checkpoint(count=1)])
    got = [(r.round_seq, r.round_no, r.strokes, r.score_to_par) for r in wh.round_results.orderBy("round_seq").collect()]
    assert got == [(0, 1, 71, 0), (1, 2, None, -1)]


def test_one_tournament_id_in_two_seasons_is_two_events(spark):
    rows = [
        B.raw(1, B.player_payload("123", "Ana", "Lee", "1", "-5", year="2025", tid="020")),
        B.raw(2, B.player_payload("123", "Ana", "Lee", "2", "-4", year="2026", tid="020")),
    ]
    ck = [B.checkpoint(tid="020", year="2025"), B.checkpoint(tid="020", year="2026")]
    wh = B.warehouse(spark, result_rows=rows, event_checkpoints=ck)
    cat = R.event_catalog(wh.player_results, wh.team_results)
    assert cat.count() == 2
    summary = R.player_season_summary(wh.player_results)
    assert sorted((r.season_year, r.wins) for r in summary.collect()) == [("2025", 1), ("2026", 0)]


def _league_event(eid, end, competitors):
    return json.dumps({"id": eid, "name": f"Event {eid}", "endDate": end,
                       "status": {"type": {"name": "STATUS_FINAL"}},
                       "competitions": [{"id": eid, "competitors": competitors}]})


def _competitor(aid, flag=None, linescores=None, finish=True, pos="T2"):
    athlete = {"id": aid, "displayName": f"Player {aid}"}
    if flag:
        athlete["flag"] = flag
    c = {"athlete": athlete,
         "status": {"displayValue": "" if finish else "CUT", "position": {"displayName": pos},
                    "type": {"name": "STATUS_FINISH" if finish else "STATUS_CUT", "shortDetail": "F",
                             "description": "Finish" if finish else "Cut"}},
         "score": {"displayValue": "-3"}}
    if linescores is not None:
        c["linescores"] = linescores
    return c


def test_league_rows_rounds_and_countries(spark):
    den = {"alt": "Denmark", "href": "https://x.invalid/countries/500/den.png"}
    boards = [
        (10, "eur", "2026", "1", B.T0, _league_event("1", "2026-01-10T07:00Z", [
            _competitor("7", den, [{"value": None}, {"x": 1}, {"value": 70}]),
            _competitor("8", None, [], finish=False),
        ])),
        (11, "eur", "2026", "2", B.T0, _league_event("2", "2026-02-10T07:00Z", [_competitor("7", None, None)])),
    ]
    ck = [("eur", "2026", "1", "Event 1", "complete", 10, 2, None, B.T0),
          ("eur", "2026", "2", "Event 2", "complete", 11, 1, None, B.T0)]
    wh = B.warehouse(spark, league_boards=boards, league_checkpoints=ck)
    pr = {(r.tournament_id, r.player_id): r for r in wh.player_results.collect()}
    first = pr[("1", "espn-7")]
    assert first.rounds_played == 2 and first.finish_rank == 2 and first.finish_position == "T2"
    cut = pr[("1", "espn-8")]
    assert cut.finish_position == "CUT" and cut.finish_rank is None
    assert pr[("2", "espn-7")].rounds_played == 0
    countries = {r.player_id: (r.country, r.country_code) for r in wh.league_countries.collect()}
    assert countries == {"espn-7": ("Denmark", "DEN")}


def test_directory_uses_newest_snapshot_only(spark):
    def d(i, when, run, pid, country, flag):
        return (i, when, run, json.dumps({"id": pid, "displayName": f"P{pid}", "country": country, "countryFlag": flag}))

    old, new = B.T0, B.T0 + dt.timedelta(days=7)
    rows = [
        d(1, old, "old", "1", "Chile", "CHI"),
        d(2, old, "old", "2", "Peru", "PER"),  # only in the older snapshot
        d(3, new, "new", "1", " ", " chi "),
        d(4, new, "new", "1", "Chile ", " chi "),  # same player twice; the greater id wins
    ]
    wh = B.warehouse(spark, directory_rows=rows)
    got = [(r.player_id, r.country, r.country_code) for r in wh.player_directory.collect()]
    assert got == [("1", "Chile", "CHI")]


def test_finish_trend_segments(spark):
    rows = []
    for i, (pos, day) in enumerate([("3", 1), ("5", 8), ("CUT", 15), ("9", 22)]):
        end = 1768694400000 + day * 86_400_000
        payload = json.loads(B.player_payload("123", "Ana", "Lee", pos, "E", tid=f"0{i}"))
        payload["schedule"]["date"]["end"] = {"$date": end}
        rows.append(B.raw(i + 1, json.dumps(payload)))
    ck = [B.checkpoint(tid=f"0{i}") for i in range(4)]
    wh = B.warehouse(spark, result_rows=rows, event_checkpoints=ck)
    got = [(r.seq, r.segment) for r in R.finish_trend(wh.player_results).orderBy("seq").collect()]
    assert got == [(1, 1), (2, 1), (3, 1), (4, 2)]


def test_thresholds_drop_small_courses_and_players(spark):
    rr = spark.createDataFrame(
        [(i, 0, "1", "2026", "006", "p", 1, 70, "Small", 0) for i in range(49)]
        + [(100 + i, 0, "1", "2026", "006", "p", 1, 70, "Big", 0) for i in range(50)],
        "raw_id long, round_seq int, org_id string, season_year string, tournament_id string, player_id string,"
        " round_no int, strokes int, course_name string, score_to_par int",
    )
    assert [r.course_name for r in R.course_difficulty(rr, 50).collect()] == ["Big"]
    career = spark.createDataFrame(
        [("1", "a", "A", 24, 1, 10), ("1", "b", "B", 25, 0, 5)],
        "org_id string, player_id string, player_name string, starts long, wins long, top_10s long",
    ).withColumn("top10_rate", (F.col("top_10s") * 100 / F.col("starts")).cast("decimal(5,1)"))
    got = [r.player_id for r in R.metric_leaders(career, "top10_rate", 10, 25).collect()]
    assert got == ["b"]


def test_session_warehouse_is_reused_while_files_are_unchanged(spark, small):
    from parline.plans.warehouse import Warehouse

    first = Warehouse.open(spark, small)
    assert Warehouse.open(spark, small) is first


def test_documents_stay_behind_when_loads_are_matched(spark):
    wh = B.warehouse(spark)
    kinds = {kind for _, kind in wh.completed_with_payload.dtypes + wh.league_events_with_payload.dtypes}
    assert not kinds & {"variant", "array<variant>"}
