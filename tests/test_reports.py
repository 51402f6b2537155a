"""Every report over one small warehouse, with results worked out by hand.

Three made-up events: an individual one in 2026 (Ana wins, Cy misses the cut),
one in 2025 (Bo wins) without rounds, and a team event.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from parline.functions import sql
from parline.operators import health as H
from parline.operators import quality as Q
from parline.operators import reports as R
from tests import builders as B

RUNS = [f"{i}" * 8 + "-0000-0000-0000-000000000000" for i in (1, 2, 3)]
DAY = dt.date(2026, 1, 18)


@pytest.fixture(scope="module")
def wh(spark):
    team = [{"playerId": "1", "firstName": "Ana", "lastName": "Lee"}, {"playerId": "4", "firstName": "Di", "lastName": "Poe"}]
    payloads = [
        (B.player_payload("1", "Ana", "Lee", "1", "-3", [B.round_(1, 68, "-2"), B.round_(2, 69, "-1")]), RUNS[0]),
        (B.player_payload("2", "Bo", "Ray", "T2", "-1", [B.round_(1, 70, "E"), B.round_(2, 69, "-1")]), RUNS[0]),
        (B.player_payload("3", "Cy", "Fox", "CUT", "+5", [B.round_(1, 75, "+5")], status="cut"), RUNS[0]),
        (B.player_payload("1", "Ana", "Lee", "2", "-2", year="2025", tid="009"), RUNS[1]),
        (B.player_payload("2", "Bo", "Ray", "1", "-4", year="2025", tid="009"), RUNS[1]),
        (B.team_payload("t1", team, "1", "-20", tid="010"), RUNS[2]),
    ]
    logs = [B.checkpoint(run=RUNS[0], count=3), B.checkpoint("009", "2025", run=RUNS[1], count=5), B.checkpoint("010", run=RUNS[2], name="Pairs Cup")]
    return B.warehouse(spark, result_rows=[B.raw(i, p, run) for i, (p, run) in enumerate(payloads, 1)], event_checkpoints=logs)


def rows(df, *columns, order=None):
    """Rows as tuples of the given columns, decimals as text."""
    found = [tuple(str(v) if type(v).__name__ == "Decimal" else v for v in (r[c] for c in columns)) for r in df.collect()]
    return found if order else sorted(found, key=str)


def test_careers_and_seasons(wh):
    career = rows(R.career_summary(wh.player_results), "player_name", "starts", "wins", "top_10s", "cuts", "best_finish", "seasons_played", "top10_rate", "avg_finish")
    assert career == [("Ana Lee", 2, 1, 2, 0, 1, 2, "100.0", "1.5"), ("Bo Ray", 2, 1, 2, 0, 1, 2, "100.0", "1.5"), ("Cy Fox", 1, 0, 0, 1, None, 1, "0.0", None)]
    summary = R.player_season_summary(wh.player_results)
    assert rows(R.season_leaders(summary), "row_no", "player_name", "wins", "top_10s") == [(1, "Ana Lee", 1, 1), (2, "Bo Ray", 0, 1), (3, "Cy Fox", 0, 0)]
    assert rows(R.best_seasons(summary, 3), "row_no", "player_name", "season_year") == [(1, "Ana Lee", "2026"), (2, "Bo Ray", "2025"), (3, "Ana Lee", "2025")]
    assert rows(R.available_seasons(wh.player_results, wh.team_results), "org_id", "seasons") == [("1", ["2026", "2025"])]


def test_winners(wh):
    pr, tr = wh.player_results, wh.team_results
    assert rows(R.event_winners(pr, tr), "tournament_id", "winners", "winning_score", "winner_count") == [
        ("006", "Ana Lee", -3, 1), ("009", "Bo Ray", -4, 1), ("010", "Ana Lee & Di Poe", -20, 1),
    ]
    assert rows(R.latest_winners(pr), "row_no", "season_year", "player_name") == [(1, "2025", "Bo Ray"), (2, "2026", "Ana Lee")]
    assert rows(R.lowest_winning_scores(pr), "row_no", "player_name", "score_to_par") == [(1, "Bo Ray", -4), (2, "Ana Lee", -3)]
    assert rows(R.team_leaderboard(tr), "team_name", "score_to_par", "row_no") == [("Ana Lee / Di Poe", -20, 1)]


def test_events(wh):
    pr, tr, rr, meta = wh.player_results, wh.team_results, wh.round_results, wh.event_meta
    assert rows(meta, "tournament_id", "purse", "winners_share", "points", "format", "week_number", "cut_score", "cut_count")[0] == (
        "006", 1000, 180, 500, "stroke", "3", "+1", 65,
    )
    assert rows(R.season_timeline(pr, meta), "tournament_id", "event_end_date", "field", "missed_cuts", "purse") == [("006", DAY, 3, 1, 1000), ("009", DAY, 2, 0, 1000)]
    assert rows(R.event_header(pr, meta), "tournament_id", "cut_score", "week_number") == [("006", "+1", "3"), ("009", "+1", "3")]
    found = rows(R.tournament_summary(pr, tr, rr, meta), "tournament_id", "field", "made_cuts", "winning_score", "winner", "winners", "courses", "first_course", "team_rows")
    assert found == [("006", 3, 2, -3, "Ana Lee", 1, 1, "Course A", 0), ("009", 2, 2, -4, "Bo Ray", 1, 0, None, 0)]
    recent = R.recent_events(R.event_catalog(pr, tr), 2)
    assert rows(recent, "row_no", "tournament_name", "tournament_id", "event_type") == [(1, "Pairs Cup", "010", "team"), (2, "Test Open", "009", "individual")]


def test_rounds(wh):
    pr, rr = wh.player_results, wh.round_results
    cards = rows(R.player_cards(pr, rr).filter("season_year = '2026'"), "player_name", "rounds_logged", "scoring_avg", "best_finish", "avg_to_par", "lowest_round")
    assert cards == [("Ana Lee", 2, "68.50", 1, "-1.50", 68), ("Bo Ray", 2, "69.50", 2, "-0.50", 69), ("Cy Fox", 1, "75.00", None, "5.00", 75)]
    assert rows(R.player_scoring(pr, rr).filter("season_year = '2025'"), "player_name", "rounds_logged", "scoring_avg") == [("Ana Lee", 0, None), ("Bo Ray", 0, None)]
    assert rows(R.round_profile(rr), "round_no", "rounds", "avg_strokes", "avg_to_par") == [(1, 3, "71.00", "1.000"), (2, 2, "69.00", "-1.000")]
    assert rows(R.score_distribution(rr), "score_to_par", "rounds", "share_pct") == [(-1, 2, "40.00"), (-2, 1, "20.00"), (0, 1, "20.00"), (5, 1, "20.00")]
    assert rows(R.outcome_mix(pr), "player_status", "results", "share_pct") == [("complete", 4, "80.0"), ("cut", 1, "20.0")]
    assert rows(R.lowest_rounds(rr, pr, 2), "row_no", "player_name", "strokes") == [(1, "Ana Lee", 68), (2, "Ana Lee", 69)]


def test_one_player_or_event(wh):
    pr, tr, rr = wh.player_results, wh.team_results, wh.round_results
    history = R.player_history(pr, rr).filter("player_id = '1'")
    assert rows(history, "row_no", "season_year", "finish_rank", "round_strokes", "total_strokes") == [(1, "2025", 2, [], None), (2, "2026", 1, [68, 69], 137)]
    board = R.event_leaderboard(pr, rr).filter("tournament_id = '006'")
    assert rows(board, "row_no", "player_name", "total_strokes") == [(1, "Ana Lee", 137), (2, "Bo Ray", 139), (3, "Cy Fox", 75)]
    assert rows(R.select_results(pr, "1", ["2026"], "2"), "tournament_id") == [("006",)]
    assert rows(R.search_results(pr, tr, "FOX"), "kind", "name") == [("player", "Cy Fox")]
    assert rows(R.search_results(pr, tr, "e / d"), "kind", "name") == [("team", "Ana Lee / Di Poe")]
    history = rows(R.history_export_rows(pr, "1", "2"), "event_end_date", "finish_position", order=True)
    assert history == [(DAY, "1"), (DAY, "T2")]


def test_identities(wh):
    pr, tr = wh.primary_player_results, wh.team_results
    people = R.player_identities(pr, tr)
    assert rows(people, "player_id", "player_name", "source") == [("1", "Ana Lee", "results"), ("2", "Bo Ray", "results"), ("3", "Cy Fox", "results"), ("4", "Di Poe", "team_member")]
    assert rows(R.tournament_identities(pr, tr), "tournament_id", "tournament_name") == [("006", "Test Open"), ("009", "Test Open"), ("010", "Pairs Cup")]
    directory = wh.spark.createDataFrame([("1", "Peru", "PER"), ("2", "Chad", "TC"), ("9", "Fiji", "FIJ")], "player_id string, country string, country_code string")
    league = wh.spark.createDataFrame([("espn-1", "Péru", "PER"), ("espn-2", "Spain", "ESP")], "player_id string, country string, country_code string")
    assert rows(R.country_codes(directory, people, league), "country_code", "country_name") == [("ESP", "Spain"), ("PER", "Peru")]


def test_health(wh):
    found = rows(H.checkpoint_reconciliation(wh.checkpoint_state, wh.player_results, wh.team_results), *H.checkpoint_reconciliation(wh.checkpoint_state, wh.player_results, wh.team_results).columns)
    assert [r[-1] for r in sorted(found, key=lambda r: r[2])] == [True, False, True]
    assert rows(H.ingestion_runs(wh.tables["result_rows"]), "source_run_id", "raw_rows") == [(RUNS[0], 3), (RUNS[1], 2), (RUNS[2], 1)]
    profile = {r.check_name: (r.flagged, r.total) for r in Q.quality_profile(wh.player_results, wh.tables["result_rows"], wh.excluded_raw_rows, wh.checkpoint_state).collect()}
    assert (profile["no_finish_rank"], profile["zero_rounds"], profile["excluded_raw_rows"]) == ((1, 5), (2, 5), (0, 6))


def test_sql_functions(spark):
    sql.register_functions(spark)
    dates = [{"$date": {"$numberLong": "1768694400000"}}, {"$date": 1768694400000}, {"$date": "2026-01-18T23:00:00-05:00"}, "2026-01-18T00:00:00+09:00", {"$date": "soon"}, 7]
    cells = spark.createDataFrame([(i, json.dumps(d)) for i, d in enumerate(dates)] + [(6, "no json"), (7, None)], "i int, value string")
    assert [r.d for r in cells.selectExpr("i", "event_date(value) AS d").orderBy("i").collect()] == [DAY] * 4 + [None] * 4
    scores = spark.createDataFrame([(i, s) for i, s in enumerate(["E", " e ", "-3", "+12", "+ 3", "1234", "", "WD", None])], "i int, value string")
    assert [r.s for r in scores.selectExpr("i", "score_to_par(value) AS s").orderBy("i").collect()] == [0, 0, -3, 12, None, None, None, None, None]
