"""Links, careers, field strength, course history and adjusted scoring, with worked-out or dense results.

All names, IDs and scores here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from parline.operators import adjusted, fields, golfers
from parline.operators import reports as R

PR = (
    "org_id string, season_year string, tournament_id string, player_id string, player_name string, event_end_date date, "
    "finish_rank int, finish_position string, score_to_par int, tournament_name string"
)
RR = "org_id string, season_year string, tournament_id string, player_id string, round_no int, strokes int, course_name string, score_to_par int"


def result(org, event, player, name, rank, day=1, season="2026", score=None):
    return (org, season, event, player, name, day and dt.date(int(season), 1, day), rank, str(rank) if rank else "CUT", score, f"Event {event}")


def test_links_need_one_partner_and_no_other_country(spark):
    names = {"1": "José Ørn-Smith", "2": "Li Wu", "3": "Al Ray", "4": "Al Ray", "5": "Jo Fox", "6": "-", "7": "Bo Dee Jr."}
    others = {"espn-1": "JOSE ORN SMITH", "espn-2": "Li Wu", "espn-3": "al ray", "espn-5": "Jo Fox", "espn-6": "-", "espn-7": "Bo Dee"}
    rows = [result("1", "a", i, n, 1) for i, n in names.items()] + [result("eur", "b", i, n, 1) for i, n in others.items()]
    rows += [result("1", "c", "2", "Zz", 1), result("1", "c", None, "Li Wu", 1)]
    countries = spark.createDataFrame([("2", "CHN"), ("espn-2", "CHN"), ("5", "USA"), ("espn-5", "CAN"), ("1", "DEN")], "player_id string, country_code string")
    found = {(r.player_id, r.league_player_id): (r.player_name, r.status) for r in golfers.player_links(spark.createDataFrame(rows, PR), countries).collect()}
    assert found == {
        ("1", "espn-1"): ("José Ørn-Smith", "linked"), ("2", "espn-2"): ("Li Wu", "linked"), ("5", "espn-5"): ("Jo Fox", "conflict"),
        ("3", "espn-3"): ("Al Ray", "ambiguous"), ("4", "espn-3"): ("Al Ray", "ambiguous"),
    }


def test_careers_join_linked_ids(spark):
    rows = [
        result("1", "a", "1", "Jo Fox", 1, 3), result("eur", "b", "espn-1", "J. Fox", 10, 9), result("eur", "c", "espn-1", "J. Fox", None, 2, "2025"),
        result("eur", "b", "espn-2", "Al Ray", 2, 9), result("1", "a", None, "Who", 5), result("liv", "d", None, "Who", None),
    ]
    links = spark.createDataFrame([("1", "espn-1", "linked"), ("1", "espn-2", "ambiguous")], "player_id string, league_player_id string, status string")
    found = {r.golfer_id: r for r in golfers.cross_tour_careers(spark.createDataFrame(rows, PR), links).collect()}
    fox = found["1"]
    assert (fox.player_name, fox.player_ids, fox.tours) == ("J. Fox", ["1", "espn-1"], ["1", "eur"])
    assert (fox.starts, fox.wins, fox.top_10s, fox.cuts, fox.best_finish, fox.seasons_played) == (3, 1, 2, 1, 1, 2)
    assert (str(fox.top10_rate), str(fox.avg_finish)) == ("66.7", "5.5")
    assert (found["espn-2"].starts, found[None].starts, found[None].player_ids) == (1, 2, [None])


def test_field_strength_matches_standings_worked_out_per_event(spark):
    rng = random.Random(5)
    days = {event: rng.randrange(1, 9) for event in "abcdefghijkl"}
    rows = [result("1", e, str(p), f"P{p % 7}", rng.choice([1, 2, 9, 30, None]), d) for e, d in days.items() for p in rng.sample(range(20), 9)]
    rows += [result("1", "a", None, "P1", 1, days["a"]), result("1", "z", "3", "P3", 1, None)]
    pr = spark.createDataFrame(rows, PR)
    found = {r.tournament_id: (r.field, r.ranked, r.strength_pct) for r in fields.field_strength(pr, 5).collect()}
    for event, day in {**days, "z": None}.items():
        career = R.career_summary(pr.filter(F.col("player_id").isNotNull() & (F.col("event_end_date") < F.lit(day and dt.date(2026, 1, day))))).collect()
        first = {r.player_id for r in sorted(career, key=lambda r: (-r.wins, -r.top_10s, r.player_name, r.player_id))[:5]}
        field = [r[3] for r in rows if r[2] == event]
        ranked = sum(p in first for p in field)
        share, expected = found[event][2], 100 * ranked / len(field)
        assert found[event][:2] == (len(field), ranked)
        assert share is None if not first else abs(float(share) - expected) <= 0.0501


def test_course_history(spark):
    rows = [("1", "2026", "a", "1", 1, 70, "Dunes", -2), ("1", "2026", "a", "2", 1, 71, "Dunes", None), ("1", "2026", "b", "1", 1, None, "Dunes", 1),
            ("1", "2026", "a", "1", 2, 69, "Links", -3), ("1", "2025", "a", "1", 1, None, "Dunes", None), ("1", "2026", "a", "1", 3, 60, None, -9)]
    pr = [result("1", "a", "1", "Al", 1, score=-8), result("1", "b", "1", "Al", 1, score=-11), result("1", "b", "2", "Bo", 2, score=-20)]
    found = {(r.course_name, r.season_year): tuple(r)[2:] for r in fields.course_history(spark.createDataFrame(pr, PR), spark.createDataFrame(rows, RR)).collect()}
    shown = {k: tuple(None if x is None else str(x) for x in v) for k, v in found.items()}
    assert shown == {
        ("Dunes", "2026"): ("2", "3", "70.50", "-0.500", "-11"), ("Links", "2026"): ("1", "1", "69.00", "-3.000", "-8"), ("Dunes", "2025"): ("1", "1", None, None, None),
    }


def test_adjusted_scoring_matches_a_dense_solution(spark):
    rng = np.random.default_rng(6)
    rows = [(org, "2026", f"e{g}", f"p{p}", 1, int(rng.integers(64, 80)) + g, None if g % 2 else "Dunes", 0)
            for org, n in (("1", 25), ("2", 6)) for g in range(12) for p in rng.choice(n, 5, replace=False)]
    found = {(r.org_id, r.player_id): r for r in adjusted.adjusted_scoring(spark.createDataFrame(rows, RR)).collect()}
    for org in ("1", "2"):
        mine = [r for r in rows if r[0] == org]
        players, groups = sorted({r[3] for r in mine}), sorted({r[2] for r in mine})
        design = np.zeros((len(mine) + len(players), len(players) + len(groups)))
        for i, r in enumerate(mine):
            design[i, players.index(r[3])] = design[i, len(players) + groups.index(r[2])] = 1
        design[len(mine) :, : len(players)] = np.eye(len(players)) * 10**0.5
        strokes = np.array([r[5] for r in mine], dtype=float)
        exact = np.linalg.lstsq(design, np.r_[strokes, np.zeros(len(players))])[0][: len(players)]
        assert abs(exact.sum()) < 1e-9
        assert np.allclose([found[org, p].adjusted_avg for p in players], strokes.mean() + exact, atol=7e-4)
    harder = [(*r[:5], r[5] + (r[2] == "e3"), *r[6:]) for r in rows]
    again = {(r.org_id, r.player_id): r for r in adjusted.adjusted_scoring(spark.createDataFrame(harder, RR)).collect()}
    shift = {k: again[k].adjusted_avg - found[k].adjusted_avg for k in found if k[0] == "1"}
    assert max(shift.values()) - min(shift.values()) < 2e-3


def test_days_are_covered_once_by_few_stretches(spark):
    spans = spark.createDataFrame([(a, b) for a in (1, 2, 7) for b in (8, 13, 1000)], "a long, b long")
    for r in spans.select("a", "b", fields.stretches(F.col("a"), F.col("b")).alias("found")).collect():
        days = sorted(d for s in r.found for d in range(s.place * s.size, (s.place + 1) * s.size))
        assert days == list(range(r.a, r.b)) and len(r.found) <= 18
