"""Forecasts of who makes the cut: accuracy against the plain share, and nothing learned from later events.

All names, IDs and scores here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from parline.operators import forecast

RESULTS = "org_id string, season_year string, tournament_id string, player_id string, event_end_date date, has_cut boolean, made_cut boolean, edge double"


def season(change_from: int = 99):
    """Thirty events of players whose skill is their number; later ones can be turned round."""
    rng = random.Random(3)
    rows = []
    for event in range(30):
        for player in rng.sample(range(60), 40):
            edge = (player - 30) / 15 + rng.gauss(0, 1.5)
            edge = -edge if event >= change_from else edge
            rows.append(("1", "2026", f"e{event}", str(player) if player else None, dt.date(2026, 1, 1) + dt.timedelta(days=event), event != 4, edge > 0, edge))
    return [*rows, ("1", "2026", "undated", "7", None, True, True, 1.0)]


def test_forecasts_learn_from_earlier_events_alone(spark):
    results = spark.createDataFrame(season(), RESULTS)
    past = forecast.past_forecasts(results).persist()
    found = {(r.tournament_id, r.player_id): r for r in past.collect()}
    assert len(found) == 29 * 40 + 1 and not any(k[0] == "e4" for k in found)
    assert (found["undated", "7"].earlier_starts, found["undated", "7"].probability) == (0, 0.5)
    assert {r.probability for k, r in found.items() if k[0] == "e0"} == {0.5}
    for (event, player), row in found.items():
        if event != "undated":
            assert 0 <= row.probability <= 1
            assert row.earlier_starts == sum(r[3] == player and r[4] is not None and r[4] < row.event_end_date for r in season())
    errors = forecast.forecast_errors(past).first()
    assert errors.entries == len(found) and errors.error < errors.plain_error - 0.02
    other = {(r.tournament_id, r.player_id): r.probability for r in forecast.past_forecasts(spark.createDataFrame(season(20), RESULTS)).collect()}
    same = {k for k, r in found.items() if abs(r.probability - other[k]) < 1e-9}
    assert {k for k in found if k[0] in {f"e{n}" for n in range(21)}} <= same and len(same) < len(found)
    entries = spark.createDataFrame([("1", "2027", "next", p) for p in ("1", "59", "new")], "org_id string, season_year string, tournament_id string, player_id string")
    coming = {r.player_id: r.probability for r in forecast.forecast_entries(entries, *forecast.learned(results, past)).collect()}
    assert 0 <= coming["1"] < coming["new"] < coming["59"] <= 1


def test_scores_do_not_go_through_the_driver(spark):
    keys = "org_id string, season_year string, tournament_id string"
    results = spark.createDataFrame([("1", "2026", "a", "7", dt.date(2026, 1, 1), "1", "complete", 5)], f"{keys}, player_id string, event_end_date date, finish_position string, player_status string, raw_id long")
    rounds = spark.createDataFrame([("1", "2026", "a", 5, -2)], f"{keys}, raw_id long, score_to_par int")
    meta = spark.createDataFrame([("1", "2026", "a", "stroke")], f"{keys}, format string")
    rated = forecast.rated_results(results, rounds, meta)
    assert "BroadcastHashJoin [raw_id" not in rated._jdf.queryExecution().executedPlan().toString()
    assert [(r.made_cut, r.edge) for r in rated.collect()] == [(True, 0.0)]
