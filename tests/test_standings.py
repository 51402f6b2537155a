"""Standings by round, meetings of two players, and the directory's history, with worked-out results.

All names, IDs and scores here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from parline.operators import model as M
from parline.operators import standings
from tests import builders as B
from tests.test_comparisons import PR, result


def test_round_standings_drop_players_without_every_round(spark):
    cards = {
        1: [(1, "-2"), (2, "+3")], 2: [(2, "-1"), (1, "E")], 3: [(1, "-2")], 4: [(1, "E"), (3, "-9")],
        5: [(1, "+1"), (1, "+1")], 6: [(1, "WD"), (2, "-5")], 7: [(2, "-3"), (2, "-3")], 8: [], 9: [(1, "E"), (2, None)],
    }
    rows = [B.raw(i, B.player_payload(str(i), "P", str(i), "1", "E", [B.round_(n, 70, s) for n, s in card])) for i, card in cards.items()]
    points = B.raw(20, B.player_payload("20", "P", "20", "1", "9", [B.round_(1, 70, "+9")], tid="007", fmt="stableford"))
    wh = B.warehouse(spark, result_rows=[*rows, points], event_checkpoints=[B.checkpoint(), B.checkpoint(tid="007")])
    found = {(r.raw_id, r.round_no): tuple(r)[6:] for r in standings.round_standings(wh.completed_entries, wh.event_meta).collect()}
    assert found == {
        (1, 1): ("P 1", -2, -2, "-2", 1, 0, None), (3, 1): ("P 3", -2, -2, "-2", 1, 0, None), (2, 1): ("P 2", 0, 0, "E", 3, 2, None),
        (4, 1): ("P 4", 0, 0, "E", 3, 2, None), (9, 1): ("P 9", 0, 0, "E", 3, 2, None),
        (2, 2): ("P 2", -1, -1, "-1", 1, 0, 2), (1, 2): ("P 1", 3, 1, "+1", 2, 2, -1),
    }


def test_head_to_head_counts_each_event_once(spark):
    rows = [
        result("1", "a", "1", "Al", 2, 1), result("1", "a", "2", "Bo", 5, 1), result("1", "a", "2", "Bo", 1, 1), result("1", "a", None, "X", 1, 1),
        result("1", "b", "1", "Al", 3, 2), result("1", "b", "2", "Bob", None, 2), result("1", "c", "1", "Al", None, 3), result("1", "c", "2", "Bob", None, 3),
        result("1", "a", "1", "Al", 1, 9, "2025"), result("eur", "a", "2", "Bo", 1, 9), result("eur", "a", "10", "Cy", 1, 9),
    ]
    found = sorted(tuple(r) for r in standings.head_to_head(spark.createDataFrame(rows, PR)).collect())
    assert found == [
        ("1", "1", "2", "Al", "Bob", 3, 1, 1, 1, dt.date(2026, 1, 3)), ("eur", "10", "2", "Cy", "Bo", 1, 0, 0, 1, dt.date(2026, 1, 9)),
    ]


def test_directory_history_keeps_the_last_known_country(spark):
    days = [B.T0 + dt.timedelta(days=n) for n in range(4)]
    listed = {
        "r0": {"1": ("Al", "Peru"), "2": ("Bo", "Chad")}, "r1": {"1": ("Al", "Peru"), "3": ("Cy", " ")},
        "r2": {"1": ("Al", None), "2": ("Bo", "Chad")}, "r3": {"1": ("Al B", ""), "2": ("Bo", "Chad")},
    }
    rows = []
    for day, (run, players) in zip(days, listed.items()):
        for player, (name, country) in players.items():
            rows += [(len(rows) + n, day, run, json.dumps({"id": player, "displayName": shown, "country": country})) for n, shown in enumerate(("Old", name))]
    wh = B.warehouse(spark, directory_rows=rows)
    raw = wh.tables["directory_rows"]
    found = sorted((r.player_id, r.source_run_id, r.display_name, r.country, r.valid_from, r.valid_to, r.known_country) for r in M.directory_history(raw).collect())
    assert found == [
        ("1", "r0", "Al", "Peru", days[0], days[2], "Peru"), ("1", "r2", "Al", None, days[2], days[3], "Peru"), ("1", "r3", "Al B", None, days[3], None, "Peru"),
        ("2", "r0", "Bo", "Chad", days[0], days[1], "Chad"), ("2", "r2", "Bo", "Chad", days[2], None, "Chad"), ("3", "r1", "Cy", None, days[1], days[2], None),
    ]
    current = M.directory_history(raw).filter("valid_to is null").select("player_id", "display_name", "country", "country_code")
    assert sorted(current.collect()) == sorted(wh.player_directory.select(*current.columns).collect())
