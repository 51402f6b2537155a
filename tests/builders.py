"""Small landed tables built in the test, for rule-by-rule checks.

All names, IDs and payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from parline.plans.warehouse import Warehouse
from parline.sources.tables import SCHEMAS, LandedTables

T0 = dt.datetime(2026, 1, 20, 6, 0, 0)
RUN = "11111111-1111-1111-1111-111111111111"


def schedule(tid="006", fmt="stroke", end_ms=1768694400000, name="Test Open"):
    return {
        "tournId": tid, "name": name, "format": fmt,
        "date": {"end": {"$date": {"$numberLong": str(end_ms)}}, "weekNumber": "3"},
        "purse": {"$numberInt": "1000"}, "winnersShare": {"$numberInt": "180"},
        "fedexCupPoints": {"$numberInt": "500"},
    }


def player_payload(pid, first, last, position, total, rounds=None, year="2026", tid="006", fmt="stroke",
                   status="complete"):
    player = {"playerId": pid, "firstName": first, "lastName": last, "position": position, "total": total,
              "status": status}
    if rounds is not None:
        player["rounds"] = rounds
    return json.dumps({
        "tournament": {"orgId": "1", "year": year, "tournId": tid, "status": "Official",
                       "cutLines": [{"cutScore": "+1", "cutCount": {"$numberInt": "65"}}]},
        "player": player,
        "schedule": schedule(tid, fmt),
    })


def team_payload(team_id, members, position, total, year="2026", tid="006"):
    return json.dumps({
        "tournament": {"orgId": "1", "year": year, "tournId": tid, "status": "Official"},
        "team": {"teamId": team_id, "position": position, "total": total, "players": members},
        "schedule": schedule(tid, "team"),
    })


def round_(no, strokes, to_par, course="Course A"):
    return {"roundId": {"$numberInt": str(no)}, "strokes": {"$numberInt": str(strokes)},
            "scoreToPar": to_par, "courseName": course}


def checkpoint(tid="006", year="2026", status="complete", run=RUN, count=1, when=T0, name="Test Open"):
    return ("1", year, tid, name, status, run if status == "complete" else None, count, None, when)


def tables(spark, **rows) -> LandedTables:
    t = LandedTables(spark, "/nonexistent")
    for name, schema in SCHEMAS.items():
        t.override(name, spark.createDataFrame(rows.get(name, []), schema))
    return t


def warehouse(spark, **rows) -> Warehouse:
    return Warehouse(spark, tables(spark, **rows))


def raw(i, payload, run=RUN, when=T0):
    return (i, when, run, payload)
