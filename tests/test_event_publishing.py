"""Publishing event by event, dashboard files, changes between versions, and backfills beside weekly loads.

All names, IDs and payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import json

import pytest

from parline.operators import quality as Q
from parline.operators import reports as R
from parline.operators.quarantine import version_changes
from parline.plans import jobs, weekly
from parline.sources import dashboard, published
from tests import builders as B

SECOND = "22222222-2222-2222-2222-222222222222"


def two_events(spark, total="-3", count=1):
    """One sound event, and one whose total and row count can be spoiled."""
    rows = [B.raw(1, B.player_payload("123", "Ana", "Lee", "1", "-3")), B.raw(2, B.player_payload("124", "Bo", "Ray", "1", total, tid="007"), run=SECOND)]
    return B.warehouse(spark, result_rows=rows, event_checkpoints=[B.checkpoint(), B.checkpoint(tid="007", run=SECOND, count=count)])


def test_one_bad_event_does_not_hold_back_the_other(spark, tmp_path):
    store = str(tmp_path)
    found = {r.tournament_id: (r.player_rows, r.failed_checks, r.published) for r in published.publish_with_quarantine(two_events(spark, "+ 3", 2), store).collect()}
    assert found == {"006": (1, [], True), "007": (1, ["checkpoint_counts", "unexpected_score_format"], False)}
    assert [r.tournament_id for r in published.read_published(spark, store)["player_results"].collect()] == ["006"]
    version = published.current_version(spark, store)
    held = spark.read.parquet(f"{store}/versions/{version}/quarantine/player_results").collect()
    assert [(r.player_id, r.failed_checks) for r in held] == [("124", ["checkpoint_counts", "unexpected_score_format"])]
    bad = B.warehouse(spark, result_rows=[B.raw(1, B.player_payload("123", "Ana", "Lee", "1", "??"))], event_checkpoints=[B.checkpoint()])
    with pytest.raises(Q.QualityError, match="unexpected_score_format"):
        published.publish_with_quarantine(bad, store)
    assert published.current_version(spark, store) == version


def test_only_changed_events_are_published_again(spark, tmp_path):
    store, later = str(tmp_path), B.T0 + dt.timedelta(days=1)
    flag = {"alt": "Peru", "href": "/per.png"}

    def board(i, event, country):
        athlete = {"id": "9", "displayName": "Cy", "flag": country}
        body = {"id": event, "name": "Cup", "endDate": "2026-01-18", "competitions": [{"competitors": [{"athlete": athlete, "score": {"displayValue": "E"}}]}]}
        return (i, "eur", "2026", event, B.T0, json.dumps(body))

    def entry(i, tid, run, total="-3"):
        return B.raw(i, B.player_payload(str(i), "Ana", "Lee", "1", total, tid=tid), run=run)

    rows = [entry(1, "001", "a"), entry(2, "002", "b"), entry(3, "003", "c", "??"), entry(4, "004", "d"), entry(5, "002", "e"), entry(6, "005", "f"), entry(7, "006", "g", "??")]
    boards = [board(1, "x", flag), board(2, "y", {"alt": "Chad", "href": "/cha.png"})]
    first = [B.checkpoint(tid=t, run=r) for t, r in (("001", "a"), ("002", "b"), ("003", "c"), ("004", "d"))]
    then = [B.checkpoint(tid="002", run="e", when=later), B.checkpoint(tid="004", status="failed", when=later), B.checkpoint(tid="005", run="f", when=later),
            B.checkpoint(tid="006", run="g", when=later), first[0]]
    logged = [("eur", "2026", e, "Cup", "complete", i, 1, None, B.T0) for i, e in ((1, "x"), (2, "y"))]
    common = {"result_rows": rows, "league_boards": boards}
    published.publish_with_quarantine(B.warehouse(spark, event_checkpoints=first, league_checkpoints=logged[:1], **common), store)
    now = B.warehouse(spark, event_checkpoints=first + then, league_checkpoints=logged, **common)
    found = {r.tournament_id: tuple(r)[3:] for r in published.publish_changed_events(now, store).collect()}
    assert found == {"001": ("carried", 1, 0), "002": ("rebuilt", 1, 0), "004": ("removed", 0, 0), "005": ("added", 1, 0), "x": ("carried", 1, 0), "y": ("added", 1, 0)}

    def contents(root):
        path = f"{root}/versions/{published.current_version(spark, root)}"
        kept = {**published.read_version(spark, path), "held": published.read_quarantine(spark, path), "verdicts": published.read_verdicts(spark, path)}
        return {name: sorted(map(str, df.collect())) for name, df in kept.items()}

    published.publish_with_quarantine(now, f"{store}/whole")
    assert contents(store) == contents(f"{store}/whole")
    own = spark.read.parquet(f"{store}/versions/{published.current_version(spark, store)}/player_results")
    assert {r.tournament_id for r in own.collect()} == {"002", "005", "y"}
    assert {r.action for r in published.publish_changed_events(now, store).collect()} == {"carried"}
    assert contents(store) == contents(f"{store}/whole")


def test_dashboard_files_are_written_once_per_version(spark, tmp_path):
    store = str(tmp_path)
    wh = two_events(spark)
    published.publish_with_quarantine(wh, store)
    fetches = spark.createDataFrame([("1", "2026", B.T0, "{}")], wh.tables["schedule_fetches"].schema)
    path = dashboard.write_dashboard_files(spark, store, fetches)
    assert dashboard.write_dashboard_files(spark, store, fetches) == path
    files = glob.glob(f"{path}/org_id=1/season_year=2026/*.gz")
    assert len(files) == 1 and len(glob.glob(f"{path}/*/*/*.gz")) == 1
    lines = [json.loads(line) for line in gzip.open(files[0], "rt", encoding="utf-8")]
    result = next(r for r in lines if r["table"] == "player_results" and r["player_id"] == "123")
    assert (result["event_end_date"], result["score_to_par"], result["finish_rank"]) == ("2026-01-18", -3, 1)
    row = dashboard.dashboard_summary(spark, path).first()
    assert tuple(row) == ("1", "2026", 2, 0, 2, 0, dt.date(2026, 1, 18), B.T0)
    published.publish_with_quarantine(wh, store)
    assert dashboard.write_dashboard_files(spark, store, fetches) != path


def test_unchanged_tables_are_published_once(spark, small, tmp_path):
    first = jobs.dashboard_files(spark, small, str(tmp_path)).collect()
    version = published.current_version(spark, str(tmp_path))
    assert sorted(jobs.dashboard_files(spark, small, str(tmp_path)).collect()) == sorted(first)
    assert published.current_version(spark, str(tmp_path)) == version


def test_changes_between_versions(spark):
    columns = published.PUBLISHED["player_results"][0]

    def rows(*results):
        made = [("1", "2026", "006", player, "Open", None, name, "1", 1, text, None, None, 4, raw, "run", None) for player, name, text, raw in results]
        return spark.createDataFrame(made, columns)

    old = rows(("1", "Al", "-3", 1), ("2", "Bo", None, 2), ("3", "Cy", "E", 3), (None, "X", "E", 4), (None, "Y", "E", 5), ("5", "Di", "E", 6), ("5", "Di", "E", 7))
    new = rows(("1", "Al", "-3", 9), ("2", "Bø", "E", 2), ("4", "Ed", "E", 3), (None, "Y", "E", 8), (None, "X", "E", 9), ("5", "Di", "E", 6))
    found = {r.player_id: (r.change, r.changed_columns) for r in version_changes(old, new).collect()}
    repeated = found.pop("5")
    assert repeated[0] == "changed" and "player_name" in repeated[1]
    assert found == {"2": ("changed", ["player_name", "score_text"]), "3": ("removed", []), "4": ("added", [])}
    assert version_changes(old, old).isEmpty()


def test_backfills_hide_nothing_and_move_on(spark, small, tmp_path):
    store = str(tmp_path)
    weekly.ingest_primary(spark, small, store, max_requests=60, limit=1)
    stored = weekly.RawStore(spark, small, store)
    entries = {r.id for r in stored.appended("result_rows", weekly.RUN_PART).collect()}
    tried = []
    for _ in range(2):
        tried.append({(r.tournament_id, r.status) for r in jobs.backfill_primary_season(spark, small, limit=1, retry_failed=True, store=store).collect()})
        now = [r.id for r in stored.appended("result_rows", weekly.RUN_PART).collect()]
        assert entries <= set(now) and len(now) == len(set(now))
        entries = set(now)
    assert not {e for e, status in tried[0] if status == "complete"} & {e for e, _ in tried[1]}


def test_league_retries_leave_complete_events_alone(spark, small, tmp_path):
    first = {r.event_id: r.status for r in jobs.retry_league_events(spark, small, store=str(tmp_path)).collect()}
    again = {r.event_id: r.status for r in jobs.retry_league_events(spark, small, store=str(tmp_path)).collect()}
    assert again == {event: status for event, status in first.items() if status != "complete"}


def test_missing_assets_follow_the_newest_log_row(spark):
    people = spark.createDataFrame([("1", "Al"), ("2", "Bo"), ("3", "Cy")], "player_id string, player_name string")
    events = spark.createDataFrame([("1", "006", "Open"), ("2", "006", "Cup")], "org_id string, tournament_id string, tournament_name string")
    log = [("players", "1", "available", 1), ("players", "2", "available", 1), ("players", "2", "unavailable", 2), ("tournaments", "2/006", "available", 1)]
    manifest = spark.createDataFrame(log, "kind string, asset_id string, status string, checked_at int")
    found = sorted(tuple(r) for r in R.missing_assets(people, events, manifest).collect())
    assert found == [("players", "2", "Bo", 1, 2), ("players", "3", "Cy", 1, 2), ("tournaments", "1/006", "Open", 1, 1)]


def test_exported_events_keep_repeated_and_nameless_entries(spark):
    rows = [B.raw(i, B.player_payload(p, "Ana", "Lee", pos, "-3")) for i, p, pos in ((1, "1", "2"), (2, "1", "2"), (3, None, "1"), (4, None, "CUT"))]
    wh = B.warehouse(spark, result_rows=rows, event_checkpoints=[B.checkpoint(count=4)])
    lookup = spark.createDataFrame([("1", "Peru")], "player_id string, country string")
    key = {"org_id": "1", "season_year": "2026", "tournament_id": "006"}
    found = R.event_export_rows(wh.player_results, wh.team_results, lookup, key).collect()
    assert [(r.position, r.country, r.tournament) for r in found] == [("1", None, "Test Open"), ("2", "Peru", "Test Open"), ("2", "Peru", "Test Open"), ("CUT", None, "Test Open")]


def test_the_earlier_version_is_built_from_entries_read_once(spark, small, tmp_path, monkeypatch):
    publish, used = published.publish_with_quarantine, []

    def watched(wh, root):
        verdicts = publish(wh, root)
        used.append((wh.completed_entries, wh.completed_entries.is_cached, wh.league_results.is_cached))
        return verdicts

    monkeypatch.setattr(published, "publish_with_quarantine", watched)
    jobs.publish_changed_events(spark, small, store=str(tmp_path))
    [(entries, *kept)] = used
    assert kept == [True, True] and not entries.is_cached
