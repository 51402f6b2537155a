"""Checks at zero and firing on injected faults; all-or-nothing publish;
replayed loads store nothing twice; export format."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from parline.operators import quality as Q
from parline.plans import jobs, weekly
from parline.plans.warehouse import Warehouse
from parline.sources import exports, published, versions
from tests import builders as B


def _gate(wh, pr=None, tr=None):
    return {
        r.check_name: r.violations
        for r in Q.quality_gate(
            wh.checkpoint_state, wh.league_checkpoint_state, wh.completed_entries,
            pr if pr is not None else wh.player_results, tr if tr is not None else wh.team_results,
        ).collect()
    }


def _small(spark):
    rows = [B.raw(1, B.player_payload("123", "Ana", "Lee", "1", "-3")),
            B.raw(2, B.player_payload("124", "Bo", "Ray", "2", "-2"))]
    return B.warehouse(spark, result_rows=rows, event_checkpoints=[B.checkpoint(count=2)])


def test_checks_zero_then_fire_on_injected_faults(spark):
    wh = _small(spark)
    assert set(_gate(wh).values()) == {0}
    dropped = wh.player_results.filter(F.col("player_id") != "124")
    assert _gate(wh, pr=dropped)["player_count"] == 1
    renamed = wh.player_results.withColumn(
        "player_name", F.when(F.col("player_id") == "123", F.lit("Stevens/ Barjon")).otherwise(F.col("player_name"))
    )
    assert _gate(wh, pr=renamed)["team_in_player_results"] == 1
    odd_score = wh.player_results.withColumn("score_text", F.lit("+ 3")).withColumn("score_to_par", F.lit(None).cast("int"))
    assert _gate(wh, pr=odd_score)["unexpected_score_format"] == 2
    short = B.warehouse(spark, result_rows=[B.raw(1, B.player_payload("123", "Ana", "Lee", "1", "-3"))],
                        event_checkpoints=[B.checkpoint(count=2)])
    assert _gate(short)["checkpoint_counts"] == 1


def test_empty_inputs_fire_only_no_completed_events(spark):
    gate = _gate(B.warehouse(spark))
    assert {k for k, v in gate.items() if v} == {"no_completed_events"}
    cons = {r.check_name: r.violations for r in B.warehouse(spark).constraint_violations().collect()}
    assert set(cons.values()) == {0}


def test_constraints_fire_on_duplicates_and_unknown_status(spark):
    p = B.player_payload("123", "Ana", "Lee", "1", "-3")
    wh = B.warehouse(
        spark, result_rows=[B.raw(1, p), B.raw(2, p)],
        event_checkpoints=[B.checkpoint(count=2), B.checkpoint(tid="009", status="paused")],
    )
    cons = {r.check_name: r.violations for r in wh.constraint_violations().collect()}
    assert cons["pr_duplicate_key"] == 1 and cons["unknown_checkpoint_status"] == 1


def test_failed_gate_keeps_previous_version(spark):
    store = tempfile.mkdtemp(prefix="parline-publish-")
    good = published.publish_analytics(_small(spark), store)
    assert good.published and published.current_version(spark, store) == good.version
    short = B.warehouse(spark, result_rows=[B.raw(1, B.player_payload("123", "Ana", "Lee", "1", "-3"))],
                        event_checkpoints=[B.checkpoint(count=2)])
    bad = published.publish_analytics(short, store)
    assert not bad.published and "checkpoint_counts" in bad.failing
    assert published.current_version(spark, store) == good.version
    assert published.read_published(spark, store)["player_results"].count() == 2
    assert published.read_published(spark, store)["league_countries"].count() == 0


def test_replayed_weekly_load_stores_nothing_twice(spark, medium):
    store = tempfile.mkdtemp(prefix="parline-store-")
    first = sorted(tuple(r) for r in weekly.ingest_primary(spark, medium, store).collect())
    raw1 = weekly.RawStore(spark, medium, store).appended("result_rows", weekly.RUN_PART).count()
    ck1 = weekly.RawStore(spark, medium, store).appended("event_checkpoints", weekly.RUN_PART).count()
    again = sorted(tuple(r) for r in weekly.ingest_primary(spark, medium, store).collect())
    st = weekly.RawStore(spark, medium, store)
    assert first == again
    assert st.appended("result_rows", weekly.RUN_PART).count() == raw1
    assert st.appended("event_checkpoints", weekly.RUN_PART).count() == ck1
    done = [r for r in first if r[4] == "complete"]
    assert done and raw1 == sum(r[6] for r in done)


def test_csv_export_format(spark):
    # Made-up rows for the export test.
    df = spark.createDataFrame(
        [("-3", -3, 'say "hi"', None), ("=1+1", 4, "ok", "x")], "a string, b int, c string, d string"
    )
    out = os.path.join(tempfile.mkdtemp(prefix="parline-csv-"), "report")
    exports.export_csv(df.coalesce(1), out)
    text = open(glob.glob(os.path.join(out, "part-*.csv"))[0], encoding="utf-8", newline="").read()
    assert text.startswith('"a","b","c","d"\r\n')
    assert "\"'-3\",\"-3\",\"say \"\"hi\"\"\",\"\"" in text
    assert "\"'=1+1\",\"4\"" in text
    single = os.path.join(tempfile.mkdtemp(prefix="parline-csv1-"), "report")
    exports.export_csv(df, single, single_file=True)
    one = open(glob.glob(os.path.join(single, "part-*"))[0], encoding="utf-8", newline="").read()
    assert one.startswith('﻿"a","b","c","d"\r\n')
    back = exports.read_csv(spark, out, ["a", "b", "c", "d"]).collect()
    with pytest.raises(Exception, match="already exists"):
        exports.export_csv(df, out)
    assert sorted(r.a for r in back) == ["'-3", "'=1+1"] and {r.d for r in back} == {"", "x"}


def test_json_export_round_trip(spark, medium):
    pr = Warehouse.open(spark, medium).player_results
    back = jobs.export_results_json(spark, medium)
    assert back.exceptAll(pr).count() == 0 and pr.exceptAll(back).count() == 0


def test_incremental_ingest_restart_adds_nothing(spark, medium):
    from parline.streaming.ingest import incremental_ingest

    store = tempfile.mkdtemp(prefix="parline-stream-")
    first = sorted(tuple(r) for r in incremental_ingest(spark, medium, store).collect())
    st = weekly.RawStore(spark, medium, store)
    raw = st.appended("result_rows", weekly.RUN_PART).count()
    again = sorted(tuple(r) for r in incremental_ingest(spark, medium, store).collect())
    assert first == again and first
    assert weekly.RawStore(spark, medium, store).appended("result_rows", weekly.RUN_PART).count() == raw


def test_weekly_run_transform_only_publishes_small_tables(spark, small):
    store = tempfile.mkdtemp(prefix="parline-weekly-")
    rows = weekly.weekly_run(spark, small, store, transform_only=True).collect()
    assert [(r.step, r.status) for r in rows] == [("publish", "published")]
    tables = published.read_published(spark, f"{store}/analytics")
    assert tables["player_results"].count() > 0


def test_successive_runs_are_stored_together(spark, medium):
    store = tempfile.mkdtemp(prefix="parline-store-")
    for load, table in ((weekly.ingest_primary, "event_checkpoints"), (weekly.ingest_league, "league_checkpoints")):
        load(spark, medium, store)
        assert len(versions.latest_attempts(spark, f"{store}/{table}", "run=")) > 1
        assert len(versions.list_dir(spark, f"{store}/{table}")) == 1


def test_raw_rows_are_written_from_schedules_read_before(spark, small, tmp_path, monkeypatch):
    read, append = {}, weekly.RawStore.append_all

    def watched(store, name, part, keys, df, place):
        read[name] = df.inputFiles()
        return append(store, name, part, keys, df, place)

    monkeypatch.setattr(weekly.RawStore, "append_all", watched)
    weekly.ingest_primary(spark, small, str(tmp_path))
    assert read["result_rows"] and not any("schedule_fetches" in file for file in read["result_rows"])
