"""Streamed state equals the same state computed in batch."""

from __future__ import annotations

from parline.plans import jobs
from parline.plans.warehouse import Warehouse
from parline.streaming.outcomes import run_totals


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_checkpoint_state_stream_equals_batch(spark, medium):
    _same(jobs.checkpoint_state(spark, medium), jobs.checkpoint_state_batch(spark, medium))
    _same(jobs.league_checkpoint_state(spark, medium), Warehouse.open(spark, medium).league_checkpoint_state)


def test_run_outcome_totals_stream_equals_batch(spark, medium):
    w = Warehouse.open(spark, medium)
    batch = run_totals(w.tables["landed_responses"], w.scheduled_events)
    _same(jobs.run_outcome_totals(spark, medium), batch)
