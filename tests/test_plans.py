"""Plan properties: no Python per row, no Cartesian products, gate joins
broadcast the checkpoint side, and scans prune columns."""

from __future__ import annotations

import pytest

from parline.plans import jobs

READ_ONLY_JOBS = [
    "completed_results", "player_season_summary", "season_leaders", "career_summary", "standings_page",
    "tournament_summary", "player_cards", "course_difficulty", "score_distribution", "outcome_mix",
    "results_with_country", "wins_by_country", "overview_metrics", "event_winners", "warehouse_inventory",
    "checkpoint_reconciliation", "schedule_coverage", "quality_gate", "constraint_violations",
    "quality_profile", "validate_leaderboards", "event_outcomes", "split_leaderboards", "lowest_rounds",
    "latest_winners", "available_seasons", "country_codes", "search_results",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_and_no_cartesian_product(spark, medium, name):
    plan = _plan(getattr(jobs, name)(spark, medium))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF"):
        assert node not in plan, f"{name} plans {node}"


def test_gate_join_broadcasts_checkpoints_and_prunes_scan(spark, medium):
    plan = _plan(jobs.completed_results(spark, medium))
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<id:bigint,ingested_at:timestamp,source_run_id:string,payload:string>" in plan
    summary = _plan(jobs.player_season_summary(spark, medium))
    assert "SortMergeJoin" not in summary


def test_meetings_are_added_up_by_number(spark, small):
    assert "keys=[no#" in _plan(jobs.head_to_head(spark, small))
