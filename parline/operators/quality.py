"""Publish-gate checks, key and NOT NULL constraints, and advisory measures.

Each check is a one-row aggregate; the gate unions them and brings at most a
couple of dozen rows to the driver. Check names are stable: callers and
tests match on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parline.functions import scalars as X
from parline.operators.checkpoints import STATUSES
from parline.operators.model import EVENT_KEY

GATE_CHECKS = (
    "checkpoint_counts", "unclassified_raw_rows", "player_count", "espn_player_count", "team_count",
    "team_in_player_results", "missing_player_identity", "unexpected_score_format", "no_completed_events",
)


def _check(name: str, df: DataFrame, value: Column) -> DataFrame:
    return df.agg(value.cast("bigint").alias("violations")).select(
        F.lit(name).alias("check_name"), "violations"
    )


def _count(name: str, df: DataFrame) -> DataFrame:
    return _check(name, df, F.count(F.lit(1)))


def _abs_gap(name: str, a: DataFrame, b: DataFrame) -> DataFrame:
    """|rows of a - rows of b| as one row; ``a`` may carry a ``n`` column."""
    na = a.agg(F.count(F.lit(1)).alias("a"))
    nb = b.agg(F.count(F.lit(1)).alias("b"))
    return na.crossJoin(nb).select(
        F.lit(name).alias("check_name"), F.abs(F.col("a") - F.col("b")).cast("bigint").alias("violations")
    )


def _primary(df: DataFrame) -> DataFrame:
    return df.filter(~X.is_secondary_org("org_id"))


def _secondary(df: DataFrame) -> DataFrame:
    return df.filter(X.is_secondary_org("org_id"))


def checkpoint_counts(state: DataFrame, completed: DataFrame) -> DataFrame:
    """Complete checkpoints whose row count differs from their run's rows."""
    per_run = completed.groupBy("source_run_id").agg(F.count(F.lit(1)).alias("n"))
    done = state.filter(F.col("status") == "complete")
    j = done.join(per_run, "source_run_id", "left")
    return _count("checkpoint_counts", j.filter(F.coalesce("n", F.lit(0)) != F.col("row_count")))


def unclassified_raw_rows(entries: DataFrame) -> DataFrame:
    bad = (F.col("has_player") == F.col("has_team")) | F.col("result_kind").isNull()
    return _check("unclassified_raw_rows", entries, F.count_if(bad))


def player_count(completed: DataFrame, pr: DataFrame) -> DataFrame:
    return _abs_gap("player_count", completed.filter(F.col("result_kind") == "player"), _primary(pr))


def espn_player_count(league_state: DataFrame, pr: DataFrame) -> DataFrame:
    expected = league_state.filter(F.col("status") == "complete").agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("a")
    )
    actual = _secondary(pr).agg(F.count(F.lit(1)).alias("b"))
    return expected.crossJoin(actual).select(
        F.lit("espn_player_count").alias("check_name"),
        F.abs(F.col("a") - F.col("b")).cast("bigint").alias("violations"),
    )


def team_count(completed: DataFrame, tr: DataFrame) -> DataFrame:
    teams = completed.filter(F.col("result_kind").isin("team", "combined_team"))
    return _abs_gap("team_count", teams, tr)


def team_in_player_results(pr: DataFrame) -> DataFrame:
    return _check("team_in_player_results", pr, F.count_if(F.col("player_name").contains("/")))


def missing_player_identity(pr: DataFrame) -> DataFrame:
    bad = (F.trim("player_name") == "") | (F.trim("player_id") == "")
    return _check("missing_player_identity", pr, F.count_if(bad))


def _unexpected(score_text: Column, score: Column) -> Column:
    return (
        score_text.isNotNull()
        & score.isNull()
        & ~F.upper(F.trim(score_text)).isin(*X.NON_NUMERIC_SCORES)
    )


def stableford_raw_ids(entries: DataFrame) -> DataFrame:
    """Raw IDs of primary entries from stableford events, whose totals are points."""
    return entries.filter(F.col("format") == "stableford").select("raw_id")


def unexpected_score_format(pr: DataFrame, tr: DataFrame, entries: DataFrame) -> DataFrame:
    """Score text that did not parse and is not a known non-score. Primary
    stableford players are exempt; the exempt set is small and joined as an
    anti join on the raw ID."""
    primary = _primary(pr).join(stableford_raw_ids(entries), "raw_id", "left_anti")
    scores = primary.select("score_text", "score_to_par").unionByName(
        _secondary(pr).select("score_text", "score_to_par")
    ).unionByName(tr.select("score_text", "score_to_par"))
    return _check(
        "unexpected_score_format", scores, F.count_if(_unexpected(F.col("score_text"), F.col("score_to_par")))
    )


def no_completed_events(state: DataFrame) -> DataFrame:
    primary = state.filter(~X.is_secondary_org("org_id"))
    return _check(
        "no_completed_events", primary,
        F.when(F.count_if(F.col("status") == "complete") == 0, F.lit(1)).otherwise(F.lit(0)),
    )


def quality_gate(
    state: DataFrame, league_state: DataFrame, entries: DataFrame, pr: DataFrame, tr: DataFrame
) -> DataFrame:
    """The nine publish-blocking checks, one row each. ``entries`` are the
    completed raw entries with their kind and key-presence flags."""
    completed = entries
    parts = [
        checkpoint_counts(state, completed),
        unclassified_raw_rows(entries),
        player_count(completed, pr),
        espn_player_count(league_state, pr),
        team_count(completed, tr),
        team_in_player_results(pr),
        missing_player_identity(pr),
        unexpected_score_format(pr, tr, entries),
        no_completed_events(state),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PR_REQUIRED = [
    "org_id", "season_year", "tournament_id", "player_id", "tournament_name", "event_end_date",
    "player_name", "rounds_played", "raw_id", "source_run_id", "ingested_at",
]
TR_REQUIRED = [
    "org_id", "season_year", "tournament_id", "team_id", "tournament_name", "event_end_date",
    "players", "raw_id", "source_run_id", "ingested_at",
]


def _duplicates(name: str, df: DataFrame, key: list[str]) -> DataFrame:
    """Rows minus distinct keys, computed as one aggregate over key counts."""
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return _check(name, per_key, F.coalesce(F.sum(F.col("n") - 1), F.lit(0)))


def _any_null(cols: list[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def constraint_violations(
    pr: DataFrame, tr: DataFrame, state: DataFrame, league_state: DataFrame, boards: DataFrame,
    directory: DataFrame, league_countries: DataFrame,
) -> DataFrame:
    """Checks that stand in for primary keys and NOT NULL constraints."""
    statuses = state.select("status").unionByName(league_state.select("status"))
    pointing = league_state.filter(F.col("raw_id").isNotNull())
    dangling = pointing.join(boards.select(F.col("id").alias("raw_id")), "raw_id", "left_anti")
    parts = [
        _duplicates("pr_duplicate_key", pr, EVENT_KEY + ["player_id"]),
        _duplicates("tr_duplicate_key", tr, EVENT_KEY + ["team_id"]),
        _check("pr_required_null", pr, F.count_if(_any_null(PR_REQUIRED))),
        _check("tr_required_null", tr, F.count_if(_any_null(TR_REQUIRED))),
        _check(
            "unknown_checkpoint_status", statuses,
            F.count_if(~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False))),
        ),
        _count("dangling_league_checkpoint", dangling),
        _duplicates("directory_duplicate_key", directory, ["player_id"]),
        _duplicates("country_duplicate_key", league_countries, ["player_id"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_profile(pr: DataFrame, raw: DataFrame, excluded: DataFrame, state: DataFrame) -> DataFrame:
    """Six advisory measures (flagged, total, note); they never block."""
    p = pr.agg(
        F.count_if(F.col("finish_rank").isNull()).alias("no_rank"),
        F.count_if(F.col("score_to_par").isNull()).alias("no_score"),
        F.count_if(F.col("rounds_played") == 0).alias("zero_rounds"),
        F.count(F.lit(1)).alias("pr_rows"),
    )
    dup = pr.groupBy(*EVENT_KEY, "player_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.count_if(F.col("n") > 1).alias("dup_keys")
    )
    ex = excluded.agg(F.count(F.lit(1)).alias("excluded"))
    rw = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    st = state.agg(
        F.count_if(F.col("status") != "complete").alias("incomplete"), F.count(F.lit(1)).alias("checkpoints")
    )
    one = p.crossJoin(dup).crossJoin(ex).crossJoin(rw).crossJoin(st)
    def row(name: str, flagged: str, total: str, note: str) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"), F.col(flagged).alias("flagged"),
            F.col(total).alias("total"), F.lit(note).alias("note"),
        )

    rows = F.array(
        row("no_finish_rank", "no_rank", "pr_rows", "cut, withdrawn and disqualified players have no rank"),
        row("no_score", "no_score", "pr_rows", "non-numeric totals and stableford points keep only their text"),
        row("zero_rounds", "zero_rounds", "pr_rows", "withdrawals before the first round"),
        row("excluded_raw_rows", "excluded", "raw_rows", "superseded snapshots and loads without a complete checkpoint"),
        row("incomplete_checkpoints", "incomplete", "checkpoints", "failed or deferred events are retried or skipped"),
        row("duplicate_player_keys", "dup_keys", "pr_rows", "the same player twice in one event"),
    )
    return one.select(F.inline(rows)).select(
        "check_name", F.col("flagged").cast("bigint"), F.col("total").cast("bigint"), "note"
    )


class QualityError(RuntimeError):
    """Raised when a publish-blocking check is non-zero."""

    def __init__(self, failing: dict[str, int]):
        self.failing = failing
        names = ", ".join(f"{k}={v}" for k, v in sorted(failing.items()))
        super().__init__(f"quality checks failed: {names}")


def failing_checks(checks: DataFrame) -> dict[str, int]:
    """Bring the non-zero checks to the driver (at most a few rows)."""
    return {r["check_name"]: int(r["violations"]) for r in checks.filter(F.col("violations") != 0).collect()}
