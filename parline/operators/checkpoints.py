"""Current state of the load logs: the last checkpoint write per event wins.

The newest write is chosen with ``max_by`` over an ordering struct instead of
a ``row_number`` window: ``max_by`` aggregates partially on the map side, so a
key with very many writes never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIMARY_KEY = ("org_id", "season_year", "tournament_id")
LEAGUE_KEY = ("league", "season_year", "event_id")

PRIMARY_COLUMNS = (
    "org_id", "season_year", "tournament_id", "tournament_name", "status",
    "source_run_id", "row_count", "error", "updated_at",
)
LEAGUE_COLUMNS = (
    "league", "season_year", "event_id", "event_name", "status",
    "raw_id", "row_count", "error", "updated_at",
)

STATUSES = ("complete", "failed", "deferred")


def _latest(log: DataFrame, key: tuple[str, ...], columns: tuple[str, ...], order: Column) -> DataFrame:
    payload = F.struct(*[F.col(c) for c in columns if c not in key])
    latest = log.groupBy(*key).agg(F.max_by(payload, order).alias("w"))
    return latest.select(*key, *[F.col(f"w.{c}").alias(c) for c in columns if c not in key]).select(*columns)


def primary_order() -> Column:
    """Latest ``updated_at``; ties to the greatest status, then run ID, nulls
    lowest. The remaining fields make exact repeats collapse deterministically."""
    return F.struct(
        "updated_at", "status", "source_run_id", "row_count", "tournament_name", "error"
    )


def league_order() -> Column:
    return F.struct("updated_at", "status", "raw_id", "row_count", "event_name", "error")


def checkpoint_state(log: DataFrame) -> DataFrame:
    """One row per primary event key: the newest write, all columns replaced together."""
    return _latest(log, PRIMARY_KEY, PRIMARY_COLUMNS, primary_order())


def league_checkpoint_state(log: DataFrame) -> DataFrame:
    """One row per secondary event key: the newest write."""
    return _latest(log, LEAGUE_KEY, LEAGUE_COLUMNS, league_order())


def upsert_checkpoints(current: DataFrame, updates: DataFrame, league: bool = False) -> DataFrame:
    """Last write wins per event: state after appending ``updates`` to ``current``."""
    both = current.unionByName(updates)
    return league_checkpoint_state(both) if league else checkpoint_state(both)
