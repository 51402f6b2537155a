"""Ordering helpers: explicit NULL placement, numbering and top-k.

Every sort states where NULLs go (Spark puts them first ascending and last
descending; SQL databases usually do the opposite) and ends with the row's
key, so results never depend on arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parline.session import work_root


def asc(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def desc(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).desc_nulls_last()


def number_within(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "row_no"
) -> DataFrame:
    """Add a 1-based position within each ``partition`` group by ``order``.

    For groups that are bounded by nature (a run's requests, a season's
    schedule); for groups that may hold a large share of a table, use
    ``number_split``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def number_split(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    name: str = "row_no",
    running: dict[str, Column] | None = None,
    kind: str = "int",
) -> DataFrame:
    """A 1-based position within each group, and optional running sums, that
    stay balanced when one group holds a large share of the rows.

    The rows are range-partitioned on (group key, order), so a hot group is
    spread over many consecutive tasks instead of one. Each task numbers its
    part of a group; a group that crosses task boundaries then adds the row
    counts (and sums) of the earlier tasks. Only groups that cross a boundary
    need that offset and each task has at most two of them, so the offset
    table has at most two rows per task and is broadcast.

    The numbered rows are checkpointed (written to ``spark.checkpoint.dir``)
    so that the offsets and the rows they are added to come from one
    materialisation even if tasks are retried or partitions coalesced.

    ``kind`` is the position's type, ``long`` for groups that may exceed two
    thousand million rows. ``running`` maps output names to numeric columns; each output is the
    inclusive running sum of its column in group order."""
    running = running or {}
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(k) for k in partition]
    ranged = df.repartitionByRange(n, *[k.asc_nulls_last() for k in keys], *order).withColumn(
        "_pid", F.spark_partition_id()
    )
    w = Window.partitionBy("_pid", *partition).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.row_number().over(w))
    for out, value in running.items():
        local = local.withColumn(f"_sum_{out}", F.sum(value).over(upto))
    # Both consumers below must see the same task numbers, so the numbered
    # rows are written once to the shared checkpoint folder and read back.
    work_root(spark)
    local = local.checkpoint(eager=True)
    parts = local.groupBy("_pid", *partition).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(v).alias(f"_tot_{o}") for o, v in running.items()]
    )
    by_key = Window.partitionBy(*partition).orderBy("_pid")
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    spans = parts.withColumn("_parts", F.count(F.lit(1)).over(Window.partitionBy(*partition))).filter(
        F.col("_parts") > 1
    )
    offsets = spans.select(
        "_pid", *partition,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_tot_{o}").over(before), F.lit(0)).alias(f"_offsum_{o}") for o in running],
    )
    # Null keys are a group like any other.
    offsets = offsets.select(*[F.col(c).alias(f"_at_{c}") if c in ("_pid", *partition) else c for c in offsets.columns])
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_at_{k}")) for k in ("_pid", *partition)))
    joined = local.join(F.broadcast(offsets), same, "left").drop(*(f"_at_{k}" for k in ("_pid", *partition)))
    out = joined.withColumn(name, (F.col("_local") + F.coalesce("_off", F.lit(0))).cast(kind))
    for o in running:
        out = out.withColumn(o, F.col(f"_sum_{o}") + F.coalesce(f"_offsum_{o}", F.lit(0)))
    drop = ["_pid", "_local", "_off"] + [f"_sum_{o}" for o in running] + [f"_offsum_{o}" for o in running]
    return out.drop(*drop)


def top_k_within(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int, name: str = "row_no"
) -> DataFrame:
    """The first ``k`` rows of each group, numbered. The filter on the row
    number lets the planner insert a partial per-group limit before the
    shuffle, so a large group sends at most ``k`` rows per input partition."""
    return number_within(df, partition, order, name).filter(F.col(name) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "row_no") -> DataFrame:
    """The first ``k`` rows overall, numbered 1..k. The limit runs as a
    per-partition top-k followed by a merge of at most ``k`` rows per
    partition; numbering then happens on those ``k`` rows only."""
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(name, F.row_number().over(w).cast("int"))
