"""Load state maintained from the append-only checkpoint logs as streams.

The log is read with ``readStream`` and reduced by a stateful streaming
aggregation (newest write per event key, ``max_by`` over an ordering
struct). The aggregation state lives in the query's checkpoint folder, so a
restart resumes from it and replayed files change nothing. Each trigger
writes the complete current state as a new version of a Parquet table, which
is what readers use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parline.operators import checkpoints as C
from parline.sources import versions
from parline.sources.tables import SCHEMAS


def stream_source(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A file stream over a log: a folder of Parquet files, or one file."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if not versions.is_dir(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _run_state_stream(
    spark: SparkSession, log: DataFrame, key: tuple[str, ...], columns: tuple[str, ...], order, out: str
) -> None:
    payload = F.struct(*[F.col(c) for c in columns if c not in key])
    latest = log.groupBy(*key).agg(F.max_by(payload, order).alias("w"))
    table = f"{out}/table"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*key, *[F.col(f"w.{c}").alias(c) for c in columns if c not in key]).select(*columns)
        versions.write_version(rows, table, batch_id)

    q = (
        latest.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out}/_checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def checkpoint_state_stream(spark: SparkSession, log_path: str, out: str) -> DataFrame:
    """Current primary load state, maintained from the checkpoint log stream
    into the table under ``out``; returns the table as it stands."""
    log = stream_source(spark, log_path, "event_checkpoints")
    _run_state_stream(spark, log, C.PRIMARY_KEY, C.PRIMARY_COLUMNS, C.primary_order(), out)
    return read_state(spark, out, "event_checkpoints")


def league_checkpoint_state_stream(spark: SparkSession, log_path: str, out: str) -> DataFrame:
    log = stream_source(spark, log_path, "league_checkpoints")
    _run_state_stream(spark, log, C.LEAGUE_KEY, C.LEAGUE_COLUMNS, C.league_order(), out)
    return read_state(spark, out, "league_checkpoints")


def read_state(spark: SparkSession, out: str, log_name: str) -> DataFrame:
    return versions.read_latest(spark, f"{out}/table", SCHEMAS[log_name])
