"""Per-run outcome totals, kept current as landed responses stream in.

Triage needs a run's requests in order, which a streaming aggregation cannot
express, so each micro-batch (``foreachBatch``) stores its responses under its
own batch folder, recomputes the runs it touched from every stored response
of those runs, and writes a new version of the totals table in which those
runs replace their earlier rows. A replayed batch writes newer attempts of
its own folders, which replace the earlier ones for readers, so no response
is counted twice after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parline.operators import ingest as I
from parline.sources import versions
from parline.sources.tables import SCHEMAS
from parline.streaming.logs import stream_source

TOTALS_SCHEMA = "run_id string, feed string, completed bigint, deferred bigint, failed bigint"


def run_totals(responses: DataFrame, scheduled: DataFrame, max_requests: int = 10) -> DataFrame:
    """Counts of complete, deferred and failed outcomes per run, both feeds."""
    parsed = I.read_responses(responses)
    triaged = I.triage_responses(parsed, max_requests)
    primary = I.event_outcomes(triaged, I.validate_leaderboards(parsed, scheduled), scheduled).select(
        "run_id", F.lit("primary").alias("feed"), "status"
    )
    league = I.league_outcomes(triaged, I.validate_league_events(parsed)).select(
        "run_id", F.lit("league").alias("feed"), "status"
    )
    both = primary.unionByName(league)
    return both.groupBy("run_id", "feed").agg(
        F.count_if(F.col("status") == "complete").alias("completed"),
        F.count_if(F.col("status") == "deferred").alias("deferred"),
        F.count_if(F.col("status") == "failed").alias("failed"),
    )


def run_outcome_totals_stream(
    spark: SparkSession, landed_path: str, scheduled: DataFrame, out: str, max_requests: int = 10
) -> DataFrame:
    """Maintain the totals table under ``out`` from the response log stream."""
    seen = f"{out}/responses"
    totals = f"{out}/totals"
    schema = SCHEMAS["landed_responses"]

    def process(batch: DataFrame, batch_id: int) -> None:
        versions.write_attempt(batch, seen, "batch=", str(batch_id))
        runs = batch.select("run_id").distinct()
        stored = spark.read.schema(schema).parquet(
            *[p for b, p in versions.latest_attempts(spark, seen, "batch=").items() if int(b) <= batch_id]
        )
        touched = stored.join(runs, "run_id", "left_semi")
        fresh = run_totals(touched, scheduled, max_requests)
        before = versions.read_latest(spark, totals, TOTALS_SCHEMA, below=batch_id)
        kept = before.join(runs, "run_id", "left_anti")
        versions.write_version(kept.unionByName(fresh), totals, batch_id)

    q = (
        stream_source(spark, landed_path, "landed_responses")
        .writeStream.option("checkpointLocation", f"{out}/_checkpoint")
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return versions.read_latest(spark, totals, TOTALS_SCHEMA)
