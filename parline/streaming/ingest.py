"""Incremental loading: the landed-response log read as a stream.

Each micro-batch stores its responses under its own batch folder, then loads
the runs it touched on both feeds, triaging each run over every stored
response of that run. Runs that started earlier keep counting through their
checkpoints in the store. The stream's checkpoint records which landed files
were processed, so a restart resumes with new files only, and a replayed
batch adds newer attempts of the same batch and run folders, which replace
the earlier attempts for readers, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parline.plans import weekly
from parline.sources import versions
from parline.sources.tables import SCHEMAS, table_path
from parline.streaming.logs import stream_source

SUMMARY_SCHEMA = "batch_id bigint, feed string, status string, events bigint"


def incremental_ingest(
    spark: SparkSession, landed_root: str, store_root: str, retry_failed: bool = False, max_requests: int = 10,
) -> DataFrame:
    """Load new landed responses into the raw store; returns one row per
    batch, feed and outcome with the number of events given that outcome."""
    landing = f"{store_root}/_landing"
    summary = f"{store_root}/_ingest_summary"
    schema = SCHEMAS["landed_responses"]

    def process(batch: DataFrame, batch_id: int) -> None:
        versions.write_attempt(batch, landing, "batch=", str(batch_id))
        kept = [p for b, p in versions.latest_attempts(spark, landing, "batch=").items() if int(b) <= batch_id]
        seen = spark.read.schema(schema).parquet(*kept)
        runs = {r.run_id for r in batch.select("run_id").distinct().collect()}
        primary = weekly.ingest_primary(
            spark, landed_root, store_root, max_requests=max_requests, retry_failed=retry_failed,
            responses=seen, only_runs=runs,
        )
        league = weekly.ingest_league(spark, landed_root, store_root, responses=seen, only_runs=runs)
        counts = primary.select(F.lit("primary").alias("feed"), "status").unionByName(
            league.select(F.lit("league").alias("feed"), "status")
        ).groupBy("feed", "status").agg(F.count(F.lit(1)).alias("events"))
        versions.write_attempt(
            counts.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "feed", "status", "events"),
            summary, "batch=", str(batch_id),
        )

    q = (
        stream_source(spark, table_path(landed_root, "landed_responses"), "landed_responses")
        .writeStream.option("checkpointLocation", f"{store_root}/_ingest_checkpoint")
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    done = list(versions.latest_attempts(spark, summary, "batch=").values())
    if not done:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(*done)
