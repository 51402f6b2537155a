"""Declared schemas of the landed tables and a reader for a folder of them.

Schemas are declared, never inferred: the payload columns hold JSON whose
fields come in several shapes, and are parsed by the model, not the reader.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    # Primary-feed entries: one player or team entry per load.
    "result_rows": _schema(("id", L), ("ingested_at", TS), ("source_run_id", S), ("payload", S)),
    # Primary load log: one row per checkpoint write.
    "event_checkpoints": _schema(
        ("org_id", S), ("season_year", S), ("tournament_id", S), ("tournament_name", S),
        ("status", S), ("source_run_id", S), ("row_count", I), ("error", S), ("updated_at", TS),
    ),
    # Fetched primary schedules per tour and season.
    "schedule_fetches": _schema(("org_id", S), ("season_year", S), ("fetched_at", TS), ("payload", S)),
    # Secondary-feed events: one whole event per row.
    "league_boards": _schema(
        ("id", L), ("league", S), ("season_year", S), ("event_id", S), ("ingested_at", TS), ("payload", S),
    ),
    # Secondary load log.
    "league_checkpoints": _schema(
        ("league", S), ("season_year", S), ("event_id", S), ("event_name", S), ("status", S),
        ("raw_id", L), ("row_count", I), ("error", S), ("updated_at", TS),
    ),
    # Player directory snapshots.
    "directory_rows": _schema(("id", L), ("ingested_at", TS), ("source_run_id", S), ("payload", S)),
    # Fetched directory pages, not yet loaded.
    "directory_pages": _schema(("page_id", L), ("fetched_at", TS), ("url", S), ("http_status", I), ("html", S)),
    # HTTP responses of the weekly runs, not yet loaded.
    "landed_responses": _schema(
        ("response_id", L), ("run_id", S), ("request_seq", I), ("feed", S), ("endpoint", S),
        ("org_id", S), ("season_year", S), ("event_id", S), ("http_status", I),
        ("quota_remaining", I), ("fetched_at", TS), ("body", S),
    ),
    # Image cache log: one row per image and sync.
    "asset_manifest": _schema(("kind", S), ("asset_id", S), ("name", S), ("status", S), ("path", S), ("checked_at", TS)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Tables whose rows carry JSON or HTML documents; parsing them dominates.
DOCUMENT_TABLES = ("result_rows", "league_boards", "landed_responses", "directory_rows", "directory_pages")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrived in fewer splits than the cluster has cores
    (for example one large row group) so that parsing runs on every core. A
    scan with enough splits is returned unchanged and is never shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table under its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return spread(df) if name in DOCUMENT_TABLES else df


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


@dataclass
class LandedTables:
    """Lazy scans of every landed table in one folder; each is read once."""

    spark: SparkSession
    root: str
    _frames: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def override(self, name: str, df: DataFrame) -> "LandedTables":
        """Replace one table, e.g. with rows appended by an ingest run."""
        self._frames[name] = df
        return self
