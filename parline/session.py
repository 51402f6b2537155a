"""Session settings and the shared work folder.

The engine relies on adaptive execution for join selection (a broadcast only
when the measured side is under ``autoBroadcastJoinThreshold``, a sort-merge
join otherwise), partition coalescing and skew-join splitting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # JSON objects with a repeated key keep the last value, as JSONB does,
    # instead of failing to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "parline", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` entries win."""
    b = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the parsing rules depend on."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or one in the
    warehouse if that is not set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        # Named as a session setting after the context started: register it
        # so that DataFrame.checkpoint() writes there too.
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    # The warehouse is the one other folder that every executor can reach.
    sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_parline")
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"
