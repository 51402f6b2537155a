"""Append-only folders on plain Parquet: attempts, versions and markers.

Nothing is overwritten or deleted. Every write goes to a fresh folder named
``<prefix><key>~<stamp>``; an attempt counts once its write finished (Spark's
``_SUCCESS`` file) and readers take the newest finished attempt per key. So a
crashed write is never read, and a replayed write of the same key adds a
newer attempt with the same rows instead of removing the earlier one. Attempts
at many keys can share one write and its folder. A
versioned table is a folder of keys ``v=<n>``; readers take the highest.
File listing goes through Hadoop's FileSystem API so it works on any
cluster file system.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

TOGETHER = "together"  # names folders that hold attempts at several keys


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def stamp() -> str:
    """A sortable, unique attempt stamp."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def attempt_path(parent: str, prefix: str, key: str) -> str:
    """A fresh folder for one more attempt at ``key``."""
    return f"{parent}/{prefix}{key}~{stamp()}"


def latest_attempts(spark: SparkSession, parent: str, prefix: str) -> dict[str, str]:
    """Each key's newest finished attempt folder under ``parent``."""
    found: list[tuple[str, str, str]] = []
    for name in list_dir(spark, parent):
        path, (key, _, at) = f"{parent}/{name}", name.partition("~")
        if not at or not (name.startswith(prefix) or key == TOGETHER) or not exists(spark, f"{path}/_SUCCESS"):
            continue
        if key == TOGETHER:
            keys = (read_text(spark, f"{path}/_keys") or "").split("\n")
            found += [(at, k, f"{path}/{prefix}{i}") for i, k in enumerate(keys)]
        else:
            found.append((at, key[len(prefix):], path))
    return {key: path for _, key, path in sorted(found)}


def write_attempts(df: DataFrame, parent: str, prefix: str, keys: list[str], place: str) -> str:
    """One more attempt at each of ``keys`` in a single write. ``place`` names
    the column that tells each row's position in ``keys``; a key without rows
    gets an empty folder, so that its earlier attempt counts no longer."""
    path = attempt_path(parent, "", TOGETHER)
    fs, _, jvm = _fs(df.sparkSession, path)
    for i in range(len(keys)):
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(f"{path}/{prefix}{i}"))
    write_text(df.sparkSession, f"{path}/_keys", "\n".join(keys))
    part = prefix.rstrip("=")
    df.withColumnRenamed(place, part).write.mode("append").partitionBy(part).parquet(path)
    return path


def write_attempt(df: DataFrame, parent: str, prefix: str, key: str, partition_by: list[str] | None = None) -> str:
    path = attempt_path(parent, prefix, key)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def finished_versions(spark: SparkSession, table: str) -> dict[int, str]:
    out = {}
    for key, path in latest_attempts(spark, table, "v=").items():
        try:
            out[int(key)] = path
        except ValueError:
            continue
    return out


def write_version(df: DataFrame, table: str, version: int, partition_by: list[str] | None = None) -> str:
    return write_attempt(df, table, "v=", str(version), partition_by)


def read_latest(spark: SparkSession, table: str, schema, below: int | None = None) -> DataFrame:
    """The newest finished version, or an empty frame with ``schema``."""
    found = {v: p for v, p in finished_versions(spark, table).items() if below is None or v < below}
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(found[max(found)])


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small marker file through the cluster file system; an
    existing file is never replaced."""
    fs, p, jvm = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
