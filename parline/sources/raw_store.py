"""Append-only raw tables: the landed tables plus rows added by load runs.

A load run appends each table's rows under its own key,
``<store>/<table>/<part>=<key>~<stamp>``. Readers see the landed rows plus,
for every key, the newest finished attempt only, so replaying a run adds a
newer attempt with the same rows and the rows still count once; nothing is
overwritten or deleted. An attempt counts once Spark has finished it
(``_SUCCESS``), so readers never see a half-written append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parline.sources import versions
from parline.sources.tables import SCHEMAS, read_table


class RawStore:
    def __init__(self, spark: SparkSession, landed_root: str, store_root: str):
        self.spark = spark
        self.landed_root = landed_root
        self.store_root = store_root.rstrip("/")

    def _attempts(self, name: str, part: str) -> dict[str, str]:
        return versions.latest_attempts(self.spark, f"{self.store_root}/{name}", f"{part}=")

    def appended_keys(self, name: str, part: str) -> list[str]:
        return sorted(self._attempts(name, part))

    def appended(self, name: str, part: str, keys: list[str] | None = None) -> DataFrame:
        """Rows appended under the given run keys (all finished ones by default)."""
        have = self._attempts(name, part)
        chosen = sorted(have if keys is None else [k for k in keys if k in have])
        schema = SCHEMAS[name]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[have[k] for k in chosen])

    def table(self, name: str, part: str | None = None, keys: list[str] | None = None) -> DataFrame:
        """Landed rows plus appended rows."""
        base = read_table(self.spark, self.landed_root, name)
        if part is None:
            return base
        return base.unionByName(self.appended(name, part, keys))

    def append(self, name: str, part: str, key: str, df: DataFrame) -> DataFrame:
        """Write one run's rows as a new attempt and return them as stored."""
        path = versions.write_attempt(df.select(*SCHEMAS[name].names), f"{self.store_root}/{name}", f"{part}=", key)
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def append_all(self, name: str, part: str, keys: list[str], df: DataFrame, place: str) -> DataFrame:
        """The same for many runs at once; column ``place`` tells each row's position in ``keys``."""
        names = SCHEMAS[name].names
        path = versions.write_attempts(df.select(*names, place), f"{self.store_root}/{name}", f"{part}=", keys, place)
        return self.spark.read.schema(SCHEMAS[name]).parquet(path).select(*names)
