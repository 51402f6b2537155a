"""Publish the analytics tables as one checked version; read the current one.

A rebuild writes every analytics table into a new version folder, runs the
publish gate and the constraint checks on the written files, and only then
adds a marker naming that version under ``_published``; the newest marker
names the current version. Readers resolve the
marker once and read every table from the same version, so they never see a
half-written or unchecked rebuild. A failed gate leaves the previous version
current. Facts are partitioned by tour and season, the keys most reports
filter on.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parline.operators import quality as Q
from parline.operators.model import EVENT_KEY, league_player_countries
from parline.operators.quarantine import event_verdicts
from parline.sources import versions

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampType()
MEMBERS = T.ArrayType(
    T.StructType([T.StructField("playerId", S), T.StructField("firstName", S), T.StructField("lastName", S)])
)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


PUBLISHED = {
    "player_results": (
        _schema(
            ("org_id", S), ("season_year", S), ("tournament_id", S), ("player_id", S), ("tournament_name", S),
            ("event_end_date", D), ("player_name", S), ("finish_position", S), ("finish_rank", I),
            ("score_text", S), ("score_to_par", I), ("player_status", S), ("rounds_played", I),
            ("raw_id", L), ("source_run_id", S), ("ingested_at", TS),
        ),
        ["org_id", "season_year"],
    ),
    "team_results": (
        _schema(
            ("org_id", S), ("season_year", S), ("tournament_id", S), ("team_id", S), ("tournament_name", S),
            ("event_end_date", D), ("players", MEMBERS), ("finish_position", S), ("score_text", S),
            ("score_to_par", I), ("raw_id", L), ("source_run_id", S), ("ingested_at", TS),
        ),
        ["org_id", "season_year"],
    ),
    "round_results": (
        _schema(
            ("raw_id", L), ("round_seq", I), ("org_id", S), ("season_year", S), ("tournament_id", S),
            ("player_id", S), ("round_no", I), ("strokes", I), ("course_name", S), ("score_to_par", I),
        ),
        ["org_id", "season_year"],
    ),
    "event_meta": (
        _schema(
            ("org_id", S), ("season_year", S), ("tournament_id", S), ("tournament_name", S), ("purse", L),
            ("winners_share", L), ("points", L), ("format", S), ("week_number", S), ("cut_score", S),
            ("cut_count", I),
        ),
        [],
    ),
    "player_directory": (
        _schema(("player_id", S), ("display_name", S), ("country", S), ("country_code", S), ("ingested_at", TS)),
        [],
    ),
    "league_countries": (_schema(("player_id", S), ("country", S), ("country_code", S)), []),
}

MARKERS = "_published"

# The complete loads behind a version published event by event, each with the
# version folder that keeps the event's rows.
LOADS = "event_loads"
LOAD_SCHEMA = _schema(
    ("org_id", S), ("season_year", S), ("tournament_id", S), ("event_name", S), ("source_run_id", S), ("raw_id", L),
    ("row_count", I), ("error", S), ("updated_at", TS), ("kept_in", S),
)
# Where each secondary-feed event shows a player's country.
COUNTRIES_SHOWN = "countries_shown"
SHOWN_SCHEMA = _schema(
    ("org_id", S), ("season_year", S), ("tournament_id", S), ("player_id", S), ("raw_id", L), ("event_end_date", D),
    ("country", S), ("country_code", S),
)


@dataclass
class PublishResult:
    version: str
    path: str
    published: bool
    failing: dict[str, int]
    tables: dict[str, DataFrame] = field(default_factory=dict)


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table of a version folder; one that was never written is empty."""
    if versions.exists(spark, f"{path}/_SUCCESS"):
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    return spark.createDataFrame([], schema)


def _event_rows(spark: SparkSession, path: str, name: str, schema: T.StructType) -> DataFrame:
    """A table of a version whose events may be kept in earlier version folders."""
    own = _stored(spark, f"{path}/{name}", schema)
    if not versions.exists(spark, f"{path}/{LOADS}/_SUCCESS"):
        return own
    root, version = path.rsplit("/", 1)
    loads = spark.read.schema(LOAD_SCHEMA).parquet(f"{path}/{LOADS}")
    for earlier in sorted(r.kept_in for r in loads.select("kept_in").distinct().collect() if r.kept_in != version):
        carried = loads.filter(F.col("kept_in") == earlier).select(*EVENT_KEY)
        own = own.unionByName(_stored(spark, f"{root}/{earlier}/{name}", schema).join(carried, EVENT_KEY, "left_semi"))
    return own.select(*schema.names)


def read_version(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Every analytics table of one version folder; a missing table is empty."""
    return {
        name: _event_rows(spark, path, name, schema) if set(EVENT_KEY) <= set(schema.names) else _stored(spark, f"{path}/{name}", schema)
        for name, (schema, _) in PUBLISHED.items()
    }


def _new_version() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"v={stamp}-{uuid.uuid4().hex[:8]}"


def _analytics_tables(wh) -> dict[str, DataFrame]:
    return {
        "player_results": wh.player_results,
        "team_results": wh.team_results,
        "round_results": wh.round_results,
        "event_meta": wh.event_meta,
        "player_directory": wh.player_directory,
        "league_countries": wh.league_countries,
    }


def write_tables(frames: dict[str, DataFrame], path: str) -> None:
    """Write analytics tables into a version folder."""
    for name, df in frames.items():
        schema, parts = PUBLISHED[name]
        w = df.select(*schema.names).write.mode("errorifexists")
        if parts:
            w = w.partitionBy(*parts)
        w.parquet(f"{path}/{name}")


def publish_analytics(wh, root: str) -> PublishResult:
    """Rebuild all analytics tables from raw into a new version under
    ``root``, check the written files, and publish all or nothing."""
    spark, version = wh.spark, _new_version()
    path = f"{root}/versions/{version}"
    write_tables(_analytics_tables(wh), path)
    written = read_version(spark, path)
    checks = Q.quality_gate(
        wh.checkpoint_state, wh.league_checkpoint_state, wh.completed_entries,
        written["player_results"], written["team_results"],
    ).unionByName(
        Q.constraint_violations(
            written["player_results"], written["team_results"], wh.checkpoint_state,
            wh.league_checkpoint_state, wh.tables["league_boards"], written["player_directory"],
            written["league_countries"],
        )
    )
    failing = Q.failing_checks(checks)
    if not failing:
        versions.write_text(spark, f"{root}/{MARKERS}/{versions.stamp()}", version)
    return PublishResult(version, path, not failing, failing, written)


VERDICTS = "event_verdicts"
VERDICT_SCHEMA = _schema(
    ("org_id", S), ("season_year", S), ("tournament_id", S), ("player_rows", L), ("team_rows", L),
    ("failed_checks", T.ArrayType(S)), ("published", T.BooleanType()),
)


def _write_loads(wh, path: str, previous: str | None) -> DataFrame:
    """Write the complete loads of both feeds into a new version. Events whose
    load is the same as in the previous version stay where they are kept."""
    done = F.col("status") == "complete"
    primary = wh.checkpoint_state.filter(done).select(
        *EVENT_KEY, F.col("tournament_name").alias("event_name"), "source_run_id", F.lit(None).cast("bigint").alias("raw_id"), "row_count", "error", "updated_at"
    )
    league = wh.league_checkpoint_state.filter(done).select(
        F.col("league").alias("org_id"), "season_year", F.col("event_id").alias("tournament_id"), "event_name",
        F.lit(None).cast("string").alias("source_run_id"), "raw_id", "row_count", "error", "updated_at",
    )
    loads, version = primary.unionByName(league), F.lit(path.rsplit("/", 1)[1])
    if previous and versions.exists(wh.spark, f"{previous}/{LOADS}/_SUCCESS"):
        old = wh.spark.read.schema(LOAD_SCHEMA).parquet(f"{previous}/{LOADS}")
        same = [loads[c].eqNullSafe(old[c]) for c in loads.columns]
        loads = loads.join(old, same, "left").select(*(loads[c] for c in loads.columns), F.coalesce(old["kept_in"], version).alias("kept_in"))
    else:
        loads = loads.withColumn("kept_in", version)
    loads.write.parquet(f"{path}/{LOADS}")
    return wh.spark.read.schema(LOAD_SCHEMA).parquet(f"{path}/{LOADS}")


def _publish_events(loaded, path: str) -> DataFrame:
    """Write the events of the warehouse ``loaded`` into the version folder
    ``path``, which already names all loads, and make that version current."""
    spark, (versions_dir, version) = loaded.spark, path.rsplit("/", 1)
    found = event_verdicts(
        loaded.checkpoint_state, loaded.league_checkpoint_state, loaded.completed_entries, loaded.player_results, loaded.team_results,
        loaded.tables["league_boards"],
    )
    found.write.parquet(f"{path}/{VERDICTS}")
    verdicts = read_verdicts(spark, path)
    if verdicts.filter("published").isEmpty():
        raise Q.QualityError({r["check"]: r["count"] for r in verdicts.select(F.explode("failed_checks").alias("check")).groupBy("check").count().collect()})
    fresh = _stored(spark, f"{path}/{VERDICTS}", VERDICT_SCHEMA)
    passing = fresh.filter("published").select(*EVENT_KEY)
    shown = loaded.league_results.filter(F.col("country").isNotNull()).select(*SHOWN_SCHEMA.names)
    shown.write.parquet(f"{path}/{COUNTRIES_SHOWN}")
    countries = league_player_countries(_event_rows(spark, path, COUNTRIES_SHOWN, SHOWN_SCHEMA))
    tables = {**_analytics_tables(loaded), "league_countries": countries}
    write_tables({n: df.join(passing, EVENT_KEY, "left_semi") if set(EVENT_KEY) <= set(df.columns) else df for n, df in tables.items()}, path)
    held = fresh.filter("not published").select(*EVENT_KEY, "failed_checks")
    for name in ("player_results", "team_results"):
        tables[name].join(held, EVENT_KEY).write.parquet(f"{path}/quarantine/{name}")
    versions.write_text(spark, f"{versions_dir.rsplit('/', 1)[0]}/{MARKERS}/{versions.stamp()}", version)
    return verdicts


def publish_with_quarantine(wh, root: str) -> DataFrame:
    """Publish every event that passes its own checks as one new version, and
    return the verdict on each event as stored with that version.

    The rows of the other events go to the version's ``quarantine`` folder with
    the checks that they failed. Readers see the new version once all of it is
    written. If no event passes, the old version stays and an error is raised."""
    path = f"{root}/versions/{_new_version()}"
    _write_loads(wh, path, None)
    return _publish_events(wh, path)


def publish_changed_events(wh, root: str) -> DataFrame:
    """Bring the current version under ``root`` up to date, reading raw entries
    only for events whose load is new or changed.

    All other events stay in the folders of earlier versions, which the new one
    refers to; ``publish_with_quarantine`` gathers everything in one folder
    again. Returns a row per event of either version: what became of it
    (``added``, ``removed``, ``rebuilt`` or ``carried``) and its rows now."""
    spark, path, before = wh.spark, f"{root}/versions/{_new_version()}", current_version(wh.spark, root)
    previous = f"{root}/versions/{before}" if before else None
    loads = _write_loads(wh, path, previous)
    is_new = F.col("kept_in") == path.rsplit("/", 1)[1]
    changed = wh.narrowed(loads.filter(is_new))
    verdicts = _publish_events(changed, path)
    changed.release()
    key_and_rows = [*EVENT_KEY, "player_rows", "team_rows"]
    now = verdicts.filter("published").select(*key_and_rows).join(loads.select(*EVENT_KEY, is_new.alias("is_new")), EVENT_KEY)
    old = read_verdicts(spark, previous) if previous else spark.createDataFrame([], VERDICT_SCHEMA)
    both = now.join(old.filter("published").select(*EVENT_KEY, F.lit(True).alias("was_there")), EVENT_KEY, "full")
    action = F.when(F.col("is_new").isNull(), "removed").when(F.col("was_there").isNull(), "added").when(F.col("is_new"), "rebuilt").otherwise("carried")
    return both.select(*EVENT_KEY, action.alias("action"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("player_rows", "team_rows")))


def read_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """The verdicts on the events of one version folder."""
    return _event_rows(spark, path, VERDICTS, VERDICT_SCHEMA)


def read_quarantine(spark: SparkSession, path: str, name: str = "player_results") -> DataFrame:
    """Held-back rows of one version folder with the checks that their events failed."""
    return _event_rows(spark, path, f"quarantine/{name}", T.StructType([*PUBLISHED[name][0], VERDICT_SCHEMA["failed_checks"]]))


def current_version(spark: SparkSession, root: str) -> str | None:
    """The version named by the newest publish marker."""
    for marker in sorted(versions.list_dir(spark, f"{root}/{MARKERS}"), reverse=True):
        text = versions.read_text(spark, f"{root}/{MARKERS}/{marker}")
        if text and text.strip():
            return text.strip()
    return None


def read_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All analytics tables from the one current version (empty when nothing
    has been published yet)."""
    version = current_version(spark, root)
    if version is None:
        return {name: spark.createDataFrame([], schema) for name, (schema, _) in PUBLISHED.items()}
    return read_version(spark, f"{root}/versions/{version}")


__all__ = [
    "PUBLISHED", "PublishResult", "publish_analytics", "publish_changed_events", "publish_with_quarantine", "read_published", "read_quarantine",
    "read_version",
]
