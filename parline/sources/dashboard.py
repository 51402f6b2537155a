"""The files a dashboard loads: one gzip-compressed JSON file per tour and season.

Each line of a file is one record with the name of its ``table``. All come from
one published version, so readers never compute from raw entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parline.operators import health as H
from parline.operators import reports as R
from parline.sources import published, versions

SEASON = ["org_id", "season_year"]
JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _lines(name: str, rows: DataFrame) -> DataFrame:
    """The rows as lines of the files of their tour and season."""
    return rows.select(*SEASON, F.to_json(F.struct(F.lit(name).alias("table"), *rows.columns), JSON_OPTIONS).alias("line"))


def write_dashboard_files(spark: SparkSession, store: str, schedule_fetches: DataFrame) -> str:
    """Write the files of the current version under ``store`` and return their
    folder; files that exist for this version and these schedules stay as they are."""
    version = published.current_version(spark, store)
    if version is None:
        raise ValueError("nothing is published yet")
    checked = H.schedule_freshness(schedule_fetches).toDF(*SEASON, "schedule_checked_at")
    stamp = checked.agg(F.sum(F.xxhash64(*checked.columns).cast("decimal(38,0)"))).first()[0]
    key = f"{version.removeprefix('v=')}.{stamp or 0}"
    done = versions.latest_attempts(spark, f"{store}/dashboard", "files=")
    if key in done:
        return done[key]
    tables = published.read_version(spark, f"{store}/versions/{version}")
    pr, tr = tables["player_results"], tables["team_results"]
    lookup = R.country_lookup(tables["league_countries"], tables["player_directory"]).filter(F.col("country").isNotNull())
    seasons = pr.select(*SEASON).union(tr.select(*SEASON)).distinct()
    lines = [
        _lines("player_results", pr), _lines("team_results", tr), _lines("player_seasons", R.player_season_summary(pr)),
        _lines("countries", pr.select(*SEASON, "player_id").distinct().join(lookup, "player_id")),
        _lines("schedule", seasons.join(checked, SEASON)),
    ]
    every = lines[0]
    for more in lines[1:]:
        every = every.unionByName(more)
    path = versions.attempt_path(f"{store}/dashboard", "files=", key)
    every.repartition(*SEASON).write.partitionBy(*SEASON).option("compression", "gzip").text(path)
    return path


def dashboard_summary(spark: SparkSession, path: str) -> DataFrame:
    """What each file holds, counted from the files themselves."""
    files = spark.read.schema("line string, org_id string, season_year string").text(path)
    fields = "table string, event_end_date date, schedule_checked_at timestamp"
    rows = files.select(*SEASON, F.from_json("line", fields, JSON_OPTIONS).alias("r")).select(*SEASON, "r.*")

    def lines(table: str, name: str):
        return F.count_if(F.col("table") == table).alias(name)

    return rows.groupBy(*SEASON).agg(
        lines("player_results", "player_results"), lines("team_results", "team_results"), lines("player_seasons", "player_seasons"),
        lines("countries", "players_with_country"), F.max("event_end_date").alias("latest_event_date"), F.max("schedule_checked_at").alias("schedule_checked_at"),
    )
