"""Publish checks per event, so that one event's fault holds back no other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parline.functions import scalars as X
from parline.operators import quality as Q
from parline.operators.model import EVENT_KEY


def _faults(rows: DataFrame, identity: str, flags: dict[str, Column], duplicates: str, count: str) -> DataFrame:
    """Per event: its rows, how many repeat an ``identity``, and how many raise each flag."""
    per_id = rows.groupBy(*EVENT_KEY, identity).agg(F.count("*").alias("n"), *(F.count_if(F.coalesce(flag, F.lit(False))).alias(name) for name, flag in flags.items()))
    return per_id.groupBy(*EVENT_KEY).agg(
        F.sum("n").alias(count), (F.sum("n") - F.count("*")).alias(duplicates), *(F.sum(name).alias(name) for name in flags)
    )


def event_verdicts(
    state: DataFrame, league_state: DataFrame, entries: DataFrame, pr: DataFrame, tr: DataFrame, boards: DataFrame
) -> DataFrame:
    """One row per completely loaded event of both feeds: its player and team
    rows, the names of the checks that it fails, and whether it may be published.

    The checks are those of the publish gate and the key constraints, each taken
    over the event's own rows."""
    done = F.col("status") == "complete"
    known = boards.select(F.col("id").alias("raw_id"), F.lit(True).alias("stored")).distinct()
    league = league_state.filter(done).join(known, "raw_id", "left").select(
        F.col("league").alias("org_id"), "season_year", F.col("event_id").alias("tournament_id"), "row_count", F.lit(True).alias("secondary"),
        (F.col("raw_id").isNotNull() & F.col("stored").isNull()).alias("dangling"),
    )
    events = state.filter(done).select(*EVENT_KEY, "row_count", F.lit(False).alias("secondary"), F.lit(False).alias("dangling")).unionByName(league)

    unclassified = (F.col("has_player") == F.col("has_team")) | F.col("result_kind").isNull()
    loaded = entries.groupBy(*EVENT_KEY).agg(F.count("*").alias("loaded"), F.count_if(unclassified).alias("unclassified"))
    points = Q.stableford_raw_ids(entries).select(F.col("raw_id").alias("points_id")).distinct()
    odd_score = Q._unexpected(F.col("score_text"), F.col("score_to_par"))
    scored = pr.join(points, (pr["raw_id"] == points["points_id"]) & ~X.is_secondary_org("org_id"), "left")
    players = _faults(
        scored, "player_id",
        {
            "slashed": F.col("player_name").contains("/"),
            "nameless": (F.trim("player_name") == "") | (F.trim("player_id") == ""),
            "p_score": odd_score & F.col("points_id").isNull(),
            "p_null": Q._any_null(Q.PR_REQUIRED),
        },
        "p_twice", "player_rows",
    )
    teams = _faults(tr, "team_id", {"t_score": odd_score, "t_null": Q._any_null(Q.TR_REQUIRED)}, "t_twice", "team_rows")
    every = events.join(loaded, EVENT_KEY, "left").join(players, EVENT_KEY, "left").join(teams, EVENT_KEY, "left").fillna(0)
    checks = {
        "checkpoint_counts": ~F.col("secondary") & (F.col("loaded") != F.col("row_count")),
        "dangling_league_checkpoint": F.col("dangling"),
        "espn_player_count": F.col("secondary") & (F.col("player_rows") != F.col("row_count")),
        "missing_player_identity": F.col("nameless") > 0,
        "pr_duplicate_key": F.col("p_twice") > 0,
        "pr_required_null": F.col("p_null") > 0,
        "team_in_player_results": F.col("slashed") > 0,
        "tr_duplicate_key": F.col("t_twice") > 0,
        "tr_required_null": F.col("t_null") > 0,
        "unclassified_raw_rows": F.col("unclassified") > 0,
        "unexpected_score_format": F.col("p_score") + F.col("t_score") > 0,
    }
    failed = F.array_compact(F.array(*(F.when(fault, F.lit(name)) for name, fault in sorted(checks.items()))))
    return every.select(*EVENT_KEY, "player_rows", "team_rows", failed.alias("failed_checks")).withColumn("published", F.size("failed_checks") == 0)


def version_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Player results that were added, removed or changed between two versions.

    Rows are matched by event and player, nulls with nulls. A key may be
    repeated: a column differs when its values, counted with repeats, do. Where
    and when a row was loaded does not matter."""
    key = [*EVENT_KEY, "player_id"]
    compared = sorted(set(new.columns) - {*key, "raw_id", "source_run_id", "ingested_at"})

    def side(name: str, column: str) -> Column:
        """Sorted values of a column in one version; a struct keeps the nulls."""
        return F.array_sort(F.filter(F.collect_list(F.struct(F.col("version"), F.struct(column).alias("value"))), lambda r: r["version"] == name))["value"]

    both = old.select(*key, *compared, F.lit("old").alias("version")).unionByName(new.select(*key, *compared, F.lit("new").alias("version")))
    matched = both.groupBy(*key).agg(
        F.count_if(F.col("version") == "old").alias("before"), F.count_if(F.col("version") == "new").alias("after"),
        F.array_compact(F.array(*(F.when(~side("old", c).eqNullSafe(side("new", c)), F.lit(c)) for c in compared))).alias("differ"),
    )
    change = F.when(F.col("before") == 0, "added").when(F.col("after") == 0, "removed").when(F.size("differ") > 0, "changed")
    return matched.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        *key, "change", F.when(F.col("change") == "changed", F.col("differ")).otherwise(F.array().cast("array<string>")).alias("changed_columns")
    )
