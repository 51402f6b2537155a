"""The typed analytics model built from the landed raw tables.

Each payload is parsed once into a variant (``v``) right after the scan and
the fields are read from that variant in one walk. The checkpoint side of every gate is
one row per event, so the planner broadcasts it while its estimated size is
under the broadcast threshold and falls back to a sort-merge join above it;
the raw side is never shuffled for the gate in the first case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parline.functions import json as J
from parline.functions import scalars as X

EVENT_KEY = ["org_id", "season_year", "tournament_id"]
PLAYER_KEY = ["org_id", "player_id"]

PLAYER_RESULT_COLUMNS = [
    "org_id", "season_year", "tournament_id", "player_id", "tournament_name", "event_end_date",
    "player_name", "finish_position", "finish_rank", "score_text", "score_to_par", "player_status",
    "rounds_played", "raw_id", "source_run_id", "ingested_at",
]
TEAM_RESULT_COLUMNS = [
    "org_id", "season_year", "tournament_id", "team_id", "tournament_name", "event_end_date",
    "players", "finish_position", "score_text", "score_to_par", "raw_id", "source_run_id",
    "ingested_at",
]
ROUND_COLUMNS = [
    "raw_id", "round_seq", "org_id", "season_year", "tournament_id", "player_id", "round_no",
    "strokes", "course_name", "score_to_par",
]
MEMBER_TYPE = "array<struct<playerId:string,firstName:string,lastName:string>>"
# What the model reads of a payload. Numbers, which come in several shapes, and dates stay variants.
ENTRY_TYPE = (
    "struct<player:struct<playerId:string,firstName:string,lastName:string,position:string,total:string,status:string,"
    "rounds:array<struct<roundId:variant,strokes:variant,courseName:string,scoreToPar:string>>>,"
    f"team:struct<teamId:string,position:string,total:string,players:{MEMBER_TYPE}>,"
    "schedule:struct<format:string,date:struct<end:variant,weekNumber:string>,purse:variant,winnersShare:variant,fedexCupPoints:variant>,"
    "tournament:struct<cutLines:array<struct<cutScore:string,cutCount:variant>>>>"
)
COMPETITOR_TYPE = (
    "struct<athlete:struct<id:string,displayName:string,flag:struct<alt:string,href:string>>,score:struct<displayValue:string>,"
    "status:struct<type:struct<name:string,description:string,shortDetail:string>,position:struct<displayName:string>,displayValue:string>,"
    "linescores:array<struct<value:variant>>>"
)


def parsed_results(raw: DataFrame) -> DataFrame:
    """Raw primary rows with the payload parsed and its event key read."""
    parsed = J.with_parsed(raw.select("id", "ingested_at", "source_run_id", "payload"), "payload").drop("payload")
    return parsed.select(
        "*",
        J.text(F.col("v"), "$.tournament.orgId").alias("p_org_id"),
        J.text(F.col("v"), "$.tournament.year").alias("p_season_year"),
        J.text(F.col("v"), "$.tournament.tournId").alias("p_tournament_id"),
    )


def classify_results() -> Column:
    """``team`` if the key exists (even holding null); ``combined_team`` when
    the player's full name contains ``/``; ``player`` if that key exists."""
    name = X.full_name("entry.player.firstName", "entry.player.lastName")
    return (
        F.when(F.col("has_team"), F.lit("team"))
        .when(name.contains("/"), F.lit("combined_team"))
        .when(F.col("has_player"), F.lit("player"))
        .otherwise(F.lit(None).cast("string"))
    )


def completed_results_with_payload(raw: DataFrame, state: DataFrame) -> DataFrame:
    """Raw rows whose run ID and payload event key match a complete checkpoint,
    with the fields of the payload that the typed tables are built from. These
    are taken out before the join, so that no document moves with it."""
    done = state.filter(F.col("status") == "complete").select(
        "source_run_id", "org_id", "season_year", "tournament_id", "tournament_name"
    )
    v = F.col("v")
    read = F.struct(J.fields(v, "$", ENTRY_TYPE).alias("entry"), J.has(v, "$.player").alias("has_player"), J.has(v, "$.team").alias("has_team"))
    # A generator, as in J.with_parsed: each document is walked once, not once per field.
    p = parsed_results(raw).select("*", F.explode(F.array(read)).alias("read")).drop("v")
    j = p.join(
        done,
        (p.source_run_id == done.source_run_id)
        & (p.p_org_id == done.org_id)
        & (p.p_season_year == done.season_year)
        & (p.p_tournament_id == done.tournament_id),
        "inner",
    )
    return j.select(
        p.id.alias("raw_id"), p.source_run_id, p.ingested_at,
        done.org_id, done.season_year, done.tournament_id, done.tournament_name, "read.*",
    ).withColumn("result_kind", classify_results())


def completed_results(entries: DataFrame) -> DataFrame:
    return entries.select(
        "raw_id", "source_run_id", "ingested_at", *EVENT_KEY, "tournament_name", "result_kind"
    )


ROUND_TYPE = "array<struct<round_no:int,strokes:int,course_name:string,score_to_par:int>>"


def completed_entries(cr_payload: DataFrame) -> DataFrame:
    """Every field the analytics tables and checks need, in typed columns
    (rounds and team members as typed arrays). This narrow table is what gets
    persisted and reused; the documents themselves are not kept."""

    def field(path: str) -> Column:
        return F.col(f"entry.{path}")

    rounds = F.transform(
        field("player.rounds"),
        lambda r: F.struct(
            J.number(r["roundId"], "$", "int").alias("round_no"),
            J.number(r["strokes"], "$", "int").alias("strokes"),
            r["courseName"].alias("course_name"),
            X.score_to_par(r["scoreToPar"]).alias("score_to_par"),
        ),
    )
    members = F.transform(field("team.players"), lambda m: F.struct(*(m[c].alias(c) for c in ("playerId", "firstName", "lastName"))))
    first_cut = F.get(field("tournament.cutLines"), F.lit(0))
    return cr_payload.select(
        "raw_id", "source_run_id", "ingested_at", *EVENT_KEY, "tournament_name", "result_kind", "has_player", "has_team",
        field("schedule.format").alias("format"),
        X.event_date(field("schedule.date.end")).alias("event_end_date"),
        field("player.playerId").alias("p_id"),
        field("player.firstName").alias("p_first"),
        field("player.lastName").alias("p_last"),
        field("player.position").alias("p_position"),
        field("player.total").alias("p_total"),
        field("player.status").alias("p_status"),
        rounds.cast(ROUND_TYPE).alias("rounds"),
        field("team.teamId").alias("t_id"),
        members.cast(MEMBER_TYPE).alias("t_players"),
        field("team.position").alias("t_position"),
        field("team.total").alias("t_total"),
        J.number(field("schedule.purse"), "$").alias("purse"),
        J.number(field("schedule.winnersShare"), "$").alias("winners_share"),
        J.number(field("schedule.fedexCupPoints"), "$").alias("points"),
        field("schedule.date.weekNumber").alias("week_number"),
        first_cut["cutScore"].alias("cut_score"),
        J.number(first_cut["cutCount"], "$", "int").alias("cut_count"),
    )


def _lineage():
    return [F.col("raw_id"), F.col("source_run_id"), F.col("ingested_at")]


def primary_player_results(entries: DataFrame) -> DataFrame:
    """Typed rows of kind ``player``. Position and score text are kept beside
    the parsed values; stableford totals are points, so their score is NULL."""
    stableford = F.col("format") == "stableford"
    return entries.filter(F.col("result_kind") == "player").select(
        *EVENT_KEY,
        F.col("p_id").alias("player_id"),
        "tournament_name",
        "event_end_date",
        X.full_name("p_first", "p_last").alias("player_name"),
        F.col("p_position").alias("finish_position"),
        X.finish_rank("p_position").alias("finish_rank"),
        F.col("p_total").alias("score_text"),
        F.when(stableford, F.lit(None).cast("int")).otherwise(X.score_to_par("p_total")).alias("score_to_par"),
        F.col("p_status").alias("player_status"),
        F.coalesce(F.array_size("rounds"), F.lit(0)).cast("int").alias("rounds_played"),
        *_lineage(),
    )


def explicit_team_results(entries: DataFrame) -> DataFrame:
    """Typed rows of kind ``team``, keeping the member array."""
    return entries.filter(F.col("result_kind") == "team").select(
        *EVENT_KEY,
        F.col("t_id").alias("team_id"),
        "tournament_name",
        "event_end_date",
        F.col("t_players").alias("players"),
        F.col("t_position").alias("finish_position"),
        F.col("t_total").alias("score_text"),
        X.score_to_par("t_total").alias("score_to_par"),
        *_lineage(),
    )


def combined_team_results(entries: DataFrame) -> DataFrame:
    """An ``A/ B`` pseudo-player becomes a team: its ``playerId`` is the team
    ID and the members are the trimmed, non-empty name parts, with no ID."""
    name = X.full_name("p_first", "p_last")
    parts = F.filter(F.transform(F.split(name, "/"), lambda s: F.trim(s)), lambda s: s != "")
    members = F.transform(
        parts,
        lambda s: F.struct(
            F.lit(None).cast("string").alias("playerId"),
            F.lit("").alias("firstName"),
            s.alias("lastName"),
        ),
    )
    return entries.filter(F.col("result_kind") == "combined_team").select(
        *EVENT_KEY,
        F.col("p_id").alias("team_id"),
        "tournament_name",
        "event_end_date",
        members.cast(MEMBER_TYPE).alias("players"),
        F.col("p_position").alias("finish_position"),
        F.col("p_total").alias("score_text"),
        X.score_to_par("p_total").alias("score_to_par"),
        *_lineage(),
    )


def team_results(explicit: DataFrame, combined: DataFrame) -> DataFrame:
    """Both team encodings in one fact table."""
    return explicit.unionByName(combined).select(*TEAM_RESULT_COLUMNS)


def round_results(entries: DataFrame) -> DataFrame:
    """One row per round of each completed individual entry (primary feed)."""
    players = entries.filter(F.col("result_kind") == "player").select(
        "raw_id", *EVENT_KEY, F.col("p_id").alias("player_id"), "rounds"
    )
    r = players.select("raw_id", *EVENT_KEY, "player_id", F.posexplode("rounds").alias("round_seq", "r"))
    return r.select(
        "raw_id",
        F.col("round_seq").cast("int").alias("round_seq"),
        *EVENT_KEY,
        "player_id",
        F.col("r.round_no").alias("round_no"),
        F.col("r.strokes").alias("strokes"),
        F.col("r.course_name").alias("course_name"),
        F.col("r.score_to_par").alias("score_to_par"),
    )


def event_meta(entries: DataFrame) -> DataFrame:
    """Per completed primary event, the maximum of each schedule field over
    the event's loaded entries (text in binary order, numbers numerically)."""
    cols = ["tournament_name", "purse", "winners_share", "points", "format", "week_number", "cut_score", "cut_count"]
    return entries.groupBy(*EVENT_KEY).agg(*[F.max(c).alias(c) for c in cols])


# ---------------------------------------------------------------- secondary


def completed_league_events_with_payload(boards: DataFrame, state: DataFrame) -> DataFrame:
    """Secondary raw events whose stored row ID is named by a complete checkpoint."""
    done = state.filter(F.col("status") == "complete").select(
        F.col("raw_id"), "league", "season_year", "event_id"
    )
    v = F.col("v")
    b = J.with_parsed(boards.select("id", "ingested_at", "payload"), "payload").select(
        "id", "ingested_at",
        J.text(v, "$.name").alias("tournament_name"),
        X.date_prefix(J.text(v, "$.endDate")).alias("event_end_date"),
        J.fields(v, "$.competitions[0].competitors", f"array<{COMPETITOR_TYPE}>").alias("competitor_list"),
    )
    return b.join(done, b.id == done.raw_id, "inner").select(
        "raw_id", "league", "season_year", "event_id", "ingested_at", "tournament_name", "event_end_date", "competitor_list"
    )


def completed_league_events(events: DataFrame) -> DataFrame:
    return events.select(
        "raw_id", "league", "season_year", "event_id", "ingested_at", "tournament_name",
        "event_end_date",
        F.coalesce(F.array_size("competitor_list"), F.lit(0)).cast("int").alias("competitors"),
    )


def league_results(events: DataFrame) -> DataFrame:
    """Player results of the secondary feed, one row per competitor of an
    event's first competition, with the country shown beside the name.

    Only finishers have a position and a rank; for the others the position
    shows what became of them. A round counts once it has a ``value`` key."""
    field = events.withColumn("c", F.explode("competitor_list"))

    def said(path: str) -> Column:
        return F.col(f"c.{path}")

    finished = said("status.type.name") == "STATUS_FINISH"
    place, outcome = said("status.position.displayName"), F.nullif(said("status.displayValue"), F.lit(""))
    played = F.filter(said("linescores"), lambda score: score["value"].isNotNull())
    result = {
        "org_id": F.col("league"),
        "tournament_id": F.col("event_id"),
        "player_id": F.concat(F.lit("espn-"), said("athlete.id")),
        "player_name": said("athlete.displayName"),
        "finish_position": F.when(finished, place).otherwise(F.coalesce(outcome, said("status.type.shortDetail"))),
        "finish_rank": F.when(finished, X.finish_rank(place)),
        "score_text": said("score.displayValue"),
        "score_to_par": X.score_to_par(said("score.displayValue")),
        "player_status": said("status.type.description"),
        "rounds_played": F.coalesce(F.array_size(played), F.lit(0)).cast("int"),
        "source_run_id": F.lit(X.SECONDARY_RUN_ID),
        "country": said("athlete.flag.alt"),
        "country_code": X.country_code_from_flag(said("athlete.flag.href")),
    }
    return field.withColumns(result).select(*PLAYER_RESULT_COLUMNS, "country", "country_code")


def player_results(primary: DataFrame, league: DataFrame) -> DataFrame:
    """Both feeds in one fact table; nothing is deduplicated."""
    return primary.select(*PLAYER_RESULT_COLUMNS).unionByName(league.select(*PLAYER_RESULT_COLUMNS))


def league_player_countries(results: DataFrame) -> DataFrame:
    """Per player, country and flag code from the latest event that gives a
    country (ties: greatest raw ID, then event ID)."""
    latest = F.struct("event_end_date", "raw_id", "tournament_id", "country", "country_code")
    shown = results.filter("country is not null and player_id is not null").groupBy("player_id").agg(F.max(latest).alias("shown"))
    return shown.select("player_id", "shown.country", "shown.country_code")


# ---------------------------------------------------------------- directory


def directory_snapshots(raw_directory: DataFrame) -> DataFrame:
    """Players of every directory snapshot, the last row per player in each.
    Blank countries and codes become NULL."""
    rows = J.with_parsed(raw_directory.select("source_run_id", "id", "ingested_at", "payload"), "payload").select(
        "source_run_id", "id", "ingested_at",
        J.text(F.col("v"), "$.id").alias("player_id"),
        J.text(F.col("v"), "$.displayName").alias("display_name"),
        J.text(F.col("v"), "$.country").alias("country"),
        J.text(F.col("v"), "$.countryFlag").alias("country_flag"),
    )
    last = rows.groupBy("source_run_id", "player_id").agg(
        F.max_by(F.struct("display_name", "country", "country_flag", "ingested_at"), "id").alias("w")
    )
    return last.select(
        "source_run_id",
        "player_id",
        F.col("w.display_name").alias("display_name"),
        F.nullif(F.trim(F.col("w.country")), F.lit("")).alias("country"),
        X.country_code_from_directory(F.col("w.country_flag")).alias("country_code"),
        F.col("w.ingested_at").alias("ingested_at"),
    )


def player_directory(raw_directory: DataFrame) -> DataFrame:
    """Players of the newest snapshot only (latest load, ties to the greatest row ID)."""
    newest = raw_directory.agg(
        F.max_by("source_run_id", F.struct("ingested_at", "id")).alias("source_run_id")
    )
    snap = raw_directory.join(F.broadcast(newest), "source_run_id", "left_semi")
    return directory_snapshots(snap).drop("source_run_id")


def directory_history(raw_directory: DataFrame) -> DataFrame:
    """How long the directory listed each player with the same name and country,
    and the last known country of players without one.

    A period ends when a snapshot lacks the player or has other values."""
    # One row per snapshot, so numbering them in one task stays small.
    order = Window.orderBy("taken")
    taken = raw_directory.groupBy("source_run_id").agg(F.max(F.struct("ingested_at", "id")).alias("taken")).select(
        "source_run_id", F.col("taken.ingested_at").alias("taken_at"), F.row_number().over(order).alias("no"),
        F.lead("taken.ingested_at").over(order).alias("next_at"),
    )
    shown = F.struct("display_name", "country", "country_code")
    by_player = Window.partitionBy("player_id").orderBy("no")
    goes_on = (F.lag("no").over(by_player) == F.col("no") - 1) & F.lag("shown").over(by_player).eqNullSafe(F.col("shown"))
    listed = directory_snapshots(raw_directory).withColumn("shown", shown).join(taken, "source_run_id")
    numbered = listed.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("period", F.sum("starts").over(by_player))
    periods = numbered.groupBy("player_id", "period").agg(
        F.min_by("source_run_id", "no").alias("source_run_id"), F.min_by("shown", "no").alias("shown"),
        F.min("taken_at").alias("valid_from"), F.max_by("next_at", "no").alias("valid_to"),
    )
    so_far = Window.partitionBy("player_id").orderBy("period")
    return periods.select(
        "player_id", "source_run_id", "shown.*", "valid_from", "valid_to", F.last("shown.country", ignorenulls=True).over(so_far).alias("known_country")
    )
