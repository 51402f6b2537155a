"""Weekly loads of landed responses into the raw tables, and the weekly run.

One run's checkpoints decide what the next run may load, so each event's
attempts are gone through in the order the runs started, all runs in one pass.
The list of runs (one small row per run) is the only thing brought to the
driver. Raw rows are appended first and checkpoints second, each under their
run's own key, so a run whose checkpoints never landed stays invisible to
readers, and replaying the landing adds newer attempts with the same rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parline import session
from parline.functions import json as J
from parline.functions import scalars as X
from parline.operators import checkpoints as C
from parline.operators import ingest as I
from parline.operators import schedules as S
from parline.operators.model import EVENT_KEY
from parline.sources import versions
from parline.sources.raw_store import RawStore

RUN_PART = "run"
MANUAL = "@"  # stands in the key of a run's rows between its ID and the backfill that loaded them
PRIMARY_OUTPUT = ["org_id", "season_year", "tournament_id", "tournament_name", "status", "source_run_id", "row_count", "error"]
LEAGUE_OUTPUT = ["league", "season_year", "event_id", "event_name", "status", "raw_id", "row_count", "error"]


def _last_id(store: RawStore, table: str, earlier: list[str] | None) -> int:
    """The largest ID stored before a run."""
    return store.table(table, RUN_PART, earlier).agg(F.max("id")).first()[0] or 0


def _seen_before(store: RawStore, table: str, earlier: list[str], call: str | None) -> list[str] | None:
    """Keys whose rows a run takes as given: those of earlier weekly runs and of
    every backfill. A backfill takes everything stored, so that it resumes
    where the last one stopped and never loads an event again."""
    if call:
        return None
    return [*earlier, *(k for k in store.appended_keys(table, RUN_PART) if MANUAL in k)]


def derived_run_id(*cols: Column) -> Column:
    """A stable UUID-shaped ID from its inputs, so a replay reuses it."""
    h = F.sha2(F.concat_ws("/", *cols), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


@dataclass
class Run:
    run_id: str
    started: dt.date
    fetched_schedule: bool = False


def _kept(store: RawStore, name: str, df: DataFrame, *parts: str) -> DataFrame:
    """``df`` as a work table, so that it is worked out once for all steps that read it."""
    path = f"{store.store_root}/_staged/{name}~{versions.stamp()}"
    df.write.mode("errorifexists").partitionBy(*parts).parquet(path)
    return store.spark.read.schema(df.schema).parquet(path)


def _stage_responses(
    store: RawStore, feed: str, max_requests: int, where: Column | None, responses: DataFrame | None = None
) -> DataFrame:
    """Triage the landed responses once and keep them (without the parsed
    body) as a work table. Each endpoint has a folder of its own, so that who
    needs the few schedules reads no leaderboards."""
    landed = responses if responses is not None else store.table("landed_responses")
    if where is not None:
        landed = landed.filter(where)
    triaged = I.triage_responses(I.read_responses(landed), max_requests).filter(F.col("feed") == feed)
    return _kept(store, feed, triaged.drop("v", "body_kind"), "endpoint")


def _runs(staged: DataFrame) -> list[Run]:
    rows = (
        staged.groupBy("run_id")
        .agg(
            F.min("fetched_at").alias("started"),
            F.bool_or((F.col("endpoint") == "schedule") & (F.col("verdict") == "use")).alias("schedule"),
        )
        .select("run_id", "started", X.utc_date("started").alias("day"), "schedule")
        .orderBy("started", "run_id")
        .collect()
    )
    return [Run(r["run_id"], r["day"], bool(r["schedule"])) for r in rows]


# ----------------------------------------------------------------- primary


def _run_schedules(resp: DataFrame, fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The scheduled events that each run goes by, for the tours and seasons
    it asked for, and all valid schedules that the runs fetched.

    A run's own valid schedule counts first, else the current one among those
    stored before and those that earlier runs fetched."""
    docs = resp.filter((F.col("endpoint") == "schedule") & (F.col("verdict") == "use")).select(
        F.lit("response").alias("source"), "response_id", "org_id", "season_year", "fetched_at", "body", "v", "run_id"
    )
    numbers = resp.select("run_id", "run_no").distinct()
    own_valid = S.validate_schedules(docs).filter(F.col("rule").isNull()).join(numbers, "run_id")
    key = ["org_id", "season_year"]
    stored = S.validate_schedules(S.schedule_documents(fetches, None)).filter(F.col("rule").isNull())
    newest = F.max(F.struct("fetched_at", "body")).alias("newest")
    known = stored.groupBy(*key).agg(newest).withColumn("run_no", F.lit(-1)).unionByName(own_valid.groupBy(*key, "run_no").agg(newest))
    own = own_valid.groupBy("run_no", *key).agg(F.max_by("body", F.struct("fetched_at", "response_id")).alias("own"))
    asked = resp.filter(F.col("endpoint") == "leaderboard").select("run_id", "run_no", *key).distinct()
    earlier = Window.partitionBy(*key).orderBy("run_no").rangeBetween(Window.unboundedPreceding, -1)
    both = asked.unionByName(known, allowMissingColumns=True).withColumn("newest", F.max("newest").over(earlier)).filter(F.col("run_id").isNotNull())
    bodies = both.join(own, ["run_no", *key], "left").select("run_id", *key, F.coalesce("own", "newest.body").alias("body"))
    return S.scheduled_events(bodies.filter(F.col("body").isNotNull()), keep_event=True), own_valid


def _stretches(runs: list[Run], only: set[str] | None, alone: bool) -> list[tuple[int, int]]:
    """First and last + 1 place of the runs to load, those in a row together unless ``alone``."""
    out: list[tuple[int, int]] = []
    for i, run in enumerate(runs):
        if only is None or run.run_id in only:
            if out and out[-1][1] == i and not alone:
                out[-1] = (out[-1][0], i + 1)
            else:
                out.append((i, i + 1))
    return out


def ingest_primary(
    spark: SparkSession, landed_root: str, store_root: str, max_requests: int = 10,
    as_of: dt.date | None = None, retry_failed: bool = False, limit: int | None = None,
    org_id: str | None = None, season_year: str | None = None,
    responses: DataFrame | None = None, only_runs: set[str] | None = None, manual: bool = False,
) -> DataFrame:
    """Load pending primary events from the landed responses, as if run by run.

    Rows of a weekly run are stored under its ID, so a replay replaces them by
    equal ones. A ``manual`` backfill stores under a key of its own beside what
    is there and hides none of it.

    ``responses`` replaces the landed table (an incremental load passes every
    response seen so far) and ``only_runs`` limits which runs are loaded; the
    checkpoints of all runs that started earlier still count. Returns the
    final checkpoint of every event that received an outcome."""
    session.prepare(spark)
    store = RawStore(spark, landed_root, store_root)
    where = None
    if org_id is not None:
        where = (F.col("org_id") == org_id) & (F.col("season_year") == season_year)
    staged = _stage_responses(store, "primary", max_requests, where, responses)
    runs = _runs(staged)
    loaded: list[str] = []
    call = f"{MANUAL}{versions.stamp()}" if manual else None
    # What a run may load under a limit depends on all that the runs before it loaded.
    for start, end in _stretches(runs, only_runs, alone=limit is not None):
        earlier = [r.run_id for r in runs[:start]]
        _primary_runs(spark, store, staged, runs[start:end], earlier, as_of, retry_failed, limit, call)
        loaded += [run.run_id + (call or "") for run in runs[start:end]]
    return _final_primary(store, loaded)


def _final_primary(store: RawStore, run_ids: list[str]) -> DataFrame:
    written = store.appended("event_checkpoints", RUN_PART, run_ids)
    return C.checkpoint_state(written).select(*PRIMARY_OUTPUT)


def _still_open(attempts: DataFrame, state: DataFrame, key: list[str], closed: tuple[str, ...]) -> DataFrame:
    """The ``attempts`` (one per run and event) at events that were still open when their run came.

    As long as an event is open, every run's outcome counts, so its state
    before a run is the newest write among the stored one and all outcomes so far."""
    write = F.struct("updated_at", "status")
    so_far = Window.partitionBy(*key).orderBy("run_no")
    last = F.greatest("stored", F.max(write).over(so_far.rowsBetween(Window.unboundedPreceding, -1)))
    rows = attempts.join(state.select(*key, write.alias("stored")), key, "left")
    rows = rows.withColumn("open", ~F.coalesce(last["status"].isin(*closed), F.lit(False)))
    return rows.withColumn("open", F.min("open").over(so_far)).filter("open").drop("open", "stored")


def _with_blocks(first: DataFrame, size: Column) -> DataFrame:
    """``before``: how many IDs the events before each complete one take, in the order of runs and responses."""
    in_run = Window.partitionBy("run_no").orderBy("response_id").rowsBetween(Window.unboundedPreceding, -1)
    blocks = first.withColumn("before", F.coalesce(F.sum(size).over(in_run), F.lit(0)))
    # A run's IDs follow the largest one stored before it.
    used = blocks.filter(F.col("status") == "complete").groupBy("run_no").agg(F.max(F.col("before") + F.greatest(size - 1, F.lit(1))).alias("used"))
    runs = Window.orderBy("run_no").rowsBetween(Window.unboundedPreceding, -1)  # one row per run
    starts = used.select("run_no", F.coalesce(F.sum("used").over(runs), F.lit(0)).alias("start"))
    return blocks.join(starts, "run_no", "left").withColumn("before", F.col("start") + F.col("before")).drop("start")


def _in_order(spark: SparkSession, staged: DataFrame, runs: list[Run], keys: list[str], as_of: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """The responses of some runs with their parsed bodies, and each run's place, key and date."""
    rows = [(run.run_id, i, key, as_of or run.started) for i, (run, key) in enumerate(zip(runs, keys))]
    order = F.broadcast(spark.createDataFrame(rows, "run_id string, run_no int, run_key string, as_of date"))
    resp = J.with_parsed(staged.join(order, "run_id"), "body")
    return resp.withColumn("v", F.when(F.col("body_valid"), F.col("v"))), order


def _primary_runs(
    spark: SparkSession, store: RawStore, staged: DataFrame, runs: list[Run], earlier: list[str],
    as_of: dt.date | None, retry_failed: bool, limit: int | None, call: str | None,
) -> None:
    """Load successive runs together; with a ``limit``, a single one."""
    keys = [run.run_id + (call or "") for run in runs]
    state = C.checkpoint_state(store.table("event_checkpoints", RUN_PART, _seen_before(store, "event_checkpoints", earlier, call)))
    fetches = store.table("schedule_fetches", RUN_PART, _seen_before(store, "schedule_fetches", earlier, call))
    # The schedules and the outcomes feed several steps each and are kept; the
    # responses themselves (large documents) are re-read.
    resp, order = _in_order(spark, staged, runs, keys, as_of)
    scheduled, own_valid = _run_schedules(resp, fetches)
    scheduled = _kept(store, "scheduled", scheduled)
    if limit is None:
        ended = scheduled.join(order, "run_id").filter(F.col("end_date") < F.col("as_of"))
    else:
        ended = S.pending_events(S.eligible_events(scheduled, as_of or runs[0].started), state, retry_failed, limit).withColumn("run_id", F.lit(runs[0].run_id))
    candidates = ended.select("run_id", *EVENT_KEY)

    outcomes = I.event_outcomes(resp, I.validate_leaderboards(resp, scheduled), scheduled)
    first = outcomes.join(candidates, ["run_id", *EVENT_KEY], "left_semi")
    first = first.withColumn("_k", F.row_number().over(Window.partitionBy("run_id", *EVENT_KEY).orderBy("n"))).filter(
        F.col("_k") == 1
    ).drop("_k").join(order, "run_id")
    first = first.withColumn(
        "source_run_id",
        F.when(F.col("status") == "complete", derived_run_id(F.col("run_key"), *[F.col(c) for c in EVENT_KEY])),
    ).withColumn("updated_at", F.col("fetched_at"))
    first = _kept(store, "outcomes", _still_open(first, state, EVENT_KEY, ("complete",) if retry_failed else ("complete", "failed")))

    # Entries first, under their runs' own folders.
    # Their IDs follow the largest stored one, in blocks of each event's size.
    entries = I.split_leaderboards(resp, first, scheduled)
    last_id = _last_id(store, "result_rows", _seen_before(store, "result_rows", earlier, call))
    blocks = _with_blocks(first, F.col("row_count") + 1).select("response_id", "run_no", "source_run_id", "fetched_at", "before")
    raw = entries.join(blocks, "response_id").select(
        (F.lit(last_id + 1) + F.col("before") + F.col("entry_no")).alias("id"),
        F.col("fetched_at").alias("ingested_at"),
        "source_run_id",
        F.concat(
            F.lit('{"tournament":'), F.col("tournament"), F.lit(',"'), F.col("kind"), F.lit('":'), F.col("entry"),
            F.lit(',"schedule":'), F.coalesce(F.col("schedule"), F.lit("null")), F.lit("}"),
        ).alias("payload"),
        "run_no",
    )
    stored = store.append_all("result_rows", RUN_PART, keys, raw, "run_no")

    # Verify stored entries per load before any checkpoint is written.
    counts = stored.groupBy("source_run_id").agg(F.count(F.lit(1)).alias("stored"))
    checked = first.join(counts, "source_run_id", "left")
    mismatch = (F.col("status") == "complete") & (F.coalesce("stored", F.lit(0)) != F.col("row_count"))
    ck = checked.select(
        *EVENT_KEY, "tournament_name",
        F.when(mismatch, F.lit("failed")).otherwise(F.col("status")).alias("status"),
        F.when(~mismatch, F.col("source_run_id")).alias("source_run_id"),
        F.when(mismatch, F.lit(0)).otherwise(F.col("row_count")).alias("row_count"),
        F.when(mismatch, F.format_string("Stored %d entries, expected %d.", F.coalesce("stored", F.lit(0)), F.col("row_count")))
        .otherwise(F.col("error")).alias("error"),
        "updated_at", "run_no",
    )
    store.append_all("event_checkpoints", RUN_PART, keys, ck, "run_no")
    if any(run.fetched_schedule for run in runs):
        fetched = own_valid.select("org_id", "season_year", "fetched_at", F.col("body").alias("payload"), "run_no")
        store.append_all("schedule_fetches", RUN_PART, keys, fetched, "run_no")


# ------------------------------------------------------------------ league


def ingest_league(
    spark: SparkSession, landed_root: str, store_root: str,
    responses: DataFrame | None = None, only_runs: set[str] | None = None,
    leagues: tuple[str, ...] | None = None, seasons: tuple[str, ...] | None = None, limit: int | None = None,
    manual: bool = False,
) -> DataFrame:
    """Load pending secondary events from their listings, as if run by run.

    A ``manual`` backfill also tries failed events again, at most ``limit`` per
    league and season in each run, and stores under a key of its own."""
    session.prepare(spark)
    store = RawStore(spark, landed_root, store_root)
    where = None
    if leagues is not None and seasons is not None:
        where = F.col("org_id").isin(*leagues) & F.col("season_year").isin(*seasons)
    staged = _stage_responses(store, "league", 10, where, responses)
    call = f"{MANUAL}{versions.stamp()}" if manual else None
    runs = _runs(staged)
    done: list[str] = []
    for start, end in _stretches(runs, only_runs, alone=limit is not None):
        _league_runs(spark, store, staged, runs[start:end], [r.run_id for r in runs[:start]], limit, call)
        done += [run.run_id + (call or "") for run in runs[start:end]]
    written = store.appended("league_checkpoints", RUN_PART, done)
    return C.league_checkpoint_state(written).select(*LEAGUE_OUTPUT)


def _league_runs(
    spark: SparkSession, store: RawStore, staged: DataFrame, runs: list[Run], earlier: list[str], limit: int | None, call: str | None
) -> None:
    """Load successive runs together; with a ``limit``, a single one."""
    keys = [run.run_id + (call or "") for run in runs]
    key = list(C.LEAGUE_KEY)
    state = C.league_checkpoint_state(store.table("league_checkpoints", RUN_PART, _seen_before(store, "league_checkpoints", earlier, call)))
    done = ("complete",) if call else ("complete", "failed")
    resp, order = _in_order(spark, staged, runs, keys)
    listed = I.league_event_ids(resp.filter(F.col("verdict") == "use")).filter(F.col("event_id").isNotNull())
    if limit is not None:
        listed = listed.withColumn("_k", F.row_number().over(Window.partitionBy(*key).orderBy("n", "item_no"))).filter(F.col("_k") == 1)
        listed = listed.join(state.filter(F.col("status").isin(*done)).select(*key), key, "left_anti")
        listing = Window.partitionBy("league", "season_year").orderBy("n", "item_no")
        listed = listed.withColumn("_at", F.row_number().over(listing)).filter(F.col("_at") <= limit)
    outcomes = I.league_outcomes(resp, I.validate_league_events(resp))
    first = outcomes.join(listed.select("run_id", *key), ["run_id", *key], "left_semi")
    first = first.withColumn(
        "_k", F.row_number().over(Window.partitionBy("run_id", *key).orderBy("n"))
    ).filter(F.col("_k") == 1).drop("_k").join(order, "run_id").withColumn("updated_at", F.col("fetched_at"))
    complete = F.col("status") == "complete"
    # New IDs follow the largest stored one.
    last_id = _last_id(store, "league_boards", _seen_before(store, "league_boards", earlier, call))
    first = _with_blocks(_still_open(first, state, key, done), F.lit(1))
    first = first.withColumn("new_id", F.lit(last_id + 1) + F.col("before")).withColumn("payload", F.when(complete, J.to_json(F.col("ev"))))
    first = _kept(store, "league_outcomes", first.drop("ev"))
    raw = first.filter(complete).select(
        F.col("new_id").alias("id"), "league", "season_year", "event_id",
        F.col("fetched_at").alias("ingested_at"), "payload", "run_no",
    )
    stored = store.append_all("league_boards", RUN_PART, keys, raw, "run_no")
    present = stored.select(F.col("id").alias("new_id"), F.lit(True).alias("stored"))
    checked = first.join(present, "new_id", "left")
    missing = complete & F.col("stored").isNull()
    ck = checked.select(
        "league", "season_year", "event_id", "event_name",
        F.when(missing, F.lit("failed")).otherwise(F.col("status")).alias("status"),
        F.when(complete & ~missing, F.col("new_id")).alias("raw_id"),
        F.when(missing, F.lit(0)).otherwise(F.col("row_count")).alias("row_count"),
        F.when(missing, F.lit("The raw event row was not stored.")).otherwise(F.col("error")).alias("error"),
        "updated_at", "run_no",
    )
    store.append_all("league_checkpoints", RUN_PART, keys, ck, "run_no")


# --------------------------------------------------------------- directory

DIRECTORY_TAG = '<script id="__NEXT_DATA__" type="application/json">'


def extract_directory(pages: DataFrame) -> DataFrame:
    """One row per page: its players (array) or the reason it is rejected."""
    html = F.col("html")
    at = F.instr(html, DIRECTORY_TAG)
    after = F.when(at > 0, F.expr(f"substr(html, instr(html, '{DIRECTORY_TAG}') + {len(DIRECTORY_TAG)})"))
    body = F.when(F.instr(after, "</script>") > 0, F.substring_index(after, "</script>", 1))
    v = J.parse_document(body)
    queries = J.array(v, "$.props.pageProps.dehydratedState.queries")
    directory_q = F.try_element_at(
        F.filter(
            queries,
            lambda q: F.coalesce(
                J.is_array(J.node(q, "$.queryKey"))
                & J.is_string(J.node(q, "$.queryKey[0]"))
                & (J.text(q, "$.queryKey[0]") == "playerDirectory"),
                F.lit(False),
            ),
        ),
        F.lit(1),
    )
    players = J.array(directory_q, "$.state.data.players")
    bad_player = F.exists(players, lambda p: ~F.coalesce(J.text(p, "$.id") != "", F.lit(False)))
    reason = (
        F.when(at == 0, F.lit("no_next_data_script"))
        .when(v.isNull() | queries.isNull(), F.lit("unusable_json"))
        .when(directory_q.isNull(), F.lit("no_player_directory_query"))
        .when(F.coalesce(F.array_size(players), F.lit(0)) == 0, F.lit("no_players"))
        .when(F.coalesce(bad_player, F.lit(False)), F.lit("player_without_id"))
    )
    return pages.select("page_id", "fetched_at", "url", "http_status", reason.alias("reason"), players.alias("players"))


DIRECTORY_COLUMNS = ["page_id", "player_seq", "player_id", "display_name", "country", "country_flag"]


def directory_players(extracted: DataFrame) -> DataFrame:
    rows = extracted.filter(F.col("reason").isNull()).select(
        "page_id", "fetched_at", F.posexplode("players").alias("player_seq", "p")
    )
    p = F.col("p")
    return rows.select(
        "page_id", F.col("player_seq").cast("int").alias("player_seq"),
        J.text(p, "$.id").alias("player_id"), J.text(p, "$.displayName").alias("display_name"),
        J.text(p, "$.country").alias("country"), J.text(p, "$.countryFlag").alias("country_flag"),
        J.to_json(p).alias("payload"), "fetched_at",
    )


def load_directory_snapshot(spark: SparkSession, landed_root: str, store_root: str) -> tuple[DataFrame, DataFrame]:
    """Append each accepted page as a new snapshot (a new run ID per page and
    per call, so a rerun adds snapshots and overwrites nothing). Returns the
    loaded players and the rejected pages with their reasons."""
    session.prepare(spark)
    store = RawStore(spark, landed_root, store_root)
    call = uuid.uuid4().hex
    extracted = extract_directory(store.table("directory_pages"))
    players = directory_players(extracted)
    rejected = extracted.filter(F.col("reason").isNotNull()).select("page_id", "url", "http_status", "reason")
    store_rejects = f"{store.store_root}/directory_rejects/call={call}"
    rejected.write.mode("errorifexists").parquet(store_rejects)

    # New row IDs continue after the largest stored one; each page gets a
    # block sized by its player count (one small row per page is ranked).
    existing = store.table("directory_rows", "snapshot").agg(F.coalesce(F.max("id"), F.lit(0)).alias("base"))
    per_page = players.groupBy("page_id").agg(F.count(F.lit(1)).alias("n"))
    offsets = per_page.withColumn(
        "offset", F.coalesce(F.sum("n").over(Window.orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).crossJoin(F.broadcast(existing))
    rows = players.join(offsets.select("page_id", "offset", "base", "n"), "page_id").select(
        (F.col("base") + F.col("offset") + F.col("player_seq") + 1).alias("id"),
        F.col("fetched_at").alias("ingested_at"),
        derived_run_id(F.lit(call), F.col("page_id").cast("string")).alias("source_run_id"),
        "payload", "page_id", "n",
    )
    stored = store.append("directory_rows", "snapshot", call, rows)
    check = stored.groupBy("source_run_id").agg(F.count(F.lit(1)).alias("stored")).join(
        rows.select("source_run_id", "n").distinct(), "source_run_id", "full"
    ).filter(F.coalesce("stored", F.lit(0)) != F.coalesce("n", F.lit(0)))
    if check.limit(1).count():
        raise RuntimeError("a directory snapshot was not stored completely")
    return players.select(*DIRECTORY_COLUMNS), rejected


# ---------------------------------------------------------- schedule cache


def refresh_schedule_cache(
    spark: SparkSession, landed_root: str, store_root: str, refresh: bool = False
) -> DataFrame:
    """Write the schedule cache table (one schedule per tour and season) and
    return it as stored."""
    session.prepare(spark)
    store = RawStore(spark, landed_root, store_root)
    docs = S.schedule_documents(store.table("schedule_fetches"), store.table("landed_responses"))
    cache = S.refresh_schedule_cache(S.validate_schedules(docs), refresh)
    path = versions.write_attempt(cache, f"{store.store_root}/schedule_cache", "v=", "0", ["org_id"])
    return spark.read.schema(
        "season_year string, fetched_at timestamp, events int, from_response boolean, body string, org_id string"
    ).parquet(path).select("org_id", "season_year", "fetched_at", "events", "from_response")


__all__ = [
    "ingest_primary", "ingest_league", "load_directory_snapshot", "refresh_schedule_cache",
    "extract_directory",
]


def store_warehouse(spark: SparkSession, landed_root: str, store_root: str, persist: bool = False):
    """The analytics model over the landed tables plus everything appended."""
    from parline.plans.warehouse import Warehouse
    from parline.sources.tables import LandedTables

    store = RawStore(spark, landed_root, store_root)
    tables = LandedTables(spark, landed_root)
    for name in ("result_rows", "event_checkpoints", "schedule_fetches", "league_boards", "league_checkpoints"):
        tables.override(name, store.table(name, RUN_PART))
    tables.override("directory_rows", store.table("directory_rows", "snapshot"))
    return Warehouse(spark, tables, persist)


def weekly_run(
    spark: SparkSession, landed_root: str, store_root: str, retry_failed: bool = False,
    transform_only: bool = False,
) -> DataFrame:
    """Ingest both feeds and the directory, then publish the analytics
    tables unless a primary event failed or deferred in this run. Directory
    and secondary-feed problems only warn. With ``transform_only`` nothing is
    loaded and the tables are rebuilt and published from what is stored. One
    summary row per step."""
    if transform_only:
        return spark.createDataFrame([_publish_step(spark, landed_root, store_root)], STEP_SCHEMA)
    # The loads share no table that one of them writes, so they run side by side.
    with ThreadPoolExecutor(2) as beside:
        league = beside.submit(inheritable_thread_target(spark)(_league_step), spark, landed_root, store_root)
        directory = beside.submit(inheritable_thread_target(spark)(_directory_step), spark, landed_root, store_root)
        step, blocked = _primary_step(spark, landed_root, store_root, retry_failed)
    steps = [step, league.result(), directory.result()]
    if blocked:
        steps.append(("publish", "skipped", f"{blocked} primary events failed or deferred in this run"))
    else:
        steps.append(_publish_step(spark, landed_root, store_root))
    return spark.createDataFrame(steps, STEP_SCHEMA)


def _primary_step(spark: SparkSession, landed_root: str, store_root: str, retry_failed: bool) -> tuple[tuple[str, str, str], int]:
    """Load the primary feed: the step, and how many events failed or deferred in the newest run."""
    primary = ingest_primary(spark, landed_root, store_root, retry_failed=retry_failed)
    counts = {r["status"]: r["n"] for r in primary.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    newest = _newest_run_outcomes(spark, landed_root, store_root)
    blocked = newest.get("failed", 0) + newest.get("deferred", 0)
    return ("ingest_primary", "ok" if not blocked else "incomplete", _counted(counts)), blocked


def _counted(counts: dict[str, int]) -> str:
    return ", ".join(f"{k}={v}" for k, v in sorted(counts.items())) or "no events"


def _league_step(spark: SparkSession, landed_root: str, store_root: str) -> tuple[str, str, str]:
    try:
        league = ingest_league(spark, landed_root, store_root)
        counts = {r["status"]: r["n"] for r in league.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
        return ("ingest_league", "ok", _counted(counts))
    except Exception as exc:  # secondary feed problems only warn
        return ("ingest_league", "warning", str(exc))


def _directory_step(spark: SparkSession, landed_root: str, store_root: str) -> tuple[str, str, str]:
    try:
        players, rejected = load_directory_snapshot(spark, landed_root, store_root)
        return ("load_directory", "ok", f"players={players.count()}, rejected_pages={rejected.count()}")
    except Exception as exc:  # directory problems only warn
        return ("load_directory", "warning", str(exc))


def _newest_run_outcomes(spark: SparkSession, landed_root: str, store_root: str) -> dict[str, int]:
    """Primary events per outcome in the run that started last; older failures
    were that week's business and block nothing now."""
    store = RawStore(spark, landed_root, store_root)
    primary = store.table("landed_responses").filter(F.col("feed") == "primary")
    newest = primary.groupBy("run_id").agg(F.min("fetched_at").alias("started")).orderBy(F.desc("started"), F.desc("run_id")).first()
    if newest is None:
        return {}
    outcomes = C.checkpoint_state(store.appended("event_checkpoints", RUN_PART, [newest.run_id]))
    return {r["status"]: r["n"] for r in outcomes.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}


STEP_SCHEMA = "step string, status string, detail string"


def _publish_step(spark: SparkSession, landed_root: str, store_root: str) -> tuple[str, str, str]:
    """Rebuild and publish from the store; the step's status and detail."""
    from parline.sources import published

    stored = store_warehouse(spark, landed_root, store_root, persist=True)
    try:
        result = published.publish_analytics(stored, f"{store_root}/analytics")
    finally:
        stored.release()
    if result.published:
        return ("publish", "published", result.version)
    return ("publish", "blocked", "blocked by " + ", ".join(sorted(result.failing)))
