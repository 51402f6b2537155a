"""The analytics model of one folder of landed tables, built lazily.

``Warehouse`` names every derived table once, so a job that needs, say, the
player results and the rounds shares one plan for the completed-results gate.
Nothing is materialised here; ``parline.sources.published`` writes and reads
a checked version of these tables.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parline import session
from parline.operators import checkpoints as C
from parline.operators import health as H
from parline.operators import ingest as I
from parline.operators import model as M
from parline.operators import quality as Q
from parline.operators import schedules as S
from parline.sources import versions
from parline.sources.tables import SCHEMAS, LandedTables, table_path


# Open warehouses per folder, with the session and the signature of the
# files they were built from; another session or a changed landing gets a
# fresh warehouse.
_OPEN: dict[str, tuple[SparkSession, tuple, "Warehouse"]] = {}


def _signature(spark: SparkSession, root: str) -> tuple:
    out = []
    for name in SCHEMAS:
        fs, p, _ = versions._fs(spark, table_path(root, name))
        if fs.exists(p):
            st = fs.getFileStatus(p)
            out.append((name, st.getLen(), st.getModificationTime()))
    return tuple(out)


def landed_state(spark: SparkSession, root: str) -> str:
    """A name for the present state of the landed tables; it changes with any of their files."""
    return hashlib.sha256(repr(_signature(spark, root)).encode()).hexdigest()[:32]


class Warehouse:
    """All derived tables of one folder of landed tables.

    With ``persist=True`` the gated intermediates read from the payloads (the
    typed completed entries, the secondary competitors and events) are
    persisted, so every table derived from them parses each document once per
    session; the documents themselves are not cached. Lost blocks are
    recomputed from the scan."""

    def __init__(self, spark: SparkSession, tables: LandedTables, persist: bool = False):
        self.spark = session.prepare(spark)
        self.tables = tables
        self.persist = persist
        self._persisted: list[DataFrame] = []

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """The session's warehouse over ``root``, reused while its files are unchanged."""
        sig = _signature(spark, root)
        held = _OPEN.get(root)
        if held is not None:
            held_spark, held_sig, held_wh = held
            if held_spark is spark and held_sig == sig:
                return held_wh
            if held_spark is spark:
                held_wh.release()
        wh = cls(spark, LandedTables(spark, root), persist=True)
        _OPEN[root] = (spark, sig, wh)
        return wh

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.persist:
            return df
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(kept)
        return kept

    def release(self) -> None:
        """Drop the persisted intermediates."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    def narrowed(self, loads: DataFrame) -> "Warehouse":
        """A warehouse of the events in ``loads`` alone, with the whole directory. Entries of other loads
        are left out before their documents are parsed."""
        tables = LandedTables(self.spark, self.tables.root)
        tables.override("event_checkpoints", self.checkpoint_state.join(loads.select(*M.EVENT_KEY), M.EVENT_KEY, "left_semi"))
        league_key = [F.col(c).alias(k) for c, k in zip(M.EVENT_KEY, C.LEAGUE_KEY)]
        tables.override("league_checkpoints", self.league_checkpoint_state.join(loads.select(*league_key), list(C.LEAGUE_KEY), "left_semi"))
        tables.override("result_rows", self.tables["result_rows"].join(loads.select("source_run_id"), "source_run_id", "left_semi"))
        tables.override("league_boards", self.tables["league_boards"].join(loads.select(F.col("raw_id").alias("id")), "id", "left_semi"))
        tables.override("directory_rows", self.tables["directory_rows"])
        return Warehouse(self.spark, tables, self.persist)

    # ---------------------------------------------------------------- logs
    @cached_property
    def checkpoint_state(self) -> DataFrame:
        return C.checkpoint_state(self.tables["event_checkpoints"])

    @cached_property
    def league_checkpoint_state(self) -> DataFrame:
        return C.league_checkpoint_state(self.tables["league_checkpoints"])

    # ------------------------------------------------------------- primary
    @cached_property
    def completed_with_payload(self) -> DataFrame:
        return M.completed_results_with_payload(self.tables["result_rows"], self.checkpoint_state)

    @cached_property
    def completed_entries(self) -> DataFrame:
        return self._keep(M.completed_entries(self.completed_with_payload))

    @cached_property
    def completed_results(self) -> DataFrame:
        return M.completed_results(self.completed_entries)

    @cached_property
    def primary_player_results(self) -> DataFrame:
        return M.primary_player_results(self.completed_entries)

    @cached_property
    def team_results(self) -> DataFrame:
        e = self.completed_entries
        return M.team_results(M.explicit_team_results(e), M.combined_team_results(e))

    @cached_property
    def round_results(self) -> DataFrame:
        return M.round_results(self.completed_entries)

    @cached_property
    def event_meta(self) -> DataFrame:
        return M.event_meta(self.completed_entries)

    # ----------------------------------------------------------- secondary
    @cached_property
    def league_events_with_payload(self) -> DataFrame:
        return M.completed_league_events_with_payload(self.tables["league_boards"], self.league_checkpoint_state)

    @cached_property
    def completed_league_events(self) -> DataFrame:
        return self._keep(M.completed_league_events(self.league_events_with_payload))

    @cached_property
    def league_results(self) -> DataFrame:
        return self._keep(M.league_results(self.league_events_with_payload))

    @cached_property
    def league_player_results(self) -> DataFrame:
        return self.league_results.select(*M.PLAYER_RESULT_COLUMNS)

    @cached_property
    def league_countries(self) -> DataFrame:
        return M.league_player_countries(self.league_results)

    # ---------------------------------------------------------------- facts
    @cached_property
    def player_results(self) -> DataFrame:
        return M.player_results(self.primary_player_results, self.league_player_results)

    @cached_property
    def player_directory(self) -> DataFrame:
        return M.player_directory(self.tables["directory_rows"])

    # ------------------------------------------------------------ schedules
    @cached_property
    def schedule_verdicts(self) -> DataFrame:
        docs = S.schedule_documents(self.tables["schedule_fetches"], self.tables["landed_responses"])
        return S.validate_schedules(docs)

    @cached_property
    def scheduled_events(self) -> DataFrame:
        return S.scheduled_events(S.current_schedules(self.schedule_verdicts))

    # --------------------------------------------------------------- health
    @cached_property
    def excluded_raw_rows(self) -> DataFrame:
        return H.excluded_raw_rows(self.tables["result_rows"], self.checkpoint_state)

    def quality_gate(self) -> DataFrame:
        return Q.quality_gate(
            self.checkpoint_state, self.league_checkpoint_state, self.completed_entries,
            self.player_results, self.team_results,
        )

    def constraint_violations(self) -> DataFrame:
        return Q.constraint_violations(
            self.player_results, self.team_results, self.checkpoint_state, self.league_checkpoint_state,
            self.tables["league_boards"], self.player_directory, self.league_countries,
        )

    # ------------------------------------------------------------ responses
    @cached_property
    def responses(self) -> DataFrame:
        return I.read_responses(self.tables["landed_responses"])

    def triaged(self, max_requests: int = 10) -> DataFrame:
        return I.triage_responses(self.responses, max_requests)

    @cached_property
    def leaderboard_verdicts(self) -> DataFrame:
        return I.validate_leaderboards(self.responses, self.scheduled_events)

    @cached_property
    def league_verdicts(self) -> DataFrame:
        return I.validate_league_events(self.responses)

    def event_outcomes(self, max_requests: int = 10) -> DataFrame:
        return I.event_outcomes(self.triaged(max_requests), self.leaderboard_verdicts, self.scheduled_events)

    def league_outcomes(self) -> DataFrame:
        return I.league_outcomes(self.triaged(), self.league_verdicts)

    @cached_property
    def scheduled_events_json(self) -> DataFrame:
        return S.scheduled_events(S.current_schedules(self.schedule_verdicts), keep_event=True)
