"""Repair of dialogues whose messages went missing, came twice or lost their speaker.

Every message is kept, deleted or given to the other speaker, and messages may
be inserted, so that an optional system message is followed by user and
assistant in turn.  The cheapest such edits are found by depth-first
branch-and-bound.  An explicit stack explores the edits in the order of their
letters.  A branch ends when its cost and the least that the rest must cost
exceed the best repair so far, or when its place in the dialogue was reached no
dearer before.

A dialogue of any length is searched in stretches of ``STRETCH`` messages, each
in its own task.  For each stretch, costs of the way from any role before it to
any role behind it are worked out first; they tell every stretch what each way
out of it will cost later on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from parline.llm.storage import materialise
from parline.operators.ordering import number_split

STRETCH = 4096  # messages of one dialogue that are searched at once
INFINITE = 1 << 60

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # of leaving a truncated message in

# What came last: nothing yet, system, user or assistant; the role that follows it, and the price of ending there.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = (None, "system", "user", "assistant")
CLOSING = (0, 6, 3, 0)
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}

# A message as one letter: the initial of its role, a capital if it is truncated, or "d" if it has to go.
MUST_GO, OTHER = "d", "x"
BLANKS = " \t\n\x0b\f\r"


def ways_on(message: str, last: int) -> list[tuple[str, int, int]]:
    """``edit, cost, role that is last then`` for one message, in the order of the letters."""
    gone = (DELETE, COSTS[DELETE], last)
    if message == MUST_GO:
        return [gone]
    extra = TRUNCATED_COST if message.isupper() else 0
    kept = _KEPT.get((last, message.lower()))
    return [gone, *([(KEEP, extra, kept)] if kept else []), (REROLE, COSTS[REROLE] + extra, NEXT[last])]


def least_costs(messages: str, after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """For each message and role before it, the least cost from there on; ``after`` is that behind the last one."""
    costs = [after]
    for message in reversed(messages):
        here = [min(cost + costs[-1][then] for _, cost, then in ways_on(message, last)) for last in range(4)]
        for _ in range(2):  # up to two messages may come in before it
            here = [min(here[last], COSTS[INSERT] + here[NEXT[last]]) for last in range(4)]
        costs.append(tuple(here))
    return costs[::-1]


def _likely_repair(messages: str, last: int, least: list[tuple[int, ...]]) -> tuple[int, str, int]:
    """Cost, edits and last role of a repair that always takes the step that looks cheapest."""
    i, cost, edits = 0, 0, []
    while i < len(messages):
        steps = [(price + least[i + 1][then], letter, i + 1, price, then) for letter, price, then in ways_on(messages[i], last)]
        steps.append((COSTS[INSERT] + least[i][NEXT[last]], INSERT, i, COSTS[INSERT], NEXT[last]))
        _, letter, i, price, last = min(steps)
        cost += price
        edits.append(letter)
    return cost, "".join(edits), last


def cheapest_edits(messages: str, last: int = START, after: tuple[int, ...] = CLOSING) -> tuple[str, int]:
    """The edits of a stretch, and the role that is last then.

    ``last`` is the role before the stretch, and ``after`` the further cost of
    each role at its end.  Of equally cheap repairs, the alphabetically first is
    taken: branches are explored in that order, so of two equally dear ways to
    one place the first is the right one."""
    # The bound lets a stretch end anywhere at the lowest price, so it never asks for more than the truth.
    least = least_costs(messages, (min(after),) * 4)
    cost, edits, then = _likely_repair(messages, last, least)
    best = (cost + after[then], edits, then)
    reached: dict[tuple[int, int], int] = {}
    path: list[str] = []
    stack = [(0, "", 0, last, 0)]  # number of edits, the latest of them, messages done, last role, cost
    while stack:
        n_edits, letter, i, role, cost = stack.pop()
        path[max(n_edits - 1, 0) :] = letter
        if cost + least[i][role] > best[0] or reached.get((i, role), INFINITE) <= cost:
            continue
        reached[i, role] = cost
        if i == len(messages):
            best = min(best, (cost + after[role], "".join(path), role))
            continue
        ways = [(letter, i + 1, then, cost + price) for letter, price, then in ways_on(messages[i], role)]
        ways.append((INSERT, i, NEXT[role], cost + COSTS[INSERT]))
        stack += [(n_edits + 1, *way) for way in sorted(ways, reverse=True)]
    return best[1], best[2]


def _per_row(rows: DataFrame, compute: Callable[[dict], Iterable[dict]], schema: str) -> DataFrame:
    """Rows computed from each row."""
    kinds = to_arrow_schema(rows.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                done += compute(row)
                if len(done) >= STRETCH:
                    yield pa.RecordBatch.from_pylist(done, schema=kinds)
                    done = []
        yield pa.RecordBatch.from_pylist(done, schema=kinds)

    return rows.mapInArrow(run, schema)


def _ways_through(stretch: dict) -> Iterator[dict]:
    """Cost of a stretch from each role before it to each role behind it."""
    ends = [least_costs(stretch["messages"], tuple(0 if last == end else INFINITE for last in range(4)))[0] for end in range(4)]
    yield {"key": stretch["key"], "stretch": stretch["stretch"], "costs": [ends[end][last] for last in range(4) for end in range(4)]}


def _price_ends(dialogue: dict) -> Iterator[dict]:
    """For each stretch of a dialogue, what every role at its end costs from there on."""
    after = CLOSING
    for stretch in sorted(dialogue["stretches"], key=lambda s: s["stretch"], reverse=True):
        yield {"key": dialogue["key"], "stretch": stretch["stretch"], "after": after}
        costs = stretch["costs"]
        after = tuple(min(costs[4 * last + end] + after[end] for end in range(4)) for last in range(4))


def _search(stretch: dict) -> Iterator[dict]:
    """The cheapest edits of a stretch for each role that may come before it."""
    for last in range(4) if stretch["stretch"] else [START]:
        edits, then = cheapest_edits(stretch["messages"], last, tuple(stretch["after"]))
        yield {**stretch, "last": last, "edits": edits, "then": then}


def _follow(dialogue: dict) -> Iterator[dict]:
    """The role before each stretch of a dialogue, from the first one on."""
    then = {(s["stretch"], s["last"]): s["then"] for s in dialogue["stretches"]}
    last = START
    for stretch in range(max(s for s, _ in then) + 1):
        yield {"key": dialogue["key"], "stretch": stretch, "last": last}
        last = then[stretch, last]


def _spell_out(stretch: dict) -> Iterator[dict]:
    """One row for every edit: the message it belongs to, and the role that the repaired message has."""
    place, step, last = stretch["stretch"] * STRETCH, 0, stretch["last"]
    closing = {SYSTEM: 2, USER: 1}.get(stretch["then"], 0) if stretch["final"] else 0
    n_edits = len(stretch["edits"])
    for i, letter in enumerate(stretch["edits"] + INSERT * closing):
        if letter == KEEP:
            last = _KEPT[last, stretch["messages"][place - stretch["stretch"] * STRETCH].lower()]
        elif letter != DELETE:
            last = NEXT[last]
        yield {"key": stretch["key"], "place": place - (i >= n_edits), "step": step, "edit": letter, "new_role": None if letter in (KEEP, DELETE) else ROLES[last]}
        step += 1
        if letter != INSERT and i < n_edits - 1:
            place, step = place + 1, 0
        elif i == n_edits - 1:
            place += 1


def find_faults(messages: DataFrame) -> DataFrame:
    """``key, conv_id, place, turn, role, text, fault`` of every message, numbered from 0 within its dialogue.

    A message is ``blank``, a ``duplicate`` of an earlier one, or ``truncated``
    (it ends without a full stop, exclamation or question mark); the first that
    holds counts."""
    said = messages.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("key"), "conv_id", "turn",
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).withColumn("said", F.sha2(F.concat(F.col("role"), F.lit("\n"), F.col("text")).cast("binary"), 256))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.substring("text", 1, 64), F.col("said")]
    placed = number_split(said, ["key"], order, "place", kind="long").withColumn("place", F.col("place") - 1)
    placed = materialise(placed, "messages")
    first = placed.groupBy("key", "said").agg(F.min("place").alias("place")).select("key", "place", F.lit(True).alias("first"))
    rest = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(rest == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.right(rest, F.lit(1)).isin(".", "!", "?"), "truncated")
    return placed.join(first, ["key", "place"], "left").select("key", "conv_id", "place", "turn", "role", "text", fault.alias("fault"))


def repair_dialogues(messages: DataFrame) -> DataFrame:
    """The edits that mend every dialogue, with the messages they leave.

    ``messages`` has ``conv_id, turn, role, text``.  Returns one row per edit:
    ``key, conv_id, place`` (of the message in its dialogue), ``step`` (several
    edits may belong to one message), ``edit``, ``role`` and ``text`` afterwards,
    ``old_role, turn, fault`` (null for an inserted message) and ``cost``.  A
    deleted message keeps its row, so that nothing is lost.

    * Messages go by turn, those without one first; ties by role, then text.
    * A null role or text counts as a blank.  Messages without a conv_id are one
      dialogue.  Repeated rows are duplicates.  An empty table gives an empty
      result.
    * A dialogue or a text of any length is handled whole."""
    faults = materialise(find_faults(messages), "faults")
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
    letter = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    coded = faults.groupBy("key", F.floor(F.col("place") / STRETCH).alias("stretch")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", letter.alias("letter")))), lambda m: m["letter"]), "").alias("messages")
    )
    sizes = faults.groupBy("key").agg(F.floor(F.max("place") / STRETCH).alias("until"))
    stretches = materialise(coded.join(sizes, "key").select("key", "stretch", "messages", (F.col("stretch") == F.col("until")).alias("final"), (F.col("until") > 0).alias("long")), "stretches")

    several = stretches.filter("long")
    through = _per_row(several.select("key", "stretch", "messages"), _ways_through, "key string, stretch long, costs array<long>")
    priced = _per_row(
        through.groupBy("key").agg(F.collect_list(F.struct("stretch", "costs")).alias("stretches")), _price_ends, "key string, stretch long, after array<long>"
    )
    short = stretches.filter("not long").withColumn("after", F.array(*(F.lit(c).cast("long") for c in CLOSING)))
    columns = "key string, stretch long, messages string, final boolean, after array<long>"
    every = short.select("key", "stretch", "messages", "final", "after").union(several.join(priced, ["key", "stretch"]).select("key", "stretch", "messages", "final", "after"))
    found = materialise(_per_row(every, _search, f"{columns}, last int, edits string, then int"), "searched")
    ways = found.groupBy("key").agg(F.collect_list(F.struct("stretch", "last", "then")).alias("stretches"))
    taken = found.join(_per_row(ways, _follow, "key string, stretch long, last int"), ["key", "stretch", "last"])
    edits = _per_row(taken, _spell_out, "key string, place long, step int, edit string, new_role string")

    inserted = F.col("edit") == INSERT
    price = F.when(F.col("edit") == DELETE, COSTS[DELETE]).when(inserted, COSTS[INSERT]).otherwise(
        F.when(F.col("edit") == REROLE, COSTS[REROLE]).otherwise(0) + F.when(F.col("fault") == "truncated", TRUNCATED_COST).otherwise(0)
    )
    return edits.join(faults, ["key", "place"]).select(
        "key", "conv_id", "place", "step", "edit",
        F.coalesce("new_role", "role").alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"),
        *(F.when(~inserted, F.col(c)).alias(name) for c, name in (("role", "old_role"), ("turn", "turn"), ("fault", "fault"))),
        price.cast("long").alias("cost"),
    )


class _Report:
    """Figures of one dialogue, gathered edit by edit."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.digest, self.first = conv_id, sha256(), True
        self.audit: list[str] = []
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = self.n_turns = 0
        self.before: str | None = None
        self.lowest = self.turn = None

    def add(self, row: dict) -> None:
        self.audit.append(row["edit"])
        self.cost += row["cost"]
        if row["edit"] != DELETE:
            self.digest.update(f"{'' if self.first else chr(10)}{row['role']}:{row['text']}".encode())
            self.first = False
        if row["edit"] == INSERT:
            return
        if row["fault"]:
            self.faults[row["fault"]] += 1
        initial = row["old_role"][:1]
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        if row["turn"] is not None and row["turn"] != self.turn:
            self.turn, self.n_turns = row["turn"], self.n_turns + 1
            self.lowest = self.turn if self.lowest is None else self.lowest

    def row(self) -> dict:
        gaps = self.turn - self.lowest + 1 - self.n_turns if self.n_turns else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def report_repairs(edits: DataFrame) -> DataFrame:
    """One row per dialogue of :func:`repair_dialogues`.

    ``gaps`` counts the turns missing between the first and the last, ``blank,
    duplicate, truncated`` the faulty messages, ``illegal`` the neighbours whose
    roles may not follow each other; ``audit`` is the edits as letters, and
    ``repaired_sha256`` the digest of the repaired messages, as ``role:text``
    lines.  A digest has to be taken in order, so one task reads a dialogue from
    end to end, but holds no more than a few of its messages."""
    counts = ", ".join(f"{c} long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    schema = f"conv_id long, {counts}, audit string, repaired_sha256 string"
    kinds = to_arrow_schema(edits.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, key = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["key"] != key or report is None:
                    done += [report.row()] if report else []
                    report, key = _Report(row["conv_id"]), row["key"]
                report.add(row)
            yield pa.RecordBatch.from_pylist(done, schema=kinds)
        if report:
            yield pa.RecordBatch.from_pylist([report.row()], schema=kinds)

    return edits.repartition("key").sortWithinPartitions("key", "place", "step").mapInArrow(run, schema)
