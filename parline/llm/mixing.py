"""Mixing sources to target weights by iterative proportional fitting.

Token weights are raked until the sample's expected tokens meet the target
shares of every source, language and topic at once; documents are then drawn
with the calibrated probability of their cell (source x language x topic).

The tokens of a source lie in one row, as a small grid of languages by topics,
and that table is only read.  For given factors of the languages and topics,
each source finds its own factor by itself, so a cycle of the fitting is one
pass that adds up a grid.  Only this grid and the factors of its rows and
columns come to the driver; there may be any number of sources.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parline.llm.storage import materialise
from parline.llm.topics import describe, fit_topics, vocabularies

MARGINS = ("source", "lang", "topic")
GRID = ("lang", "topic")  # margins with few values: languages, and topics as many as were asked for
SWEEPS = 5  # times that the grid's own margins are fitted between two passes over the sources


class MissedTargets(UserWarning):
    """Some margin of a fitted mix is further from its target than was tolerated."""


@dataclass(frozen=True)
class Mix:
    """Expected tokens of every cell, and for each margin the largest relative error that remains."""

    cells: DataFrame
    errors: dict[str, float]


def tempered_targets(cells: DataFrame, margin: str, temperature: float) -> DataFrame:
    """Target share of each value of a margin: its share of the tokens to the power ``temperature``.

    Below 1, small sources get more than their share; 0 makes all equal."""
    raised = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(temperature)).alias("raised"))
    return raised.crossJoin(raised.agg(F.sum("raised").alias("total"))).select(margin, (F.col("raised") / F.col("total")).alias("share"))


def share_out(goal: float, taken_at: Callable[[float], tuple[int, float, float]]) -> float:
    """The level at which values that get ``share * level``, or all they have if that is less, add up to ``goal``.

    ``taken_at`` tells for a level how many values give all they have, how much
    these have, and what share the others want."""
    level, n_full = 0.0, -1
    while True:
        n, taken, wanted = taken_at(level)
        if n == n_full or not wanted:
            return level
        n_full, level = n, (goal - taken) / wanted


def _source_goals(cells: DataFrame, target: DataFrame, goal: float) -> DataFrame:
    """``source, goal, cells``: what each source is to give, beside its grid of ``tokens``.

    A source cannot give more than it has; what it leaves goes to the others in
    proportion to their shares, so all margins add up to the same total."""
    grids = cells.groupBy("source").agg(F.sum("tokens").alias("available"), F.collect_list(F.struct(*GRID, "tokens")).alias("cells"))
    wanted = target.select(F.col("source").alias("wanted"), "share")
    sources = materialise(grids.join(wanted, grids["source"].eqNullSafe(wanted["wanted"]), "left").drop("wanted").fillna(0.0, ["share"]), "sources")

    def full(level: float) -> Column:
        return F.col("share") * F.lit(level) >= F.col("available")

    def taken_at(level: float) -> tuple[int, float, float]:
        some = full(level)
        row = sources.agg(F.count_if(some), F.sum(F.when(some, F.col("available"))), F.sum(F.when(~some, F.col("share")))).first()
        return row[0], float(row[1] or 0), float(row[2] or 0)

    level = share_out(goal, taken_at)
    return sources.withColumn("goal", F.when(full(level), F.col("available")).otherwise(F.col("share") * level).cast("double"))


def _grid_goals(target: dict, tokens: np.ndarray, values: list, goal: float) -> np.ndarray:
    """The same for the languages or the topics, whose ``tokens`` are known."""
    shares = np.array([target.get(v, 0.0) for v in values])

    def taken_at(level: float) -> tuple[int, float, float]:
        full = shares * level >= tokens
        return int(full.sum()), float(tokens[full].sum()), float(shares[~full].sum())

    return np.minimum(shares * share_out(goal, taken_at), tokens)


def scale_to(goal: float, tokens: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Tokens taken of each cell in proportion to ``tokens * weights``, none above what it has, ``goal`` in all."""
    if goal >= tokens[weights > 0].sum():
        return np.where(weights > 0, tokens, 0.0)
    order = np.argsort(-weights)  # the heaviest cells run out first
    have, pull = tokens[order], (tokens * weights)[order]
    gone = np.r_[0.0, np.cumsum(have)[:-1]]
    left = np.cumsum(pull[::-1])[::-1]
    factors = (goal - gone) / np.maximum(left, 1e-300)
    fits = factors * weights[order] <= 1  # from this cell on, none runs out
    return np.minimum(tokens, factors[np.argmax(fits)] * tokens * weights)


def _fit_sources(sources: DataFrame, places: dict[str, dict], factors: dict[str, np.ndarray], columns: str, emit: Callable) -> DataFrame:
    """One pass over the sources: each scales its grid to its goal under the factors of languages and topics."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at = tuple(np.array([places[m][c[m]] for c in row["cells"]]) for m in GRID)
                tokens = np.array([c["tokens"] for c in row["cells"]], dtype=np.float64)
                taken = scale_to(row["goal"], tokens, factors["lang"][at[0]] * factors["topic"][at[1]])
                yield from emit(row, at, taken)

    return sources.select("source", "goal", "cells").mapInArrow(fit, columns)


def rake(cells: DataFrame, targets: dict[str, DataFrame], budget: float, tolerance: float = 0.01, max_cycles: int = 50) -> Mix:
    """``cells`` (margin columns and ``tokens``) with ``expected`` tokens in the sample.

    ``targets`` holds for each margin a table of its values and their ``share``
    (a value without one gets nothing); ``budget`` is the share of all tokens
    to sample.  No cell can give more than it has; a value whose target exceeds
    its tokens gives all of them, and the others share the rest.  Nulls are a
    value of their own.  Fitting ends when every margin is within ``tolerance``
    of its targets.  Targets can contradict each other; then it ends after
    ``max_cycles`` with the error that remains, and warns."""
    grid = cells.groupBy(*GRID).agg(F.sum("tokens").alias("tokens")).collect()
    values = {m: sorted({r[m] for r in grid}, key=lambda v: (v is not None, v)) for m in GRID}
    places = {m: {v: i for i, v in enumerate(values[m])} for m in GRID}
    tokens = np.zeros([len(values[m]) for m in GRID])
    for r in grid:
        tokens[places["lang"][r.lang], places["topic"][r.topic]] = r.tokens
    goal = budget * tokens.sum()
    sources = materialise(_source_goals(cells, targets["source"], goal), "goals")
    wanted = {m: _grid_goals({r[m]: r.share for r in targets[m].collect()}, tokens.sum(axis=1 - i), values[m], goal) for i, m in enumerate(GRID)}
    factors = {m: (wanted[m] > 0).astype(np.float64) for m in GRID}

    def grid_row(row: dict, at: tuple, taken: np.ndarray) -> Iterator[pa.RecordBatch]:
        flat = at[0] * len(values["topic"]) + at[1]
        off = abs(taken.sum() / row["goal"] - 1) if row["goal"] else 0.0
        yield pa.RecordBatch.from_pydict({"place": flat, "taken": taken, "off": np.full(len(flat), off)})

    errors = dict.fromkeys(MARGINS, 0.0)
    for _ in range(max_cycles if len(grid) else 0):
        passed = _fit_sources(sources, places, factors, "place long, taken double, off double", grid_row)
        found = passed.groupBy("place").agg(F.sum("taken").alias("taken"), F.max("off").alias("off")).collect()
        taken = np.zeros(tokens.size)
        taken[[r.place for r in found]] = [r.taken for r in found]
        taken = taken.reshape(tokens.shape)
        errors["source"] = max(r.off for r in found)
        for i, m in enumerate(GRID):
            errors[m] = float(np.max(np.abs(taken.sum(axis=1 - i) - wanted[m]) / np.maximum(wanted[m], 1e-9), where=wanted[m] > 0, initial=0.0))
        if max(errors.values()) <= tolerance:
            break
        last = {m: f.copy() for m, f in factors.items()}
        for _ in range(SWEEPS):
            for i, m in enumerate(GRID):
                step = wanted[m] / np.maximum(taken.sum(axis=1 - i), 1e-9)
                factors[m] = factors[m] * step
                taken = taken * (step[:, None] if i == 0 else step[None, :])
    else:
        factors = last if len(grid) else factors
    missed = {m: round(e, 4) for m, e in errors.items() if e > tolerance}
    if missed:
        warnings.warn(f"targets missed by up to {missed}", MissedTargets, stacklevel=2)

    def cell_rows(row: dict, at: tuple, taken: np.ndarray) -> Iterator[pa.RecordBatch]:
        rows = [{"source": row["source"], **c, "expected": float(x)} for c, x in zip(row["cells"], taken, strict=True)]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("source", pa.string()), ("lang", pa.string()), ("topic", pa.int32()), ("tokens", pa.int64()), ("expected", pa.float64())]))

    return Mix(_fit_sources(sources, places, factors, "source string, lang string, topic int, tokens long, expected double", cell_rows), errors)


def mix(
    docs: DataFrame, n_topics: int = 6, temperature: float = 0.7, budget: float = 0.5, seed: int = 11
) -> DataFrame:
    """Every document with its calibrated probability and whether it is drawn.

    Returns ``doc_id, source, lang, topic, n_tokens, probability, weight,
    sampled``; a drawn document counts ``weight`` = 1 / probability times when
    statistics of the whole corpus are estimated from the sample.  Tokens are
    counted as words between white space.  The draw compares the probability
    with a hash of id, text and seed, so a rerun draws the same documents, and
    documents without an id or with a shared one are drawn one by one.

    * Empty and null texts have no tokens and are never drawn; null sources and
      languages are values of their own.  Whole texts count, however long.
    * Rows equal in id and text share their fate.  An empty table gives an
      empty result."""
    return _mix(docs, n_topics, temperature, budget, seed).drop("draw")


def _draw(seed: int) -> Column:
    return F.xxhash64("doc_id", "text", F.lit(seed))


def _mix(docs: DataFrame, n_topics: int = 6, temperature: float = 0.7, budget: float = 0.5, seed: int = 11) -> DataFrame:
    """:func:`mix` with the hash ``draw`` that decided about each document."""
    words = vocabularies(docs.select("doc_id", "source", "lang", "text", _draw(seed).alias("draw")))
    described = materialise(describe(words, fit_topics(words, n_topics)), "described")
    cells = materialise(described.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")).filter("tokens > 0"), "cells")
    fitted = rake(cells, {m: tempered_targets(cells, m, temperature) for m in MARGINS}, budget).cells.select(
        *(F.col(m).alias(f"cell_{m}") for m in MARGINS), (F.col("expected") / F.col("tokens")).alias("p")
    )
    same = reduce(lambda x, y: x & y, (described[m].eqNullSafe(fitted[f"cell_{m}"]) for m in MARGINS))
    p = F.when(F.col("n_tokens") > 0, F.coalesce("p", F.lit(0.0))).otherwise(0.0)
    chance = F.pmod("draw", F.lit(1 << 40)) / float(1 << 40)
    return described.join(fitted, same, "left").select(
        *described.columns,
        p.alias("probability"),
        F.when(p > 0, 1 / p).alias("weight"),
        (chance < p).alias("sampled"),
    )


def sample_mix(docs: DataFrame, seed: int = 11, **options: float) -> DataFrame:
    """The drawn documents with all their columns; see :func:`mix`."""
    drawn = _mix(docs, seed=seed, **options).filter("sampled").select("draw").distinct()
    return docs.join(drawn, _draw(seed) == drawn["draw"], "left_semi")
