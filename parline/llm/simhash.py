"""Near-duplicate documents by SimHash fingerprints and covering anchors.

A fingerprint has 64 bits.  Documents are linked when their fingerprints differ
in at most three bits or fewer (``max_bits``); links are found through anchors:

* The fingerprint is cut into two halves, so that two linked fingerprints
  differ in at most one bit of at least one half.
* The anchors of a half are the words of a covering code: the Hamming code of
  length 31, which has exactly one word within distance 1 of every bit string,
  beside one free bit.  Covering radius: 1.
* A fingerprint is sent to every anchor within covering radius plus threshold
  (1 + 1) of its half.  The nearest anchor of one fingerprint is therefore also
  an anchor of every other one that differs in one bit of that half.
* Fingerprints are compared only with those that meet them at their nearest
  anchor, over all 64 bits.

Equal fingerprints are one node from the start, so thousands of exact copies
cost one comparison, and a fingerprint has at most 2,080 others within two
bits, whatever the size of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parline.llm.components import connected_components
from parline.llm.storage import free_name, materialise

SEED = 42
SLICE = 1 << 16  # shingles hashed at once, which bounds memory for long texts


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text as an unsigned number; 0 if it has no word.

    Words are separated by ASCII white space and A-Z are lower-cased.  A bit is
    set if more than half of the shingle hashes (XXH64) have it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total = max(len(words) - shingle + 1, 1)
    set_bits = np.zeros(64, dtype=np.int64)
    for start in range(0, total, SLICE):
        part = words[start : min(start + SLICE, total) + shingle - 1]
        runs = zip(*(part[k:] for k in range(shingle)), strict=False) if len(words) >= shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], dtype="<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, *also: str) -> DataFrame:
    """``doc_id, fp`` of every document, and the columns ``also`` (longs); the fingerprint as a signed long."""
    names = ["doc_id", *also]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle) for text in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(found.view(np.int64))], names=[*names, "fp"])

    return docs.select(*names, "text").mapInArrow(compute, ", ".join(f"{name} long" for name in [*names, "fp"]))


def anchor_flips() -> list[list[int]]:
    """For each syndrome of the Hamming code, the bit flips to all anchors within distance 2.

    The first flip leads to the nearest anchor.  Bits 1 to 31 are the code's
    positions; bit 0 is free."""
    table = []
    for syndrome in range(32):
        nearest = (1 << syndrome) & ~1
        others = [(1 << i) | (1 << (i ^ syndrome)) for i in range(1, 32) if syndrome and i < i ^ syndrome and i != syndrome]
        table.append([nearest, nearest ^ 1, *others])
    return table


def _syndrome(half: Column) -> Column:
    """Exclusive or of the positions of all set bits among 1 to 31."""
    parts = []
    for k in range(5):
        mask = sum(1 << i for i in range(32) if i >> k & 1)
        parts.append((F.bit_count(half.bitwiseAND(F.lit(mask))) % 2) * (1 << k))
    return sum(parts[1:], parts[0]).cast("int")


def close_pairs(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between different nodes of ``nodes`` (``node, fp``, each ``fp`` once) within ``max_bits``."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one free bit difference each find up to 3 bits")
    low = F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fp", 32)
    halves = nodes.select("node", "fp", F.posexplode(F.array(low, high)).alias("side", "half"))
    flips = F.array(*(F.array(*(F.lit(flip).cast("long") for flip in row)) for row in anchor_flips()))
    found = F.transform(F.element_at(flips, _syndrome(F.col("half")) + 1), lambda flip: F.col("half").bitwiseXOR(flip))
    sent = halves.withColumn("anchors", found)
    at_home = sent.select("side", F.element_at("anchors", 1).alias("anchor"), F.col("node").alias("a"), F.col("fp").alias("fp_a"))
    visiting = sent.select("side", F.explode("anchors").alias("anchor"), F.col("node").alias("b"), F.col("fp").alias("fp_b"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b"))) <= max_bits)
    # The planner does not count the rows that explode adds and would send them all to every worker, through the driver.
    return at_home.join(visiting.hint("merge"), ["side", "anchor"]).filter(close).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the own one
    included.  Null and empty texts have fingerprint zero and are linked like
    any other.  Repeated rows each get a row, and texts under one ``doc_id``
    belong together.  A null ``doc_id`` gets its group's component, or null if
    the group has no id at all."""
    prints = materialise(fingerprints(docs, shingle), "fingerprints")
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("node"))
    found = connected_components(close_pairs(nodes.filter("node is not null"), max_bits))
    components = nodes.join(found.hint("merge"), "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(components.hint("merge"), "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_representatives(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, with all its columns.

    Groups go by text alone: different texts under one id, or without an id,
    are documents of their own.  A document without an id stands for its group
    only if none there has one; then the smallest fingerprint decides."""
    mark = free_name(docs, "text_hash")
    marked = docs.withColumn(mark, F.xxhash64("text"))
    prints = materialise(fingerprints(marked, shingle, mark), "fingerprints")
    nodes = prints.select(F.col("fp").alias("node"), "fp").distinct()
    found = connected_components(close_pairs(nodes, max_bits))
    grouped = prints.join(found.hint("merge"), prints["fp"] == found["node"], "left").withColumn("component", F.coalesce("component", "fp"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "fp", mark))
    chosen = grouped.groupBy("component").agg(first.alias("first")).select(F.col("first.doc_id").alias("chosen_id"), F.col(f"first.{mark}").alias("chosen_text"))
    same = marked["doc_id"].eqNullSafe(chosen["chosen_id"]) & (marked[mark] == chosen["chosen_text"])
    return marked.join(chosen, same, "left_semi").dropDuplicates(["doc_id", mark]).select(*docs.columns)
