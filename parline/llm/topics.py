"""Token counts and topics of documents.

A topic is a cluster of documents with similar vocabularies: word counts are
hashed into a fixed number of buckets, the mean over all documents of the same
language is taken off (else the clusters would be the languages), and k-means
centres are fitted on all documents.  The word counts are taken once and kept,
so a round of the fitting reads only them and brings one sum per topic to the
driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from parline.llm.storage import in_slices, materialise

BUCKETS = 256
UNIT = 1 << 30  # vectors are added up as whole multiples of 1 / UNIT, so the order does not matter
REMEMBERED = 200_000  # words whose bucket a worker remembers


class _Buckets(dict):
    """Word to bucket, filled on demand."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = bucket = crc32(word) % BUCKETS
        return bucket


_buckets = _Buckets()


def vocabulary(text: str | None) -> tuple[int, np.ndarray]:
    """Word count, and damped word counts per bucket at length 1 (all zero without words)."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    found = np.fromiter(map(_buckets.__getitem__, words), dtype=np.int64, count=len(words))
    vector = np.sqrt(np.bincount(found, minlength=BUCKETS))
    return len(words), vector / max(float(np.linalg.norm(vector)), 1.0)


def vocabularies(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_tokens`` (words) and ``vector`` (null for a null text) in place of the text, written once."""
    others = [f for f in docs.schema if f.name != "text"]
    names = [f.name for f in others]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = [text.as_py() for text in batch.column("text")]
            found = [vocabulary(text) for text in texts]
            vectors = [None if text is None else v.astype(np.float32).tobytes() for text, (_, v) in zip(texts, found, strict=True)]
            columns = [*map(batch.column, names), pa.array([n for n, _ in found], pa.int64()), pa.array(vectors, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "n_tokens", "vector"])

    schema = StructType(others).add("n_tokens", LongType()).add("vector", BinaryType())
    return materialise(docs.select(*names, "text").mapInArrow(compute, schema), "vocabularies")


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    """One row per document; zeros for a null text."""
    return np.frombuffer(b"".join(v or bytes(4 * BUCKETS) for v in batch.column("vector").to_pylist()), dtype=np.float32).reshape(-1, BUCKETS)


@dataclass(frozen=True)
class Topics:
    """Mean vocabulary of each language, and the topic centres around it."""

    means: dict[str | None, np.ndarray]
    centres: np.ndarray

    def directions(self, batch: pa.RecordBatch) -> np.ndarray:
        """Where each document lies from the mean of its language, at length 1."""
        langs = batch.column("lang").dictionary_encode(null_encoding="encode")
        means = np.array([self.means.get(lang, np.zeros(BUCKETS)) for lang in langs.dictionary.to_pylist()]).reshape(-1, BUCKETS)
        points = _vectors(batch) - means[langs.indices.to_numpy()]
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-12)

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """The topic nearest in direction."""
        return (points @ self.centres.T).argmax(axis=1)


def _sums(key: pa.Array, name: str, totals: np.ndarray) -> pa.RecordBatch:
    """A row per key and place of its ``totals``."""
    n, places = totals.shape
    columns = [key.take(pa.array(np.repeat(np.arange(n), places))), pa.array(np.tile(np.arange(places, dtype=np.int32), n)), pa.array(totals.ravel())]
    return pa.RecordBatch.from_arrays(columns, names=[name, "bucket", "total"])


def language_means(rows: DataFrame) -> tuple[int, dict[str | None, np.ndarray]]:
    """The number of documents, and the mean vocabulary of each language over all of them."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str | None, np.ndarray] = {}
        for batch in in_slices(batches):
            vectors = np.rint(_vectors(batch).astype(np.float64) * UNIT).astype(np.int64)
            langs = batch.column("lang").dictionary_encode(null_encoding="encode")
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                own = vectors[langs.indices.to_numpy() == i]
                sums[lang] = sums.get(lang, 0) + np.append(own.sum(axis=0), len(own))
        if sums:
            yield _sums(pa.array(list(sums), pa.string()), "lang", np.array(list(sums.values())))

    parts = rows.select("lang", "vector").mapInArrow(add_up, "lang string, bucket int, total long")
    sums: dict[str | None, np.ndarray] = {}
    for row in parts.groupBy("lang", "bucket").agg(F.sum("total").alias("total")).collect():
        sums.setdefault(row.lang, np.zeros(BUCKETS + 1))[row.bucket] = row.total
    return int(sum(s[-1] for s in sums.values())), {lang: s[:-1] / UNIT / s[-1] for lang, s in sums.items()}


def _first_centres(rows: DataFrame, means: dict[str | None, np.ndarray], k: int, seed: int) -> np.ndarray:
    """``k`` different documents to start from: of all documents, those with the lowest hashes."""
    draw = F.xxhash64("lang", "vector", F.lit(seed))
    lowest = [r.draw for r in rows.select(draw.alias("draw")).distinct().orderBy("draw").limit(k).collect()]
    found = rows.filter(draw.isin(lowest)).select(draw.alias("draw"), "lang", "vector").distinct().collect()
    if not found:
        return np.zeros((1, BUCKETS))
    found.sort(key=lambda r: (r.draw, bytes(r.vector), r.lang or ""))
    batch = pa.RecordBatch.from_pydict({"lang": pa.array([r.lang for r in found], pa.string()), "vector": pa.array([bytes(r.vector) for r in found], pa.binary())})
    return Topics(means, np.zeros((1, BUCKETS))).directions(batch)


def fit_topics(docs: DataFrame, k: int, seed: int = 7, rounds: int = 15) -> Topics:
    """``k`` topics of documents, or of their :func:`vocabularies`.

    Every round moves each centre to the mean direction of all documents that
    are nearest to it; fitting ends when nothing moves, or after ``rounds``."""
    rows = (docs if "vector" in docs.columns else vocabularies(docs)).filter("vector is not null").select("lang", "vector")
    total, means = language_means(rows)
    topics, before = Topics(means, _first_centres(rows, means, k, seed)), None
    for _ in range(rounds if total else 0):
        sums = _add_up_topics(rows, topics)
        if before is not None and (sums == before).all():
            break
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        topics, before = Topics(means, np.where(length > 0, sums / np.maximum(length, 1e-12), topics.centres)), sums
    return topics


def _add_up_topics(rows: DataFrame, topics: Topics) -> np.ndarray:
    """The sum of the directions of all documents nearest to each centre."""
    k = len(topics.centres)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, BUCKETS), dtype=np.int64)
        for batch in in_slices(batches):
            points = topics.directions(batch)
            nearest, whole = topics.nearest(points), np.rint(points * UNIT).astype(np.int64)
            for i in range(k):
                sums[i] += whole[nearest == i].sum(axis=0)
        yield _sums(pa.array(range(k), pa.int32()), "topic", sums)

    sums = np.zeros((k, BUCKETS))
    for row in rows.mapInArrow(add_up, "topic int, bucket int, total long").groupBy("topic", "bucket").agg(F.sum("total").alias("total")).collect():
        sums[row.topic, row.bucket] = row.total / UNIT
    return sums


def describe(rows: DataFrame, topics: Topics) -> DataFrame:
    """``doc_id, source, lang, draw, topic, n_tokens`` of every document's vocabulary; tokens are words here.

    A text without words has topic 0.  ``draw`` is a number that the caller
    gave each row, to know it again."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            nearest = np.where(batch.column("n_tokens").to_numpy() > 0, topics.nearest(topics.directions(batch)), 0)
            columns = [*(batch.column(name) for name in ("doc_id", "source", "lang", "draw")), pa.array(nearest, pa.int32()), batch.column("n_tokens")]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "source", "lang", "draw", "topic", "n_tokens"])

    schema = "doc_id long, source string, lang string, draw long, topic int, n_tokens long"
    return rows.select("doc_id", "source", "lang", "draw", "n_tokens", "vector").mapInArrow(compute, schema)
