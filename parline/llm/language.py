"""Language identification by rank-order n-gram profiles.

Every language is described by its most frequent letter n-grams (one to three
letters, words padded with a boundary) in rank order.  A document gets the
language whose profile its own most frequent n-grams are least "out of place"
in: the sum of rank differences, with the profile length as the penalty for an
n-gram that the profile lacks.

Profiles are counted over every labelled document in Spark; only the finished
profiles (languages x profile length rows) reach the driver.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parline.llm.storage import in_slices

UNDETERMINED = "und"
PROFILE_LENGTH = 400
BOUNDARY = 1  # a code point that no letter has
SLICE = 1 << 20  # letters counted at once, which bounds memory for long texts


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code point to lower-case code point; the boundary for anything but letters and marks."""
    table = np.full(0x110000, BOUNDARY, dtype=np.int64)
    for cp in range(0x110000):
        if unicodedata.category(chr(cp))[0] in "LM":
            low = chr(cp).lower()
            table[cp] = ord(low) if len(low) == 1 else cp
    return table


def letter_codes(text: str) -> np.ndarray:
    """The letters of a text in lower case, with one boundary between words and at both ends."""
    raw = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    codes = np.concatenate(([BOUNDARY], _letters()[raw], [BOUNDARY]))
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != BOUNDARY) | (codes[:-1] != BOUNDARY)
    return codes[keep]


def merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sum (n-gram, count) lists; n-grams come out in ascending order."""
    if len(parts) == 1:
        return parts[0]
    grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(where, weights=np.concatenate([c for _, c in parts])).astype(np.int64)


def count_ngrams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three letters and their counts.

    An n-gram is packed into one integer, 21 bits per letter.  N-grams do not
    span words."""
    parts = []
    for start in range(0, max(len(codes), 1), SLICE):
        one = codes[start : start + SLICE]
        two = codes[start : start + SLICE + 1]
        three = codes[start : start + SLICE + 2]
        pairs = (two[:-1] << 21) | two[1:]
        triples = (three[:-2] << 42) | (three[1:-1] << 21) | three[2:]
        grams = np.concatenate((one[one != BOUNDARY], pairs, triples[three[1:-1] != BOUNDARY]))
        parts.append(np.unique(grams, return_counts=True))
    return merge_counts(parts)


def top_ngrams(codes: np.ndarray, length: int) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties by n-gram."""
    grams, counts = count_ngrams(codes)
    return grams[np.argsort(-counts, kind="stable")[:length]]


@dataclass(frozen=True)
class Profiles:
    """Ranks of all profile n-grams in every language; the profile length where one is missing."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    length: int

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score; ``und`` and 0 for a text without a letter or with nothing learned.

        The score is one minus the mean out-of-place distance as a share of
        the largest possible one.  Ties go to the first language by name."""
        codes = letter_codes(text or "")
        if len(codes) < 3 or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        top = top_ngrams(codes, self.length)
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == top, self.ranks[:, at], self.length)
        away = np.where(ranks == self.length, self.length, np.abs(ranks - np.arange(len(top))))
        distance = away.sum(axis=1)
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best] / (self.length * len(top)))


def learn_profiles(labelled: DataFrame, length: int = PROFILE_LENGTH) -> Profiles:
    """Profiles of every language in ``labelled`` (columns ``text`` and ``lang``).

    Rows without a text or a language teach nothing.  Each task counts the
    n-grams of its rows per language before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        size: dict[str, int] = {}
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def settle(lang: str) -> None:
            new = count_ngrams(np.concatenate(waiting.pop(lang)))
            totals[lang] = merge_counts([totals[lang], new]) if lang in totals else new
            size[lang] = 0

        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang"), strict=True):
                lang = lang.as_py()
                codes = letter_codes(text.as_py())
                waiting.setdefault(lang, []).append(codes)
                size[lang] = size.get(lang, 0) + len(codes)
                if size[lang] >= SLICE:
                    settle(lang)
        for lang in list(waiting):
            settle(lang)
        for lang, (grams, counts) in totals.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": grams, "n": counts})

    rows = labelled.select("text", "lang").filter("text is not null and lang is not null")
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    # A plain limit on the row number lets every task keep only its own first n-grams of a language.
    ranked = counts.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= length)
    learned = ranked.select("lang", "gram", (F.col("place") - 1).alias("rank")).toPandas()
    languages = sorted(learned["lang"].unique())
    grams = np.unique(learned["gram"].to_numpy(dtype=np.int64))
    ranks = np.full((len(languages), len(grams)), length, dtype=np.int64)
    row = {lang: i for i, lang in enumerate(languages)}
    ranks[learned["lang"].map(row).to_numpy(dtype=np.int64), np.searchsorted(grams, learned["gram"])] = learned["rank"]
    return Profiles(languages, grams, ranks, length)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of the training: a fifth of all, chosen by id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every document.

    Only the text is used for a prediction.  A null text, an empty one and one
    without letters are ``und`` with score 0.  Repeated rows each get a row."""
    model = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.predict(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("held_out"),
                    pa.array([lang for lang, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64()),
                ],
                names=["doc_id", "held_out", "lang_pred", "score"],
            )

    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double")


def keep_identified(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """The documents whose language is known, with the identified language in ``lang``.

    All other columns pass through unchanged."""
    model = docs.sparkSession.sparkContext.broadcast(profiles)
    at = docs.columns.index("lang")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = pa.array([model.value.predict(text.as_py())[0] for text in batch.column("text")], pa.string())
            mask = pa.array([lang.as_py() != UNDETERMINED for lang in found], pa.bool_())
            yield batch.set_column(at, "lang", found).filter(mask)

    return docs.mapInArrow(keep, docs.schema)
