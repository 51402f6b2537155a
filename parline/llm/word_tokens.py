"""Word-level BPE with a table of distinct words.

For a vocabulary that drops white space, no token crosses it, so a word means
the same tokens wherever it stands.  Documents are split into words in Spark and
kept as numbers into the word list of their batch.  All word lists together are
grouped by word, each distinct word is encoded once, and its ids go back to the
batches, where they take the words' places.  However common a word, it comes
only once in a batch's list, so no word holds more than a sliver of the rows.

Decoding looks every id up in the table of pieces, which is as long as the
vocabulary.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parline.llm.packing import joined_runs
from parline.llm.storage import in_slices

SLICE = 1000  # documents split at once
BATCH_BYTES = 48 << 20  # text that shares one word list; a longer document has its own
WORDS_AT_ONCE = 1 << 18  # words replaced by their ids at once, unless one document has more
# White space as Unicode defines it.  Arrow's own split also cuts at the separators 1C to 1F.
SPACE = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
SEPARATORS = r"[\x1c-\x1f]"


@lru_cache(maxsize=2)
def _load(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if len(tokenizer.encode("a b", add_special_tokens=False)) != len(tokenizer.encode("a \n b", add_special_tokens=False)):
        raise ValueError("a tokenizer that drops white space is needed")
    return tokenizer


@dataclass(frozen=True)
class WordVocabulary:
    """A tokenizer file; loaded where it is used, once per worker."""

    path: str

    def encode(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in _load(self.path).encode_batch_fast(words, add_special_tokens=False)]

    def size(self) -> int:
        return _load(self.path).get_vocab_size()

    def pieces(self) -> pa.Array:
        """The text of every id, in order of the ids."""
        tokenizer = _load(self.path)
        return pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.string())


def default_vocabulary() -> WordVocabulary:
    """The 49k word tokenizer in the folder named by ``TOKENIZER_DIR``."""
    return WordVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Words of each text; empty ones may come with them and have no tokens."""
    if pc.any(pc.match_substring_regex(texts, SEPARATORS)).as_py():
        return pc.split_pattern_regex(texts, SPACE)
    return pc.utf8_split_whitespace(texts)


def _word_lists(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray, pa.Array]]:
    """Batches of at most about ``size`` bytes of text: a key, the doc_ids, how many words each has, these as numbers, and the distinct words.

    The key is a hash of the task, the batch and the word list, so if a repeated
    task met other documents, the keys would no longer fit together."""
    n = 0
    for whole in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(whole.column("text")), 0).to_numpy(zero_copy_only=False)) // size
        cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), whole.num_rows]
        for start, stop in zip(cuts, cuts[1:], strict=False):
            if start == stop:
                continue
            batch = whole.slice(start, stop - start)
            # Only a slice of the documents is held word by word; the lists of distinct words are then made one.
            lengths, parts = [], []
            for at in range(0, batch.num_rows, SLICE):
                words = split_words(pc.fill_null(batch.column("text").slice(at, SLICE), ""))
                lengths.append(pc.list_value_length(words).to_numpy(zero_copy_only=False).astype("<i4"))
                parts.append(words.flatten().dictionary_encode())
            joined = pa.chunked_array(parts).unify_dictionaries()
            distinct, numbers = joined.chunk(0).dictionary, np.concatenate([part.indices.to_numpy() for part in joined.chunks])
            del words, parts, joined
            mark = blake2b(f"{TaskContext.get().partitionId()} {n}".encode(), digest_size=8)
            for buffer in distinct.buffers()[1:]:
                mark.update(buffer or b"")
            yield int.from_bytes(mark.digest(), "little", signed=True), batch.column("doc_id"), np.concatenate(lengths), numbers, distinct
            pa.default_memory_pool().release_unused()
            n += 1


def _list_words(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for key, _, _, _, distinct in _word_lists(batches, size):
        for at in range(0, len(distinct), 1 << 16):
            some = distinct.slice(at, 1 << 16)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), key)), pa.array(np.arange(at, at + len(some), dtype=np.int32)), some], names=["batch", "place", "word"])


def _list_documents(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for key, doc_ids, lengths, numbers, _ in _word_lists(batches, size):
        # Byte planes compress better: most of the upper ones are zero.
        planes = pa.compress(np.ascontiguousarray(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T), codec="zstd", asbytes=True)
        ids = pa.array([doc_ids.to_pylist()], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array([key]), ids, pa.array([lengths.tobytes()]), pa.array([planes])], names=["batch", "doc_ids", "lengths", "numbers"])


def _fill_in(key: tuple, documents: pa.Table, words: pa.Table) -> pa.Table:
    """Ids of a batch's documents, from their words as numbers and the ids of these words."""
    places = np.frombuffer(b"".join(words.column("places").to_pylist()), dtype="<i4")
    coded = np.frombuffer(b"".join(words.column("ids").to_pylist()), dtype="<u4" if words.column("wide").to_pylist()[:1] == [True] else "<u2")
    stops = np.flatnonzero(coded == 0)
    size, start = np.zeros(len(places), dtype=np.int32), np.zeros(len(places), dtype=np.int64)
    start[places] = np.r_[0, stops[:-1] + 1][: len(places)]
    size[places] = stops - start[places]
    row = next(iter(documents.to_pylist()), None)
    lengths = np.frombuffer(row["lengths"] if row else b"", dtype="<i4")
    ends = np.cumsum(lengths, dtype=np.int64)
    planes = np.frombuffer(pa.decompress(row["numbers"], 4 * int(lengths.sum(dtype=np.int64)), codec="zstd", asbytes=True) if row else b"", dtype=np.uint8)
    numbers = np.ascontiguousarray(planes.reshape(4, -1).T).view("<i4").ravel()
    del planes
    if row is None or len(places) != numbers.max(initial=-1) + 1:
        raise RuntimeError(f"word list {key} does not fit its documents: they changed between two readings")
    # Each piece of the result goes out as a batch of its own, so neither side copies all ids at once.
    doc_ids, parts, first = pa.array(row["doc_ids"], pa.int64()), [], 0
    while first < len(lengths):
        begin = int(ends[first] - lengths[first])
        until = max(first + 1, int(np.searchsorted(ends, begin + WORDS_AT_ONCE, side="right")))
        some = numbers[begin : ends[until - 1]]
        flat = joined_runs(coded, start[some], size[some]).astype("<u4") - np.uint32(1)
        edges = np.r_[0, np.cumsum(size[some], dtype=np.int64)][np.r_[begin, ends[first:until]] - begin] * flat.itemsize
        ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), until - first, [None, pa.py_buffer(edges), pa.py_buffer(flat)]).cast(pa.binary())
        parts.append(pa.RecordBatch.from_arrays([doc_ids.slice(first, until - first), ids], names=["doc_id", "ids"]))
        first = until
    pa.default_memory_pool().release_unused()
    return pa.Table.from_batches(parts, pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())]))


def encode_documents(docs: DataFrame, vocabulary: WordVocabulary, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``doc_id, ids`` of every document; ids are little-endian unsigned 32-bit numbers, one after the other.

    ``docs`` (``doc_id, text``) is read twice and has to be a stored table, or
    one that comes out in the same order again.  Ids equal those of the whole
    text, without special tokens but those that are spelled out in it.

    * Null, empty and blank texts have no ids.  Null and repeated doc_ids keep
      one row each.  An empty table gives an empty result.
    * A text of any length is handled whole; its ids take about the room of the
      text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wide = vocabulary.size() >= 1 << 16
        last, last_ids = None, []
        for rows in batches:
            words = rows.column("word").dictionary_encode()
            distinct = words.dictionary.to_pylist()
            if not distinct:
                continue
            known = distinct[0] == last  # words are sorted: only the first can have come before
            found = [last_ids] * known + vocabulary.encode(distinct[known:])
            last, last_ids = distinct[-1], found[-1]
            # Ids count from 1 here, and a 0 ends a word.
            sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) + 1
            ids = np.fromiter((i for word in found for i in (*(x + 1 for x in word), 0)), dtype="<u4" if wide else "<u2", count=int(sizes.sum()))
            starts = np.cumsum(sizes) - sizes
            owners = rows.column("batch").dictionary_encode()
            order = np.argsort(owners.indices.to_numpy(), kind="stable")
            edges = np.r_[0, np.cumsum(np.bincount(owners.indices.to_numpy(), minlength=len(owners.dictionary)))]
            places, numbers = rows.column("place").to_numpy()[order], words.indices.to_numpy()[order]
            columns = {"batch": owners.dictionary, "places": [], "ids": [], "wide": [wide] * len(owners.dictionary)}
            for a, b in zip(edges, edges[1:], strict=False):
                some = numbers[a:b]
                columns["places"].append(places[a:b].astype("<i4").tobytes())
                columns["ids"].append(joined_runs(ids, starts[some], sizes[some]).tobytes())
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select("doc_id", "text")
    words = rows.mapInArrow(lambda batches: _list_words(batches, batch_bytes), "batch long, place int, word string").repartition("word").sortWithinPartitions("word")
    encoded = words.mapInArrow(encode, "batch long, places binary, ids binary, wide boolean")
    listed = rows.mapInArrow(lambda batches: _list_documents(batches, batch_bytes), "batch long, doc_ids array<long>, lengths binary, numbers binary")
    return listed.groupBy("batch").cogroup(encoded.groupBy("batch")).applyInArrow(_fill_in, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: WordVocabulary) -> DataFrame:
    """``doc_id, ids, text`` of encoded documents: the pieces of their ids, with a blank between them."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary.pieces()
        for batch in in_slices(batches):
            texts = [pc.binary_join(pa.ListArray.from_arrays([0, len(ids) // 4], pieces.take(pa.array(np.frombuffer(ids, dtype="<i4")))), " ")[0] for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def word_token_digests(docs: DataFrame, vocabulary: WordVocabulary) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every document, encoded and decoded again."""
    decoded = decode_documents(encode_documents(docs, vocabulary), vocabulary)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
