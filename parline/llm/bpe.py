"""Byte-level BPE encoding and decoding of whole documents.

A text is cut by a split pattern, and every piece becomes token ids on its own.
Long texts are cut into overlapping chunks so that Spark can spread one text
over many tasks:

1. Every chunk is pre-tokenised by itself.  It may begin in mid-piece, so its
   first boundaries can be wrong.
2. Neighbouring chunks share an overlap.  From the first place where both put a
   boundary, they agree for good, because the pattern only looks ahead; that
   place is the cut between them.
3. The stretches between the cuts are encoded in parallel and joined.

Should two chunks never agree (one unbroken run of letters longer than the
overlap), the rest of that text is encoded in one go.

Decoding looks up the bytes of every id and concatenates them, so characters
that were split between tokens come back whole.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parline.llm.storage import in_slices

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 32_768  # characters
OVERLAP = 1_024
EMITTED = 8 << 20  # bytes of ids sent on at once


@dataclass(frozen=True)
class Ranks:
    """A rank file and its split pattern; loaded where it is used, once per worker."""

    path: str
    pattern: str = PATTERN

    def tokens(self) -> list[bytes]:
        return _load(self)[1]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian 32-bit numbers."""
        return array("I", _load(self)[0].encode_ordinary(text)).tobytes()


@lru_cache(maxsize=2)
def _load(ranks: Ranks) -> tuple[tiktoken.Encoding, list[bytes]]:
    with open(ranks.path, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    coder = tiktoken.Encoding("corpus", pat_str=ranks.pattern, mergeable_ranks=table, special_tokens={})
    tokens = [b""] * (max(table.values()) + 1)
    for token, rank in table.items():
        tokens[rank] = token
    return coder, tokens


def default_ranks() -> Ranks:
    """The 50k byte-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return Ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def boundaries(text: str, start: int, stop: int, offset: int, pattern: str = PATTERN) -> list[int]:
    """Piece boundaries of ``text[start:stop]`` in the numbering of the whole document.

    Only those behind a character that is not white space: there the text can be
    cut without changing the pieces on either side.  A piece that reaches the
    end of what is known does not count."""
    ends = (m.end() for m in regex.finditer(pattern, text, pos=start))
    found = []
    for end in ends:
        if end > stop or end == len(text):
            break
        if not text[end - 1].isspace():
            found.append(offset + end)
    return found


def split_long(docs: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``row, doc_id, part, start, window`` of every text: its overlapping chunks, dealt out over all tasks."""
    length = F.length("text")
    starts = F.sequence(F.lit(0), F.greatest(length - 1, F.lit(0)), F.lit(chunk))
    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    parts = numbered.select("row", "doc_id", "text", F.posexplode(starts).alias("part", "start"))
    windows = parts.select("row", "doc_id", "part", "start", F.substr("text", F.col("start") + 1, F.lit(chunk + overlap)).alias("window"))
    return windows.repartition("row", "part")


def stitch(chunks: DataFrame, chunk: int, overlap: int, pattern: str = PATTERN) -> DataFrame:
    """``row, doc_id, part, stretch, whole`` of every chunk: its text from its own cut to the next one.

    ``whole`` is false for chunks whose cut is unknown; their stretch is the
    chunk without the overlap, to be joined to what stands before it."""

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for start, window in zip(batch.column("start").to_pylist(), batch.column("window"), strict=True):
                text = window.as_py()
                found = boundaries(text, 0, len(text), start, pattern)
                heads.append([p for p in found if p < start + overlap])
                tails.append([p for p in found if p >= start + chunk])
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(heads, kind), pa.array(tails, kind)], names=[*batch.schema.names, "head", "tail"]
            )

    schema = "row long, doc_id long, part int, start int, window string, head array<long>, tail array<long>"
    seen = chunks.mapInArrow(edges, schema)
    along = Window.partitionBy("row").orderBy("part")
    cut = F.when(F.col("part") == 0, F.lit(0)).otherwise(F.array_min(F.array_intersect("head", F.lag("tail").over(along))))
    cuts = seen.withColumn("cut", cut).withColumn("whole", F.min(F.col("cut").isNotNull()).over(along))
    cuts = cuts.withColumn("next", F.lead(F.when(F.col("whole"), F.col("cut")).otherwise(F.col("start"))).over(along))
    begin = F.when(F.col("whole"), F.col("cut")).otherwise(F.col("start"))
    size = F.coalesce(F.col("next") - begin, F.lit(chunk + overlap))
    stretch = F.substr("window", (begin - F.col("start") + 1).cast("int"), size.cast("int"))
    ends_whole = F.coalesce(F.lead("whole").over(along), F.lit(True))
    return cuts.select("row", "doc_id", "part", stretch.alias("stretch"), (F.col("whole") & ends_whole).alias("whole"))


def _ids_column(encoded: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *(len(ids) // 4 for ids in encoded)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(encoded), dtype="<i4"))


def _batches(rows: Iterator[tuple[int | None, bytes]]) -> Iterator[pa.RecordBatch]:
    """Rows of (doc_id, ids) in batches of bounded size."""
    keys, encoded, size = [], [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), _ids_column(encoded)], names=["doc_id", "ids"])

    for key, ids in rows:
        keys.append(key)
        encoded.append(ids)
        size += len(ids)
        if size >= EMITTED:
            yield batch()
            keys, encoded, size = [], [], 0
    if keys:
        yield batch()


def encode_documents(docs: DataFrame, ranks: Ranks, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id, ids`` of every document (null and empty texts: no ids).

    Texts of one chunk are encoded where they are read; longer ones go through
    chunks, cuts and stretches as described above.  Repeated rows each get a
    row."""
    rows = docs.select("doc_id", "text")
    schema = "doc_id long, ids array<int>"

    def encode_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(
            (key, ranks.encode(text.as_py() or ""))
            for batch in batches
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True)
        )

    def encode_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("stretch"), batch.column("whole").to_pylist(), strict=True)
            done = [ranks.encode(text.as_py()) if whole else text.as_py().encode() for text, whole in pairs]
            columns = [batch.column(name) for name in ("row", "doc_id", "part", "whole")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(done, pa.binary())], names=["row", "doc_id", "part", "whole", "done"])

    def join(key: tuple, table: pa.Table) -> pa.Table:
        parts = table.sort_by("part").select(["whole", "done", "doc_id"]).to_pylist()
        ids = b"".join(p["done"] for p in parts if p["whole"])
        rest = b"".join(p["done"] for p in parts if not p["whole"])
        return pa.Table.from_batches(_batches(iter([(parts[0]["doc_id"], ids + ranks.encode(rest.decode()))])))

    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = rows.filter(~is_long).mapInArrow(encode_short, schema)
    stretches = stitch(split_long(rows.filter(is_long), chunk, overlap), chunk, overlap, ranks.pattern)
    encoded = stretches.mapInArrow(encode_stretches, "row long, doc_id long, part int, whole boolean, done binary")
    return short.union(encoded.groupBy("row").applyInArrow(join, schema))


def decode(ids: np.ndarray, tokens: list[bytes]) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(tokens.__getitem__, ids.tolist()))


def decode_documents(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """``encoded`` (``doc_id, ids``) with the decoded ``content`` as raw bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ranks.tokens()
        for batch in in_slices(batches):
            content = [decode(ids.values.to_numpy(zero_copy_only=False), tokens) if ids.is_valid else None for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(content, pa.binary())], names=["doc_id", "ids", "content"])

    return encoded.mapInArrow(run, "doc_id long, ids array<int>, content binary")


def token_digests(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: a round trip of every document, as digests to compare."""
    decoded = decode_documents(encode_documents(docs, ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("content", 256).alias("decoded_sha256"),
    )


def training_tokens(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded_sha256`` of every document, ready to be packed into batches.

    The digest of the decoded bytes lets a reader check any copy of the ids
    against the text."""
    decoded = decode_documents(encode_documents(docs, ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("content", 256).alias("decoded_sha256"))
