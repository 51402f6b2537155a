"""Token files: the ids of a corpus in document order, packed and indexed.

A file holds a range of documents in ascending ``doc_id`` order::

    magic | packed blocks of ids | packed document ids | packed lengths | index | trailer

The index lists where every block starts, so any stretch of ids can be read
without the rest; :mod:`parline.llm.packing` describes the blocks.  Files are
written by Spark tasks under names of their own.  Only those in the manifest
count, so a task that was lost or repeated leaves no trace in the result.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Model
from tokenizers.pre_tokenizers import ByteLevel

from parline.llm.bpe import PATTERN
from parline.llm.packing import BLOCK, joined_runs, pack_blocks, unpack_block
from parline.llm.storage import in_slices, materialise
from parline.session import new_run_dir

MAGIC = b"TOKENS01"
_TRAILER = struct.Struct("<QQQQ")  # start of the index; blocks of ids, of document ids, of lengths
GROUP = 64 * BLOCK  # numbers packed at once
READ_AT_ONCE = 1 << 20  # ids held by a reader, unless one document has more
DOCUMENTS_AT_ONCE = 4000  # documents that share a list of distinct words
REMEMBERED = 800_000  # words whose ids a worker remembers
NO_ID = -(1 << 63)  # stands for a null doc_id

_PIECE = regex.compile(PATTERN)
# A blank between two characters that no reading of the pattern takes for white space
# always starts a piece, so a text may be cut there and each word encoded by itself.
_WORD = regex.compile(r"(?<=[^\s\x1c-\x1f]) (?=[^\s\x1c-\x1f])")
_WIDE_GAP = re.compile(r"\s\s|^\s|\s\Z")
# The same for Arrow, whose own \s knows fewer characters.
_BLANK = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_WIDE_GAPS = rf"{_BLANK}{_BLANK}|^{_BLANK}|{_BLANK}$"


def split_words(text: str) -> list[str]:
    """The text cut at those blanks; all but the first word have lost the blank before them."""
    return _WORD.split(text) if _WIDE_GAP.search(text) else text.split(" ")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file; loaded where it is used, once per worker."""

    path: str

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(_load(self.path)(text), dtype="<u4")

    def encode_all(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Ids of every text as numbers of :meth:`id_type`, with ``end_id`` behind them."""
        return _load(self.path).encode_all(pc.fill_null(texts, ""), end_id, self.id_type())

    def id_type(self) -> str:
        """The narrowest type that holds every id."""
        return "<u2" if _load(self.path).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def _byte_alphabet() -> dict[int, int]:
    """Byte to the character that stands for it in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others follow from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (byte for byte in range(256) if byte not in printable)
    return {byte: byte for byte in printable} | {byte: 256 + i for i, byte in enumerate(others)}


class WordIds(dict):
    """Ids of words with a blank before them, worked out once, since most words of a corpus come again."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.alphabet = _byte_alphabet()
        self.blank = chr(self.alphabet[ord(" ")])

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian 32-bit numbers."""
        # The model itself is several times faster than the whole tokenizer, which also tracks offsets.
        spelled = (piece.encode().decode("latin-1").translate(self.alphabet) for piece in _PIECE.findall(text))
        return array("I", [token.id for piece in spelled for token in self.model.tokenize(piece)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if word.isascii() and word.isalpha():  # one piece, whose letters stand for themselves
            ids = array("I", [token.id for token in self.model.tokenize(self.blank + word)]).tobytes()
        else:  # often a known word and a mark behind it
            end = _PIECE.match(f" {word}").end() - 1
            ids = self[word[:end]] + self.encode(word[end:]) if end < len(word) else self.encode(f" {word}")
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts as the tokenizer file says."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        before = self.tokenizer.pre_tokenizer
        if self.tokenizer.normalizer or not isinstance(before, ByteLevel) or before.add_prefix_space:
            raise ValueError("a byte-level tokenizer without normaliser and prefix blank is needed")
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = WordIds(self.tokenizer.model)

    def __call__(self, text: str) -> bytes:
        """Token ids of a text as little-endian 32-bit numbers."""
        if any(token in text for token in self.added):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        first, *rest = split_words(text)
        return self.words.encode(first) + b"".join(map(self.words.__getitem__, rest))

    def encode_all(self, texts: pa.Array, end_id: int, kind: str) -> pa.Array:
        """The same for many texts, which share one list of their distinct words.

        A text is its first word, the others with the blank before them, and the
        end id; each is looked up once, and numpy puts the ids together."""
        special = [pc.match_substring(texts, token) for token in self.added]
        unusual = reduce(pc.or_, special, pc.match_substring_regex(texts, _WIDE_GAPS))
        split = pc.split_pattern(pc.if_else(unusual, "", texts), " ")
        words = split.flatten().dictionary_encode()
        # An unusual text is one word, encoded as a whole.
        alone = [self(text) if odd else self.words.encode(first) for text, odd, first in zip(
            *(pc.if_else(unusual, texts, "").to_pylist(), unusual.to_pylist(), pc.list_element(split, 0).to_pylist()), strict=True
        )]
        known = [*map(self.words.__getitem__, words.dictionary.to_pylist()), *alone, array("I", [end_id]).tobytes()]
        sizes = np.fromiter(map(len, known), dtype=np.int64, count=len(known)) // 4
        ids = np.frombuffer(b"".join(known), dtype="<u4").astype(kind)
        begins = split.offsets.to_numpy()[:-1].astype(np.int64) - split.offsets[0].as_py()
        order = words.indices.to_numpy().copy()
        order[begins] = len(words.dictionary) + np.arange(len(texts))
        order = np.insert(order, np.r_[begins[1:], len(order)] if len(begins) else begins, len(known) - 1)
        lengths = sizes[order]
        ends = np.r_[0, np.cumsum(lengths)][np.r_[0, np.flatnonzero(order == len(known) - 1) + 1]]
        found = joined_runs(ids, (np.cumsum(sizes) - sizes)[order], lengths)
        offsets = (ends * found.itemsize).astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(found)]).cast(pa.binary())


@lru_cache(maxsize=2)
def _load(path: str) -> TextEncoder:
    return TextEncoder(path)


def default_vocabulary() -> Vocabulary:
    """The 50k byte-level tokenizer in the folder named by ``TOKENIZER_DIR``."""
    return Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


class TokenFileWriter:
    """Writes one file; holds one group of ids and two numbers per document."""

    def __init__(self, fs: FileSystem, path: str) -> None:
        self.out = fs.open_output_stream(path)
        self.out.write(MAGIC)
        self.at = len(MAGIC)
        self.starts: list[int] = []
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0
        self.n_ids = 0
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []

    def _put(self, values: np.ndarray) -> int:
        before = len(self.starts)
        for start in range(0, len(values), GROUP):
            for block in pack_blocks(values[start : start + GROUP]):
                self.starts.append(self.at)
                self.out.write(block)
                self.at += len(block)
        return len(self.starts) - before

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        if self.n_waiting >= GROUP:
            ready = np.concatenate(self.waiting).astype(np.int64)
            full = len(ready) // GROUP * GROUP
            self._put(ready[:full])
            self.waiting, self.n_waiting = [ready[full:]], len(ready) - full

    def close(self) -> None:
        if self.n_waiting:
            self._put(np.concatenate(self.waiting).astype(np.int64))
        n_id_blocks = len(self.starts)
        n_doc_blocks = self._put(np.array(self.doc_ids, dtype=np.int64))
        n_length_blocks = self._put(np.array(self.lengths, dtype=np.int64))
        self.out.write(np.array([*self.starts, self.at], dtype="<u8").tobytes())
        self.out.write(_TRAILER.pack(self.at, n_id_blocks, n_doc_blocks, n_length_blocks))
        self.out.close()


class TokenFile:
    """Reads one file; ids by position, without the rest of the file."""

    def __init__(self, fs: FileSystem, path: str) -> None:
        self.source = fs.open_input_file(path)
        size = self.source.size()
        index, self.n_id_blocks, n_doc_blocks, n_length_blocks = _TRAILER.unpack(self.source.read_at(_TRAILER.size, size - _TRAILER.size))
        if self.source.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError(f"{path} is not a token file")
        self.starts = np.frombuffer(self.source.read_at(size - _TRAILER.size - index, index), dtype="<u8").astype(np.int64)
        docs_end = self.n_id_blocks + n_doc_blocks
        self.doc_ids = self._blocks(self.n_id_blocks, docs_end)
        self.lengths = self._blocks(docs_end, docs_end + n_length_blocks)

    def _blocks(self, first: int, stop: int) -> np.ndarray:
        if first >= stop:
            return np.empty(0, dtype=np.int64)
        base = int(self.starts[first])
        data = self.source.read_at(int(self.starts[stop]) - base, base)
        edges = (self.starts[first : stop + 1] - base).tolist()
        return np.concatenate([unpack_block(data[a:b]) for a, b in zip(edges, edges[1:], strict=False)])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids number ``start`` to ``stop`` (excluded) of the file."""
        first = start // BLOCK
        return self._blocks(first, -(-stop // BLOCK))[start - first * BLOCK : stop - first * BLOCK]

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """``doc_id``, start within the file and ids of every document, in order."""
        ends = np.cumsum(self.lengths)
        begins = ends - self.lengths
        i = 0
        while i < len(ends):
            j = max(i + 1, int(np.searchsorted(ends, begins[i] + READ_AT_ONCE, side="right")))
            ids = self.ids(int(begins[i]), int(ends[j - 1]))
            for k in range(i, j):
                yield int(self.doc_ids[k]), int(begins[k]), ids[begins[k] - begins[i] : ends[k] - begins[i]]
            i = j


def write_token_files(docs: DataFrame, vocabulary: Vocabulary, end_id: int, folder: str) -> DataFrame:
    """Encode every document, append ``end_id``, and write all in ascending ``doc_id`` order.

    Returns the manifest: ``part, path, n_docs, n_tokens``, one row per file;
    the files follow each other by ``part``.  Null and empty texts hold only the
    end id; null ids come first; rows with one id stand together, in the order
    of their token ids.  Texts are not shuffled, only their ids, dealt out by
    ranges of ``doc_id``."""
    spark = docs.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / n_parts for i in range(1, n_parts)]
    bounds = np.unique(docs.select("doc_id").approxQuantile("doc_id", steps, 0.25 / n_parts)) if steps else np.empty(0)
    kind = vocabulary.id_type()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, DOCUMENTS_AT_ONCE):
            keys = batch.column("doc_id").fill_null(NO_ID)
            parts = pa.array(np.searchsorted(bounds, keys.to_numpy()), pa.int32())
            yield pa.RecordBatch.from_arrays([parts, keys, vocabulary.encode_all(batch.column("text"), end_id)], names=["part", "doc_id", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = FileSystem.from_uri(folder)
        fs.create_dir(base, recursive=True)
        writer, part, path = None, None, None
        for batch in batches:
            for key, doc_id, ids in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if writer is None:
                    part, path = key, f"{base}/part-{key:05d}-{uuid.uuid4().hex}.tokens"
                    writer = TokenFileWriter(fs, path)
                writer.add(doc_id, np.frombuffer(ids, dtype=kind))
        if writer:
            writer.close()
            row = {"part": [part], "path": [path], "n_docs": [len(writer.doc_ids)], "n_tokens": [writer.n_ids]}
            yield pa.RecordBatch.from_pydict(row, pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    encoded = docs.select("doc_id", "text").mapInArrow(encode, "part int, doc_id long, ids binary")
    ordered = encoded.repartitionById(n_parts, "part").sortWithinPartitions("doc_id", "ids")
    return materialise(ordered.mapInArrow(write, "part int, path string, n_docs long, n_tokens long"), "manifest")


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files of a manifest.

    ``start`` counts the ids of all documents before it over all files; ``ids``
    are little-endian unsigned 32-bit numbers, one after the other."""
    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")  # one row per file
    files = manifest.select("part", "path", before.alias("before"))
    n_parts = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                rows, size = [], 0
                for doc_id, start, ids in TokenFile(fs, row["path"]).documents():
                    rows.append((None if doc_id == NO_ID else doc_id, row["before"] + start, len(ids), ids.astype("<u4").tobytes()))
                    size += len(ids)
                    if size >= READ_AT_ONCE:
                        yield documents(rows)
                        rows, size = [], 0
                if rows:
                    yield documents(rows)

    def documents(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])

    return files.repartitionById(n_parts, "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def file_digests(docs: DataFrame, vocabulary: Vocabulary, end_id: int) -> DataFrame:
    """Write token files to a fresh shared folder, read them back, and return ``doc_id, start, n_tokens, ids_crc32``."""
    folder = new_run_dir(docs.sparkSession, "tokens")
    written = read_token_files(write_token_files(docs, vocabulary, end_id, folder), folder)
    return written.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
