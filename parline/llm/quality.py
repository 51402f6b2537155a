"""Line-first quality rules.

A text is judged line by line: lines of symbols or shouting (punctuation
rule), menu lines (navigation rule) and lines made up largely of stock phrases
or stuttered words, or repeated (boilerplate rule), are taken out first.  A document is rejected when too much
of it is gone, or when the plain length and repetition checks fail.

Words are separated by ASCII white space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parline.llm.storage import in_slices

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
WINDOW = 8  # words in a window of the repetition check
MIN_WORDS = 20
MAX_REPEATED = 30  # per cent of words in repeated windows
MAX_REMOVED = 0.3  # share of the characters in words that the line rules may take

MARKS = SYMBOLS + b"=~^_\\{}@"  # rare in prose
SEPARATORS = ("|", "»", "›", "•", "·", ">")  # between the entries of a menu
STOCK_PHRASES = re.compile(
    r"all rights reserved|accept (?:all )?cookies|uses cookies|cookie policy|privacy policy|terms of (?:use|service)"
    r"|enable javascript|lorem ipsum|subscribe to our newsletter|click here to|back to top|skip to (?:main )?content",
    re.IGNORECASE,
)
PHRASE_SHARE = 4  # a line fails when at least one in so many of its words belongs to a stock phrase


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in an eight-word window found more than once in the list."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words))
    # Equal windows have equal sums, so distinct sums settle most texts.
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    sums = np.zeros(n, dtype=np.uint64)
    for k in range(WINDOW):
        sums = sums * np.uint64(0xBF58476D1CE4E5B9) + mixed[k : k + n]
    ordered = np.sort(sums)
    if not (ordered[1:] == ordered[:-1]).any():
        return 0
    # Exact: number the windows of two, four and eight words in turn.
    span = 1
    while span < WINDOW:
        pairs = ids[:-span] * (ids.max() + 1) + ids[span:]
        ids = np.unique(pairs, return_inverse=True)[1]
        span *= 2
    again = np.bincount(ids)[ids] > 1
    change = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(again)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    return int((np.cumsum(change) > 0).sum())


def failing_rule(line: str, words: list[str]) -> str | None:
    """The rule that a line with words breaks, if any."""
    n = len(words)
    if sum(map(line.count, SEPARATORS)) * 5 >= n and n > 1 and any(w in SEPARATORS for w in words):
        return "navigation"
    data = line.encode("utf-8", "replace")
    marks = len(data) - len(data.translate(None, MARKS)) + 2 * (line.count("!!") + line.count("??"))
    if 2 * marks > n:
        return "punctuation"
    if 3 * sum(map(eq, words, words[1:])) > n or PHRASE_SHARE * sum(len(m[0].split()) for m in STOCK_PHRASES.finditer(line)) >= n:
        return "boilerplate"
    return None


def clean_lines(text: str) -> tuple[str, int]:
    """The text without failing and repeated lines, and the characters in words that went."""
    kept, seen, removed = [], set(), 0
    for line in text.split("\n"):
        words = line.split()
        if words:
            if line in seen or failing_rule(line, words):
                removed += sum(map(len, words))
                continue
            seen.add(line)
        kept.append(line)
    return "\n".join(kept), removed


def judge(text: str | None) -> tuple[int, int, int, int, int, bool, int, bool, str]:
    """Counts, verdicts and cleaned text of one document (null counts as empty)."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    word_chars = len(text) - sum(map(text.count, WHITE_SPACE))
    n_symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED * len(words)
    cleaned, removed = clean_lines(text)
    kept = not failed and removed <= MAX_REMOVED * word_chars
    return len(words), word_chars, n_symbols, len(lines) - len(set(lines)), repeated, failed, removed, kept, cleaned


def measure_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document, one row each.

    A null or empty text has no words and fails.  ``removed_chars`` counts the
    characters in words of removed lines.  Repeated rows each get a row."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "removed_chars", "kept"]
    types = [pa.int64()] * 5 + [pa.bool_(), pa.int64(), pa.bool_()]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [judge(text.as_py())[:-1] for text in batch.column("text")]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                names=["doc_id", *names],
            )

    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, removed_chars long, kept boolean"
    )
    return docs.select("doc_id", "text").mapInArrow(measure, schema)


def keep_clean(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their cleaned text and its length in ``n_chars``.

    All other columns pass through unchanged."""
    text_at, length_at = docs.columns.index("text"), docs.columns.index("n_chars")
    length_type = pa.int64() if dict(docs.dtypes)["n_chars"] == "bigint" else pa.int32()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = [judge(text.as_py())[-2:] for text in batch.column("text")]
            text_type = batch.schema.field(text_at).type
            cleaned = pa.array([text for _, text in rows], text_type)
            lengths = pa.array([len(text) for _, text in rows], length_type)
            out = batch.set_column(text_at, "text", cleaned).set_column(length_at, "n_chars", lengths)
            yield out.filter(pa.array([kept for kept, _ in rows], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
