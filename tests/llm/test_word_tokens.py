"""Tokens through the table of distinct words against the tokenizers library on whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from parline.llm import word_tokens
from tokenizers import Tokenizer

# Made-up texts with special tokens spelled out, control characters, combining marks and every kind of white space.
TEXTS = [
    None, "", " \n\t ", "Hello  WORLD's it’s <|endoftext|>x naïve 日本語!! x1y22 <|startoftext|>don't\x00   É é \x1c a\x85b\x1cc",
    "ΣΑΣ Σ x", "İstanbul ́ a", "<|endoftext|>" * 3, "a" * 3000, "the the cat and the hat " * 4000,
]


def test_round_trip_matches_the_library(spark):
    vocabulary = word_tokens.default_vocabulary()
    library = Tokenizer.from_file(vocabulary.path)
    docs = spark.createDataFrame([(i % 7 or None, text) for i, text in enumerate(TEXTS)], "doc_id long, text string").coalesce(2)
    expected = []
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((i % 7, ids, library.decode(ids, skip_special_tokens=False)))
    for size in (word_tokens.BATCH_BYTES, 50):
        decoded = word_tokens.decode_documents(word_tokens.encode_documents(docs, vocabulary, size), vocabulary)
        assert sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in decoded.collect()) == sorted(expected)
    assert word_tokens.word_token_digests(docs.limit(0), vocabulary).count() == 0


def test_ids_of_many_documents_come_in_parts():
    n = word_tokens.WORDS_AT_ONCE
    documents = pa.table({
        "doc_ids": [[3, None, 5]], "lengths": [np.full(3, n, dtype="<i4").tobytes()],
        "numbers": [pa.compress(bytes(4 * 3 * n), codec="zstd", asbytes=True)],
    })
    words = pa.table({"places": [np.array([0], "<i4").tobytes()], "ids": [np.array([8, 0], "<u2").tobytes()], "wide": [False]})
    parts = word_tokens._fill_in((1,), documents, words).to_batches()
    assert [part.column("doc_id").to_pylist() for part in parts] == [[3], [None], [5]]
    assert all(part.column("ids")[0].as_py() == np.full(n, 7, dtype="<u4").tobytes() for part in parts)
