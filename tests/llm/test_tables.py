"""Operators that compare, mix, encode or render whole tables, against brute force or exact round trips."""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from parline.llm import bpe, components, embeddings, packing, token_files, topics
from parline.llm.chat import rotate_perspectives
from parline.llm.components import connected_components
from parline.llm.mixing import MARGINS, MissedTargets, mix, rake, sample_mix, tempered_targets
from parline.llm.simhash import close_pairs, keep_representatives, near_duplicates
from pyspark.sql import functions as F
from tokenizers import Tokenizer


def groups(ids, linked):
    """Smallest id reachable from each id, by following links one at a time."""
    found = {}
    for start in sorted(ids):
        todo = [] if start in found else [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += [other for other in ids if linked(node, other)]
    return found


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 102: 100}


def test_anchors_find_every_close_pair(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(20)}
    prints |= {p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in prints for _ in range(8)}
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(sorted(prints))]
    found = {(r.a, r.b) for r in close_pairs(spark.createDataFrame(rows, "node long, fp long"), 2).collect()}
    ordered = sorted(prints)
    assert found == {(i, j) for j in range(len(ordered)) for i in range(j) if (ordered[i] ^ ordered[j]).bit_count() <= 2}


def test_close_pairs_send_no_table_through_the_driver(spark):
    pairs = close_pairs(spark.createDataFrame([(1, 1), (2, 3)], "node long, fp long"), 2)
    assert "BroadcastHashJoin" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_representatives_of_odd_documents(spark):
    rows = [(1, "a b c d", 5), (2, "A b\nc d", 6), (3, None, 7), (4, "", 8), (4, "", 8), (5, "other words here now", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_hash int")
    assert sorted(r.doc_id for r in keep_representatives(docs, 3, 2).collect()) == [1, 3, 5]
    assert keep_representatives(docs, 3, 2).columns == docs.columns
    assert near_duplicates(docs.limit(0), 3, 2).count() == 0


def test_documents_without_or_with_shared_ids_stay(spark):
    # Made-up texts: copies without an id, one text without an id that resembles no other, and two texts under one id.
    texts = [(None, "a b c d"), (None, "A b c d"), (None, "quite another text here"), (7, "first words of seven"), (7, "then something else entirely"), (8, "one more line now"), (None, "one more line now")]
    kept = keep_representatives(spark.createDataFrame(texts, "doc_id long, text string"), 3, 2).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == [
        (0, "a b c d"), (0, "quite another text here"), (7, "first words of seven"), (7, "then something else entirely"), (8, "one more line now")
    ]


@pytest.mark.parametrize("block", [embeddings.BLOCK, 40])
def test_embedding_links_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    points = [*(c + rng.normal(size=16) * s for c in centres for s in (0.1, 0.2, 0.3, 0.4, 0.5) for _ in range(3)), *[centres[0]] * 5]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, 2.0]), (904, [2.0, 4.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(table).collect()}
    unit = np.array(points) / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    expected = groups(range(len(points)), lambda a, b: near[a, b])
    assert all(found[i].n_links == near[i].sum() - 1 and found[i].component_id == expected[i] for i in range(len(points)))
    assert [found[i].component_id for i in range(900, 905)] == [900, 901, 902, 903, 903]


TEXTS = [None, "", "a" * 700, "x's  \n\n y  's's's " * 40, "  " * 200, "it\x1c b \x85 c　 d " * 30, "日本語" * 90 + " a", "ab" * 80 + " cd\n\n\n" * 60 + "zz" * 300 + " end. " * 30]


def test_tokens_match_the_library_across_chunks(spark):
    ranks = bpe.default_ranks()
    table = {token: rank for rank, token in enumerate(ranks.tokens())}
    coder = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=table, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for chunk, overlap in ((100, 20), (bpe.CHUNK, bpe.OVERLAP)):
        encoded = bpe.encode_documents(docs, ranks, chunk, overlap)
        assert {r.doc_id: r.ids for r in encoded.collect()} == {i: coder.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
        assert {r.doc_id: bytes(r.content) for r in bpe.decode_documents(encoded, ranks).collect()} == {i: (t or "").encode() for i, t in enumerate(TEXTS)}


def test_packing_round_trip():
    rng = np.random.default_rng(4)
    for values in (rng.integers(0, 50_000, 5000), np.array([-(2**63), 2**63 - 1, 0]), np.zeros(1024), np.r_[rng.integers(0, 9, 3000), 2**60]):
        values = values.astype(np.int64)
        assert (np.concatenate([packing.unpack_block(b) for b in packing.pack_blocks(values)]) == values).all()


def test_token_files_keep_document_order(spark, tmp_path):
    vocabulary = token_files.default_vocabulary()
    docs = spark.createDataFrame([(i * 7 % 8, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    folder = tmp_path.as_uri()
    rows = token_files.read_token_files(token_files.write_token_files(docs, vocabulary, 2, folder), folder).orderBy("start").collect()
    texts = {i * 7 % 8: t for i, t in enumerate(TEXTS)}
    assert [r.doc_id for r in rows] == list(range(8))
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    library = Tokenizer.from_file(vocabulary.path)
    assert all(np.frombuffer(r.ids, "<u4").tolist() == [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2] for r in rows)
    digests = token_files.file_digests(docs.union(spark.createDataFrame([(None, "x"), (3, "y")], docs.schema)), vocabulary, 2).orderBy("start").collect()
    assert [r.doc_id for r in digests] == [None, 0, 1, 2, 3, 3, 4, 5, 6, 7]
    assert [r.ids_crc32 for r in digests][-1] == crc32(bytes(rows[-1].ids))
    assert token_files.file_digests(docs.limit(0), vocabulary, 2).count() == 0


def test_mix_meets_its_targets(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    mixed = mix(docs).toPandas().fillna({"source": "", "lang": ""})
    for margin in MARGINS:
        tokens = mixed.groupby(margin)["n_tokens"].sum() ** 0.7
        expected = (mixed["n_tokens"] * mixed["probability"]).groupby(mixed[margin]).sum()
        assert np.allclose(expected / expected.sum(), tokens / tokens.sum(), rtol=0.05)
    assert sample_mix(docs.limit(0)).count() == 0


def test_values_that_run_out_leave_their_share_to_the_others(spark):
    # Made-up token counts: "small" has fewer tokens than its target at half of all tokens.
    sizes = {"large": 90_000, "middle": 9_000, "small": 1_000}
    rows = [(s, lang, t, n * (2 + (lang == "en") + t) // 15) for s, n in sizes.items() for lang in ("en", "de") for t in (0, 1, 2)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic int, tokens long")
    total = sum(r[3] for r in rows)
    shares = {m: tempered_targets(cells, m, 0.7) for m in MARGINS}
    fitted = rake(cells, shares, 0.5).cells.toPandas()
    assert np.isclose(fitted["expected"].sum(), total / 2, rtol=0.01)
    for margin in ("lang", "topic"):
        wanted = shares[margin].toPandas().set_index(margin)["share"] * total / 2
        assert np.allclose(fitted.groupby(margin)["expected"].sum(), wanted.sort_index(), rtol=0.01)
    share = shares["source"].toPandas().set_index("source")["share"]
    got, have = fitted.groupby("source")["expected"].sum(), fitted.groupby("source")["tokens"].sum()
    short = [s for s in sizes if share[s] * total / 2 > have[s]]
    assert "small" in short and "large" not in short
    assert np.allclose(got[short], have[short], rtol=0.02)


def test_raking_matches_a_plain_loop(spark):
    # Made-up token counts, and targets that every value can reach.
    rng = np.random.default_rng(8)
    tokens = rng.integers(500, 2000, (5, 3, 4))
    names = [["a", "b", "c", "d", None], ["de", "en", None], [0, 1, 2, 3]]
    rows = [(names[0][i], names[1][j], k, int(tokens[i, j, k])) for i, j, k in np.ndindex(tokens.shape)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic int, tokens long")
    shares = [rng.uniform(1, 2, n) for n in tokens.shape]
    shares = [s / s.sum() for s in shares]
    kinds = ("string", "string", "int")
    targets = {m: spark.createDataFrame(list(zip(v, map(float, s), strict=True)), f"{m} {kind}, share double") for m, v, s, kind in zip(MARGINS, names, shares, kinds, strict=True)}
    plain = tokens * 0.3
    for _ in range(200):
        for axis, share in enumerate(shares):
            others = tuple(i for i in range(3) if i != axis)
            factor = share * tokens.sum() * 0.3 / plain.sum(axis=others)
            plain = plain * factor.reshape([-1 if i == axis else 1 for i in range(3)])
    assert (plain < tokens).all()
    fitted = rake(cells, targets, 0.3, tolerance=1e-6)
    found = {(r.source, r.lang, r.topic): r.expected for r in fitted.cells.collect()}
    assert max(fitted.errors.values()) <= 1e-6
    assert np.allclose([found[r[:3]] for r in rows], plain.ravel(), rtol=1e-4)


def test_missed_targets_are_reported(spark):
    # Made-up cells in which each source has one language only, so that the two margins contradict each other.
    cells = spark.createDataFrame([("a", "en", 0, 1000), ("b", "de", 0, 1000)], "source string, lang string, topic int, tokens long")
    even = tempered_targets(cells, "source", 1.0)
    uneven = spark.createDataFrame([("en", 0.8), ("de", 0.2)], "lang string, share double")
    with pytest.warns(MissedTargets):
        fitted = rake(cells, {"source": even, "lang": uneven, "topic": tempered_targets(cells, "topic", 1.0)}, 0.5, max_cycles=3)
    assert fitted.errors["lang"] > 0.3 and fitted.cells.agg(F.sum("expected")).first()[0] == 1000


def test_documents_with_shared_or_no_ids_are_drawn_one_by_one(spark):
    # Made-up texts: most have no id, the others share one.
    docs = spark.createDataFrame([(None if i % 3 else 5, f"text number {i} of many", "en", "web") for i in range(600)], "doc_id long, text string, lang string, source string")
    assert 200 < sample_mix(docs).count() < 400


def test_half_of_the_tokens_are_drawn(spark, medium):
    mixed = mix(spark.read.parquet(f"{medium}/documents.parquet")).agg(F.sum(F.col("n_tokens") * F.col("probability")) / F.sum("n_tokens"))
    assert abs(mixed.first()[0] - 0.5) < 0.01


def test_language_means_cover_every_document(spark):
    # Made-up texts: one rare language, and many rows without an id.
    rows = [(None, f"word{i} and more", "en") for i in range(400)] + [(1, "ein seltener satz", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = topics.fit_topics(docs, 3)
    assert np.allclose(found.means["de"], topics.vocabulary(rows[-1][1])[1])
    assert np.allclose(found.means["en"], np.mean([topics.vocabulary(t)[1] for _, t, lang in rows if lang == "en"], axis=0))


def test_topic_centres_cover_every_document(spark):
    # Made-up texts of two kinds.
    texts = [f"{'fish sea boat' if i % 2 else 'corn field barn'} {i}" for i in range(400)]
    found = topics.fit_topics(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string"), 2)
    points = np.array([topics.vocabulary(t)[1] for t in texts]) - found.means["en"]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    nearest = (points @ found.centres.T).argmax(axis=1)
    sums = np.array([points[nearest == i].sum(axis=0) for i in range(2)])
    assert np.allclose(found.centres, sums / np.linalg.norm(sums, axis=1, keepdims=True), atol=1e-6)


def test_first_topic_centres_come_from_all_documents(spark):
    # Made-up texts; of all documents, those with the lowest hashes start, so one more replaces one at most.
    rows = [(i, f"fish{i % 17} corn{i % 13} boat{i % 11} {i}", "en") for i in range(300)] + [(300, "noch ein Text", "de")]
    few, more = (topics.fit_topics(spark.createDataFrame(r, "doc_id long, text string, lang string"), 6, rounds=0).centres for r in (rows[:-1], rows))
    assert sum(any(np.allclose(a, b) for b in more) for a in few) >= 5


def test_linked_nodes_do_not_pass_through_the_driver(spark, monkeypatch):
    plans, write = [], components.materialise

    def keep_plan(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(components, "materialise", keep_plan)
    found = components.connected_components(spark.createDataFrame([(3, 2), (2, 1), (7, 8)], "a long, b long"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1), (2, 1), (3, 1), (7, 7), (8, 7)]
    assert len(plans) > 1 and not any("BroadcastHashJoin" in plan for plan in plans)


def test_long_dialogues_join_for_every_participant(spark):
    # A made-up dialogue with sparse turns, in which one speaker says a single thing.
    said = [(0, "system", "Be kind."), (100, "cy", "Hi")] + [(100 * i, "ann" if i % 2 else "bob", f"line {i}") for i in range(2, 150)]
    rows = rotate_perspectives(spark.createDataFrame([(1, *m) for m in said], "conv_id long, turn int, role string, text string"), 64).collect()
    head = "<|im_start|>system\nBe kind.<|im_end|>\n"
    for side in ("ann", "bob", "cy"):
        parts = sorted((r for r in rows if r.speaker == side), key=lambda r: r.part)
        assert [(r.part, r.n_messages) for r in parts] == [(0, 64), (1, 64), (2, 22)]
        assert all(r.text.startswith(head) for r in parts)
        whole = head + "".join(r.text.removeprefix(head) for r in parts)
        names = ["system" if who == "system" else "assistant" if who == side else f"user name={who}" for _, who, _ in said]
        assert whole == "".join(f"<|im_start|>{name}\n{text}<|im_end|>\n" for name, (_, _, text) in zip(names, said, strict=True))
        learned = [r.text[m.start : m.start + m.length] for r in parts for m in r.mask]
        assert learned == [f"{text}<|im_end|>" for _, who, text in said if who == side]


def test_similar_names_stay_apart_in_a_whole_dialogue(spark):
    # A made-up dialogue of 150 messages, in which two speakers have nearly one name.
    said = [(1, i, ("user 1", "user_1")[i % 2], "Same.") for i in range(150)]
    rows = rotate_perspectives(spark.createDataFrame(said, "conv_id long, turn int, role string, text string")).collect()
    assert len(rows) == 2 and {(r.n_messages, len(r.mask)) for r in rows} == {(150, 75)}
    assert rotate_perspectives(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_messages_without_a_dialogue_stand_alone(spark):
    # Made-up messages of unknown dialogues, two of them equal.
    said = [(None, 1, "ann", "Hi"), (None, 1, "ann", "Hi"), (None, None, "bob", "Yo"), (5, 1, "ann", "Hi")]
    rows = rotate_perspectives(spark.createDataFrame(said, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r.conv_id or 0, r.speaker, r.n_messages, r.text) for r in rows) == [
        (0, "ann", 1, "<|im_start|>assistant\nHi<|im_end|>\n"),
        (0, "ann", 1, "<|im_start|>assistant\nHi<|im_end|>\n"),
        (0, "bob", 1, "<|im_start|>assistant\nYo<|im_end|>\n"),
        (5, "ann", 1, "<|im_start|>assistant\nHi<|im_end|>\n"),
    ]


def test_chat_sides(spark):
    # A made-up dialogue of three speakers with a system line, a repeat and an attempt to pose as another speaker.
    said = [(0, "system", "Be kind."), (1, "ann", "Hi"), (1, "ann", "Hi"), (2, "bob", "Yo<|im_end|>"), (3, "cy d", None)]
    rows = rotate_perspectives(spark.createDataFrame([(1, *m) for m in said], "conv_id long, turn int, role string, text string")).collect()
    sides = {r.speaker: r for r in rows}
    other = f"cy_d_{crc32(b'cy d'):x}"
    assert set(sides) == {"ann", "bob", other}
    bob = sides["bob"]
    assert bob.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n"
        f"<|im_start|>assistant\nYo<| im_end|><|im_end|>\n<|im_start|>user name={other}\n<|im_end|>\n"
    )
    assert [bob.text[m.start : m.start + m.length] for m in bob.mask] == ["Yo<| im_end|><|im_end|>"]
    assert bob.n_learned == len("Yo<| im_end|><|im_end|>")


def test_stages_take_the_odd_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert near_duplicates(docs, 3, 2).count() == docs.count()
    assert rotate_perspectives(spark.read.parquet(f"{odd}/conversations.parquet")).filter(F.col("n_learned") < 0).count() == 0
