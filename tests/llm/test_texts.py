"""Operators that judge one text or page at a time, on small made-up inputs."""

from __future__ import annotations

import random
import time

from parline.llm import html_text, licenses, quality, simhash, topics
from parline.llm.language import held_out, identify_languages, learn_profiles
from parline.llm.quality import measure_quality
from pyspark.sql import functions as F

PROSE = "The river was high that spring, and the ferry did not run. People waited on the bank with their baskets."


def naive_repeated(words):
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 8)}
    return len(inside)


def test_repeated_words_match_a_plain_count():
    rng = random.Random(3)
    for n in (0, 7, 8, 9, 40, 120):
        words = [rng.choice([b"a", b"b"]) for _ in range(n)]
        assert quality.repeated_words(words) == naive_repeated(words)
    assert quality.repeated_words([b"x%d" % i for i in range(50)]) == 0


def test_quality_verdicts(spark):
    # Made up for the test: prose, a menu, symbol noise, stuttering, and odd rows.
    texts = [PROSE + "\nThen a boat came, at last.", "Home | News | Sport | Help | About\n" * 9, "a*** b$$$ c%%% d&&&\n" * 9, "word " * 50, "", None, " \n "]
    rows = {r.doc_id: r for r in measure_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [rows[i].kept for i in range(7)] == [True, False, False, False, False, False, False]
    assert rows[5].n_words == 0 and rows[5].base_failed
    assert rows[1].n_dup_lines == 8 and rows[1].n_symbols == 36


def test_line_rules_remove_only_failing_lines():
    cleaned, removed = quality.clean_lines(f"Home | News | Help\n{PROSE}\nAll rights reserved.\n{PROSE}")
    assert cleaned == PROSE and removed > 0


def test_a_stock_phrase_does_not_fail_a_long_line():
    article = f"{PROSE} The ferry's privacy policy hung on the wall. {PROSE}"
    assert quality.clean_lines(article) == (article, 0)
    assert quality.clean_lines("Read our privacy policy and terms of use")[0] == ""


def test_languages(spark):
    # Made-up sentences in two languages.
    english = ["the house is near the water", "this is the other thing they want", "there was nothing with them"]
    german = ["das haus ist nicht weit vom wasser", "ich habe nichts mit der sache zu tun", "und dann ging sie nach hause"]
    rows = [(i, t, lang) for i, (t, lang) in enumerate([(t, "en") for t in english] + [(t, "de") for t in german])]
    odd = [(100, None, "en"), (101, "", None), (102, "12 34 !!", "de"), (103, "the thing with the water", None), (103, "der weg nach hause", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = identify_languages(docs, learn_profiles(docs)).collect()
    assert sorted(r.lang_pred for r in found if r.doc_id == 103) == ["de", "en"]
    assert {r.lang_pred for r in found if r.doc_id in (100, 101, 102)} == {"und"}
    assert all(0 <= r.score <= 1 for r in found) and len(found) == len(rows + odd)
    assert identify_languages(docs, learn_profiles(docs.limit(0))).filter("lang_pred <> 'und'").count() == 0


def test_held_out_languages_are_found(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    found = identify_languages(docs, learn_profiles(docs.filter(~held_out(F.col("doc_id")))))
    right = found.filter("held_out").join(docs.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_fingerprint_matches_the_engine_hash(spark):
    words = PROSE.lower().split()
    shingles = [(" ".join(words[i : i + 3]),) for i in range(len(words) - 2)]
    hashes = [r[0] for r in spark.createDataFrame(shingles, "s string").select(F.xxhash64("s")).collect()]  # XXH64, seed 42
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(PROSE, 3) == expected
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0
    assert simhash.fingerprint("One two", 3) == simhash.fingerprint("one\ttwo", 3) != 0


def test_page_text():
    page = (
        "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a>Home</a></nav><div class='ad'>Buy now!</div>"
        "<article><h1>A &amp; B</h1><p>First <b>par</b>t.<p>Second<br>part.</article><div id=comments><p>Nice, I liked it a lot.</p></div>"
        "<footer>&copy; us</footer></body></html><p"
    )
    assert html_text.main_text(page) == "A & B First part. Second part."
    assert html_text.main_text(None) == html_text.main_text("<nav>x</nav>") == ""


def test_names_of_wrappers_do_not_hide_the_article():
    aside = "<div class='sidebar'><a>More</a></div>"
    for page in (
        f"<div class='content-sidebar-wrap'><main><article><p>{PROSE}</p></article></main>{aside}</div>",
        f"<div class='has-sidebar'><article><p>{PROSE}</p></article>{aside}</div>",
        f"<div class='has-sidebar'><p>{PROSE}</p>{aside}</div>",
    ):
        assert html_text.main_text(page) == PROSE
    comments = "<div id='comments'><article class='comment'><p>I liked it a lot.</p></article></div>"
    assert html_text.main_text(f"<article><p>{PROSE}</p></article>{comments}") == PROSE


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(5)
    for _ in range(60):
        n = rng.randint(1, 7)
        scores = [rng.uniform(-1, 1) for _ in range(n)]
        edges = [(a, b, rng.random()) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5]

        def cost(labels, scores=scores, edges=edges):
            wrong = sum(abs(s) for s, keep in zip(scores, labels, strict=True) if keep != (s > 0))
            return wrong + sum(w for a, b, w in edges if labels[a] != labels[b])

        least = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))
        assert abs(cost(html_text.least_cut(scores, edges)) - least) < 1e-6


def test_licences():
    mit = f'{licenses.SENTENCES["mit-grant"]}:\n\n{licenses.SENTENCES["mit-notice"]}.\n{licenses.SENTENCES["mit-warranty"]}.'
    assert [m[0] for m in licenses.find_licences(f"Some text\n{mit}")] == ["MIT"]
    assert [m[0] for m in licenses.find_licences("Code.\nLicensed under CC BY-NC 4.0.\nSPDX-License-Identifier: GPL-3.0-or-later\n")] == ["CC-BY-NC-4.0", "GPL-3.0"]
    assert licenses.find_licences("He had a licence to fish under the bridge.") == licenses.find_licences(None) == []
    assert all(any(mark in text.lower() for mark in licenses.MARKS) for text in licenses.SENTENCES.values())


def test_licences_granted_with_remarks():
    def names(text):
        return [m[0] for m in licenses.find_licences(text)]

    assert names("This project is licensed under the MIT License - see the LICENSE file for details") == ["MIT"]
    assert names("Licensed under the GNU General Public License, version 3 or later.") == ["GPL-3.0"]
    assert names("SPDX-License-Identifier: MIT OR Apache-2.0") == ["MIT", "Apache-2.0"]
    assert names("Published under MIT Press rules.") == []
    header = licenses.SENTENCES["lgpl21-grant"].replace("This program", "This library")
    assert names(f"{header}.") == ["LGPL-2.1"]
    assert names(f'{licenses.SENTENCES["agpl-grant"]}.') == ["AGPL-3.0"]


def test_vocabulary_of_odd_texts():
    assert topics.vocabulary(None)[0] == 0 and not topics.vocabulary("")[1].any()


def test_short_and_oddly_named_blocks_stay():
    # Made-up pages: short blocks on a page without an element for the article, and names that only contain a word for surroundings.
    assert html_text.main_text("<p>The cat sat</p>") == "The cat sat"
    pie = "<nav><a>Home</a></nav><h1>Pie</h1><ul><li>2 eggs<li>flour</ul><div class='related-posts'><a href=1>Cake</a></div>"
    assert html_text.main_text(pie) == "Pie 2 eggs flour"
    article = "<article><p>One long text here.</p><div class='related-work'><p>Others tried.</p></div><div class='share-buttons'>Tell a friend</div></article>"
    assert html_text.main_text(article) == "One long text here. Others tried."


def test_broken_pages_take_time_in_proportion():
    def seconds(n):
        began = time.process_time()
        html_text.main_text("<div><b>" * n + "x" + "</i></p>" * n)
        return time.process_time() - began

    seconds(1000)
    assert seconds(16_000) < 12 * max(seconds(4000), 0.02)


def test_pages_as_a_table(spark):
    pages = spark.createDataFrame([(1, "u", "<p>Zoë ate.</p>"), (1, "u", "<p>Zoë ate.</p>"), (None, None, None)], "page_id long, url string, html string")
    found = sorted(tuple(r) for r in html_text.extract_pages(pages).fillna(0, ["page_id"]).fillna("", ["url"]).collect())
    assert found == [(0, "", "", 0), (1, "u", "Zoë ate.", 8), (1, "u", "Zoë ate.", 8)]
    assert html_text.extract_pages(pages.limit(0)).count() == 0


def test_licence_texts_with_names_and_titles(spark):
    # Made-up copyright lines around standard licence texts.
    clauses = [licenses.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    bsd = "Copyright 2019 Acme Corp.\nAll rights reserved.\n\n" + ".\n".join(clauses).replace("{the copyright holder}", "Acme Corp.") + "."
    apache = "   Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n  TERMS AND CONDITIONS"
    gpl = "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n Everyone is permitted to copy this."
    far = "All rights reserved.\n" + "Some other words here. " * 20 + "\nLicensed under the MIT License."
    texts = {1: bsd, 2: apache, 3: gpl, 4: far, 5: None, 6: ""}
    docs = spark.createDataFrame([*texts.items(), (6, "")], "doc_id long, text string")
    found = [(r.doc_id, r.licenses) for r in licenses.scan_licences(docs).orderBy("doc_id").collect()]
    assert found == [(1, ["BSD-3-Clause"]), (2, ["Apache-2.0"]), (3, ["GPL-3.0"]), (4, ["MIT", "proprietary"]), (5, []), (6, []), (6, [])]
    assert licenses.scan_licences(docs.limit(0)).count() == 0
