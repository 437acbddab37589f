"""The corpus operators against brute force, on small invented documents with odd rows."""

from __future__ import annotations

import gzip
import os
import random
from collections import Counter
from pydoc_data.topics import topics

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rostersync.llm import (
    decontamination,
    licenses,
    line_dedup,
    packing,
    quality,
    sharding,
    substring_dedup,
    token_counts,
    warc,
)
from rostersync.llm.tokens import VOCABULARY, encoding, token_ids

SCHEMA = "doc_id long, text string, source string, lang string, words long, key string"


def _prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Invented texts: shared passages, exact and near copies, NULLs, repeated rows, clashing columns."""
    rng = random.Random(5)
    passage = _prose(rng, 30)
    texts: list[str | None] = [" ".join(_prose(rng, rng.randint(1, 120))) for _ in range(40)]
    texts += [" ".join(_prose(rng, 20) + passage + _prose(rng, 20)) for _ in range(12)]
    long = _prose(rng, 300)
    texts += [" ".join(long[:i] + ["changed"] + long[i:]) for i in range(0, 300, 20)] + [" ".join(long)] * 5
    texts += [None, "", " \n\t", "One", "la " * 400, "x" * 5000, " ".join(_prose(rng, 5000))]
    rows = [(i, t, f"site{i % 12}", "en", 7, "k") for i, t in enumerate(texts)]
    return rows + [rows[3], rows[-1], (None, texts[45], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(4).cache()


def test_contamination(spark, docs, corpus):
    passage = corpus[45][1].split()[22:45]
    items = [(1, " ".join(passage).upper().replace("É", "é")), (2, corpus[3][1]), (3, None), (4, "one"), (None, "!")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = (text or "").replace("!", "").lower().split()
        for i in range(len(words) - min(10, len(words)) + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item))
    want = Counter()
    for doc_id, text, *_ in corpus:
        words, hit, found = (text or "").lower().split(), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(words) - length + 1):
                if window := windows.get(tuple(words[i : i + length])):
                    hit |= {*range(i, i + length)}
                    found |= window
        want[doc_id, len(words), len(hit), tuple(sorted(found))] += 1
    got = decontamination.contamination(docs, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in got) == want
    clean = decontamination.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(n for (_, _, hit, _), n in want.items() if not hit)
    cut = {r.doc_id: r.text for r in decontamination.remove_spans(docs, benchmark).collect()}
    assert cut[0] == corpus[0][1]
    assert len(cut[45].split()) == len(corpus[45][1].split()) - len(passage)


def test_repeated_passages(docs, corpus):
    for window in (13, 30):
        first: dict = {}
        for doc_id, text, *_ in sorted((r for r in corpus if r[0] is not None), key=lambda r: r[0]):
            words = (text or "").split()
            for i in range(len(words) - window + 1):
                first.setdefault(tuple(words[i : i + window]), doc_id)
        want = Counter()
        for doc_id, text, *_ in corpus:
            words, covered = (text or "").split(), set()
            for i in range(len(words) - window + 1 if doc_id is not None else 0):
                if first[tuple(words[i : i + window])] < doc_id:
                    covered |= {*range(i, i + window)}
            want[doc_id, len(words), " ".join(w for i, w in enumerate(words) if i not in covered)] += 1
        got = substring_dedup.remove_repeated_passages(docs, window).collect()
        assert Counter((r.doc_id, r.n_words, r.text) for r in got) == want


def test_boilerplate_lines(spark):
    shared, near = "Read our terms.", "Nine sites say so."
    rows = [(i, f"own {i}\n{shared}\n\n" + near * (i < 9), f"site{i}", 1) for i in range(12)]
    rows += [(50, None, "site1", 1), (51, "", None, 1), (52, f" {shared}\t", None, 1), (3, rows[3][1], "site3", 1)]
    got = line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string, n_lines int"))
    texts = {r.doc_id: (r.text, r.n_removed) for r in got.collect()}
    assert got.count() == len(rows)
    assert texts[0] == (rows[0][1], 0)
    assert texts[3] == (f"own 3\n\n{near}", 1)
    assert (texts[50], texts[51], texts[52]) == ((None, 0), ("", 0), ("", 1))


def test_copies_on_many_sites_leave_one_document(spark):
    """Exact and near copies of an invented text on fifteen sites."""
    rng = random.Random(4)
    lines = [" ".join(_prose(rng, 12)) for _ in range(20)]
    rows = [(i, "\n".join([*lines[:-1], lines[-1] + f" {i}" * (i % 2)]), f"site{i}") for i in range(15)]
    rows += [(20 + i, " ".join(_prose(rng, 80)) + "\n" + lines[0], f"site{i}") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cleaned = corpus_pipeline.line_dedup(spark, docs, "").checkpoint()
    left = {r.doc_id: r.text for r in corpus_pipeline.near_dedup(spark, cleaned, "").collect()}
    assert left == {0: rows[0][1], **{i: text.split("\n")[0] for i, text, _ in rows[15:]}}


def test_common_words_alone_on_a_line_are_no_boilerplate(spark):
    """Invented prose in which any word may stand alone, with real boilerplate as short as that."""
    rng = random.Random(3)
    vocabulary = ["and", "the", "with", *{"".join(rng.choices("abcdeiou", k=6)) for _ in range(400)}]
    weights = [60, 60, 60, *[1] * (len(vocabulary) - 3)]
    rows = []
    for i in range(400):
        prose = " ".join(rng.choices(vocabulary, weights, k=60))
        alone = rng.choices(vocabulary, weights)[0].capitalize()
        rows.append((i, f"{prose}\n{alone}." + "\nRead more\nShare" * (i % 8 == 0), f"site{i % 25}"))
    got = line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    texts = {r.doc_id: r.text for r in got.collect()}
    assert sum("And." in text for _, text, _ in rows) > 20
    assert texts == {i: text if i % 8 or i == 0 else text.removesuffix("\nRead more\nShare") for i, text, _ in rows}


def test_quality():
    rng = random.Random(1)
    prose = " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(900))
    kept = lambda text: quality.assess(text)[-1]
    assert kept(prose) and not kept(None) and not kept("few words") and not kept("again and again " * 200)
    assert not kept(" ".join(f"{w}&&&" for w in prose.split()[:50] * 14))
    noise = " ".join("".join(rng.choices([chr(c) for c in range(33, 127)], k=9)) for _ in range(600))
    assert not kept(noise)
    assert quality.assess("a b c\nx\na b c\n\n\n")[:5] == (7, 7, 0, 1, 6)


def test_quality_judges_the_end_of_a_text():
    size = quality.CHUNK_BYTES
    # Made-up words, then one letter for almost a whole chunk.
    rng = random.Random(5)
    words = ["".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(400)]
    prose = " ".join(rng.choices(words, k=3 * size))[: 2 * size]
    report = [name.split()[0] for name in quality._REPORT.split(", ")]
    for text, n_chunks, n_bad in [
        (prose[: size - 1], 0, 0), (prose[:size], 1, 0), (prose[: size + 1], 2, 0), (prose, 2, 0),
        (prose[:size] + " " + "a" * (size - 10), 2, 1),
    ]:
        found = dict(zip(report, quality.assess(text)))
        assert (found["n_chunks"], found["n_bad_chunks"]) == (n_chunks, n_bad)
        assert found["kept"] == (n_bad == 0)


def test_quality_keeps_real_prose():
    """The language reference that comes with Python: English of 300 to 100,000 bytes, and the same in a wider script."""
    wider = str.maketrans({chr(97 + i): chr(0x915 + i) for i in range(26)})
    for text in [*topics.values(), *(t.lower().translate(wider) for t in topics.values())]:
        _, _, n_symbols, *_, base_failed, kept = report = quality.assess(text)
        assert kept or base_failed or n_symbols > 0.4 * report[0]


def test_licence_expressions():
    assert licenses.to_postfix("MIT OR (GPL-2.0 WITH x AND BSD)") == ["mit", "gpl-2.0", "x", "with", "bsd", "and", "or"]
    for wrong in ("", "MIT OR", "(MIT", "MIT)", "MIT BSD", "AND"):
        with pytest.raises(ValueError):
            licenses.to_postfix(wrong)
    n_words, places, first, last, notices, labels, limit = licenses.scan(
        "All rights reserved. cc BY cc by\nSPDX-License-Identifier: MIT OR GPL-3.0 WITH Font-exception"
    )
    assert (places, first, last, notices, limit) == (3, 0, 5, ["cc-by", "reserved"], 1.0)
    assert labels == ["cc-by", "gpl-3.0", "mit", "reserved"]
    assert licenses.scan(None) == (0, 0, None, None, [], [], 0.0)


@pytest.mark.parametrize(
    ("after_tag", "labels", "limit"),
    [
        ("GPL-3.0 -->", ["gpl-3.0"], 0.7),
        ("GPL-3.0-->", ["gpl-3.0"], 0.7),
        ("MIT OR Apache-2.0 */ int main", ["apache-2.0", "mit"], 0.1),
        ("MIT. This file and others", ["mit"], 0.1),
        ("MIT and this file is free", ["mit"], 0.1),
        ("(MIT AND MPL-2.0) or later text", ["mit", "mpl-2.0"], 0.4),
        ("MIT OR (GPL-2.0", ["mit"], 0.1),
        ('MIT", "x": "SPDX-License-Identifier: AGPL-3.0"', ["agpl-3.0", "mit"], 0.8),
        ("--> (", ["malformed"], 0.0),
    ],
)
def test_licence_tags_inside_other_text(after_tag, labels, limit):
    assert licenses.scan(f"<!-- SPDX-License-Identifier: {after_tag}")[-2:] == (labels, limit)


def test_shards(spark, docs, corpus):
    got = sharding.shard(docs, 4).collect()
    assert len(got) == len(corpus)
    for number in range(4):
        assert sorted(r.slot for r in got if r.shard == number) == list(range(sum(r.shard == number for r in got)))
    copies = spark.range(20_000).selectExpr("id as doc_id", "if(id % 3 = 0, 'one text for all', uuid()) as text")
    sizes = [r[1] for r in sharding.shard(copies, 10).groupBy("shard").sum("size").collect()]
    assert len(sizes) == 10 and max(sizes) < 1.05 * min(sizes)


def test_archives(spark, tmp_path):
    pages = [(1, "http://a", "same"), (2, None, "same"), (3, "http://c\r\nX: y", "ä" * 9), (4, "u", None), (None, "u", "")]
    written = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}")
    written = written.checkpoint()
    got = {r.page_id: r for r in warc.read_archives(written).collect()}
    assert all(r.verified for r in got.values()) and len(got) == len(pages)
    assert (got[1].record_type, got[1].refers_to, got[1].payload_bytes) == ("revisit", 2, 4)
    assert bytes(got[3].payload).decode() == "ä" * 9
    assert (got[4].record_type, got[None].refers_to) == ("response", 4)


def test_archive_members():
    data = gzip.compress(b"first") + gzip.compress(b"") + gzip.compress(b"x" * 9999)
    assert [*warc.members(iter([data[i : i + 7] for i in range(0, len(data), 7)]))] == [b"first", b"", b"x" * 9999]
    with pytest.raises(ValueError):
        [*warc.members(iter([data[:-3]]))]


def test_packing_round_trip(docs, corpus):
    examples = docs.where("doc_id is not null").distinct().select("doc_id", packing.whole_text(F.col("text")).alias("parts"))
    pieces = packing.pack(examples, max_tokens=64, max_segments=3, max_loss_tokens=50).collect()
    coder = encoding()
    for doc_id, text in {r[0]: r[1] for r in corpus if r[0] is not None}.items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4")
        assert ids.tolist() == [*token_ids(text, coder), 0]
    sequences: dict = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        filled = sequences.setdefault(p.sequence_id, [0, 0, 0])
        assert p.offset == filled[0]
        sequences[p.sequence_id] = [a + b for a, b in zip(filled, (len(p.ids) // 4, 1, p.loss_tokens))]
    assert all(a <= 64 and b <= 3 and c <= 50 for a, b, c in sequences.values())


def test_token_ids_of_very_long_blank_runs():
    reference = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY}.json")
    for blank in (" " * 1_200_000, " \n\t\u3000" * 30_000, "\n" * 100_000, " " * 100_001):
        for text in (blank, f"a{blank}b c", f"{blank}<|endoftext|>{blank}.", f"\x1c{blank}\x1c", f"a {blank}1{blank}"):
            assert token_ids(text, encoding()).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_token_totals(spark, tmp_path):
    schema = "source string, lang string, tokenizer string, n_tokens long"
    state = lambda *rows: spark.createDataFrame([(*r[:2], "v1", r[2]) for r in rows], schema)
    totals = token_counts.TokenTotals(spark, str(tmp_path))
    assert totals.read().count() == 0
    assert totals.commit("1", token_counts.changes(state(("a", "en", 5), ("a", "en", 7), (None, "de", 1))))
    revised = token_counts.changes(after=state(("a", "en", 9)), before=state(("a", "en", 7), (None, "de", 1)))
    assert totals.commit("2", revised) and not totals.commit("2", revised)
    assert [tuple(r) for r in totals.read().collect()] == [("a", "en", "v1", 2, 14)]


def test_token_totals_take_any_batch_id(spark, tmp_path):
    one = spark.createDataFrame([("a", "en", "v1", 5)], "source string, lang string, tokenizer string, n_tokens long")
    totals = token_counts.TokenTotals(spark, str(tmp_path))
    for batch_id in ("first", "2", "day=3", "run=4"):
        assert totals.commit(batch_id, token_counts.changes(one))
    assert [tuple(r) for r in totals.read().collect()] == [("a", "en", "v1", 4, 20)]


def test_corpus_totals_count_every_document(spark, docs, corpus, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    coder, want = encoding(), {}
    for _, text, source, lang, *_ in corpus:
        n_docs, n_tokens = want.get((source, lang), (0, 0))
        want[source, lang] = (n_docs + 1, n_tokens + len(token_ids(text, coder)))
    got = token_counts.corpus_token_totals(spark, str(tmp_path)).collect()
    assert {(r.source, r.lang): (r.n_docs, r.n_tokens) for r in got} == want and len(got) == len(want)


def test_code_and_markup_on_many_sites_stay_whole(spark):
    """Invented functions and notes that share nothing but brackets and rules, and one licence line."""
    rng = random.Random(6)
    shared = "Use of this page is subject to the terms."
    body = lambda i: f"def f{i}({rng.choice('abc')}) {{\n  return {rng.random()}\n}}\n---\n* {' '.join(_prose(rng, 6))}\n---\n}}"
    rows = [(i, body(i) + f"\n{shared}", f"site{i}") for i in range(40)]
    got = line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in got.collect()} == {i: text if i == 0 else text.removesuffix(f"\n{shared}") for i, text, _ in rows}


def test_very_long_text_loses_its_boilerplate(spark):
    """100,000 invented lines, of which 20,000 are boilerplate."""
    lines = [f"line {i} of the log" if i % 5 else "Subscribe to our newsletter today." for i in range(100_000)]
    rows = [(i, f"own text {i}\nSubscribe to our newsletter today.", f"site{i}") for i in range(12)] + [(99, "\n".join(lines), "x")]
    got = line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = got.where("doc_id = 99").first()
    assert (found.n_removed, found.text) == (20_000, "\n".join(line for line in lines if line[0] == "l"))


def test_a_page_archived_thousands_of_times(spark, tmp_path):
    """Copies of one invented error page among other pages: one response, and a revisit for each other copy."""
    spark.range(6_000).selectExpr(
        "id as page_id", "'http://site' || id as url", "if(id % 3 = 0, '<h1>Not found</h1>', '<p>' || id) as html"
    ).repartition(5).write.parquet(f"{tmp_path}/pages.parquet")
    found = warc.archived_pages(spark, str(tmp_path)).collect()
    assert len(found) == 6_000 and all(r.verified for r in found)
    assert {r.page_id: r.refers_to for r in found if r.record_type == "revisit"} == {i: 5_997 for i in range(0, 5_997, 3)}
