"""The training-text operators against plain versions of what they compute, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pytest

from tablesmith.llm import (decontamination, licenses, line_dedup, mixing, near_dedup, phrase_dedup, quality, scoring, suffix_dedup,
                            warc)

SCHEMA = "doc_id long, text string, source string, kept string, size string, row string"


def words(n: int, seed: int = 0) -> list[str]:
    return [f"w{hashlib.md5(f'{seed} {i}'.encode()).hexdigest()[:5]}" for i in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages, repeated rows, NULLs, empty and long texts."""
    base, other, long = words(120), words(90, 1), words(3000, 2)
    near = base[:60] + ["changed"] + base[61:]
    return [(1, " ".join(base)), (2, " ".join(base).upper()), (3, " ".join(near)), (4, " ".join(other)),
            (5, " ".join(words(30, 3) + other[20:80] + words(30, 4))), (6, None), (7, ""), (8, " \n\t"), (9, "one"), (10, "one"),
            (11, " ".join(long)), (11, " ".join(long)), (None, " ".join(other)), (12, "äöü€ " * 200),
            (13, "A line that is shared by two\nown line of thirteen\n a Line that is shared by two "), (14, "a line that is shared by two\nx")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i == 4 else f"s{(i or 0) % 3}", "clash", "clash", "clash") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def uncovered(items, others, window):
    """The items outside all windows that occur more than once."""
    counts = Counter(tuple(o[i:i + window]) for o in others for i in range(len(o) - window + 1))
    gone = set()
    for i in range(len(items) - window + 1):
        if counts[tuple(items[i:i + window])] > 1:
            gone.update(range(i, i + window))
    return [x for i, x in enumerate(items) if i not in gone]


def test_quality_measures_and_verdicts(docs, texts, empty):
    got = quality.judge(docs).select("doc_id", "n_words", "word_chars", "n_repeat_words", "base_failed").collect()
    want = []
    for i, t in texts:
        w = split(t)
        left = uncovered(w, [w], 3)
        want.append((i, len(w), sum(map(len, w)), len(w) - len(left), len(w) < 50 or 2 * (len(w) - len(left)) > len(w)))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert quality.judge(empty).count() == 0
    assert quality.good_documents(docs, rules=()).columns == docs.columns
    assert quality.good_documents(docs, rules=()).count() == sum(not w[4] for w in want)


def test_stop_words_are_only_asked_of_listed_languages(spark):
    """Made-up word lists: sixty different words each, none of them a stop word."""
    russian = " ".join(a + b for a in ("дом", "лес", "мор", "пол", "сад", "вод") for b in "а у ом ами ах ик ок ец ник ный".split())
    plain = " ".join(words(60))
    docs = spark.createDataFrame([(1, russian, "ru"), (2, plain, "tr"), (3, plain, "en"), (4, plain, "de-AT"), (5, russian, None),
                                  (6, "the " + plain + " of", "en"), (7, "слово " * 60, "ru")], "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality.judge(docs).filter("kept").collect()} == {1, 2, 5, 6}
    assert {r.doc_id for r in quality.good_documents(docs).collect()} == {1, 2, 5, 6}


def test_repeated_lines_stay_in_the_first_document(docs, texts, empty):
    kept = line_dedup.keep_lines(docs, line_dedup.repeated_line_bitmaps(docs))
    key = lambda line: line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})
    order = lambda i: math.inf if i is None else i
    first = {}
    for i, t in texts:
        for line in (t or "").split("\n"):
            first[key(line)] = min(first.get(key(line), math.inf), order(i))
    want = [(i, "\n".join(x for x in (t or "").split("\n") if len(key(x)) < 10 or first[key(x)] == order(i))) for i, t in texts]
    assert rows(kept.select("doc_id", "text")) == sorted(want, key=repr)
    assert line_dedup.replace_text(docs, line_dedup.repeated_line_bitmaps(docs)).columns == docs.columns
    assert line_dedup.repeated_line_bitmaps(empty).count() == 0


def test_near_duplicates_share_a_component(docs, empty):
    got = {(r.doc_id, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert {(1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True), (None, 4, False), (5, 5, True), (6, 6, True), (7, 7, True),
            (9, 9, True), (10, 9, False), (11, 11, True)} <= got
    assert near_dedup.near_duplicates(empty).count() == 0


def test_phrases_that_recur_are_removed(docs, texts, empty):
    every = [split(t) for _, t in texts]
    want = [(i, " ".join(uncovered(w, every, 35))) for (i, _), w in zip(texts, every)]
    assert rows(phrase_dedup.without_recurring(docs).select("doc_id", "text")) == sorted(want, key=repr)
    assert phrase_dedup.without_recurring(empty).count() == 0


def test_phrases_among_more_words_than_characters_exist(monkeypatch):
    text = lambda numbers: " ".join(map(str, numbers)).encode()
    shard = {text(range(1_200_000)): [(1, 0, 5)], text(range(7, 50)): [(2, 0, 0)], text([*range(90, 130), -1]): [(3, 0, 0), (4, 0, 2)]}
    want = [(1, 0, 12, 135), (2, 0, 0, 43), (3, 0, 0, 41), (4, 0, 2, 43)]
    found = lambda: sorted(tuple(r.values()) for r in phrase_dedup._occurrences(shard, 35).to_pylist())
    assert found() == want
    monkeypatch.setattr(phrase_dedup, "LETTERS", 70)
    assert found() == want


def test_long_byte_repeats_are_removed(docs, texts, empty):
    every = [(t or "").encode() for _, t in texts]
    want = [(i, bytes(uncovered(b, every, 100))) for (i, _), b in zip(texts, every)]
    got = [(r.doc_id, bytes(r.kept)) for r in suffix_dedup.without_repeats(docs, window=100).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert suffix_dedup.without_repeats(empty).count() == 0


def test_common_prefix_intervals():
    suffixes = sorted("mississippi"[i:] for i in range(11))
    shared = [suffix_dedup.common_prefix(a.encode(), b.encode()) for a, b in zip(suffixes, suffixes[1:])]
    found = {(suffixes[a][:depth], b - a + 1) for depth, a, b in suffix_dedup.intervals(shared, 1)}
    assert found == {("i", 4), ("issi", 2), ("p", 2), ("s", 4), ("si", 2), ("ssi", 2)}


def test_benchmark_passages_are_found(spark, docs, empty):
    item = " ".join(words(90, 1)[30:55])
    items = spark.createDataFrame([(7, item), (8, None), (9, "ONE"), (None, "no such words")], "item_id long, text string")
    got = {r.doc_id: (r.n_hit, [tuple(m) for m in r.matches]) for r in decontamination.benchmark_matches(docs, items).collect()}
    assert got[4] == got[None] == (25, [("7", 30, 25)]) and got[5] == (25, [("7", 40, 25)])
    assert got[9] == (1, [("9", 0, 1)]) and got[1] == (0, []) and got[6] == (0, [])
    assert decontamination.benchmark_matches(empty, items).count() == 0
    assert decontamination.benchmark_matches(docs, items.limit(0)).filter("n_hit > 0").count() == 0


def test_mix_reaches_its_targets(docs, empty):
    sizes = mixing.document_sizes(docs)
    targets = {r.source: (r.source_size, r.target) for r in mixing.source_targets(sizes).collect()}
    mixed = mixing.mix(docs).collect()
    for source, (size, target) in targets.items():
        taken = sum(r.words for r in mixed if r.source == source)
        assert taken == math.floor(target + 1e-9) or abs(taken - target) <= 1
        assert target <= 3 * size
    assert all(len(split(r.text)) == r.words for r in mixed)
    assert abs(sum(t for _, t in targets.values()) - sum(s for s, _ in targets.values())) < 1e-6
    assert mixing.mix(empty).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    html = ["<p>é</p>" * 30000, "<p>é</p>" * 30000, "", None, "a\r\n\r\nWARC/1.1\r\n", "b"]
    pages = spark.createDataFrame([(i, f"http://a/{i}\n", h) for i, h in enumerate(html)] + [(None, None, "c")], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"))
    got = {r.page: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(got) == 7 and all(r.intact for r in got.values())
    assert bytes(got[1].payload).decode() == html[1] and got[0].refers == 1 and got[0].size == len(html[0].encode())
    assert got[2].refers == 3 and bytes(got[4].payload).decode() == html[4] and got[4].record_type == "response"
    warc.write_archives(pages.limit(0), str(tmp_path / "b"))
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0


def test_model_prefers_text_like_its_training(spark, docs, empty):
    known = " ".join(words(120)[:40])
    asked = spark.createDataFrame([(1, known), (2, known[::-1]), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in scoring.score(asked, docs).collect()}
    assert got[2] < got[1] < 0 and got[3] < 0
    assert abs(scoring.score(asked, empty).filter("doc_id = 3").first().score + math.log10(256)) < 1e-6
    assert scoring.score(empty, docs).count() == 0


def plain_chances(trained, order):
    """Prediction by partial matching, one byte at a time."""
    follow = {}
    for text in trained:
        data = [255] * order + list(text) + [255]
        for i in range(order, len(data)):
            for k in range(order + 1):
                follow.setdefault(tuple(data[i - k:i]), Counter())[data[i]] += 1

    def chance(context, byte):
        seen = follow.get(context, {})
        total = sum(seen.values()) + len(seen)
        if byte in seen:
            return seen[byte] / total
        shorter = (lambda b: chance(context[1:], b)) if context else (lambda b: 1 / 256)
        return shorter(byte) * (len(seen) / total / (1 - min(sum(map(shorter, seen)), 1 - 1e-9)) if seen else 1)

    return chance


def test_every_context_counts_towards_the_score(spark, docs, texts):
    order = scoring.ORDER
    chance = plain_chances([(t or "").lower().encode() for _, t in texts], order)
    asked = [(1, "w12 a line that is shared äö by none"), (2, ""), (3, texts[4][1][:300]), (4, "€€ " * 9)]
    got = {r.doc_id: r.score for r in scoring.score(spark.createDataFrame(asked, "doc_id long, text string"), docs).collect()}
    for i, text in asked:
        data = [255] * order + list(text.encode()) + [255]
        want = sum(math.log10(chance(tuple(data[at - order:at]), data[at])) for at in range(order, len(data)))
        assert abs(got[i] - want) < 1e-4, i


def test_rare_contexts_of_large_corpora_are_kept(spark):
    """A text that occurs once stays likely among three million other contexts that occur once."""
    noise = spark.range(35000).selectExpr("id AS doc_id", "base64(unhex(sha2(string(id), 512))) AS text")
    rare = spark.createDataFrame([(-1, "zyx wzy xwz yxw zzw")], noise.schema)
    assert scoring.score(rare, noise.union(rare)).first().score > -12


def test_licence_notices(spark, empty):
    notice = licenses.NOTICES["MIT"][1]
    docs = spark.createDataFrame([(1, "x y z " * 50 + notice + " and more" * 9), (2, "released UNDER the MIT license"), (3, None),
                                  (4, " ".join(notice.split()[:20]))], "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in licenses.find_notices(docs).collect()} == {(1, "MIT"), (2, "MIT")}
    assert licenses.find_notices(empty).count() == 0


def test_licences_are_told_from_their_variants(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
           "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    bsd = licenses.NOTICES["BSD-3-Clause"][0]
    cases = [("This project is licensed under the MIT License", "MIT"), (gnu.format("", "2"), "GPL-2.0"), (gnu.format("", "3"), "GPL-3.0"),
             (gnu.format("Lesser ", "2.1"), "LGPL-2.1"), (gnu.format("Lesser ", "3"), "LGPL-3.0"), (bsd, "BSD-3-Clause"),
             (bsd[:bsd.index("3. Neither")], "BSD-2-Clause"), (licenses.NOTICES["ISC"][0], "ISC"), (gnu.format("", "1"), None),
             ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
             ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"), ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
             ("subject to the terms of the Mozilla Public License, v. 2.0. If a copy", "MPL-2.0"),
             ("Licensed under the Apache License, Version 2.0.", "Apache-2.0")]
    docs = spark.createDataFrame([(i, "some words before it. " + text + " and some after it") for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = sorted((r.doc_id, r.license) for r in licenses.find_notices(docs).collect())
    assert found == [(i, name) for i, (_, name) in enumerate(cases) if name]


def test_archives_of_other_writers_are_read(spark, tmp_path):
    """Made-up records with lower-case field names, no blank after the colon, and a chunked body."""
    import gzip

    body = b"HTTP/1.1 200 OK\r\ntransfer-encoding:Chunked\r\n\r\n4\r\nWiki\r\n5\r\npedia\r\n0\r\n\r\n"
    digest = warc.payload_digest(b"Wikipedia")
    head = f"WARC/1.1\r\nwarc-type:response\r\nwarc-record-id:<urn:x>\r\nPAGE-ID: 7\r\nwarc-payload-digest: sha1:{digest}\r\ncontent-length:{len(body)}\r\n\r\n"
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(head.encode() + body + b"\r\n\r\n"))
    page = warc.read_archives(spark, str(tmp_path)).first()
    assert (page.page, bytes(page.payload), page.record_type, page.intact) == (7, b"Wikipedia", "response", True)


def test_a_long_document_is_mixed_whole(spark):
    text = " ".join(f"w{i}" for i in range(150_000))
    docs = spark.createDataFrame([(1, text, "a"), (2, "x y  z", "b")], "doc_id long, text string, source string")
    pieces = sorted((r for r in mixing.mix(docs).collect() if r.doc_id == 1), key=lambda r: r.first_word)
    first = [p for p in pieces if p.first_word == 0]
    assert len(pieces) > 2 and all(p.text.split() == text.split()[p.first_word:p.first_word + p.words] for p in pieces) and first
