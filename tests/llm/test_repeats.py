"""Removal of repeats against a plain version, through the registered jobs, on documents made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from tablesmith.llm import phrase_dedup, repeats, suffix_dedup


def gone(items, counts, window):
    """For each item, whether it lies in a window that occurs more than once."""
    out = [False] * len(items)
    for i in range(len(items) - window + 1):
        if counts[items[i:i + window]] > 1:
            out[i:i + window] = [True] * window
    return out


def windows(every, window):
    return Counter(items[i:i + window] for items in every for i in range(len(items) - window + 1))


@pytest.fixture(scope="module")
def texts():
    """A passage with varied surroundings in most documents, lines repeated within and across them, exact copies,
    passages at the limits of length, repeated rows, NULL and empty texts."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(3, 9)))
    run = lambda n: " ".join(word() for _ in range(n))
    passage, line, copy = run(130), run(12), run(300)
    made = [f"{run(draw.randint(0, 60))} {passage} {run(draw.randint(0, 60))}" for _ in range(60)]
    made += ["\n".join([line] * draw.randint(1, 60)) for _ in range(20)] + [copy] * 9 + [run(200) for _ in range(10)]
    exact = passage.encode()[:400].decode("utf-8", "ignore")
    made += [run(50) + exact + run(50), run(50) + exact[:-2] + run(50), " ".join(passage.split()[:35]), " ".join(passage.split()[:34]), None, "", " "]
    return [(i, t) for i, t in enumerate(made)] + [(3, made[3]), (3, made[4]), (None, copy)]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(texts, "doc_id long, text string").repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def test_copies_beyond_two_are_surplus(monkeypatch):
    copies = repeats.Copies()
    assert copies.surplus([b"a", b"b", b"a", b"a"]).tolist() == [False, False, False, True]
    assert copies.surplus([b"b", b"b", b"a"]).tolist() == [False, True, True]
    monkeypatch.setattr(repeats, "SEEN_BYTES", 1)
    assert copies.surplus([b"a"]).tolist() == [False]


def test_bytes(spark, folder, texts):
    every = [(t or "").encode() for _, t in texts]
    counts = windows(every, 400)
    want = []
    for (i, _), data in zip(texts, every):
        out = gone(data, counts, 400)
        kept = bytes(b for b, g in zip(data, out) if not g)
        want.append((i, len(data), sum(out), sum(b and not a for a, b in zip([False, *out], out)), hashlib.sha256(kept).hexdigest()))
    got = [tuple(r) for r in suffix_dedup.deduplicated_bytes(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_words(spark, folder, texts):
    every = [tuple(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t in texts]
    counts = windows(every, 35)
    want = []
    for (i, _), words in zip(texts, every):
        out = gone(words, counts, 35)
        kept = " ".join(w for w, g in zip(words, out) if not g)
        want.append((i, len(words), sum(out), hashlib.sha256(kept.encode()).hexdigest()))
    got = [tuple(r) for r in phrase_dedup.deduplicated_phrases(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
