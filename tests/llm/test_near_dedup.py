"""Near-duplicate groups against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from tablesmith.llm import near_dedup

SCHEMA = "doc_id long, text string"


def shingles(text: str | None) -> frozenset:
    words = (text or "").split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def plain_groups(docs: list[tuple]) -> set[tuple]:
    sets = [shingles(t) for _, t in docs]
    group = list(range(len(docs)))
    for i, j in combinations(range(len(docs)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    smallest = defaultdict(lambda: 10**9)
    for (doc, _), g in zip(docs, group):
        smallest[g] = min(smallest[g], doc)
    return {(doc, len(s), smallest[g], doc == smallest[g]) for (doc, _), s, g in zip(docs, sets, group)}


def changed(rng: random.Random, words: list[str], times: int) -> list[str]:
    out = list(words)
    for i in rng.sample(range(len(words)), times):
        out[i] = f"c{rng.randrange(10**8)}"
    return out


@pytest.mark.parametrize("with_original", [True, False])
def test_copies_of_one_original_that_are_unlike_each_other(spark, monkeypatch, with_original):
    """With the original all copies are one group; without it nearly every copy is a group of its own."""
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", 40)
    rng = random.Random(with_original)
    base = [f"b{i}" for i in range(400)]
    docs = [(i, " ".join(changed(rng, base, 10))) for i in range(10, 130)] + [(500, " ".join(base))] * with_original
    chain = base[:200]
    for i in range(600, 612):  # a chain in which only neighbours are alike
        chain = changed(rng, chain, 4)
        docs.append((i, " ".join(chain)))
    found = near_dedup.near_duplicates(spark.createDataFrame(docs, SCHEMA).repartition(5))
    assert set(map(tuple, found.collect())) == plain_groups(docs)


def test_rows_with_one_id_are_documents_of_their_own(spark):
    docs = [(5, "one two three four five six"), (5, "seven eight nine ten eleven"), (3, "SEVEN eight nine ten eleven"), (5, None), (7, "")]
    found = sorted(map(tuple, near_dedup.near_duplicates(spark.createDataFrame(docs, SCHEMA)).collect()))
    assert found == [(3, 1, 3, True), (5, 0, 5, True), (5, 1, 3, False), (5, 2, 5, True), (7, 0, 7, True)]
