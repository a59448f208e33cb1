"""Conversation tries, sequence packing and spelling groups against brute-force versions on rows built for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tablesmith.llm import conversation_trie, packing, spelling

TURNS = "conv_id long, turn int, role string, text string"


# --- conversation tries -----------------------------------------------------------------------------

def plain_trie(conversations: dict[int, tuple]) -> list[tuple]:
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv, turns in conversations.items():
        ends[turns].append(conv)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    leaves, saved = Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
                   sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, m in members.items())


@pytest.mark.parametrize("component", [1, 50, 4096])
def test_trie_equals_a_plain_one_whatever_the_component_size(spark, monkeypatch, component):
    """Made-up turns: many shared beginnings, one very long conversation, copies, and conversations without turns."""
    rng = random.Random(component)
    says = [("user", "hi"), ("assistant", "héllo"), ("", ""), ("user", "tell me more " * 3)]
    conversations = {i: tuple(rng.choice(says[:2 + i % 3]) for _ in range(rng.randrange(1, 7))) for i in range(150)}
    conversations[400] = tuple(rng.choice(says) for _ in range(700))
    conversations[401] = conversations[400][:690] + (("user", "other"),)
    turns = [(c, None if k == 0 else k, role or None, text or None) for c, t in conversations.items() for k, (role, text) in enumerate(t)]
    rng.shuffle(turns)
    conversations |= {500: (), 501: ()}
    monkeypatch.setattr(conversation_trie, "COMPONENT", component)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie.trie_report(spark.createDataFrame(turns, TURNS).repartition(7), ids)
    assert sorted(map(tuple, found.collect())) == plain_trie(conversations)


def test_tries_of_nothing_and_of_turnless_conversations(spark):
    none, ids = spark.createDataFrame([], TURNS), spark.createDataFrame([(3,), (1,)], "conv_id long")
    assert conversation_trie.trie_report(none).collect() == []
    assert [tuple(r) for r in conversation_trie.trie_report(none, ids).collect()] == [(1, 0, None, 2, 0, 1, 0, sha256(b"1,3").hexdigest())]


def test_centroid_totals_equal_a_bottom_up_sum():
    rng = random.Random(2)
    for shape in range(60):
        size = rng.randrange(1, 80)
        parent = [-1 if v == 0 or rng.random() < 0.05 else (v - 1 if shape % 3 == 0 else rng.randrange(0 if shape % 3 == 1 else v // 2, v))
                  for v in range(size)]
        values = [(rng.randrange(3), rng.randrange(9)) for _ in range(size)]
        want = [list(v) for v in values]
        for v in reversed(range(size)):
            if parent[v] >= 0:
                want[parent[v]][0] += want[v][0]
                want[parent[v]][1] += want[v][1]
        assert conversation_trie.centroid_totals(parent, values) == [tuple(w) for w in want]


# --- packing ------------------------------------------------------------------------------------------

def check_packing(pieces, texts, window):
    """Every document comes back whole, and every sequence is full or as long as a power of two."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert set(documents) == set(texts)
    for doc, own in documents.items():
        own.sort(key=lambda p: p.start)
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        ids = np.frombuffer(b"".join(p.ids for p in own), "<i4").tolist()
        assert ids == tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [packing.END_ID]
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        total = sum(p.length for p in own)
        assert total == window or total < window and total & (total - 1) == 0
    return len(pieces) - len(documents)


def test_packing_is_an_exact_round_trip(spark):
    # Made-up texts around what the word table must not change: case, punctuation runs, special tokens, other white space.
    odd = ["", None, " ", "It's we'RE I'M don't.", "a.,b ... (c)!? d;e", "<|endoftext|> <|ENDOFTEXT|>. x<|startoftext|>y", "Äpfel STRASSEß İI",
           "é ́x a b c\x85d\x1ce", "你好, กำ. 12,345.67", "x" * 5000, "\U0001f600!! \n\n\ttabs\r\n", "B. C) ΣΣ."]
    rng = random.Random(3)
    words = ["alpha", "Beta,", "gamma.", "delta!", "épsilon"]
    texts = dict(enumerate(odd + [" ".join(rng.choices(words, k=rng.randrange(1, 400))) for _ in range(300)]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    for window, block in ((2048, 1 << 23), (256, 3000)):
        check_packing(packing.pack(docs, window=window, block_ids=block).collect(), texts, window)
    assert packing.pack(docs.limit(0)).collect() == []


def test_few_documents_are_cut_when_lengths_can_be_combined():
    rng = random.Random(4)
    pieces = [(rng.randrange(1, 2048), i, 0) for i in range(6000)]
    full, rest = packing.pack_pieces(pieces)
    assert all(sum(p[0] for p in s) == 2048 for s in full) and sum(p[0] for p in rest) < 2048
    # Filling sequences in the order of the documents would cut one at the end of nearly every sequence.
    assert sum(map(len, full)) + len(rest) - len(pieces) < 0.3 * len(full)


# --- spelling -------------------------------------------------------------------------------------------

def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_near_words_equal_a_comparison_of_all_pairs(spark):
    """Words over two and three letters, where bigrams repeat and overlap as much as they can."""
    rng = random.Random(5)
    words = {"".join(rng.choices("ab" if i % 2 else "aéb", k=rng.randrange(5, 10))) for i in range(500)} | {"a" * k for k in range(5, 12)}
    near = spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string"))
    assert set(map(tuple, near.collect())) == {(a, b) for a in words for b in words if one_edit(a, b)}
    assert near.count() == near.distinct().count()


def test_forms_are_followed_to_their_root(spark):
    counts = {"colour": 100, "color": 100, "colur": 40, "coluû": 20, "coluru": 9, "zebra": 3, "zebrb": 6, "zebrc": 6, "alone": 5}
    rows = {r.word: r for r in spelling.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert {w: (r.form, r.root, r.n_near, r.form_n) for w, r in rows.items()} == {
        "colour": (None, "colour", 2, None), "color": (None, "color", 2, None), "colur": ("color", "color", 4, 100), "coluû": ("colur", "color", 1, 40),
        "coluru": ("colur", "color", 1, 40), "zebra": ("zebrb", "zebrb", 2, 6), "zebrb": (None, "zebrb", 2, None), "zebrc": (None, "zebrc", 2, None),
        "alone": (None, "alone", 0, None)}
    assert spelling.spelling_forms(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_are_counted_over_all_texts(spark):
    docs = spark.createDataFrame([("École ecole1ECOLE naïve",), ("ecole Naïve_naÏve ÉCOLE",), (None,), ("naïve œuvre",)], "text string")
    assert dict(map(tuple, spelling.word_counts(docs).collect())) == {"ecole": 3, "naïve": 3}
