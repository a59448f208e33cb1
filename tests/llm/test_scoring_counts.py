"""Token counts and the word-frequency score against a plain version, on made-up documents."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablesmith.llm import scoring


@pytest.mark.parametrize("batch_bytes", [500, 1 << 25])
def test_word_scores_equal_a_plain_count(spark, monkeypatch, batch_bytes):
    monkeypatch.setattr(scoring, "BATCH_BYTES", batch_bytes)
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["Common", "common", f"w{rng.randrange(60)}", f"rare{i}"]) for _ in range(rng.randrange(0, 40))) for i in range(120)]
    docs = [(i, t, i % 4 == 0) for i, t in enumerate([*texts, None, "", "only\there"])]
    tokens = {i: (t or "").lower().split() + ["\n"] for i, t, _ in docs}
    trained = Counter(w for i, _, held in docs if not held for w in tokens[i])
    n, v = sum(trained.values()), len(trained)
    found = scoring.score_with_frequencies(spark.createDataFrame(docs, "doc_id long, text string, held boolean"), F.col("held")).collect()
    assert len(found) == len(docs)
    for r in found:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(trained[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((trained[w] + 1) / (n + v + 1)) for w in own))
