"""The word model against plain counts, on made-up texts with odd ones among them."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from memberstar.llm import word_model

TEXTS = ["the cat sat on the mat", "The cat ate  the fish\n", None, "", " \t", "a cat", "x" * 5000, "été été   #", "the cat sat on the mat"]
TEXTS += [" ".join(random.Random(i).choices(["the", "cat", "sat", "mat", f"rare{i % 40}", "dog"], k=30)) for i in range(200)]


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("most_words", [1_000_000, 8])
def test_scores_equal_plain_counts(spark, most_words):
    train = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").repartition(3)
    asked = {**dict(enumerate(TEXTS)), 900: "unseen words only", 901: "the cat unseen"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in asked.items()], "doc_id bigint, text string, word string").repartition(4)
    trained = word_model.train_word_model(train, most_words=most_words)
    assert trained.model.complete == (most_words > 8) and len(trained.model.words) <= most_words + 1
    counts = Counter(w for t in TEXTS for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in word_model.score_texts(docs, trained).collect()}
    assert len(got) == len(asked)
    for i, text in asked.items():
        words = tokens(text)
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(w in counts for w in words))
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), abs=1e-9)
        assert got[i].score < 0
    usual = [i for i in range(9, len(TEXTS))]
    assert sum(got[i].score for i in usual) > sum(got[i].base_score for i in usual)


def test_model_probabilities_equal_the_formula(spark):
    trained = word_model.train_word_model(spark.createDataFrame([(t,) for t in TEXTS], "text string"))

    def low(n):  # seen once counts as unseen; the four highest bits stay
        cut = max(0, n.bit_length() - 4)
        return 0 if n < 2 else n >> cut << cut

    alone, pairs = Counter(), Counter()
    for t in TEXTS:
        words = ["start", *tokens(t)]
        alone.update(words[1:])
        pairs.update(zip(words, words[1:]))
    n, v = sum(alone.values()), len(alone)
    rest = n - sum(map(low, alone.values())) + 1
    text, expected, before = "the cat sat unseen mat", 0.0, "start"
    for w in tokens(text):
        p = (low(alone[w]) + rest / (v + 1)) / (n + 1)
        c = alone[None] if before == "start" else alone[before]
        if c:
            p = (low(pairs[before, w]) + (c - sum(low(k) for (h, _), k in pairs.items() if h == before) + 1) * p) / (c + 1)
        expected, before = expected + math.log10(p), w
    got = word_model.score_texts(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), trained).first()
    assert got.score == pytest.approx(expected, abs=1e-9)


def test_filter_returns_rounded_counts():
    keys = np.unique(np.random.default_rng(5).integers(0, 2**63, 40_000).astype(np.uint64))
    levels = np.random.default_rng(6).integers(1, 4, len(keys) // 2)
    segments = np.zeros((word_model.SEGMENTS, 1024), np.uint64)
    for s in range(word_model.SEGMENTS):
        own = keys[::2][: len(levels)] % np.uint64(word_model.SEGMENTS) == s
        segments[s] = word_model.segment_bits(keys[::2][: len(levels)][own], levels[own], 1024)
    model = word_model.WordModel(0, 0, 0.0, keys[:0], keys[:0], keys[:0], True, segments)
    found, others = model.probe(keys[::2][: len(levels)]), model.probe(keys[1::2])
    assert (found >= levels + 1).all() and (found == levels + 1).mean() > 0.95 and (others == 0).mean() > 0.95


def test_a_small_filter_keeps_the_most_frequent(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id bigint, text string")
    small, whole = (word_model.train_word_model(docs, most_filter_bytes=b).model for b in (2000, 1 << 20))
    assert small.rest > whole.rest and word_model.count_of_level(np.arange(20)).tolist()[:16] == [0, *range(2, 17)]
    the = word_model.mix(np.array([3], np.uint64))  # a word that was never seen
    assert whole.probe(word_model.pair_keys(word_model.ANY, the)).tolist() == [0]


def test_no_training_texts(spark):
    trained = word_model.train_word_model(spark.createDataFrame([], "doc_id bigint, text string"))
    got = word_model.score_texts(spark.createDataFrame([(1, "a b"), (None, None)], "doc_id bigint, text string"), trained).collect()
    assert {(r.n_tokens, r.n_known, r.score) for r in got} == {(3, 0, 0.0), (1, 0, 0.0)}
