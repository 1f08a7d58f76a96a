"""Code lengths against a plain context tree, on made-up texts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from memberstar.llm import language

TEXTS = {"aa": ["the cat and the hat", "The dog, the fog", "é", ""], "bb": ["der hund und das haus", "das  haus 12 ist da!"]}


def symbols(text):
    return [language.SPACE] * language.LONGEST + [int(language.SYMBOL_OF[b]) for b in text.encode()]


def plain_bits(texts, text):
    """The bits of ``text`` in the tree of ``texts``."""
    seen = Counter()
    for t in texts:
        s = symbols(t)
        seen.update(tuple(s[i - k : i + 1]) for i in range(language.LONGEST, len(s)) for k in range(language.LONGEST + 1))
    seen = {c: n for c, n in seen.items() if len(c) < 3 or n >= language.SEEN_AGAIN}
    followed = {}
    for c, n in seen.items():
        followed.setdefault(c[:-1], []).append(n)
    total, s = 0.0, symbols(text)
    for i in range(language.LONGEST, len(s)):
        for k in range(language.LONGEST, -1, -1):
            code = tuple(s[i - k : i + 1])
            counts = followed.get(code[:-1])
            if code in seen:
                total += math.log2((sum(counts) + len(counts)) / seen[code])
                break
            if counts:
                total += math.log2((sum(counts) + len(counts)) / len(counts))
        else:
            total += math.log2(language.SYMBOLS)
    return total


@pytest.mark.parametrize("chunk", [1 << 20, 7])
def test_code_lengths_equal_a_plain_tree(spark, monkeypatch, chunk):
    rows = [(i, t, name) for name, texts in TEXTS.items() for i, t in enumerate(texts)]
    names, trees = language.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    monkeypatch.setattr(language, "CHUNK", chunk)
    asked = ["the haus", "x", "", "a你b", "und the das cat, 7"]
    raw, starts = language._bytes_of(pa.array(asked))
    bits = np.concatenate([trees.bits(codes) for _, codes in language._contexts(raw, starts)])
    for i, text in enumerate(asked):
        got = bits[starts[i] : starts[i + 1]].sum(0)
        assert got == pytest.approx([plain_bits(TEXTS[n], text) for n in names], rel=1e-5)


def test_trees_keep_to_their_bound(spark):
    rows = [(i, t * 3, name) for name, texts in TEXTS.items() for i, t in enumerate(texts)]
    _, trees = language.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), most_costs=60)
    assert sum(level.costs.size for level in trees.levels[2:]) <= 60
