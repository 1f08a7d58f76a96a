"""Nearest vectors against brute force, and URL rules against a plain matcher. All rows are made up."""

import numpy as np
import pytest

from memberstar.llm import neighbours, url_rules


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(size=8).astype("f4").tolist() for i in range(300)}
    vectors |= {i: vectors[5] for i in range(300, 360)}  # ties
    odd = [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [1.0, None] * 4), (404, [1.0, 2.0]), (405, [float("inf")] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<float>").repartition(4)
    got = {}
    for r in neighbours.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 360, 20):
        scores = [(-float(np.einsum("i,i->", np.array(v), np.array(vectors[q]))), i) for i, v in vectors.items() if i != q]
        assert got[q] == [i for _, i in sorted((round(s, 12), i) for s, i in scores)[:7]]
    assert set(got) == set(range(0, 360, 20))
    assert neighbours.nearest_neighbours(table, table.limit(0)).count() == 0


@pytest.mark.parametrize("n_queries, n_vectors", [(50_000, 1_000_000), (1_000_000, 1_000_000)])
def test_copies_grow_with_the_root_of_the_tasks(n_queries, n_vectors):
    def copied(tasks):
        query_groups, groups = neighbours.tile_groups(tasks, n_queries, n_vectors)
        assert query_groups * groups >= tasks
        return n_queries * groups + n_vectors * query_groups

    assert copied(10_000) <= 1.1 * 10 * copied(100)


def test_many_groups_find_the_same(spark, monkeypatch):
    rng = np.random.default_rng(8)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(900, 6)))], "vec_id bigint, embedding array<float>")
    one = neighbours.nearest_neighbours(table, table, k=3).collect()
    monkeypatch.setattr(neighbours, "BLOCK", 50)
    monkeypatch.setattr(neighbours, "HELD_BLOCKS", 2)
    assert min(neighbours.tile_groups(16, 900, 900)) > 1
    assert sorted(neighbours.nearest_neighbours(table, table, k=3).collect()) == sorted(one) and len(one) == 2700


def test_longest_rule_decides(spark):
    urls = [None, "", "no scheme", "http://A.Example.ORG/es/x?y#z", "https://example.org/en/123", "https://example.org/en/2",
            "http://myexample.org/es/", "http://x.com/de/1", "http://x.com/fr/", "http://com/fr/", "http://x.net/", "http://a.org",
            "http://a.org/es/" + "a/" * 5000, "x://b.org/\nes/", "http://x.com/de/1"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    rules = spark.createDataFrame([*url_rules.SITE_RULES, (None, "/", "block")], url_rules.RULE_SCHEMA)
    got = {r.page_id: r.judged for r in url_rules.judge_urls(pages, rules).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        head, mark, rest = (url or "").partition("://")
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)]) if mark else 0
        host, path = (rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]) if mark else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in url_rules.SITE_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert tuple(got[i]) == (host, path, rule, verdict), url
    assert url_rules.judge_urls(pages, rules.limit(0)).filter("judged.verdict = 'allow'").count() == len(urls)
