"""Proofs and digests against a plain tree, on made-up documents with odd ones among them."""

from hashlib import sha256

import pytest

from memberstar.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tops(nodes):
    """The top digest, and per node the digests left and right of the way to it."""
    ways = [[] for _ in nodes]
    of = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for k in range(len(run)):
                for i in of[at + k]:
                    ways[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
        of = [sum(of[at : at + 16], []) for at in range(0, len(nodes), 16)]
        nodes = [h(*nodes[at : at + 16]) for at in range(0, len(nodes), 16)]
    return nodes[0], ways


def rows_of(n_sources):
    rows = [(i * 7 % 1009, f"s{i % n_sources}" if i % 3 else "hot", "en", i, f"text {i} é") for i in range(600)]
    return [*rows, (None, None, None, None, None), (5000, None, "de", 3, ""), (5001, "alone", None, 1, "A"), rows[0]]


@pytest.mark.parametrize("rows", [rows_of(40), rows_of(3), [(1, "a", "en", 1, "x")], [(i, "a", None, None, None) for i in range(17)]])
def test_proofs_equal_a_plain_tree(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, source string, lang string, n_chars bigint, text string, digest string, place int")
    leaves = docs.repartition(5).select("doc_id", "source", "digest", "place", manifest.leaf_digest().alias("leaf"))
    built = manifest.build_manifest(leaves)
    trees = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        trees.setdefault(r[1], []).append(leaf(r))
    below = {s: tops(nodes) for s, nodes in trees.items()}
    root, ways = tops([top for top, _ in below.values()])
    expected = sorted((d, below[s][0], tuple(below[s][1][i] + ways[k])) for k, s in enumerate(trees) for i, d in enumerate(trees[s]))
    proved = manifest.prove(built, built.leaves).withColumn("root", manifest.folded(manifest.F.col("leaf"), manifest.F.col("proof")))
    got = proved.collect()
    assert built.root == root and {r.root for r in got} == {root}
    assert sorted((r.leaf, r.subroot, tuple((p.left, p.right) for p in r.proof)) for r in got) == expected
    some = manifest.prove(built, built.leaves.filter("doc_id < 20"))
    assert some.count() == sum(r[0] is not None and r[0] < 20 for r in rows) and some.columns == [*leaves.columns, "subroot", "proof"]
    other = proved.select(manifest.folded(manifest.F.lit(h("other")), manifest.F.col("proof")).alias("r")).distinct().collect()
    assert root not in {r.r for r in other} and leaf(rows[0]) in {r.leaf for r in got}


def test_no_documents(spark):
    leaves = spark.createDataFrame([], "doc_id bigint, source string, leaf string")
    built = manifest.build_manifest(leaves)
    assert built.root is None and manifest.prove(built, built.leaves).count() == 0
