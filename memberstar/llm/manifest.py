"""A content-addressed manifest of a dataset, with a proof for every document.

Documents are the leaves of one tree a source, in order of doc_id, and the tops
of these trees are the leaves of another. Each node is named by the digest of its
children's digests, 16 at most, and stored as a record from that digest to its
children. Who knows the top digest can check any document with its proof alone.

A proof is found by descent from the top: a document's place written in base 16
says which child to follow, and the digests of the other children are collected.
Documents that share the first digits share that part of the way, so each record
is visited once however many proofs are asked for. Read in reverse, the collected
parts lead from the document to the top.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberstar.operators.keys import assign_dense_keys
from memberstar.sources.scratch import write_scratch
from memberstar.sources.tables import table_path

CHILDREN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(*parts: Column | str) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts in a row; digests among them count as text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def field_text(value: Column) -> Column:
    """A value with its length in front, so that no two rows have the same text; null is a dash."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(**changed: Column) -> Column:
    """The digest of a document's fields, with other values for some of them."""
    return digest(*(field_text(changed.get(name, F.col(name))) for name in FIELDS))


@dataclass(frozen=True)
class Manifest:
    """``leaves`` are the documents with tree, place and size of their tree; ``trees`` has each tree's top digest and place.

    ``records`` maps digests to children. ``root`` is None if there are no documents.
    """

    root: str | None
    leaves: DataFrame
    trees: DataFrame
    records: DataFrame


def tree_height(size: int) -> int:
    height = 0
    while size > 1:
        size, height = -(-size // CHILDREN), height + 1
    return height


def _grow(nodes: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """Records of all levels above ``nodes`` (tree, place, size, digest), and the tops (tree, digest).

    A level has a sixteenth of the nodes below it, and is written once.
    """
    levels, tops = [], nodes.filter("size = 1").select("tree", "digest")
    for _ in range(height):
        in_order = F.array_sort(F.collect_list(F.struct("place", "digest")))
        level = nodes.filter("size > 1").groupBy("tree", F.expr(f"place div {CHILDREN}").alias("place"), "size").agg(in_order.alias("c"))
        level = level.select("tree", "place", F.expr(f"(size + {CHILDREN - 1}) div {CHILDREN}").alias("size"), F.col("c.digest").alias("children"))
        nodes = write_scratch(level.withColumn("digest", digest(F.array_join("children", ""))), "manifest-level")
        levels.append(nodes.select("digest", "children"))
        tops = tops.union(nodes.filter("size = 1").select("tree", "digest"))
    return levels, tops


def build_manifest(leaves: DataFrame) -> Manifest:
    """The manifest of ``leaves`` (source, doc_id, leaf); all their columns are kept.

    Sources are ordered by their bytes, null first, and documents by doc_id, null
    first; rows that repeat a doc_id follow their digests. A source with any share
    of the documents is sorted and grouped in as many tasks as there are rows for.
    """
    own = leaves.select(F.struct("*").alias("row"), F.col("source").alias("_source"), F.col("leaf").alias("digest"))
    at = write_scratch(assign_dense_keys(own, ["_source", "row.doc_id", "digest"], "at", start=0), "manifest-leaves")
    sources = at.groupBy("_source").agg(F.min("at").alias("tree"), F.count("*").alias("size"))
    trees = write_scratch(assign_dense_keys(sources, ["tree"], "tree_place", start=0), "manifest-sources")
    sizes = trees.agg(F.max("size").alias("largest"), F.count("*").alias("n")).first()
    if not sizes.n:
        return Manifest(None, leaves.withColumns({c: F.lit(0).cast("bigint") for c in ("_tree", "_place")}), trees, leaves.select("leaf", F.array("leaf")))
    of_source = trees.select(F.col("_source").alias("name"), "tree", "size")
    placed = at.join(of_source, F.equal_null("_source", "name")).withColumn("place", F.col("at") - F.col("tree"))
    below, tops = _grow(placed.select("tree", "place", "size", "digest"), tree_height(sizes.largest))
    tops = write_scratch(trees.join(tops, "tree").select("tree", "size", "tree_place", "digest"), "manifest-trees")
    above, top = _grow(tops.select(F.lit(0).alias("tree"), F.col("tree_place").alias("place"), F.lit(sizes.n).alias("size"), "digest"), tree_height(sizes.n))
    records = None
    for level in below + above:
        records = level if records is None else records.union(level)
    if records is None:
        records = tops.select("digest", F.array("digest").alias("children")).limit(0)
    kept = placed.select("row.*", F.col("tree").alias("_tree"), F.col("place").alias("_place"))
    return Manifest(top.first().digest, kept, tops, records.distinct())


def _height(size: Column, most: int) -> Column:
    return sum((F.when(size > CHILDREN**h, 1).otherwise(0) for h in range(most)), F.lit(0))


def _descend(nodes: DataFrame, records: DataFrame, height: int, lowest: int) -> DataFrame:
    """Follow every child from nodes (tree, place, height, digest, path) down to height ``lowest``.

    Each step adds the digests left and right of the child followed to ``path``.
    """
    for at in range(height, lowest, -1):
        found = nodes.join(records.withColumnRenamed("digest", "name"), (F.col("digest") == F.col("name")) & (F.col("height") == at), "left")
        own = F.array(F.struct(F.lit(0).cast("bigint").alias("digit"), F.col("digest"), F.col("path")))
        children = F.transform("children", lambda child, i: F.struct(
            i.cast("bigint").alias("digit"), child.alias("digest"), F.array_append("path", beside("children", i)).alias("path")))
        nodes = found.select("tree", F.col("place").alias("above"), "height", F.inline(F.coalesce(children, own))).select(
            "tree", F.when(F.col("height") == at, F.col("above") * CHILDREN + F.col("digit")).otherwise(F.col("above")).alias("place"),
            F.least("height", F.lit(at - 1)).alias("height"), "digest", "path")
    return nodes


def beside(children: str, i: Column) -> Column:
    """The digests left and right of child ``i``, each side as one text."""
    all_of = F.array_join(children, "")
    return F.struct(F.substring(all_of, F.lit(1), i * 64).alias("left"), F.substring(all_of, (i + 1) * 64 + 1, F.lit(64 * CHILDREN)).alias("right"))


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """``requests``, rows of the manifest's leaves, with subroot and ``proof``.

    A proof has one part for each node between the document and the top: the
    digests left and right of the way, each as one text. A document that is alone
    in the dataset has an empty proof.
    """
    sizes = manifest.trees.agg(F.max("size").alias("largest"), F.count("*").alias("n")).first()
    columns = [c for c in requests.columns if c not in ("_tree", "_place")]
    if not sizes.n:
        return requests.select(*columns, F.col("leaf").alias("subroot"), F.array(F.struct(F.lit("").alias("left"), F.lit("").alias("right"))).alias("proof"))
    empty = F.array().cast("array<struct<left:string,right:string>>")
    height, deepest = tree_height(sizes.n), tree_height(sizes.largest)
    top = manifest.trees.sparkSession.range(1).select(
        F.lit(0).alias("tree"), F.lit(0).cast("bigint").alias("place"), F.lit(height).alias("height"), F.lit(manifest.root).alias("digest"), empty.alias("path"))
    top = write_scratch(top, "manifest-top")  # joined on a constant, all records would be broadcast
    sources = _descend(top, manifest.records, height, 0).select(F.col("place").alias("tree_place"), "path")
    wanted = manifest.trees.join(requests.select(F.col("_tree").alias("tree")).distinct(), "tree", "left_semi").join(sources, "tree_place")
    starts = wanted.select("tree", F.lit(0).cast("bigint").alias("place"), _height(F.col("size"), deepest).alias("height"), "digest", "path")
    # the last step is taken with the request, so that only one row for 16 documents carries the way so far
    runs = _descend(starts, manifest.records, deepest, 1).join(
        manifest.records.withColumnRenamed("digest", "name"), (F.col("digest") == F.col("name")) & (F.col("height") == 1), "left")
    subroots = manifest.trees.select("tree", F.col("digest").alias("subroot"))
    runs = runs.join(subroots, "tree").select(F.col("tree").alias("run_tree"), F.col("place").alias("run"), "subroot", "children", "path")
    found = requests.join(runs, (F.col("_tree") == F.col("run_tree")) & (F.expr(f"_place div {CHILDREN}") == F.col("run")))
    last = F.when(F.col("children").isNotNull(), F.array(beside("children", (F.col("_place") % CHILDREN).cast("int")))).otherwise(empty)
    return found.select(*columns, "subroot", F.reverse(F.concat("path", last)).alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The top digest that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda at, part: digest(part["left"], at, part["right"]))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof checked against the top digest; in a fifth of the documents the text was changed on the way."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lowered = leaf_digest(text=F.translate("text", UPPER, LOWER))
    leaves = docs.select("doc_id", "source", leaf_digest().alias("leaf"), F.when(changed, lowered).alias("presented"))
    manifest = build_manifest(leaves)
    proved = prove(manifest, manifest.leaves)
    siblings = F.array_join(F.transform("proof", lambda part: F.concat(part["left"], part["right"])), "")
    root = F.lit(manifest.root)
    return proved.select(
        "doc_id", "leaf", "subroot", root.alias("root"), digest(siblings).alias("proof_sha256"),
        folded(F.coalesce("presented", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == root)
