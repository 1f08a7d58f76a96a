"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles. For many hash functions its smallest
hash is found; documents that agree in all minima of a band are candidates. Only
the low bits of the minima are kept, packed into a few numbers, and the share of
equal ones, corrected for chance agreement, estimates the similarity. Pairs that
come near the threshold are confirmed on their full sets.

Groups of copies stay cheap: texts with the same set count once, and in a band
every member first meets one document of its group. Only members of groups that
are then still not linked are compared with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberstar.operators.components import connected_components
from memberstar.llm.hashing import LOWER, mix, span_hashes, word_spans
from memberstar.llm.worker_memory import returns_memory
from memberstar.sources.scratch import write_scratch
from memberstar.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
HASHES = 128
BANDS, BAND_ROWS = 25, 5  # at 80 percent similarity one pair in 20,000 agrees in no band
LOW_BITS = 4
# The estimate of a pair at the threshold is off by 0.035 as standard deviation; candidates may be five times as far below.
ESTIMATE_SLACK = 0.175
AT_ONCE = 4096  # shingles hashed at a time
BROADCAST_IDS = 1_000_000
BLOCK_SHINGLES = 500_000

_random = np.random.default_rng(5)
FACTORS = _random.integers(0, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
POSITION_FACTORS = np.random.default_rng(6).integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of ``words`` words, A-Z lower-cased.

    A text with fewer words is one shingle; a null text or one without words has none.
    """
    data = np.frombuffer((text or "").encode().translate(LOWER), np.uint8)
    starts, ends = word_spans(data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    hashes = span_hashes(data, starts, ends)
    size = min(words, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        total += mix(hashes[i : i + len(total)] * POSITION_FACTORS[i])
    return np.unique(mix(total))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles."""
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(hashes), AT_ONCE):
        part = (FACTORS[:, None] * hashes[None, at : at + AT_ONCE]) >> np.uint64(32)
        least = np.minimum(least, part.min(1).astype(np.uint32))
    return least


def pack_low_bits(least: np.ndarray) -> np.ndarray:
    """The low ``LOW_BITS`` bits of all minima, packed into 64-bit numbers."""
    per = 64 // LOW_BITS
    low = (least & np.uint32((1 << LOW_BITS) - 1)).astype(np.uint64).reshape(-1, per)
    return (low << (np.arange(per, dtype=np.uint64) * np.uint64(LOW_BITS))).sum(1, dtype=np.uint64).view(np.int64)


def estimated_similarity(a: Column, b: Column) -> Column:
    """The similarity of two packed signatures: equal minima by bit counts, less those equal by chance."""
    ones = sum(1 << i for i in range(0, 64, LOW_BITS))
    ones -= 1 << 64 if ones >= 1 << 63 else 0

    def different(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        any_bit = bits
        for i in range(1, LOW_BITS):
            any_bit = any_bit.bitwiseOR(F.shiftrightunsigned(bits, i))
        return F.bit_count(any_bit.bitwiseAND(F.lit(ones)))

    unequal = F.aggregate(F.zip_with(a, b, different), F.lit(0), lambda n, x: n + x)
    chance = 1 / (1 << LOW_BITS)
    return (1 - unequal / HASHES - chance) / (1 - chance)


FINGERPRINT_SCHEMA = "doc_id bigint, n_shingles bigint, content binary, signature array<bigint>, bands array<bigint>"


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document the size and a digest of its shingle set, its packed signature and the key of each band."""

    @returns_memory
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, contents, signatures, bands = [], [], [], []
            for text in batch.column(1).to_pylist():
                found = shingles(text, words)
                least = minima(found)
                keys = np.arange(BANDS, dtype=np.uint64)
                for column in least[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).T:
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
                sizes.append(len(found))
                contents.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                signatures.append(pack_low_bits(least))
                bands.append(keys.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()),
                 pa.array(signatures, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "content", "signature", "bands"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(read, FINGERPRINT_SCHEMA)


def _only(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The documents named in ``ids`` (with ``left_anti`` the others); the ids are broadcast when they are few."""
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", how)


def confirm_links(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar enough."""
    ids = write_scratch(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-ids")
    texts = write_scratch(_only(docs.select("doc_id", "text"), ids).dropDuplicates(["doc_id"]), "candidate-texts")
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))

    @returns_memory
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_text, known = None, np.zeros(0, np.uint64)
        for batch in batches:
            linked = []
            for text_a, text_b in zip(batch.column(2), batch.column(3)):
                text_a = text_a.as_py()
                if text_a != known_text:
                    known_text, known = text_a, shingles(text_a, words)
                other = shingles(text_b.as_py(), words)
                common = len(known) + len(other) - len(np.union1d(known, other))
                linked.append(100 * common >= percent * (len(known) + len(other) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    joined = pairs.select("a", "b").join(first, "a").join(second, "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint")


def links_across_groups(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between documents of one band that belong to different groups ``g`` so far.

    ``members`` has band, doc_id and g. A band's documents are compared with each
    other on their full sets, but those of its largest group only with the rest,
    and no link is looked for between groups that a link has joined already. A band
    with many shingles is split into blocks, and every pair of blocks is a task.
    """
    ids = write_scratch(members.select("doc_id").distinct(), "open-ids")

    @returns_memory
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t, words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x.tobytes() for x in found], pa.binary()), pa.array([len(x) for x in found], pa.int64())],
                names=["doc_id", "shingles", "n"],
            )

    texts = _only(docs.select(F.col("doc_id").cast("bigint"), "text"), ids).dropDuplicates(["doc_id"])
    sets = write_scratch(texts.mapInArrow(read, "doc_id bigint, shingles binary, n bigint"), "open-sets")
    sized = members.join(sets.select("doc_id", "n"), "doc_id")
    blocks = sized.groupBy("band").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = members.join(write_scratch(blocks, "band-blocks"), "band").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    # a block meets itself and every other one: its rows go to the tasks (low, high) that name it
    tasks = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, "block").alias("low"), F.greatest(i, "block").alias("high"))
    )
    spread = placed.select("band", "doc_id", "g", F.explode(tasks).alias("task")).join(sets.select("doc_id", "shingles"), "doc_id")

    def link(rows: pa.Table) -> pa.Table:
        a, b = _links_in_block(
            rows.column("doc_id").to_numpy(), rows.column("g").to_numpy(),
            [np.frombuffer(x, np.uint64) for x in rows.column("shingles").to_pylist()], percent,
        )
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return spread.groupBy("band", "task").applyInArrow(link, "a bigint, b bigint").distinct()


def _links_in_block(ids: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[list[int], list[int]]:
    """Links between documents of different groups, enough to join all groups that have one."""
    _, group, members = np.unique(groups, return_inverse=True, return_counts=True)
    sizes = np.array([len(s) for s in sets])
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    edges = np.concatenate([[0], np.cumsum(sizes)])
    seen = np.zeros(numbers.max() + 1, np.int32)
    a, b = [], []
    for i in np.flatnonzero(group != members.argmax()):
        own = numbers[edges[i] : edges[i + 1]]
        seen[own] = 1
        common = np.add.reduceat(seen[numbers], edges[:-1])
        seen[own] = 0
        near = (100 * common >= percent * (sizes[i] + sizes - common)) & (group != group[i])
        for g in np.unique(group[near]):
            j = int(np.flatnonzero(near & (group == g))[0])
            a.append(int(ids[i]))
            b.append(int(ids[j]))
        group[np.isin(group, group[near])] = group[i]
    return a, b


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Per document doc_id, n_shingles and ``component_id``, the smallest doc_id it is linked to over any number of links.

    Two documents are linked when their common shingles are at least ``percent``
    of all shingles of both. Null texts and those without words are linked with
    nothing and are their own component. Rows that repeat a doc_id count as one
    document when their texts agree; rows with a null doc_id have no component.

    What is counted per set or band is written before rows are joined with it, so
    that the join can split a set or band that very many documents have.
    """
    prints = write_scratch(fingerprints(docs, words), "fingerprints")
    sets = prints.filter("doc_id IS NOT NULL AND content IS NOT NULL")
    first = write_scratch(sets.groupBy("content").agg(F.min("doc_id").alias("first_id")), "first-of-sets")
    # one row for each different set from here on
    different = write_scratch(
        sets.join(first.withColumnRenamed("first_id", "doc_id"), ["doc_id", "content"])
        .dropDuplicates(["doc_id"]).select("doc_id", "signature", "bands"),
        "different-sets",
    )
    banded = different.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).filter("a < last")
    members = write_scratch(banded.join(write_scratch(shared.select("band", "a"), "shared-bands"), "band"), "band-members")

    left = different.select(F.col("doc_id").alias("a"), F.col("signature").alias("signature_a"))
    right = different.select(F.col("doc_id").alias("b"), F.col("signature").alias("signature_b"))
    least = percent / 100 - ESTIMATE_SLACK

    def likely(pairs: DataFrame) -> DataFrame:
        near = pairs.join(left, "a").join(right, "b").filter(estimated_similarity(F.col("signature_a"), F.col("signature_b")) >= least)
        return write_scratch(near.select("a", "b"), "likely-pairs")

    met = likely(members.filter("doc_id != a").select("a", F.col("doc_id").alias("b")).distinct())
    links = write_scratch(confirm_links(docs, met, words, percent), "confirmed-links")
    groups = connected_components(links)

    # bands whose members are not all in one group yet
    grouped = members.join(groups, members.doc_id == groups.id, "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("g")
    )
    mixed = grouped.groupBy("band").agg(F.min("g").alias("low"), F.max("g").alias("high")).filter("low < high").select("band")
    mixed = write_scratch(mixed, "mixed-bands")
    more = links_across_groups(docs, write_scratch(grouped.join(mixed, "band"), "open-bands"), words, percent)
    groups = connected_components(links.union(more))

    roots = write_scratch(
        first.join(groups, first.first_id == groups.id, "left").select("content", F.coalesce("component", "first_id").alias("root")),
        "set-components",
    )
    return prints.join(roots, "content", "left").select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def remove_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with only the document of smallest doc_id of each group; all its columns are kept."""
    groups = near_duplicate_groups(docs, words, percent)
    others = write_scratch(groups.filter("doc_id != component_id").select("doc_id").distinct(), "near-copies")
    return _only(docs, others, "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies by shingles of four words, and whether it is the one to keep."""
    groups = near_duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")), words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
