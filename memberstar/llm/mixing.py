"""Mixing sources to target weights by repeating documents.

Each source gets a share of the words to take, by its weight, but never more
than a multiple of what it holds. A source's repetition rate is its target over
its size: every document is taken floor(rate) times, and once more with the
remaining fraction as probability, decided by a hash of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberstar.sources.scratch import write_scratch
from memberstar.sources.tables import table_path

# A word is a run of anything but white space of the ASCII range.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2.0
SEED = 7
# Sources up to this number are broadcast with their targets (about 100 bytes each).
BROADCAST_SOURCES = 500_000


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS
) -> DataFrame:
    """Per source, its ``source_size`` and the words to take from it, its ``target``.

    ``sizes`` has source and size, one row a document. Sources in code-point
    order, null last, get the weights in turn. Together the targets are ``share``
    of all sizes; none is above ``most`` times its source's size, and what is cut
    off goes to the other sources by weight.

    With the sources in order of cap over weight, those that reach their cap come
    first. The level of the others, target over weight, is what is left after the
    capped ones over the weight left; taken before each source in turn, it is
    largest at the first source that keeps below its cap.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # from here on there is one row a source
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = per_source.select(
        "source", "source_size",
        F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights)).alias("weight"),
        (F.col("source_size") * F.lit(float(most))).alias("cap"),
    )
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / weight_left)
    return levels.select(
        "source", "source_size",
        F.least("cap", F.col("weight") * F.max("level").over(everything)).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Every document with ``mix``: a struct of size, source_size, target and the ``copies`` to take.

    All columns of ``docs`` are kept, but one named ``mix`` is replaced. The decision depends on the seed, the
    document's id and its text alone, so a rerun agrees and equal rows are taken
    alike. Documents without words have size 0; a source of size 0 has target 0
    and none of its documents is taken. An empty table gives no rows.
    """
    sized = docs.withColumn("_mix_size", word_count(F.col("text")))
    targets = write_scratch(source_targets(sized.select("source", F.col("_mix_size").alias("size")), weights, share, most),
                            "source-targets").withColumnRenamed("source", "_mix_source")
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # 53 bits of the hash give a number from 0 up to 1
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    copies = (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")
    picked = sized.withColumn("_mix_doc", F.struct(*[sized[c] for c in docs.columns if c != "mix"])).select(
        "_mix_doc", "_mix_size", F.col("source").alias("_mix_own"), F.col("doc_id"), F.col("text")
    ).join(targets, F.col("_mix_own").eqNullSafe(F.col("_mix_source")))
    mix = F.struct(F.col("_mix_size").alias("size"), "source_size", "target", copies.alias("copies")).alias("mix")
    return picked.select("_mix_doc.*", mix)


def take_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns."""
    repeated = mixed.filter("mix.copies > 0").withColumn("mix", F.explode(F.sequence(F.lit(1), F.col("mix.copies"))))
    return repeated.drop("mix")


def document_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its words, its source's words and target, and the words that the mix takes of it."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "source", "text")
    return mix_sources(docs).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    )
