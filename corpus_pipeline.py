"""Preparing a text corpus for training: from raw documents to sequences of token ids.

Each stage takes (spark, docs, data_dir) and returns a table. Its result is
written as Parquet and read again as the next stage's documents, so a stage can
be run again alone. ``run`` applies all of them to the documents of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberstar.llm import mixing, near_duplicates, packing, passages, tokens, toxicity
from memberstar.sources.scratch import write_scratch
from memberstar.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out toxic documents, as the folder's labels teach."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return toxicity.remove_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.remove_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages that an earlier document has too."""
    kept = passages.remove_passages(docs, passages.repeated_passages(docs))
    return kept.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of the words."""
    return mixing.take_copies(mixing.mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 1024 token ids, with the documents in each."""
    return packing.join_sequences(packing.pack_documents(docs, tokens.default_tokenizer_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of all documents in ``data_dir``."""
    table = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        table = write_scratch(stage(spark, table, data_dir), name.replace(" ", "-"))
    return table
