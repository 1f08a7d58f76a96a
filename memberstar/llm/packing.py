"""Packing documents into training sequences: concatenate all token ids and cut.

Every document's ids stand one after the other in one long row of ids, which is
cut at every ``length``-th id. Two passes find a document's place in that row:
the first encodes the texts and notes each document's start within its
partition; the second adds the totals of the partitions before. Texts and ids
are never shuffled, and the only table that is gathered has one row a partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberstar.llm.tokens import default_tokenizer_file, encode_documents
from memberstar.sources.scratch import write_scratch
from memberstar.sources.tables import table_path

SEQUENCE_LENGTH = 1024
END_ID = 0


def with_global_start(tokens: DataFrame) -> DataFrame:
    """Add ``global_start``, the number of ids before each document over all partitions."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row a partition
    offsets = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_offset"))
    return (
        tokens.join(F.broadcast(offsets), "part")
        .withColumn("global_start", F.col("part_offset") + F.col("part_start"))
        .drop("part_offset")
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID
) -> DataFrame:
    """The pieces of all documents, cut so that each sequence holds ``length`` ids.

    One row for each piece: doc_id, start and length of the piece in its
    document, its ids (unsigned 32-bit little-endian), doc_tokens, sequence_id
    and the piece's offset in that sequence. A document that crosses a cut has a
    piece on either side. All sequences are full but the last.

    Null and empty texts hold the end id alone; repeated rows are packed as often
    as they occur, null ids too; no documents give no pieces. Columns other than
    doc_id and text are not read.
    """
    tokens = with_global_start(write_scratch(encode_documents(docs, tokenizer_file, end_id), "document-ids"))
    size, at = F.lit(length).cast("bigint"), F.col("global_start")
    end = at + F.col("n_tokens")

    def piece(sequence):
        first, after = F.greatest(at, sequence * size), F.least(end, (sequence + 1) * size)
        return F.struct(
            (first - at).alias("start"),
            (after - first).alias("length"),
            F.substring("ids", ((first - at) * 4 + 1).cast("int"), ((after - first) * 4).cast("int")).alias("ids"),
            sequence.alias("sequence_id"),
            (first - sequence * size).alias("offset"),
        )

    sequences = F.sequence(F.floor(at / size), F.floor((end - 1) / size))
    return tokens.select(
        "doc_id", F.col("n_tokens").alias("doc_tokens"), F.inline(F.transform(sequences, piece))
    ).select("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def join_sequences(pieces: DataFrame) -> DataFrame:
    """One row for each sequence: its ids, and the documents in it in order with their offsets.

    A sequence has at most its length in pieces, so a group is never large.
    """
    ordered = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id").agg(ordered.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            F.aggregate("pieces", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids lie in sequences of 1024, with a checksum of each piece's ids."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return pack_documents(docs, default_tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
