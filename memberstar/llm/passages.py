"""Passages repeated across documents, by content-defined chunks.

A gear hash rolls over the bytes before every word. A chunk begins at the words
where it is smallest among the words around, so where a text is cut depends on a
few words there only: whatever is inserted before a passage, its chunks stay the
same. As many neighbouring chunks as make up the fewest words of a passage are
compared by one digest, so phrases that come from different documents never add
up to a passage. A few words at both ends of a passage may go unnoticed. Of
passages of 20 words nine in ten are found, of shorter ones fewer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberstar.llm.hashing import BYTE_VALUES, mix, span_hashes, word_spans
from memberstar.llm.worker_memory import returns_memory
from memberstar.sources.scratch import write_scratch
from memberstar.sources.tables import table_path

AROUND = 1  # words on either side that a chunk's first word is compared with
LONG_WORD = 48  # longer words, as in scripts without spaces, may be cut at any character
FEWEST_WORDS = 13
BROADCAST_DOCUMENTS = 200_000

# Both ends of a span are packed into one number each, characters above words, so that little is shuffled.
SPAN_SCHEMA = "doc_id bigint, opens bigint, closes bigint, digest bigint"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At every byte the gear hash of the 8 bytes up to it: each byte's value, shifted once for every byte after it."""
    h = BYTE_VALUES[data]
    for width in (1, 2, 4):
        earlier = np.zeros_like(h)
        earlier[width:] = h[:-width] << np.uint64(width)
        h = h + earlier
    return h


def chunk_spans(text: str, fewest_words: int = FEWEST_WORDS) -> tuple[np.ndarray, ...]:
    """From each chunk on, and up to the text's end, the fewest chunks in a row that have ``fewest_words``.

    Neighbouring spans overlap. Start and end of each span in characters, the number
    of words before it and in it, and its digest.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends = word_spans(data)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    is_character = (data & 0xC0) != 0x80
    places = starts
    long = np.flatnonzero(ends - starts > LONG_WORD)
    if len(long):
        inside = np.concatenate([np.arange(starts[i] + 1, ends[i]) for i in long])
        places = np.sort(np.concatenate([starts, inside[is_character[inside]]]))
    values = np.full(len(places) + 2 * AROUND, 2**64 - 1, np.uint64)
    values[AROUND : AROUND + len(places)] = mix(gear_hashes(data)[np.maximum(places - 1, 0)])
    near = np.lib.stride_tricks.sliding_window_view(values, 2 * AROUND + 1)
    own = near[:, AROUND]
    first = (own < near[:, :AROUND].min(1)) & (own <= near[:, AROUND + 1 :].min(1))
    first[0] = True
    begin = places[first]
    # a chunk ends with its last word, without the white space after it
    after = np.append(begin[1:], len(data))
    word_of_end = np.searchsorted(starts, after) - 1
    end = np.minimum(ends[word_of_end], after)
    words = np.maximum(1, np.searchsorted(starts, after) - np.searchsorted(starts, begin))
    before = np.concatenate([[0], np.cumsum(words)])
    last = np.searchsorted(before, before[:-1] + fewest_words) - 1
    first = np.flatnonzero(last < len(words))
    # the words at the end of the text have a span up to there
    tail = np.searchsorted(before, before[-1:] - fewest_words, "right") - 1
    tail = tail[(tail >= 0) & ~np.isin(tail, first[last[first] == len(words) - 1])]
    # a chunk that is long enough alone is linked to the next by a span over both
    linked = np.flatnonzero(words[:-1] >= fewest_words)
    first, last = np.concatenate([first, tail, linked]), np.concatenate([last[first], np.full(len(tail), len(words) - 1), linked + 1])
    begin, end, word = begin[first], end[last], before[first]
    characters = np.concatenate([[0], np.cumsum(is_character)])
    return characters[begin], characters[end], word, before[last + 1] - word, span_hashes(data, begin, end).view(np.int64)


def document_spans(docs: DataFrame, fewest_words: int = FEWEST_WORDS) -> DataFrame:
    """The spans of all texts that :func:`chunk_spans` finds."""

    @returns_memory
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = [chunk_spans(t or "", fewest_words) for t in part.column(1).to_pylist()]
                counts = [len(x[0]) for x in found]
                start, stop, word, n_words, digest = (np.concatenate(x).astype(np.int64) for x in zip(*found))
                ids = part.column(0).take(pa.array(np.repeat(np.arange(len(counts)), counts)))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(start << 32 | word), pa.array(stop << 32 | word + n_words), pa.array(digest)],
                    names=["doc_id", "opens", "closes", "digest"],
                )

    texts = docs.select(F.col("doc_id").cast("bigint"), "text").filter("doc_id IS NOT NULL")
    return texts.mapInArrow(read, SPAN_SCHEMA)


def repeated_passages(docs: DataFrame, fewest_words: int = FEWEST_WORDS) -> DataFrame:
    """Passages that a document shares with documents of smaller doc_id.

    One row a passage: doc_id, start and length in characters, n_words, and
    first_doc_id, the smallest doc_id that has a part of it. Every word of a passage
    stands in ``fewest_words`` or more that one earlier document has in a row;
    shorter matches, such as common phrases and notices, are left out. Null, empty
    and unique texts have none. Rows that share a doc_id count as one document, and
    rows without one take no part.

    Digests have 64 bits; at a trillion spans a few tens of thousands of pairs
    agree by chance.
    """
    spans = document_spans(docs, fewest_words)
    seen = spans.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"))
    # written first, so that the join can split a passage that very many documents have
    shared = write_scratch(seen.filter("first_doc_id < last").drop("last"), "shared-spans")
    again = spans.join(shared, "digest").filter("doc_id > first_doc_id").drop("digest")
    # spans that overlap make up one passage
    earlier = Window.partitionBy("doc_id").orderBy("opens", "closes").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("opens") >= F.max("closes").over(earlier), F.lit(True)).cast("int")
    passage = F.sum("apart").over(earlier.rowsBetween(Window.unboundedPreceding, 0))
    merged = again.withColumn("apart", apart).withColumn("passage", passage).groupBy("doc_id", "passage").agg(
        F.min("opens").alias("opens"), F.max("closes").alias("closes"), F.min("first_doc_id").alias("first_doc_id")
    )
    start, words = F.shiftright("opens", 32), F.lit(2**32 - 1)
    return merged.select(
        "doc_id", start.cast("int").alias("start"), (F.shiftright("closes", 32) - start).cast("int").alias("length"),
        (F.col("closes").bitwiseAND(words) - F.col("opens").bitwiseAND(words)).alias("n_words"), "first_doc_id",
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the given passages; all its columns are kept.

    A document of which nothing but white space is left goes; one that had no text stays.
    """
    spans = write_scratch(
        passages.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "length"))).alias("_spans")).withColumnRenamed("doc_id", "_span_id"),
        "repeated-spans",
    )
    if spans.count() <= BROADCAST_DOCUMENTS:
        spans = F.broadcast(spans)
    text = F.col("_doc.text")
    kept = F.aggregate(
        "_spans",
        F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda s, x: F.struct(
            F.concat(s["text"], F.substring(text, s["at"] + 1, x["start"] - s["at"])).alias("text"),
            (x["start"] + x["length"]).alias("at"),
        ),
        lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))),
    )
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_doc"))  # so that no column of docs meets a name used here
    joined = whole.join(spans, F.col("_doc.doc_id") == F.col("_span_id"), "left")
    joined = joined.withColumn("_text", F.when(F.col("_spans").isNull(), text).otherwise(kept))
    left = joined.filter(F.col("_spans").isNull() | F.col("_text").rlike(r"[^\x20\x09-\x0D]"))
    return left.select(*[(F.col("_text") if c == "text" else F.col("_doc").getField(c)).alias(c) for c in docs.columns])


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that a document repeats from an earlier one."""
    return repeated_passages(spark.read.parquet(table_path(data_dir, "documents")))
