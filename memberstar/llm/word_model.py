"""How likely a text is, by a language model of words and pairs of words.

All training texts are counted. The counts of words and pairs lie in a
log-frequency Bloom filter: a count is rounded down to a level, and every level
up to it is a member. Probing level after level until one is missing gives the
count back. One in a few hundred unseen pairs counts as seen.

After a word h that was seen c times, a word w has the probability

    (count(h w) + rest(h) * p(w)) / (c + 1)

where rest(h) is what the counts after h leave over: pairs seen once, what
rounding cut off, and one. So rounding never creates probability. p(w) has the
same form over all tokens, with 1 / (V + 1) in place of p(w), V being the number
of distinct words.

The filter has a largest size, so that it can be sent to every worker. When the
counts outgrow it, the rarest words and pairs are left to ``rest``. A table of
the most frequent words, bounded too, holds c and rest(h). Exact counts of all
other words are joined, so the word counts behind ``base_score`` are complete
however large the vocabulary is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberstar.llm.hashing import FACTOR, LOWER, mix, span_hashes, word_spans
from memberstar.llm.language import held_out
from memberstar.sources.scratch import write_scratch
from memberstar.sources.tables import table_path

ANY = np.uint64(0)  # stands before single words
START, END = mix(np.array([1, 2], np.uint64))
TEXT_BYTES = 1 << 22  # texts are read in groups of about so many bytes

MOST_WORDS = 1_000_000  # in the table of frequent words, 24 bytes each
MOST_FILTER_BYTES = 1 << 26
BYTES_A_LEVEL = 2
SEGMENTS = 64  # parts of the filter that are built apart
SEEN_AGAIN = 2  # pairs and words seen less often are left to smoothing

COUNT_SCHEMA = "history bigint, word bigint, n bigint"
SCORED_SCHEMA = ("row bigint, doc_id bigint, n_tokens bigint, n_found bigint, log_counts double, score double, "
                 "others array<struct<word: bigint, n: bigint>>")


def text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of the batches, with the hashes of each text's lower-cased words between a start and an end mark.

    The last column holds the texts. A slice has about ``TEXT_BYTES``, or one longer text.
    """
    for batch in batches:
        first, size, found = 0, 0, []
        for i, text in enumerate(batch.column(batch.num_columns - 1)):
            data = np.frombuffer((text.as_py() or "").encode().translate(LOWER), np.uint8)
            found.append(np.concatenate([[START], span_hashes(data, *word_spans(data)), [END]]))
            size += len(data)
            if size >= TEXT_BYTES or i == batch.num_rows - 1:
                yield batch.slice(first, len(found)), found
                first, size, found = i + 1, 0, []


def pair_keys(histories: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(histories * np.uint64(FACTOR) + words)


def count_words_and_pairs(docs: DataFrame) -> DataFrame:
    """How often each word follows ``history``, which is 0 in the rows that count the word alone.

    Words are 64-bit hashes. Each task adds up its texts before the shuffle, so a
    frequent word costs a few rows a task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_groups(batches):
            words = np.concatenate(texts)
            follows = np.flatnonzero(words != START)
            alone, n_alone = np.unique(words[follows], return_counts=True)
            _, first, n_pairs = np.unique(pair_keys(words[follows - 1], words[follows]), return_index=True, return_counts=True)
            at = follows[first]
            columns = (np.concatenate([np.full(len(alone), ANY), words[at - 1]]), np.concatenate([alone, words[at]]))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c.view(np.int64)) for c in columns), pa.array(np.concatenate([n_alone, n_pairs]))],
                names=["history", "word", "n"],
            )

    return docs.select("text").mapInArrow(count, COUNT_SCHEMA).groupBy("history", "word").agg(F.sum("n").alias("n"))


def rounding(n: Column) -> Column:
    """How many low bits of a count are cut off, so that its four highest stay."""
    return F.greatest(F.lit(0), F.length(F.bin(n)) - 4)


def level_of(n: Column) -> Column:
    """1 for a count of 2, 2 for 3, and so on; from 16 on eight levels for each doubling."""
    return (8 * rounding(n) + F.call_function("shiftright", n, rounding(n)) - 1).cast("int")


def rounded(n: Column) -> Column:
    return F.call_function("shiftleft", F.call_function("shiftright", n, rounding(n)), rounding(n))


def count_of_level(level: np.ndarray) -> np.ndarray:
    """The count that a level stands for, 0 for level 0."""
    shift = np.maximum((level + 1) // 8 - 1, 0)
    return np.where(level > 0, (level + 1 - 8 * shift) << shift, 0)


def _bits(keys: np.ndarray, level: int | np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a level of a key lies in its segment of ``size`` numbers, and the six bits that it sets there."""
    h = mix(keys + np.asarray(level).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    mask = np.zeros(len(h), np.uint64)
    for i in range(6):
        mask |= np.uint64(1) << ((h >> np.uint64(6 * i)) & np.uint64(63))
    return ((h >> np.uint64(36)) % np.uint64(size)).astype(np.int64), mask


def segment_bits(keys: np.ndarray, levels: np.ndarray, size: int) -> np.ndarray:
    """A segment in which every level up to that of each key is a member."""
    bits = np.zeros(size, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys, levels = keys[levels >= level], levels[levels >= level]
        at, mask = _bits(keys, level, size)
        np.bitwise_or.at(bits, at, mask)
    return bits


@dataclass(frozen=True)
class WordModel:
    """``words`` is sorted, with the ``counts`` and ``rests`` of each; ``complete`` if no other word was seen.

    ``probed`` has the count that the filter gives for each, so that workers need not probe for frequent words.
    """

    n_tokens: int
    n_words: int
    rest: float
    words: np.ndarray
    counts: np.ndarray
    rests: np.ndarray
    complete: bool
    segments: np.ndarray
    probed: np.ndarray | None = None

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """The rounded count of each key."""
        levels = np.zeros(len(keys), np.int64)
        size, left, level = self.segments.shape[1], np.arange(len(keys)), 1
        while len(left):
            at, mask = _bits(keys[left], level, size)
            left = left[self.segments[(keys[left] % np.uint64(SEGMENTS)).astype(np.int64), at] & mask == mask]
            levels[left] = level
            level += 1
        return count_of_level(levels)

    def find(self, words: np.ndarray) -> np.ndarray:
        """Where each word stands in the table of frequent words, else -1."""
        at = np.searchsorted(self.words, words)
        at[at == len(self.words)] = 0
        return np.where(self.words[at] == words, at, -1) if len(self.words) else np.full(len(words), -1)

    def log_probabilities(self, words: np.ndarray, distinct: np.ndarray, of: np.ndarray, found: np.ndarray) -> np.ndarray:
        """log10 of each word's probability after the word before it; the first one has none.

        ``words`` is ``distinct[of]``, and ``found`` has the places of the distinct words in the table.
        """
        alone = np.zeros(len(distinct))
        alone[found >= 0] = self.probed[found[found >= 0]]
        alone[found < 0] = self.probe(pair_keys(ANY, distinct[found < 0]))
        alone = (alone + self.rest / (self.n_words + 1)) / (self.n_tokens + 1)
        p, history = alone[of[1:]], found[of[:-1]]
        known = np.flatnonzero(history >= 0)
        history = history[known]
        pairs = self.probe(pair_keys(words[known], words[known + 1]))
        p[known] = (pairs + self.rests[history] * p[known]) / (self.counts[history] + 1)
        return np.log10(p)


def _build_filter(kept: DataFrame, n_levels: int) -> np.ndarray:
    """The filter over ``kept`` (key, level): its segments are built apart and put together here."""
    size = 1 << max(6, (n_levels * BYTES_A_LEVEL // 8 // SEGMENTS).bit_length())

    def build(rows: pa.Table) -> pa.Table:
        keys = rows.column("key").to_numpy().view(np.uint64)
        bits = segment_bits(keys, rows.column("level").to_numpy(), size)
        segment = pa.array([int(keys[0] % np.uint64(SEGMENTS))], pa.int32())
        return pa.table({"segment": segment, "bits": pa.array([bits.tobytes()], pa.binary())})

    segments = np.zeros((SEGMENTS, size), np.uint64)
    built = kept.groupBy("segment").applyInArrow(build, "segment int, bits binary")
    for segment, bits in zip(*built.toArrow().columns):
        segments[segment.as_py()] = np.frombuffer(bits.as_buffer(), np.uint64)
    return segments


def _most_that_fit(sizes: dict[int, int], room: int) -> int:
    """The smallest key from which on the sizes fit into ``room`` together."""
    least = max(sizes, default=0) + 1
    for key in sorted(sizes, reverse=True):
        room -= sizes[key]
        if room < 0:
            break
        least = key
    return least


@dataclass(frozen=True)
class TrainedWords:
    model: WordModel
    other_words: DataFrame  # word and n of all training words that the model's table lacks


def train_word_model(
    docs: DataFrame, most_words: int = MOST_WORDS, most_filter_bytes: int = MOST_FILTER_BYTES
) -> TrainedWords:
    """Count the whole texts of ``docs``; null texts count as empty, repeated rows as often as they occur.

    No documents give a model without counts, to which all words are equally likely.
    """
    alone, again = F.col("history") == int(ANY), F.col("n") >= SEEN_AGAIN
    counts = write_scratch(count_words_and_pairs(docs).filter(alone | again), "word-counts")
    words = counts.filter(alone).select("word", "n")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()

    levels = counts.filter(again).withColumn("level", level_of(F.col("n")))
    by_level = {r.level: r["count"] for r in levels.groupBy("level").count().collect()}
    least = _most_that_fit({k: k * n for k, n in by_level.items()}, most_filter_bytes // BYTES_A_LEVEL // 2)
    kept = levels.filter(F.col("level") >= least)
    n_levels = sum(k * n for k, n in by_level.items() if k >= least)

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys = pair_keys(*(b.column(i).to_numpy().view(np.uint64) for i in (0, 1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array((keys % np.uint64(SEGMENTS)).astype(np.int32)), pa.array(keys.view(np.int64)), b.column(2)],
                names=["segment", "key", "level"])

    keyed = kept.select("history", "word", "level").mapInArrow(with_keys, "segment int, key bigint, level int")
    segments = _build_filter(keyed, n_levels)

    # the table of frequent words, with what the kept pairs leave over after each
    of_size = {r.bits: r["count"] for r in words.groupBy(F.length(F.bin("n")).alias("bits")).count().collect()}
    frequent = F.length(F.bin("n")) >= _most_that_fit(of_size, most_words)
    explained = kept.groupBy("history").agg(F.sum(rounded(F.col("n"))).alias("explained"))
    start, end = (int(np.array(x).view(np.int64)) for x in (START, END))
    histories = words.filter(frequent).union(words.filter(F.col("word") == end).select(F.lit(start), "n"))  # every text has one start and one end
    rest = F.col("n") - F.coalesce("explained", F.lit(0)) + 1
    table = histories.join(explained.withColumnRenamed("history", "word"), "word", "left").select("word", "n", rest.cast("double").alias("rest")).toArrow()
    hashes = table.column("word").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    in_all = explained.filter(alone).first()
    model = WordModel(
        total.n, total.v, float(total.n - (in_all.explained if in_all else 0) + 1), hashes[order],
        table.column("n").to_numpy()[order], table.column("rest").to_numpy()[order], sum(of_size.values()) <= most_words, segments,
    )
    model = replace(model, probed=model.probe(pair_keys(ANY, model.words)))
    return TrainedWords(model, words.filter(~frequent))


def score_texts(docs: DataFrame, trained: TrainedWords) -> DataFrame:
    """Per row of ``docs`` doc_id, n_tokens, n_known, base_score and score.

    Tokens are the words and one end. ``n_known`` counts those seen in training.
    ``score`` is log10 of the text's probability; ``base_score`` is that by single
    words alone, each with one added to its exact count. Null and empty texts
    have the end only. Repeated rows, null ids too, are each scored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trained.model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, row = shared.value, TaskContext.get().partitionId() << 40
        for batch, texts in text_groups(batches):
            words = np.concatenate(texts)
            sizes = np.array([len(t) for t in texts])
            firsts = np.cumsum(sizes) - sizes
            distinct, of = np.unique(words, return_inverse=True)
            found = model.find(distinct)
            logs = np.concatenate([[0.0], model.log_probabilities(words, distinct, of, found)])
            log_counts = np.log10(np.where(found >= 0, model.counts[found] if len(model.counts) else 0, 0) + 1.0)[of]
            is_found = (found >= 0)[of]
            logs[firsts] = log_counts[firsts] = is_found[firsts] = 0
            others = np.zeros(0, np.int64) if model.complete else np.flatnonzero(~is_found & (words != START))
            text_of = np.repeat(np.arange(len(texts)), sizes)[others]
            both, n = np.unique(text_of * len(distinct) + of[others], return_counts=True)
            text_of, word = np.divmod(both, len(distinct))
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(text_of, np.arange(len(texts) + 1)).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(distinct[word].view(np.int64)), pa.array(n.astype(np.int64))], names=["word", "n"]))
            sums = (np.add.reduceat(x, firsts) for x in (is_found.astype(np.int64), log_counts, logs))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(texts))), batch.column(0), pa.array(sizes - 1), *map(pa.array, sums), lists],
                names=["row", "doc_id", "n_tokens", "n_found", "log_counts", "score", "others"])
            row += len(texts)

    scored = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, SCORED_SCHEMA)
    n_found, log_counts = F.col("n_found"), F.col("log_counts")
    if not trained.model.complete:
        scored = write_scratch(scored, "scored-texts")  # fixes the row numbers
        seen = trained.other_words.withColumnRenamed("n", "count")
        others = scored.select("row", F.inline("others")).join(seen, "word").groupBy("row").agg(
            F.sum("n").alias("n_others"), F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("log_others"))
        scored = scored.drop("others").join(others, "row", "left")
        n_found, log_counts = n_found + F.coalesce("n_others", F.lit(0)), log_counts + F.coalesce("log_others", F.lit(0.0))
    all_counts = float(np.log10(trained.model.n_tokens + trained.model.n_words + 1))
    return scored.select(
        "doc_id", "n_tokens", n_found.alias("n_known"), (log_counts - F.col("n_tokens") * all_counts).alias("base_score"), "score"
    )


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability, learned from six sevenths of the documents."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    trained = train_word_model(docs.filter(~held_out(7, 2)))
    return score_texts(docs, trained).select(
        "doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(trained.model.n_tokens).cast("bigint").alias("train_tokens"), "base_score", "score",
    )
