"""Language identification by prediction by partial matching over bytes.

Each language has a context tree: for every context of up to four preceding
bytes, how often each byte followed. A byte that a context has not seen costs an
escape and is predicted by the next shorter context. With the statistics frozen,
every byte has an exact cost in bits, and a text's code length in a language is
the sum over its bytes. The language that codes the text shortest is predicted.

Trees are sparse. Long contexts of a byte seen once are left out, and more when
the trees outgrow their bound. What is left out is predicted by a shorter context.

Upper case counts as lower case; digits, other ASCII marks and white space are
one symbol each. All other bytes stand for themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberstar.llm.worker_memory import returns_memory
from memberstar.sources.scratch import write_scratch
from memberstar.sources.tables import table_path

UNDETERMINED = "und"
# Texts of each language whose bytes are counted, about.
SAMPLE_TEXTS = 3000
SAMPLE_SEED = 11
CHUNK = 1 << 20  # bytes scored at a time

LONGEST = 4  # bytes of context
SEEN_AGAIN = 2  # in contexts of two bytes or more, bytes seen less often are left out
MOST_COSTS = 1 << 24  # numbers in the trees of all languages together, four bytes each

SPACE, DIGIT, MARK = 26, 27, 28
SYMBOLS = 157


def _symbols() -> np.ndarray:
    table = np.full(256, MARK, np.int32)
    for b in range(256):
        char = chr(b)
        if b >= 128:
            table[b] = b - 128 + 29
        elif char.isalpha():
            table[b] = ord(char.lower()) - ord("a")
        elif char.isdigit():
            table[b] = DIGIT
        elif char.isspace():
            table[b] = SPACE
    return table


SYMBOL_OF = _symbols()


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts together, and where each text starts, with the end at last."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data and len(texts) else np.zeros(0, np.uint8)
    return raw, starts - starts[0]


def _contexts(raw: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Chunks of (position, code): a code has the symbols before a byte and its own. Each text follows white space."""
    for at in range(0, len(raw), CHUNK):
        symbols = SYMBOL_OF[raw[max(0, at - LONGEST) : at + CHUNK]].astype(np.int64)
        symbols = np.concatenate([np.full(LONGEST - min(at, LONGEST), SPACE), symbols])
        size = len(symbols) - LONGEST
        codes = np.zeros(size, np.int64)
        for back in range(LONGEST, -1, -1):
            before = symbols[LONGEST - back : LONGEST - back + size].copy()
            for after in range(back):  # these bytes have no text so far before them
                first = starts[np.searchsorted(starts, at - after) : np.searchsorted(starts, at - after + size)] - at + after
                before[first] = SPACE
            codes = codes * SYMBOLS + before
        yield at, codes


def _places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted number stands in the sorted keys, else -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


@dataclass(frozen=True)
class ContextLevel:
    """All contexts of one length: the bits of each code seen, and of the escape from each context, per language."""

    codes: np.ndarray
    costs: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


@dataclass(frozen=True)
class ContextTrees:
    """The trees of all languages, shortest contexts first."""

    n_languages: int
    levels: tuple[ContextLevel, ...] = ()

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """What the last symbol of each code costs in each language."""
        cost, left = np.zeros((len(codes), self.n_languages), np.float32), np.arange(len(codes))
        for length in range(len(self.levels) - 1, -1, -1):
            level, code = self.levels[length], codes[left] % SYMBOLS ** (length + 1)
            at = _places(level.codes, code)
            cost[left[at >= 0]] += level.costs[at[at >= 0]]
            left, context = left[at < 0], code[at < 0] // SYMBOLS
            at = _places(level.contexts, context)
            cost[left[at >= 0]] += level.escapes[at[at >= 0]]
        cost[left] += np.log2(SYMBOLS)
        return cost

    def with_level(self, language: np.ndarray, code: np.ndarray, n: np.ndarray) -> ContextTrees:
        """Add contexts one symbol longer, from how often each code was seen in each language.

        A context with n symbols seen, t of them different, gives a symbol seen c
        times c / (n + t), and the escape t / (n + t).
        """
        codes, at = np.unique(code, return_inverse=True)
        seen = np.zeros((len(codes), self.n_languages))
        seen[at, language] = n
        contexts, of = np.unique(codes // SYMBOLS, return_inverse=True)
        total, different = np.zeros((2, len(contexts), self.n_languages))
        np.add.at(total, of, seen)
        np.add.at(different, of, seen > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escapes = np.where(different > 0, np.log2(total + different) - np.log2(different), 0.0)
            own = np.log2((total + different)[of]) - np.log2(seen)
        costs = np.where(seen > 0, own, escapes[of] + self.bits(codes))
        level = ContextLevel(codes, costs.astype(np.float32), contexts, escapes.astype(np.float32))
        return ContextTrees(self.n_languages, (*self.levels, level))


def fit_languages(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, most_costs: int = MOST_COSTS) -> tuple[list[str], ContextTrees]:
    """The languages of ``labelled`` (doc_id, text, lang) in order, and their context trees.

    Whole texts are counted, of about ``sample_texts`` documents a language,
    chosen by a hash of doc_id. Rows without text or language are left out. Only
    counts that stay in the trees come to the driver, at most ``most_costs`` over
    the number of languages: of long contexts those of the most frequent bytes.
    """
    labelled = labelled.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return [], ContextTrees(0)

    @returns_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, name in enumerate(names):
                raw, starts = _bytes_of(batch.column(1).filter(pa.compute.equal(batch.column(0), name)))
                for _, codes in _contexts(raw, starts):
                    code, n = np.unique(codes, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(code), i, np.int32)), pa.array(code), pa.array(n.astype(np.int64))],
                        names=["language", "code", "n"],
                    )

    shares = F.create_map(*[F.lit(x) for name in names for x in (name, min(1.0, sample_texts / sizes[name]))])
    draw = F.pmod(F.xxhash64(F.lit(SAMPLE_SEED), "doc_id"), F.lit(1_000_000)) / 1e6
    sample = labelled.filter(draw < F.element_at(shares, F.col("lang"))).select("lang", "text")
    longest = sample.mapInArrow(count, "language int, code bigint, n bigint").groupBy("language", "code").agg(F.sum("n").alias("n"))
    suffixes = F.array(*[F.struct(F.lit(k).alias("length"), (F.col("code") % SYMBOLS ** (k + 1)).alias("code")) for k in range(LONGEST + 1)])
    counted = longest.select("language", "n", F.inline(suffixes)).groupBy("language", "length", "code").agg(F.sum("n").alias("n"))
    counted = write_scratch(counted.filter((F.col("length") < 2) | (F.col("n") >= SEEN_AGAIN)), "context-counts")
    by_bits = counted.filter("length > 1").groupBy(F.length(F.bin("n")).alias("bits")).count().collect()
    room, fewest = most_costs // len(names), 64
    for r in sorted(by_bits, key=lambda r: -r.bits):
        room -= r["count"]
        if room < 0:
            break
        fewest = r.bits
    found = counted.filter((F.col("length") < 2) | (F.length(F.bin("n")) >= fewest)).toArrow()
    language, length, code, n = (found.column(k).to_numpy() for k in ("language", "length", "code", "n"))
    trees = ContextTrees(len(names))
    for k in range(LONGEST + 1):
        trees = trees.with_level(language[length == k], code[length == k], n[length == k])
    return names, trees


def predict_languages(docs: DataFrame, names: list[str], trees: ContextTrees) -> DataFrame:
    """Per document doc_id, ``lang_pred`` and its probability ``score`` among the languages.

    Null and empty texts, and those without a letter, are ``und`` with score 0,
    as is every text when no language was learned. Of languages that code a text
    equally short the first in order is taken. Repeated rows are predicted alike.
    """
    model = docs.sparkSession.sparkContext.broadcast(trees)  # its size is bounded when it is learned
    letter = regex.compile(r"\p{L}")

    @returns_memory
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, starts = _bytes_of(batch.column(1))
            bits = np.zeros((batch.num_rows, len(names)))
            for at, codes in _contexts(raw, starts) if names else ():
                first = np.searchsorted(starts, at, "right") - 1
                inside = starts[first + 1 : np.searchsorted(starts, at + len(codes))] - at
                edges = np.concatenate([[0], inside])
                full = np.flatnonzero(np.diff(np.append(edges, len(codes))) > 0)  # empty texts have no bytes to add
                bits[first + full] += np.add.reduceat(model.value.bits(codes), edges[full], axis=0, dtype=np.float64)
            lettered = np.array([bool(t and letter.search(t)) for t in batch.column(1).to_pylist()], bool)
            if names:
                best = bits.argmin(1)
                score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            else:
                best, score, lettered = np.zeros(len(bits), int), np.zeros(len(bits)), np.zeros(len(bits), bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([names[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)], pa.string()),
                 pa.array(np.where(lettered, score, 0.0))],
                names=["doc_id", "lang_pred", "score"],
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the part that nothing is learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from four fifths of the documents."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    names, trees = fit_languages(docs.filter(~held_out(5, 0)))
    return predict_languages(docs, names, trees).select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")
