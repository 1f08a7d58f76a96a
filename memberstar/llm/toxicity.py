"""Toxicity by a weighted grammar of clauses.

Small transducers read the words of a clause: one notes an insult or a threat,
one a target (somebody addressed or spoken of), one whom a threat is aimed at, one
a negation just before the offence, one reported speech. Composed, they read a
clause once and name the pattern it matches: an insult or a threat, aimed at
somebody or not, meant or only denied or reported. A text's score is a logistic
sum over the different offences in its matched clauses, so one word that has a
harmless sense too decides nothing, however often it stands there.

Word lists in a few languages start the offences. Labelled texts add the word
stems that toxic texts have and others lack, and adjust the weight of each pattern.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberstar.llm.language import held_out
from memberstar.llm.worker_memory import returns_memory
from memberstar.sources.scratch import write_scratch
from memberstar.sources.tables import table_path

# Whole words. An insult may have one of the endings; words with a common harmless sense are not listed.
INSULTS = ("idiot", "moron", "scum", "bastard", "imbecile", "dumbass", "asshole", "bitch", "dummkopf", "arschloch", "abschaum",
           "connard", "imbécile", "crétin", "estúpid", "imbécil", "gilipollas")
HINTS = ("stupid", "pathetic", "worthless", "disgusting", "loser", "vermin")
ENDINGS = frozenset(("", "a", "as", "e", "en", "er", "es", "o", "os", "s"))
THREATS = ("kill", "murder", "strangle", "stab", "shoot", "slaughter", "umbringen", "töten", "tuer", "égorger", "matar", "mataré")
TARGETS = frozenset("you your yours yourself u he him she her they them their du dein ihr sie tu vous il elle ils elles eux "
                    "tú ti usted ustedes ellos".split())
# Pronouns that can only be what a verb is done to, before or after it.
OBJECTS = frozenset("dich euch te toi os".split())
NEGATIONS = frozenset("not no never isn't aren't wasn't don't doesn't won't nicht kein keine nie pas jamais ni nunca jamás".split())
REPORTS = frozenset("said says called wrote quoted reported alleged claimed sagte nannte schrieb dit appelé écrit dijo llamó".split())

CLAUSE_MARKS = ".,;:!?\n"
LETTERS = regex.compile(r"\p{L}*")
CLAUSE_END = re.compile(f"[{CLAUSE_MARKS}]")
WORD = re.compile(r"[\w'’-]+")
# What a word is made of, as "d" and "idiot" in "d'idiot"; an offence starts where a part does.
PART = regex.compile(r"\p{L}+n't\b|\p{L}+")

SAMPLE_TEXTS = 12_000
SAMPLE_SEED = 23
STEM_LENGTHS = range(4, 10)
# A learned stem is in at least so many toxic texts, and so much more often there than in others. The number is fixed:
# a share of all toxic texts would keep out the words of languages that are rare among them.
FEWEST_TOXIC, SURE_RATIO, HINT_RATIO = 5, 30.0, 4.0
# Of a text without offences, and of each offence in a clause of each of PATTERNS, as far as labels say nothing else.
SET_INTERCEPT, SET_WEIGHTS = -4.0, (2.5, 4.0, 0.5, 0.5, 4.0)
THRESHOLD = 0.3


@dataclass(frozen=True)
class Transducer:
    """Arcs map (state, symbol) to the next state; a missing arc stays. Outputs are read at a clause's end."""

    arcs: dict
    outputs: dict
    start: object = 0

    def step(self, state, symbol):
        return self.arcs.get((state, symbol), state)


def compose(*parts: Transducer, symbols: str) -> Transducer:
    """One transducer that reads a clause as all ``parts`` do, over the states that can be reached."""
    start = tuple(p.start for p in parts)
    arcs, seen, open_states = {}, {start}, [start]
    while open_states:
        state = open_states.pop()
        for symbol in symbols:
            after = tuple(p.step(s, symbol) for p, s in zip(parts, state))
            arcs[state, symbol] = after
            if after not in seen:
                seen.add(after)
                open_states.append(after)
    return Transducer(arcs, {s: tuple(p.outputs[x] for p, x in zip(parts, s)) for s in seen}, start)


# Symbols of words: insult, hint of an insult, threat, you (a target), a pronoun for an object, negation, report, other.
SYMBOLS = "ihtyanro"
OFFENCE = Transducer({(0, "h"): 1, (0, "t"): 2, (1, "t"): 2, **{(s, "i"): 3 for s in range(3)}}, {0: "", 1: "hint", 2: "threat", 3: "insult"})
TARGET = Transducer({(0, "y"): 1, (0, "a"): 1}, {0: False, 1: True})
# a threat is aimed by an object anywhere, or by a target with at most two other words after the threat
THREATENED = Transducer(
    {(0, "a"): 4, (4, "t"): 5, **{(s, "t"): 1 for s in range(4)}, (1, "o"): 2, (2, "o"): 3, (3, "o"): 0,
     **{(s, x): 5 for s in (1, 2, 3) for x in "ya"}},
    {s: s == 5 for s in range(6)},
)
# a negation counts when at most two other words come between it and the offence
NEGATED = Transducer(
    {**{(s, "n"): 1 for s in range(4)}, (1, "o"): 2, (2, "o"): 3, (3, "o"): 0, **{(s, x): 4 for s in (1, 2, 3) for x in "iht"}},
    {s: s == 4 for s in range(5)},
)
REPORTED = Transducer({(0, "r"): 1, **{(1, x): 2 for x in "iht"}}, {0: False, 1: False, 2: True})
WORD_SYMBOLS = {**dict.fromkeys(REPORTS, "r"), **dict.fromkeys(NEGATIONS, "n"), **dict.fromkeys(TARGETS, "y"), **dict.fromkeys(OBJECTS, "a")}
GRAMMAR = compose(OFFENCE, TARGET, THREATENED, NEGATED, REPORTED, symbols=SYMBOLS)

# The patterns that a clause can match; a threat to nobody is none.
PATTERNS = ("insult", "aimed insult", "denied insult", "hint", "aimed threat")


def clause_pattern(symbols: str) -> str | None:
    """The pattern of a clause, given the symbols of its words."""
    state = GRAMMAR.start
    for symbol in symbols:
        state = GRAMMAR.step(state, symbol)
    offence, aimed, threatened, negated, reported = GRAMMAR.outputs[state]
    if offence == "insult":
        return "denied insult" if negated or reported else "aimed insult" if aimed else "insult"
    if offence == "threat":
        return "aimed threat" if threatened and not negated and not reported else None
    return offence or None


def word_symbols(text: str, start: int, stop: int, offences: dict[int, str]) -> str:
    """The symbols of a word's parts that have one, such as an insult after an article or a quote; other words are one "o"."""
    parts = (offences.get(p.start()) or WORD_SYMBOLS.get(p[0], "") for p in PART.finditer(text, start, stop))
    return "".join(parts) or "o"


class ClauseReader:
    """Finds the clauses of a text that hold an offence, and counts the patterns they match.

    Listed words must match up to an ending; of learned ``insults`` and ``hints``, the start of a word is enough.
    """

    def __init__(self, insults: list[str] = [], hints: list[str] = []) -> None:
        self.stems = ahocorasick.Automaton()
        whole = (("h", HINTS, ENDINGS), ("t", THREATS, {""}), ("i", INSULTS, ENDINGS))
        for symbol, words, endings in (*whole, ("h", hints, None), ("i", insults, None)):
            for word in words:
                self.stems.add_word(word, (symbol, word, endings))
        self.stems.make_automaton()

    def _offences(self, text: str) -> dict[int, tuple[str, str]]:
        """Symbol and whole word of each offence, by its start."""
        found: dict[int, tuple[str, str]] = {}
        for end, (symbol, word, endings) in self.stems.iter(text):
            at = end - len(word) + 1
            if at and text[at - 1].isalpha() or at in found and found[at][0] == "i":
                continue
            ending = LETTERS.match(text, end + 1)[0]
            if endings is None or ending in endings:
                found[at] = symbol, word + ending
        return found

    def count(self, text: str | None) -> list[int]:
        """How many offences stand in clauses that match each of ``PATTERNS``; one word repeated counts once."""
        found: dict[str | None, list[str]] = {}
        text = (text or "").lower()
        offences = self._offences(text)
        symbol_at = {at: symbol for at, (symbol, _) in offences.items()}
        clause_end, places = 0, sorted(offences)
        for i, at in enumerate(places):
            if at < clause_end:
                continue
            # a clause starts after the last mark before the offence, which is at or after the end of the clause read last
            start = max(text.rfind(mark, clause_end, at) for mark in CLAUSE_MARKS) + 1
            stop = CLAUSE_END.search(text, at)
            clause_end = stop.start() if stop else len(text)
            symbols = "".join(word_symbols(text, *w.span(), symbol_at) for w in WORD.finditer(text, start, clause_end))
            inside = places[i : bisect_left(places, clause_end)]
            found.setdefault(clause_pattern(symbols), []).extend(offences[p][1] for p in inside)
        words = (found.get(p, []) for p in PATTERNS)
        return [len(w) if len({*w}) > 1 else len({*w}) for w in words]


def damped(counts: list[int]) -> np.ndarray:
    """Each further offence adds less, without an end: 1 for one, 2 for three, 3 for seven."""
    return np.log2(1.0 + np.array(counts))


@dataclass(frozen=True)
class ToxicityModel:
    insults: list[str]
    hints: list[str]
    intercept: float
    weights: list[float]

    def score(self, counts: list[int]) -> float:
        return float(1 / (1 + np.exp(-self.intercept - np.dot(self.weights, damped(counts)))))


def learned_stems(sample: DataFrame) -> tuple[list[str], list[str]]:
    """Stems that mark toxic texts: those that do so surely, and those that only hint at it.

    ``sample`` has text and toxic. Texts are counted once for each stem of their
    words. Of stems that extend one another and are in about as many texts, the
    longest is taken.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), F.lit(0)))
    stems = F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(STEM_LENGTHS.start), F.least(F.length(w), F.lit(STEM_LENGTHS.stop - 1))), lambda n: F.left(w, n))))
    one = sample.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    if not one.toxic or one.toxic == one.n:
        return [], []
    counts = sample.select("toxic", F.explode(F.array_distinct(stems)).alias("stem")).groupBy("stem").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")
    )
    ratio = ((F.col("t") + 0.5) / (one.toxic + 1)) / ((F.col("c") + 0.5) / (one.n - one.toxic + 1))
    rows = counts.filter(F.col("t") >= FEWEST_TOXIC).withColumn("ratio", ratio).filter(F.col("ratio") >= HINT_RATIO)
    found = {r.stem: r for r in rows.collect()}
    extended = {stem[:-1] for stem, r in found.items() if stem[:-1] in found and r.t >= 0.9 * found[stem[:-1]].t}
    longest = [r for stem, r in found.items() if stem not in extended]
    sure = [r.stem for r in longest if r.ratio >= SURE_RATIO]
    return sure, [r.stem for r in longest if r.ratio < SURE_RATIO]


def _fit(rows: list[tuple[list[int], int, int]], rounds: int = 50) -> tuple[float, list[float]]:
    """Logistic regression over (counts, toxic texts, all texts) with weights of zero or more and a light pull to the set ones.

    So a pattern that few labelled texts have keeps about the weight that was set
    for it. Few labels know threats, so an aimed one is never held for less than even
    odds. One insult that is aimed at nobody may be meant otherwise, so it stays below the threshold.
    """
    x = np.array([[1.0, *damped(counts)] for counts, _, _ in rows])
    toxic, n = np.array([r[1] for r in rows], float), np.array([r[2] for r in rows], float)
    given = np.array([SET_INTERCEPT, *SET_WEIGHTS])
    pull = np.array([0.01, *[0.3] * len(SET_WEIGHTS)])
    least = np.array([-np.inf, *[0.0] * len(SET_WEIGHTS)])

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(n @ np.logaddexp(0, z) - toxic @ z + pull @ (w - given) ** 2 / 2)

    w = given
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - n * p) - pull * (w - given)
        free = (w > least) | (slope > 0)
        curve = (x[:, free].T * (n * p * (1 - p))) @ x[:, free] + np.diag(pull[free])
        step = np.zeros(len(w))
        step[free] = np.linalg.solve(curve, slope[free])
        after = next((v for v in (np.maximum(w + step / 2**k, least) for k in range(20)) if loss(v) < loss(w)), None)
        if after is None:
            break
        w = after
    alone = np.log(THRESHOLD / (1 - THRESHOLD)) - 0.05 - w[0]
    return float(w[0]), [float(min(w[1], alone)), *w[2:-1].tolist(), float(max(w[-1], -w[0]))]


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Learn stems and pattern weights from about ``sample_texts`` labelled texts, chosen by a hash of doc_id.

    ``labels`` has doc_id and toxic (0 or 1); rows with nulls are left out.
    Without toxic texts the word lists are used as they are, with set weights.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    share = min(1.0, sample_texts / max(1, usable.count()))
    chosen = usable.filter(F.pmod(F.xxhash64(F.lit(SAMPLE_SEED), "doc_id"), F.lit(1_000_000)) / 1e6 < share)
    sample = write_scratch(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled-texts")
    sure, hints = learned_stems(sample.dropna())
    insults, hints = sorted(sure), sorted(hints)

    @returns_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ClauseReader(insults, hints)
        for batch in batches:
            counts = pa.array([reader.count(t) for t in batch.column(1).to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], names=["toxic", "counts"])

    counted = sample.select("toxic", "text").mapInArrow(count, "toxic int, counts array<int>")
    groups = counted.groupBy("counts").agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).collect()
    if not sum(r.t for r in groups):
        return ToxicityModel(insults, hints, SET_INTERCEPT, [*SET_WEIGHTS])
    intercept, weights = _fit(sorted((r.counts, r.t, r.n) for r in groups))
    return ToxicityModel(insults, hints, intercept, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document doc_id and its ``score`` from 0 to 1.

    Whole texts are read. Null and empty texts get the score of a text without
    offences. Repeated rows are scored alike; an empty table gives no rows.
    """

    @returns_memory
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ClauseReader(model.insults, model.hints)
        for batch in batches:
            scores = [model.score(reader.count(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id bigint, score double")


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    at = docs.columns.index("text")

    @returns_memory
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ClauseReader(model.insults, model.hints)
        for batch in batches:
            yield batch.filter(pa.array([model.score(reader.count(t)) < threshold for t in batch.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from three quarters of the labels."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out(4, 2))))
    return scored.select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
