"""Text quality by weak supervision: rules vote or abstain, and are weighed by how right they tend to be.

No rule alone rejects a text. Each votes to keep it, to drop it, or abstains.
How accurate each rule is follows from how it agrees with the others, by
expectation-maximisation over the counts of vote patterns. A text is kept when
the probability that it is good, given all its votes, is at least one half.

All text work is done by Spark's own functions. The fit sees one row for each
pattern of votes, at most 3 to the number of rules, whatever the size of the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberstar.llm.mixing import WORD
from memberstar.sources.scratch import write_scratch
from memberstar.sources.tables import table_path

SYMBOLS = r"[#*$%&|<>]"
SPACE = r"[\x20\x09-\x0D]"
WINDOW = 8
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
ROUNDS = 50

# A plain word: letters and digits, joined by apostrophes or hyphens, with at most one mark on either side.
PLAIN_WORD = r"""(?<![^\x20\x09-\x0D])["'(]?[\p{L}\p{N}]++(?:['’-][\p{L}\p{N}]++)*+[.,;:!?)"']?(?![^\x20\x09-\x0D])"""

# name: a share below which the rule votes to keep, and above which to drop; between them it abstains.
# Every kind of junk should meet two rules, or their agreement tells nothing about it.
SHARE_RULES = {
    "symbols": (0.02, 0.2),  # symbols a word
    "odd_words": (0.15, 0.4),  # words that are not plain ones, of all words
    "capitals": (0.15, 0.5),  # capital letters a character of a word
    "exclaims": (0.05, 0.3),  # exclamation marks a word
    "repeats": (0.02, 0.15),  # words in repeated windows, of all words
}
# mean characters a word: votes to keep inside, to drop outside of the wider span
WORD_LENGTH_KEEPS, WORD_LENGTH_DROPS = (3.0, 9.0), (2.0, 14.0)


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs at least twice in ``windows``."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    n = F.size(windows) - 1
    neighbours = F.arrays_zip(F.slice(ordered, 1, n).alias("a"), F.slice(ordered, 2, n).alias("b"))
    equal = F.filter(neighbours, lambda z: z["a"]["h"] == z["b"]["h"])
    starts = F.array_sort(F.array_union(F.transform(equal, lambda z: z["a"]["i"]), F.transform(equal, lambda z: z["b"]["i"])))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, i: F.struct(
            (s["n"] + i + WINDOW - F.greatest(i, s["end"])).alias("n"), (i + WINDOW).alias("end")
        ),
        lambda s: s["n"],
    )


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of each whole text: doc_id, the five of :func:`judge_quality`, and those that the rules use.

    Null and empty texts count zero throughout. Two windows of words are taken as
    equal when their 64-bit hashes are.
    """
    text = F.coalesce("text", F.lit(""))
    count = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("bigint")
    base = docs.select("doc_id", text.alias("text"))
    base = base.withColumn("words", F.transform(F.array_remove(F.split("text", SPACE + "+"), ""), lambda w: F.xxhash64(w)))
    base = base.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    last = F.size("words") - WINDOW + 1
    windows = F.when(
        last > 1, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    )
    base = base.withColumn("windows", windows)
    return base.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        (F.length("text") - count(SPACE)).cast("bigint").alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _repeated_words(F.col("windows")))
        .otherwise(0).cast("bigint").alias("n_repeat_words"),
        (F.size("words") - count(PLAIN_WORD)).alias("n_odd_words"),
        count(r"\p{Lu}").alias("n_capitals"),
        count("!").alias("n_exclaims"),
    )


def _votes() -> dict[str, Column]:
    """1 to keep, -1 to drop, 0 to abstain, for each rule over :func:`text_measures`."""
    per = lambda n, of: F.col(n) / F.greatest(F.col(of), F.lit(1))
    shares = {
        "symbols": per("n_symbols", "n_words"), "odd_words": per("n_odd_words", "n_words"),
        "capitals": per("n_capitals", "word_chars"), "exclaims": per("n_exclaims", "n_words"),
        "repeats": per("n_repeat_words", "n_words"),
    }
    votes = {
        name: F.when(shares[name] <= low, 1).when(shares[name] > high, -1).otherwise(0)
        for name, (low, high) in SHARE_RULES.items()
    }
    length = per("word_chars", "n_words")
    votes["word_length"] = (
        F.when(length.between(*WORD_LENGTH_KEEPS), 1).when(~length.between(*WORD_LENGTH_DROPS), -1).otherwise(0)
    )
    return votes


def fit_vote_weights(patterns: list[tuple[tuple[int, ...], int]], rounds: int = ROUNDS) -> tuple[float, list[dict[int, float]]]:
    """Log-odds that a text is good before any vote, and what each rule's vote adds.

    ``patterns`` has each pattern of votes with its number of texts. Every rule
    has its own probabilities of voting keep, drop and abstain on good and on bad
    texts. The first guess takes as bad what has any vote to drop; pseudo-counts
    keep a vote that was never seen from deciding alone, and no rule may count a
    vote against what it says.
    """
    if not patterns:
        return 0.0, []
    rules, total = len(patterns[0][0]), sum(n for _, n in patterns)
    good = [0.1 if -1 in votes else 0.95 for votes, _ in patterns]
    prior, weights = 0.0, []
    for _ in range(rounds):
        right = sum(p * n for p, (_, n) in zip(good, patterns))
        prior = math.log((right + 1) / (total - right + 1))
        weights = []
        for rule in range(rules):
            seen = {v: [1.0, 1.0] for v in (-1, 0, 1)}
            for p, (votes, n) in zip(good, patterns):
                seen[votes[rule]][0] += p * n
                seen[votes[rule]][1] += (1 - p) * n
            weight = {v: math.log(a / (right + 3)) - math.log(b / (total - right + 3)) for v, (a, b) in seen.items()}
            weights.append({-1: min(weight[-1], 0.0), 0: 0.0, 1: max(weight[1], 0.0)})
        good = [
            1 / (1 + math.exp(-max(-500.0, min(500.0, prior + sum(w[v] for w, v in zip(weights, votes))))))
            for votes, _ in patterns
        ]
    return prior, weights


def judge_quality(docs: DataFrame) -> DataFrame:
    """Per document its measures, ``base_failed``, the ``quality`` probability and whether it is ``kept``.

    n_words; word_chars, characters in words; n_symbols, characters of
    ``#*$%&|<>``; n_dup_lines, lines with a word that equal an earlier line;
    n_repeat_words, words in windows of 8 words that occur at least twice.
    base_failed: fewer than 20 words, or over 30 percent repeated ones; such
    texts are never kept and take no part in the fit. Null and empty texts fail.
    Repeated rows are judged alike; an empty table gives no rows.
    """
    votes = _votes()
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measures = write_scratch(
        text_measures(docs).withColumn("base_failed", failed).withColumn("votes", F.array(*votes.values())), "text-measures"
    )
    patterns = measures.filter(~F.col("base_failed")).groupBy("votes").count().collect()  # at most 3 ** rules rows
    prior, weights = fit_vote_weights(sorted((tuple(r.votes), r["count"]) for r in patterns))
    odds = F.lit(prior)
    for i, weight in enumerate(weights):
        vote = F.get("votes", F.lit(i))
        odds = odds + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(0.0)
    return measures.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(spark.read.parquet(table_path(data_dir, "documents"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
