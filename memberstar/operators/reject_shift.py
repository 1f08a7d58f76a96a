"""Since when a sender's files have been clearly worse or better than before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CLEAR_SCORE = 20.0


def reject_rate_shift(rows: DataFrame, clear_score: float = CLEAR_SCORE) -> DataFrame:
    """Per feed, the date that splits its rows into two parts with the most different reject rates.

    ``rows`` has feed, file_date and rejected. The score of a date is the
    chi-square statistic of the two parts; from ``clear_score`` on the rate has
    ``shifted``. Scores that agree to six decimals go to the earliest date. A feed
    with a single date, or without any difference between its rows, has no such date.
    """
    daily = rows.groupBy("feed", "file_date").agg(F.count("*").alias("n"), F.count_if("rejected").alias("bad"))
    feed = Window.partitionBy("feed")  # one row a date
    before = feed.orderBy("file_date").rowsBetween(Window.unboundedPreceding, -1)
    split = daily.select(
        "feed", "file_date", F.sum("n").over(before).alias("n1"), F.sum("bad").over(before).alias("bad1"),
        F.sum("n").over(feed).alias("n"), F.sum("bad").over(feed).alias("bad"),
    ).withColumn("n2", F.col("n") - F.col("n1"))
    p1, p2, p = F.col("bad1") / F.col("n1"), (F.col("bad") - F.col("bad1")) / F.col("n2"), F.col("bad") / F.col("n")
    score = F.col("n1").cast("double") * F.col("n2") * (p1 - p2) * (p1 - p2) / (F.col("n") * p * (1 - p))
    possible = F.col("n1").isNotNull() & (F.col("bad") > 0) & (F.col("bad") < F.col("n"))
    found = split.withColumn("found", F.when(possible, F.struct(
        F.col("file_date").alias("change_date"), p1.alias("rate_before"), p2.alias("rate_after"), score.alias("score"))))
    order = F.when(possible, F.struct(F.round("found.score", 6).alias("s"), (-F.unix_date("file_date")).alias("d")))
    best = found.groupBy("feed").agg(F.max_by("found", order).alias("best"))
    return best.select("feed", "best.change_date", "best.rate_before", "best.rate_after", F.coalesce("best.score", F.lit(0.0)).alias("score")).withColumn(
        "shifted", F.col("score") >= clear_score)
