"""Allowing and blocking pages by the longest matching URL rule.

A rule names a host and the start of a path. Each URL is expanded into the
expressions that could be rules: its host and parent domains, each with the
starts of its path. Expressions and rules meet in an equi-join on the first 32
bits of their digests; the full digest confirms a match, and the longest rule
decides. The rule list may be as large as the pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberstar.sources.tables import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DEFAULT_VERDICT = "allow"

# (host, path, verdict): a small editorial list over top-level domains and language sections.
SITE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
RULE_SCHEMA = "host string, path string, verdict string"


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The deciding rule of each distinct ``url`` that has one: url, rule, verdict.

    A rule fits its host and all subdomains when the URL's path starts with the
    rule's path. The longest rule wins; of equally long ones that with the longer
    host, then ``block``. Rules with a null host, path or verdict are left out.

    Only expressions with a number of labels and a path length that some rule has
    are made, so a URL of any length gives few rows. The list of these shapes is
    bounded by the longest host and path among the rules.
    """
    known = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("host_length"),
        _labels(F.col("host")).alias("labels"), F.length("path").alias("path_length"),
    )
    shapes = [(r.labels, r.path_length) for r in known.select("labels", "path_length").distinct().collect()]
    if not shapes:
        return urls.select("url").limit(0).selectExpr("url", "'' AS rule", "'' AS verdict")
    shape_list = F.array(*[F.struct(F.lit(a).alias("labels"), F.lit(b).alias("path_length")) for a, b in sorted(shapes)])
    parts = urls.select("url").dropna().distinct().select(
        "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), shape_list.alias("shapes")
    )
    fitting = F.filter("shapes", lambda s: (s["labels"] <= _labels(F.col("host"))) & (s["path_length"] <= F.length("path")))
    expressions = parts.filter("host != ''").select("url", "host", "path", F.explode(fitting).alias("shape")).select(
        "url",
        F.expr("concat(substring_index(host, '.', -shape.labels), left(path, shape.path_length))").alias("expression"),
    )
    digest = F.sha2(F.col("rule").cast("binary"), 256)
    keyed_rules = known.select("rule", "verdict", "host_length", digest.alias("digest"), F.left(digest, F.lit(8)).alias("key"))
    keyed = expressions.withColumn("expression_digest", F.sha2(F.col("expression").cast("binary"), 256))
    keyed = keyed.select("url", "expression_digest", F.left("expression_digest", F.lit(8)).alias("key"))
    matches = keyed.join(keyed_rules, "key").filter(F.col("expression_digest") == F.col("digest"))
    best = F.max(F.struct(F.length("rule").alias("n"), "host_length", (F.col("verdict") == "block").alias("b"), "rule", "verdict"))
    return matches.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """``pages`` with host, path, rule and verdict in a struct ``judged``; all rows and columns are kept.

    A column that has the name ``judged`` already is replaced.

    Null URLs and those without ``://`` have an empty host and path, no rule and
    the default verdict, as has any URL that no rule fits. Repeated URLs are
    matched once; the join back on the URL can be split when one URL is frequent.
    """
    decided = match_rules(pages, rules).select(F.col("url").alias("_rule_url"), "rule", "verdict")
    page = F.struct(*[pages[c] for c in pages.columns if c != "judged"]).alias("_page")
    joined = pages.select(page, F.col("url").alias("_url")).join(decided, F.col("_url") == F.col("_rule_url"), "left")
    return joined.select(
        "_page.*",
        F.struct(
            url_host(F.col("_url")).alias("host"), url_path(F.col("_url")).alias("path"), "rule",
            F.coalesce("verdict", F.lit(default)).alias("verdict"),
        ).alias("judged"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the site rules, with the rule that decides."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(SITE_RULES, RULE_SCHEMA)).select("page_id", "judged.*")
