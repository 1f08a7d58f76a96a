"""Staging, typing and validation jobs against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from memberstar.jobs import staging, staging_sql
from tests.oracle import assert_same_rows

CASES = [
    (staging.split_fields, staging_sql.SPLIT_FIELDS_SQL),
    (staging.number_staged_rows, staging_sql.NUMBERED_LINES_SQL),
    (staging.typed_rows, staging_sql.TYPED_ROWS_SQL),
    (staging.validate_rows, staging_sql.REJECT_REASONS_SQL),
    (staging.valid_rows, staging_sql.VALID_ROWS_SQL),
    (staging.reject_reason_counts, staging_sql.REJECT_COUNTS_SQL),
    (staging.reject_rate_by_feed, staging_sql.REJECT_RATE_SQL),
    (staging.repeated_raw_records, staging_sql.REPEATED_RECORDS_SQL),
    (staging.normalize_categories, staging_sql.CATEGORY_SPELLINGS_SQL),
    (staging.check_field_widths, staging_sql.LONG_FIELDS_SQL),
    (staging.file_manifest, staging_sql.FILE_MANIFEST_SQL),
    (staging.preview_staging, staging_sql.PREVIEW_SQL),
    (staging.feed_delivery_health, staging_sql.FEED_HEALTH_SQL),
    (staging.reject_rate_by_month, staging_sql.REJECT_RATE_BY_MONTH_SQL),
    (staging.reject_reasons_by_feed, staging_sql.REJECT_REASONS_BY_FEED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES[:5], ids=[c[0].__name__ for c in CASES[:5]])
def test_matches_reference_on_odd_tables(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd), sql, odd)


def test_staging_table_written(spark, sf001):
    out = staging.stage_intake_files(spark, sf001)
    assert_same_rows(out, staging_sql.STAGED_ROWS_SQL, sf001)


def test_split_round_trip(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/intake_lines.parquet")
    fields = staging.split_fields(spark, sf001)
    joined = fields.join(lines.select("line_id", "line"), "line_id")
    rebuilt = F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in staging.INTAKE_FIELDS])
    six_commas = F.size(F.split("line", ",")) >= 7
    bad = joined.filter(six_commas & (rebuilt != F.col("line")))
    assert bad.count() == 0


def test_valid_plus_rejects_equal_staged(spark, sf001):
    rows = staging.staged(spark, sf001)
    assert rows.valid.count() + rows.rejects.count() == rows.rows.count()
    log = staging.reject_log(spark, sf001)
    ids = log.agg(F.min("reject_id"), F.max("reject_id"), F.count("*")).first()
    assert ids[0] == 1 and ids[1] == ids[2] == rows.rejects.count()


def test_reject_log_entries(spark, sf001):
    log = staging.reject_log(spark, sf001)
    assert log.filter(F.col("rejected_at").isNull()).count() == 0
    assert log.select("rejected_at").distinct().count() == 1
    assert_same_rows(log.drop("rejected_at"), staging_sql.REJECT_ENTRIES_SQL, sf001)


def test_latest_rejects(spark, sf001):
    latest = staging.latest_rejects(spark, sf001).drop("rejected_at")
    assert_same_rows(latest, staging_sql.LATEST_REJECTS_SQL, sf001, ordered=True)


def test_approx_distinct_lines_within_five_percent(spark, sf01):
    from tests.oracle import duck

    exact = {r[0]: (r[1], r[2]) for r in duck(sf01).execute(staging_sql.EXACT_DISTINCT_LINES_SQL).fetchall()}
    got = {r["feed"]: r for r in staging.approx_distinct_records_by_feed(spark, sf01).collect()}
    assert got.keys() == exact.keys()
    for feed, (lines, distinct) in exact.items():
        assert got[feed]["lines"] == lines
        assert abs(got[feed]["distinct_lines"] - distinct) <= 0.05 * distinct


def test_earliest_delivery_filter_broadcasts_only_within_its_bound(spark, sf001):
    from memberstar.sources.intake import staged_lines

    lines = spark.read.parquet(f"{sf001}/intake_lines.parquet")
    small = staged_lines(lines)
    large = staged_lines(lines, broadcast_bytes=0)
    plan = small._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "Exchange hashpartitioning(file_name" not in plan
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # beyond the bound nothing is forced; with Spark's own size-based choice off, the filter is a shuffle join
        fallback = staged_lines(lines, broadcast_bytes=0)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in fallback
    assert sorted(r[0] for r in small.select("line_id").collect()) == sorted(r[0] for r in large.select("line_id").collect())


def test_reject_reasons_add_up_to_each_feeds_reject_rate(spark, sf001):
    rates = {r["feed"]: r for r in staging.reject_rate_by_feed(spark, sf001).collect()}
    reasons = staging.reject_reasons_by_feed(spark, sf001).collect()
    summed = {}
    for r in reasons:
        assert r["staged_rows"] == rates[r["feed"]]["staged_rows"]
        summed[r["feed"]] = summed.get(r["feed"], 0) + r["rejected_rows"]
    assert summed == {f: r["rejected_rows"] for f, r in rates.items() if r["rejected_rows"] > 0}
    shares = {}
    for r in reasons:
        shares[r["feed"]] = shares.get(r["feed"], 0.0) + r["reject_share"]
    for f, share in shares.items():
        assert abs(share - rates[f]["reject_rate"]) < 1e-12
