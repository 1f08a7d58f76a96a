"""Streaming jobs converge to the batch result, however the stream is cut into batches."""

import datetime as dt
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from memberstar.jobs import streams, streams_sql
from memberstar.plans import warehouse as wh
from memberstar.session import run_timestamp
from memberstar.streaming import intake, persons, senders
from memberstar.streaming.batches import BatchOutputs
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def landing_dir(spark, sf001):
    """The intake table rewritten as landing files, one per landing month, written in landing order."""
    out = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    lines = spark.read.parquet(f"{sf001}/intake_lines.parquet")
    months = [r[0] for r in lines.select(F.date_format("landed_at", "yyyyMM").alias("m")).distinct().orderBy("m").collect()]
    step = max(1, len(months) // 6)
    for i in range(0, len(months), step):
        chunk = months[i:i + step]
        part = lines.filter(F.date_format("landed_at", "yyyyMM").isin(chunk))
        part.coalesce(1).write.mode("overwrite").parquet(f"{out}/part-{i:04d}")
    return out


def _outputs(spark):
    return BatchOutputs(spark, tempfile.mkdtemp(prefix="stream-", dir="/tmp"))


def _glob(landing_dir):
    return landing_dir + "/part-*"


@pytest.mark.parametrize("per_trigger", [1, None])
def test_landing_counts(spark, sf001, landing_dir, per_trigger):
    stream = intake.read_landed_stream(spark, _glob(landing_dir), per_trigger)
    assert_same_rows(intake.landing_counts(stream, _outputs(spark)), streams_sql.LANDING_COUNTS_SQL, sf001)


@pytest.mark.parametrize("per_trigger", [1, None])
def test_reject_counts_by_hour(spark, sf001, landing_dir, per_trigger):
    stream = intake.read_landed_stream(spark, _glob(landing_dir), per_trigger)
    assert_same_rows(intake.reject_counts_by_hour(stream, _outputs(spark)), streams_sql.REJECT_HOURS_SQL, sf001)


def test_intake_to_core_in_batches(spark, sf001, landing_dir):
    stream = intake.read_landed_stream(spark, _glob(landing_dir), 2)
    out = intake.intake_to_core(stream, _outputs(spark), run_timestamp())
    assert_same_rows(out, streams_sql.INTAKE_REASONS_SQL, sf001)


def test_stream_jobs_on_table(spark, sf001):
    assert_same_rows(streams.stream_landing_counts(spark, sf001), streams_sql.LANDING_COUNTS_SQL, sf001)
    assert_same_rows(streams.stream_intake_to_core(spark, sf001), streams_sql.INTAKE_REASONS_SQL, sf001)


def test_restart_resumes_from_checkpoint(spark, sf001, landing_dir):
    outputs = _outputs(spark)
    first = intake.read_landed_stream(spark, _glob(landing_dir), 1)
    intake.reject_counts_by_hour(first, outputs)
    again = intake.read_landed_stream(spark, _glob(landing_dir), 1)
    assert_same_rows(intake.reject_counts_by_hour(again, outputs), streams_sql.REJECT_HOURS_SQL, sf001)


@pytest.mark.parametrize("compact_every", [100, 2])
def test_merge_person_stream(spark, sf001, compact_every):
    folder = tempfile.mkdtemp(prefix="persons-", dir="/tmp")
    person = spark.read.parquet(f"{sf001}/person.parquet")
    person.orderBy("created_at").repartition(4, F.year("created_at")).write.mode("overwrite").parquet(folder + "/p")
    t = wh.read_inputs(spark, sf001)
    d = wh.extend_dimensions(t)
    stream = persons.read_person_stream(spark, folder + "/p", 1)
    outputs = _outputs(spark)
    out = persons.merge_person_stream(stream, outputs, t["dim_person"], t["health_profile"],
                                      d.dim_sex, d.dim_smoker, d.dim_region, run_timestamp(), compact_every)
    assert len(outputs.batches("dim_person_all")) == len(outputs.batches("dim_person")) // compact_every
    assert_same_rows(out.select("person_id", "age", "children", "sex_key", "smoker_key", "region_key"),
                     streams_sql.MERGED_PERSON_VALUES_SQL, sf001)
    given = spark.read.parquet(f"{sf001}/dim_person.parquet")
    kept = given.alias("g").join(out.alias("o"), "person_id")
    assert kept.filter(F.col("g.person_key") != F.col("o.person_key")).count() == 0
    top = given.agg(F.max("person_key")).first()[0]
    new = out.join(given.select("person_id"), "person_id", "left_anti")
    assert new.filter(F.col("person_key") <= top).count() == 0
    assert new.select("person_key").distinct().count() == new.count()
    # keys continue across micro-batches without gaps
    keys = sorted(r[0] for r in new.select("person_key").collect())
    assert keys == list(range(top + 1, top + 1 + len(keys)))


def test_seen_files_compaction_keeps_the_same_lines(spark):
    t = [dt.datetime(2024, 1, d) for d in range(1, 8)]
    # made-up deliveries per micro-batch: (file_name, landed_at, line_no)
    batches = [
        [("a", t[0], 1), ("a", t[0], 2)],
        [("b", t[1], 1), ("a", t[2], 1)],   # a delivered again later: dropped
        [("a", t[0], 3), ("c", t[3], 1)],   # a late line of a's first delivery: kept
        [("b", t[4], 1), ("c", t[3], 2)],   # b delivered again: dropped
        [("d", t[5], 1), ("a", t[0], 4), ("c", t[6], 1)],
    ]
    expected = [
        {("a", 1), ("a", 2)},
        {("b", 1)},
        {("a", 3), ("c", 1)},
        {("c", 2)},
        {("d", 1), ("a", 4)},
    ]
    for every in (2, 1000):
        outputs = _outputs(spark)
        for bid, rows in enumerate(batches):
            batch = spark.createDataFrame(rows, "file_name string, landed_at timestamp, line_no int")
            kept = intake.first_delivery_lines(batch, outputs, bid, compact_every=every)
            assert {(r["file_name"], r["line_no"]) for r in kept.collect()} == expected[bid], (every, bid)
        assert bool(outputs.batches(intake.SEEN_ALL)) == (every == 2)


def _land(spark, folder, rows):
    """Append one landing file; the members and file names in these tests are made up."""
    schema = "line_id bigint, feed string, file_name string, line_no int, line string, landed_at timestamp"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _delivery(file_name, landed_at, first_id):
    lines = ["age,sex,bmi,children,smoker,region,charges", "30,male,25.5,1,no,northwest,1200.50", "x,male,25.5,1,no,northwest,9.50"]
    return [(first_id + i, "PX1", file_name, i + 1, line, landed_at) for i, line in enumerate(lines)]


def test_called_again_a_job_goes_on_and_takes_the_earliest_delivery(spark):
    data_dir = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    source = data_dir + "/intake_lines.parquet"
    again, original = dt.datetime(2024, 1, 3, 9, 30), dt.datetime(2024, 1, 1, 5, 10)
    _land(spark, source, _delivery("a.csv", again, 1))
    hours = [tuple(r) for r in streams.stream_reject_counts_by_hour(spark, data_dir).collect()]
    assert hours == [("PX1", dt.datetime(2024, 1, 3, 9), 2, 1)]
    assert streams.stream_intake_to_core(spark, data_dir).count() == 2
    _land(spark, source, _delivery("a.csv", original, 4))
    hours = [tuple(r) for r in streams.stream_reject_counts_by_hour(spark, data_dir).collect()]
    assert hours == [("PX1", dt.datetime(2024, 1, 1, 5), 2, 1)]
    outputs = streams.stream_outputs(spark, "reject_counts", source)
    second = spark.read.parquet(outputs.batches("delivery_counts")[1])
    assert [r["landed_at"] for r in second.collect()] == [original]
    _land(spark, source, _delivery("b.csv", again, 7))
    assert streams.stream_intake_to_core(spark, data_dir).count() == 4


def test_person_stream_refuses_a_repeated_person(spark, sf001):
    folder = tempfile.mkdtemp(prefix="persons-", dir="/tmp") + "/p"
    one = spark.read.parquet(f"{sf001}/person.parquet").join(
        spark.read.parquet(f"{sf001}/health_profile.parquet").select("person_id"), "person_id", "left_semi"
    ).filter("sex = 'male' and region = 'southeast'").orderBy("person_id").limit(1)
    one.unionByName(one).write.parquet(folder)
    t = wh.read_inputs(spark, sf001)
    d = wh.extend_dimensions(t)
    outputs = _outputs(spark)
    with pytest.raises(StreamingQueryException, match="more than once"):
        persons.merge_person_stream(persons.read_person_stream(spark, folder), outputs, t["dim_person"],
                                    t["health_profile"], d.dim_sex, d.dim_smoker, d.dim_region, run_timestamp())
    assert outputs.batches("dim_person") == []


@pytest.mark.parametrize("per_trigger", [1, None])
def test_silences(spark, sf001, landing_dir, per_trigger):
    outputs = _outputs(spark)
    found = senders.silent_senders(intake.read_landed_stream(spark, _glob(landing_dir), per_trigger), outputs)
    assert_same_rows(found, streams_sql.SILENCES_SQL, sf001)
    again = senders.silent_senders(intake.read_landed_stream(spark, _glob(landing_dir), per_trigger), outputs)  # nothing new
    assert_same_rows(again, streams_sql.SILENCES_SQL, sf001)


def test_silence_is_reported_before_the_sender_resumes(spark, tmp_path):
    def land(day, feed):  # made-up landings
        row = [(day, feed, "f", 1, "x", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day))]
        spark.createDataFrame(row, "line_id bigint, feed string, file_name string, line_no int, line string, landed_at timestamp").coalesce(
            1).write.parquet(f"{tmp_path}/landed/part-{day:03d}-{feed}")
        found = senders.silent_senders(intake.read_landed_stream(spark, f"{tmp_path}/landed/part-*"), outputs).collect()
        return {(r.feed, r.last_landed_at.day, r.resumed_at and r.resumed_at.day) for r in found}

    outputs = BatchOutputs(spark, f"{tmp_path}/out")
    assert land(0, "a") == set() and land(1, "b") == set()
    assert land(14, "b") == set()  # exactly 14 days after a's landing
    assert land(15, "b") == {("a", 1, None)}
    assert land(20, "a") == {("a", 1, 21)}


@pytest.mark.parametrize("per_trigger", [1, None])
def test_redelivery_changes(spark, sf001, landing_dir, per_trigger):
    stream = intake.read_landed_stream(spark, _glob(landing_dir), per_trigger)
    assert_same_rows(senders.redelivery_changes(stream, _outputs(spark)), streams_sql.REDELIVERY_CHANGES_SQL, sf001)


def test_redeliveries_are_compared_line_by_line(spark, tmp_path):
    deliveries = [(3, "a a b"), (1, "a b b c"), (2, "c b b a"), (5, "A b")]  # made-up files; the original arrives second
    for i, (day, lines) in enumerate(deliveries):
        rows = [(k, "s", "f", k + 1, t, dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)) for k, t in enumerate(lines.split())]
        spark.createDataFrame(rows, "line_id bigint, feed string, file_name string, line_no int, line string, landed_at timestamp").write.parquet(
            f"{tmp_path}/landed/part-{i}")
    found = senders.redelivery_changes(intake.read_landed_stream(spark, f"{tmp_path}/landed/part-*", 1), BatchOutputs(spark, f"{tmp_path}/out"))
    assert {(r.landed_at.day, r.original_landed_at.day, r.lines_added, r.lines_missing) for r in found.collect()} == {
        (2, 1, 0, 0), (3, 1, 1, 2), (5, 1, 1, 3)}


def test_lines_of_a_stream_are_kept_without_gathering_them_in_memory(spark, tmp_path):
    landed = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(k, "s", "f", k + 1, "a", landed) for k in range(3)]  # a made-up file, delivered once
    spark.createDataFrame(rows, "line_id bigint, feed string, file_name string, line_no int, line string, landed_at timestamp").write.parquet(
        f"{tmp_path}/landed/part-0")
    outputs = BatchOutputs(spark, f"{tmp_path}/out")
    assert senders.redelivery_changes(intake.read_landed_stream(spark, f"{tmp_path}/landed/part-*", 1), outputs).isEmpty()
    assert [r.n for r in outputs.read("line_counts", senders.COUNT_SCHEMA).collect()] == [1, 1, 1]
