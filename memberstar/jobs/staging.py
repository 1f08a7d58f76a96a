"""Jobs over landed member files: layout, staging, typing, validation and rejects.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame. Jobs that the load publishes (staging table, reject log)
write a new snapshot under the output root and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberstar.operators import reject_shift
from memberstar.operators.keys import assign_dense_keys
from memberstar.operators.validate import REGIONS, SEXES, SMOKER_VALUES, all_failures, typed_columns
from memberstar.plans.staging import STAGING_ORDER, StagedRows, label_lines, split_staged, stage_rows
from memberstar.session import new_run_id, output_root, run_timestamp
from memberstar.sources import intake
from memberstar.sources.intake import INTAKE_FIELDS
from memberstar.sources.tables import SnapshotStore, read_table

# Width of every staged text field.
STAGING_FIELD_WIDTH = 50
PREVIEW_ROWS = 10


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "intake_lines", intake.INTAKE_COLUMNS)


def staged(spark: SparkSession, data_dir: str) -> StagedRows:
    return stage_rows(landed_lines(spark, data_dir))


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line split into its seven raw fields."""
    return intake.split_fields(read_table(spark, data_dir, "intake_lines", ["line_id", "line"]))


def stage_intake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging table (earliest delivery per file, line 1 skipped) and return it."""
    rows = staged(spark, data_dir).rows.select("row_id", "file_name", "line_no", *INTAKE_FIELDS)
    store = SnapshotStore(spark, output_root(spark) + "/staging")
    snap = new_run_id()
    out = store.write(rows, snap, "insurance_raw")
    store.publish(snap, ["insurance_raw"])
    return out


def number_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense lineage id of every staged line, in file path then line order."""
    lines = intake.staged_lines(landed_lines(spark, data_dir)).select("line_id", "file_name", "line_no")
    return assign_dense_keys(lines, STAGING_ORDER, "row_id").select("row_id", "line_id", "file_name", "line_no")


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivery with size, header state, staging use and lateness."""
    return intake.file_manifest(landed_lines(spark, data_dir))


def feed_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender: deliveries, distinct files, redeliveries, late deliveries, worst lateness, headerless files.

    Built on the file manifest; lets operations chase senders whose files
    arrive late, twice, or without the expected header.
    """
    manifest = intake.file_manifest(landed_lines(spark, data_dir))
    return manifest.groupBy("feed").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("file_name").alias("files"),
        F.count_if(~F.col("staged")).alias("redeliveries"),
        F.count_if(F.col("days_late") > 0).alias("late_deliveries"),
        F.max("days_late").alias("max_days_late"),
        F.count_if(F.col("staged") & ~F.col("header_ok")).alias("headerless_files"),
    )


def preview_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten staged rows, for a visual alignment check."""
    first = split_staged(landed_lines(spark, data_dir)).orderBy(*STAGING_ORDER).limit(PREVIEW_ROWS)
    place = F.row_number().over(Window.orderBy(*STAGING_ORDER)).cast("bigint")
    return first.select(place.alias("row_id"), *INTAKE_FIELDS)


def check_field_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged fields longer than the staging width, one row per row and field."""
    raw = staged(spark, data_dir).raw()
    too_long = F.greatest(*[F.coalesce(F.char_length(c), F.lit(0)) for c in INTAKE_FIELDS]) > STAGING_FIELD_WIDTH
    pairs = ", ".join(f"'{c}', `{c}`" for c in INTAKE_FIELDS)
    fields = raw.filter(too_long).selectExpr("row_id", f"stack({len(INTAKE_FIELDS)}, {pairs}) AS (column_name, text)")
    return (
        fields.filter(F.char_length("text") > STAGING_FIELD_WIDTH)
        .select("row_id", "column_name", F.char_length("text").cast("int").alias("length"))
    )


def typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned and typed fields of every staged row."""
    return staged(spark, data_dir).typed()


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw sex, smoker and region spelling normalizes, and how often it occurs (one scan)."""
    rows = intake_labelled(spark, data_dir)
    spellings = rows.selectExpr("stack(3, 'sex', sex, 'smoker', smoker, 'region', region) AS (attribute, raw_value)")
    counted = spellings.groupBy("attribute", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    normalized = F.lower(F.trim("raw_value"))
    legal = (
        F.when(F.col("attribute") == "sex", normalized.isin(*SEXES))
        .when(F.col("attribute") == "smoker", normalized.isin(*SMOKER_VALUES))
        .otherwise(normalized.isin(*REGIONS))
    )
    return counted.select("attribute", "raw_value", normalized.alias("normalized"),
                          F.coalesce(legal, F.lit(False)).alias("valid"), "rows")


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first validation rule each staged row fails, or NULL."""
    return staged(spark, data_dir).rows.select("row_id", "reject_reason")


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows that pass every rule."""
    return staged(spark, data_dir).valid.select("row_id", "age_i", "sex_txt", "bmi_d", "children_i", "smoker_txt", "region_txt", "charges_d")


def reject_entries(rows: StagedRows, rejected_at) -> DataFrame:
    return rows.rejects.select(
        "reject_id", "row_id", "reject_reason", F.lit(rejected_at).cast("timestamp").alias("rejected_at")
    )


def reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the reject log (one entry per failed staged row) and return it."""
    log = reject_entries(staged(spark, data_dir), run_timestamp())
    store = SnapshotStore(spark, output_root(spark) + "/rejects")
    snap = new_run_id()
    out = store.write(log, snap, "insurance_rejects")
    store.publish(snap, ["insurance_rejects"])
    return out


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per validation reason.

    The valid rows' group counts no reason and drops out after counting. A filter on
    the reason would be pushed below the typing, which would then run again for each rule.
    """
    counted = intake_labelled(spark, data_dir).groupBy("reject_reason").agg(F.count("reject_reason").alias("rows"))
    return counted.filter(F.col("rows") > 0)


def latest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest reject-log entries, newest first."""
    log = reject_entries(staged(spark, data_dir), run_timestamp())
    return log.orderBy(F.desc("reject_id")).limit(10)


def reject_rate_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows, rejected rows and reject rate per sender."""
    rows = intake_labelled(spark, data_dir)
    return (
        rows.groupBy("feed")
        .agg(
            F.count(F.lit(1)).alias("staged_rows"),
            F.count_if(F.col("reject_reason").isNotNull()).alias("rejected_rows"),
        )
        .withColumn("reject_rate", (F.col("rejected_rows") / F.col("staged_rows")).cast("double"))
    )


def reject_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows, rejected rows and reject rate per month of the file date in the path: the quality trend."""
    rows = intake_labelled(spark, data_dir)
    month = F.trunc(intake.path_date("file_name"), "month").alias("file_month")
    return (
        rows.groupBy(month)
        .agg(
            F.count(F.lit(1)).alias("staged_rows"),
            F.count_if(F.col("reject_reason").isNotNull()).alias("rejected_rows"),
        )
        .withColumn("reject_rate", (F.col("rejected_rows") / F.col("staged_rows")).cast("double"))
    )


def reject_reasons_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender and validation reason: rejected rows and their share of the sender's staged rows.

    One scan and one aggregate by (feed, reason), passing rows included as a
    NULL reason; the sender totals are summed over that small aggregate, so a
    sender holding a large share of the lines adds no extra pass.
    """
    counted = intake_labelled(spark, data_dir).groupBy("feed", "reject_reason").agg(
        F.count(F.lit(1)).alias("rows")
    )
    staged_rows = F.sum("rows").over(Window.partitionBy("feed"))
    return (
        counted.select("feed", "reject_reason", "rows", staged_rows.alias("staged_rows"))
        .filter(F.col("reject_reason").isNotNull())
        .select(
            "feed", "reject_reason", F.col("rows").alias("rejected_rows"), F.col("staged_rows").cast("bigint"),
            (F.col("rows") / F.col("staged_rows")).cast("double").alias("reject_share"),
        )
    )


def intake_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines with their reasons, unnumbered: totals need no row ids."""
    return label_lines(landed_lines(spark, data_dir))


def repeated_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of staged rows whose seven raw fields are identical, with their size and first row id."""
    raw = staged(spark, data_dir).raw()
    return (
        raw.groupBy(*INTAKE_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("row_id").alias("first_row_id"))
        .filter(F.col("copies") > 1)
    )


def approx_distinct_records_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per sender and an estimate of how many distinct line texts they hold (HyperLogLog++, 1% target error)."""
    lines = read_table(spark, data_dir, "intake_lines", ["feed", "line"])
    return lines.groupBy("feed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("line", rsd=0.01).alias("distinct_lines"),
    )


def reject_rate_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender, the file date since which its reject rate has differed most from before."""
    rows = label_lines(landed_lines(spark, data_dir)).select(
        "feed", intake.path_date("file_name").alias("file_date"), F.col("reject_reason").isNotNull().alias("rejected"))
    return reject_shift.reject_rate_shift(rows)


RETURNED_SCHEMA = "feed string, file_name string, line_no int, line string, reasons array<string>"


def return_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every sender's rejected lines, as delivered and with all reasons, into a folder of its own.

    Lines are dealt by sender before they are written, and a sender with very many
    is split, so a folder has a few files however many tasks read the lines.
    """
    lines = intake.staged_lines(landed_lines(spark, data_dir))
    columns = ("feed", "file_name", "line_no", "line")
    typed = lines.select(*columns, *intake.field_columns("line")).select(*columns, *typed_columns())
    judged = typed.select(*columns, all_failures().alias("reasons"))
    # not a filter: Spark would push it down and type every field again for each rule
    returned = judged.select(F.inline(F.when(F.size("reasons") > 0, F.array(F.struct(*columns, "reasons")))))
    folder = f"{output_root(spark)}/returned_lines/{new_run_id()}"
    returned.hint("rebalance", "feed").write.partitionBy("feed").parquet(folder)
    return spark.read.schema(RETURNED_SCHEMA).parquet(folder).select("feed", "file_name", "line_no", "line", "reasons")
