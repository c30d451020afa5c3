"""Reports over the landing zones and the stored tables: header drift, malformed and repeated
lines, identical reruns, late rows, near-duplicate ids, zone summaries and table checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.contract import TOTALS_KEY
from ledgerloom.functions.csv_fields import split_fields
from ledgerloom.functions.naming import feed_day
from ledgerloom.functions.text import fold_product_id
from ledgerloom.plans.feed import FeedPlan
from ledgerloom.plans.parse_jobs import run_metrics_of
from ledgerloom.sources.tables import read_table


def data_line_counts(plan: FeedPlan) -> DataFrame:
    lines = plan.landing.lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    return lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("data_lines"))


def header_shape_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, data lines, zones and landing days per distinct header text."""
    plan = FeedPlan.from_tables(spark, tables_dir)
    files = plan.headers.select("file_id", "header").join(
        plan.candidates.select("file_id", "zone", "modified_at"), "file_id"
    )
    files = files.join(data_line_counts(plan), "file_id", "left")
    return files.groupBy("header").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("data_lines"), F.lit(0)).cast("long").alias("data_lines"),
        F.countDistinct("zone").alias("zones"),
        F.to_date(F.min("modified_at")).alias("first_day"),
        F.to_date(F.max("modified_at")).alias("last_day"),
    )


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines whose field count differs from the header's, and blank lines."""
    plan = FeedPlan.from_tables(spark, tables_dir)
    data = plan.landing.lines.filter(F.col("line_no") > 1)
    rows = data.join(plan.headers.select("file_id", "n_fields"), "file_id", "inner")
    fields = F.when(F.col("line") == "", F.lit(0)).otherwise(F.size(split_fields(F.col("line"))))
    rows = rows.withColumn("fields", fields.cast("int"))
    kind = (
        F.when(F.col("line") == "", "blank")
        .when(F.col("fields") < F.col("n_fields"), "short")
        .when(F.col("fields") > F.col("n_fields"), "long")
    )
    rows = rows.withColumn("kind", kind).filter(F.col("kind").isNotNull())
    return rows.select(
        "file_id", "line_no", "kind", "fields", F.col("n_fields").cast("int").alias("header_fields")
    )


def duplicate_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows repeated byte for byte within a file: copies and the first line number."""
    plan = FeedPlan.from_tables(spark, tables_dir)
    data = plan.landing.lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    data = data.join(plan.candidates.select("file_id"), "file_id", "left_semi")
    dup = data.groupBy("file_id", "line").agg(
        F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line")
    )
    return dup.filter(F.col("copies") > 1)


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count and two independent order-sensitive 64-bit hash sums of its lines;
    files with equal fingerprints hold the same lines in the same order (up to a 2^-128
    collision chance). Partially aggregated, so a huge file never lands in one task."""
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(20,0)")
    h2 = F.xxhash64(F.lit("fingerprint"), F.col("line"), F.col("line_no")).cast("decimal(20,0)")
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(h1).alias("h1"),
        F.sum(h2).alias("h2"),
        F.max("line_no").alias("last_line"),
    )


def identical_rerun_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files landing again in a zone with byte-identical content, mapped to the earliest copy."""
    files = read_table(spark, tables_dir, "landed_files").filter(F.col("n_bytes") > 0)
    lines = read_table(spark, tables_dir, "feed_lines")
    prints = file_fingerprints(lines)
    f = files.select("file_id", "zone", "modified_at", "n_bytes").join(prints, "file_id")
    sig = ["zone", "n_bytes", "n_lines", "last_line", "h1", "h2"]
    first = f.groupBy(*sig).agg(F.min(F.struct("modified_at", "file_id")).alias("_first"))
    out = f.join(first, sig)
    return out.filter(F.col("_first.file_id") != F.col("file_id")).select(
        "file_id", F.col("_first.file_id").alias("original_id")
    )


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows whose sale day is before the day named in their file's name, per file and day."""
    plan = FeedPlan.from_tables(spark, tables_dir)
    days = plan.candidates.select("file_id", feed_day(F.col("path")).alias("file_day")).filter(
        F.col("file_day").isNotNull()
    )
    rows = plan.transformed.select("file_id", F.to_date("date").alias("sale_date"))
    rows = rows.join(days, "file_id", "inner").filter(F.col("sale_date") < F.col("file_day"))
    return rows.groupBy("file_id", "sale_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.datediff(F.first("file_day"), F.col("sale_date")).cast("int").alias("days_late"),
    )


def near_duplicate_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Written product ids whose folded form (trimmed, NFKC, upper-case) another written id
    shares. Ids are counted first, so the fold runs once per distinct id."""
    plan = FeedPlan.from_tables(spark, tables_dir)
    ids = plan.transformed.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows"))
    ids = ids.withColumn("folded", fold_product_id(F.col("product_id")))
    shared = ids.groupBy("folded").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return ids.join(shared.select("folded"), "folded").select("product_id", "folded", "rows")


def zone_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone and landing day: files, files that cannot load, rows read, kept and dropped."""
    plan = FeedPlan.from_tables(spark, tables_dir)
    files = run_metrics_of(plan, "zone", "modified_at", "loadable")
    return files.groupBy("zone", F.to_date("modified_at").alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(~F.col("loadable")).alias("failed_files"),
        F.sum("rows_read").cast("long").alias("rows_read"),
        F.sum("rows_kept").cast("long").alias("rows_kept"),
        F.sum("rows_dropped").cast("long").alias("rows_dropped"),
    )


def history_daily_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and exact revenue per day and product over the whole stored row table."""
    rows = read_table(spark, tables_dir, "clean_rows")
    return rows.groupBy("sale_date", "product_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("total_qty"), F.sum("revenue").alias("total_revenue")
    )


def row_table_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows repeating every column but id: copies and the first and last id."""
    rows = read_table(spark, tables_dir, "clean_rows")
    g = rows.groupBy("sale_date", "product_id", "quantity", "price").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    return g.filter(F.col("copies") > 1)


def totals_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys where the stored daily totals and the sums over the stored rows disagree."""
    rows = read_table(spark, tables_dir, "clean_rows")
    summed = rows.groupBy(*TOTALS_KEY).agg(
        F.sum(F.col("quantity").cast("long")).alias("summed_qty"), F.sum("revenue").alias("summed_revenue")
    )
    stored = read_table(spark, tables_dir, "daily_totals").select(
        *TOTALS_KEY, F.col("total_qty").alias("stored_qty"), F.col("total_revenue").alias("stored_revenue")
    )
    j = stored.join(summed, TOTALS_KEY, "full_outer")
    differs = (
        F.col("stored_qty").isNull()
        | F.col("summed_qty").isNull()
        | (F.col("stored_qty") != F.col("summed_qty"))
        | (F.col("stored_revenue") != F.col("summed_revenue"))
    )
    return j.filter(differs).select(
        *TOTALS_KEY, "stored_qty", "stored_revenue", "summed_qty", "summed_revenue",
        (F.col("stored_revenue") - F.col("summed_revenue")).alias("diff_revenue"),
    )


def primary_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that repeat where the targets require them unique: row ids, stored daily totals,
    and daily keys that several loadable batches would write in one combined update."""
    rows = read_table(spark, tables_dir, "clean_rows")
    ids = rows.groupBy("id").agg(F.count(F.lit(1)).alias("occurrences")).filter("occurrences > 1")
    ids = ids.select(F.lit("clean_rows").alias("target"), F.col("id").cast("string").alias("key_text"), "occurrences")
    key_text = F.concat(F.date_format("sale_date", "yyyy-MM-dd"), F.lit("|"), F.col("product_id"))
    stored = read_table(spark, tables_dir, "daily_totals").groupBy(*TOTALS_KEY).agg(
        F.count(F.lit(1)).alias("occurrences")
    ).filter("occurrences > 1")
    plan = FeedPlan.from_tables(spark, tables_dir, parse_once=True, keep_rows=False)
    batches = plan.updates.groupBy(*TOTALS_KEY).agg(F.countDistinct("file_id").alias("occurrences")).filter(
        "occurrences > 1"
    )
    keys = stored.unionByName(batches).groupBy(*TOTALS_KEY).agg(F.max("occurrences").alias("occurrences"))
    keys = keys.select(F.lit("daily_totals").alias("target"), key_text.alias("key_text"), "occurrences")
    return ids.unionByName(keys)


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What did not reach the tables, and why, per zone, landing day and reason: every data
    line of a file that fails validation counts under the file's reason; in files that load,
    each row dropped for a missing key counts under its own reason."""
    plan = FeedPlan.from_tables(spark, tables_dir)
    v = plan.validation.select(
        "file_id", "zone", F.to_date("modified_at").alias("day"), "reason", "rows_read", "loadable"
    )
    failed = v.filter(~F.col("loadable")).select(
        "zone", "day", "reason", "file_id", F.col("rows_read").cast("long").alias("rows")
    )
    dropped = plan.marked.filter("dropped").groupBy("file_id", "reason").agg(F.count(F.lit(1)).alias("rows"))
    dropped = dropped.join(v.filter("loadable").select("file_id", "zone", "day"), "file_id").select(
        "zone", "day", "reason", "file_id", "rows"
    )
    return failed.unionByName(dropped).groupBy("zone", "day", "reason").agg(
        F.countDistinct("file_id").alias("files"), F.sum("rows").cast("long").alias("rows")
    )
