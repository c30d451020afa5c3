"""Jobs over one landing snapshot that parse, conform, aggregate and validate each batch.

Every function takes a SparkSession and the folder holding the landing tables
(landed_files, feed_lines, feed_contract) and returns a lazily evaluated DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.contract import ROW_TABLE_SOURCES
from ledgerloom.functions.coerce import fractional_flag, stage_cells
from ledgerloom.operators.drift import schema_drift
from ledgerloom.plans.feed import FeedPlan
from ledgerloom.plans.load import save_snapshots
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sinks.work import shared_dir

KEY = ["file_id", "line_no"]


def plan_for(spark: SparkSession, tables_dir: str) -> FeedPlan:
    return FeedPlan.from_tables(spark, tables_dir)


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candidate file's data lines as raw text cells bound to header names."""
    p = plan_for(spark, tables_dir)
    return p.scanned.select(*KEY, *p.contract.names, "extra")


def null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract cells with the standard missing-value tokens turned into null."""
    p = plan_for(spark, tables_dir)
    return p.tokened.select(*KEY, *p.contract.names)


def coerce_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date cell as a timestamp; anything but a full ISO date (and time) is null."""
    return plan_for(spark, tables_dir).coerced.select(*KEY, "date")


def coerce_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product id exactly as written."""
    return plan_for(spark, tables_dir).coerced.select(*KEY, "product_id")


def coerce_integer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity as a whole number; a fractional quantity fails every row of its file."""
    p = plan_for(spark, tables_dir)
    staged = stage_cells(p.tokened.select("file_id", "quantity"), [p.contract.field("quantity")])
    failing = staged.filter(fractional_flag(staged, [p.contract.field("quantity")]))
    failing = failing.select("file_id").distinct()
    rows = p.coerced.join(failing.withColumn("_fail", F.lit(True)), "file_id", "left")
    fail = F.coalesce(F.col("_fail"), F.lit(False))
    return rows.select(
        *KEY,
        F.when(~fail, F.col("quantity")).alias("quantity"),
        F.when(fail, "fail").otherwise("ok").alias("status"),
    )


def coerce_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price as a double; anything but a plain decimal number is null."""
    return plan_for(spark, tables_dir).coerced.select(*KEY, "price")


def drop_unexpected_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per header position: the name, and whether it binds a contract field (first exact match)."""
    p = plan_for(spark, tables_dir)
    names = F.array(*[F.lit(n) for n in p.contract.names])
    rows = p.headers.select("file_id", "names", F.posexplode("names").alias("pos0", "name"))
    kept = F.array_contains(names, F.col("name")) & (
        F.array_position("names", F.col("name")) == F.col("pos0") + 1
    )
    return rows.select(
        "file_id", (F.col("pos0") + 1).cast("int").alias("position"), "name", kept.alias("kept")
    )


def add_missing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and contract field: whether the header has it, and the default filled when not."""
    p = plan_for(spark, tables_dir)
    fields = F.array(
        *[
            F.struct(F.lit(f.name).alias("field"), F.lit(f.default).cast("string").alias("default"))
            for f in p.contract.fields
        ]
    )
    rows = p.headers.select("file_id", "names", F.explode(fields).alias("f"))
    present = F.array_contains("names", F.col("f.field"))
    return rows.select(
        "file_id",
        F.col("f.field").alias("field"),
        present.alias("present"),
        F.when(~present, F.col("f.default")).alias("fill_value"),
    )


def drop_invalid_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data line: dropped when date or product id is missing after coercion, and why."""
    return plan_for(spark, tables_dir).marked.select(*KEY, "dropped", "reason")


def clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows of every file that parses, in contract column order."""
    return plan_for(spark, tables_dir).clean


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: header names dropped as unexpected (or repeated) and contract fields added."""
    p = plan_for(spark, tables_dir)
    return schema_drift(p.headers, p.contract)


def row_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of each kept row: quantity x price in double, discount ignored."""
    return plan_for(spark, tables_dir).transformed.select(*KEY, "revenue")


def sale_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar day of each kept row's timestamp, without any time-zone shift."""
    return plan_for(spark, tables_dir).clean.select(*KEY, F.to_date("date").alias("sale_date"))


def storage_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows narrowed to the stored types, with `fits` when the row table can hold them."""
    return plan_for(spark, tables_dir).stored.select(
        *KEY, "sale_date", "quantity", "price", "fits"
    )


def generated_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored revenue recomputed exactly from the stored, rounded price."""
    return plan_for(spark, tables_dir).stored.filter("fits").select(*KEY, "revenue")


def transform_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn every batch into its two snapshots; returns the cleaned one: typed rows with double revenue."""
    wh = Warehouse(spark, shared_dir(spark, "transformed-batches"))
    save_snapshots(FeedPlan.from_tables(spark, tables_dir, parse_once=True), wh)
    return wh.cleaned_snapshots().drop("landing_day")


def daily_product_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per file, sale day and product: the daily summary of each batch."""
    return plan_for(spark, tables_dir).daily


def sorted_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary ordered by file, day and product (code-point order)."""
    return plan_for(spark, tables_dir).daily.orderBy("file_id", "sale_date", "product_id")


def load_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows shaped to the row table's columns and order, values unchanged."""
    rows = plan_for(spark, tables_dir).transformed
    return project_for_load(rows)


def project_for_load(rows: DataFrame) -> DataFrame:
    """The columns that a load writes to the row table, in its order, after each row's place."""
    return rows.select(*KEY, *[F.col(source).alias(column) for column, source in ROW_TABLE_SOURCES.items()])


def batch_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per candidate file: whether it may load, and the first reason it may not."""
    return plan_for(spark, tables_dir).validation.select("file_id", "loadable", "reason")


def not_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file that parses: nulls each required stored column would receive, and whether it passes."""
    p = plan_for(spark, tables_dir)
    out = p.parsed_files.join(p.null_counts, "file_id", "left")
    cols = ["null_sale_date", "null_product_id", "null_quantity", "null_price"]
    out = out.select("file_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
    passed = F.lit(True)
    for c in cols:
        passed = passed & (F.col(c) == 0)
    return out.withColumn("passed", passed)


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per candidate file: rows read, dropped, kept, inserted and upserted, and groups."""
    return run_metrics_of(plan_for(spark, tables_dir))


def run_metrics_of(p: FeedPlan, *keep: str) -> DataFrame:
    """`keep`: more columns of the files' validation."""
    v = p.validation
    failed = F.col("parse_failed") | (F.col("n_bytes") == 0)
    zero = F.lit(0).cast("long")
    dropped = F.when(failed, zero).otherwise(F.col("rows_dropped").cast("long"))
    kept = F.when(failed, zero).otherwise((F.col("rows_read") - F.col("rows_dropped")).cast("long"))
    groups = F.when(failed, zero).otherwise(F.col("groups").cast("long"))
    return v.select(
        "file_id",
        F.col("rows_read").cast("long").alias("rows_read"),
        dropped.alias("rows_dropped"),
        kept.alias("rows_kept"),
        groups.alias("groups"),
        F.when(F.col("loadable"), kept).otherwise(zero).alias("rows_inserted"),
        F.when(F.col("loadable"), groups).otherwise(zero).alias("keys_upserted"),
        *keep,
    )
