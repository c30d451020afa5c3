"""Jobs that write the target tables: appends, upserts, backfills, snapshots, archive copies,
quarantine, and the replay of the scheduler's runs.

Each job works in a fresh warehouse folder under the session's checkpoint folder, seeded with
the stored tables of the data folder, and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.contract import ROW_TABLE_SCHEMA, TOTALS_KEY, TOTALS_TABLE_COLUMNS
from ledgerloom.functions.naming import archive_name
from ledgerloom.operators.batches import rounded_totals
from ledgerloom.operators.upsert import apply_upserts, last_writer_wins, overwritten_values
from ledgerloom.plans import load as loader
from ledgerloom.plans.feed import LANDING_ORDER, FeedPlan
from ledgerloom.plans.schedule_jobs import choose_files, read_runs, run_outcomes
from ledgerloom.sinks.parquet import read_with_schema
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sinks.work import shared_dir, written
from ledgerloom.sources.tables import read_table, table_path


def seeded_warehouse(spark: SparkSession, tables_dir: str, name: str, rows: bool = True,
                     totals: bool = True) -> Warehouse:
    wh = Warehouse(spark, shared_dir(spark, name))
    wh.create_tables()
    if rows:
        wh.append_rows(read_table(spark, tables_dir, "clean_rows"))
    if totals:
        wh.import_totals(read_table(spark, tables_dir, "daily_totals"))
    return wh


def load_files(plan: FeedPlan, wh: Warehouse) -> DataFrame:
    """Save the snapshots of every loadable file, then load them in landing order. Returns the
    validation of all files: the others' reasons are the report of what failed."""
    checked = written(plan.validation, "validation")
    files = checked.filter("loadable").select("file_id", "path", "modified_at")
    loader.save_snapshots(plan, wh, files)
    loader.load(wh, loader.file_loads(files))
    return checked


def append_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every kept row of each loadable batch to the row table; returns the new rows."""
    wh = seeded_warehouse(spark, tables_dir, "append_rows", totals=False)
    load_files(FeedPlan.from_tables(spark, tables_dir, parse_once=True), wh)
    return wh.loaded_rows()


def surrogate_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The id each appended row receives: growing, unique, reproducible, after the stored ids."""
    plan = FeedPlan.from_tables(spark, tables_dir, parse_once=True)
    stored_max = read_table(spark, tables_dir, "clean_rows").agg(F.max("id")).collect()[0][0] or 0
    from ledgerloom.operators.ids import number_rows

    rows = plan.appendable.join(plan.loadable_files.select("file_id", "modified_at", "path"), "file_id")
    numbered = number_rows(rows, [*LANDING_ORDER, *loader.ROW_ORDER], int(stored_max))
    return numbered.select("file_id", "line_no", "id")


def full_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every loadable candidate file of every zone, in landing order, in one job; returns
    the whole row table afterwards. Files that can't be loaded are listed in the run log."""
    wh = seeded_warehouse(spark, tables_dir, "full_backfill")
    backfill(FeedPlan.from_tables(spark, tables_dir, parse_once=True), wh)
    return wh.rows()


def backfill(plan: FeedPlan, wh: Warehouse) -> None:
    """Load all loadable files and log what became of each file."""
    files = load_files(plan, wh)
    kept = F.when(F.col("loadable"), F.col("rows_read") - F.col("rows_dropped")).otherwise(0)
    wh.write_run_log(files.select(
        F.col("file_id").alias("run_id"), "zone", F.col("modified_at").alias("started_at"),
        F.concat(F.lit("file-"), F.col("file_id").cast("string")).alias("batch_id"), "file_id",
        F.when(F.col("loadable"), "loaded").otherwise("failed").alias("outcome"), "reason",
        kept.alias("rows_added"), F.when(F.col("loadable"), F.col("groups")).otherwise(0).alias("keys_upserted")))


def all_batches_daily_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and stored revenue per day and product over all loadable batches together."""
    plan = FeedPlan.from_tables(spark, tables_dir, parse_once=True, keep_rows=False, row_revenue=True)
    return plan.daily.join(plan.loadable_files.select("file_id"), "file_id", "left_semi").groupBy("sale_date", "product_id").agg(
        F.sum("total_qty").alias("total_qty"),
        F.sum("row_revenue").cast("decimal(24,2)").alias("total_revenue"),
    )


def upsert_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each loadable batch's daily totals into the aggregate table in landing order,
    replacing totals per key; returns the aggregate table afterwards."""
    plan = FeedPlan.from_tables(spark, tables_dir, parse_once=True, keep_rows=False)
    wh = seeded_warehouse(spark, tables_dir, "upsert_aggregates", rows=False)
    wh.upsert_totals(last_writer_wins(plan.updates, TOTALS_KEY, LANDING_ORDER, ["total_qty", "total_revenue"]))
    return wh.totals()


def upsert_in_memory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aggregate table after all upserts, computed without writing (for comparisons)."""
    plan = FeedPlan.from_tables(spark, tables_dir, parse_once=True, keep_rows=False)
    stored = read_table(spark, tables_dir, "daily_totals").select(*TOTALS_TABLE_COLUMNS)
    latest = last_writer_wins(plan.updates, TOTALS_KEY, LANDING_ORDER, ["total_qty", "total_revenue"])
    return apply_upserts(stored, latest, TOTALS_KEY)


def upsert_overwrite_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily total a later batch replaced, with its old and new values."""
    plan = FeedPlan.from_tables(spark, tables_dir, parse_once=True, keep_rows=False)
    stored = read_table(spark, tables_dir, "daily_totals").select(*TOTALS_TABLE_COLUMNS)
    rep = overwritten_values(stored, plan.updates, TOTALS_KEY, LANDING_ORDER, ["total_qty", "total_revenue"])
    return rep.select(
        "file_id", "sale_date", "product_id",
        F.col("old_total_qty").alias("old_qty"), F.col("total_qty").alias("new_qty"),
        F.col("old_total_revenue").alias("old_revenue"), F.col("total_revenue").alias("new_revenue"),
    )


def create_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create both target tables where they already hold data: nothing is lost."""
    wh = seeded_warehouse(spark, tables_dir, "create_tables")
    wh.create_tables()
    return wh.totals()


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored row table read back with its declared types."""
    return read_with_schema(spark, table_path(tables_dir, "clean_rows"), ROW_TABLE_SCHEMA)


def _with_landing_day(plan: FeedPlan, df: DataFrame) -> DataFrame:
    days = plan.candidates.select("file_id", F.to_date("modified_at").alias("landing_day"))
    return df.join(days, "file_id")


def parquet_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save each batch's cleaned rows and daily totals as snapshots, replacing earlier ones of the same
    batch; returns the cleaned snapshots read back."""
    wh = Warehouse(spark, shared_dir(spark, "snapshots"))
    loader.save_snapshots(FeedPlan.from_tables(spark, tables_dir, parse_once=True), wh)
    return wh.cleaned_snapshots().drop("landing_day")


def both_tables(wh: Warehouse) -> DataFrame:
    """Per sale day and product, what the row table sums up to next to the stored totals."""
    rows = wh.rows().groupBy(*TOTALS_KEY).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(F.col("quantity").cast("long")).alias("row_qty"),
        F.sum("revenue").cast("decimal(24,2)").alias("row_revenue"))
    zero = {"row_count": "long", "row_qty": "long", "row_revenue": "decimal(24,2)"}
    return rows.join(wh.totals(), TOTALS_KEY, "full_outer").select(
        *TOTALS_KEY, *[F.coalesce(c, F.lit(0).cast(t)).alias(c) for c, t in zero.items()], "total_qty", "total_revenue")


def snapshot_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the snapshots of every file that parses, then load the target tables from the snapshots
    alone; returns both tables per sale day and product."""
    wh = seeded_warehouse(spark, tables_dir, "snapshot_load")
    loader.save_snapshots(FeedPlan.from_tables(spark, tables_dir, parse_once=True), wh)
    load_from_snapshots(wh, read_table(spark, tables_dir, "landed_files"))
    return both_tables(wh)


def load_from_snapshots(wh: Warehouse, files: DataFrame) -> None:
    """Validate and load those of `files` (file_id, path, modified_at) that have snapshots. No raw text
    is read. Files that are loaded already stay as they are; loads that broke off are completed."""
    loader.load(wh, loader.file_loads(loader.loadable_snapshots(wh, files)))


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine every data row dropped during cleaning, with its raw line and the reason."""
    plan = FeedPlan.from_tables(spark, tables_dir, parse_once=True)
    dropped = plan.marked.filter("dropped").select("file_id", "line_no", "line", "reason")
    dropped = dropped.join(plan.parsed_files, "file_id", "left_semi")
    wh = Warehouse(spark, shared_dir(spark, "rejected_rows"))
    wh.write_quarantine(_with_landing_day(plan, dropped))
    return wh.quarantine().drop("landing_day")


def revenue_rounding_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of loadable batches where the rounded daily total and the sum of stored row revenue
    disagree."""
    plan = FeedPlan.from_tables(spark, tables_dir, parse_once=True, keep_rows=False, row_revenue=True)
    both = rounded_totals(plan.daily).withColumn("gap", F.col("total_revenue") - F.col("row_revenue")).filter("gap != 0")
    return both.join(plan.loadable_files.select("file_id"), "file_id").select(
        "file_id", "sale_date", "product_id", F.col("total_revenue").alias("agg_revenue"), "row_revenue", "gap")


def archive_runs(plan: FeedPlan, runs: DataFrame, wh: Warehouse) -> DataFrame:
    """Archive a copy of the file each run picks; returns the manifest with byte counts."""
    chosen = choose_files(runs, plan.candidates).filter(F.col("file_id").isNotNull())
    manifest = chosen.join(plan.files.select("file_id", "path"), "file_id").select(
        "run_id", "zone", "file_id", archive_name(F.col("started_at"), F.col("path")).alias("archive_name"),
        F.to_date("started_at").alias("archive_day"),
    )
    lines = plan.landing.lines.join(manifest, "file_id", "inner")
    wh.write_archive(manifest, lines)
    sizes = wh.archived_lines().groupBy("run_id").agg(
        F.sum(F.octet_length("line") + 1).cast("long").alias("n_bytes")
    )
    return wh.archive_manifest().join(sizes, "run_id", "left").select(
        "run_id", "zone", "file_id", "archive_name", F.coalesce("n_bytes", F.lit(0)).cast("long").alias("n_bytes")
    )


def raw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An exact, run-time-named copy of every file a run picks; the landed file stays."""
    plan = FeedPlan.from_tables(spark, tables_dir, parse_once=True)
    wh = Warehouse(spark, shared_dir(spark, "raw_archive"))
    out = archive_runs(plan, read_runs(spark, tables_dir), wh)
    return out


def run_schedule(plan: FeedPlan, runs: DataFrame, wh: Warehouse) -> DataFrame:
    """Replay every scheduler run in order against the warehouse: archive each picked file,
    snapshot it, validate it, then append rows and upsert totals of the runs that load.
    Returns the run log."""
    outcomes = written(run_outcomes(runs, plan), "run-outcomes")
    archive_runs(plan, runs, wh)
    loader.save_snapshots(plan, wh, outcomes.filter("file_id is not null").select("file_id").distinct())
    loader.load(wh, loader.run_loads(outcomes.filter("outcome = 'loaded'")))
    wh.write_run_log(outcomes)
    return wh.run_log()


def scheduled_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Execute every scheduler run in order; returns the aggregate table afterwards."""
    plan = FeedPlan.from_tables(spark, tables_dir, parse_once=True)
    wh = seeded_warehouse(spark, tables_dir, "scheduled_etl_run")
    run_schedule(plan, read_runs(spark, tables_dir), wh)
    return wh.totals()


def replayed_batch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: whether it loaded and how many rows it added; a retried or replayed batch id
    adds nothing."""
    plan = FeedPlan.from_tables(spark, tables_dir, parse_once=True)
    wh = seeded_warehouse(spark, tables_dir, "replayed_batch_load", totals=False)
    outcomes = written(run_outcomes(read_runs(spark, tables_dir), plan), "run-outcomes")
    loads = outcomes.filter("outcome = 'loaded'")
    loader.save_snapshots(plan, wh, loads.select("file_id").distinct())
    loader.load(wh, loader.run_loads(loads))
    return outcomes.select("run_id", "file_id", (F.col("outcome") == "loaded").alias("loaded"), "rows_added")


def upsert_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run of the aggregate load: the aggregate table as it would stand after upserting
    every loadable batch in landing order, computed without writing anything."""
    return upsert_in_memory(spark, tables_dir)
