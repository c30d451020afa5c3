"""Reports that summarise other jobs add up to them."""

from pyspark.sql import functions as F

from ledgerloom.plans import load_jobs, parse_jobs, report_jobs
from ledgerloom.plans.feed import FeedPlan


def test_rejection_summary_adds_up(spark, tables_dir):
    summary = report_jobs.rejection_summary(spark, tables_dir)
    total = summary.agg(F.sum("rows")).collect()[0][0] or 0
    v = FeedPlan.from_tables(spark, tables_dir).validation
    want = v.select(
        F.sum(F.when(F.col("loadable"), F.col("rows_dropped")).otherwise(F.col("rows_read")))
    ).collect()[0][0]
    assert total == want
    reasons = {r.reason for r in summary.select("reason").distinct().collect()}
    assert reasons <= {"no_date", "no_product", "empty_file", "overlong_row", "fractional_quantity",
                       "null_quantity", "null_price", "overflow"}


def test_upsert_preview_equals_written_table(spark, tables_dir):
    preview = load_jobs.upsert_preview(spark, tables_dir)
    written = load_jobs.upsert_aggregates(spark, tables_dir)
    assert preview.exceptAll(written).count() == 0 and written.exceptAll(preview).count() == 0


def test_validation_reasons_cover_run_metrics(spark, tables_dir):
    m = parse_jobs.run_metrics(spark, tables_dir)
    v = parse_jobs.batch_validation_report(spark, tables_dir)
    j = m.join(v, "file_id")
    assert j.filter(F.col("loadable") & (F.col("rows_inserted") != F.col("rows_kept"))).count() == 0
    assert j.filter(~F.col("loadable") & (F.col("rows_inserted") != 0)).count() == 0


def test_full_backfill_keeps_stored_rows_and_grows_ids(spark, tables_dir):
    stored = spark.read.parquet(f"{tables_dir}/clean_rows.parquet")
    after = load_jobs.full_backfill(spark, tables_dir)
    assert stored.exceptAll(after).count() == 0
    new = after.join(stored.select("id"), "id", "left_anti")
    max_stored = stored.agg(F.max("id")).collect()[0][0]
    assert new.agg(F.min("id")).collect()[0][0] == max_stored + 1
    assert after.select("id").distinct().count() == after.count()
    assert new.count() == load_jobs.append_rows(spark, tables_dir).count()
