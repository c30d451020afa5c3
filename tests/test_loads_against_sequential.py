"""Set-wise loads against a sequential plain-Python execution of the same loads."""

import pytest

from ledgerloom.plans import load_jobs
from tests import brute


@pytest.fixture(scope="module")
def world(spark, tables_dir):
    def read(t):
        return [r.asDict() for r in spark.read.parquet(f"{tables_dir}/{t}.parquet").collect()]

    files, lines, runs = read("landed_files"), read("feed_lines"), read("runs")
    stored = {(r["sale_date"], r["product_id"]): (r["total_qty"], r["total_revenue"]) for r in read("daily_totals")}
    max_id = max(r["id"] for r in read("clean_rows"))
    clean, daily, validation = brute.process(files, lines)
    return dict(files=files, runs=runs, stored=stored, max_id=max_id, clean=clean, daily=daily, validation=validation)


def as_totals(df):
    return {(r.sale_date, r.product_id): (r.total_qty, r.total_revenue) for r in df.collect()}


def test_upsert_aggregates(spark, tables_dir, world):
    want = brute.sequential_upserts(world["files"], world["daily"], world["validation"], world["stored"])
    assert as_totals(load_jobs.upsert_aggregates(spark, tables_dir)) == want


def test_surrogate_ids(spark, tables_dir, world):
    want = brute.sequential_ids(world["files"], world["clean"], world["validation"], world["max_id"])
    got = {(r.file_id, r.line_no): r.id for r in load_jobs.surrogate_id(spark, tables_dir).collect()}
    assert got == want


def test_upsert_overwrite_report(spark, tables_dir, world):
    want = brute.sequential_overwrites(world["files"], world["daily"], world["validation"], world["stored"])
    got = {
        (r.file_id, r.sale_date, r.product_id): ((r.old_qty, r.old_revenue), (r.new_qty, r.new_revenue))
        for r in load_jobs.upsert_overwrite_report(spark, tables_dir).collect()
    }
    assert got == want
