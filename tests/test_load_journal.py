"""Loads from snapshots: replays, loads that broke off, files that arrive late, and refused nulls."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.contract import ROW_TABLE_SCHEMA, TOTALS_TABLE_SCHEMA
from ledgerloom.plans import load_jobs
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sinks.work import shared_dir
from tests.helpers import landing

# Made-up files of one day, in landing order; the third has only a header.
HEADER = "date,product_id,quantity,price"
FILES = [
    ("incoming/a.csv", f"{HEADER}\n2025-03-01,P1,1,2.00\n2025-03-01,P1,1,2.00\n2025-03-01,P2,4,1.00"),
    ("incoming/b.csv", f"{HEADER}\n2025-03-01,P1,5,2.00"),
    ("incoming/c.csv", HEADER),
    ("incoming/d.csv", f"{HEADER}\n2025-03-02,P9,,1.00"),
]
WHOLE = {("P1", 3, Decimal("14.00"), 5, Decimal("10.00")), ("P2", 1, Decimal("4.00"), 4, Decimal("4.00"))}


def tables(wh):
    return {(r.product_id, r.row_count, r.row_revenue, r.total_qty, r.total_revenue) for r in load_jobs.both_tables(wh).collect()}


def finished(wh):
    return {r.file_id for r in wh.journal().filter("finished").collect()}


def test_new_tables_have_the_declared_columns_and_refuse_nulls(spark):
    wh = Warehouse(spark, shared_dir(spark, "test-empty"))
    wh.create_tables()
    types = lambda schema: [(f.name, f.dataType) for f in schema.fields]
    assert types(wh.rows().schema) == types(ROW_TABLE_SCHEMA) and wh.rows().isEmpty()
    assert types(wh.totals().schema) == types(TOTALS_TABLE_SCHEMA) and wh.totals().isEmpty()
    row = spark.sql("select 1L id, date'2025-03-01' sale_date, 'P1' product_id, int(null) quantity, 1.00 price, 1.00 revenue")
    with pytest.raises(Exception, match="null in required column quantity"):
        wh.append_rows(row)
    assert wh.rows().isEmpty()


def test_snapshot_load_equals_direct_loads(spark, tables_dir):
    got = load_jobs.snapshot_load(spark, tables_dir)
    rows = load_jobs.full_backfill(spark, tables_dir).groupBy("sale_date", "product_id").agg(
        F.count("*").alias("row_count"), F.sum(F.col("quantity").cast("long")).alias("row_qty"), F.sum("revenue").cast("decimal(24,2)").alias("row_revenue"))
    totals = load_jobs.upsert_aggregates(spark, tables_dir)
    want = rows.join(totals, ["sale_date", "product_id"], "full_outer").fillna(0, ["row_count", "row_qty"])
    want = want.withColumn("row_revenue", F.coalesce("row_revenue", F.lit(0).cast("decimal(24,2)")))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
