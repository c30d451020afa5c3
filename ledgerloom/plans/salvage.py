"""Rows that a normal load leaves out, judged one by one.

A load refuses a whole file for one bad row, a header with other capitals or day-first dates. Here each
left-out row is read again, more leniently, and counts for itself: the good ones are appended, the
others go to quarantine with their reason.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.contract import FeedContract
from ledgerloom.functions.coerce import strip_space
from ledgerloom.operators import batches, conform, scan
from ledgerloom.operators.ids import number_rows
from ledgerloom.plans.feed import FeedPlan
from ledgerloom.plans.load import last_id
from ledgerloom.plans.load_jobs import seeded_warehouse
from ledgerloom.sinks.warehouse import Warehouse
from ledgerloom.sinks.work import written

BATCH = "salvaged"  # the batch that salvaged rows are noted under
DAY_FIRST = r"^(\d{2})/(\d{2})/(\d{4})\z"


def _lower(name: Column) -> Column:
    """ASCII letters in lower case; all others stay."""
    return F.translate(name, string.ascii_uppercase, string.ascii_lowercase)


def lenient_headers(headers: DataFrame, contract: FeedContract) -> DataFrame:
    """`headers` where a field that no name equals takes the first name that differs only in capitals."""
    lowered = F.transform("names", _lower)
    place = lambda n: F.array_position(lowered, _lower(F.lit(n))).cast("int")
    return headers.withColumns({scan.pos_col(n): F.when(F.col(scan.pos_col(n)) > 0, F.col(scan.pos_col(n))).otherwise(place(n)) for n in contract.names})


def left_out_lines(plan: FeedPlan) -> DataFrame:
    """The data lines that a load doesn't append: dropped ones, and all lines of failed files."""
    files = written(plan.validation.select("file_id", "loadable"), "validation")
    dropped = plan.marked.filter("dropped").join(files.filter("loadable"), "file_id").select("file_id", "line_no", "line")
    failed = files.filter("not loadable").join(plan.headers.select("file_id"), "file_id")
    return dropped.unionByName(scan.data_lines(plan.landing.lines).join(failed, "file_id").select(*dropped.columns))


def judged_rows(lines: DataFrame, headers: DataFrame, contract: FeedContract) -> DataFrame:
    """Each line with its typed cells, and the `reason` why the row table can't take it, or null."""
    cells = conform.apply_null_tokens(scan.scan_rows(lines, lenient_headers(headers, contract), contract), contract)
    dates = [f.name for f in contract.fields if f.field_type == "timestamp"]
    cells = cells.withColumns({n: F.regexp_replace(strip_space(F.col(n)), DAY_FIRST, "$3-$2-$1") for n in dates})
    rows = conform.fill_absent_columns(conform.coerce_cells(cells, contract), contract)
    q, p = F.col("quantity"), F.col("price")
    reason = (
        F.when(F.col("extra"), "overlong_row").when(F.col("frac"), "fractional_quantity")
        .otherwise(F.coalesce(conform.drop_reason(contract), batches.first_reason(
            q.isNull().cast("int"), p.isNull().cast("int"), batches.row_overflows(q, p).cast("int"))))
    )
    return rows.select("file_id", "line_no", "line", *contract.names, reason.alias("reason"))


def salvage(plan: FeedPlan, wh: Warehouse) -> None:
    """Append the good rows among those that loads of the plan's files leave out, and quarantine the rest.

    Rows that were salvaged before are left out. Ids are noted before their rows are appended, so
    a run that broke off is completed by the next one.
    """
    judged = written(judged_rows(left_out_lines(plan), plan.headers, plan.contract), "judged-lines")
    good, place = batches.stored_rows(judged.filter("reason is null")), ["file_id", "line_no"]
    noted = lambda: wh.row_sources().filter(F.col("batch_id") == BATCH)
    new = good.select(*place).join(noted(), place, "left_anti")
    wh.note_row_sources(number_rows(new, place, last_id(wh)).withColumn("batch_id", F.lit(BATCH)))
    wh.append_rows(good.join(noted().select("id", *place), place).join(wh.rows().select("id"), "id", "left_anti"))
    days = plan.candidates.select("file_id", F.to_date("modified_at").alias("landing_day"))
    wh.write_quarantine(judged.filter("reason is not null").join(days, "file_id"))


def salvage_failed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the good rows of failed files, and dropped rows that can be read after all, to the stored ones;
    returns the added rows."""
    wh = seeded_warehouse(spark, tables_dir, "salvage", totals=False)
    salvage(FeedPlan.from_tables(spark, tables_dir, parse_once=True), wh)
    return wh.loaded_rows()
