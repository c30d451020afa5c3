"""The feed plan: every candidate file of a landing snapshot, scanned, conformed and validated.

A landing snapshot is two DataFrames: `files` (file_id, zone, path, modified_at, n_bytes), one
row per file version seen in the landing zones, and `lines` (file_id, line_no, line), the text
of every non-empty file. The plan builds each derived DataFrame lazily and once, so one job
that needs several of them shares the same plan nodes (and Spark can reuse their exchanges).

Every step is a built-in expression, a partially aggregated group-by, or a join with a per-file
table, for which adaptive execution picks the strategy. A file's lines are never gathered
into one task, so one huge file does not serialise the job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.contract import SALES_CONTRACT, FeedContract
from ledgerloom.operators import batches, conform, scan
from ledgerloom.sinks.work import written
from ledgerloom.sources.tables import read_table

# Landing order of batches: modification time, then path, then file id.
LANDING_ORDER = ["modified_at", "path", "file_id"]


@dataclass
class Landing:
    """`files` may have a column `unreadable`: why a file has no lines, null for one that can be read."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str) -> "Landing":
        files = read_table(spark, root, "landed_files").select(
            "file_id", "zone", "path", "modified_at", "n_bytes"
        )
        lines = read_table(spark, root, "feed_lines").select("file_id", "line_no", "line")
        return cls(files, lines)


class FeedPlan:
    """`parse_once`: write the headers, the parsed rows and their groups to shared storage on first use.
    Jobs that need them many times (the loads) ask for it; the others read the feed as it is at each call.
    `keep_rows`: false for jobs that need only totals and checks, which then write no rows.
    `row_revenue`: daily totals also have the exact sum of the revenue that the row table stores, as `row_revenue`."""

    def __init__(self, landing: Landing, contract: FeedContract = SALES_CONTRACT, parse_once: bool = False,
                 keep_rows: bool = True, row_revenue: bool = False):
        self.landing = landing
        self.contract = contract
        self.parse_once = parse_once
        self.keep_rows = keep_rows
        self.row_revenue = row_revenue

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str, contract: FeedContract | None = None,
                    parse_once: bool = False, keep_rows: bool = True, row_revenue: bool = False) -> "FeedPlan":
        if contract is None:
            contract = FeedContract.from_table(read_table(spark, root, "feed_contract"))
        return cls(Landing.from_tables(spark, root), contract, parse_once, keep_rows, row_revenue)

    # --- files -------------------------------------------------------------------------
    @cached_property
    def files(self) -> DataFrame:
        return self.landing.files

    @cached_property
    def candidates(self) -> DataFrame:
        return scan.candidate_files(self.files)

    @cached_property
    def headers(self) -> DataFrame:
        """The headers of candidates. Once they are written, Spark knows how small they are, and joins
        lines to them without a shuffle or sort of all lines."""
        headers = scan.header_table(self.candidates, self.landing.lines, self.contract)
        return written(headers, "headers") if self.parse_once else headers

    # --- rows --------------------------------------------------------------------------
    @cached_property
    def parse_lines(self) -> DataFrame:
        """The lines to parse. A large input has more splits than the cluster has cores; a few big
        row groups would leave the parsing to a few tasks, so they are dealt out first."""
        lines = self.landing.lines
        parallelism = lines.sparkSession.sparkContext.defaultParallelism
        return lines.repartition(parallelism) if lines.rdd.getNumPartitions() < parallelism else lines

    @cached_property
    def scanned(self) -> DataFrame:
        """csv_scan rows: raw cells bound by header name, `extra` for overlong rows."""
        return scan.scan_rows(self.parse_lines, self.headers, self.contract)

    @cached_property
    def tokened(self) -> DataFrame:
        return conform.apply_null_tokens(self.scanned, self.contract)

    @cached_property
    def coerced(self) -> DataFrame:
        """Typed cells before defaults, with `frac` marking a fractional whole-number cell."""
        return conform.coerce_cells(self.tokened, self.contract)

    @cached_property
    def marked(self) -> DataFrame:
        """Coerced rows with defaults for absent columns, `dropped` and its `reason`. Only dropped rows keep
        the text of their `line`, so that it isn't stored for all others."""
        filled = conform.fill_absent_columns(self.coerced, self.contract)
        marked = conform.mark_invalid_keys(filled, self.contract).select(
            "file_id", "line_no", F.when(F.col("dropped"), F.col("line")).alias("line"),
            *self.contract.names, "extra", "frac", "reason", "dropped",
        )
        return written(marked, "parsed-feed") if self.parse_once and self.keep_rows else marked

    # --- groups and per-file checks ------------------------------------------------------
    @cached_property
    def groups(self) -> DataFrame:
        """Per file, sale day and product: the totals of its rows, their number and their `problems`.

        The checks of files follow from these groups, so the rows are parsed once for both. Dropped
        rows lack a key, so they form groups of their own."""
        exact = [F.sum(batches.stored_revenue()).alias("row_revenue")] if self.row_revenue else []
        groups = self.marked.groupBy("file_id", F.to_date("date").alias("sale_date"), "product_id").agg(
            *batches.total_columns(), *exact, F.max("dropped").alias("dropped"), F.count(F.lit(1)).alias("n_rows"),
            F.bit_or(batches.row_problems()).alias("problems"))
        return written(groups, "daily-groups") if self.parse_once else groups

    @cached_property
    def file_checks(self) -> DataFrame:
        """One row per file with data lines: counts and what is wrong with it, partially aggregated."""
        kept, problems = ~F.col("dropped"), F.bit_or("problems")
        checks = batches.rounded_totals(self.groups).groupBy("file_id").agg(
            F.sum("n_rows").alias("rows_read"),
            F.coalesce(F.sum(F.when(F.col("dropped"), F.col("n_rows"))), F.lit(0)).alias("rows_dropped"),
            F.count_if(kept).alias("groups"),
            F.count_if(kept & F.col("total_revenue").isNull()).alias("overflow_groups"),
            *[(problems.bitwiseAND(bit) != 0).alias(name) for name, bit in batches.PROBLEMS.items()],
        )
        return written(checks, "file-checks") if self.parse_once else checks

    @cached_property
    def null_counts(self) -> DataFrame:
        """Per file with data lines, the kept rows that lack a value of the row table."""
        lacks = {"sale_date": "date", "product_id": "product_id", "quantity": "quantity", "price": "price"}
        return self.marked.groupBy("file_id").agg(
            *[F.count_if(~F.col("dropped") & F.col(c).isNull()).alias(f"null_{name}") for name, c in lacks.items()])

    @cached_property
    def failed_files(self) -> DataFrame:
        """Files that do not parse: an overlong row or a fractional whole number. Few, so small."""
        if self.parse_once:
            return self.file_checks.filter("overlong or fractional").select("file_id")
        # Spares the other checks.
        bad = self.marked.groupBy("file_id").agg(F.max(F.col("extra") | F.col("frac")).alias("_bad"))
        return bad.filter("_bad").select("file_id")

    @cached_property
    def parsed_files(self) -> DataFrame:
        """Candidate files that parse: they have a header and no failing row."""
        return self.headers.select("file_id").join(self.failed_files, "file_id", "left_anti")

    # --- cleaned rows ------------------------------------------------------------------
    @cached_property
    def clean(self) -> DataFrame:
        """clean_table: kept rows of files that parse, contract columns in order."""
        kept = self.marked.filter(~F.col("dropped"))
        kept = kept.join(self.failed_files, "file_id", "left_anti")
        return kept.select("file_id", "line_no", *self.contract.names)

    @cached_property
    def transformed(self) -> DataFrame:
        """transform_batch: cleaned rows with revenue = quantity x price in double."""
        return self.clean.withColumn("revenue", batches.revenue())

    @cached_property
    def daily(self) -> DataFrame:
        """daily_product_agg: per file, sale day and product, units and double revenue.

        A sum over only nulls is 0 (units) and 0.0 (revenue)."""
        groups = self.groups.filter("not dropped").drop("dropped", "n_rows", "problems")
        # A join, unlike a window over each file, can be split where a file has very many groups. The
        # failed files are few, so hashing them spares a sort of the groups.
        return groups.join(self.failed_files.hint("shuffle_hash"), "file_id", "left_anti")

    @cached_property
    def stored(self) -> DataFrame:
        """storage_cast + generated_revenue of cleaned rows, with `fits`."""
        return batches.stored_rows(self.clean)

    # --- validation --------------------------------------------------------------------
    @cached_property
    def validation(self) -> DataFrame:
        """batch_validation_report: per candidate file, loadable and the first failing reason."""
        c = F.col
        unreadable = c("unreadable") if "unreadable" in self.candidates.columns else F.lit(None).cast("string")
        files = self.candidates.select("file_id", "zone", "path", "modified_at", "n_bytes", unreadable.alias("unreadable"))
        out = files.join(self.file_checks, "file_id", "left")
        failed = F.coalesce(c("overlong") | c("fractional"), F.lit(False))
        overflow = c("overflow_rows").cast("int") + c("overflow_groups")
        reason = (
            F.when(c("unreadable").isNotNull(), c("unreadable"))
            .when(c("n_bytes") == 0, "empty_file")
            .when(F.coalesce(c("overlong"), F.lit(False)), "overlong_row")
            .when(F.coalesce(c("fractional"), F.lit(False)), "fractional_quantity")
            .otherwise(batches.first_reason(c("null_quantity").cast("int"), c("null_price").cast("int"), overflow))
        )
        return out.select(
            "file_id", "zone", "path", "modified_at", "n_bytes",
            F.coalesce(c("rows_read"), F.lit(0)).alias("rows_read"),
            F.coalesce(c("rows_dropped"), F.lit(0)).alias("rows_dropped"),
            F.when(failed, 0).otherwise(F.coalesce(c("groups"), F.lit(0))).alias("groups"),
            failed.alias("parse_failed"),
            reason.alias("reason"),
        ).withColumn("loadable", F.col("reason").isNull())

    @cached_property
    def loadable_files(self) -> DataFrame:
        return self.validation.filter("loadable").select(
            "file_id", "zone", "path", "modified_at"
        )

    @cached_property
    def appendable(self) -> DataFrame:
        """Stored rows of loadable files, as they would be appended to the row table."""
        rows = self.stored.join(self.loadable_files.select("file_id"), "file_id", "left_semi")
        return rows.select(
            "file_id", "line_no", "sale_date", "product_id", "quantity", "price", "revenue"
        )

    @cached_property
    def updates(self) -> DataFrame:
        """Per loadable file, its daily totals with revenue rounded to cents, and its landing
        order columns: the updates an upsert applies file by file."""
        upd = batches.rounded_totals(self.daily).join(self.loadable_files, "file_id", "inner")
        return upd.select("file_id", "modified_at", "path", "sale_date", "product_id", "total_qty", "total_revenue")
