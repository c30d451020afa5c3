"""The target tables of the sales load, stored as partitioned Parquet under one root folder.

- sales_clean: the row table. Loads only append to it; rows leave it if their load is withdrawn.
- sales_daily_agg: daily totals per (sale_date, product_id), replaced per key by upserts.
  Both lie in a folder for each month, so that changes rewrite only the months they touch. The month is
  part of the folder names, not of the tables.
- row_sources: the batch, file and line that each appended row came from.
- load_journal: which batches have been loaded, which loads broke off, and in which order they count.
- withdrawals: which of these batches have been taken back, or are about to be.
- snapshots (cleaned rows and aggregates per batch, and the list of saved batches), the raw archive,
  the quarantine of rejected rows and the run log sit next to them.

One load at a time may write to a warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.contract import (
    ROW_TABLE_COLUMNS,
    ROW_TABLE_SCHEMA,
    TOTALS_KEY,
    TOTALS_TABLE_COLUMNS,
    TOTALS_TABLE_SCHEMA,
)
from ledgerloom.sinks import parquet
from ledgerloom.sinks.work import written

SALE_MONTH = T.StructField("sale_month", T.StringType(), False)
STORED_ROWS_SCHEMA = T.StructType([*ROW_TABLE_SCHEMA.fields, SALE_MONTH])
STORED_TOTALS_SCHEMA = T.StructType([*TOTALS_TABLE_SCHEMA.fields, SALE_MONTH])
WITHDRAWALS_SCHEMA = T.StructType([T.StructField("batch_id", T.StringType(), False), T.StructField("withdrawn", T.BooleanType(), False)])
ROW_SOURCES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("batch_id", T.StringType(), False),
        T.StructField("file_id", T.LongType(), False),
        T.StructField("line_no", T.IntegerType(), False),
    ]
)
# A load writes one entry when it begins and one when it is finished. `at`, `name`, `number` are the
# batch's place in the order in which loads count.
JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType(), False),
        T.StructField("file_id", T.LongType(), False),
        T.StructField("at", T.TimestampNTZType()),
        T.StructField("name", T.StringType()),
        T.StructField("number", T.LongType()),
        T.StructField("first_id", T.LongType()),
        T.StructField("n_rows", T.LongType(), False),
        T.StructField("finished", T.BooleanType(), False),
    ]
)
CLEANED_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("landing_day", T.DateType()),
    ]
)
AGGREGATE_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("total_qty", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("landing_day", T.DateType()),
    ]
)
SAVED_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), False),
        T.StructField("n_rows", T.LongType(), False),
        T.StructField("landing_day", T.DateType(), False),
        T.StructField("saved_at", T.TimestampType(), False),
    ]
)
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("zone", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("archive_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("archive_day", T.DateType()),
    ]
)
ARCHIVE_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("zone", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("archive_name", T.StringType()),
        T.StructField("archive_day", T.DateType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("landing_day", T.DateType()),
    ]
)
RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("zone", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("rows_added", T.LongType()),
        T.StructField("keys_upserted", T.LongType()),
        T.StructField("run_day", T.DateType()),
    ]
)


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("sale_month", F.date_format("sale_date", "yyyy-MM"))


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_path = f"{self.root}/sales_clean"
        self.totals_path = f"{self.root}/sales_daily_agg"
        self.row_sources_path = f"{self.root}/row_sources"
        self.journal_path = f"{self.root}/load_journal"
        self.withdrawals_path = f"{self.root}/withdrawals"
        self.cleaned_snapshot_path = f"{self.root}/snapshots/cleaned"
        self.aggregate_snapshot_path = f"{self.root}/snapshots/aggregate"
        self.saved_batches_path = f"{self.root}/snapshots/batches"
        self.archive_path = f"{self.root}/archive/lines"
        self.archive_manifest_path = f"{self.root}/archive/manifest"
        self.quarantine_path = f"{self.root}/quarantine"
        self.run_log_path = f"{self.root}/run_log"

    # --- tables ------------------------------------------------------------------------
    def create_tables(self) -> None:
        """Create the row and aggregate tables, and what loads note about them, when absent; existing
        data is kept."""
        parquet.create_if_absent(self.spark, self.rows_path, STORED_ROWS_SCHEMA, ["sale_month"])
        parquet.create_if_absent(self.spark, self.totals_path, STORED_TOTALS_SCHEMA, ["sale_month"])
        parquet.create_if_absent(self.spark, self.row_sources_path, ROW_SOURCES_SCHEMA, [])
        parquet.create_if_absent(self.spark, self.journal_path, JOURNAL_SCHEMA, [])
        parquet.create_if_absent(self.spark, self.withdrawals_path, WITHDRAWALS_SCHEMA, [])

    def rows(self) -> DataFrame:
        return parquet.read_with_schema(self.spark, self.rows_path, STORED_ROWS_SCHEMA).select(*ROW_TABLE_COLUMNS)

    def totals(self) -> DataFrame:
        return parquet.read_with_schema(self.spark, self.totals_path, STORED_TOTALS_SCHEMA).select(*TOTALS_TABLE_COLUMNS)

    def append_rows(self, rows: DataFrame) -> None:
        """Append rows; nothing is deduplicated. A null in any column fails the whole append."""
        parquet.append(with_month(rows), self.rows_path, STORED_ROWS_SCHEMA, ["sale_month"])

    def remove_rows(self, ids: DataFrame) -> None:
        """Remove the rows with these ids; only the months that hold some are rewritten."""
        stored = parquet.read_with_schema(self.spark, self.rows_path, STORED_ROWS_SCHEMA)
        gone = written(stored.select("id", "sale_month").join(ids.select("id"), "id", "left_semi"), "rows-to-remove")
        parquet.merge_partitions(self.spark, self.rows_path, STORED_ROWS_SCHEMA, stored.limit(0), ["id"], "sale_month", replaced=gone)

    def import_totals(self, totals: DataFrame) -> None:
        """Bring totals stored elsewhere into the still empty totals table."""
        parquet.append(with_month(totals), self.totals_path, STORED_TOTALS_SCHEMA, ["sale_month"])

    def upsert_totals(self, latest: DataFrame) -> None:
        """Replace the totals of every key in `latest` (one row per key), insert new keys, keep
        all other keys; only the months holding a key of `latest` are rewritten."""
        parquet.merge_partitions(self.spark, self.totals_path, STORED_TOTALS_SCHEMA, with_month(latest), TOTALS_KEY, "sale_month")

    def replace_totals(self, keys: DataFrame, totals: DataFrame) -> None:
        """Put `totals` in the place of those of all `keys`; a key without new totals goes."""
        parquet.merge_partitions(self.spark, self.totals_path, STORED_TOTALS_SCHEMA, with_month(totals), TOTALS_KEY, "sale_month", replaced=with_month(keys))

    # --- what loads note ---------------------------------------------------------------
    def row_sources(self) -> DataFrame:
        return parquet.read_with_schema(self.spark, self.row_sources_path, ROW_SOURCES_SCHEMA)

    def note_row_sources(self, rows: DataFrame) -> None:
        parquet.conform(rows, ROW_SOURCES_SCHEMA).write.mode("append").parquet(self.row_sources_path)

    def loaded_rows(self) -> DataFrame:
        """The rows that loads have appended, with the file and line of each."""
        return self.row_sources().join(self.rows(), "id").select("file_id", "line_no", *ROW_TABLE_COLUMNS[1:])

    def journal(self) -> DataFrame:
        """One row per batch that a load has begun with; `finished` tells whether it was completed."""
        entries = parquet.read_with_schema(self.spark, self.journal_path, JOURNAL_SCHEMA)
        others = [c for c in JOURNAL_SCHEMA.names if c not in ("batch_id", "finished")]
        last = entries.groupBy("batch_id").agg(F.max_by(F.struct(*others, "finished"), "finished").alias("_last"))
        return last.select("batch_id", "_last.*")

    def note_loads(self, loads: DataFrame, finished: bool) -> None:
        entries = parquet.conform(loads.withColumn("finished", F.lit(finished)), JOURNAL_SCHEMA)
        entries.coalesce(1).write.mode("append").parquet(self.journal_path)

    def withdrawals(self) -> DataFrame:
        """The batches (batch_id) to take back; `withdrawn` tells whether that is done."""
        entries = parquet.read_with_schema(self.spark, self.withdrawals_path, WITHDRAWALS_SCHEMA)
        return entries.groupBy("batch_id").agg(F.max("withdrawn").alias("withdrawn"))

    def note_withdrawals(self, loads: DataFrame, withdrawn: bool) -> None:
        entries = parquet.conform(loads.withColumn("withdrawn", F.lit(withdrawn)), WITHDRAWALS_SCHEMA)
        entries.coalesce(1).write.mode("append").parquet(self.withdrawals_path)

    # --- snapshots, archive, quarantine, run log ------------------------------------------
    def write_snapshots(self, batches: DataFrame, cleaned: DataFrame, daily: DataFrame) -> None:
        """Replace the snapshots of `batches` (file_id, landing_day, n_rows): first their `cleaned` rows, then
        their `daily` totals, and last the list of saved batches, so a batch is on it only if its
        snapshots are whole. Writing a batch twice leaves one copy."""
        days = batches.select("file_id", "landing_day")
        self._replace_snapshots(self.cleaned_snapshot_path, CLEANED_SNAPSHOT_SCHEMA, days, cleaned.join(days, "file_id"))
        self._replace_snapshots(self.aggregate_snapshot_path, AGGREGATE_SNAPSHOT_SCHEMA, days, daily.join(days, "file_id"))
        parquet.create_if_absent(self.spark, self.saved_batches_path, SAVED_BATCHES_SCHEMA, [])
        parquet.append(batches.withColumn("saved_at", F.now()).coalesce(1), self.saved_batches_path, SAVED_BATCHES_SCHEMA, [])

    def _replace_snapshots(self, path: str, schema: T.StructType, batches: DataFrame, rows: DataFrame) -> None:
        parquet.create_if_absent(self.spark, path, schema, ["landing_day"])
        parquet.merge_partitions(self.spark, path, schema, rows, ["file_id"], "landing_day", replaced=batches)

    def snapshots_of(self, batches: DataFrame, aggregate: bool = False) -> DataFrame:
        """The cleaned rows, or aggregates, saved for `batches` (file_id, landing_day)."""
        return self.snapshots_near(batches, aggregate).join(batches.select("file_id").distinct(), "file_id", "left_semi")

    def snapshots_near(self, batches: DataFrame, aggregate: bool = False) -> DataFrame:
        """All that is saved for the landing days of `batches`, for jobs that join it to the batches anyway."""
        table = self.aggregate_snapshots() if aggregate else self.cleaned_snapshots()
        return parquet.in_partitions(table, "landing_day", batches)

    def saved_batches(self) -> DataFrame:
        """The batches with whole snapshots: file_id, n_rows, landing_day."""
        entries = parquet.read_with_schema(self.spark, self.saved_batches_path, SAVED_BATCHES_SCHEMA)
        last = entries.groupBy("file_id").agg(F.max_by(F.struct("n_rows", "landing_day"), "saved_at").alias("_last"))
        return last.select("file_id", "_last.*")

    def cleaned_snapshots(self) -> DataFrame:
        return parquet.read_with_schema(self.spark, self.cleaned_snapshot_path, CLEANED_SNAPSHOT_SCHEMA)

    def aggregate_snapshots(self) -> DataFrame:
        return parquet.read_with_schema(self.spark, self.aggregate_snapshot_path, AGGREGATE_SNAPSHOT_SCHEMA)

    def write_archive(self, manifest: DataFrame, lines: DataFrame) -> None:
        """Archive copies: one manifest row per (run, file) and the file's lines under the
        archive name; a run archives its file again even if an earlier run did."""
        parquet.append(manifest, self.archive_manifest_path, ARCHIVE_MANIFEST_SCHEMA, ["archive_day"])
        parquet.append(lines, self.archive_path, ARCHIVE_SCHEMA, ["archive_day"])

    def archive_manifest(self) -> DataFrame:
        return parquet.read_with_schema(self.spark, self.archive_manifest_path, ARCHIVE_MANIFEST_SCHEMA)

    def archived_lines(self) -> DataFrame:
        return parquet.read_with_schema(self.spark, self.archive_path, ARCHIVE_SCHEMA)

    def write_quarantine(self, rejected: DataFrame) -> None:
        parquet.create_if_absent(self.spark, self.quarantine_path, QUARANTINE_SCHEMA, ["landing_day"])
        parquet.merge_partitions(self.spark, self.quarantine_path, QUARANTINE_SCHEMA, rejected, ["file_id", "line_no"], "landing_day")

    def quarantine(self) -> DataFrame:
        return parquet.read_with_schema(self.spark, self.quarantine_path, QUARANTINE_SCHEMA)

    def write_run_log(self, outcomes: DataFrame) -> None:
        parquet.create_if_absent(self.spark, self.run_log_path, RUN_LOG_SCHEMA, ["run_day"])
        runs = outcomes.withColumn("run_day", F.to_date("started_at"))
        parquet.merge_partitions(self.spark, self.run_log_path, RUN_LOG_SCHEMA, runs, ["run_id"], "run_day")

    def run_log(self) -> DataFrame:
        return parquet.read_with_schema(self.spark, self.run_log_path, RUN_LOG_SCHEMA)
