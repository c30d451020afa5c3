"""Jobs over files as stores deliver them: exact bytes, any line end, sometimes broken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.feed import FeedPlan
from ledgerloom.plans.load_jobs import backfill, seeded_warehouse
from ledgerloom.sinks.work import shared_dir
from ledgerloom.sources.contents import delivery_contents, landing_from_contents
from ledgerloom.sources.tables import read_table, table_path
from ledgerloom.streaming.alerts import FAILURE_ALERTS, read_alerts, start_failure_alerts


def delivered_file_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every delivered file that can be read and validated; returns the rows added, one per kept
    record. Each file that fails is in the run log with its reason."""
    wh = seeded_warehouse(spark, tables_dir, "delivered_file_load")
    landing = landing_from_contents(delivery_contents(read_table(spark, tables_dir, "delivered_files")))
    backfill(FeedPlan(landing, parse_once=True), wh)
    return wh.loaded_rows().withColumnsRenamed({"file_id": "delivery_id", "line_no": "record_no"})


def load_failure_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the deliveries as a stream and raise an alert, once, for each file that can't be loaded."""
    table = table_path(tables_dir, "delivered_files")
    # The table may be a folder or a single file; a stream takes the latter only as a pattern.
    deliveries = spark.readStream.schema(spark.read.parquet(table).schema).parquet(f"{table}*")
    folder = shared_dir(spark, "load-failures")
    start_failure_alerts(deliveries, f"{folder}/alerts", f"{folder}/checkpoint").awaitTermination()
    return read_alerts(spark, f"{folder}/alerts", FAILURE_ALERTS)
