"""Alerts about landed files, raised once per file as it arrives.

Each micro-batch writes its alerts to a folder of its own, named after its number. A micro-batch that is
repeated after a stop writes the same folder again, so no alert appears twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.contract import SALES_CONTRACT, FeedContract
from ledgerloom.operators.drift import drift_alerts
from ledgerloom.plans.feed import FeedPlan
from ledgerloom.sinks.work import path_exists
from ledgerloom.sources.contents import delivery_contents, landing_from_contents
from ledgerloom.sources.zone_folders import delivery_stream
from ledgerloom.streaming.ingest import start_stream

DRIFT_ALERTS = "file_id long, zone string, modified_at timestamp_ntz, dropped string, added string"
FAILURE_ALERTS = "delivery_id long, zone string, name string, delivered_at timestamp_ntz, reason string"


def read_alerts(spark: SparkSession, alerts_path: str, schema: str) -> DataFrame:
    if not path_exists(spark, alerts_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(alerts_path)


def _write(alerts: DataFrame, alerts_path: str, number: int) -> None:
    alerts.write.mode("overwrite").parquet(f"{alerts_path}/batch-{number}")


def start_drift_alerts(spark: SparkSession, landing_root: str, alerts_path: str, checkpoint: str,
                       contract: FeedContract = SALES_CONTRACT, available_now: bool = True, packed: bool = False) -> StreamingQuery:
    """An alert for every file in the delivery folders, or `packed` deliveries, whose header drifts from the contract."""
    def alert(files: DataFrame, number: int) -> None:
        plan = FeedPlan(landing_from_contents(files, headers_only=True), contract)
        _write(drift_alerts(plan.headers, plan.candidates, contract), alerts_path, number)

    return start_stream(delivery_stream(spark, landing_root, packed), alert, checkpoint, available_now)


def failing_deliveries(deliveries: DataFrame, contract: FeedContract = SALES_CONTRACT) -> DataFrame:
    """The deliveries (see `delivery_contents`) that can't be loaded, with the first reason that applies."""
    plan = FeedPlan(landing_from_contents(delivery_contents(deliveries)), contract)
    reasons = plan.validation.filter("not loadable").select(F.col("file_id").alias("delivery_id"), "reason")
    return deliveries.select("delivery_id", "zone", "name", "delivered_at").join(reasons, "delivery_id")


def start_failure_alerts(deliveries: DataFrame, alerts_path: str, checkpoint: str,
                         contract: FeedContract = SALES_CONTRACT, available_now: bool = True) -> StreamingQuery:
    """An alert for every row of the stream `deliveries` that can't be loaded."""
    each = lambda rows, number: _write(failing_deliveries(rows, contract), alerts_path, number)
    return start_stream(deliveries, each, checkpoint, available_now)
