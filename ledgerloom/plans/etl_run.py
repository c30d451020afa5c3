"""One scheduled run against a real landing folder, taking a zone and a run time.

The run lists the zone's folder, takes the newest batch candidate (incoming/*.csv, one level,
modified at or before the run time; ties by greatest name), keeps an archive copy named after
the run time, cleans and aggregates it, writes its snapshots, validates it, and only then
appends its rows and upserts its totals. A run whose batch id already loaded adds nothing; a
run that finds no file fails. Every run leaves one row in the run log.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerloom.contract import SALES_CONTRACT, FeedContract
from ledgerloom.plans import load as loader
from ledgerloom.plans.feed import FeedPlan
from ledgerloom.sinks.warehouse import RUN_LOG_SCHEMA, Warehouse
from ledgerloom.sources.contents import landing_from_contents
from ledgerloom.sources.zone_folders import candidate_listing, copy_file

LOADS = "batch_id string, file_id long, at timestamp_ntz, name string, number long"


class NoBatchFound(RuntimeError):
    pass


def run_once(spark: SparkSession, landing_root: str, warehouse_root: str, zone: str, run_time: dt.datetime,
             batch_id: str | None = None, run_id: int | None = None, contract: FeedContract = SALES_CONTRACT) -> dict:
    """Execute one run; returns its run-log entry as a dict."""
    wh = Warehouse(spark, warehouse_root)
    wh.create_tables()
    entry = {"run_id": run_id, "zone": zone, "started_at": run_time, "batch_id": batch_id, "file_id": None,
             "outcome": "no_file", "reason": None, "rows_added": 0, "keys_upserted": 0}
    files = [f for f in candidate_listing(landing_root, zone) if f["modified_at"] <= run_time]
    if not files:
        _log(spark, wh, entry)
        raise NoBatchFound(f"no CSV file in zone {zone} at {run_time}")
    chosen = max(files, key=lambda f: (f["modified_at"], f["name"]))
    version = f"{zone}/{chosen['name']}@{chosen['modified_at']}"
    file_id = int.from_bytes(hashlib.sha256(version.encode()).digest()[:8], "big") >> 1
    archived = f"{wh.root}/archive_files/{zone}/{run_time:%Y%m%d_%H%M%S}__{chosen['name']}"
    copy_file(spark, f"{landing_root}/{zone}/incoming/{chosen['name']}", archived)

    contents = spark.read.format("binaryFile").load(archived).select(
        F.lit(file_id).alias("file_id"), F.lit(zone).alias("zone"), F.lit(f"incoming/{chosen['name']}").alias("path"),
        F.lit(str(chosen["modified_at"])).cast("timestamp_ntz").alias("modified_at"), "content")
    plan = FeedPlan(landing_from_contents(contents), contract, parse_once=True)
    loader.save_snapshots(plan, wh)
    check = plan.validation.first()  # nothing for a file without a byte, which Spark doesn't read
    entry["file_id"] = file_id
    if check is None or not check.loadable:
        entry.update(outcome="failed", reason=check.reason if check else "empty_file")
    elif batch_id is not None and not wh.journal().filter(F.col("finished") & (F.col("batch_id") == batch_id)).isEmpty():
        entry.update(outcome="replay")
    else:
        load = (batch_id or f"run-{uuid.uuid4().hex}", file_id, run_time, "", run_id or 0)
        loader.load(wh, spark.createDataFrame([load], LOADS))
        entry.update(outcome="loaded", rows_added=check.rows_read - check.rows_dropped, keys_upserted=check.groups)
    _log(spark, wh, entry)
    return entry


def _log(spark: SparkSession, wh: Warehouse, entry: dict) -> None:
    names = [f.name for f in RUN_LOG_SCHEMA.fields if f.name != "run_day"]
    row = spark.createDataFrame([tuple(entry[n] for n in names)], RUN_LOG_SCHEMA.__class__(
        [f for f in RUN_LOG_SCHEMA.fields if f.name != "run_day"]))
    wh.write_run_log(row)
