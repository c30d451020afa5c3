"""Feeds as they really arrive: odd line ends and characters, lines that land between two calls, and
files that arrive late or in great number."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import parse_jobs
from ledgerloom.plans.feed import FeedPlan
from ledgerloom.sinks.work import shared_dir
from ledgerloom.streaming.alerts import DRIFT_ALERTS, read_alerts, start_drift_alerts
from tests.helpers import landing

HEADER = "date,product_id,quantity,price"


@pytest.mark.parametrize("cell, value, reason", [
    ("5 ", None, "null_quantity"), ("5\u0085", None, "null_quantity"), ("1.0000000000000000001", None, "fractional_quantity"),
    ("123456789012345678901.5", None, "fractional_quantity"), ("1e-3", None, "fractional_quantity"), ("1.50e1", 15, None),
    ("120e-1", 12, None), ("0.000", 0, None), ("1e99999999999", None, "null_quantity"), ("99999999999999999999", None, "null_quantity"),
])
def test_whole_numbers_by_their_digits(spark, cell, value, reason):
    plan = FeedPlan(landing(spark, [("incoming/a.csv", f"{HEADER}\n2025-03-01,P1,{cell},1.00")]))
    assert plan.coerced.first()["quantity"] == value or reason == "fractional_quantity"
    assert plan.validation.first()["reason"] == reason


def test_second_call_sees_new_lines(spark):
    root = shared_dir(spark, "test-feed")
    write = lambda files, lines: (files.write.mode("append").parquet(f"{root}/landed_files.parquet"),
                                  lines.write.mode("append").parquet(f"{root}/feed_lines.parquet"))
    feed = landing(spark, [("incoming/a.csv", f"{HEADER}\n2025-03-01,P1,1,1.00")])
    write(feed.files, feed.lines)
    spark.createDataFrame(
        [(1, "date", "timestamp", None, True), (2, "product_id", "string", None, True), (3, "quantity", "bigint", "0", False), (4, "price", "double", "0.0", False)],
        "position int, field string, field_type string, default_value string, required boolean").write.parquet(f"{root}/feed_contract.parquet")
    assert parse_jobs.transform_batch(spark, root).count() == 1
    more = feed.lines.filter("line_no = 2").selectExpr("file_id", "cast(line_no + 1 as int) line_no", "line")
    more.write.mode("append").parquet(f"{root}/feed_lines.parquet")
    assert parse_jobs.transform_batch(spark, root).count() == 2


def test_stream_takes_late_and_crlf_files_once(spark):
    # Made-up deliveries with a column that the contract lacks.
    base = tempfile.mkdtemp(prefix="late-files-")
    landing_root, alerts, checkpoint = f"{base}/landing", f"{base}/alerts", f"{base}/checkpoint"

    def deliver(name, file_id, when, text):
        path = f"{landing_root}/zone=z1/landed_at={when}/file_id={file_id}/name={name}/part-0.txt"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(text)
        os.utime(path, (file_id, file_id))

    run = lambda: start_drift_alerts(spark, landing_root, alerts, checkpoint).awaitTermination()
    deliver("_new.csv", 9_000_000, "2025-03-02 18%3A00%3A00", b"\xef\xbb\xbfdate,product_id,quantity,price,discount\r\n2025-03-01,P1,1,1.00,5\r\n")
    run()
    deliver("late.csv", 1_000_000, "2025-03-01 18%3A00%3A00", "date,product_id,quantity,price,größe\n\u00ff,P1,1,1.00,5".encode())
    deliver("broken.csv", 1_000_001, "2025-03-01 18%3A00%3A00", b"date,product_id,quantity,price,discount\n\xff,P1,1,1.00,5")
    run()
    run()
    got = read_alerts(spark, alerts, DRIFT_ALERTS).select("file_id", "zone", F.col("modified_at").cast("string"), "dropped", "added").collect()
    # The broken file can't be read as text, so it has no header; it raises a load failure instead.
    assert sorted(tuple(r) for r in got) == [(1_000_000, "z1", "2025-03-01 18:00:00", "größe", ""), (9_000_000, "z1", "2025-03-02 18:00:00", "discount", "")]
