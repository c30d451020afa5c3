"""Files as bytes: record ends, quotes, byte-order marks, broken files, and alerts about them."""

import datetime as dt

import pytest
from ledgerloom.plans.delivery_jobs import delivered_file_load, load_failure_alerts
from ledgerloom.sinks.work import shared_dir
from ledgerloom.streaming.alerts import FAILURE_ALERTS, read_alerts, start_failure_alerts

DELIVERIES = "delivery_id long, zone string, name string, delivered_at timestamp_ntz, content binary"
DAY = dt.datetime(2025, 3, 1, 18)
# A made-up file with commas and quotes in quoted fields, blank lines before and between, and no last line end.
TEXT = '\n\ndate,product_id,note,quantity,price\n2025-03-01,P1,"a ""b"", c",1,2.00\n\n2025-03-01,"P,2",,3,1.50\n2025-03-01,P1,x,,2.00'
FIRST = TEXT.rsplit("\n", 1)[0]


def deliveries(spark, contents):
    rows = [(i, "z1", f"sales_{i}.csv", DAY + dt.timedelta(hours=i), bytearray(c)) for i, c in enumerate(contents, start=1)]
    return spark.createDataFrame(rows, DELIVERIES)


def records_by_hand(text):
    """One character at a time: (records with text, whether the file ends inside quotes)."""
    records, record, start, quoted, i = [], "", True, False, 0
    while i < len(text):
        c = text[i]
        if quoted:
            record += c
            if c == '"':
                if text[i + 1:i + 2] == '"':
                    record += '"'
                    i += 1
                else:
                    quoted = False
        elif c in "\r\n":
            records.append(record)
            record, start = "", True
            i += text[i:i + 2] == "\r\n"
        else:
            quoted = start and c == '"'
            record += c
            start = c == ","
            i += 1
            continue
        if c not in "\r\n" or quoted:
            start = False
        i += 1
    return [r for r in [*records, record] if r], quoted


def test_each_failing_file_alerts_once_across_restarts(spark):
    folder = shared_dir(spark, "test-alerts")
    contents = [FIRST.encode(), TEXT.encode(), b"", "﻿\n".encode(), b"date\n", b"\xff\xfe", b'date\n"', b"date\n1,2,3",
                b"date,product_id,quantity\n2025-03-01,P1,2.5", b"date,product_id,quantity\n2025-03-01,P1,99999999999"]
    files = deliveries(spark, contents)
    for part in ("delivery_id <= 4", "delivery_id > 4", "false"):
        files.filter(part).write.mode("append").parquet(f"{folder}/files")
        stream = spark.readStream.schema(DELIVERIES).parquet(f"{folder}/files")
        start_failure_alerts(stream, f"{folder}/alerts", f"{folder}/checkpoint").awaitTermination()
    got = sorted((r.delivery_id, r.name, r.reason) for r in read_alerts(spark, f"{folder}/alerts", FAILURE_ALERTS).collect())
    want = {2: "null_quantity", 3: "empty_file", 4: "empty_file", 6: "not_utf8", 7: "open_quote", 8: "overlong_row",
            9: "fractional_quantity", 10: "overflow"}
    assert got == [(i, f"sales_{i}.csv", reason) for i, reason in want.items()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alerts_and_loads_share_out_the_files(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    failed = {r.delivery_id for r in load_failure_alerts(spark, tables).collect()}
    loaded = {r.delivery_id for r in delivered_file_load(spark, tables).select("delivery_id").distinct().collect()}
    every = {r.delivery_id for r in spark.read.parquet(f"{tables}/delivered_files.parquet").select("delivery_id").collect()}
    assert not failed & loaded and failed | loaded <= every and failed
