"""One scheduled run against a real landing folder built by the test."""

import calendar
import datetime as dt
import os
import tempfile

import pytest

from ledgerloom.plans.etl_run import NoBatchFound, run_once
from ledgerloom.sinks.work import shared_dir


def write(root, zone, path, text, when):
    full = os.path.join(root, zone, path)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "w") as fh:
        fh.write(text)
    stamp = calendar.timegm(when.timetuple())
    os.utime(full, (stamp, stamp))


def test_run_once_picks_newest_and_replays_nothing(spark):
    # A made-up landing zone with three files.
    root = tempfile.mkdtemp(prefix="landing-")
    day = dt.datetime(2025, 3, 1, 18, 0, 0)
    write(root, "z1", "incoming/sales_2025-03-01.csv", "date,product_id,quantity,price\n2025-03-01,P1,2,1.50\n", day)
    # A hidden-looking candidate and a non-candidate, both newer.
    write(root, "z1", "incoming/_sales_2025-03-02.csv", "date,product_id,quantity,price\n2025-03-02,P2,1,2.00\n",
          day + dt.timedelta(days=1))
    write(root, "z1", "incoming/old/sales_2025-03-03.csv", "date,product_id,quantity\n2025-03-03,P3,1\n",
          day + dt.timedelta(days=2))
    wh_root = shared_dir(spark, "test_run_once")
    with pytest.raises(NoBatchFound):
        run_once(spark, root, wh_root, "z1", day - dt.timedelta(hours=1), run_id=1)
    first = run_once(spark, root, wh_root, "z1", day + dt.timedelta(hours=8), batch_id="b1", run_id=2)
    assert first["outcome"] == "loaded" and first["rows_added"] == 1
    second = run_once(spark, root, wh_root, "z1", day + dt.timedelta(days=3), batch_id="b2", run_id=3)
    assert second["outcome"] == "loaded"
    again = run_once(spark, root, wh_root, "z1", day + dt.timedelta(days=3, hours=1), batch_id="b2", run_id=4)
    assert again["outcome"] == "replay"
    from ledgerloom.sinks.warehouse import Warehouse

    wh = Warehouse(spark, wh_root)
    assert sorted(r.product_id for r in wh.rows().collect()) == ["P1", "P2"]
    assert sorted(r.outcome for r in wh.run_log().collect()) == ["loaded", "loaded", "no_file", "replay"]
    archived = os.listdir(os.path.join(wh_root.replace("file:", ""), "archive_files", "z1"))
    assert "20250302_020000__sales_2025-03-01.csv" in archived
    assert "20250304_180000___sales_2025-03-02.csv" in archived
