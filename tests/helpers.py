"""Build small landing snapshots from Python values."""

import datetime as dt

from ledgerloom.plans.feed import Landing

FILES = "file_id bigint, zone string, path string, modified_at timestamp_ntz, n_bytes bigint"
LINES = "file_id bigint, line_no int, line string"


def landing(spark, files_text, start=dt.datetime(2025, 3, 1, 18, 0, 0), first_id=1):
    """files_text: list of (path, text) in landing order, all in zone 'z1'; file ids count from `first_id`."""
    files, lines = [], []
    for i, (path, text) in enumerate(files_text, start=first_id):
        body = text.split("\n") if text else []
        files.append((i, "z1", path, start + dt.timedelta(hours=i), sum(len(b.encode()) + 1 for b in body)))
        lines += [(i, n, b) for n, b in enumerate(body, start=1)]
    return Landing(spark.createDataFrame(files, FILES), spark.createDataFrame(lines, LINES))
