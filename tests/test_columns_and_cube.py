"""Column profiles and the sales cube, against plain Python over the same tables."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product

from ledgerloom.plans import cube_jobs, profile_jobs
from tests import brute


def test_column_profile(spark, tables_dir, world):
    lines = defaultdict(list)
    for r in sorted(world["feed_lines"], key=lambda r: r["line_no"]):
        lines[r["file_id"]].append(r["line"])
    files, cells = Counter(), defaultdict(list)
    for f in world["files"]:
        if lines[f["file_id"]]:
            header, *data = lines[f["file_id"]]
            names = brute.split(header)
            files.update(set(names))
            for row in (brute.split(line) for line in data if line):
                for name in set(names):
                    cells[name].append(dict(enumerate(row)).get(names.index(name)))
    want = {}
    for name, n in files.items():
        texts = Counter(c for c in cells[name] if c is not None and c not in brute.TOKENS)
        top = min(texts, key=lambda t: (-texts[t], t.encode()), default=None)
        numbers = sorted(x for c in texts.elements() if (x := brute.to_float(c)) is not None and abs(x) < float("inf"))
        want[name] = (n, len(cells[name]), len(cells[name]) - texts.total(), len(texts), top, texts[top], len(numbers),
                      sum(x.is_integer() for x in numbers), numbers[(len(numbers) - 1) // 2] if numbers else None,
                      sum(brute.to_ts(c) is not None for c in texts.elements()))
    assert {r[0]: tuple(r[1:]) for r in profile_jobs.column_profile(spark, tables_dir).collect()} == want


def cube_by_hand(rows):
    """`rows`: zone, product, day, quantity, revenue."""
    groups = defaultdict(list)
    for row in rows:
        key = (row[0], row[1], row[2].replace(day=1))
        for keep in product([True, False], repeat=3):
            groups[tuple(k if kept else None for k, kept in zip(key, keep))].append(row)
    return {k: (sum(r[3] for r in g), sum(r[4] for r in g), *[len({r[i] for r in g}) for i in range(3)]) for k, g in groups.items()}


def test_cube_without_rows(spark):
    empty = spark.createDataFrame([], "zone string, product_id string, sale_date date, quantity int, revenue decimal(14,2)")
    assert cube_jobs.cube(empty).collect() == []


def test_revenue_is_exact(spark):
    rows = [("a", "P1", dt.date(2025, 1, 31), 1, Decimal("0.10")), ("b", "P1", dt.date(2025, 1, 31), 2, Decimal("0.20")), ("a", "P1", dt.date(2025, 2, 1), 3, Decimal("0.30"))]
    frame = spark.createDataFrame(rows, "zone string, product_id string, sale_date date, quantity int, revenue decimal(14,2)")
    assert {tuple(r[:3]): tuple(r[3:]) for r in cube_jobs.cube(frame).collect()} == cube_by_hand(rows)
