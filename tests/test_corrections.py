"""Salvaged rows and withdrawn files, against plain Python over the same tables."""

import re
import string
from collections import defaultdict

from ledgerloom.plans import salvage
from ledgerloom.plans.feed import FeedPlan
from ledgerloom.plans.load_jobs import both_tables, seeded_warehouse
from ledgerloom.sinks.warehouse import Warehouse
from tests import brute

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def salvaged(world):
    lines, loaded = defaultdict(list), {(r["file_id"], r["line_no"]) for r in world["clean"] if world["validation"][r["file_id"]] is None}
    for r in sorted(world["feed_lines"], key=lambda r: r["line_no"]):
        lines[r["file_id"]].append((r["line_no"], r["line"]))
    good, bad = set(), set()
    for f in world["files"]:
        if not lines[f["file_id"]]:
            continue
        names = brute.split(lines[f["file_id"]][0][1])
        lowered = [n.translate(LOWER) for n in names]
        place = {n: names.index(n) if n in names else lowered.index(n) if n in lowered else None for n in brute.FIELDS}
        for line_no, line in lines[f["file_id"]][1:]:
            if not line or (f["file_id"], line_no) in loaded:
                continue
            cells = brute.split(line)
            cell = {n: dict(enumerate(cells)).get(i) for n, i in place.items()}
            cell = {n: None if c in brute.TOKENS else c for n, c in cell.items()}
            day = re.sub(r"^(\d\d)/(\d\d)/(\d{4})$", r"\3-\2-\1", brute.strip(cell["date"] or ""), flags=re.ASCII)
            day, product = brute.to_ts(day), cell["product_id"]
            quantity = 0 if place["quantity"] is None else brute.to_int(cell["quantity"])[0]
            price = brute.cents(0.0 if place["price"] is None else brute.to_float(cell["price"]), 12)
            fits = None not in (day, product, quantity, price) and -(2**31) <= quantity < 2**31 and abs(quantity * price) < 10**12
            if fits and len(cells) <= len(names):
                good.add((f["file_id"], line_no, day.date(), product, quantity, price, quantity * price))
            else:
                bad.add((f["file_id"], line_no))
    return good, bad


def test_salvage(spark, tables_dir, world):
    good, bad = salvaged(world)
    wh = seeded_warehouse(spark, tables_dir, "salvage-test", totals=False)
    plan = FeedPlan.from_tables(spark, tables_dir, parse_once=True)
    salvage.salvage(plan, wh)
    assert set(map(tuple, wh.loaded_rows().collect())) == good
    assert {(r.file_id, r.line_no) for r in wh.quarantine().filter("reason is not null").collect()} == bad
    before = wh.rows().count()
    salvage.salvage(plan, wh)
    assert wh.rows().count() == before == len(world["clean_rows"]) + len(good)


def test_a_month_can_become_empty(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "tables"))
    wh.create_tables()
    wh.append_rows(spark.sql("select id, date'2025-01-31' + cast(id as int) sale_date, 'P1' product_id, 1 quantity, 2.00 price, 2.00 revenue from range(3)"))
    wh.remove_rows(spark.range(1))
    assert sorted(r.id for r in wh.rows().collect()) == [1, 2]
