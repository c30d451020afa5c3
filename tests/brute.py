"""A plain-Python statement of the per-file rules, used as an independent check of the Spark
jobs on small tables: parse each file with the csv module, bind by header name, coerce, clean,
aggregate and validate, one file at a time."""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

TOKENS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
FIELDS = ["date", "product_id", "quantity", "price"]
SPACE = "[ \t\n\x0b\f\r]"
NUMBER = re.compile(r"[+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?")
ISO = re.compile(r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?")
CANDIDATE = re.compile(r"incoming/[^/]+\.csv")


def strip(s):
    return re.sub(f"^{SPACE}+|{SPACE}+$", "", s)


def split(line):
    return next(csv.reader([line]))


def to_ts(cell):
    if cell is None:
        return None
    s = strip(cell)
    if not ISO.fullmatch(s):
        return None
    try:
        return dt.datetime.fromisoformat(s)
    except ValueError:
        return None


def number(cell):
    if cell is None:
        return None
    s = strip(cell)
    return s if NUMBER.fullmatch(s) else None


def to_int(cell):
    """(value, fractional)"""
    s = number(cell)
    if s is None:
        return None, False
    d = Decimal(s)
    if d != d.to_integral_value():
        return None, True
    v = int(d)
    return (v if -(2**63) <= v < 2**63 else None), False


def to_float(cell):
    s = number(cell)
    return None if s is None else float(s)


def cents(x, digits):
    if x is None:
        return None
    try:
        d = Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** (digits - 2) else None


def process(files, lines):
    """files: list of dicts (file_id, zone, path, modified_at, n_bytes); lines: list of dicts.
    Returns dict with clean rows, daily rows and validation per candidate file."""
    by_file = defaultdict(list)
    for ln in lines:
        by_file[ln["file_id"]].append((ln["line_no"], ln["line"]))
    clean, daily, validation = [], {}, {}
    for f in files:
        if not CANDIDATE.fullmatch(f["path"]):
            continue
        fid = f["file_id"]
        text = sorted(by_file.get(fid, []))
        if f["n_bytes"] == 0 or not text:
            validation[fid] = "empty_file"
            continue
        header = split(text[0][1])
        pos = {n: (header.index(n) if n in header else None) for n in FIELDS}
        rows, overlong, fractional = [], False, False
        for line_no, line in text[1:]:
            if line == "":
                continue
            cells = split(line)
            overlong |= len(cells) > len(header)
            raw = {}
            for n in FIELDS:
                i = pos[n]
                c = cells[i] if i is not None and i < len(cells) else None
                raw[n] = None if c in TOKENS else c
            q, frac = to_int(raw["quantity"])
            fractional |= frac
            row = {
                "file_id": fid, "line_no": line_no,
                "date": to_ts(raw["date"]), "product_id": raw["product_id"],
                "quantity": 0 if pos["quantity"] is None else q,
                "price": 0.0 if pos["price"] is None else to_float(raw["price"]),
            }
            if row["date"] is None or row["product_id"] is None:
                continue
            rows.append(row)
        if overlong:
            validation[fid] = "overlong_row"
            continue
        if fractional:
            validation[fid] = "fractional_quantity"
            continue
        groups = {}
        overflow = False
        for r in rows:
            r["revenue"] = None if r["quantity"] is None or r["price"] is None else r["quantity"] * r["price"]
            key = (fid, r["date"].date(), r["product_id"])
            g = groups.setdefault(key, [0, 0.0])
            if r["quantity"] is not None:
                g[0] += r["quantity"]
            if r["revenue"] is not None:
                g[1] += r["revenue"]
            q, p = r["quantity"], r["price"]
            sq = q if q is not None and -(2**31) <= q < 2**31 else None
            sp = cents(p, 12) if p is not None and p == p and abs(p) != float("inf") else None
            if (q is not None and sq is None) or (p is not None and sp is None):
                overflow = True
            elif sq is not None and sp is not None and abs(sq * sp) >= Decimal(10) ** 12:
                overflow = True
        for key, (tq, tr) in groups.items():
            if cents(tr, 14) is None:
                overflow = True
        clean.extend(rows)
        daily.update(groups)
        reason = None
        if any(r["quantity"] is None for r in rows):
            reason = "null_quantity"
        elif any(r["price"] is None for r in rows):
            reason = "null_price"
        elif overflow:
            reason = "overflow"
        validation[fid] = reason
    return clean, daily, validation


def stored_rows(clean):
    """Rows as the row table stores them: (file_id, line_no, sale_date, product_id, quantity,
    price cents)."""
    out = []
    for r in clean:
        out.append((r["file_id"], r["line_no"], r["date"].date(), r["product_id"], r["quantity"], cents(r["price"], 12)))
    return out


def sequential_upserts(files, daily, validation, stored_totals):
    """Apply each loadable candidate's daily totals file by file in landing order."""
    totals = dict(stored_totals)
    order = sorted((f for f in files if validation.get(f["file_id"], "x") is None),
                   key=lambda f: (f["modified_at"], f["path"], f["file_id"]))
    for f in order:
        for (fid, day, pid), (q, r) in daily.items():
            if fid == f["file_id"]:
                totals[(day, pid)] = (q, cents(r, 14))
    return totals


def sequential_ids(files, clean, validation, start):
    """Ids handed out batch by batch in landing order, rows sorted within a batch."""
    order = sorted((f for f in files if validation.get(f["file_id"], "x") is None),
                   key=lambda f: (f["modified_at"], f["path"], f["file_id"]))
    rows = stored_rows(clean)
    ids, nxt = {}, start
    for f in order:
        mine = sorted((r for r in rows if r[0] == f["file_id"]), key=lambda r: (r[2], r[3], r[4], r[5], r[1]))
        for r in mine:
            nxt += 1
            ids[(r[0], r[1])] = nxt
    return ids


def sequential_runs(files, runs, daily, validation, clean, stored_totals):
    """Execute the scheduler's runs one by one; returns (outcomes by run_id, totals)."""
    cands = [f for f in files if CANDIDATE.fullmatch(f["path"])]
    kept = defaultdict(int)
    for r in clean:
        kept[r["file_id"]] += 1
    groups = defaultdict(int)
    for (fid, _, _) in daily:
        groups[fid] += 1
    totals = dict(stored_totals)
    loaded_batches = set()
    outcomes = {}
    for run in sorted(runs, key=lambda r: (r["started_at"], r["run_id"])):
        choices = [f for f in cands if f["zone"] == run["zone"] and f["modified_at"] <= run["started_at"]]
        if not choices:
            outcomes[run["run_id"]] = (None, "no_file", None, 0, 0)
            continue
        f = max(choices, key=lambda f: (f["modified_at"], f["path"], f["file_id"]))
        reason = validation[f["file_id"]]
        if reason is not None:
            outcomes[run["run_id"]] = (f["file_id"], "failed", reason, 0, 0)
        elif run["batch_id"] is not None and run["batch_id"] in loaded_batches:
            outcomes[run["run_id"]] = (f["file_id"], "replay", None, 0, 0)
        else:
            if run["batch_id"] is not None:
                loaded_batches.add(run["batch_id"])
            for (fid, day, pid), (q, r) in daily.items():
                if fid == f["file_id"]:
                    totals[(day, pid)] = (q, cents(r, 14))
            outcomes[run["run_id"]] = (f["file_id"], "loaded", None, kept[f["file_id"]], groups[f["file_id"]])
    return outcomes, totals


def sequential_overwrites(files, daily, validation, stored_totals):
    """Per (file, key) of each loadable update whose key existed just before: (old, new)."""
    totals = dict(stored_totals)
    out = {}
    order = sorted((f for f in files if validation.get(f["file_id"], "x") is None),
                   key=lambda f: (f["modified_at"], f["path"], f["file_id"]))
    for f in order:
        for (fid, day, pid), (q, r) in daily.items():
            if fid == f["file_id"]:
                new = (q, cents(r, 14))
                if (day, pid) in totals:
                    out[(fid, day, pid)] = (totals[(day, pid)], new)
                totals[(day, pid)] = new
    return out
