"""Benchmark questions in training texts, also with other numbers, names or units.

Both sides are brought to templates: numbers, names and units of measure become typed slots, other
words lose case and punctuation. Windows of template words are hashed and joined, once word for word
and once with neighbouring names or numbers as one slot, so that a value may get longer or shorter.
A document leaks an item if enough of the item is found in the same order, with few words between,
and if the slots are consistent: wherever the item repeats a value, the document repeats its counterpart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.blocked_bloom import bloom_filter, possible_hits
from ledgerloom.llm.storage import stored
from ledgerloom.llm.workers import tidy
from ledgerloom.sources.tables import read_table

WINDOW = 8
# A window with fewer plain words keeps its values; slots alone would match anything.
PLAIN_WORDS = 5
LEAST_COVERAGE = 0.5
GAP = 8  # words that may be added or missing between two found windows
# Bits of the filter that keeps most documents' windows out of the join: 8 MB at every size.
FILTER_BITS = 26
# Items too short for a window are looked for whole and word for word; fewer words are no question.
SHORTEST = 4
UNITS = frozenset(
    "mm cm m km in inch inches ft feet foot yd yards mile miles mg g kg t lb lbs pounds oz ml l liter liters litre "
    "litres ms s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years "
    "km/h mph % percent ° °c °f degrees $ € £ usd eur dollar dollars cent cents euro euros w kw kwh v volts a amps "
    "hz khz mhz ghz b kb mb gb tb".split())
WINDOWS = "id long, at int, upto int, window long, literal boolean, slots array<string>"

_EDGES = "\"'`.,;:!?()[]{}<>«»„“”‘’…-–—*_"
_NUMBER = re.compile(r"[$€£]?[+-]?\d[\d.,:/]*[%°$€£]?").fullmatch
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Templates:
    """Turns texts into template words; remembers each distinct word's form."""

    LIMIT = 1_000_000

    def __init__(self):
        self._known: dict[str, int] = {}
        self._forms = np.zeros(4096, dtype=[("first", "u8"), ("inside", "u8"), ("literal", "u8"), ("ends", "?"), ("number", "?"), ("unit", "?")])

    def _learn(self, word: str) -> int:
        bare = word.strip(_EDGES)
        plain = bare.lower()
        number, unit = bool(_NUMBER(bare)), plain in UNITS
        name = not number and bare[:1].isupper() and bare[:1] != bare[:1].lower()
        code = lambda s: xxhash.xxh64_intdigest(s.encode("utf-8", "surrogatepass"))
        literal = code("w" + plain)
        form = code("<number>") if number else literal
        i = self._known[word] = len(self._known)
        if i == len(self._forms):
            self._forms = np.concatenate([self._forms, np.zeros_like(self._forms)])
        self._forms[i] = (form, code("<name>") if name else form, literal, word.rstrip("\"'”’)»")[-1:] in tuple(".!?:"), number, unit)
        return i

    def words(self, text: str | None) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The words of a text, their template codes, their own codes, which of them are slots, and which
        begin a slot or word: neighbouring names, or numbers, of a sentence are one slot."""
        words = (text or "").split()
        if len(self._known) > self.LIMIT:  # bounds memory; the forms don't depend on it
            self.__init__()
        known, learn = self._known, self._learn
        ids = [known[w] if w in known else learn(w) for w in words]
        if not ids:
            return words, np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, bool), np.empty(0, bool)
        forms = self._forms[np.array(ids)]
        first, inside, literal, ends, number, unit = (forms[c] for c in forms.dtype.names)
        opens = np.concatenate([[True], ends[:-1]])  # a capital at the start of a sentence isn't a name
        measured = unit & np.concatenate([[False], number[:-1]])
        codes = np.where(opens, first, inside)
        codes[measured] = np.uint64(xxhash.xxh64_intdigest(b"<unit>"))
        slots = number | measured | (~opens & (first != inside))
        begins = opens.copy()
        begins[1:] |= ~(slots[1:] & slots[:-1] & (codes[1:] == codes[:-1]))
        return words, codes, literal, slots, begins

    def windows(self, text: str | None, keep: np.ndarray | None = None) -> list[tuple[int, int, int, bool, list[str]]]:
        """First word, end, hash, whether it keeps its values, and slots of each window; with `keep`, a
        bitmap, only of those whose bit is set."""
        words, codes, own, slots, begins = self.words(text)
        n = len(codes) - WINDOW + 1
        if n <= 0:
            return []
        at, literal, hashes = np.arange(n), _filled(slots) > WINDOW - PLAIN_WORDS, _rolling(codes)
        upto = at + WINDOW
        if literal.any():
            hashes = np.where(literal, _rolling(own), hashes)
        begin = np.flatnonzero(begins)
        bounds = np.append(begin, len(codes))
        if WINDOW <= len(begin) < len(codes):
            start, end = begin[:len(begin) - WINDOW + 1], bounds[WINDOW:]
            new = (end - start > WINDOW) & (_filled(slots[begin]) <= WINDOW - PLAIN_WORDS)
            at, upto = np.concatenate([at, start[new]]), np.concatenate([upto, end[new]])
            hashes = np.concatenate([hashes, _rolling(codes[begin])[new]])
            literal = np.concatenate([literal, np.zeros(new.sum(), bool)])
        if keep is not None:
            place = hashes >> np.uint64(64 - FILTER_BITS)
            hit = keep[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1
            at, upto, hashes, literal = at[hit], upto[hit], hashes[hit], literal[hit]
        if not len(at):
            return []
        run = np.cumsum(begins) - 1

        def values(a: int, b: int) -> list[str]:
            """The whole value of each slot, also where the window cuts it."""
            inside = np.flatnonzero(slots[a:b] & (begins[a:b] | (b - a == WINDOW))) + a
            return [" ".join(w.strip(_EDGES) for w in words[bounds[run[k]]:bounds[run[k] + 1]]) for k in inside]

        return [(a, b, h, kept, [] if kept else values(a, b))
                for a, b, h, kept in zip(at.tolist(), upto.tolist(), hashes.view(np.int64).tolist(), literal.tolist())]


def _rolling(codes: np.ndarray, size: int = WINDOW) -> np.ndarray:
    n = len(codes) - size + 1
    rolling = codes[:n].copy()
    for i in range(1, size):
        rolling = rolling * _STEP + codes[i:n + i]
    rolling ^= rolling >> np.uint64(29)
    return rolling * _STEP


def _filled(slots: np.ndarray) -> np.ndarray:
    """The number of slots in each window."""
    total = np.concatenate([[0], np.cumsum(slots)])
    return total[WINDOW:] - total[:-WINDOW]


def _windows(texts: DataFrame, keep: np.ndarray | None) -> DataFrame:
    """The windows of `texts` (id, text); with `keep`, a bitmap, only those whose bit is set."""
    shared = texts.sparkSession.sparkContext.broadcast(keep)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        templates, bits = Templates(), shared.value
        for batch in batches:
            rows = [(i, *w) for i, text in zip(batch["id"], batch["text"]) for w in templates.windows(text, bits)]
            yield pd.DataFrame(rows, columns=["id", "at", "upto", "window", "literal", "slots"])

    return texts.filter("id is not null").mapInPandas(tidy(cut), WINDOWS)


def _short_phrases(texts: DataFrame, sizes: list[int], whole: bool) -> DataFrame:
    """The hashes of all phrases of `texts` (id, text) with these numbers of words: id, phrase. With `whole`,
    only of texts that are such a phrase."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        templates = Templates()
        for batch in batches:
            for i, text in zip(batch["id"], batch["text"]):
                own = templates.words(text)[2]
                found = [_rolling(own, n) + np.uint64(n) for n in sizes if (len(own) == n if whole else len(own) >= n)]
                if found:
                    yield pd.DataFrame({"id": i, "phrase": np.unique(np.concatenate(found)).view(np.int64)})

    return texts.filter("id is not null").mapInPandas(tidy(cut), "id long, phrase long")


def _short_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """Documents that hold an item of fewer than WINDOW words; nothing if there is no such item."""
    items = stored(_short_phrases(benchmark, list(range(SHORTEST, WINDOW)), whole=True), "short-items")
    if items.isEmpty():
        return None
    items = items.select(F.col("id").alias("item_id"), "phrase")
    found = _short_phrases(docs, list(range(SHORTEST, WINDOW)), whole=False)
    found = possible_hits(found, "phrase", bloom_filter(items, "phrase"), "_maybe").filter("_maybe")
    return found.join(items, "phrase").select(
        F.col("id").alias("doc_id"), "item_id", F.lit(1.0).alias("coverage"), F.lit(0).alias("changed")).distinct()


def _changed(pairs: set[tuple[str, str]]) -> int | None:
    """How many values of an item have another counterpart, or null if one has several. A counterpart
    may be longer where the document goes on with more names or numbers."""
    counterparts: dict[str, list[str]] = {}
    for a, b in pairs:
        counterparts.setdefault(a, []).append(f" {b} ")
    if any(b not in max(bs, key=len) for bs in counterparts.values() for b in bs):
        return None
    return sum(f" {a} " not in min(bs, key=len) for a, bs in counterparts.items())


def best_place(hits: list[tuple], n_words: int, n_template: int) -> tuple[float, int] | None:
    """Coverage and changed values at the place of a document that covers an item best.

    `hits`: (at, item_at, item_upto, literal, slots of the item, slots of the document). Hits follow each
    other if they rise on both sides and at most GAP words were added or are missing between them.
    """
    hits = sorted(hits, key=lambda h: h[:3])
    gain, back = [], []
    for j, (at, start, end, *_) in enumerate(hits):
        best, before = end - start, -1
        for i in range(j - 1, -1, -1):
            at_i, start_i, end_i = hits[i][:3]
            if at - at_i > n_words + GAP:
                break
            if at_i < at and start_i < start and abs(at - start - at_i + start_i) <= GAP:
                value = gain[i] + max(0, end - max(start, end_i))
                if value > best:
                    best, before = value, i
                if at - at_i == start - start_i == 1:
                    break
        gain.append(best)
        back.append(before)
    found, used = None, set()
    for k in sorted(range(len(hits)), key=lambda k: (-gain[k], -k)):
        chain = []
        while k >= 0 and k not in used:
            chain.append(k)
            k = back[k]
        used.update(chain)
        if k >= 0 or not chain:  # part of a place that was judged before
            continue
        covered, template, pairs = set(), set(), set()
        for _, start, end, literal, mine, theirs in (hits[c] for c in chain):
            covered.update(range(start, end))
            if not literal:
                template.update(range(start, end))
            pairs.update(zip(mine, theirs))
        changed = _changed(pairs)
        if changed is not None:
            share = lambda words, n: (len(words) - WINDOW + 1) / (n - WINDOW + 1) if words else 0.0
            coverage = max(share(covered, n_words), share(template, n_template))
            if found is None or coverage > found[0]:
                found = coverage, changed
    return found


def _places(least: float):
    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, item_id, n_words, n_template, hits in batch.itertuples(index=False):
                hits = [tuple(h[c] for c in ("at", "item_at", "item_upto", "literal", "item_slots", "slots")) for h in hits]
                found = best_place(hits, n_words, n_template)
                if found and found[0] >= least:
                    rows.append((doc_id, item_id, *found))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "coverage", "changed"])

    return places


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_COVERAGE) -> DataFrame:
    """Pairs (doc_id, item_id) of documents that hold a benchmark item, with `coverage` (the share
    of the item found at one place: 1 if whole, just above 0 for a single window) and `changed` (values
    that differ). Of an item with few plain words in parts, the other parts alone may be enough.

    `docs`: doc_id, text. `benchmark`: item_id, text. Items under WINDOW words must occur whole and word
    for word. Rows with a null id or text and items under SHORTEST words match nothing. Repeated rows count once; an item that occurs several times in a
    document is reported at its best place, the first of equals. Empty tables give no pairs.
    """
    benchmark = benchmark.select(F.col("item_id").alias("id"), "text").distinct()
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    short = _short_leaks(texts, benchmark)
    items = stored(_windows(benchmark, None), "item-windows")
    place = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    marks = items.groupBy(F.shiftright(place, 3).alias("byte")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), place.bitwiseAND(7).cast("int"))).alias("bits")).toPandas()
    keep = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    keep[marks["byte"].to_numpy(np.int64)] = marks["bits"].to_numpy(np.uint8)

    template = F.when(~F.col("literal"), F.sequence("at", F.col("upto") - 1))
    sizes = items.groupBy("id").agg(
        F.max("upto").alias("_words"), F.size(F.array_distinct(F.flatten(F.collect_set(template)))).alias("_template"))
    items = items.join(sizes, "id").select(
        F.col("id").alias("item_id"), F.col("at").alias("item_at"), F.col("upto").alias("item_upto"), "window", "literal",
        F.col("slots").alias("item_slots"), "_words", "_template")
    found = _windows(texts, keep).select(F.col("id").alias("doc_id"), "at", "window", "slots")
    hit = F.struct("at", "item_at", "item_upto", "literal", "item_slots", "slots")
    pairs = found.join(items, "window").groupBy("doc_id", "item_id", "_words", "_template").agg(F.collect_set(hit).alias("hits"))
    leaks = pairs.mapInPandas(tidy(_places(least)), "doc_id long, item_id long, coverage double, changed int")
    return leaks if short is None else leaks.unionByName(short)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
