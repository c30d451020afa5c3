"""Lines that repeat an earlier line, word for word or nearly so: an exact set-similarity join.

A line is the set of its words, ordered from rare to frequent. Two sets with a Jaccard similarity
of 0.8 must share one of the first fifth of these words, so only lines with such a word in common
meet. Bounds from their lengths, from the word's positions, and from a small sketch of each set then
drop nearly every pair before the words themselves are compared.

Spark deals the first words to tasks by hash, packed in columns, and each task compares its lines
with numpy. A line needs only one earlier match, so its search ends once it has a few good
candidates or has gone far enough back. If none of them holds, a plain join looks at all the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.blocked_bloom import bloom_filter, possible_hits
from ledgerloom.llm.storage import stored
from ledgerloom.llm.workers import tidy, tidy_group
from ledgerloom.sources.tables import read_table

THRESHOLD = 0.8
# Word frequencies are counted in so many hashed places, for every size of the input. A shared place
# only changes the order of words, which any two lines have in common, not the result.
PLACES = 1 << 18
SLICE = 1_500_000  # characters that a task splits into words at a time
PER_TASK = 500_000  # first words that a task compares
ENOUGH = 16  # candidates after which a line's search pauses
REACH = 4096  # how many earlier lines with the same word it looks at before that

PLACE = ["doc_id", "line_no"]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PACKED = {"word": np.uint64, "doc_id": np.int64, "line_no": np.int32, "n": np.int32, "at": np.int32, "low": np.uint64, "high": np.uint64}


def _mix(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ codes >> np.uint64(29)) * _STEP
    return codes ^ codes >> np.uint64(32)


def _lines(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """The lines with a word (doc_id, line_no, size) and the hashes of their words, in slices."""
    for batch in batches:
        part = batch["text"].str.len().cumsum() // SLICE
        for _, docs in batch.groupby(part, sort=False):
            places, words = [], []
            for doc_id, text in zip(docs["doc_id"], docs["text"]):
                for line_no, line in enumerate(text.encode("utf-8", "surrogatepass").split(b"\n")):
                    found = line.split()
                    if found:
                        places.append((doc_id, line_no, len(found)))
                        words += found
            if places:
                codes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
                yield pd.DataFrame(places, columns=[*PLACE, "size"]), codes


def _count_places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(PLACES, dtype=np.int64)
    for _, codes in _lines(batches):
        total += np.bincount((codes % np.uint64(PLACES)).astype(np.int64), minlength=PLACES)
    used = np.flatnonzero(total)
    yield pd.DataFrame({"place": used, "n": total[used]})


def _frequencies(docs: DataFrame) -> np.ndarray:
    """For each place of the hashed words, how frequent they are, on a logarithmic scale. The
    driver gets PLACES counts at most."""
    counts = docs.mapInPandas(tidy(_count_places), "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    levels = np.zeros(PLACES, dtype=np.uint8)
    levels[counts["place"].to_numpy()] = 4 * np.log2(counts["n"].to_numpy() + 1.0)
    return levels


def _distinct(sizes: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every line's distinct words in order, and where each line starts."""
    line = np.repeat(np.arange(len(sizes)), sizes)
    if len(sizes) < 1 << 20:  # line and the rank's first bits fit in one number, which sorts faster
        order = np.argsort(line.astype(np.uint64) << np.uint64(44) | ranks >> np.uint64(20))
    else:
        order = np.lexsort((ranks, line))
    ranks = ranks[order]
    new = np.ones(len(ranks), dtype=bool)
    new[1:] = (ranks[1:] != ranks[:-1]) | (line[1:] != line[:-1])
    return ranks[new], np.searchsorted(line[new], np.arange(len(sizes)))


def _first_words(n: np.ndarray, threshold: float) -> np.ndarray:
    """How many of a line's words similar lines must meet in; none if only an equal set is similar."""
    return np.where(n >= threshold * (n + 1) - 1e-9, n - np.ceil(n * threshold - 1e-9).astype(np.int64) + 1, 0)


def _word_sets(levels: np.ndarray, threshold: float) -> Callable:
    """For each line: a hash of its word set, its size n, its first words, and a sketch of 128 bits, each
    of which tells whether an odd number of words belong to it."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lines, codes in _lines(batches):
            level = levels[(codes % np.uint64(PLACES)).astype(np.int64)].astype(np.uint64)
            ranks, start = _distinct(lines["size"].to_numpy(), level << np.uint64(56) | codes >> np.uint64(8))
            n = np.diff(np.append(start, len(ranks)))
            mixed = _mix(ranks)
            bit = np.uint64(1) << (mixed & np.uint64(63))
            upper = (mixed >> np.uint64(6) & np.uint64(1)).astype(bool)
            ends = start + _first_words(n, threshold)
            words = ranks.view(np.int64)
            yield pd.DataFrame({
                "doc_id": lines["doc_id"], "line_no": lines["line_no"], "n": n,
                "key": np.add.reduceat(_mix(mixed), start).view(np.int64),
                "low": np.bitwise_xor.reduceat(np.where(upper, np.uint64(0), bit), start).view(np.int64),
                "high": np.bitwise_xor.reduceat(np.where(upper, bit, np.uint64(0)), start).view(np.int64),
                "first": [words[a:b] for a, b in zip(start, ends)],
            })

    return sets


def _shares(words: np.ndarray) -> np.ndarray:
    """Among how many tasks a word's lines are dealt, from its frequency."""
    return np.maximum(1, 2.0 ** ((words >> np.uint64(56)).astype(np.float64) / 4) / PER_TASK).astype(np.uint64)


def _deal(tasks: int) -> Callable:
    """Pack the first words of many lines by the task that compares them."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, held = [], 0
        for rows in batches:
            size = rows["first"].str.len().to_numpy()
            if not size.sum():
                continue
            line = np.repeat(np.arange(len(size)), size)
            columns = {c: rows[c].to_numpy()[line].astype(np.int64).view(np.uint64).astype(t) for c, t in _PACKED.items() if c not in ("word", "at")}
            columns["word"] = np.concatenate(rows["first"].to_numpy()).astype(np.int64).view(np.uint64)
            columns["at"] = (np.arange(len(line)) - (np.cumsum(size) - size)[line]).astype(np.int32)
            waiting.append(columns)
            held += len(line)
            if held > PER_TASK:
                yield pack(waiting)
                waiting, held = [], 0
        if waiting:
            yield pack(waiting)

    def pack(waiting: list[dict]) -> pd.DataFrame:
        columns = {c: np.concatenate([w[c] for w in waiting]) for c in _PACKED}
        share = _mix(columns["doc_id"].view(np.uint64)) % _shares(columns["word"])
        task = (_mix(columns["word"] + share * _STEP) % np.uint64(tasks)).astype(np.int64)
        order = np.argsort(task, kind="stable")
        used, start = np.unique(task[order], return_index=True)
        cuts = list(zip(start, [*start[1:], len(task)]))
        return pd.DataFrame({"task": used} | {c: [v[order[a:b]].tobytes() for a, b in cuts] for c, v in columns.items()})

    return deal


def _compare(threshold: float) -> Callable:
    """Candidate pairs of one task: a line and an earlier one, or null if others must be looked at
    should no candidate hold."""
    def candidates(rows: pd.DataFrame) -> pd.DataFrame:
        columns = {c: np.frombuffer(b"".join(rows[c]), dtype=t) for c, t in _PACKED.items()}
        order = np.lexsort((columns["line_no"], columns["doc_id"], columns["word"]))
        word, doc_id, line_no, n, at, low, high = (columns[c][order] for c in _PACKED)
        begin = np.searchsorted(word, word)
        seen = np.zeros(len(word), dtype=np.int32)
        unsure = _shares(word) > 1
        later, earlier = [], []
        open_, back = np.arange(len(word)), 0
        while len(open_):
            back += 1
            open_ = open_[(open_ - back >= begin[open_]) & (seen[open_] < ENOUGH)]
            if back > REACH:
                unsure[open_] = True
                break
            x, y = open_, open_ - back
            near = np.minimum(n[x], n[y]) >= threshold * np.maximum(n[x], n[y]) - 1e-9
            x, y = x[near], y[near]
            both = n[x] + n[y]
            need = threshold / (1 + threshold) * both - 1e-9
            # At most the words before the shared one on both sides, and those from it on, are common.
            placed = np.minimum(at[x], at[y]) + np.minimum(n[x] - at[x], n[y] - at[y])
            # Every bit that differs stands for at least one word that only one side has.
            apart = np.bitwise_count(low[x] ^ low[y]).astype(np.int32) + np.bitwise_count(high[x] ^ high[y])
            near = (placed >= need) & (apart <= both - 2 * need)
            later.append(x[near])
            earlier.append(y[near])
            seen[x[near]] += np.where(2 * apart[near] <= (both - 2 * need)[near], ENOUGH, 1)
        unsure |= seen >= ENOUGH
        x, y = (np.concatenate([np.empty(0, np.int64), *part]) for part in (later, earlier))
        found = pd.DataFrame({"doc_id": doc_id[x], "line_no": line_no[x], "early_doc": doc_id[y], "early_line": line_no[y]})
        others = pd.DataFrame({"doc_id": doc_id[unsure], "line_no": line_no[unsure]}).drop_duplicates()
        return pd.concat([found.astype({"early_doc": "Int64", "early_line": "Int32"}),
                          others.assign(early_doc=pd.array([pd.NA] * len(others), "Int64"), early_line=pd.array([pd.NA] * len(others), "Int32"))])

    return candidates


def _compared_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for lines, codes in _lines(batches):
        words, start = _distinct(lines["size"].to_numpy(), codes)
        ends = np.append(start[1:], len(words))
        yield lines[PLACE].assign(words=[words[a:b].view(np.int64) for a, b in zip(start, ends)])


def _confirmed(pairs: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The lines (doc_id, line_no) of the pairs whose words, read from the texts again, are similar."""
    place, early = F.struct("doc_id", "line_no"), F.struct(F.col("early_doc").alias("doc_id"), F.col("early_line").alias("line_no"))
    pairs = pairs.select(place.alias("place"), early.alias("early"))
    ends = stored(pairs.select("place").unionByName(pairs.select(F.col("early").alias("place"))).distinct(), "compared-places")
    some = possible_hits(docs, "doc_id", bloom_filter(ends.select("place.doc_id"), "doc_id"), "_maybe").filter("_maybe").drop("_maybe")
    lines = some.mapInPandas(tidy(_compared_words), "doc_id long, line_no int, words array<long>").select(place.alias("place"), "words")
    lines = stored(possible_hits(lines, "place", bloom_filter(ends, "place"), "_maybe").filter("_maybe").drop("_maybe"), "compared-lines")
    sides = pairs.join(lines, "place").join(lines.select(F.col("place").alias("early"), F.col("words").alias("others")), "early")
    common = F.size(F.array_intersect("words", "others"))
    near = common >= threshold * (F.size("words") + F.size("others") - common) - 1e-9
    return stored(sides.filter(near).select("place.*").distinct(), "repeated-lines")


def _may_match(threshold: float) -> Column:
    """The bounds of `_compare`, for joined rows x and y."""
    x, y = lambda c: F.col(f"x.{c}"), lambda c: F.col(f"y.{c}")
    both = x("n") + y("n")
    need = threshold / (1 + threshold) * both - 1e-9
    placed = F.least(x("at"), y("at")) + F.least(x("n") - x("at"), y("n") - y("at"))
    apart = F.bit_count(x("low").bitwiseXOR(y("low"))) + F.bit_count(x("high").bitwiseXOR(y("high")))
    lengths = F.least(x("n"), y("n")) >= threshold * F.greatest(x("n"), y("n")) - 1e-9
    return lengths & (placed >= need) & (apart <= both - 2 * need)


def _all_earlier(sets: DataFrame, unsure: DataFrame, threshold: float) -> DataFrame:
    """All candidate pairs of the `unsure` lines with earlier lines of `sets`."""
    words = lambda df: df.select(*PLACE, "n", "low", "high", F.posexplode("first").alias("at", "word"))
    place = F.struct(*PLACE).alias("place")
    some = possible_hits(sets.withColumn("place", place), "place", bloom_filter(unsure.select(place), "place"), "_maybe")
    asked = stored(words(some.filter("_maybe").join(unsure, PLACE, "left_semi")), "unsure-words")
    others = possible_hits(words(sets), "word", bloom_filter(asked, "word"), "_maybe").filter("_maybe")
    later = "x.doc_id > y.doc_id or x.doc_id = y.doc_id and x.line_no > y.line_no"
    pairs = asked.alias("x").join(others.alias("y"), "word").filter(later).filter(_may_match(threshold))
    return pairs.select("x.doc_id", "x.line_no", F.col("y.doc_id").alias("early_doc"), F.col("y.line_no").alias("early_line")).distinct()


def repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The lines (doc_id, line_no from 0) of `docs` (doc_id, text) that repeat an earlier one.

    Lines are ordered by doc_id, then line_no. A line is returned if the words of any earlier line,
    itself returned or not, have a Jaccard similarity of `threshold` or more with its own. Words are
    split at ASCII white space; lines without words, null texts and rows without doc_id are never
    returned. Rows that repeat a doc_id with the same text count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null and text is not null")
    fields = "doc_id long, line_no int, n int, key long, low long, high long, first array<long>"
    lines = stored(docs.mapInPandas(tidy(_word_sets(_frequencies(docs), threshold)), fields), "word-sets")
    earliest = F.min(F.struct(*PLACE, "low", "high", "first")).alias("line")
    sets = stored(lines.groupBy("key", "n").agg(earliest).select("n", "line.*"), "distinct-lines")

    tasks = 1 + (sets.agg(F.sum(F.size("first"))).first()[0] or 0) // PER_TASK
    packed = sets.mapInPandas(tidy(_deal(tasks)), "task long, " + ", ".join(f"{c} binary" for c in _PACKED))
    found = packed.groupBy("task").applyInPandas(tidy_group(_compare(threshold)), "doc_id long, line_no int, early_doc long, early_line int")
    found = stored(found.distinct(), "line-pairs")
    near = _confirmed(found.filter("early_doc is not null"), docs, threshold)
    unsure = stored(found.filter("early_doc is null").select(*PLACE).join(near, PLACE, "left_anti"), "unsure-lines")
    if not unsure.isEmpty():
        pairs = stored(_all_earlier(sets, unsure, threshold), "other-pairs")
        near = near.unionByName(_confirmed(pairs, docs, threshold))
    kept = sets.select(*PLACE).join(near, PLACE, "left_anti")
    return lines.select(*PLACE).join(kept, PLACE, "left_anti").distinct()


def drop_repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """`docs` without the lines that `repeated_lines` finds; all columns stay.

    Documents of which no word is left go; those that had none stay as they are.
    """
    gone = stored(repeated_lines(docs, threshold).groupBy("doc_id").agg(F.collect_set("line_no").alias("_gone")), "lines-to-drop")
    marked = possible_hits(docs, "doc_id", bloom_filter(gone, "doc_id"), "_maybe")
    changed = marked.filter("_maybe").join(gone, "doc_id", "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone", i)), "\n")
    changed = changed.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept))
    changed = changed.filter(F.col("_gone").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return changed.select(*docs.columns).unionByName(marked.filter("not _maybe").select(*docs.columns))


def document_line_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The numbers of the repeated lines of each document that has some."""
    gone = repeated_lines(read_table(spark, sf_dir, "documents"))
    return gone.groupBy("doc_id").agg(F.count("*").alias("n_repeated"), F.sort_array(F.collect_list("line_no")).alias("lines"))
