"""Phrases whose words belong together, mined from a dictionary of text chunks.

Texts are cut where two neighbouring words have a certain hash, so the same passage is cut alike wherever
it stands. Each chunk also holds the first words of the next one, so that no phrase is lost at a cut;
a phrase counts in the chunk in which it begins. Equal chunks are kept once, with their frequency, and all
counting is done on this dictionary.

Counting has two steps. First, hashed phrases are counted to find places that may hold a frequent one;
packed as sorted numbers they take a byte or two each. Then only phrases in such places are counted
by their words, so every result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.slices import slices
from ledgerloom.llm.storage import stored
from ledgerloom.sources.tables import read_table

LONGEST = 5  # words of a phrase
LEAST = 100  # occurrences of a phrase
BEST = 2000  # phrases returned per language
CHUNK = 64  # words of a chunk, on average
SLICE = 4_000_000  # bytes of text that a task cuts at a time
PER_RANGE = 4_000_000  # hashed phrases that a task adds up at a time
HELD = 500_000  # spelled phrases that a task holds
FILTER_BITS = 26  # of the filter for phrases that may be frequent: 8 MB at every size

_BREAK = b"\xff"  # between pieces of text; no UTF-8 text holds this byte
_FORM = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _BREAK * 10)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _hashes(words: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def _mix(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ codes >> np.uint64(31)) * _STEP
    return codes ^ codes >> np.uint64(29)


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The chunks of texts: their words and breaks, how many of these belong to the next chunk, too
    (`tail`), and how many of the others are words."""
    for batch in batches:
        texts = [t.encode("utf-8", "surrogatepass") for t in batch["text"]]
        for part in slices([len(t) for t in texts], SLICE):
            split = [t.translate(_FORM).replace(_BREAK, b" \xff ").split() for t in texts[part]]
            sizes = np.array([len(s) for s in split])
            tokens = [w for s in split for w in s]
            if not tokens:
                continue
            codes, ends = _hashes(tokens), np.cumsum(sizes)
            cut = np.append(False, _mix(codes[1:] + codes[:-1] * _STEP) % np.uint64(CHUNK) == 0)
            cut[(ends - sizes)[sizes > 0]] = True
            starts = np.flatnonzero(cut)
            stops = np.append(starts[1:], len(tokens))
            text = np.searchsorted(ends, starts, side="right")
            upto = np.minimum(stops + LONGEST - 1, ends[text])
            words = np.append(0, np.cumsum(codes != _hashes([_BREAK])[0]))
            yield pd.DataFrame({
                "lang": batch["lang"].iloc[part].to_numpy()[text], "chunk": [b" ".join(tokens[a:b]) for a, b in zip(starts, upto)],
                "tail": upto - stops, "words": words[stops] - words[starts]})


class _Phrases:
    """The words of several chunks in a row, and a hash for every phrase that begins in its chunk."""

    def __init__(self, chunks: pd.DataFrame):
        self.tokens = b" \xff ".join(chunks["chunk"]).split(b" ") + [_BREAK]
        codes = _hashes(self.tokens)
        breaks = codes == _hashes([_BREAK])[0]
        sizes = np.array([c.count(b" ") + 2 for c in chunks["chunk"]])  # with the break after it
        place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        own = (place < np.repeat(sizes - 1 - chunks["tail"].to_numpy(), sizes)) & ~breaks
        self.chunk = np.repeat(np.arange(len(chunks)), sizes)
        self.times = chunks["times"].to_numpy(np.int64)
        # Mixed, as a language's name may be a word of another language.
        seed = _mix(pd.util.hash_array(chunks["lang"].to_numpy(dtype=object), categorize=False))[self.chunk]
        pieces = np.cumsum(breaks)
        self.starts, self.hashes = [], []
        rolling = seed
        for n in range(1, LONGEST + 1):
            rolling = _mix(rolling[:len(codes) - n + 1] + codes[n - 1:])
            start = np.flatnonzero(own[:len(rolling)] & (pieces[n - 1:] == pieces[:len(rolling)]))
            self.starts.append(start)
            self.hashes.append(rolling[start])


def _add_up(places: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(places)
    places = places[order]
    first = np.flatnonzero(np.append(True, places[1:] != places[:-1])[:len(places)])
    return places[first], np.add.reduceat(times[order], first) if len(first) else times


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers by their bytes' rank, which compresses well where they are small."""
    import zstandard

    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    import zstandard

    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _count_places(bits: int, ranges: int) -> Callable:
    """Counts of hashed phrases, packed by range of the hashes."""
    edges = np.array([(i << bits) // ranges for i in range(1, ranges)], dtype=np.uint64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, held = [], 0
        for batch in batches:
            phrases = _Phrases(batch)
            for start, hashes in zip(phrases.starts, phrases.hashes):
                waiting.append((hashes >> np.uint64(64 - bits), phrases.times[phrases.chunk[start]]))
                held += len(start)
            if held > PER_RANGE:
                yield packed(waiting)
                waiting, held = [], 0
        if held:
            yield packed(waiting)

    def packed(waiting: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        places, times = _add_up(*map(np.concatenate, zip(*waiting)))
        cuts = np.concatenate([[0], np.searchsorted(places, edges), [len(places)]])
        rows = [(i, _pack(np.diff(places[a:b], prepend=np.uint64(0))), _pack(times[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pd.DataFrame(rows, columns=["range", "places", "times"])

    return count


def _slots(places: np.ndarray) -> np.ndarray:
    return _mix(places) >> np.uint64(64 - FILTER_BITS)


def _frequent_places(least: int) -> Callable:
    def frequent(rows: pd.DataFrame) -> pd.DataFrame:
        places = np.concatenate([np.cumsum(_unpack(p), dtype=np.uint64) for p in rows["places"]])
        places, times = _add_up(places, np.concatenate([_unpack(t) for t in rows["times"]]).astype(np.int64))
        slots = np.unique(_slots(places[times >= least]))
        words, first = np.unique(slots >> np.uint64(6), return_index=True)
        bits = np.uint64(1) << (slots & np.uint64(63))
        held = np.bitwise_or.reduceat(bits, first) if len(first) else bits
        return pd.DataFrame({"word": words.astype(np.int64), "held": held.view(np.int64)})

    return frequent


def _spelled(bits: int, held: np.ndarray) -> Callable:
    """The phrases in places that may hold a frequent one, with their counts. A task spells a phrase when
    it first meets it, and hands it on once it has seen all its chunks, or HELD phrases."""
    def spelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, times, spellings = np.empty(0, np.uint64), np.empty(0, np.int64), []
        for batch in batches:
            phrases, langs = _Phrases(batch), batch["lang"].to_numpy()
            for n, (start, hashes) in enumerate(zip(phrases.starts, phrases.hashes), start=1):
                slots = _slots(hashes >> np.uint64(64 - bits))
                some = (held[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)
                start = start[some]
                different, first, same = np.unique(hashes[some], return_index=True, return_inverse=True)
                new = ~np.isin(different, known)
                first = start[first[new]]
                spellings.append(pd.DataFrame({
                    "hash": different[new], "lang": langs[phrases.chunk[first]], "n_words": n,
                    "phrase": [b" ".join(phrases.tokens[i:i + n]).decode("utf-8", "replace") for i in first]}))
                counts = np.bincount(same, phrases.times[phrases.chunk[start]], len(different)).astype(np.int64)
                known, times = _add_up(np.append(known, different), np.append(times, counts))
            if len(known) > HELD:
                yield listed(known, times, spellings)
                known, times, spellings = known[:0], times[:0], []
        if len(known):
            yield listed(known, times, spellings)

    def listed(known: np.ndarray, times: np.ndarray, spellings: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(spellings)
        return rows.assign(times=times[np.searchsorted(known, rows["hash"].to_numpy())]).drop(columns="hash")

    return spelled


def _filter(counts: DataFrame) -> np.ndarray:
    """The filter as an array on the driver: 2 ** FILTER_BITS bits at most."""
    words = counts.groupBy("word").agg(F.bit_or("held").alias("held")).toArrow()
    held = np.zeros(1 << FILTER_BITS - 6, dtype=np.uint64)
    held[words["word"].to_numpy()] = words["held"].to_numpy().view(np.uint64)
    return held


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """The phrases of 1 to LONGEST words that occur `least` times or more in a language (lang, phrase,
    n_words, f), and the number of words of each language (lang, n)."""
    texts = docs.filter("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    chunks = texts.mapInPandas(_parse, "lang string, chunk binary, tail int, words int")
    dictionary = stored(chunks.groupBy("lang", "chunk", "tail").agg(F.count(F.lit(1)).alias("times"), F.max("words").alias("words")), "chunks")
    sizes = dictionary.groupBy("lang").agg(F.sum(F.col("times") * F.col("words")).alias("n"))

    phrases = LONGEST * (dictionary.agg(F.sum("words")).first()[0] or 0)
    bits, ranges = min(62, phrases.bit_length() + 2), 1 + phrases // PER_RANGE
    counted = dictionary.mapInPandas(_count_places(bits, ranges), "range long, places binary, times binary")
    held = _filter(counted.groupBy("range").applyInPandas(_frequent_places(least), "word long, held long"))
    spelled = dictionary.mapInPandas(_spelled(bits, held), "lang string, n_words int, times long, phrase string")
    found = spelled.groupBy("lang", "phrase", "n_words").agg(F.sum("times").alias("f")).filter(F.col("f") >= least)
    return stored(found, "phrases"), sizes


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST) -> DataFrame:
    """The `best` phrases of 2 to LONGEST words of each language in `docs` (lang, text).

    Texts are lower-cased (A to Z) and split at stops, commas, colons, semicolons, question and
    exclamation marks and line ends; no phrase crosses these. Words are split at spaces and tabs. Phrases
    that occur `least` times or more are scored by how much more often (in thousandths) they occur than
    their two parts would meet by chance, for the cut at which this is lowest; equal cuts go to the first.
    A phrase that occurs only inside a longer frequent one is left out.

    Columns: lang, rank, phrase, a (occurrences of the phrase), l and r (of its parts), n (words of the
    language), score. Ties in score go to the more frequent phrase, then in byte order. A null language is
    `und`, a null text has no words. Repeated rows count each time; an empty table gives no phrases.
    """
    phrases, sizes = frequent_phrases(docs, least)
    several = phrases.filter("n_words > 1").withColumn("_words", F.split("phrase", " "))
    some = lambda start, n: F.array_join(F.slice("_words", start, n), " ")

    inner = several.filter("n_words > 2").select(
        "lang", F.explode(F.array(some(1, F.col("n_words") - 1), some(2, F.col("n_words") - 1))).alias("phrase"), F.col("f").alias("longer"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    # If any longer phrase is as frequent, so is one with a single word more.
    kept = several.join(inner, ["lang", "phrase"], "left").filter("longer is null or longer < f")

    cuts = kept.select("lang", "phrase", F.col("f").alias("a"), "n_words", "_words", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": some(1, F.col("k")), "rest": some(F.col("k") + 1, F.col("n_words"))}).drop("_words")
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(F.broadcast(sizes), "lang")
    # Decimals hold the products exactly.
    score = F.expr("cast(1000 * a as decimal(19,0)) * cast(n as decimal(19,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut"))

    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = lowest.select("lang", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score").withColumn("rank", order).filter(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(read_table(spark, sf_dir, "documents").select("lang", "text"))
