"""Texts with nearly the same word n-grams: a Jaccard self-join with Bayesian pruning.

Exact copies are one text for the join. MinHash values, taken four at a time, put similar texts
into common buckets; a large bucket is cut into blocks, and every two blocks meet in one task. There
the MinHash values of all pairs are compared a few at a time: a pair is dropped as soon as the
posterior probability that it reaches the threshold falls below a tolerance. What is left is
verified on the whole n-gram sets. Tasks return one row per text, not per pair, so that a group of
near copies costs no more rows than its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.blocked_bloom import bloom_filter, possible_hits
from ledgerloom.llm.components import connected_components
from ledgerloom.llm.storage import stored
from ledgerloom.llm.workers import tidy, tidy_group
from ledgerloom.sources.tables import read_table

WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_WIDTH = 20, 4  # a pair at the threshold shares a bucket in all but 3 of 100,000 cases
STEP = 16
TOLERANCE = 1e-6
BLOCK = 256
ROWS_PER_GROUP = 2000

_HASHES = BANDS * BAND_WIDTH
_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, (_HASHES, 1), dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """The distinct hashed word n-grams of a text; a shorter text is a single one."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if not words:
        return np.empty(0, np.uint64)
    codes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    n = min(WORDS, len(codes))
    rolling = codes[: len(codes) - n + 1].copy()
    for i in range(1, n):
        rolling = rolling * _STEP + codes[i : len(codes) - n + 1 + i]
    return np.unique(rolling ^ rolling >> np.uint64(32))


def min_hashes(grams: np.ndarray) -> np.ndarray:
    """The MinHash values of a set of n-grams, computed in slices to bound memory."""
    least = np.full(_HASHES, np.iinfo(np.uint32).max, dtype=np.uint32)
    for i in range(0, len(grams), 4096):
        hashed = (grams[i:i + 4096] * _FACTORS >> np.uint64(32)).astype(np.uint32)
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest equal MinHash values among `compared` that keep a pair in: with a uniform prior,
    fewer leave less than `tolerance` probability that its similarity reaches the threshold."""
    n, total = compared + 1, 0.0
    for m in range(n):
        total += comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if total >= tolerance:
            return m
    return compared


def similar_pairs(sets: list[np.ndarray], hashes: np.ndarray, open_pairs: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the `open_pairs` (a symmetric matrix) have a Jaccard similarity at the threshold."""
    alive, equal = open_pairs.copy(), np.zeros(open_pairs.shape, dtype=np.int16)
    for i in range(0, hashes.shape[1], STEP):
        for column in hashes[:, i:i + STEP].T:
            equal += column[:, None] == column[None, :]
        alive &= equal >= least_matches(min(i + STEP, hashes.shape[1]), threshold, TOLERANCE)
        if not alive.any():
            return alive
    member = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column = (np.cumsum(shared) - 1)[place]
    keep = shared[place]
    member, column = member[keep], column[keep]
    order = np.argsort(column, kind="stable")
    member, column = member[order], column[order]
    common = np.zeros(open_pairs.shape, dtype=np.float32)
    for low in range(0, int(shared.sum()), 8192):
        a, b = np.searchsorted(column, [low, low + 8192])
        holds = np.zeros((len(sets), 8192), dtype=np.float32)
        holds[member[a:b], column[a:b] - low] = 1
        common += holds @ holds.T
    size = np.array([len(s) for s in sets], dtype=np.float64)
    common = common.astype(np.float64)
    return alive & (common >= threshold * (size[:, None] + size[None, :] - common) - 1e-9)


def _compare(threshold: float):
    """Links within the buckets of one group of rows."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (bucket, low, high), cell in rows.groupby(["bucket", "low", "high"], sort=False):
            if len(cell) < 2:
                continue
            ids, block = cell["id"].to_numpy(), cell["block"].to_numpy()
            # Two texts that share several buckets are compared in the first of them only.
            earlier = [b[b < bucket] for b in cell["buckets"]]
            known, place = np.unique(np.concatenate(earlier), return_inverse=True)
            holds = np.zeros((len(cell), len(known)), dtype=np.float32)
            holds[np.repeat(np.arange(len(cell)), [len(e) for e in earlier]), place] = 1
            open_pairs = (holds @ holds.T) == 0
            np.fill_diagonal(open_pairs, False)
            if low != high:
                open_pairs &= block[:, None] != block[None, :]
            if not open_pairs.any():
                continue
            hashes = np.stack([np.frombuffer(h, dtype=np.uint32) for h in cell["hashes"]])
            near = similar_pairs([np.frombuffer(g, dtype=np.uint64) for g in cell["grams"]], hashes, open_pairs, threshold)
            root, before = ids.copy(), None
            while before is None or (root != before).any():
                before = root
                root = np.minimum(root, np.where(near, root[None, :], np.iinfo(np.int64).max).min(axis=1))
            found = near.any(axis=1)
            out.append(pd.DataFrame({"id": ids[found], "root": root[found], "links": near.sum(axis=1)[found]}))
        return pd.concat(out) if out else pd.DataFrame({"id": [], "root": [], "links": []}).astype("int64")

    return links


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each text its MinHash buckets, as hashes that name the band, too."""
    salt = np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP
    for batch in batches:
        buckets = []
        for text in batch["text"]:
            grams = shingles(text)
            bands = min_hashes(grams).astype(np.uint64).reshape(BANDS, BAND_WIDTH)
            mixed = salt.copy()
            for column in bands.T:
                mixed = (mixed ^ column) * _STEP
                mixed ^= mixed >> np.uint64(31)
            buckets.append(mixed.view(np.int64) if len(grams) else [])
        yield pd.DataFrame({"id": batch["id"], "digest": batch["digest"], "buckets": buckets})


def _payload(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        grams = [shingles(t) for t in batch["text"]]
        yield pd.DataFrame({"id": batch["id"], "grams": [g.tobytes() for g in grams],
                            "hashes": [min_hashes(g).tobytes() for g in grams]})


def similar_texts(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, text_id, class_id, n_links.

    `text_id`: the smallest doc_id with exactly this text. `n_links`: how many other texts have a
    Jaccard similarity of `threshold` or more on distinct n-grams of WORDS words. `class_id`: the
    smallest doc_id that can be reached over copies and links. A text without words, or null, is
    linked to nothing and a class of its own. Texts of fewer words than an n-gram are one n-gram.
    Repeated rows stay repeated; rows without doc_id are left out.
    """
    rows = docs.filter("doc_id is not null").select(
        F.col("doc_id").alias("id"), "text", F.md5(F.col("text").cast("binary")).alias("digest"))
    sketched = stored(rows.mapInPandas(tidy(_sketch), "id long, digest string, buckets array<long>"), "text-sketches")
    texts = sketched.filter(F.size("buckets") > 0).groupBy("digest").agg(
        F.min("id").alias("text_id"), F.any_value("buckets").alias("buckets"))
    texts = stored(texts, "distinct-texts")

    entries = texts.select(F.col("text_id").alias("id"), F.explode("buckets").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members"))
    # Buckets with the same members have the same pairs: one of them is enough.
    sizes = sizes.filter("n > 1").groupBy("n", "members").agg(F.min("bucket").alias("bucket")).drop("members")
    shared = stored(entries.join(sizes, "bucket"), "shared-buckets")

    held = bloom_filter(shared, "id")
    texts_again = possible_hits(rows.drop("digest"), "id", held, "_maybe").filter("_maybe").drop("_maybe")
    lists = shared.groupBy("id").agg(F.collect_list("bucket").alias("buckets"))  # BANDS at most
    payload = texts_again.mapInPandas(tidy(_payload), "id long, grams binary, hashes binary").join(lists, "id")

    blocks = F.ceil(F.col("n") / F.lit(BLOCK)).cast("int")
    cells = (
        shared.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("id", "bucket", "block", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"))
    )
    # A text is sent once for each block of its bucket, so a large bucket has more rows than texts.
    groups = 1 + (shared.agg(F.sum(blocks.cast("long"))).first()[0] or 0) // ROWS_PER_GROUP
    linked = stored(
        cells.join(payload, "id").withColumn("_group", F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(groups)))
        .groupBy("_group").applyInPandas(tidy_group(_compare(threshold)), "id long, root long, links long"),
        "text-links",
    )
    links = linked.groupBy(F.col("id").alias("text_id")).agg(F.sum("links").alias("n_links"))
    classes = connected_components(linked.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = texts.select("digest", "text_id").join(links, "text_id", "left").join(
        classes.select(F.col("id").alias("text_id"), "root"), "text_id", "left")
    own = F.coalesce("text_id", "id")
    return sketched.select("id", "digest").join(classes, "digest", "left").select(
        F.col("id").alias("doc_id"), own.alias("text_id"), F.coalesce("root", own).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return similar_texts(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
