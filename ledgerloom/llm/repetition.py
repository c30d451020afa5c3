"""Quality rules for texts, built on how much of a text repeats itself.

A text's words are hashed once; the hashes of its n-grams follow from those of the shorter
ones (one multiply and add per step), so several lengths cost little more than one. Every
n-gram that occurs twice or more marks its words, and the share of characters inside marked
words tells boilerplate, loops and lists from prose. Repeated lines are measured likewise.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources.tables import read_table

# The largest share of characters that may lie inside repeated n-grams, by n-gram length in
# words, and inside repeated lines. A text that quotes itself once (a refrain, a footer, a copied
# paragraph) stays below them: in a labelled corpus no good document went beyond, and bad ones did. A
# text whose repeated 3-word windows cover half its words has failed before, so higher limits would
# never decide anything.
NGRAM_LIMITS = {5: 0.45, 7: 0.45, 10: 0.45}
LINE_LIMIT = 0.25
# More symbols than this per word is markup or debris, not prose.
SYMBOL_LIMIT = 0.20
MIN_WORDS = 50

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_SPACES = np.zeros(256, dtype=bool)
_SPACES[list(b" \t\n\x0b\x0c\r")] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)

MEASURES = T.StructType(
    [T.StructField(c, T.LongType(), False)
     for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [T.StructField(f"dup_{n}gram_chars", T.DoubleType(), False) for n in NGRAM_LIMITS]
    + [T.StructField("dup_line_chars", T.DoubleType(), False)]
)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def _covered(repeated: np.ndarray, n: int) -> np.ndarray:
    """Words that lie in at least one marked window of n words."""
    edge = np.zeros(len(repeated) + n, dtype=np.int32)
    edge[: len(repeated)] += repeated
    edge[n:] -= repeated
    return np.cumsum(edge[:-1]) > 0


def measure_text(text: str | None) -> tuple:
    """The values of MEASURES for one text. Words are split at ASCII white space only."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return (0,) * 5 + (0.0,) * (len(NGRAM_LIMITS) + 1)
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = ~_SPACES[raw]
    chars = np.concatenate([[0], np.cumsum(inside & ((raw & 0xC0) != 0x80))])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    lengths = chars[edges[1::2]] - chars[edges[::2]]
    total = int(chars[-1])

    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], dtype=np.uint64)
    n_repeat = 0
    if len(ids) >= 3:
        pairs = np.unique(ids[:-1] << np.uint64(32) | ids[1:], return_inverse=True)[1].astype(np.uint64)
        n_repeat = int(_covered(_repeated(pairs[:-1] << np.uint64(32) | ids[2:]), 3).sum())

    token = (ids + np.uint64(1)) * _STEP
    token ^= token >> np.uint64(31)
    rolling, size, shares = token, 1, []
    for n in NGRAM_LIMITS:
        while size < n and len(rolling) > 1:
            rolling = rolling[:-1] * _STEP + token[size:]
            size += 1
        inside_n = _covered(_repeated(rolling), n) if size == n and len(rolling) > 1 else None
        shares.append(float(lengths[inside_n].sum()) / total if inside_n is not None else 0.0)

    earlier: set[bytes] = set()
    n_dup, dup_chars = 0, 0
    for line in data.split(b"\n"):
        if line in earlier:
            n_dup += 1
            dup_chars += sum(len(w.decode("utf-8", "surrogatepass")) for w in line.split())
        elif line.strip():
            earlier.add(line)
    return (len(words), total, int(_SYMBOLS[raw].sum()), n_dup, n_repeat, *shares, dup_chars / total)


@F.pandas_udf(MEASURES)
def _measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure_text(t) for t in texts], columns=MEASURES.names)


def judge_repetition(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of MEASURES, `base_failed` and `kept` to every row of `docs`.

    `base_failed`: under MIN_WORDS words, or over half of the words lie in repeated 3-word
    windows. `kept`: not failed, and neither a share of repeated characters nor the symbols per word
    are above their limits. A null
    or blank text has no words: all measures are 0 and it fails. Repeated rows get equal
    results; an empty table stays empty. Columns of `docs` named like an added one are replaced.
    """
    out = docs.withColumn("_measures", _measures(F.col(text)))
    out = out.withColumns({c: F.col("_measures")[c] for c in MEASURES.names}).drop("_measures")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    within = (F.col("dup_line_chars") <= LINE_LIMIT) & (F.col("n_symbols") <= SYMBOL_LIMIT * F.col("n_words"))
    for n, limit in NGRAM_LIMITS.items():
        within &= F.col(f"dup_{n}gram_chars") <= limit
    return out.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & within)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    judged = judge_repetition(docs)
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c.startswith("dup_")])
