"""Languages of texts that may mix several, by expectation-maximisation over n-grams.

Each language is a distribution over hashed 4-byte n-grams. A text is explained as a mixture of
them: expectation-maximisation finds the shares of the languages that make its n-grams likeliest.
More languages always fit better, so a further one is accepted only if it raises the likelihood
by more than a penalty that grows with the text's length (as in the Bayesian information
criterion).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources.tables import read_table

UNKNOWN = "und"
GRAM = 4
BUCKET_BITS = 16
# The model is fitted on about this many labelled rows of each language, picked by their hash.
ROWS_PER_LANGUAGE = 4000
STEPS = 8

_MIX = np.uint32(2654435761)

RESULT = T.StructType([
    T.StructField("language", T.StringType(), False),
    T.StructField("score", T.DoubleType(), False),
    T.StructField("shares", T.MapType(T.StringType(), T.DoubleType()), False),
])


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of a text's lower-case UTF-8 bytes, and how often each occurs."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), dtype=np.uint8).astype(np.uint32)
    if len(raw) < GRAM:
        return np.empty(0, np.int64), np.empty(0, np.float32)
    grams = raw[: len(raw) - GRAM + 1]
    for i in range(1, GRAM):
        grams = grams << np.uint32(8) | raw[i : len(raw) - GRAM + 1 + i]
    hashed = np.sort((grams * _MIX >> np.uint32(32 - BUCKET_BITS)).astype(np.uint16), kind="stable")
    first = np.flatnonzero(np.concatenate([[True], hashed[1:] != hashed[:-1]]))
    return hashed[first].astype(np.int64), np.diff(np.append(first, len(hashed))).astype(np.float32)


def _mixture(likelihood: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the rows' languages, and the log-likelihood that they give."""
    shares = np.full(len(likelihood), 1 / len(likelihood), dtype=np.float32)
    weights = counts / counts.sum()
    for _ in range(STEPS if len(shares) > 1 else 0):
        shares = shares * (likelihood @ (weights / (shares @ likelihood)))
    return shares, float(counts @ np.log(shares @ likelihood))


def mixture_of(text: str | None, languages: list[str], model: np.ndarray) -> tuple[str, float, dict[str, float]]:
    """Main language, its share, and all accepted shares. `model`: probability by language and
    n-gram."""
    if not languages or not text or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, {}
    grams, counts = gram_counts(text)
    likelihood = model.take(grams, axis=1)
    ranked = np.argsort(-_mixture(likelihood, counts)[0], kind="stable")
    penalty = 0.5 * GRAM * np.log(counts.sum() + 1)  # overlapping n-grams repeat their evidence
    chosen, (shares, fit) = ranked[:1], _mixture(likelihood[ranked[:1]], counts)
    for n in range(2, len(ranked) + 1):
        more, better = _mixture(likelihood[ranked[:n]], counts)
        if better - fit <= penalty:
            break
        chosen, shares, fit = ranked[:n], more, better
    best = int(np.argmax(shares))
    return languages[chosen[best]], float(min(1.0, shares[best])), {languages[k]: float(s) for k, s in zip(chosen, shares)}


def fit_languages(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Learn the n-gram distribution of each value of `lang` from labelled texts.

    `labelled`: doc_id, text, lang; rows with a null text or lang teach nothing. Of a language
    with more than `rows_per_language` rows, about so many are used, chosen by a hash of doc_id;
    the driver gets the counts of 2 ** BUCKET_BITS n-grams a language at most.
    """
    labelled = labelled.filter("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.empty((0, 1 << BUCKET_BITS))
    place = F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    fraction = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, rows_per_language / sizes[k]))])
    sample = labelled.filter(place < fraction[F.col("lang")]).select("lang", "text")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(languages), 1 << BUCKET_BITS), dtype=np.int64)
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                grams, counts = gram_counts(text)
                total[languages.index(lang), grams] += counts.astype(np.int64)
        lang, gram = np.nonzero(total)
        yield pd.DataFrame({"lang": lang, "gram": gram, "n": total[lang, gram]})

    spread = sample.repartition(8)  # a bounded sample needs no more tasks, and each sends its counts once
    counts = spread.mapInPandas(counted, "lang long, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    table = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    table[counts["lang"], counts["gram"]] += counts["n"]
    return languages, (table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def identify_languages(docs: DataFrame, languages: list[str], model: np.ndarray, text: str = "text") -> Column:
    """A struct column (language, score, shares) for the texts of `docs`.

    Only the text counts. A null text, one without a letter, and every text under a model without
    languages is `und` with score 0 and no shares. Equal texts get equal results; of languages
    with equal shares the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 256 KB a language

    @F.pandas_udf(RESULT)
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([mixture_of(t, languages, shared.value) for t in texts], columns=RESULT.names)

    return identify(F.col(text))


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents that the model never learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main language and mixture of every document, learnt from those that aren't held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    languages, model = fit_languages(docs.filter(~held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), identify_languages(docs, languages, model).alias("_found"),
    ).select("doc_id", "held_out", F.col("_found.language").alias("lang_pred"), "_found.score", "_found.shares")
