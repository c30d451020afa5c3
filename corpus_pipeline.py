"""From raw documents to a training mix, in stages that each read what the one before wrote.

Every stage takes and returns rows with the columns of `documents`; the last adds `copies`, how
often the mix takes the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.blocked_bloom import without_keys
from ledgerloom.llm.language_mixture import UNKNOWN, fit_languages, identify_languages
from ledgerloom.llm.line_dedup import drop_repeated_lines
from ledgerloom.llm.mixing import mix_sources, word_count
from ledgerloom.llm.ngram_join import similar_texts
from ledgerloom.llm.storage import stored
from ledgerloom.llm.template_leaks import find_leaks
from ledgerloom.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language is recognised; those without text or letters go."""
    languages, model = fit_languages(docs.select("doc_id", "text", "lang"))
    if not languages:  # nothing to learn from, so nothing to judge by
        return docs
    found = docs.withColumn("_language", identify_languages(docs, languages, model)["language"])
    return found.filter(F.col("_language") != UNKNOWN).drop("_language")


def drop_line_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document or line already has."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of copies and near copies."""
    classes = similar_texts(docs.select("doc_id", "text"))
    return without_keys(docs, "doc_id", stored(classes.filter("doc_id <> class_id").select("doc_id").distinct(), "near-copies"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs.select("doc_id", "text"), read_table(spark, sf_dir, "benchmark"))
    return without_keys(docs, "doc_id", stored(leaks.select("doc_id").distinct(), "leaks"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with the number of copies that it takes of each, in place of a column
    of that name."""
    sized = docs.withColumn("_size", word_count(F.col("text")))
    mix = mix_sources(sized.select("doc_id", "source", F.col("_size").alias("size")))
    taken = mix.filter("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_words"), F.col("copies").alias("_copies")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")) & (F.col("_size") == F.col("_words"))
    mixed = sized.join(taken, same).withColumn("copies", F.col("_copies"))
    return mixed.select(*[c for c in docs.columns if c != "copies"], "copies")


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_line_repeats),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of a folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
