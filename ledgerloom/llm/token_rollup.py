"""Token totals that follow a changing collection of documents.

Totals by source, language and tokenizer version are additive, so a change needs no recount: an
insert adds a document's tokens, a delete takes them away, and a revised text takes the old count
away and adds the new one. Each batch of changes is written once as a partition of signed sums,
named after the batch; totals are the sums over all batches. Committing a batch again replaces
its own partition with the same rows, so retries and replays change nothing.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sinks.work import path_exists

# How the rank files' vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "tokenizer"]
SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long, batch string"


def count_tokens(docs: DataFrame, rank_file: str, tokenizer: str, text: str = "text") -> DataFrame:
    """Add `tokenizer` (its version's name) and `n_tokens` to every row of `docs`.

    `rank_file`: a byte-pair vocabulary, one base64 token and rank a line, which the driver reads
    and ships to the tasks. A null text has no tokens. Strings of special tokens count as text.
    """
    with open(rank_file, "rb") as lines:
        ranks = docs.sparkSession.sparkContext.broadcast(lines.read())  # about 1 MB

    @F.pandas_udf(T.LongType())
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import tiktoken

        merges = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.value.splitlines())}
        encoding = tiktoken.Encoding(tokenizer, pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
        for texts in batches:
            yield pd.Series([0 if t is None else len(encoding.encode_ordinary(t)) for t in texts], dtype="int64")

    return docs.withColumn("tokenizer", F.lit(tokenizer)).withColumn("n_tokens", counted(F.col(text)))


def signed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The change from one counted state of some documents to another, as signed rows.

    Both have KEYS and n_tokens. A document only in `after` is an insert, one only in `before` a
    delete, and one in both a revision; rows that are equal in both cancel out in the totals.
    """
    signed = lambda df, sign: df.select(*KEYS, F.lit(sign).cast("long").alias("sign"), "n_tokens")
    return signed(before, -1).unionByName(signed(after, 1))


class TokenRollup:
    """The stored totals, a folder with one partition of signed sums for each batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Add a batch of signed changes: KEYS, sign (1 or -1), n_tokens.

        The name makes it idempotent: committing it again replaces what it wrote before. Null
        keys are kept as keys of their own, a null count adds the document but no tokens, and an
        empty batch leaves the totals as they are.
        """
        sums = changes.groupBy(*KEYS).agg(
            F.sum("sign").cast("long").alias("n_docs"),
            F.coalesce(F.sum(F.col("sign") * F.col("n_tokens")), F.lit(0)).cast("long").alias("n_tokens"),
        )
        sums.write.mode("overwrite").parquet(f"{self.path}/batch={batch}")

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, n_docs, n_tokens; keys whose documents are all gone drop out."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], SCHEMA).drop("batch")
        batches = self.spark.read.schema(SCHEMA).parquet(self.path)
        sums = batches.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        return sums.filter("n_docs <> 0 or n_tokens <> 0")
