"""Packing tokenized documents into training sequences without mixing documents and without padding.

A document's tokens are cut into full sequences, and what is left into pieces whose lengths are the
binary digits of its size: 1,300 left tokens become 1,024, 256, 16 and 4. Every piece is a sequence of
its own. Sequences of one length form a bucket, from which batches of equal shape can be drawn, so
attention never crosses documents and no batch needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.slices import slices
from ledgerloom.sources.tables import read_table

FULL = 2048
END = 1  # the id that ends a document
VOCABULARY = "word_bpe_49k.json"
SLICE = 4_000_000  # bytes of text that a task tokenizes at a time
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"


class WordTokenizer:
    """Token ids of texts for a vocabulary that drops white space, so that a text's ids are those of
    its words. Words are remembered: a corpus has far fewer different words than words."""

    LIMIT = 1_000_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)]
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32))
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum([len(i) for i in found]))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if len(self.places) > self.LIMIT:
            self._forget()
        split = [t.split() for t in texts]
        words = [w for s in split for w in s]
        if not words:
            return [np.empty(0, np.uint32) for _ in texts]
        place = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(place < 0)
        if len(missing):
            new = [words[i] for i in missing]
            self._learn(list(dict.fromkeys(new)))
            place[missing] = np.fromiter(map(self.places.get, new), np.int64, len(new))
        first, size = self.starts[place], self.starts[place + 1] - self.starts[place]
        ends = np.cumsum(size)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(first - (ends - size), size)]
        edges = np.append(0, ends)[np.cumsum([len(s) for s in split])]
        return np.split(ids, edges[:-1])


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str) -> WordTokenizer:
    """One for all tasks that a worker process runs, so that they share the words it knows."""
    return WordTokenizer(vocabulary)


def piece_lengths(tokens: int, full: int = FULL) -> list[int]:
    """The lengths of a document's pieces: full sequences, then falling powers of two."""
    rest = tokens % full
    return [full] * (tokens // full) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def _cut(vocabulary: str, full: int) -> Callable:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(vocabulary)
        for batch in batches:
            texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch["text"]]
            for part in slices([len(t) for t in texts], SLICE):
                rows = []
                for doc_id, ids in zip(batch["doc_id"].iloc[part], tokenizer.encode(texts[part])):
                    ids, start = np.append(ids, np.uint32(END)).astype("<u4"), 0
                    for length in piece_lengths(len(ids), full):
                        rows.append((doc_id, start, length, ids[start:start + length].tobytes(), len(ids)))
                        start += length
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"])

    return cut


def pack_documents(docs: DataFrame, vocabulary: str, full: int = FULL) -> DataFrame:
    """The sequences of `docs` (doc_id, text): doc_id, start, length, ids, doc_tokens, sequence_id.

    `ids`: the token ids, four bytes each, lowest first. `start`: how many of the document's ids come
    before them. `length` is `full`, a power of two, or a lower power of two. Sequences are numbered so
    that those of one length follow each other. Every document ends with END, so an empty or null text
    gives one sequence of length 1. Repeated rows are packed once each; a null doc_id stays null; an empty
    table gives no sequences. Other columns of `docs` are ignored.
    """
    if full & (full - 1):
        raise ValueError("the length of a full sequence must be a power of two")
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(_cut(vocabulary, full), PIECES)
    # Spark's own row numbers use 33 bits within a task and leave room for 2 ** 26 tasks.
    bucket = F.log2(F.col("length")).cast("long") * F.lit(1 << 59)
    return pieces.withColumn("sequence_id", bucket + F.monotonically_increasing_id())


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    sequences = pack_documents(read_table(spark, sf_dir, "documents"), vocabulary)
    return sequences.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                            F.lit(0).cast("long").alias("offset"))
