"""Packed sequences put the documents' ids back together, whatever the texts hold."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm.packing import END, VOCABULARY, pack_documents, piece_lengths

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
ODD = ["", None, " \t\n", "It's 3.5 km — ça va? ＡＢＣ ﬁ", "a\u0085b c d \x1ce \x1f", "é ́x İI ΣΑΣ", "<|endoftext|>x <|startoftext|>",
       "word " * 5000, "x" * 9000, "ß" * 3 + "\x00 \x00", "日本語 テキスト", "don't we'll 'sx", "end., a.b,.c é, x,1.5 A.\u0301"]


def test_round_trip(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate([*ODD, ODD[3]])] + [(3, ODD[3], 7)], "doc_id long, text string, length int")
    tokenizer = Tokenizer.from_file(PATH)
    found, numbers = {}, set()
    for row in sorted(pack_documents(docs.repartition(3), PATH).collect(), key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == row.length and row.length in {1 << b for b in range(12)}
        found.setdefault((row.doc_id, row.start), ids)
        numbers.add((row.length, row.sequence_id))
    assert len({n for _, n in numbers}) == len(numbers)
    assert sorted(numbers) == sorted(numbers, key=lambda n: n[1])  # equal lengths lie together
    for i, text in enumerate([*ODD, ODD[3]]):
        parts = [ids for (doc, _), ids in sorted(found.items(), key=lambda f: f[0]) if doc == i]
        assert np.concatenate(parts).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, END], repr(text)


def test_lengths():
    assert piece_lengths(1) == [1]
    assert piece_lengths(2048 * 2 + 1300) == [2048, 2048, 1024, 256, 16, 4]


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
    with pytest.raises(ValueError):
        pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH, full=3000)
