"""Repetition measures against counts by hand, and verdicts that only they decide."""

import os
import re
from collections import Counter

import pytest

from ledgerloom.llm.repetition import LINE_LIMIT, NGRAM_LIMITS, judge_repetition


def by_hand(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    chars = sum(map(len, words)) or 1

    def inside(n):
        grams = [tuple(words[i:i + n]) for i in range(len(words) - n + 1)]
        twice = {g for g, times in Counter(grams).items() if times > 1}
        return {i + k for i, g in enumerate(grams) if g in twice for k in range(n)}

    lines, seen, repeated = text.split("\n"), set(), []
    for line in lines:
        if line in seen:
            repeated.append(line)
        elif re.search("[^\x20\x09-\x0d]", line):
            seen.add(line)
    shares = [sum(len(words[i]) for i in inside(n)) / chars for n in NGRAM_LIMITS]
    shares.append(sum(len(w) for line in repeated for w in re.findall("[^\x20\x09-\x0d]+", line)) / chars)
    measures = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(repeated), len(inside(3)))
    failed = len(words) < 50 or 100 * len(inside(3)) > 50 * len(words)
    kept = not failed and measures[2] <= 0.2 * len(words) and all(s <= m for s, m in zip(shares, [*NGRAM_LIMITS.values(), LINE_LIMIT]))
    return (*measures, *(round(s, 9) for s in shares), failed, kept)


def judged(df):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *[f"dup_{n}gram_chars" for n in NGRAM_LIMITS], "dup_line_chars", "base_failed", "kept"]
    return {r.doc_id: tuple(round(r[n], 9) if isinstance(r[n], float) else r[n] for n in names) for r in judge_repetition(df).collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents(spark, folder):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet")).select("doc_id", "text").distinct()
    assert judged(df.filter("doc_id is not null")) == {r.doc_id: by_hand(r.text) for r in df.filter("doc_id is not null").collect()}


def test_repeated_passage_decides(spark):
    """Half of the words repeat, but these are the long ones: only the share of characters shows it."""
    passage = " ".join(f"international{i}" for i in range(12))
    texts = {1: f"{passage} {' '.join(f'a{i}' for i in range(30))} {passage}", 2: " ".join(f"word{i}" for i in range(54))}
    got = judged(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert got == {i: by_hand(t) for i, t in texts.items()}
    assert [got[i][-2:] for i in (1, 2)] == [(False, False), (False, True)]
