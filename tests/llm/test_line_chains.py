"""Lines whose only similar earlier lines are repeats themselves, inside families of many near lines."""

import random

from ledgerloom.llm.line_dedup import ENOUGH, repeated_lines


def test_any_earlier_match_removes_a_line(spark):
    rng = random.Random(23)
    docs = []
    for family in range(4):
        base = [f"f{family}w{i}" for i in range(40)]
        docs += [" ".join(f"x{rng.randrange(10**9)}" if rng.random() < 0.1 else w for w in base) for _ in range(10 * ENOUGH)]
    gone = {r["doc_id"] for r in repeated_lines(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect()}
    sets = [set(text.split()) for text in docs]
    near = lambda a, b: len(a & b) >= 0.8 * len(a | b) - 1e-9
    assert gone == {i for i, words in enumerate(sets) if any(near(words, earlier) for earlier in sets[:i])}
