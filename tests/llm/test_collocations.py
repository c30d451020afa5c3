"""Collocations against counts over all texts, phrase by phrase."""

import os
import re
from collections import Counter, defaultdict

import pytest

from ledgerloom.llm import collocations as module
from ledgerloom.llm.collocations import collocations


def by_hand(rows, least, best):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for n in range(1, 6):
                counts[lang].update(tuple(found[i:i + n]) for i in range(len(found) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:j]: True for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, words[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:best], start=1)]
    return sorted(out)


def test_small_texts(spark, monkeypatch):
    monkeypatch.setattr(module, "CHUNK", 3)
    texts = ["New York is big. New York, new\tYork!", "in new york in new york in new york", "é É Ａ a\x00b \x1f a\x00b", "", None, " .,;\n", "x " * 300,
             "of the new york city of the new york city\nof the", "A\u0085B A\u0085B"]
    rows = [(lang, t, 1, 2) for lang in ("en", None, "de") for t in [*texts, texts[0]]]
    df = spark.createDataFrame(rows, "lang string, text string, n int, phrase int")
    for least, best in ((1, 10_000), (2, 5), (4, 10_000)):
        assert sorted(map(tuple, collocations(df, least, best).collect())) == by_hand([r[:2] for r in rows], least, best)
    assert collocations(df.limit(0)).isEmpty()


@pytest.mark.parametrize("folder, least", [("sf0.01", 20), ("odd", 10)])
def test_stored_documents(spark, folder, least):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet"))
    want = by_hand([tuple(r) for r in df.select("lang", "text").collect()], least, 500)
    assert sorted(map(tuple, collocations(df, least, 500).collect())) == want and len(want) > 100
