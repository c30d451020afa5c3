"""Cases that are easily lost because they are small or alone, and tables with clashing columns."""

import random
import string

from ledgerloom.llm.secrets import discovery_thresholds, find_secrets
from ledgerloom.llm.template_leaks import find_leaks
from ledgerloom.llm.url_filter import judge_urls


def test_short_benchmark_items(spark):
    items = [(1, "Who wrote the first novel?"), (2, "Name three of the largest moons."), (3, "Why so?"), (4, None), (5, "")]
    docs = [(1, "Quiz night. who wrote the first novel? Nobody knew."), (2, "Name three of the largest moons"), (3, "Who wrote the second novel? Why so?"),
            (4, "Name four of the largest moons."), (5, None), (2, "Name three of the largest moons")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1.0, 0), (2, 2, 1.0, 0)]


def test_random_keys_alone_in_their_class(spark):
    """Made-up keys, one of each length in its own table's class: nearly all are found, and words aren't."""
    draw = random.Random(3)
    found = 0
    for length in (22, 28, 40, 56, 80) * 2:
        key = "".join(draw.choices(string.ascii_letters + string.digits, k=length))
        docs = spark.createDataFrame([(1, f"see {key} here"), (2, "the/path/to/some/ordinary/folder/of/files")], "doc_id long, text string")
        spans = {r.doc_id: [s.kind for s in r.found] for r in find_secrets(docs).collect()}
        found += spans[1] == ["random"]
        assert spans[2] == []
    assert found >= 9


def test_thresholds_follow_one_rule_at_any_size(spark):
    """One token more never changes whether a class has a threshold, and hardly the threshold."""
    limits = []
    for n in (98, 99, 100, 101):
        tokens = spark.range(n).selectExpr("'base64' encoding", "1 length_class", "0.06 + 0.3 * id / 101 p")
        limits.append(discovery_thresholds(tokens)[("base64", 1)])
    assert max(limits) - min(limits) < 0.021


def test_copies_of_a_key_are_found_like_one(spark):
    """Made-up keys: pasting the table many times over changes no document's spans."""
    draw = random.Random(5)
    rows = [(k, "see " + "".join(draw.choices(string.ascii_letters + string.digits, k=40)) + " here") for k in range(4)]
    spans = lambda copies: {(r.doc_id, tuple(s.kind for s in r.found))
                            for r in find_secrets(spark.createDataFrame(rows * copies, "doc_id long, text string")).collect()}
    assert spans(1) == spans(60)


def test_columns_named_like_inner_ones(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x", "main street"), (2, "http://b.org/y", None)], "page_id long, url string, address string")
    listed = spark.createDataFrame([("http://a.org/x",)], "url string")
    assert sorted((r.page_id, r.address, r.verdict) for r in judge_urls(pages, listed, []).collect()) == [(1, "main street", "block"), (2, None, "allow")]
