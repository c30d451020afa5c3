"""The trie against one built from whole rebuilt conversations."""

import hashlib
import os
import zlib
from collections import defaultdict

import pytest

from ledgerloom.llm import prefix_trie
from ledgerloom.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node int"


def by_hand(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, ts in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        built = tuple(own.get(c - c % 100, [])[:h] + ts[h:])
        for d in range(len(built) + 1):
            members[built[:d]].append(c)
        ends[built].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = sum(saved[k] for k in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return sorted(repr((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
                        hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())) for node, m in members.items())


def rows_of(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_small_conversations(spark):
    # Made-up turns: short and missing bases, equal conversations, empty and null texts, repeated rows.
    rows = [(c, t, "user" if t % 2 else None, f"turn {t} {'x' * (c % 3)}") for c in [*range(0, 40), *range(205, 230), 500] for t in range(c % 9)]
    rows += [(300, 0, "a", "bc"), (301, 0, "ab", "c"), (302, 5, "user", ""), (302, None, "user", None), (302, 5, "user", ""), (None, 1, "user", "x")]
    df = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    assert rows_of(conversation_trie(df)) == by_hand(rows)
    assert conversation_trie(df.limit(0)).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_conversations(spark, folder):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "conversations.parquet"))
    assert rows_of(conversation_trie(df)) == by_hand([tuple(r) for r in df.select("conv_id", "turn", "role", "text").collect()])


def test_collisions_are_noticed(spark, monkeypatch):
    rows = [(c, t, "user", f"{c % 20} {t}") for c in range(30) for t in range(6)]
    monkeypatch.setattr(prefix_trie, "PRIMES", {"a": 3, "b": 11})
    with pytest.raises(RuntimeError):
        conversation_trie(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA))
