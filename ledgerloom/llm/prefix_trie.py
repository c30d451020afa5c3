"""A trie of conversation prefixes, for conversations that begin with another one's turns.

A rebuilt conversation is the head of a base conversation followed by its own later turns. None of
these sequences is ever put together. Each turn adds a term to a running sum, weighted by a power of a
base, so that (length, sum) pairs form a monoid: the fingerprint of any prefix follows from the sums of
the base's head and of the own turns, with a few multiplications. Prefixes with equal fingerprints
are one node. Each node keeps references to the stored turns that its members end with; where these
differ, the turns' contents are compared, and on a collision everything is done again with another base.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored
from ledgerloom.operators.ids import number_rows
from ledgerloom.sources.tables import read_table

HEAD = 5  # the longest head that a conversation takes from its base
FAMILY = 100  # conversations whose ids differ in the last two digits share a base
PRIMES = {"a": 2**31 - 1, "b": 2**31 - 19}
NODE = ["depth", "node"]
TRIES = 3


def power(base: int, exponents: np.ndarray, prime: int) -> np.ndarray:
    """base ** exponents modulo a prime below 2 ** 31."""
    out, left = np.ones(len(exponents), np.int64), exponents.astype(np.int64)
    while left.any():
        out = np.where(left & 1, out * base % prime, out)
        base, left = base * base % prime, left >> 1
    return out


def _running(bases: dict[str, int]) -> Callable:
    def running(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sums over a task's turns, which are neighbours in the order of all turns, up to each turn."""
        part, before = TaskContext.get().partitionId(), dict.fromkeys([*PRIMES, "chars"], 0)
        for batch in batches:
            terms = {"chars": batch["chars"].to_numpy(np.int64)}
            for name, prime in PRIMES.items():
                terms[name] = batch[f"said_{name}"].to_numpy(np.int64) % prime * power(bases[name], batch["id"].to_numpy(), prime) % prime
            out = batch[["conv_id", "id", "said_a", "said_b", "chars"]].assign(part=part)
            for name, term in terms.items():
                sums = before[name] + np.cumsum(term)
                out[f"{name}_from"], out[f"{name}_to"] = sums - term, sums
                before[name] = int(sums[-1]) if len(sums) else before[name]
            yield out

    fields = [f"{c}_{end} long" for c in ("chars", *PRIMES) for end in ("from", "to")]
    running.schema = ", ".join(["conv_id long, id long, said_a long, said_b long, chars long, part int", *fields])
    return running


def _turns(conversations: DataFrame) -> DataFrame:
    """All turns, numbered in the order of conversations and of the turns in them."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    part = lambda i: F.conv(F.substring(said, i, 15), 16, 10).cast("long")
    turns = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), F.substring(text, 1, 64).alias("start"),
        part(1).alias("said_a"), part(16).alias("said_b"), F.length(text).alias("chars"))
    return number_rows(turns, ["conv_id", "turn", "role", "start", "said_a", "said_b"], 0)


def _summed(turns: DataFrame, bases: dict[str, int]) -> DataFrame:
    """The turns with the sums over all turns before (`_from`) and up to (`_to`) each."""
    running = _running(bases)
    local = stored(turns.mapInPandas(running, running.schema), "turn-sums")
    names = ["chars", *PRIMES]
    parts = local.groupBy("part").agg(*[F.max(f"{c}_to").alias(c) for c in names])  # one row per task
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", *[F.coalesce(F.sum(F.col(c) % PRIMES.get(c, 2**62)).over(earlier), F.lit(0)).alias(f"{c}_off") for c in names])
    both = [(c, end) for c in names for end in ("from", "to")]
    return local.join(F.broadcast(parts), "part").select(
        "conv_id", "id", "said_a", "said_b", "chars", *[(F.col(f"{c}_{end}") + F.col(f"{c}_off")).alias(f"{c}_{end}") for c, end in both])


def _members(turns: DataFrame, bases: dict[str, int]) -> DataFrame:
    """One row for each prefix of each rebuilt conversation: conv_id, depth, node (its fingerprint), the
    node above, the stored turn it ends with, that turn's length, the characters before that turn and
    in the whole conversation, and whether the conversation ends there."""
    inverse = {c: pow(bases[c], -1, p) for c, p in PRIMES.items()}
    scale = {c: F.pandas_udf(lambda first, c=c: pd.Series(power(inverse[c], first.to_numpy(), PRIMES[c])), "long") for c in PRIMES}
    convs = turns.groupBy("conv_id").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("n"), F.max("chars_to").alias("chars_end"), F.min("chars_from").alias("chars_start"),
        *[F.min_by(f"{c}_from", "id").alias(f"{c}_start") for c in PRIMES])
    convs = stored(convs.withColumns({f"{c}_scale": scale[c](F.col("first")) for c in PRIMES}), "conversation-sums")

    def own(c: str, end: str) -> Column:
        """The fingerprint, or length, of a conversation's own turns before or up to a turn."""
        since = F.col(f"{c}_{end}") - F.col(f"{c}_start")
        return since if c == "chars" else F.pmod(since, F.lit(PRIMES[c])) * F.col(f"{c}_scale") % PRIMES[c]

    place = F.col("id") - F.col("first") + 1
    heads = turns.join(convs, "conv_id").filter(place <= HEAD).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        place.alias("depth"), *[own(c, "to").alias(c) for c in ("a", "b", "chars")], F.col("id").alias("turn"), F.col("chars").alias("said")))).alias("heads"))
    heads = stored(heads, "conversation-heads")

    nothing = F.struct(F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(c) for c in ("a", "b", "chars", "turn", "said")])
    taken = F.pmod(F.crc32(F.col("conv_id").cast("string")), F.lit(HEAD + 1)).cast("int")
    shapes = convs.withColumn("base", F.col("conv_id") - F.col("conv_id") % FAMILY).withColumn("taken", taken)
    shapes = shapes.join(heads, "conv_id").join(heads.select(F.col("conv_id").alias("base"), F.col("heads").alias("base_heads")), "base", "left")
    # Before the first turn there is the empty sequence, the root.
    path = F.concat(F.array(nothing), F.slice(F.coalesce("base_heads", F.array().cast(heads.schema["heads"].dataType)), 1, F.col("taken")))
    shapes = shapes.withColumn("path", path).withColumn("joint", F.element_at("path", -1))
    shapes = shapes.withColumn("cut", F.when(F.col("taken") > 0, F.get("heads", F.col("taken") - 1)).otherwise(nothing))
    rest = F.greatest(F.col("n") - F.col("taken"), F.lit(0))
    own_chars = F.when(rest > 0, F.col("chars_end") - F.col("chars_start") - F.col("cut.chars")).otherwise(0)
    shapes = shapes.withColumns({"length": F.col("joint.depth") + rest, "total": F.col("joint.chars") + own_chars})
    shapes = stored(shapes.drop("heads", "base_heads", "base"), "conversation-shapes")

    node = lambda a, b: a * F.lit(1 << 31) + b
    above = F.get("path", F.col("at") - 1)
    borrowed = shapes.select("*", F.posexplode("path").alias("at", "p")).select(
        "conv_id", "p.depth", node(F.col("p.a"), F.col("p.b")).alias("node"), node(above["a"], above["b"]).alias("parent"),
        "p.turn", F.col("p.said").alias("chars"), (F.col("p.chars") - F.col("p.said")).alias("before"), "total",
        (F.col("p.depth") == F.col("length")).alias("ends"))

    # A base shorter than the head moves the own turns forward, which a power of the base makes up for.
    moved = {c: F.array(*[F.lit(pow(inverse[c], i, p)) for i in range(HEAD + 1)]) for c, p in PRIMES.items()}
    gap = (F.col("taken") - F.col("joint.depth")).cast("int")

    def joined(c: str, end: str) -> Column:
        since = F.pmod(own(c, end) - F.col(f"cut.{c}"), F.lit(PRIMES[c]))
        return (F.col(f"joint.{c}") + since * F.get(moved[c], gap)) % PRIMES[c]

    depth = place - F.col("taken") + F.col("joint.depth")
    kept = turns.join(shapes, "conv_id").filter(place > F.col("taken")).select(
        "conv_id", depth.alias("depth"), node(joined("a", "to"), joined("b", "to")).alias("node"),
        node(joined("a", "from"), joined("b", "from")).alias("parent"), F.col("id").alias("turn"), "chars",
        (F.col("joint.chars") + own("chars", "from") - F.col("cut.chars")).alias("before"), "total", (depth == F.col("length")).alias("ends"))
    return stored(borrowed.unionByName(kept), "prefixes")


def _nodes(members: DataFrame) -> DataFrame:
    least = lambda c: [F.min(c).alias(c), F.max(c).alias(f"last_{c}")]
    return stored(members.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *least("turn"), *least("parent")), "trie-nodes")


def _all_equal(nodes: DataFrame, members: DataFrame, turns: DataFrame) -> bool:
    """Whether the members of each node share its parent and end with equal turns. Members that refer to
    the same stored turn need no comparison."""
    if not nodes.filter("parent <> last_parent").isEmpty():
        return False
    several = nodes.filter("turn <> last_turn").select(*NODE)
    said = members.select(*NODE, "turn").join(several, NODE, "left_semi").distinct().join(
        turns.select(F.col("id").alias("turn"), "said_a", "said_b"), "turn")
    differ = said.groupBy(*NODE).agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("said_a", "said_b") for f in (F.min, F.max)])
    return differ.filter("min_said_a <> max_said_a or min_said_b <> max_said_b").isEmpty()


def _listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows as one row for each node in a batch, with its ids as text."""
    for batch in batches:
        new = np.append(True, (batch[NODE].to_numpy()[1:] != batch[NODE].to_numpy()[:-1]).any(axis=1))[:len(batch)]
        starts, ids = np.flatnonzero(new), batch["conv_id"].to_numpy()
        ends = np.append(starts[1:], len(batch))
        yield batch.iloc[starts].assign(ids=[",".join(map(str, ids[a:b].tolist())) for a, b in zip(starts, ends)])


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash of each node's whole list, whose parts follow each other."""
    node, digest = None, None
    for batch in batches:
        done = []
        for depth, key, ids in zip(batch["depth"], batch["node"], batch["ids"]):
            if (depth, key) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (depth, key), hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])


def end_digests(members: DataFrame) -> DataFrame:
    """Per node where conversations end, the SHA-256 of their ids in order. A node's ids are put together
    in pieces by many tasks, so that the one that hashes them reads few rows."""
    ends = members.filter("ends").select(*NODE, "conv_id")
    pieces = ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id").mapInPandas(
        _listed, "depth long, node long, conv_id long, ids string")
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInPandas(_hashed, "depth long, node long, ends_sha256 string")


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of rebuilt `conversations` (conv_id, turn, role, text).

    A conversation c takes the first h turns of conversation c - c % 100, h being the CRC-32 of its id
    modulo 6, and goes on with its own turns after its first h. Columns: conv_id (the smallest of those
    that begin with the node's turns), depth, parent_conv_id (null for the root), n_convs, n_children,
    n_leaves (childless nodes below, or the node itself), saved_tokens (characters that needn't be stored
    or computed again if each node of the subtree is kept once), and ends_sha256 (of the ids of the
    conversations that end here, comma-joined).

    Turns are ordered by `turn`, nulls first, and equal ones by role and text; repeated rows are turns
    of their own. Null roles and texts are empty; rows without conv_id are left out. An absent base
    gives no turns. An empty table has no nodes, not even a root. Other columns are ignored.
    """
    turns = _turns(conversations)
    for attempt in range(TRIES):
        draw = np.random.default_rng(attempt).integers(2**20, 2**30, len(PRIMES))
        bases = dict(zip(PRIMES, draw.tolist()))
        summed = _summed(turns, bases)
        members = _members(summed, bases)
        nodes = _nodes(members)
        if _all_equal(nodes, members, summed):
            break
    else:
        raise RuntimeError("fingerprints of different prefixes collided with every base")

    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-nodes-with-children")
    # From some depth on, a conversation is the smallest member of all its nodes. Up to there, each of
    # its turns is stored for a smaller one.
    firsts = nodes.groupBy("conv_id").agg(F.min("depth").alias("depth"), F.max((F.col("n_children") == 0).cast("int")).alias("leaf"))
    own = members.select("conv_id", "depth", "before").join(firsts, ["conv_id", "depth"]).select("conv_id", F.col("before").alias("shared"), "leaf")
    shared = F.coalesce("shared", "total") - F.col("before")
    below = members.join(own, "conv_id", "left").groupBy(*NODE).agg(
        F.sum(F.greatest(shared, F.lit(0))).alias("saved_tokens"), F.sum(F.coalesce("leaf", F.lit(0))).cast("long").alias("n_leaves"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(below, NODE).join(end_digests(members), NODE, "left").join(parents, ["depth", "parent"], "left")
    return whole.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def conversation_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prefix trie of all conversations."""
    return conversation_trie(read_table(spark, sf_dir, "conversations"))
