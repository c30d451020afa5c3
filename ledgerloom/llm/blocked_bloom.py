"""A blocked Bloom filter as a small table, for keeping most rows out of a large join.

All bits of a key lie in one block of 64, so that a single lookup tests it. The table has BLOCKS
rows at most, 2 MB, and can be broadcast at every size of the input. More keys than it was made for
(a few million) fill it up: more rows pass, but no row that belongs to the join is ever held back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 1 << 17
BITS_PER_KEY = 4


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int")


def _bits(key: Column) -> Column:
    """The bits of a key in its block, from 6 bits each of a second hash."""
    second = F.xxhash64(F.lit("bits"), key)
    bits = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        place = F.shiftrightunsigned(second, 6 * i).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def bloom_filter(keys: DataFrame, key: str) -> DataFrame:
    """One row (_block, _held) for each used block: BLOCKS rows at most."""
    return keys.groupBy(_block(F.col(key)).alias("_block")).agg(F.bit_or(_bits(F.col(key))).alias("_held"))


def possible_hits(df: DataFrame, key: str, held: DataFrame, out: str) -> DataFrame:
    """Add a boolean column `out`: false only if `key` is null or certainly not in the filter."""
    bits = _bits(F.col(key))
    return (
        df.withColumn("_block", F.when(F.col(key).isNotNull(), _block(F.col(key))))
        .join(F.broadcast(held), "_block", "left")
        .withColumn(out, F.coalesce(F.col("_held").bitwiseAND(bits) == bits, F.lit(False)))
        .drop("_block", "_held")
    )


def without_keys(df: DataFrame, key: str, gone: DataFrame) -> DataFrame:
    """The rows of `df` whose `key` is not in `gone` (which has that column); null keys stay.

    Only rows that may have to go are shuffled for the join.
    """
    marked = possible_hits(df, key, bloom_filter(gone, key), "_maybe")
    checked = marked.filter("_maybe").join(gone.select(key), key, "left_anti")
    return checked.select(*df.columns).unionByName(marked.filter("not _maybe").select(*df.columns))
