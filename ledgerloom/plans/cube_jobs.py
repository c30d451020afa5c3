"""Sales per store, product and month with every subtotal.

Different stores, products and days don't add up over levels, and counting them from the rows at each
of the eight levels would multiply the rows. Instead every level comes from the next finer ones: without
the store, a group has as many stores as it has rows in the level that also has the store. Days are
bits of their month, so that they can be united, and the days of different months add up.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.feed import FeedPlan
from ledgerloom.plans.sales_jobs import newest_versions
from ledgerloom.sinks.work import written

LEVELS = ("zone", "product_id", "month")
MEASURES = ["units", "revenue", "zones", "products", "days"]


def _coarser(finer: dict[tuple, DataFrame], keys: tuple) -> DataFrame:
    """The level with these `keys`, from those that have one key more."""
    left_out = [c for c in LEVELS if c not in keys]
    parts = [finer[tuple(c for c in LEVELS if c in keys or c == extra)].select(
        *keys, F.lit(extra).alias("extra"), "units", "revenue", "days", "day_bits") for extra in left_out]
    once = F.col("extra") == left_out[-1]  # the month, if it is left out: days add up over months
    number = lambda c: F.count_if(F.col("extra") == c) if c in left_out else F.lit(1).cast("long")
    bits = F.bit_or(F.when(once, F.col("day_bits")))
    days = F.sum(F.when(once, F.col("days"))) if "month" in left_out else F.bit_count(bits).cast("long")
    level = reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(
        F.sum(F.when(once, F.col("units"))).alias("units"), F.sum(F.when(once, F.col("revenue"))).cast("decimal(24,2)").alias("revenue"),
        number("zone").alias("zones"), number("product_id").alias("products"), days.alias("days"), bits.alias("day_bits"))
    return level.filter("units is not null")  # without any rows there is no grand total either


def cube(rows: DataFrame) -> DataFrame:
    """`rows` (zone, product_id, sale_date, quantity, revenue) at every level; null stands for all values."""
    day = F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth("sale_date"))
    finest = rows.groupBy("zone", "product_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum(F.col("quantity").cast("long")).alias("units"), F.sum("revenue").cast("decimal(24,2)").alias("revenue"), F.bit_or(day).alias("day_bits"))
    one = F.lit(1).cast("long")
    finest = finest.withColumns({"zones": one, "products": one, "days": F.bit_count("day_bits").cast("long")})
    levels = {LEVELS: written(finest, "cube-level")}
    for size in reversed(range(len(LEVELS))):
        for keys in combinations(LEVELS, size):
            levels[keys] = written(_coarser(levels, keys), "cube-level")
    types = dict(finest.dtypes)
    return reduce(DataFrame.unionByName, [
        level.select(*[F.col(c) if c in keys else F.lit(None).cast(types[c]).alias(c) for c in LEVELS], *MEASURES) for keys, level in levels.items()])


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write units, revenue, stores, products and selling days at every level of store, product and month
    as a table, from the current version of every file that can be loaded."""
    plan = FeedPlan.from_tables(spark, tables_dir, parse_once=True)
    current = newest_versions(written(plan.loadable_files, "loadable-files")).select("file_id", "zone")
    return written(cube(plan.stored.join(current, "file_id")), "sales-cube")
