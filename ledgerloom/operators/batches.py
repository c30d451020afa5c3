"""What follows from a batch's cleaned rows alone: its stored rows, daily totals and checks.

The functions take cleaned rows from wherever they are: parsed from the feed just now, or read from
a snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import storage

def revenue() -> Column:
    """A cleaned row's revenue in floating point; null if either factor is."""
    return F.col("quantity").cast("double") * F.col("price")


def stored_revenue() -> Column:
    """The exact revenue that the row table stores for a cleaned row; null if it can't hold the row."""
    return storage.generated_revenue(storage.to_stored_quantity(F.col("quantity")), storage.to_stored_price(F.col("price")))


def row_overflows(quantity: Column, price: Column) -> Column:
    """Whether the row table can't hold a row's quantity, price or revenue; nulls fit. Usual numbers are far
    from its limits, which spares them the exact arithmetic."""
    q, p = storage.to_stored_quantity(quantity), storage.to_stored_price(price)
    usual = quantity.between(-1_000_000, 1_000_000) & price.between(-100_000.0, 100_000.0)
    return F.when(usual, False).otherwise(
        (quantity.isNotNull() & q.isNull())
        | (price.isNotNull() & p.isNull())
        | (q.isNotNull() & p.isNotNull() & storage.generated_revenue(q, p).isNull())
    )


# What may be wrong with a row, as bits, so that a group of rows needs one number for all.
PROBLEMS = {"overlong": 1, "fractional": 2, "null_quantity": 4, "null_price": 8, "overflow_rows": 16}


def row_problems() -> Column:
    """The PROBLEMS of a parsed row, added up. Dropped rows can only fail their file."""
    q, p, kept = F.col("quantity"), F.col("price"), ~F.col("dropped")
    found = {"overlong": F.col("extra"), "fractional": F.col("frac"), "null_quantity": kept & q.isNull(),
             "null_price": kept & p.isNull(), "overflow_rows": kept & row_overflows(q, p)}
    return sum((F.when(found[name], bit).otherwise(0) for name, bit in PROBLEMS.items()), F.lit(0))


def stored_rows(clean: DataFrame) -> DataFrame:
    """Cleaned rows with the row table's types, its own revenue, and `fits`."""
    rows = clean.select(
        "file_id", "line_no", F.to_date("date").alias("sale_date"), "product_id",
        storage.to_stored_quantity(F.col("quantity")).alias("quantity"),
        storage.to_stored_price(F.col("price")).alias("price"),
    )
    fits = F.col("quantity").isNotNull() & F.col("price").isNotNull()
    exact = storage.generated_revenue(F.col("quantity"), F.col("price"))
    return rows.withColumn("fits", fits).withColumn("revenue", F.when(fits, exact))


def total_columns() -> list[Column]:
    """Units and double revenue of a group of rows; a sum over only nulls is 0."""
    units = F.when(F.count("quantity") == 0, F.lit(0).cast("long")).otherwise(F.try_sum("quantity"))
    return [units.alias("total_qty"), F.coalesce(F.sum(revenue()), F.lit(0.0)).alias("total_revenue")]


def rounded_totals(daily: DataFrame) -> DataFrame:
    """Daily totals as the totals table holds them, with revenue in cents."""
    return daily.withColumn("total_revenue", storage.to_cents(F.col("total_revenue"), 14))


def first_reason(null_quantity: Column, null_price: Column, overflow: Column) -> Column:
    """Why the tables can't take a batch that parses, from its counts of such rows; null if they can."""
    some = lambda count: F.coalesce(count, F.lit(0)) > 0
    return F.when(some(null_quantity), "null_quantity").when(some(null_price), "null_price").when(some(overflow), "overflow")


def batch_checks(clean: DataFrame, daily: DataFrame) -> DataFrame:
    """Per batch with rows, the reason why it can't be loaded, or null."""
    rows = clean.groupBy("file_id").agg(
        F.count_if(F.col("quantity").isNull()).alias("null_quantity"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_if(row_overflows(F.col("quantity"), F.col("price"))).alias("overflow_rows"),
    )
    groups = rounded_totals(daily).groupBy("file_id").agg(F.count_if(F.col("total_revenue").isNull()).alias("overflow_groups"))
    overflow = F.col("overflow_rows") + F.col("overflow_groups")
    return rows.join(groups, "file_id").select(
        "file_id", first_reason(F.col("null_quantity"), F.col("null_price"), overflow).alias("reason"))
