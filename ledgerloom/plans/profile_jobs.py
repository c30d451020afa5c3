"""What stores really send: a profile of every column, whether the field contract knows it or not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.contract import FeedContract, Field
from ledgerloom.functions.csv_fields import split_and_unquote
from ledgerloom.functions.tokens import nullify_tokens
from ledgerloom.operators.conform import coerce_cells
from ledgerloom.plans.feed import FeedPlan
from ledgerloom.sinks.work import written

# Every cell is read in both ways, by the rules that the contract has for such fields.
READINGS = FeedContract((Field(1, "number", "double", None, False), Field(2, "date", "timestamp", None, False)))


def lower_medians(numbers: DataFrame, key: str) -> DataFrame:
    """Per `key` the median of `number`, which occurs `n` times; the lower one of two middle numbers.

    `numbers` has each number of a key once. They are sorted over many tasks, and each adds up its own
    part, so a key may have any number of them.
    """
    ranged = numbers.repartitionByRange(key, "number").withColumn("part", F.spark_partition_id())
    ranged = written(ranged, "sorted-numbers")
    parts = ranged.groupBy(key, "part").agg(F.sum("n").alias("in_part"))
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumns({"before": F.coalesce(F.sum("in_part").over(before), F.lit(0)),
                               "all": F.sum("in_part").over(Window.partitionBy(key))})
    up_to = F.sum("n").over(Window.partitionBy(key, "part").orderBy("number"))
    placed = ranged.withColumn("up_to", up_to).join(parts, [key, "part"])
    return placed.filter(2 * (F.col("before") + F.col("up_to")) >= F.col("all")).groupBy(key).agg(F.min("number").alias("median"))


def profile_columns(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per column name in `headers` (file_id, names), over the data `lines` of these files.

    Cells are first counted by their text, so that each text is read as a number and a date only once.
    """
    named = F.transform(F.array_distinct("names"), lambda name: F.struct(
        name.alias("column"), F.array_position(F.col("names"), name).cast("int").alias("place")))
    headers = headers.select("file_id", named.alias("columns"))
    data = lines.filter((F.col("line_no") > 1) & (F.col("line") != "")).join(headers, "file_id")
    cells = data.select(split_and_unquote(F.col("line")).alias("fields"), "columns").select("fields", F.inline("columns"))
    texts = cells.groupBy("column", nullify_tokens(F.get("fields", F.col("place") - 1)).alias("text")).agg(F.count(F.lit(1)).alias("n"))
    read = coerce_cells(texts.withColumns({"number": F.col("text"), "date": F.col("text")}), READINGS)
    finite = F.abs("number") < float("inf")
    read = written(read.select("column", "text", "n", F.when(finite, F.col("number")).alias("number"), F.col("date").isNotNull().alias("dated")), "column-texts")

    cells_if = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    top = F.min(F.when(F.col("text").isNotNull(), F.struct((-F.col("n")).alias("n"), "text")))
    counts = read.groupBy("column").agg(
        F.sum("n").alias("cells"), cells_if(F.col("text").isNull()).alias("missing"), F.count("text").alias("distinct_values"),
        top.alias("top"), cells_if(F.col("number").isNotNull()).alias("numbers"),
        cells_if(F.col("number") == F.rint("number")).alias("whole_numbers"), cells_if(F.col("dated")).alias("dates"))
    numbers = read.filter("number is not null").groupBy("column", "number").agg(F.sum("n").alias("n"))
    files = headers.select(F.explode("columns.column").alias("column")).groupBy("column").agg(F.count(F.lit(1)).alias("files"))
    or_zero: dict[str, Column] = {c: F.coalesce(c, F.lit(0)) for c in ("cells", "missing", "distinct_values", "numbers", "whole_numbers", "dates")}
    return (
        files.join(counts, "column", "left").join(lower_medians(numbers, "column"), "column", "left")
        .withColumns(or_zero | {"top_value": F.col("top.text"), "top_cells": F.coalesce(-F.col("top.n"), F.lit(0))})
        .select("column", "files", "cells", "missing", "distinct_values", "top_value", "top_cells", "numbers", "whole_numbers", "median", "dates")
    )


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names, fill, frequent values and readable types of every column in any landed batch file, to decide
    what the field contract should accept."""
    plan = FeedPlan.from_tables(spark, tables_dir, parse_once=True)  # otherwise Spark splits every line to find the headers
    return profile_columns(plan.parse_lines, plan.headers)
