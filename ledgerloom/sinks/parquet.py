"""Parquet table writes: append, create-if-absent, and merges that rewrite only the
partitions they touch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.sinks.work import path_exists, remove_own_dir, shared_dir


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a (possibly empty) table back with its declared types, in its declared order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def create_if_absent(spark: SparkSession, path: str, schema: StructType, partition_cols: list[str]) -> bool:
    """Create an empty table at `path` unless one exists there; never touches existing data."""
    if path_exists(spark, path):
        return False
    empty = spark.createDataFrame([], schema)
    empty.write.mode("ignore").partitionBy(*partition_cols).parquet(path)
    return True


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """The table's columns with its types. A null in a column that may not hold one fails the
    write, and a failed write adds nothing."""
    columns = []
    for field in schema.fields:
        value = F.col(field.name).cast(field.dataType)
        if not field.nullable:
            refuse = F.raise_error(F.lit(f"null in required column {field.name}")).cast(field.dataType)
            value = F.coalesce(value, refuse)
        columns.append(value.alias(field.name))
    return df.select(*columns)


def clustered(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Group rows by the table's partition columns before a partitioned write (REBALANCE): each
    partition folder gets few files instead of one small file per task, adaptive execution
    splits a partition value that holds too many rows and merges tiny ones, and no sampling
    pass recomputes the input."""
    return df.hint("rebalance", *partition_cols)


def append(df: DataFrame, path: str, schema: StructType, partition_cols: list[str]) -> None:
    rows = conform(df, schema)
    if partition_cols:
        rows = clustered(rows, partition_cols)
    rows.write.mode("append").partitionBy(*partition_cols).parquet(path)


def in_partitions(table: DataFrame, partition_col: str, touched: DataFrame) -> DataFrame:
    """The rows of `table` in the partitions that `touched` names: days or months, so a short list. As
    plain values they let the scan skip all other folders."""
    values = [r[0] for r in touched.select(partition_col).distinct().collect()]
    return table.filter(F.col(partition_col).isin(values))


def merge_partitions(spark: SparkSession, path: str, schema: StructType, new_rows: DataFrame,
                     key_cols: list[str], partition_col: str, replaced: DataFrame | None = None) -> None:
    """Replace, by key, the rows of `new_rows` in the table at `path`, rewriting only the
    partitions that `new_rows` touches; rows of other keys in those partitions are kept.

    `replaced` names the keys whose old rows go, with their partition, where `new_rows` may lack
    some of them; if the table has none of these keys, the new rows are simply appended. Otherwise
    they are computed once, and a dynamic partition overwrite swaps the merged partitions in when
    all of them are written. Repeating a merge changes nothing.
    """
    table = read_with_schema(spark, path, schema)
    if replaced is not None:
        held = in_partitions(table, partition_col, replaced).select(*key_cols)
        if held.join(replaced.select(*key_cols), key_cols, "left_semi").isEmpty():
            append(new_rows, path, schema, [partition_col])
            return
    staging = shared_dir(spark, "merge")
    conform(new_rows, schema).write.parquet(staging)
    staged = read_with_schema(spark, staging, schema)
    keys = staged if replaced is None else replaced
    kept = in_partitions(table, partition_col, keys).join(keys.select(*key_cols).distinct(), key_cols, "left_anti")
    merged = kept.unionByName(staged)
    emptied = set()
    if replaced is not None:
        values = lambda rows: {r[0] for r in rows.select(partition_col).distinct().collect()}
        emptied = values(replaced) - values(merged)
    merged = clustered(merged, [partition_col])
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)
    columns = StructType([f for f in schema.fields if f.name != partition_col])
    for value in emptied:  # a dynamic overwrite leaves partitions alone for which it has no rows
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")
    remove_own_dir(spark, staging)
