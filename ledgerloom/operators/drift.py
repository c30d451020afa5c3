"""Schema drift of each file's header against the contract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.contract import FeedContract


def schema_drift(headers: DataFrame, contract: FeedContract) -> DataFrame:
    """(file_id, column, action): each distinct header name that does not bind a contract field
    (unknown, mis-cased or a repeat) as 'dropped', each contract field absent from the header
    as 'added'."""
    fields = F.array(*[F.lit(n) for n in contract.names])
    def binds(n, i):
        return F.array_contains(fields, n) & (F.array_position("names", n) == i + 1)

    dropped = F.array_distinct(F.filter("names", lambda n, i: ~binds(n, i)))
    added = F.array_except(fields, F.col("names"))
    rows = headers.select(
        "file_id",
        F.explode(
            F.concat(
                F.transform(dropped, lambda n: F.struct(n.alias("column"), F.lit("dropped").alias("action"))),
                F.transform(added, lambda n: F.struct(n.alias("column"), F.lit("added").alias("action"))),
            )
        ).alias("d"),
    )
    return rows.select("file_id", "d.column", "d.action")


def drift_alerts(headers: DataFrame, candidates: DataFrame, contract: FeedContract) -> DataFrame:
    """One alert per drifting file: zone, time, and the dropped and added names, each sorted by
    code point and joined with ','."""
    d = schema_drift(headers, contract)
    per_file = d.groupBy("file_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("action") == "dropped", F.col("column")))).alias("_d"),
        F.array_sort(F.collect_set(F.when(F.col("action") == "added", F.col("column")))).alias("_a"),
    )
    return per_file.join(candidates.select("file_id", "zone", "modified_at"), "file_id").select(
        "file_id", "zone", "modified_at",
        F.array_join("_d", ",").alias("dropped"), F.array_join("_a", ",").alias("added"),
    )
