"""Intermediate results on shared storage.

A written table cuts the lineage: a lost executor costs a re-read, not a recomputation, and
several later steps can read it without evaluating it again. Tables go below the session's
checkpoint folder, which all executors see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.sinks.work import shared_dir


# Python workers take rows in batches of up to so many bytes, as some texts are very long.
BATCH_LIMIT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet in a new shared folder and return it as read back.

    Spark deletes a finished plan's shuffle files when the JVM collects the plan. Asking for that
    here keeps the shuffles of many steps from adding up on the executors' disks.
    """
    path = shared_dir(df.sparkSession, name)
    settings = df.sparkSession.conf
    before = settings.get(BATCH_LIMIT)
    settings.set(BATCH_LIMIT, str(BATCH_BYTES))
    try:
        df.write.parquet(path)
    finally:
        settings.set(BATCH_LIMIT, before)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)
