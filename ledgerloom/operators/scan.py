"""Header binding: read each candidate file's data lines as text cells bound to header names.

A file's header (line 1) decides which field of each later line holds which contract column,
so column order and extra columns never shift values. Data lines are parsed independently of
each other: a file's lines may be spread over any number of tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.contract import FeedContract
from ledgerloom.functions.csv_fields import split_and_unquote
from ledgerloom.functions.naming import is_candidate


def pos_col(name: str) -> str:
    return f"pos_{name}"


def candidate_files(files: DataFrame) -> DataFrame:
    """Landed files a batch job takes: directly in incoming/, name ending in '.csv'."""
    return files.filter(is_candidate(F.col("path")))


def header_table(candidates: DataFrame, lines: DataFrame, contract: FeedContract) -> DataFrame:
    """One row per candidate file with a first line: the header text, its names, and the
    1-based position of each contract field's first exact occurrence (0 when absent)."""
    first = lines.filter(F.col("line_no") == 1).join(
        candidates.select("file_id"), "file_id", "left_semi"
    )
    names = split_and_unquote(F.col("line"))
    out = first.select("file_id", F.col("line").alias("header"), names.alias("names"))
    out = out.withColumn("n_fields", F.size("names"))
    return out.withColumns(
        {pos_col(f.name): F.array_position("names", f.name).cast("int") for f in contract.fields}
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """All non-empty lines but the headers."""
    return lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))


def scan_rows(lines: DataFrame, headers: DataFrame, contract: FeedContract) -> DataFrame:
    """One row per non-empty data line of a file with a header: the raw text of each contract
    field (null when the header lacks it or the row is short), the field count, and `extra`
    when the row has more fields than the header."""
    hdr = headers.select("file_id", "n_fields", *[pos_col(n) for n in contract.names])
    rows = data_lines(lines).join(hdr, "file_id").withColumn("_fields", split_and_unquote(F.col("line")))
    return rows.select(
        "file_id",
        "line_no",
        "line",
        *[
            F.when(F.col(pos_col(n)) > 0, F.get(F.col("_fields"), F.col(pos_col(n)) - 1)).alias(n)
            for n in contract.names
        ],
        F.size("_fields").alias("n_cells"),
        "n_fields",
        (F.size("_fields") > F.col("n_fields")).alias("extra"),
        *[pos_col(n) for n in contract.names],
    )
