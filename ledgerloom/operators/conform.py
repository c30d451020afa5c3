"""Conforming scanned rows to the contract: null tokens, coercion, defaults, key filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.contract import SPARK_TYPES, FeedContract
from ledgerloom.functions.coerce import fractional_flag, helper_columns, stage_cells, staged_value
from ledgerloom.functions.tokens import nullify_tokens
from ledgerloom.operators.scan import pos_col


def apply_null_tokens(scanned: DataFrame, contract: FeedContract) -> DataFrame:
    return scanned.withColumns({n: nullify_tokens(F.col(n)) for n in contract.names})


def coerce_cells(tokened: DataFrame, contract: FeedContract) -> DataFrame:
    """Typed contract columns (no defaults yet) and `frac`, true when a whole-number field
    holds a fraction, which fails the row's file."""
    staged = stage_cells(tokened, contract.fields)
    typed = staged.withColumn("frac", fractional_flag(staged, contract.fields)).withColumns(
        {f.name: staged_value(f) for f in contract.fields}
    )
    return typed.drop(*helper_columns(contract.fields))


def default_value(field) -> Column:
    return F.lit(field.default).cast(SPARK_TYPES[field.field_type])


def fill_absent_columns(coerced: DataFrame, contract: FeedContract) -> DataFrame:
    """A column absent from a file's header takes the contract default on every row; a present
    column keeps its (possibly null) cells."""
    return coerced.withColumns(
        {
            f.name: F.when(F.col(pos_col(f.name)) == 0, default_value(f)).otherwise(F.col(f.name))
            for f in contract.fields
        }
    )


def drop_reason(contract: FeedContract) -> Column:
    """'no_<field>' for the first required field that is null, else null."""
    reason = F.lit(None).cast("string")
    for f in reversed(contract.required):
        reason = F.when(F.col(f.name).isNull(), F.lit(f.drop_reason)).otherwise(reason)
    return reason


def mark_invalid_keys(conformed: DataFrame, contract: FeedContract) -> DataFrame:
    return conformed.withColumn("reason", drop_reason(contract)).withColumn(
        "dropped", F.col("reason").isNotNull()
    )
