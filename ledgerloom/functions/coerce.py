"""Typed coercion of text cells, one rule per contract field type.

Results never depend on other rows: a cell that does not have the expected form becomes null.
The rules reference their input several times, so callers pass a column reference (or use
`stage_cells`, which first materialises the trimmed text and its casts as columns); this computes each
cast once. The long rules for unusual whole numbers stand in a lambda function: written out in the code
generated for all rows, they would make it too long for the JVM to compile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal number: optional white space, optional sign, digits with an optional '.'
# and digits (or '.' and digits), an optional exponent, optional white space.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?\s*\z"
# A full ISO date, optionally with a time of day, after surrounding white space is removed.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1


# White space removed around cells before parsing (the characters of the \s class).
SPACE_CHARS = " \t\n\x0b\f\r"
# A plain integer that fits 64 bits without further checks: the common quantity.
PLAIN_INTEGER_PATTERN = r"^[+-]?[0-9]{1,18}\z"


def strip_space(cell: Column) -> Column:
    return F.btrim(cell, F.lit(SPACE_CHARS))


def coerce_string(cell: Column) -> Column:
    """The text as written: no trimming, case folding or normalization."""
    return cell.cast("string")


def unusual_integer(cell: Column) -> Column:
    """Struct of a trimmed cell that isn't a plain integer: `frac`, true when it is a number with a
    fractional part (2.5, 1e-3), and `value`, the bigint of a whole number (3.0 -> 3, 1e2 -> 100).

    A fraction is told from the digits: some digit other than 0 stands behind the decimal point once the
    exponent has moved it."""
    num, dec = cell.rlike(NUMBER_PATTERN), cell.try_cast("decimal(38,18)")
    digits = F.regexp_replace(F.regexp_replace(cell, "[eE].*", ""), "[^0-9]", "")
    kept = F.rtrim(digits, F.lit("0"))
    written = F.regexp_extract(cell, r"[eE]([+-]?\d+)", 1)
    huge = F.when(written.startswith("-"), -(1 << 30)).otherwise(F.when(written == "", 0).otherwise(1 << 30))
    places = F.length(F.regexp_extract(cell, r"\.(\d+)", 1)) - F.coalesce(written.try_cast("int"), huge)
    frac = F.coalesce(num & (kept != "") & (places.cast("long") > F.length(digits) - F.length(kept)), F.lit(False))
    in_range = (dec >= F.lit(LONG_MIN).cast("decimal(38,0)")) & (dec <= F.lit(LONG_MAX).cast("decimal(38,0)"))
    return F.struct(frac.alias("frac"), F.when(num & ~frac & in_range, dec.try_cast("long")).alias("value"))


def stage_cells(df: DataFrame, fields) -> DataFrame:
    """Add helper columns `_s_<name>` (trimmed text); for whole numbers `_int_<name>` (is a plain integer)
    and `_odd_<name>` (see `unusual_integer`), for others `_num_<name>` (has the number form)."""
    df = df.withColumns(
        {f"_s_{f.name}": strip_space(F.col(f.name)) for f in fields if f.field_type != "string"}
    )
    integers = [f for f in fields if f.field_type == "bigint"]
    df = df.withColumns(
        {f"_int_{f.name}": F.col(f"_s_{f.name}").rlike(PLAIN_INTEGER_PATTERN) for f in integers}
    )
    return df.withColumns(
        {
            **{f"_num_{f.name}": F.col(f"_s_{f.name}").rlike(NUMBER_PATTERN) for f in fields if f.field_type == "double"},
            **{
                f"_odd_{f.name}": F.when(~F.col(f"_int_{f.name}"), F.get(F.transform(F.array(f"_s_{f.name}"), unusual_integer), F.lit(0)))
                for f in integers
            },
        }
    )


def staged_timestamp(name: str) -> Column:
    """timestamp_ntz of a 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS' cell naming a real instant."""
    s = F.col(f"_s_{name}")
    return F.when(s.rlike(ISO_DATETIME_PATTERN), s.try_cast("timestamp_ntz"))


def staged_fractional(name: str) -> Column:
    """True when the cell is a number with a fractional part."""
    return F.coalesce(F.col(f"_odd_{name}.frac"), F.lit(False))


def staged_integer(name: str) -> Column:
    """bigint of a whole-number cell (3.0 -> 3, 1e2 -> 100, +4 -> 4); null for text, fractions
    and values beyond 64 bits."""
    return F.when(F.col(f"_int_{name}"), F.col(f"_s_{name}").try_cast("long")).otherwise(F.col(f"_odd_{name}.value"))


def staged_double(name: str) -> Column:
    """double of a plain decimal number cell; null for NaN, inf, 1d, 0x1p3, $12.50, 12.5.0, ..."""
    return F.when(F.col(f"_num_{name}"), F.col(f"_s_{name}").try_cast("double"))


def staged_value(field) -> Column:
    if field.field_type == "timestamp":
        return staged_timestamp(field.name)
    if field.field_type == "bigint":
        return staged_integer(field.name)
    if field.field_type == "double":
        return staged_double(field.name)
    return coerce_string(F.col(field.name))


def helper_columns(fields) -> list[str]:
    out = []
    for f in fields:
        if f.field_type != "string":
            out.append(f"_s_{f.name}")
        if f.field_type == "bigint":
            out += [f"_int_{f.name}", f"_odd_{f.name}"]
        if f.field_type == "double":
            out.append(f"_num_{f.name}")
    return out


def fractional_flag(df: DataFrame, fields) -> Column:
    flag = F.lit(False)
    for f in fields:
        if f.field_type == "bigint":
            flag = flag | staged_fractional(f.name)
    return flag
