"""Missing-value tokens of CSV cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard CSV missing-value tokens (the pandas reader defaults); matched exactly,
# case-sensitively and without trimming.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def nullify_tokens(cell: Column) -> Column:
    """The cell, or null when it is one of NULL_TOKENS."""
    return F.when(~cell.isin(*NULL_TOKENS), cell)
