"""Splitting one CSV line into its fields with built-in expressions.

Fields are separated by commas. A field enclosed in double quotes may hold commas, and a
doubled quote inside it stands for one quote. Lines hold no quoted newlines, so every line
can be split on its own, wherever it lands in the cluster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field preceded by its separator: a quoted field (closed right before a comma or the end
# of the line) or any run of non-comma characters. The line is prefixed with a comma so that
# every match consumes one separator and empty fields are never skipped.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*)'


def split_fields(line: Column) -> Column:
    """array<string> of the raw fields of a line, quotes still in place.

    Lines without any quote take the fast path of a plain split; the regular expression only
    runs on lines that hold a quote.
    """
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    )


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes of a quoted field and undouble the quotes inside."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_and_unquote(line: Column) -> Column:
    """array<string> of the field values of a line, enclosing quotes removed.

    Lines without a quote are a plain split. Only lines holding a quote run the regular
    expression and the unquoting lambda over their fields, so the split is computed once per
    line however many fields are read from it later."""
    quoted_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(
        F.transform(quoted_fields, unquote)
    )
