"""Text folding used to spot product ids that only differ in case, spacing or width."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fold_product_id(ids: Column) -> Column:
    """Strip white space, apply Unicode compatibility normalization (NFKC) and upper-case, as a
    pandas UDF, since Spark has no built-in normalization.

    The UDF body is defined here, inside the call, so it is shipped to the Python workers by
    value and needs nothing but the standard library there."""

    def fold(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        return values.map(lambda s: None if s is None else ud.normalize("NFKC", s.strip()).upper())

    return F.pandas_udf(fold, StringType())(ids)
