"""The declared input contract and the target table specs.

A contract is an ordered list of fields, each with a type, a default used when the column is
absent from a file's header, and a flag saying whether a row with a null in it is dropped.
It is a handful of rows, so it is held on the driver and turned into column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Largest contract accepted from a table; a contract is a schema, not data.
MAX_CONTRACT_FIELDS = 1000


@dataclass(frozen=True)
class Field:
    position: int
    name: str
    field_type: str  # one of: timestamp, string, bigint, double
    default: str | None
    required: bool

    @property
    def drop_reason(self) -> str:
        """Reason code used when a required field is null: 'no_date', 'no_product', ..."""
        return "no_" + self.name.removesuffix("_id")


@dataclass(frozen=True)
class FeedContract:
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def required(self) -> list[Field]:
        return [f for f in self.fields if f.required]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    @classmethod
    def from_table(cls, df: DataFrame) -> "FeedContract":
        """Read a contract table (position, field, field_type, default_value, required)."""
        rows = df.orderBy("position").limit(MAX_CONTRACT_FIELDS + 1).collect()
        if len(rows) > MAX_CONTRACT_FIELDS:
            raise ValueError("a feed contract holds at most %d fields" % MAX_CONTRACT_FIELDS)
        fields = tuple(
            Field(int(r["position"]), r["field"], r["field_type"], r["default_value"], bool(r["required"]))
            for r in rows
        )
        known = {"timestamp", "string", "bigint", "double"}
        for f in fields:
            if f.field_type not in known:
                raise ValueError(f"unsupported field type {f.field_type!r} for {f.name!r}")
        return cls(fields)


# The sales feed contract: date and product_id are required keys; an absent quantity column
# counts as 0 and an absent price column as 0.0.
SALES_CONTRACT = FeedContract(
    (
        Field(1, "date", "timestamp", None, True),
        Field(2, "product_id", "string", None, True),
        Field(3, "quantity", "bigint", "0", False),
        Field(4, "price", "double", "0.0", False),
    )
)

SPARK_TYPES = {
    "timestamp": T.TimestampNTZType(),
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
}

# Target tables. Nothing else is stored in them: where a row came from is kept in a table of its own.
ROW_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("sale_date", T.DateType(), False),
        T.StructField("product_id", T.StringType(), False),
        T.StructField("quantity", T.IntegerType(), False),
        T.StructField("price", T.DecimalType(12, 2), False),
        T.StructField("revenue", T.DecimalType(14, 2), False),
    ]
)
# The columns that come from the feed, and the contract field that fills each; the table gives out
# ids and computes revenue itself.
ROW_TABLE_SOURCES = {"sale_date": "date", "product_id": "product_id", "quantity": "quantity", "price": "price"}
ROW_TABLE_COLUMNS = ROW_TABLE_SCHEMA.names

TOTALS_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("sale_date", T.DateType(), False),
        T.StructField("product_id", T.StringType(), False),
        T.StructField("total_qty", T.LongType(), False),
        T.StructField("total_revenue", T.DecimalType(14, 2), False),
    ]
)
TOTALS_TABLE_COLUMNS = TOTALS_TABLE_SCHEMA.names
TOTALS_KEY = ["sale_date", "product_id"]
