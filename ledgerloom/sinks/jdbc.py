"""Loading into database tables over JDBC.

Rows are appended with partition-parallel JDBC writes (the database assigns ids). Daily totals
are written to a staging table, then one transaction upserts them into the aggregate table and
drops the staging table, so the aggregate table never holds half an update and no staging
table is left behind. Only the final statements run over a single connection; no data passes
through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Upsert of the staged totals, replacing both totals per key (PostgreSQL dialect).
UPSERT_SQL = (
    "INSERT INTO {target} (sale_date, product_id, total_qty, total_revenue) "
    "SELECT sale_date, product_id, total_qty, total_revenue FROM {staging} "
    "ON CONFLICT (sale_date, product_id) DO UPDATE SET "
    "total_qty = EXCLUDED.total_qty, total_revenue = EXCLUDED.total_revenue"
)


def append_rows(rows: DataFrame, url: str, properties: dict, table: str = "sales_clean",
                partitions: int = 8) -> None:
    rows.select("sale_date", "product_id", "quantity", "price").repartition(partitions).write.jdbc(
        url, table, mode="append", properties=properties
    )


def upsert_totals(spark: SparkSession, totals: DataFrame, url: str, properties: dict,
                  target: str = "sales_daily_agg", staging: str = "sales_daily_agg_staging",
                  upsert_sql: str = UPSERT_SQL) -> None:
    """Replace the staging table with `totals` (one row per key), then upsert and drop it in one
    transaction."""
    totals.select("sale_date", "product_id", "total_qty", "total_revenue").write.jdbc(
        url, staging, mode="overwrite", properties=properties
    )
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(upsert_sql.format(target=target, staging=staging))
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def load_batch(spark: SparkSession, rows: DataFrame, totals: DataFrame, url: str, properties: dict) -> None:
    """Load one validated batch: append its rows, then upsert its daily totals."""
    append_rows(rows, url, properties)
    upsert_totals(spark, totals, url, properties)
