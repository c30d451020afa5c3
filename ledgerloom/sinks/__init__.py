"""Sinks: the Parquet target tables (row table, daily totals, snapshots, archive, quarantine)
and the JDBC loader."""
