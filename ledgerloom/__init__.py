"""ledgerloom: Spark jobs that turn drifting daily sales CSV feeds into clean, typed tables.

The library reads landing zones (folders of CSV files, or a table of their lines), conforms
every file to a declared field contract, computes per-row revenue and per-day product totals,
validates each batch against the target tables' constraints, and appends rows / upserts totals
into Parquet (or JDBC) targets, as one batch job or incrementally with Structured Streaming.
"""

from ledgerloom.contract import FeedContract, SALES_CONTRACT
from ledgerloom.plans.feed import Landing, FeedPlan

__all__ = ["FeedContract", "SALES_CONTRACT", "Landing", "FeedPlan"]
