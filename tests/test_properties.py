"""Properties: header order, extra columns and partitioning never change the cleaned rows or the
daily summary; kept + dropped = read."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.plans.feed import FeedPlan
from tests.helpers import landing

FIELDS = ["date", "product_id", "quantity", "price"]
# Made-up cell values, valid and dirty.
DATES = ["2025-03-01", "2025-03-02 10:00:00", "2025-02-30", "", "N/A", "2025"]
IDS = ["P1", "p1", " P1", "P2", "", "NULL", '"P3,x"']
QTYS = ["1", "2", "3.0", "1e1", "-2", "", "many"]
PRICES = ["1.50", "2", "NaN", "", "0.00", "3.333"]


def render(rows, order, extra):
    header = order + (["discount"] if extra else [])
    lines = [",".join(header)]
    for r in rows:
        cells = [r[f] for f in order] + (["5"] if extra else [])
        lines.append(",".join(cells))
    return "\n".join(lines)


rows_strategy = st.lists(
    st.fixed_dictionaries(
        {"date": st.sampled_from(DATES), "product_id": st.sampled_from(IDS),
         "quantity": st.sampled_from(QTYS), "price": st.sampled_from(PRICES)}
    ),
    min_size=1, max_size=12,
)


def summary(spark, text, partitions=None):
    land = landing(spark, [("incoming/sales_2025-03-01.csv", text)])
    if partitions:
        land.lines = land.lines.repartition(partitions)
    p = FeedPlan(land)
    clean = sorted(tuple(r) for r in p.clean.drop("file_id").collect())
    daily = sorted((r.sale_date, r.product_id, r.total_qty, round(r.total_revenue, 6)) for r in p.daily.collect())
    metrics = p.validation.select("rows_read", "rows_dropped").collect()[0]
    reason = p.validation.collect()[0].reason
    return clean, daily, metrics, reason


@settings(max_examples=6, deadline=None)
@given(rows=rows_strategy, seed=st.integers(0, 1000), extra=st.booleans(), parts=st.integers(1, 5))
def test_order_extra_columns_and_partitions_change_nothing(spark, rows, seed, extra, parts):
    base = summary(spark, render(rows, FIELDS, False))
    order = FIELDS[:]
    random.Random(seed).shuffle(order)
    assert summary(spark, render(rows, order, extra), partitions=parts)[:2] == base[:2]
    clean, _, metrics, reason = base
    if reason not in ("fractional_quantity", "overlong_row"):
        assert len(clean) + metrics.rows_dropped == metrics.rows_read
