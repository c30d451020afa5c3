"""The feed plan against the plain-Python statement of the rules, on the small tables."""

import math

import pytest

from ledgerloom.plans import parse_jobs
from tests import brute


@pytest.fixture(scope="module")
def expected(spark, tables_dir):
    files = [r.asDict() for r in spark.read.parquet(f"{tables_dir}/landed_files.parquet").collect()]
    lines = [r.asDict() for r in spark.read.parquet(f"{tables_dir}/feed_lines.parquet").collect()]
    return brute.process(files, lines)


def test_transform_batch_matches(spark, tables_dir, expected):
    clean, _, _ = expected
    got = {(r.file_id, r.line_no): r for r in parse_jobs.transform_batch(spark, tables_dir).collect()}
    want = {(r["file_id"], r["line_no"]): r for r in clean}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert g.date == w["date"] and g.product_id == w["product_id"] and g.quantity == w["quantity"]
        assert (g.price is None and w["price"] is None) or math.isclose(g.price, w["price"])
        assert (g.revenue is None and w["revenue"] is None) or math.isclose(g.revenue, w["revenue"])


def test_daily_product_agg_matches(spark, tables_dir, expected):
    _, daily, _ = expected
    got = {(r.file_id, r.sale_date, r.product_id): r for r in parse_jobs.daily_product_agg(spark, tables_dir).collect()}
    assert set(got) == set(daily)
    for k, (tq, tr) in daily.items():
        assert got[k].total_qty == tq
        assert math.isclose(got[k].total_revenue, tr, rel_tol=1e-9, abs_tol=1e-6)


def test_batch_validation_matches(spark, tables_dir, expected):
    _, _, validation = expected
    got = {r.file_id: r for r in parse_jobs.batch_validation_report(spark, tables_dir).collect()}
    assert set(got) == set(validation)
    for fid, reason in validation.items():
        assert got[fid].reason == reason, fid
        assert got[fid].loadable == (reason is None)


def test_kept_plus_dropped_equals_read(spark, tables_dir):
    m = parse_jobs.run_metrics(spark, tables_dir).collect()
    for r in m:
        assert r.rows_kept + r.rows_dropped in (r.rows_read, 0)
