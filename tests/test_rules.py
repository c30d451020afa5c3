"""Rules of the feed on hand-built files: header binding, null tokens, coercion, defaults,
failing files, and the stored-type casts."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import batches
from ledgerloom.plans import load_jobs
from ledgerloom.plans.feed import FeedPlan
from tests.helpers import landing

# A made-up dirty batch: bad measures, missing keys, an impossible date.
DIRTY = "\n".join(
    [
        "date,product_id,quantity,price,discount",
        "2025-03-01,P100,2,10.50,5",
        "2025-03-01,P100,2,10.50,0",
        "2025-03-01,P100,-1,10.50,0",
        "2025-03-01,P101,3.0,4.00,0",
        "2025-03-01,P101,5,free,0",
        "2025-03-01,P102,many,7.00,0",
        "2025-03-02,P100,0,9.99,10",
        "2025-02-30,P100,1,1.00,0",
        ",P100,1,1.00,0",
        "2025-03-02,,1,1.00,0",
        "2025-03-02,N/A,1,1.00,0",
    ]
)


def plan_of(spark, *files):
    return FeedPlan(landing(spark, list(files)))


def test_dirty_batch_aggregate_and_validation(spark):
    p = plan_of(spark, ("incoming/sales_2025-03-01.csv", DIRTY))
    daily = {(str(r.sale_date), r.product_id): (r.total_qty, round(r.total_revenue, 2)) for r in p.daily.collect()}
    assert daily == {
        ("2025-03-01", "P100"): (3, 31.5),
        ("2025-03-01", "P101"): (8, 12.0),
        ("2025-03-01", "P102"): (0, 0.0),
        ("2025-03-02", "P100"): (0, 0.0),
    }
    assert p.clean.count() == 7
    v = p.validation.collect()[0]
    assert v.reason == "null_quantity" and not v.loadable


@pytest.mark.parametrize(
    "header,expect",
    [
        ("date,product_id,quantity,price", (2, 3.0)),
        ("date,product_id,quantity,price,discount", (2, 3.0)),
        ("date,product_id,quantity", (2, 0.0)),
        ("date,product_id,quantity,discount", (2, 0.0)),
        ("price,quantity,product_id,date", None),
        ("date,product_id,price", (0, 3.0)),
        ("product_id,quantity,price", "none"),
        ("date,quantity,price", "none"),
        ("date,product_id,quantity,Price", (2, 0.0)),
        ("date,product_id,quantity,price,price", (2, 3.0)),
    ],
)
def test_header_shapes_bind_by_name(spark, header, expect):
    values = {"date": "2025-03-01", "product_id": "P1", "quantity": "2", "price": "3.0", "discount": "5", "Price": "9"}
    names = header.split(",")
    seen = set()
    row = []
    for n in names:
        row.append(values[n] if n not in seen else "10")
        seen.add(n)
    p = plan_of(spark, ("incoming/a.csv", header + "\n" + ",".join(row)))
    rows = p.transformed.collect()
    if expect == "none":
        assert rows == []
        return
    r = rows[0]
    if expect is None:
        expect = (2, 3.0)
    assert (r.quantity, r.price) == expect
    assert r.product_id == "P1" and r.date == dt.datetime(2025, 3, 1)


def test_cells(spark):
    # Made-up cells covering the odd forms of each field.
    lines = [
        "date,product_id,quantity,price",
        '2025-03-01 23:59:59," P7",1e2,12.345',
        '2025,"a""b,c",+4,NaN',
        "14/03/2025,Ｐ0000001, 3 ,1d",
        "2025-03-01,p1,3000000000,1e10",
        "2025-03-01,P1,inf,$12.50",
        "2025-03-01,P1,99999999999999999999,.5",
        "2025-03-01,P1",
    ]
    p = plan_of(spark, ("incoming/b.csv", "\n".join(lines)))
    got = {r.line_no: r for r in p.coerced.collect()}
    assert got[2].date == dt.datetime(2025, 3, 1, 23, 59, 59)
    assert got[2].product_id == " P7" and got[2].quantity == 100 and got[2].price == 12.345
    assert got[3].date is None and got[3].product_id == 'a"b,c' and got[3].quantity == 4 and got[3].price is None
    assert got[4].date is None and got[4].product_id == "Ｐ0000001" and got[4].quantity == 3 and got[4].price is None
    assert got[5].quantity == 3000000000 and got[5].price == 1e10
    assert got[6].quantity is None and got[6].price is None
    assert got[7].quantity is None and got[7].price == 0.5
    assert got[8].quantity is None and got[8].price is None and not got[8].extra
    v = p.validation.collect()[0]
    assert v.reason == "null_quantity"


def test_fraction_and_overlong_fail_the_file(spark):
    p = plan_of(
        spark,
        ("incoming/f.csv", "date,product_id,quantity,price\n2025-03-01,P1,2.5,1.00\n2025-03-01,P1,1,1.00"),
        ("incoming/g.csv", "date,product_id,quantity,price\n2025-03-01,P1,1,1.00,9"),
        ("incoming/h.csv", "date,product_id,quantity,price\n2025-03-01,P1,1"),
        ("incoming/empty.csv", ""),
        ("incoming/x.CSV", "date,product_id,quantity,price\n2025-03-01,P1,1,1.00"),
    )
    reasons = {r.file_id: r.reason for r in p.validation.collect()}
    assert reasons == {1: "fractional_quantity", 2: "overlong_row", 3: "null_price", 4: "empty_file"}
    assert sorted(r.file_id for r in p.clean.collect()) == [3]


def test_storage_rounding_and_generated_revenue(spark):
    p = plan_of(spark, ("incoming/r.csv", "date,product_id,quantity,price\n2025-03-01,P1,10,1.004\n2025-03-01,P2,3,1.005"))
    stored = {r.product_id: r for r in p.stored.collect()}
    assert stored["P1"].price == Decimal("1.00") and stored["P1"].revenue == Decimal("10.00")
    assert stored["P2"].price == Decimal("1.01") and stored["P2"].revenue == Decimal("3.03")
    totals = {r.product_id: r.total_revenue for r in p.updates.collect()}
    assert totals["P1"] == Decimal("10.04")


def test_overflow_fails_validation(spark):
    p = plan_of(spark, ("incoming/o.csv", "date,product_id,quantity,price\n2025-03-01,P1,3000000000,1.00"))
    assert p.validation.collect()[0].reason == "overflow"
    p = plan_of(spark, ("incoming/o.csv", "date,product_id,quantity,price\n2025-03-01,P1,1,10000000000"))
    assert p.validation.collect()[0].reason == "overflow"


def test_limits_of_the_row_table(spark):
    fits = [(1_000_000, 100_000.0), (-1_000_000, -100_000.0), (9_999_999, 100_000.0), (None, 1.0), (1, None), (None, None)]
    beyond = [(10_000_000, 100_000.0), (2**31, None), (2**31, 1.0), (-2**63, 1.0), (None, 1e10), (1, float("nan"))]
    rows = spark.createDataFrame(fits + beyond, "quantity bigint, price double")
    got = rows.select("*", batches.row_overflows(F.col("quantity"), F.col("price")).alias("o")).collect()
    assert [r.o for r in got] == [False] * len(fits) + [True] * len(beyond)


def test_rounding_gaps_of_a_day(spark, data_root, tmp_path):
    # A made-up file: rounding the price first gives 10.00, rounding the day's total 10.04.
    made = landing(spark, [("incoming/a.csv", "date,product_id,quantity,price\n2025-03-01,P1,10,1.004\n2025-03-01,P2,2,1.50")])
    contract = spark.read.parquet(f"{data_root}/sf0.001/feed_contract.parquet")
    for name, table in {"landed_files": made.files, "feed_lines": made.lines, "feed_contract": contract}.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    gaps = load_jobs.revenue_rounding_gaps(spark, str(tmp_path)).collect()
    assert [tuple(map(str, r[2:])) for r in gaps] == [("P1", "10.04", "10.00", "0.04")]
