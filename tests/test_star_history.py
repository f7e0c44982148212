"""Declared star tables, customer versions and restated months, worked out by hand on made-up rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from compare import data_dir
from kirana import jobs
from kirana.plans import warehouse
from kirana.session import scratch_dir
from kirana.sources.store import TableStore

CUSTOMERS = (
    "customer_id string, first_name string, last_name string, email string, phone string, city string, extracted_at timestamp_ntz"
)
PRODUCTS = "product_id string, name string, category string, price decimal(12,2), currency string, active boolean, extracted_at timestamp_ntz"
SALES = (
    "sale_id string, customer_id string, product_id string, sale_ts timestamp_ntz, quantity decimal(12,2), "
    "amount decimal(12,2), extracted_at timestamp_ntz"
)


def day(month, number, year=2024):
    return dt.datetime(year, month, number)


def test_declared_tables_count_filled_and_long_values(spark):
    long_city = "x" * 120
    stage = warehouse.Staging(
        spark.createDataFrame([("C1", "A", "B", None, None, long_city, day(1, 1)), ("C2", None, "D", "d@x.example", None, None, day(1, 1))], CUSTOMERS),
        spark.createDataFrame([("P1", "Mug", None, Decimal(5), "a currency", None, day(1, 1))], PRODUCTS),
        spark.createDataFrame([("S1", "C1", "P1", day(1, 2), None, Decimal(7), day(1, 3))], SALES),
    )
    store = TableStore(spark, scratch_dir(spark, "declared-test"))
    store.write_all(replace={"dim_customer": spark.range(3)})  # an older table with other columns
    got = {(r.table_name, r.column_name): r for r in warehouse.declared_star_tables(store, stage).collect()}
    assert len(got) == 6 + 7 + 7 + 7
    city = got["dim_customer", "city"]
    assert (city.position, city.data_type, city.required, city.max_length, city.filled, city.too_long) == (6, "string", False, 100, 1, 1)
    assert (got["dim_product", "category"].filled, got["dim_product", "currency"].too_long) == (0, 0)
    assert got["fact_sales", "amount"].data_type == "decimal(12,2)" and got["fact_sales", "amount"].too_long is None
    rows = {t: store.read(t).count() for t in warehouse.STAR_TABLES}
    assert all(r.filled == rows[t] for (t, _), r in got.items() if r.required)
    assert store.read("dim_customer").where(F.length("city") == 120).count() == 1


def test_declared_types_are_those_of_the_loads(spark):
    folder = data_dir("sf0.001")
    declared = {}
    for r in sorted(jobs.declared_star_tables(spark, folder).collect(), key=lambda r: r.position):
        declared.setdefault(r.table_name, []).append((r.column_name, r.data_type))
    for table in warehouse.STAR_TABLES:
        assert declared[table] == getattr(jobs, f"build_{table}")(spark, folder).dtypes, table


def test_customer_versions_without_gaps(spark):
    """One customer returns to an earlier address, another has thousands of versions over many tasks."""
    rows = [
        ("C1", "A", None, "a@x.example", None, "Pune", day(1, 1)), ("C1", "A", "", "a@x.example", None, "Pune", day(2, 1)),
        ("C1", "A", None, "a@x.example", None, "Goa", day(3, 1)), ("C1", "A", None, "a@x.example", None, "Pune", day(4, 1)),
        ("C1", "A", None, "a@x.example", None, "Pune", day(4, 1)), (None, "A", None, None, None, None, day(1, 1)),
        ("c1", None, None, None, None, None, day(5, 1)),
    ]
    start = day(1, 1, 2020)
    rows += [("C2", "B", None, None, str(i // 3 % 2), None, start + dt.timedelta(hours=i)) for i in range(6000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted(map(tuple, warehouse.customer_history(spark.createDataFrame(rows, CUSTOMERS).repartition(9)).collect()))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    c1 = "A", "a@x.example", None
    assert [r for r in got if r[0] == "C1"] == [
        ("C1", day(1, 1), day(3, 1), *c1, "Pune"), ("C1", day(3, 1), day(4, 1), *c1, "Goa"), ("C1", day(4, 1), None, *c1, "Pune"),
    ]
    assert [r for r in got if r[0] == "c1"] == [("c1", day(5, 1), None, "", None, None, None)]
    c2 = [r for r in got if r[0] == "C2"]
    assert len(c2) == 2000 and [r[2] for r in c2] == [r[1] for r in c2[1:]] + [None]
    assert [r[5] for r in c2] == ["0", "1"] * 1000


def test_restated_months(spark):
    sales = spark.createDataFrame([
        ("S1", "C", "P", day(1, 10), None, Decimal(10), day(1, 11)),  # reported and unchanged
        ("S2", "C", "P", day(1, 11), None, Decimal(20), day(1, 12)), ("S2", "C", "P", day(1, 11), None, Decimal(25), day(3, 1)),
        ("S3", "C", "P", day(1, 31), None, Decimal(40), day(2, 8)),  # extracted at the close, so too late
        ("S4", "C", "P", day(1, 5), None, Decimal(80), day(1, 6)), ("S4", "C", "P", day(2, 5), None, Decimal(81), day(2, 20)),
        ("S5", "C", "P", day(1, 5), None, Decimal(160), day(1, 6)), ("S5", None, "P", day(1, 5), None, Decimal(160), day(4, 6)),
        (None, "C", "P", day(1, 5), None, Decimal(1), day(1, 6)), ("S1", "C", "P", day(1, 10), None, Decimal(10), day(1, 11)),
    ], SALES)
    got = sorted((str(r[0]), int(r[1]), int(r[2]), *r[3:]) for r in warehouse.revenue_restatements(sales).collect())
    assert got == [("2024-01-01", 10 + 20 + 80 + 160, 10 + 25 + 40, 1, 2, 1), ("2024-02-01", 81, 81, 0, 0, 0)]


def test_oversized_price_does_not_stop_the_star(spark):
    row = [("P1", "Mug", "Home", Decimal(99999999999), 1)]
    products = spark.createDataFrame(row, "product_id string, product_name string, category string, price decimal(18,4), stock_quantity long")
    folder = data_dir("sf0.001")
    customers, _, sales = jobs._cleaned(spark, folder)
    stage = warehouse.staging_from_cleaned(customers.cleaned, products, sales.cleaned)
    assert warehouse.product_rows(stage.products).first().price == 0
