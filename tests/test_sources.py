"""Readers: raw CSV landing files and JSON catalog documents (made-up rows)."""

import datetime as dt
from decimal import Decimal
import json

import pytest

from kirana.plans.catalog import import_catalog, read_landed_catalog
from kirana.sources.feeds import PRODUCT_COLUMNS, read_csv_feed


def test_csv_feed_keeps_text_and_positions(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    header = ",".join(PRODUCT_COLUMNS)
    (folder / "products_20240101_000.csv").write_text(
        f"{header}\nP0123,Kettle,home,0123,5\nP2,\"Mug, large\",,1,299.00\n"
    )
    lines = [header] + [f"P{i:03d},Item {i},toys,{i}.50,{i}" for i in range(40)]
    (folder / "products_20240102_000.csv").write_text("\n".join(lines) + "\n")
    df = read_csv_feed(spark, str(folder), PRODUCT_COLUMNS)
    rows = {(r.file_name, r.line_no): r for r in df.collect()}
    first = rows[("products_20240101_000.csv", 2)]
    assert first.product_id == "P0123" and first.price == "0123"
    second = rows[("products_20240101_000.csv", 3)]
    assert second.product_name == "Mug, large" and second.category is None
    later = sorted(k[1] for k in rows if k[0] == "products_20240102_000.csv")
    assert later == list(range(2, 42))
    assert rows[("products_20240102_000.csv", 41)].product_id == "P039"


def test_csv_feed_reads_quoted_text_and_missing_values(spark, tmp_path):
    # Made-up products with a line break, doubled quotes and missing-value marks.
    (tmp_path / "products_20240101_000.csv").write_text(
        ",".join(PRODUCT_COLUMNS) + '\nP1,"Pan\nlarge",N/A,10,1\nP2,"The ""big"" mug",home,NA,2\n'
    )
    got = sorted(tuple(r) for r in read_csv_feed(spark, str(tmp_path), PRODUCT_COLUMNS, na_values=("NA", "N/A")).collect())
    name = "products_20240101_000.csv"
    assert got == [("P1", "Pan\nlarge", None, "10", "1", name, 2), ("P2", 'The "big" mug', "home", None, "2", name, 3)]


def test_json_array_catalog_with_declared_schema(spark, tmp_path):
    docs = [
        {"product_id": "SKU-1", "name": "Phone", "category": "Electronics", "price": 100.0, "stock": 3,
         "specs": {"ram": "8GB"}, "reviews": [{"user": "u1", "rating": 5, "comment": "ok", "date": "2024-01-05"},
                                             {"user": "u2", "rating": None, "comment": None,
                                              "date": "2024-01-06T10:11:12Z"},
                                             {"user": "u3", "rating": 2, "comment": "x", "date": "soon"}]},
        {"product_id": "SKU-2", "name": "Shirt", "category": "Apparel", "price": None, "stock": None,
         "specs": {}, "reviews": None},
    ]
    path = tmp_path / "catalog.json"
    path.write_text(json.dumps(docs))
    landed = read_landed_catalog(spark, str(path), fmt="json-array")
    got = {r.product_id: r for r in import_catalog(landed).collect()}
    dates = [rv.date for rv in got["SKU-1"].reviews]
    assert dates == [dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 6, 10, 11, 12), None]
    assert got["SKU-1"].specs == {"ram": "8GB"}
    assert got["SKU-2"].reviews is None and got["SKU-2"].specs == {}


def test_review_dates_ignore_session_time_zone(spark):
    from pyspark.sql import functions as F

    from kirana.plans.catalog import review_date

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2024-03-10T02:30:00Z",), ("2024-03-10",), ("2024-02-30",)], "s string")
        got = [r[0] for r in df.select(review_date(F.col("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10), None]


def test_end_to_end_load_from_csv_folders(spark, tmp_path):
    # Made-up customers, products and sales as raw CSV landing files.
    from kirana.plans.etl import read_csv_feeds, run_etl
    from kirana.session import scratch_dir
    from kirana.sources.store import TableStore

    def land(folder, name, text):
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / name).write_text(text)

    land("c", "customers_20240101_000.csv",
         "customer_id,first_name,last_name,email,phone,city,registration_date\n"
         "C001,Asha,Rao,asha@x.example,9876543210,Pune,2024-01-05\n"
         "C002,Ben,K,,+91 98765 43211,Goa,15/01/2024\n"
         "C001,Asha,Rao,asha@x.example,9876543210,Pune,2024-01-05\n")
    land("p", "products_20240101_000.csv",
         "product_id,product_name,category,price,stock_quantity\n"
         "P001,Kettle,HOME & KITCHEN,1000,5\nP002,Mug,home & kitchen,,2.7\n")
    land("s", "sales_20240102_000.csv",
         "transaction_id,customer_id,product_id,quantity,unit_price,transaction_date,status\n"
         "T001,C001,P001,2,100.50,2024-01-02,Completed\n"
         "T002,C002,P002,1,1000,01/03/2024,\n"
         "T003,C009,P001,1,10,2024-01-02,Completed\n")
    feeds = read_csv_feeds(spark, str(tmp_path / "c"), str(tmp_path / "p"), str(tmp_path / "s"))
    store = TableStore(spark, scratch_dir(spark, "csv-etl"))
    orders = sorted(tuple(r) for r in run_etl(spark, feeds, store).collect())
    assert orders == [
        (1, 1, dt.date(2024, 1, 2), Decimal("201.00"), "Completed"),
        (2, 2, dt.date(2024, 1, 3), Decimal("1000.00"), "Pending"),
    ]
    emails = sorted(r.email for r in store.read("customers").collect())
    assert emails == ["asha@x.example", "unknown+C002@store.example"]
    assert [r.reason for r in store.read("sales_rejects").collect()] == ["unknown_customer"]


def test_one_quoted_file_is_read_by_many_tasks(spark, tmp_path):
    """Made-up cells with line breaks, quotes, blank lines and tokens, cut into chunks anywhere."""
    import csv
    import random

    rng = random.Random(3)
    pieces = ["a", '"', ",", "\n", "\n\n", "\r\n", " ", "\u00a0", "N/A", "\u0915", "x" * 40]
    rows = [["".join(rng.choices(pieces, k=rng.randint(0, 9))) for _ in PRODUCT_COLUMNS] for _ in range(700)]
    for ending in ("\n", "\r\n"):
        folder = tmp_path / str(len(ending))
        folder.mkdir()
        with open(folder / "products_20240101_000.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=ending).writerows([PRODUCT_COLUMNS, *rows])
            file.write(ending)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        try:
            read = read_csv_feed(spark, str(folder), PRODUCT_COLUMNS)
            assert spark.read.text(str(folder)).rdd.getNumPartitions() > 20
            got = sorted((r.line_no, *r[: len(PRODUCT_COLUMNS)]) for r in read.collect())
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")
        assert got == [(i + 2, *(c if c not in ("", "N/A") else None for c in row)) for i, row in enumerate(rows)]


def test_csv_with_other_columns_is_refused(spark, tmp_path):
    (tmp_path / "products_20240101_000.csv").write_text("product_id,category\nP1,Toys\n")
    with pytest.raises(ValueError, match="header"):
        read_csv_feed(spark, str(tmp_path), PRODUCT_COLUMNS)
