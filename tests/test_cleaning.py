"""Cleaning rules on small hand-built feeds (made-up names, emails and phones)."""

import datetime as dt
from decimal import Decimal

from kirana.plans.cleaning import (
    clean_customers, clean_products, clean_sales, latest_customer_attributes, quality_counters, split_orders,
)
from kirana.sources.feeds import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, SALES_COLUMNS, feed_schema


def feed(spark, cols, rows):
    return spark.createDataFrame(rows, feed_schema(cols))


def customers(spark):
    # Made-up customers: C1 repeats with another phone style (an exact
    # duplicate after standardizing), C2 and C9 share an email, C3 and one
    # id-less row have no email, and f1 line 2 is landed twice.
    rows = [
        ("C1", " Asha ", "Rao", "asha@x.example", "9876543210", "Pune", "2024-01-05", "f1", 2),
        ("C1", " Asha ", "Rao", "asha@x.example", "9876543210", "Pune", "2024-01-05", "f1", 2),
        ("C1", "Asha", "Rao", "asha@x.example", "+91 98765 43210", "Pune ", "01/05/2024", "f1", 3),
        ("C2", "Ben", "K", "shared@x.example", "(987) 654-3211", "Goa", "15/01/2024", "f1", 4),
        ("C3", "Cy", None, None, "12345", None, "junk", "f1", 5),
        (None, "Dee", "M", "  ", None, "Delhi", "", "f2", 2),
        ("C9", "Eve", "N", "shared@x.example", "09876543219", "Agra", "3 March 2024", "f2", 3),
    ]
    return feed(spark, CUSTOMER_COLUMNS, rows)


def products(spark):
    rows = [
        ("P1", " Kettle ", "HOME & KITCHEN", "1000", "5", "p1", 2),
        ("P2", "Mug", "home & kitchen", "tbd", "2.7", "p1", 3),
        ("P3", "Lamp", "Home & Kitchen", "3000", None, "p1", 4),
        ("P4", "Cable", None, None, "-1", "p1", 5),
        ("P5", "Kettle", "Home & Kitchen", "1200", "9", "p2", 2),
        ("P6", "Phone", " electronics ", "1,299.00", "1", "p2", 3),
    ]
    return feed(spark, PRODUCT_COLUMNS, rows)


def sales(spark):
    rows = [
        ("T1", "C1", "P1", "2", "100.005", "2024-02-01", "Completed", "s1", 2),
        ("T1", "C1", "P1", "2", "100.005", "2024-02-01", "Completed", "s1", 2),
        ("T2", "C9", "P1", "1", "10", "2024-02-01", None, "s1", 3),
        ("T3", "C1", "P1", "x", "10", "2024-02-01", "Pending", "s1", 4),
        ("T3", "C1", "P1", "1", "10", "2024-02-01", "Pending", "s1", 5),
        (" T4 ", " C2 ", "P3", "0", " 5 ", "02/03/2024", " cancelled ", "s1", 6),
        ("T5", "C2", "P3", "-1", "5", "02/03/2024", "Cancelled", "s2", 2),
        (None, "C2", "P3", "1", "5", "2024-02-01", "Completed", "s2", 3),
        (None, "C2", "P3", "1", "5", "2024-02-02", "Completed", "s2", 4),
        ("T6", "C2", "P7", "1", "5", "2024-02-01", "Completed", "s2", 5),
        ("T7", "C2", "P3", "1", "5", "31/02/2024", "Completed", "s2", 6),
    ]
    return feed(spark, SALES_COLUMNS, rows)


def test_clean_customers(spark):
    out = clean_customers(customers(spark), domain="shop.example")
    got = {r.email: r for r in out.result.collect()}
    assert set(got) == {"asha@x.example", "shared@x.example", "unknown+C3@shop.example", "unknown+row5@shop.example"}
    assert got["asha@x.example"].phone == "+91-9876543210"
    assert got["asha@x.example"].registration_date == dt.date(2024, 1, 5)
    assert got["shared@x.example"].customer_id == "C2"
    assert got["unknown+C3@shop.example"].phone is None
    assert got["unknown+C3@shop.example"].registration_date is None
    assert got["unknown+row5@shop.example"].first_name == "Dee"
    assert out.deduped.count() == 5


def test_latest_details_may_return_to_earlier_ones(spark):
    # Made-up customer whose phone changes and changes back.
    rows = [("C1", "Asha", "Rao", "asha@x.example", phone, "Pune", "2024-01-05", f, 2)
            for f, phone in (("f1", "9876543210"), ("f2", "9876543211"), ("f3", "9876543210"))]
    got = latest_customer_attributes(clean_customers(feed(spark, CUSTOMER_COLUMNS, rows))).collect()
    assert [r.phone for r in got] == ["+91-9876543210"]


def test_clean_products_medians_and_keys(spark):
    out = {(r.product_name, r.category): r for r in clean_products(products(spark)).result.collect()}
    assert set(out) == {("Kettle", "Home & Kitchen"), ("Mug", "Home & Kitchen"), ("Lamp", "Home & Kitchen"),
                        ("Cable", "Unknown"), ("Phone", "Electronics")}
    assert out[("Kettle", "Home & Kitchen")].product_id == "P1"
    assert out[("Mug", "Home & Kitchen")].price == Decimal("1200.0000")
    assert out[("Mug", "Home & Kitchen")].stock_quantity == 2
    assert out[("Cable", "Unknown")].price == Decimal("1200.0000")
    assert out[("Cable", "Unknown")].stock_quantity == -1
    assert out[("Lamp", "Home & Kitchen")].stock_quantity == 0
    assert out[("Phone", "Electronics")].price == Decimal("1200.0000")


def test_clean_sales_reasons_and_law(spark):
    cust = clean_customers(customers(spark)).cleaned
    prod = clean_products(products(spark)).cleaned
    out = clean_sales(sales(spark), cust, prod)
    kept = {r.transaction_id: r for r in out.result.collect()}
    assert set(kept) == {"T1", "T4", "T5"}
    assert kept["T1"].subtotal == Decimal("200.01")
    assert kept["T4"].quantity == Decimal("0.0000") and kept["T4"].status == "cancelled"
    assert kept["T5"].transaction_date == dt.date(2024, 2, 3)
    rejects = sorted((r.file_name, r.line_no, r.reason) for r in out.rejects.collect())
    assert rejects == [
        ("s1", 2, "duplicate"), ("s1", 3, "unknown_customer"), ("s1", 4, "bad_quantity"),
        ("s1", 5, "duplicate"), ("s2", 3, "missing_transaction_id"), ("s2", 4, "duplicate"),
        ("s2", 5, "unknown_product"), ("s2", 6, "bad_date"),
    ]
    assert len(kept) + len(rejects) == sales(spark).count()


def test_bad_price_reason(spark):
    cust = clean_customers(customers(spark)).cleaned
    prod = clean_products(products(spark)).cleaned
    rows = [("T9", "C2", "P3", "1", "free", "2024-02-01", "Completed", "s9", 2),
            ("T8", "C2", "P3", "1", "₹5", "2024-02-01", "Completed", "s9", 3)]
    out = clean_sales(feed(spark, SALES_COLUMNS, rows), cust, prod)
    assert [r.reason for r in out.rejects.collect()] == ["bad_price", "bad_price"]


def test_split_orders_and_counters(spark):
    cf, pf, sf = customers(spark), products(spark), sales(spark)
    c, p = clean_customers(cf), clean_products(pf)
    s = clean_sales(sf, c.cleaned, p.cleaned)
    orders, items = split_orders(s.cleaned)
    assert orders.count() == 3 and items.count() == 3
    got = {m: (v, cv) for _, m, v, cv in quality_counters(cf, c, pf, p, sf, s, orders, items)}
    assert got["customers_processed"] == (7, 7)
    assert got["customers_exact_dupes_removed"] == (2, 2)
    assert got["customers_missing_emails_filled"] == (2, 3)
    assert got["customers_loaded"] == (4, 4)
    assert got["products_missing_price_imputed"] == (3, 3)
    assert got["products_missing_stock_defaulted"] == (1, 1)
    assert got["sales_dupes_removed"] == (3, 3)
    assert got["sales_fk_missing_dropped"] == (5, 8)


def test_split_orders_projection_equals_aggregation(spark):
    cf, pf, sf = customers(spark), products(spark), sales(spark)
    s = clean_sales(sf, clean_customers(cf).cleaned, clean_products(pf).cleaned)
    fast, _ = split_orders(s.cleaned)
    general, _ = split_orders(s.cleaned, one_line_per_transaction=False)
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, general.collect()))
