"""Stock cover and revenue drivers on rows worked out by hand."""

from datetime import date
from decimal import Decimal

from kirana.plans.reports import revenue_change_drivers, stock_cover


def test_revenue_change_is_explained_in_full(spark):
    facts = [
        ("kept", date(2022, 3, 1), 10, 100), ("kept", date(2023, 3, 1), 12, 150),
        ("lost", date(2022, 5, 1), 1, 40), ("new", date(2023, 5, 1), 2, 70), ("stray", date(2023, 6, 1), 1, 5),
        ("free", date(2022, 1, 1), 0, 8), ("free", date(2023, 1, 1), 3, 9), ("kept", date(2025, 1, 1), 1, 11),
    ]
    fact = spark.createDataFrame(facts, "product_id string, date_id date, quantity int, amount int")
    dim = spark.createDataFrame([(p, "A") for p in ("kept", "lost", "new", "free")], "product_id string, category string")
    rows = {(r.year, r.category): tuple(map(float, r[2:])) for r in revenue_change_drivers(fact, dim).collect()}
    # kept: two more pieces at 10 each, the other 30 through the price; free had no price before.
    assert rows == {
        (2023, "A"): (148, 70, 40, 21, 30, 229), (2023, None): (0, 5, 0, 0, 0, 5),
        (2024, "A"): (229, 0, 229, 0, 0, 0), (2024, None): (5, 0, 5, 0, 0, 0), (2025, "A"): (0, 11, 0, 0, 0, 11),
    }
    for before, new, lost, volume, price, revenue in rows.values():
        assert before + new - lost + volume + price == revenue
    assert revenue_change_drivers(fact.limit(0), dim).count() == 0


def test_stock_left_counts_from_the_last_readable_count(spark):
    feed = [
        (" p1 ", "50", "products_20240101_1.csv", 1), ("p1", "20.9", "products_20241001_1.csv", 2), ("p1", "many", "products_20241101_1.csv", 1),
        ("p2", "3", "products_20240101_1.csv", 2), ("p3", None, "products_20240101_1.csv", 3), ("p4", "7", "products_20240101_1.csv", 4),
    ]
    sales = [
        ("p1", date(2024, 10, 1), 4, None), ("p1", date(2024, 10, 2), 5, "Completed"), ("p1", date(2024, 12, 31), 4, None),
        ("p1", date(2024, 12, 1), 100, "CANCELLED"), ("p1", date(2025, 1, 1), 100, None), ("p2", date(2024, 12, 1), 9, None),
    ]
    got = stock_cover(
        spark.createDataFrame(feed, "product_id string, stock_quantity string, file_name string, line_no long"),
        spark.createDataFrame(sales, "product_id string, transaction_date date, quantity int, status string"), days=90,
    )
    # The 90 days begin on 3 October, one day after the second sale.
    assert {r.product_id: tuple(r[1:]) for r in got.collect()} == {
        "p1": (date(2024, 10, 1), 20, Decimal(9), Decimal(11), 4 / 90, 11 / (4 / 90)),
        "p2": (date(2024, 1, 1), 3, Decimal(9), Decimal(-6), 0.1, 0.0),
        "p4": (date(2024, 1, 1), 7, Decimal(0), Decimal(7), 0.0, None),
    }
