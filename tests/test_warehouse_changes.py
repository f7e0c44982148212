"""Changes that later extracts bring to the star, on rows worked out by hand."""

from datetime import datetime

from kirana.plans.warehouse import Staging, warehouse_changes

OLD, NEW = datetime(2023, 5, 1), datetime(2024, 5, 1)
DAY, NEXT = datetime(2023, 4, 1, 9), datetime(2023, 4, 2, 9)


def test_changes_name_what_differs(spark):
    customers = [
        ("c1", "Ann", "Lee", "a@x.example", None, "Pune", OLD), ("c1", "Ann", "Lee", None, None, "Agra", NEW),
        # Two versions of one time: without a later extract neither is a change.
        ("c2", "Bo", None, None, None, "Pune", OLD), ("c2", "Bo", None, None, None, "Agra", OLD),
        ("c3", "Cy", None, None, None, None, NEW), (None, "No", None, None, None, None, NEW),
    ]
    products = [("p1", "Pen", "A", 2.0, None, None, OLD), ("p1", "Pen", "A", 2.0, "INR", True, NEW)]
    sales = [
        (1, "c1", "p1", DAY, 1, 5, OLD), (1, "c1", None, DAY, 1, 5, NEW),
        (2, "c1", "p1", DAY, 1, 5, OLD), (2, "c1", "p1", NEXT, 2, 5, NEW), (3, "c2", "p1", DAY, None, None, OLD),
    ]
    staging = Staging(
        spark.createDataFrame(customers, "customer_id string, first_name string, last_name string, email string, phone string, city string, extracted_at timestamp"),
        spark.createDataFrame(products, "product_id string, name string, category string, price double, currency string, active boolean, extracted_at timestamp"),
        spark.createDataFrame(sales, "sale_id long, customer_id string, product_id string, sale_ts timestamp, quantity int, amount int, extracted_at timestamp"),
    )
    assert {tuple(r)[:3]: r.changed_columns for r in warehouse_changes(staging).collect()} == {
        ("dim_customer", "c1", "updated"): ["email", "city"], ("dim_customer", "c3", "inserted"): None,
        ("dim_date", "2023-04-02", "inserted"): None,
        ("fact_sales", "1", "removed"): None, ("fact_sales", "2", "updated"): ["date_id", "quantity"],
    }
