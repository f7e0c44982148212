"""Cleaning under heavy skew: a hot customer and a huge group of copies (made-up rows)."""

from compare import diff, duck_rows, spark_rows
from kirana.plans import cleaning_sql
from kirana.plans.cleaning import clean_customers, clean_products, clean_sales
from kirana.sources.feeds import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, SALES_COLUMNS, feed_schema


def test_hot_customer_and_many_copies_match_sql(spark, tmp_path):
    import duckdb

    customers = [(f"C{i:03d}", "F", "L", f"c{i}@x.example", "9876543210", "Pune", "2024-01-01",
                  "customers_20240101_000.csv", i + 2) for i in range(30)]
    products = [(f"P{i:02d}", f"Item {i}", "toys", "10", "1", "products_20240101_000.csv", i + 2) for i in range(10)]
    sales = []
    line = 2
    for i in range(600):
        customer = "C007" if i % 3 == 0 else f"C{i % 30:03d}"
        sales.append((f"T{i:05d}", customer, f"P{i % 10:02d}", str(1 + i % 4), "10", "2024-02-01", "Completed",
                      f"sales_20240201_{i // 200:03d}.csv", line))
        line += 1
    copy = ("T99999", "C007", "P01", "2", "10", "2024-02-02", "Completed", "sales_20240202_000.csv", 2)
    sales += [copy] * 300
    sales += [("T99999", "C007", "P01", "2", "10", "2024-02-02", "Completed", "sales_20240203_000.csv", n)
              for n in range(2, 50)]
    frames = {
        "customer_feed": spark.createDataFrame(customers, feed_schema(CUSTOMER_COLUMNS)),
        "product_feed": spark.createDataFrame(products, feed_schema(PRODUCT_COLUMNS)),
        "sales_feed": spark.createDataFrame(sales, feed_schema(SALES_COLUMNS)),
    }
    con = duckdb.connect()
    for name, df in frames.items():
        path = str(tmp_path / f"{name}.parquet")
        df.repartition(7).write.parquet(path)
        frames[name] = spark.read.parquet(path)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    cust = clean_customers(frames["customer_feed"]).cleaned
    prod = clean_products(frames["product_feed"]).cleaned
    out = clean_sales(frames["sales_feed"], cust, prod)
    for df, sql in ((out.result, cleaning_sql.CLEAN_SALES), (out.rejects, cleaning_sql.SALES_REJECTS)):
        got, want = spark_rows(df), duck_rows(con, sql)
        assert got == want, diff(got, want)
    assert out.result.count() + out.rejects.count() == len(sales)


def test_heavy_products_on_skewed_feed(spark):
    from kirana.plans.profiling import approx_heavy_products

    # One product holds a third of the lines, ten hold 2% each, the rest are rare.
    ids = ["HOT"] * 3000 + [f"W{i}" for i in range(10) for _ in range(180)] + [f"R{i}" for i in range(4200)]
    ids += ["  HOT ", None, " "]
    rows = [("T", None, p, "1", "1", "2024-01-01", "Completed", "sales_20240101_000.csv", n + 2)
            for n, p in enumerate(ids)]
    feed = spark.createDataFrame(rows, feed_schema(SALES_COLUMNS))
    got = {r.product_id: r.est_share for r in approx_heavy_products(feed).collect()}
    total = 9001
    assert set(got) == {"HOT"} | {f"W{i}" for i in range(10)}
    assert abs(got["HOT"] - 3001 / total) < 1e-9
    assert all(abs(got[f"W{i}"] - 180 / total) < 1e-9 for i in range(10))
