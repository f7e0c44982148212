"""Laws, brute-force twins and accuracy checks for jobs without exact SQL."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import data_dir, duck
from kirana import jobs
from kirana.plans import warehouse
from kirana.session import scratch_dir
from kirana.sources.store import TableStore


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def con(small):
    return duck(small)


def test_rejects_plus_kept_equal_feed(spark, small):
    kept = jobs.clean_sales(spark, small).count()
    rejected = jobs.sales_rejects(spark, small).count()
    assert kept + rejected == jobs.feeds(spark, small).sales.count()


def test_kept_and_rejected_sales_and_order_items_are_stored(spark, small):
    from kirana.plans import etl

    sales = jobs._sales(spark, small)
    store = TableStore(spark, scratch_dir(spark, "clean-test"))
    kept = etl.write_clean_sales(store, sales).count()
    assert kept + store.read("sales_rejects").where("reason is not null").count() == jobs.feeds(spark, small).sales.count()
    orders = etl.write_split_orders(store, sales)
    assert orders.count() == store.read("order_items").count() == kept
    assert orders.agg(F.sum("total_amount")).first()[0] == store.read("order_items").agg(F.sum("subtotal")).first()[0]


def test_run_etl_writes_rejects(spark, small):
    store = jobs.etl_store(spark, small)
    got = sorted(map(tuple, store.read("sales_rejects").collect()))
    assert got == sorted(map(tuple, jobs.sales_rejects(spark, small).collect()))


def test_quality_report_counters(spark, small):
    rows = {r.metric: r for r in jobs.quality_report(spark, small).collect()}
    assert len(rows) == 13
    assert rows["sales_processed"].value == rows["sales_dupes_removed"].value + rows[
        "sales_fk_missing_dropped"].value + rows["orders_to_load"].value
    assert rows["sales_fk_missing_dropped"].compat_value == rows["sales_processed"].value - rows["orders_to_load"].value
    assert rows["customers_loaded"].value == jobs.clean_customers(spark, small).count()
    assert all(r.generated_at is not None for r in rows.values())


def test_rerun_keeps_every_key(spark, small):
    store = TableStore(spark, scratch_dir(spark, "rerun-test"))
    f = jobs.feeds(spark, small)
    from kirana.plans.etl import run_etl

    run_etl(spark, f, store)
    first = {t: sorted(map(tuple, store.read(t).collect())) for t in ("customers", "products", "orders", "order_items")}
    run_etl(spark, f, store)
    second = {t: sorted(map(tuple, store.read(t).collect())) for t in first}
    assert first == second


def test_store_publishes_all_or_nothing(spark):
    store = TableStore(spark, scratch_dir(spark, "store-test"))
    store.write_all(replace={"a": spark.range(3), "b": spark.range(2)})
    bad = spark.range(5).select((F.lit(1) / F.when(F.col("id") < 4, 1).otherwise(0)).cast("int").alias("id"))
    with pytest.raises(Exception):
        spark.conf.set("spark.sql.ansi.enabled", "true")
        store.write_all(replace={"a": spark.range(10), "b": bad})
    assert store.read("a").count() == 3 and store.read("b").count() == 2
    store.write_all(replace={}, append={"a": spark.range(4)})
    assert store.read("a").count() == 7


def test_dimension_keys_are_dense_and_unique(spark, small):
    for name, sk in (("build_dim_customer", "customer_sk"), ("build_dim_product", "product_sk"),
                     ("build_dim_date", "date_sk"), ("build_fact_sales", "sales_sk")):
        keys = sorted(r[0] for r in getattr(jobs, name)(spark, small).select(sk).collect())
        assert keys == list(range(1, len(keys) + 1)), name


def test_dimension_attributes_match_sql(spark, small, con):
    from compare import duck_rows, spark_rows
    from kirana.plans.warehouse_sql import STAR_CTE

    for name, cols, table in (
        ("build_dim_customer", "customer_id, full_name, email, phone, city", "dim_customer"),
        ("build_dim_product", "product_id, name, category, price, currency, active", "dim_product"),
        ("build_dim_date", "date_id, day, month, year, quarter, month_name", "dim_date"),
        ("build_fact_sales", "sale_id, customer_id, product_id, date_id, quantity, amount", "fact_sales"),
    ):
        got = spark_rows(getattr(jobs, name)(spark, small).selectExpr(*cols.split(", ")))
        assert got == duck_rows(con, f"WITH {STAR_CTE} SELECT {cols} FROM {table}"), name


def test_warehouse_incremental_keeps_surrogate_keys(spark, small):
    stage = jobs.staging(spark, small)
    store = TableStore(spark, scratch_dir(spark, "incr-test"))
    early, _ = warehouse.split_staging(stage, "2024-01-01 00:00:00")
    first = {r.customer_id: r.customer_sk for r in warehouse.load_star(store, early, reset=True)["dim_customer"].collect()}
    final = warehouse.warehouse_incremental(TableStore(spark, scratch_dir(spark, "incr-test")), stage)
    after = {r.customer_id: r for r in final["dim_customer"].collect()}
    assert all(after[c].customer_sk == sk for c, sk in first.items())
    sks = [r.customer_sk for r in after.values()]
    assert len(set(sks)) == len(sks)
    top = max(first.values())
    assert all(r.customer_sk > top for c, r in after.items() if c not in first)
    full = {r.customer_id: tuple(r)[2:] for r in jobs.build_dim_customer(spark, small).collect()}
    assert {c: tuple(r)[2:] for c, r in after.items()} == full
    assert final["fact_sales"].count() == jobs.build_fact_sales(spark, small).count()


def test_refresh_refuses_repeated_ids(spark):
    stage = warehouse.Staging(
        spark.createDataFrame([("CU1", "A", "B", None, None, None)], "customer_id string, first_name string, "
                              "last_name string, email string, phone string, city string").withColumn(
            "extracted_at", F.lit("2024-01-01").cast("timestamp_ntz")),
        spark.createDataFrame([], "product_id string, name string, category string, price decimal(12,2), "
                              "currency string, active boolean, extracted_at timestamp_ntz"),
        spark.createDataFrame([], "sale_id string, customer_id string, product_id string, sale_ts timestamp_ntz, "
                              "quantity decimal(12,2), amount decimal(12,2), extracted_at timestamp_ntz"),
    )
    store = TableStore(spark, scratch_dir(spark, "refresh-test"))
    tables = warehouse.load_star(store, stage, reset=True)
    assert tables["dim_customer"].count() == 1
    broken = {"dim_customer": tables["dim_customer"].unionByName(tables["dim_customer"])}
    assert warehouse.audit_star(broken) == [("dim_customer", "customer_sk", 1), ("dim_customer", "customer_id", 1)]


def test_approximate_jobs_within_bounds(spark, small, con):
    est = {(r.year, r.month): r.customers_estimate for r in jobs.approx_distinct_customers_monthly(spark, small).collect()}
    exact = {(r.year, r.month): r.n for r in jobs.star_store(spark, small).read("fact_sales").groupBy(
        F.year("date_id").alias("year"), F.month("date_id").alias("month")).agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    prof = {(r.table_name, r.column_name): r for r in jobs.approx_column_profile(spark, small).collect()}
    exact_prof = {(r.table_name, r.column_name): r for r in jobs.column_profile(spark, small).collect()}
    for k, r in exact_prof.items():
        assert prof[k].rows == r.rows and prof[k].nulls == r.nulls
        assert abs(prof[k].distinct_estimate - r.distinct_values) <= 0.05 * r.distinct_values

    heavy = {r.product_id: r.est_share for r in jobs.approx_heavy_products(spark, small).collect()}
    ids = [r[0] for r in con.execute(
        "SELECT regexp_replace(product_id, '^\\s+|\\s+$', '', 'g') FROM sales_feed "
        "WHERE product_id IS NOT NULL AND trim(product_id) <> ''").fetchall()]
    share = {k: v / len(ids) for k, v in Counter(ids).items()}
    assert {k for k, v in share.items() if v >= 0.01} <= set(heavy)
    assert all(share[k] >= 0.009 and abs(v - share[k]) <= 0.1 * share[k] for k, v in heavy.items())


def test_amount_quantiles_rank_error(spark, small):
    fact = jobs.star_store(spark, small).read("fact_sales")
    dims = jobs.star_store(spark, small).read("dim_product")
    amounts = defaultdict(list)
    for r in fact.join(dims.select("product_id", "category"), "product_id", "left").collect():
        amounts[r.category].append(float(r.amount))
    for r in jobs.approx_amount_quantiles(spark, small).collect():
        values = sorted(amounts[r.category])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == float(got)]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_sample_audit_laws(spark, small):
    sample = jobs.sample_sales_audit(spark, small).collect()
    feed = jobs.feeds(spark, small).sales
    lines = Counter(r.file_name for r in feed.select("file_name", "line_no").distinct().collect())
    got = Counter(r.file_name for r in sample)
    assert got == Counter({f: min(5, n) for f, n in lines.items()})
    assert len({(r.file_name, r.line_no) for r in sample}) == len(sample)
    present = {tuple(r) for r in feed.collect()}
    assert all(tuple(r) in present for r in sample)


def test_identity_clusters_match_union_find(spark, small, con):
    from kirana.plans.sql_rules import phone, trim

    rows = con.execute(
        f"SELECT {trim('customer_id')}, lower({trim('email')}), {phone(trim('phone'))} FROM customer_feed "
        f"WHERE customer_id IS NOT NULL AND {trim('customer_id')} <> ''").fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for cid, email, ph in rows:
        find(cid)
        for key in (("e", email) if email else None, ("p", ph) if ph else None):
            if key is None:
                continue
            if key in owner:
                a, b = find(owner[key]), find(cid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[key] = cid
    groups = defaultdict(list)
    for cid in list(parent):
        groups[find(cid)].append(cid)
    want = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in jobs.customer_identity_clusters(spark, small).collect()}
    assert got == want


def test_category_classifier_accuracy(spark):
    folder = data_dir("sf0.01")
    rows = jobs.category_classifier(spark, folder).collect()
    labelled = [r for r in rows if r.category != "Unknown"]
    assert len(rows) == jobs.clean_products(spark, folder).count()
    labels = {r.category for r in labelled}
    assert all(r.predicted_category in labels for r in rows)
    assert sum(r.predicted_category == r.category for r in labelled) >= 0.9 * len(labelled)


def test_segments_and_forecast(spark, small):
    seg = jobs.customer_segments_kmeans(spark, small)
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(4))
    assert seg.count() == jobs.rfm_measures(spark, small).count()
    fc = jobs.monthly_revenue_forecast(spark, small).collect()
    assert [r.kind for r in fc].count("forecast") == 6
    assert all(r.predicted is not None for r in fc)
    history = [r for r in fc if r.kind == "history"]
    assert all(r.revenue is not None for r in history)


def test_import_and_append_catalog(spark, small):
    imported = jobs.import_catalog(spark, small)
    assert imported.count() == spark.read.parquet(f"{small}/catalog_docs.parquet").count()
    appended = jobs.append_reviews(spark, small)
    reviews = spark.read.parquet(f"{small}/review_feed.parquet")
    known = reviews.join(imported.select("product_id").distinct(), "product_id", "left_semi").count()
    size = F.coalesce(F.size("reviews"), F.lit(0))
    before = imported.agg(F.sum(F.greatest(size, F.lit(0)))).first()[0]
    after = appended.agg(F.sum(F.greatest(size, F.lit(0)))).first()[0]
    assert after - before == known
    assert appended.count() == imported.count()


def test_missing_feed_fails_before_any_write(spark, small, tmp_path):
    from pyspark.errors import AnalysisException

    from kirana.plans.etl import read_feeds

    with pytest.raises(AnalysisException):
        read_feeds(spark, f"{small}/customer_feed.parquet", str(tmp_path / "absent.parquet"),
                   f"{small}/sales_feed.parquet")
    store = TableStore(spark, scratch_dir(spark, "missing-test"))
    assert store.current() == {}


def test_star_fed_from_feeds_agrees_with_operational_revenue(spark, small):
    from kirana.plans import cleaning

    f = jobs.feeds(spark, small)
    cust = cleaning.clean_customers(f.customers).cleaned
    prod = cleaning.clean_products(f.products).cleaned
    sales = cleaning.clean_sales(f.sales, cust, prod).cleaned
    store = TableStore(spark, scratch_dir(spark, "bridge-test"))
    star = warehouse.load_star(store, warehouse.staging_from_cleaned(cust, prod, sales, "2025-01-01"), reset=True)
    star_revenue = star["fact_sales"].agg(F.sum("amount")).first()[0]
    ops_revenue = jobs.etl_store(spark, small).read("orders").agg(F.sum("total_amount")).first()[0]
    assert star_revenue == ops_revenue
    assert star["fact_sales"].count() == jobs.etl_store(spark, small).read("orders").count()
    counts = {r.table_name: r.row_count for r in jobs.warehouse_from_feeds(spark, small).collect()}
    assert counts["fact_sales"] == sales.count()


def test_results_do_not_depend_on_partition_count(spark, small):
    from kirana.plans.etl import run_etl

    f = jobs.feeds(spark, small)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            store = TableStore(spark, scratch_dir(spark, f"parts-{parts}"))
            run_etl(spark, f, store)
            results.append({t: sorted(map(tuple, store.read(t).collect()))
                            for t in ("customers", "products", "orders", "order_items", "sales_rejects")})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_store_ensure_and_reset(spark):
    from kirana.sources.schemas import OPERATIONAL

    store = TableStore(spark, scratch_dir(spark, "ensure-test"))
    tables = store.ensure(OPERATIONAL)
    assert {t: df.count() for t, df in tables.items()} == {t: 0 for t in OPERATIONAL}
    assert store.read("orders").schema.names == OPERATIONAL["orders"].names
    store.write_all(replace={}, append={"orders": spark.createDataFrame(
        [(1, 1, None, None, "Pending", "T1")], OPERATIONAL["orders"].simpleString().replace("not null", ""))})
    again = store.ensure(OPERATIONAL)
    assert again["orders"].count() == 1
    store.reset(["orders", "order_items"])
    assert set(store.current()) == {"customers", "products"}
    reopened = TableStore(spark, store.root)
    assert set(reopened.current()) == {"customers", "products"}
