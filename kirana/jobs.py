"""Named jobs over a data folder, one function per job.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds the landed
tables as Parquet (``customer_feed.parquet``, ``sales_clean.parquet``, ...),
and returns a DataFrame.  Jobs that report on loaded tables first run the
load they depend on: the end-to-end ETL for the operational reports, the star
refresh for the warehouse reports.  Within one Spark application each load
runs once per data folder and later reports reuse its published tables, as a
data team would run one load and many reports.

Loads write to a fresh store under the session's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from kirana.plans import analytics, catalog, cleaning, etl, period_loads, profiling, reports, warehouse
from kirana.session import scratch_dir
from kirana.sources.feeds import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, SALES_COLUMNS
from kirana.sources.store import TableStore

_LOCK = threading.Lock()
_LOADED: dict[tuple[str, str, str], TableStore] = {}


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def feeds(spark: SparkSession, data_dir: str) -> etl.Feeds:
    """The three landed feeds of a data folder (fails at once if one is missing)."""
    return etl.read_feeds(
        spark, _path(data_dir, "customer_feed"), _path(data_dir, "product_feed"), _path(data_dir, "sales_feed")
    )


def staging(spark: SparkSession, data_dir: str) -> warehouse.Staging:
    """The three staging extracts of a data folder."""
    return warehouse.read_staging(
        spark, _path(data_dir, "customers_clean"), _path(data_dir, "products_clean"), _path(data_dir, "sales_clean")
    )


def _once(spark: SparkSession, data_dir: str, kind: str, build) -> TableStore:
    key = (spark.sparkContext.applicationId, data_dir, kind)
    with _LOCK:
        store = _LOADED.get(key)
        if store is None:
            store = TableStore(spark, scratch_dir(spark, kind))
            build(store)
            _LOADED[key] = store
        return store


def etl_store(spark: SparkSession, data_dir: str) -> TableStore:
    """The store after one end-to-end ETL run over the folder's feeds."""
    return _once(spark, data_dir, "etl", lambda s: etl.run_etl(spark, feeds(spark, data_dir), s))


def star_store(spark: SparkSession, data_dir: str) -> TableStore:
    """The store after a full star refresh from the folder's staging extracts."""
    return _once(spark, data_dir, "star", lambda s: warehouse.load_star(s, staging(spark, data_dir), reset=True))


def _star(spark, data_dir):
    s = star_store(spark, data_dir)
    return {t: s.read(t) for t in warehouse.STAR_TABLES}


def _ops(spark, data_dir):
    return etl.read_operational(etl_store(spark, data_dir))


# ------------------------------------------------------------- cleaning
def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer feed cleaned: trimmed, standard phones and dates, placeholder emails, one row per email."""
    return cleaning.clean_customers(feeds(spark, data_dir).customers).result


def customer_latest_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned customers with contact details from each email's latest feed line."""
    return cleaning.latest_customer_attributes(cleaning.clean_customers(feeds(spark, data_dir).customers))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product feed cleaned: canonical categories, parsed numbers, median-imputed prices, one row per name and category."""
    return cleaning.clean_products(feeds(spark, data_dir).products).result


def _cleaned(spark, data_dir):
    f = feeds(spark, data_dir)
    cust, prod = cleaning.clean_customers(f.customers), cleaning.clean_products(f.products)
    return cust, prod, cleaning.clean_sales(f.sales, cust.cleaned, prod.cleaned)


def _sales(spark, data_dir) -> cleaning.SalesCleaning:
    return _cleaned(spark, data_dir)[2]


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines kept after dedupe and validation, with subtotals; the rejected ones are stored beside them."""
    return etl.write_clean_sales(TableStore(spark, scratch_dir(spark, "clean-sales")), _sales(spark, data_dir))


def sales_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales line that cleaning drops, with the first reason that applies."""
    return _sales(spark, data_dir).rejects


def recovered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rejected for an unknown code that leads to a padded or removed duplicate master row."""
    return cleaning.recover_sales(*_cleaned(spark, data_dir))


def price_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid amounts against list prices in force, per month and category."""
    _, products, sales = _cleaned(spark, data_dir)
    return reports.price_realization(sales.cleaned, products.cleaned, profiling.product_price_changes(feeds(spark, data_dir).products))


def stock_cover(spark: SparkSession, data_dir: str, as_of: str = "2024-12-31", days: int = 90) -> DataFrame:
    """Stock left of each product's last count after later sales, and for how many days it lasts."""
    return reports.stock_cover(feeds(spark, data_dir).products, _sales(spark, data_dir).cleaned, as_of, days)


def split_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales split into orders with their total amount; the items are stored beside them."""
    return etl.write_split_orders(TableStore(spark, scratch_dir(spark, "split-orders")), _sales(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data quality counters of the end-to-end load."""
    return etl_store(spark, data_dir).read("quality_report")


# ---------------------------------------------------------------- loads
def _two_batches(feed, cutoff):
    return etl.batch_split(feed, cutoff)


def load_customers(spark: SparkSession, data_dir: str, cutoff: str = "2023-12-31") -> DataFrame:
    """Load customers landed up to ``cutoff``, then upsert the later batch."""
    first, second = _two_batches(feeds(spark, data_dir).customers, cutoff)
    table = etl.load_customers(None, cleaning.clean_customers(first))
    store = TableStore(spark, scratch_dir(spark, "customers"))
    store.write_all(replace={"customers": table})
    updated = etl.load_customers(store.read("customers"), cleaning.clean_customers(second))
    store.write_all(replace={"customers": updated})
    return store.read("customers")


def load_products(spark: SparkSession, data_dir: str, cutoff: str = "2022-12-31") -> DataFrame:
    """Load products landed up to ``cutoff``, then upsert the later batch."""
    first, second = _two_batches(feeds(spark, data_dir).products, cutoff)
    table = etl.load_products(None, cleaning.clean_products(first))
    store = TableStore(spark, scratch_dir(spark, "products"))
    store.write_all(replace={"products": table})
    updated = etl.load_products(store.read("products"), cleaning.clean_products(second))
    store.write_all(replace={"products": updated})
    return store.read("products")


def load_orders_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order items as loaded by the end-to-end run, keyed to stored orders and products."""
    return etl_store(spark, data_dir).read("order_items")


def load_multi_line_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with all products of their transaction, loaded with generated keys; one row per order."""
    stored = etl_store(spark, data_dir)
    store = TableStore(spark, scratch_dir(spark, "multi-line-orders"))
    f = feeds(spark, data_dir)
    cust, prod = cleaning.clean_customers(f.customers), cleaning.clean_products(f.products)
    masters = cust.cleaned.persist(), prod.cleaned.persist()  # used to validate the sales and to find their keys
    sales = cleaning.clean_sales(f.sales, *masters, keys=("transaction_id", "product_id"))
    orders = etl.load_multi_line_orders(cust, prod, sales, stored.read("customers"), stored.read("products"), store)
    for df in masters:
        df.unpersist()
    return orders


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end load into a fresh store; returns the stored orders."""
    store = TableStore(spark, scratch_dir(spark, "etl-run"))
    return etl.run_etl(spark, feeds(spark, data_dir), store)


def etl_rerun_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end-to-end load run twice on the same feeds; the second run adds nothing."""
    store = TableStore(spark, scratch_dir(spark, "etl-rerun"))
    f = feeds(spark, data_dir)
    etl.run_etl(spark, f, store)
    return etl.run_etl(spark, f, store)


def etl_daily_batches_by_period(spark: SparkSession, data_dir: str, period: str = "month") -> DataFrame:
    """The feeds loaded one landing month (or week) at a time; returns what each period added."""
    store = TableStore(spark, scratch_dir(spark, "etl-by-period"))
    return period_loads.load_by_period(spark, feeds(spark, data_dir), store, period)


# ----------------------------------------------------- feed mappings
def standard_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw phone text with its standard form."""
    return profiling.standard_phones(feeds(spark, data_dir).customers)


def standard_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw date text of the customer and sales feeds with its date."""
    f = feeds(spark, data_dir)
    return profiling.standard_dates(f.customers, f.sales)


def canonical_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw category text with its canonical label."""
    return profiling.canonical_categories(feeds(spark, data_dir).products)


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw numeric text of the product and sales feeds with its number."""
    f = feeds(spark, data_dir)
    return profiling.parse_amounts(f.products, f.sales)


def category_median_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median list price per canonical category and overall, as used for imputation."""
    return profiling.category_median_prices(feeds(spark, data_dir).products)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical raw sales lines that occur more than once."""
    return profiling.exact_duplicates(feeds(spark, data_dir).sales)


def shared_email_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails carried by more than one customer id."""
    return profiling.shared_email_customers(feeds(spark, data_dir).customers)


def _feed_tables(spark, data_dir):
    f = feeds(spark, data_dir)
    return {
        "customer_feed": (f.customers, CUSTOMER_COLUMNS),
        "product_feed": (f.products, PRODUCT_COLUMNS),
        "sales_feed": (f.sales, SALES_COLUMNS),
    }


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nulls, blanks, distinct values and longest value of every raw feed column."""
    return profiling.column_profile(_feed_tables(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and nulls with sketch-based distinct estimates for every raw feed column."""
    return profiling.approx_column_profile(_feed_tables(spark, data_dir))


def file_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, re-landed lines and bad values per sales landing file."""
    return profiling.file_quality_profile(feeds(spark, data_dir).sales)


def late_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per landing day and how many arrived late for their sale date."""
    return profiling.late_sales_report(feeds(spark, data_dir).sales)


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each list price change of a product across the product feed files."""
    return profiling.product_price_changes(feeds(spark, data_dir).products)


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least one percent of the sales lines, found with a frequent-items sketch."""
    return profiling.approx_heavy_products(feeds(spark, data_dir).sales)


def sample_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A small uniform random sample of lines from every sales landing file."""
    return profiling.sample_sales_audit(feeds(spark, data_dir).sales)


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations of the loaded operational tables."""
    return profiling.constraint_audit(_ops(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids grouped into clusters that share an email or a phone."""
    return analytics.customer_identity_clusters(feeds(spark, data_dir).customers)


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted canonical category for every cleaned product, learnt from product names."""
    return analytics.category_classifier(cleaning.clean_products(feeds(spark, data_dir).products).result)


# ------------------------------------------------- operational reports
def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat customers above a spend threshold, with order count and total spent."""
    t = _ops(spark, data_dir)
    return reports.purchase_history(t["customers"], t["orders"], t["order_items"])


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold, units and revenue per category above a revenue threshold."""
    t = _ops(spark, data_dir)
    return reports.category_sales(t["products"], t["order_items"])


def monthly_trend(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Orders and revenue per month of one year with a running total."""
    t = _ops(spark, data_dir)
    return reports.monthly_trend(t["orders"], t["order_items"], year)


def city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and buying customers per customer city."""
    t = _ops(spark, data_dir)
    return reports.city_revenue(t["customers"], t["orders"], t["order_items"])


def status_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and order value per month and status."""
    return reports.status_mix_monthly(_ops(spark, data_dir)["orders"])


# ------------------------------------------------------------ warehouse
def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension built from the staged customers."""
    return warehouse.build_dim_customer(staging(spark, data_dir).customers)


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension with price, currency and active defaults."""
    return warehouse.build_dim_product(staging(spark, data_dir).products)


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date dimension over the days on which sales happened."""
    return warehouse.build_dim_date(staging(spark, data_dir).sales)


def build_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact: latest version per sale, quarantined rows left out."""
    return warehouse.build_fact_sales(staging(spark, data_dir).sales)


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full reset and reload of the star schema; returns row counts per table."""
    store = TableStore(spark, scratch_dir(spark, "star-refresh"))
    return warehouse.warehouse_refresh(store, staging(spark, data_dir))


def warehouse_incremental(spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """Star loaded from early extracts, then upserted with later ones; returns the customer dimension."""
    store = TableStore(spark, scratch_dir(spark, "star-incremental"))
    return warehouse.warehouse_incremental(store, staging(spark, data_dir), cutoff)["dim_customer"]


def warehouse_changes(spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """What the later extracts insert, update and remove in the star schema."""
    return warehouse.warehouse_changes(staging(spark, data_dir), cutoff)


def declared_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star created from its declared columns and loaded; one row per column with how far it is filled."""
    return warehouse.declared_star_tables(TableStore(spark, scratch_dir(spark, "declared-star")), staging(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past version of the staged customers with its period of validity, written as a table."""
    store = TableStore(spark, scratch_dir(spark, "history"))
    store.write_all(replace={"customer_history": warehouse.customer_history(staging(spark, data_dir).customers)})
    return store.read("customer_history")


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each month as first reported and as known now."""
    return warehouse.revenue_restatements(staging(spark, data_dir).sales)


def quarantined_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales held back from the fact because their latest version lacks a key field."""
    return warehouse.quarantined_sales(staging(spark, data_dir).sales)


def warehouse_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star schema fed from the cleaned feeds instead of staging extracts; row counts per table."""
    f = feeds(spark, data_dir)
    cust = cleaning.clean_customers(f.customers).cleaned.persist()
    prod = cleaning.clean_products(f.products).cleaned.persist()
    sales = cleaning.clean_sales(f.sales, cust, prod).cleaned.persist()  # gives the dates and the facts
    stage = warehouse.staging_from_cleaned(cust, prod, sales)
    store = TableStore(spark, scratch_dir(spark, "star-from-feeds"))
    counts = warehouse.warehouse_refresh(store, stage)
    for df in (cust, prod, sales):
        df.unpersist()
    return counts


def staging_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations of the staging extracts, checked before loading."""
    return warehouse.staging_constraint_audit(spark, staging(spark, data_dir))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts whose customer or product has no dimension row."""
    t = _star(spark, data_dir)
    return warehouse.orphan_facts(t["fact_sales"], t["dim_customer"], t["dim_product"])


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline revenue, sales, customers and products of the fact."""
    return reports.sales_kpis(_star(spark, data_dir)["fact_sales"])


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers with the largest spend, named from the dimension."""
    t = _star(spark, data_dir)
    return reports.top_customers(t["fact_sales"], t["dim_customer"])


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, quantity and products per dimension category."""
    t = _star(spark, data_dir)
    return reports.category_revenue(t["fact_sales"], t["dim_product"])


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly revenue change per category by new and lost products, volume and price."""
    t = _star(spark, data_dir)
    return reports.revenue_change_drivers(t["fact_sales"], t["dim_product"])


def ytd_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with a year-to-date running total."""
    t = _star(spark, data_dir)
    return reports.ytd_revenue(t["fact_sales"], t["dim_date"])


def price_band_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and products per list-price band."""
    t = _star(spark, data_dir)
    return reports.price_band_revenue(t["fact_sales"], t["dim_product"])


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, revenue and quantity per sale date."""
    return reports.daily_revenue(_star(spark, data_dir)["fact_sales"])


def rolling_revenue_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue and trailing seven-day revenue for every day of the sales period."""
    return reports.rolling_revenue(_star(spark, data_dir)["fact_sales"], 7)


def quarterly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, quantity and sales per year, quarter and category."""
    t = _star(spark, data_dir)
    return reports.quarterly_category_revenue(t["fact_sales"], t["dim_date"], t["dim_product"])


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-selling products by revenue within each category."""
    t = _star(spark, data_dir)
    return reports.top_products_per_category(t["fact_sales"], t["dim_product"])


def rfm_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return reports.rfm_measures(_star(spark, data_dir)["fact_sales"])


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly activity of customers grouped by their first purchase month."""
    return reports.cohort_retention(_star(spark, data_dir)["fact_sales"])


def co_purchased_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs bought by many of the same customers."""
    return analytics.co_purchased_pairs(_star(spark, data_dir)["fact_sales"])


def customer_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means segments of customers by recency, frequency and monetary value."""
    return analytics.customer_segments(_star(spark, data_dir)["fact_sales"])


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue history with a trend and seasonality forecast."""
    return analytics.monthly_revenue_forecast(_star(spark, data_dir)["fact_sales"])


def approx_distinct_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based count of distinct buying customers per month."""
    return reports.approx_distinct_customers_monthly(_star(spark, data_dir)["fact_sales"])


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate sale amount quantiles per category."""
    t = _star(spark, data_dir)
    return reports.approx_amount_quantiles(t["fact_sales"], t["dim_product"])


# -------------------------------------------------------------- catalog
def _landed_catalog(spark, data_dir):
    return catalog.read_landed_catalog(spark, _path(data_dir, "catalog_docs"))


def import_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog documents imported with a declared schema and typed review dates."""
    store = TableStore(spark, scratch_dir(spark, "catalog"))
    store.write_all(replace={"catalog": catalog.import_catalog(_landed_catalog(spark, data_dir))})
    return store.read("catalog")


def find_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog products of a category priced below a cap."""
    return catalog.find_products(_landed_catalog(spark, data_dir))


def unnest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalog review with its product."""
    return catalog.unnest_reviews(_landed_catalog(spark, data_dir))


def top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose mean review rating reaches a threshold."""
    return catalog.top_rated_products(_landed_catalog(spark, data_dir))


def append_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with the review feed appended to each product's document."""
    docs = catalog.import_catalog(_landed_catalog(spark, data_dir))
    reviews = spark.read.parquet(_path(data_dir, "review_feed"))
    store = TableStore(spark, scratch_dir(spark, "catalog"))
    store.write_all(replace={"catalog": catalog.append_reviews(docs, reviews)})
    return store.read("catalog")


def category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean catalog price and document count per category."""
    return catalog.category_prices(_landed_catalog(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review counts per category and rating."""
    return catalog.rating_histogram(_landed_catalog(spark, data_dir))


def spec_key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specification keys per category with document and distinct value counts."""
    return catalog.spec_key_usage(_landed_catalog(spark, data_dir))


def review_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly review counts and mean rating per product."""
    return catalog.review_monthly_stats(catalog.import_catalog(_landed_catalog(spark, data_dir)))
