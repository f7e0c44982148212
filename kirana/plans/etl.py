"""Loading the cleaned feeds into the operational (normalized) tables.

Stored tables:

* ``customers``   customer_id (generated), first_name, last_name, email, phone,
  city, registration_date - one row per email;
* ``products``    product_id (generated), product_name, category, price,
  stock_quantity - one row per (product_name, category);
* ``orders``      order_id (generated), customer_id, order_date, total_amount,
  status, and the source transaction_id, which makes reloads idempotent;
* ``order_items`` order_item_id (generated), order_id, product_id, quantity,
  unit_price, subtotal;
* ``quality_report`` the data quality counters of the run;
* ``sales_rejects`` every sales line of the run that was not loaded, with its reason.

Generated keys are dense integers.  A first load numbers rows in the source
order of the row that was kept; later loads continue after the current
maximum and never change an existing key.  All tables of one run are
published together, so a failed or stopped run leaves the previous state.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.columns import landing_date, truncate_to_long
from kirana.operators.dedupe import first_per_key
from kirana.operators.keys import assign_dense_keys, next_key
from kirana.operators.upsert import upsert
from kirana.plans.cleaning import (
    CustomerCleaning,
    ProductCleaning,
    SalesCleaning,
    clean_customers,
    clean_products,
    clean_sales_from_positions,
    quality_counters,
    quality_report_frame,
    sales_positions,
    split_orders,
    subtotal,
)
from kirana.session import materialize
from kirana.sources.feeds import (
    CUSTOMER_COLUMNS,
    MISSING_VALUES,
    ORDER,
    PRODUCT_COLUMNS,
    SALES_COLUMNS,
    csv_records,
    open_csv,
    read_feed,
)
from kirana.sources.schemas import OPERATIONAL
from kirana.sources.store import TableStore

CUSTOMER_TABLE = ("customer_id", "first_name", "last_name", "email", "phone", "city", "registration_date")
PRODUCT_TABLE = ("product_id", "product_name", "category", "price", "stock_quantity")
ORDER_TABLE = ("order_id", "customer_id", "order_date", "total_amount", "status", "transaction_id")
ITEM_TABLE = ("order_item_id", "order_id", "product_id", "quantity", "unit_price", "subtotal")
ORDER_OUTPUT = ("order_id", "customer_id", "order_date", "total_amount", "status")


@dataclass
class Feeds:
    customers: DataFrame
    products: DataFrame
    sales: DataFrame


def read_feeds(spark: SparkSession, customer_path: str, product_path: str, sales_path: str) -> Feeds:
    """Read all three feeds up front, so a missing one fails before any work."""
    return Feeds(
        read_feed(spark, customer_path, CUSTOMER_COLUMNS),
        read_feed(spark, product_path, PRODUCT_COLUMNS),
        read_feed(spark, sales_path, SALES_COLUMNS),
    )


def read_csv_feeds(
    spark: SparkSession, customer_dir: str, product_dir: str, sales_dir: str, na_values: Sequence[str] = MISSING_VALUES
) -> Feeds:
    """Read three folders of raw CSV landing files, every column as text.

    All folders are opened first, so a missing feed fails before any work.
    """
    lines = [open_csv(spark, path) for path in (customer_dir, product_dir, sales_dir)]
    return Feeds(*(
        csv_records(text, columns, na_values)
        for text, columns in zip(lines, (CUSTOMER_COLUMNS, PRODUCT_COLUMNS, SALES_COLUMNS), strict=True)
    ))


def feed_records(feeds: Feeds) -> DataFrame:
    """Every record of the feeds as (feed, file_name, record_no, fields); 1 follows the header."""
    tables = (
        ("customer_feed", feeds.customers, CUSTOMER_COLUMNS), ("product_feed", feeds.products, PRODUCT_COLUMNS),
        ("sales_feed", feeds.sales, SALES_COLUMNS),
    )
    records = [
        df.select(F.lit(name).alias("feed"), "file_name", (F.col("line_no") - 1).alias("record_no"), F.array(*columns).alias("fields"))
        for name, df, columns in tables
    ]
    return records[0].unionByName(records[1]).unionByName(records[2])


def batch_split(feed: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Rows landed on or before ``cutoff`` (a date) and the rows after it."""
    day = landing_date("file_name")
    limit = F.lit(cutoff).cast("date")
    return feed.where(day <= limit), feed.where(~(day <= limit) | day.isNull())


# ------------------------------------------------------------ master loads
def load_customers(current: DataFrame | None, cleaned: CustomerCleaning) -> DataFrame:
    """New snapshot of ``customers`` after loading a cleaned batch.

    Upsert on email: a known email keeps its key and names and takes the
    batch's phone, city and registration_date (null included).
    """
    batch = cleaned.cleaned.select(*CUSTOMER_TABLE[1:], *ORDER)
    if current is None:
        return assign_dense_keys(batch, list(ORDER), "customer_id").select(*CUSTOMER_TABLE)
    return upsert(
        current.select(*CUSTOMER_TABLE), batch, ["email"],
        ["phone", "city", "registration_date"], "customer_id", list(ORDER),
    )


def load_products(current: DataFrame | None, cleaned: ProductCleaning) -> DataFrame:
    """New snapshot of ``products``: upsert on (product_name, category)."""
    batch = cleaned.cleaned.select(*PRODUCT_TABLE[1:], *ORDER)
    if current is None:
        return assign_dense_keys(batch, list(ORDER), "product_id").select(*PRODUCT_TABLE)
    return upsert(
        current.select(*PRODUCT_TABLE), batch, ["product_name", "category"],
        ["price", "stock_quantity"], "product_id", list(ORDER),
    )


# ------------------------------------------------------- cleaned results
def write_clean_sales(store: TableStore, sales: SalesCleaning) -> DataFrame:
    """Publish the kept lines and the rejected ones with their reasons together; returns the kept ones."""
    first = sales.first_rows.persist()  # both tables are made from it
    store.write_all(replace={"clean_sales": sales.result, "sales_rejects": sales.rejects})
    first.unpersist()
    return store.read("clean_sales")


def write_split_orders(store: TableStore, sales: SalesCleaning) -> DataFrame:
    """Publish the orders of cleaned sales with their items, by source codes; returns the orders."""
    orders, items = split_orders(sales.cleaned.persist())
    store.write_all(replace={"orders": orders, "order_items": items})
    sales.cleaned.unpersist()
    return store.read("orders")


# ------------------------------------------------------ orders and items
def customer_crosswalk(cleaned: CustomerCleaning, stored: DataFrame) -> DataFrame:
    """Every source ``customer_id`` with its stored ``customer_key``, written out.

    A code maps to the email of its first cleaned row, and the email to the
    stored key, which is null if the email is not stored.  Being written out,
    the table lets Spark split the sales of a hot customer.
    """
    coded = cleaned.cleaned.select("customer_id", "email", *ORDER).where(F.col("customer_id").isNotNull())
    first = first_per_key(coded, ["customer_id"], list(ORDER))
    keys = stored.select("email", F.col("customer_id").alias("customer_key"))
    return materialize(first.join(keys, "email", "left").select("customer_id", "customer_key"))


def product_crosswalk(cleaned: ProductCleaning, stored: DataFrame) -> DataFrame:
    """Every source ``product_id`` with its stored ``product_key``, via the code's last cleaned row; written out."""
    last = (
        cleaned.cleaned.where(F.col("product_id").isNotNull()).groupBy("product_id")
        .agg(F.max_by(F.struct("product_name", "category"), F.struct(*ORDER)).alias("_p"))
        .select("product_id", "_p.product_name", "_p.category")
    )
    s = stored.select("product_name", "category", F.col("product_id").alias("product_key"))
    cond = last["product_name"].eqNullSafe(s["product_name"]) & last["category"].eqNullSafe(s["category"])
    return materialize(last.join(s, cond, "left").select("product_id", "product_key"))


def load_orders_items(
    sales: SalesCleaning, stored_orders: DataFrame | None = None, stored_items: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """New order and item rows (to append) with generated keys.

    The first rows of ``sales`` carry the ``customer_key`` and ``product_key``
    of their codes.  They hold one line per transaction, so an order and its
    item stay one row until both are numbered, and no join brings them together.

    Orders are numbered in ascending transaction_id order, items in source
    order.  Orders whose customer does not resolve are skipped, as are items
    whose order or product does not resolve.  Transactions already present
    in ``stored_orders`` are not loaded again.
    """
    lines = sales.first_rows.where(F.col("reason").isNull() & F.col("customer_key").isNotNull()).select(
        "transaction_id", "customer_key", "product_key", "sale_date", "status",
        truncate_to_long("quantity").alias("quantity"), "unit_price", subtotal().alias("subtotal"), *ORDER,
    )
    if stored_orders is not None:
        lines = lines.join(stored_orders.select("transaction_id"), "transaction_id", "left_anti")
    start = next_key(stored_orders, "order_id") if stored_orders is not None else 1
    numbered = assign_dense_keys(lines, ["transaction_id"], "order_id", start=start)
    new_orders = numbered.select(
        "order_id",
        F.col("customer_key").alias("customer_id"),
        F.col("sale_date").alias("order_date"),
        F.col("subtotal").alias("total_amount"),
        F.coalesce("status", F.lit("Pending")).alias("status"),
        "transaction_id",
    )
    item_start = next_key(stored_items, "order_item_id") if stored_items is not None else 1
    placed = numbered.where(F.col("product_key").isNotNull()).select(
        "order_id", F.col("product_key").alias("product_id"), "quantity", "unit_price", "subtotal", *ORDER
    )
    new_items = assign_dense_keys(placed, list(ORDER), "order_item_id", start=item_start).select(*ITEM_TABLE)
    return new_orders, new_items


def load_multi_line_orders(
    customers: CustomerCleaning, products: ProductCleaning, sales: SalesCleaning,
    stored_customers: DataFrame, stored_products: DataFrame, store: TableStore,
) -> DataFrame:
    """Write orders that hold several products to ``store``; returns one row per order.

    ``sales`` keeps one line per transaction and product.  Lines of a
    transaction that differ in customer, date or status form separate orders.
    The stored tables have the same columns as those of :func:`load_orders_items`;
    the result has the source codes, the number of items and the total.
    """
    names = "transaction_id", "customer_id", "order_date", "status"
    # The orders and the items are both made from the cleaned lines.
    cleaned = sales.cleaned.persist()
    lines = cleaned.withColumnRenamed("transaction_date", "order_date")
    orders = lines.groupBy(*names).agg(
        F.count(F.lit(1)).alias("items"), F.sum("subtotal").cast("decimal(18,2)").alias("total_amount")
    )
    customer_keys = customer_crosswalk(customers, stored_customers).where(F.col("customer_key").isNotNull())
    numbered = materialize(assign_dense_keys(orders.join(customer_keys, "customer_id"), list(names), "order_id"))
    product_keys = product_crosswalk(products, stored_products).where(F.col("product_key").isNotNull())
    owner = numbered.select("order_id", "transaction_id", "customer_id", "order_date", F.col("status").alias("_status"))
    placed = (
        lines.join(owner, ["transaction_id", "customer_id", "order_date"]).where(F.col("status").eqNullSafe(F.col("_status")))
        .join(product_keys, "product_id")
    )
    items = assign_dense_keys(placed, [*ORDER, "product_id"], "order_item_id").select(
        "order_item_id", "order_id", F.col("product_key").alias("product_id"),
        truncate_to_long("quantity").alias("quantity"), "unit_price", "subtotal",
    )
    stored = numbered.select(
        "order_id", F.col("customer_key").alias("customer_id"), "order_date", "total_amount",
        F.coalesce("status", F.lit("Pending")).alias("status"), "transaction_id",
    )
    store.write_all(replace={"orders": stored, "order_items": items})
    cleaned.unpersist()
    return numbered.select(*names, "items", "total_amount")


# --------------------------------------------------------------- whole run
@dataclass
class EtlRun:
    customers: CustomerCleaning
    products: ProductCleaning
    sales: SalesCleaning
    counters: list


def run_etl(
    spark: SparkSession,
    feeds: Feeds,
    store: TableStore,
    generated_at=None,
    domain: str | None = None,
) -> DataFrame:
    """Clean the three feeds, load the operational tables and the report.

    Loads into whatever the store holds (empty on a first run); a rerun on the
    same feeds adds nothing and changes no key.  Returns the stored orders.
    """
    cust = clean_customers(feeds.customers, **({"domain": domain} if domain else {}))
    prod = clean_products(feeds.products)
    cust.cleaned = cust.cleaned.persist()
    prod.cleaned = prod.cleaned.persist()
    # An absent table counts as empty; an upsert into an empty table is a first
    # load (keys from 1 in source order).  Nothing is published before the end.
    published = store.current()
    tables = {
        name: store.read(name) if name in published else spark.createDataFrame([], schema)
        for name, schema in OPERATIONAL.items()
    }
    cur_c, cur_p = tables["customers"], tables["products"]
    cur_o, cur_i = (tables[t] if t in published else None for t in ("orders", "order_items"))

    new_c = load_customers(cur_c, cust)
    new_p = load_products(cur_p, prod)
    new_c = new_c.persist()
    new_p = new_p.persist()
    # The joins that validate the codes of the sales also bring their stored keys.
    positions = sales_positions(feeds.sales).persist()
    sales = clean_sales_from_positions(positions, customer_crosswalk(cust, new_c), product_crosswalk(prod, new_p))
    sales.first_rows = sales.first_rows.persist()
    sales.cleaned = sales.first_rows.where(F.col("reason").isNull()).transform(_clean_rows)
    new_o, new_i = load_orders_items(sales, cur_o, cur_i)
    orders_all, items_all = split_orders(sales.cleaned)
    counters = quality_counters(
        feeds.customers, cust, feeds.products, prod, feeds.sales, sales, orders_all, items_all
    )
    report = quality_report_frame(spark, counters, generated_at)
    store.write_all(
        replace={"customers": new_c, "products": new_p, "quality_report": report, "sales_rejects": sales.rejects},
        append={"orders": new_o, "order_items": new_i},
    )
    for df in (cust.cleaned, prod.cleaned, sales.positions, sales.first_rows, new_c, new_p):
        df.unpersist()
    return store.read("orders").select(*ORDER_OUTPUT)


def _clean_rows(first_valid: DataFrame) -> DataFrame:
    return first_valid.select(
        "transaction_id", "customer_id", "product_id", "quantity", "unit_price",
        F.col("sale_date").alias("transaction_date"), "status",
        subtotal().alias("subtotal"),
        *ORDER,
    )


def read_operational(store: TableStore) -> dict[str, DataFrame]:
    """The four operational tables of a store."""
    return {t: store.read(t) for t in ("customers", "products", "orders", "order_items")}
