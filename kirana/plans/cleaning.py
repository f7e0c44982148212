"""Cleaning jobs for the customer, product and sales feeds.

Step order is part of the semantics and follows the feed rules:

* customers: trim, standardize phone and date, drop exact duplicates, fill
  missing emails with a placeholder, trim email, keep the first row per email;
* products: trim name, canonical category, parse price and stock, impute a
  missing price with its category's median (taken over all feed rows, before
  any dedupe), default stock to 0, keep the first row per (name, category);
* sales: trim ids and status, parse numbers, drop exact duplicates, keep the
  first row per transaction, parse the date, validate against the cleaned
  masters, compute the subtotal; every dropped line is reported with a reason.

Source order is ``(file_name, line_no)``.  The cleaned frames keep those two
columns of the row they were taken from, because the loads number new keys in
source order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.functions.columns import (
    canonical_category,
    is_blank,
    line_amount,
    plain_decimal,
    standard_date,
    standard_phone,
    trim_ws,
    truncate_to_long,
)
from kirana.operators.dedupe import drop_exact_duplicates, first_per_key
from kirana.operators.fill import impute_median
from kirana.operators.keys import rows_before_in_files
from kirana.session import materialize
from kirana.sources.feeds import CUSTOMER_COLUMNS, ORDER, SALES_COLUMNS

PLACEHOLDER_DOMAIN = "store.example"

CLEAN_CUSTOMER_COLUMNS = ("customer_id", "first_name", "last_name", "email", "phone", "city", "registration_date")
CLEAN_PRODUCT_COLUMNS = ("product_id", "product_name", "category", "price", "stock_quantity")
CLEAN_SALES_COLUMNS = (
    "transaction_id", "customer_id", "product_id", "quantity", "unit_price",
    "transaction_date", "status", "subtotal",
)
REJECT_REASONS = (
    "duplicate", "missing_transaction_id", "unknown_customer", "unknown_product",
    "bad_date", "bad_quantity", "bad_price",
)


# ---------------------------------------------------------------- customers
@dataclass
class CustomerCleaning:
    standardized: DataFrame  # every feed row after trim and standardization
    deduped: DataFrame       # after the exact dedupe (first position kept)
    filled: DataFrame        # deduped rows with placeholder emails, trimmed email
    cleaned: DataFrame       # one row per email, with file_name and line_no

    @property
    def result(self) -> DataFrame:
        return self.cleaned.select(*CLEAN_CUSTOMER_COLUMNS)


def clean_customers(
    feed: DataFrame, domain: str = PLACEHOLDER_DOMAIN, within: Sequence[str] = (), whole: DataFrame | None = None
) -> CustomerCleaning:
    """Clean a customer feed; see the module doc for the step order.

    With ``within``, rows that differ in those columns are separate batches:
    each is cleaned on its own.  Row numbers in placeholder emails count the
    rows of ``whole``, by default ``feed``.
    """
    std = feed.select(
        *within,
        "customer_id",
        trim_ws("first_name").alias("first_name"),
        trim_ws("last_name").alias("last_name"),
        "email",
        standard_phone(trim_ws("phone")).alias("phone"),
        trim_ws("city").alias("city"),
        standard_date("registration_date").alias("registration_date"),
        *ORDER,
    )
    deduped = drop_exact_duplicates(std, [*within, *CUSTOMER_COLUMNS], ORDER, last="last_position")
    # A placeholder for a row with neither email nor id uses the number of
    # feed rows (copies included) before it in source order.
    targets = deduped.where(is_blank("email") & is_blank("customer_id")).select(*ORDER)
    before = rows_before_in_files(feed if whole is None else whole, targets, name="_before")
    with_pos = deduped.join(before, list(ORDER), "left")
    placeholder = F.when(
        ~is_blank("customer_id"),
        F.concat(F.lit("unknown+"), trim_ws("customer_id"), F.lit("@" + domain)),
    ).otherwise(F.concat(F.lit("unknown+row"), F.col("_before").cast("string"), F.lit("@" + domain)))
    filled = with_pos.withColumn(
        "email", trim_ws(F.when(is_blank("email"), placeholder).otherwise(F.col("email")))
    ).drop("_before", "copies")
    cleaned = first_per_key(filled.drop("last_position"), [*within, "email"], list(ORDER))
    return CustomerCleaning(std, deduped, filled, cleaned)


def latest_customer_attributes(cleaning: CustomerCleaning) -> DataFrame:
    """One row per email: id and names from its first row, contact details from its latest.

    Later feed lines for a known email are updates, so phone, city and
    registration date come from the email's last row in source order (nulls
    included), while the customer id and names stay those of its first row.
    A copy of an earlier line counts: it sets the details back.
    """
    return cleaning.filled.groupBy("email").agg(
        F.min_by(F.struct("customer_id", "first_name", "last_name"), F.struct(*ORDER)).alias("_first"),
        F.max_by(F.struct("phone", "city", "registration_date"), F.col("last_position")).alias("_last"),
    ).select(
        "_first.customer_id", "_first.first_name", "_first.last_name", "email",
        "_last.phone", "_last.city", "_last.registration_date",
    )


# ----------------------------------------------------------------- products
@dataclass
class ProductCleaning:
    parsed: DataFrame   # every feed row with category, price and stock parsed
    cleaned: DataFrame  # one row per (product_name, category)

    @property
    def result(self) -> DataFrame:
        return self.cleaned.select(*CLEAN_PRODUCT_COLUMNS)


def clean_products(feed: DataFrame, within: Sequence[str] = ()) -> ProductCleaning:
    """Clean a product feed; see the module doc for the step order.

    With ``within``, rows that differ in those columns are separate batches:
    each is cleaned on its own, medians included.
    """
    parsed = feed.select(
        *within,
        "product_id",
        trim_ws("product_name").alias("product_name"),
        canonical_category("category").alias("category"),
        plain_decimal("price").alias("price"),
        plain_decimal("stock_quantity").alias("stock"),
        *ORDER,
    )
    imputed = impute_median(parsed, "price", "category", within=within).select(
        *within,
        "product_id",
        "product_name",
        "category",
        "price",
        F.coalesce(truncate_to_long("stock"), F.lit(0).cast("bigint")).alias("stock_quantity"),
        *ORDER,
    )
    cleaned = first_per_key(imputed, [*within, "product_name", "category"], list(ORDER))
    return ProductCleaning(parsed, cleaned)


# -------------------------------------------------------------------- sales
@dataclass
class SalesCleaning:
    positions: DataFrame  # one row per feed position, with its copy count
    first_rows: DataFrame  # first row per transaction, with its reject reason
    cleaned: DataFrame    # valid rows with subtotal, file_name and line_no
    rejects: DataFrame    # every feed row not kept, with a reason

    @property
    def result(self) -> DataFrame:
        return self.cleaned.select(*CLEAN_SALES_COLUMNS)


def standardize_sales(feed: DataFrame) -> DataFrame:
    """Every sales line with trimmed ids and status and parsed numbers."""
    return feed.select(
        trim_ws("transaction_id").alias("transaction_id"),
        trim_ws("customer_id").alias("customer_id"),
        trim_ws("product_id").alias("product_id"),
        plain_decimal("quantity").alias("quantity"),
        plain_decimal("unit_price").alias("unit_price"),
        "transaction_date",
        trim_ws("status").alias("status"),
        *ORDER,
    )


def subtotal() -> Column:
    """Line amount as stored; null when it does not fit."""
    return line_amount("quantity", "unit_price").try_cast("decimal(18,2)")


def known_ids(master: DataFrame, column: str) -> DataFrame:
    """Distinct ids of a master, written out.

    A join with a table that was just aggregated keeps every sale of a
    wholesale customer in one task; with a plain table Spark splits them.
    """
    return materialize(master.select(column).where(F.col(column).isNotNull()).distinct())


def validate_sales(first_rows: DataFrame, customer_ids: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Add the parsed date and the first reject reason (null when valid).

    Both id tables hold each id once (:func:`known_ids`); their other columns
    are added to the lines.  A line whose amount exceeds the stored range has a
    bad price.
    """
    cust = customer_ids.where(F.col("customer_id").isNotNull()).withColumn("_cust_ok", F.lit(True))
    prod = product_ids.where(F.col("product_id").isNotNull()).withColumn("_prod_ok", F.lit(True))
    v = (
        first_rows.join(cust, "customer_id", "left")
        .join(prod, "product_id", "left")
        .withColumn("sale_date", standard_date("transaction_date"))
    )
    reason = (
        F.when(F.col("transaction_id").isNull(), "missing_transaction_id")
        .when(F.col("_cust_ok").isNull(), "unknown_customer")
        .when(F.col("_prod_ok").isNull(), "unknown_product")
        .when(F.col("sale_date").isNull(), "bad_date")
        .when(F.col("quantity").isNull(), "bad_quantity")
        .when(F.col("unit_price").isNull() | subtotal().isNull(), "bad_price")
    )
    return v.withColumn("reason", reason).drop("_cust_ok", "_prod_ok")


def clean_sales(
    feed: DataFrame, customers: DataFrame, products: DataFrame, keys: Sequence[str] = ("transaction_id",)
) -> SalesCleaning:
    """Clean sales lines against cleaned customers and products.

    ``customers`` and ``products`` are the cleaned masters (their
    ``customer_id`` / ``product_id`` columns are compared exactly).  The first
    line per ``keys`` is kept.
    """
    return clean_sales_from_positions(
        sales_positions(feed), known_ids(customers, "customer_id"), known_ids(products, "product_id"),
        standardize_sales(feed), keys,
    )


def sales_positions(feed: DataFrame) -> DataFrame:
    """Standardized sales lines, one row per feed position with its copy count.

    Re-landed copies share a position; a partial aggregation collapses them
    before the shuffle, however many copies there are.
    """
    std = standardize_sales(feed)
    return std.groupBy(*SALES_COLUMNS, *ORDER).agg(F.count(F.lit(1)).alias("copies"))


def clean_sales_from_positions(
    positions: DataFrame, customer_ids: DataFrame, product_ids: DataFrame, lines: DataFrame | None = None,
    keys: Sequence[str] = ("transaction_id",),
) -> SalesCleaning:
    """:func:`clean_sales` from standardized positions with their copy counts and the ids that exist.

    Useful when the positions are persisted once and shared by the kept rows,
    the rejects and the counters.  Otherwise the first lines are taken from the
    standardized ``lines``, in one aggregation.  Exact copies fall away with
    it, since they repeat all ``keys``.
    """
    first = first_per_key(positions.drop("copies") if lines is None else lines, list(keys), list(ORDER))
    first_rows = validate_sales(first, customer_ids, product_ids)
    cleaned = first_rows.where(F.col("reason").isNull()).select(
        "transaction_id",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        F.col("sale_date").alias("transaction_date"),
        "status",
        subtotal().alias("subtotal"),
        *ORDER,
    )
    verdict = first_rows.select(*ORDER, F.col("reason").alias("_reason"), F.lit(True).alias("_first"))
    tagged = positions.join(verdict, list(ORDER), "left")
    copy_no = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")
    rejects = (
        tagged.select("*", copy_no)
        .withColumn(
            "reason",
            F.when(F.col("_first").isNotNull() & (F.col("_copy") == 1), F.col("_reason")).otherwise("duplicate"),
        )
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "transaction_id", "customer_id", "product_id", "reason")
    )
    return SalesCleaning(positions, first_rows, cleaned, rejects)


def recover_sales(customers: CustomerCleaning, products: ProductCleaning, sales: SalesCleaning) -> DataFrame:
    """Sales rejected for an unknown code whose customer and product can still be found.

    A code that the masters list keeps its usual meaning.  Any other code may
    be padded in the master or belong to a removed duplicate: a customer code
    then leads to the email of its first feed row, a product code to the name
    and category of its last, and so to the row that was kept for them.
    """
    good = sales.first_rows.where(
        F.col("reason").isin("unknown_customer", "unknown_product")
        & F.col("sale_date").isNotNull() & F.col("quantity").isNotNull() & subtotal().isNotNull()
    )
    position = F.struct(*ORDER)

    def codes(rows: DataFrame, code: str, value: Column, pick, rank: int) -> DataFrame:
        found = rows.where(~is_blank(code)).select(F.col(code).alias("code"), value.alias("value"), *ORDER)
        return found.groupBy("code").agg(pick("value", position).alias("value")).withColumn("rank", F.lit(rank))

    def resolved(listed: DataFrame, other: DataFrame, column: str, name: str) -> DataFrame:
        both = listed.unionByName(other).groupBy("code").agg(F.min_by("value", "rank").alias(name))
        return materialize(both.withColumnRenamed("code", column))

    email = F.col("email")
    by_customer = resolved(
        codes(customers.cleaned, "customer_id", email, F.min_by, 0),
        codes(customers.filled.withColumn("customer_id", trim_ws("customer_id")), "customer_id", email, F.min_by, 1),
        "customer_id", "email",
    )
    name = F.struct("product_name", "category")
    by_product = resolved(
        codes(products.cleaned, "product_id", name, F.max_by, 0),
        codes(products.parsed.withColumn("product_id", trim_ws("product_id")), "product_id", name, F.max_by, 1),
        "product_id", "_product",
    )
    return good.join(by_customer, "customer_id").join(by_product, "product_id").select(
        "transaction_id", "email", "_product.product_name", "_product.category", "quantity", "unit_price",
        F.col("sale_date").alias("transaction_date"), subtotal().alias("subtotal"),
    )


# ------------------------------------------------------------------- orders
def split_orders(cleaned_sales: DataFrame, one_line_per_transaction: bool = True) -> tuple[DataFrame, DataFrame]:
    """Orders (one per transaction, customer, date and status) and items.

    Cleaned sales keep one line per transaction, so an order is that line
    with its subtotal as total and no shuffle is needed.  For sales with
    several lines per transaction pass ``one_line_per_transaction=False`` to
    sum the subtotals per order.
    """
    if one_line_per_transaction:
        orders = cleaned_sales.select(
            "transaction_id",
            "customer_id",
            F.col("transaction_date").alias("order_date"),
            "status",
            F.col("subtotal").cast("decimal(18,2)").alias("total_amount"),
        )
    else:
        orders = cleaned_sales.groupBy("transaction_id", "customer_id", "transaction_date", "status").agg(
            F.sum("subtotal").cast("decimal(18,2)").alias("total_amount")
        ).select(
            "transaction_id",
            "customer_id",
            F.col("transaction_date").alias("order_date"),
            "status",
            "total_amount",
        )
    items = cleaned_sales.select(
        "transaction_id", "product_id", "quantity", "unit_price", "subtotal",
        *[c for c in ORDER if c in cleaned_sales.columns],
    )
    return orders, items


# ---------------------------------------------------------- quality counts
def quality_counters(
    customer_feed: DataFrame,
    customers: CustomerCleaning,
    product_feed: DataFrame,
    products: ProductCleaning,
    sales_feed: DataFrame,
    sales: SalesCleaning,
    orders: DataFrame,
    items: DataFrame,
) -> list[tuple[str, str, int, int]]:
    """The data quality counters as (section, metric, value, compat_value).

    Feed row counts come from the copy counts the dedupe steps already
    carry, so each stage is aggregated once.
    """
    c = customers.deduped.agg(
        F.sum("copies").alias("raw"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_blank("email")).alias("blank"),
        F.count_if(F.col("email").isNull()).alias("null"),
    ).first()
    c_raw = int(c["raw"] or 0)
    c_loaded = customers.cleaned.count()
    p = products.parsed.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("price").isNull()).alias("no_price"),
        F.count_if(F.col("stock").isNull()).alias("no_stock"),
    ).first()
    p_loaded = products.cleaned.count()
    s_raw = int(sales.positions.agg(F.sum("copies")).first()[0] or 0)
    s = sales.first_rows.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("reason").isNotNull()).alias("bad")
    ).first()
    n_orders = orders.count()
    n_items = items.count()
    valid = s["n"] - s["bad"]
    return [
        ("customers", "customers_processed", c_raw, c_raw),
        ("customers", "customers_exact_dupes_removed", c_raw - c["n"], c_raw - c["n"]),
        ("customers", "customers_missing_emails_filled", c["blank"], c["blank"] + c["null"]),
        ("customers", "customers_loaded", c_loaded, c_loaded),
        ("products", "products_processed", p["n"], p["n"]),
        ("products", "products_missing_price_imputed", p["no_price"], p["no_price"]),
        ("products", "products_missing_stock_defaulted", p["no_stock"], p["no_stock"]),
        ("products", "products_loaded", p_loaded, p_loaded),
        ("sales", "sales_processed", s_raw, s_raw),
        ("sales", "sales_dupes_removed", s_raw - s["n"], s_raw - s["n"]),
        ("sales", "sales_fk_missing_dropped", s["bad"], s_raw - valid),
        ("sales", "orders_to_load", n_orders, n_orders),
        ("sales", "order_items_to_load", n_items, n_items),
    ]


def quality_report_frame(spark, counters, generated_at=None) -> DataFrame:
    """The counters as a report table stamped with the run time."""
    df = spark.createDataFrame(counters, "section string, metric string, value bigint, compat_value bigint")
    stamp = F.lit(generated_at).cast("timestamp") if generated_at is not None else F.current_timestamp()
    return df.withColumn("generated_at", stamp)
