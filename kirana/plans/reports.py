"""Business reports over the operational tables and the star schema.

Operational reports join ``customers``, ``products``, ``orders`` and
``order_items`` on their stored integer keys; line revenue is the stored
integer quantity times the unit price, unrounded, and orders of every status
count.  Star reports read ``fact_sales`` and its dimensions.  Thresholds and
constants are parameters whose defaults are the standard report settings.

Sorted reports add the group key as a tie-breaker so output order is stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.columns import (
    full_name_strict, is_blank, landing_date, month_name, plain_decimal, price_band, trim_ws, truncate_to_long, year_range,
)
from kirana.operators.fill import running_total
from kirana.operators.sequence import latest_value


# ------------------------------------------------------- operational layer
def purchase_history(
    customers: DataFrame, orders: DataFrame, items: DataFrame, min_orders: int = 2, spent_over: float = 5000
) -> DataFrame:
    """Customers with at least ``min_orders`` orders and spend above ``spent_over``.

    Items are summed per order before the customer join, so the join sees one
    row per order instead of one per line.
    """
    per_order = items.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("_rev")
    )
    per_customer = (
        orders.select("order_id", "customer_id")
        .join(per_order, "order_id")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("_rev").cast("double").alias("total_spent"))
    )
    return (
        per_customer.join(customers, "customer_id")
        .where((F.col("total_orders") >= min_orders) & (F.col("total_spent") > spent_over))
        .select(
            full_name_strict("first_name", "last_name").alias("customer_name"),
            "email",
            "total_orders",
            "total_spent",
        )
        .orderBy(F.desc("total_spent"), "email")
    )


def category_sales(products: DataFrame, items: DataFrame, revenue_over: float = 10000) -> DataFrame:
    """Per category: distinct products sold, units and revenue above a threshold."""
    return (
        items.join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(
            F.count_distinct("product_id").alias("num_products"),
            F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
            F.sum(F.col("quantity") * F.col("unit_price")).cast("double").alias("total_revenue"),
        )
        .where(F.col("total_revenue") > revenue_over)
        .orderBy(F.desc("total_revenue"), "category")
    )


def monthly_trend(orders: DataFrame, items: DataFrame, year: int = 2024) -> DataFrame:
    """Orders and revenue per month of ``year`` with a running total from January.

    The year filter is a date range, so it reaches the scan; the running
    total runs over at most twelve aggregated rows.
    """
    monthly = (
        orders.where(year_range("order_date", year))
        .select("order_id", "order_date")
        .join(items.select("order_id", "quantity", "unit_price"), "order_id")
        .groupBy(F.month("order_date").alias("_m"), month_name("order_date").alias("month_name"))
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum(F.col("quantity") * F.col("unit_price")).alias("_rev"),
        )
    )
    return (
        running_total(monthly, "_rev", ["_m"], name="_cum")
        .select(
            "_m",
            "month_name",
            "total_orders",
            F.col("_rev").cast("double").alias("monthly_revenue"),
            F.col("_cum").cast("double").alias("cumulative_revenue"),
        )
        .orderBy("_m")
        .drop("_m")
    )


def city_revenue(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue, orders and buying customers per customer city."""
    per_order = items.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("_rev"))
    return (
        orders.select("order_id", "customer_id")
        .join(per_order, "order_id")
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"), F.sum("_rev").alias("_rev"))
        .join(customers.select("customer_id", "city"), "customer_id")
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("_orders").alias("total_orders"),
            F.sum("_rev").cast("double").alias("revenue"),
        )
    )


def status_mix_monthly(orders: DataFrame) -> DataFrame:
    """Orders and order value per (year, month, status) as stored."""
    return orders.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"), "status"
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"))


# --------------------------------------------------------------- star layer
def sales_kpis(fact: DataFrame) -> DataFrame:
    """One row: revenue, sales, distinct customers and products of the fact.

    The fact holds each sale once, so its rows are counted; customers and
    products are counted after one small aggregation each.
    """
    customers = fact.groupBy("customer_id").agg(F.sum("amount").alias("amount"), F.count("sale_id").alias("sales"))
    none = F.lit(0).cast("bigint")
    by_customer = customers.agg(
        F.sum("amount").cast("decimal(22,2)").alias("total_revenue"), F.coalesce(F.sum("sales"), none).alias("total_orders"),
        F.count("customer_id").alias("unique_customers"), none.alias("unique_products"),
    )
    by_product = fact.select("product_id").distinct().agg(
        F.lit(None).cast("decimal(22,2)").alias("total_revenue"), none.alias("total_orders"),
        none.alias("unique_customers"), F.count("product_id").alias("unique_products"),
    )
    return by_customer.unionByName(by_product).agg(
        F.sum("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
        *(F.sum(c).alias(c) for c in ("total_orders", "unique_customers", "unique_products")),
    )


def top_customers(fact: DataFrame, dim_customer: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest spend, names from the dimension.

    The fact is aggregated per customer first, so the join and the top-k see
    one row per customer.
    """
    spend = fact.groupBy("customer_id").agg(F.sum("amount").cast("decimal(22,2)").alias("total_spent"))
    names = dim_customer.select("customer_id", "full_name")
    return (
        spend.orderBy(F.desc("total_spent"), "customer_id").limit(k).join(names, "customer_id", "left")
        .select("customer_id", "full_name", "total_spent")
        .orderBy(F.desc("total_spent"), "customer_id")
    )


def category_revenue(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, quantity and product count per dimension category (null = unknown)."""
    per_product = fact.groupBy("product_id").agg(
        F.sum("quantity").alias("_qty"), F.sum("amount").alias("_rev")
    )
    dims = dim_product.select(F.col("product_id").alias("_dim_id"), "category")
    return (
        per_product.join(dims, per_product["product_id"] == dims["_dim_id"], "left")
        .groupBy("category")
        .agg(
            F.count_distinct("_dim_id").alias("num_products"),
            F.sum("_qty").cast("decimal(22,2)").alias("total_qty"),
            F.sum("_rev").cast("decimal(22,2)").alias("total_revenue"),
        )
        .orderBy(F.desc("total_revenue"), "category")
    )


def ytd_revenue(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly revenue per year with a year-to-date total restarting each January."""
    daily = fact.groupBy("date_id").agg(F.sum("amount").alias("_rev"))
    monthly = (
        daily.join(dim_date.select("date_id", "year", "month", "month_name"), "date_id")
        .groupBy("year", "month", "month_name")
        .agg(F.sum("_rev").alias("_rev"))
    )
    return (
        running_total(monthly, "_rev", ["month"], by=["year"], name="_cum")
        .select(
            "year",
            "month",
            "month_name",
            F.col("_rev").cast("decimal(22,2)").alias("monthly_revenue"),
            F.col("_cum").cast("decimal(22,2)").alias("cumulative_revenue"),
        )
        .orderBy("year", "month")
        .drop("month")
    )


def price_band_revenue(fact: DataFrame, dim_product: DataFrame, edges=None, labels=None) -> DataFrame:
    """Revenue and distinct products per list-price band (inner join)."""
    kw = {}
    if edges is not None:
        kw["edges"] = edges
    if labels is not None:
        kw["labels"] = labels
    per_product = fact.groupBy("product_id").agg(F.sum("amount").alias("_rev"))
    return (
        per_product.join(dim_product.select("product_id", "price"), "product_id")
        .groupBy(price_band("price", **kw).alias("price_band"))
        .agg(F.count_distinct("product_id").alias("num_products"), F.sum("_rev").cast("decimal(22,2)").alias("revenue"))
        .orderBy(F.desc("revenue"), "price_band")
    )


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Sales, revenue and quantity per date."""
    return fact.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("amount").cast("decimal(22,2)").alias("revenue"),
        F.sum("quantity").cast("decimal(22,2)").alias("quantity"),
    )


def rolling_revenue(fact: DataFrame, days: int = 7) -> DataFrame:
    """Revenue and trailing ``days``-day revenue for every day of the sales period.

    Each day's total is spread to the ``days`` days it contributes to and
    summed again, so there is no single-partition window; the calendar spans
    only the dates between the first and the last sale.
    """
    daily = fact.groupBy("date_id").agg(F.sum("amount").alias("_rev"))
    bounds = daily.agg(F.min("date_id").alias("lo"), F.max("date_id").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    spread = daily.select(
        F.explode(F.sequence(F.col("date_id"), F.date_add("date_id", days - 1))).alias("day"), "_rev"
    ).groupBy("day").agg(F.sum("_rev").alias("_win"))
    return (
        calendar.join(daily.withColumnRenamed("date_id", "day"), "day", "left")
        .join(spread, "day", "left")
        .select(
            "day",
            F.coalesce("_rev", F.lit(0)).cast("decimal(22,2)").alias("revenue"),
            F.coalesce("_win", F.lit(0)).cast("decimal(22,2)").alias(f"revenue_{days}d"),
        )
    )


def quarterly_category_revenue(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, quantity and sales per (year, quarter, category)."""
    return (
        fact.join(dim_date.select("date_id", "year", "quarter"), "date_id")
        .join(dim_product.select("product_id", "category"), "product_id", "left")
        .groupBy("year", "quarter", "category")
        .agg(
            F.sum("amount").cast("decimal(22,2)").alias("revenue"),
            F.sum("quantity").cast("decimal(22,2)").alias("quantity"),
            F.count(F.lit(1)).alias("sales"),
        )
    )


def top_products_per_category(fact: DataFrame, dim_product: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` products by revenue within each category (ties by product_id).

    The rank filter lets Spark cut each category to ``n`` rows per task
    before the shuffle, so a large category does not gather in one task.
    """
    per_product = fact.groupBy("product_id").agg(F.sum("amount").alias("_rev"))
    ranked = per_product.join(
        dim_product.where(F.col("category").isNotNull()).select("product_id", "name", "category"), "product_id"
    ).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("category").orderBy(F.desc("_rev"), "product_id")),
    )
    return ranked.where(F.col("rank") <= n).select(
        "category", F.col("rank").cast("int"), "product_id", "name", F.col("_rev").cast("decimal(22,2)").alias("revenue")
    )


def rfm_measures(fact: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Recency, frequency and monetary value per customer of the fact."""
    return fact.groupBy("customer_id").agg(
        F.max("date_id").alias("last_purchase"),
        F.count("sale_id").alias("frequency"),
        F.sum("amount").cast("decimal(22,2)").alias("monetary"),
    ).select(
        "customer_id",
        "last_purchase",
        F.datediff(F.lit(as_of).cast("date"), "last_purchase").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort active in each later month."""
    active = fact.select("customer_id", F.trunc("date_id", "month").alias("month")).distinct()
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(cohort, "customer_id")
        .select("cohort", F.months_between("month", "cohort").cast("int").alias("months_since"), "customer_id")
        .groupBy("cohort", "months_since")
        .agg(F.count(F.lit(1)).alias("active"))
        .join(sizes, "cohort")
        .select(
            "cohort", "months_since", "cohort_size", "active",
            (F.col("active") / F.col("cohort_size")).alias("rate"),
        )
    )


def approx_distinct_customers_monthly(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per month."""
    return fact.groupBy(F.year("date_id").alias("year"), F.month("date_id").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")
    )


def approx_amount_quantiles(fact: DataFrame, dim_product: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 sale amounts per category (null = unknown)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        fact.join(dim_product.select("product_id", "category"), "product_id", "left")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "category",
            "n",
            F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(12,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(12,2)").alias("p99"),
        )
    )


def price_realization(sales: DataFrame, products: DataFrame, price_changes: DataFrame) -> DataFrame:
    """What customers paid against the list prices in force, per month and category.

    ``sales`` and ``products`` are the cleaned feeds with their positions.  A
    sale's list price is the last one that landed by its date, or the first
    one if all landed later.  Sales are summed per product and day first; each
    sum then takes the price carried forward to its day, so no sale meets all
    prices of its product.
    """
    position = F.struct("file_name", "line_no")
    prices = (
        price_changes.groupBy("product_id", landing_date("file_name").alias("day")).agg(F.max_by("price", position).alias("price"))
        .withColumn("is_sale", F.lit(0))
    )
    sold = (
        sales.groupBy("product_id", F.col("transaction_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("subtotal").alias("paid"), F.sum("quantity").cast("decimal(19,4)").alias("quantity"))
        .withColumn("is_sale", F.lit(1))
    )
    events = sold.unionByName(prices, allowMissingColumns=True)
    dated = latest_value(events, "product_id", ["day", "is_sale"], "price", "in_force").where("is_sale = 1")
    details = (
        products.groupBy("product_id").agg(F.max_by("category", position).alias("category"))
        .join(price_changes.groupBy("product_id").agg(F.min_by("price", position).alias("first_price")), "product_id", "left")
    )
    priced = dated.join(details, "product_id", "left").withColumn("list_price", F.coalesce("in_force", "first_price"))
    known = F.col("list_price").isNotNull()

    def total(value, type_name: str):
        return F.coalesce(F.sum(F.when(known, value)), F.lit(0)).cast(type_name)

    months = priced.groupBy(F.trunc("day", "month").alias("month"), "category").agg(
        total(F.col("lines"), "bigint").alias("lines"),
        F.coalesce(F.sum(F.when(~known, F.col("lines"))), F.lit(0)).alias("unpriced_lines"),
        total(F.col("paid"), "decimal(28,2)").alias("paid"),
        F.bround(total(F.col("quantity") * F.col("list_price"), "decimal(38,8)"), 2).cast("decimal(28,2)").alias("list_value"),
    )
    paid, value = F.col("paid").cast("double"), F.col("list_value").cast("double")
    return months.withColumn("discount_rate", F.when(F.col("list_value") != 0, 1 - paid / value))


def revenue_change_drivers(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Why each category's revenue changed against the year before.

    Products without sales the year before are new, those without sales in the
    year are lost.  For the others the change in quantity at last year's price
    is the volume effect and the rest the price effect; a product whose earlier
    quantities sum to 0 has no such price, so its whole change is volume.
    Facts are summed per product and year before anything is joined.
    """
    yearly = fact.groupBy("product_id", F.year("date_id").alias("year")).agg(
        F.sum("amount").alias("revenue"), F.sum("quantity").alias("quantity")
    )
    span = yearly.agg(F.min("year").alias("first"), F.max("year").alias("last"))

    def side(shift: int) -> DataFrame:
        """Each product's year as the current one (0) or as the one before (1)."""
        now, before = F.lit(shift == 0), F.lit(shift == 1)
        return yearly.select(
            "product_id", (F.col("year") + shift).alias("year"), now.alias("now"), before.alias("before"),
            *(F.when(now, F.col(c)).alias(c) for c in ("revenue", "quantity")),
            *(F.when(before, F.col(c)).alias(f"previous_{c}") for c in ("revenue", "quantity")),
        )

    sums = ("revenue", "quantity", "previous_revenue", "previous_quantity")
    products = (
        side(0).unionByName(side(1))
        .where((F.col("year") > span.select("first").scalar()) & (F.col("year") <= span.select("last").scalar()))
        .groupBy("product_id", "year")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums))
    )
    change = (F.col("revenue") - F.col("previous_revenue")).cast("double")
    per_unit = F.col("previous_revenue").cast("double") / F.nullif(F.col("previous_quantity").cast("double"), F.lit(0.0))
    volume = F.coalesce((F.col("quantity") - F.col("previous_quantity")).cast("double") * per_unit, change)
    both = F.col("now") & F.col("before")

    def total(value, kind: str = "decimal(22,2)"):
        return F.coalesce(F.sum(value), F.lit(0)).cast(kind)

    return (
        products.join(dim_product.select("product_id", "category"), "product_id", "left")
        .groupBy("year", "category")
        .agg(
            total(F.col("previous_revenue")).alias("previous_revenue"),
            total(F.when(~F.col("before"), F.col("revenue"))).alias("new_products"),
            total(F.when(~F.col("now"), F.col("previous_revenue"))).alias("lost_products"),
            total(F.when(both, volume), "double").alias("volume_effect"),
            total(F.when(both, change - volume), "double").alias("price_effect"),
            total(F.col("revenue")).alias("revenue"),
        )
    )


def stock_cover(product_feed: DataFrame, sales: DataFrame, as_of: str = "2024-12-31", days: int = 90) -> DataFrame:
    """What later sales left of each product's last counted stock, and for how many days it lasts.

    The last count is the last feed line with a readable stock number.
    Cancelled sales do not count.  ``daily_sales`` is the mean over the ``days``
    that end with ``as_of``; without sales in that time the stock has no end,
    so ``days_left`` is null.  Sales are summed per product and day before the
    join, so a product with very many sales adds one row per day.
    """
    until = F.lit(as_of).cast("date")
    counted = (
        product_feed.where(~is_blank("product_id"))
        .select(
            trim_ws("product_id").alias("product_id"), truncate_to_long(plain_decimal("stock_quantity")).alias("stock"),
            landing_date("file_name").alias("counted_on"), F.struct("file_name", "line_no").alias("position"),
        )
        .where("stock is not null").groupBy("product_id")
        .agg(F.max_by(F.struct("stock", "counted_on"), "position").alias("last")).select("product_id", "last.*")
    )
    daily = (
        sales.where((F.coalesce(F.lower("status"), F.lit("")) != "cancelled") & (F.col("transaction_date") <= until))
        .groupBy("product_id", "transaction_date").agg(F.sum("quantity").alias("quantity"))
    )
    recent = F.col("transaction_date") > F.date_sub(until, days)

    def sold(when):
        return F.coalesce(F.sum(F.when(when, F.col("quantity"))), F.lit(0)).cast("decimal(28,4)")

    left, pace = F.col("stock_left"), F.col("daily_sales")
    return (
        counted.join(daily, "product_id", "left").groupBy("product_id", "counted_on", "stock")
        .agg(sold(F.col("transaction_date") > F.col("counted_on")).alias("sold_since"), (sold(recent).cast("double") / days).alias("daily_sales"))
        .withColumn("stock_left", (F.col("stock") - F.col("sold_since")).cast("decimal(28,4)"))
        .withColumn("days_left", F.when(pace > 0, F.greatest(left.cast("double"), F.lit(0.0)) / pace))
        .select("product_id", "counted_on", "stock", "sold_since", "stock_left", "daily_sales", "days_left")
    )
