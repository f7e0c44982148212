"""Profiles, mappings and audits of the raw feeds and the loaded tables.

These jobs explain what the cleaning rules do to the data (the standard form
of every raw phone, date, category and amount), find duplicated or late
lines, profile columns exactly or with sketches, and audit the loaded tables
against their declared rules.  Multi-column profiles unpivot the columns into
(column, value) rows and aggregate once, instead of scanning per column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.columns import (
    canonical_category,
    is_blank,
    landing_date,
    plain_decimal,
    standard_date,
    standard_phone,
    trim_ws,
)
from kirana.operators.audit import TableRules, check_constraints, union_all
from kirana.operators.sequence import previous_value
from kirana.sources.feeds import ORDER, SALES_COLUMNS


# ------------------------------------------------------ value mappings
def standard_phones(customer_feed: DataFrame) -> DataFrame:
    """Every distinct raw phone text with its standard form."""
    raw = customer_feed.select(F.col("phone").alias("raw_phone")).distinct()
    return raw.select("raw_phone", standard_phone(trim_ws("raw_phone")).alias("phone"))


def standard_dates(customer_feed: DataFrame, sales_feed: DataFrame) -> DataFrame:
    """Every distinct raw date text of both feeds with its calendar date."""
    raw = (
        customer_feed.select(F.col("registration_date").alias("raw_value"))
        .union(sales_feed.select(F.col("transaction_date").alias("raw_value")))
        .distinct()
    )
    return raw.select("raw_value", standard_date("raw_value").alias("date"))


def canonical_categories(product_feed: DataFrame) -> DataFrame:
    """Every distinct raw category text with its canonical label."""
    raw = product_feed.select(F.col("category").alias("raw_category")).distinct()
    return raw.select("raw_category", canonical_category("raw_category").alias("category"))


def parse_amounts(product_feed: DataFrame, sales_feed: DataFrame) -> DataFrame:
    """Every distinct raw numeric text of both feeds with its number."""
    raw = (
        product_feed.select(F.col("price").alias("raw_value"))
        .union(product_feed.select("stock_quantity"))
        .union(sales_feed.select("quantity"))
        .union(sales_feed.select("unit_price"))
        .distinct()
    )
    return raw.select("raw_value", plain_decimal("raw_value").alias("value"))


def category_median_prices(product_feed: DataFrame) -> DataFrame:
    """Median list price per canonical category, plus an overall row (null category)."""
    parsed = product_feed.select(
        canonical_category("category").alias("category"), plain_decimal("price").alias("price")
    )
    aggs = [
        F.median(F.col("price").cast("double")).cast("decimal(18,4)").alias("median_price"),
        F.count("price").alias("priced_rows"),
        F.count_if(F.col("price").isNull()).alias("missing_rows"),
    ]
    per_cat = parsed.groupBy("category").agg(*aggs)
    overall = parsed.agg(*aggs).select(F.lit(None).cast("string").alias("category"), "*")
    return per_cat.unionByName(overall)


# ---------------------------------------------------------- duplicates
def exact_duplicates(sales_feed: DataFrame) -> DataFrame:
    """Groups of identical raw sales lines with two or more rows."""
    return (
        sales_feed.groupBy(*SALES_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*ORDER)).alias("_first"))
        .where(F.col("copies") >= 2)
        .select(*SALES_COLUMNS, "copies", F.col("_first.file_name").alias("first_file"),
                F.col("_first.line_no").alias("first_line"))
    )


def shared_email_customers(customer_feed: DataFrame) -> DataFrame:
    """Emails carried by two or more distinct customer ids (both trimmed)."""
    pairs = (
        customer_feed.where(~is_blank("email") & ~is_blank("customer_id"))
        .select(trim_ws("email").alias("email"), trim_ws("customer_id").alias("id"))
        .distinct()
    )
    counts = pairs.groupBy("email").agg(F.count(F.lit(1)).alias("n_ids")).where(F.col("n_ids") >= 2)
    return (
        pairs.join(counts.select("email"), "email")
        .groupBy("email")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).alias("n_ids"))
    )


# --------------------------------------------------------- column profiles
def _long_form(tables: Mapping[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    parts = []
    for name, (df, cols) in tables.items():
        parts.append(
            df.select(
                F.lit(name).alias("table_name"),
                F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("cv"),
            ).select("table_name", "cv.column_name", "cv.value")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(tables: Mapping[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Rows, nulls, blanks, exact distinct values and longest value per column.

    Distinct values are counted by grouping (column, value) first, which
    partial aggregation keeps cheap even for a value that fills a column.
    """
    long = _long_form(tables)
    per_value = long.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("value").isNotNull() & (trim_ws("value") == ""), F.col("n")).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
    ).select(
        "table_name", "column_name", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"),
        F.col("blanks").cast("bigint"), "distinct_values", F.col("max_length").cast("int"),
    )


def approx_column_profile(tables: Mapping[str, tuple[DataFrame, tuple[str, ...]]], rsd: float = 0.01) -> DataFrame:
    """Exact rows and nulls, HyperLogLog++ distinct estimate per column."""
    long = _long_form(tables)
    return long.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.approx_count_distinct("value", rsd).cast("double").alias("distinct_estimate"),
    )


def file_quality_profile(sales_feed: DataFrame) -> DataFrame:
    """Per landing file: rows, re-landed lines and counts of bad values."""
    return sales_feed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct("line_no")).alias("relanded"),
        F.count_if(standard_date("transaction_date").isNull()).alias("bad_date"),
        F.count_if(plain_decimal("quantity").isNull()).alias("bad_quantity"),
        F.count_if(plain_decimal("unit_price").isNull()).alias("bad_price"),
        F.count_if(is_blank("customer_id")).alias("missing_customer"),
        F.count_if(is_blank("product_id")).alias("missing_product"),
    )


def late_sales_report(sales_feed: DataFrame, max_days: int = 7) -> DataFrame:
    """Per landing date: lines, lines more than ``max_days`` late, largest delay."""
    delay = F.datediff(landing_date("file_name"), standard_date("transaction_date"))
    return (
        sales_feed.select(landing_date("file_name").alias("landing_date"), delay.alias("_delay"))
        .groupBy("landing_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("_delay") > max_days).alias("late_lines"),
            F.max("_delay").cast("int").alias("max_delay_days"),
        )
    )


def product_price_changes(product_feed: DataFrame) -> DataFrame:
    """Price changes per product across feed files (first price included).

    The previous price comes from :func:`previous_value`, which splits a
    product with very many lines across tasks.
    """
    rows = (
        product_feed.where(~is_blank("product_id"))
        .select(trim_ws("product_id").alias("product_id"), "file_name", "line_no", plain_decimal("price").alias("price"))
        .where(F.col("price").isNotNull())
        .distinct()
    )
    return (
        previous_value(rows, "product_id", ["file_name", "line_no"], "price", "previous_price")
        .where(F.col("previous_price").isNull() | (F.col("price") != F.col("previous_price")))
        .select("product_id", "file_name", "line_no", "price", "previous_price")
    )


def approx_heavy_products(sales_feed: DataFrame, share: float = 0.01, slack: float = 0.9) -> DataFrame:
    """Products holding at least ``share`` of the sales lines.

    Spark's frequent-items sketch (the Karp-Schenker-Papadimitriou counter
    algorithm) proposes at most ``1 / (slack * share)`` candidates in one
    pass; a second pass counts only those candidates exactly.
    """
    ids = sales_feed.where(~is_blank("product_id")).select(trim_ws("product_id").alias("product_id"))
    candidates = ids.freqItems(["product_id"], support=share * slack).select(
        F.explode("product_id_freqItems").alias("product_id")
    )
    total = ids.count()
    counted = ids.join(F.broadcast(candidates), "product_id").groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        counted.select("product_id", (F.col("_n") / F.lit(total)).alias("est_share"))
        .where(F.col("est_share") >= share)
    )


def sample_sales_audit(sales_feed: DataFrame, k: int = 5, seed: int = 17) -> DataFrame:
    """Up to ``k`` distinct lines per landing file, drawn uniformly at random.

    Lines are ranked by a seeded random key within their file and the first
    ``k`` kept; Spark applies the rank limit per task before the shuffle, so a
    huge file contributes only ``k`` rows per task.
    """
    lines = sales_feed.groupBy(*ORDER).agg(*[F.first(c).alias(c) for c in SALES_COLUMNS])
    keyed = lines.withColumn("_r", F.rand(seed))
    w = Window.partitionBy("file_name").orderBy("_r", "line_no")
    return (
        keyed.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") <= k)
        .select(*SALES_COLUMNS, *ORDER)
    )


# --------------------------------------------------- loaded table audit
def constraint_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violations of the operational tables' declared rules.

    ``tables`` holds customers, products, orders and order_items.
    """
    c, p, o, i = tables["customers"], tables["products"], tables["orders"], tables["order_items"]
    frames = []
    frames += check_constraints("customers", c, TableRules(
        not_null=["first_name", "last_name", "email"], unique=[["email"]]))
    frames += check_constraints("products", p, TableRules(
        not_null=["product_name", "category", "price"], unique=[["product_name", "category"]]))
    frames += check_constraints("orders", o, TableRules(
        not_null=["customer_id", "order_date", "total_amount"],
        references=[("customer_id", c, "customer_id", "customers")]))
    frames += check_constraints("order_items", i, TableRules(
        not_null=["order_id", "product_id", "quantity", "unit_price", "subtotal"],
        references=[("order_id", o, "order_id", "orders"), ("product_id", p, "product_id", "products")]))
    return union_all(frames)
