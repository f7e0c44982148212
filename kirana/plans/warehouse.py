"""The star warehouse: customer, product and date dimensions and a sales fact.

The loads read three staging extracts (``customers_clean``,
``products_clean``, ``sales_clean``), each stamped with ``extracted_at``; a key
appears again in a later extract when its attributes changed, so every load
takes the latest version of a key (type-1 dimension: attributes are
overwritten).  Surrogate keys (``*_sk``) are dense integers; a key loaded once
keeps its surrogate key across later loads, and new keys are numbered after
the current maximum.

Star tables never enforce their rules themselves (Parquet has no
constraints), so :func:`audit_star` checks id columns before publishing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.columns import full_name_nullsafe, month_name
from kirana.operators.audit import TableRules, check_constraints, union_all
from kirana.operators.dedupe import latest_per_key
from kirana.operators.fill import fill_defaults, require
from kirana.operators.keys import assign_dense_keys, next_key
from kirana.operators.sequence import next_time, previous_value
from kirana.sources.schemas import STAR, as_declared
from kirana.sources.store import TableStore

DIM_CUSTOMER = ("customer_sk", "customer_id", "full_name", "email", "phone", "city")
DIM_PRODUCT = ("product_sk", "product_id", "name", "category", "price", "currency", "active")
DIM_DATE = ("date_sk", "date_id", "day", "month", "year", "quarter", "month_name")
FACT_SALES = ("sales_sk", "sale_id", "customer_id", "product_id", "date_id", "quantity", "amount")
STAR_TABLES = ("dim_customer", "dim_product", "dim_date", "fact_sales")
# Defaults applied when loading the star: a missing price is 0, currency INR,
# an unknown active flag true; a sale without quantity counts 1, without amount 0.
PRODUCT_DEFAULTS = {"price": 0, "currency": "INR", "active": True}
FACT_DEFAULTS = {"quantity": 1, "amount": 0}
STAR_KEYS = {
    "dim_customer": ("customer_sk", "customer_id"),
    "dim_product": ("product_sk", "product_id"),
    "dim_date": ("date_sk", "date_id"),
    "fact_sales": ("sales_sk", "sale_id"),
}


# ------------------------------------------------- staged rows -> star rows
def customer_rows(customers_clean: DataFrame) -> DataFrame:
    """Latest staged version per customer_id, shaped as dimension attributes."""
    latest = latest_per_key(
        customers_clean.where(F.col("customer_id").isNotNull()).select(
            "customer_id", "first_name", "last_name", "email", "phone", "city", "extracted_at"
        ),
        ["customer_id"],
        "extracted_at",
    )
    return latest.select(
        "customer_id",
        full_name_nullsafe("first_name", "last_name").alias("full_name"),
        "email",
        "phone",
        "city",
    )


def product_rows(products_clean: DataFrame) -> DataFrame:
    """Latest staged version per product_id with price, currency and active defaults."""
    latest = latest_per_key(
        require(products_clean, ["product_id"]).select(
            "product_id", "name", "category", F.col("price").try_cast("decimal(12,2)").alias("price"),
            "currency", "active", "extracted_at",
        ),
        ["product_id"],
        "extracted_at",
    )
    return fill_defaults(latest.drop("extracted_at"), PRODUCT_DEFAULTS)


def date_rows(sales_clean: DataFrame) -> DataFrame:
    """One row per calendar date on which some staged sale happened."""
    days = sales_clean.where(F.col("sale_ts").isNotNull()).select(F.to_date("sale_ts").alias("date_id")).distinct()
    return days.select(
        "date_id",
        F.dayofmonth("date_id").alias("day"),
        F.month("date_id").alias("month"),
        F.year("date_id").alias("year"),
        F.quarter("date_id").alias("quarter"),
        month_name("date_id").alias("month_name"),
    )


def fact_rows(sales_clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable fact rows, quarantined sales) from the latest version per sale_id.

    A sale whose chosen version lacks customer, product or timestamp is
    quarantined rather than loaded.
    """
    latest = latest_per_key(
        require(sales_clean, ["sale_id"]).select(
            "sale_id", "customer_id", "product_id", "sale_ts", "quantity", "amount", "extracted_at"
        ),
        ["sale_id"],
        "extracted_at",
    )
    bad = F.col("customer_id").isNull() | F.col("product_id").isNull() | F.col("sale_ts").isNull()
    quarantined = latest.where(bad)
    good = fill_defaults(
        latest.where(~bad).select(
            "sale_id",
            "customer_id",
            "product_id",
            F.to_date("sale_ts").alias("date_id"),
            F.col("quantity").cast("decimal(12,2)").alias("quantity"),
            F.col("amount").cast("decimal(12,2)").alias("amount"),
        ),
        FACT_DEFAULTS,
    )
    return good, quarantined


def quarantined_sales(sales_clean: DataFrame) -> DataFrame:
    """Sales held back from the fact, with the first missing field as reason."""
    _, held = fact_rows(sales_clean)
    reason = (
        F.when(F.col("customer_id").isNull(), "missing_customer")
        .when(F.col("product_id").isNull(), "missing_product")
        .otherwise("missing_sale_ts")
    )
    return held.select(
        "sale_id", "customer_id", "product_id", "sale_ts", "quantity", "amount", "extracted_at", reason.alias("reason")
    )


# ------------------------------------------------------------------ loads
def merge_dimension(current: DataFrame | None, rows: DataFrame, business_key: str, sk: str, columns) -> DataFrame:
    """Upsert ``rows`` (one per business key) into a dimension snapshot.

    Every attribute of a matched key is replaced; its surrogate key stays.
    New keys are numbered after the current maximum, in business-key order.
    """
    if current is None:
        return assign_dense_keys(rows, [business_key], sk).select(*columns)
    keep = current.join(rows.select(business_key), business_key, "left_anti")
    matched = rows.join(current.select(business_key, sk), business_key)
    fresh = rows.join(current.select(business_key), business_key, "left_anti")
    numbered = assign_dense_keys(fresh, [business_key], sk, start=next_key(current, sk))
    return keep.select(*columns).unionByName(matched.select(*columns)).unionByName(numbered.select(*columns))


def build_dim_customer(customers_clean: DataFrame, current: DataFrame | None = None) -> DataFrame:
    return merge_dimension(current, customer_rows(customers_clean), "customer_id", "customer_sk", DIM_CUSTOMER)


def build_dim_product(products_clean: DataFrame, current: DataFrame | None = None) -> DataFrame:
    return merge_dimension(current, product_rows(products_clean), "product_id", "product_sk", DIM_PRODUCT)


def build_dim_date(sales_clean: DataFrame, current: DataFrame | None = None) -> DataFrame:
    return merge_dimension(current, date_rows(sales_clean), "date_id", "date_sk", DIM_DATE)


def build_fact_sales(sales_clean: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The fact after a load; a sale whose newest version is held back leaves it."""
    good, held = fact_rows(sales_clean)
    if current is not None:
        current = current.join(held.select("sale_id"), "sale_id", "left_anti")
    return merge_dimension(current, good, "sale_id", "sales_sk", FACT_SALES)


# ----------------------------------------------------------------- audits
def audit_star(tables: dict[str, DataFrame]) -> list[tuple[str, str, int]]:
    """(table, column, violations) for null or repeated surrogate and business keys.

    Repeats are rows beyond the first of a value, found with one grouped count per key.
    """
    out = []
    for name, df in tables.items():
        for col in STAR_KEYS[name]:
            extra = F.when(F.col(col).isNull(), F.col("n")).otherwise(F.col("n") - 1)
            broken = df.groupBy(col).agg(F.count(F.lit(1)).alias("n")).agg(F.sum(extra)).first()[0]
            out.append((name, col, int(broken or 0)))
    return out


class StarIntegrityError(RuntimeError):
    pass


@dataclass
class Staging:
    customers: DataFrame
    products: DataFrame
    sales: DataFrame


def read_staging(spark: SparkSession, customers_path: str, products_path: str, sales_path: str) -> Staging:
    return Staging(
        spark.read.parquet(customers_path), spark.read.parquet(products_path), spark.read.parquet(sales_path)
    )


def load_star(store: TableStore, staging: Staging, reset: bool = False) -> dict[str, DataFrame]:
    """Load (or upsert) the star schema from staging and publish it atomically.

    With ``reset`` the stored tables are ignored and replaced, as a full refresh.  The
    dimensions are computed before the fact, every id column is audited, and
    nothing is published when an id is null or repeated.
    """
    existing = {} if reset else store.current()
    cur = {t: (store.read(t) if t in existing else None) for t in STAR_TABLES}
    new = {
        "dim_customer": build_dim_customer(staging.customers, cur["dim_customer"]).persist(),
        "dim_product": build_dim_product(staging.products, cur["dim_product"]).persist(),
        "dim_date": build_dim_date(staging.sales, cur["dim_date"]).persist(),
    }
    new["fact_sales"] = build_fact_sales(staging.sales, cur["fact_sales"]).persist()
    try:
        bad = [a for a in audit_star(new) if a[2] > 0]
        if bad:
            raise StarIntegrityError(f"id columns break their rules, nothing published: {bad}")
        store.write_all(replace={t: as_declared(df, STAR[t]) for t, df in new.items()})
    finally:
        for df in new.values():
            df.unpersist()
    return {t: store.read(t) for t in STAR_TABLES}


def warehouse_refresh(store: TableStore, staging: Staging) -> DataFrame:
    """Reset and reload the star; returns the row count of each table."""
    tables = load_star(store, staging, reset=True)
    spark = store.spark
    counts = [(t, tables[t].count()) for t in STAR_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def declared_star_tables(store: TableStore, staging: Staging) -> DataFrame:
    """Recreate the star from its declarations, load it and list how far each column is filled.

    ``too_long`` counts stored values over the declared length; they are kept whole.
    """
    store.reset(STAR_TABLES)
    store.ensure(STAR)
    tables = load_star(store, staging, reset=True)
    rows = []
    for table, schema in STAR.items():
        limits = {f.name: f.metadata.get("max_length") for f in schema}
        counts = tables[table].agg(
            *[F.count(c).alias(f"n_{c}") for c in limits],
            *[F.count_if(F.length(c) > n).alias(f"l_{c}") for c, n in limits.items() if n],
        ).first()
        for position, f in enumerate(schema, 1):
            limit = limits[f.name]
            rows.append((
                table, position, f.name, f.dataType.simpleString(), not f.nullable, limit, counts[f"n_{f.name}"],
                counts[f"l_{f.name}"] if limit else None,
            ))
    return store.spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, required boolean, "
        "max_length int, filled bigint, too_long bigint",
    )


# ---------------------------------------------------------------- history
def customer_history(customers_clean: DataFrame) -> DataFrame:
    """Every version of each customer's attributes with its period of validity.

    Consecutive equal versions form one period; the last one has no end.  Of
    several rows with one timestamp the greatest counts.  Customers with very
    many versions are split over tasks.
    """
    attributes = "full_name", "email", "phone", "city"
    versions = (
        customers_clean.where(F.col("customer_id").isNotNull())
        .select("customer_id", "extracted_at", F.struct(full_name_nullsafe("first_name", "last_name").alias("full_name"), *attributes[1:]).alias("now"))
        .groupBy("customer_id", "extracted_at").agg(F.max("now").alias("now"))
    )
    changes = previous_value(versions, "customer_id", ["extracted_at"], "now", "before").where(~F.col("now").eqNullSafe(F.col("before")))
    return next_time(changes, "customer_id", "extracted_at", "valid_to").select(
        "customer_id", F.col("extracted_at").alias("valid_from"), "valid_to", *(f"now.{a}" for a in attributes)
    )


def revenue_restatements(sales_clean: DataFrame, delay_days: int = 7) -> DataFrame:
    """Each month's revenue as first reported and as known now, with the sales that made the difference.

    A month is reported ``delay_days`` after its end.  A version of a sale is
    the one reported for its own month if it was extracted before that close
    and the next version was not; it is the latest if there is no next one.  So
    one pass over the versions gives both states of every month.
    """
    versions = (
        require(sales_clean, ["sale_id"])
        .groupBy("sale_id", "extracted_at").agg(F.max(F.struct("sale_ts", "customer_id", "product_id", "amount")).alias("v"))
        .select("sale_id", "extracted_at", "v.*")
    )
    month = F.trunc(F.to_date("sale_ts"), "month")
    close = F.date_add(F.add_months(month, 1), delay_days).cast("timestamp_ntz")
    known = next_time(versions, "sale_id", "extracted_at", "next").dropna(subset=["sale_ts", "customer_id", "product_id"])
    amount = F.coalesce(F.col("amount").cast("decimal(12,2)"), F.lit(0).cast("decimal(12,2)"))
    reported = (F.col("extracted_at") < close) & (F.col("next").isNull() | (F.col("next") >= close))
    states = known.groupBy("sale_id", month.alias("month")).agg(
        F.max(F.when(reported, amount)).alias("then"), F.max(F.when(F.col("next").isNull(), amount)).alias("now")
    ).where("then is not null or now is not null")

    def revenue(state: str) -> Column:
        return F.coalesce(F.sum(state), F.lit(0)).cast("decimal(22,2)")

    return states.groupBy("month").agg(
        revenue("then").alias("reported_revenue"), revenue("now").alias("latest_revenue"),
        F.count_if(F.col("then").isNull()).alias("added_sales"), F.count_if(F.col("now").isNull()).alias("removed_sales"),
        F.count_if(F.col("then") != F.col("now")).alias("changed_sales"),
    )


def staging_from_cleaned(
    customers: DataFrame, products: DataFrame, sales: DataFrame, extracted_at: str | None = None
) -> Staging:
    """Shape the cleaned feeds as staging extracts, so the star can be fed from them.

    Customer and product codes become the business keys; a sale's id is its
    transaction id, its timestamp the sale date at midnight and its amount the
    subtotal.  Every row is stamped with ``extracted_at`` (default: now).
    """
    stamp = F.lit(extracted_at).cast("timestamp_ntz") if extracted_at else F.localtimestamp()
    cust = customers.select(
        "customer_id", "first_name", "last_name", "email", "phone", "city", stamp.alias("extracted_at")
    )
    prod = products.select(
        "product_id",
        F.col("product_name").alias("name"),
        "category",
        F.col("price").try_cast("decimal(12,2)").alias("price"),
        F.lit(None).cast("string").alias("currency"),
        F.lit(None).cast("boolean").alias("active"),
        stamp.alias("extracted_at"),
    )
    sale = sales.select(
        F.col("transaction_id").alias("sale_id"),
        "customer_id",
        "product_id",
        F.col("transaction_date").cast("timestamp_ntz").alias("sale_ts"),
        F.col("quantity").try_cast("decimal(12,2)").alias("quantity"),
        F.col("subtotal").try_cast("decimal(12,2)").alias("amount"),
        stamp.alias("extracted_at"),
    )
    return Staging(cust, prod, sale)


def split_staging(staging: Staging, cutoff: str) -> tuple[Staging, Staging]:
    """Staging rows extracted before ``cutoff`` and those at or after it."""
    ts = F.lit(cutoff).cast("timestamp_ntz")

    def part(df, early):
        return df.where(F.col("extracted_at") < ts) if early else df.where(F.col("extracted_at") >= ts)

    return (
        Staging(part(staging.customers, True), part(staging.products, True), part(staging.sales, True)),
        Staging(part(staging.customers, False), part(staging.products, False), part(staging.sales, False)),
    )


def warehouse_incremental(store: TableStore, staging: Staging, cutoff: str = "2024-01-01 00:00:00") -> dict:
    """Load the extracts before ``cutoff`` into an empty star, then upsert the rest."""
    first, later = split_staging(staging, cutoff)
    load_star(store, first, reset=True)
    return load_star(store, later)


# ---------------------------------------------------- staging rules audit
STAGING_RULES = {
    "customers_clean": TableRules(
        not_null=["customer_id"], unique=[["customer_id"]],
        max_length={"customer_id": 50, "email": 200, "phone": 50, "city": 100},
    ),
    "products_clean": TableRules(
        not_null=["product_id"], unique=[["product_id"]],
        max_length={"product_id": 50, "name": 200, "category": 100, "currency": 10},
    ),
    "sales_clean": TableRules(
        not_null=["sale_id", "customer_id", "product_id", "sale_ts"], unique=[["sale_id"]],
        max_length={"sale_id": 50, "customer_id": 50, "product_id": 50},
    ),
}


def staging_constraint_audit(spark: SparkSession, staging: Staging) -> DataFrame:
    """Violations per (table, column, rule) of the staging extracts, before loading."""
    frames = {"customers_clean": staging.customers, "products_clean": staging.products, "sales_clean": staging.sales}
    checks = []
    for table, df in frames.items():
        checks += check_constraints(table, df, STAGING_RULES[table])
    return union_all(checks).select(
        "table_name", F.col("columns").alias("column_name"), "rule", "violations"
    )


def orphan_facts(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Facts whose customer or product has no dimension row."""
    c = dim_customer.select("customer_id").withColumn("_c", F.lit(True))
    p = dim_product.select("product_id").withColumn("_p", F.lit(True))
    j = fact.join(c, "customer_id", "left").join(p, "product_id", "left")
    missing = (
        F.when(F.col("_c").isNull() & F.col("_p").isNull(), "both")
        .when(F.col("_c").isNull(), "customer")
        .when(F.col("_p").isNull(), "product")
    )
    return j.select("sale_id", "customer_id", "product_id", missing.alias("missing"), "amount").where(
        F.col("missing").isNotNull()
    )


def _differences(table: str, key: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``table`` (one per ``key``) that are on one side only or differ."""
    values = [c for c in before.columns if c != key]
    sides = [df.select(key, F.struct(*values).alias(name)) for df, name in ((before, "before"), (after, "after"))]
    differing = F.array_compact(F.array(*(
        F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in values
    )))
    change = F.when(F.col("before").isNull(), "inserted").when(F.col("after").isNull(), "removed").otherwise("updated")
    rows = sides[0].join(sides[1], key, "full").select(
        F.lit(table).alias("table_name"), F.col(key).cast("string").alias("business_key"), change.alias("change"),
        differing.alias("changed_columns"),
    )
    return rows.where("change <> 'updated' or size(changed_columns) > 0").withColumn(
        "changed_columns", F.when(F.col("change") == "updated", F.col("changed_columns"))
    )


def warehouse_changes(staging: Staging, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """What the extracts from ``cutoff`` on insert, update and remove in the star.

    Only keys with a row in the later extracts are built and compared, so the
    joins stay as small as the change.  Surrogate keys are not compared.
    """
    early, late = split_staging(staging, cutoff)

    def touched(name: str, key: str) -> tuple[DataFrame, DataFrame]:
        keys = getattr(late, name).select(key).distinct()
        return tuple(getattr(s, name).join(keys, key, "left_semi") for s in (early, staging))

    customers, products, sales = touched("customers", "customer_id"), touched("products", "product_id"), touched("sales", "sale_id")
    return union_all([
        _differences("dim_customer", "customer_id", *map(customer_rows, customers)),
        _differences("dim_product", "product_id", *map(product_rows, products)),
        _differences("dim_date", "date_id", date_rows(early.sales), date_rows(staging.sales)),
        _differences("fact_sales", "sale_id", *(fact_rows(s)[0] for s in sales)),
    ])
