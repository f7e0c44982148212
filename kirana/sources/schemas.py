"""Declared schemas of the stored tables.

Parquet does not enforce NOT NULL, lengths or keys, so nullability and the
``max_length`` of text columns state rules that are checked by counting; the
column order is the stored order.  Loads write their tables as declared here.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _s(*fields: tuple) -> T.StructType:
    """Columns as (name, type, nullable[, greatest number of characters])."""
    return T.StructType([
        T.StructField(n, t, nullable, {"max_length": length[0]} if length else {}) for n, t, nullable, *length in fields
    ])


def as_declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with exactly the declared columns, in their types and order."""
    return df.select(*(F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema))


STR, LONG, INT, DATE, BOOL = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType()
PRICE, MONEY, STAR_MONEY = T.DecimalType(18, 4), T.DecimalType(18, 2), T.DecimalType(12, 2)

OPERATIONAL = {
    "customers": _s(("customer_id", LONG, False), ("first_name", STR, False), ("last_name", STR, False),
                    ("email", STR, False), ("phone", STR, True), ("city", STR, True),
                    ("registration_date", DATE, True)),
    "products": _s(("product_id", LONG, False), ("product_name", STR, False), ("category", STR, False),
                   ("price", PRICE, False), ("stock_quantity", LONG, True)),
    "orders": _s(("order_id", LONG, False), ("customer_id", LONG, False), ("order_date", DATE, False),
                 ("total_amount", MONEY, False), ("status", STR, True), ("transaction_id", STR, False)),
    "order_items": _s(("order_item_id", LONG, False), ("order_id", LONG, False), ("product_id", LONG, False),
                      ("quantity", LONG, False), ("unit_price", PRICE, False), ("subtotal", MONEY, False)),
}

STAR = {
    "dim_customer": _s(("customer_sk", LONG, False), ("customer_id", STR, False, 50), ("full_name", STR, True, 200),
                       ("email", STR, True, 200), ("phone", STR, True, 50), ("city", STR, True, 100)),
    "dim_product": _s(("product_sk", LONG, False), ("product_id", STR, False, 50), ("name", STR, True, 200),
                      ("category", STR, True, 100), ("price", STAR_MONEY, True), ("currency", STR, True, 10),
                      ("active", BOOL, True)),
    "dim_date": _s(("date_sk", LONG, False), ("date_id", DATE, False), ("day", INT, True), ("month", INT, True),
                   ("year", INT, True), ("quarter", INT, True), ("month_name", STR, True, 20)),
    "fact_sales": _s(("sales_sk", LONG, False), ("sale_id", STR, False, 50), ("customer_id", STR, False, 50),
                     ("product_id", STR, False, 50), ("date_id", DATE, False), ("quantity", STAR_MONEY, True),
                     ("amount", STAR_MONEY, True)),
}
