"""The nested product catalog: import, queries and review updates.

A catalog document has scalar fields, a ``specs`` map whose keys differ per
product, and a ``reviews`` array of structs.  The catalog is read with a
declared schema (inference would turn ``specs`` into a sparse struct), and
review dates become ``timestamp_ntz``: ``yyyy-MM-dd`` is that midnight and
``yyyy-MM-ddTHH:mm:ssZ`` that UTC time; other text is null.

Updates never modify documents in place: :func:`append_reviews` returns the
new catalog, which the caller writes as a new snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVIEW = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("comment", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("stock", T.LongType()),
    T.StructField("specs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("reviews", T.ArrayType(REVIEW)),
])

# The documents as landed: review dates are still text.
LANDED_CATALOG_SCHEMA = T.StructType([
    *CATALOG_SCHEMA.fields[:6],
    T.StructField("reviews", T.ArrayType(T.StructType([*REVIEW.fields[:3], T.StructField("date", T.StringType())]))),
])

CATALOG_COLUMNS = tuple(f.name for f in CATALOG_SCHEMA.fields)


# Review date texts: a UTC instant with a trailing Z, or a plain day.
_REVIEW_INSTANT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})Z$"
_REVIEW_DAY = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"


def review_date(text: Column) -> Column:
    """A review date text as ``timestamp_ntz`` (null when not a known format).

    The value is built from its fields, so the session time zone (and its
    daylight-saving gaps) never shifts it; impossible dates give null.
    """
    def field(pattern: str, i: int) -> Column:
        return F.regexp_extract(text, pattern, i).cast("int")

    instant = F.when(
        text.rlike(_REVIEW_INSTANT),
        F.try_make_timestamp_ntz(*[field(_REVIEW_INSTANT, i) for i in range(1, 7)]),
    )
    day = F.when(
        text.rlike(_REVIEW_DAY),
        F.try_make_timestamp_ntz(*[field(_REVIEW_DAY, i) for i in range(1, 4)], F.lit(0), F.lit(0), F.lit(0)),
    )
    return F.coalesce(instant, day)


def read_landed_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed documents with the declared schema.

    ``fmt`` is ``parquet``, ``json`` (JSON Lines, splittable) or
    ``json-array`` (one top-level array per file).
    """
    reader = spark.read.schema(LANDED_CATALOG_SCHEMA)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.json(path)
    if fmt == "json-array":
        return reader.option("multiLine", True).json(path)
    raise ValueError(f"unknown catalog format {fmt!r}")


def import_catalog(landed: DataFrame) -> DataFrame:
    """Documents with typed review dates; arrays and maps keep null/empty as is."""
    typed = F.transform(
        "reviews",
        lambda r: F.struct(
            r["user"].alias("user"),
            r["rating"].alias("rating"),
            r["comment"].alias("comment"),
            review_date(r["date"]).alias("date"),
        ),
    )
    return landed.select(
        "product_id", "name", "category", "price", "stock", "specs",
        F.when(F.col("reviews").isNotNull(), typed).cast(T.ArrayType(REVIEW)).alias("reviews"),
    )


def find_products(catalog: DataFrame, category: str = "Electronics", below: float = 50000) -> DataFrame:
    """Name, price and stock of documents in ``category`` priced below ``below``."""
    return catalog.where((F.col("category") == category) & (F.col("price") < below)).select("name", "price", "stock")


def unnest_reviews(catalog: DataFrame) -> DataFrame:
    """One row per review with its product; documents without reviews vanish."""
    return catalog.select("product_id", "name", F.inline("reviews"))


def top_rated_products(catalog: DataFrame, min_rating: float = 4.0) -> DataFrame:
    """Products whose mean review rating is at least ``min_rating``."""
    return (
        unnest_reviews(catalog)
        .groupBy("product_id")
        .agg(F.min("name").alias("name"), F.avg("rating").alias("avgRating"))
        .where(F.col("avgRating") >= min_rating)
    )


def append_reviews(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Push new reviews onto their product's document.

    ``reviews`` has product_id, review_id, user, rating, comment and
    review_ts.  For each product exactly one document - the first by content
    when a product has several - receives the product's new reviews after its
    existing ones, ordered by review_ts then review_id; a null array becomes
    the new reviews alone.  Reviews of unknown products are dropped.
    """
    new = (
        reviews.groupBy("product_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("review_ts", "review_id", "user", "rating", "comment"))
            ).alias("_new")
        )
        .select(
            "product_id",
            F.transform(
                "_new",
                lambda r: F.struct(
                    r["user"].alias("user"),
                    r["rating"].alias("rating"),
                    r["comment"].alias("comment"),
                    r["review_ts"].alias("date"),
                ),
            ).alias("_new"),
        )
    )
    doc_order = Window.partitionBy("product_id").orderBy(
        "name", "category", "price", "stock", F.to_json("specs"), F.to_json("reviews")
    )
    ranked = catalog.withColumn("_doc", F.row_number().over(doc_order))
    joined = ranked.join(new, "product_id", "left")
    target = (F.col("_doc") == 1) & F.col("_new").isNotNull()
    return joined.select(
        *[c for c in CATALOG_COLUMNS if c != "reviews"],
        F.when(target, F.concat(F.coalesce("reviews", F.array().cast(T.ArrayType(REVIEW))), "_new"))
        .otherwise(F.col("reviews"))
        .alias("reviews"),
    )


def category_prices(catalog: DataFrame) -> DataFrame:
    """Mean price and document count per category, highest mean first."""
    return (
        catalog.groupBy("category")
        .agg(F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("product_count"))
        .orderBy(F.desc("avg_price"), "category")
    )


def rating_histogram(catalog: DataFrame) -> DataFrame:
    """Review counts per (category, rating)."""
    return (
        catalog.select("category", F.explode("reviews").alias("r"))
        .groupBy("category", F.col("r.rating").alias("rating"))
        .agg(F.count(F.lit(1)).alias("reviews"))
    )


def spec_key_usage(catalog: DataFrame) -> DataFrame:
    """Documents and distinct values per (category, specification key)."""
    return (
        catalog.select("category", F.explode("specs").alias("spec_key", "value"))
        .groupBy("category", "spec_key")
        .agg(F.count(F.lit(1)).alias("documents"), F.count_distinct("value").alias("distinct_values"))
    )


def review_monthly_stats(catalog: DataFrame) -> DataFrame:
    """Review count and mean rating per product and review month."""
    return (
        unnest_reviews(catalog)
        .where(F.col("date").isNotNull())
        .groupBy("product_id", F.trunc(F.col("date").cast("date"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating"))
    )
