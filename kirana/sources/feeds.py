"""Readers for the landed retail feeds.

A landed feed is one row per CSV line with every CSV column as text, plus the
landing ``file_name`` and the ``line_no`` within that file (the header is
line 1).  Source order is ``(file_name, line_no)``; landing file names sort in
landing-date order.  A file may be landed twice, so whole rows can repeat.

Two forms are supported:

* a Parquet table of already landed rows (:func:`read_feed`), and
* a folder of raw CSV files (:func:`read_csv_feed`), which is turned into the
  same shape: every column read as text, never inferred, so ``0123`` stays
  ``0123``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.session import materialize

CUSTOMER_COLUMNS = ("customer_id", "first_name", "last_name", "email", "phone", "city", "registration_date")
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "price", "stock_quantity")
SALES_COLUMNS = ("transaction_id", "customer_id", "product_id", "quantity", "unit_price", "transaction_date", "status")

ORDER = ("file_name", "line_no")

#: Cell texts that stand for a missing value, as common data tools write them.
MISSING_VALUES = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN",
    "None", "n/a", "nan", "null",
)


def feed_schema(columns: Sequence[str]) -> T.StructType:
    """Schema of a landed feed: the CSV columns as text plus the position."""
    fields = [T.StructField(c, T.StringType()) for c in columns]
    fields += [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    return T.StructType(fields)


def read_feed(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a landed feed table and check that it has the expected text columns.

    Reading resolves the files at once, so a missing feed fails here, before
    any job runs.
    """
    df = spark.read.parquet(path)
    missing = [c for c in (*columns, *ORDER) if c not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    wrong = [f.name for f in df.schema.fields if f.name in columns and not isinstance(f.dataType, T.StringType)]
    if wrong:
        raise TypeError(f"{path}: feed columns must be text, not typed: {wrong}")
    return df.select(*columns, *ORDER)


def open_csv(spark: SparkSession, path: str) -> DataFrame:
    """The text lines of a folder of CSV files; fails at once if it is missing."""
    return spark.read.option("lineSep", "\n").text(path)


def read_csv_feed(
    spark: SparkSession, path: str, columns: Sequence[str], na_values: Sequence[str] = MISSING_VALUES
) -> DataFrame:
    """Read a folder of raw CSV landing files into the landed-feed shape; see :func:`csv_records`."""
    return csv_records(open_csv(spark, path), columns, na_values)


def csv_records(lines: DataFrame, columns: Sequence[str], na_values: Sequence[str] = MISSING_VALUES) -> DataFrame:
    """Turn the :func:`open_csv` lines of landing files into the landed-feed shape.

    Every column is read as text (no inference), exactly as it stands in the
    file; an empty cell and the texts in ``na_values`` are null.  Each record
    gets its landing ``file_name`` (that of the file, or of a partition folder
    ``file_name=...``) and its ``line_no`` (the header is 1, records follow).

    Quoted cells may hold line breaks and doubled quotes.  Whether a line
    starts a record depends on all quotes before it, so quotes are counted per
    chunk of a file and the counts carried into the chunks after it.  A large
    file is thereby read by many tasks.  A quote that is never closed makes the
    rest of its file one record.
    """
    name = "file_name" if "file_name" in lines.columns else "_metadata.file_name"
    chunk = Window.partitionBy("file_name", "_chunk").orderBy("_seq")
    earlier = (Window.unboundedPreceding, -1)
    so_far = chunk.rowsBetween(Window.unboundedPreceding, 0)
    blank = F.col("value").isin("", "\r")
    counted = (
        lines.select(
            F.col(name).alias("file_name"), F.col("_metadata.file_block_start").alias("_chunk"),
            F.monotonically_increasing_id().alias("_seq"), "value",
        )
        .withColumn("_quotes", F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
        .withColumn("_open", F.coalesce(F.sum("_quotes").over(chunk.rowsBetween(*earlier)), F.lit(0)) % 2)
        # Numbers of records that start in the chunk, if it begins outside (0) or inside (1) of quotes.
        .withColumn("_n0", F.count_if((F.col("_open") == 0) & ~blank).over(so_far))
        .withColumn("_n1", F.count_if((F.col("_open") == 1) & ~blank).over(so_far))
    )
    counted = materialize(counted)
    in_file = Window.partitionBy("file_name").orderBy("_chunk").rowsBetween(*earlier)
    chunks = (
        counted.groupBy("file_name", "_chunk").agg(F.sum("_quotes").alias("_quotes"), F.max("_n0").alias("_n0"), F.max("_n1").alias("_n1"))
        .withColumn("_inside", F.coalesce(F.sum("_quotes").over(in_file), F.lit(0)) % 2)
        .withColumn("_first", F.coalesce(F.sum(F.when(F.col("_inside") == 0, F.col("_n0")).otherwise(F.col("_n1"))).over(in_file), F.lit(0)))
        .select("file_name", "_chunk", "_inside", "_first")
    )
    outside = F.col("_open") == F.col("_inside")
    placed = (
        counted.join(chunks, ["file_name", "_chunk"])
        .withColumn("line_no", (F.col("_first") + F.when(F.col("_inside") == 0, F.col("_n0")).otherwise(F.col("_n1"))).cast("int"))
        .where(~(outside & blank))
    )
    complete = outside & (F.col("_quotes") % 2 == 0)
    pieces = F.array_sort(F.collect_list(F.struct("_chunk", "_seq", "value")))
    split = placed.where(~complete).groupBy("file_name", "line_no").agg(
        F.array_join(F.transform(pieces, lambda x: x["value"]), "\n").alias("value")
    )
    records = placed.where(complete).select("file_name", "line_no", "value").unionByName(split)
    schema = ", ".join(f"`{c}` string" for c in columns)
    cells = F.from_csv(F.regexp_replace("value", r"\r\z", ""), schema, {"escape": '"', "multiLine": "true", "header": "false"})
    parsed = records.select(cells.alias("_cells"), "file_name", "line_no")
    other = parsed.where((F.col("line_no") == 1) & ~F.array(*(F.col(f"_cells.{c}") for c in columns)).eqNullSafe(F.array(*map(F.lit, columns))))
    wrong = other.select("file_name").first()
    if wrong:
        raise ValueError(f"{wrong.file_name}: the header is not {','.join(columns)}")
    missing = ["", *na_values]
    return parsed.where("line_no > 1").select(
        *(F.when(~F.col(f"_cells.{c}").isin(missing), F.col(f"_cells.{c}")).alias(c) for c in columns), "file_name", "line_no"
    )
