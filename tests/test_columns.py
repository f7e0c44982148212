"""Column rules on small rows, including odd values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kirana.functions import columns as C


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_trim_unicode_space(spark):
    got = one_col(spark, ["\t a b \n", " x ", None, "  ", "y"], C.trim_ws)
    assert got == ["a b", "x", None, "", "y"]


def test_standard_phone_styles(spark):
    values = [
        "(700) 000-0001", "07000000001", "+91 70000 00001", "+91-7000000001", "917000000001",
        "9100000001", "0700000001", "00917000000001", "12345", None, "",
    ]
    got = one_col(spark, values, C.standard_phone)
    expected = ["+91-7000000001"] * 5 + ["+91-9100000001", None, None, None, None, None]
    assert got == expected


def test_standard_date_month_first_and_fallbacks(spark):
    values = [
        "05/06/2021", "27/06/2021", "06-27-2021", "27-06-2021", "2021/6/7", "2021-6-7",
        "2021-02-30", "junk", "", None, " 2021-06-07 10:11:12 ", "7 June 2021", "N/A",
    ]
    got = one_col(spark, values, C.standard_date)
    d = dt.date
    assert got == [
        d(2021, 5, 6), d(2021, 6, 27), d(2021, 6, 27), d(2021, 6, 27), d(2021, 6, 7), d(2021, 6, 7),
        None, None, None, None, d(2021, 6, 7), d(2021, 6, 7), None,
    ]


def test_plain_decimal(spark):
    values = ["12", " -3.50 ", "+7", "1,299.00", "tbd", "NaN", "1e3", "₹12", "2.7", None, ""]
    got = one_col(spark, values, C.plain_decimal)
    assert got == [
        Decimal("12.0000"), Decimal("-3.5000"), Decimal("7.0000"), None, None, None, None, None,
        Decimal("2.7000"), None, None,
    ]


def test_truncate_to_long(spark):
    got = one_col(spark, ["2.7", "-2.7", "0.5", None], lambda c: C.truncate_to_long(C.plain_decimal(c)))
    assert got == [2, -2, 0, None]


def test_canonical_category(spark):
    values = [" FASHION ", "", None, "toys&games", "HOME & KITCHEN", "beauty-care", "electronics", " groceries"]
    got = one_col(spark, values, C.canonical_category)
    assert got == ["Fashion", "Unknown", "Unknown", "Toys&Games", "Home & Kitchen", "Beauty-Care", "Electronics", "Groceries"]


def test_price_band_edges(spark):
    values = [999.99, 1000.0, 4999.99, 5000.0, 10000.0, None]
    got = one_col(spark, values, C.price_band, "double")
    assert got == ["< 1k", "1k–5k", "1k–5k", "5k–10k", ">= 10k", ">= 10k"]


def test_full_names(spark):
    df = spark.createDataFrame([("A", "B"), (None, "B"), (None, None), ("A", None)], "f string, l string")
    rows = df.select(C.full_name_nullsafe("f", "l"), C.full_name_strict("f", "l")).collect()
    assert [tuple(r) for r in rows] == [("A B", "A B"), ("B", None), ("", None), ("A", None)]


def test_landing_date_and_month_name(spark):
    df = spark.createDataFrame([("sales_20240131_000.csv",), ("odd.csv",)], "f string")
    rows = df.select(C.landing_date("f").alias("d")).select("d", C.month_name("d")).collect()
    assert rows[0][0] == dt.date(2024, 1, 31) and rows[0][1] == "January"
    assert rows[1][0] is None


def test_year_range_reaches_parquet_scan(spark, tmp_path):
    path = str(tmp_path / "o")
    spark.createDataFrame([(dt.date(2024, 3, 1),), (dt.date(2023, 3, 1),)], "d date").write.parquet(path)
    df = spark.read.parquet(path).where(C.year_range("d", 2024))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(d,2024-01-01)" in plan
    assert df.count() == 1


def test_dates_are_only_parsed_in_formats_of_their_shape(spark):
    texts = ["2024-5-3", "05/03/2024", "21/10/2023", "10-21-2023", "21-10-2023", "2024/5/3", "2024-5-3 1:2:3", "3 May 2024",
             "\u00a0+12024-05-03\n", "0001-05-2024", "31/04/2024", "5/3/24", "yesterday", "3 May\n2024", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    every = F.coalesce(*[F.try_to_date(C.trim_ws("t"), f) for f in C.DATE_FORMATS])
    guarded = C.standard_date("t")
    assert rows.where(~every.eqNullSafe(guarded)).count() == 0
    assert str(guarded).count("rlike(") == len(C.DATE_FORMATS)


def test_trim_removes_every_kind_of_white_space(spark):
    white = [chr(c) for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F]
    rows = spark.createDataFrame([(w + "a" + w + "b" + w, "a" + w + "b") for w in white], "raw string, trimmed string")
    assert rows.where(C.trim_ws("raw") != F.col("trimmed")).count() == 0
