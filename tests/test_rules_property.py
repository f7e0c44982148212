"""Column rules against plain-Python models of the same rules, on generated text."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kirana.functions import columns as C

SPACES = " \t\n  "
PY_FORMATS = ("%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y", "%m-%d-%Y", "%d-%m-%Y", "%Y/%m/%d", "%Y-%m-%d %H:%M:%S", "%d %B %Y")


def model_phone(text):
    if text is None:
        return None
    d = re.sub(r"[^0-9]", "", text)
    if len(d) == 12 and d.startswith("91"):
        d = d[2:]
    if d.startswith("0"):
        d = d[1:]
    return "+91-" + d if len(d) == 10 else None


def model_date(text):
    if text is None:
        return None
    t = text.strip(SPACES)
    for f in PY_FORMATS:
        try:
            return dt.datetime.strptime(t, f).date()
        except ValueError:
            continue
    return None


def model_category(text):
    if text is None or text.strip(SPACES) == "":
        return "Unknown"
    t = text.strip(SPACES)
    fixed = {"electronics": "Electronics", "fashion": "Fashion", "groceries": "Groceries"}
    if t.lower() in fixed:
        return fixed[t.lower()]
    runs = re.findall(r"[^\W\d_]+|(?:[\W\d_])+", t)
    return "".join(r[0].upper() + r[1:].lower() if r[0].isalpha() else r for r in runs)


def evaluate(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", fn(F.col("v"))).orderBy("i").collect()]


pad = st.text(alphabet=SPACES, max_size=2)
digits = st.integers(0, 10**12).map(str)
phone = st.one_of(
    st.none(),
    st.builds(lambda p, d, s: p + d + s, st.sampled_from(["", "+91", "+91-", "0", "91", "0091", "(", "+91 "]),
              st.text(alphabet="0123456789 -()", min_size=0, max_size=14), pad),
    digits,
)
part = st.integers(0, 40).map(str)
year = st.integers(1000, 9999).map(str)
month_name = st.sampled_from(["January", "june", "SEPTEMBER", "Febuary", "May"])
date_text = st.one_of(
    st.none(),
    st.builds(lambda a, s, b, c, d, e: f"{a}{s}{b}{s}{c}{d}{e}", st.one_of(year, part), st.sampled_from("-/"),
              part, st.one_of(year, part), st.sampled_from(["", " 10:11:12", " 1:2:3"]), pad),
    st.builds(lambda d, m, y: f"{d} {m} {y}", part, month_name, year),
    st.sampled_from(["", "N/A", "yesterday", " "]),
)
category = st.one_of(
    st.none(),
    st.builds(lambda a, t, b: a + t + b, pad, st.text(alphabet="abcXYZ&- 12éß", max_size=12), pad),
    st.sampled_from(["ELECTRONICS", " fashion ", "Groceries", "toys&games", "HOME & KITCHEN"]),
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(values=st.lists(phone, min_size=1, max_size=40))
def test_phone_rule(spark, values):
    assert evaluate(spark, values, lambda c: C.standard_phone(C.trim_ws(c))) == [model_phone(v) for v in values]


@SETTINGS
@given(values=st.lists(date_text, min_size=1, max_size=40))
def test_date_rule(spark, values):
    assert evaluate(spark, values, C.standard_date) == [model_date(v) for v in values]


@SETTINGS
@given(values=st.lists(category, min_size=1, max_size=40))
def test_category_rule(spark, values):
    assert evaluate(spark, values, C.canonical_category) == [model_category(v) for v in values]
