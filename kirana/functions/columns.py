"""Column expressions used by the cleaning jobs and reports.

Every function takes and returns a ``Column`` built from Spark's own
functions, so the work stays inside the JVM and whole-stage code generation.
ANSI mode is on by default in Spark 4, so dirty text is parsed with the
``try_`` family, which yields null instead of failing the job.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters with the Unicode White_Space property: spaces, no-break spaces,
# tabs and newlines.
_WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# Date formats tried in order; the first that yields a valid calendar date
# wins.  Month-first comes before day-first, so ambiguous dates such as
# 05/03/2024 read as 3 May.
DATE_FORMATS: tuple[str, ...] = (
    "yyyy-M-d",
    "M/d/yyyy",
    "d/M/yyyy",
    "M-d-yyyy",
    "d-M-yyyy",
    "yyyy/M/d",
    "yyyy-M-d H:m:s",
    "d MMMM yyyy",
)

# Text that the fields of a date format can match.
_DATE_FIELDS = {
    "yyyy": "[+-]?[0-9]{4,}", "M": "0*(?:[1-9]|1[0-2])", "d": "0*(?:[1-9]|[12][0-9]|3[01])",
    "H": "[0-9]+", "m": "[0-9]+", "s": "[0-9]+",
}

# Category spellings with a fixed canonical label (trimmed, lower-cased key).
CATEGORY_LABELS: dict[str, str] = {
    "electronics": "Electronics",
    "fashion": "Fashion",
    "groceries": "Groceries",
}

# Price band edges (exclusive upper bounds) and labels; the dash is U+2013.
PRICE_BAND_EDGES: tuple[int, ...] = (1000, 5000, 10000)
PRICE_BAND_LABELS: tuple[str, ...] = ("< 1k", "1k–5k", "5k–10k", ">= 10k")

# Plain decimal text: optional sign, digits, optional fraction.
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode white space; null stays null."""
    return F.btrim(_col(c), F.lit(_WHITE_SPACE))


def is_blank(c: ColumnOrName) -> Column:
    """True when the value is null or only white space."""
    col = _col(c)
    return col.isNull() | (trim_ws(col) == "")


def standard_phone(c: ColumnOrName, country: str = "91", length: int = 10) -> Column:
    """Standardize a phone number to ``+<country>-<digits>``.

    Keep the digits; if there are exactly ``length + len(country)`` digits
    starting with the country code, drop it; then drop one leading ``0``; if
    ``length`` digits remain the result is ``+91-`` and the digits, else null.
    """
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    with_cc = length + len(country)
    no_cc = F.when(
        (F.length(digits) == with_cc) & digits.startswith(country),
        F.substring(digits, len(country) + 1, length),
    ).otherwise(digits)
    no_zero = F.when(no_cc.startswith("0"), F.substring(no_cc, 2, 1 << 30)).otherwise(no_cc)
    return F.when(F.length(no_zero) == length, F.concat(F.lit(f"+{country}-"), no_zero))


def _date_shape(date_format: str) -> str:
    """A pattern that every text of ``date_format`` matches."""
    parts = re.findall(r"([A-Za-z])(\1*)|([^A-Za-z]+)", date_format)
    return "(?s)^" + "".join(re.escape(gap) if gap else _DATE_FIELDS.get(a + more, ".+") for a, more, gap in parts) + "$"


def standard_date(c: ColumnOrName, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse trimmed text with the first format that gives a valid date.

    A failed parse costs far more than a pattern, so a format is only tried on
    text of its shape.
    """
    t = trim_ws(c)
    return F.coalesce(*[F.when(t.rlike(_date_shape(f)), F.try_to_date(t, f)) for f in formats])


def plain_decimal(c: ColumnOrName, precision: int = 18, scale: int = 4) -> Column:
    """Trimmed plain decimal text as a decimal, else null.

    Thousands separators, currency signs, words, ``NaN`` and exponents are
    rejected; only an optional sign, digits and an optional fraction pass.
    """
    t = trim_ws(c)
    return F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def truncate_to_long(c: ColumnOrName) -> Column:
    """Truncate a decimal toward zero and return a bigint."""
    col = _col(c)
    return F.when(col >= 0, F.floor(col)).otherwise(F.ceil(col)).cast("bigint")


def capitalize_letter_runs(c: ColumnOrName) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Unlike ``initcap``, a run restarts after any non-letter, so ``toys&games``
    becomes ``Toys&Games`` and ``beauty-care`` becomes ``Beauty-Care``.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
    )
    return F.array_join(cased, "")


def canonical_category(
    c: ColumnOrName,
    labels: dict[str, str] | None = None,
    default: str = "Unknown",
) -> Column:
    """Canonical category label.

    Null or blank gives ``default``; a known spelling (trimmed, lower case)
    gives its fixed label; anything else is the trimmed text with each run of
    letters capitalized.
    """
    labels = CATEGORY_LABELS if labels is None else labels
    t = trim_ws(c)
    pairs = []
    for k, v in labels.items():
        pairs += [F.lit(k), F.lit(v)]
    mapped = F.try_element_at(F.create_map(*pairs), F.lower(t)) if pairs else F.lit(None)
    return (
        F.when(_col(c).isNull() | (t == ""), F.lit(default))
        .otherwise(F.coalesce(mapped, capitalize_letter_runs(t)))
    )


def full_name_nullsafe(first: ColumnOrName, last: ColumnOrName) -> Column:
    """``first last`` with a null part as empty text, outer spaces removed."""
    return F.trim(F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit(""))))


def full_name_strict(first: ColumnOrName, last: ColumnOrName) -> Column:
    """``first last``, null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def month_name(d: ColumnOrName) -> Column:
    """Full English month name of a date (``January`` ... ``December``)."""
    return F.date_format(_col(d), "MMMM")


def price_band(
    c: ColumnOrName,
    edges: Sequence[float] = PRICE_BAND_EDGES,
    labels: Sequence[str] = PRICE_BAND_LABELS,
) -> Column:
    """Band a value by exclusive upper edges; null falls in the last band."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need exactly one more label than edges")
    col = _col(c)
    expr = None
    for edge, label in zip(edges, labels):
        cond = col < F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def landing_date(file_name: ColumnOrName) -> Column:
    """The landing date coded as ``_YYYYMMDD_`` in a landing file name."""
    return F.try_to_date(F.regexp_extract(_col(file_name), r"_([0-9]{8})_", 1), "yyyyMMdd")


def line_amount(quantity: ColumnOrName, unit_price: ColumnOrName, scale: int = 2) -> Column:
    """Quantity times unit price, rounded half-even to ``scale`` places."""
    return F.bround(_col(quantity) * _col(unit_price), scale)


def year_range(c: ColumnOrName, year: int) -> Column:
    """``c`` lies in calendar ``year``, written as a range so it reaches the scan."""
    col = _col(c)
    return (col >= F.lit(f"{year}-01-01").cast("date")) & (col < F.lit(f"{year + 1}-01-01").cast("date"))
