"""The cleaning rules written as DuckDB SQL expressions.

The SQL statements in the ``*_sql`` modules state in plain SQL what some jobs
return, over the landed tables registered as views; tests run them in DuckDB
and compare with the Spark plans.  These helpers spell each rule once.
"""

# Unicode White_Space characters, as a regular-expression class.
WS = r"[\t\n\x{0B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def blank(x: str) -> str:
    return f"({x} IS NULL OR {trim(x)} = '')"


def phone(x: str) -> str:
    d = f"regexp_replace({x}, '[^0-9]', '', 'g')"
    d2 = f"(CASE WHEN length({d}) = 12 AND starts_with({d}, '91') THEN substr({d}, 3) ELSE {d} END)"
    d3 = f"(CASE WHEN starts_with({d2}, '0') THEN substr({d2}, 2) ELSE {d2} END)"
    return f"(CASE WHEN length({d3}) = 10 THEN '+91-' || {d3} END)"


DATE_FORMATS_SQL = ("%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y", "%m-%d-%Y", "%d-%m-%Y", "%Y/%m/%d", "%Y-%m-%d %H:%M:%S", "%d %B %Y")


def date(x: str) -> str:
    t = trim(x)
    parts = ", ".join(f"try_strptime({t}, '{f}')" for f in DATE_FORMATS_SQL)
    return f"CAST(coalesce({parts}) AS DATE)"


def dec(x: str) -> str:
    t = trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DECIMAL(18,4)) END)"


def category(x: str) -> str:
    t = trim(x)
    runs = f"regexp_extract_all({t}, '(\\p{{L}}+|\\P{{L}}+)')"
    cap = f"array_to_string(list_transform({runs}, lambda r: upper(r[1]) || lower(r[2:])), '')"
    return (
        f"(CASE WHEN {x} IS NULL OR {t} = '' THEN 'Unknown' "
        f"WHEN lower({t}) = 'electronics' THEN 'Electronics' "
        f"WHEN lower({t}) = 'fashion' THEN 'Fashion' "
        f"WHEN lower({t}) = 'groceries' THEN 'Groceries' "
        f"ELSE {cap} END)"
    )


def landing(x: str) -> str:
    return f"CAST(try_strptime(regexp_extract({x}, '_([0-9]{{8}})_', 1), '%Y%m%d') AS DATE)"
