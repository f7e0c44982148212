"""Dense keys, source positions, dedupe and upsert on small tables."""

from kirana.operators.dedupe import drop_exact_duplicates, first_per_key, latest_per_key
from kirana.operators.keys import assign_dense_keys, rows_before


def test_dense_keys_follow_order_at_any_partition_count(spark):
    rows = [(f"f{i % 7}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "file string, line int")
    expected = {r: k + 10 for k, r in enumerate(sorted(rows))}
    for parts in (1, 3, 16):
        got = assign_dense_keys(df.repartition(parts), ["file", "line"], "k", start=10, num_partitions=parts)
        assert {(r.file, r.line): r.k for r in got.collect()} == expected


def test_dense_keys_with_one_hot_leading_value(spark):
    rows = [("hot", i) for i in range(300)] + [("a", 1), ("z", 1)]
    df = spark.createDataFrame(rows, "file string, line int")
    keys = sorted(r.k for r in assign_dense_keys(df, ["file", "line"], "k").collect())
    assert keys == list(range(1, 303))


def test_rows_before_counts_copies(spark):
    rows = [("a", 2), ("a", 2), ("a", 3), ("b", 2), ("a", 4), ("a", 4), ("a", 4)]
    df = spark.createDataFrame(rows, "file_name string, line_no int")
    got = {(r.file_name, r.line_no): r.rows_before for r in rows_before(df, ["file_name", "line_no"]).collect()}
    assert got == {("a", 2): 0, ("a", 3): 2, ("a", 4): 3, ("b", 2): 6}


def test_first_and_latest_per_key_with_null_key(spark):
    df = spark.createDataFrame(
        [(None, 3, "x"), (None, 1, "y"), ("k", 2, "p"), ("k", 1, "q")], "key string, ord int, v string"
    )
    first = {r.key: r.v for r in first_per_key(df, ["key"], "ord").collect()}
    latest = {r.key: r.v for r in latest_per_key(df, ["key"], "ord").collect()}
    assert first == {None: "y", "k": "q"}
    assert latest == {None: "x", "k": "p"}


def test_exact_duplicates_keep_first_position(spark):
    df = spark.createDataFrame(
        [("a", None, "f2", 5), ("a", None, "f1", 9), ("b", "x", "f1", 1)], "c1 string, c2 string, file_name string, line_no int"
    )
    got = sorted(tuple(r) for r in drop_exact_duplicates(df, ["c1", "c2"], ["file_name", "line_no"]).collect())
    assert got == [("a", None, "f1", 9, 2), ("b", "x", "f1", 1, 1)]


def test_previous_value_across_partitions_with_hot_key(spark):
    from kirana.operators.sequence import previous_value

    rows = [("hot", f"f{i // 50:03d}", i, i % 7) for i in range(600)] + [("cold", "f000", 1, 5), ("cold", "f001", 1, 6)]
    df = spark.createDataFrame(rows, "k string, file string, line int, v int")
    for parts in (1, 4, 13):
        got = {(r.k, r.file, r.line): r.previous for r in previous_value(df, "k", ["file", "line"], "v", num_partitions=parts).collect()}
        want = {}
        for key in ("hot", "cold"):
            seq = sorted(r for r in rows if r[0] == key)
            for i, r in enumerate(seq):
                want[r[:3]] = seq[i - 1][3] if i else None
        assert got == want


def test_fill_require_impute(spark):
    from decimal import Decimal

    from kirana.operators.fill import fill_defaults, impute_median, require

    df = spark.createDataFrame(
        [("a", None, None), ("a", Decimal("1.00"), "x"), ("a", Decimal("2.00"), None), ("a", Decimal("10.00"), None),
         ("a", Decimal("20.00"), None), ("b", None, "y"), (None, Decimal("7.00"), None)],
        "g string, price decimal(12,2), cur string",
    )
    filled = fill_defaults(df, {"price": 0, "cur": "INR"})
    assert filled.dtypes == df.dtypes
    assert filled.where("price IS NULL OR cur IS NULL").count() == 0
    assert require(df, ["price", "cur"]).count() == 1
    imputed = {(r.g, r.price) for r in impute_median(df, "price", "g").collect()}
    assert ("a", Decimal("6.00")) in imputed
    assert ("b", Decimal("7.00")) in imputed
    assert (None, Decimal("7.00")) in imputed


def test_split_by_references_and_running_total(spark):
    from kirana.operators.fill import running_total, split_by_references

    sales = spark.createDataFrame([("c1", "p1"), ("c2", "p1"), ("c1", "p9"), (None, "p1")], "c string, p string")
    customers = spark.createDataFrame([("c1",), ("c1",)], "c string")
    products = spark.createDataFrame([("p1",)], "p string")
    kept, rejected = split_by_references(sales, [("c", customers, "c"), ("p", products, "p")])
    assert sorted(map(tuple, kept.collect())) == [("c1", "p1")]
    assert rejected.count() == 3
    months = spark.createDataFrame([(2023, 12, 5), (2024, 1, 1), (2024, 2, 2)], "y int, m int, v int")
    got = sorted(tuple(r) for r in running_total(months, "v", ["m"], by=["y"]).collect())
    assert got == [(2023, 12, 5, 5), (2024, 1, 1, 1), (2024, 2, 2, 3)]


def test_check_constraints(spark):
    from kirana.operators.audit import TableRules, check_constraints, union_all

    parent = spark.createDataFrame([(1,), (2,)], "id long")
    child = spark.createDataFrame(
        [(1, "a@x", "n"), (1, "a@x", None), (3, None, "m"), (None, "bb@x", "k")], "pid long, email string, name string"
    )
    rules = TableRules(not_null=["name", "email"], unique=[["email"]], references=[("pid", parent, "id", "parent")],
                       max_length={"email": 3})
    got = {(r.rule, r.columns): r.violations for r in union_all(check_constraints("t", child, rules)).collect()}
    assert got == {("not_null", "name"): 1, ("not_null", "email"): 1, ("max_length", "email"): 1,
                   ("unique", "email"): 2, ("references", "pid"): 2}


def test_rows_before_in_files_matches_full_ranking(spark):
    from kirana.operators.keys import rows_before_in_files

    rows = [(f"f{f}", line) for f in range(6) for line in range(2, 2 + (f * 7) % 11)]
    rows += [("f2", 3), ("f2", 3), ("f5", 2)]
    df = spark.createDataFrame(rows, "file_name string, line_no int")
    full = {(r.file_name, r.line_no): r.rows_before for r in rows_before(df, ["file_name", "line_no"]).collect()}
    targets = spark.createDataFrame([("f2", 3), ("f5", 3), ("f5", 3), ("f1", 2)], "file_name string, line_no int")
    got = {(r.file_name, r.line_no): r.rows_before for r in rows_before_in_files(df, targets).collect()}
    assert got == {k: full[k] for k in [("f2", 3), ("f5", 3), ("f1", 2)]}
