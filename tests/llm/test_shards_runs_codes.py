"""Shuffled shards, word runs and vector codes against plain versions on small rows made up here."""

import random
import re

import numpy as np
import pytest

from kirana.llm import queries
from kirana.llm.shard_shuffle import permute, read_shards, rows_at, write_shards
from kirana.llm.vector_codes import compress_vectors
from kirana.llm.word_runs import find_word_runs, runs_in


@pytest.mark.parametrize("n", [1, 2, 3, 17, 256, 1000, 65_537])
def test_permutation_is_one_to_one_and_inverted(n):
    places = permute(np.arange(n), n, seed=5)
    assert sorted(places.tolist()) == list(range(n))
    assert rows_at(places, n, seed=5).tolist() == list(range(n))
    if n > 100:
        assert (places != permute(np.arange(n), n, seed=6)).any()
        assert abs(np.corrcoef(np.arange(n), places)[0, 1]) < 0.2


def test_shards_hold_every_row_once(spark, tmp_path):
    texts = [None, "", "same", "same", "é", "x" * 200_000] + [f"t{i}" for i in range(95)]
    rows = [(None if i == 3 else i // 2, t, "taken", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string, `_path` int")
    docs.repartition(7, "_path").write.parquet(f"{tmp_path}/in")
    for name in ("a", "b"):
        write_shards(spark, f"{tmp_path}/in", f"{tmp_path}/{name}", shards=8, seed=3, rows_per_file=5)
    a, b = ([tuple(r) for r in read_shards(spark, f"{tmp_path}/in", f"{tmp_path}/{n}").collect()] for n in "ab")
    assert sorted(r[:3] for r in map(repr_row, a)) == sorted(r[:3] for r in map(repr_row, [(*r[:2], r[3], 0, 0) for r in rows]))
    assert sorted(map(repr_row, a)) == sorted(map(repr_row, b))
    slots = {}
    for *_, slot, shard in a:
        slots.setdefault(shard, []).append(slot)
    assert sorted(slots) == list(range(8)) and {len(s) for s in slots.values()} == {12, 13}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def repr_row(row):
    return tuple(map(repr, row))


def test_empty_table_gives_empty_shards(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/in")
    write_shards(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert read_shards(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == 0


def plain_runs(words):
    """Every run by comparing all words at every distance."""
    n, found = len(words), set()
    for p in range(1, n // 4 + 1):
        i = 0
        while i + p < n:
            start = i
            while i + p < n and words[i] == words[i + p]:
                i += 1
            end = i + p
            smaller = any(all(words[x] == words[x + q] for x in range(start, end - q)) for q in range(1, p))
            if i > start and end - start >= max(6, 4 * p) and not smaller:
                found.add((start, end - start, p))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_words(rng):
    """Made-up words in which pieces of many lengths repeat, some inside others."""
    words = []
    for _ in range(rng.randint(0, 5)):
        piece = [str(rng.randrange(rng.choice([1, 2, 3, 50]))) for _ in range(rng.randint(1, rng.choice([3, 12, 45])))]
        words += (piece * rng.randint(1, 9))[: rng.randint(1, 90)]
    return words


def test_runs_match_all_distances():
    rng = random.Random(4)
    for _ in range(100):
        texts = [periodic_words(rng) for _ in range(rng.choice([1, 3]))]
        got = runs_in(np.array([int(w) for t in texts for w in t], np.int64), np.array([len(t) for t in texts]))
        want, before = [], 0
        for t in texts:
            want += [(s + before, length, p) for s, length, p in plain_runs(t)]
            before += len(t)
        assert [tuple(r) for r in got.tolist()] == want


def test_runs_of_documents(spark):
    rng = random.Random(5)
    fibonacci = ["a", "a b"]
    while len(fibonacci[-1]) < 1500:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    texts = [" \t ".join(periodic_words(rng)) for _ in range(60)]
    texts += [None, "", " \n", "one", "la la la la", "la " * 6, "é é é é " * 5, fibonacci[-1], "x y " * 50_000, texts[0]]
    docs = spark.createDataFrame([(i // 2, t, "own", 9) for i, t in enumerate(texts)], "doc_id long, text string, runs string, n_words int")
    got = sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in find_word_runs(docs).collect())
    want = []
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = plain_runs(words) if len(words) < 10_000 else [(0, 100_000, 2)]
        dropped = {i for s, length, p in runs for i in range(s + p, s + length)}
        want.append((i // 2, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    assert got == sorted(want)
    assert find_word_runs(docs.where("false")).count() == 0
    best = {(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in queries.summarize_word_runs(docs.where("doc_id in (30, 34)")).collect()}
    assert {(0, None, None, None, None), (1, 0, 100_000, 2, 50_000_000)} <= best


def plain_codes(rows, parts, entries, rounds):
    """Lloyd's rounds with every distance computed, on whole numbers."""
    x = np.array([np.floor(np.array(v, np.float64) * 1024).astype(int) for _, v in rows]).reshape(len(rows), parts, -1)
    books = x[:entries].copy()
    for step in range(rounds + 1):
        distance = ((x[:, None] - books[None]) ** 2).sum(3)
        codes = distance.argmin(1)
        if step < rounds:
            for part in range(parts):
                for e in range(len(books)):
                    mine = x[codes[:, part] == e, part]
                    if len(mine):
                        books[e, part] = mine.sum(0) // len(mine)
    return codes, distance.min(1).sum(1), books.transpose(1, 0, 2)


@pytest.mark.parametrize("entries", [3, 16, 256])
def test_codes_match_full_comparisons(spark, entries):
    rng = np.random.default_rng(6)
    vectors = [v.tolist() for v in np.round(rng.normal(size=(180, 8)), 1).astype(np.float32)]
    vectors += [vectors[0]] * 40 + [[0.0] * 8] * 3
    rows = list(enumerate(vectors))
    odd = [
        (900, None), (-1, [float("nan")] * 8), (901, [1.0] * 7 + [float("inf")]), (902, [None] + [1.0] * 7),
        (903, []), (904, [1.0] * 4), (905, [1.0] * 7),
    ]
    table = spark.createDataFrame([(i, v, "x", "y") for i, v in rows + odd], "vec_id long, embedding array<float>, codes string, label string")
    got, books = compress_vectors(table.repartition(4), keep=["label"], entries=entries)
    codes, error, want = plain_codes(rows, 4, entries, 4)
    assert (books == want).all()
    assert {r.vec_id: (list(r.codes), r.error) for r in got.collect()} == {
        i: (codes[i].tolist(), error[i]) for i, _ in rows
    }
    none, books = compress_vectors(table.where("vec_id > 899"), entries=entries, parts=8)
    assert none.count() == 0 and books.shape[1] == 0
