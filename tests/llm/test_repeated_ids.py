"""Rows that repeat an id, in the operators that compare documents. All texts are made up here."""

import random
import time

import numpy as np

from sparselogit.llm import embedding_dedup, line_dedup, suffix_dedup

DOCS = "doc_id long, text string, row_of_id string"


def words(seed, n):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(9999)}" for _ in range(n))


def test_equal_rows_keep_one_copy_of_their_bytes(spark):
    a, b, short = words(1, 60), words(2, 60), "short"
    rows = [(1, a, ""), (1, a, ""), (1, a, ""), (2, b + a, ""), (3, short, ""), (3, short, ""), (4, b, "")]
    got = suffix_dedup.remove_repeated_bytes(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["doc_id"], bytes(r["kept"]).decode()) for r in got) == [
        (1, ""), (1, ""), (1, a), (2, b), (3, short), (3, short), (4, "")]


def test_texts_under_one_id_do_not_lose_each_others_bytes_or_lines(spark):
    a, b, c = words(3, 60), words(4, 60), words(5, 60)
    rows = [(1, a, ""), (5, f"{a}\n{b}", ""), (5, f"{c}\nonly here", ""), (7, f"{a}\n{a}", "")]
    docs = spark.createDataFrame(rows, DOCS)
    kept = sorted((r["doc_id"], bytes(r["kept"]).decode()) for r in suffix_dedup.remove_repeated_bytes(docs).collect())
    lines = sorted((r["doc_id"], r["text"]) for r in line_dedup.remove_repeated_lines(docs).collect())
    # One of the two texts with id 5 is compared, the other one stays whole.
    for got, left in ((kept, f"\n{b}"), (lines, b)):
        assert (1, a) in got and (5, f"{c}\nonly here") in got and len(got) == 4
        assert (5, left) in got or (5, f"{a}\n{b}") in got


def test_equal_rows_keep_one_copy_of_their_lines(spark):
    rows = [(1, "one\n\ntwo", "x"), (1, "one\n\ntwo", "y"), (2, "two\nthree", "z"), (3, None, ""), (3, None, ""), (4, "\n", ""), (4, "\n", "")]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, DOCS))
    assert got.columns == ["doc_id", "text", "row_of_id", "lines_removed"]
    assert sorted(((r["doc_id"], r["text"], r["lines_removed"]) for r in got.collect()), key=str) == sorted([
        (1, "one\n\ntwo", 0), (1, "", 3), (2, "three", 1), (3, None, 0), (3, None, 0), (4, "\n", 0), (4, "\n", 0)], key=str)


def test_long_documents_in_another_order_align_quickly():
    for lines in ([f"line {i}" for i in range(20_000)], [f"line {i // 2}" for i in range(20_000)]):
        began = time.perf_counter()
        blocks = line_dedup.common_blocks(lines, lines[::-1])
        assert sum(n for _, n in blocks) == 20_000
        assert time.perf_counter() - began < 10


def test_vectors_that_share_an_id_have_their_own_links(spark):
    rng = np.random.default_rng(8)
    v = np.repeat(rng.normal(size=(15, 16)), 8, axis=0) + rng.normal(scale=0.05, size=(120, 16))
    v[7] = v[3]
    ids = [i // 2 * 3 if i % 5 else 7 for i in range(120)]
    rows = [(c, x.tolist(), 1) for c, x in zip(ids, v)]
    got = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    unit = v / np.linalg.norm(v, axis=1)[:, None]
    near = unit @ unit.T >= 0.98
    component = np.arange(120)
    for _ in range(120):
        component = np.array([component[near[i]].min() for i in range(120)])
    lowest = [min(c for c, k in zip(ids, component) if k == own) for own in component]
    want = [(c, int(near[i].sum()) - 1, lowest[i], lowest[i] == c) for i, c in enumerate(ids)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
