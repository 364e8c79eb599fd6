"""Sources come near their targets even where single documents are long. All texts are made up here."""

import random

from sparselogit.llm import mixing


def test_long_documents_do_not_keep_a_source_from_its_target(spark):
    pick = random.Random(6)
    rows = [(i, "w " * (pick.choice([1, 5, 20, 60, 900]) if i % 7 else 2500), f"s{i % 6}") for i in range(420)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    per = mixing.mix_sources(docs).groupBy("source").agg({"taken": "sum", "target": "max", "size": "sum"}).toPandas()
    assert (abs(per["sum(taken)"] - per["max(target)"]) <= 0.011 * per["max(target)"]).all()
    assert mixing.apply_mix(docs).count() == mixing.mix_sources(docs).agg({"copies": "sum"}).first()[0]


def test_a_source_of_one_document_takes_it_if_that_is_nearer(spark):
    rows = [(1, "w " * 100, "a"), (2, "w " * 100, "b"), (3, "", "c"), (4, None, None)]
    got = {r["doc_id"]: r["taken"] for r in mixing.mix_sources(spark.createDataFrame(
        rows, "doc_id long, text string, source string")).collect()}
    # Of 200 words, a gets a third and b two thirds: once each is nearest.
    assert got == {1: 100, 2: 100, 3: 0, 4: 0}
