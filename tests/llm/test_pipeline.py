"""The chained stages over small tables, odd rows and no rows. All texts are made up for these tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentences(seed, n):
    pick = random.Random(seed)
    return "\n".join(" ".join(pick.choice(["river", "stone", "walks", "quietly", "the", "old", "bridge", "sees", "light"])
                              for _ in range(9)) + f" {pick.randrange(10**6)}." for _ in range(n))


@pytest.fixture()
def folder(spark, tmp_path):
    def write(rows):
        labels = [(i, int(not (t or "").startswith("#")), 0) for i, t, *_ in dict((r[0], r) for r in rows if r[0] is not None).values()]
        spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)
    return write


def test_stages_hand_on_what_they_keep(spark, folder):
    rows = [(i, sentences(i, 12) if i % 4 else "# $$ 77 !! %% " * 30, "en", "ab"[i % 2], 0) for i in range(1, 121)]
    copied = rows[4][1]
    rows += [(200, copied, "en", "a", 0), (201, sentences(201, 12) + "\n" + copied.split("\n")[0], "en", "b", 0),
             (201, "another text with this id", "en", "b", 0), (None, sentences(300, 12), None, None, 0),
             (202, None, "en", "a", 0), (203, "", None, "b", 0)]
    out = corpus_pipeline.run(spark, folder(rows)).toPandas()
    assert out.columns.tolist() == [*[c.split()[0] for c in SCHEMA.split(", ")], "token_ids"]
    texts = dict(zip(out.doc_id, out.text))
    assert 200 not in texts and not any((t or "").startswith("#") for t in out.text)
    assert copied.split("\n")[0] not in texts.get(201, "")
    assert len(texts) > 40 and all(len(t) > 0 for t, text in zip(out.token_ids, out.text) if text)


def test_no_documents(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).count() == 0
