"""Rearranged texts against a plain Python version. All texts are made up for these tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from sparselogit.llm.fill_in_middle import UnitTree, fill_in_middle, restored_text

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)
PICK = random.Random(5)
TEXTS = [None, "", " ", "a", "abc", "été", "éa\n\n", "one <P> mark", "a<S", "<", "P>", "x" * 3000, "é" * 700,
         "\U0001f600 ok", *["".join(PICK.choices("ab Zé,\n<SPM>1\U0001f600", k=PICK.randrange(1, 900))) for _ in range(300)]]


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(i if i != 20 else None, t, "x") for i, t in enumerate(TEXTS)] + [(4, "abc", "y")],
                                 "doc_id long, text string, form string")


def test_outputs_equal_plain_python_and_can_be_read_back(rows):
    texts = {i if i != 20 else None: t for i, t in enumerate(TEXTS)}
    got = fill_in_middle(rows).withColumn("back", restored_text("output", "form")).collect()
    assert len(got) == len(TEXTS) + 1
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    for r in got:
        text = texts[r["doc_id"]]
        assert tuple(r)[1:6] == expected(r["doc_id"], text)
        assert r["back"] == (text or "")


def test_no_rows(rows):
    assert fill_in_middle(rows.filter("false")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 5000])
def test_tree_finds_every_unit(n):
    text = "".join(random.Random(n).choices("ab é,", k=n))
    data = np.frombuffer(text.encode(), np.uint8)
    tree = UnitTree(data, np.array([0, len(data)]))
    starts = [len(text[:m.start()].encode()) for m in UNIT.finditer(text)]
    places = tree.find(np.arange(len(starts) + 1))
    assert places.tolist() == [*starts, len(data)]
    assert tree.before(places).tolist() == [list(range(len(starts) + 1)),
                                            [len(data[:p].tobytes().decode()) for p in places]]
