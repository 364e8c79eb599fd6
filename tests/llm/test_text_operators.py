"""Text operators on small rows built here, odd ones included, against plain Python.

All texts, keys and tokens are made up for these tests.
"""

import base64
import json
import random
import re
import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from sparselogit.llm import (
    components, embedding_dedup, fingerprints, language_id, line_dedup, mixing, quality, secret_scan, subword,
    suffix_dedup,
)
from sparselogit.llm.hashing import shingle_sets

DOCS = "doc_id long, text string, lang string, source string, band long, component long"


def words(seed, n, pool=400):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(pool)}" for _ in range(n))


BASE = words(1, 120)
ODD_TEXTS = [
    None, "", "  \n\t ", "one", "one", "Two words", BASE, BASE, BASE.upper(), BASE + " more at the end",
    words(2, 80) + "\n" + BASE, "é" * 300, "é" * 300 + " tail", words(3, 3000), "▁ odd  spaces ", "tab\there\nthere",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows with extra columns whose names the operators use inside."""
    rows = [(i, t, None if i % 5 == 0 else "xy"[i % 2], None if i % 7 == 0 else "abc"[i % 3], 1, 2)
            for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 7), (9, 8), (8, 9)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = {i: 20 for i in range(20, 61)} | {i: 100 for i in range(100, 130)} | {8: 8, 9: 8}
    assert got == want


def test_components_that_are_stars_take_no_round(spark, monkeypatch):
    stored = []
    store = components.store
    monkeypatch.setattr(components, "store", lambda df, name: stored.append(name) or store(df, name))
    stars = spark.createDataFrame([(1, 2), (3, 1), (7, 8)], "a long, b long")
    assert dict(map(tuple, components.connected_components(stars).collect())) == {1: 1, 2: 1, 3: 1, 7: 7, 8: 7}
    assert len(stored) == 1


def test_mix_meets_targets_and_reruns_agree(spark, empty):
    rows = [(i, words(i, 1 + i % 40) if i % 11 else None, ("big" if i % 3 else f"s{i % 6}") if i % 13 else None)
            for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).toPandas()
    assert got.equals(mixing.mix_sources(docs.repartition(5)).toPandas().set_index("doc_id").loc[got.doc_id].reset_index())
    per = got.groupby(got.source.fillna("~")).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (per.taken - per.target).abs().max() <= 40 and (got.taken <= 3 * got["size"]).all()
    assert abs(per.target.sum() - per["size"].sum()) < 1e-6 * per["size"].sum()
    assert mixing.mix_sources(empty).count() == 0
    mixed = mixing.apply_mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == int(got.copies.sum())


def test_rows_without_an_id_stay(spark):
    rows = [(None if i % 3 else i, words(i, 30), "ab"[i % 2]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    wanted, got = mixing.mix_sources(docs).toPandas(), mixing.apply_mix(docs).toPandas()
    assert len(got) == wanted.copies.sum() and got.doc_id.isna().sum() == wanted[wanted.doc_id.isna()].copies.sum() > 0
    per = wanted.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (per.taken - per.target).abs().max() <= 15
    same = spark.createDataFrame([(1, BASE), (None, BASE), (None, None), (2, BASE)], "doc_id long, text string")
    left = [(r["doc_id"], r["n_removed"], bytes(r["kept"]).decode()) for r in suffix_dedup.remove_repeated_bytes(same).collect()]
    assert sorted(left, key=str) == sorted([(1, 0, BASE), (2, len(BASE), ""), (None, 0, BASE), (None, 0, "")], key=str)


def test_lines_go_from_later_documents_only(spark, docs, empty):
    a, b, c = "a first line of five words", "another line with some more words", "the third line ends this text"
    rows = [(1, f"{a}\n{b}"), (2, f"own line here that stays\n{a}\n{b}\nlast"), (3, f"{c}\n{c}"), (4, "last"), (5, None),
            (6, ""), (7, f"{b}\n{c}")]
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in
           line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (f"{a}\n{b}", 0), 2: ("own line here that stays\nlast", 2), 3: (f"{c}\n{c}", 0), 4: ("", 1),
                   5: (None, 0), 6: ("", 0), 7: ("", 2)}
    assert line_dedup.remove_repeated_lines(docs).count() == len(ODD_TEXTS)
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_short_lines_go_too(spark):
    # The last document's lines were first in different documents; its blank line follows one of its own.
    rows = [(1, "All rights reserved.\nfirst"), (2, "Contact us\nsecond"), (3, "third\n\nContact us\nAll rights reserved.")]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {1: rows[0][1], 2: rows[1][1], 3: "third\n"}


def test_patience_blocks_are_common_and_in_order():
    pick = random.Random(4)
    for _ in range(200):
        x, y = ([pick.randrange(12) for _ in range(pick.randrange(15))] for _ in range(2))
        blocks = line_dedup.patience_blocks(x, y)
        assert all(x[i:i + n] == y[j:j + n] and n for i, j, n in blocks)
        assert all(i + n <= i2 and j + n <= j2 for (i, j, n), (i2, j2, _) in zip(blocks, blocks[1:]))


def test_common_blocks_cover_every_shared_line():
    pick = random.Random(5)
    for _ in range(200):
        x, y = ([pick.randrange(12) for _ in range(pick.randrange(15))] for _ in range(2))
        covered = sorted(k for j, n in line_dedup.common_blocks(x, y) for k in range(j, j + n))
        assert covered == [k for k, line in enumerate(y) if line in x]


def _der(tag, content):
    size = len(content)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")) + content


def test_secrets_are_confirmed_by_structure(docs, empty):
    rsa = _der(0x30, _der(2, b"\0") + b"".join(_der(2, bytes([k + 1] * 30)) for k in range(8)))
    key = base64.b64encode(rsa).decode()
    head = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    plain = base64.urlsafe_b64encode(json.dumps({"name": "x"}).encode()).decode().rstrip("=")
    kinds = lambda text: [k for _, _, k in secret_scan.find_secrets(text)]
    assert kinds(f"x {key} y") == ["key"] and kinds(f"x {key[:-8]} y") == []
    assert "key" in kinds(rsa.hex()) and kinds(f"{head}.e30.c2ln") == ["signed"] and kinds(f"{plain}.e30.c2ln") == []
    assert kinds("Api_Key = 'abcdefghijkl'") == ["assign"] and kinds("ſecret=abcdefghijklmn") == []
    assert secret_scan.find_secrets("é AKIA" + "A" * 14) == [(2, 20, "access")]
    assert secret_scan.scan_secrets(docs).count() == len(ODD_TEXTS) and secret_scan.scan_secrets(empty).count() == 0


def test_only_texts_that_may_hold_secrets_are_searched(monkeypatch):
    """Made-up secrets, each as short as it can be, in odd surroundings; the last character decides."""
    key = lambda n: _der(0x30, _der(2, b"\1") + _der(4, b"\xab" * n) + _der(0xA0, b"\xab" * 3))  # n + 12 bytes
    head = base64.urlsafe_b64encode(b'{"alg":""}').decode().rstrip("=")
    found = ["pAssWd:abcdefghijkl", "API_KEY\"  =  'a.b-c_d/e+f=", "apikey=" + "=" * 12, "AKIA" + "Z" * 14, "0123456789abcdef",
             base64.b64encode(key(18)).decode(), key(20).hex().upper(), f"{head}.a.b"]
    missed = [t[:-1] for t in found]
    texts = [None, "", "ſecret=abcdefghijkl", *missed, *found, *(f"é\0\n{t}\n" for t in found), *ODD_TEXTS]
    want = [secret_scan.find_secrets(t or "") for t in texts]
    assert all(want[11:27]) and not any(want[:11])
    calls, find = [], secret_scan.find_secrets
    monkeypatch.setattr(secret_scan, "find_secrets", lambda text: calls.append(text) or find(text))
    batch = pa.record_batch({"doc_id": pa.array(range(len(texts))), "text": pa.array(texts)})
    got, = secret_scan._scan([batch])
    rows = zip(*(got.column(c).to_pylist() for c in ("starts", "ends", "kinds")))
    assert [list(zip(*row)) for row in rows] == want
    assert set(found) <= set(calls) and not set(ODD_TEXTS) & set(calls)


def test_keys_are_found_however_their_lines_are_written():
    """The keys are made up: right lengths, meaningless numbers."""
    rsa = _der(0x30, _der(2, b"\0") + b"".join(_der(2, bytes([k + 1] * 30)) for k in range(8)))  # 262 bytes
    part = lambda data: struct.pack(">I", len(data)) + data
    ssh = secret_scan.OPENSSH + part(b"none") * 2 + part(b"") + struct.pack(">I", 1) + part(b"p" * 51) + part(b"s" * 136)
    wrap = lambda data, n=64: re.findall(f".{{1,{n}}}", base64.b64encode(data).decode())
    for lines in (wrap(rsa), wrap(ssh)):
        pem = ["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----", ""]
        body, bare = "\n".join(lines), "\n".join(lines).rstrip("=")
        file = "\n".join(pem).encode()
        service = json.dumps({"private_key": "\n".join(pem)})
        inside = {
            "\n".join(pem): body, service: body.replace("\n", "\\n"), json.dumps(service): body.replace("\n", "\\\\n"),
            "\r\n".join(pem): body.replace("\n", "\r\n"), "key: |\n  " + "\n  ".join(pem): body.replace("\n", "\n  "),
            f"tls.key: {''.join(wrap(file, 9999))}\n": "".join(wrap(file, 9999)),
            f"{bare}\nNext line": bare, f"{'ab' * 21}\n{bare}\n{'cd' * 20}\nand": bare,
            f"data: {''.join(wrap(service.encode(), 9999))}": "".join(wrap(service.encode(), 9999)),
        }
        for text, key in inside.items():
            found = [text[a:b] for a, b, kind in secret_scan.find_secrets(text) if kind == "key"]
            assert found == [key], text
        two = f"{bare}\n{body}\n"
        assert [two[a:b] for a, b, kind in secret_scan.find_secrets(two) if kind == "key"] == [bare, body]
        # A whole file in lines, after a line that shifts it.
        text = "x" * 41 + "\n" + "\n".join(wrap(file, 76))
        (a, b, _), = secret_scan.find_secrets(text)
        assert lines[1] in base64.b64decode(text[a:b].replace("\n", "") + "==").decode("latin-1")


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 16))
    v = np.repeat(base, 12, axis=0) + rng.normal(scale=0.06, size=(144, 16))
    v[5] = v[4]
    rows = [(i, x.tolist(), i % 2) for i, x in enumerate(v)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    rows += [(200 + i, x, 0) for i, x in enumerate(odd)] + [(300, v[0].tolist(), None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r["n_links"] for r in embedding_dedup.near_duplicate_vectors(df).collect()}
    unit = v / np.linalg.norm(v, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (np.arange(144)[:, None] % 2 == np.arange(144) % 2)
    assert near.sum() > 200 and got == {r[0]: int(near[r[0]].sum()) - 1 if r[0] < 144 else 0 for r in rows}


def test_fingerprints_estimate_likeness_and_merge(spark, docs, empty):
    a, b = words(5, 4000, 10**6), words(6, 4000, 10**6)
    df = spark.createDataFrame([(a, a + " " + b, b, None, "")], "a string, ab string, b string, none string, blank string")
    r = fingerprints.add_fingerprints(df, {c: f"f_{c}" for c in df.columns}).select(
        fingerprints.likeness("f_a", "f_ab"), fingerprints.containment("f_a", "f_ab"), fingerprints.likeness("f_a", "f_b"),
        fingerprints.likeness("f_none", "f_blank"), fingerprints.likeness(fingerprints.merged("f_a", "f_b"), "f_ab")).first()
    assert r[0] == pytest.approx(0.5, abs=0.05) and r[1] > 0.98 and r[2] == 0 and r[3] == 1 and r[4] > 0.98
    assert fingerprints.add_fingerprints(docs, {"text": "mark"}).count() == len(ODD_TEXTS)
    assert fingerprints.add_fingerprints(empty, {"text": "mark"}).count() == 0


def test_fingerprints_hold_the_lower_half_of_the_hashes(spark, docs):
    """Also for texts without words, alone or among others."""
    hashes, bounds = (x.tolist() for x in shingle_sets(pa.array(ODD_TEXTS), 5))
    sets = [hashes[a:b] for a, b in zip(bounds, bounds[1:])]
    want = [",".join(f"{x >> 20:011x}" for x in [x for x in s if x < 1 << 63] or s[:1]) for s in sets]
    made = fingerprints.text_fingerprints(pa.array(ODD_TEXTS))
    assert made.to_pylist() == want and min(map(len, want)) == 0 and any(x[:1] >= "8" for x in want)
    assert fingerprints.text_fingerprints(pa.array([None, " "], pa.string())).to_pylist() == ["", ""]
    got = {r["doc_id"]: r["mark"] for r in fingerprints.add_fingerprints(docs, {"text": "mark"}).collect()}
    assert got == dict(enumerate(want))


def test_likeness_of_odd_fingerprints(spark):
    rows = [("", ""), ("", "1"), ("1,2", "2,3"), ("1,1,2", "1,2,2"), (None, "1"), (None, None), ("", None)]
    alike = spark.createDataFrame(rows, "a string, b string").select(fingerprints.likeness("a", "b").alias("x"))
    assert [r["x"] for r in alike.collect()] == [1.0, 0.0, 1 / 3, 1.0, None, None, None]
    # Spark makes what a condition's branches need anew, here all hashes of both texts.
    assert "CASE" not in alike._jdf.queryExecution().optimizedPlan().toString()


def test_short_texts_are_found_in_long_ones(spark):
    long = words(7, 3000, 10**6).split()
    rows = [(" ".join(long[i:i + n]), " ".join(long)) for n in (5, 12, 30) for i in range(0, 2900, 29)]
    marked = fingerprints.add_fingerprints(spark.createDataFrame(rows, "part string, whole string"), {"part": "p", "whole": "w"})
    got = [r[0] for r in marked.select(fingerprints.containment("p", "w")).collect()]
    assert set(got) == {1.0, None}  # null, not 0, where nothing is known
    assert None not in got[200:] and got[100:200].count(None) <= 3 and got[:100].count(None) < 70


def test_repeated_bytes_equal_a_plain_search(docs, empty):
    seen, want = set(), {}
    for i, text in enumerate(ODD_TEXTS):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = True
            seen.add(data[p:p + 100])
        want[i] = (len(data), int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes())
    got = suffix_dedup.remove_repeated_bytes(docs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in got} == want
    assert suffix_dedup.remove_repeated_bytes(empty).count() == 0


def test_languages_of_held_out_texts(spark, empty):
    pools = {"aa": "kato miru sena toka".split(), "bb": "wrench dwelt thrum glyph".split()}
    pick = random.Random(8)
    rows = [(i, " ".join(pick.choices(pools[x], k=12)), x) for i in range(300) for x in [("aa", "bb")[i % 2]]]
    df = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 34!", None), (902, "", None)],
                               "doc_id long, text string, lang string")
    tagger = language_id.fit_language_model(df.filter("doc_id < 200"))
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify_languages(df, tagger).collect()}
    assert sum(got[i][0] == x for i, _, x in rows[200:]) >= 97
    assert {got[i] for i in (900, 901, 902)} == {("und", 0.0)} and all(0 <= s <= 1 for _, s in got.values())
    assert language_id.fit_language_model(empty) is None


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    tagger, data = language_id.ByteTagger(["a", "b"]), rng.integers(0, 256, (6, 5)).astype(np.uint8)
    layer = tagger.forward
    layer.weights = {k: v.astype(np.float64) for k, v in layer.weights.items()}
    pull = rng.normal(size=(6, 2, 5))
    value = lambda: sum((pull[t] * (layer.weights["out"] @ s[-1])).sum() for t, s in enumerate(layer.steps(data)))
    slopes = layer.gradients(data, list(layer.steps(data)), pull)
    for name, at in (("state", (3, 2)), ("state", (20, 1)), ("out", (1, 4)), ("bytes", (9, int(data[2, 3])))):
        layer.weights[name][at] += 1e-3
        up = value()
        layer.weights[name][at] -= 2e-3
        down = value()
        layer.weights[name][at] += 1e-3
        assert slopes[name][at] == pytest.approx((up - down) / 2e-3, rel=0.02, abs=2e-3)


def test_quality_of_held_out_texts(spark, docs, empty):
    rows = [(i, words(i, 60) + "." if i % 2 else " ".join(["BUY NOW!!!"] * (20 + i % 9)), i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(quality.document_statistics(df), df.filter("doc_id < 120"))
    got = {r["doc_id"]: r["predicted"] for r in quality.score_quality(quality.document_statistics(df), model).collect()}
    assert all(got[i] == q for i, _, q in rows[120:])
    scores = quality.score_quality(quality.document_statistics(docs), model).collect()
    assert len(scores) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in scores)
    none = quality.fit_quality(quality.document_statistics(empty), df.limit(0))
    assert quality.keep_good(docs, none).count() == len(ODD_TEXTS)


def test_pieces_equal_the_public_library_and_round_trip(docs, empty):
    path = subword.default_model()
    both = subword.decode_pieces(subword.encode_pieces(docs, path), path)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in both.collect():
        assert r["token_ids"] == (None if r["text"] is None else library.encode(r["text"]))
        assert r["decoded"] == (None if r["text"] is None else r["text"].replace("▁", " "))
    assert subword.encode_pieces(empty, path).count() == 0


def test_unigram_model_equals_the_public_library():
    """A small unigram model, written by hand in the model file's format."""
    field = lambda number, data: bytes([number << 3 | 2, len(data)]) + data
    pieces = [("<unk>", 0, 2), ("▁", -3, 1), ("a", -2, 1), ("b", -2.5, 1), ("ab", -3.1, 1), ("▁a", -3.3, 1), ("ba", -4.2, 1),
              ("abab", -7.5, 1)]
    data = b"".join(field(1, field(1, p.encode()) + b"\x15" + struct.pack("<f", s) + bytes([0x18, k])) for p, s, k in pieces)
    data += field(2, bytes([0x18, 1])) + field(3, field(1, b"identity") + bytes([0x18, 1, 0x20, 0]))
    library = sentencepiece.SentencePieceProcessor(model_proto=data)
    model = subword.PieceModel(data)
    trellis, pick = subword.Trellis(model), random.Random(2)
    for text in ["".join(pick.choices("ab ", k=9)) for _ in range(200)]:
        got = [i for w in model.words.findall(model.marked(text)) for i in trellis.encode(w)]
        assert got == library.encode(text), text


def test_shingle_sets_equal_plain_python():
    _, bounds = shingle_sets(pa.array(ODD_TEXTS), 5)
    assert np.diff(bounds).tolist() == [len(shingles(t)) for t in ODD_TEXTS]
