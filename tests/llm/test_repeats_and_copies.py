"""Repeated strings and near copies against brute force, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from almanac.llm.near_copies import COMPONENTS, PAIR, drop_near_copies, near_copy_classes, shingle_bags, signatures
from almanac.llm.repeats import document_repeats, phrases, remove_repeats, repeated_spans
from almanac.sources.storage import ScratchTables

RNG = random.Random(3)
WORDS = ["".join(RNG.choices("abcdeéß", k=RNG.randint(2, 8))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RNG.choices(WORDS, k=n))


SHARED = prose(120)
TEXTS = [
    None, "", "short", "short", "a" * 1500, "xy" * 700, f"{prose(50)} {SHARED} {prose(60)}", f"{SHARED[:450]} {prose(80)}",
    f"{prose(9)} {SHARED[30:]}", f"{SHARED} {prose(5)} {SHARED}", prose(300), "é" * 399, *[f"{prose(3)} {SHARED[k : k + 410]} {prose(3)}" for k in range(8)],
]


def kept_by_brute_force(texts: list[str | None], length: int) -> list[bytes]:
    raws = [(t or "").encode() for t in texts]
    seen = Counter(raw[i : i + length] for raw in raws for i in range(len(raw) - length + 1))
    out = []
    for raw in raws:
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - length + 1):
            if seen[raw[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append(bytes(np.frombuffer(raw, np.uint8)[~gone]))
    return out


def test_remove_repeats_equals_brute_force(documents, tmp_path):
    docs = documents(TEXTS)
    rows = {r.doc_id: r for r in remove_repeats(docs, str(tmp_path)).collect()}
    assert len(rows) == len(TEXTS) and rows[0].text is None and rows[3].label == "x"
    for i, kept in enumerate(kept_by_brute_force(TEXTS, 400)):
        assert (rows[i].text or "").encode() == kept.decode("utf-8", "ignore").encode(), i


def test_repeated_rows_and_empty_tables(spark, documents, tmp_path):
    text = prose(100)
    twice = spark.createDataFrame([(None, text), (None, text), (1, prose(100))], "doc_id long, text string")
    assert sorted(len(r.text) for r in remove_repeats(twice, str(tmp_path)).collect())[:2] == [0, 0]
    assert remove_repeats(documents(["x"]).limit(0), str(tmp_path)).count() == 0


def test_repeated_passages_of_few_bytes(spark, documents, tmp_path):
    short = [w for w in WORDS if len(w.encode()) < 7]
    passage, almost = (RNG.choices(short, k=k) for k in (51, 50))
    assert len(" ".join(passage).encode()) < 400
    own = [[f"{k}x{i}" for i in range(60)] for k in range(7)]
    texts = [*[" ".join([*a[:30], *passage, *a[30:]]) for a in own[:2]], "\u00a0\n".join([*own[2], *passage]), *[" ".join([*a, *almost]) for a in own[3:5]], " ".join(own[5]), None]
    texts += [f"{'ß' * 250} {k}" for k in "ab"]  # long, but one word
    docs = documents(texts)
    rows = sorted(corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path)).collect())
    assert [(r.text or "").split() for r in rows] == [*own[:3], *[[*a, *almost] for a in own[3:5]], own[5], [], ["a"], ["b"]]


def test_phrases_depend_only_on_content():
    passage = prose(300).encode()
    one, other = (phrases([lead + passage]) for lead in (b"", b"other words come first "))
    assert len(set(one[4].tolist()) & set(other[4].tolist())) >= len(one[4]) - 3


def classes_by_brute_force(texts: list[str | None]) -> list[int]:
    def bag(text: str) -> Counter:
        words = text.lower().split()
        return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words))))

    bags = [bag(t or "") for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            union = (a | b).total()
            if (texts[i] or "") == (texts[j] or "") or (union and (a & b).total() / union >= 0.8):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_near_copy_classes_equal_brute_force(documents, tmp_path):
    base = prose(200).split()

    def edited(changes: int) -> str:
        words = list(base)
        for _ in range(changes):
            words[RNG.randrange(len(words))] = "changed"
        return " ".join(words)

    line = "one two three four five six"
    texts = [None, "", "a b", "A  b", prose(100), *[edited(k % 4) for k in range(12)], *[edited(30) for _ in range(4)], f"{line} " * 40, f"{line} " * 36, f"{line} " * 5]
    rows = near_copy_classes(documents(texts), str(tmp_path)).collect()
    assert [r.class_id for r in sorted(rows)] == classes_by_brute_force(texts)
    kept = drop_near_copies(documents(texts), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(classes_by_brute_force(texts)))


def test_large_family_of_copies_that_overlap_just_enough(documents, tmp_path):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(300)]
    texts = []
    for k in range(240):
        words = list(base)
        for place in rng.sample(range(300), 4 + k % 2):
            words[place] = f"x{k}"
        texts.append(" ".join(words))
    want = classes_by_brute_force(texts)
    assert 2 < len(set(want)) < 200
    assert [r.class_id for r in sorted(near_copy_classes(documents(texts), str(tmp_path)).collect())] == want


def test_shingles_of_one_document_are_not_stored(documents, tmp_path, monkeypatch):
    store, rows = ScratchTables.store, []

    def counted(self, df, files=None):
        stored = store(self, df, files)
        if "element" in stored.columns:
            rows.append(stored.count())
        return stored

    monkeypatch.setattr(ScratchTables, "store", counted)
    # Made-up texts: two near copies among others that share nothing.
    texts = [" ".join(f"w{i}x{k}" for k in range(200)) for i in range(20)]
    classes = near_copy_classes(documents([*texts, f"{texts[3]} more"]), str(tmp_path)).collect()
    assert sorted(tuple(r) for r in classes) == [*((i, i) for i in range(20)), (20, 3)]
    assert rows and max(rows) <= 2 * 41


def test_documents_with_only_a_passage_in_common_are_not_compared(documents, tmp_path, monkeypatch):
    store, pairs = ScratchTables.store, []

    def counted(self, df, files=None):
        stored = store(self, df, files)
        if files is None and stored.columns == PAIR:
            pairs.append(stored.count())
        return stored

    monkeypatch.setattr(ScratchTables, "store", counted)
    # Made-up texts: all hold one passage, and nothing else twice.
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [" ".join([*(f"w{i}x{k}" for k in range(240)), passage]) for i in range(30)]
    classes = near_copy_classes(documents(texts), str(tmp_path)).collect()
    assert sorted(tuple(r) for r in classes) == [(i, i) for i in range(30)]
    assert pairs and max(pairs) == 0


def test_null_ids_and_repeated_rows_leave_one_of_each_class(spark, tmp_path):
    shared, *alone = (prose(100) for _ in range(12))
    rows = [(7, shared), (9, f"{shared} end"), (None, shared), *[(None, t) for t in alone[:8]], *[(3, alone[8])] * 3, (4, alone[9]), (4, alone[10])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in drop_near_copies(docs, str(tmp_path)).collect()]
    assert sorted(kept, key=str) == sorted({*rows} - {(9, f"{shared} end"), (None, shared)}, key=str)
    assert {r.class_id for r in near_copy_classes(docs, str(tmp_path)).where("doc_id in (7, 9)").collect()} == {7}


def test_signatures_estimate_weighted_overlap():
    a, b = "w1 w2 w3 w4 w5 " * 30, "w1 w2 w3 w4 w5 " * 20
    agree = []
    for k in range(30):
        pair = [t.replace("w", f"w{k}x") for t in (a, b)]
        s = signatures(*shingle_bags(pair), 2)
        agree.append((s[0] == s[1]).mean())
    assert s.shape == (2, COMPONENTS) and np.mean(agree) == pytest.approx(96 / 146, abs=0.04)


def test_spans_cover_a_shared_text(spark, tmp_path):
    text = prose(150)
    docs = spark.createDataFrame([(1, text), (2, text + " end")], "row_key long, body string")
    spans = {r.row_key: [tuple(s) for s in r.spans] for r in repeated_spans(docs, str(tmp_path)).collect()}
    assert spans == {1: [(0, len(text.encode()))], 2: [(0, len(text.encode()))]}


def test_columns_with_the_names_of_work_columns_stay(spark, tmp_path):
    twice = "".join(chr(97 + i * i % 26) for i in range(500))
    docs = spark.createDataFrame([(1, twice, "a", 1), (2, twice, "b", 2)], "doc_id long, text string, body string, spans int")
    rows = remove_repeats(docs, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, "", "a", 1), (2, "", "b", 2)]


def test_report_of_every_document(spark, tmp_path):
    """Against a table of all strings of 400 bytes."""
    rng = random.Random(11)
    text = ["".join(rng.choices("abcdefgh  ", k=n)) for n in (900, 700, 330)]
    short = " ".join("".join(rng.choices("xyz", k=4)) for _ in range(55))
    texts = [None, "", text[0], f"{text[1]} {text[0][100:640]}", f"é{text[2]}{text[2]}", short, f"before {short}", text[1][:450], text[2] + text[2]]
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, text[0][:500])]
    spark.createDataFrame(docs, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    data = [(t or "").encode() for _, t in docs]
    strings = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    found = {r.doc_id: tuple(r)[1:] for r in document_repeats(spark, str(tmp_path)).collect()}
    for (i, _), d in zip(docs, data):
        gone = {k for s in range(len(d) - 399) if strings[d[s : s + 400]] > 1 for k in range(s, s + 400)}
        spans = sum(k - 1 not in gone for k in gone)
        kept = hashlib.sha256(bytes(b for k, b in enumerate(d) if k not in gone)).hexdigest()
        assert found[i] == (len(d), len(gone), spans, kept), i
