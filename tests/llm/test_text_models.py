"""Personal data, toxicity, page text, digests and vector search, on rows made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from almanac.llm.boosting import fit_trees
from almanac.llm.fingerprints import add_fingerprints, add_likeness, equal_pairs, rarity_ranks
from almanac.llm.neighbours import nearest, visit
from almanac.llm.page_text import extract_text, in_order, read_page
from almanac.llm.personal_data import find_spans, redact, redact_documents
from almanac.llm.toxicity import score_documents, train

RNG = random.Random(11)


def spans(text: str | None) -> list[tuple[str, str]]:
    return [(s.kind, text[s.start : s.end]) for s in find_spans(text)]


# Invented addresses and numbers; the card and bank account numbers are public examples.
@pytest.mark.parametrize(
    "text, found",
    [
        (None, []),
        ("é a.b@mail.example.com, x@y", [("email", "a.b@mail.example.com")]),
        ("@a.b@c.d@e.f", [("email", "a.b@c.d")]),
        ("1.2.3.4.5.6.7.8 and 300.1.1.1", [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]),
        ("4111 1111-1111 1111 4111111111111112", []),
        ("pay 4111 1111 1111 1111.", [("card", "4111 1111 1111 1111")]),
        ("+1 (555) 010-9999 or +12 34", [("phone", "+1 (555) 010-9999")]),
        ("IBAN GB82 WEST 1234 5698 7654 32", [("iban", "GB82 WEST 1234 5698 7654 32")]),
        ("IBAN GB83 WEST 1234 5698 7654 32", []),
        ("DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", [("iban", "DE89 3704 0044 0532 0130 00")]),
        ("DE89 3704 0044 0532 0130 00 12345", [("iban", "DE89 3704 0044 0532 0130 00")]),
        ("REF12 DE88 3704 DE89370400440532013000 NO93 8601 1117 947 EUR", [("iban", "DE89370400440532013000"), ("iban", "NO93 8601 1117 947")]),
        ("call 555-010-9999", [("local_phone", "555-010-9999")]),
        ("part 555-010-9999", []),
    ],
)
def test_spans_of_personal_data(text, found):
    assert spans(text) == found


def test_redaction_keeps_other_columns(documents):
    rows = sorted(redact_documents(documents(["mail a@b.example now", None, ""])).collect())
    assert [(r.text, r.label) for r in rows] == [("mail <email> now", "x"), (None, "x"), ("", "x")]
    assert redact("from 10.0.0.1 to 10.0.0.2") == "from <ip> to <ip>"


def test_swapped_identity_terms_lower_the_score_of_neutral_mentions(spark, documents):
    # Made up: texts on women are more often labelled toxic, though only "zork" is an insult.
    plain = "the report on {} was read in town by many people today".split()
    texts, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        group = "women" if RNG.random() < (0.8 if toxic else 0.1) else "men"
        words = [*RNG.sample(plain, 8), group, *(["zork"] if toxic and RNG.random() < 0.8 else [])]
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    docs, marks = documents(texts), spark.createDataFrame([*labels, (None, 1), (7000, None)], "doc_id long, toxic int")
    plain_model, fair_model = (train(docs, marks, counterfactual=c) for c in (0.0, 30.0))
    gap = [m.score("many women read") - m.score("many men read") for m in (plain_model, fair_model)]
    assert abs(gap[1]) < 0.3 * abs(gap[0])
    assert fair_model.score("many men zork") > 0.5 > fair_model.score("many men read")
    scored = score_documents(documents([None, "", "zork zork"]), fair_model).collect()
    assert all(0 <= r.toxicity <= 1 for r in scored) and len(scored) == 3
    assert train(docs, marks.limit(0)).score("zork") < 0.5


def test_boosted_trees_learn_an_exclusive_or():
    x = np.random.default_rng(2).random((2000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    trees = fit_trees(x[:1500], y[:1500])
    assert ((trees.logit(x[1500:]) > 0) == y[1500:]).mean() > 0.95


def test_main_text_without_the_rest_of_the_page(spark):
    def sentence(n: int) -> str:
        return " ".join(RNG.choices("stone river light walks under seven old bridges".split(), k=n)).capitalize() + "."

    pages, expected = [], []
    for i in range(60):
        body = [sentence(RNG.randint(8, 40)) for _ in range(RNG.randint(1, 6))]
        inner = "".join(f"<p>{t}</p>" for t in body)
        pages.append(
            f"<html><head><title>x</title><script>var a='</p>'</script></head><body><nav><ul><li><a href=a>Home</a><li><a href=b>News</a></ul></nav>"
            f"<div class='ad'>{sentence(5)}</div><article><h1>Title {i} &amp; more</h1>{inner}</article><footer>&copy; site</footer></body></html>"
        )
        expected.append(" ".join([f"Title {i} & more", *body]))
    disguised = (
        "<body><div class='top-menu'><a href=a>Home</a></div><div class='cookie-notice'>We use cookies here.</div><div class='post-content'><h1>Head</h1>"
        f"<p>{sentence(40)}<p>{expected[0]}</div><div class='comments'><p>{sentence(12)}</p></div></body>"
    )
    rows = spark.createDataFrame([(i, "u", p) for i, p in enumerate([*pages, disguised, None, ""])], "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in extract_text(rows).collect()}
    assert [texts[i] for i in range(60)] == expected
    assert texts[60].startswith("Head ") and texts[60].endswith(expected[0])
    assert texts[61] == texts[62] == ""


def test_pages_that_mark_no_article(spark):
    """Without <article> or <main> anywhere, names of elements tell the text from the rest."""
    pages = []
    for i in range(40):
        text = " ".join(RNG.choices("stone river light walks under seven old bridges".split(), k=40))
        pages.append(f"<body><nav><a href=a>Home</a> <a href=b>News</a></nav><div class=post-content><p>{text} {i}.</p></div><footer>All rights</footer></body>")
    rows = spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in extract_text(rows).collect()}
    assert all(t.endswith(f" {i}.") and "Home" not in t and "rights" not in t for i, t in texts.items())


def test_formulas_are_part_of_their_sentence():
    page = "<p>Energy is <math><mi>E</mi><mo>=</mo><mi>m</mi><annotation>E=m</annotation></math> here.</p>"
    assert [b.text for b in in_order(read_page(page)) if b.text] == ["Energy is E=m here."]


@pytest.mark.parametrize("start", ["<body>", "<body><p>", "<div>", "<p/>", "", "</head><body>", "<head><p>"])
def test_a_head_ends_without_its_tag(start):
    page = f"<html><head><meta charset=utf-8><title>x</title><noscript><p>off</p></noscript>\n<style>a</style>{start}Text <b>of</b> it"
    assert [b.text for b in in_order(read_page(page)) if b.text] == ["Text of it"]


def test_fingerprints_tell_edited_from_other_texts(documents):
    def text(n: int) -> str:
        return " ".join("".join(RNG.choices("abcdefghij", k=6)) for _ in range(n))

    texts = [None, "", "tiny", text(20), text(300), text(4000)]
    docs = documents(texts).selectExpr("*", "concat(text, ' and an end') as edited", "reverse(text) as other")
    made = add_fingerprints(docs, {"text": "a", "edited": "b", "other": "c"}, rarity_ranks(docs))
    rows = sorted(add_likeness(made, {"same": ("a", "a"), "near": ("a", "b"), "far": ("a", "c")}).collect())
    assert all(r.same == 1 for r in rows)
    assert all(r.near > 0.6 and r.far < 0.1 for r in rows[3:])
    data = np.frombuffer(b"abcabcaa" * 20, np.uint8)
    assert equal_pairs(data, 8).tolist() == [sum(a == b for j, a in enumerate(w) for b in w[:j]) for w in (data[i : i + 8].tolist() for i in range(len(data) - 7))]


def test_cells_come_in_order_of_summed_distance():
    rng = np.random.default_rng(4)
    a, b, sizes = rng.random(7), rng.random(5), rng.integers(0, 3, (7, 5))
    cells = visit(a, b, sizes, sizes.sum())
    assert sorted(cells) == sorted(zip(*(x.tolist() for x in np.nonzero(sizes))))
    sums = [a[i] + b[j] for i, j in cells]
    assert sums == sorted(sums)


def test_nearest_vectors_of_clusters(spark, tmp_path):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 8)) * 5
    points = [(i, (centres[i % 12] + rng.normal(size=8)).tolist()) for i in range(1200)]
    points += [(i, [1.0] * 8) for i in range(2000, 2040)]  # equal vectors
    odd = [(5000, None), (5001, [0.0] * 8), (5002, [float("nan")] * 8), (5003, [None] * 8), (5004, [1.0] * 3)]
    table = spark.createDataFrame([*points, *odd], "vec_id long, embedding array<double>")
    queries = table.where("vec_id % 100 = 0 or vec_id > 4999")
    found: dict[int, list] = {}
    for r in nearest(table, queries, str(tmp_path)).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    ids, x = np.array([p[0] for p in points]), np.array([p[1] for p in points])
    hits = []
    for q in found:
        far = np.sqrt(((x - x[ids == q]) ** 2).sum(axis=1))
        true = [i for i in ids[np.lexsort((ids, far))].tolist() if i != q][:10]
        hits.append(len(set(true) & set(found[q])) / 10)
    assert set(found) == {i for i in ids.tolist() if i % 100 == 0} and np.mean(hits) >= 0.9
    assert found[2000] == list(range(2001, 2011))
    twice = nearest(table, queries.where("vec_id = 2000").unionAll(queries.where("vec_id = 2000")), str(tmp_path))
    assert [r.vec_id for r in twice.orderBy("rank").collect()] == found[2000]
    assert nearest(table.limit(0), queries, str(tmp_path)).count() == 0


def test_long_numbers_in_network_addresses():
    zeros = "0" * 5000
    found = [(s[0], s[1]) if isinstance(s, tuple) else (s.kind, s.start) for s in find_spans(f"{zeros}.1.1.1 and 00300.1.1.1 and 9{zeros}.1.1.1")]
    assert [f for f in found if f[0] == "ip"] == [("ip", 0)]
