"""Alignment of two tokenizers against a comparison of whole texts, byte by byte."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from almanac.llm.alignment import align_tokens, document_alignment

TEXTS = [
    None, "", " ", "plain words here", "  two  spaces \n\n lines\t", "a <|endoftext|> b <s> </s><unk>", "naïve café 東京 😀", "🧿🧿 x🧿y \U00012000",
    "x\x1cy z\x00", "holds ▁ a mark", "end \n", "don't we'll I'm", "word " * 3000, "é" * 500, "12 345.67 €", " no break", "plain words here",
    "ﬁ ligature Å", " starts", "\r\n", "<0x41> literal",
]


def by_bytes(text: str | None, a: Tokenizer, b: SentencePieceProcessor):
    """Tokens of both sides with their byte ranges, from whole texts; none if they do not spell the text."""
    if not text:
        return None
    data = f" {text}".encode()
    level = decoders.ByteLevel()
    characters = {}  # how the byte-level alphabet writes each byte, learned from the library
    for n in range(256):
        for token in (chr(n), chr(256 + n)):
            if n < 128 and level.decode([token]) == chr(n) and token.isprintable():
                characters.setdefault(token, n)
    sides = []
    ids = a.encode(f" {text}", add_special_tokens=False).ids
    rest = iter(data)
    spans, at = [], 0
    for i in ids:  # every character of a byte-level token stands for one byte
        n = len(a.id_to_token(i))
        for c in a.id_to_token(i):
            byte = next(rest)
            assert characters.get(c, byte) == byte
        spans.append((i, at, at + n))
        at += n
    if at != len(data):
        return None
    sides.append(spans)
    spans, joined = [], b""
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        piece = bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()
        spans.append((i, len(joined), len(joined) + len(piece)))
        joined += piece
    return [*sides, spans] if joined == data else None


@pytest.fixture(scope="module")
def expected(tokenizers_dir):
    def make(texts):
        a = Tokenizer.from_file(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
        a.encode_special_tokens = True
        b = SentencePieceProcessor(model_file=os.path.join(tokenizers_dir, "piece_bpe_32k.model"))
        rows, counts = [], Counter()
        for text in texts:
            sides = by_bytes(text, a, b)
            if sides is None:
                rows.append(None)
                continue
            cuts = sorted({end for *_, end in sides[0]} & {end for *_, end in sides[1]})
            groups = [[",".join(str(i) for i, _, end in side if low < end <= high) for side in sides] for low, high in zip([0, *cuts], cuts)]
            second = sides[1]
            links, first = [], 0
            for i, start, end in sides[0]:
                while second[first][2] <= start:
                    first += 1
                k = first
                while k < len(second) and second[k][1] < end:
                    links.append((i, second[k][0]))
                    k += 1
            counts.update(links)
            rows.append((len(sides[0]), len(second), len(groups), links, ";".join("|".join(g) for g in groups)))
        top = Counter()
        for (_, j), n in counts.items():
            top[j] = max(top[j], n)
        return [
            (0, 0, 0, 0, 0, 0, "") if r is None else (*r[:3], len(r[3]), sum(counts[x] == top[x[1]] for x in r[3]), sum(counts[x] for x in r[3]), r[4])
            for r in rows
        ]

    return make


def test_documents_equal_whole_text_comparison(spark, documents, expected, tmp_path):
    texts = TEXTS * 2
    documents(texts).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: tuple(r)[1:] for r in document_alignment(spark, str(tmp_path)).collect()}
    for i, want in enumerate(expected(texts)):
        assert rows[i] == (*want[:6], hashlib.sha256(want[6].encode()).hexdigest() if want[6] else ""), texts[i]
    assert want[0] and expected(["holds ▁ a mark"]) == [(0, 0, 0, 0, 0, 0, "")]


def test_documents_of_a_table_equal_whole_text_comparison(spark, small, expected):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = {r.doc_id: tuple(r)[1:7] for r in document_alignment(spark, small).collect()}
    assert rows == {i: want[:6] for i, want in zip(texts, expected(texts.values()))}


def test_odd_rows(spark, tokenizers_dir, tmp_path):
    paths = [os.path.join(tokenizers_dir, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(None, "a b", 1), (5, "a b", 2), (5, "a b", 2)], "doc_id long, text string, links int")
    rows = align_tokens(docs, *paths).collect()
    assert [(r.doc_id, r.n_groups, r.groups) for r in rows] == [(None, 2, rows[0].groups), (5, 2, rows[0].groups), (5, 2, rows[0].groups)]
    docs.limit(0).withColumn("doc_id", F.lit(1)).write.parquet(f"{tmp_path}/documents.parquet")
    assert document_alignment(spark, str(tmp_path)).count() == 0
