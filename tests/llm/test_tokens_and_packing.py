"""Token counts, pieces and packing against the tokenizer libraries and plain checks."""

from __future__ import annotations

import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from almanac.llm import tokens
from almanac.llm.packing import Capacity, best_fit, pack_documents
from almanac.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from almanac.llm.token_counts import count_tokens
from almanac.llm.tokens import TokenEncoder

TEXTS = [
    None, "", " ", "plain words here", "  two  spaces \n\n lines\t", "a <|endoftext|> b<|endoftext|>", "naïve café 東京 😀", "x\x1cy z",
    "end \n", "don't we'll I'm", "word " * 3000, "é" * 3000, "12 345.67 €",
]


def test_counts_equal_the_library(documents, tokenizers_dir, tmp_path):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for _ in range(2):  # the second time, every count comes from the cache
        rows = {r.doc_id: r for r in count_tokens(documents([*TEXTS, *TEXTS]), path, str(tmp_path)).collect()}
        for i, text in enumerate([*TEXTS, *TEXTS]):
            assert rows[i].n_tokens == len(library.encode(text or "", add_special_tokens=False).ids), text
            assert rows[i].n_bytes == len((text or "").encode())
    assert count_tokens(documents(TEXTS).limit(0), path, str(tmp_path)).count() == 0


def test_ids_are_made_without_places_in_the_text(tokenizers_dir):
    enc = TokenEncoder(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    library, calls = enc.tokenizer, []

    class OnlyIds:
        def encode_batch_fast(self, texts, **kwargs):
            calls.extend(texts)
            return library.encode_batch_fast(texts, **kwargs)

    enc.tokenizer = OnlyIds()
    for text in TEXTS:
        assert np.frombuffer(enc.encode(text or ""), np.uint32).tolist() == library.encode(text or "", add_special_tokens=False).ids
    assert calls.count(" word") == 1
    # A word is looked up once, whatever marks or lines come after it.
    calls.clear()
    for text in ("so zyxa, zyxa.\nThen zyxa", "so zyxa!? zyxa's zyxa,b zyxa.\n\n\tThen zyxa\n,x zyxaé², zyxa٣. zyxa"):
        assert np.frombuffer(enc.encode(text), np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids
    assert calls.count(" zyxa") == 1 and " zyxa," not in calls


def test_words_beyond_those_kept_have_the_same_ids(tokenizers_dir, monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_CHUNKS", 3)
    enc = TokenEncoder(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    for text in ("a bcd efg hij klm, bcd nop qrs. tuv efg", "x efg nop wxy é zab cde", *filter(None, TEXTS)):
        assert np.frombuffer(enc.encode(text), np.uint32).tolist() == enc.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(enc) <= 3


def test_counts_of_a_lower_casing_tokenizer(documents, tokenizers_dir, tmp_path):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = {r.doc_id: r.n_tokens for r in count_tokens(documents(TEXTS), path, str(tmp_path)).collect()}
    assert rows == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}


def test_pieces_have_the_best_score_and_decode_to_the_text(documents, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    encoded = encode_pieces(documents(TEXTS), path)
    decoded = {r.doc_id: r.text for r in decode_pieces(encoded, path).collect()}
    assert decoded == {i: t or "" for i, t in enumerate(TEXTS)}

    codec, library = PieceCodec(path), SentencePieceProcessor(model_file=path)
    for text in ("the others", "withstanding", "abababab", "unthinkable"):
        marked = "▁" + text.replace(" ", "▁")
        best = {0: 0.0}
        for end in range(1, len(marked) + 1):  # every way to end a piece here
            scores = [best[at] + codec.scores[marked[at:end]][0] for at in range(end) if at in best and marked[at:end] in codec.scores]
            if scores:
                best[end] = max(scores)
        ids = np.frombuffer(codec.encode(text), np.int32).tolist()
        assert sum(map(library.get_score, ids)) == best[len(marked)]


def test_search_commits_long_spans_in_parts(tokenizers_dir):
    codec = PieceCodec(os.path.join(tokenizers_dir, "piece_bpe_32k.model"))
    span = "abcdefgh" * 400
    assert codec.decode(list(codec.search("▁" + span))) == span
    assert next(codec.search("▁" + span)) >= 0


def test_spans_searched_together_match_the_single_search(tokenizers_dir):
    codec = PieceCodec(os.path.join(tokenizers_dir, "piece_bpe_32k.model"))
    rng = np.random.default_rng(3)
    letters = np.array(list("aeinorst-9,éжñ日😀"))
    spans = {"".join(rng.choice(letters, n)) for n in rng.integers(1, 60, 2000)}
    (together,) = codec.encode_all([" ".join(sorted(spans))])
    alone = [i for s in sorted(spans) for i in codec.search("▁" + s)]
    assert np.frombuffer(together, np.int32).tolist() == alone
    assert codec.encode_all([None, "", "a"])[:2] == [b"", b""]


@pytest.mark.parametrize("cap", [Capacity(), Capacity(documents=3), Capacity(tokens=100, attention=4000)])
def test_best_fit_keeps_every_constraint(cap):
    lengths = np.random.default_rng(1).integers(0, 60, 3000)
    seq, offset = best_fit(lengths, cap)
    for weight, most in ((lengths, cap.tokens), (np.ones_like(lengths), cap.documents), (lengths**2, cap.attention)):
        assert np.bincount(seq, weight).max() <= most
    order = np.lexsort((lengths > 0, offset, seq))
    ends = (offset + lengths)[order]
    follows = seq[order][1:] == seq[order][:-1]
    assert (offset[order][1:] == np.where(follows, ends[:-1], 0)).all()
    fewest = max(lengths.sum() / cap.tokens, len(lengths) / cap.documents, (lengths**2).sum() / cap.attention)
    assert len(np.unique(seq)) <= 1.1 * fewest + 1


def test_best_fit_refuses_what_never_fits():
    with pytest.raises(ValueError):
        best_fit(np.array([5, 2000]), Capacity())
    assert len(best_fit(np.array([]), Capacity())[0]) == 0


def test_packed_pieces_cover_every_document(documents, tokenizers_dir, tmp_path):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    rows = pack_documents(documents(TEXTS), path, str(tmp_path)).toPandas().sort_values(["doc_id", "piece"])
    library = Tokenizer.from_file(path)
    for i, pieces in rows.groupby("doc_id"):
        assert pieces["length"].sum() == len(library.encode(TEXTS[i] or "", add_special_tokens=False).ids) + 1
        assert (pieces["length"].iloc[1:] == 1024).all() and pieces["start"].tolist() == (pieces["length"].cumsum() - pieces["length"]).tolist()
    assert rows["doc_id"].nunique() == len(TEXTS) and rows.groupby("sequence_id")["length"].sum().max() <= 1024
