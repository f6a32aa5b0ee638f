"""Alignment of two tokenizers: which tokens of one cover the same bytes as tokens of the other.

One tokenizer is a byte-level file of the ``tokenizers`` library (A), the other a
``sentencepiece`` model (B).  Both see a text with one space before it.  Wherever a token of
each ends at the same byte, the text is cut; what lies between two cuts is a group, such as
two tokens of A against three of B.

The spans that the libraries report say where tokens end: character offsets of A, surface
spans of B.  They say nothing inside a character, where A splits bytes and B falls back to
single bytes; there the bytes that the tokens decode to take their place.

Links are pairs of overlapping tokens.  How often two ids are linked in the whole corpus
tells how well they correspond, and each document is scored by the links it has.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, processors

from almanac.llm.tokens import encoder
from almanac.sources.storage import ScratchTables, job_root
from almanac.sources.tables import table_path

#: Different chunks whose alignment one Python worker keeps (about 300 bytes each).
KEPT_CHUNKS = 600_000
#: Chunks that are encoded as one text.
CHUNKS_AT_ONCE = 5000
#: Characters of text whose documents are scored together.
BLOCK_CHARS = 32_000_000
#: Documents that leave a task together.
BATCH_DOCS = 500

#: Neither tokenizer merges over a single space between two other characters.
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")

DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long"
ALIGNED = f"{DOCUMENT}, groups string, block long, links binary, uses binary"

# Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _PRINTABLE} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


def exact_ends(spans: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Byte at which each token ends: as its span says, unless its neighbour's span ends there too.

    Such tokens share a character, and only the sizes of their decoded bytes tell them apart.
    """
    same = np.r_[False, spans[1:] == spans[:-1], False]
    return np.where(same[1:] | same[:-1], np.cumsum(sizes), spans)


class Aligner:
    """Aligns texts chunk by chunk and keeps what it has found for the chunks it has met."""

    def __init__(self, a_path: str, b_path: str):
        self.a = Tokenizer.from_file(a_path)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.a.post_processor = processors.ByteLevel(trim_offsets=False)  # spans keep their white space
        self.b = SentencePieceProcessor(model_file=b_path)
        n_a, self.n_b = self.a.get_vocab_size(), self.b.get_piece_size()
        self.code = np.min_scalar_type(n_a * self.n_b)
        self.bytes_a = [bytes(_BYTE_OF.get(c, 0) for c in self.a.id_to_token(i) or "") for i in range(n_a)]
        self.bytes_b = [self._piece(i) for i in range(self.n_b)]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b))
        names = [str(i) for i in range(max(n_a, self.n_b))]
        self.digits = np.array([len(n) for n in names])
        self.written = {mark: np.array([f"{n}{mark}".encode() for n in names], f"S{self.digits[-1] + 1}") for mark in ",|;"}
        inner = any("▁" in self.b.id_to_piece(i).lstrip("▁") for i in range(self.n_b))
        self.by_chunk = encoder(a_path).by_chunk and not inner
        self.known: dict[str, tuple[str, bytes, int] | None] = {}

    def _piece(self, token: int) -> bytes:
        piece = self.b.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(token) else piece.replace("▁", " ").encode()

    def learn(self, chunks: list[str]) -> None:
        """Aligns ``chunks``, which may stand in one text with single spaces between them.

        Keeps for each its groups as text, its links as codes, and both numbers of tokens in
        one; None if its tokens do not spell it.
        """
        text = " ".join(chunks)
        data = f" {text}".encode()
        a, b = self.a.encode(f" {text}", add_special_tokens=False), self.b.encode(text, return_type="proto").pieces
        list_b = [p.id for p in b]
        if b"".join(map(self.bytes_a.__getitem__, a.ids)) != data or b"".join(map(self.bytes_b.__getitem__, list_b)) != data:
            if len(chunks) == 1:
                self.known[text] = None
            else:
                self.learn(chunks[: len(chunks) // 2])
                self.learn(chunks[len(chunks) // 2 :])
            return
        ids_a, ids_b = np.array(a.ids), np.array(list_b)
        # A counts characters; first bytes of characters are those that do not continue one.
        firsts = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))
        ends_a = exact_ends(firsts[np.array(a.offsets)[:, 1]], self.sizes_a[ids_a])
        ends_b = exact_ends(np.array([p.end for p in b]) + 1, self.sizes_b[ids_b])

        # Between two neighbouring ends of any token lies one token of each side: a link.
        ends = np.union1d(ends_a, ends_b)
        in_a, in_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        links = (ids_a[in_a] * self.n_b + ids_b[in_b]).astype(self.code)
        cuts = ends[(ends_a[in_a] == ends) & (ends_b[in_b] == ends)]

        # The tokens in the order in which the groups name them, each with the mark that follows it.
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        held_a, held_b = np.bincount(group_a), np.bincount(group_b)
        place_a = np.arange(len(ids_a)) + (np.cumsum(held_b) - held_b)[group_a]
        place_b = np.arange(len(ids_b)) + np.cumsum(held_a)[group_b]
        named, size = np.empty(len(ids_a) + len(ids_b), self.written[","].dtype), np.empty(len(ids_a) + len(ids_b), np.int64)
        for ids, place, group, mark in ((ids_a, place_a, group_a, "|"), (ids_b, place_b, group_b, ";")):
            last = np.append(group[1:] != group[:-1], True)
            named[place] = np.where(last, self.written[mark][ids], self.written[","][ids])
            size[place] = self.digits[ids] + 1
        groups, packed = named.tobytes().translate(None, b"\0").decode(), links.tobytes()

        stops = np.cumsum([len(c.encode()) + 1 for c in chunks])
        n_a, n_b = np.searchsorted(ends_a, stops) + 1, np.searchsorted(ends_b, stops) + 1
        text_stops = np.cumsum(size)[place_b[n_b - 1]].tolist()
        link_stops = ((np.searchsorted(ends, stops) + 1) * self.code.itemsize).tolist()
        tokens = (np.diff(n_a, prepend=0) + (np.diff(n_b, prepend=0) << 32)).tolist()
        t = k = 0
        for chunk, text_stop, link_stop, both in zip(chunks, text_stops, link_stops, tokens):
            self.known[chunk] = groups[t : text_stop - 1], packed[k:link_stop], both
            t, k = text_stop, link_stop

    def align(self, texts: list[str | None]) -> list[tuple[str, np.ndarray, int, int]]:
        """Groups, link codes and numbers of tokens of A and B for each text; empty ones if a text has no tokens."""
        split = [(SINGLE_SPACE.split(t) if self.by_chunk else [t]) if t else [] for t in texts]
        met = {c for chunks in split for c in chunks}
        if len(self.known) + len(met) > KEPT_CHUNKS:
            self.known.clear()
        fresh = [c for c in met if c not in self.known]
        together = [c for c in fresh if self.by_chunk and not c[0].isspace() and not c[-1].isspace()]
        for at in range(0, len(together), CHUNKS_AT_ONCE):
            self.learn(together[at : at + CHUNKS_AT_ONCE])
        for chunk in fresh:
            if chunk not in self.known:
                self.learn([chunk])
        rows = []
        for chunks in split:
            cells = [self.known[c] for c in chunks]
            if not cells or None in cells:
                rows.append(("", np.empty(0, self.code), 0, 0))
                continue
            written, links, tokens = zip(*cells)
            total = sum(tokens)
            rows.append((";".join(written), np.frombuffer(b"".join(links), self.code), total & 0xFFFFFFFF, total >> 32))
        return rows


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    """The worker's aligner for two tokenizer files."""
    return Aligner(a_path, b_path)


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Numbers of tokens, groups and links of every row of ``docs``, and its ``groups`` as text.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of A and of B by group, in order.  ``links``
    holds a code for every pair of linked ids, ``uses`` how often it occurs, and ``block``
    names documents that ``link_scores`` looks up together.  Null and empty texts, and those
    that the tokens do not spell exactly, have no tokens: zeros and an empty string.  Repeated
    rows and null ids keep their own row, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = aligner(a_path, b_path)
        block, size = TaskContext.get().partitionId() << 32, 0
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_DOCS):
                batch = whole.slice(at, BATCH_DOCS)
                texts = batch.column("body").to_pylist()
                if size > BLOCK_CHARS:
                    block, size = block + 1, 0
                size += sum(len(t or "") for t in texts)
                rows = found.align(texts)
                links, uses = zip(*(np.unique(r[1], return_counts=True) for r in rows))
                numbers = [[r[2] for r in rows], [r[3] for r in rows], [r[0].count(";") + (r[0] != "") for r in rows], [len(r[1]) for r in rows]]
                columns = [
                    batch.column("doc_id"),
                    *(pa.array(n, pa.int64()) for n in numbers),
                    pa.array([r[0] for r in rows], pa.string()),
                    pa.array([block] * len(rows), pa.int64()),
                    pa.array([x.tobytes() for x in links], pa.binary()),
                    pa.array([u.astype(np.min_scalar_type(u.max(initial=0))).tobytes() for u in uses], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "block", "links", "uses"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("body")).mapInArrow(run, ALIGNED)


def _unpacked(links: list[bytes], uses: list[bytes], code: np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Link codes, uses and row numbers of several rows of ``align_tokens``."""
    sizes = np.array([len(x) // code.itemsize for x in links], np.int64)
    counts = [np.frombuffer(u, f"u{len(u) // n}").astype(np.int64) for u, n in zip(uses, sizes.tolist()) if n]
    return np.frombuffer(b"".join(links), code), np.concatenate([np.empty(0, np.int64), *counts]), np.repeat(np.arange(len(links)), sizes)


def link_scores(aligned: DataFrame, a_path: str, b_path: str, work: str) -> DataFrame:
    """``aligned`` (from ``align_tokens``) with ``n_best`` and ``count_sum`` instead of the packed links.

    The count of a pair of ids is how many links of all rows hold it.  ``count_sum`` adds the
    counts of a row's links; ``n_best`` says how many of them have the highest count of any
    pair with their id of B.  ``work`` is a shared folder for tables.
    """
    tables = ScratchTables(aligned.sparkSession, work)
    aligned = tables.store(aligned)
    found = Tokenizer.from_file(a_path).get_vocab_size(), SentencePieceProcessor(model_file=b_path).get_piece_size()
    code, n_b = np.min_scalar_type(found[0] * found[1]), found[1]
    names = [c for c in aligned.columns if c not in ("block", "links", "uses")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            links, uses, row = _unpacked(batch.column("links").to_pylist(), batch.column("uses").to_pylist(), code)
            for block in np.unique(blocks).tolist():
                here = blocks[row] == block
                each, at = np.unique(links[here], return_inverse=True)
                n = np.bincount(at, uses[here], len(each)).astype(np.int64)
                columns = [pa.array(np.full(len(each), block)), pa.array(each.astype(np.int64)), pa.array((each % n_b).astype(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["block", "link", "b", "n"])

    pairs = tables.store(aligned.select("block", "links", "uses").mapInArrow(count, "block long, link long, b long, n long"))
    counts = pairs.groupBy("link", "b").agg(F.sum("n").alias("n"))
    highest = counts.groupBy("b").agg(F.max("n").alias("top"))
    marked = counts.join(highest, "b").select("link", F.col("n").alias("total"), (F.col("n") == F.col("top")).alias("best"))
    marked = pairs.select("block", "link").join(marked, "link")

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("link")
        keys, totals, best = (right.column(c).to_numpy() for c in ("link", "total", "best"))
        scores = [np.zeros(left.num_rows, np.int64), np.zeros(left.num_rows, np.int64)]
        for at in range(0, left.num_rows, BATCH_DOCS):
            part = left.slice(at, BATCH_DOCS)
            links, uses, row = _unpacked(part.column("links").to_pylist(), part.column("uses").to_pylist(), code)
            place = np.searchsorted(keys, links.astype(np.int64))
            for out, value in zip(scores, (best, totals)):
                np.add.at(out, at + row, value[place] * uses)
        return left.select(names).append_column("n_best", pa.array(scores[0])).append_column("count_sum", pa.array(scores[1]))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name in names)
    scored = aligned.groupBy("block").cogroup(marked.groupBy("block")).applyInArrow(score, f"{fields}, n_best long, count_sum long")
    scored = tables.store(scored)
    tables.drop(keep=1)
    return scored


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of a byte-level and a sentencepiece tokenizer on every document, with a digest of its groups."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = align_tokens(docs, *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = aligned.withColumn("groups_sha256", digest).drop("groups")
    scored = link_scores(aligned, *paths, job_root(spark, "alignment", folder))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
