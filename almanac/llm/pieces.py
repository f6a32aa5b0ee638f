"""SentencePiece encoding by streaming Viterbi search, and decoding.

The best segmentation of a text is the one whose pieces have the highest sum of scores.
The search walks the text once and keeps only a window: a piece is at most ``longest``
characters, so paths alive at a position end within that distance.  Whenever all of
them go back to one boundary, the ids before it are final and are emitted.

Where a character can only begin a piece (the mark that stands for a space), every path
has a boundary before it.  Spans between such boundaries are searched alone: the distinct
new spans of a batch advance together, character by character, and a worker keeps the ids
of the spans it has met.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from almanac.sources.tables import table_path

SPACE = "▁"  # stands for a space inside pieces
#: Spans whose ids one Python worker keeps (about 200 bytes each) before it starts anew.
KEPT_SPANS = 500_000
#: Bytes of text encoded together, unless one text is longer.
BLOCK_TEXT = 2_000_000
#: Longer spans are searched one by one, in a window that moves along.
SHORT_SPAN = 48
#: Characters of short spans searched at once (about 250 bytes each).
BLOCK_CHARS = 50_000
#: Score of an unknown character below that of the worst piece.
UNKNOWN_PENALTY = 10.0


class PieceCodec(dict):
    """Encoder and decoder for one model file; as a dict, ids of the spans met so far."""

    def __init__(self, path: str):
        super().__init__()
        sp = SentencePieceProcessor(model_file=path)
        self.normalize = sp.normalize
        self.scores: dict[str, tuple[float, int]] = {}
        self.bytes_of: list[bytes] = []
        self.byte_ids: dict[int, int] = {}
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                value = int(piece[3:-1], 16)
                self.byte_ids[value] = i
                self.bytes_of.append(bytes([value]))
            elif sp.is_control(i):
                self.bytes_of.append(b"")
            elif sp.is_unknown(i):
                self.unknown = i
                self.bytes_of.append(" ⁇ ".encode())
            else:
                self.bytes_of.append(piece.encode())
                if not sp.is_unused(i):
                    self.scores[piece] = (sp.get_score(i), i)
        self.longest = max(map(len, self.scores), default=1)
        self.starts = {piece[:n] for piece in self.scores for n in range(1, len(piece) + 1)}
        self.unknown_score = min((s for s, _ in self.scores.values()), default=0.0) - UNKNOWN_PENALTY
        # A space mark follows another character in no piece, so each run of them begins a span.
        self.by_span = not any(SPACE in piece.lstrip(SPACE) for piece in self.scores)
        # The beginnings of pieces as a tree: node and next character lead to the next node.
        nodes = {start: n for n, start in enumerate(sorted(self.starts), 1)}
        self.edges = pd.Index([nodes.get(s[:-1], 0) << 21 | ord(s[-1]) for s in nodes], dtype="int64")
        self.node_score, self.node_piece = np.full(len(nodes) + 1, -np.inf), np.zeros(len(nodes) + 1, np.int32)
        for piece, (score, i) in self.scores.items():
            self.node_score[nodes[piece]], self.node_piece[nodes[piece]] = score, i

    def search(self, text: str) -> Iterator[int]:
        """Ids of the best segmentation of normalised ``text``, emitted as they become final.

        Of equal sums, the path found first from the left is kept.
        """
        n, done = len(text), 0
        best: dict[int, tuple[float, int, int]] = {0: (0.0, 0, -1)}  # end: score, start, id
        for at in range(n):
            if at not in best:
                continue
            base = best[at][0]
            single = False
            for end in range(at + 1, min(n, at + self.longest) + 1):
                part = text[at:end]
                if part not in self.starts:
                    break
                found = self.scores.get(part)
                if found is not None:
                    single |= end == at + 1
                    if end not in best or base + found[0] > best[end][0]:
                        best[end] = (base + found[0], at, found[1])
            if not single and (at + 1 not in best or base + self.unknown_score > best[at + 1][0]):
                best[at + 1] = (base + self.unknown_score, at, self.unknown)
            if at - done >= 4 * self.longest:
                alive = {end for end in best if end > at}
                while len(alive) > 1:
                    alive.add(best[last := max(alive)][1])
                    alive.remove(last)
                meet = alive.pop()
                if done < meet <= at:
                    yield from self._path(text, best, done, meet)
                    best = {end: x for end, x in best.items() if end >= meet}
                    done = meet
        yield from self._path(text, best, done, n)

    def _path(self, text: str, best: dict, start: int, end: int) -> list[int]:
        """Ids between two boundaries; unknown characters become byte pieces if the model has them."""
        out: list[int] = []
        while end > start:
            _, before, piece = best[end]
            if piece == self.unknown and self.byte_ids:
                out += [self.byte_ids[b] for b in reversed(text[before:end].encode())]
            else:
                out.append(piece)
            end = before
        return out[::-1]

    def _search_short(self, spans: list[str]) -> None:
        """Keeps the ids of short spans: the same search as ``search``, for all of them at once.

        ``spans`` come longest first, so those still running at a position are the first ones.
        """
        text = np.frombuffer("".join(SPACE + s for s in spans).encode("utf-32-le"), np.uint32).astype(np.int64)
        size = np.array([len(s) + 1 for s in spans])
        begin = np.cumsum(size) - size
        room, reach = np.repeat(begin + size, size), self.longest
        # Pieces by the place after their last character and by length, longest first.
        score = np.full((len(text) + 1, reach), -np.inf)
        piece = np.full((len(text) + 1, reach), self.unknown, np.int32)
        at, node = np.arange(len(text)), np.zeros(len(text), np.int64)
        score[1:, -1] = self.unknown_score
        for n in range(1, reach + 1):
            key = node << 21 | text[at + n - 1]
            node = self.edges.get_indexer(key) + 1
            known = node > 0
            at, node = at[known], node[known]
            whole = self.node_score[node] > -np.inf
            score[at[whole] + n, reach - n] = self.node_score[node[whole]]
            piece[at[whole] + n, reach - n] = self.node_piece[node[whole]]
            more = at + n < room[at]
            at, node = at[more], node[more]

        best = np.full((len(spans), reach + size[0]), -np.inf)  # column reach - 1 is the span's begin
        best[:, reach - 1] = 0.0
        chosen = np.zeros(len(text) + 1, np.int64)
        for end in range(1, size[0] + 1):
            running = int(np.searchsorted(-size, -end, side="right"))
            sums = best[:running, end - 1 : end - 1 + reach] + score[begin[:running] + end]
            first = sums.argmax(axis=1)
            chosen[begin[:running] + end] = first
            best[:running, end - 1 + reach] = sums[np.arange(running), first]

        row, end, found = np.arange(len(spans)), begin + size, []
        while len(row):
            ids = piece[end, chosen[end]]
            if self.byte_ids:  # for now, an unknown character stands as its negative code
                ids = np.where(ids == self.unknown, -text[end - 1], ids).astype(np.int32)
            found.append((row, ids))
            end = end - (reach - chosen[end])
            going = end > begin[row]
            row, end = row[going], end[going]
        rows, ids = (np.concatenate(x[::-1]) for x in zip(*found))
        order = np.argsort(rows, kind="stable")
        ids, rows = ids[order], rows[order]
        stops = 4 * np.cumsum(np.bincount(rows, minlength=len(spans)))
        flat, start = ids.tobytes(), 0
        for span, stop in zip(spans, stops.tolist()):
            self[span] = flat[start:stop]
            start = stop
        for n in np.unique(rows[ids < 0]).tolist():
            out = array("i")
            for i in array("i", self[spans[n]]):
                out.extend([i] if i >= 0 else [self.byte_ids[b] for b in chr(-i).encode()])
            self[spans[n]] = out.tobytes()

    def learn(self, spans: set[str]) -> None:
        """Searches the spans not met so far, all short ones together."""
        if len(self) > KEPT_SPANS:
            self.clear()
        new = sorted((s for s in spans if s not in self and len(s) < SHORT_SPAN), key=len, reverse=True)
        at = 0
        while at < len(new):
            stop = at + BLOCK_CHARS // (len(new[at]) + 1)
            self._search_short(new[at:stop])
            at = stop

    def __missing__(self, span: str) -> bytes:
        ids = array("i", self.search(SPACE + span)).tobytes()
        if len(span) < SHORT_SPAN:
            self[span] = ids
        return ids

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as native 32-bit integers; null and empty texts have none."""
        texts = [self.normalize(t) if t else "" for t in texts]
        split = [t[1:].split(SPACE) if self.by_span and t[:1] == SPACE and SPACE * 2 not in t else None for t in texts]
        self.learn(set().union(*filter(None, split)))
        return [
            array("i", self.search(t)).tobytes() if spans is None else b"".join(map(self.__getitem__, spans))
            for t, spans in zip(texts, split)
        ]

    def encode(self, text: str) -> bytes:
        """Ids of one text."""
        return self.encode_all([text])[0]

    def decode(self, ids: list[int]) -> str:
        """Text of ``ids``: byte pieces are joined to characters, the leading space mark is dropped."""
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text.replace(SPACE, " ").removeprefix(" ")


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    """The worker's codec for the model file at ``path``."""
    return PieceCodec(path)


def _encoded(batches: Iterator[pa.RecordBatch], model_path: str) -> Iterator[pa.RecordBatch]:
    """Key and piece ids of batches of keys and texts, in blocks of bounded size."""
    model = codec(model_path)
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(size // BLOCK_TEXT)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            part = batch.slice(start, stop - start)
            ids = model.encode_all(part.column(1).to_pylist())
            ends = np.cumsum([0, *map(len, ids)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([part.column(0), lists], [part.schema.names[0], "piece_ids"])


def _decoded(ids: pa.ListArray, model: PieceCodec) -> pa.Array:
    """Texts of lists of piece ids."""
    size = pc.list_value_length(ids).to_pylist()
    flat, at, texts = ids.flatten().to_numpy(zero_copy_only=False), 0, []
    for n in size:
        texts.append(None if n is None else model.decode(flat[at : at + n].tolist()))
        at += n or 0
    return pa.array(texts, pa.string())


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``piece_ids`` of every row; null and empty texts have an empty list."""
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key), F.col(text).alias("body"))
    return rows.mapInArrow(lambda batches: _encoded(batches, model_path), f"`{key}` {kind}, piece_ids array<int>")


def decode_pieces(encoded: DataFrame, model_path: str, key: str = "doc_id") -> DataFrame:
    """``key`` and ``text`` of every row of ``piece_ids``; a null list gives a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _decoded(batch.column("piece_ids"), codec(model_path))
            yield pa.RecordBatch.from_arrays([batch.column(key), texts], [key, "text"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, "piece_ids").mapInArrow(run, f"`{key}` {kind}, text string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, with the digest of the text they decode to."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def both_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _encoded(batches, path):
            texts = _decoded(batch.column("piece_ids"), codec(path))
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "piece_ids", "decoded"])

    both = docs.select("doc_id", "text").mapInArrow(both_ways, "doc_id long, piece_ids array<int>, decoded string")
    return both.select(
        "doc_id",
        "piece_ids",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
