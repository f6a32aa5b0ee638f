"""Token ids of whole texts, as the ``tokenizers`` library gives them.

Byte-level tokenizers never merge across a single space that stands between two other
characters, so a text can be cut there and each chunk encoded alone.  Words repeat, so
a worker keeps the ids of the chunks it has met; texts that cannot be cut safely are
encoded whole.
"""

from __future__ import annotations

import array
import json
import os
import re
from functools import lru_cache

from tokenizers import Tokenizer

#: Chunks whose ids one Python worker keeps (about 150 bytes each).
KEPT_CHUNKS = 500_000
#: A Latin word with the marks after it.  Tokens never cover letters and marks together.
_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+")
_MARKED_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ɏ]+)([,.;:!?#$%&*]+)")


class _Uneven(Exception):
    """The chunk touches other white space, so its text has to be encoded whole."""


class TokenEncoder(dict):
    """Little-endian unsigned 32-bit ids of texts; as a dict, those of chunks after a space."""

    def __init__(self, path: str):
        super().__init__()
        self.tails: dict[str, bytes] = {}  # ids of marks after a word, and of a line break with what follows it
        # Every core already has a worker of its own, so the library must not start threads.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        pre = spec.get("pre_tokenizer") or {}
        self.by_chunk = (
            spec.get("normalizer") is None
            and pre.get("type") == "ByteLevel"
            and pre.get("use_regex", True)
            and not pre.get("add_prefix_space")
            and not any(
                re.search(r"\s", t["content"]) or _MARKED_WORD.search(t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"]
                for t in spec["added_tokens"]
            )
        )

    def _whole(self, text: str) -> bytes:
        # The fast call leaves out the places of the tokens in the text, which nobody asks for here.
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array.array("I", encoding.ids).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if not chunk or chunk[0].isspace() or chunk[-1].isspace():
            raise _Uneven
        # Rare words are met with many marks and neighbours, so the parts are looked up one by one.
        if (line := chunk.find("\n")) > 0:
            return self[chunk[:line]] + self._tail(chunk[line:])
        if marked := _MARKED_WORD.fullmatch(chunk):
            return self[marked[1]] + self._tail(marked[2])
        ids = self._whole(f" {chunk}")
        if len(self) < KEPT_CHUNKS:
            self[chunk] = ids
        return ids

    def _tail(self, tail: str) -> bytes:
        ids = self.tails.get(tail)
        if ids is None:
            ids = self._whole(tail)
            if len(self.tails) < KEPT_CHUNKS // 10:
                self.tails[tail] = ids
        return ids

    def _meet(self, chunks: list[str]) -> list[str]:
        """Encodes the new words among ``chunks`` in one call, a line each; returns those there is no room to keep."""
        words = [c for c in set(chunks) if c not in self and _WORD.fullmatch(c)]
        if len(words) < 2:
            return []
        ids = self._whole("\n".join([f" {w}" for w in words])).split(self._tail("\n"))
        if len(ids) != len(words):  # other ids can look like a line break where they meet
            return []
        room = max(0, KEPT_CHUNKS - len(self))
        self.update(zip(words, ids))
        return words[room:]

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` without begin, end or other added tokens, four bytes each."""
        if not self.by_chunk:
            return self._whole(text)
        first, *rest = text.split(" ")
        if rest and first and first[-1].isspace():
            return self._whole(text)
        extra = self._meet(rest)
        try:
            return b"".join([self._whole(first), *map(self.__getitem__, rest)])
        except _Uneven:
            return self._whole(text)
        finally:
            for word in extra:
                del self[word]


@lru_cache(maxsize=4)
def encoder(path: str) -> TokenEncoder:
    """The worker's encoder for the tokenizer file at ``path``."""
    return TokenEncoder(path)
