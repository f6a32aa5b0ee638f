"""Periodic runs of words against a search that compares every lag in full."""

from __future__ import annotations

import hashlib
import time

import numpy as np
import pytest

from almanac.llm.word_runs import collapse, periodic_runs, run_report, word_runs


def every_lag(words: list[bytes], least: int) -> list[tuple[int, int, int]]:
    """All runs, by comparing the words with themselves at every lag."""
    best: dict[tuple[int, int], int] = {}
    for lag in range(1, len(words) // 2 + 1):
        begin = None
        for i in range(lag, len(words) + 1):
            same = i < len(words) and words[i] == words[i - lag]
            if same and begin is None:
                begin = i
            elif not same and begin is not None:
                if i - begin + lag >= max(least, 2 * lag):
                    best.setdefault((begin - lag, i), lag)
                begin = None
    return sorted(((s, e - s, p) for (s, e), p in best.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [1, 2, 5, 12])
def test_runs_equal_those_of_every_lag(least):
    rng = np.random.default_rng(least)
    for letters in (1, 2, 3, 9):
        for _ in range(250):
            words = [bytes([97 + x]) for x in rng.integers(0, letters, rng.integers(0, 60))]
            if rng.random() < 0.6 and words:  # an end that repeats itself
                a, p = rng.integers(0, len(words)), rng.integers(1, 12)
                words = words[:a] + (words[a : a + p] * 8)[: rng.integers(1, 60)] + words[:a]
            assert periodic_runs(words, least) == every_lag(words, least), words


def test_columns_follow_from_the_runs(documents):
    loop = "and so it goes on " * 7
    texts = [None, "", " \t\n", "once only", "x " * 40, f"first {loop} then {loop}", "a b\u0085c " * 12, "a\x1cb " * 13, loop, loop]
    rows = {r.doc_id: r for r in run_report(documents(texts)).collect()}
    full = {r.doc_id: r for r in word_runs(documents(texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = every_lag(words, 12)
        kept = b" ".join(collapse(words, runs))
        row = rows[i]
        assert [tuple(r) for r in full[i].runs] == runs and full[i].n_words == len(words) and full[i].collapsed.encode() == kept
        top = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *top)
        assert row.exponent_milli == (1000 * top[1] // top[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(kept).hexdigest()
    assert run_report(documents(texts).limit(0)).count() == 0


def test_rows_with_null_or_repeated_ids_stay(spark):
    docs = spark.createDataFrame([(None, "x " * 20, 1), (5, "x " * 20, 2), (5, "x " * 20, 2)], "doc_id long, text string, runs int")
    assert sorted((r.doc_id or 0, r.length) for r in run_report(docs).collect()) == [(0, 20), (5, 20), (5, 20)]


def test_very_long_repeating_texts_take_little_time():
    begun = time.process_time()
    for block in ([b"a"], [b"a", b"b", b"a", b"a", b"c"], [b"%d" % i for i in range(10)]):
        words = block * (200_000 // len(block))
        assert periodic_runs(words) == [(0, len(words), len(block))]
    assert time.process_time() - begun < 30
