"""Periodic runs of words against a plain search over every stretch and period."""

from __future__ import annotations

import re

import numpy as np
import pytest

from cadenza.llm import periodic_runs as P


def plain_runs(words: list[str], times: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(least, times * q) and j > i:
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def plain_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_sampled_positions_meet_within_one_period():
    assert {(a - b) % P.PERIOD for a in P.COVER for b in P.COVER} == set(range(P.PERIOD))


@pytest.mark.parametrize("letters,n", [(1, 70), (2, 300), (3, 500), (50, 400)])
def test_extensions_equal_a_word_by_word_comparison(letters, n):
    rng = np.random.default_rng(letters)
    words = np.append(np.tile(rng.integers(1, letters + 1, n // 2), 2), letters + 1)
    a, b = rng.integers(0, len(words), (2, 2000))
    a, b = a[a != b], b[a != b]
    expected = []
    for x, y in zip(a, b):
        k = 0
        while max(x, y) + k < len(words) and words[x + k] == words[y + k]:
            k += 1
        expected.append(k)
    assert P.CommonExtensions(words)(a, b).tolist() == expected


def test_runs_and_collapsed_texts_match_the_plain_search(spark):
    rng = np.random.default_rng(11)
    texts = [" ".join(map(str, rng.integers(0, k % 4 + 1, k % 90))) for k in range(300)]
    texts += [" ".join([*"xyz", *(list("abcde") * (3 + k % 4)), "a", "b", *"pq"]) for k in range(6)]
    texts += [None, "", " \t\n", "one", "    a\x0b\x1ca a", "ha " * 50_000, " ".join(map(str, range(400))) * 5, texts[40], texts[40]]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    got = P.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs long").coalesce(2)).collect()
    assert len(got) == len(texts) and len(got[0]) == 5
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        if len(words) > 20_000:
            runs = [(0, len(words), 1)]
        else:
            runs = plain_runs(words)
        assert [tuple(x) for x in r.runs] == runs, r.text
        assert r.n_words == len(words) and r.collapsed == plain_collapse(words, runs)
    assert P.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
