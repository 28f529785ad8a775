"""Usual forms of misspelled words, against all pairs compared in plain Python."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pytest

from segmentry.llm import spellings


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected_forms(occurrences: list[str]) -> dict[str, tuple]:
    n = {w: k for w, k in Counter(occurrences).items() if len(w) >= 7 and k >= 2}
    near = {w: [] for w in n}
    for a, b in itertools.combinations(n, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(near[w], key=lambda o: (-n[o], o), default=None) for w in n}
    form = {w: b if b and n[b] >= 10 * n[w] else None for w, b in best.items()}
    rows = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return rows


def made_up_words(seed: int) -> list[str]:
    """Random words with misspellings at many distances, chains of forms and ties (made up for the test)."""
    rng = np.random.default_rng(seed)
    letters = list("abcé÷ß")
    words = ["aaaaaaa"] * 3 + ["aaaaaaaa"] * 30 + ["aaaaaaaaa"] * 300 + ["short"] * 9 + ["x" * 3000] * 2 + ["x" * 2999] * 20
    for _ in range(150):
        word = list(rng.choice(letters, rng.integers(6, 11)))
        words += ["".join(word)] * int(rng.choice([1, 2, 3, 20, 40]))
        for _ in range(3):
            other, at = list(word), int(rng.integers(0, len(word)))
            other[at:at + int(rng.integers(0, 2))] = list(rng.choice(letters, rng.integers(0, 2)))
            words += ["".join(other)] * int(rng.integers(1, 4))
    return words


@pytest.mark.parametrize("crowded", [2, 100])
def test_forms_equal_all_pairs_compared(spark, monkeypatch, crowded):
    monkeypatch.setattr(spellings, "CROWDED", crowded)
    words = made_up_words(crowded)
    frame = spark.createDataFrame([(w, i) for i, w in enumerate([*words, None])], "word string, n long")
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spellings.spelling_forms(frame).collect()}
    assert got == expected_forms(words)


def test_words_are_whole_runs_in_ascii_lower_case(spark):
    texts = ["Straßen-BAHNHOF ÀBCDEFGH1abcdefgh", "kurz", "", None]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    assert sorted(r["word"] for r in spellings.document_words(docs).collect()) == ["abcdefgh", "bahnhof", "straßen", "Àbcdefgh"]


def test_empty_table_has_no_forms(spark):
    assert spellings.spelling_forms(spark.createDataFrame([], "word string")).collect() == []
