"""Spelling variants against brute force, on small made-up words and documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from retentia.llm.spelling import count_words, lower_pieces, near_words, spelling_variants


def edits(word: str, letters: str) -> set[str]:
    """Everything that one insertion, deletion or replacement makes of a word."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    made = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (made | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    letters, rows = "".join(sorted(set("".join(counts)))), {}
    for word, n in counts.items():
        near = sorted((-counts[other], other) for other in edits(word, letters) & counts.keys())
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        rows[word] = [form, word, n, len(near), counts.get(form)]
    for word, row in rows.items():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {word: tuple(row) for word, row in rows.items()}


def result(variants) -> dict[str, tuple]:
    rows = variants.collect()
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("tile_words", [3, 256])
def test_variants_equal_brute_force(spark, tile_words):
    rng = random.Random(3)
    counts = {}
    for _ in range(25):
        word = "".join(rng.choices("abéß", k=rng.randint(6, 12)))
        for _ in range(12):
            counts.setdefault(word, rng.choice([5, 5, 25, 26, 130, 700, 4000]))
            word = rng.choice(sorted(edits(word, "abéß")))
            word += "a" * (6 - len(word))
    counts |= {"x" * n: 5 ** (n - 5) for n in range(6, 15)} | {"y" * 3000: 5, "y" * 3001: 25, "y" * 3003: 9}
    words = spark.createDataFrame([(word, n, "a", "b") for word, n in counts.items()],
                                  "word string, n long, key string, form string").repartition(4)
    want = expected(counts)
    assert result(spelling_variants(words, tile_words=tile_words)) == want
    assert want["x" * 6][1] == "x" * 14


def test_near_words_lie_at_either_end_or_between(spark):
    words = ["abcdef", "xbcdef", "abcdex", "abcxef", "abcdefg", "zabcdef", "abccdef", "bcdefa", "abcdefgh"]
    pairs = near_words(spark.createDataFrame([(word,) for word in words], "word string")).collect()
    letters = "abcdefghxz"
    assert sorted(map(tuple, pairs)) == sorted((a, b) for a in words for b in edits(a, letters) & set(words))


def test_counts_equal_brute_force(spark):
    texts = {1: "Straße STRAßE straße, Über-all überall×÷ abcdef\x00ABCDEF abc", 2: None, 3: "", 4: "ÀÉÎõüý " * 3 + "naïveté",
             None: "abcdef Überall", 5: "q" * 5000 + " " + "longer word " * 40}
    docs = spark.createDataFrame([(i, text, "x") for i, text in texts.items()] * 2, "doc_id long, text string, word string")
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run)
                   for text in texts.values() for run in re.findall("[A-Za-zÀ-ÿ]+", text or "") * 2)
    got = {r["word"]: r["n"] for r in count_words(docs, min_count=3).collect()}
    assert got == {word: n for word, n in runs.items() if len(word) >= 6 and n >= 3}


def test_long_texts_are_read_in_pieces(monkeypatch):
    monkeypatch.setattr("retentia.llm.spelling._PIECE_CHARS", 3)
    pieces = list(lower_pieces("Straßen, ÜberALL abc  defghi"))
    assert pieces == ["straßen", ", Überall", " abc", "  defghi"]


def test_no_words(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert spelling_variants(count_words(nothing)).count() == 0
