"""SimHash groups against brute force, on small made-up documents with odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from retentia.llm.simhash import fingerprint, group_links, simhash_groups

SCHEMA = "doc_id long, text string, fingerprint string, component string"


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(values: list[int], bits: int) -> list[int]:
    """Index of the first value that steps of at most ``bits`` bits lead to."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(values):
            for b, y in enumerate(values):
                if (x ^ y).bit_count() <= bits and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


@pytest.fixture(scope="module")
def texts():
    """Made up for the tests: near copies of a long text, short, empty, null and repeated ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeéßZ", k=rng.randint(2, 7)))
    base = [word() for _ in range(600)]
    near = [" ".join([*base[:50 * i], word(), *base[50 * i + 1:]]) for i in range(8)]
    other = [" ".join(word() for _ in range(20 + i)) for i in range(20)]
    return near + other + [other[3], None, "", " \t\n\x0b", "One", "one ", "a b c", "A  b\nc", "a b c d", "x" * 900]


def test_groups_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(100 - i, text, "x", "y") for i, text in enumerate(texts)], SCHEMA).repartition(3)
    prints = [plain_fingerprint(text) for text in texts]
    label = components(prints, 4)
    want = {100 - i: (f"{prints[i]:016x}", min(100 - k for k in range(len(texts)) if label[k] == label[i]))
            for i in range(len(texts))}
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash_groups(docs).collect()}
    assert got == want
    assert len({want[100 - i][1] for i in range(8)}) < 8


def test_rows_without_an_id_link_others_and_repeated_rows_stay(spark, texts):
    docs = spark.createDataFrame([(7, texts[0], "", ""), (7, texts[0], "", ""), (None, texts[0], "", ""),
                                  (None, texts[12], "", "")], SCHEMA)
    got = sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in simhash_groups(docs).collect())
    assert got == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert simhash_groups(docs.where("doc_id = 1")).count() == 0


def test_long_texts_are_hashed_in_pieces(monkeypatch, texts):
    monkeypatch.setattr("retentia.llm.simhash._PIECE_BYTES", 5)
    assert all(fingerprint((text or "").encode()) % (1 << 64) == plain_fingerprint(text) for text in texts)


@pytest.mark.parametrize("bits, values_at_once", [(4, 3_000), (4, 2_000_000), (2, 500), (0, 500)])
def test_links_connect_all_close_fingerprints(spark, bits, values_at_once):
    """Chains and dense clusters of values, split into few or many groups of ball values."""
    rng = random.Random(bits)
    values = [0, (1 << 64) - 1]
    for _ in range(12):
        values.append(rng.getrandbits(64))
        for _ in range(8):
            flips = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            values.append(rng.choice(values[-8:]) ^ flips)
    values = sorted(set(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    kinds = spark.createDataFrame([(value,) for value in signed], "fingerprint long")
    links = {(signed.index(r["a"]), signed.index(r["b"])) for r in group_links(kinds, bits, values_at_once).collect()}
    label = list(range(len(values)))
    for _ in values:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == components(values, bits)
