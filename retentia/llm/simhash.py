"""Groups of documents whose SimHash fingerprints differ in only a few bits.

Two fingerprints at most ``2 r`` bits apart meet in the middle: some value lies
within ``r`` bits of both. So every fingerprint takes the place of all values in
its ball of radius ``r``, and fingerprints that share a value are linked. They
are at most ``2 r`` bits apart by the triangle inequality, which verifies a
collision without another look at the pair.

A ball has 2081 values for ``r = 2``, too many to send one by one. They are sent
by their leading bits: a fingerprint goes once to each of the few prefixes that
its ball touches, and the task of a prefix fills in the bits behind it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.llm.components import connected_components
from retentia.llm.frames import broadcast_if_small
from retentia.session import cut_lineage

SHINGLE_WORDS = 4
HASH_SEED = 42
#: Fingerprints are linked up to this number of differing bits.
MAX_BITS = 4
#: Ball values that a task compares at a time.
VALUES_AT_ONCE = 2_000_000
_BITS = 64
_PIECE_BYTES = 1_000_000
_BLANK = re.compile(rb"[\x20\x09-\x0D]")


def simhash_groups(docs: DataFrame, max_bits: int = MAX_BITS, size: int = SHINGLE_WORDS,
                   values_at_once: int = VALUES_AT_ONCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Words are runs of anything but ASCII white space, A-Z lower-cased. Each run
    of ``size`` words, repeats included, is hashed; a text with fewer words has
    one run of them all. A bit of the fingerprint is set if more than half of
    the hashes have it. Texts without words, null ones included, have the
    fingerprint zero and are linked like any other.

    ``component_id`` is the least doc_id that links lead to, the document's own
    included. Rows that repeat an id repeat in the result. A null id is never
    the least, so it gets a null component only if no linked row has an id.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long"
    prints = cut_lineage(docs.select("doc_id", "text").mapInArrow(_fingerprints(size), schema), "fingerprints")
    kinds = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-kinds")
    links = group_links(kinds.select("fingerprint"), max_bits, values_at_once)
    components = connected_components(cut_lineage(links, "fingerprint-links")).withColumnRenamed("node", "fingerprint")
    grouped = cut_lineage(kinds.join(components, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")), "fingerprint-groups")
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = cut_lineage(grouped.join(least, "component").select("fingerprint", "component_id"), "fingerprint-names")
    return prints.join(broadcast_if_small(named), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), _BITS // 4, "0").alias("fingerprint"), "component_id")


def group_links(kinds: DataFrame, max_bits: int = MAX_BITS, values_at_once: int = VALUES_AT_ONCE) -> DataFrame:
    """Links (a, b) between the distinct fingerprints that steps of up to ``max_bits`` connect.

    They form the same groups as all pairs at most ``max_bits`` apart would: a
    task names, for each fingerprint, one that its shared values lead to.
    ``max_bits`` is even, 4 at most.
    """
    if max_bits not in (0, 2, 4):
        raise ValueError("fingerprints can be linked at 0, 2 or 4 differing bits")
    radius = max_bits // 2
    values = kinds.count() * len(_masks(_BITS, radius))
    prefix_bits = min(max(values // values_at_once, 1).bit_length(), _BITS // 2)
    masks = [int(mask) for mask in _masks(prefix_bits, radius)]
    prefix = F.shiftrightunsigned("fingerprint", _BITS - prefix_bits)
    sent = kinds.select("fingerprint", F.explode(F.lit(masks).cast("array<long>")).alias("mask")).select(
        prefix.bitwiseXOR(F.col("mask")).alias("prefix"), "fingerprint")
    return sent.groupBy("prefix").applyInArrow(_meet(prefix_bits, radius, values_at_once), "a long, b long")


def _fingerprints(size: int):
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or b"", size) for text in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             names=["doc_id", "fingerprint"])
    return fingerprints


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; long texts are hashed piece by piece."""
    ones, total, words = np.zeros(_BITS, np.int64), 0, []
    start = 0
    while start < len(text):
        blank = _BLANK.search(text, start + _PIECE_BYTES)
        end = blank.start() if blank else len(text)
        # The last words of the piece before begin the shingles that reach into this one.
        words = words[max(len(words) - size + 1, 0):] + text[start:end].lower().split()
        start = end
        if len(words) >= size:
            ones += _set_bits(words, size)
            total += len(words) - size + 1
    if words and not total:
        ones, total = _set_bits(words, len(words)), 1
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def _set_bits(words: list[bytes], size: int) -> np.ndarray:
    """How many hashes of ``size`` consecutive words have each bit set."""
    line = b" ".join(words)
    ends = (np.cumsum([len(word) + 1 for word in words]) - 1).tolist()
    starts = [0] + [end + 1 for end in ends]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[start:end], HASH_SEED) for start, end in zip(starts, ends[size - 1:])], ">u8")
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)


@lru_cache(maxsize=256)
def _masks(bits: int, radius: int) -> np.ndarray:
    """All numbers of ``bits`` bits with at most ``radius`` of them set, fewest first."""
    return np.array([sum(1 << bit for bit in chosen) for n in range(radius + 1)
                     for chosen in combinations(range(bits), n)], np.uint64)


def _meet(prefix_bits: int, radius: int, values_at_once: int):
    low_bits = _BITS - prefix_bits

    def meet(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        prints = group.column("fingerprint").to_numpy().view(np.uint64)
        prefix = np.uint64(key[0].as_py())
        spent = np.bitwise_count((prints >> np.uint64(low_bits)) ^ prefix)
        links = list(_links(np.arange(len(prints)), prints, radius - spent.astype(np.int64), low_bits, values_at_once))
        found = np.unique(np.concatenate(links), axis=0) if links else np.zeros((0, 2), np.int64)
        ends = prints.view(np.int64)[found]
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})
    return meet


def _links(rows: np.ndarray, values: np.ndarray, flips: np.ndarray, bits: int,
           values_at_once: int) -> Iterator[np.ndarray]:
    """Pairs of ``rows`` whose balls share a value.

    All values looked at here agree in the bits above the lowest ``bits``, and
    up to ``flips`` of the lowest may still change. Too many values are split by
    the next bit, which those with a different one must flip.
    """
    balls = [_masks(bits, n) for n in range(3)]
    if len(rows) < 2:
        return
    if bits and np.bincount(flips, minlength=3) @ [len(ball) for ball in balls] > values_at_once:
        bit = (values >> np.uint64(bits - 1)) & np.uint64(1)
        for side in (0, 1):
            left = flips - (bit != side)
            stay = left >= 0
            yield from _links(rows[stay], values[stay], left[stay], bits - 1, values_at_once)
        return
    low = values & np.uint64((1 << bits) - 1)
    ball = np.concatenate([(low[flips == n][:, None] ^ balls[n]).ravel() for n in range(3)])
    owner = np.concatenate([np.repeat(np.flatnonzero(flips == n), len(balls[n])) for n in range(3)])
    order = np.argsort(ball)
    ball, owner = ball[order], owner[order]
    same = ball[1:] == ball[:-1]
    shared = np.append(same, False) | np.append(False, same)
    owner, new = owner[shared], np.append(True, ~same)[shared]
    if len(owner):
        least = _least_connected(len(rows), owner, np.flatnonzero(new))
        moved = np.flatnonzero(least != np.arange(len(rows)))
        yield np.stack([rows[moved], rows[least[moved]]], axis=1)


def _least_connected(n: int, owner: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Least of the ``n`` members that each is connected to; runs of ``owner`` from ``starts`` on are connected."""
    least, lengths = np.arange(n), np.diff(np.append(starts, len(owner)))
    while True:
        before = least.copy()
        np.minimum.at(least, owner, np.repeat(np.minimum.reduceat(least[owner], starts), lengths))
        least = least[least]
        if (least == before).all():
            return least
