"""Grouping spelling variants: words that differ by one inserted, deleted or replaced character.

Such two words agree but for one place. What they have in common in front and at
the end, taken together, reaches the length of the longer word minus one, and any
pair that reaches it differs by a single edit. The two lengths are read off dense
matrices of code points, padded to equal width: one aligned to the left for the
common beginnings, one to the right for the common ends.

Not every word has to be held against every other. An edit lies in one third of a
word and leaves the other two as they are, so only words that agree in two thirds
are compared, in tiles of bounded size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.llm.frames import broadcast_if_small
from retentia.session import cut_lineage

MIN_LENGTH = 6
MIN_COUNT = 5
#: A word is a variant of a near word that occurs at least this many times as often.
DOMINANCE = 5
TILE_WORDS = 256
_WORDS_AT_ONCE = 200_000
#: Code points of padded words that are compared at a time.
_CELLS = 4_000_000
_PIECE_CHARS = 1_000_000
_GAP = re.compile("[^A-Za-zÀ-ÿ]")


def spelling_variants(words: DataFrame, dominance: int = DOMINANCE, tile_words: int = TILE_WORDS) -> DataFrame:
    """One row per word: word, form, root, n, n_near, form_n.

    ``words`` has distinct, non-null words and their numbers of occurrences n.
    Two words are near if one insertion, deletion or replacement of a code point
    turns one into the other; ``n_near`` counts them. ``form`` is the near word
    with the largest n, in case of a tie the first by code points, if it occurs
    at least ``dominance`` times as often as the word, else null. ``root`` is
    where following the forms ends, the word itself without a form.
    """
    if dominance < 2:
        raise ValueError("a form must occur at least twice as often as its variant")
    words = cut_lineage(words.select("word", "n"), "spelling-words")
    pairs = near_words(words.select("word"), tile_words)
    near = F.struct((-F.col("near.n")).alias("order"), F.col("near.word").alias("word"))
    best = (pairs.join(words.alias("near"), F.col("b") == F.col("near.word")).groupBy(F.col("a").alias("word"))
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(near).alias("best")))
    is_form = -F.col("best.order") >= dominance * F.col("n")
    formed = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.order")).alias("form_n")),
        "spelling-forms")
    roots = _last_forms(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(broadcast_if_small(roots), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def near_words(words: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """Pairs (a, b) of distinct words one edit apart, in both orders."""
    length, word = F.length("word"), F.col("word")
    keys = []
    # The longer word of a pair has this word's length or one more.
    for longer in (length, length + 1):
        third = F.floor(longer / 3).cast("int")
        two_thirds = longer - third
        keys += [F.xxhash64(longer, F.lit("front"), F.left(word, two_thirds)),
                 F.xxhash64(longer, F.lit("back"), F.right(word, two_thirds)),
                 F.xxhash64(longer, F.lit("both"), F.left(word, third), F.right(word, third))]
    keyed = cut_lineage(words.select("word", F.explode(F.array(*keys)).alias("key")), "spelling-keys")
    tiles = cut_lineage(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
                        .select("key", F.ceil(F.col("size") / tile_words).alias("tiles")), "spelling-tiles")
    placed = keyed.join(tiles, "key").groupBy("key", F.pmod(F.xxhash64("word"), "tiles").alias("tile")).agg(
        F.collect_list("word").alias("words"))
    placed = cut_lineage(placed, "spelling-blocks")
    blocks = placed.select("key", F.col("words").alias("left")).join(
        placed.select("key", F.col("words").alias("right")), "key").drop("key")
    return cut_lineage(blocks.mapInArrow(_compare, "a string, b string").distinct(), "near-words")


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of all texts with their number of occurrences: word, n.

    Words are runs of ASCII letters and U+00C0 to U+00FF, only A-Z lower-cased,
    with at least ``min_length`` code points and ``min_count`` occurrences. Null
    texts have none.
    """
    return (docs.select("text").mapInArrow(_word_counts(min_length), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _last_forms(steps: DataFrame) -> DataFrame:
    """Follow word -> root until no root has a form; every round doubles the reach."""
    while True:
        steps = cut_lineage(steps, "spelling-roots")
        onward = broadcast_if_small(steps).select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not steps.join(onward, "root", "left_semi").limit(1).count():
            return steps
        steps = steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def _word_counts(min_length: int):
    words = re.compile(f"[a-zÀ-ÿ]{{{min_length},}}")

    def counted(total: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())],
                                          names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                for piece in lower_pieces(text.as_py() or ""):
                    total.update(words.findall(piece))
                    if len(total) > _WORDS_AT_ONCE:
                        yield counted(total)
                        total = Counter()
        yield counted(total)
    return count


def lower_pieces(text: str) -> Iterator[str]:
    """A text with only A-Z lower-cased, in pieces of bounded size that end between words."""
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + _PIECE_CHARS)
        end = gap.start() if gap else len(text)
        # Bytes know no other letters than A-Z.
        yield text[start:end].encode().lower().decode()
        start = end


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a left and a right word of the same row that are one edit apart."""
    for batch in batches:
        for tiles in _of_similar_length(list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))):
            words, left, right = [], [], []
            for ours, theirs in tiles:
                places = np.arange(len(words), len(words) + len(ours) + len(theirs))
                left.append(np.repeat(places[:len(ours)], len(theirs)))
                right.append(np.tile(places[len(ours):], len(ours)))
                words += ours + theirs
            a, b = _one_edit_apart(words, np.concatenate(left), np.concatenate(right))
            words = pa.array(words, pa.string())
            yield pa.RecordBatch.from_arrays([words.take(pa.array(a)), words.take(pa.array(b))], names=["a", "b"])


def _of_similar_length(tiles: list[tuple[list[str], list[str]]]) -> Iterator[list[tuple[list[str], list[str]]]]:
    """Pairs of tiles in runs whose padded words fit into ``_CELLS`` code points, if more than one."""
    run, n_words = [], 0
    for longest, tile in sorted(((max(map(len, left + right)), (left, right)) for left, right in tiles), key=lambda t: t[0]):
        n_words += len(tile[0]) + len(tile[1])
        if run and n_words * longest > _CELLS:
            yield run
            run, n_words = [], len(tile[0]) + len(tile[1])
        run.append(tile)
    if run:
        yield run


def _one_edit_apart(words: list[str], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the pairs of places in ``words`` that one edit tells apart."""
    lengths = np.array([len(word) for word in words])
    # One column more than the longest word needs, so that every pair differs somewhere.
    width = lengths.max() + 1
    front = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
    back = np.array([word[::-1] for word in words], f"U{width}").view(np.uint32).reshape(len(words), width)
    kept = []
    step = max(_CELLS // int(width), 1)
    for start in range(0, len(left), step):
        a, b = left[start:start + step], right[start:start + step]
        common = sum(((side[a] != side[b]) | (side[a] == 0)).argmax(axis=1) for side in (front, back))
        longer = np.maximum(lengths[a], lengths[b])
        # Equal words have everything in common twice.
        near = (common >= longer - 1) & (common < 2 * longer) & (np.abs(lengths[a] - lengths[b]) <= 1)
        kept.append(start + np.flatnonzero(near))
    kept = np.concatenate(kept)
    return left[kept], right[kept]
