"""Removing long passages that occur more than once anywhere in a corpus.

Every byte string of a given length that starts in two places has to be found.
Sorting all suffixes of a corpus would take many times its size on disk, so
only a sample of positions is sorted: in each window of ``length`` bytes, the
position whose next ``GRAM`` bytes hash lowest. The choice depends on the
window's own bytes alone, so equal windows choose the same place, and what
holds for the chosen places carries over to all windows around them:

* Adjacent windows with one chosen place form a run. A run whose bytes occur
  again as a whole is repeated, window by window.
* A run whose gram occurs again, but not its whole context, lies at the edge
  of a repeat. Only the windows of these runs are compared one by one.

Bytes are compared by 64-bit hashes, within runs that share a gram.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.llm.frames import broadcast_if_small, row_id
from retentia.llm.text_arrays import BYTE_VALUES, mix, powers, text_slices
from retentia.session import cut_lineage, small_batches

LENGTH = 200
GRAM = 64
#: Differing contexts of one gram up to which its windows are compared within a task.
MAX_KINDS = 20_000
#: Sizes of what is worked on at a time. Hashing takes about a hundred times the memory of the bytes.
_TASK_CONTEXTS = 10_000
_HASHED_RUNS = 1_000
_BLOCK_BYTES = 1 << 18
_POSITION_BITS = 22
_STARTS = "doc_id {id}, start int, n int"


def remove_repeats(docs: DataFrame, length: int = LENGTH, max_kinds: int = MAX_KINDS) -> DataFrame:
    """One row per document: doc_id, ``n_bytes``, ``spans`` and ``kept``.

    ``spans`` are the maximal [start, end) runs of UTF-8 bytes that lie in a
    ``length``-byte string which also starts elsewhere, in the same document
    or another one; overlaps count, matches never cross documents. ``kept`` is
    the text's remaining bytes. Null texts are empty. An id names one
    document: rows that repeat an id should repeat its text, and all lose the
    spans of each. Rows without an id are compared but keep their text.
    """
    if length < GRAM + 8:
        raise ValueError(f"passages have at least {GRAM + 8} bytes")
    texts = docs.select(row_id(docs, "text").alias("doc_id"), "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    with small_batches(docs.sparkSession):
        spans = _repeated_spans(texts, length, max_kinds, id_type)
    given_type = docs.schema["doc_id"].dataType.simpleString()
    if id_type != given_type:
        spans = spans.select("doc_id.doc_id", "spans").where("doc_id is not null")
    return docs.select("doc_id", "text").join(broadcast_if_small(spans, "spans"), "doc_id", "left").mapInArrow(
        _without_spans, f"doc_id {given_type}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")


def _repeated_spans(texts: DataFrame, length: int, max_kinds: int, id_type: str) -> DataFrame:
    """The stored spans of every document that has any."""
    starts = _STARTS.format(id=id_type)
    runs = texts.mapInArrow(_runs(length), f"{starts}, gram long, context long")
    repeated = cut_lineage(runs.groupBy("gram").agg(F.count(F.lit(1)).alias("places")).where("places > 1")
                           .select("gram"), "passage-grams")
    # Repeated grams grow with the corpus: too many to send to every executor.
    shared = cut_lineage(runs.join(repeated, "gram", "left_semi"), "passage-runs")
    contexts = cut_lineage(shared.groupBy("gram", "context").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "start", "n")).alias("run")), "passage-contexts")
    copied = cut_lineage(contexts.where("copies > 1").select("gram", "context"), "passage-copies")
    whole = shared.join(broadcast_if_small(copied), ["gram", "context"], "left_semi")

    kinds = cut_lineage(contexts.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"),
                        "passage-kinds")
    edges = cut_lineage(contexts.join(broadcast_if_small(kinds), "gram").select(
        "run.*", "gram", "kinds", (F.col("copies") == 1).alias("open")), "passage-edges")
    found = whole.select("doc_id", "start", "n")
    few = _with_bytes(texts, edges.where(F.col("kinds") <= max_kinds), length, id_type)
    tasks = math.ceil(edges.count() / _TASK_CONTEXTS) or 1
    found = found.unionAll(few.groupBy(F.pmod("gram", F.lit(tasks)).alias("task"))
                           .applyInArrow(_repeated_in_task(length), starts))
    if edges.where(F.col("kinds") > max_kinds).limit(1).count():
        many = _with_bytes(texts, edges.where(F.col("kinds") > max_kinds), length, id_type)
        windows = cut_lineage(many.mapInArrow(_single_windows(length), f"{starts}, gram long, open boolean, window long"),
                              "passage-windows")
        again = windows.groupBy("gram", "window").agg(F.count(F.lit(1)).alias("places")).where("places > 1")
        found = found.unionAll(windows.where("open").join(again, ["gram", "window"], "left_semi")
                               .select("doc_id", "start", "n"))

    return cut_lineage(found.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "n"))).alias("starts"))
                       .mapInArrow(_merged(length), f"doc_id {id_type}, spans array<struct<start:int,end:int>>"),
                       "passage-spans")


def _with_bytes(texts: DataFrame, edges: DataFrame, length: int, id_type: str) -> DataFrame:
    """The runs with the bytes that their windows cover."""
    by_doc = cut_lineage(edges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "gram", "open")).alias("runs")),
                         "passage-edges-by-document")
    return texts.join(broadcast_if_small(by_doc, "runs"), "doc_id").mapInArrow(
        _cut_contexts(length), _STARTS.format(id=id_type) + ", gram long, open boolean, bytes binary")


def _hash_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any substring follows, see ``_hashes``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data))[0], out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def _runs(length: int):
    """Runs of windows with one chosen place, for whole texts of any length."""
    block = max(_BLOCK_BYTES, length)
    low_bits = np.uint64((1 << _POSITION_BITS) - 1)

    def runs_of(data: np.ndarray, text_ends: np.ndarray):
        """Text ends are given for every byte. Yields first window, windows, gram and context."""
        if len(data) < length:
            return [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)] * 2
        sums, every = _hash_sums(data), np.arange(len(data) - GRAM + 1)
        grams = _hashes(sums, every, every + GRAM)
        # The least hash of each window, and the leftmost place that has it.
        least, width, span = (grams & ~low_bits) | every.astype(np.uint64), length - GRAM + 1, 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
        chosen = (least & low_bits).astype(np.int64)
        ends = text_ends[:len(chosen)]
        inside = np.arange(len(chosen)) + length <= ends
        change = np.append(True, (chosen[1:] != chosen[:-1]) | (ends[1:] != ends[:-1]))
        first = np.flatnonzero(inside & change)
        last = np.flatnonzero(inside & np.append(change[1:] | ~inside[1:], True))
        return first, last - first + 1, grams[chosen[first]], _hashes(sums, first, last + length)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1), block):
                text_ends = np.repeat(offsets[1:], np.diff(offsets))
                for at in range(0, len(data), block):
                    piece = slice(at, at + block + length - 1)
                    first, n, gram, context = runs_of(data[piece], text_ends[piece] - at)
                    document = np.searchsorted(offsets, first + at, side="right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(document + row)),
                         pa.array((first + at - offsets[document]).astype(np.int32)), pa.array(n.astype(np.int32)),
                         pa.array(gram.view(np.int64)), pa.array(context.view(np.int64))],
                        names=["doc_id", "start", "n", "gram", "context"])
    return runs


def _cut_contexts(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column(2)
            row = pa.array(np.repeat(np.arange(len(batch)), runs.value_lengths().to_numpy()))
            run = runs.flatten()
            starts, counts = run.field("start").to_numpy(), run.field("n").to_numpy()
            pieces, at = [], 0
            for _, data, offsets in text_slices(batch.column(1)):
                here = np.searchsorted(row.to_numpy(), [at, at + len(offsets) - 1])
                begin = starts[slice(*here)] + offsets[row.to_numpy()[slice(*here)] - at]
                text = data.tobytes()
                pieces += [text[a:b] for a, b in zip(begin.tolist(), (begin + counts[slice(*here)] + length - 1).tolist())]
                at += len(offsets) - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), run.field("start"), run.field("n"), run.field("gram"), run.field("open"),
                 pa.array(pieces, pa.binary())], names=["doc_id", "start", "n", "gram", "open", "bytes"])
    return cut


def _windows(rows: pa.RecordBatch | pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, number within the run, hash) of every window of the rows. Windows of different grams differ in their hashes."""
    counts = rows.column("n").to_numpy()
    row = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    within = np.arange(len(row), dtype=np.int32) - (np.cumsum(counts) - counts).astype(np.int32)[row]
    hashes = [_window_hashes(rows.slice(at, _HASHED_RUNS), length) for at in range(0, len(counts), _HASHED_RUNS)]
    return row, within, np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)


def _window_hashes(rows: pa.RecordBatch | pa.Table, length: int) -> np.ndarray:
    data = np.frombuffer(b"".join(rows.column("bytes").to_pylist()), np.uint8)
    counts = rows.column("n").to_numpy().astype(np.int64)
    # Between the windows of two runs lie the last bytes of the first run's last window.
    starts = np.arange(counts.sum()) + np.repeat(np.arange(len(counts)) * (length - 1), counts)
    gram = mix(rows.column("gram").to_numpy().view(np.uint64))
    return mix(_hashes(_hash_sums(data), starts, starts + length) ^ np.repeat(gram, counts))


def _repeated_in_task(length: int):
    def repeated(rows: pa.Table) -> pa.Table:
        row, within, window = _windows(rows, length)
        order = np.argsort(window)
        window = window[order]
        equal = window[1:] == window[:-1]
        again = np.zeros(len(window), bool)
        again[order[1:][equal]] = again[order[:-1][equal]] = True
        hit = np.flatnonzero(again & rows.column("open").to_numpy()[row])
        # Adjacent windows of a run are reported together.
        first = np.flatnonzero(np.append(True, (np.diff(hit) > 1) | (np.diff(row[hit]) > 0))[:len(hit)])
        n = np.diff(np.append(first, len(hit)))
        begin = hit[first]
        return pa.table({"doc_id": rows.column("doc_id").take(pa.array(row[begin])),
                         "start": (rows.column("start").to_numpy()[row[begin]] + within[begin]).astype(np.int32),
                         "n": n.astype(np.int32)})
    return repeated


def _single_windows(length: int):
    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, within, window = _windows(batch, length)
            take = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(take), pa.array((batch.column(1).to_numpy()[row] + within).astype(np.int32)),
                 pa.array(np.ones(len(row), np.int32)), batch.column(3).take(take), batch.column(4).take(take),
                 pa.array(window.view(np.int64))], names=["doc_id", "start", "n", "gram", "open", "window"])
    return single


def _merged(length: int):
    """Merge the bytes under sorted runs of repeated windows into maximal spans."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for run in batch.column(1):
                start, n = (run.values.field(k).to_numpy().astype(np.int64) for k in ("start", "n"))
                end = np.maximum.accumulate(start + n - 1 + length)
                new = np.append(True, start[1:] > end[:-1])
                spans.append([{"start": a, "end": b} for a, b in
                              zip(start[new].tolist(), end[np.append(new[1:], True)].tolist())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=["doc_id", "spans"])
    return merge


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1)):
            part = batch.slice(row, len(offsets) - 1)
            text, kept, spans = memoryview(data), [], [found or [] for found in part.column(2).to_pylist()]
            for start, end, cut_out in zip(offsets[:-1].tolist(), offsets[1:].tolist(), spans):
                cuts = [start] + [start + min(cut, end - start) for span in cut_out
                                  for cut in (span["start"], span["end"])] + [end]
                kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(offsets), pa.int64()), pa.array(spans, batch.column(2).type),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])
