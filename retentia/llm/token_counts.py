"""Token counts of whole texts under a given tokenizer file.

For tokenizers that drop white space and never join across it, a text has as
many tokens as its words have together. So every batch of texts is cut at
ASCII white space, where no token can span the cut, each distinct word of the
batch is encoded once, and only the lengths are kept. Long texts are thereby
cut as well, and batches hold about the same number of bytes whatever the
lengths of their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.llm.frames import free_name

BATCH_BYTES = 8_000_000
ENCODED_WORDS = 10_000


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text",
                 name: str = "n_tokens", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``docs`` without its text, and with the text's number of tokens as ``name``.

    Counts are those of the tokenizer's library without special tokens around
    the text; special strings inside a text count as the library handles them.
    A null or empty text has none. A column of the input that is already
    called ``name`` is kept, and the count gets underscores in front.

    ``tokenizer_file`` is a ``.json`` file whose tokenizer drops white space;
    another kind is refused, as cutting at white space would change counts.
    The driver reads it, and tasks get its contents.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()
    if not _cuts_at_blanks(model):
        raise ValueError(f"{tokenizer_file}: tokens of this tokenizer depend on white space")
    others = [c for c in docs.columns if c != text_col]
    out = free_name(docs.select(*others), name) if others else name

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model)
        for batch in batches:
            counts = _token_lengths(tokenizer, batch.column(batch.num_columns - 1), batch_bytes)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts)], names=[*others, out])

    schema = docs.select(*others).schema.add(out, "long")
    return docs.select(*others, F.col(text_col)).mapInArrow(lengths, schema)


@lru_cache(maxsize=2)
def _tokenizer(model: str):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _cuts_at_blanks(model: str) -> bool:
    """Whether white space separates tokens and is never part of one."""
    encode = _tokenizer(model).encode
    whole = encode("one two\n\tthree", add_special_tokens=False).ids
    apart = [i for word in ("one", "two", "three") for i in encode(word, add_special_tokens=False).ids]
    return whole == apart and not encode(" \t\n", add_special_tokens=False).ids


def _token_lengths(tokenizer, texts: pa.Array, batch_bytes: int) -> np.ndarray:
    """Tokens of each text, encoding every distinct word of a batch once."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    total, row = np.zeros(len(texts), np.int64), 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, before + batch_bytes, side="right")))
        words = pc.ascii_split_whitespace(texts[row:end])
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        # In steps, as encodings take far more room than the words.
        sizes = np.array([len(encoding.ids) for at in range(0, len(distinct), ENCODED_WORDS)
                          for encoding in tokenizer.encode_batch_fast(distinct[at:at + ENCODED_WORDS],
                                                                      add_special_tokens=False)], np.int64)
        sums = np.append(0, np.cumsum(sizes[coded.indices.to_numpy()]))
        bounds = np.append(0, np.cumsum(pc.list_value_length(words).to_numpy()))
        total[row:end] = np.diff(sums[bounds])
        row = end
    return total
