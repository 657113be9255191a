"""Running batch functions over a text column, and taking texts apart into words.

A word is a run of characters other than the space and the control characters
tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Text bytes handed to a batch function at once (a longer text comes alone).
SLICE_BYTES = 4 << 20


def sliced(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``most`` bytes of text each,
    so that very long documents never pile up in a worker."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(first, last - first)
        first = last


def map_texts(df: DataFrame, text: str, schema: T.StructType,
              make: Callable[[], Callable[[pa.RecordBatch, pa.Array], list]],
              most: int = SLICE_BYTES) -> DataFrame:
    """Map batches of rows to batches of any length with ``schema``.

    ``make`` runs once per task and returns the batch function, which gets the
    rows and their texts, a null text as an empty one, and returns the columns.
    """
    def run(batches):
        compute = make()
        for batch in batches:
            for part in sliced(batch, text, most):
                texts = pc.fill_null(part.column(text), "")
                yield pa.RecordBatch.from_arrays(compute(part, texts), names=schema.names)

    return df.mapInArrow(run, schema)


def append_columns(df: DataFrame, text: str, fields: list[T.StructField],
                   make: Callable[[], Callable[[pa.Array], list]]) -> DataFrame:
    """Add columns computed from a text column, row by row, in one pass.

    ``make`` runs once per task and returns the batch function from texts to
    one Arrow array per field.  Another column of ``df`` that bears a new
    field's name is replaced.
    """
    new = {f.name.lower() for f in fields}
    df = df.select(*[f"`{c}`" for c in df.columns if c.lower() not in new or c == text])

    def with_rows():
        compute = make()
        return lambda part, texts: [*part.columns, *compute(texts)]

    return map_texts(df, text, T.StructType([*df.schema.fields, *fields]), with_rows)


class Words:
    """The words of a batch of texts, in order.

    ``counts`` has each text's number of words; ``codes`` has, text after text,
    each word's index in ``vocabulary``, the batch's distinct words.
    """

    def __init__(self, texts: pa.Array):
        found = pc.ascii_split_whitespace(texts)
        coded = found.flatten().dictionary_encode()
        self.vocabulary = coded.dictionary
        codes = coded.indices.to_numpy()
        pieces = pc.list_value_length(found).to_numpy(zero_copy_only=False).astype(np.int64)
        empty = pc.index(self.vocabulary, pa.scalar("", self.vocabulary.type)).as_py()
        if empty >= 0:  # beside white space at either end of a text
            inside = codes != empty
            pieces = run_sums(inside.astype(np.int64), pieces)
            codes = codes[inside]
        self.counts, self.codes = pieces, codes

    def hashes(self, hash_word: Callable[[bytes], int]) -> np.ndarray:
        """A 64-bit hash of every word, text after text."""
        distinct = self.vocabulary.cast(pa.binary()).to_pylist()
        return np.fromiter(map(hash_word, distinct), np.uint64, len(distinct))[self.codes]


def run_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each run when ``values`` holds runs of ``counts`` values."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    at = offsets(counts)
    return total[at[1:]] - total[at[:-1]]


def offsets(counts: np.ndarray) -> np.ndarray:
    """Start of each run when runs of ``counts`` values lie end to end,
    followed by the total."""
    out = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=out[1:])
    return out


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices of the runs ``starts[i] .. starts[i] + counts[i]``, end to end."""
    before = offsets(counts)
    return np.repeat(starts - before[:-1], counts) + np.arange(before[-1])


def lists(flat: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One list per row from the rows' values laid end to end."""
    return pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), pa.array(flat))


def binaries(flat: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value per row from the rows' ``counts`` bytes laid end to end."""
    ends = pa.py_buffer(offsets(counts).astype(np.int32))
    return pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, ends, pa.py_buffer(flat)])
