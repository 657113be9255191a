"""Token-id files of equal-length sequences for training readers.

A corpus is one stream of token ids, cut into sequences of the same length.
Each file is an Arrow file whose record batches hold two fixed-size-list
columns, ``ids`` and ``mask`` (1 for a token, 0 for padding, which only closes
a file).  The lists of a batch lie in one buffer, so a reader that maps the
file gets any sequence, or any run of tokens, without copying or decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialmart.llm.files import read_file, whole_file
from dialmart.llm.text import offsets, sliced
from dialmart.llm.word_tokens import word_encoder
from dialmart.session import materialize

BATCH_SEQUENCES = 256

FILE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("file_tokens", T.LongType()),
    T.StructField("documents", T.BinaryType()), T.StructField("lengths", T.BinaryType())])


class SequenceWriter:
    """Writes a stream of ids as full sequences, batch by batch."""

    def __init__(self, out, length: int, id_type: np.dtype):
        self.length, self.id_type = length, id_type
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(id_type), length)),
                                 ("mask", pa.list_(pa.uint8(), length))])
        self.file = pa.ipc.new_file(out, self.schema)
        self.waiting: list[np.ndarray] = []
        self.held = 0

    def write(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.id_type))
        self.held += len(ids)
        size = self.length * BATCH_SEQUENCES
        if self.held >= size:
            stream = np.concatenate(self.waiting)
            full = len(stream) // size * size
            for first in range(0, full, size):
                self.put(stream[first:first + size], size)
            self.waiting, self.held = [stream[full:]], len(stream) - full

    def put(self, ids: np.ndarray, tokens: int) -> None:
        mask = np.zeros(len(ids), np.uint8)
        mask[:tokens] = 1
        self.file.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)],
            schema=self.schema))

    def close(self) -> None:
        if self.held:
            ids = np.concatenate(self.waiting)
            self.put(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.file.close()


class SequenceFile:
    """Random access to a written file."""

    def __init__(self, uri: str):
        self.reader = pa.ipc.open_file(read_file(uri))
        self.length = self.reader.schema.field("ids").type.list_size
        self.batch_tokens = self.length * BATCH_SEQUENCES

    def column(self, batch: int, name: str) -> np.ndarray:
        return self.reader.get_batch(batch).column(name).flatten().to_numpy()

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence, as views into the file."""
        batch, row = divmod(number, BATCH_SEQUENCES)
        part = slice(row * self.length, (row + 1) * self.length)
        return self.column(batch, "ids")[part], self.column(batch, "mask")[part]

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` of the file's stream."""
        parts = []
        while count > 0:
            batch, at = divmod(start, self.batch_tokens)
            part = self.column(batch, "ids")[at:at + count]
            parts.append(part)
            start, count = start + len(part), count - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate([np.empty(0, np.uint16), *parts])


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text",
                      length: int = 2048, files: int | None = None) -> DataFrame:
    """Encode every whole text and write the ids in ascending order of the id
    column into ``folder``.

    Returns one row per file: ``file``, ``file_start`` (ids in all files before
    it), ``file_tokens``, and its ``documents`` and ``lengths`` as binary
    arrays of 64-bit integers.  Null and empty texts hold the end id alone;
    rows with a null id come first; rows that share an id follow each other in
    order of their texts.  An empty table gives no file.
    """
    spark = docs.sparkSession
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key, text = F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text")
    ordered = (docs.select(key, F.coalesce(text, F.lit("")).alias("text"))
               .repartitionByRange(n, "id").sortWithinPartitions("id", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file, end_id)
        small = max(encoder.tokenizer.get_vocab_size(with_added_tokens=True), end_id + 1) <= 1 << 16
        first = next(batches, None)
        while first is not None and not first.num_rows:
            first = next(batches, None)
        if first is None:
            return
        path = f"{folder}/part-{TaskContext.get().partitionId():06d}.arrow"
        ids, lengths = [], []
        with whole_file(path) as out:
            writer = SequenceWriter(out, length, np.dtype(np.uint16 if small else np.uint32))
            batch = first
            while batch is not None:
                for part in sliced(batch, "text"):
                    tokens, counts = encoder.encode(part.column("text"))
                    writer.write(tokens)
                    lengths.append(counts)
                    ids.append(part.column("id").fill_null(NO_ID).to_numpy())
                batch = next(batches, None)
            writer.close()
        lengths = np.concatenate(lengths)
        yield pa.RecordBatch.from_arrays(
            [pa.array([path]), pa.array([int(lengths.sum())]),
             pa.array([np.concatenate(ids).tobytes()]), pa.array([lengths.tobytes()])],
            names=FILE_SCHEMA.names)

    written = materialize(ordered.mapInArrow(write, FILE_SCHEMA), "token-files")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = written.select("file", F.coalesce(F.sum("file_tokens").over(before), F.lit(0)).alias("file_start"))
    return written.join(starts, "file")


#: Stands for a null id in a file's list of documents.
NO_ID = -(1 << 63)


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of written files: ``id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (its ids as little-endian unsigned
    32-bit integers), read back from the files."""
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            file = SequenceFile(row["file"])
            ids = np.frombuffer(row["documents"], np.int64)
            counts = np.frombuffer(row["lengths"], np.int64)
            starts = offsets(counts)
            for first in range(0, len(ids), 1000):
                own = slice(first, min(first + 1000, len(ids)))
                tokens = [file.tokens(s, c).astype("<u4").tobytes() for s, c in zip(starts[own], counts[own])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[own], mask=ids[own] == NO_ID), pa.array(starts[:-1][own] + row["file_start"]),
                     pa.array(counts[own]), pa.array(tokens, pa.binary())], names=schema.names)

    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
                             ).mapInArrow(read, schema)
