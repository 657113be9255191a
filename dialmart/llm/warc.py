"""Web archives: writing WARC files, making them seekable and reading them.

An archive that was compressed as one gzip stream can only be read from its
start.  The normaliser inflates such a file once, from first to last byte,
writes each record again as a gzip member of its own, and lists where every
member lies in an index file beside the archive.  Any record is then read alone.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialmart.llm.files import open_store, read_file, whole_file
from dialmart.session import materialize, scratch_dir

#: Payloads below this many bytes are always stored, never referred to.
LEAST_SHARED_BYTES = 100
#: Bytes read or inflated at once.
CHUNK = 1 << 20

FILES = T.StructType([T.StructField("file", T.StringType())])


def mark_repeats(pages: DataFrame, id_column: str, payload_column: str) -> DataFrame:
    """``id``, ``payload`` (null: empty), ``digest`` and ``refers_to``: of equal
    payloads of ``LEAST_SHARED_BYTES`` or more, all but those with the smallest
    id refer to that id."""
    rows = pages.select(F.col(f"`{id_column}`").cast("long").alias("id"),
                        F.coalesce(F.col(f"`{payload_column}`").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = (rows.where(F.length("payload") >= LEAST_SHARED_BYTES)
              .groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
              .where("copies > 1").drop("copies"))
    return (rows.join(shared, "digest", "left")
            .withColumn("refers_to", F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")))
            .drop("first"))


def record_bytes(page: int | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record that holds the response's header
    alone and names the page whose payload it repeats."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
            f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write each partition's records as one archive, a single gzip stream, and
    return the files' names."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        batch = next(batches, None)
        if batch is None:
            return
        path = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        with whole_file(path) as out, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0) as stream:
            while batch is not None:
                columns = [batch.column(c) for c in ("id", "payload", "digest", "refers_to")]
                for row in zip(*columns):
                    stream.write(record_bytes(*(x.as_py() for x in row)))
                batch = next(batches, None)
        yield pa.RecordBatch.from_arrays([pa.array([path])], names=["file"])

    return materialize(records.mapInArrow(write, FILES), "archives")


def inflated(file) -> Iterator[bytes]:
    """The bytes of a gzip file of one or many members, in bounded chunks."""
    inflater, data = zlib.decompressobj(31), b""
    while data := data or file.read(CHUNK):
        yield inflater.decompress(data, CHUNK)
        data = inflater.unconsumed_tail
        if inflater.eof:
            data, inflater = inflater.unused_data, zlib.decompressobj(31)


def record_parts(chunks: Iterator[bytes]) -> Iterator[tuple[bool, bytes]]:
    """The bytes of an archive, part by part; true marks a record's first part.
    A record is never held whole."""
    held = b""
    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            chunk = next(chunks, None)
            if chunk is None:
                if held.strip():
                    raise ValueError("the archive ends within a record's header")
                return
            held += chunk
        left = int(headers(held[:end])["content-length"]) + end + 8
        first = True
        while left:
            if not held:
                held = next(chunks, b"")
                if not held and (held := next((c for c in chunks if c), b"")) == b"":
                    raise ValueError("the archive ends within a record")
            part, held = held[:left], held[left:]
            left -= len(part)
            yield first, part
            first = False


def headers(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def normalise_file(source: str, target: str) -> int:
    """Rewrite an archive with one gzip member for each record, and its index:
    a line ``offset length`` for each record, in order.  Returns their number."""
    places = []
    with read_file(source) as file, whole_file(target) as out:
        member, start, at = None, 0, 0
        for first, part in record_parts(inflated(file)):
            if first:
                if member:
                    at += out.write(member.flush())
                    places.append((start, at - start))
                member, start = zlib.compressobj(6, zlib.DEFLATED, 31), at
            at += out.write(member.compress(part))
        if member:
            at += out.write(member.flush())
            places.append((start, at - start))
    with whole_file(f"{target}.idx") as index:
        index.write("".join(f"{a} {n}\n" for a, n in places).encode())
    return len(places)


def normalise_archives(files: DataFrame, folder: str) -> DataFrame:
    """Normalise archives, one task a file, into ``folder``.  Returns one row per
    record: ``file``, ``offset`` and ``length`` of its gzip member."""
    schema = T.StructType([*FILES.fields, T.StructField("offset", T.LongType()), T.StructField("length", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source in (x for batch in batches for x in batch.column(0).to_pylist()):
            target = f"{folder}/{source.rpartition('/')[2]}"
            normalise_file(source, target)
            with read_file(f"{target}.idx") as index:
                places = [tuple(map(int, line.split())) for line in index.read().splitlines()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([target] * len(places)), *(pa.array(list(x), pa.int64()) for x in zip(*places))]
                if places else [pa.array([], t) for t in (pa.string(), pa.int64(), pa.int64())], names=schema.names)

    return materialize(spread(files).mapInArrow(run, schema), "archive-index")


RECORDS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("record_type", T.StringType()),
    T.StructField("refers_to", T.LongType()), T.StructField("payload_bytes", T.LongType()),
    T.StructField("digest", T.StringType()), T.StructField("payload", T.BinaryType())])


def read_record(member: bytes) -> tuple:
    """A record's columns; a stored payload is checked against its digest."""
    head, _, block = gzip.decompress(member).partition(b"\r\n\r\n")
    head = headers(head)
    http, _, payload = block[:int(head["content-length"])].partition(b"\r\n\r\n")
    digest = head["warc-payload-digest"].removeprefix("sha256:")
    revisit = head["warc-type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {head['warc-record-id']} does not match its digest")
    page, refers_to = (head.get(k, "").removeprefix("<urn:page:").rstrip(">") for k in ("warc-record-id", "warc-refers-to"))
    return (int(page) if page else None, head["warc-type"], int(refers_to) if refers_to else None,
            int(headers(http)["content-length"]), digest, None if revisit else payload)


def read_archives(index: DataFrame) -> DataFrame:
    """The records that an index names, each read alone from its member."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            for first in range(0, batch.num_rows, 100):
                rows = []
                for row in batch.slice(first, 100).to_pylist():
                    if row["file"] != name:
                        name, file = row["file"], read_file(row["file"])
                    file.seek(row["offset"])
                    rows.append(read_record(file.read(row["length"])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(x), t) for x, t in zip(zip(*rows), (
                        pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()))],
                    names=RECORDS.names)

    return spread(index).mapInArrow(run, RECORDS)


def spread(rows: DataFrame) -> DataFrame:
    """Deal a short list of files or records out over the tasks."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def archive_pages(pages: DataFrame, folder: str, id_column: str = "page_id",
                  payload_column: str = "html") -> DataFrame:
    """Write pages as web archives into ``folder``, normalise them and return
    the index of their records.

    A null payload is stored as an empty one.  Rows with the smallest id among
    equal payloads are all stored, also when an id repeats; a row without an id
    refers to a row that has one.  An empty table gives an empty index.
    """
    streams = scratch_dir(pages.sparkSession, "archive-streams")
    written = write_archives(mark_repeats(pages, id_column, payload_column), streams)
    index = normalise_archives(written, folder)
    if written.head(1):
        store, path = open_store(streams)
        store.delete_dir(path)  # made above; the normalised files hold the same records
    return index
