"""WARC archives, written with an index and read back by byte range.

Each writing task makes one gzip-per-record archive and returns an index row for every
record: file, offset, length, URL and payload digest. Readers select index rows first.
The selected records of a stretch of an archive are then fetched with few reads, as
neighbouring byte ranges are joined into one.

Archives lie in a folder that all executors reach: a local or mounted path, or any
file system that pyarrow opens by URI. Each attempt of a task writes a file of its own,
and only the files of attempts that succeeded are in the index.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.shared import read_table, stored
from tripflow.workspace import new_folder

#: Payloads from this size on are archived once; equal ones refer to that record.
LEAST_SHARED_BYTES = 1000
#: A gap of at most this many bytes is read along with the ranges beside it.
MAX_GAP = 64 * 1024
#: Bytes fetched by one read, and the stretch of an archive that is read by the same task.
MAX_READ = 8 * 1024 * 1024
STRETCH = 16 * 1024 * 1024

INDEX = "file string, offset long, length long, url string, digest string, page_id long, record_type string"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
_PAGE_URI = "urn:page:"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One uncompressed WARC/1.1 record. A revisit keeps the response's HTTP head, with
    the payload's length, and leaves the payload out."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_PAGE_URI}{page_id}>" if page_id is not None else f"WARC-Record-ID: <{uuid.uuid4().urn}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <{_PAGE_URI}{refers_to}>")
    block = head if refers_to is not None else head + payload
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _page_of(uri: str | None) -> int | None:
    found = re.fullmatch(rf"<{_PAGE_URI}(-?\d+)>", uri or "")
    return int(found[1]) if found else None


def parse(data: bytes) -> dict:
    """The fields of ``RECORD`` from one uncompressed record. Of a response, size and
    digest are those of the payload itself; of a revisit, those that its heads state."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http_head, _, payload = block.partition(b"\r\n\r\n")
    response = fields["WARC-Type"] == "response"
    stated = int(re.search(rb"Content-Length: (\d+)", http_head)[1])
    return {
        "page_id": _page_of(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": len(payload) if response else stated,
        "payload_digest": hashlib.sha1(payload).hexdigest() if response else fields["WARC-Payload-Digest"][5:],
        "record_type": fields["WARC-Type"],
        "refers_to": _page_of(fields.get("WARC-Refers-To")),
        "payload": payload if response else None,
    }


def _writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        at, out = 0, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                out = out or system.open_output_stream(f"{path}/{name}", compression=None)
                packer = zlib.compressobj(3, wbits=31)
                made = record(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"])
                packed = packer.compress(made) + packer.flush()
                out.write(packed)
                kind = "response" if row["refers_to"] is None else "revisit"
                rows.append((name, at, len(packed), row["url"], row["digest"], row["page_id"], kind))
                at += len(packed)
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _INDEX_TYPES, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=_INDEX_NAMES)
        if out:
            out.close()

    return write


_INDEX_NAMES = [field.split()[0] for field in INDEX.split(", ")]
_INDEX_TYPES = [pa.int64() if field.endswith("long") else pa.string() for field in INDEX.split(", ")]
_RECORD_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
_RECORD_SCHEMA = pa.schema([(name, _RECORD_TYPES[kind]) for name, kind in map(str.split, RECORD.split(", "))])


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archives ``pages(page_id, url, html)`` into ``folder`` and returns the index.

    Of pages with equal payloads of ``LEAST_SHARED_BYTES`` or more, the one with the
    largest page_id is a response and the others are revisits that refer to it; pages
    without an id are always responses. A null html is an empty payload, a null url is
    left out of the record, and other columns are ignored. An empty table gives an
    empty index and no archive.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = stored(
        hashed.where((F.octet_length("payload") >= LEAST_SHARED_BYTES) & F.col("page_id").isNotNull())
        .groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("pages"))
        .where("pages > 1").select(F.unhex("digest").alias("shared_digest"), "response_id"),
        "warc-shared",
    )
    refers_to = F.when(F.col("page_id") != F.col("response_id"), F.col("response_id"))
    records = hashed.join(shared, F.unhex("digest") == F.col("shared_digest"), "left").select(
        "page_id", "url", "payload", "digest", refers_to.alias("refers_to")
    )
    return stored(records.mapInArrow(_writer(folder), INDEX), "warc-index")


def joined_ranges(ranges: Iterable[tuple[int, int]], max_gap: int = MAX_GAP,
                  max_read: int = MAX_READ) -> Iterator[list[tuple[int, int]]]:
    """Groups sorted (offset, length) ranges that one read should fetch."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (offset - sum(group[-1]) > max_gap or offset + length - group[0][0] > max_read):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _reader(folder: str, columns: list[str]):
    schema = pa.schema([_RECORD_SCHEMA.field(name) for name in columns])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            rows = batch.to_pydict()
            places = list(zip(rows["file"], rows["offset"], rows["length"], strict=True))
            for file in dict.fromkeys(rows["file"]):
                if file != name:
                    if source:
                        source.close()
                    name, source = file, system.open_input_file(f"{path}/{file}")
                for group in joined_ranges((offset, length) for f, offset, length in places if f == file):
                    start = group[0][0]
                    data = source.read_at(sum(group[-1]) - start, start)
                    found = [parse(zlib.decompress(data[a - start : a - start + n], wbits=31)) for a, n in group]
                    yield pa.RecordBatch.from_pylist([{c: r[c] for c in columns} for r in found], schema=schema)
        if source:
            source.close()

    return read


def read_records(index: DataFrame, folder: str, columns: Iterable[str] = tuple(_RECORD_SCHEMA.names),
                 stretch: int = STRETCH) -> DataFrame:
    """The archived records that ``index`` rows point to, with the columns asked for.

    Select index rows first, say by URL or digest; only their bytes are read. There is one
    task for each ``stretch`` bytes of records, however few rows point to them.
    """
    columns = list(columns)
    tasks = -(-(index.agg(F.sum("length")).first()[0] or 1) // stretch)
    place = F.call_function("div", F.col("offset"), F.lit(stretch)).alias("stretch")
    dealt = index.select("file", place, "offset", "length").repartition(tasks, "file", "stretch")
    kinds = dict(map(str.split, RECORD.split(", ")))
    return (
        dealt.sortWithinPartitions("file", "offset")
        .mapInArrow(_reader(folder, columns), ", ".join(f"{c} {kinds[c]}" for c in columns))
    )


def archive_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages and reads every record back: page_id, payload_bytes,
    payload_digest (SHA-1), record_type and refers_to."""
    folder = new_folder(spark, "warc")
    index = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_records(index, folder, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
