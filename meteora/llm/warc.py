"""WARC archives of web pages, with a two-level index of captures by URL key.

The index sorts captures by reversed-host URL key and writes them as gzip blocks
of JSON lines.  Each index file ends with a directory that has the first key and
position of every block.  A lookup searches the directory, reads the few blocks
that can hold a key, and then reads single records from the archives.
"""

from __future__ import annotations

import base64
import gzip
import json
import struct
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteora.llm.skew import lookup
from meteora.session import drop_scratch, scratch_path, store

#: Shorter payloads are stored again rather than referred to.
REVISIT_BYTES = 1000
#: Bytes of archived records that a task reads, about.
READ_BYTES = 4_000_000
#: Captures in an index block.
BLOCK_CAPTURES = 1000
#: Position and length of the directory, at the end of an index file.
FOOTER = "<2q"
FOOTER_BYTES = struct.calcsize(FOOTER)

CAPTURE = "key string, id bigint, file string, offset bigint, length bigint"
RECORD = (
    "id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, "
    "payload binary"
)


@dataclass(frozen=True)
class IndexFile:
    """An index file with its first and last key."""

    file: str
    first: str
    last: str


def one_line(url: Column) -> Column:
    """A URL with its line breaks as ``%0A`` and ``%0D``."""
    return F.replace(F.replace(url, F.lit("\n"), F.lit("%0A")), F.lit("\r"), F.lit("%0D"))


def url_key(url: Column) -> Column:
    """Reversed host, ``)`` and path with query: ``http://www.a.org/b?c#d`` becomes ``org,a)/b?c``.

    Scheme, ``www.``, port and fragment don't count.  A null URL has the key ``)``.
    """
    plain = F.regexp_replace(one_line(F.coalesce(url, F.lit(""))), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^([^/?]*)", 1)), r"^[^@]*@|^www\.|:\d*$", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(plain, r"^[^/?]*(.*)$", 1))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


def _new_file(folder: str, kind: str):
    """A file of its own for each attempt at a task; only names that reach the result are used."""
    name = f"{folder}/{uuid.uuid4().hex}.{kind}"
    files, path = pyarrow.fs.FileSystem.from_uri(name)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    return name, files.open_output_stream(path, compression=None)


class _Reader:
    """Range reads that keep the last file open."""

    def __init__(self) -> None:
        self.name, self.file = None, None

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self.name:
            files, path = pyarrow.fs.FileSystem.from_uri(name)
            self.name, self.file = name, files.open_input_file(path)
        return self.file.read_at(length, offset if offset >= 0 else self.file.size() + offset)


def _record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit that keeps the HTTP header and names the response."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {date}",
        *([] if url is None else [f"WARC-Target-URI: {url}"]),
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    number = lambda field: int(x) if (x := fields[field][len("<urn:page:") : -1]) else None
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    refers_to = number("WARC-Refers-To") if revisit else None
    return (
        number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], size, digest, refers_to,
        None if revisit else payload,
    )


def write_archive(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write one gzipped WARC record for each page and return the captures: URL key, id and position.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one with the
    largest id is a response and the others are revisits of it.  Null payloads
    count as empty.  Pages without an id are always responses.  Line breaks in a
    URL become ``%0A`` and ``%0D``.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(id_col).cast("bigint").alias("id"),
        one_line(F.col(url_col)).alias("url"),
        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    long, long_path = store(rows.filter(F.octet_length("payload") >= REVISIT_BYTES).select("id", "digest"), "digests")
    groups = long.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    originals, originals_path = store(groups.select("digest", "refers_to"), "originals")
    again = lookup(long, originals, "digest").filter("refers_to <> id").distinct()
    revisits, revisits_path = store(again, "revisits")
    folder, date = scratch_path(spark, "warc"), datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out = _new_file(folder, "warc.gz")
        with out:
            for batch in batches:
                found = []
                for key, page, url, payload, digest, refers_to in _rows([batch]):
                    data = gzip.compress(_record(page, url, payload, digest, refers_to, date), 5)
                    found.append((key, page, name, out.tell(), len(data)))
                    out.write(data)
                yield _table(found, CAPTURE)

    marked = rows.join(revisits, ["id", "digest"], "left")
    ready = marked.select(url_key(F.col("url")).alias("key"), "id", "url", "payload", "digest", "refers_to")
    captures, _ = store(ready.mapInArrow(write, CAPTURE), "captures")
    drop_scratch(spark, long_path, originals_path, revisits_path)
    return captures


def write_index(captures: DataFrame) -> list[IndexFile]:
    """Sort captures by URL key into compressed blocks and return the index files in key order.

    There is one file for each task, so the returned list stays small.
    """
    spark = captures.sparkSession
    folder = scratch_path(spark, "capture-index")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out = _new_file(folder, "cdx.gz")
        directory: list[tuple[str, int, int]] = []
        lines: list[tuple] = []
        last = None

        def flush() -> None:
            data = gzip.compress("\n".join(map(json.dumps, lines)).encode(), 5)
            directory.append((lines[0][0], out.tell(), len(data)))
            out.write(data)
            lines.clear()

        with out:
            for row in _rows(batches):
                lines.append(row)
                last = row[0]
                if len(lines) == BLOCK_CAPTURES:
                    flush()
            if lines:
                flush()
            data = gzip.compress(json.dumps(directory).encode())
            at = out.tell()
            out.write(data + struct.pack(FOOTER, at, len(data)))
        yield _table([(name, directory[0][0], last)] if directory else [], "file string, first string, last string")

    ordered = captures.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    written, path = store(ordered.mapInArrow(write, "file string, first string, last string"), "index-files")
    files = [IndexFile(*row) for row in written.orderBy("first", "last").collect()]
    drop_scratch(spark, path)
    return files


def find_captures(urls: DataFrame, index: list[IndexFile], url_col: str = "url") -> DataFrame:
    """All captures of the given URLs, each once however often a URL is given.

    Binary searches in the list of files and in the files' directories name the
    blocks that can hold a key.  The blocks are dealt out anew before they are
    read, so a URL with very many captures keeps several tasks busy.
    """
    spark = urls.sparkSession
    lasts = [f.last for f in index]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, name, firsts, directory = _Reader(), None, [], []
        for batch in batches:
            found = []
            for key in batch.column(0).to_pylist():
                for i in range(bisect_left(lasts, key), len(index)):
                    if index[i].first > key:
                        break
                    if index[i].file != name:
                        name = index[i].file
                        at, length = struct.unpack(FOOTER, reader.read(name, -FOOTER_BYTES, FOOTER_BYTES))
                        directory = json.loads(gzip.decompress(reader.read(name, at, length)))
                        firsts = [d[0] for d in directory]
                    for b in range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key)):
                        found.append((key, name, directory[b][1], directory[b][2]))
            yield _table(found, "key string, file string, offset bigint, length bigint")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, block, lines, keys = _Reader(), None, [], []
        for batch in batches:
            found = []
            for key, *place in _rows([batch]):
                if place != block:
                    block, lines = place, [json.loads(x) for x in gzip.decompress(reader.read(*place)).splitlines()]
                    keys = [x[0] for x in lines]
                found += lines[bisect_left(keys, key) : bisect_right(keys, key)]
            yield _table(found, CAPTURE)

    keys = urls.select(url_key(F.col(url_col)).alias("key")).distinct()
    places = keys.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        search, "key string, file string, offset bigint, length bigint"
    )
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = places.repartition(count, "file", "offset").sortWithinPartitions("file", "offset", "key")
    return blocks.select("key", "file", "offset", "length").mapInArrow(read, CAPTURE)


def read_records(captures: DataFrame) -> DataFrame:
    """Read the records of captures from their archives, file by file in order of position.

    Returns ``id``, ``url``, ``record_type``, ``payload_bytes`` and
    ``payload_digest`` of the full payload, ``refers_to`` and ``payload`` (null
    for revisits).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader()
        for batch in batches:
            yield _table([_parse(gzip.decompress(reader.read(*place))) for place in _rows([batch])], RECORD)

    places, _ = store(captures.select("file", "offset", "length"), "places")
    total = places.agg(F.sum("length")).first()[0] or 0
    # Spark would merge the parts, because it sees only the small table of places.
    return places.repartitionByRange(1 + total // READ_BYTES, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)
