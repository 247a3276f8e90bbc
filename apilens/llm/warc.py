"""WARC archives as a Spark data source.

``register(spark)`` makes format "warc" available for batch reads and writes, and lets
Spark hand filters to Python data sources. Files are planned into partitions by size. A read parses the
headers of a record first; filters on record_type, record_id, target_uri,
payload_digest, refers_to and content_length are applied to them, and the payload of
a record that fails, or that nobody wants (option ``payload`` "false"), is passed over
undecoded: by a seek in plain files.

Writes take the columns of ``SCHEMA``; a record without payload is written as a revisit
of the record in refers_to. Every task writes one file and names it when it is complete,
so a task that is run again leaves one copy.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, In, InputPartition, IsNotNull,
    LessThan, LessThanOrEqual, StringStartsWith, WriterCommitMessage,
)

SCHEMA = pa.schema([
    ("record_type", pa.string()), ("record_id", pa.string()), ("target_uri", pa.string()), ("payload_digest", pa.string()),
    ("refers_to", pa.string()), ("content_length", pa.int64()), ("payload", pa.binary()),
])
DDL = "record_type string, record_id string, target_uri string, payload_digest string, refers_to string, content_length long, payload binary"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

TESTS: dict[type, Callable] = {
    EqualTo: lambda own, f: own == f.value,
    In: lambda own, f: own in f.value,
    IsNotNull: lambda own, f: True,
    StringStartsWith: lambda own, f: own.startswith(f.value),
    GreaterThan: lambda own, f: own > f.value,
    GreaterThanOrEqual: lambda own, f: own >= f.value,
    LessThan: lambda own, f: own < f.value,
    LessThanOrEqual: lambda own, f: own <= f.value,
}


@dataclass
class Files(InputPartition):
    """Paths that one task reads."""

    paths: list[str]


def _headers(stream) -> dict[str, str] | None:
    """The next block of header lines by lower-case name; None at the end of the file."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(stream, wanted: Callable[[dict], bool] = lambda record: True, payloads: bool = True) -> Iterator[dict]:
    """The records of an archive, in order. ``wanted`` sees a record with its payload still unread.

    content_length is the size of the payload, for a revisit that of the record it refers to.
    """
    while (head := _headers(stream)) is not None:
        size = int(head.get("content-length", 0))
        http = b""
        if head.get("content-type", "").startswith("application/http"):
            while size > len(http) and not http.endswith(b"\r\n\r\n"):
                if not (line := stream.readline(size - len(http))):
                    break
                http += line
        left = size - len(http)
        inner = _headers(io.BytesIO(http)) or {}
        kind = head.get("warc-type")
        record = {
            "record_type": kind, "record_id": head.get("warc-record-id", "").strip("<>") or None, "target_uri": head.get("warc-target-uri"),
            "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None, "refers_to": head.get("warc-refers-to", "").strip("<>") or None,
            "content_length": int(inner.get("content-length", left)) if kind == "revisit" else left, "payload": None,
        }
        if not wanted(record):
            stream.seek(left, io.SEEK_CUR)
        else:
            if payloads and kind != "revisit":
                record["payload"] = stream.read(left)
            else:
                stream.seek(left, io.SEEK_CUR)
            yield record


def write_record(record: dict) -> bytes:
    """One record with its two closing line ends."""
    plain = lambda text: quote(text, safe="!#$%&'()*+,/:;=?@[]~")  # no line end or blank may enter a header
    payload = record["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['content_length'] if payload is None else len(payload)}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {record['record_type']}", f"WARC-Record-ID: <{plain(record['record_id'])}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    if record["target_uri"] is not None:
        lines.append(f"WARC-Target-URI: {plain(record['target_uri'])}")
    if record["payload_digest"]:
        lines.append(f"WARC-Payload-Digest: sha1:{record['payload_digest']}")
    if payload is None:
        lines += [f"WARC-Refers-To: <{plain(record['refers_to'])}>", f"WARC-Profile: {PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload or b'')}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + (payload or b"") + b"\r\n\r\n"


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payloads: bool, partition_bytes: int):
        self.path, self.payloads, self.partition_bytes = path, payloads, partition_bytes
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if type(f) in TESTS and len(f.attribute) == 1 and f.attribute[0] in SCHEMA.names[:-1]:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        """Files in groups of at most ``partition_bytes``, larger files alone."""
        store, folder = fs.FileSystem.from_uri(self.path)
        files = [x for x in store.get_file_info(fs.FileSelector(folder, recursive=True)) if x.is_file and x.base_name.endswith((".warc", ".warc.gz"))]
        groups, room = [], 0
        for x in sorted(files, key=lambda x: (-x.size, x.path)):
            if not groups or x.size > room:
                groups.append(Files([]))
                room = self.partition_bytes
            groups[-1].paths.append(x.path)
            room -= x.size
        return groups or [Files([])]

    def _wanted(self, record: dict) -> bool:
        return all((own := record[f.attribute[0]]) is not None and TESTS[type(f)](own, f) for f in self.filters)

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw)
                for record in read_records(stream, self._wanted, self.payloads):
                    rows.append(record)
                    size += len(record["payload"] or b"") + 500
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)


@dataclass
class Written(WriterCommitMessage):
    path: str


class WarcWriter(DataSourceWriter):
    def __init__(self, path: str, compressed: bool):
        self.path, self.compressed, self.job = path, compressed, uuid.uuid4().hex[:12]

    def write(self, iterator: Iterator) -> Written:
        store, folder = fs.FileSystem.from_uri(self.path)
        task = TaskContext.get()
        name = f"{folder}/{self.job}-{task.partitionId():05d}.warc" + ".gz" * self.compressed
        part = f"{name}.{task.taskAttemptId()}.part"
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(part, compression=None) as out:
            for row in iterator:
                record = write_record(row.asDict())
                # One gzip member for each record, as readers of compressed archives expect.
                out.write(gzip.compress(record, 6, mtime=0) if self.compressed else record)
        store.move(part, name)
        return Written(name)

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for done in filter(None, messages):
            store.delete_file(done.path)


class WarcDataSource(DataSource):
    """Options: ``path``; for reads ``payload`` (default "true") and ``partitionBytes``; for writes ``compression`` ("gzip" or "none")."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return DDL

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false", int(self.options.get("partitionBytes", 128 << 20)))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added: write with mode append")
        return WarcWriter(self.options["path"], self.options.get("compression", "gzip") == "gzip")


def register(spark: SparkSession) -> None:
    """Make format "warc" known to the session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
