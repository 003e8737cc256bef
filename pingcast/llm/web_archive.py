"""Web archives packed as ZIP files, read by ranges without unpacking.

A package holds WARC data and its index as stored members. A reader finds both
through the central directory at the end of the file, in its ZIP64 form where
sizes need it, and then reads records by offset straight from the package.

Packages live wherever ``pyarrow.fs`` can reach: local disks shared by the
cluster, HDFS or object stores.
"""

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingcast.llm.storage import Scratch, shuffle_width

_DATA, _INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_SPAN = 16 << 20
_PACKAGE_BYTES = 512 << 20


class Member(NamedTuple):
    """One file in a ZIP package."""

    name: str
    method: int
    size: int
    header: int


def open_package(uri: str) -> pa.NativeFile:
    files, path = fs.FileSystem.from_uri(uri)
    return files.open_input_file(path)


def read_at(file: pa.NativeFile, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def read_directory(file: pa.NativeFile) -> list[Member]:
    """The members that the central directory lists, in its ZIP64 form if there is one."""
    tail_start = max(0, file.size() - 65_557)
    tail = read_at(file, tail_start, 65_557)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of central directory: not a ZIP package")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (size, start):
        locator = read_at(file, tail_start + end - 20, 20)
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("the ZIP64 directory is missing")
        record = read_at(file, struct.unpack_from("<Q", locator, 8)[0], 56)
        count, size, start = struct.unpack_from("<QQQ", record, 32)
    raw, at, members = read_at(file, start, size), 0, []
    for _ in range(count):
        if raw[at : at + 4] != b"PK\x01\x02":
            raise ValueError("the central directory is damaged")
        method = struct.unpack_from("<H", raw, at + 10)[0]
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", raw, at + 20)
        header = struct.unpack_from("<I", raw, at + 42)[0]
        name_end = at + 46 + name_size
        wide = _wide_fields(raw[name_end : name_end + extra_size])
        # The ZIP64 field holds, in this order, only the values that did not fit.
        full, packed, header = [next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header)]
        members.append(Member(raw[at + 46 : name_end].decode("utf-8"), method, packed, header))
        at = name_end + extra_size + note_size
    return members


def _wide_fields(extra: bytes) -> Iterator[int]:
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, at + 4)
        at += 4 + size


def data_start(file: pa.NativeFile, member: Member) -> int:
    """Where a stored member's bytes begin."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError(f"{member.name} is compressed as a whole and can't be read by ranges")
    name_size, extra_size = struct.unpack_from("<HH", read_at(file, member.header, 30), 26)
    return member.header + 30 + name_size + extra_size


def digest_text(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A WARC record of one page; with ``refers_to`` a revisit, which leaves the payload out."""
    web = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = web + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {' '.join((url or 'about:blank').split())}",
        f"WARC-Payload-Digest: sha1:{digest_text(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The page that a record holds; checks that a response's payload is what was written."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    web, _, payload = block.partition(b"\r\n\r\n")
    length = next(int(x[15:]) for x in web.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != length or digest_text(payload) != digest):
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload differs from its digest")
    number = lambda name: int(fields[name][10:-1]) if name in fields and fields[name] != "<urn:page:None>" else None
    return {
        "page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "payload_bytes": length, "payload_digest": digest,
        "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "payload": payload if fields["WARC-Type"] == "response" else None,
    }


class _Package:
    """Writes records and then their index into one ZIP package."""

    def __init__(self, folder: str):
        self.uri = f"{folder}/{uuid.uuid4().hex}.wacz"
        files, path = fs.FileSystem.from_uri(self.uri)
        files.create_dir(path.rpartition("/")[0], recursive=True)
        self.stream = files.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.data, self.index, self.size = self.zip.open(_DATA, "w", force_zip64=True), [], 0

    def add(self, page_id: int, record: bytes) -> None:
        packed = gzip.compress(record, 1, mtime=0)
        self.index.append(f"page:{page_id} 19700101000000 " + json.dumps({"offset": self.size, "length": len(packed)}))
        self.data.write(packed)
        self.size += len(packed)

    def close(self) -> tuple[str, int]:
        self.data.close()
        self.zip.writestr(_INDEX, "\n".join(self.index))
        self.zip.close()
        self.stream.close()
        return self.uri, len(self.index)


def write_packages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write each page as a WARC record into packages under ``folder``; returns ``package, records``.

    ``pages`` needs ``page_id`` (long), ``url`` and ``html``; a null html has an empty
    payload. Of pages with equal payloads of at least ``least_bytes`` bytes,
    the one with the largest id holds it and the others refer to it. Repeated
    rows are written as often as they occur, and pages without an id always whole.

    Evaluating the result does the writing, so keep it as a table and read
    packages from there: a task that ran twice leaves a second file, but only
    one of them is in the table.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    whole = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    holders = whole.groupBy("digest").agg(F.max("page_id").alias("holder"))
    refers = (F.col("page_id") != F.col("holder")) & (F.octet_length("payload") >= least_bytes)
    records = whole.join(holders, "digest").select("page_id", "url", "payload", F.when(refers, F.col("holder")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, done = None, []
        for batch in batches:
            columns = [batch.column(n) for n in range(4)]
            for row in range(len(batch)):
                page_id, url, payload, refers_to = (column[row].as_py() for column in columns)
                package = package or _Package(folder)
                package.add(page_id, make_record(page_id, url, payload, refers_to))
                if package.size >= _PACKAGE_BYTES:
                    done.append(package.close())
                    package = None
        if package:
            done.append(package.close())
        uris, counts = zip(*done) if done else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(uris, pa.string()), pa.array(counts, pa.int64())], ["package", "records"])

    return records.mapInArrow(write, "package string, records long")


def read_packages(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """The pages in the packages that the column ``package`` names.

    Returns ``page_id, url, payload_bytes, payload_digest, record_type, refers_to`` and, if
    asked for, ``payload`` (null for revisits). Indexes are read first and cut
    into spans of neighbouring records, which tasks then read on their own.
    """
    spans = packages.select("package").mapInArrow(_spans, "package string, start long, lengths array<long>")
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    names = [field.split()[0] for field in schema.split(", ")] + ["payload"] * with_payload
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in batch.to_pylist():
                with open_package(span["package"]) as file:
                    data, at, rows = read_at(file, span["start"], sum(span["lengths"])), 0, []
                for length in span["lengths"]:
                    rows.append(parse_record(zlib.decompress(data[at : at + length], 31)))
                    at += length
                arrays = [pa.array([row[n] for row in rows], k) for n, k in zip(names, kinds)]
                yield pa.RecordBatch.from_arrays(arrays, names)

    dealt = spans.repartition(shuffle_width(packages.sparkSession), "package", "start")
    return dealt.mapInArrow(read, schema + ", payload binary" * with_payload)


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri in batch.column("package").to_pylist():
            with open_package(uri) as file:
                members = {m.name: m for m in read_directory(file)}
                first = data_start(file, members[_DATA])
                index = read_at(file, data_start(file, members[_INDEX]), members[_INDEX].size).decode("utf-8")
            starts, lengths, total = [], [], _SPAN
            for line in index.split("\n"):
                entry = json.loads(line.split(" ", 2)[2])
                if total >= _SPAN:
                    starts.append(first + entry["offset"])
                    lengths.append([])
                    total = 0
                lengths[-1].append(entry["length"])
                total += entry["length"]
            arrays = [pa.array([uri] * len(starts)), pa.array(starts, pa.int64()), pa.array(lengths, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["package", "start", "lengths"])


def archive_and_read(spark: SparkSession, pages: DataFrame, least_bytes: int = 0, with_payload: bool = True) -> DataFrame:
    """Write ``pages`` to packages in the cluster's shared folder and read them back."""
    scratch = Scratch(spark, "web-archive")
    packages = scratch.keep(write_packages(pages, f"{scratch.path}/packages", least_bytes), "written")
    return read_packages(packages, with_payload)
