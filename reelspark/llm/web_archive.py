"""Web pages as WARC records in ZIP-packaged archives, and a reader that fetches records by range.

An archive is a ZIP file of stored (uncompressed) members: ``archive/data.warc.gz``, one gzip member
per record, and ``indexes/index.cdxj``, one line per record with its place. The reader looks up the
end of the ZIP file, its central directory and, for large files, their ZIP64 forms, cuts the record
files into ranges where the index says that records begin, and reads the ranges where they lie;
nothing is unpacked. Archives of other writers are read too, record files without an index whole.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.files import open_folder
from reelspark.llm.frames import stored
from reelspark.sources.sinks import scratch_dir

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
#: An archive is closed once it holds this many bytes of records.
ARCHIVE_BYTES = 256 << 20
#: Bytes of a record file after which the next range begins.
RANGE_BYTES = 4 << 20
#: Bytes of payloads and number of records that leave a reading task together.
BATCH_BYTES, BATCH_RECORDS = 8 << 20, 1000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as in WARC-Payload-Digest."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit that names the response's page."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to is not None else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}')}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": json.dumps(url)[1:-1] if url else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": IDENTICAL if refers_to is not None else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if refers_to is not None else None,
        "X-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(lines: list[bytes]) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _number(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _address(text: str | None) -> str | None:
    """An address as ``warc_record`` escapes it; any other text as it stands."""
    try:
        return text and json.loads(f'"{text}"')
    except ValueError:
        return text


def read_records(source: io.BufferedIOBase) -> Iterator[dict]:
    """Every record of a stream of WARC records, with its payload's size and digest.

    The payload of an HTTP message is its body, of any other record its block. A revisit has none;
    its size and digest are those that it states.
    """
    while line := source.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("no WARC record where one should begin")
        fields = _fields([*iter(lambda: source.readline().rstrip(b"\r\n"), b"")])
        kind, name, length = fields["warc-type"], fields.get("warc-record-id"), int(fields["content-length"])
        payload, http = source.read(length), {}
        if len(payload) != length:
            raise ValueError(f"record {name} is cut short")
        if fields.get("content-type", "").startswith("application/http"):
            head, _, payload = payload.partition(b"\r\n\r\n")
            http = _fields(head.split(b"\r\n")[1:])
        stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        size, digest = len(payload), payload_digest(payload)
        if kind == "revisit":
            size, digest, payload = _number(http.get("content-length")), stated, None
        elif "x-page-id" in fields and digest != stated:
            raise ValueError(f"record {name} is damaged")
        page = fields.get("warc-refers-to", "").removeprefix("<urn:page:").rstrip(">")
        yield {"page_id": _number(fields.get("x-page-id")), "payload_bytes": size, "payload_digest": digest, "record_type": kind,
               "refers_to": _number(page), "url": _address(fields.get("warc-target-uri")), "payload": payload}


class _Part(io.RawIOBase):
    """Bytes ``at:stop`` of a seekable file."""

    def __init__(self, file, at: int, stop: int):
        self.file, self.at, self.stop = file, at, stop

    def readable(self) -> bool:
        return True

    def readinto(self, into) -> int:
        self.file.seek(self.at)
        got = self.file.read(min(len(into), self.stop - self.at))
        into[: len(got)] = got
        self.at += len(got)
        return len(got)


class Archive:
    """Stored members of a ZIP file, read by range from any seekable file."""

    def __init__(self, file, size: int):
        self.file = file
        self.members = dict(self._directory(size))

    def _at(self, offset: int, length: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(length)

    def _directory(self, size: int) -> Iterator[tuple[str, tuple[int, int]]]:
        """Name, offset and length of each member, from the central directory."""
        tail_at = max(0, size - 65_557)  # the end record and the longest comment
        tail = self._at(tail_at, size - tail_at)
        end = tail.rfind(b"PK\5\6")
        if end < 0:
            raise ValueError("not a ZIP file")
        count, length, start = struct.unpack("<H2L", tail[end + 10 : end + 20])
        if (count == 0xFFFF or 0xFFFFFFFF in (length, start)) and tail[end - 20 : end - 16] == b"PK\6\7":
            wide = self._at(struct.unpack("<Q", tail[end - 12 : end - 4])[0], 56)
            count, length, start = struct.unpack("<3Q", wide[32:56])
        directory, at = self._at(start, length), 0
        for _ in range(count):
            method, = struct.unpack("<H", directory[at + 10 : at + 12])
            packed, full, n_name, n_extra, n_note = struct.unpack("<2L3H", directory[at + 20 : at + 34])
            offset, = struct.unpack("<L", directory[at + 42 : at + 46])
            name = directory[at + 46 : at + 46 + n_name].decode()
            extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
            while len(extra) >= 4:  # ZIP64 sizes, given only where the short field is full
                tag, n = struct.unpack("<2H", extra[:4])
                if tag == 1:
                    wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                    full, packed, offset = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, offset))
                extra = extra[4 + n :]
            if method == 0:
                yield name, (offset, packed)
            at += 46 + n_name + n_extra + n_note

    def open(self, name: str, start: int = 0, length: int | None = None) -> io.BufferedReader:
        """Bytes ``start:start + length`` of a stored member, as a stream."""
        offset, size = self.members[name]
        n_name, n_extra = struct.unpack("<2H", self._at(offset + 26, 4))
        begin = offset + 30 + n_name + n_extra
        return io.BufferedReader(_Part(self.file, begin + start, begin + (size if length is None else start + length)), 1 << 20)

    def ranges(self) -> Iterator[tuple[str, int, int]]:
        """(member, start, length) of pieces of the record files that begin where a record does.

        An index only says where to cut, so records that it leaves out are in a range all the same.
        """
        cuts = {name: [] for name in self.members if name.endswith((".warc", ".warc.gz"))}
        files = {name.rsplit("/", 1)[-1]: name for name in cuts}
        for index in (name for name in self.members if name.endswith((".cdxj", ".cdx"))):
            for line in self.open(index):
                place = json.loads(line[line.index(b"{") :]) if b"{" in line else {}
                if place.get("filename") in files:
                    cuts[files[place["filename"]]].append(int(place["offset"]))
        for name, places in cuts.items():
            size, start = self.members[name][1], 0
            for at in sorted(places):
                if at - start >= RANGE_BYTES:
                    yield name, start, at - start
                    start = at
            yield name, start, size - start


def _writer(folder: str):
    """Tasks pack their pages into archives and return the names of these."""
    def run(batches):
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        row = next(rows, None)
        while row is not None:
            name, places, at = f"{uuid.uuid4().hex}.wacz", [], 0
            with system.open_output_stream(f"{path}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as packed:
                with packed.open(WARC_MEMBER, "w", force_zip64=True) as member:
                    while row is not None and at < ARCHIVE_BYTES:
                        record = gzip.compress(warc_record(*row), 6, mtime=0)
                        member.write(record)
                        place = {"offset": str(at), "length": str(len(record)), "filename": WARC_MEMBER.rsplit("/", 1)[-1]}
                        places.append(f"- 19700101000000 {json.dumps(place)}\n")
                        at += len(record)
                        row = next(rows, None)
                packed.writestr(INDEX_MEMBER, "".join(places))
            yield pa.RecordBatch.from_arrays([pa.array([name])], ["archive"])
    return run


def _lister(folder: str):
    """Tasks look up the record ranges of archives."""
    def run(batches):
        system, path = open_folder(folder)
        for name in (name for b in batches for name in b.column(0).to_pylist()):
            with system.open_input_file(f"{path}/{name}") as file:
                found = [(name, *place) for place in Archive(file, file.size()).ranges()]
            yield pa.RecordBatch.from_pylist([dict(zip(_RANGE.names, r)) for r in found], _RANGE)
    return run


def _reader(folder: str, payloads: bool):
    """Tasks read ranges of records where they lie."""
    def records(batches):
        system, path = open_folder(folder)
        for name, member, start, length in (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))):
            with system.open_input_file(f"{path}/{name}") as file:
                part = Archive(file, file.size()).open(member, start, length)
                yield from read_records(gzip.GzipFile(fileobj=part) if member.endswith(".gz") else part)

    def run(batches):
        held, size = [], 0
        for r in records(batches):
            size += len(r["payload"] or b"")
            held.append(r if payloads else r | {"payload": None})
            if size >= BATCH_BYTES or len(held) == BATCH_RECORDS:
                yield pa.RecordBatch.from_pylist(held, _RECORD)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, _RECORD)
    return run


_RANGE = pa.schema([("archive", pa.string()), ("member", pa.string()), ("start", pa.int64()), ("length", pa.int64())])
_RECORD = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())])


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write one record per page into archives under ``folder``; returns the stored list of their
    names (archive).

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with the largest id is a
    response and the others revisit it; smaller payloads are all responses. A null page text is an
    empty payload. Pages without an id, and rows that repeat the response's id, are responses.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), payload.alias("html"))
    key = F.when(F.octet_length("html") >= least_bytes, F.sha2("html", 256))
    newest = (rows.select(key.alias("key"), "page_id").filter("key is not null and page_id is not null")
              .groupBy("key").agg(F.max("page_id").alias("newest"), F.min("page_id").alias("oldest"))
              .filter("newest != oldest").select("key", "newest"))
    linked = rows.withColumn("key", key).join(newest, "key", "left").select(
        "page_id", "url", "html", F.when(F.col("newest") != F.col("page_id"), F.col("newest")).alias("refers_to"))
    return stored(linked.mapInArrow(_writer(folder), "archive string"), "archives")


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the named archives (archive) under ``folder``: page id, payload size and
    digest, record type, the page a revisit refers to, address, and the payload.

    Without ``payloads`` they are read and digested, but stay in the reading tasks: that column is null.
    Other writers' archives may hold further kinds of records; what a record does not state is null.
    Ranges are dealt out one by one, so that a few large archives keep many tasks busy.
    """
    names = archives.select("archive")
    ranges = stored(names.repartition(_tasks(names)).mapInArrow(
        _lister(folder), "archive string, member string, start long, length long"), "ranges")
    return ranges.repartition(_tasks(ranges)).mapInArrow(
        _reader(folder, payloads), "page_id long, payload_bytes long, payload_digest string, record_type string, "
        "refers_to long, url string, payload binary")


def _tasks(rows: DataFrame) -> int:
    """A task per row, and from some number of rows on a growing share of them."""
    n, slots = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    return max(1, min(n, max(4 * slots, n // 16)))


def web_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every row of ``pages`` and report each record as read back."""
    archives = scratch_dir(spark, "web-archives")
    names = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return read_archives(names, archives, payloads=False).drop("url", "payload")
