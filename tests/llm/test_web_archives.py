"""Archives with many ranges, archives of other writers, and large ZIP directories."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zipfile

import numpy as np

from reelspark.llm import web_archive
from reelspark.llm.web_archive import Archive, read_archives, write_archives


def test_every_page_comes_back_with_its_size_and_digest(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = [(i, f"u{i}", "ü" * int(rng.integers(4))) for i in range(200)] + [(200, "long", rng.bytes(3 << 20).hex())]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = {r.page_id: r for r in read_archives(write_archives(pages, str(tmp_path), least_bytes=2), str(tmp_path)).collect()}
    newest = {t: i for i, _, t in rows}
    for i, _, text in rows:
        raw = text.encode()
        copy = len(raw) >= 2 and newest[text] != i
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", newest[text]) if copy else ("response", None))
    assert len(got) == len(rows)


def test_ranges_cover_a_record_file_and_begin_where_records_do(monkeypatch):
    monkeypatch.setattr(web_archive, "RANGE_BYTES", 1000)
    records = [gzip.compress(web_archive.warc_record(i, None, "x" * i, None)) for i in range(50)]
    at = np.cumsum([0, *map(len, records)])
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as packed:
        packed.writestr("archive/a.warc.gz", b"".join(records))
        # The index leaves out every other record.
        packed.writestr("indexes/index.cdxj", "".join(f'k 1 {{"offset": "{x}", "filename": "a.warc.gz"}}\n' for x in at[:-1:2]))
    archive = Archive(out, len(out.getvalue()))
    ranges = list(archive.ranges())
    read = [r["page_id"] for place in ranges for r in web_archive.read_records(gzip.GzipFile(fileobj=archive.open(*place)))]
    assert read == list(range(50)) and len(ranges) > 5


def test_archives_of_other_writers_are_read(spark, tmp_path):
    # Made-up records in the form that crawlers write.
    def record(kind, block, *more):
        head = ["WARC/1.0", f"WARC-Type: {kind}", f"content-length: {len(block)}", *more]
        return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    http = "Content-Type: application/http; msgtype=response"
    whole = record("warcinfo", b"software: crawler\r\n") + record(
        "response", b"HTTP/1.1 200 OK\r\nServer: s\r\n\r\n<p>one</p>", http, "WARC-Target-URI: http://a.example/?q=\\x") + record("revisit", b"", http)
    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as packed:
        packed.writestr("datapackage.json", "{}")
        packed.writestr("archive/plain.warc", whole)
        packed.writestr("archive/packed.warc.gz", gzip.compress(whole))
    got = read_archives(spark.createDataFrame([("other.wacz",)], "archive string"), str(tmp_path)).collect()
    assert sorted((r.record_type, r.url, bytes(r.payload or b"")) for r in got if r.record_type != "warcinfo") == sorted(
        2 * [("response", "http://a.example/?q=\\x", b"<p>one</p>"), ("revisit", None, b"")], key=str)
    assert len(got) == 6 and all(r.page_id is None and r.refers_to is None for r in got)


def test_directories_beyond_the_short_fields_are_read():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as packed:
        for i in range(66_000):
            packed.writestr(f"m{i}", str(i))
    archive = Archive(out, len(out.getvalue()))
    assert len(archive.members) == 66_000 and archive.open("m65999").read() == b"65999"


def test_no_pages_make_no_records(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(none, str(tmp_path)), str(tmp_path)).count() == 0
