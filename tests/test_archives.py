"""WARC reading, archive listing and the ledger-driven ingestion. Archive content here is made up for the test."""

import gzip
import os

from linkloom.functions import warc
from linkloom.functions.html import anchor_hrefs_of
from linkloom.operators.pages import archive_link_counts
from linkloom.sources import  tables

PAGE = b'<a href="https://x.example/a">a</a><a href="https://x.example/a">again</a><a href="/rel">r</a>'


def _record(kind, body, uri=None, http=True, extra=""):
    block = body
    ctype = "application/warc-fields"
    if http:
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n" + extra.encode() + b"\r\n" + body
        ctype = "application/http; msgtype=response"
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Date: 2026-09-01T00:00:00.000001Z\r\n"
    if uri:
        head += f"WARC-Target-URI: {uri}\r\n"
    head += f"Content-Type: {ctype}\r\nContent-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _chunk(b):
    return f"{len(b):x}\r\n".encode() + b + b"\r\n0\r\n\r\n"


def _write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_resume_points_keep_what_is_whole():
    records = [_record("response", PAGE, f"https://x.example/{i}") for i in range(4)]
    members = [gzip.compress(r) for r in records]
    plain, packed = b"".join(records), b"".join(members)
    size = lambda parts: sum(map(len, parts))
    assert warc.resume_point(plain[:-50]) == (size(records[:3]), 3)
    assert warc.resume_point(packed[:-50]) == (size(members[:3]), 3)
    assert warc.resume_point(packed[:-5]) == (size(members[:3]), 3)
    assert warc.resume_point(gzip.compress(plain)[:-50]) == (0, 0)
    assert warc.resume_point(b"") == warc.resume_point(b"<Error>made up</Error>") == (0, 0)
    assert warc.resume_point(plain + b"junk") == (len(plain), 4)
    two = gzip.compress(records[0] + records[1][:40]) + gzip.compress(records[1][40:] + records[2])
    assert warc.resume_point(two + members[3][:60]) == (len(two), 3)
    assert warc.resume_point(two[:-20]) == (0, 0)


def test_archive_link_counts_against_python(spark, data_dir):
    from linkloom.operators import pages

    records = tables.warc_records(spark, os.path.join(data_dir, "sf0.001"))
    want = {}
    for r in records.collect():
        e = want.setdefault(r["path"], [0, 0, 0, 0, 0])
        e[0] += 1
        if r["record_type"] != "response":
            continue
        e[1] += 1
        if r["payload"] is None:
            continue
        links = list(dict.fromkeys(h for h in anchor_hrefs_of(r["payload"], r["content_type"])
                                   if h.startswith(("http://", "https://"))))
        e[2] += bool(links)
        e[3] += sum(len(u) <= 500 for u in links)
        e[4] += sum(len(u) > 500 for u in links)
    got = {r["path"]: [r["records"], r["responses"], r["linking_pages"], r["links"], r["rejected"]]
           for r in pages.archive_link_counts(records).collect()}
    assert got == want and any(v[3] for v in want.values())


def test_http_content_encodings():
    import zlib

    import zstandard

    from linkloom.functions.warc import http_body

    body = b"<a href='https://x.example/'>made-up page</a>"
    raw_deflate = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    cases = {
        "gzip": gzip.compress(body),
        "deflate": zlib.compress(body),
        "zstd": zstandard.ZstdCompressor().compress(body),
    }
    for name, data in cases.items():
        block = f"HTTP/1.1 200 OK\r\nContent-Encoding: {name}\r\n\r\n".encode() + data
        assert http_body(block)[1] == body, name
    raw = raw_deflate.compress(body) + raw_deflate.flush()
    assert http_body(b"HTTP/1.1 200 OK\r\nContent-Encoding: deflate\r\n\r\n" + raw)[1] == body
    _, plain, status = http_body(b"HTTP/1.1 404 Not Found\r\n\r\n" + body)
    assert plain == body and status == 404


def test_bodies_wrongly_marked_as_encoded_stay_as_sent():
    page = b'<a href="http://a.example/">x</a>'

    def body(headers, sent):
        return warc.http_body(b"HTTP/1.1 200 OK\r\n" + headers + b"\r\n\r\n" + sent)[1]

    chunked, gzipped = b"Transfer-Encoding: chunked", b"Content-Encoding: gzip"
    assert body(gzipped, page) == page
    assert body(chunked, page) == page
    assert body(chunked + b"\r\n" + gzipped, page) == page
    assert body(gzipped, gzip.compress(page)[:-9]) == gzip.compress(page)[:-9]
    packed = gzip.compress(page)
    assert body(chunked + b"\r\n" + gzipped, b"%x\r\n%s\r\n0\r\n\r\n" % (len(packed), packed)) == page
    assert body(chunked, b"4\r\nwell\r\n5\r\ncut") == b"wellcut"
    assert body(chunked, b"0\r\n\r\n") == b""


def test_malformed_dates_are_null():
    assert warc.parse_warc_date("2026-13-45T99:00:00Z") is None
    assert warc.parse_warc_date("yesterday") is None
    assert warc.parse_warc_date("2026-09-01T00:00:00Z").year == 2026


def test_link_counts_do_not_depend_on_ansi_mode(spark, data_dir):
    counts = []
    before = spark.conf.get("spark.sql.ansi.enabled")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            counts.append(sorted(map(tuple, archive_link_counts(tables.warc_records(spark, f"{data_dir}/sf0.001")).collect())))
        finally:
            spark.conf.set("spark.sql.ansi.enabled", before)
    assert counts[0] == counts[1]
