"""Anchor extraction follows an HTML parser, not a regex. All pages here are made up for the test."""

import pyarrow as pa

from linkloom.functions.html import PAGES_AT_ONCE, _anchor_hrefs_of_batch, anchor_hrefs_of, decode_body

PAGE = (
    b"<html><body>"
    b"<a href=http://u.example/1>unquoted</a>"
    b"<A HREF='https://s.example/2'>single</A>"
    b'<a href="http://e/?a=1&amp;b=2">entity</a>'
    b'<a href="http://first.example" href="http://last.example">two</a>'
    b'<!-- <a href="http://comment.example">c</a> -->'
    b'<script>document.write(\'<a href="http://script.example">s</a>\')</script>'
    b'<link href="http://link.example"><area href="http://area.example">'
    b'<a href="">empty</a><a name="n">no href</a><a href>bare</a>'
    b'<a href="/relative">r</a><a href="HTTP://upper.example">u</a>'
    b"</body></html>"
)


def test_anchor_hrefs_follow_the_parser():
    assert anchor_hrefs_of(PAGE, "text/html") == [
        "http://u.example/1",
        "https://s.example/2",
        "http://e/?a=1&b=2",
        "http://last.example",
        "",
        "",
        "/relative",
        "HTTP://upper.example",
    ]


def test_null_and_non_html_bodies():
    assert anchor_hrefs_of(None, None) is None
    assert anchor_hrefs_of(b"\x89PNG\r\n\x1a\n\x00\x00", "image/png") == []
    assert anchor_hrefs_of(b'{"a": 1}', "application/json") == []


def test_declared_charset_is_used():
    body = '<a href="http://café.example/">x</a>'.encode("latin-1")
    assert anchor_hrefs_of(body, "text/html; charset=iso-8859-1") == ["http://café.example/"]
    assert decode_body(b"\xff<a>", "text/html; charset=UTF-8") == "�<a>"
    assert decode_body(b"abc", "text/html; charset=no-such-charset") == "abc"


def test_unusable_charset_names_fall_back_to_utf8():
    body = '<a href="/é">x</a>'.encode()
    for name in ("undefined", "hex", "idna", "base64", "no-such-charset", "unicode\x00"):
        assert anchor_hrefs_of(body, f"text/html; charset={name}") == ["/é"], name


def test_links_of_a_batch_keep_their_pages():
    pages = [None if i % 7 == 0 else b"<a href=http://host.example/%d>" % i for i in range(2 * PAGES_AT_ONCE + 1)]
    found = _anchor_hrefs_of_batch(pa.array(pages, pa.binary()), pa.nulls(len(pages), pa.string()))
    assert found.to_pylist() == [None if i % 7 == 0 else [f"http://host.example/{i}"] for i in range(len(pages))]
    assert len(_anchor_hrefs_of_batch(pa.array([], pa.binary()), pa.array([], pa.string()))) == 0
