"""Anchor extraction from crawled HTML, run as an Arrow-batched UDF.

Regular expressions cannot tell an anchor from text inside a comment or a
script, so each body goes through Python's standard ``html.parser``: tag and
attribute names are case-insensitive, values may be quoted, single-quoted or
unquoted, character entities are decoded, and when a tag repeats ``href`` the
last one wins. ``<link>`` and ``<area>`` are not anchors.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

_CHARSET = re.compile(r"charset\s*=\s*[\"']?([^;\"'\s]+)", re.IGNORECASE)


class _AnchorCollector(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        found = False
        value = None
        for name, v in attrs:
            if name == "href":
                found = True
                value = v
        if found:
            self.hrefs.append("" if value is None else value)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)


class _AnchorTextCollector(_AnchorCollector):
    """Also keeps the text behind each anchor with an href, up to its end tag or the next anchor."""

    def __init__(self) -> None:
        super().__init__()
        self.texts: list[list[str]] = []
        self._open: list[str] | None = None
        self._hidden = False

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self._hidden = True
        elif tag == "a":
            super().handle_starttag(tag, attrs)
            self._open = []
            if len(self.hrefs) > len(self.texts):
                self.texts.append(self._open)

    def handle_startendtag(self, tag, attrs):
        if tag == "a":
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self._hidden = False
        elif tag == "a":
            self._open = None

    def handle_data(self, data):
        if self._open is not None and not self._hidden:
            self._open.append(data)


def decode_body(payload: bytes, content_type: str | None) -> str:
    """Decode by the charset the content type declares, else UTF-8; bad bytes are replaced.

    Names that are no text encoding (``hex``), or one that cannot decode pages
    (``undefined``, ``idna``), count as undeclared.
    """
    declared = _CHARSET.search(content_type or "")
    if declared:
        try:
            return payload.decode(declared.group(1), errors="replace")
        except (LookupError, ValueError):
            pass
    return payload.decode("utf-8", errors="replace")


def anchor_hrefs_of(payload: bytes | None, content_type: str | None) -> list[str] | None:
    """All anchor hrefs of one body in document order, repeats kept; None for a NULL body."""
    return None if payload is None else _parsed(_AnchorCollector(), payload, content_type).hrefs


def _parsed(parser: _AnchorCollector, payload: bytes, content_type: str | None) -> _AnchorCollector:
    text = decode_body(bytes(payload), content_type)
    if "<a" in text or "<A" in text:
        try:
            parser.feed(text)
            parser.close()
        except Exception:  # a malformed tail must not lose the anchors already found
            pass
    return parser


def anchor_texts_of(payload: bytes | None, content_type: str | None) -> list[tuple[str, str]]:
    """``(href, text)`` of all anchors with an href, white space in texts made single; none for a NULL body."""
    if payload is None:
        return []
    found = _parsed(_AnchorTextCollector(), payload, content_type)
    return [(href, " ".join("".join(text).split())) for href, text in zip(found.hrefs, found.texts)]


#: Pages whose links are held as Python texts at a time.
PAGES_AT_ONCE = 200


def _anchor_hrefs_of_batch(payload: pa.Array, content_type: pa.Array) -> pa.Array:
    """The hrefs of a batch of pages; only a few pages at a time are taken out of their Arrow columns."""
    found = [pa.array([], pa.list_(pa.string()))]
    for start in range(0, len(payload), PAGES_AT_ONCE):
        pages = zip(payload.slice(start, PAGES_AT_ONCE), content_type.slice(start, PAGES_AT_ONCE))
        found.append(pa.array([anchor_hrefs_of(p.as_py(), c.as_py()) for p, c in pages], pa.list_(pa.string())))
    return pa.concat_arrays(found)


@F.arrow_udf(ArrayType(StringType()))
def _anchor_hrefs_udf(payload: pa.Array, content_type: pa.Array) -> pa.Array:
    return _anchor_hrefs_of_batch(payload, content_type)


# Spark repeats a deterministic function in the filters that it derives from an explode, and would parse each page twice.
_anchor_hrefs_udf = _anchor_hrefs_udf.asNondeterministic()


def anchor_hrefs(payload, content_type) -> Column:
    """Column of ``array<string>``: every anchor href of an HTML body, in order."""
    p = F.col(payload) if isinstance(payload, str) else payload
    c = F.col(content_type) if isinstance(content_type, str) else content_type
    return _anchor_hrefs_udf(p, c)


@F.pandas_udf(ArrayType(StructType().add("href", StringType()).add("text", StringType())))
def anchor_texts(payload: pd.Series, content_type: pd.Series) -> pd.Series:
    """Every anchor of an HTML body with an href, in order, with its text."""
    return pd.Series([[{"href": h, "text": t} for h, t in anchor_texts_of(p, c)] for p, c in zip(payload, content_type)], dtype=object)


anchor_texts = anchor_texts.asNondeterministic()
