"""Column expressions over URLs, hosts and addresses.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation. Literal string functions (``instr``, ``substring_index``) are
used instead of regex splits where they give the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEME_SEP = "://"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _after_scheme(url: Column) -> Column:
    """Text after the first '://' up to the next '://' (or the end); NULL without '://'."""
    pos = F.instr(url, SCHEME_SEP)
    rest = F.substring_index(url.substr(pos + 3, F.lit(2**31 - 1)), SCHEME_SEP, 1)
    return F.when(pos > 0, rest)


def url_host(url) -> Column:
    """The host as the link table stores it: the text after the first '://',
    cut at the next '/' or '://'. Case, port, user info, query and fragment
    are kept. NULL when the URL is NULL or has no '://'; 'http://' gives ''."""
    return F.substring_index(_after_scheme(_col(url)), "/", 1)


def is_homepage(url, allow_trailing_slash: bool = False) -> Column:
    """True when the text between the first '://' and the next '://' (or the
    end) holds no '/'. 'https://a.com' and 'https://a.com?x=1' are homepages,
    'https://a.com/' is not, unless ``allow_trailing_slash`` lets a single
    final '/' count too. NULL without '://'."""
    rest = _after_scheme(_col(url))
    flag = F.instr(rest, "/") == 0
    if allow_trailing_slash:
        flag = flag | ((F.instr(rest, "/") == F.length(rest)) & rest.endswith("/"))
    return flag


def without_fragment(url) -> Column:
    """The URL up to its first '#'."""
    return F.substring_index(_col(url), "#", 1)


def host_tld(host) -> Column:
    """'.' plus the text after the host's last '.', the whole host when it has
    none: 'a.co.uk' gives '.uk', 'a.de:8080' gives '.de:8080', 'a.de.' gives '.'."""
    return F.concat(F.lit("."), F.substring_index(_col(host), ".", -1))


def normalize_host(host) -> Column:
    """Lower-case, drop user info (up to the last '@'), drop everything from
    the first '?' or '#', drop a trailing ':port' and one trailing '.'."""
    h = F.lower(_col(host))
    h = F.substring_index(h, "@", -1)
    h = F.regexp_replace(h, r"[?#][\s\S]*\z", "")
    h = F.regexp_replace(h, r":[0-9]+\z", "")
    return F.regexp_replace(h, r"\.\z", "")


def is_absolute_link(href) -> Column:
    """Lower-case 'http://' or 'https://' prefix, as ingestion keeps links."""
    h = _col(href)
    return h.startswith("http://") | h.startswith("https://")


_IPV4 = r"^([0-9]{1,10})\.([0-9]{1,10})\.([0-9]{1,10})\.([0-9]{1,10})\z"


def ipv4_value(ip) -> Column:
    """Numeric value a*2^24+b*2^16+c*2^8+d of an address that, after trimming
    spaces, is four decimal numbers 0..255 joined by dots; NULL otherwise
    (three parts, an octet over 255, IPv6, NULL)."""
    t = F.trim(_col(ip))
    octets = [F.regexp_extract(t, _IPV4, i).try_cast("bigint") for i in range(1, 5)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    value = (
        F.shiftleft(octets[0], 24) + F.shiftleft(octets[1], 16) + F.shiftleft(octets[2], 8) + octets[3]
    )
    return F.when(t.rlike(_IPV4) & in_range, value)


def ipv4_text(value) -> Column:
    """Canonical dotted text of a numeric IPv4 address."""
    v = _col(value)
    octets = [F.shiftright(v, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)]
    return F.when(v.isNotNull(), F.concat_ws(".", *octets))


def file_name(path) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(_col(path), "/", -1)


def media_type(content_type) -> Column:
    """Content type before the first ';', trimmed and lower-cased."""
    return F.lower(F.trim(F.substring_index(_col(content_type), ";", 1)))


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def trim_whitespace(c) -> Column:
    """Strip spaces, tabs, carriage returns and other white space at both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+\z", "")
