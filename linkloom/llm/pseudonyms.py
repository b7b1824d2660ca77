"""Replaces personal numbers and dates by keyed pseudonyms of the same format.

A value is validated first: card numbers by their check digit, addresses by
their octets, dates by the calendar. It is then permuted by a Feistel network
within the set of values of its format: each round adds a keyed digest of one
half to the other half. A permutation never maps two values to one, so equal
values stay linked across documents and different ones stay apart, and whoever
has the key can undo it. Mail names and secret tokens, whose formats are open
sets, get keyed digests of the same shape instead.

Everything is built from column functions and runs inside the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: Chinese, Japanese, Thai, Lao, Myanmar and Khmer have no spaces; a mail address can follow the word before it directly.
UNSPACED = r"\u2E80-\u2FDF\u3005\u3007\u3040-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF"
MAIL_CHAR = rf"[\p{{L}}\p{{M}}\p{{N}}_.+\-&&[^{UNSPACED}]]"
#: A host name has at most 127 labels.
MAIL = (
    rf"(?:(?<!{MAIL_CHAR}){MAIL_CHAR}{{1,64}}+|(?=[^\x00-\x7F])(?<![{UNSPACED}])[{UNSPACED}]{{1,64}}+)"
    r"@[\p{L}\p{M}\p{N}-]+(?:\.[\p{L}\p{M}\p{N}-]+){0,125}\.[A-Za-z0-9-]+"
)
SECRET = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![0-9A-Za-z])"
#: Area and exchange codes of North America start with 2 to 9 and do not end in 11.
CODE = r"[2-9](?!11)\d{2}"
PHONE = (
    r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\w(])\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
    rf"|(?<![\w(])\({CODE}\)[ .-]?{CODE}[ .-]?\d{{4}}(?!\d)"
    # A leading 1 stays outside, so that the number is linked to its other forms.
    rf"|(?=[2-9]\d\d[ .-])(?:(?<![\w.+-])|(?<=(?<![\w.+-])1[ .-])){CODE}[ .-]{CODE}[ .-]\d{{4}}(?![.-]?\d)"
)
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![/.-]?\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d-])"
ANY = "|".join([MAIL, SECRET, PHONE, ADDRESS, DATE, SOCIAL, CARD])

#: Dates are permuted within 400 years, a whole cycle of the calendar: 146,097 = 189 * 773 days.
FIRST_DAY = "1800-01-01"
DAY_PARTS = (189, 773)

#: What each found string is, null if it fails validation, with the digits that are to be permuted.
KINDS = rf"""
transform(transform(found, v -> named_struct('old', v, 'digits', regexp_replace(v, '[^0-9]', ''), 'layout', CASE
    WHEN v LIKE '____-__-__' THEN 'yyyy-MM-dd'
    WHEN v LIKE '__.__.____' THEN 'dd.MM.yyyy'
    WHEN v LIKE '__/__/____' AND try_to_date(v, 'dd/MM/yyyy') IS NULL THEN 'MM/dd/yyyy'
    WHEN v LIKE '__/__/____' THEN 'dd/MM/yyyy' END)), v -> named_struct(
  'old', v.old, 'digits', v.digits, 'layout', v.layout,
  'day', datediff(try_to_date(v.old, v.layout), DATE'{FIRST_DAY}'),
  'kind', CASE
    WHEN v.old LIKE '%@%' THEN 'mail'
    WHEN v.old RLIKE '^[0-9a-fA-F]{{32,}}$' THEN 'secret'
    WHEN v.old RLIKE '^[+(]|^[0-9]{{3}}[ .-][0-9]{{3}}[ .-][0-9]{{4}}$' THEN 'phone'
    WHEN v.layout IS NOT NULL THEN CASE WHEN datediff(try_to_date(v.old, v.layout), DATE'{FIRST_DAY}') BETWEEN 0 AND {DAY_PARTS[0] * DAY_PARTS[1] - 1} THEN 'date' END
    WHEN v.old LIKE '%.%' THEN CASE WHEN forall(split(v.old, '[.]'), o -> int(o) < 256) THEN 'address' END
    WHEN length(v.digits) = 9 THEN CASE WHEN NOT v.old RLIKE '^(?:000|666|9..)-|-00-|-0000$' THEN 'social' END
    WHEN luhn_check(v.digits) THEN 'card' END,
  'body', CASE
    WHEN v.old LIKE '+%' THEN substring(v.digits, 2)
    WHEN length(v.digits) > 12 THEN left(v.digits, length(v.digits) - 1)
    ELSE v.digits END))
"""
#: The two halves of each value and the number of values each half can take.
HALVES = rf"""
transform(kinds, v -> CASE
  WHEN v.kind = 'date' THEN named_struct('a', bigint(v.day div {DAY_PARTS[1]}), 'b', bigint(v.day % {DAY_PARTS[1]}), 'a_size', {DAY_PARTS[0]}L, 'b_size', {DAY_PARTS[1]}L)
  WHEN v.kind = 'address' THEN named_struct(
    'a', 256L * int(split(v.old, '[.]')[0]) + int(split(v.old, '[.]')[1]), 'b', 256L * int(split(v.old, '[.]')[2]) + int(split(v.old, '[.]')[3]),
    'a_size', 65536L, 'b_size', 65536L)
  WHEN v.kind IN ('phone', 'social', 'card') THEN named_struct(
    'a', bigint(left(v.body, int(length(v.body) div 2))), 'b', bigint(substring(v.body, int(length(v.body) div 2) + 1)),
    'a_size', bigint(rpad('1', int(length(v.body) div 2) + 1, '0')), 'b_size', bigint(rpad('1', int(length(v.body) - length(v.body) div 2) + 1, '0')))
  END)
"""


def _round(half: str, other: str) -> str:
    """The sum of one half and a keyed digest of the other, within the half's size."""
    digest = f"sha2(concat_ws('|', key, v.kind, h.a_size, h.b_size, i, x.{other}), 256)"
    return f"pmod(x.{half} + bigint(conv(left({digest}, 14), 16, 10)), h.{half}_size)"


PERMUTED = f"""
zip_with(kinds, halves, (v, h) -> aggregate(sequence(1, {ROUNDS}), named_struct('a', h.a, 'b', h.b), (x, i) -> IF(i % 2 = 0,
  named_struct('a', {_round("a", "b")}, 'b', x.b), named_struct('a', x.a, 'b', {_round("b", "a")}))))
"""
#: New digits for phones, social security numbers and cards; a card's last digit is the one that makes it valid.
DIGITS = """
transform(zip_with(kinds, permuted, (v, x) -> named_struct('v', v, 'body', concat(
    lpad(string(x.a), int(length(v.body) div 2), '0'), lpad(string(x.b), int(length(v.body) - length(v.body) div 2), '0')))), n -> CASE
  WHEN n.v.kind = 'card' THEN concat(n.body, filter(sequence(0, 9), d -> luhn_check(concat(n.body, d)))[0])
  WHEN n.v.old LIKE '+%' THEN concat(left(n.v.digits, 1), n.body)
  ELSE n.body END)
"""
NEW = f"""
transform(arrays_zip(kinds, permuted, digits), n -> coalesce(CASE
  WHEN n.kinds.kind IN ('phone', 'social', 'card') THEN aggregate(split(n.kinds.old, ''), named_struct('text', '', 'next', 1), (x, c) -> IF(c BETWEEN '0' AND '9',
    named_struct('text', concat(x.text, substring(n.digits, x.next, 1)), 'next', x.next + 1), named_struct('text', concat(x.text, c), 'next', x.next)), x -> x.text)
  WHEN n.kinds.kind = 'address' THEN concat_ws('.', n.permuted.a div 256, n.permuted.a % 256, n.permuted.b div 256, n.permuted.b % 256)
  WHEN n.kinds.kind = 'date' THEN date_format(date_add(DATE'{FIRST_DAY}', int(n.permuted.a * {DAY_PARTS[1]} + n.permuted.b)), n.kinds.layout)
  WHEN n.kinds.kind = 'mail' THEN concat('u', left(sha2(concat_ws('|', key, 'mail', lower(n.kinds.old)), 256), 15), regexp_extract(n.kinds.old, '@.*', 0))
  WHEN n.kinds.kind = 'secret' AND n.kinds.old = upper(n.kinds.old) THEN upper(left(sha2(concat_ws('|', key, 'secret', lower(n.kinds.old)), 512), length(n.kinds.old)))
  WHEN n.kinds.kind = 'secret' THEN left(sha2(concat_ws('|', key, 'secret', n.kinds.old), 512), length(n.kinds.old))
  END, n.kinds.old))
"""


def pseudonymise(docs: DataFrame, key: str, text: str = "text", replaced: str | None = None) -> DataFrame:
    """``docs`` with the personal values in ``text`` replaced; null texts stay null.

    ``replaced`` names an optional new column for the number of values that
    changed. The key must be kept secret and the same for all runs whose
    results are to be linked. A phone number keeps the first digit of its
    country code, a mail address its domain.
    """
    old = F.col(f"`{text}`")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.regexp_extract_all(old, F.lit(ANY), F.lit(0)).alias("found"))
    # Texts without a match carry null through the steps.
    rows = rows.withColumn("found", F.expr("IF(size(found) > 0, found, NULL)")).withColumn("key", F.lit(key))
    for name, step in (("kinds", KINDS), ("halves", HALVES), ("permuted", PERMUTED), ("digits", DIGITS), ("new", NEW)):
        rows = rows.withColumn(name, F.expr(step))
    old = F.col(f"row.`{text}`")
    joined = F.array_join(F.zip_with(F.split(old, ANY, -1), "new", lambda kept, new: F.concat(kept, F.coalesce(new, F.lit("")))), "")
    columns = [F.when(F.col("new").isNull(), old).otherwise(joined).alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns]
    if replaced:
        columns.append(F.expr("coalesce(size(filter(arrays_zip(found, new), v -> v.found <> v.new)), 0)").alias(replaced))
    return rows.select(*columns)
