"""Pseudonyms of personal values that are all made up for these tests."""

import re

import pytest

from linkloom.llm.pseudonyms import pseudonymise

VALUES = {
    "card": ("4111 1111 1111 1111", r"\d{4} \d{4} \d{4} \d{4}"),
    "bare card": ("5500005555555559", r"\d{16}"),
    "phone": ("+1 (499) 555-6503", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    "address": ("192.168.17.204", r"\d{1,3}(\.\d{1,3}){3}"),
    "date": ("2024-02-29", r"\d{4}-\d\d-\d\d"),
    "european date": ("31.12.1999", r"\d\d\.\d\d\.\d{4}"),
    "social": ("123-45-6789", r"\d{3}-\d\d-\d{4}"),
    "mail": ("jane.42@mail7.example.com", r"u[0-9a-f]{15}@mail7\.example\.com"),
    "secret": ("0123456789abcdef0123456789abcdef01234567", r"[0-9a-f]{40}"),
}


def texts(spark, rows, key="k"):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id int, text string")
    return [(r["text"], r["n"]) for r in pseudonymise(df, key, replaced="n").orderBy("doc_id").collect()]


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_values_keep_their_format_and_stay_linked(spark):
    for (value, shape), (a, n), (b, _) in zip(
        VALUES.values(), texts(spark, [f"from {v}, then" for v, _ in VALUES.values()]), texts(spark, [f"({v})" for v, _ in VALUES.values()]), strict=True
    ):
        new = a.removeprefix("from ").removesuffix(", then")
        assert n == 1 and new != value and re.fullmatch(shape, new), (value, new)
        assert b == f"({new})"
    assert texts(spark, ["2024-02-29"], "other") != texts(spark, ["2024-02-29"])


def test_all_forms_of_a_national_phone_number_get_the_same_digits(spark):
    forms = ["415-555-0132", "415.555.0132", "415 555 0132", "415 555-0132", "(415) 555 0132", "(415) 555-0132", "(415)555.0132", "1-415-555-0132", "+1 415 555 0132"]
    new = texts(spark, [f"Call {form}, or come." for form in forms])
    assert [n for _, n in new] == [1] * len(forms)
    assert [re.sub(r"\d", "0", t) for t, _ in new] == [re.sub(r"\d", "0", f"Call {form}, or come.") for form in forms]
    digits = {re.sub(r"\D", "", t)[-10:] for t, _ in new}
    assert len(digits) == 1 and digits != {"4155550132"}
    others = ["115-555-0132", "411-555-0132", "415-155-0132", "415-555-01321", "415-555-0132-7", "x415-555-0132"]
    assert texts(spark, others) == [(t, 0) for t in others]


def test_mail_names_of_all_scripts_are_replaced_whole(spark):
    mails = ["jürgen@x.de", "bürgen@x.de", "ju\u0308rgen@x.de", "иван.п@x.de", "王小明@x.de", "rgen@x.de", "jane@müller.de"]
    new = [t for t, _ in texts(spark, [f"An {m} bitte" for m in mails])]
    assert all(re.fullmatch(r"An u[0-9a-f]{15}@(x|müller)\.de bitte", t) for t in new), new
    assert len(set(new)) == len(mails)
    after_text, alone = texts(spark, ["联系jane@x.com谢谢", "jane@x.com"])
    assert after_text == (f"联系{alone[0]}谢谢", 1)


def test_valid_cards_stay_valid_and_distinct_values_stay_distinct(spark):
    cards = [c for c in (f"40000000000{i:05d}" for i in range(3000)) if luhn(c)]
    new = [t for t, _ in texts(spark, cards)]
    assert len(set(new)) == len(cards) == 300 and all(map(luhn, new))
    dates = [f"{y}-{m:02d}-{d:02d}" for y in (1999, 2024) for m in range(1, 13) for d in range(1, 29)]
    assert len({t for t, _ in texts(spark, dates)}) == len(dates)
    addresses = [f"10.0.{i}.{j}" for i in range(20) for j in range(20)]
    assert len({t for t, _ in texts(spark, addresses)}) == len(addresses)


@pytest.mark.parametrize("text", [None, "", "plain", "4111111111111112", "999.1.1.1", "2023-02-29", "000-12-3456", "v1.2.3", "1234567", "a@b", "3.14159", "12-34"])
def test_other_texts_stay(spark, text):
    assert texts(spark, [text]) == [(text, 0)]


def test_several_values_long_texts_and_clashing_columns(spark):
    text = "10.1.2.3 é 10.1.2.3\n" * 3000
    df = spark.createDataFrame([(text, 1, "x"), (text, 1, "x"), (None, None, None)], "text string, pairs int, row string")
    got = pseudonymise(df, "k", replaced="n")
    assert got.columns == [*df.columns, "n"]
    rows = sorted(got.collect(), key=lambda r: r["n"])
    assert [r["n"] for r in rows] == [0, 6000, 6000] and rows[1] == rows[2]
    assert len(set(re.findall(r"[\d.]+", rows[1]["text"]))) == 1 and "10.1.2.3" not in rows[1]["text"]
    assert pseudonymise(df.limit(0), "k").count() == 0


def test_very_long_values_do_not_end_the_job(spark):
    # Made-up values: a host name of a million labels, a long list of numbers and a long key.
    host, numbers, secret = "jane@" + "a." * 1_000_000 + "com", "12," * 1_000_000, "0123456789abcdef" * 50
    got = texts(spark, [host, numbers, f"key {secret}", "x." * 1_000_000])
    assert "jane" not in got[0][0] and got[1] == (numbers, 0) and secret not in got[2][0] and got[3][1] == 0
