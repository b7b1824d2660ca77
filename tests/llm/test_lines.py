from collections import Counter

from linkloom.llm import lines


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def expected(docs, ratio, least):
    """The rule over plain Python rows ``(id, host, text)``."""
    pages = {(host, text) for _, host, text in docs if text is not None}
    total = Counter(host for host, _ in pages)
    seen = Counter((host, line.strip(" ")) for host, text in pages for line in {x.strip(" ") for x in text.split("\n")} if line.strip(" "))
    drop = {key for key, n in seen.items() if n >= least and n > ratio * total[key[0]]}
    return [(i, host, text if text is None else "\n".join(x for x in text.split("\n") if (host, x.strip(" ")) not in drop)) for i, host, text in docs]


def test_lines_are_judged_by_their_share_of_the_hosts_pages(spark):
    docs = [(i, "a", f"menu\n\ntext {i}\n footer ") for i in range(20)]
    docs += [(100 + i, "b", f"menu\nother {i}" if i < 2 else f"other {i}\n") for i in range(20)]
    docs += [(200 + i, None, f"null host menu\nown {i}") for i in range(6)]
    docs += [(300 + i, "copies", "a page\ncrawled often") for i in range(30)] + [(400, "copies", "another")]
    docs += [(500, "a", None), (501, "a", ""), (502, "a", "menu"), (502, "a", "menu"), (None, "a", "menu\nx")]
    df = spark.createDataFrame(docs, "doc_id bigint, source string, text string")
    got = lines.drop_boilerplate(df, max_ratio=0.3, min_pages=3)
    assert Counter(rows_of(got)) == Counter(expected(docs, 0.3, 3))
    assert got.columns == df.columns


def test_number_of_dropped_lines_and_clashing_columns(spark):
    docs = [(i, "h", f"menu\nmenu\n{i}", i, "k") for i in range(8)]
    df = spark.createDataFrame(docs, "boilerplate bigint, host string, text string, line bigint, known string")
    got = lines.drop_boilerplate(df, host="host", dropped="n")
    assert sorted(rows_of(got)) == [(i, "h", str(i), i, "k", 2) for i in range(8)]


def test_lines_on_few_pages_of_a_large_host_go_and_chance_repeats_stay(spark):
    shares = {"on two in a hundred": 50, "on four in a hundred": 25, "on a tenth": 10}
    docs = [(i, "h", "\n".join([f"text {i}", *(line for line, step in shares.items() if i % step == 0), *(["chance"] if i < 4 else [])])) for i in range(300)]
    got = lines.drop_boilerplate(spark.createDataFrame(docs, "doc_id bigint, source string, text string"))
    assert sorted(rows_of(got)) == [(i, "h", f"text {i}\nchance" if i < 4 else f"text {i}") for i in range(300)]


def test_hosts_with_few_pages_lose_the_lines_of_all_their_pages(spark):
    article = "\n".join(f"line {i} of an article that was saved twice" for i in range(20))
    docs = [(i, "three", f"menu\ntext {i}" + "\non two" * (i < 2)) for i in range(3)] + [(10, "two", "menu\na"), (11, "two", "menu\nb")]
    docs += [(20, "one", "menu\ntext"), (21, "one", "menu\ntext"), (30, "near copies", f"{article}\n10:15"), (31, "near copies", f"{article}\n10:16")]
    want = [(0, "three", "text 0\non two"), (1, "three", "text 1\non two"), (2, "three", "text 2"), (10, "two", "a"), (11, "two", "b"), *docs[5:]]
    got = lines.drop_boilerplate(spark.createDataFrame(docs, "doc_id bigint, source string, text string"), dropped="n")
    assert sorted(r[:3] for r in rows_of(got)) == want
    assert {r["doc_id"]: r["n"] for r in got.collect()} == {r[0]: int(r[0] < 20) for r in docs}


def test_near_copies_of_an_article_keep_it_and_lose_the_menu(spark):
    article = [f"line {i} of an article that a site saved in several versions" for i in range(30)]
    versions = ["\n".join(["menu", *article, f"saved at {i}"]) for i in range(6)]
    versions += ["\n".join(["menu", *article[:i], f"line {i} in other words", *article[i + 1:]]) for i in range(6)]
    docs = [(i, "h", text) for i, text in enumerate(versions)] + [(100 + i, "h", f"menu\na page of its own, number {i}") for i in range(200)]
    got = lines.drop_boilerplate(spark.createDataFrame(docs, "doc_id bigint, source string, text string"))
    assert sorted(rows_of(got)) == [(i, host, text.removeprefix("menu\n")) for i, host, text in docs]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id bigint, source string, text string")
    assert lines.drop_boilerplate(df).count() == 0
