"""Link texts, domains and site categories on small made-up tables."""

import os

from linkloom.functions.html import anchor_texts_of
from linkloom.operators import domains, pages, site_topics
from linkloom.plans import queries


def test_text_of_an_anchor_ends_with_it_or_at_the_next():
    html = """<a href=1>one <b>bold</b>&amp;&nbsp;\n more<!-- no --><script>var a = "<a>";</script></a> outside
    <A HREF='2'>two<a name=x>not of two<a href=3><img src=i></a><a href=4/>open <style>p {}</style>end"""
    assert anchor_texts_of(html.encode(), None) == [("1", "one bold& more"), ("2", "two"), ("3", ""), ("4/", "open end")]
    assert anchor_texts_of(None, None) == [] and anchor_texts_of(b"", None) == []


def test_link_texts_count_pages_and_sites(spark):
    page = b"<a href='http://x.org/1'>Shop</a><a href='http://x.org/2'> Shop </a><a href='http://a.com/'>home</a><a href='/r'>r</a>"
    rows = [("f", i, "response", uri, page, None) for i, uri in enumerate(["http://a.com/1", "http://a.com/2", "http://b.com/", None, "http://x.org/"])]
    records = spark.createDataFrame([*rows, rows[0], ("f", 9, "response", "http://c.com", None, None)],
                                    "path string, record_index bigint, record_type string, target_uri string, payload binary, content_type string")
    got = sorted(tuple(r) for r in pages.link_texts(records).collect())
    assert got == [("a.com", "home", 2, 2), ("x.org", "Shop", 3, 2)]


def test_rules_of_the_suffix_list(spark):
    lines = ["// comment", "", "uk", "CO.uk // text", "*.ck", "!www.ck", "a.*.jp", "jp", "blog.com", " spaced"]
    want = {
        "a.b.co.uk": "b.co.uk", "b.uk": "b.uk", "co.uk": None, "x.y.z.ck": "y.z.ck", "z.ck": None, "a.www.ck": "www.ck", "www.ck": "www.ck",
        "m.a.k.jp": "m.a.k.jp", "m.b.k.jp": "k.jp", "me.blog.com": "me.blog.com", "a.b.unlisted": "b.unlisted", "unlisted": None, "": None,
        "a..uk": None, "10.0.0.1": "10.0.0.1", "x.spaced": "x.spaced",
    }
    hosts = spark.createDataFrame([(h,) for h in want], "host string")
    got = domains.registered_domains(hosts, spark.createDataFrame([(line,) for line in lines], "line string"))
    assert {r["host"]: r["domain"] for r in got.collect()} == want


def test_site_categories_are_learned_from_texts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r["primary_link"]: r for r in queries.site_categories_from_text(spark, folder).collect()}
    listed = {r["primary_link"]: r["category"] for r in queries.category_per_host(spark, folder).collect() if r["category"]}
    held_out = [h for h, r in got.items() if r["held_out"]]
    assert held_out and all(len(h) % 5 == 0 for h in held_out)
    assert {h for h in got if h in listed} == set(held_out)
    share = sum(got[h]["category"] == listed[h] for h in held_out) / len(held_out)
    assert len(held_out) < 50 or share >= 0.7, share


def test_no_examples_give_no_categories(spark):
    texts = spark.createDataFrame([("http://a.com/", "some text"), ("http://b.com/", " "), (None, "x")], "url string, text string")
    none = spark.createDataFrame([], "primary_link string, category string")
    assert site_topics.site_categories_from_text(texts, none).count() == 0
    one = spark.createDataFrame([("a.com", None), ("b.com", "News"), ("c.com", "News")], "primary_link string, category string")
    more = texts.union(spark.createDataFrame([("http://cc.com/", "other words"), ("http://dd.com", "text")], "url string, text string"))
    one = one.union(spark.createDataFrame([("cc.com", "Sport")], "primary_link string, category string"))
    got = site_topics.site_categories_from_text(more, one).collect()
    assert sorted(tuple(r) for r in got) == [("a.com", "Sport", False), ("dd.com", "Sport", False)]
