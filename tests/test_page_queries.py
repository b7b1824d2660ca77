"""Page-link queries against a plain-Python pass over the same records."""

import os
from collections import defaultdict

import pandas as pd
import pytest

from linkloom.functions.html import anchor_hrefs_of
from linkloom.operators.pages import first_links
from linkloom.plans import queries
from linkloom.sources import tables


def host(u):
    if u is None or "://" not in u:
        return None
    return u.split("://", 1)[1].split("://", 1)[0].split("/", 1)[0]


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def pages(spark, folder):
    out = []
    for r in tables.warc_records(spark, folder).collect():
        if r["record_type"] != "response" or r["payload"] is None:
            continue
        hrefs = anchor_hrefs_of(r["payload"], r["content_type"])
        links = list(dict.fromkeys(h for h in hrefs if h.startswith(("http://", "https://"))))
        out.append((r["path"], r["record_index"], r["target_uri"], hrefs, links, r["segment"]))
    return out


def rows(spark, folder, name):
    return [tuple(r) for r in getattr(queries, name)(spark, folder).collect()]


def test_anchor_hrefs(spark, folder, pages):
    want = sorted((p, i, o, h) for p, i, _, hs, _, _ in pages for o, h in enumerate(hs))
    assert sorted(rows(spark, folder, "anchor_hrefs")) == want and want


def test_cross_host_links(spark, folder, pages):
    want = sorted((p, i, u, host(t), host(u)) for p, i, t, _, ls, _ in pages for u in ls
                  if host(t) is None or host(u) is None or host(t) != host(u))
    assert sorted(rows(spark, folder, "cross_host_links"), key=str) == sorted(want, key=str) and want


def test_first_linking_response(spark, folder, pages):
    first = {}
    for p, i, _, _, ls, _ in pages:
        if ls and (p not in first or i < first[p]):
            first[p] = i
    want = sorted((p, i, u) for p, i, _, _, ls, _ in pages if first.get(p) == i for u in ls)
    assert sorted(rows(spark, folder, "first_linking_response")) == want and want


def test_page_outlink_counts(spark, folder, pages):
    want = sorted((p, i, t, len(ls), sum(1 for u in ls if host(u) is None or host(t) is None or host(u) != host(t)))
                  for p, i, t, _, ls, _ in pages)
    assert sorted(rows(spark, folder, "page_outlink_counts"), key=str) == sorted(want, key=str)


def test_host_link_graph(spark, folder, pages):
    links, page_sets = defaultdict(int), defaultdict(set)
    for p, i, t, _, ls, _ in pages:
        for u in ls:
            s, d = host(t), host(u)
            if s is not None and d is not None:
                links[(s, d)] += 1
                page_sets[(s, d)].add((p, i))
    want = sorted((s, d, n, len(page_sets[(s, d)])) for (s, d), n in links.items())
    assert sorted(rows(spark, folder, "host_link_graph")) == want and want


def test_segment_link_summary(spark, folder, pages):
    recs = tables.warc_records(spark, folder).collect()
    files, resp = defaultdict(set), defaultdict(int)
    for r in recs:
        files[r["segment"]].add(r["path"])
        resp[r["segment"]] += r["record_type"] == "response"
    nlinks, hosts = defaultdict(int), defaultdict(set)
    for _, _, _, _, ls, seg in pages:
        nlinks[seg] += len(ls)
        hosts[seg].update(h for h in map(host, ls) if h is not None)
    want = sorted((s, len(files[s]), resp[s], nlinks[s], len(hosts[s])) for s in files)
    assert sorted(rows(spark, folder, "segment_link_summary")) == want


def test_countries_of_linked_domains(spark, folder, pages):
    tlds = defaultdict(list)
    for r in tables.read_table(spark, folder, "tld_countries").collect():
        tlds[r["tld"]].append(r["country"])
    counts = defaultdict(int)
    for h in {host(u) for *_, ls, _ in pages for u in ls} - {None}:
        for c in tlds.get("." + h.rsplit(".", 1)[-1], [None]):
            counts[c] += 1
    assert sorted(rows(spark, folder, "countries_of_linked_domains"), key=str) == sorted(counts.items(), key=str)


def test_ledger_reconciliation(spark, folder, pages):
    actual = defaultdict(int)
    for r in tables.warc_records(spark, folder).select("path").distinct().collect():
        actual[r["path"].rsplit("/", 1)[-1]] += 0
    for p, _, _, _, ls, _ in pages:
        actual[p.rsplit("/", 1)[-1]] += sum(len(u) <= 500 for u in ls)
    entries = defaultdict(list)
    for r in tables.ledger(spark, folder).collect():
        entries[r["path"].rsplit("/", 1)[-1]].append(r)
    want = []
    for f, es in entries.items():
        latest = max(es, key=lambda e: (e["processed_at"], -1 if e["batch_id"] is None else e["batch_id"]))
        rec, act = latest["n_links"], actual.get(f)
        status = "missing" if act is None else "unrecorded" if rec is None else "match" if rec == act else "mismatch"
        want.append((f, len(es), rec, act, status))
    assert sorted(rows(spark, folder, "ledger_reconciliation"), key=str) == sorted(want, key=str)


def test_rejected_links(spark, folder, pages):
    want = sorted((p, i, u, len(u)) for p, i, _, _, ls, _ in pages for u in ls if len(u) > 500)
    assert sorted(rows(spark, folder, "rejected_links")) == want and want


def test_host_degrees(spark, folder, pages):
    edges = defaultdict(int)
    for p, i, t, _, ls, _ in pages:
        for u in ls:
            s, d = host(t), host(u)
            if s is not None and d is not None and s != d:
                edges[(s, d)] += 1
    deg = defaultdict(lambda: [0, 0, 0, 0])
    for (s, d), n in edges.items():
        deg[s][0] += 1
        deg[s][2] += n
        deg[d][1] += 1
        deg[d][3] += n
    want = sorted((h, *v) for h, v in deg.items())
    assert sorted(rows(spark, folder, "host_degrees")) == want and want


def test_host_rank_report(spark, folder):
    from linkloom.operators import graph, metrics

    g = graph.host_link_graph(tables.warc_records(spark, folder)).checkpoint(eager=True)
    ranks = {r["host"]: r["rank"] for r in graph.pagerank(g).collect()}
    countries = defaultdict(list)
    for r in queries._gold(spark, folder).collect():
        countries[r["primary_link"]].append(r["country"])
    by_country = defaultdict(list)
    for h, v in ranks.items():
        for c in countries.get(h, [None]):
            by_country[c].append((-v, h))
    got = rows(spark, folder, "host_rank_report")
    for c, items in by_country.items():
        want = [h for _, h in sorted(items)[:10]]
        mine = [r[2] for r in sorted((r for r in got if r[0] == c), key=lambda r: r[1])]
        assert mine == want


def test_pages_behind_the_first_links_of_a_file_are_not_parsed():
    parsed = []

    def parse(payload, content_type):
        parsed.append(payload)
        return ["/relative"] if payload.startswith(b"none") else ["https://x.example/", "https://x.example/"]

    page = lambda path, index, payload: {"path": path, "record_index": index, "payload": payload, "content_type": None}
    frames = [
        pd.DataFrame([page("a", 3, b"a3"), page("a", 1, b"none"), page("b", 5, b"b5"), page("a", 2, b"a2"), page("a", 9, b"a9")]),
        pd.DataFrame([page("a", 4, b"a4"), page("b", 0, b"none b"), page("b", 4, b"b4"), page("b", 6, b"b6")]),
    ]
    found = pd.concat(first_links(iter(frames), parse))
    assert found.values.tolist() == [["a", 2, ["https://x.example/"]], ["b", 5, ["https://x.example/"]], ["b", 4, ["https://x.example/"]]]
    assert parsed == [b"none", b"a2", b"b5", b"none b", b"b4"]
