"""Graph jobs against plain-Python answers on a small made-up graph and on the crawl."""

import os
from collections import defaultdict, deque

import numpy as np
import pytest

from linkloom.operators import graph
from linkloom.sources import tables

EDGES = [("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("a", "c", 1), ("d", "a", 3), ("e", "e", 5), ("f", "g", 1), ("c", "h", 1)]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame([(s, d, n, n) for s, d, n in EDGES], "src string, dst string, links bigint, pages bigint")


def _pagerank(edges, d=0.85):
    edges = [(s, t, w) for s, t, w in edges if s != t]
    nodes = sorted({x for s, t, _ in edges for x in (s, t)})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for s, _, w in edges:
        out[s] += w
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, (1 - d) / n)
        dangling = sum(r[idx[v]] for v in nodes if out[v] == 0)
        new += d * dangling / n
        for s, t, w in edges:
            new[idx[t]] += d * r[idx[s]] * w / out[s]
        r = new
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(small):
    want = _pagerank(EDGES)
    got = {r["host"]: r["rank"] for r in graph.pagerank(small).collect()}
    assert set(got) == set(want)
    for h, v in want.items():
        assert abs(got[h] - v) / v < 1e-4
    assert abs(sum(got.values()) - 1) < 1e-6


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for s, t, _ in edges:
        if s != t:
            a, b = find(s), find(t)
            parent[max(a, b)] = min(a, b)
    nodes = {x for s, t, _ in edges if s != t for x in (s, t)}
    comp = {x: find(x) for x in nodes}
    size = defaultdict(int)
    for c in comp.values():
        size[c] += 1
    return {x: (c, size[c]) for x, c in comp.items()}


def test_components_match_union_find(small):
    got = {r["host"]: (r["component"], r["size"]) for r in graph.connected_components(small).collect()}
    assert got == _components(EDGES)


def _bfs(edges, seed):
    adj = defaultdict(set)
    for s, t, _ in edges:
        if s != t:
            adj[s].add(t)
    if not any(seed in (s, t) for s, t, _ in edges if s != t):
        return {}
    hops = {seed: 0}
    q = deque([seed])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in hops:
                hops[v] = hops[u] + 1
                q.append(v)
    return hops


@pytest.mark.parametrize("seed", ["d", "f", "e", "zz"])
def test_reachability_matches_bfs(small, seed):
    got = {r["host"]: r["hops"] for r in graph.reachable_hosts(small, seed).collect()}
    assert got == _bfs(EDGES, seed)


def test_crawl_graph_components_and_reach(spark, data_dir):
    records = tables.warc_records(spark, os.path.join(data_dir, "sf0.001"))
    g = graph.host_link_graph(records).checkpoint(eager=True)
    edges = [(r["src"], r["dst"], r["links"]) for r in g.collect()]
    assert edges, "the crawl must give a graph"
    got = {r["host"]: (r["component"], r["size"]) for r in graph.connected_components(g).collect()}
    assert got == _components(edges)
    seed = max(edges, key=lambda e: e[2])[0]
    assert {r["host"]: r["hops"] for r in graph.reachable_hosts(g, seed).collect()} == _bfs(edges, seed)


def test_crawl_pagerank_matches_power_iteration(spark, data_dir):
    records = tables.warc_records(spark, os.path.join(data_dir, "sf0.001"))
    g = graph.host_link_graph(records).checkpoint(eager=True)
    edges = [(r["src"], r["dst"], r["links"]) for r in g.collect()]
    want = _pagerank(edges)
    got = {r["host"]: r["rank"] for r in graph.pagerank(g).collect()}
    assert set(got) == set(want) and len(got) > 10
    assert max(abs(got[h] - v) / v for h, v in want.items()) < 1e-4
