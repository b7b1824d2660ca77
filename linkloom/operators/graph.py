"""The host-to-host link graph of crawled pages and iterative analyses on it.

Iterative jobs (PageRank, components, reachability) run one DataFrame join
and aggregate per round and store each round's node table in the session's
shared folder, so a lost executor recomputes at most one round. Only scalars
(counts, a convergence measure) ever reach the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.config import stored
from linkloom.functions.urls import url_host
from linkloom.operators.pages import page_link_arrays


def host_link_graph(records: DataFrame) -> DataFrame:
    """``src, dst, links, pages``: page links joining two hosts. ``src`` is the
    page's host, ``dst`` the link's; pairs with a NULL side are dropped and
    self pairs kept. ``pages`` counts distinct pages per pair.

    Each page's link hosts are sorted, so a host's first link on the page can be
    marked where the page is read; one aggregate then counts both figures.
    """
    hosts = page_link_arrays(records).select(
        url_host(F.col("target_uri")).alias("src"), F.array_sort(F.transform("links", url_host)).alias("hosts")
    )
    marked = F.transform(
        "hosts", lambda h, i: F.struct(h.alias("dst"), (~h.eqNullSafe(F.get("hosts", i - 1))).alias("first"))
    )
    return (
        hosts.where(F.col("src").isNotNull())
        .select("src", F.inline(marked))
        .where(F.col("dst").isNotNull())
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("links"), F.count_if("first").alias("pages"))
    )


def _edges(graph: DataFrame) -> DataFrame:
    return graph.where(F.col("src") != F.col("dst")).select("src", "dst", "links")


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("host")).union(edges.select(F.col("dst").alias("host"))).distinct()


def _kept_by(edges: DataFrame, key: str) -> DataFrame:
    """Edges partitioned by their join key and kept between rounds, so that a
    round moves only its node table; a lost partition is built again."""
    return edges.repartition(key).persist(StorageLevel.MEMORY_AND_DISK)


def pagerank(
    graph: DataFrame, damping: float = 0.85, tol: float = 2e-5, max_iter: int = 500, stored_every: int = 4
) -> DataFrame:
    """PageRank over ``src <> dst`` edges weighted by ``links``: ``host, rank``.

    r(v) = (1-d)/N + d * (sum over u->v of r(u) * links(u,v) / out(u) + D/N),
    D the rank held by nodes without out-links, so ranks sum to 1. As D/N is the
    same for all nodes, it only scales the ranks: the rounds leave it out, and
    the result is divided by its sum.

    Each round joins the ranks to the edges and sums the products per
    destination together with a base row per node, so every node keeps a row.
    Every ``stored_every`` rounds the ranks are stored and compared with those
    stored before. Iteration stops once none moved by more than ``tol``
    (relative) in between; the remaining error is about as small. Raises
    RuntimeError if ``max_iter`` rounds are not enough.
    """
    edges = _edges(graph)
    out = edges.groupBy("src").agg(F.sum("links").alias("_out"))
    weighted = _kept_by(edges.join(out, "src").select("src", "dst", (F.col("links") / F.col("_out")).alias("w")), "src")
    start = stored(_nodes(edges).select("host", F.lit(1.0 - damping).alias("rank")), "graph_nodes")

    def step(ranks: DataFrame) -> DataFrame:
        sent = weighted.join(ranks.withColumnRenamed("host", "src"), "src").select(
            F.col("dst").alias("host"), (F.lit(damping) * F.col("rank") * F.col("w")).alias("rank")
        )
        return sent.unionByName(start).groupBy("host").agg(F.sum("rank").alias("rank"))

    ranks = start
    try:
        for _ in range(0, max_iter, stored_every):
            latest = ranks
            for _ in range(stored_every):
                latest = step(latest)
            latest = stored(latest, "ranks")
            moved, total = (
                latest.join(ranks.withColumnRenamed("rank", "before"), "host")
                .select(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank")), F.sum("rank"))
                .first()
            )
            ranks = latest
            if moved is None or moved < tol:  # None: a graph without edges
                return ranks.select("host", (F.col("rank") / F.lit(total)).alias("rank"))
    finally:
        weighted.unpersist()
    raise RuntimeError(f"ranks still move by more than {tol} after {max_iter} rounds")


def connected_components(graph: DataFrame) -> DataFrame:
    """``host, component, size`` with links taken as undirected; ``component``
    is the smallest host name of the component (binary order).

    Min-label propagation with pointer jumping. Each round is one aggregate
    per host over its own label and its neighbours' labels, followed by a jump
    to the label's own label. The same aggregate keeps the previous label, so
    spotting a change is a scan of the stored round. Rounds stop when no label
    changes.
    """
    edges = _edges(graph)
    both = _kept_by(
        edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
        .union(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
        .distinct(),
        "b",
    )
    labels = stored(
        both.groupBy(F.col("a").alias("host")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels"
    )
    changed = True
    while changed:
        neighbour = labels.select(F.col("host").alias("b"), F.col("label").alias("cand"))
        offers = both.join(neighbour, "b").select(
            F.col("a").alias("host"), "cand", F.lit(None).cast("string").alias("old")
        )
        own = labels.select("host", F.col("label").alias("cand"), F.col("label").alias("old"))
        spread = stored(
            offers.unionByName(own).groupBy("host").agg(F.min("cand").alias("label"), F.max("old").alias("old")),
            "spread_labels",
        )
        hop = spread.select(F.col("host").alias("_h"), F.col("label").alias("_l"))
        jumped = stored(
            spread.join(hop, spread["label"] == hop["_h"], "left").select(
                "host", F.least(F.col("label"), F.col("_l")).alias("label"), "old"
            ),
            "labels",
        )
        changed = not jumped.where(F.col("label") != F.col("old")).isEmpty()
        labels = jumped.select("host", "label")
    both.unpersist()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("host", F.col("label").alias("component"), "size")


def reachable_hosts(graph: DataFrame, seed: str, max_hops: int | None = None) -> DataFrame:
    """``host, hops``: hosts reachable from ``seed`` along directed edges, with
    the length of the shortest path; the seed itself has 0. Breadth-first,
    one join per hop (adaptive execution broadcasts a small frontier at run
    time); unreachable hosts and an unknown seed give no rows."""
    spark = graph.sparkSession
    edges = _kept_by(_edges(graph).select("src", "dst").distinct(), "src")
    present = edges.where((F.col("src") == seed) | (F.col("dst") == seed)).limit(1).count()
    start = spark.createDataFrame([(seed, 0)], "host string, hops bigint")
    if present == 0:
        return start.limit(0)
    # Each hop's new hosts are stored once; the visited set is the union
    # of those stored frontiers, so its lineage stays one level deep.
    levels = [start]
    frontier = start
    hops = 0
    while max_hops is None or hops < max_hops:
        hops += 1
        visited = levels[0]
        for level in levels[1:]:
            visited = visited.unionByName(level)
        nxt = (
            frontier.select("host")
            .join(edges, F.col("host") == edges["src"])
            .select(F.col("dst").alias("host"))
            .distinct()
            .join(visited.select("host"), "host", "left_anti")
            .select("host", F.lit(hops).cast("bigint").alias("hops"))
        )
        nxt = stored(nxt, "frontier")
        if nxt.limit(1).count() == 0:
            break
        levels.append(nxt)
        frontier = nxt
    edges.unpersist()
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def host_degrees(graph: DataFrame) -> DataFrame:
    """Per host of the ``src <> dst`` graph: ``host, out_hosts, in_hosts,
    out_links, in_links`` (distinct neighbours and link counts each way).

    Out and in figures come from two aggregates on the already aggregated
    edge table and meet in one full outer join on host.
    """
    edges = _edges(graph)
    outgoing = edges.groupBy(F.col("src").alias("host")).agg(
        F.count(F.lit(1)).alias("out_hosts"), F.sum("links").alias("out_links")
    )
    incoming = edges.groupBy(F.col("dst").alias("host")).agg(
        F.count(F.lit(1)).alias("in_hosts"), F.sum("links").alias("in_links")
    )
    joined = outgoing.join(incoming, "host", "full")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "host",
        F.coalesce("out_hosts", zero).alias("out_hosts"),
        F.coalesce("in_hosts", zero).alias("in_hosts"),
        F.coalesce("out_links", zero).cast("bigint").alias("out_links"),
        F.coalesce("in_links", zero).cast("bigint").alias("in_links"),
    )
