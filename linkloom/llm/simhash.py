"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint has 64 bits; bit ``b`` is set when more than half of the
document's word shingles have it set in their XXH64 value. Two fingerprints
link when they differ in at most ``max_distance`` bits, and documents reachable
over links form one component.

The self-join walks a binary trie over the fingerprints with itself: pairs of
nodes descend together, each step down different branches costs one bit, and a
pair is pruned once it has spent the distance budget. Any two fingerprints
within the budget agree on at least one of ``max_distance + 1`` bands of bits,
so Spark deals them out by the value of each band and every task walks the
tries of its own bands. What leaves a task is at most one link per fingerprint
and band, to the smallest fingerprint of its local component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.config import stored

SEED = 42
BITS = 64
#: Fingerprints of one band value that are joined in one piece; more are split into pieces of this size.
PIECE_SIZE = 200_000
#: Node pairs held at once while walking a trie.
FRONTIER = 1_000_000


def fingerprint(text: str | None, width: int) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 for texts without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, width: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (signed 64-bit) of every row; a null text counts as empty."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col)).alias("fingerprint"))


def _root(parent: np.ndarray, i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def trie_components(codes: np.ndarray, groups: np.ndarray, skip: int, budget: int) -> np.ndarray:
    """Join each group of codes with itself; return for each code the index of the first one it is linked to.

    ``codes`` (unsigned 64-bit) are sorted within ``groups``, which are
    contiguous, and the codes of a group agree on their first ``skip`` bits.
    A trie node is a range of sorted codes with a common prefix. Codes that
    are linked, directly or over others of their group, get the same index.
    """
    n = len(codes)
    parent = np.arange(n)
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if n else np.empty(0, dtype=np.int64)
    ends = np.r_[starts[1:], n]
    wide = ends - starts > 1
    zero = np.zeros(int(wide.sum()), dtype=np.int64)
    stack = [(skip, starts[wide], ends[wide], starts[wide], ends[wide], zero)]
    below: dict[int, np.ndarray] = {}
    while stack:
        depth, a, a_end, b, b_end, spent = stack.pop()
        single = (a_end - a == 1) & (b_end - b == 1)
        if depth == BITS:
            single[:] = True
        if single.any():
            i, j = a[single], b[single]
            near = (i != j) & (np.bitwise_count(codes[i] ^ codes[j]) <= budget)
            for x, y in zip(i[near].tolist(), j[near].tolist()):
                x, y = _root(parent, x), _root(parent, y)
                if x != y:
                    parent[max(x, y)] = min(x, y)
            keep = ~single
            a, a_end, b, b_end, spent = a[keep], a_end[keep], b[keep], b_end[keep], spent[keep]
        if not len(a):
            continue
        if len(a) > FRONTIER:
            half = len(a) // 2
            stack += [(depth, a[:half], a_end[:half], b[:half], b_end[:half], spent[:half]),
                      (depth, a[half:], a_end[half:], b[half:], b_end[half:], spent[half:])]
            continue
        if depth not in below:
            bit = (codes >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            below[depth] = np.r_[0, np.cumsum(bit.astype(np.int64))]
        ones = below[depth]
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        other = a != b
        children = [
            (a, a_mid, b, b_mid, spent),
            (a_mid, a_end, b_mid, b_end, spent),
            (a, a_mid, b_mid, b_end, spent + 1),
            (a_mid[other], a_end[other], b[other], b_mid[other], spent[other] + 1),
        ]
        a, a_end, b, b_end, spent = (np.concatenate(x) for x in zip(*children))
        same_leaf = (a == b) & (a_end - a == 1)
        live = (a < a_end) & (b < b_end) & (spent <= budget) & ~same_leaf
        stack.append((depth + 1, a[live], a_end[live], b[live], b_end[live], spent[live]))
    return np.array([_root(parent, i) for i in range(n)], dtype=np.int64)


def near_links(codes: DataFrame, max_distance: int = 3, piece_size: int = PIECE_SIZE) -> DataFrame:
    """Links ``src, dst`` (``dst < src``) that connect distinct ``fingerprint`` values within ``max_distance`` bits.

    Not every pair is listed: two fingerprints are connected over the returned
    links exactly when they are connected over all close pairs.
    """
    bands = max_distance + 1
    width = BITS // bands
    rotated = lambda k: F.shiftleft("fingerprint", k * width).bitwiseOR(F.shiftrightunsigned("fingerprint", BITS - k * width)) if k else F.col("fingerprint")
    dealt = codes.select(
        F.posexplode(F.array(*[rotated(k) for k in range(bands)])).alias("band", "code")
    ).withColumn("key", F.shiftrightunsigned("code", BITS - width))
    # At most bands * 2**width counts, of which only keys over piece_size are kept.
    pieces = F.ceil(F.col("count") / piece_size)
    crowded = dealt.groupBy("band", "key").count().where(F.col("count") > piece_size).select("band", "key", pieces.cast("int").alias("pieces"))
    own = F.pmod(F.xxhash64("code"), F.col("pieces")).cast("int")
    # A code of a crowded key meets the codes of every other piece, and those of its own along with them.
    units = F.when(F.col("pieces").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(
            F.filter(F.sequence(F.lit(0), F.col("pieces") - 1), lambda p: p != own),
            lambda p: F.least(p, own) * F.col("pieces") + F.greatest(p, own),
        )
    )
    dealt = (
        dealt.join(crowded, ["band", "key"], "left")
        .select("band", "key", "code", F.explode(units).alias("unit"))
        .repartition("band", "key", "unit")
    )

    def join_bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        rows = pd.concat(rows, ignore_index=True)
        code = rows["code"].to_numpy().view(np.uint64)
        order = np.lexsort((code, rows["unit"], rows["key"], rows["band"]))
        code = code[order]
        band, unit, key = (rows[c].to_numpy()[order] for c in ("band", "unit", "key"))
        change = (band[1:] != band[:-1]) | (unit[1:] != unit[:-1]) | (key[1:] != key[:-1])
        first = trie_components(code, np.r_[0, np.cumsum(change)], width, max_distance)
        turn = (band.astype(np.uint64) * np.uint64(width))
        back = np.where(turn > 0, (code >> turn) | (code << ((np.uint64(BITS) - turn) % np.uint64(BITS))), code).view(np.int64)
        linked = first != np.arange(len(first))
        src, dst = back[linked], back[first[linked]]
        yield pd.DataFrame({"src": np.maximum(src, dst), "dst": np.minimum(src, dst)})

    return dealt.select("band", "key", "unit", "code").mapInPandas(join_bands, "src bigint, dst bigint").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node reachable from every node of ``links`` (``src, dst``).

    Alternates two contractions until nothing changes: each node's larger
    neighbours, then its smaller ones, are hung below its smallest neighbour.
    Links never outnumber the input's, and long chains halve in each pass.
    """
    state = F.struct(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")))
    edges = stored(links.select("src", "dst").where("src <> dst"), "links")
    before, now = None, edges.agg(state).first()
    while now != before:
        both = edges.union(edges.select("dst", "src"))
        lowest = both.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("low"))
        down = both.join(lowest, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
        lowest = down.groupBy("src").agg(F.min("dst").alias("low"))
        across = down.join(lowest, "src").where("dst <> low").select("dst", "low")
        edges = stored(across.union(lowest).distinct().toDF("src", "dst"), "links")
        before, now = now, edges.agg(state).first()
    return edges.toDF("node", "root")


def _with_roots(marked: DataFrame, max_distance: int) -> DataFrame:
    """``marked`` (``doc_id``, ``fingerprint`` and more) with the ``root`` fingerprint and the ``component_id`` of each row."""
    codes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")), "fingerprint_codes")
    roots = smallest_reachable(near_links(codes, max_distance))
    rooted = codes.join(roots, codes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "lowest", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    return marked.join(rooted.join(lowest, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, width: int = 3, max_distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest id reachable over fingerprints at most
    ``max_distance`` bits apart, the document's own included. Null, empty and
    blank texts share fingerprint 0. Rows with a null id get the smallest id
    of their component, or null if it has none; repeated rows stay repeated.
    """
    marked = stored(fingerprints(docs, width, id_col, text_col), "fingerprints")
    return _with_roots(marked, max_distance).select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, width: int = 3, max_distance: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near copies, that with the smallest ``doc_id``.

    Rows are told apart by id and text: different texts that share an id are
    judged each in its own group, and of rows equal in both one stays. Rows
    without an id stay.
    """
    known = docs.where("doc_id is not null")
    marked = known.select(F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("row"), "text")
    marked = stored(fingerprints(marked, width, "row"), "fingerprints").select("fingerprint", "doc_id.doc_id", F.col("doc_id.digest").alias("digest"))
    rows = stored(_with_roots(marked, max_distance).groupBy("root", "doc_id", "digest").count(), "near_copies")
    first = rows.groupBy(F.col("root").alias("of_root")).agg(F.min(F.struct("doc_id", "digest")).alias("first"))
    rows = rows.join(first, F.col("root") == F.col("of_root")).withColumn("stays", F.struct("doc_id", "digest") == F.col("first"))
    gone = stored(rows.where("not stays or count > 1").select("doc_id", "digest", "stays"), "rows_of_groups")
    repeated = gone.where("stays")
    same = lambda rows: (docs["doc_id"] == rows["doc_id"]) & (F.xxhash64(docs["text"]) == rows["digest"])
    return docs.join(gone, same(gone), "left_anti").unionByName(docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))
