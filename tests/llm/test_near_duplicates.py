"""SimHash fingerprints and components against a brute-force version."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from linkloom.llm import simhash


def slow_fingerprint(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + width]) for i in range(len(words) - width + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(codes, distance=3):
    """Smallest reachable index of each code."""
    root = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if (a ^ b).bit_count() <= distance and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def clustered_codes(rng, n):
    """Random codes and chains of neighbours that differ in up to four bits."""
    codes = []
    while len(codes) < n:
        code = rng.getrandbits(64)
        for _ in range(rng.randint(1, 6)):
            codes.append(code)
            for _ in range(rng.randint(0, 4)):
                code ^= 1 << rng.randrange(64)
    return codes[:n]


TEXTS = ["", " \t\n", "one", "One", "two words", "a b c", "A\x0bB\x0cC", "ÀÉ x y z", "a b c d e f g " * 40, None, "straße İ 漢字 😀 end"]


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in TEXTS:
        assert simhash.fingerprint(text, 3) % (1 << 64) == slow_fingerprint(text), text


def test_trie_join_finds_the_components_of_all_close_pairs(monkeypatch):
    rng = random.Random(5)
    monkeypatch.setattr(simhash, "FRONTIER", 50)
    codes = sorted(set(clustered_codes(rng, 300)))
    got = simhash.trie_components(np.array(codes, dtype=np.uint64), np.zeros(len(codes), dtype=int), 0, 3)
    assert got.tolist() == slow_components(codes)


def test_links_connect_what_brute_force_connects_also_for_crowded_keys(spark):
    rng = random.Random(7)
    codes = sorted({c - (1 << 64) if c >> 63 else c for c in clustered_codes(rng, 200) + [5, 6, 7, 0, 1 << 20, 1 << 21]})
    df = spark.createDataFrame([(c,) for c in codes], "fingerprint bigint")
    want = {c: codes[r] for c, r in zip(codes, slow_components([c % (1 << 64) for c in codes]))}
    for piece_size in (1, 2, 200_000):
        roots = simhash.smallest_reachable(simhash.near_links(df, 3, piece_size)).collect()
        got = {c: c for c in codes} | {r["node"]: r["root"] for r in roots}
        assert got == want, piece_size


def test_long_chain_ends_at_its_smallest_node(spark):
    links = spark.range(1, 60).select((F.col("id") * 7 % 61).alias("src"), ((F.col("id") + 1) * 7 % 61).alias("dst"))
    assert {r["root"] for r in simhash.smallest_reachable(links).collect()} == {1}


def test_documents_with_odd_rows(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(0, "", "x"), (None, "", "x"), (None, "lonely text of its own", "x"), (99, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    codes = [slow_fingerprint(t) for _, t, _ in rows]
    root = slow_components(codes)
    smallest = {r: min((i for (i, *_), o in zip(rows, root) if o == r and i is not None), default=None) for r in root}
    want = sorted((str(i), c, str(smallest[r])) for (i, *_), c, r in zip(rows, codes, root))
    assert sorted((str(r["doc_id"]), r["fingerprint"] % (1 << 64), str(r["component_id"])) for r in got) == want

    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(None) == 2 and 99 not in ids and {i for i in ids if i is not None} == {int(s) for _, _, s in want if s != "None"}


def test_survivors_are_rows_also_when_ids_repeat(spark):
    long = "one text of many words that stands in several rows of this table " * 3
    rows = [(1, long, 1), (2, long, 2), (2, "a different text under the same id", 3), (2, "a different text under the same id", 3), (3, None, 4), (3, "", 5), (1, "third text with number one", 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, digest int")
    kept = sorted((r["doc_id"], r["digest"]) for r in simhash.keep_one_per_group(docs).collect())
    assert kept[:3] == [(1, 1), (1, 6), (2, 3)] and kept[3] in [(3, 4), (3, 5)] and len(kept) == 4


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.keep_one_per_group(docs).count() == 0
