"""Byte-level BPE encoding and decoding with a bitmap queue of merge ranks.

The pieces of a batch of texts lie end to end in one linked list of symbols, at
first their bytes. Every neighbouring pair of one piece that has a merge rank
waits in the bucket of that rank, and a two-level bitmap of the non-empty
buckets yields the lowest waiting rank by find-first-set. All pairs of that
bucket are merged together; entries whose pair has changed since they were
queued are stale and skipped. Work grows with the number of bytes, however long
a single piece is.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.pretokens import PairTable, PieceCodes, every_second, text_batches

#: Distinct pieces that a task remembers between batches of texts.
CACHE_SIZE = 200_000
#: Characters of text that are encoded together.
BATCH_CHARS = 4_000_000
#: Symbols that are queued together at the start.
SYMBOL_BLOCK = 500_000


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 bytes and rank; a vocabulary is at most a few MB."""
    if "://" in path:
        lines = [row[0] for row in spark.read.text(path).collect()]
    else:
        with open(path, encoding="ascii") as file:
            lines = file.readlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(str.strip, lines))}


class RankQueue:
    """Positions waiting by merge rank; ``pop`` returns the lowest rank with its positions."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.leaves: dict[int, int] = {}
        self.top = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(np.r_[True, ranks[1:] != ranks[:-1]]).tolist() if len(ranks) else []
        for rank, start, end in zip(ranks[cuts].tolist(), cuts, [*cuts[1:], len(ranks)]):
            bucket = self.buckets.get(rank)
            if bucket is not None:
                bucket.append(positions[start:end])
                continue
            self.buckets[rank] = [positions[start:end]]
            leaf = rank >> 8
            self.leaves[leaf] = self.leaves.get(leaf, 0) | 1 << (rank & 255)
            self.top |= 1 << leaf

    def pop(self) -> tuple[int, np.ndarray]:
        leaf = (self.top & -self.top).bit_length() - 1
        bits = self.leaves[leaf]
        rank = leaf << 8 | (bits & -bits).bit_length() - 1
        self.leaves[leaf] = bits & (bits - 1)
        if not self.leaves[leaf]:
            self.top &= self.top - 1
        return rank, np.concatenate(self.buckets.pop(rank))


class Encoder:
    """Encodes pieces of text by a vocabulary of token bytes to rank; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        splits = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        ]
        left, right, made = np.array(splits, dtype=np.int64).reshape(-1, 3).T
        self.pair_rank = PairTable(left, right, made, max(ranks.values()) + 1, -1)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, packed as little-endian unsigned 32-bit integers."""
        whole = [self.ranks.get(piece, -1) for piece in pieces]
        out = [rank.to_bytes(4, "little") if rank >= 0 else b"" for rank in whole]
        open_ = [i for i, rank in enumerate(whole) if rank < 0 and pieces[i]]
        for i, ids in zip(open_, self._merge([pieces[i] for i in open_])):
            out[i] = ids
        return out

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        if not pieces:
            return []
        symbol = self.bytes[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        n = len(symbol)
        owner = np.repeat(np.arange(len(pieces), dtype=np.int32), np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces)))
        owner = np.append(owner, np.int32([-1, -1]))  # so that the ends of the list belong to no piece
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        symbol = np.append(symbol, np.int32(0))
        alive = np.ones(n, dtype=bool)
        # The rank at which the pair starting at a position now waits; an entry with another rank is stale.
        due = np.full(n + 1, -1, dtype=np.int32)
        queue = RankQueue()

        def wait(at: np.ndarray) -> None:
            then = after[at]
            ranks = np.where(owner[at] == owner[then], self.pair_rank(symbol[at], symbol[then]), -1)
            due[at] = ranks
            queue.push(ranks[ranks >= 0], at[ranks >= 0])

        for start in range(0, n, SYMBOL_BLOCK):
            wait(np.arange(start, min(n, start + SYMBOL_BLOCK), dtype=np.int32))
        while queue.top:
            rank, at = queue.pop()
            at = np.sort(at[due[at] == rank])
            if len(at) > 1:
                at = at[np.r_[True, at[1:] != at[:-1]]]
                at = every_second(at, np.r_[False, after[at[:-1]] == at[1:]])
                at = self._in_turn(at, rank, owner, symbol, after, before, queue)
            if not len(at):
                continue
            middle = after[at]
            end = after[middle]
            after[at], before[end] = end, at
            symbol[at] = rank
            alive[middle] = False
            due[middle] = -1
            earlier = before[at]
            wait(np.unique(np.r_[at, earlier[owner[earlier] == owner[at]]]))
        ids = symbol[:n][alive].astype("<u4")
        ends = np.cumsum(np.bincount(owner[:n][alive], minlength=len(pieces))) * 4
        packed = ids.tobytes()
        return [packed[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _in_turn(self, at, rank, owner, symbol, after, before, queue) -> np.ndarray:
        """Hold back all but the first pair of a piece where merging one may let a lower rank in before the next."""
        again = owner[at[1:]] == owner[at[:-1]]
        if not again.any():
            return at
        shared = np.flatnonzero(np.r_[again, False] | np.r_[False, again])
        pair = at[shared]
        made = np.full(len(pair), rank)
        earlier, later = before[pair], after[after[pair]]
        lower = np.zeros(len(pair), dtype=bool)
        for left, right, inside in (
            (symbol[earlier], made, owner[earlier] == owner[pair]), (made, symbol[later], owner[later] == owner[pair]), (made, made, True),
        ):
            new = self.pair_rank(left, right)
            lower |= (new >= 0) & (new < rank) & inside
        if not lower.any():
            return at
        held = np.isin(owner[at], owner[pair[lower]]) & np.r_[False, again]
        queue.push(np.full(int(held.sum()), rank), at[held])
        return at[~held]


def encoder(ranks: dict[bytes, int]) -> Callable[[list[str]], Iterator[bytes]]:
    """A function from texts to the packed ids of each."""
    encode_pieces, codes, packed = Encoder(ranks).encode, PieceCodes(), []

    def run(texts: list[str]) -> Iterator[bytes]:
        nonlocal codes, packed
        if len(codes) > CACHE_SIZE:
            codes, packed = PieceCodes(), []
        coded = list(map(codes.of, texts))
        packed += encode_pieces(codes.new())
        for text in coded:
            yield b"".join(map(packed.__getitem__, text.tolist()))

    return lambda texts: (ids for batch in text_batches(texts, BATCH_CHARS) for ids in run(batch))


def decoder(ranks: dict[bytes, int]) -> Callable[[list[bytes]], Iterator[bytes]]:
    """A function from packed ids of texts to the bytes each stands for."""
    tokens = {rank: token for token, rank in ranks.items()}
    return lambda packed: (b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in packed)


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of each text, packed as little-endian unsigned 32-bit integers; null texts count as empty."""

    @F.pandas_udf("binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode_texts = encoder(ranks)
        for texts in batches:
            yield pd.Series(list(encode_texts(texts)), dtype=object)

    # Not deterministic for Spark, so that it keeps the empty rows between large texts (see padded_for_python).
    return run.asNondeterministic()(F.coalesce(text, F.lit("")))


def decode(packed: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that packed token ids stand for; null ids count as none."""

    @F.pandas_udf("binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decode_ids = decoder(ranks)
        for ids in batches:
            yield pd.Series(list(decode_ids(ids)), dtype=object)

    return run(F.coalesce(packed, F.lit(b"")))


def round_trip(text: Column, ranks: dict[bytes, int]) -> Column:
    """``ids`` and the ``bytes`` decoded from them, as ``encode`` and ``decode`` give them, with one Python process per task."""

    @F.pandas_udf("ids binary, bytes binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode_texts, decode_ids = encoder(ranks), decoder(ranks)
        for texts in batches:
            ids = list(encode_texts(texts))
            yield pd.DataFrame({"ids": ids, "bytes": list(decode_ids(ids))}, dtype=object)

    return run(F.coalesce(text, F.lit("")))
