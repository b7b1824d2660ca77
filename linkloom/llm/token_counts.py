"""Counts BPE tokens without building them one text at a time.

The pieces of many texts lie end to end in one numpy array of symbols. In each
round every piece finds its lowest-ranked neighbouring pair and merges all its
occurrences, all pieces at once, until no piece has a pair left to merge. The
symbols that survive in a piece are its tokens. A pair can only contain symbols
made by lower-ranked merges, so merging equal pairs together gives the same
result as merging them one by one from the left.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.pretokens import PairTable, PieceCodes, every_second, text_batches

#: Characters of text that are counted together.
BATCH_CHARS = 8_000_000
#: Distinct pieces that a task remembers between batches of texts.
CACHE_SIZE = 500_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the others follow from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class MergeRules:
    """Merge ranks of a tokenizer file, ready for lookups of whole arrays of pairs."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]) -> None:
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        left, right, self.made = (np.array([vocabulary[x] for x in own], dtype=np.int64) for own in (*zip(*pairs), map("".join, pairs)))
        self.never = len(pairs)
        self.ranks = PairTable(left, right, np.arange(len(pairs)), max(vocabulary.values()) + 1, self.never)
        self.bytes = np.array([vocabulary[c] for c in byte_symbols()], dtype=np.int32)


def count_symbols(pieces: list[bytes], rules: MergeRules) -> np.ndarray:
    """Number of tokens of each piece; pieces are not empty."""
    counts = np.zeros(len(pieces), dtype=np.int64)
    if not pieces:
        return counts
    lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
    symbols = rules.bytes[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
    owner = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)
    # The rank of the pair that starts at each symbol; a piece's last symbol starts none.
    rank = np.full(len(symbols), rules.never, dtype=np.int32)
    inner = np.flatnonzero(owner[:-1] == owner[1:])
    rank[inner] = rules.ranks(symbols[inner], symbols[inner + 1])
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        sizes = np.diff(np.r_[starts, len(owner)])
        lowest = np.minimum.reduceat(rank, starts)
        done = lowest == rules.never
        counts[owner[starts[done]]] = sizes[done]
        live = np.repeat(~done, sizes)
        symbols, owner, rank = symbols[live], owner[live], rank[live]
        hit = rank == np.repeat(lowest[~done], sizes[~done])
        at = np.flatnonzero(hit)
        if not len(at):
            continue
        at = every_second(at, np.r_[False, np.diff(at) == 1])
        symbols[at] = rules.made[rank[at]]
        stay = np.ones(len(symbols), dtype=bool)
        stay[at + 1] = False
        new = np.cumsum(stay)[at] - 1
        symbols, owner, rank = symbols[stay], owner[stay], rank[stay]
        changed = np.unique(np.r_[new, np.maximum(new - 1, 0)])
        last = np.minimum(changed + 1, len(symbols) - 1)
        paired = (last > changed) & (owner[changed] == owner[last])
        rank[changed] = rules.never
        rank[changed[paired]] = rules.ranks(symbols[changed[paired]], symbols[last[paired]])
    return counts


class TokenCounter:
    """Counts the tokens of texts by a tokenizer file; special strings in a text are one token each."""

    def __init__(self, tokenizer: str) -> None:
        spec = json.loads(tokenizer)
        self.rules = MergeRules(spec["model"]["vocab"], spec["model"]["merges"])
        special = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.codes, self.known = PieceCodes(), np.zeros(0, dtype=np.int64)

    def _codes(self, text: str) -> tuple[np.ndarray, int]:
        if self.special is None or not self.special.search(text):
            return self.codes.of(text), 0
        parts = self.special.split(text)
        return np.concatenate(list(map(self.codes.of, parts))), len(parts) - 1

    def count(self, texts: list[str]) -> list[int]:
        if len(self.codes) > CACHE_SIZE:
            self.codes, self.known = PieceCodes(), np.zeros(0, dtype=np.int64)
        coded = list(map(self._codes, texts))
        self.known = np.r_[self.known, count_symbols(self.codes.new(), self.rules)]
        return [int(self.known[codes].sum()) + special for codes, special in coded]


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The content of a tokenizer file, at most a few MB."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def count_tokens(text: Column, tokenizer: str) -> Column:
    """Number of tokens of each text by ``tokenizer``, the content of a byte-level BPE tokenizer file; 0 for null and empty texts."""

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(tokenizer)
        for texts in batches:
            yield pd.Series([n for part in text_batches(texts, BATCH_CHARS) for n in counter.count(part)], dtype="int64")

    return count(F.coalesce(text, F.lit("")))
