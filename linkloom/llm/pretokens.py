"""Splits text into the pieces that a byte-level BPE tokenizer merges separately."""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count, islice

import numpy as np
import regex

#: Contractions, words, numbers and other symbols with an optional leading space, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _members(pattern: str) -> str:
    """The characters of the Basic Multilingual Plane that match ``pattern``, as the inside of a character class."""
    test, ranges, start = regex.compile(pattern).match, [], None
    for code in range(0x10001):
        inside = code < 0x10000 and test(chr(code))
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            ranges.append(f"\\u{start:04x}-\\u{code - 1:04x}")
            start = None
    return "".join(ranges)


def splitter() -> Callable[[str], list[str]]:
    """A function that splits a text as ``PATTERN`` does.

    The standard library's engine has no Unicode properties but is several
    times faster with the same classes written out, so it handles every text
    without characters beyond the Basic Multilingual Plane.
    """
    letter, number, space = _members(r"\p{L}"), _members(r"\p{N}"), _members(r"\s")
    plain = PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^{space}{letter}{number}]").replace(r"\p{L}", f"[{letter}]").replace(r"\p{N}", f"[{number}]")
    plain = plain.replace(r"(?!\S)", f"(?![^{space}])").replace(r"\s", f"[{space}]")
    fast, full = re.compile(plain).findall, regex.compile(PATTERN).findall
    beyond = re.compile(f"[\\U00010000-\\U{sys.maxunicode:08x}]").search
    return lambda text: full(text) if beyond(text) else fast(text)


def text_batches(texts: Iterable[str], chars: int) -> Iterator[list[str]]:
    """Consecutive lists of texts that each end once they hold ``chars`` characters."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= chars:
            yield batch
            batch, size = [], 0
    yield batch


class PieceCodes:
    """Numbers the distinct pieces of many texts, so each is tokenized once and texts shrink to small arrays."""

    def __init__(self) -> None:
        self.split = splitter()
        self.code: defaultdict[str, int] = defaultdict(count().__next__)
        self.taken = 0

    def __len__(self) -> int:
        return len(self.code)

    def of(self, text: str) -> np.ndarray:
        return np.fromiter(map(self.code.__getitem__, self.split(text)), dtype=np.int32)

    def new(self) -> list[bytes]:
        """The pieces numbered since the last call, in order of their numbers."""
        pieces = [p.encode() for p in islice(self.code, self.taken, None)]
        self.taken = len(self.code)
        return pieces


class PairTable:
    """Looks up whole arrays of symbol pairs in a fixed table of pair to value; pairs outside it get ``missing``."""

    def __init__(self, left: np.ndarray, right: np.ndarray, values: np.ndarray, symbols: int, missing: int) -> None:
        self.symbols, self.missing = symbols, missing
        keys = left.astype(np.int64) * symbols + right
        self.shift = np.uint64(64 - max(4, 2 + len(keys).bit_length()))
        slots = self._slot(keys)
        # One pair per slot; those that find theirs taken are kept sorted beside the table.
        _, first = np.unique(slots, return_index=True)
        self.keys = np.full(1 << (64 - int(self.shift)), -1, dtype=np.int64)
        self.values = np.full(len(self.keys), missing, dtype=np.int32)
        self.keys[slots[first]], self.values[slots[first]] = keys[first], values[first]
        rest = np.setdiff1d(np.arange(len(keys)), first)
        rest = rest[np.argsort(keys[rest])]
        self.rest_keys, self.rest_values = np.r_[keys[rest], np.iinfo(np.int64).max], np.r_[values[rest], missing]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(np.int64) * self.symbols + right
        slot = self._slot(wanted)
        found = self.values[slot]
        other = np.flatnonzero(self.keys[slot] != wanted)
        at = np.searchsorted(self.rest_keys, wanted[other])
        found[other] = np.where(self.rest_keys[at] == wanted[other], self.rest_values[at], self.missing)
        return found


def every_second(at: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Of sorted pair positions, those merged when pairs that share a symbol are merged from the left.

    ``following[k]`` tells that pair ``k`` starts where pair ``k - 1`` ends.
    """
    if not following.any():
        return at
    run = np.flatnonzero(~following)
    return at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
