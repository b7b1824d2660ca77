"""Periodic runs in texts: stretches in which a phrase repeats three times or more.

Words become numbers and the texts of a batch one long sequence, cut by numbers
that occur once. Periods of up to eight words are found directly, by comparing
the sequence with itself some words on. For longer ones, each scale doubles the
last. A scale marks synchronising positions: those whose words hash lowest
among their neighbours, so that equal surroundings have equal marks. Marks with
equal surroundings at a distance of the scale propose that distance as a
period. Stretches with a far smaller period, found at earlier scales, get no
marks, as they would propose every distance. Proposals are then extended, word
by word, to the whole run. Time is about n log n and memory grows with n.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: A run repeats its phrase this often and has this many words, at least.
MIN_REPEATS = 3
MIN_WORDS = 24
#: Periods up to this are found by direct comparison. It is twice the first scale.
DIRECT_PERIODS = 8
#: Texts are searched together up to this many bytes; a longer one is searched alone.
GROUP_BYTES = 4 << 20
_CELLS = 1 << 20
_NONE = np.uint64(2**64 - 1)


def _mixed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes of 64-bit numbers (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _doubled(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all stretches of twice ``length``, from those of ``length``."""
    return _mixed(hashes[:-length] * np.uint64(0x9E3779B97F4A7C15) + hashes[length:])


def _direct_runs(symbols: np.ndarray, period: int) -> np.ndarray:
    """Rows ``start, length, period`` of the stretches that equal themselves ``period`` words on."""
    same = np.flatnonzero(symbols[:-period] == symbols[period:])
    if not len(same):
        return np.empty((0, 3), dtype=np.int64)
    breaks = np.flatnonzero(np.diff(same) > 1)
    first, last = same[np.r_[0, breaks + 1]], same[np.r_[breaks, len(same) - 1]]
    return np.stack([first, last - first + 1 + period, np.full(len(first), period)], axis=1)


def _marks(hashes: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """The synchronising positions of a scale; ``hashes`` are those of its stretches."""
    inside = np.zeros(len(hashes) + 1, dtype=np.int64)
    periodic = runs[(runs[:, 2] * 3 <= scale) & (runs[:, 1] >= scale)]
    np.add.at(inside, periodic[:, 0], 1)
    np.add.at(inside, periodic[:, 0] + periodic[:, 1] - scale + 1, -1)
    ranks = np.where(np.cumsum(inside[:-1]) > 0, _NONE, hashes)
    lowest, width = ranks, 1
    while width < scale:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    lowest = np.minimum(lowest[:-1], ranks[scale:])
    return np.flatnonzero((lowest != _NONE) & ((lowest == ranks[:-scale]) | (lowest == ranks[scale:])))


def _proposals(marks: np.ndarray, surroundings: np.ndarray, scale: int) -> np.ndarray:
    """Rows ``period, position`` of marks that recur with equal surroundings, by period and position.

    Equal surroundings recur at most twelve times within four scales, as marks
    avoid small periods, so the loop is short.
    """
    order = np.argsort(surroundings, kind="stable")
    marks, surroundings = marks[order], surroundings[order]
    found = [np.empty((0, 2), dtype=np.int64)]
    for step in range(1, len(marks)):
        gap = marks[step:] - marks[:-step]
        near = (surroundings[step:] == surroundings[:-step]) & (gap <= 4 * scale)
        if not near.any():
            break
        near &= gap > 2 * scale
        found.append(np.stack([gap[near], marks[:-step][near]], axis=1))
    pairs = np.concatenate(found)
    return pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]


def _equal_words(symbols: np.ndarray, at: np.ndarray, periods: np.ndarray, direction: int, block: int) -> np.ndarray:
    """How many words from ``at`` on, in one direction, equal the word a period later."""
    total = np.zeros(len(at), dtype=np.int64)
    for low in range(0, len(at), max(1, _CELLS // block)):
        live = np.arange(low, min(len(at), low + max(1, _CELLS // block)))
        while len(live):
            place = (at[live] + direction * total[live])[:, None] + direction * np.arange(block)
            other = place + periods[live][:, None]
            differ = symbols[np.clip(place, 0, len(symbols) - 1)] != symbols[np.clip(other, 0, len(symbols) - 1)]
            ends = differ.any(axis=1)
            total[live] += np.where(ends, differ.argmax(axis=1), block)
            live = live[~ends]
    return total


def _scale_runs(symbols: np.ndarray, surroundings: np.ndarray, marks: np.ndarray, scale: int) -> np.ndarray:
    """Rows ``start, length, period`` of the runs with periods over two and up to four scales."""
    pairs = _proposals(marks, surroundings[marks], scale)
    if not len(pairs):
        return np.empty((0, 3), dtype=np.int64)
    period, at = pairs[:, 0], pairs[:, 1]
    # Proposals of one run follow each other closely, and what lies between them has the period too.
    between = np.maximum(at[1:] - 2 * scale, 0)
    linked = (period[1:] == period[:-1]) & (at[1:] - at[:-1] <= 4 * scale) & (
        (at[1:] - at[:-1] <= 2 * scale) | (surroundings[between] == surroundings[np.minimum(between + period[1:], len(surroundings) - 1)])
    )
    cuts = np.flatnonzero(~linked)
    first, last = np.r_[0, cuts + 1], np.r_[cuts, len(at) - 1]
    start, end, period = at[first], at[last] + 2 * scale, period[first]
    start = start - _equal_words(symbols, start - 1, period, -1, 2 * scale)
    end = end + _equal_words(symbols, end, period, 1, 2 * scale)
    return np.stack([start, end - start + period, period], axis=1)


def find_runs(symbols: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Rows ``start, length, period`` of every run in a sequence of numbers, by start and period.

    The first and the last number must occur once; any others that occur once
    separate texts. ``longest`` is the length of the longest text.
    """
    runs = np.concatenate([_direct_runs(symbols, p) for p in range(1, min(DIRECT_PERIODS, len(symbols) - 1) + 1)] or [np.empty((0, 3), dtype=np.int64)])
    runs = runs[runs[:, 1] >= MIN_REPEATS * runs[:, 2]]
    longest = len(symbols) if longest is None else longest
    scale, hashes = 1, _mixed(symbols.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    while MIN_REPEATS * (2 * scale + 1) <= longest:
        surroundings = _doubled(hashes, scale)
        if 2 * scale >= DIRECT_PERIODS:
            found = _scale_runs(symbols, surroundings, _marks(hashes, scale, runs), scale)
            runs = np.concatenate([runs, found[found[:, 1] >= MIN_REPEATS * found[:, 2]]])
        scale, hashes = 2 * scale, surroundings
    # A run also has every multiple of its period; the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    fresh = np.ones(len(runs), dtype=bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[fresh & (runs[:, 1] >= MIN_WORDS)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[bytes]) -> list[tuple[list, bytes]]:
    """Per text its runs and the text without repetitions."""
    split = [t.split() for t in texts]
    numbers = pd.factorize(np.array([w for words in split for w in words], dtype=object))[0] if any(split) else np.empty(0, dtype=np.int64)
    sizes = np.array([len(words) for words in split], dtype=np.int64)
    starts = np.cumsum(sizes + 1) - sizes  # one separator before each text and one behind the last
    symbols = -1 - np.arange(int(sizes.sum()) + len(texts) + 1, dtype=np.int64)
    taken = np.ones(len(symbols), dtype=bool)
    taken[np.r_[starts - 1, len(symbols) - 1]] = False
    symbols[taken] = numbers
    runs = find_runs(symbols, int(sizes.max(initial=0)))
    dropped = np.zeros(len(symbols) + 1, dtype=np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(dropped) == 0
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    runs[:, 0] -= starts[owner]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    out = []
    for i, words in enumerate(split):
        own = runs[bounds[i] : bounds[i + 1]]
        if len(own):
            words = [words[j] for j in np.flatnonzero(kept[starts[i] : starts[i] + sizes[i]])]
        out.append((own.tolist(), b" ".join(words)))
    return out


_RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


@F.pandas_udf(StructType([StructField("runs", ArrayType(_RUN)), StructField("collapsed", StringType())]))
def _runs_udf(texts: pd.Series) -> pd.DataFrame:
    found, group, size = [], [], 0
    for text in texts:
        data = (text or "").encode()
        if group and size + len(data) > GROUP_BYTES:
            found += _search(group)
            group, size = [], 0
        group.append(data)
        size += len(data)
    found += _search(group) if group else []
    rows = [[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs, _ in found]
    return pd.DataFrame({"runs": pd.Series(rows, dtype=object), "collapsed": pd.Series([c.decode() for _, c in found], dtype=object)})


def periodic_runs(text: Column) -> Column:
    """A struct of ``runs`` and ``collapsed`` for each text.

    Words are what white space of ASCII separates, numbered from 0. A run is a
    stretch of words with a smallest ``period``, at least three periods and 24
    words long, that cannot be extended with the same period; ``runs`` holds
    ``start, length, period`` of each, by start and period. ``collapsed`` holds
    the words outside runs and the first period of each run, unless another run
    drops those words, joined by single spaces. Null and empty texts have no
    runs and an empty ``collapsed``.
    """
    return _runs_udf(text)


def run_report(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its number of runs, the run with the most repetitions, and digests of all runs and of the collapsed text.

    Among equally repeated runs the first one counts, then the one with the
    smallest period; rows without a run have nulls there. Rows that share an id
    stay apart.
    """
    found = docs.select(F.col(f"`{id_col}`"), periodic_runs(F.col(f"`{text}`")).alias("found"))
    runs = F.col("found.runs")
    # Equal fractions give equal doubles, and different ones differ in their doubles at these sizes.
    best = F.array_min(F.transform(runs, lambda r: F.struct((-r["length"] / r["period"]).alias("repeats"), r["start"], r["period"], r["length"])))
    lines = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    report = found.select(
        f"`{id_col}`", F.size(runs).cast("bigint").alias("n_runs"), best.alias("best"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
    )
    return report.select(
        f"`{id_col}`", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
