import hashlib
import random

import numpy as np
import pytest

from linkloom.llm import runs


def brute_force(words):
    """Every run, by trying each period and keeping the smallest one of equal stretches."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i - start + period
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words, found):
    dropped = {i for s, n, p in found for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_words(rng):
    """Words with nested repetitions of all sizes, from alphabets of two to fifty words."""
    letters = [f"w{i}" for i in range(rng.choice([2, 3, 50]))]
    words = [rng.choice(letters) for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(1, 5)):
        phrase = [rng.choice(letters) for _ in range(rng.choice([1, 2, 5, 9, 17, 40]))]
        if rng.random() < 0.4:
            phrase = phrase * rng.randint(2, 9) + [rng.choice(letters)]
        words += (phrase * rng.randint(2, 9))[: rng.randint(1, 400)] + [rng.choice(letters) for _ in range(rng.randint(0, 9))]
    return words


@pytest.mark.parametrize("seed", range(8))
def test_finds_exactly_the_runs_of_a_brute_force_search(seed):
    rng = random.Random(seed)
    texts = [made_up_words(rng) for _ in range(60)]
    got = runs._search([" ".join(t).encode() for t in texts])
    for words, (found, text) in zip(texts, got, strict=True):
        want = brute_force(words)
        assert [tuple(r) for r in found] == want
        assert text.decode() == collapsed(words, want)


def test_long_text_of_one_word_and_of_a_doubling_sequence():
    ones = np.concatenate([[-1], np.zeros(300_000, dtype=np.int64), [-2]])
    assert runs.find_runs(ones).tolist() == [[1, 300_000, 1]]
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 3000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    words = fibonacci[-1]
    got = runs.find_runs(np.array([-1, *words, -2]))
    assert [(s - 1, n, p) for s, n, p in got.tolist()] == brute_force(words)


def test_report_over_odd_rows(spark):
    # A no-break space is part of a word.
    phrase = "one two\u00a0three\nfour\t"
    docs = [
        (1, None, "x"), (2, "", "x"), (3, " \n", "x"), (4, phrase * 9, "x"), (4, phrase * 9, "x"), (4, "plain", "x"),
        (5, "a " * 30 + "b " * 30, "x"), (None, "ж " * 24, "x"),
    ]
    df = spark.createDataFrame(docs, "doc_id bigint, text string, found string")
    got = runs.run_report(df)
    rows = sorted((tuple(r) for r in got.collect()), key=str)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    none = (0, None, None, None, None, sha(""))
    phrases = (4, 1, 0, 27, 3, 9000, sha("0,27,3\n"), sha("one two\u00a0three four"))
    assert rows == sorted([
        *[(i, *none, sha("")) for i in (1, 2, 3)], phrases, phrases, (4, *none, sha("plain")),
        (5, 2, 0, 30, 1, 30000, sha("0,30,1\n30,30,1\n"), sha("a b")), (None, 1, 0, 24, 1, 24000, sha("0,24,1\n"), sha("ж")),
    ], key=str)
    assert got.columns == ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]
    assert runs.run_report(df.limit(0)).count() == 0
