import random
import re

from linkloom.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    """n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words of one text."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_a_brute_force_count(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "a a a a", "x\n\nx\n x\n", "é è 😀 #1 & <b>\r\nz", "a b c d " * 300]
    for _ in range(150):
        texts.append("".join(rng.choice(["a", "b", "c", "dd", "#"]) + rng.choice([" ", " ", "\n", "\t ", ""]) for _ in range(rng.randint(1, 90))))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    fields = "n_words n_repeat_words word_chars n_symbols n_lines n_dup_lines base_failed".split()
    got = {r["doc_id"]: [r[f] for f in fields] for r in quality.measure(df, column="m").select("doc_id", "m.*").collect()}
    for i, text in enumerate(texts):
        words, chars, symbols, lines, same, repeated = brute_force(text)
        assert got[i] == [words, repeated, chars, symbols, lines, same, words < 50 or 100 * repeated > 50 * words], text


def prose(rng, letters, n=120):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(*letters))) for _ in range(n))


def test_each_group_has_its_own_limits(spark):
    rng = random.Random(5)
    docs = [(i, "en", "short", prose(rng, (2, 5)), None) for i in range(60)] + [(100 + i, "en", "long", prose(rng, (11, 15)), None) for i in range(60)]
    docs += [(200, "en", "short", prose(rng, (11, 15)), None), (300, "en", "long", prose(rng, (2, 5)), None), (400, "en", "short", prose(rng, (2, 5)) + " #" * 60, None)]
    docs += [(500 + i, None, None, prose(rng, (2, 5)), None) for i in range(60)] + [(600, None, None, prose(rng, (11, 15)), None)]
    docs += [(700, "en", "short", "too few words", None), (701, "en", "short", "again and again " * 50, None), (702, None, "short", None, None)]
    docs += [(800 + i, "xx", "rare", prose(rng, (2, 14)), None) for i in range(3)]
    df = spark.createDataFrame(docs, "doc_id bigint, lang string, source string, text string, kept string")
    got = quality.judge(quality.measure(df), min_texts=40)
    assert {r["doc_id"] for r in got.where("not kept").collect()} == {200, 300, 400, 600, 700, 701, 702}
    assert got.count() == len(docs)
    assert quality.judge(quality.measure(df.limit(0))).count() == 0


def test_copies_of_one_text_do_not_move_the_limits(spark):
    rng = random.Random(6)
    copied = prose(rng, (7, 7))
    docs = [(i, "en", "a", prose(rng, (4, 7))) for i in range(120)] + [(1000 + i, "en", "a", copied) for i in range(900)]
    df = spark.createDataFrame(docs, "doc_id bigint, lang string, source string, text string")
    assert {r["doc_id"] for r in quality.judge(quality.measure(df)).where("kept").collect()} == set(range(120))


def test_small_sources_take_the_limits_of_their_language(spark):
    rng = random.Random(7)
    docs = [(i, "en", f"s{i % 40}", prose(rng, (3, 6))) for i in range(200)] + [(999, "en", "s0", prose(rng, (12, 15)))]
    df = spark.createDataFrame(docs, "doc_id bigint, lang string, source string, text string")
    assert [r["doc_id"] for r in quality.judge(quality.measure(df)).where("not kept").collect()] == [999]
