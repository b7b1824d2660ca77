"""Benchmark items and documents made up for these tests."""

import pytest
from pyspark.sql import functions as F

from linkloom.llm import decontaminate
from linkloom.llm.decontaminate import benchmark_leaks, without_leaks

ITEMS = [
    (1, "Every morning Tom buys 3 apples and 12 pears, and later Tom gives 3 apples to a friend. How much fruit is left?"),
    (2, "The old bridge over the river was built by people whose names nobody in the village remembers."),
    (3, "Too short"),
    (4, None),
    (None, "An item without an id is never looked for in any of the documents here."),
]
BRIDGE = ITEMS[1][1]


def asked(name, few, many, other=None, again=None):
    return f"Every morning {name} buys {few} apples and {many} pears, and later {other or name} gives {again or few} apples to a friend. How much fruit is left?"


DOCS = {
    10: (f"Before it. {ITEMS[0][1]} After it.", [(1, False)]),
    11: (f"Now: {asked('Anna', 7, '1,250')}", [(1, True)]),
    12: (asked("Anna", 7, 40, other="Peter", again=9), []),
    13: (f"{asked('Anna', 7, 40)} {asked('Peter', 2, 8)}", [(1, True)]),
    14: (BRIDGE.upper().replace(" ", "  ") + " " + ITEMS[0][1], [(1, False), (2, False)]),
    15: ("The old bridge over the river was closed.", []),
    16: (None, []),
    17: ("", []),
    18: (f"{'many other words before ' * 5000}{BRIDGE}", [(2, False)]),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([*ITEMS, ITEMS[1]], "item_id bigint, text string")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, 1, "w") for i, (text, _) in DOCS.items()]
    return spark.createDataFrame([*rows, rows[0], (None, BRIDGE, 2, "w")], "doc_id bigint, text string, item_id int, window string")


def test_finds_items_also_with_other_values(docs, benchmark):
    got = benchmark_leaks(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["changed"]) for r in got) == [(i, *hit) for i, (_, hits) in DOCS.items() for hit in hits]
    assert all(0.8 <= r["coverage"] <= 1 for r in got)


def test_leaking_documents_go_and_others_stay(docs, benchmark):
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["12", "15", "16", "17", "None"]


def test_short_items_and_names_at_the_start_of_sentences(spark):
    items = [(1, "What is 17 * 23?"), (2, "Tom has 9 apples. Tom gives 4 apples to Ann. How many apples are left?"), (3, "Yes"), (4, "4 8 15 16 23 42")]
    docs = [
        (1, "Somebody asked: what is 17 * 23? Nobody knew."), (2, "What is 17 * 24? And 17, is 23 a prime? What is it?"),
        (3, "Peter has 8 apples. Peter gives 5 apples to Eve. How many apples are left?"), (4, "Yes"), (5, "Numbers: 4 8 15 16 23 42."), (6, "4 8 15 16 23"),
        (7, items[1][1].upper()), (8, items[1][1].lower()),
    ]
    got = benchmark_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted((r["doc_id"], r["item_id"], r["changed"]) for r in got.collect()) == [(1, 1, False), (3, 2, True), (5, 4, False), (7, 2, False), (8, 2, False)]


def test_empty_tables(docs, benchmark):
    assert benchmark_leaks(docs.limit(0), benchmark).count() == 0
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_very_long_lists_do_not_end_the_job(spark):
    texts = [("1," * 1_000_000,), ("a-" * 1_000_000 + "b",), ("Ab-" * 1_000_000 + "9",), ("tel. " + "Xy'" * 300_000,)]
    df = spark.createDataFrame(texts, "text string")
    sizes = [r[0] for r in df.select(F.size(decontaminate.template_words(F.col("text")))).collect()]
    assert sizes[:2] == [1, 1] and all(sizes)
