"""A toxicity model on texts and labels made up for these tests."""

import random

import pytest

from linkloom.llm import toxicity

CALM = "table river window garden letter morning bread music station paper quiet mountain".split()
RUDE = "blorfa zunkel grimpo".split()


def made_up(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        toxic = int(rng.random() < 0.25)
        words = [rng.choice(CALM) for _ in range(40)]
        for _ in range(4 * toxic):
            words.insert(rng.randrange(40), rng.choice(RUDE))
        rows.append((i, " ".join(words), toxic))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = spark.createDataFrame(made_up(1500, 1), "doc_id bigint, text string, label int")
    return toxicity.fit(rows.select("doc_id", "text"), rows.select("doc_id", "label"))


def test_learns_words_and_scores_unseen_texts(spark, model):
    assert set(RUDE) <= set(model.lexicon)
    unseen = spark.createDataFrame(made_up(300, 2), "doc_id bigint, text string, toxic int")
    got = model.score(unseen).collect()
    assert len(got) == 300 and all(0 <= r["score"] <= 1 for r in got)
    assert sum((r["score"] >= 0.5) == bool(r["toxic"]) for r in got) >= 290


def test_odd_texts_and_clashing_columns(spark, model):
    texts = [None, "", "  ", "!!!", "x" * 100_000, "grimpo " * 20_000, "same", "same"]
    docs = spark.createDataFrame([(t, 1.0, "p", 2) for t in texts], "text string, features double, prediction string, raw int")
    got = model.score(docs, score_col="s")
    assert got.columns == [*docs.columns, "s"]
    scores = {r["text"]: r["s"] for r in got.collect()}
    assert len(scores) == 7 and scores["grimpo " * 20_000] > 0.5 > scores[""] == scores[None]
    assert model.score(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("labels", "share"), [([], 0.0), ([(1, 0), (2, 0)], 0.0), ([(1, 1), (1, None), (None, 1), (3, 7)], 1.0)])
def test_labels_of_one_class_give_their_share(spark, labels, share):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (None, "c")], "doc_id bigint, text string")
    fitted = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id bigint, label int"))
    assert [r["score"] for r in fitted.score(docs).collect()] == [share] * 3
