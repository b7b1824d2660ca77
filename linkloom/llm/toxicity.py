"""Scores texts for toxicity with boosted trees over a few dense features.

The labelled documents are dealt into three parts. From the first a lexicon is
learned: words that toxic documents use significantly more often, with their
weight; it complements a short built-in list of insults and follows whatever
languages the labels cover. On the second part gradient-boosted trees learn
from the densities of such words, how often they stand near a second-person
pronoun, capitals, punctuation and disguised spellings. On the third part an
isotonic fit turns the trees' output into probabilities.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.config import stored

#: Labelled rows that a model is fitted on at most.
MAX_TRAINING_ROWS = 20_000
#: Words that a learned lexicon holds at most.
MAX_LEXICON = 5_000
#: Frequent insults, as a start for languages and label sets with few toxic documents.
INSULTS = frozenset(
    "idiot idiots moron morons stupid dumb loser losers scum trash pathetic worthless disgusting clown fool imbecile jerk freak creep vermin "
    "idiota estúpido imbécil basura idiote stupide crétin ordure dummkopf trottel abschaum".split()
)
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu toi te ton vous votre tú ti usted ustedes vosotros".split())
#: Words between an insult and a pronoun that still count as near.
NEAR = 3
WORD = re.compile(r"\w+(?:[*@$!]+\w+)*")
DISGUISED = re.compile(r"[^\W\d_]+(?:[*@$!]+|\d+)[^\W\d_]+")
MARKS = "!?*#%&$@"
FEATURES = ["weight_density", "weight_peak", "word_share", "insult_share", "near_person", "capitals", "exclamations", "marks", "disguised", "length"]


def features(text: str, lexicon: dict[str, float]) -> list[float]:
    """The dense features of one text, in the order of ``FEATURES``; all zero for texts without words."""
    words = WORD.findall(text)
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    lower = text.lower()
    plain = WORD.findall(lower)
    listed = [i for i, word in enumerate(plain) if word in lexicon or word in INSULTS]
    weights = [lexicon.get(plain[i], 0.0) for i in listed]
    near = sum(not SECOND_PERSON.isdisjoint(plain[max(0, i - NEAR):i + NEAR + 1]) for i in listed)
    return [
        sum(weights) / n, max(weights, default=0.0), len(listed) / n, sum(plain[i] in INSULTS for i in listed) / n, near / n,
        sum(map(str.isupper, words)) / n, text.count("!") / n, sum(map(text.count, MARKS)) / n,
        sum(1 for _ in DISGUISED.finditer(text)) / n, math.log1p(n),
    ]


def feature_column(text: Column, lexicon: dict[str, float]) -> Column:
    """``features`` of each text as an array; null texts count as empty."""

    @F.pandas_udf("array<double>")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([features(text or "", lexicon) for text in texts], dtype=object)

    return run(text)


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Words of ``text`` that are typical of rows with ``label`` 1, with the lower bound of their log odds.

    At most ``MAX_LEXICON`` words, those with the most weight over all documents.
    """

    @F.pandas_udf("array<string>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return pd.Series([list(set(WORD.findall((text or "").lower()))) for text in texts], dtype=object)

    sizes = {bool(row["label"]): row["count"] for row in labelled.groupBy("label").count().collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    counts = labelled.select("label", F.explode(distinct_words("text")).alias("word")).groupBy("word").agg(
        F.sum("label").alias("in_toxic"), F.sum(1 - F.col("label")).alias("in_clean")
    )
    a, b = F.col("in_toxic") + 0.5, F.col("in_clean") + 0.5
    bound = F.log(a / (toxic + 1)) - F.log(b / (clean + 1)) - 2 * F.sqrt(1 / a + 1 / b)
    best = counts.select("word", bound.alias("weight"), "in_toxic").where("weight > 0.5").orderBy(F.desc(F.col("weight") * F.col("in_toxic")), "word")
    return {row["word"]: row["weight"] for row in best.limit(MAX_LEXICON).collect()}


class ToxicityModel:
    """A fitted lexicon, its trees and their calibration; ``trees`` is None when the labels hold one class only."""

    def __init__(self, lexicon: dict[str, float], trees, calibration, share: float) -> None:
        self.lexicon, self.trees, self.calibration, self.share = lexicon, trees, calibration, share

    def score(self, docs: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
        """``docs`` with one more column: the probability, from 0 to 1, that a text is toxic."""
        if self.trees is None:
            return docs.withColumn(score_col, F.lit(self.share))
        # The model adds columns by name, so the row's own columns travel in one struct.
        rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), feature_column(F.col(f"`{text_col}`"), self.lexicon).alias("raw"))
        rated = _rated(self.trees, rows)
        # The share of the trees' own output keeps the order of texts between which the calibration does not tell.
        score = 0.99 * F.col("calibrated") + 0.01 * F.col("rating")
        return self.calibration.transform(rated).select(*[F.col(f"row.`{c}`") for c in docs.columns], F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)).alias(score_col))


def _rated(trees, rows: DataFrame) -> DataFrame:
    """``rows`` with the trees' probability of label 1 as ``rating``."""
    rated = trees.transform(rows.withColumn("features", array_to_vector("raw")))
    return rated.withColumn("rating", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction", "features")


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on ``docs`` (``doc_id, text``) with ``labels`` (``doc_id, label`` 0 or 1).

    At most ``max_rows`` labels are used, chosen by a hash of the id; rows with
    null ids or labels are left out. With labels of one class or none the model
    gives every text the share of toxic labels, 0 without labels.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)).select(F.col("doc_id").alias("labelled"), F.col("label").cast("int"))
    chosen = usable.withColumn("deal", F.xxhash64("labelled")).orderBy("deal", "label").limit(max_rows)
    rows = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("text", "label", F.pmod(F.shiftright("deal", 8), F.lit(10)).alias("deal"))
    rows = stored(rows, "labelled_texts")
    lexicon = learn_lexicon(rows.where("deal < 4"))
    dense = stored(rows.where("deal >= 4").select("deal", F.col("label").cast("double"), feature_column(F.col("text"), lexicon).alias("raw")), "labelled_features")
    dense = dense.coalesce(4)
    grow, calibrate = dense.where("deal < 8"), dense.where("deal >= 8")
    share = rows.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    if any(part.agg(F.count_distinct("label")).first()[0] < 2 for part in (grow, calibrate)):
        return ToxicityModel(lexicon, None, None, share)
    grow = grow.withColumn("features", array_to_vector("raw"))
    trees = GBTClassifier(maxIter=20, maxDepth=4, minInstancesPerNode=5, stepSize=0.3, seed=17).fit(grow)
    calibration = IsotonicRegression(featuresCol="rating", predictionCol="calibrated").fit(_rated(trees, calibrate))
    return ToxicityModel(lexicon, trees, calibration, share)
