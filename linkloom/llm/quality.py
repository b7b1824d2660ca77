"""Rules on the quality of texts, with thresholds learned from each language and source.

A text first has to pass two base rules: enough words, and not mostly repeated
ones. What is usual beyond that differs between languages and sites, so the
other limits are no fixed numbers: every language and source has quantile
sketches of its texts' measures, and a text fails when one of its measures lies
far outside the middle half of its group. Sketches merge, so the groups of a
language together give the limits for sources that hold few texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.config import stored
from linkloom.llm.columns import bind

MIN_WORDS = 50
#: A text fails when more than this percentage of its words stands in repeated windows.
MAX_REPEATED_PERCENT = 50
WINDOW = 3
SYMBOLS = "#*$%&|<>"

#: Widths of the middle half that a measure may lie outside of it.
FENCE = 3.0
#: Groups with fewer different texts take the limits of their language.
MIN_TEXTS = 100
#: Accuracy of a sketch: quantiles are off by under one hundredth of the ranks.
SKETCH_SIZE = 400

#: The measures with limits, each with the least width of the middle half that counts, so that groups of
#: nearly equal texts do not reject ordinary ones.
MEASURES = {
    "word_length": 0.35,
    "symbols_per_word": 0.03,
    "repeated_words": 0.1,
    "repeated_lines": 0.15,
}


def words_of(text: Column) -> Column:
    """The words of a text: what white space of ASCII separates. Null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def repeated_window_words(words: Column, width: int = WINDOW) -> Column:
    """How many words stand in a window of ``width`` words that occurs twice or more in the text.

    Windows are compared by 64-bit hashes. They are sorted within the row, and
    only if the text repeats any, so the work grows with the text and no window
    leaves its row.
    """

    def windows(held: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(held) - width), lambda at: F.xxhash64(*[F.get(held, at + i) for i in range(width)]))

    def covered(ordered: Column) -> Column:
        key = lambda i: F.get(ordered, i)["key"]
        repeats = lambda item, i: (item["key"] == key(i + 1)) | ((i > 0) & (item["key"] == key(F.greatest(i - 1, F.lit(0)))))
        places = F.transform(F.filter(ordered, lambda item, i: F.coalesce(repeats(item, i), F.lit(False))), lambda item: item["at"])
        return F.size(F.array_distinct(F.flatten(F.transform(places, lambda at: F.array(*[at + i for i in range(width)])))))

    def count(keys: Column) -> Column:
        located = F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at")))
        return F.when(F.size(F.array_distinct(keys)) < F.size(keys), bind(F.sort_array(located), covered)).otherwise(0)

    return F.when(F.size(words) > width, bind(bind(words, windows), count)).otherwise(0).cast("bigint")


def measure(docs: DataFrame, text: str = "text", column: str = "text_quality") -> DataFrame:
    """``docs`` with a struct ``column`` of the measures of each text (null: no words):

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    one), ``n_repeat_words``, ``text_hash`` and ``base_failed``. A former column of that name is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measures(words: Column) -> Column:
        return bind(
            lines,
            lambda held: F.struct(
                F.size(words).cast("bigint").alias("n_words"),
                F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
                F.length(F.regexp_replace(whole, f"[^{SYMBOLS}]+", "")).cast("bigint").alias("n_symbols"),
                F.size(held).cast("bigint").alias("n_lines"),
                (F.size(held) - F.size(F.array_distinct(held))).cast("bigint").alias("n_dup_lines"),
                repeated_window_words(words).alias("n_repeat_words"),
                F.xxhash64(whole).alias("text_hash"),
            ),
        )

    found = docs.withColumn(column, bind(words_of(F.col(text)), measures))
    n_words, repeated = F.col(f"`{column}`.n_words"), F.col(f"`{column}`.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    return found.withColumn(column, F.col(f"`{column}`").withField("base_failed", failed))


def _shares(m: Column) -> dict[str, Column]:
    """The measures that have limits; null for texts without words, which fail the base rules."""
    return {
        "word_length": F.try_divide(m["word_chars"], m["n_words"]),
        "symbols_per_word": F.try_divide(m["n_symbols"], m["n_words"]),
        "repeated_words": F.try_divide(m["n_repeat_words"], m["n_words"]),
        "repeated_lines": F.try_divide(m["n_dup_lines"], m["n_lines"]),
    }


def limits(measured: DataFrame, lang: str = "lang", source: str = "source", column: str = "text_quality", min_texts: int = MIN_TEXTS) -> DataFrame:
    """``of_lang, of_source, limits``: per language and source, ``low`` and ``high`` of every measure.

    Texts that fail the base rules do not count, and copies count once. A group
    with under ``min_texts`` texts takes the limits of its language; a language
    with fewer has none (null). Null languages and sources are groups too.
    """
    shares = _shares(F.col(f"`{column}`"))
    texts = (
        measured.where(~F.col(f"`{column}`.base_failed"))
        .select(F.col(f"`{lang}`").alias("of_lang"), F.col(f"`{source}`").alias("of_source"), F.col(f"`{column}`.text_hash"), *[c.alias(m) for m, c in shares.items()])
        .distinct()
    )
    groups = stored(
        texts.groupBy("of_lang", "of_source").agg(F.count(F.lit(1)).alias("texts"), *[F.kll_sketch_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES]),
        "quality_sketches",
    )
    merged = groups.groupBy(F.col("of_lang").alias("lang")).agg(F.sum("texts").alias("texts"), *[F.kll_merge_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES])
    own, wide = groups.alias("own"), merged.alias("wide")

    def fences(side: str) -> Column:
        def fence(m: str) -> Column:
            middle = F.kll_sketch_get_quantile_double(F.col(f"{side}.{m}"), F.array(F.lit(0.25), F.lit(0.75)))
            room = lambda q: FENCE * F.greatest(q[1] - q[0], F.lit(MEASURES[m]))
            return bind(middle, lambda q: F.struct((q[0] - room(q)).alias("low"), (q[1] + room(q)).alias("high")))

        return F.struct(*[fence(m).alias(m) for m in MEASURES])

    chosen = F.when(F.col("own.texts") >= min_texts, fences("own")).when(F.col("wide.texts") >= min_texts, fences("wide"))
    return own.join(wide, F.col("own.of_lang").eqNullSafe(F.col("wide.lang"))).select("own.of_lang", "own.of_source", chosen.alias("limits"))


def judge(measured: DataFrame, lang: str = "lang", source: str = "source", column: str = "text_quality", kept: str = "kept", min_texts: int = MIN_TEXTS) -> DataFrame:
    """``measured`` with a boolean column ``kept`` (replaced if there is one).

    False for texts that fail the base rules or lie outside the limits of their
    group; groups without limits keep what passes the base rules. ``measured``
    is read twice, so store it first.
    """
    known = stored(limits(measured, lang, source, column, min_texts), "quality_limits")
    docs = measured.alias("docs")
    own = lambda name: F.col(f"docs.`{name}`")
    inside = F.lit(True)
    for name, share in _shares(own(column)).items():
        inside = inside & share.between(F.col(f"known.limits.{name}.low"), F.col(f"known.limits.{name}.high"))
    verdict = ~own(column)["base_failed"] & F.coalesce(inside, F.lit(True))
    found = docs.join(known.alias("known"), own(lang).eqNullSafe(F.col("known.of_lang")) & own(source).eqNullSafe(F.col("known.of_source")), "left")
    return found.select(*[own(c) for c in measured.columns if c != kept], verdict.alias(kept))
