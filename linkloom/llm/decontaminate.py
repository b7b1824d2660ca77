"""Finds benchmark questions in training texts, also with other numbers and names.

Both sides are turned into templates: numbers, units and names become typed
placeholders. Windows of template words are hashed and joined. A document
contains an item when it has most of the item's windows and fills the item's
slots consistently: a value that the question repeats must be repeated in the
document as well.

Everything is built from column functions and joins. The windows of the
benchmark are written to a table, so Spark broadcasts them only if its size
allows that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.config import stored
from linkloom.llm.columns import bind

# Repeated groups are possessive: the regex engine would otherwise recurse once for each part of a long list.
NUMBER = r"\d+(?:[.,:/]\d+)*+"
WORD = r"\p{L}+(?:['’-]\p{L}+)*+"
UNITS = (
    "km|m|cm|mm|miles?|feet|foot|inch(?:es)?|yards?|kg|g|mg|grams?|kilograms?|pounds?|lbs?|ounces?|oz|tons?|l|ml|liters?|litres?|gallons?|"
    "hours?|hrs?|minutes?|mins?|seconds?|secs?|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent|degrees?|kmh|mph|watts?|volts?"
)
#: Common words that begin a sentence; other capitalised words count as names there.
OPENERS = (
    "A|An|The|This|That|These|Those|There|Here|It|He|She|They|We|You|I|His|Her|Their|Its|My|Our|Your|What|Which|Who|Whom|Whose|When|Where|Why|How|"
    "If|Is|Are|Was|Were|Do|Does|Did|Has|Have|Had|Can|Could|Will|Would|Should|May|Must|In|On|At|By|For|From|To|Of|With|After|Before|During|Until|"
    "Then|Next|Now|Later|Finally|First|Second|Once|And|But|Or|So|Because|While|Although|As|Each|Every|All|Both|Some|Many|Most|No|Not|One|Two|Three|"
    "Let|Given|Suppose|Assume|Find|Calculate|Compute|Solve|Determine|Name|Give|Write|Explain|Describe|Choose|Select|Complete|Question|Answer"
)
#: A capitalised word inside a sentence, or at its start unless it is a common one.
NAME = rf"(?=\p{{Lu}})(?:(?<=[\p{{Ll}}\p{{N}},;] )|(?<=[.!?:] |\n|^)(?!(?:{OPENERS})(?![\p{{L}}\p{{N}}])))" r"\p{Lu}\p{L}*\p{Ll}(?:['’-]\p{L}++(?!\p{N}))*+(?![\p{L}\p{N}])"
#: Placeholders for number, unit and name; digits, as no other digit is left in a template.
SLOT_TYPES = ("0", "1", "2")

WINDOW = 5
#: Words of a window that must not be placeholders, so that templates stay specific.
MIN_LITERAL = 3
MIN_COVERAGE = 0.8
#: Items whose templates have no such window are looked for by their own words, in windows of this many.
OWN_WORDS = 3


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{NUMBER}|{WORD}"), F.lit(0))


def template_words(text: Column) -> Column:
    """The words of a text in lower case with placeholders, one for each word of the text itself."""
    plain = F.regexp_replace(text, NUMBER, "0")
    plain = F.regexp_replace(plain, rf"0 ?(?:{UNITS})(?![\p{{L}}\p{{N}}'’-])", "0 1")
    return _words(F.lower(F.regexp_replace(plain, NAME, "2")))


def _windows(words: Column, window: int) -> Column:
    """Hash of each window of ``window`` words, in order."""
    return bind(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda ids: F.transform(
            F.slice(ids, F.lit(1), F.greatest(F.size(ids) - window + 1, F.lit(0))),
            lambda _, at: F.xxhash64(*[F.get(ids, at + i) for i in range(window)]),
        ),
    )


def _windows_with_slots(text: Column, window: int) -> Column:
    """``window, slots`` for each window; ``slots`` has the value behind each placeholder and null for other words."""
    slots = F.zip_with(template_words(text), _words(text), lambda word, own: F.when(word.isin(*SLOT_TYPES), F.lower(own)))
    return bind(slots, lambda slots: F.transform(_windows(template_words(text), window), lambda hash_, at: F.struct(
        hash_.alias("window"), F.slice(slots, at + 1, window).alias("slots")
    )))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id, place, window, slots`` of the windows with enough literal words, stored."""
    rows = benchmark.where("item_id is not null").select("item_id", F.posexplode(_windows_with_slots(F.col("text"), window)).alias("place", "found"))
    literal = F.size(F.filter("slots", lambda slot: slot.isNull()))
    return stored(rows.select("item_id", "place", "found.*").where(literal >= MIN_LITERAL), "benchmark_windows")


def _in_both_cases(benchmark: DataFrame) -> DataFrame:
    """``item_id, text``: each item as it is and, where it has names, in lower case; ``item_id`` also tells which.

    A text in capitals or in lower case shows no names, so its template equals that of the second version.
    """
    lower = F.lower(F.col("text"))
    items = benchmark.where("item_id is not null")
    named = items.where(template_words(F.col("text")) != template_words(lower))
    as_is = items.select(F.struct("item_id", F.lit(False).alias("lower")).alias("item_id"), "text")
    return as_is.union(named.select(F.struct("item_id", F.lit(True).alias("lower")), lower))


def _own_windows(text: Column) -> Column:
    return F.array_distinct(_windows(_words(F.lower(text)), OWN_WORDS))


def _covered(found: DataFrame, totals: DataFrame, min_coverage: float) -> DataFrame:
    """``doc_id, item_id, coverage`` from the windows found; ``totals`` has each item's number of distinct windows."""
    counts = found.select("doc_id", "item_id", "window").distinct().groupBy("doc_id", "item_id").count()
    share = F.col("count") / F.col("total")
    return counts.join(totals, "item_id").select("doc_id", "item_id", share.alias("coverage")).where(F.col("coverage") >= min_coverage)


def _totals(items: DataFrame) -> DataFrame:
    return items.groupBy("item_id").agg(F.count_distinct("window").alias("total"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id, item_id, coverage, changed``: the items that each document contains.

    ``coverage`` is the share of the item's distinct windows found in the
    document, at least ``min_coverage``; ``changed`` tells that the document
    has other numbers, units or names. Short items, and those of little but
    numbers and names, are found only with their own values and as a whole.
    Items of one or two words say too little to be looked for. Null texts and
    rows without an id take no part; rows with one ``doc_id`` or one
    ``item_id`` count as one text.
    """
    items = benchmark_windows(_in_both_cases(benchmark), window)
    totals = _totals(items)
    keys = ["doc_id", "item_id"]
    named = docs.where("doc_id is not null").select("doc_id", "text")

    bare = benchmark.where("item_id is not null").join(items.select("item_id.item_id").distinct(), "item_id", "left_anti")
    bare = stored(bare.select("item_id", F.explode(_own_windows(F.col("text"))).alias("window")).distinct(), "benchmark_words")
    own = named.select("doc_id", F.explode(_own_windows(F.col("text"))).alias("window")).join(bare, "window")
    whole_items = _covered(own, _totals(bare), 1.0).withColumn("changed", F.lit(False))

    windows = named.select("doc_id", F.explode(_windows(template_words(F.col("text")), window)).alias("window"))
    alike = stored(_covered(windows.join(items.select("item_id", "window").distinct(), "window"), totals, min_coverage), "template_matches")

    # Only items with slots need their values compared, in the documents that hold such an item.
    slotted = items.where(F.exists("slots", lambda slot: slot.isNotNull())).select("item_id").distinct()
    verbatim = alike.join(slotted, "item_id", "left_anti").select(*keys, "coverage", F.lit(False).alias("changed"))
    open_ = alike.join(slotted, "item_id", "left_semi").select(*keys)
    again = named.join(open_.select("doc_id").distinct(), "doc_id").select("doc_id", F.posexplode(_windows_with_slots(F.col("text"), window)).alias("at", "own"))
    values = F.filter(F.arrays_zip(F.col("slots").alias("asked"), F.col("own.slots").alias("given")), lambda slot: slot["asked"].isNotNull())
    # A copy of the item starts where the window's place in the document and in the item differ by a constant.
    found = again.join(items, F.col("own.window") == F.col("window")).join(open_, keys).select(
        *keys, "window", (F.col("at") - F.col("place")).alias("start"), values.alias("values")
    )
    found = stored(found, "slot_values")
    copy = [*keys, "start"]
    torn = (
        found.select(*copy, F.explode("values").alias("value")).groupBy(*copy, "value.asked")
        .agg((F.min("value.given") != F.max("value.given")).alias("torn")).where("torn").select(*copy).distinct()
    )
    whole = found.join(torn, copy, "left_anti")
    changed = whole.groupBy(*keys).agg(F.max(F.exists("values", lambda slot: ~slot["asked"].eqNullSafe(slot["given"]))).alias("changed"))
    versions = verbatim.unionByName(_covered(whole, totals, min_coverage).join(changed, keys))
    best = versions.groupBy("doc_id", "item_id.item_id").agg(F.max("coverage").alias("coverage"), F.min("changed").alias("changed"))
    return best.unionByName(whole_items)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``docs`` that contain no benchmark item; rows without an id stay."""
    leaked = benchmark_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(stored(leaked, "leaked_documents"), "doc_id", "left_anti").select(*docs.columns)
