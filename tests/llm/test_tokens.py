"""Encoding and counting against the tokenizer libraries."""

import os
import random

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkloom.llm import bpe, pretokens, queries, token_counts


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts():
    rng = random.Random(3)
    texts = ["", " ", "\n\n x", "it's <|endoftext|>  we'll", "a" * 3000, "-=" * 500, "漢字かな " * 9, "😀👍🏽 é", "\x00\x1c\x85 　x", "½ ² ١٢٣ Ⅷ"]
    return texts + ["".join(rng.choice(letters) for _ in range(n)) for n in (3, 50, 4000) for letters in ("ab", "theing ", "aé漢😀 \n\t0", "-_=+ ")]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(None, path("byte_bpe_50k.tiktoken"))


def test_splitter_equals_the_pattern():
    split, want = pretokens.splitter(), regex.compile(pretokens.PATTERN).findall
    for code in [*range(0xD800), *range(0xE000, 0x11000)]:
        text = f"a{chr(code)}b {chr(code)}{chr(code)}1 {chr(code)}"
        assert split(text) == want(text), hex(code)


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks):
    texts = odd_texts()
    library = tiktoken.Encoding("own", pat_str=pretokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "doc_id int, text string")
    coded = docs.select("doc_id", bpe.encode(F.col("text"), ranks).alias("ids"))
    both = docs.select(bpe.round_trip(F.col("text"), ranks).alias("r")).select("r.ids", "r.bytes")
    rows = coded.select("doc_id", "ids", bpe.decode(F.col("ids"), ranks).alias("bytes")).orderBy("doc_id").collect()
    for row, text in zip(rows, [*texts, ""], strict=True):
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["bytes"]) == text.encode()
    assert sorted(map(tuple, both.collect())) == sorted((r["ids"], r["bytes"]) for r in rows)


def test_a_merge_that_lets_a_lower_rank_in_goes_before_the_next_equal_pair():
    tokens = [bytes([b]) for b in range(256)] + [b"abc", b"cb", b"bc", b"bcb", b"bcbc", b"cbc"]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    library = tiktoken.Encoding("own", pat_str=r"\w+", mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = ["".join(rng.choice("abc") for _ in range(rng.randint(2, 14))) for _ in range(800)]
    got = bpe.Encoder(ranks).encode([t.encode() for t in texts])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [library.encode_ordinary(t) for t in texts]


def test_counts_equal_the_library(spark):
    content = token_counts.read_tokenizer(spark, path("byte_bpe_50k.json"))
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, "x", "x"])], "doc_id int, text string")
    got = [r["n"] for r in docs.select("doc_id", token_counts.count_tokens(F.col("text"), content).alias("n")).orderBy("doc_id").collect()]
    assert got == [len(library.encode(t, add_special_tokens=False).ids) for t in texts] + [0, 1, 1]


def test_memory_of_pieces_is_bounded(monkeypatch, ranks):
    monkeypatch.setattr(bpe, "CACHE_SIZE", 2)
    monkeypatch.setattr(bpe, "BATCH_CHARS", 5)
    texts = ["one two", "two three", "three four", "", "one"]
    assert list(bpe.decoder(ranks)(list(bpe.encoder(ranks)(texts)))) == [t.encode() for t in texts]


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(bpe.decode(bpe.encode(F.col("text"), ranks), ranks)).count() == 0


def test_large_texts_reach_the_encoder_a_few_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(bpe, "encoder", lambda ranks: lambda texts: [int(texts.str.len().sum()).to_bytes(8, "little")] * len(texts))
    docs = spark.range(0, 2000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 40_000).alias("text"))
    found = queries.encode_documents(spark, docs).select("doc_id", "ids", F.length("text").alias("n")).collect()
    assert sorted((r["doc_id"], r["n"]) for r in found) == [(i, 40_000) for i in range(2000)]
    assert max(int.from_bytes(r["ids"], "little") for r in found) < 11_000_000
