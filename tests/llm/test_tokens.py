"""Byte-pair coding against the tokenizers library, and packing against all choices."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import bpe, packing, queries

TEXTS = ["<|endoftext|>a<|endoftext|>", "don't I'll  do it \n\n now", "aaaaaaaaaaaaaaaaaaaaaaaaaaaa", "\x00\x7fĀ ́", "a\x1c\x1fb \x1d \x0b\x85 c", "ⅷ½ 12,345.67 =====" * 50]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encode_and_decode(spark, odd_docs, odd_rows, tokenizer):
    rows = [*odd_rows, *enumerate(TEXTS, 1000)]
    table = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(TEXTS, 1000)), "doc_id long, text string"))
    library = Tokenizer.from_file(tokenizer)
    library.no_truncation()
    library.no_padding()
    expected = {i: library.encode(text or "", add_special_tokens=False).ids for i, text in rows}
    found = bpe.decode(bpe.encode(table, tokenizer), tokenizer).collect()
    assert {r["id"]: r["tokens"] for r in found} == expected
    assert {r["id"]: r["text"] for r in found} == {i: library.decode(ids, skip_special_tokens=False) for i, ids in expected.items()}


def test_words_whose_proposals_all_fail(tokenizer):
    """Each word alone, so that a batch may hold nothing but words to be merged exactly."""
    library = Tokenizer.from_file(tokenizer)
    encoder = bpe.Encoder(bpe.Vocabulary(open(tokenizer, encoding="utf-8").read()))
    for word in ["deduplication", "tokenizers", " whitespace", "hyperparameters", "unbelievable", "preprocessing", "", "misunderstandings"]:
        assert [ids.tolist() for ids in encoder.encode([word])] == [library.encode(word, add_special_tokens=False).ids]


def test_words_of_texts_outside_ascii(tokenizer):
    """Texts of two-byte code points are split by listed characters, as by the rule itself."""
    encoder = bpe.Encoder(bpe.Vocabulary(open(tokenizer, encoding="utf-8").read()))
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    for text in (characters, " ".join(characters), "".join(f"{c}é1{c}\u2003" for c in characters)):
        assert encoder.listed_words.findall(text) == encoder.words.findall(text) == encoder.split(text)


def test_a_full_cache_keeps_the_words_in_use(tokenizer):
    encoder = bpe.Encoder(bpe.Vocabulary(open(tokenizer, encoding="utf-8").read()), cached_words=2)
    encoder.encode(["one two three four"])
    learned = []
    encoder.learn = lambda words: learned.extend(words) or bpe.Encoder.learn(encoder, words)
    encoder.encode(["one two five"])
    assert learned == [" five"]


def test_word_count(spark, odd_docs, odd_rows):
    found = dict(odd_docs.select("doc_id", packing.word_count(F.col("text"))).collect())
    assert found == {i: len((text or "").encode().split()) for i, text in odd_rows}


def test_packing_counts_the_tokens_of_the_tokenizer(spark, tiny_dir, tokenizer):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    library = Tokenizer.from_file(tokenizer)
    library.no_truncation()
    library.no_padding()
    expected = {r["doc_id"]: len(library.encode(r["text"] or "", add_special_tokens=False).ids) for r in docs.collect()}
    for batches in (queries.padded_batches(spark, tiny_dir), corpus_pipeline.pack_batches(spark, docs, tiny_dir)):
        assert dict(batches.groupBy("doc_id").agg(F.sum("n_tokens")).collect()) == expected


def padding(histogram: dict[int, int], bounds) -> int:
    return sum(n * (min(b for b in bounds if b >= length) - length) for length, n in histogram.items())


@pytest.mark.parametrize("buckets", [1, 2, 3, 20])
def test_bounds_have_the_least_padding(buckets):
    histogram = {0: 5, 1: 9, 4: 1, 7: 30, 8: 2, 15: 4, 16: 4, 40: 1}
    bounds = packing.best_bounds(histogram, buckets)
    choices = (c for n in range(1, buckets + 1) for c in combinations(histogram, n) if 40 in c)
    assert len(bounds) <= buckets and padding(histogram, bounds) == min(padding(histogram, c) for c in choices)


def test_every_token_is_packed_once_within_budget(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHELF_ROWS", 50)
    sizes = [0, None, 1, 1, 10, 64, 65, 128, 1000, *(i % 60 for i in range(400))]
    table = spark.createDataFrame([(i, n, 3) for i, n in enumerate(sizes)], "id long, n_tokens long, bucket int")
    rows = packing.pack(table, max_tokens=64, buckets=4, batch_tokens=256).collect()
    pieces = defaultdict(list)
    for r in rows:
        pieces[r["id"]].append((r["piece"], r["first_token"], r["n_tokens"]))
        assert r["n_tokens"] <= r["bound"] <= 64
    for i, n in enumerate(sizes):
        at = 0
        for piece, first, tokens in sorted(pieces[i]):
            assert first == at == piece * 64
            at += tokens
        assert at == (n or 0)
    batches = Counter((r["bucket"], r["shelf"], r["batch"]) for r in rows)
    bound = {(r["bucket"], r["shelf"], r["batch"]): r["bound"] for r in rows}
    assert all(n * bound[b] <= 256 for b, n in batches.items() if bound[b])
    assert packing.pack(table.limit(0)).count() == 0
