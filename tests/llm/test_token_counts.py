"""Token counts of prefixes against the tokenizer itself, on made-up texts."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from forecourt.llm.queries import token_counts, tokenizer_path
from forecourt.llm.token_counts import PrefixCounter, cut_to_budget, token_prefixes, tokens_of_prefixes

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

BITS = ["the", " quick", "'ll", "'s", "'re", " don't", "  ", "\n", "\t", "   ", "　", "\xa0", "\x1c", "\x85", "日本語", "Ünïcode", " 12345",
        "<|endoftext|>", "<|endof", "!!!", "--", "é", "🎉🎉", " international", "a" * 12, "²", "é", "\r\n", "_x_", "'", "​", " ", "Z", "0"]


@pytest.fixture(scope="module")
def count():
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer_path())
    return lambda text: len(plain.encode(text, add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    some = ["".join(rng.choices(BITS, k=rng.randint(1, 40))) for _ in range(60)]
    return [*some, some[0], None, "", " ", "\n\n\n", "x" * 5000, " ".join(rng.choices(BITS, k=30_000))]


def test_every_prefix(count):
    rng, counter = random.Random(9), PrefixCounter(tokenizer_path())
    for _ in range(400):
        text = "".join(rng.choices(BITS, k=rng.randint(0, 12)))
        steps = [s - 256 if s > 127 else s for s in counter.steps(text)]
        assert [sum(steps[:i]) for i in range(len(text) + 1)] == [count(text[:i]) for i in range(len(text) + 1)], text


def test_whole_texts_and_budgets(spark, texts, count):
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, steps string").repartition(3)
    prefixes = token_prefixes(docs, tokenizer_path())
    cut = cut_to_budget(tokens_of_prefixes(prefixes.withColumn("ask", F.col("doc_id") * 3 - 9), "ask"), 20)
    got = {r.doc_id: r for r in cut.collect()}
    assert set(got) == set(range(len(texts)))
    for i, r in got.items():
        text = texts[i] or ""
        assert (r.n_bytes, r.n_tokens, len(r.steps)) == (len(text.encode()), count(text), len(text))
        assert r.prefix_tokens == count(text[:max(0, 3 * i - 9)])
        assert r.fit_tokens == count(text[:r.fit_chars]) <= 20
        assert all(count(text[:k]) > 20 for k in range(r.fit_chars + 1, min(len(text), r.fit_chars + 40) + 1))


def test_job_and_empty_table(spark, texts, count, scratch):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in token_counts(spark, scratch).collect()}
    assert got == {i: (len((t or "").encode()), count(t or ""), count(t or "") > 1024) for i, t in enumerate(texts)}
    assert tokens_of_prefixes(cut_to_budget(token_prefixes(docs.where("false"), tokenizer_path()), 5), "n_tokens").count() == 0
