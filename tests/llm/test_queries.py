"""Every column that the text jobs return, against brute force over a small made-up folder of tables."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

from forecourt.llm import queries
from forecourt.llm.byte_runs import drop_repeated_bytes
from forecourt.llm.passages import drop_repeated_passages


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    names = [f"w{i}" for i in range(300)] + ["Ünï", "日本", "a,"]
    some = [rng.choices(names, k=rng.randint(1, 90)) for _ in range(60)]
    shared = rng.choices(names, k=40)
    docs = [" ".join(w) for w in some] + [" ".join([*w[:9], *shared, *w[9:]]) for w in some[:8]]
    short = " ".join(names[20:50])
    return dict(enumerate([*docs, short, short, short, None, "", " \n", "one"], 10))


@pytest.fixture(scope="module")
def root(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3).write.parquet(f"{path}/documents.parquet")
    rows = [(i, int("w7 " in (t or ""))) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _left(units, n):
    """Of each text's units, in order of ids, those outside every run of ``n`` that also starts earlier."""
    seen = set()
    for doc in sorted(units):
        u, gone = units[doc], [False] * len(units[doc])
        for p in range(len(u) - n + 1):
            if tuple(u[p:p + n]) in seen:
                gone[p:p + n] = [True] * n
            seen.add(tuple(u[p:p + n]))
        yield doc, gone


def test_repeated_passages(spark, root, texts):
    got = {r.doc_id: tuple(r)[1:] for r in queries.documents_without_repeats(spark, root).collect()}
    words = {i: _words(t) for i, t in texts.items()}
    assert got == {i: (len(gone), sum(gone), sha256(" ".join(w for w, g in zip(words[i], gone) if not g).encode()).hexdigest())
                   for i, gone in _left(words, 20)}


def test_repeated_bytes(spark, root, texts):
    got = {r.doc_id: tuple(r)[1:] for r in queries.documents_without_repeated_bytes(spark, root).collect()}
    raw = {i: (t or "").encode() for i, t in texts.items()}
    assert got == {i: (len(gone), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)),
                       sha256(bytes(b for b, g in zip(raw[i], gone) if not g)).hexdigest()) for i, gone in _left(raw, 100)}


def test_shards(spark, root, texts):
    got = queries.sharded_documents(spark, root).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in got} == {i: (len((t or "").encode()) + 1, crc32((t or "").encode())) for i, t in texts.items()}
    slots, homes, load = defaultdict(list), defaultdict(set), defaultdict(int)
    for r in got:
        assert (r.law, r.grown_shard) == ("bytes", None) and 0 <= r.shard < 16
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id] or ""].add(r.shard)
        load[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in homes.values())
    largest = max(len((t or "").encode()) + 1 for t in texts.values())
    assert max(load.values()) - min(load[s] for s in range(16)) <= 4 * largest


def test_toxicity_columns(spark, root, texts):
    got = {r.doc_id: r for r in queries.score_documents(spark, root).collect()}
    assert set(got) == set(texts)
    for i, r in got.items():
        assert r.held_out == (crc32(str(i).encode()) % 4 == 2) and r.predicted == int(r.score >= 0.3) and 0 <= r.score <= 1


def test_columns_with_inner_names_survive(spark):
    rows = [(1, "a b", "x", "y", "z"), (2, None, None, "y", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _part string, _at string, _cut string")
    for found in (drop_repeated_passages(docs), drop_repeated_bytes(docs)):
        assert sorted(tuple(r) for r in found.select("doc_id", "_part", "_at", "_cut").collect()) == [(1, "x", "y", "z"), (2, None, "y", "z")]
