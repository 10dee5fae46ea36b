"""Periodic runs of words against brute force, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np

from forecourt.llm.periodic_runs import collapse_runs, find_runs
from forecourt.llm.queries import periodic_runs


def _brute(w, times=4, shortest=6):
    for q in range(1, len(w) // times + 1):
        i = 0
        while i < len(w) - q:
            s = i
            while i < len(w) - q and w[i] == w[i + q]:
                i += 1
            size = i - s + q
            if size >= max(shortest, times * q) and not any(w[s:s + size - r] == w[s + r:s + size] for r in range(1, q)):
                yield s, size, q
            i += i == s


def _text(rng, most=80):
    w = []
    while len(w) < most and rng.random() < 0.95:
        phrase = [rng.randint(1, rng.choice([2, 3, 30])) for _ in range(rng.randint(1, 9))]
        w += (phrase * 7)[:rng.randint(1, len(phrase) * (7 if rng.random() < 0.5 else 1))]
    return w


def test_runs_of_random_texts():
    rng = random.Random(0)
    for times, shortest in [(4, 6), (3, 3), (5, 20)]:
        for _ in range(300):
            texts = [_text(rng) for _ in range(rng.randint(1, 4))]
            first = np.cumsum([0, *map(len, texts)])
            want = sorted((s + int(f), size, q) for w, f in zip(texts, first) for s, size, q in _brute(w, times, shortest))
            got = find_runs(np.array(sum(texts, []), dtype=np.uint64), first, times, shortest).tolist()
            assert sorted(map(tuple, got)) == want


def test_collapsed_texts(spark, scratch):
    rng = random.Random(1)
    texts = [" ".join(f"é{x}" for x in _text(rng)) for _ in range(60)]
    texts += [texts[3], None, "", " \t\n", "no no no no no", "no no no no no no", "\n a b\ta b  a b a b c ", "x " * 100_000,
              " ".join(map(str, range(20_000))) + " end" * 3, " ".join(f"{i}" for _ in range(4) for i in range(9_000))]
    rows = [(i, t, "mine", "mine") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string, runs string").repartition(4)
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert set(got) == set(range(len(texts)))
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if len(w) < 5_000:
            runs = sorted(_brute(w), key=lambda r: (r[0], r[2]))
        else:
            runs = [(0, len(w), 1)] if w[0] == "x" else [(0, len(w), 9_000)] if len(w) == 36_000 else []
        gone = {k for s, size, q in runs for k in range(s + q, s + size)}
        assert [tuple(r) for r in got[i].runs] == runs and got[i].n_words == len(w)
        assert re.findall(r"[^\x20\x09-\x0D]+", got[i].text or "") == [x for k, x in enumerate(w) if k not in gone]
        assert runs or got[i].text == text
    assert got[66].text == "\n a b\tc "
    digest = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert tuple(digest[65])[1:6] == (1, 0, 6, 1, 6000) and tuple(digest[64])[1:6] == (0, None, None, None, None)
    assert periodic_runs(docs.where("false")).count() == 0
