"""Words one letter apart and their groups against brute force, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from forecourt.llm.letter_index import one_error_after
from forecourt.llm.spelling import near_words, spelling_variants


def one_letter_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def _words(rng, n, most=9):
    return sorted({"".join(rng.choices("abcé"[:rng.randint(1, 4)], k=rng.randint(2, most))) for _ in range(n)})


def test_index_finds_exactly_the_near_words():
    rng = random.Random(0)
    for _ in range(150):
        words = _words(rng, rng.randint(1, 90))
        asked = np.array(sorted(rng.sample(range(len(words)), rng.randint(1, len(words)))))
        exact = np.array([rng.randint(0, len(words[i])) for i in asked])
        want = {(i, j) for i, e in zip(asked.tolist(), exact) for j, w in enumerate(words)
                if one_letter_apart(words[i], w) and words[i][:e] == w[:e]}
        assert set(zip(*one_error_after(words, asked, exact).tolist())) == want


def test_near_words_over_many_parts(spark):
    words = _words(random.Random(1), 600, 12)
    df = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    got = sorted((r.word, r.near, r.near_n) for r in near_words(df, part_letters=500).collect())
    assert got == [(w, v, i) for w in words for i, v in enumerate(words) if one_letter_apart(w, v)]


def test_variants(spark):
    rng = random.Random(2)
    base = ["garden", "gardens", "Gärten", "window", "widow", "meadow", "Ünïcode", "aaaaaa", "ab" * 3000]
    said = [w for i, w in enumerate(base) for _ in range(3 + 4 ** (i % 5))]
    for w in base[:8]:
        said += [w[:k] + w[k + 1:] for k in range(len(w)) for _ in range(rng.randint(1, 9))] + [w + "s"] * rng.randint(1, 300)
    said += ["orchard"] * 200 + ["orchad"] * 40 + ["orchadx"] * 6  # a form that has a form itself
    rng.shuffle(said)
    texts = [" ".join(said[i::50]) for i in range(50)] + [None, "", "1234567 !", "日本語日本語日本語", "window-Window_WINDOW"]
    rows = [(None if i % 9 == 0 else i % 7, t, "mine", "mine") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, n string").repartition(4)
    count = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in count.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_letter_apart(w, v)] for w in words}
    got = {r.word: r for r in spelling_variants(docs).collect()}
    assert set(got) == set(words)
    for w, r in got.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form = best if best and words[best] >= 5 * words[w] else None
        assert (r.n, r.n_near, r.form, r.form_n) == (words[w], len(near[w]), form, words.get(form))
        assert r.root == (got[form].root if form else w)
    assert (got["orchadx"].form, got["orchadx"].root) == ("orchad", "orchard")
    assert spelling_variants(docs.where("false")).count() == 0
