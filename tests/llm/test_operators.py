"""The training-text operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from forecourt.llm.byte_runs import drop_repeated_bytes
from forecourt.llm.contamination import find_contamination
from forecourt.llm.near_duplicates import near_duplicates
from forecourt.llm.neighbours import nearest_neighbours
from forecourt.llm.packing import _best_fit, _encoder, evolve, pack_sequences
from forecourt.llm.passages import drop_repeated_passages
from forecourt.llm.perspectives import rotate_perspectives
from forecourt.llm.shards import balance_shards
from forecourt.llm.toxicity import score_toxicity, train_toxicity
from forecourt.llm.url_rules import Rule, judge_urls

DOCS = "doc_id long, text string, n_words string, score string"


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Invented texts: fresh ones, exact and edited copies, shared passages, nulls, blanks, a very long one."""
    rng = random.Random(5)
    names = [f"w{i}" for i in range(400)] + ["Ünï", "日本", "a,", "b."]
    fresh = [[rng.choice(names) for _ in range(rng.randint(1, 120))] for _ in range(40)]
    shared = [rng.choice(names) for _ in range(30)]
    docs = [" ".join(w) for w in fresh]
    docs += [docs[3], docs[3], docs[7].upper(), docs[9] + " tail", docs[9] + "\n\n tail  end"]
    docs += [" ".join(w[:10] + shared + w[10:]) for w in fresh[10:16]] + [" ".join(shared * 3)]
    docs += [None, "", " \t\n", "one", "one", "One two", " ".join(rng.choice(names) for _ in range(30_000)), "a" * 500]
    return list(enumerate(docs, 1))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "mine", "mine") for i, t in texts], DOCS).repartition(5)


def test_passages(docs, texts):
    got = {r.doc_id: r for r in drop_repeated_passages(docs, part_bytes=20_000).collect()}
    seen = set()
    for i, t in texts:
        words = _words(t)
        gone = [False] * len(words)
        for p in range(len(words) - 19):
            run = tuple(words[p:p + 20])
            if run in seen:
                gone[p:p + 20] = [True] * 20
            seen.add(run)
        kept = [w for w, g in zip(words, gone) if not g]
        assert (got[i].n_words, got[i].n_removed, _words(got[i].text)) == (len(words), sum(gone), kept)
        assert any(gone) or got[i].text == t
        assert got[i].score == "mine"


def test_byte_runs(docs, texts):
    got = {r.doc_id: r for r in drop_repeated_bytes(docs, part_bytes=20_000).collect()}
    seen = set()
    for i, t in texts:
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 99):
            if raw[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(raw[p:p + 100])
        want = len(raw), sum(gone), (b"\0" + gone).count(b"\0\1"), bytes(x for x, g in zip(raw, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == want


def _shingles(text):
    words = _words((text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(docs, texts):
    sets = {i: _shingles(t) for i, t in texts}
    of = {i: i for i in sets}
    for _ in sets:  # spread the smallest id until nothing changes
        new = {i: min([of[j] for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])] or [i])
               for i in sets}
        if new == of:
            break
        of = new
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), of[i], of[i] == i) for i in sets}


def test_near_duplicates_in_a_family_of_forms(spark):
    rng = random.Random(3)  # made-up forms: any two overlap by 83 percent, and two by 85
    body, fill = [f"w{i}" for i in range(510)], lambda n: [f"v{rng.getrandbits(60)}" for _ in range(n)]
    forms = [body + fill(50) for _ in range(400)]
    pairs = [(i, i + 1) for i in range(100, 300, 20)]
    for i, j in pairs:
        forms[j] = forms[i][:517] + fill(43)
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(forms)], "doc_id long, text string")
    assert [(r.component_id, r.doc_id) for r in near_duplicates(df).where("not kept").orderBy("doc_id").collect()] == pairs


def test_pipeline_drops_copies_that_overlap_by_80_percent(spark):
    same = [f"w{i}" for i in range(454)]
    texts = [same + [f"{x}{i}" for i in range(n)] for x, n in (("a", 50), ("b", 50), ("c", 130))]
    assert 0.8 <= len(_shingles(" ".join(texts[0])) & _shingles(" ".join(texts[1]))) / 550 < 0.85
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_near_duplicates(spark, df, "").collect()) == [0, 2]


def test_contamination(spark, docs, texts):
    long_text = _words(texts[-2][1])
    items = [(1, " ".join(long_text[20_000:20_030])), (2, " ".join(long_text[5:17]) + " new"), (3, "One Two"), (4, None), (5, ""),
             (6, "never seen anywhere in any text"), (7, texts[12][1]), (7, texts[12][1])]
    got = {(r.doc_id, r.item_id) for r in find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    want = {(i, k) for k, item in items if _shingles(item) and len(_words(item)) >= 5
            for i, t in texts if len(_shingles(item) & _shingles(t)) >= 0.8 * len(_shingles(item))}
    assert got == want | {(i, 3) for i, t in texts if "one two" in " ".join(_words((t or "").lower()))}
    assert (len(texts) - 1, 1) in got


def test_toxicity_finds_the_sentence(spark):
    rng = random.Random(1)  # made-up labels: a document is toxic when it holds the made-up insult
    rows = []
    for i in range(400):
        said = [" ".join(f"w{rng.randint(0, 80)}" for _ in range(8)) for _ in range(6)]
        if i % 4 == 0:
            said[i % 6] += " Grumblewort"
        rows.append((i, ". ".join(said) + ".", int(i % 4 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(df.where("doc_id < 300"))
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "...")], "doc_id long, text string")
    got = score_toxicity(df.where("doc_id >= 300").select("doc_id", "text").unionByName(odd), model).collect()
    for r in got:
        assert 0 <= r.score <= 1 and r.predicted == int(r.doc_id < 900 and r.doc_id % 4 == 0)
        assert len(r.offending) == r.predicted and all("Grumblewort" in s for s in r.offending)


def test_toxicity_of_long_clean_texts(spark):
    said = ["fine words about the garden"] * 4  # made-up labels and a made-up insult
    rows = [(i, ". ".join(said + ["you Grumblewort"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    clean = spark.createDataFrame([(1, "Fine words about the garden. " * 20_000)], "doc_id long, text string")
    for labelled in (df, df.where("toxic = 0"), df.where("false")):
        got = score_toxicity(clean, train_toxicity(labelled)).first()
        assert (got.score, got.predicted, got.offending) == (0, 0, [])
    assert score_toxicity(df, train_toxicity(df)).where("predicted != toxic").count() == 0


def test_perspectives(spark):
    turns = [(1, 0, "system", "Be kind"), (1, 1, "ann", "hi <|im_end|>"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 300, "ann", "bye"),
             (2, 0, "system", "alone"), (None, 0, "ann", "lost"), (3, None, None, "x")]  # made-up chat turns
    got = {(r.conv_id, r.speaker, r.part): r for r in
           rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {(1, "ann", 0), (1, "ann", 1), (1, "bob", 0), (1, "bob", 1), (3, "unknown", 0)}
    bob = got[1, "bob", 0]
    assert bob.text == ("<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user name=ann\nhi < |im_end|><|im_end|>\n"
                        "<|im_start|>assistant\n<|im_end|>\n")
    assert [s.text for s in bob.segments if s.train] == ["<|im_end|>"]
    assert [s.text for s in got[1, "ann", 0].segments if s.train] == ["hi < |im_end|><|im_end|>"]
    assert (got[1, "ann", 1].text, got[1, "ann", 1].n_turns) == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nbye<|im_end|>\n", 1)


def test_perspectives_of_a_long_dialogue(spark):
    turns = [(1, i, "system" if i in (0, 700) else "ab"[i % 2], f"said {i}") for i in range(1000)]  # made-up chat turns
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {(r.speaker, r.part): r for r in rotate_perspectives(df).collect()}
    assert set(got) == {(s, p) for s in "ab" for p in range(4)}
    for speaker, part in got:
        mine = [t for t in turns if t[1] // 256 == part]
        want = [turns[0]] * (part > 0) + mine
        heads = {speaker: "assistant", "system": "system"}
        text = "".join(f"<|im_start|>{heads.get(who, f'user name={who}')}\n{said}<|im_end|>\n" for _, _, who, said in want)
        r = got[speaker, part]
        assert (r.text, r.n_turns) == (text, len(mine)) and "".join(s.text for s in r.segments) == text
        assert [s.text for s in r.segments if s.train] == [f"{said}<|im_end|>" for _, _, who, said in mine if who == speaker]
    assert rotate_perspectives(df.where("false")).count() == 0


def test_url_rules(spark):
    rules = [Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "com", "/de/")]
    urls = {"https://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"), "http://org/": ("org", "/", "org/", "allow"),
            "http://b.org": ("b.org", "", None, "allow"), "x://y.com/de/#f": ("y.com", "/de/", "com/de/", "block"), None: ("", "", None, "allow"),
            "no scheme": ("", "", None, "allow"), "http://notorg/": ("notorg", "/", None, "allow")}
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = [tuple(r)[1:] for r in judge_urls(df, rules).orderBy("page_id").collect()]
    assert got == list(urls.values())


def test_shards(docs, texts):
    got = balance_shards(docs.where("length(text) < 5000 or text is null"), shards=4).collect()
    assert len(got) == len(texts) - 1
    for s in range(4):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))
    size = [sum(r["size"] for r in got if r.shard == s) for s in range(4)]
    assert max(size) - min(size) < 0.1 * sum(size)


def test_packing(docs, texts):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from zlib import crc32

    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    got = pack_sequences(docs, path).collect()
    ids = {i: np.array(plain.encode(t or "", add_special_tokens=False).ids + [2], dtype="<u4") for i, t in texts}
    assert sum(r.length for r in got) == sum(map(len, ids.values()))
    used = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
        assert used.get(r.sequence_id, 0) == r.offset
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 1024 and len(used) <= -(-sum(map(len, ids.values())) // 1024) + 1


def test_packing_encodes_as_the_tokenizer_does():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, encoder, rng = Tokenizer.from_file(path), _encoder(path), random.Random(6)
    bits = ["the", " quick", "'ll", "  ", "\n", "\t", "\xa0", "日本語", "Ünïcode", " 12345", "<|endoftext|>", "<|endof", "🎉", "é", "²", "\r\n"]
    for text in ["".join(rng.choices(bits, k=rng.randint(0, 30))) for _ in range(500)] + [" " * 2_000_000, "a" * 100_000]:
        assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_evolution_beats_best_fit():
    rng = np.random.default_rng(3)  # three pieces fill a sequence exactly, which best fit misses
    cuts = [sorted(rng.integers(1, 500, 2).tolist()) for _ in range(30)]
    size = [x for a, b in cuts for x in (260 + a // 3, 260 + b // 3, 504 - a // 3 - b // 3)]
    packed = evolve(size, 1024, seed=1)
    assert sorted(i for b in packed for i in b) == list(range(90)) and max(sum(size[i] for i in b) for b in packed) <= 1024
    assert len(packed) < len(_best_fit([], range(90), size, 1024))


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(600, 8)))]
    rows += [(1000 + i, rows[5][1]) for i in range(30)] + [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, df.where(F.col("vec_id") % 50 == 0)).collect()
    hits = total = 0
    for q in {r.query_id for r in got}:
        mine = sorted((r.rank, r.vec_id) for r in got if r.query_id == q)
        far = sorted((float(np.linalg.norm(np.subtract(v, dict(rows)[q]))), i) for i, v in rows if v and len(v) == 8 and i not in (q, 2001, 2002))
        assert [r for r, _ in mine] == list(range(1, 11))
        hits, total = hits + len({i for _, i in mine} & {i for _, i in far[:10]}), total + 10
    assert hits >= 0.9 * total and {r.query_id for r in got} == {*range(0, 600, 50), 1000}


def test_empty_tables(spark, docs):
    none = docs.where("false").select("doc_id", "text")
    assert drop_repeated_passages(none).count() == drop_repeated_bytes(none).count() == near_duplicates(none).count() == 0
    assert balance_shards(none).count() == 0
    items = none.withColumnRenamed("doc_id", "item_id")
    assert find_contamination(none, items).count() == find_contamination(docs, items).count() == 0
    model = train_toxicity(none.withColumn("toxic", F.lit(1)))
    assert score_toxicity(none, model).count() == 0
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), [Rule("allow", "org")]).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(vectors, vectors).count() == 0
