"""Toxicity learned from document labels, located in sentences.

Labels say which documents are toxic, not where. Multiple-instance learning treats a
document as a bag of sentences: each sentence has its own probability, a document is toxic
unless every sentence is clean (noisy-or), and the sentence weights are fitted so that the
document probabilities match the labels. The same weights then point at the offending
sentences. A sentence without a weighted word is no evidence and counts as clean, so that
length alone never makes a text toxic. Features are hashed words, A-Z read as a-z.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import buffer_of, chunks, distinct, word_hashes, words_of

BITS = 18
_GAP = np.zeros(256, dtype=bool)
_GAP[:128] = [not chr(c).isalnum() for c in range(128)]
_STOP = np.zeros(256, dtype=bool)
_STOP[[ord(c) for c in ".!?\n"]] = True


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per hashed word and the bias of a sentence that holds a weighted one."""
    weights: np.ndarray
    bias: float


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashed words; where each sentence's words begin; each sentence's text; each sentence's byte span."""
    start, end, first = words_of(data, offsets, _GAP)
    word = (word_hashes(data, start, end, fold=True) >> np.uint64(64 - BITS)).astype(np.int32)
    stops = np.cumsum(_STOP[data])[start] if len(start) else start
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    new = np.ones(len(start), dtype=bool)
    new[1:] = (stops[1:] != stops[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(start)) - 1 if len(begin) else begin
    return word, begin, text[begin], start[begin], end[last]


def _bags(batches):
    for batch in batches:
        data, offsets = buffer_of(batch["text"])
        words, sizes = [], []
        for i in range(batch.num_rows):
            part = data[offsets[i]:offsets[i + 1]]
            word, begin, *_ = _sentences(part, np.array([0, len(part)]))
            words.append(word)
            sizes.append(np.diff(np.append(begin, len(word))).astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(words, pa.list_(pa.int32())),
                                          pa.array(sizes, pa.list_(pa.int32()))], names=["toxic", "words", "sizes"])


def train_toxicity(labelled: DataFrame, most_docs: int = 12_000, rounds: int = 200, rate: float = 0.1,
                   least_docs: int = 3, evidence: float = 5.0) -> ToxicityModel:
    """Fit on ``labelled (doc_id, text, toxic)``, at most ``most_docs`` rows of it, picked by a hash of the id.

    Rows without a label are left out. A word gets a weight if ``least_docs`` toxic documents or more hold
    it, and more of them than chance explains by ``evidence`` standard deviations.
    """
    some = labelled.where(F.col("toxic").isNotNull()).select(F.xxhash64("doc_id").alias("h"), "text",
                                                            F.col("toxic").cast("int").alias("toxic"))
    bound = some.select("h").orderBy("h").limit(most_docs).agg(F.max("h")).first()[0]
    bags = some.where(F.col("h") <= F.lit(bound)).select("toxic", "text") \
        .mapInArrow(_bags, "toxic int, words array<int>, sizes array<int>").toArrow()
    label = bags["toxic"].to_numpy()
    words, sizes = bags["words"].combine_chunks(), bags["sizes"].combine_chunks()
    word = words.flatten().to_numpy()
    doc_sentences, doc_words = sizes.value_lengths().to_numpy(), words.value_lengths().to_numpy()
    none = ToxicityModel(np.zeros(1 << BITS, dtype=np.float32), -4.0)
    if not len(word) or label.min() == label.max():
        return none
    doc_of_word = np.repeat(np.arange(len(label)), doc_words)
    sentence = np.repeat(np.arange(len(sizes.flatten())), sizes.flatten().to_numpy())
    seen, holder = np.divmod(distinct((word.astype(np.uint64) * np.uint64(len(label)) + doc_of_word.astype(np.uint64))),
                             np.uint64(len(label)))
    docs_with = np.bincount(seen.astype(np.int64), minlength=1 << BITS)
    toxic_with = np.bincount(seen.astype(np.int64), label[holder.astype(np.int64)], 1 << BITS)
    expected = docs_with * label.mean()
    telling = (toxic_with >= least_docs) & (toxic_with - expected > evidence * np.sqrt(expected * (1 - label.mean())))
    if not telling.any():
        return none
    # Each telling word counts once per sentence.
    pair = np.unique(sentence[telling[word]] * np.int64(1 << BITS) + word[telling[word]])
    names, word = np.unique(pair & ((1 << BITS) - 1), return_inverse=True)
    told, sentence = np.unique(pair >> BITS, return_inverse=True)
    doc = np.repeat(np.arange(len(label)), doc_sentences)[told]
    w, bias = np.zeros(len(names)), -4.0
    m, v, mb, vb = np.zeros_like(w), np.zeros_like(w), 0.0, 0.0
    for step in range(1, rounds + 1):
        z = np.bincount(sentence, w[word], len(doc)) + bias
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-9)), len(label)))
        toxic = np.maximum(1 - clean, 1e-6)
        slope = np.where(label[doc] == 1, -p * clean[doc] / toxic[doc], p) / len(label)
        g, gb = np.bincount(word, slope[sentence], len(names)) + 1e-4 * w, slope.sum()
        m, v, mb, vb = .9 * m + .1 * g, .99 * v + .01 * g * g, .9 * mb + .1 * gb, .99 * vb + .01 * gb * gb
        fix = np.sqrt(1 - .99 ** step) / (1 - .9 ** step)
        w -= rate * fix * m / (np.sqrt(v) + 1e-6)
        bias -= rate * fix * mb / (np.sqrt(vb) + 1e-6)
    weights = none.weights
    weights[names] = w
    return ToxicityModel(weights, float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``offending``.

    ``offending`` lists the sentences that reach the threshold by themselves, or the worst one of
    a document that only reaches it as a whole. Whole texts are scored; texts without a weighted
    word score 0. Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("score", "predicted", "offending")

    def run(batches):
        for batch in batches:
            data, offsets = buffer_of(batch["text"])
            scores, offending = [], []
            for i, j in chunks(offsets):
                part = data[offsets[i]:offsets[j]]
                word, begin, text, a, b = _sentences(part, offsets[i:j + 1] - offsets[i])
                weight = model.weights[word].astype(np.float64)
                z, told = (np.add.reduceat(x, begin) if len(word) else np.zeros(0) for x in (weight, (weight != 0).astype(int)))
                p = np.where(told > 0, 1 / (1 + np.exp(-np.clip(z + model.bias, -30, 30))), 0.0)
                score = 1 - np.exp(np.bincount(text, np.log1p(-np.minimum(p, 1 - 1e-12)), j - i))
                spans: list[list[str]] = [[] for _ in range(j - i)]
                worst = np.zeros(j - i)
                np.maximum.at(worst, text, p)
                for s in np.flatnonzero((score[text] >= threshold) & ((p >= threshold) | (p == worst[text]))):
                    spans[text[s]].append(part[a[s]:b[s]].tobytes().decode("utf-8", "replace"))
                scores.append(score)
                offending += spans
            score = np.clip(np.concatenate([np.zeros(0), *scores]), 0, 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score), pa.array((score >= threshold).astype(np.int32)),
                 pa.array(offending, pa.list_(pa.string()))], names=[*batch.schema.names, "score", "predicted", "offending"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, schema + ", score double, predicted int, offending array<string>")
