"""Judge urls by allow and block rules held in cascades of Bloom filters.

A cascade answers exactly whether a key is listed, for every key that the corpus holds. Its
first filter encodes the listed keys; the second encodes the corpus's keys that the first lets
through wrongly; the third the listed keys that the second catches wrongly, and so on until no
error is left. A few bits per rule replace a join of all urls with the rules. Built-in functions
only.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stage

#: Chance that a filter after the first lets a wrong key through, and the hashes it takes.
LATER_RATE, LATER_HASHES = 1 / 16, 4


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for ``host``, its subdomains, and paths that start with ``path``."""
    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class _Filter:
    words: tuple[int, ...]
    hashes: int
    seed: int

    def holds(self, key: Column) -> Column:
        words, bits = F.array(*[F.lit(w).cast("long") for w in self.words]), 64 * len(self.words)
        at = [F.pmod(F.xxhash64(key, F.lit(self.seed), F.lit(i)), F.lit(bits)) for i in range(self.hashes)]
        hit = [F.getbit(F.element_at(words, (F.floor(p / 64) + 1).cast("int")), (p % 64).cast("int")) == 1 for p in at]
        out = hit[0]
        for h in hit[1:]:
            out = out & h
        return out


def _encode(keys: DataFrame, count: int, rate: float, seed: int) -> _Filter:
    """A filter of ``keys (key)``; only its words reach the driver."""
    hashes = max(1, round(-math.log2(rate)))
    words = max(1, math.ceil(-count * math.log(rate) / math.log(2) ** 2 / 64))
    at = F.explode(F.array(*[F.pmod(F.xxhash64("key", F.lit(seed), F.lit(i)), F.lit(64 * words)) for i in range(hashes)]))
    got = keys.select(at.alias("p")).select(F.floor(F.col("p") / 64).alias("w"), (F.col("p") % 64).cast("int").alias("b")) \
        .groupBy("w").agg(F.bit_or(F.expr("shiftleft(1L, b)")).alias("bits")).collect()
    filled = {r.w: r.bits for r in got}
    return _Filter(tuple(filled.get(w, 0) for w in range(words)), hashes, seed)


def build_cascade(listed: DataFrame, corpus: DataFrame) -> list[_Filter]:
    """Filters that tell the keys of ``listed`` from all other keys of ``corpus``; both have one column ``key``."""
    inside = listed.distinct()
    outside = stage(corpus.distinct().join(F.broadcast(inside), "key", "left_anti"), "url-keys")
    n, m = inside.count(), outside.count()
    if not n:
        return []
    filters, rate = [], min(0.5, n / (m + 1))
    while n:
        filters.append(_encode(inside, n, rate, len(filters)))
        wrong = stage(outside.where(filters[-1].holds(F.col("key"))), "url-keys")
        inside, outside, n, rate = wrong, inside, wrong.count(), LATER_RATE
    return filters


def in_cascade(filters: list[_Filter], key: Column) -> Column:
    """Whether a key of the corpus is listed."""
    out = F.lit(False)
    for f in reversed(filters):
        out = f.holds(key) & ~out
    return out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; then up to ``?``, ``#`` or the end."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, upper, upper.lower()), path


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages (page_id, url)``.

    The longest rule that fits gives ``rule`` (host and path) and ``verdict``; a url that no rule
    lists is allowed. Null urls and urls without ``://`` have an empty host and path. Of two rules
    for the same host and path the blocking one holds.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    # A rule's key is its host and path; a url's keys are its own host ends and path beginnings of the same shapes.
    shapes = sorted({(r.host.count(".") + 1, len(r.path)) for r in rules}, key=lambda s: (-s[0], -s[1]))
    keys = F.array(*[F.when(F.length("path") >= n, F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, n)))
                     for labels, n in shapes]) if shapes else F.array().cast("array<string>")
    urls = urls.withColumn("keys", F.array_distinct(F.array_compact(keys)))
    spark = pages.sparkSession
    corpus = urls.select(F.explode("keys").alias("key"))

    def cascade(keys):
        return build_cascade(spark.createDataFrame([(k,) for k in sorted(keys)], "key string"), corpus)
    listed = cascade({r.host + r.path for r in rules})
    blocked = cascade({r.host + r.path for r in rules if r.verdict == "block"})
    fits = F.filter("keys", lambda k: in_cascade(listed, k))
    longest = F.array_max(F.transform(fits, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))["key"]
    judged = urls.withColumn("rule", longest)
    return judged.select("page_id", "host", "path", "rule",
                         F.when(F.col("rule").isNotNull() & in_cascade(blocked, F.col("rule")), "block")
                         .otherwise("allow").alias("verdict"))
