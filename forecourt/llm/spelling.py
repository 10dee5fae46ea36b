"""Group spelling variants: rare words under the frequent word that is one letter away.

Words are counted over all texts. Two words one letter apart agree on the first or the last half
of their letters, so every word is sent to the groups of its halves, hashed into parts of bounded
size, and each part is searched with a full-text index (see ``letter_index``). A word's form is
the most frequent word near it, if that is frequent enough; forms can have forms, and the last
one is the word's root.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage
from .letter_index import one_error_after

#: Letters in one index, and distinct words that a task counts before it passes them on.
PART_LETTERS, COUNTED_WORDS = 1 << 18, 500_000


def count_words(docs: DataFrame, letters: int = 6) -> DataFrame:
    """``(word, n)``: how often each run of at least ``letters`` Latin letters occurs in ``text``, A-Z read as a-z.

    Letters are A-Z, a-z and U+00C0 to U+00FF. A null text has no words.
    """
    run_of_letters = re.compile(f"[A-Za-zÀ-ÿ]{{{letters},}}")

    def table(seen: Counter) -> pa.RecordBatch:
        folded = Counter()
        for word, n in seen.items():
            folded[word.encode().lower()] += n
        return pa.RecordBatch.from_arrays([pa.array(folded, pa.binary()).cast(pa.string()), pa.array(folded.values(), pa.int64())],
                                          names=["word", "n"])

    def run(batches):
        seen = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(run_of_letters.findall(text.as_py() or ""))
                if len(seen) >= COUNTED_WORDS:
                    yield table(seen)
                    seen = Counter()
        yield table(seen)
    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame, part_letters: int = PART_LETTERS) -> DataFrame:
    """``(word, near, near_n)``: ordered pairs of words that differ by one letter inserted, deleted or replaced.

    ``words (word, n)`` are distinct and have two letters or more.
    """
    size = F.char_length("word")
    parts = (words.agg(F.sum(size)).first()[0] or 0) * 4 // part_letters + 1
    half = F.floor(size / 2).cast("int")
    # Read from the start, a search takes the first half as it stands; read from the end, the rest. Words one letter
    # shorter or longer may have halves of another length, so a word also stands in the group where theirs look.
    ways = F.array(F.struct(F.lit(False).alias("reversed"), F.col("word").alias("text"), half.alias("exact")),
                   F.struct(F.lit(True).alias("reversed"), F.reverse("word").alias("text"), (size - half).alias("exact")))
    sent = words.select("n", size.alias("size"), F.explode(ways).alias("way")).select("n", "size", "way.*")
    lengths = F.when(F.col("reversed"), F.array(F.expr("size div 2"), F.expr("(size + 1) div 2"), F.expr("(size + 2) div 2"))) \
        .otherwise(F.array(F.expr("(size - 1) div 2"), F.expr("size div 2"), F.expr("(size + 1) div 2")))
    sent = sent.withColumn("length", F.explode(F.array_distinct(lengths))) \
        .withColumn("part", F.pmod(F.xxhash64("length", F.expr("left(text, length)")), F.lit(parts))) \
        .groupBy("reversed", "part", "text").agg(F.max(F.col("length") == F.col("exact")).alias("asks"),
                                                 F.first("exact").alias("exact"), F.first("n").alias("n"))

    def search(key, table):
        texts = table["text"].to_pylist()
        asked = np.flatnonzero(table["asks"].to_numpy())
        word, near = one_error_after(texts, asked, table["exact"].to_numpy()[asked])
        if key[0].as_py():
            texts = [t[::-1] for t in texts]
        names = pa.array(texts, pa.string())
        return pa.table({"word": names.take(word), "near": names.take(near), "near_n": table["n"].combine_chunks().take(near)})
    return sent.groupBy("reversed", "part").applyInArrow(search, "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` from ``forms (word, form)``: where following the forms ends. Each round doubles the steps taken."""
    roots = stage(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), "spelling-roots")
        moved = roots.where("moved").limit(1).count()
        roots = roots.drop("moved")
        if not moved:
            return roots


def spelling_variants(docs: DataFrame, letters: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)`` for every word of the texts that is long and frequent enough.

    Words are runs of at least ``letters`` (2 or more) Latin letters that occur ``least`` times or more; A-Z count
    as a-z. ``n_near`` counts the words one letter away. ``form`` is the most frequent of them, on a tie the first in
    code-point order, if it occurs ``times`` (2 or more) times as often as the word; else it is null. ``root`` is where
    following the forms ends, the word itself if it has none. Null and empty texts have no words.
    """
    if letters < 2 or times < 2:
        raise ValueError("words need two letters, and forms must be more frequent than their variants")
    words = stage(count_words(docs, letters).where(F.col("n") >= least), "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best"))
    frequent = -F.col("best.n") >= times * F.col("n")
    found = stage(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("best.form")).alias("form"),
        F.when(frequent, -F.col("best.n")).alias("form_n")), "near-words")
    return found.join(_roots(found.where(F.col("form").isNotNull())), "word", "left") \
        .withColumn("root", F.coalesce("root", "word"))
