"""The training-text jobs over a folder of tables: ``documents``, ``labels``, ``pages`` and others.

Each job is a function of ``(spark, root)``, applies one operator to a whole table, and returns
digests (counts, hashes, ids) in place of the texts that the operator itself returns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_runs import drop_repeated_bytes
from .contamination import find_contamination
from .near_duplicates import near_duplicates
from .neighbours import nearest_neighbours
from .packing import pack_sequences
from .passages import drop_repeated_passages
from .periodic_runs import collapse_runs
from .perspectives import rotate_perspectives
from .shards import balance_shards
from .token_counts import token_prefixes
from .toxicity import ToxicityModel, score_toxicity, train_toxicity
from .url_rules import Rule, judge_urls

URL_RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
             Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


BLANKS = r"[\x20\x09-\x0D]+"


def _table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet").select(*columns)


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: str = "doc_id"):
    """A quarter of all documents, never trained on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return train_toxicity(docs.join(labels.select("doc_id", "toxic"), "doc_id").where(~held_out()))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity, learned from labels outside the held-out quarter."""
    docs = _table(spark, root, "documents", "doc_id", "text")
    model = toxicity_model(docs, _table(spark, root, "labels", "doc_id", "toxic"))
    return score_toxicity(docs, model).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                                              "score", "predicted", "offending")


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation, rendered once for each of its participants."""
    return rotate_perspectives(_table(spark, root, "conversations", "conv_id", "turn", "role", "text"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it."""
    return find_contamination(_table(spark, root, "documents", "doc_id", "text"),
                              _table(spark, root, "benchmark", "item_id", "text"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near-duplicates, and which one stays."""
    return near_duplicates(_table(spark, root, "documents", "doc_id", "text"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each page's url judged by the url rules."""
    return judge_urls(_table(spark, root, "pages", "page_id", "url"), URL_RULES)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1,024 tokens."""
    return pack_sequences(_table(spark, root, "documents", "doc_id", "text"), tokenizer_path())


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shard of sixteen; shards hold nearly equal bytes."""
    return balance_shards(_table(spark, root, "documents", "doc_id", "text")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def _words_sha256(text: str = "text"):
    """A hash of a text's words joined by one blank."""
    return F.sha2(F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " "), F.lit(" ")), 256)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once passages that stand earlier are removed."""
    left = drop_repeated_passages(_table(spark, root, "documents", "doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", _words_sha256().alias("kept_sha256"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    vectors = _table(spark, root, "embeddings", "vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document's bytes once 100-byte strings that stand earlier are removed."""
    left = drop_repeated_bytes(_table(spark, root, "documents", "doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens each document has, and whether that is more than 1,024."""
    counted = token_prefixes(_table(spark, root, "documents", "doc_id", "text"), tokenizer_path())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document's longest stuck phrase, how many it has, and digests of them all and of the text without them."""
    def line(r):
        return F.concat_ws(",", r["start"], r["length"], r["period"])

    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("period"))))
    found = collapse_runs(docs).withColumn("longest", longest).select(
        "*", F.col("longest.length"), (-F.col("longest.before")).alias("start"), (-F.col("longest.period")).alias("period"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "start", "length", "period",
        F.expr("1000 * length div period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        _words_sha256().alias("collapsed_sha256"))
