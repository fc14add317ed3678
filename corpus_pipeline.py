"""From raw documents to training sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents that go
on, with the columns they came with; the last returns their places in the
packed sequences. :func:`run` writes each stage's result to the cluster's
shared folder before the next one reads it, so a lost executor repeats one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from playerlens.llm.common import stored
from playerlens.llm.exact_dedup import drop_exact_duplicates
from playerlens.llm.near_duplicates import drop_near_duplicates
from playerlens.llm.packing import pack, token_pieces
from playerlens.llm.secret_scan import redact_live_secrets
from playerlens.llm.toxicity import severity, train


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that more likely have a toxic grade than none."""
    model = train(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return docs.where(~severity(F.col("text"), model)["toxic"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mask live-looking secrets in the texts; every document stays."""
    redacted = redact_live_secrets(docs)
    return redacted.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens."""
    return pack(token_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
