"""The corpus operators applied to a folder of tables, with production settings.

Each function takes ``(spark, base_dir)`` and covers the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from playerlens.llm import byte_pairs, whitening
from playerlens.llm.byte_tokens import read_ranks
from playerlens.llm.exact_dedup import exact_duplicates
from playerlens.llm.license_scan import find_notices
from playerlens.llm.near_duplicates import near_duplicates
from playerlens.llm.packing import pack, token_pieces
from playerlens.llm.secret_scan import KINDS, OPAQUE, secret_findings
from playerlens.llm.toxicity import severity, train
from playerlens.llm.vector_search import nearest
from playerlens.llm.word_tokens import decode, encode, read_tokenizer


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which copy stays."""
    return exact_duplicates(_table(spark, base_dir, "documents"), hash_all=True)


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets per document: counts by kind, a digest of the pattern matches and all spans."""
    found = secret_findings(_table(spark, base_dir, "documents"))

    def spans(findings: Column) -> Column:
        kind = lambda f: F.element_at(F.array(*map(F.lit, KINDS)), f["kind"] + 1)
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", kind(f), f["start"], f["end"])), ",")

    count = lambda name: F.size(F.filter("findings", lambda f: f["kind"] == KINDS.index(name))).cast("long")
    matched = F.filter("findings", lambda f: f["kind"] != OPAQUE)
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(spans(matched), 256).alias("base_sha256"),
        spans(F.col("findings")).alias("spans"),
        F.size(F.filter("findings", lambda f: f["live"])).alias("n_live"),
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in sequences of 2048 tokens."""
    return pack(token_pieces(_table(spark, base_dir, "documents")))


def word_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    model = read_tokenizer()
    encoded = encode(_table(spark, base_dir, "documents").select("doc_id", "text"), model).select("doc_id", "ids")
    return encoded.withColumn("decoded", decode(F.col("ids"), model)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected severity of every document and whether it counts as toxic."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    model = train(docs, _table(spark, base_dir, "labels"))
    return docs.select("doc_id", severity(F.col("text"), model).alias("found")).select("doc_id", "found.*")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by sharing at least 80 % of their 5-word shingles."""
    return near_duplicates(_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every 50th one."""
    return nearest(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every license notice in the documents, with its span and how much of the notice is there."""
    return find_notices(_table(spark, base_dir, "documents"))


def byte_pair_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-level token count of every document, with digests of its ids and of the bytes they decode to."""
    ranks = read_ranks()
    encoded = _table(spark, base_dir, "documents").select("doc_id", byte_pairs.encode(F.col("text"), ranks).alias("tokens"))
    return encoded.withColumn("decoded", byte_pairs.decode(F.col("tokens"), ranks)).select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's first 4 whitened components, in steps of 1/256 of the given values.

    ``deviation`` tells how far the vector is from the mean, in whole numbers; null beyond their range."""
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    rows = whitening.usable_vectors(_table(spark, base_dir, "embeddings"), "embedding").select("vec_id", steps.alias("x"))
    model = whitening.fit(rows, "x", components=4)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    sums = F.array(*[F.lit(int(s)) for s in model.sums])
    squares = F.transform(F.zip_with("x", sums, lambda x, s: F.lit(model.n) * x - s), lambda d: F.try_multiply(d, d))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), F.try_add)
    explained = F.array(*[F.lit(float(v / model.total) if model.total else None) for v in model.variances])
    found = rows.select("vec_id", deviation.alias("deviation"), F.posexplode(whitening.whitened(F.col("x"), model)).alias("at", "whitened"))
    return found.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(whitening.identity_error(rows, "x", model)).alias("identity_error"),
    )
