"""Prepare a training corpus: filter, de-duplicate, redact, mix and encode documents.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the stored tables, and
works on all documents that the stage before it kept.  Stages are written as
Parquet and read again, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.llm import bpe, mixing, ngrams, secrets, toxicity
from seatledger.llm.queries import held_out, vocabulary
from seatledger.session import scratch_folder, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out()))
    return docs.filter(toxicity.score(F.col("text"), model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Of equal rows one stays.  Documents without words or without an id are no copies of others.
    """
    copies = stored(ngrams.near_duplicates(docs).filter("component_id < doc_id").select("doc_id").distinct(), "copies")
    kept = docs.join(copies, "doc_id", "left_anti")
    # Only rows whose id comes again can be equal, so no other text is shuffled.
    again = stored(docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated")
    same = F.col("doc_id").eqNullSafe(F.col("repeated"))
    again = again.withColumnRenamed("doc_id", "repeated")
    return kept.join(again, same, "left_anti").unionByName(
        kept.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    redacted = docs.withColumn("text", secrets.redact_secrets(F.col("text")))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in the proportions of the mix; some come twice."""
    mixed = mixing.mix_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    texts = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    coded = bpe.round_trip(texts.withColumn("_sha", F.sha2("text", 256)), path)
    return coded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"),
                        F.col("ids").alias("token_ids"), (F.sha2("decoded", 256) == F.col("_sha")).alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents, each from what the one before it wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        written = scratch_folder(spark, name)
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
