"""Each operator applied to its whole stored table, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.llm import ann, bpe, mixing, ngrams, pieces, repeats, secrets, tokenfile, topk, toxicity
from seatledger.session import scratch_folder


def documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/documents.parquet")


def embeddings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/embeddings.parquet")


def mix_sources(spark: SparkSession, path: str) -> DataFrame:
    """Words taken from every document to reach its source's target in the mix."""
    return mixing.mix_sizes(documents(spark, path))


def top_products(spark: SparkSession, path: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth vector with all others."""
    return topk.top_products(embeddings(spark, path), F.col("vec_id") % 100 == 0, k=10)


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The five nearest neighbours by cosine of every fiftieth vector among all others."""
    return ann.nearest(embeddings(spark, path), F.col("vec_id") % 50 == 0, k=5)


def scan_secrets(spark: SparkSession, path: str) -> DataFrame:
    """Credentials in every document, with the parts that complete each other."""
    return secrets.secret_report(documents(spark, path))


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def store_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Write the token ids of all documents, and report where each lies with a checksum of what is stored."""
    folder = scratch_folder(spark, "token-ids")
    tokenfile.write_tokens(documents(spark, path), folder, vocabulary("word_bpe_49k.json"), end_id=2)
    return tokenfile.read_tokens(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encode_documents(spark: SparkSession, path: str) -> DataFrame:
    """Encode and decode every document with a byte-level vocabulary."""
    return bpe.round_trip_report(documents(spark, path), vocabulary("byte_bpe_multi_50k.tiktoken"))


def encode_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Encode and decode every document with a vocabulary of word pieces."""
    return pieces.round_trip_report(documents(spark, path), vocabulary("piece_bpe_32k.model"))


def remove_repeats(spark: SparkSession, path: str) -> DataFrame:
    """What every document keeps once strings of 50 bytes that an earlier one has are gone."""
    return repeats.remove_repeats(documents(spark, path)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """The component of near copies that every document belongs to."""
    return ngrams.near_duplicates(documents(spark, path))


def held_out() -> Column:
    """True for the fifth of all documents that no classifier may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def score_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """How toxic every document is, by a classifier trained on the labelled documents that are not held out."""
    docs = documents(spark, path)
    model = toxicity.fit(docs, spark.read.parquet(f"{path}/labels.parquet").filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
