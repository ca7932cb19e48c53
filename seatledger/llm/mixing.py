"""Mix text sources to target weights, in equal blocks of words.

Every source gets a target number of words from its weight; no target exceeds
``cap`` times what the source holds, and what that cuts off is shared again
among the others by weight.  The targets are then turned into whole blocks of
``block_words`` words by Sainte-Lague apportionment: the next block always goes
to the source with the highest quotient ``target / (2 * blocks + 1)``.  Within
a source the blocks are dealt to shards of documents in the same way, so a
source of any size is selected by many tasks.

A shard lays its documents end to end in a seeded random order, repeats that
line as often as needed, and its quota of ``q`` blocks is the first
``q * block_words`` words of it.  So nearly every document is taken whole, once
or more; only the one at the end of the quota is cut.

Null texts and texts without words have size 0 and are never taken.  A null
source is a source of its own, last in order.  Repeated rows count as separate
documents.  An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatledger.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SOURCE = ["_mix_null", "_mix_source"]
SHARD = [*SOURCE, "_mix_shard"]


@dataclass(frozen=True)
class Recipe:
    """``weights`` repeat over the sources in code-point order; ``share`` is the size of the mix."""

    weights: Sequence[float] = (5, 2, 1)
    share: float = 1.5
    cap: float = 2.0
    block_words: int = 16
    shard_words: int = 1 << 21
    seed: int = 7


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _keyed(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Add each row's source key, size and place in the seeded order."""
    return (
        docs.withColumn("_mix_null", F.col("source").isNull())
        .withColumn("_mix_source", F.coalesce("source", F.lit("")))
        .withColumn("_mix_size", word_count(F.col("text")))
        .withColumn("_mix_order", F.xxhash64(F.lit(recipe.seed), F.col("doc_id")))
    )


def source_targets(sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Add ``target`` and ``quota`` (whole blocks) to one row per source with its ``source_size``."""
    everyone = Window.partitionBy()
    by_name = Window.orderBy(*SOURCE)
    fullness = Window.orderBy("_fill", *SOURCE).rowsBetween(Window.unboundedPreceding, -1)
    weights = F.array(*[F.lit(float(w)) for w in recipe.weights])
    spread = (
        sizes.withColumn("_weight", F.element_at(
            weights, (F.row_number().over(by_name) - 1) % len(recipe.weights) + 1))
        .withColumn("_cap", F.col("source_size") * F.lit(float(recipe.cap)))
        .withColumn("_fill", F.col("_cap") / F.col("_weight"))
        .withColumn("_all", F.sum("source_size").over(everyone) * F.lit(float(recipe.share)))
        # The level at which this source and all fuller ones would share what the earlier ones leave.
        .withColumn("_level", F.try_divide(
            F.col("_all") - F.coalesce(F.sum("_cap").over(fullness), F.lit(0.0)),
            F.sum("_weight").over(everyone) - F.coalesce(F.sum("_weight").over(fullness), F.lit(0.0))))
        .withColumn("_water", F.max(F.when(F.col("_fill") >= F.col("_level"), F.col("_level"))).over(everyone))
        .withColumn("target", F.least("_cap", F.coalesce(F.col("_water") * F.col("_weight"), F.col("_cap"))))
        .withColumn("_seats", F.round(F.sum("target").over(everyone) / recipe.block_words).cast("long"))
    )
    return apportion(spread, [], SOURCE, "target", "_seats", "quota").drop(
        "_weight", "_cap", "_fill", "_all", "_level", "_water", "_seats")


def apportion(rows: DataFrame, group: Sequence[str], keys: Sequence[str], votes: str, seats: str,
              out: str) -> DataFrame:
    """Add ``out``: each row's whole seats out of its group's ``seats``, by highest quotients.

    With V votes, S rows and N seats, every seat that the divisor ``V / (N - S/2)``
    grants is certain, and at most about S seats remain.  So only the next few
    quotients of each row are ranked, however many seats there are.  Ties go to
    the smaller key.
    """
    part = Window.partitionBy(*group)
    ranked = Window.partitionBy(*group).orderBy(F.desc("_quotient"), *keys, "_seat")
    certain = F.floor(F.try_divide(F.col(votes) * (F.col(seats) - F.col("_rows") / 2), F.col("_votes")) - 0.5)
    open_seats = F.ceil(F.coalesce(F.try_divide(F.col(votes) * F.col("_rows"), F.col("_votes")), F.lit(0.0))) + 3
    columns = [c for c in rows.columns if c not in keys]
    return (
        rows.withColumn("_votes", F.sum(votes).over(part)).withColumn("_rows", F.count(F.lit(1)).over(part))
        .withColumn("_certain", F.greatest(F.coalesce(certain, F.lit(0)), F.lit(0)).cast("long"))
        .withColumn("_left", F.col(seats) - F.sum("_certain").over(part))
        .withColumn("_seat", F.explode(F.sequence(F.lit(1).cast("long"), open_seats.cast("long"))))
        .withColumn("_quotient", F.col(votes) / (2 * (F.col("_certain") + F.col("_seat")) - 1))
        .withColumn("_won", (F.row_number().over(ranked) <= F.col("_left")) & (F.col(votes) > 0))
        .groupBy(*keys)
        .agg(*[F.first(c).alias(c) for c in columns],
             (F.first("_certain") + F.count_if("_won")).alias(out))
    )


def _taken(docs: DataFrame, recipe: Recipe, sized: DataFrame) -> DataFrame:
    """Add ``_mix_source_size``, ``_mix_target`` and ``_mix_taken`` to the keyed rows of ``docs``."""
    sources = source_targets(sized.groupBy(*SOURCE).agg(F.sum("_mix_size").alias("source_size")), recipe)
    sources = sources.withColumn("_shards", F.greatest(
        F.lit(1), F.ceil(F.col("source_size") / recipe.shard_words)).cast("long"))

    def sharded(rows: DataFrame) -> DataFrame:
        return rows.join(sources, SOURCE).withColumn(
            "_mix_shard", F.pmod(F.xxhash64("_mix_order", F.lit("shard")), F.col("_shards")))

    shards = sharded(sized).groupBy(*SHARD).agg(
        F.sum("_mix_size").alias("_length"), F.first("quota").alias("_source_quota"))
    shards = apportion(shards, SOURCE, SHARD, "_length", "_source_quota", "_quota").withColumn(
        "_words", F.least(F.col("_quota") * recipe.block_words,
                          F.floor(F.col("_length") * F.lit(float(recipe.cap))))).select(*SHARD, "_length", "_words")
    line = Window.partitionBy(*SHARD).orderBy("_mix_order", "_mix_size").rowsBetween(
        Window.unboundedPreceding, -1)
    rounds = F.coalesce(F.floor(F.try_divide(F.col("_words"), F.col("_length"))), F.lit(0))
    rest = F.col("_words") - rounds * F.col("_length") - F.coalesce(F.sum("_mix_size").over(line), F.lit(0))
    return (
        sharded(docs).join(shards, SHARD)
        .withColumn("_mix_taken", rounds * F.col("_mix_size")
                    + F.greatest(F.lit(0), F.least(F.col("_mix_size"), rest)))
        .withColumnsRenamed({"source_size": "_mix_source_size", "target": "_mix_target"})
        .drop("quota", "_shards", "_length", "_words", "_mix_shard")
    )


def mix_sizes(docs: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """How many words of each document the mix takes, repeats counted, beside its source's target."""
    sized = materialize(_keyed(docs.select("doc_id", "source", "text"), recipe).drop("text", "source"))
    return _taken(sized, recipe, sized).select(
        "doc_id", F.col("_mix_size").alias("size"), F.col("_mix_source_size").alias("source_size"),
        F.col("_mix_target").alias("target"), F.col("_mix_taken").cast("long").alias("taken"))


def mix_documents(docs: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """The mix itself: a document taken several times gives as many rows, a cut one its first words."""
    keyed = _keyed(docs, recipe)
    sized = materialize(keyed.select(*SOURCE, "_mix_size", "_mix_order"))
    words = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    size, taken = F.col("_mix_size"), F.col("_mix_taken")
    piece = F.least(size, taken - F.col("_copy") * size)
    return (
        _taken(keyed, recipe, sized).filter(taken > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((taken - 1) / size))))
        .withColumn("text", F.when(piece == size, F.col("text")).otherwise(
            F.array_join(F.slice(words, F.lit(1), piece.cast("int")), "")))
        .select(*docs.columns)
    )
