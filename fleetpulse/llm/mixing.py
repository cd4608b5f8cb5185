"""Mixing sources to target weights.

Words are summed per source. The wanted total is shared out by weight; a source
that would need more than ``max_epochs`` passes over its text stops there, and
what it could not take is shared by the others. Each document is then emitted
``floor(rate)`` times plus one hash-seeded Bernoulli copy whose probability is
the fraction of its source's rate.

A single draw of coins can miss a small source's target when its documents
differ much in length. ``SEEDS`` independent draws are therefore summed per
source in one pass, and each source uses the draw that comes nearest. Every
draw is a function of the document id and text, so reruns agree and a task
that runs again repeats its copies.

Defined results for odd rows: a null text has size 0; a null source is a source
of its own and comes last; rows that repeat both id and text draw the same
coin; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.sinks.tables import work_root

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_EPOCHS = 2.0
SEEDS = 32
MAX_BROADCAST_SOURCES = 10_000
WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights=WEIGHTS, share=SHARE, max_epochs=MAX_EPOCHS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for the per-source totals in ``sizes``.

    Sources by code point, null last, take the weights in turn. Sorting them by the
    weight at which each reaches its ceiling gives the water level in one pass: the
    first k sources are full and the rest share what is left in proportion.
    The windows run over one row per source, never over documents.
    """
    ranked = sizes.withColumn("k", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("k") % len(weights) + 1).cast("int"))
    every = Window.partitionBy()
    t = (ranked.withColumn("weight", weight)
         .withColumn("ceiling", max_epochs * F.col("source_size"))
         .withColumn("wanted", share * F.sum("source_size").over(every)))
    filling = Window.orderBy(F.col("ceiling") / F.col("weight"), "k")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    since = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # The level if this source and all that fill later were still open.
    t = t.withColumn("level", (F.col("wanted") - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0)))
                     / F.sum("weight").over(since))
    full = F.col("level") * F.col("weight") >= F.col("ceiling")
    t = t.withColumn("open_level", F.max(F.when(~full, F.col("level"))).over(every))
    target = F.when(full | F.col("open_level").isNull(), F.col("ceiling")).otherwise(F.col("open_level") * F.col("weight"))
    return t.select("source", "source_size", target.alias("target"))


def _copies(rate: Column, coin: Column) -> Column:
    return (F.floor(rate) + (coin < rate - F.floor(rate)).cast("long")).cast("long")


def _coin(key: Column, seed: Column) -> Column:
    """A number in [0, 1) that depends on the document and the seed alone."""
    return F.pmod(F.xxhash64(key, seed), F.lit(1 << 30)) / float(1 << 30)


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, key`` of every document, written once so that later passes count no words."""
    work_root(docs.sparkSession)  # sets the shared checkpoint folder
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"), _key().alias("key")).checkpoint()


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` beside their source's row of ``plan``, which is broadcast only while it has few sources."""
    plan = plan.withColumnRenamed("source", "plan_source")
    small = plan.limit(MAX_BROADCAST_SOURCES + 1).count() <= MAX_BROADCAST_SOURCES
    return rows.join(F.broadcast(plan) if small else plan, rows["source"].eqNullSafe(plan["plan_source"]))


def mixing_plan(counted: DataFrame, weights=WEIGHTS, share=SHARE, max_epochs=MAX_EPOCHS) -> DataFrame:
    """Per source: ``source_size``, ``target``, ``rate`` and the ``seed`` of its draw."""
    totals = counted.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    rated = source_targets(totals, weights, share, max_epochs).withColumn("rate", rate).checkpoint()
    drawn = _with_plan(counted.select("source", "size", "key"), rated).groupBy("plan_source").agg(
        F.first("source_size").alias("source_size"), F.first("target").alias("target"), F.first("rate").alias("rate"),
        *[F.sum(F.col("size") * _copies(F.col("rate"), _coin(F.col("key"), F.lit(s)))).alias(f"s{s}")
          for s in range(SEEDS)])
    misses = F.array(*[F.struct(F.abs(F.col(f"s{s}") - F.col("target")).alias("miss"), F.lit(s).alias("seed"))
                       for s in range(SEEDS)])
    return drawn.select(F.col("plan_source").alias("source"), "source_size", "target", "rate",
                        F.array_min(misses)["seed"].alias("seed")).checkpoint()


def mix_documents(docs: DataFrame, weights=WEIGHTS, share=SHARE, max_epochs=MAX_EPOCHS) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each repeated as often as the mix takes it."""
    plan = mixing_plan(word_counts(docs), weights, share, max_epochs).select("source", "rate", "seed")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "source", _key().alias("key"))
    copies = _copies(F.col("rate"), _coin(F.col("key"), F.col("seed"))).cast("int")
    return _with_plan(rows, plan).select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, beside its source's size and target."""
    counted = word_counts(spark.read.parquet(f"{data_dir}/documents.parquet"))
    copies = _copies(F.col("rate"), _coin(F.col("key"), F.col("seed")))
    return _with_plan(counted, mixing_plan(counted)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"))
