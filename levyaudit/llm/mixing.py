"""Mix the documents of several sources so that each gets its share of the words.

Weighted fair queueing: every source is shuffled, and each document has the
virtual time at which it would be served, its source's words so far divided by
the source's target. Served in order of that time, all sources run evenly, and
each reaches its target at time 1, where the word budget is used up. A source
whose target exceeds its size is served again from the start.

Running totals are built from per-bucket sums, so no source, however large, has
to be sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Buckets into which each source's shuffled order is cut for running totals.
BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of words, runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weights_in_turn(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Give the sources, in code point order with null last, the weights of ``cycle`` again and again."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")).cast("double"))


def source_targets(sources: DataFrame, max_passes: int) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)``: shares of all words by weight.

    A target stops at ``max_passes`` times its source's size, and what it can't
    use goes to the other sources by weight, until none is above its limit.
    """
    limit = F.col("source_size") * max_passes
    # in order of limit / weight, the sources that stop at their limit come first
    upto = Window.orderBy((limit / F.col("weight")).asc(), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy()
    ranked = (
        sources.withColumn("_all", F.sum("source_size").over(whole))
        .withColumn("_limits", F.sum(limit).over(upto))
        .withColumn("_others", F.sum("weight").over(whole) - F.sum("weight").over(upto))
        .withColumn("_full", F.col("_limits") + limit / F.col("weight") * F.col("_others") <= F.col("_all"))
    )
    used = F.sum(F.when(F.col("_full"), limit).otherwise(0)).over(whole)
    open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("weight"))).over(whole)
    share = F.least(limit.cast("double"), (F.col("_all") - used) * F.col("weight") / open_weight)
    return ranked.select("source", "source_size", F.when(F.col("_full"), limit.cast("double")).otherwise(share).alias("target"))


def schedule(
    docs: DataFrame, weights: Sequence[float] | DataFrame, max_passes: int = 3, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """Every document with its share in the mix.

    Adds ``mix_size`` (words), ``mix_source_size``, ``mix_target`` (of its
    source), ``mix_before`` (words of its source served before it in a pass)
    and ``mix_passes``, the number of times the mix takes it: in every pass in
    which its middle word is served by virtual time 1. A source's words in the
    mix therefore differ from its target by half a document at most.

    ``weights`` is a cycle of weights for the sources in code point order, null
    last, or a table ``(source, weight)`` of positive weights; sources missing
    there have weight 0 and are not taken. The order follows from ``seed`` and
    the ids alone. Documents without words are never taken; repeated rows count
    each; an empty input gives an empty result.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    sized = docs.withColumns({"mix_size": word_count(F.col(text_col)), "_key": key, "_bucket": F.pmod(key, F.lit(BUCKETS))})
    buckets = sized.groupBy(F.col(source_col).alias("source"), F.col("_bucket").alias("bucket")).agg(F.sum("mix_size").alias("words"))
    sources = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    if isinstance(weights, DataFrame):
        named = weights.select(F.col("source").alias("_name"), F.col("weight").cast("double").alias("weight"))
        weighted = sources.join(named, F.col("source").eqNullSafe(F.col("_name"))).drop("_name")
    else:
        weighted = weights_in_turn(sources, weights)
    targets = source_targets(weighted, max_passes).withColumnsRenamed({"source": "_source", "source_size": "_source_size", "target": "_target"})
    earlier = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    starts = buckets.select("source", "bucket", earlier.alias("_earlier")).join(
        targets, F.col("source").eqNullSafe(F.col("_source"))
    ).select(F.col("source").alias("_source"), F.col("bucket").alias("_at"), "_earlier", "_source_size", "_target")
    within = Window.partitionBy(source_col, "_bucket").orderBy("_key", id_col, "mix_size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("_within", F.sum("mix_size").over(within) - F.col("mix_size")).join(
        starts, F.col(source_col).eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_at")), "left"
    )
    before = F.col("_earlier") + F.col("_within")
    passes = F.floor((F.col("_target") - before - F.col("mix_size") / 2) / F.col("_source_size")) + 1
    return placed.select(
        *(F.col(c) for c in docs.columns), "mix_size", F.col("_source_size").alias("mix_source_size"),
        F.coalesce("_target", F.lit(0.0)).alias("mix_target"), before.alias("mix_before"),
        F.when(F.col("mix_size") > 0, F.coalesce(F.greatest(F.lit(0), F.least(F.lit(max_passes), passes)), F.lit(0)))
        .otherwise(0).cast("int").alias("mix_passes"),
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] | DataFrame, max_passes: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row each time a document is taken, in serving order.

    See :func:`schedule` for how often a document is taken.
    """
    taken = schedule(docs, weights, max_passes, seed).where("mix_passes > 0")
    served = taken.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.col("mix_passes") - 1)))
    time = (F.col("_pass") * F.col("mix_source_size") + F.col("mix_before") + F.col("mix_size")) / F.col("mix_target")
    return served.withColumn("_time", time).orderBy("_time", "doc_id").select(*docs.columns)
