"""Mixing sources to target weights by apportioning equal-token blocks.

The corpus is thought of as blocks of ``block_words`` words. Each source has a
target number of words from its weight. Blocks go to sources, and then to the
shards of each source, by the Sainte-Lague method: seat ``k`` of a party costs
a quotient of ``claim / (2k - 1)`` and the highest quotients win. Inside a
shard the documents lie end to end in a seeded order. After as many whole
passes as fit in the shard's quota, its remaining words are the first of that
order, so documents stay whole but for the last one reached in each shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.text import settled, space_words, table


def apportion(parties: DataFrame, group: str, party: str, claim: str, seats: str) -> DataFrame:
    """Seats of each party of each group by highest quotients: ``group, party, quota``.

    Claims bound every party's seats from below and above to within the
    number of parties, so only that many quotients are ever listed and ranked.
    Ties go to the smaller party. A group without claims gives no seats.
    """
    whole = Window.partitionBy(group)
    slack = F.count(F.lit(1)).over(whole) / 2 + 1
    per_claim = F.when(F.sum(claim).over(whole) > 0, 1 / F.sum(claim).over(whole)).otherwise(0.0)
    at_least = F.floor(F.col(claim) * F.greatest(F.col(seats) - slack, F.lit(0)) * per_claim + 0.5)
    at_most = F.floor(F.col(claim) * (F.col(seats) + slack) * per_claim + 0.5)
    bounded = parties.select(group, party, claim, seats, at_least.alias("sure"), at_most.alias("most"))
    spare = F.col(seats) - F.sum("sure").over(whole)
    listed = bounded.withColumn("spare", spare).withColumn(
        "seat", F.explode_outer(F.when(F.col("most") > F.col("sure"), F.sequence(F.col("sure") + 1, F.col("most"))))
    )
    best = Window.partitionBy(group).orderBy(F.desc_nulls_last("quotient"), F.asc_nulls_last(party), "seat")
    ranked = listed.withColumn("quotient", F.col(claim) / (2 * F.col("seat") - 1)).withColumn(
        "won", F.col("seat").isNotNull() & (F.row_number().over(best) <= F.col("spare"))
    )
    return ranked.groupBy(group, party).agg((F.max("sure") + F.sum(F.col("won").cast("long"))).alias("quota"))


def source_targets(sources: DataFrame, weights: Sequence[float], most_repeats: float) -> DataFrame:
    """Target words per source: ``place, source, source_size, target``.

    ``sources`` has ``source`` and ``source_size``. Weights are dealt to the
    sources in code-point order, null last, over and over. A target never
    exceeds ``most_repeats`` times its source; what the capped sources cannot
    take is shared among the others by weight. The level at which the others
    meet is found in one ordered pass, as capping only ever grows in the order
    of cap per weight.
    """
    everything = Window.partitionBy("corpus")
    placed = sources.withColumn("corpus", F.lit(0)).withColumn(
        "place", F.row_number().over(everything.orderBy(F.asc_nulls_last("source")))
    )
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") - 1) % len(weights) + 1)
    weighed = placed.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most_repeats))
    before = everything.orderBy(F.col("cap") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    marked = weighed.withColumn("capped", F.col("cap") / F.col("weight") <= left / sharing)
    rest = F.sum("source_size").over(everything) - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(
        everything
    )
    open_weight = F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("capped"), F.col("cap")).otherwise(
        F.col("weight") * rest / F.when(open_weight > 0, open_weight)
    )
    return marked.select("corpus", "place", "source", "source_size", target.alias("target"))


def mix(
    docs: DataFrame,
    row_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: Sequence[float] = (5, 2, 1),
    most_repeats: float = 3.0,
    block_words: int = 16,
    shard_words: int = 1 << 20,
    seed: int = 42,
) -> DataFrame:
    """How many words of each document the mixture takes, repeats counted.

    Returns one row per row of ``docs``: ``doc_id, source, size, source_size,
    target, taken, passes``. ``taken`` stands for as many whole copies as
    ``size`` fits into it, and then for the document's first words; ``passes``
    of the copies come from whole passes. No document is taken more than
    ``most_repeats`` times over, rounded up.

    Null, empty and blank texts have size 0 and give nothing. Null sources
    are one source, last in order. Rows that repeat an id are documents of
    their own; rows equal in id and size are interchangeable. An empty table
    gives an empty result. Other columns of ``docs`` are ignored, whatever
    their names.
    """
    sized = settled(
        docs.select(
            F.col(row_id).alias("doc_id"),
            F.col(source).alias("source"),
            F.size(space_words(F.col(text))).cast("long").alias("size"),
        )
    )
    sources = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats
    ).withColumn("blocks", F.round(F.sum("target").over(Window.partitionBy("corpus")) / block_words))
    quotas = apportion(sources, "corpus", "place", "target", "blocks").select("place", "quota")
    sources = settled(
        sources.join(quotas, "place").withColumn(
            "shards", F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))
        )
    )

    def drawn(what: int) -> Column:
        return F.xxhash64(F.lit(seed + what), F.col("doc_id").cast("string"), F.col("size"))

    known = sources.select(F.col("source").alias("of"), "place", "source_size", "target", "quota", "shards")
    dealt = sized.join(known, F.col("source").eqNullSafe(F.col("of"))).withColumn("shard", F.pmod(drawn(0), F.col("shards")))
    shards = dealt.groupBy("place", "shard").agg(F.sum("size").alias("shard_size"), F.max("quota").alias("blocks"))
    shard_quotas = apportion(shards, "place", "shard", "shard_size", "blocks")
    wanted = F.least(F.col("quota") * block_words, F.floor(F.col("shard_size") * most_repeats))
    passes = F.when(F.col("shard_size") > 0, F.floor(wanted / F.col("shard_size"))).otherwise(0)
    plan = (
        shards.join(shard_quotas, ["place", "shard"])
        .select("place", "shard", "shard_size", wanted.alias("wanted"), passes.alias("passes"))
    )

    order = Window.partitionBy("place", "shard").orderBy(drawn(1), "doc_id", "size")
    laid = dealt.drop("of", "quota", "shards").withColumn(
        "end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    left = F.col("wanted") - F.col("passes") * F.col("shard_size")
    extra = F.least(F.greatest(left - (F.col("end") - F.col("size")), F.lit(0)), F.col("size"))
    return laid.join(plan, ["place", "shard"]).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("passes") * F.col("size") + extra).cast("long").alias("taken"),
        F.col("passes").cast("long").alias("passes"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document when the sources are mixed 5 : 2 : 1, each repeated at most three times."""
    return mix(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "passes"
    )
