"""Mix sources to target weights by repeating documents a Poisson number of times.

A source's repetition rate is its target size over its present size. Every
document is repeated a Poisson-distributed number of times with that mean. The
number comes from inverting the distribution at a point that a seeded hash of
the document fixes, so reruns and lost executors give the same mixture.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestar.llm.storage import stored

# Without target weights, a source weighs its present size to this power.
SMOOTHING = 0.5
# A greater rate is drawn as a sum of equal parts, each with a mean of at most this.
PART_MEAN = 16
# Terms of a part's distribution; what lies beyond is below the precision of a double.
TERMS = 80


def _distribution(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... of a Poisson variable."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))
    steps = F.aggregate(F.sequence(F.lit(1), F.lit(TERMS)), start, lambda x, k: F.struct(
        (x["p"] * mean / k).alias("p"),
        F.concat(x["sums"], F.array(F.element_at(x["sums"], -1) + x["p"] * mean / k)).alias("sums")))
    return steps["sums"]


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, source: str = "source",
                     epochs: float = 1.0) -> DataFrame:
    """``source`` and its ``rate``, the mean number of times its documents occur in the mixture.

    ``weights`` gives relative target sizes; sources that it leaves out get
    none. Without it, sources are levelled by ``SMOOTHING``. The mixture has
    ``epochs`` times the characters of ``docs``. A missing source is one of its own.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.length("text")).cast("double").alias("size")).where("size > 0")
    weight = F.pow("size", F.lit(SMOOTHING))
    if weights is not None:
        named = [F.struct(F.lit(k).alias("key"), F.lit(float(v)).alias("value")) for k, v in weights.items()]
        weight = F.coalesce(F.map_from_entries(F.array(*named))[F.col("source")], F.lit(0.0)) if named else F.lit(0.0)
    sizes = sizes.withColumn("weight", weight)
    total = sizes.agg(F.sum("size").alias("all"), F.sum("weight").alias("weights"))
    return sizes.join(F.broadcast(total)).select(
        "source", F.coalesce(F.try_divide(F.col("weight") * F.col("all") * epochs, F.col("weights") * F.col("size")),
                             F.lit(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, source: str = "source",
                epochs: float = 1.0, seed: int = 0, copy: str | None = "copy") -> DataFrame:
    """The mixture of ``docs`` in random order: its columns, and ``copy`` from 1 for each repetition.

    Pass ``copy=None`` to leave that column out. Rows repeated whole are
    repeated equally often. Sources without any text do not occur.
    """
    rates = repetition_rates(docs, weights, source, epochs)
    rates = rates.withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("rate") / PART_MEAN)).cast("int"))
    rates = stored(rates.withColumn("sums", _distribution(F.col("rate") / F.col("parts"))), "rates")
    rows = docs.select(F.struct("*").alias("doc")).join(rates, F.col(f"doc.`{source}`").eqNullSafe(rates["source"]))
    mark = F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text")
    rows = rows.select("doc", "parts", "sums", mark.alias("mark"))

    def drawn(part: Column) -> Column:
        point = F.shiftrightunsigned(F.xxhash64("mark", part), 11) / F.lit(float(2**53))
        return F.size(F.filter("sums", lambda x: x <= point))

    times = F.aggregate(F.sequence(F.lit(1), "parts"), F.lit(0), lambda n, part: n + drawn(part))
    copies = (rows.select("doc", "mark", times.alias("times")).where("times > 0")
              .select("doc", "mark", F.explode(F.sequence(F.lit(1), "times")).alias("copy"))
              .withColumn("place", F.xxhash64("copy", "mark")))
    shuffled = copies.repartition("place").sortWithinPartitions("place")
    return shuffled.select("doc.*", *([F.col("copy").alias(copy)] if copy else []))
