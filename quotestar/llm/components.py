"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every greater neighbour of a node to the least node around it."""
    around = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = around.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    return (around.where("low > high").join(least, "high")
            .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its lesser neighbours to the least of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    lesser = (edges.join(least, "high").where("low > least")
              .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return least.select("high", F.col("least").alias("low")).unionByName(lesser).distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the least node of its component, for all but the least nodes themselves.

    ``links`` holds pairs of longs ``a`` and ``b``. Every round is written to
    the shared folder; a chain of n nodes takes about log n rounds.
    """
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .distinct())
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("label"))
        edges, before = stored(_small_star(_large_star(edges)), "stars"), state
