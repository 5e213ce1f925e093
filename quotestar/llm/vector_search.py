"""Exact top-k search by inner product with one k-d tree per shard.

Vectors are dealt into shards of bounded size, and each shard builds a k-d tree
of median splits whose nodes keep the tight box around their vectors. The box
gives the greatest inner product any vector inside can reach, so a search
visits nodes best first and stops at the k-th score found. Every query is first
searched in one shard only; the k-th score from there bounds its search of all
others.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestar.llm.storage import stored

LEAF_ROWS = 256
SHARD_ROWS = 16_384
# Queries that meet a shard in one task.
BLOCK_QUERIES = 8_192

_HITS = "query_id long, vec_id long, score long"


class BoxTree:
    """K-d tree over integer vectors, split at the median of the widest dimension."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.low, self.high, self.parts = [], [], []
        self._grow(ids, rows, leaf_rows)
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _grow(self, ids: np.ndarray, rows: np.ndarray, leaf_rows: int) -> int:
        node, low, high = len(self.parts), rows.min(axis=0), rows.max(axis=0)
        self.low.append(low)
        self.high.append(high)
        self.parts.append((ids, rows))
        widest = int((high - low).argmax())
        if len(ids) > leaf_rows and high[widest] > low[widest]:
            middle = len(ids) // 2
            order = np.argpartition(rows[:, widest], middle)
            self.parts[node] = [self._grow(ids[half], rows[half], leaf_rows)
                                for half in (order[:middle], order[middle:])]
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The greatest inner product each node's box allows, a row per query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int,
               least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows that reach ``least``, without the query's own."""
        ids, scores = np.empty(0, np.int64), np.empty(0, query.dtype)
        ahead = [(-bounds[0], 0)]
        while ahead and -ahead[0][0] >= least:
            part = self.parts[heapq.heappop(ahead)[1]]
            if isinstance(part, list):
                for child in part:
                    heapq.heappush(ahead, (-bounds[child], child))
                continue
            found = part[1] @ query
            near = (found >= least) & (part[0] != query_id)
            ids, scores = np.append(ids, part[0][near]), np.append(scores, found[near])
            if len(ids) >= k:
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    least = max(least, scores[-1])
        return ids, scores


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows as floats where every inner product stays exact in them, as integers otherwise."""
    rows = np.stack(vectors.to_numpy()).astype(np.int64)
    return rows.astype(np.float64) if float(np.abs(rows.astype(np.float64)).max()) ** 2 * rows.shape[1] < 2**52 else rows


def _search_shard(k: int):
    def run(key: tuple, rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        everything = _matrix(pd.concat([rows["vector"], queries["vector"]]))
        tree = BoxTree(rows["vec_id"].to_numpy(), everything[:len(rows)])
        asked = everything[len(rows):]
        least = queries["least"].astype("float64").fillna(-np.inf).to_numpy()
        hits = []
        for first in range(0, len(asked), 512):
            bounds = tree.bounds(asked[first:first + 512])
            for i, row in enumerate(bounds, first):
                query_id = int(queries["vec_id"].iat[i])
                ids, scores = tree.search(query_id, asked[i], row, k, least[i])
                hits.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores.astype(np.int64)}))
        return pd.concat(hits)
    return run


def _meet(shards: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search each query in the shard its row names, a block of queries at a time."""
    keys = ["size", "shard", "block"]
    blocks = queries.select(*keys).distinct()
    queries = queries.toDF(*queries.columns)  # new references, as both sides come from the same rows
    return (shards.join(blocks, ["size", "shard"]).groupBy(*keys).cogroup(queries.groupBy(*keys))
            .applyInPandas(_search_shard(k), _HITS))


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def exact_top_k(vectors: DataFrame, is_query, k: int = 20, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The k highest inner products of each query with every other row.

    ``vectors`` holds ``vec_id`` and ``vector`` (array of long); ``is_query``
    is a condition that picks the query rows. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; equal scores go to the smaller
    ``vec_id``, and a query with fewer candidates gets them all. Only vectors
    of the query's length are candidates. Rows without vec_id or with an empty
    or missing vector take no part; rows repeated whole count once.
    """
    rows = (vectors.where("vec_id is not null and size(vector) > 0").select("vec_id", "vector").distinct()
            .withColumn("size", F.size("vector")))
    counts = [(r["size"], -(-r["n"] // shard_rows)) for r in
              rows.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect()]
    if not counts:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    shard_count = F.create_map(*[F.lit(x) for pair in counts for x in pair])[F.col("size")]
    shards = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), shard_count))
    queries = shards.where(is_query).withColumn(
        "block", F.pmod(F.xxhash64(F.lit(1), "vec_id"), shard_count * shard_rows / BLOCK_QUERIES + 1).cast("int"))
    home = stored(_best(_meet(shards, queries.withColumn("least", F.lit(None).cast("long")), k), k), "home-hits")
    bound = home.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    others = (queries.withColumnRenamed("shard", "home").join(bound, "vec_id", "left")
              .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), shard_count.cast("long") - 1)))
              .where("shard <> home").drop("home"))
    hits = home.select("query_id", "vec_id", "score").unionByName(_meet(shards, others, k))
    return _best(hits, k).select("query_id", "rank", "vec_id", "score")
