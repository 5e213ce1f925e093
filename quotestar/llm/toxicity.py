"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A text's features are the character n-grams that it holds. Each is scaled by the
log ratio of its smoothed frequencies in toxic and other texts, and a sparse
logistic regression is trained on the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.llm.letters import gram_slices
from quotestar.llm.regression import train

SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 20
# Labelled documents of each class that the regression is trained on, about.
SAMPLE_PER_CLASS = 5_000
# Each n-gram's counts start with this many documents, shared out like the classes.
PRIOR = 10.0
# N-grams with a smaller log-count ratio say little and are left out.
LEAST_RATIO = 1.5
# Scales the ratios, so that no single n-gram decides at once.
SCALE = 0.3


@dataclass
class ToxicityModel:
    weights: np.ndarray  # one per bucket: log-count ratio times regression weight
    bias: float


def _held(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The distinct n-gram buckets of each text, in no set order."""
    last = np.zeros(BUCKETS, np.int64)
    for ends, grams in gram_slices(texts, SIZES, BUCKETS):
        first = 0
        for end in ends.tolist():
            own = np.concatenate([g[first:end] for g in grams])
            places = np.arange(len(own))
            last[own] = places
            yield own[last[own] == places]
            first = end


def class_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many rows of ``texts`` (text, toxic) of class 0 and class 1 each n-gram bucket occurs.

    The last column counts all rows of the class.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS + 1), np.int64)
        for batch in batches:
            for ids, mark in zip(_held(batch.column(0).to_pylist()), batch.column(1).to_pylist()):
                counts[mark, ids] += 1
                counts[mark, BUCKETS] += 1
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, counts[:, used])], ["bucket", "other", "toxic"])

    found = (texts.select("text", "toxic").mapInArrow(run, "bucket long, other long, toxic long")
             .groupBy("bucket").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).toArrow())
    out = np.zeros((2, BUCKETS + 1), np.int64)
    out[:, found["bucket"].to_numpy()] = found["other"].to_numpy(), found["toxic"].to_numpy()
    return out


def train_toxicity_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) marks.

    N-gram statistics cover all of them; the regression sees about ``sample``
    documents of each class, picked by a hash of their id. The scores still follow
    the shares that the classes have among all labels. Labels other than 0 and 1,
    and ids with both, are left out.
    """
    known = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
             .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most"))
    sizes = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(BUCKETS), 10.0 if 1 in sizes else -10.0)
    shares = {k: max(1, int(min(1.0, sample / n) * 2**20)) for k, n in sizes.items()}
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**20)) < share[F.col("toxic")]).select("doc_id", "toxic")

    counts = class_frequencies(docs.join(known.hint("merge"), "doc_id").select("text", F.col("toxic").cast("int")))
    size = np.maximum(1, counts[:, BUCKETS])
    seen = counts[:, :BUCKETS] + PRIOR * (size / size.sum())[:, None]
    ratio = np.log((seen[1] / size[1]) / (seen[0] / size[0])) * SCALE
    ratio[np.abs(ratio) < LEAST_RATIO * SCALE] = 0

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            for ids, mark in zip(_held(batch.column(0).to_pylist()), batch.column(1).to_pylist()):
                telling = ids[ratio[ids] != 0]
                examples.append((np.append(telling, BUCKETS), np.append(ratio[telling], 1.0), mark))
        weights = train(examples, 2, BUCKETS + 1)
        own = weights[:, 1] - weights[:, 0]
        own[:BUCKETS] *= ratio
        yield pa.RecordBatch.from_arrays([pa.array([own.tobytes()], pa.binary())], ["weights"])

    fitted = (docs.join(F.broadcast(picked), "doc_id").select("text", F.col("toxic").cast("int")).repartition(1)
           .mapInArrow(fit, "weights binary").collect())
    weights = np.frombuffer(fitted[0]["weights"])
    # A class sampled more densely looks more likely than it is, by the ratio of the sampling rates.
    return ToxicityModel(weights[:BUCKETS], float(weights[BUCKETS] - np.log(shares[1] / shares[0])))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is toxic, and ``predicted`` (score of 0.5 or more).

    Texts that are missing or have no letter get the score of an empty text.
    Columns of those names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.weights.astype(np.float32))
    bias = model.bias

    @F.pandas_udf("double")
    def score(texts):
        sums = [float(shared.value[ids].sum(dtype=np.float64)) + bias for ids in _held(texts.tolist())]
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("score", "predicted")]
    return docs.select(*rest, score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
