"""Language identification by sparse regression on weighted character n-grams.

A text's features are its character n-grams, each weighted by its share of the
text (term frequency) and by its rarity among all labelled documents (inverse
document frequency). The classifier is trained in one task on a bounded sample
of each language; its scores are calibrated by a temperature fitted on part of
the sample that training did not see.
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
from quotestar.llm.regression import softmax, temperature, train

SIZES = (1, 2, 3)
BUCKETS = 1 << 16
# Documents of each language that the classifier is trained on, about.
SAMPLE_PER_LANGUAGE = 1_500
# Scales the shares of n-grams, which are small numbers.
SCALE = 30.0
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # buckets x languages, with rarity, scale and temperature already in them
    bias: np.ndarray


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many rows of ``texts`` (text) each n-gram bucket occurs, and the rows with letters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for ends, grams in gram_slices(batch.column(0).to_pylist(), SIZES, BUCKETS):
                first = 0
                for end in ends.tolist():
                    if end > first:
                        seen = np.zeros(BUCKETS + 1, np.bool_)
                        for own in grams:
                            seen[own[first:end]] = True
                        seen[BUCKETS] = True
                        counts += seen
                    first = end
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])
    out = np.zeros(BUCKETS + 1, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out[:BUCKETS], int(out[BUCKETS])


def _examples(rows: list[tuple[str, int]], rarity: np.ndarray) -> list:
    """Sparse features of (text, class), with one constant feature behind the n-grams."""
    out = []
    for text, label in rows:
        for ends, grams in gram_slices([text], SIZES, BUCKETS):
            if ends[-1]:
                ids, counts = np.unique(np.concatenate(grams), return_counts=True)
                values = counts * rarity[ids] * SCALE / ends[-1]
                out.append((np.append(ids, BUCKETS), np.append(values, 1.0), label))
    return out


def train_language_model(docs: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the rows of ``docs`` (doc_id, text, lang) that have a language.

    N-gram statistics cover all of them; the classifier sees about ``sample``
    documents of each language, picked by a hash.
    """
    known = docs.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    counts, total = document_frequencies(known)
    rarity = np.log((1 + total) / (1 + counts)) + 1

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(text, languages.index(lang)) for batch in batches for text, lang in
                zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
        examples = _examples(rows, rarity)
        held, used = examples[::5], [x for i, x in enumerate(examples) if i % 5]
        weights = train(used, len(languages), BUCKETS + 1)
        scores = np.array([values @ weights[ids] for ids, values, _ in held]).reshape(-1, len(languages))
        weights /= temperature(scores, np.array([label for _, _, label in held], np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    share = F.create_map(*[F.lit(x) for k in languages for x in (k, max(1, int(min(1.0, sample / sizes[k]) * 2**20)))])
    picked = known.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**20)) < share[F.col("lang")])
    row = picked.select("text", "lang").repartition(1).mapInArrow(fit, "weights binary").collect()[0]
    weights = np.frombuffer(row["weights"]).reshape(BUCKETS + 1, len(languages))
    return LanguageModel(languages, weights[:BUCKETS] * rarity[:, None] * SCALE, weights[BUCKETS])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its calibrated probability.

    Whole texts are read. A text that is missing or has no letter is ``und``
    with score 0, and so is every text if no language was learned. Columns of
    those names in ``docs`` are replaced.
    """
    weights = model.weights.astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    languages, bias = model.languages, model.bias

    @F.pandas_udf("struct<lang_pred string, score double>")
    def predict(texts):
        best, score = [], []
        for ends, grams in gram_slices(texts.tolist(), SIZES, BUCKETS):
            begins = np.append(0, ends[:-1])
            full = ends > begins
            chance = np.zeros((len(ends), max(1, len(languages))))
            if full.any() and languages:
                total = np.zeros((int(full.sum()), len(languages)))
                for own in grams:
                    total += np.add.reduceat(shared.value[own], begins[full], axis=0, dtype=np.float64)
                chance[full] = softmax(total / (ends - begins)[full, None] + bias)
            top = chance.argmax(axis=1)
            best += [languages[i] if ok and languages else UNKNOWN for i, ok in zip(top, full)]
            score += chance.max(axis=1).tolist()
        return pd.DataFrame({"lang_pred": best, "score": score})

    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.select(*rest, predict("text").alias("_found")).select(*rest, "_found.lang_pred", "_found.score")
