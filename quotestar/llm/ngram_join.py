"""Exact Jaccard join of documents on their word shingles, by vertical partitioning.

All shingles get one global order: the rarest first, those of equal counts by hash. The
order is cut into fragments that separate tasks handle. Similar documents must
share a shingle near the front of both sets, so only the fronts are indexed.
The overlap of a candidate pair is counted fragment by fragment and summed.

Documents with equal sets are one node. A group of near copies is not compared
pair by pair: every member is first compared with the least edited document that
shares an indexed shingle, and afterwards only pairs that no chain of links joins
yet are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestar.llm.components import component_labels
from quotestar.llm.shingles import mix, shingle_sets
from quotestar.llm.storage import stored

# Shingles a task handles at a time, of all documents that reach its fragment.
FRAGMENT_SHINGLES = 1_000_000
# Fragments in which the overlap of a pair is counted.
OVERLAP_FRAGMENTS = 4
# At most so many frequent shingles are put last in the order. That changes the
# number of candidates only, never the result.
FREQUENT = 131_072
OFTEN = 16
# Bits of the sketch that shows how much two sets differ at least.
PARITY_BITS = 2048
# Slots that thin out a table before it is joined; they bound what is broadcast.
SLOTS = 1 << 20


def _keyed(docs: DataFrame) -> DataFrame:
    """``key``, a hash that stands for the text, with ``doc_id`` and ``text``."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.xxhash64(text).alias("key"), F.col("doc_id").cast("long"), text.alias("text"))


def _marks(grams: np.ndarray) -> tuple[int, int, int]:
    """Size and two hashes of a set."""
    return len(grams), int(grams.sum(dtype=np.uint64).astype(np.int64)), int(
        mix(grams).sum(dtype=np.uint64).astype(np.int64))


def _parity(grams: np.ndarray) -> bytes:
    """For each slot of the hash range, whether an odd number of shingles falls into it.

    Every slot in which two sets disagree holds a shingle that only one of them has.
    """
    slots = (grams % np.uint64(PARITY_BITS)).astype(np.int64)
    return np.packbits(np.bincount(slots, minlength=PARITY_BITS) & 1 == 1).tobytes()


def survey(docs: DataFrame, width: int = 5) -> DataFrame:
    """One row per document and one per shingle seen in several documents of a task.

    A document has ``key``, ``doc_id``, the size ``n`` of its set, two marks and
    the ``parity`` of it; a shingle has ``gram`` and ``times``, counted over distinct sets.
    """
    names = ["key", "doc_id", "n", "m1", "m2", "gram", "times", "parity"]

    def shingle_rows(found: list[np.ndarray]) -> pa.RecordBatch:
        grams, counts = np.unique(np.concatenate(found), return_counts=True)
        often = counts > 2
        none = pa.nulls(int(often.sum()), pa.int64())
        return pa.RecordBatch.from_arrays([none] * 5 + [pa.array(grams[often].view(np.int64)), pa.array(counts[often]),
                                                        pa.nulls(len(none), pa.binary())], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = {}, 0
        for batch in batches:
            marks, parities = [], []
            for grams in shingle_sets((t.as_py() for t in batch.column(2)), width):
                marks.append(_marks(grams))
                parities.append(_parity(grams))
                if marks[-1] not in found:
                    found[marks[-1]] = grams
                    size += len(grams)
                if size > 2 * FRAGMENT_SHINGLES:
                    yield shingle_rows(list(found.values()))
                    found, size = {}, 0
            none = pa.nulls(len(marks), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *[pa.array(c, pa.int64()) for c in zip(*marks)],
                                              none, none, pa.array(parities, pa.binary())], names)
        if found:
            yield shingle_rows(list(found.values()))
    return _keyed(docs).mapInArrow(run, ", ".join(f"{name} long" for name in names[:-1]) + ", parity binary")


def frequent_shingles(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of ``counts`` (gram, times) that many documents share, at most ``FREQUENT``, and their times."""
    top = (counts.groupBy("gram").agg(F.sum("times").alias("times")).where(F.col("times") >= OFTEN)
           .orderBy(F.desc("times"), "gram").limit(FREQUENT)).collect()
    grams = np.array([r["gram"] for r in top], np.int64).view(np.uint64)
    order = np.argsort(grams)
    return grams[order], np.array([r["times"] for r in top], np.int64)[order]


def fragment_of(grams: np.ndarray, bits: int) -> np.ndarray:
    """Which of 2**bits fragments each shingle lies in.

    Shingles are mixed once more, as the front of a set holds its least hashes.
    """
    return (mix(grams) >> np.uint64(64 - bits)).astype(np.int64)


def _fronts(docs: DataFrame, width: int, percent: int, total: int,
            frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The front shingles of every set, cut into fragments of the hash range.

    ``total`` is the size of all sets together. Many sets may share a frequent
    shingle, so those shingles are dealt by set instead, to fragments below 0.
    A task gives equal sets once, or again if a smaller node turns up.
    """
    bits = max(6, math.ceil(math.log2(max(1, total * (100 - percent) / 100 / FRAGMENT_SHINGLES))))
    known, times = np.append(frequent[0], np.uint64(0)), np.append(frequent[1], 0)

    def batch_of(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64() if i < 5 else pa.binary()) for i, c in enumerate(zip(*out))],
            ["fragment", "node", "n", "m1", "m2", "grams", "places", "befores"])

    def fronts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, least = [], {}
        for batch in batches:
            for key, grams in zip(batch.column(0).to_pylist(), shingle_sets((t.as_py() for t in batch.column(1)), width)):
                n, m1, m2 = marks = _marks(grams)
                if n == 0 or least.get(marks, key + 1) <= key:
                    continue
                least[marks] = key
                found = np.searchsorted(known[:-1], grams)
                often = np.where(known[found] == grams, times[found], 0)
                rarest = np.argsort(often, kind="stable")[:n + (-n * percent // 100) + 1]
                front = grams[rarest]
                places = np.arange(len(front), dtype=np.uint32)
                befores = np.roll(front, 1)
                fragments = np.where(often[rarest] > 0, -1 - m1 % 2**bits, fragment_of(front, bits))
                order = np.lexsort((front, fragments))
                front, places, befores, fragments = front[order], places[order], befores[order], fragments[order]
                edges = np.flatnonzero(np.diff(fragments, prepend=fragments[0] - 1, append=fragments[-1] + 1)).tolist()
                out += [(int(fragments[i]), key, n, m1, m2, front[i:j].tobytes(), places[i:j].tobytes(),
                         befores[i:j].tobytes())
                        for i, j in zip(edges[:-1], edges[1:])]
                if len(out) > 20_000:
                    yield batch_of(out)
                    out = []
        if out:
            yield batch_of(out)

    return _keyed(docs).select("key", "text").mapInArrow(
        fronts, "fragment long, node long, n long, m1 long, m2 long, grams binary, places binary, befores binary")


def _front_counts(fronts: DataFrame) -> DataFrame:
    """``gram`` and ``times`` of the shingles that are often in the front of different sets."""
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["n", "m1", "m2"])
        grams, times = np.unique(np.frombuffer(b"".join(rows["grams"]), np.uint64), return_counts=True)
        often = (times >= OFTEN) | (rows["fragment"].iloc[0] < 0)
        return pd.DataFrame({"gram": grams[often].view(np.int64), "times": times[often]})

    return (fronts.select("fragment", "n", "m1", "m2", "grams").groupBy("fragment")
            .applyInPandas(count, "gram long, times long"))


def _postings(fronts: DataFrame) -> DataFrame:
    """Front shingles that are frequent or that several nodes share: ``gram``, ``node``, its ``n`` and the shingle's ``place`` in it.

    ``before`` is the shingle one place ahead.
    """
    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node").drop_duplicates(["n", "m1", "m2"])
        grams = np.frombuffer(b"".join(rows["grams"]), np.uint64)
        sizes = rows["grams"].str.len().to_numpy() // 8
        order = np.argsort(grams, kind="stable")
        ordered = grams[order]
        same = ordered[1:] == ordered[:-1]
        keep = order[np.append(same, False) | np.append(False, same) | (rows["fragment"].iloc[0] < 0)]
        return pd.DataFrame({
            "gram": grams[keep].view(np.int64), "node": np.repeat(rows["node"].to_numpy(), sizes)[keep],
            "n": np.repeat(rows["n"].to_numpy(), sizes)[keep],
            "place": np.frombuffer(b"".join(rows["places"]), np.uint32)[keep].astype(np.int64),
            "before": np.frombuffer(b"".join(rows["befores"]), np.int64)[keep]})

    return fronts.groupBy("fragment").applyInPandas(shared, "gram long, node long, n long, place long, before long")


def _may_link(percent: int) -> Column:
    """Whether what follows the shared shingle in both sets can still give the overlap that a link needs."""
    need = F.ceil((F.col("na") + F.col("nb")) * percent / (100 + percent) - 1e-6)
    return (F.col("na") - F.col("ia") >= need) & (F.col("nb") - F.col("ib") >= need)


def _side(rows: DataFrame, side: str, *more: str) -> DataFrame:
    return rows.select("gram", F.col("node").alias(side), F.col("n").alias(f"n{side}"),
                       F.col("place").alias(f"i{side}"), *[F.col(c).alias(c + side) for c in more])


def _pairs(rows: DataFrame, percent: int) -> DataFrame:
    return rows.where(_may_link(percent)).select("a", "b", "na", "nb").distinct()


def _not_too_different(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sketches do not already show more differences than a link allows."""
    @F.pandas_udf("long")
    def differences(left: pd.Series, right: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(side), np.uint64).reshape(len(side), -1) for side in (left, right))
        return pd.Series(np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64))

    sketches = sets.groupBy("key").agg(F.first("parity").alias("parity"))
    left = sketches.select(F.col("key").alias("a"), F.col("parity").alias("left"))
    right = sketches.select(F.col("key").alias("b"), F.col("parity").alias("right"))
    allowed = F.floor((F.col("na") + F.col("nb")) * (100 - percent) / (100 + percent) + 1e-6)
    return (pairs.join(left, "a").join(right, "b").where(differences("left", "right") <= allowed)
            .select("a", "b", "na", "nb"))


def verified_links(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose similarity reaches ``percent``, by overlaps summed over fragments."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = np.array([(i << 64) // OVERLAP_FRAGMENTS for i in range(1, OVERLAP_FRAGMENTS)], np.uint64)
        for batch in batches:
            texts = dict(zip(batch.column(0).to_pylist(), batch.column(1)))
            out = [(key, f, part.tobytes())
                   for key, grams in zip(texts, shingle_sets([t.as_py() for t in texts.values()], width))
                   for f, part in enumerate(np.split(grams, np.searchsorted(grams, limits))) if len(part)]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.binary()))],
                    ["node", "fragment", "part"])

    @F.pandas_udf("long")
    def overlap(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64),
                                             assume_unique=True)) for x, y in zip(left, right)], dtype="int64")

    def slot(node: str) -> Column:
        return F.pmod(F.xxhash64(node), F.lit(SLOTS)).alias("slot")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).select(slot("node")).distinct()
    parts = (_keyed(docs).select("key", "text", slot("key")).join(F.broadcast(wanted), "slot", "left_semi")
             .select("key", "text").mapInArrow(cut, "node long, fragment int, part binary")
             .groupBy("node", "fragment").agg(F.first("part").alias("part")))
    left = parts.select(F.col("node").alias("a"), "fragment", F.col("part").alias("left"))
    right = parts.select(F.col("node").alias("b"), "fragment", F.col("part").alias("right"))
    fragments = F.explode(F.sequence(F.lit(0), F.lit(OVERLAP_FRAGMENTS - 1)))
    return (pairs.withColumn("fragment", fragments).join(left, ["a", "fragment"]).join(right, ["b", "fragment"])
            .select("a", "b", "na", "nb", overlap("left", "right").alias("common"))
            .groupBy("a", "b", "na", "nb").agg(F.sum("common").alias("common"))
            .where(F.col("common") * 100 >= (F.col("na") + F.col("nb") - F.col("common")) * percent)
            .select("a", "b"))


def _labelled(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))


def similar_documents(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that links of similar texts join.

    Two documents link when the Jaccard similarity of their sets of ``width``
    word shingles is at least ``percent`` per cent. One row per row of
    ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    doc_id that links reach. Documents without words are linked with nothing.
    Rows without doc_id take part and never name a component. Rows repeated
    whole have equal sets and so one component.
    """
    surveyed = stored(survey(docs, width), "survey")
    sets = surveyed.where("gram is null")
    total = sets.agg(F.sum("n")).first()[0] or 0
    counts = surveyed.where("gram is not null").select("gram", "times")
    # The first index shows what the survey of single tasks overlooked.
    first = _front_counts(_fronts(docs, width, percent, total, frequent_shingles(counts)))
    frequent = frequent_shingles(counts.unionByName(first))
    postings = stored(_postings(_fronts(docs, width, percent, total, frequent)), "postings")

    # Every node with the one in which the shared shingle comes first.
    centres = postings.groupBy("gram").agg(F.min(F.struct("place", "node", "n")).alias("c")).select(
        "gram", F.col("c.node").alias("b"), F.col("c.n").alias("nb"), F.col("c.place").alias("ib"))
    starred = _pairs(_side(postings, "a").join(centres, "gram").where("a <> b"), percent)
    starred = stored(_not_too_different(starred, sets, percent), "star-pairs")
    links = stored(verified_links(docs, starred, width, percent), "star-links")
    labels = component_labels(links)

    # Pairs of different components. At least one side lies outside the component most common for the shingle.
    rows = _labelled(postings, labels)
    common = rows.groupBy("gram", "label").agg(F.count(F.lit(1)).alias("k")).groupBy("gram").agg(
        F.max(F.struct("k", "label"))["label"].alias("most"), F.count(F.lit(1)).alias("labels")).where("labels > 1")
    rows = rows.join(common, "gram").drop("labels")
    # Two nodes that also share the shingle one place ahead have met there.
    apart = (_side(rows.where("label <> most"), "a", "label", "before")
             .join(_side(rows, "b", "label", "before", "most"), "gram")
             .where("labela <> labelb and (labelb = mostb or a < b)")
             .where("ia = 0 or ib = 0 or beforea <> beforeb"))
    apart = _pairs(apart, percent).join(starred.select("a", "b"), ["a", "b"], "left_anti")
    apart = stored(_not_too_different(apart, sets, percent), "other-pairs")
    more = stored(verified_links(docs, apart, width, percent), "other-links")
    if not more.isEmpty():
        labels = component_labels(links.unionByName(more))

    kinds = ["n", "m1", "m2"]
    nodes = sets.where("n > 0").groupBy(*kinds).agg(F.min("key").alias("node"), F.min("doc_id").alias("doc_id"))
    nodes = _labelled(nodes, labels)
    names = nodes.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    named = nodes.join(names, "label").select(*kinds, "component_id")
    return (sets.select("doc_id", *kinds).join(named, kinds, "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
