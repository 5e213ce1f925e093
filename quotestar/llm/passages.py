"""Remove long passages that an earlier document already holds.

The collection is read as a de Bruijn graph of words: every run of ``width``
words is an edge, from its first to its last ``width - 1`` words. Edges are never
listed one by one. Each belongs to an anchor, the least hash among the short runs
inside it, and successive edges of a document with one anchor form a path. Joins
find paths that several documents share; these stay whole. Only where
different paths meet at one anchor, the graph branches, and their edges are looked
at singly. What counts in the end are the words themselves, read again at the
places where a path or edge was found.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.llm.shingles import hashed_words, mix
from quotestar.llm.storage import stored

WIDTH = 50
ANCHOR = 12
_BASE = 0x9E3779B97F4A7C15
# Stands for a missing doc_id, which comes after all others.
LAST = 2**63 - 1
# What a document's path is read again for: to show other documents the whole path or
# its edges, or to find them in earlier documents.
PATH_GIVEN, PATH_TAKEN, EDGES_GIVEN, EDGES_TAKEN = 1, 2, 4, 8
# Rows a task gives at a time.
BATCH_ROWS = 50_000


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, as far as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            self.up, self.down = (np.multiply.accumulate(np.append(np.uint64(1), np.full(2 * n, base, np.uint64)))
                                  for base in (_BASE, pow(_BASE, -1, 2**64)))


_POWERS = _Powers()


def paths(words: np.ndarray, width: int = WIDTH, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """Cut a text, given as word hashes, into paths: their anchors, hashes, first edges and numbers of edges.

    Equal texts of ``width`` words have equal anchors wherever they stand.
    """
    edges, span = len(words) - width + 1, width - anchor + 1
    if edges <= 0:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    _POWERS.reach(len(words))
    sums = np.append(np.uint64(0), np.cumsum(words * _POWERS.up[:len(words)], dtype=np.uint64))
    least = mix((sums[anchor:] - sums[:-anchor]) * _POWERS.down[:len(sums) - anchor])
    size = 1
    while size < span:
        step = min(size, span - size)
        least, size = np.minimum(least[:-step], least[step:]), size + step
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    counts = np.diff(starts, append=edges)
    hashes = (sums[starts + counts + width - 1] - sums[starts]) * _POWERS.down[starts]
    return least[starts], mix(hashes + counts.astype(np.uint64)), starts, counts


def _numbered(docs: DataFrame) -> DataFrame:
    """``doc`` gives the order of documents. Every use of the texts by document shares one shuffle of these columns."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"), "text")


def _document_paths(docs: DataFrame, width: int, anchor: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [paths(words, width, anchor)[:2] for words in hashed_words(batch.column(1).to_pylist())]
            if found:
                docs_ = np.repeat(batch.column(0).to_numpy(), [len(hashes) for _, hashes in found])
                anchors, hashes = (np.concatenate(x).view(np.int64) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(hashes), pa.array(docs_)],
                                                 ["anchor", "path", "doc"])
    return _numbered(docs).mapInArrow(run, "anchor long, path long, doc long")


def _shared_paths(found: DataFrame) -> DataFrame:
    """Per document the ``paths`` to read again and what for (``uses``).

    Of documents that share a path, the first one stands for all when edges are looked at.
    """
    anchors = (found.groupBy("anchor").agg(F.min("doc").alias("least"), F.max("doc").alias("most"))
               .where("least < most").select("anchor"))
    found = stored(found.join(anchors, "anchor"), "shared-paths")
    groups = found.groupBy("anchor", "path").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    branches = (groups.groupBy("anchor").agg(F.min("first").alias("least"), F.max("first").alias("most"))
                .where("least < most"))
    is_first = F.col("doc") == F.col("first")
    uses = [F.when(test, use).otherwise(0) for test, use in [
        (is_first & (F.col("first") < F.col("last")), PATH_GIVEN), (~is_first, PATH_TAKEN),
        (is_first & (F.col("first") < F.col("most")), EDGES_GIVEN),
        (is_first & (F.col("first") > F.col("least")), EDGES_TAKEN)]]
    return (found.join(groups.join(branches, "anchor", "left"), ["anchor", "path"])
            .select("doc", "path", sum(uses[1:], uses[0]).alias("use")).where("use > 0")
            .groupBy("doc").agg(F.collect_list("path").alias("paths"), F.collect_list("use").alias("uses")))


def _read_again(docs: DataFrame, shared: DataFrame, path_use: int, edge_use: int, width: int, anchor: int) -> DataFrame:
    """A digest of the words of every path and of every edge with these uses, and its place."""
    names = ["digest", "check", "doc", "edition", "start", "words"]

    def batch_of(digests: list[bytes], places: list[tuple]) -> pa.RecordBatch:
        halves = np.frombuffer(b"".join(digests), [("digest", "<i8"), ("check", "<i4")])
        rest = [pa.array(c, t) for c, t in zip(zip(*places), [pa.int64(), pa.int32(), pa.int32(), pa.int32()])]
        return pa.RecordBatch.from_arrays([pa.array(halves[name].copy()) for name in names[:2]] + rest, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests, places = [], []
        for batch in batches:
            doc, edition, texts, asked, uses = (column.to_pylist() for column in batch.columns)
            for i, hashed in enumerate(hashed_words(texts)):
                _, hashes, starts, counts = paths(hashed, width, anchor)
                own, kinds = hashes.view(np.int64), np.array(uses[i])
                whole, opened = (np.isin(own, np.array(asked[i])[kinds & use > 0]) for use in (path_use, edge_use))
                spans = [(s, n + width - 1) for s, n in zip(starts[whole].tolist(), counts[whole].tolist())]
                spans += [(s + k, width) for s, n in zip(starts[opened].tolist(), counts[opened].tolist())
                          for k in range(n)]
                words = (texts[i] or "").encode("utf-8", "surrogatepass").split()
                text, ends = b" ".join(words), [0, *np.cumsum([len(w) + 1 for w in words]).tolist()]
                digests += [blake2b(text[ends[s]:ends[s + n] - 1], digest_size=12).digest() for s, n in spans]
                places += [(doc[i], edition[i], s, n) for s, n in spans]
                if len(places) >= BATCH_ROWS:
                    yield batch_of(digests, places)
                    digests, places = [], []
        if places:
            yield batch_of(digests, places)

    return (_numbered(docs).join(shared.hint("merge"), "doc").select("doc", F.hash("text").alias("edition"), "text", "paths", "uses")
            .mapInArrow(run, "digest long, check int, doc long, edition int, start int, words int"))


def repeated_passages(docs: DataFrame, width: int = WIDTH, anchor: int = ANCHOR) -> DataFrame:
    """Stretches of at least ``width`` words that a document with a smaller doc_id also holds.

    ``doc``, ``edition`` (a hash of its text), ``start`` and ``words`` (in words)
    and ``source``, the first document with the stretch. Stretches may overlap.
    """
    shared = stored(_shared_paths(stored(_document_paths(docs, width, anchor), "paths")), "asked-paths")
    given = _read_again(docs, shared, PATH_GIVEN, EDGES_GIVEN, width, anchor)
    taken = _read_again(docs, shared, PATH_TAKEN, EDGES_TAKEN, width, anchor)
    sources = given.groupBy("digest", "check").agg(F.min("doc").alias("source"))
    return taken.join(sources, ["digest", "check"]).where("doc > source").drop("digest", "check")


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH, anchor: int = ANCHOR) -> DataFrame:
    """``docs`` (doc_id, text) without passages that a document with a smaller doc_id holds.

    Words are what ASCII white space separates. A word goes if it lies in
    ``width`` successive words that also stand in an earlier document; all texts are
    judged as given. One row per row of ``docs``: ``doc_id``, ``n_words``,
    ``n_removed`` and ``text``, the words left with single spaces between them.

    A missing text is empty. Rows without doc_id come after all others and, like
    rows that share one id, take nothing from each other. Further columns are ignored.
    """
    cuts = repeated_passages(docs, width, anchor).groupBy("doc").agg(
        *[F.collect_list(name).alias(name) for name in ("edition", "start", "words")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, own, editions, starts, lengths in zip(*(column.to_pylist() for column in batch.columns[1:])):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                counts.append(len(words))
                if starts:
                    mine = np.array(editions) == own
                    begins = np.array(starts)[mine]
                    changes = np.bincount(begins, minlength=len(words) + 1) - np.bincount(
                        begins + np.array(lengths)[mine], minlength=len(words) + 1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(changes[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(
                removed, pa.int64()), pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return (_numbered(docs).join(cuts.hint("merge"), "doc", "left")
            .select(F.when(F.col("doc") != LAST, F.col("doc")).alias("doc_id"), "text", F.hash("text").alias("own"),
                    "edition", "start", "words")
            .mapInArrow(run, "doc_id long, n_words long, n_removed long, text string"))
