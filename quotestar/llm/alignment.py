"""Align the tokens of two tokenizers over the same texts.

Both token sequences spell the same bytes. For every token's first byte an as-of
merge finds the token of the other side that covers it; both directions together
give all pairs of tokens that overlap. Where tokens of both sides end at the same
byte, a group ends: the smallest stretches that both sides spell with whole tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestar.llm.packing import encoder, plain_ids
from quotestar.llm.storage import stored

PIECES = "piece_bpe_32k.model"
# A pair of token ids is one number: first id * PAIR_BASE + second id.
PAIR_BASE = 1 << 16
# Bytes of text aligned at a time; a longer text is aligned alone.
SLICE_BYTES = 1_000_000
# So many of the commonest pairs have their counts sent to every task; others are joined by a shuffle.
COMMON_PAIRS = 1 << 17


@cache
def _pieces(folder: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    """The tokenizer of pieces and the bytes each of its ids stands for."""
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
    spelled = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
               else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return model, np.array(spelled, object)


@cache
def _ranks(folder: str) -> np.ndarray:
    """The bytes each id of the byte-level tokenizer stands for."""
    tokens = encoder(folder)
    return np.array([tokens.decode_single_token_bytes(i) for i in range(tokens.n_vocab)], object)


@cache
def _written(size: int, end: str) -> np.ndarray:
    return np.array([f"{i}{end}" for i in range(size)], object)


def tokens_of(text: str, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a space and ``text`` on both sides; none if the text is empty or a side spells other bytes."""
    if text:
        model, pieces = _pieces(folder)
        spelled = (" " + text).encode()
        a, b = np.array(plain_ids(" " + text, folder)), np.array(model.encode(text, num_threads=1))
        if b"".join(_ranks(folder)[a]) == spelled == b"".join(pieces[b]):
            return a, b
    return np.empty(0, np.int64), np.empty(0, np.int64)


def overlaps(left: pd.DataFrame, right: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all tokens of ``left`` and ``right`` (doc, start) that share bytes.

    Every token reaches to the start of the next one; the last ones of a document end together.
    """
    left, right = left.assign(i=np.arange(len(left))), right.assign(j=np.arange(len(right)))
    ahead = pd.merge_asof(left.sort_values("start", kind="stable"), right.sort_values("start", kind="stable"),
                          on="start", by="doc")
    behind = pd.merge_asof(right.sort_values("start", kind="stable"), left.sort_values("start", kind="stable"),
                           on="start", by="doc")
    # Tokens that start together are found both ways.
    new = left["start"].to_numpy()[behind["i"]] < behind["start"].to_numpy()
    return np.append(ahead["i"], behind["i"][new]), np.append(ahead["j"], behind["j"][new])


def _aligned(tokens: list[tuple[np.ndarray, np.ndarray]], folder: str) -> list[pa.Array]:
    """The columns n_a to times of ``align_tokens`` for several texts."""
    sides, counts, ends = [], [], []
    for side, spelled in enumerate((_ranks(folder), _pieces(folder)[1])):
        ids = np.concatenate([t[side] for t in tokens])
        counts.append(np.array([len(t[side]) for t in tokens]))
        lengths = _lengths(folder, side)[ids]
        doc = np.repeat(np.arange(len(tokens)), counts[-1])
        ends.append(np.cumsum(lengths))
        # Documents follow each other on one scale of bytes, the same for both sides.
        sides.append(pd.DataFrame({"doc": doc, "start": ends[-1] - lengths, "id": ids}))
    a, b = sides
    i, j = overlaps(a[["doc", "start"]], b[["doc", "start"]])

    group_ends = np.intersect1d(*ends, assume_unique=True)
    closing = [np.isin(e, group_ends, assume_unique=True) for e in ends]
    groups = [np.cumsum(c) - c for c in closing]
    sizes = [np.bincount(g, minlength=len(group_ends)) for g in groups]
    names = np.empty(len(a) + len(b), object)
    names[np.arange(len(a)) + (np.cumsum(sizes[1]) - sizes[1])[groups[0]]] = np.where(
        closing[0], _written(PAIR_BASE, "|")[a["id"]], _written(PAIR_BASE, ",")[a["id"]])
    names[np.arange(len(b)) + np.cumsum(sizes[0])[groups[1]]] = np.where(
        closing[1], _written(PAIR_BASE, ";")[b["id"]], _written(PAIR_BASE, ",")[b["id"]])
    bounds = np.append(0, np.cumsum(counts[0] + counts[1])).tolist()
    n_groups = np.bincount(a["doc"][closing[0]], minlength=len(tokens))

    pairs = a["id"].to_numpy()[i] * PAIR_BASE + b["id"].to_numpy()[j]
    doc = a["doc"].to_numpy()[i]
    keys, times = np.unique(doc * PAIR_BASE**2 + pairs, return_counts=True)
    parts = pa.array(np.searchsorted(keys, np.arange(len(tokens) + 1) * PAIR_BASE**2), pa.int32())
    return [*map(pa.array, counts), pa.array(n_groups), pa.array(np.bincount(doc, minlength=len(tokens))),
            pa.array(["".join(names[s:e])[:-1] for s, e in zip(bounds[:-1], bounds[1:])], pa.string()),
            pa.ListArray.from_arrays(parts, pa.array(keys % PAIR_BASE**2)),
            pa.ListArray.from_arrays(parts, pa.array(times, pa.int32()))]


@cache
def _lengths(folder: str, side: int) -> np.ndarray:
    return np.array([len(x) for x in (_ranks(folder), _pieces(folder)[1])[side]])


def align_tokens(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Align the byte-level tokens (a) and the pieces (b) of each text in ``docs`` (doc_id, text).

    One row per row of ``docs``: ``doc_id``, the tokens ``n_a`` and ``n_b``,
    ``n_groups``, ``n_links`` (overlapping pairs), ``groups`` in order, such as
    ``a1,a2|b1;a3|b2,b3``, and the distinct ``pairs`` of ids with their ``times``.
    Both sides spell a space and the text. A text that is missing or
    empty, or that a side cannot spell, has no tokens. Further columns are ignored.
    """
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
        for batch in batches:
            first, size, tokens = 0, 0, []
            for last, text in enumerate(batch.column(1), 1):
                text = text.as_py() or ""
                tokens.append(tokens_of(text, folder))
                size += len(text)
                if size >= SLICE_BYTES or last == batch.num_rows:
                    yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], *_aligned(tokens, folder)], names)
                    first, size, tokens = last, 0, []

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, "
             "times array<int>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each ``pair`` of ids is linked in all documents, and whether no pair with its second id is linked more often."""
    counts = _links(aligned).groupBy("pair").agg(F.sum("times").alias("count"))
    second = F.col("pair") % PAIR_BASE
    most = counts.groupBy(second.alias("second")).agg(F.max("count").alias("most"))
    return (counts.join(most, second == F.col("second"))
            .select("pair", "count", (F.col("count") == F.col("most")).alias("best")))


def _links(aligned: DataFrame) -> DataFrame:
    return (aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .select("row", "link.pairs", "link.times").withColumnRenamed("pairs", "pair"))


def with_link_support(aligned: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """``aligned`` with how well the collection supports each document's links, in place of ``pairs`` and ``times``.

    ``count_sum`` adds up the counts of the linked pairs, and ``n_best`` counts
    the links to the partner that the second token has most often, ties included.
    """
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "alignments")
    counts = stored(pair_counts(aligned), "pair-counts")
    common = F.broadcast(counts.orderBy(F.desc("count"), "pair").limit(common_pairs))
    links = _links(aligned)
    weighed = links.join(common, "pair").unionByName(
        links.join(common.select("pair"), "pair", "left_anti").join(counts, "pair"))
    sums = weighed.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                      F.sum(F.col("count") * F.col("times")).alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
