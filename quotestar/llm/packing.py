"""Pack tokenised documents into training sequences of equal attention cost.

Each task tokenises its documents and packs them as it goes, a window at a
time, so no tokens are shuffled and memory stays bounded. Whole sequences are
cut from long documents first. What remains of each document is placed in
descending length: the piece goes to the sequence that is cheapest so far and
still has room, where a piece costs its tokens plus a share of their square. A
piece that fits nowhere is cut to fill the room left, so only the last sequence
of a window holds padding.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
# Cost of n tokens: n + QUADRATIC * n * n. At 1/2048 both terms are equal for a full sequence.
QUADRATIC = 1 / 2048
# Id that closes every document.
END_ID = 1
# Tokens a task gathers before it packs them (about 1,000 sequences).
WINDOW_TOKENS = 2_000_000
VOCABULARY = "byte_bpe_50k.tiktoken"
# The same vocabulary for a slower tokenizer that takes texts of any shape.
ANY_TEXT = "byte_bpe_50k.json"
# Strings that are one token wherever they stand in a text.
SPECIAL = {"<|endoftext|>": 50256}
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ENCODERS: dict[str, tiktoken.Encoding] = {}


def encoder(folder: str | None = None) -> tiktoken.Encoding:
    """The byte-level vocabulary in ``folder`` (by default that named by TOKENIZER_DIR), loaded once a process."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
    if path not in _ENCODERS:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        _ENCODERS[path] = tiktoken.Encoding(VOCABULARY, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
    return _ENCODERS[path]


@cache
def _slow_encoder(folder: str, special: bool) -> tokenizers.Tokenizer:
    found = tokenizers.Tokenizer.from_file(os.path.join(folder, ANY_TEXT))
    found.encode_special_tokens = not special
    return found


def plain_ids(text: str, folder: str | None = None, special: bool = False) -> list[int]:
    """Token ids of ``text``; with ``special``, strings of ``SPECIAL`` are single tokens.

    The fast tokenizer gives up on runs of about a million spaces; the slower one takes those texts.
    """
    try:
        return encoder(folder).encode(text, allowed_special="all" if special else set(), disallowed_special=())
    except ValueError:
        return _slow_encoder(folder or os.environ["TOKENIZER_DIR"], special).encode(text, add_special_tokens=False).ids


def place(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS,
          quadratic: float = QUADRATIC) -> list[tuple[int, int, int, int, int]]:
    """Place pieces of at most ``capacity`` tokens; gives (piece, start, length, sequence, offset)."""
    n = -(-int(lengths.sum()) // capacity)
    room, cost, placed = np.full(n, capacity), np.zeros(n), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[piece])
        while left:
            fits = np.where(room >= left, cost, np.inf)
            to = int(fits.argmin())
            if fits[to] == np.inf:
                to = int(room.argmax())
            length = min(left, int(room[to]))
            placed.append((piece, start, length, to, capacity - int(room[to])))
            room[to] -= length
            cost[to] += length + quadratic * length * length
            start, left = start + length, left - length
    return placed


def _pack(window: list[tuple[int | None, np.ndarray]], first: int, capacity: int,
          quadratic: float) -> tuple[pa.RecordBatch, int]:
    """The pieces of one window of (doc_id, ids), and the next free sequence number."""
    rows, sequence = [], first
    for doc, (_, ids) in enumerate(window):
        for start in range(0, len(ids) - capacity + 1, capacity):
            rows.append((doc, start, capacity, sequence, 0))
            sequence += 1
    rest = np.array([len(ids) % capacity for _, ids in window], np.int64)
    used = 0
    for doc, start, length, to, offset in place(rest, capacity, quadratic):
        rows.append((doc, len(window[doc][1]) - int(rest[doc]) + start, length, sequence + to, offset))
        used = max(used, to + 1)
    columns = list(zip(*rows))
    long = pa.int64()
    return pa.RecordBatch.from_arrays([
        pa.array([window[d][0] for d in columns[0]], long), pa.array(columns[1], long), pa.array(columns[2], long),
        pa.array([len(window[d][1]) for d in columns[0]], long), pa.array(columns[3], long),
        pa.array(columns[4], long), pa.array([window[d][1][s:s + n].tobytes() for d, s, n, _, _ in rows], pa.binary()),
    ], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]), sequence + used


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   quadratic: float = QUADRATIC) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Each document is its token ids followed by ``END_ID``; a missing text is
    empty. One row per piece: ``doc_id``, ``start`` (ids of the document
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, and ``ids`` as little-endian unsigned 32-bit integers. Every id
    lies in one piece. Repeated rows are packed each; an empty table gives no
    rows; further columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        window, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = plain_ids(text.as_py() or "", tokenizer_folder, special=True)
                ids = np.append(np.asarray(own, "<u4"), np.uint32(END_ID))
                window.append((doc_id, ids))
                size += len(ids)
                if size >= WINDOW_TOKENS:
                    packed, sequence = _pack(window, sequence, capacity, quadratic)
                    yield packed
                    window, size = [], 0
        if window:
            yield _pack(window, sequence, capacity, quadratic)[0]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
