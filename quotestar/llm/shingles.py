"""Hashed word shingles of whole texts, computed a batch of documents at a time.

A word is a maximal run of characters other than ASCII white space, with A-Z
lower-cased. A document's shingle set holds each run of ``width`` successive
words once; a document with fewer words has one shingle, its whole word
sequence, and a document without words has none. Shingles are represented by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
_SPACED = bytes(0x20 if b in SPACES else b for b in range(256))
_FOLD = bytes(0x20 if b in SPACES else b + 32 if 65 <= b <= 90 else b for b in range(256))
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Texts are hashed in slices of about this many bytes, which bounds the scratch arrays.
SLICE_BYTES = 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(joined: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start position of every word of a folded buffer."""
    raw = np.frombuffer(joined, np.uint8)
    inside = np.empty(len(raw) + 2, np.bool_)
    inside[0] = inside[-1] = False
    np.not_equal(raw, 0x20, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    lengths = ends - starts
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP | np.uint64(1)))
    letters = raw[inside[1:-1]]
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    return mix(np.add.reduceat(_BYTE[letters] * powers[place], firsts) + lengths.astype(np.uint64)), starts


def _slices(texts: Iterable[str | None], table: bytes = _FOLD) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").translate(table)
        if part and size + len(data) > SLICE_BYTES:
            yield part
            part, size = [], 0
        part.append(data)
        size += len(data) + 1
    if part:
        yield part


def hashed_words(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The hashes of each text's words in order, upper and lower case kept apart."""
    for part in _slices(texts, _SPACED):
        words, starts = _word_hashes(b" ".join(part))
        bounds = np.searchsorted(starts, np.cumsum([0] + [len(x) + 1 for x in part]))
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield words[first:last]


def shingle_sets(texts: Iterable[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in the order given."""
    for part in _slices(texts):
        words, starts = _word_hashes(b" ".join(part))
        begins = np.cumsum([0] + [len(x) + 1 for x in part])
        bounds = np.searchsorted(starts, begins)
        runs = words
        if len(words) >= width:
            runs = np.zeros(len(words) - width + 1, np.uint64)
            for k in range(width):
                runs = (runs + words[k:len(words) - width + 1 + k]) * (_STEP + np.uint64(2 * k))
            runs = mix(runs)
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if last - first >= width:
                yield np.unique(runs[first:last - width + 1])
            elif last > first:
                whole = np.full(1, last - first, np.uint64)
                for i in range(first, last):
                    whole = mix(whole * _STEP + words[i:i + 1])
                yield whole
            else:
                yield np.empty(0, np.uint64)
