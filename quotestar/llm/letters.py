"""Hashed character n-grams of whole texts, for linear text classifiers.

Texts are lower-cased, and every run of other characters than letters counts as
one space, so words keep their borders and digits and signs say nothing.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

# Characters hashed at a time, which bounds the scratch arrays; a longer text is one slice.
SLICE_CHARACTERS = 500_000


@cache
def _letters() -> np.ndarray:
    """For each code point its number, or that of a space if it is no letter."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(sys.maxunicode + 1)], np.uint32)


def spelled(text: str | None) -> np.ndarray:
    """Code points of ``text`` between single spaces; empty if it has no letter."""
    points = _letters()[np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    points = np.concatenate([[32], points, [32]]).astype(np.uint32)
    points = points[np.append(True, (points[1:] != 32) | (points[:-1] != 32))]
    return points if len(points) > 1 else points[:0]


def gram_slices(texts: Sequence[str | None], sizes: Sequence[int],
                buckets: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Hash the n-grams of ``texts``, several texts at a time.

    Yields the end position of each text and, for each n of ``sizes``, the
    bucket of the n-gram that starts at each position. The greatest n - 1
    positions before a text's end also reach into the spaces behind it.
    """
    pad = np.full(max(sizes), 32, np.uint32)
    part, ends, size = [], [], 0
    for i, text in enumerate(texts):
        part.append(spelled(text))
        size += len(part[-1])
        ends.append(size)
        if size >= SLICE_CHARACTERS or i == len(texts) - 1:
            points = np.concatenate([*part, pad]).astype(np.uint64)
            grams, total = [], np.zeros(size, np.uint64)
            for n in range(1, max(sizes) + 1):
                total = (total + points[n - 1:n - 1 + size]) * np.uint64(0x9E3779B97F4A7C15)
                if n in sizes:
                    grams.append(((total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                                  >> np.uint64(40)).astype(np.int64) % buckets)
            yield np.array(ends), grams
            part, ends, size = [], [], 0
