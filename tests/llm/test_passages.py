"""Removal of repeated passages against a plain search of all windows; all texts are made up."""

from __future__ import annotations

import random

import pytest

from quotestar.llm.passages import LAST, remove_repeated_passages

SCHEMA = "doc_id long, text string, doc int, start string"


def plain_removal(rows: list[tuple[int | None, str | None]], width: int) -> list[tuple[int | None, int, int, str]]:
    texts = [((LAST if i is None else i), (t or "").encode().split()) for i, t in rows]
    first: dict[tuple, int] = {}
    for doc, words in texts:
        for k in range(len(words) - width + 1):
            window = tuple(words[k:k + width])
            first[window] = min(doc, first.get(window, doc))
    out = []
    for (doc_id, _), (doc, words) in zip(rows, texts):
        gone = {k + i for k in range(len(words) - width + 1) if first[tuple(words[k:k + width])] < doc
                for i in range(width)}
        out.append((doc_id, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return out


def check(spark, rows, width, anchor):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], SCHEMA).repartition(3)
    found = remove_repeated_passages(docs, width, anchor)
    assert found.columns == ["doc_id", "n_words", "n_removed", "text"]
    order = lambda row: (row[0] is None, row[0] or 0, row[1], row[3])
    assert sorted(map(tuple, found.collect()), key=order) == sorted(plain_removal(rows, width), key=order)


@pytest.mark.parametrize("width, anchor", [(8, 3), (9, 9), (50, 12)])
def test_removal_equals_plain_search(spark, width, anchor):
    rng = random.Random(width)
    words = ["the", "The", "naïve", "猫", *[f"w{i}" for i in range(60)]]
    passages = [rng.choices(words, k=rng.randrange(width - 2, 3 * width)) for _ in range(8)]
    texts: list[str | None] = [None, "", " \t\r\n", "one", " ".join(["again"] * 4 * width), " ".join(["again"] * 3 * width)]
    for _ in range(60):
        parts = [rng.choice(passages)[rng.randrange(3):] if rng.random() < 0.6 else rng.choices(words, k=width // 2)
                 for _ in range(rng.randrange(1, 6))]
        texts.append(rng.choice([" ", "\n", " \x0b "]).join(w for part in parts for w in part))
    texts += texts[6:16]  # exact copies
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    rows = list(zip(ids, texts))
    rows += rows[:8]  # rows repeated whole
    rows += [(ids[9], texts[30]), (ids[9], None), (None, texts[12]), (None, texts[12]), (None, None)]
    check(spark, rows, width, anchor)


def test_very_long_text_and_empty_table(spark):
    rng = random.Random(5)
    long = " ".join(f"v{rng.randrange(500)}" for _ in range(200_000))
    check(spark, [(2, long), (1, long[300_000:700_000]), (3, "x" * 1_000_000)], 50, 12)
    check(spark, [], 50, 12)
