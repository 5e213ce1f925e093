"""Token alignment against a byte-by-byte comparison of both tokenizers on made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from quotestar.llm.alignment import align_tokens, with_link_support
from quotestar.llm.packing import plain_ids

SCHEMA = "doc_id long, text string, n_a string, row int"
TEXTS = [None, "", " ", "a", "naïve café — 猫が好き 🙂🙂", "<|endoftext|> and <s> are plain </s>", "tab\tand\r\nlines\n\n  two",
         "a▁b", "unbelievable internationalisation " * 40, "1234567890" * 30, "é ﬁ Ａ \x00 z", " " * 3000]


def token_bytes(text: str) -> tuple[list[tuple[int, bytes]], list[tuple[int, bytes]]]:
    """Ids and bytes of both sides, straight from the vocabulary files."""
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in visible}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    a = [(i, bytes(letters[c] for c in first.id_to_token(i)))
         for i in first.encode(" " + text, add_special_tokens=False).ids]
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
          else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
    return a, b


def plain_alignment(text: str | None) -> tuple[int, int, str, Counter]:
    """Tokens of both sides, the groups as text, and the linked pairs of ids, from the owners of every byte."""
    a, b = token_bytes(text) if text else ([], [])
    if not text or not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
        return 0, 0, "", Counter()
    owners = [[i for i, (_, x) in enumerate(side) for _ in x] for side in (a, b)]
    links = sorted(set(zip(*owners)))
    groups, start = [], (0, 0)
    for k, (i, j) in enumerate(zip(*owners)):
        if k + 1 == len(owners[0]) or (owners[0][k + 1] > i and owners[1][k + 1] > j):
            groups.append(",".join(str(a[x][0]) for x in range(start[0], i + 1)) + "|"
                          + ",".join(str(b[x][0]) for x in range(start[1], j + 1)))
            start = i + 1, j + 1
    return len(a), len(b), ";".join(groups), Counter((a[i][0], b[j][0]) for i, j in links)


def test_alignment_equals_comparison_of_bytes(spark):
    rng = random.Random(4)
    letters = "aeinst  .,é猫🙂\n0"
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(60)]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, "without id")]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], SCHEMA).repartition(3)
    expected = {t: plain_alignment(t) for _, t in rows}
    totals = sum((expected[t][3] for _, t in rows), Counter())
    best = Counter()
    for (_, second), n in totals.items():
        best[second] = max(best[second], n)

    found = with_link_support(align_tokens(docs), common_pairs=20).collect()
    assert len(found) == len(rows)
    by_id = Counter((r["doc_id"], r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["groups"], r["n_best"], r["count_sum"])
                    for r in found)
    for doc_id, text in rows:
        n_a, n_b, groups, links = expected[text]
        n_best = sum(n for (a, b), n in links.items() if totals[a, b] == best[b])
        row = (doc_id, n_a, n_b, groups.count("|"), links.total(), groups, n_best,
               sum(n * totals[pair] for pair, n in links.items()))
        assert by_id[row] == sum(r == (doc_id, text) for r in rows)


def test_no_documents(spark):
    assert with_link_support(align_tokens(spark.createDataFrame([], SCHEMA))).count() == 0


def test_long_run_of_spaces(spark):
    text = "a" + " " * 1_200_000 + "b"
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert plain_ids(text, special=True) == library.encode(text, add_special_tokens=False).ids
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert align_tokens(docs).select(F.col("n_a") > 0).first()[0]
