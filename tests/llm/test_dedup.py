"""Exact duplicates, near copies and boilerplate lines against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_copies
from quotestar.llm.components import component_labels
from quotestar.llm.exact_dedup import exact_duplicates
from quotestar.llm.line_dedup import remove_boilerplate
from quotestar.llm.ngram_join import _fronts, fragment_of, frequent_shingles, similar_documents, survey
from quotestar.llm.shingles import shingle_sets

SCHEMA = "doc_id long, text string, source string, row int, `line` string"


def docs(spark, texts):
    rows = [(i, t, f"site{i % 7}", 0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def near_copies() -> list[str | None]:
    """Made-up texts: edited copies of a few originals, short ones, and odd ones."""
    rng, words = random.Random(3), [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "a b c d", "a b c d e", "A  b\nc d e", "é" * 50_000]
    for _ in range(6):
        original = rng.choices(words, k=rng.choice([12, 60, 200]))
        for _ in range(12):
            copy = list(original)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts + texts[9:12]


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_shingle_sets_have_the_right_sizes_and_overlaps():
    texts = near_copies()
    got, want = list(shingle_sets(texts)), [shingles(t) for t in texts]
    assert [len(s) for s in got] == [len(s) for s in want]
    for i in range(0, len(texts), 3):
        for j in range(i):
            assert len(np.intersect1d(got[i], got[j])) == len(want[i] & want[j])


def test_similar_documents_equal_brute_force(spark):
    texts = near_copies()
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 80 * len(sets[i] | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs(spark, texts)).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_no_fragment_holds_a_large_group_of_copies(spark):
    """Made-up texts: 400 exact copies of one and 400 edited copies of another."""
    exact, edited = (" ".join(f"{x}{i}" for i in range(80)) for x in "ab")
    texts = [exact] * 400 + [edited.replace(f"b{i % 80} ", f"c{i} ") for i in range(400)]
    table = docs(spark, texts)
    counts = survey(table).where("gram is not null").select("gram", "times")
    fronts = _fronts(table, 5, 80, 80 * len(texts), frequent_shingles(counts))
    assert fronts.groupBy("fragment").count().agg(F.max("count")).first()[0] < 80
    assert {r["component_id"] for r in similar_documents(table).collect()} == {0, 400}


def test_fragments_are_even_although_fronts_hold_the_least_hashes():
    rng = np.random.default_rng(6)
    fronts = np.concatenate([np.sort(rng.integers(0, 2**64, 400, dtype=np.uint64))[:80] for _ in range(500)])
    sizes = np.bincount(fragment_of(fronts, 6), minlength=64)
    assert sizes.max() < 3 * np.median(sizes)


def test_similar_documents_of_an_empty_table_and_missing_ids(spark):
    assert similar_documents(docs(spark, ["a"]).where("false")).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (None, None)], "doc_id long, text string")
    got = sorted(map(tuple, similar_documents(rows).collect()), key=str)
    assert got == sorted([(None, 1, 4), (4, 1, 4), (4, 1, 4), (None, 0, None)], key=str)


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, x) for x in range(101, 120)] + [(7, 7)]
    got = {r["node"]: r["label"] for r in component_labels(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(2, 41)}, **{i: 100 for i in range(101, 120)}}


@pytest.mark.parametrize("identifier", [None, lambda chunk: F.length(chunk).cast("long")])
def test_exact_duplicates_equal_brute_force(spark, identifier):
    """Also with an identifier that many different chunks share."""
    long = "".join(f"Sentence {i} ends here. " for i in range(2000))
    texts = [None, "", " ", "a  b", "a\tb", "a c", "b a", long, long.replace(" ", "\n"), long[:-3] + "x. ", "a b ", long]
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    args = [identifier] if identifier else []
    got = {r["doc_id"]: tuple(r)[1:] for r in exact_duplicates(docs(spark, texts), *args).collect()}
    assert got == {i: (normal.index(t), normal.count(t), normal.index(t) == i, hashlib.sha256(t.encode()).hexdigest())
                   for i, t in enumerate(normal)}


def test_exact_duplicates_keep_one_of_repeated_rows_and_prefer_an_id(spark):
    rows = spark.createDataFrame([(3, "a"), (3, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    got = exact_duplicates(rows).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(3, 3, 3, True), (3, 3, 3, False), (None, 3, 3, False), (None, None, 1, True)], key=str)


def test_boilerplate_leaves_all_but_the_first_document(spark):
    texts = ["own 0\nshared"] + [f"own {i}\n\n shared \nend" for i in range(1, 7)] + ["shared", None, "local\nlocal"]
    table = docs(spark, texts)
    got = {r["doc_id"]: r for r in remove_boilerplate(table, min_sites=7).collect()}
    assert got[0]["text"] == "own 0\nshared" and got[3]["text"] == "own 3\n\nend" and got[7]["text"] == ""
    assert got[8]["text"] is None and got[9]["text"] == "local\nlocal" and got[1]["line"] == "x"
    assert {r["text"] for r in remove_boilerplate(table, min_sites=8).collect()} == set(texts)
    left = remove_boilerplate(table, min_sites=7, drop_emptied=True)
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 1, 2, 3, 4, 5, 6, 8, 9] and left.columns == table.columns


def test_lines_match_whatever_their_line_ends(spark):
    """Made-up pages, half of them with carriage returns."""
    table = docs(spark, [f"own {i}\n\tshared line{' ' * i}" + ("\r\n" if i % 2 else "\n") + "end" * i for i in range(7)])
    got = remove_boilerplate(table, min_sites=7).collect()
    assert ["shared" in r["text"] for r in sorted(got, key=lambda r: r["doc_id"])] == [True] + [False] * 6


def test_boilerplate_is_found_where_one_site_holds_a_third_of_the_documents(spark):
    """Made-up passages, each in 15 random documents."""
    rng = random.Random(4)
    texts = [[f"own line {i}"] for i in range(600)]
    for passage in range(40):
        for i in rng.sample(range(600), 15):
            texts[i].append(f"passage {passage} that many sites carry")
    rows = [(i, "\n".join(t), "large" if rng.random() < 1 / 3 else f"site{rng.randrange(19)}") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = [x for r in remove_boilerplate(table).collect() for x in r["text"].split("\n")]
    assert len(left) == 640 and len(set(left)) == 640


def test_one_row_of_each_group_of_near_copies_stays(spark):
    """Also of rows repeated whole, without an id, or with the id of another text."""
    rows = [(5, "a b c"), (5, "a b c"), (None, "A b c"), (None, "d e"), (None, "d e"), (3, "x y"), (3, "A B C"),
            (2, "x y"), (7, None), (8, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted(map(tuple, drop_near_copies(spark, table, "").collect()), key=str)
    assert got == sorted([(3, "A B C"), (None, "d e"), (2, "x y"), (7, None), (8, "")], key=str)
