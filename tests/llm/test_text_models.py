"""Language, toxicity and personal data on given documents and on small made-up ones."""

from __future__ import annotations

import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import BATCH_ROWS, TEXTS_PER_BATCH, identify_language, limit_batches
from quotestar.llm import jobs
from quotestar.llm.language_id import predict_languages, train_language_model
from quotestar.llm.personal_data import find_personal_data, fixed_spans, reliabilities
from quotestar.llm.toxicity import score_toxicity, train_toxicity_model


def test_languages_of_held_out_documents(spark, sf001):
    got = jobs.document_languages(spark, sf001).where("held_out")
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = got.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "de"), (4, "12 $$", None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows * 20], "doc_id long, text string, lang string, score double")
    got = {r["doc_id"]: r for r in predict_languages(docs, train_language_model(docs)).collect()}
    assert [got[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert got[3]["score"] == got[4]["score"] == 0 and 0.5 < got[1]["score"] <= 1
    nothing = predict_languages(docs, train_language_model(docs.where("false")))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_toxicity_learns_words_that_mark_it(spark):
    """Made-up labels: texts that hold one word are toxic."""
    rng = np.random.default_rng(1)
    words = ["stone", "river", "window", "garden", "paper", "yellow", "morning", "table"]
    texts = [" ".join(rng.choice(words, 30)) + (" grumblefish" if i % 4 == 0 else "") for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(5, 1), (None, 1)],
                                   "doc_id long, toxic int")
    got = {r["doc_id"]: r["predicted"] for r in score_toxicity(docs, train_toxicity_model(docs, labels)).collect()}
    assert all(got[i] == int(i % 4 == 0) for i in range(400)) and got[1000] == got[1001] == 0
    one_class = score_toxicity(docs, train_toxicity_model(docs, labels.where("false")))
    assert one_class.where("predicted = 1").count() == 0


def test_toxicity_scores_follow_the_shares_of_all_labels(spark):
    """Made-up labels that no word explains: a tenth is toxic, but half of the sample."""
    rng = np.random.default_rng(2)
    words = ["stone", "river", "window", "garden"]
    docs = spark.createDataFrame([(i, " ".join(rng.choice(words, 200))) for i in range(1000)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    got = score_toxicity(docs, train_toxicity_model(docs, labels, sample=100)).agg(F.avg("score"), F.sum("predicted")).first()
    assert 0.03 < got[0] < 0.25 and got[1] < 50


def test_toxicity_learns_words_that_are_rare_in_the_sample(spark):
    """Made-up labels: each toxic text holds one of ten words, so a small sample has each word a few times."""
    rng = np.random.default_rng(3)
    words = ["stone", "river", "window", "garden", "paper", "yellow", "morning", "table"]
    marks = ["grumblefish", "snorkwidget", "plimfozzle", "quabbertok", "vexidrumly", "hobjaxter", "zindlecrup",
             "fwipnocket", "jubblemarv", "krantospil"]
    texts = [" ".join(rng.choice(words, 30)) + (f" {marks[i // 2 % 10]}" if i % 2 else "") for i in range(1600)]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    got = score_toxicity(docs, train_toxicity_model(docs, labels, sample=100))
    assert got.where("predicted = doc_id % 2").count() > 1550


# Made-up data: no address, number or card here belongs to anyone.
TEXTS = ["mail a.b@c-d.example.org, or x@y, @z.com é@q.com a@b.c@d.e", "1.2.3.4 1.2.3.4.5.6.7.8 999.1.1.1 01.002.3.255",
         "4539 1488 0343 6467 and 4539148803436468, 1234-5678-1234-5670 1", "+1 (487) 555-7209 +12 345 + 1 +49-30-1234567 x"]
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind: str, text: str) -> bool:
    digits = [int(d) for d in re.sub("[^0-9]", "", text)]
    if kind == "card":
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1]))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return {"email": True, "ip": kind != "ip" or max(map(int, text.split("."))) < 256,
            "phone": 9 <= len(digits) <= 15}[kind]


@pytest.mark.parametrize("text", [*TEXTS, " ".join(TEXTS), "+1" + " " * 50_000, "a" * 200_000 + "@", "1" * 100_000 + "."])
def test_fixed_patterns_equal_plain_search(text):
    if len(text) > 1000:
        assert fixed_spans(text) == []
        return
    want = [(*m.span(), kind) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if _valid(kind, m[0])]
    assert fixed_spans(text) == sorted(want, key=lambda x: (x[0], list(PATTERNS).index(x[2])))


def test_votes_recover_reliable_and_random_labelers():
    rng = np.random.default_rng(0)
    truth = rng.random(20_000) < 0.4
    votes = np.stack([np.where(rng.random(len(truth)) < sure, truth, ~truth) * 2 - 1 for sure in (.95, .9, .85, .5)], 1)
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    chance, table = reliabilities(patterns, counts.astype(float))
    assert ((chance[place.ravel()] > 0.5) == truth).mean() > 0.94
    assert np.allclose(table[1, :, 2], [.95, .9, .85, .5], atol=0.03)


def test_announced_keys_are_found_and_odd_rows_pass(spark):
    """The keys are made up."""
    key = "0123456789abcdef0123456789abcdef01234567"
    rows = [(i, f'text token = "{key}" goes on {i}') for i in range(50)] + [
        (50 + i, f"the commit {key} in prose") for i in range(50)] + [(100, None), (100, None), (None, "")]
    got = {r["doc_id"]: r["spans"] for r in find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in got[3]] == [("key", 14, 54)]
    assert got[60] == [] and got[100] == [] and got[None] == []
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_logs_of_addresses_take_little_time(spark):
    """A made-up log: many fixed spans next to many candidates."""
    line = "10.0.0.1 key=Ab3dEf6hIj9kLm2nOp5q call 555-201-3344\n"
    started = time.monotonic()
    row = find_personal_data(spark.createDataFrame([(1, line * 20_000)], "doc_id long, text string")).first()
    assert sum(s["kind"] == "ip" for s in row["spans"]) == 20_000 and time.monotonic() - started < 60


def test_documents_stay_if_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert identify_language(spark, docs, "").count() == 2


def test_pipeline_lowers_batches_but_keeps_smaller_ones(spark):
    before = spark.conf.get(BATCH_ROWS)
    try:
        for own, expected in (("10000", TEXTS_PER_BATCH), ("0", TEXTS_PER_BATCH), ("50", 50)):
            spark.conf.set(BATCH_ROWS, own)
            limit_batches(spark)
            assert int(spark.conf.get(BATCH_ROWS)) == expected
    finally:
        spark.conf.set(BATCH_ROWS, before)
