"""Whitened components against plain exact and floating-point algebra on made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quotestar.llm.whitening import cross_products, in_steps, whiten

SCHEMA = "vec_id long, vector array<long>, component string, n int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", 0) for i, v in rows], SCHEMA).repartition(3)


def test_common_bits_give_exact_products():
    rng = np.random.default_rng(1)
    for high in (1, 2, 300, 2**40):
        rows = rng.integers(0, high, (130, 5))
        exact = rows.astype(object)
        assert (cross_products(rows) == exact.T @ exact).all()


def test_components_are_white_and_exact(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 50).astype(np.int64) + 1_000_000
    x[:, 5] = 7  # never varies
    x[17] = x[16]
    rows = list(enumerate(x.tolist())) + [(900, None), (901, []), (902, [1, None, 3, 4, 5, 6]), (903, [1, 2])]
    found = whiten(table(spark, rows), components=4).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 4 * len(x) and set(found["n"]) == {400} and set(found["component"]) == {1, 2, 3, 4}

    exact = x.astype(object)
    deviations = ((exact * 400 - exact.sum(axis=0)) ** 2).sum(axis=1)
    assert found["deviation"][found["component"] == 1].tolist() == deviations.tolist()
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 400)
    values, vectors = values[::-1], vectors[:, ::-1]
    white = found["whitened"].to_numpy().reshape(400, 4)
    expected = centred @ vectors[:, :4] / np.sqrt(values[:4])
    np.testing.assert_allclose(white * np.sign(white[0]), expected * np.sign(expected[0]), atol=1e-8)
    np.testing.assert_allclose(found["explained"].to_numpy()[:4], values[:4] / values.sum(), rtol=1e-9)
    np.testing.assert_allclose(white.T @ white / 400, np.eye(4), atol=1e-9)
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-9


def test_nothing_varies(spark):
    for rows in ([], [(1, None)], [(1, [3, 4])], [(1, [3, 4]), (2, [3, 4])]):
        assert whiten(table(spark, rows)).count() == 0


def test_missing_ids_and_large_distances(spark):
    found = whiten(table(spark, [(None, [0, 0]), (None, [2**40, 0]), (3, [0, 0])])).collect()
    assert len(found) == 3 and {r["deviation"] for r in found} == {None}


def test_steps(spark):
    row = spark.range(1).select(in_steps(F.array(F.lit(-0.001), F.lit(0.5), F.lit(1 / 64)))).first()[0]
    assert row == [999_999, 1_000_032, 1_000_001]
