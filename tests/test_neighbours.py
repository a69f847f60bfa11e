"""Nearest neighbours over cells against all pairs."""

import numpy as np
import pytest

from pollpulse.operators import neighbours as N
from pollpulse.operators.smote import smote


@pytest.mark.parametrize("cell", [40, 4000])
def test_neighbours_equal_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(N, "CELL", cell)
    monkeypatch.setattr(N, "LEAST_SAMPLED", 10)
    monkeypatch.setattr(N, "SAMPLE", 500)
    draw = np.random.default_rng(5)
    points = np.unique(np.round(draw.lognormal(size=(1500, 3)) * [1, 5, 0.2], 1), axis=0)
    copies = draw.integers(1, 4, len(points))
    rows = [(int(i % 7 == 0), p.tolist(), int(n), bool(i % 3)) for i, (p, n) in enumerate(zip(points, copies))]
    rows += [(2, [0.0, 0.0, 0.0], 1, True), (3, [0.0, 0.0, 1.0], 2, True), (3, [9.0, 0.0, 1.0], 1, True)]
    vectors = spark.createDataFrame(rows, "group int, vector array<double>, copies long, asked boolean")
    got = {(r["group"], tuple(r["vector"])): r["neighbours"] for r in N.nearest_neighbours(vectors, 4).collect()}
    assert len(got) == sum(asked for *_, asked in rows)
    for (group, vector), found in got.items():
        own = np.array([v for g, v, n, _ in rows if g == group for _ in range(n)])
        expected = np.sort(((own - vector) ** 2).sum(axis=1))[1:5]
        assert np.allclose([((np.array(v) - vector) ** 2).sum() for v in found], expected) and len(found) == len(expected)


def test_oversampling_of_lone_rows_copies_and_empty_tables(spark):
    rows = [(i, 0, float(i), 1.0) for i in range(20)] + [(30, 1, 5.0, 5.0)] + [(40 + i, 2, 7.0, 7.0) for i in range(3)]
    train = spark.createDataFrame(rows, "user_id long, label int, a double, b double")
    made = smote(train, ["a", "b"]).filter("synthetic").toPandas()
    assert made.groupby("label").size().to_dict() == {1: 19, 2: 17}
    assert set(zip(made["label"], made["a"], made["b"])) == {(1, 5.0, 5.0), (2, 7.0, 7.0)}
    assert smote(train.limit(0), ["a", "b"]).collect() == []
