"""Whitened embeddings against numpy on small tables."""

from __future__ import annotations

import numpy as np
import pytest

from topictally.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, label int, component int, n string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, i, 0, "clash") for i, v in vectors], SCHEMA).repartition(3)


def test_whitened_vectors_equal_numpy(spark):
    draw = np.random.default_rng(5)
    good = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(good)]
    rows.append(rows[0])  # a repeated row
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [1.0])]
    found = whiten(table(spark, rows + odd), components=4).toPandas()

    x = np.floor(np.array([v for _, v in rows], float) * 64) + 1_000_000
    centred = x - x.mean(0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(x))
    assert len(found) == len(rows) * 4 and set(found["n"]) == {len(rows)}
    exact = [len(x) * int(a) - int(s) for a, s in zip(x[7], x.sum(0))]
    assert set(found[found["vec_id"] == 7]["deviation"].map(int)) == {sum(d * d for d in exact)}
    for component, part in found.groupby("component"):
        want = centred @ directions[:, -component] / np.sqrt(variances[-component])
        part = part.drop_duplicates("vec_id").set_index("vec_id").sort_index()["whitened"]
        assert min(np.abs(part - want[:-1]).max(), np.abs(part + want[:-1]).max()) < 1e-9
        share = found.loc[found["component"] == component, "explained"].iloc[0]
        assert share == pytest.approx(variances[-component] / variances.sum())
    assert found["identity_error"].max() < 1e-9


def test_directions_without_variance_are_left_out(spark):
    flat = [(i, [float(i), 2.0 * i, 5.0]) for i in range(20)]  # all on one line
    assert {r["component"] for r in whiten(table(spark, flat)).collect()} == {1}
    assert whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    assert whiten(table(spark, [(1, None)])).count() == 0
    assert whiten(table(spark, [])).count() == 0


def test_many_blocks_give_the_same_result(spark, monkeypatch):
    draw = np.random.default_rng(6)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(200, 3)))]
    whole = whiten(table(spark, rows)).toPandas()
    monkeypatch.setattr("topictally.llm.whitening.BLOCK_VALUES", 24)
    monkeypatch.setattr("topictally.llm.whitening.BLOCKS_PER_TASK", 3)
    cut = whiten(table(spark, rows)).toPandas()
    both = whole.merge(cut, on=["vec_id", "component"])
    assert len(both) == 600 and np.abs(both["whitened_x"].abs() - both["whitened_y"].abs()).max() < 1e-9
