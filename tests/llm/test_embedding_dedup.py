"""Links and groups compared with all pairs."""

from __future__ import annotations

import numpy as np

from aerolith.llm import embedding_dedup as ed

SCHEMA = "vec_id long, embedding array<float>, component_id int"


def vectors(n, width, rng):
    x = rng.normal(size=(n, width))
    for i in range(n // 2, n):
        x[i] = x[rng.integers(n // 8)] + rng.normal(size=width) * rng.choice([0.02, 0.1, 0.2, 0.3])
    x[5] = x[9] = x[n - 1]
    return (x * rng.uniform(0.1, 50, n)[:, None]).astype(np.float32)


def test_recall_counts_and_groups(spark, monkeypatch):
    rng = np.random.default_rng(1)
    x = vectors(3000, 64, rng)
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], SCHEMA)
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    want = near.sum(axis=1) - 1
    monkeypatch.setattr(ed, "PART_ROWS", 64)
    rows = {r["vec_id"]: r for r in ed.near_duplicate_vectors(df).collect()}
    got = np.array([rows[i]["n_links"] for i in range(len(x))])
    assert (got <= want).all() and got.sum() >= 0.97 * want.sum() and want.sum() > 3000
    label = np.arange(len(x))
    while not np.array_equal(label, new := np.where(near, label, len(x)).min(axis=1)):
        label = new
    components = np.array([rows[i]["component_id"] for i in range(len(x))])
    assert (components == label).mean() > 0.97
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in rows.values())


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 0.0, 0.0]]
    rows = [(i, v, 0) for i, v in enumerate(odd)] + [(20, [1.0, 2.0], 0), (21, [2.0, 4.0], 0), (22, [1.0, 2.0], 0),
                                                     (22, [1.0, 2.0], 0), (23, [-1.0, 2.0], 0), (None, [1.0, 2.0], 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((tuple(r) for r in ed.near_duplicate_vectors(df).collect()), key=str)
    want = [(i, 0, i, True) for i in range(7)] + [(20, 3, 20, True), (21, 3, 20, False), (22, 3, 20, False),
                                                  (22, 3, 20, False), (23, 0, 23, True), (None, 0, None, False)]
    assert got == sorted(want, key=str)


def test_every_width_is_compared(spark, monkeypatch):
    monkeypatch.setattr(ed, "PART_ROWS", 64)
    rng, rows, want = np.random.default_rng(2), [], {}
    for width, n in ((2, 300), (3, 5), (5, 200), (1, 4)):
        x = rng.normal(size=(n, width)) + 0.1
        x[n - 1] = 3 * x[0]
        unit = x / np.linalg.norm(x, axis=1)[:, None]
        for i, links in enumerate((unit @ unit.T >= 0.95).sum(axis=1) - 1):
            want[len(rows)] = int(links)
            rows.append((len(rows), x[i].tolist(), 1))
    found = ed.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, component_id int")).collect()
    got = {r["vec_id"]: r["n_links"] for r in found}
    assert got.keys() == want.keys() and all(got[i] <= want[i] for i in want)
    assert sum(got.values()) >= 0.97 * sum(want.values())
    assert all(got[i] == want[i] for i, v, _ in rows if len(v) in (1, 3))


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert ed.near_duplicate_vectors(df.limit(0)).collect() == []
