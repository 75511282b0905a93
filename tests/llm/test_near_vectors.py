"""Near-duplicate vectors against all pairs compared directly, with odd vectors."""

from __future__ import annotations

import numpy as np

from tillroll.llm import near_vectors


def test_links_and_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "_BLOCK", 64)
    monkeypatch.setattr(near_vectors, "CELL_SIZE", 30)
    rng = np.random.default_rng(6)
    bases = rng.normal(size=(25, 16))
    rows = [(int(i), (bases[rng.integers(25)] + rng.normal(0, 0.22, 16)).astype(np.float32).tolist(), int(rng.integers(2))) for i in range(700)]
    rows += [(700 + i, rows[3][1], rows[3][2]) for i in range(90)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [1.0, None] + [0.0] * 14, 1), (903, [float("nan")] * 16, 1), (904, [float("inf")] + [1.0] * 15, 1)]
    rows += [(905, rows[0][1], None), (906, [], 0), (907, [1.0, 2.0], 0), (908, [2.0, 4.0], 0), rows[5]]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_duplicate_vectors(df).collect()}

    good = {i: (np.array(v) / np.linalg.norm(v), k) for i, v, k in rows if i < 900 or i in (907, 908)}
    links = {i: {j for j, (w, m) in good.items() if j != i and k == m and len(v) == len(w) and v @ w >= 0.93} for i, (v, k) in good.items()}
    for vec_id in {r[0] for r in rows}:
        reached, edge = {vec_id}, {vec_id}
        while edge:
            edge = set().union(*(links.get(i, set()) for i in edge)) - reached
            reached |= edge
        assert found[vec_id] == (len(links.get(vec_id, ())), min(reached), vec_id == min(reached))
    assert near_vectors.near_duplicate_vectors(df.limit(0)).collect() == []


def test_vectors_are_written_once_however_many_blocks_meet(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "_BLOCK", 20)
    monkeypatch.setattr(near_vectors, "CELL_SIZE", 40)
    plans, write = {}, near_vectors.materialize
    monkeypatch.setattr(near_vectors, "materialize", lambda df, label: plans.update({label: df}) or write(df, label))
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist(), 1) for i in range(400)]
    near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int"))
    plan = plans["vector-links"]._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan
    assert plans["vector-blocks"].selectExpr("sum(size(node))").first()[0] == len(rows)
