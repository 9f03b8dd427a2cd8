"""The vector range join against all pairs in double precision."""

from __future__ import annotations

import numpy as np
import pytest

from custlens.llm import vectors
from custlens.llm.vectors import near_duplicate_vectors


def brute_force(rows: list, cosine: float) -> dict[int, tuple[int, int]]:
    good = {i: np.array(v, float) for i, v in rows
            if v is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    links = {i: set() for i, _ in rows}
    for i in good:
        for j in good:
            if i != j and len(good[i]) == len(good[j]):
                if good[i] @ good[j] / np.linalg.norm(good[i]) / np.linalg.norm(good[j]) >= cosine:
                    links[i].add(j)
    group = {i: i for i in links}
    for _ in links:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), group[i]) for i in links}


@pytest.mark.parametrize("dims", [3, 24, 60])
def test_links_and_groups_match_brute_force(spark, monkeypatch, dims):
    monkeypatch.setattr(vectors, "CELL_VECTORS", 40)  # many small cells and blocks
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 25)
    monkeypatch.setattr(vectors, "BLOCK_CODES", 30)
    rng = np.random.default_rng(dims)
    base = rng.normal(size=(120, dims))
    near = np.repeat(base[:20], 9, axis=0) + rng.normal(size=(180, dims)) * 0.12
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(rng.permutation(300) * 3, np.concatenate([base, near]))]
    rows += [(1001, None), (1002, []), (1003, [0.0] * dims), (1004, [float("nan")] * dims), (1005, [float("inf"), 1.0, 1.0]),
             (1006, [None, 1.0, 1.0]), (1007, [1.0, 2.0]), (1008, [2.0, 4.0]), (1009, [1e-30, 2e-30]), (1010, [1e100, 2e100])]
    table = spark.createDataFrame([(v, i, 1) for i, v in rows], "embedding array<double>, vec_id long, cell int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    assert found == brute_force(rows, 0.95)


def test_codes_never_hide_a_link():
    rng = np.random.default_rng(1)
    units = rng.normal(size=(400, 60))
    units[200:] = units[:200] + rng.normal(size=(200, 60)) * 0.3
    units /= np.linalg.norm(units, axis=1)[:, None]
    codes = vectors.short_codes(units, vectors.subspace(60))
    assert codes.shape == (400, 21)
    assert (codes @ codes.T >= units @ units.T - 1e-5).all()


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    schema = "vec_id long, embedding array<float>"
    rows = [(None, [1.0, 0.0]), (5, [1.0, 0.0]), (5, [1.0, 0.0]), (6, [0.0, 1.0])]
    found = near_duplicate_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in found if r.vec_id) == [
        (5, 2, 5, True), (5, 2, 5, True), (6, 0, 6, True)]
    assert [tuple(r) for r in found if r.vec_id is None] == [(None, 0, None, True)]
    assert near_duplicate_vectors(spark.createDataFrame([], schema)).collect() == []
