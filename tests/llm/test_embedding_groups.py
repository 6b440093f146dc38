"""Near-duplicate vectors against all pairs. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from tripflow.llm import embedding_groups
from tripflow.llm.embedding_groups import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, copies int"


def _vectors(seed: int = 1, width: int = 16) -> list[tuple]:
    """Random directions, groups of near and exact copies, and chains of neighbours."""
    pick = np.random.default_rng(seed)
    vectors = [pick.normal(size=width) for _ in range(150)]
    for centre in vectors[:12]:
        vectors += [centre + pick.normal(size=width) * pick.choice([0.05, 0.12, 0.2]) for _ in range(12)]
    vectors += [vectors[3]] * 40 + [vectors[3] * 2]
    turn, other = vectors[20], vectors[21]
    vectors += [turn * np.cos(k / 6) + other * np.sin(k / 6) for k in range(8)]
    order = pick.permutation(len(vectors))
    return [(int(k), [float(x) for x in v], int(k) % 2, 0) for k, v in zip(order, vectors, strict=True)]


def _expected(rows: list[tuple]) -> tuple[dict[int, int], dict[int, int]]:
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[2] for r in rows])
    vectors = np.array([r[1] for r in rows], np.float32).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    linked = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    component = ids.copy()
    while True:
        least = np.where(linked, component, len(ids)).min(axis=1)
        if (least == component).all():
            break
        component = least
    return dict(zip(ids.tolist(), (linked.sum(axis=1) - 1).tolist(), strict=True)), dict(zip(ids.tolist(), component.tolist(), strict=True))


@pytest.mark.parametrize("max_compared", [6, embedding_groups.MAX_COMPARED])
def test_links_and_groups_against_all_pairs(spark, monkeypatch, max_compared):
    monkeypatch.setattr(embedding_groups.find_links, "__defaults__", (0.98, max_compared))
    rows = _vectors()
    links, groups = _expected(rows)
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(r.vec_id for r in found) == sorted(links)
    assert all(r.n_links <= links[r.vec_id] for r in found)
    assert sum(r.n_links for r in found) >= 0.95 * sum(links.values()) > 1500
    assert np.mean([r.component_id == groups[r.vec_id] for r in found]) >= 0.95
    assert all(r.kept == (r.component_id == r.vec_id) for r in found)


def test_odd_vectors_and_an_empty_table(spark):
    one, nan, inf = [1.0, 0.0], float("nan"), float("inf")
    rows = [
        (1, one, 1, 0), (2, one, 1, 0), (2, one, 1, 0), (3, one, 2, 0), (4, one, None, 0), (5, None, 1, 0), (6, [], 1, 0),
        (7, [0.0, 0.0], 1, 0), (8, [1.0, None], 1, 0), (9, [1.0, nan], 1, 0), (10, [inf, 0.0], 1, 0), (11, [3e38, 0.0], 1, 0),
        (12, [1.0, 0.0, 0.0], 1, 0), (13, [1.0, 0.0, 0.0], 1, 0), (None, [0.0, 1.0], 1, 0), (14, [-0.0, -1.0], 1, 0),
    ]
    found = sorted((tuple(r) for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    alone = [(k, 0, k, True) for k in (3, 4, 5, 6, 7, 8, 9, 10, 14)]
    same = [(1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False), (11, 3, 1, False), (12, 1, 12, True), (13, 1, 12, False)]
    assert found == sorted([*alone, *same, (None, 0, None, False)], key=str)
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
