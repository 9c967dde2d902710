"""Groups of similar vectors against the cosines of all pairs."""

import numpy as np
import pytest

from gradewise.llm import vectors
from gradewise.llm.vectors import group_vectors, tables_needed

SCHEMA = "vec_id bigint, embedding array<float>, node string"


def made(seed: int, singles: int, copies: int) -> list[list[float]]:
    """Random vectors, slightly and strongly changed ones, scaled and exact copies."""
    pick = np.random.default_rng(seed)
    base = pick.standard_normal((singles, 24))
    near = base[:40] + pick.standard_normal((40, 24)) * np.linspace(0.05, 0.9, 40)[:, None]
    hot = base[0] + pick.standard_normal((copies, 24)) * 0.1
    rows = np.concatenate([base, near, hot, base[:5] * 3, np.repeat(base[1:2], 20, 0)])
    return pick.permutation(rows).astype(np.float32).tolist()


def expected(rows):
    """(n_links, component_id) per id, and the cosines closest to the limit."""
    ids = [i for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    own = dict(rows)
    units = np.array([own[i] for i in ids], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    label = np.array(ids)
    for _ in ids:
        label = np.where(linked, label, max(ids) + 1).min(axis=1)
    out = {i: (0, i) for i, _ in rows}
    return out | {i: (int(n) - 1, int(c)) for i, n, c in zip(ids, linked.sum(axis=1), label)}


@pytest.mark.parametrize("block_rows", [2048, 50])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vectors, "_BLOCK_ROWS", block_rows)
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23]
    rows = list(enumerate(made(1, 300, 150) + odd))
    data = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id) for r in
           group_vectors(data, recall=0.9999999).collect()}
    assert got == expected(rows)


def test_found_share_of_pairs_near_the_limit(spark):
    pick = np.random.default_rng(3)
    base = pick.standard_normal((1500, 24))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    side = pick.standard_normal((1500, 24))
    side -= (side * base).sum(axis=1, keepdims=True) * base
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    rows = list(enumerate(np.concatenate([base, 0.905 * base + (1 - 0.905**2)**0.5 * side]).tolist()))
    wanted = sum(n for n, _ in expected(rows).values())
    data = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = group_vectors(data).groupBy().sum("n_links").first()[0]
    assert 0.97 * wanted <= found <= wanted


def test_longer_keys_get_more_tables():
    assert tables_needed(100, 0.9, 0.99) == (4, 6)
    bits, tables = tables_needed(10**9, 0.9, 0.99)
    assert bits == 19 and 1 - (1 - 0.8563**bits) ** tables > 0.989


def test_rows_without_ids_repeated_rows_and_lengths(spark):
    rows = [(None, [1.0, 0.0]), (None, [1.0, 0.01]), (5, [2.0, 0.0]), (5, [2.0, 0.0]),
            (6, [1.0, 0.0, 0.0]), (None, [0.0, 1.0])]
    got = group_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, 0, True), (0, 3, 5, False), (0, 3, 5, False), (5, 3, 5, True), (5, 3, 5, True),
        (6, 0, 6, True)]
    assert group_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
