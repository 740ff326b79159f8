"""Whitening and the search for the highest products against plain versions over all vectors."""

import numpy as np
import pytest

from traintrack.llm import metric_tree as T
from traintrack.llm.vectors import whole_vectors
from traintrack.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, label int"
ODD = [
    (1000, None), (1001, [None, 1.0, 2.0]), (1050, [float("nan"), 0.0, 1.0]), (1002, [float("inf"), 0.0, 1.0]), (1100, [0.5]), (1003, []),
]


def table(spark, rows):
    return spark.createDataFrame([(i, v, "extra", 1) for i, v in rows], SCHEMA).repartition(3)


def made_up(n, size, seed=0):
    """Vectors in a few clusters, some of them repeated."""
    random = np.random.default_rng(seed)
    centres = random.standard_normal((5, size))
    vectors = centres[random.integers(0, 5, n)] + random.standard_normal((n, size)) * random.choice([0.01, 1], (n, 1))
    vectors[: n // 3] = vectors[0]
    return [(i, v.tolist()) for i, v in enumerate(vectors)]


def whole(rows, scale, shift=0):
    """The usable vectors in whole numbers, shorter ones filled up."""
    kept = [(i, np.array(v, np.float32).astype(float)) for i, v in rows if v is not None and None not in v]
    kept = [(i, v) for i, v in kept if np.isfinite(v).all()]
    size = max(len(v) for _, v in kept)
    return [i for i, _ in kept], np.array([np.floor(scale * np.pad(v, (0, size - len(v)))) + shift for _, v in kept], np.int64)


@pytest.mark.parametrize(("n", "size", "node_rows"), [(3, 2, 8192), (400, 3, 50), (900, 8, 100)])
def test_highest_products_are_exact(spark, monkeypatch, n, size, node_rows):
    monkeypatch.setattr(T, "NODE_ROWS", node_rows)
    monkeypatch.setattr(T, "PAGE_ROWS", 8)
    monkeypatch.setattr(T, "QUERIES_AT_ONCE", 7)
    rows = made_up(n, size) + (ODD if size == 3 else [])
    ids, x = whole(rows, T.SCALE)
    want = set()
    for query, vector in zip(ids, x):
        if query % 50 == 0:
            others = sorted((-int(vector @ o), i) for i, o in zip(ids, x) if i != query)[: T.BEST]
            want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(others, 1)}
    got = [tuple(r) for r in T.highest_products(table(spark, rows)).collect()]
    assert len(got) == len(want) and set(got) == want


def test_queries_are_never_copied_to_every_worker(spark, capsys):
    T.highest_products(table(spark, made_up(200, 3))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_nodes_cover_their_vectors():
    x = np.random.default_rng(1).integers(-200, 200, (3000, 6))
    space = T.Space(int(np.square(x).sum(axis=1).max()))
    node = T.Node(T.node_of(0, np.arange(3000), x, space), space)
    assert sorted(node.ids.tolist()) == list(range(3000)) and np.diff(node.starts).max() <= T.PAGE_ROWS
    for page, (first, last) in enumerate(zip(node.starts, node.starts[1:])):
        away = space.between(space.lifted(node.x[first:last]), node.routing[page : page + 1])[:, 0]
        assert away.max() <= node.radius[page] + space.slack and np.allclose(away, node.to_page[first:last], atol=space.slack)


@pytest.mark.parametrize("size", [3, 20])
def test_components_are_eigenvectors_of_the_distinct_vectors(spark, size):
    rows = made_up(300, size) + (ODD if size == 3 else [])
    ids, x = whole(rows, 64, 1_000_000)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh((centred := distinct - sums / n).T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    got = whiten(table(spark, rows)).toPandas().sort_values(["vec_id", "component"])
    kept = min(size, 16)
    assert len(got) == len(ids) * kept and set(got.n) == {n} and got.identity_error.max() < 1e-9
    assert got.explained[:kept].size == kept and np.allclose(got.explained.values[:kept], values[:kept] / values.sum())
    order = np.argsort(ids, kind="stable")
    expected = ((x - sums / n) @ vectors[:, :kept] / np.sqrt(values[:kept]))[order]
    found = got.whitened.values.reshape(-1, kept)
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-6)
    assert got.deviation.values[::kept].tolist() == np.square(n * x - sums).sum(axis=1)[order].tolist()


def test_directions_without_spread_are_left_out(spark):
    # All vectors lie on a line, in equal steps along both axes of a plane, or in one point.
    line = [(i, [float(i), 2.0 * i, 0.0]) for i in range(9)]
    assert {r.component for r in whiten(table(spark, line)).collect()} == {1}
    square = [(i, [float(i % 3), float(i // 3), 5.0]) for i in range(9)]
    found = whiten(table(spark, square)).collect()
    assert {r.component for r in found} == {1, 2} and all(r.explained == pytest.approx(0.5) for r in found)
    assert whiten(table(spark, [(i, [1.0, 2.0]) for i in range(4)])).collect() == []
    assert whiten(table(spark, [])).collect() == [] and T.highest_products(table(spark, [])).collect() == []
    assert whole_vectors(table(spark, ODD), 1).count() == 2
