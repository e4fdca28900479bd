"""Near-duplicate vectors, against all pairs on small invented rows."""

import numpy as np
import pytest

from lodestar.llm.vectors import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def found(spark, points, **options):
    rows = [(i, [float(x) for x in p], 1) for i, p in enumerate(points)]
    result = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), **options).collect()
    return {r["vec_id"]: (r["component_id"], r["n_links"], r["kept"]) for r in result}


def all_pairs(points):
    unit = np.asarray(points, dtype=np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    first = np.arange(len(unit))
    while (nearer := np.where(near, first, len(unit)).min(axis=1)).tolist() != first.tolist():
        first = nearer
    return {i: (int(first[i]), int(near[i].sum()) - 1, bool(first[i] == i)) for i in range(len(unit))}


def two_crowds():
    """Two crowds of 40 vectors in turn, joined by one pair only: the last two."""
    angles = np.stack([np.linspace(0, 0.1, 40), np.linspace(0.4, 0.3, 40)], axis=1).ravel()
    return np.stack([np.cos(angles), np.sin(angles)], axis=1)


def test_many_equal_vectors_are_one_group(spark):
    got = found(spark, [[1, 2, 3]] * 5000 + [[3, -2, 1]])
    assert {got[i] for i in range(1, 5000)} == {(0, 4999, False)}
    assert got[0] == (0, 4999, True) and got[5000] == (5000, 0, True)


def test_crowds_joined_by_one_pair(spark):
    points = two_crowds()
    assert found(spark, points) == all_pairs(points)
    assert {component for component, _, _ in found(spark, points).values()} == {0}


def crowded_label(n, noise):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((n // 15, 8))
    return centres[rng.integers(0, len(centres), n)] + rng.standard_normal((n, 8)) * noise


@pytest.mark.parametrize("neighbours", [1, 12])
def test_labels_larger_than_a_cell(spark, neighbours):
    points = crowded_label(600, 0.12)
    assert found(spark, points, cell=100, most=neighbours) == all_pairs(points)


def test_a_label_of_thousands(spark):
    points = crowded_label(5000, 0.12)
    assert found(spark, points) == all_pairs(points)


def test_doubles_unequal_lengths_and_other_columns(spark):
    schema = "vec_id long, embedding array<double>, label int, id int, component string"
    assert near_duplicate_vectors(spark.createDataFrame([], schema)).collect() == []
    vectors = [[1.0, 0.0], [1e-200, 0.0], [1.0, 0.0, 0.0], [1e200, 1e190, 0.0], [0.0, 0.0], None, [], [1.0, None]]
    rows = [(i, v, 1, 7, "x") for i, v in enumerate(vectors)] + [(1, vectors[1], 1, 7, "x")]
    got = near_duplicate_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["vec_id"], r["component_id"], r["n_links"]) for r in got) == [
        (0, 0, 1), (1, 0, 1), (1, 0, 1), (2, 2, 1), (3, 2, 1), (4, 4, 0), (5, 5, 0), (6, 6, 0), (7, 7, 0)]
