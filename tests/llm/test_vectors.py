"""Vector searches and hard negatives against loops over all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketpanel.llm.hard_negatives import CoverTree, hard_negatives
from marketpanel.llm.top_products import top_products
from marketpanel.llm.vectors import in_steps

SCHEMA = "vec_id long, label int, embedding array<float>, cell string, score string"


def _rows(seed, n=600, width=20):
    """Made-up vectors around a few centres: many equal ones, ties, zeros, odd lengths and unusable ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    points = centres[rng.integers(0, 6, n)] * rng.uniform(0.2, 2, (n, 1)) + rng.normal(scale=0.3, size=(n, width))
    points[rng.random(n) < 0.3] = points[0]
    rows = [(i, int(x), p.astype(np.float32).tolist(), "mine", "mine") for i, (x, p) in enumerate(zip(rng.integers(0, 4, n), points))]
    odd = [None, [None] * width, [float("nan")] * width, [float("inf")] + [0.0] * (width - 1), [0.0] * width, [], [1.0, 2.0]]
    rows += [(n + i, 1, v, None, None) for i, v in enumerate(odd)]
    return rows + [(n + 20, None, rows[1][2], None, None), (None, 1, rows[2][2], None, None)]


def _usable(rows, steps):
    for vec_id, label, v, *_ in rows:
        if vec_id is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            yield vec_id, label, [int(np.floor(np.float64(np.float32(x)) * steps)) for x in v]


def _product(a, b):
    return sum(x * y for x, y in zip(a, b))


@pytest.mark.parametrize("steps", [64, 2**26])
def test_search_equals_a_loop_over_all_rows(spark, steps):
    rows = _rows(1)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("vector", in_steps(F.col("embedding"), steps))
    found = {}
    for r in top_products(table, F.col("vec_id") % 25 == 0, k=7, cell=90, group=9).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    usable, want = list(_usable(rows, steps)), {}
    for own, _, q in usable:
        if own % 25 == 0:
            best = sorted((-_product(q, v), other) for other, _, v in usable if other != own)[:7]
            want[own] = [(i + 1, other, min(-s, 2**63 - 1)) for i, (s, other) in enumerate(best)]
    assert found == want


def test_negatives_equal_a_loop_over_all_rows(spark):
    rows = _rows(2)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("vector", in_steps(F.col("embedding"), 32))
    found = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 25 == 0, positives=3, negatives=4, cell=90, group=9).collect()]
    usable, want = [r for r in _usable(rows, 32) if r[1] is not None], []
    for own, label, q in usable:
        if own % 25 == 0:
            near = sorted((-_product(q, v), other) for other, x, v in usable if x == label and other != own)[:3]
            far = sorted((-_product(q, v), other) for other, x, v in usable if x != label)
            for score, positive in near:
                fits = [(s, other) for s, other in far if 30 * -score <= 100 * -s <= 90 * -score][:4]
                want += [(own, positive, i + 1, other, -score, -s) for i, (s, other) in enumerate(fits)]
    assert want and sorted(found) == sorted(want)


def test_tree_covers_its_rows_and_bounds_their_scores():
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(500, 1)) * 40 + rng.normal(size=(500, 4)) * 10).astype(np.int64).astype(np.float64)
    tree = CoverTree.build(vectors)
    assert sorted(tree.order) == list(range(500)) and len(tree.centre) > 20
    query, score = vectors[7], vectors @ vectors[7]
    leaves, tops = tree.leaves(vectors, query, -np.inf, np.inf)
    for leaf, top in zip(leaves, tops):
        begin, end = tree.rows[leaf]
        assert score[tree.order[begin:end]].max() <= top
    few, _ = tree.leaves(vectors, query, score.max() * 0.9, np.inf)
    held = {int(r) for leaf in few for r in tree.order[slice(*tree.rows[leaf])]}
    assert set(np.flatnonzero(score >= score.max() * 0.9)) <= held and len(held) < 400


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA).withColumn("vector", in_steps(F.col("embedding"), 8))
    assert top_products(empty, F.lit(True)).count() == 0 and hard_negatives(empty, F.lit(True)).count() == 0


def test_results_can_be_counted(spark):
    table = spark.createDataFrame([(i, [i, 1]) for i in range(30)], "vec_id long, vector array<long>")
    assert top_products(table, F.col("vec_id") % 10 == 0, k=4).count() == 12
