"""Hard negatives for contrastive training, found with cover trees.

An anchor's positives are the rows of its label that score highest with it.  Its hard negatives are
rows of other labels whose score lies in a window below a positive's score: close enough to teach
something, not so close that they may be mislabelled.

Candidates lie in cells of some thousand rows.  One more component gives all vectors of a cell the
same length, so that a smaller angle to a query means a larger inner product.  Each cell has a cover
tree over these angles: a node covers its rows within a radius, and the centres of its children are
farther apart than the children's scale.  The angle to a centre and the radius bound the scores of
all rows below a node.  A search skips nodes outside its windows, takes leaves from the highest
bound down, and computes the scores of their rows exactly.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.llm.top_products import dealt, for_each
from marketpanel.llm.vectors import as_long, comparable, matrix, usable
from marketpanel.session import new_run_dir

#: Rows in a leaf; more only if they all have the same direction.
LEAF = 16
#: The scale of a node's children, as a share of its own.
SHRINK = 0.6


@dataclass
class CoverTree:
    """Nodes in arrays; a node's rows and its children each lie side by side."""

    order: np.ndarray  # rows, in the order of the leaves
    centre: np.ndarray  # row in the centre of each node
    radius: np.ndarray  # angle that covers the rows of each node
    rows: np.ndarray  # where each node's rows begin and end in ``order``
    children: np.ndarray  # where each node's children begin and end; equal for a leaf
    length: float  # of every vector with its added component

    @classmethod
    def build(cls, vectors: np.ndarray) -> CoverTree:
        vectors = vectors.astype(np.float64)
        squares = (vectors**2).sum(axis=1)
        length = max(1.0, float(np.sqrt(squares.max(initial=0))))
        points = np.column_stack([vectors, np.sqrt(np.maximum(0, length**2 - squares))]) / length
        order = np.arange(len(points))
        centre, radius, rows, children, scales = [0], [np.pi], [(0, len(points))], [], [np.pi]
        node = 0
        while node < len(centre):
            begin, end = rows[node]
            first, scale = len(centre), scales[node] * SHRINK
            if end - begin > LEAF and scale > 1e-6:
                left, middle, placed = order[begin:end], centre[node], []
                while len(left):
                    cosine = points[left] @ points[middle]
                    near = cosine >= np.cos(scale)
                    near[left == middle] = True
                    centre.append(middle)
                    # Angles near zero lose half of their digits to rounding.
                    radius.append(float(np.arccos(np.clip(cosine[near].min(), -1, 1))) + 1e-7)
                    rows.append((begin, begin := begin + int(near.sum())))
                    scales.append(min(scale, radius[-1]))
                    placed.append(left[near])
                    left = left[~near]
                    middle = left[0] if len(left) else -1
                order[rows[node][0] : end] = np.concatenate(placed)
            children.append((first, len(centre)))
            node += 1
        return cls(order, np.array(centre), np.array(radius), np.array(rows), np.array(children), length)

    def leaves(self, vectors: np.ndarray, query: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
        """Leaves that may hold scores from ``low`` to ``high``, and the highest score each may hold, highest first."""
        size = float(np.sqrt((query.astype(np.float64) ** 2).sum())) * self.length
        found, tops, level = [], [], np.array([0])
        while len(level):
            score = (vectors[self.centre[level]] @ query).astype(np.float64)
            angle = np.arccos(np.clip(score / max(size, 1e-300), -1, 1))
            top = size * np.cos(np.maximum(0, angle - self.radius[level])) + 1e-6 * size + 1e-6
            bottom = size * np.cos(np.minimum(np.pi, angle + self.radius[level])) - 1e-6 * size - 1e-6
            near = (top >= low) & (bottom <= high)
            level, top = level[near], top[near]
            first, last = self.children[level].T
            found.append(level[first == last])
            tops.append(top[first == last])
            level = spans(first, last)
        found, tops = np.concatenate(found), np.concatenate(tops)
        order = np.argsort(-tops)
        return found[order], tops[order]


def spans(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All whole numbers of the spans ``[begin, end)``, one span after another."""
    size = end - begin
    return np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)


def best_in_windows(tree: CoverTree, vectors: np.ndarray, ids: np.ndarray, allowed: np.ndarray, query: np.ndarray, windows: list, k: int) -> list:
    """For each window (low, high) the rows and scores of the k best ``allowed`` rows in it; ties go to smaller ids."""
    best = [(np.zeros(0, np.int64), np.zeros(0, vectors.dtype)) for _ in windows]
    if not windows or not len(vectors):
        return best
    leaves, tops = tree.leaves(vectors, query, min(w[0] for w in windows), max(w[1] for w in windows))
    begin, step = 0, 4 * k
    while begin < len(leaves):
        rows = tree.order[spans(*tree.rows[leaves[begin : begin + step]].T)]
        rows = rows[allowed[rows]]
        score = vectors[rows] @ query
        begin, step = begin + step, 2 * step
        next_top = tops[begin] if begin < len(leaves) else -np.inf
        settled = True
        for w, (low, high) in enumerate(windows):
            inside = (score >= low) & (score <= high)
            at, reached = np.concatenate([best[w][0], rows[inside]]), np.concatenate([best[w][1], score[inside]])
            first = np.lexsort((ids[at], -reached))[:k]
            best[w] = at[first], reached[first]
            settled &= next_top < low or (len(first) == k and next_top < reached[first[-1]])
        if settled:
            break
    return best


def _plant(cell: pa.Table) -> pa.Table:
    vectors = matrix(cell["vector"])
    whole = (CoverTree.build(vectors), vectors, cell["vec_id"].to_numpy(), cell["label"].to_numpy())
    return pa.table({"cell": cell["cell"][:1], "tree": pa.array([pickle.dumps(whole)], pa.binary())})


FOUND = ["anchor", "anchor_id", "place", "positive_id", "positive_score", "vec_id", "score"]


def _positives(k: int):
    """The best rows of each anchor's label."""

    def search(tree, vectors, ids, labels, anchor, query):
        allowed = (labels == anchor["label"]) & (ids != anchor["vec_id"])
        for at, score in best_in_windows(tree, vectors, ids, allowed, query, [(-np.inf, np.inf)], k):
            yield 0, None, None, ids[at], score

    return search


def _negatives(k: int, least: int, most: int):
    """The best rows of other labels below each of an anchor's positives."""

    def search(tree, vectors, ids, labels, anchor, query):
        # In whole numbers: the least and the largest score within the shares of the positive's score.
        windows = [(-(-least * p["score"] // 100), most * p["score"] // 100) for p in anchor["positives"]]
        open_ = [n for n, (low, high) in enumerate(windows) if low <= high]
        best = best_in_windows(tree, vectors, ids, labels != anchor["label"], query, [windows[n] for n in open_], k)
        for n, (at, score) in zip(open_, best):
            yield n, anchor["positives"][n]["vec_id"], anchor["positives"][n]["score"], ids[at], score

    return search


def _in_trees(search):
    def run(cell: pa.Table, anchors: pa.Table) -> pa.Table:
        found = {name: [] for name in FOUND}
        for planted in cell["tree"].to_pylist() if len(anchors) else []:
            tree, vectors, ids, labels = pickle.loads(planted)
            vectors, queries = comparable(vectors, matrix(anchors["vector"]))
            for anchor, query in zip(anchors.drop_columns("vector").to_pylist(), queries):
                for place, positive, positive_score, near, score in search(tree, vectors, ids, labels, anchor, query):
                    same = (anchor["anchor"], anchor["vec_id"], place, positive, positive_score)
                    for name, value in zip(FOUND, same):
                        found[name] += [value] * len(near)
                    found["vec_id"] += near.tolist()
                    found["score"] += as_long(score).tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    return run


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, cell: int = 4096, group: int = 4096
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each row in ``anchors``.

    ``vectors`` has a long ``vec_id``, a ``label`` and a ``vector`` of whole numbers; other columns
    serve ``anchors`` alone.  A negative's score is at least ``least`` and at most ``most`` percent
    of the positive's.  Higher scores come first, ties by the smaller ``vec_id``.  Rows without an
    id, a label or a vector, or with a component that is null, take no part; shorter vectors end in
    zeros.  Rows that carry the anchor's ``vec_id`` are not its positives.  Repeated rows count one
    by one.  The trees are written to the shared folder and serve both searches.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "hard-negatives")
    stored = lambda name, table: table.write.parquet(f"{folder}/{name}") or spark.read.parquet(f"{folder}/{name}")
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "vector", F.coalesce(anchors, F.lit(False)).alias("is_anchor"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    asked = rows.where("is_anchor").select(F.monotonically_increasing_id().alias("anchor"), "vec_id", "label", "vector")
    (asked, groups), (rows, cells) = dealt(asked, group, "group"), dealt(rows.drop("is_anchor"), cell, "cell")
    asked = stored("anchors", asked)
    trees = for_each(stored("trees", rows.groupBy("cell").applyInArrow(_plant, "cell long, tree binary")), groups, "group")

    def best(asked: DataFrame, search, k: int) -> DataFrame:
        met = trees.groupBy("cell", "group").cogroup(for_each(asked, cells, "cell").groupBy("cell", "group"))
        met = met.applyInArrow(_in_trees(search), ", ".join(f"{name} long" for name in FOUND))
        rank = F.row_number().over(Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "vec_id"))
        return met.withColumn("rank", rank).where(F.col("rank") <= k)

    # At most ``positives`` rows per anchor are put into one array.
    near = best(asked, _positives(positives), positives).groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))
    found = best(asked.join(near, "anchor"), _negatives(negatives, least, most), negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
