"""Hard negatives by inner-product search in cover trees.

A hard negative of an anchor and one of its positives has another label than the anchor, yet a
score not far below the positive's. Scores are inner products of vectors in whole numbers.

Inner products are no distances, so every candidate gets one more coordinate that brings all to
the same norm; the nearest candidates of an anchor are then those of the highest score. Rows are
dealt into shards of bounded size, and each shard becomes one cover tree, which is stored: a node's
children are centred on points of the node, further apart than half its radius, and cover it within
that, or within more where its points lie too far apart for ``FAN`` children a leaf's worth. The
distance of an anchor from a node's centre, less or plus the node's radius, bounds all scores
below the node. A search opens the node with the highest bound first and leaves out nodes that cannot
improve the result or whose scores all lie outside the windows asked for. Leaves are scored exactly.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import materialize

#: A component x counts as floor(SCALE * x).
SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: A negative's score as a share of the positive's, in percent.
WINDOW = 50, 95
#: Rows of a shard, about, points of a leaf, and anchors that one task looks up at a time.
SHARD_ROWS, LEAF, ANCHORS = 16_384, 1_024, 4_096
#: Children of a node at most, for each leaf that its points would fill.
FAN = 2


class CoverTree:
    """The points of one shard: ids, labels, vectors, and nodes over ranges of them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        square = (vectors.astype(float) ** 2).sum(axis=1)
        self.norm2 = float(square.max(initial=0))
        full = np.column_stack([vectors, np.sqrt(self.norm2 - square)]).astype(float)
        order = np.arange(len(ids))
        #: Of each node: centre, radius, first and last child (0: none), start and end of its points.
        nodes: list[list] = [[0, 0.0, 0, 0, 0, len(ids)]]
        away = np.sqrt(((full - full[:1]) ** 2).sum(axis=1))
        todo = [(0, away)]
        while todo:
            at, away = todo.pop()
            node = nodes[at]
            a, b = node[4:]
            node[1] = radius = float(away.max(initial=0))
            if b - a <= LEAF or radius == 0:
                continue
            points = order[a:b]
            # The node's centre goes first; then the point furthest from all centres, until they cover the node.
            near, owner, centres = away.copy(), np.zeros(b - a, np.int64), [node[0]]
            while near.max() > radius / 2 and len(centres) <= FAN * (b - a) // LEAF:
                centre = points[int(near.argmax())]
                apart = np.sqrt(((full[points] - full[centre]) ** 2).sum(axis=1))
                closer = apart < near
                near[closer], owner[closer] = apart[closer], len(centres)
                centres.append(centre)
            by = np.argsort(owner, kind="stable")
            order[a:b], near = points[by], near[by]
            cuts = np.searchsorted(owner[by], np.arange(len(centres) + 1)).tolist()
            node[2:4] = len(nodes), len(nodes) + len(centres)
            for centre, i, j in zip(centres, cuts[:-1], cuts[1:]):
                todo.append((len(nodes), near[i:j]))
                nodes.append([centre, 0.0, 0, 0, a + i, a + j])
        self.centres = vectors[[n[0] for n in nodes]] if len(ids) else vectors
        self.radii = np.array([n[1] for n in nodes])
        self.spans = [n[2:] for n in nodes]
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]

    def best_first(self, query: np.ndarray, useful: Callable[[float, float], bool]) -> Iterator[tuple[np.ndarray, slice]]:
        """(scores, range) of leaves, the most promising first.

        ``useful`` says of the least and highest score that a node may hold whether to open it; it is
        asked again when the node's turn comes.
        """
        own = float(query.astype(float) @ query)
        half = (own + self.norm2) / 2
        slack = 1 + 1e-9 * half

        def bounds(a: int, b: int) -> Iterator[tuple[float, float, int]]:
            apart = np.sqrt(np.maximum(0, 2 * half - 2.0 * (self.centres[a:b] @ query)))
            high = half - np.maximum(0, apart - self.radii[a:b]) ** 2 / 2 + slack
            low = half - (apart + self.radii[a:b]) ** 2 / 2 - slack
            return zip((-high).tolist(), low.tolist(), range(a, b))

        heap = list(bounds(0, 1)) if len(self.ids) else []
        while heap:
            high, low, at = heapq.heappop(heap)
            if not useful(low, -high):
                continue
            first, last, a, b = self.spans[at]
            if last:
                for node in bounds(first, last):
                    heapq.heappush(heap, node)
            else:
                yield (self.vectors[a:b] @ query).astype(np.int64), slice(a, b)


def _ranked(scores: np.ndarray, ids: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(negated scores, ids) of the rows that are ``kept``, the best first; of equal scores the smallest id."""
    scores, ids = -scores[kept], ids[kept]
    order = np.lexsort((ids, scores))
    return scores[order], ids[order]


def positives_in(tree: CoverTree, anchor: int, label: int, query: np.ndarray, n: int) -> list[tuple[int, int]]:
    """The ``n`` best (negated score, id) among other rows of the anchor's label."""
    best: list[tuple[int, int]] = []
    for scores, part in tree.best_first(query, lambda low, high: len(best) < n or high >= -best[-1][0]):
        kept = (tree.labels[part] == label) & (tree.ids[part] != anchor)
        if len(best) == n:
            kept &= scores >= -best[-1][0]
        own, ids = _ranked(scores, tree.ids[part], kept)
        best = sorted([*best, *zip(own[:n].tolist(), ids[:n].tolist())])[:n]
    return best


def negatives_in(tree: CoverTree, label: int, query: np.ndarray, windows: list[tuple[int, int]],
                 n: int) -> list[list[tuple[int, int]]]:
    """For each window (least, highest score) the ``n`` best (negated score, id) in it among rows of other labels."""
    best: list[list[tuple[int, int]]] = [[] for _ in windows]

    def useful(low: float, high: float) -> bool:
        return any(high >= least and low <= most and (len(found) < n or high >= -found[-1][0])
                   for (least, most), found in zip(windows, best))

    highest = max((most for _, most in windows), default=0)
    ends = np.array([(-most, 1 - least) for least, most in windows]).ravel()
    for scores, part in tree.best_first(query, useful):
        least = min(least if len(found) < n else -found[-1][0] for (least, _), found in zip(windows, best))
        kept = (tree.labels[part] != label) & (scores >= least) & (scores <= highest)
        other, ids = _ranked(scores, tree.ids[part], kept)
        cuts = np.searchsorted(other, ends).tolist()
        for k, (a, b) in enumerate(zip(cuts[::2], cuts[1::2])):
            if a < b:
                b = min(b, a + n)
                best[k] = sorted([*best[k], *zip(other[a:b].tolist(), ids[a:b].tolist())])[:n]
    return best


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length, padded with 0, as doubles: sums of products below 2^53 are exact."""
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _build(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id")
    tree = CoverTree(rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"]))
    return pa.table({"shard": rows["shard"][:1], "tree": pa.array([pickle.dumps(tree)], pa.binary())})


def _ask(answer: Callable, columns: list[str]) -> Callable:
    """``answer(tree, query, anchor row)`` for all anchors that meet a tree, as rows of whole numbers."""
    def run(trees: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if len(trees) and len(anchors):
            tree, queries = pickle.loads(trees["tree"][0].as_py()), _matrix(anchors["vector"])
            width = tree.vectors.shape[1]  # a component that one side lacks counts as 0
            queries = np.pad(queries, ((0, 0), (0, max(0, width - queries.shape[1]))))[:, :width]
            for query, row in zip(queries, anchors.drop_columns(["vector"]).to_pylist()):
                out += answer(tree, query, row)
        return pa.table({c: pa.array([r[i] for r in out], pa.int64()) for i, c in enumerate(columns)})
    return run


def mine(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
         vector_col: str = "embedding", positives: int = POSITIVES, negatives: int = NEGATIVES,
         window: tuple[int, int] = WINDOW) -> DataFrame:
    """Hard negatives of every row for which ``is_anchor`` holds.

    An anchor's positives are the ``positives`` other rows of its label with the highest scores; each
    gets the ``negatives`` highest rows of other labels whose score is at least ``window[0]`` and at most
    ``window[1]`` percent of its own. Equal scores go by ascending id. Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id`` and both scores; a positive without a negative has no row.

    Ids and labels are integers. Rows with a null id, label or vector, or with a component that is null
    or not finite, take no part; a shorter vector counts as if it ended in zeros. Scores are exact below 2^53.
    """
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x)
    points = rows.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
        F.col(vector_col).alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("asks")).dropna().filter(F.forall("v", finite))
    points = materialize(points.withColumn(
        "vector", F.transform("v", lambda x: F.floor(SCALE * x.cast("double")).cast("double"))).drop("v"))
    shards = 1 + points.count() // SHARD_ROWS
    trees = materialize(points.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), "id", "label", "vector")
                        .groupBy("shard").applyInArrow(_build, "shard int, tree binary"))
    anchors = points.filter("asks").select(F.col("id").alias("anchor"), "label", "vector")
    blocks = 1 + anchors.count() // ANCHORS
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(int(n) - 1)))
    targets = trees.select("shard", "tree", every(blocks).alias("block")).groupBy("shard", "block")

    def look_up(asked: DataFrame, answer: Callable, columns: list[str]) -> DataFrame:
        asked = asked.select(every(shards).alias("shard"), F.pmod(F.xxhash64("anchor"), F.lit(blocks)).cast("int").alias("block"), "*")
        return targets.cogroup(asked.groupBy("shard", "block")).applyInArrow(
            _ask(answer, columns), ", ".join(f"{c} bigint" for c in columns))

    def near(tree: CoverTree, query: np.ndarray, row: dict) -> Iterator[tuple]:
        found = positives_in(tree, row["anchor"], row["label"], query, positives)
        return ((row["anchor"], i, -s) for s, i in found)

    def hard(tree: CoverTree, query: np.ndarray, row: dict) -> Iterator[tuple]:
        windows = [(-(-window[0] * p["score"] // 100), window[1] * p["score"] // 100) for p in row["positives"]]
        found = negatives_in(tree, row["label"], query, windows, negatives)
        return ((row["anchor"], p["positive"], p["score"], i, -s) for p, best in zip(row["positives"], found) for s, i in best)

    by_score = Window.partitionBy("anchor").orderBy(F.desc("score"), "positive")
    pairs = look_up(anchors, near, ["anchor", "positive", "score"]).withColumn(
        "place", F.row_number().over(by_score)).filter(F.col("place") <= positives)
    pairs = pairs.groupBy("anchor").agg(F.collect_list(F.struct("positive", "score")).alias("positives"))  # a few for each
    found = look_up(anchors.join(materialize(pairs), "anchor"), hard, ["anchor", "positive", "score", "negative", "other"])
    by_score = Window.partitionBy("anchor", "positive").orderBy(F.desc("other"), "negative")
    return found.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("negative").alias("negative_id"), F.col("score").alias("positive_score"), F.col("other").alias("negative_score"))
