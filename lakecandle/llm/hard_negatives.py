"""Hard negatives for contrastive training: rows of other labels that score almost like a positive.

A tree of split points, fitted on a bounded sample, deals every row to the child of its nearest split
point. For each split point the tree stores the range of its distances to the rows below each of its
siblings. A search asks for rows whose score lies in a window, which is a ring around the anchor; where
the ring and a stored range can't meet, the sibling and all below it are left out. The rows of the
remaining leaves are scored exactly, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecandle.sources.tables import stage_to

_ROW = "id long, label int, vector binary"


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, dims)


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(1)[:, None] + (points**2).sum(1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


class SplitTree:
    """A multiway tree of split points with the distance ranges between siblings.

    ``children[n][j]`` is the node below split point ``j`` of node ``n``, or ``-1 - leaf``.
    ``near[n][i, j]`` and ``far[n][i, j]`` bound the distances from split point ``i`` to the rows
    below ``j``; the last line bounds the lengths of these rows.
    """

    def __init__(self, sample: np.ndarray, ways: int, leaf_rows: int):
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves: list[list[tuple[int, int]]] = []
        if not self._grow(sample, ways, leaf_rows, []):
            self.leaves = [[]]
        self.near = [np.full((len(p) + 1, len(p)), np.inf) for p in self.points]
        self.far = [np.full((len(p) + 1, len(p)), -np.inf) for p in self.points]

    def _grow(self, rows: np.ndarray, ways: int, leaf_rows: int, path: list[tuple[int, int]]) -> bool:
        """Split the sample rows below ``path``; False if they are few or all alike."""
        if len(rows) <= leaf_rows:
            return False
        chosen, gaps = [0], _distances(rows, rows[:1])[:, 0]
        while len(chosen) < ways and gaps.max() > 0:  # each point is the farthest from those before it
            chosen.append(int(gaps.argmax()))
            gaps = np.minimum(gaps, _distances(rows, rows[chosen[-1:]])[:, 0])
        if len(chosen) < 2:
            return False
        node = len(self.points)
        self.points.append(rows[chosen])
        self.children.append([0] * len(chosen))
        nearest = _distances(rows, rows[chosen]).argmin(1)
        for j in range(len(chosen)):
            below, place = [*path, (node, j)], len(self.points)
            if self._grow(rows[nearest == j], ways, leaf_rows, below):
                self.children[node][j] = place
            else:
                self.children[node][j] = -1 - len(self.leaves)
                self.leaves.append(below)
        return True

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(rows), np.int64)
        todo = [(0, np.arange(len(rows)))] if self.points else []
        while todo:
            node, at = todo.pop()
            nearest = _distances(rows[at], self.points[node]).argmin(1)
            for j, child in enumerate(self.children[node]):
                below = at[nearest == j]
                if child < 0:
                    leaf[below] = -1 - child
                elif len(below):
                    todo.append((child, below))
        return leaf

    def spans(self, leaf: int, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest distance of a leaf's rows from each split point on its path, then of their lengths."""
        seen = [_distances(rows, self.points[node]) for node, _ in self.leaves[leaf]]
        seen = np.hstack([*seen, np.sqrt((rows**2).sum(1))[:, None]])
        return seen.min(0), seen.max(0)

    def widen(self, leaf: int, low: np.ndarray, high: np.ndarray) -> None:
        """Take the spans of a leaf's rows into the ranges above it."""
        at = 0
        for node, j in self.leaves[leaf]:
            size = len(self.points[node])
            pick = np.append(np.arange(at, at + size), -1)
            self.near[node][:, j] = np.minimum(self.near[node][:, j], low[pick])
            self.far[node][:, j] = np.maximum(self.far[node][:, j], high[pick])
            at += size

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which leaves may hold rows whose score with an anchor lies in one of its windows.

        ``low`` and ``high`` have a line for each anchor and a column for each window.
        """
        found = np.zeros((len(anchors), len(self.leaves)), bool)
        if not self.points:
            return ~found
        square = (anchors**2).sum(1)[:, None]
        todo = [(0, np.arange(len(anchors)))]
        while todo:
            node, at = todo.pop()
            gap = _distances(anchors[at], self.points[node])
            slack = 1e-9 * (1 + gap)
            for j, child in enumerate(self.children[node]):
                near, far = self.near[node][:, j], self.far[node][:, j]
                if near[-1] > far[-1]:
                    continue  # no rows below
                # Scores in a window mean distances between an inner and an outer radius.
                outer = square[at] + far[-1] ** 2 - 2 * low[at]
                inner = np.sqrt(np.maximum(square[at] + near[-1] ** 2 - 2 * high[at], 0))
                alive = np.zeros(len(at), bool)
                for w in range(low.shape[1]):
                    radius = np.sqrt(np.maximum(outer[:, w], 0))[:, None]
                    meets = ((far[:-1] + slack >= np.maximum(gap - radius, inner[:, w, None] - gap)) & (near[:-1] - slack <= gap + radius)).all(1)
                    alive |= meets & (outer[:, w] >= -1e-9 * (1 + square[at, 0]))
                if child < 0:
                    found[at[alive], -1 - child] = True
                elif alive.any():
                    todo.append((child, at[alive]))
        return found


def best_in_window(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and column of the ``k`` best allowed scores of each line; of equal ones the first columns."""
    kept = np.where(allowed, scores, -np.inf)
    if kept.shape[1] > k:
        least = np.partition(kept, kept.shape[1] - k, axis=1)[:, kept.shape[1] - k]
        allowed = allowed & (kept >= least[:, None])
    line, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[line, column], line))
    line, column = line[order], column[order]
    first = np.searchsorted(line, np.arange(len(scores)))
    top = np.arange(len(line)) - first[line] < k
    return line[top], column[top]


def _usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 5, least_percent: int = 80,
                        scale: float = 256.0, sample_rows: int = 4096, ways: int = 16, tile_rows: int = 4096) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components are scaled and rounded down to whole numbers; scores are inner products of these,
    exact up to 2**53. An anchor's positives are the ``positives`` best rows of its label; a
    positive's negatives are the ``negatives`` best rows of other labels whose scores lie between
    ``least_percent`` of the positive's and the positive's own. Of equal scores the smaller id comes first.

    ``is_anchor`` is a condition on ``id``. Rows without an id, a label, or a vector of finite numbers
    take no part. Shorter vectors count as filled up with zeros. Rows that repeat an id count as
    rows of their own but never for an anchor of that id, and of anchors with one id only the first by
    label and vector is searched for. Without rows or anchors the result is empty.

    The tree is fitted on ``sample_rows`` rows, chosen by a hash of their ids; every row is in a
    leaf. Tiles hold about ``tile_rows`` rows and as many anchors at most.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors, id_col, vector_col, label_col)
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    counts = rows.agg(F.count_if(is_anchor).alias("anchors"), F.max(F.size("vector")).alias("dims")).first()
    if not counts["anchors"]:
        return spark.createDataFrame([], columns)
    dims = max(counts["dims"], 1)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [np.floor(scale * np.pad(v, (0, dims - len(v)))).tobytes() for v in (np.asarray(x, np.float64) for x in batch["vector"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(cells, pa.binary())], ["id", "label", "vector"])

    # At most sample_rows vectors come to the driver, and the tree made of them is no larger.
    sample = rows.orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows).mapInArrow(packed, _ROW).toArrow()
    known = (sample["id"].to_numpy(), sample["label"].to_numpy(), _matrix(sample["vector"], dims))
    tree = SplitTree(known[2], ways, max(sample_rows // ways**2, 1) * 4)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in packed(batches):
            leaf = tree.leaf_of(_matrix(batch["vector"], dims))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["id", "label", "vector", "leaf"])

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple[np.ndarray, np.ndarray, int]] = {}
        for batch in batches:
            matrix, leaf = _matrix(batch["vector"], dims), batch["leaf"].to_numpy()
            for x in np.unique(leaf).tolist():
                (low, high), size = tree.spans(x, matrix[leaf == x]), int((leaf == x).sum())
                before = seen.get(x, (low, high, 0))
                seen[x] = np.minimum(low, before[0]), np.maximum(high, before[1]), size + before[2]
        found = [(x, i, lo, hi, n) for x, (low, high, n) in seen.items() for i, (lo, hi) in enumerate(zip(low.tolist(), high.tolist(), strict=True))]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["leaf", "at", "low", "high", "size"])

    leaves, _ = stage_to(spark, rows.mapInArrow(dealt, f"{_ROW}, leaf long"))
    ranges = (leaves.select("vector", "leaf").mapInArrow(spans, "leaf long, at long, low double, high double, size long")
              .groupBy("leaf", "at").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("size").alias("size")))
    # One row for each split point above each leaf, however many rows there are.
    tiles = np.zeros(len(tree.leaves), np.int64)
    for leaf, spread in ranges.orderBy("leaf", "at").toPandas().groupby("leaf"):
        tree.widen(leaf, spread["low"].to_numpy(), spread["high"].to_numpy())
        tiles[leaf] = -(-int(spread["size"].iloc[0]) // tile_rows)
    first = np.cumsum(tiles) - tiles
    lots = -(-counts["anchors"] // tile_rows)

    def array(values: np.ndarray) -> Column:
        return F.element_at(F.array(*[F.lit(int(v)) for v in values]), (F.col("leaf") + 1).cast("int"))

    # A leaf of any size is spread over tiles by the order in which its rows were written.
    tiled = (leaves.withColumn("tile", array(first) + F.pmod(F.monotonically_increasing_id(), array(tiles)))
             .withColumn("lot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lots - 1).cast("long")))).drop("leaf"))
    anchors = (leaves.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a"))
               .select("id", "a.label", "a.vector"))

    def search(asked: DataFrame, same_label: bool, k: int) -> DataFrame:
        """The ``k`` best rows in each window of ``asked(id, label, vector, low, high)``, as ``anchor, window, found, score``."""

        def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix, label, key = _matrix(batch["vector"], dims), batch["label"].to_numpy(), batch["id"].to_numpy()
                low, high = (np.array(batch[c].to_pylist(), np.float64).reshape(len(key), -1) for c in ("low", "high"))
                # Sampled rows are rows of the table, so the k-th best of them bounds the k-th best of all.
                scores = matrix @ known[2].T
                fit = ((label[:, None] == known[1]) == same_label) & (key[:, None] != known[0])
                for w in range(low.shape[1]):
                    inside = np.where(fit & (scores >= low[:, w, None]) & (scores <= high[:, w, None]), scores, -np.inf)
                    if inside.shape[1] >= k:
                        low[:, w] = np.maximum(low[:, w], np.partition(inside, inside.shape[1] - k, axis=1)[:, inside.shape[1] - k])
                meets = tree.reached(matrix, low, high)
                reach = [np.concatenate([np.arange(first[x], first[x] + tiles[x]) for x in np.flatnonzero(line)] or [np.zeros(0, np.int64)]) for line in meets]
                yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], batch["vector"], pa.array(low.tolist(), pa.list_(pa.float64())), batch["high"], pa.array(reach, pa.list_(pa.int64()))],
                                                 ["id", "label", "vector", "low", "high", "tiles"])

        def scored(asked: pa.Table, rows: pa.Table) -> pa.Table:
            empty = pa.table({"anchor": pa.array([], pa.int64()), "window": pa.array([], pa.int32()), "found": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
            if not len(asked) or not len(rows):
                return empty
            rows = rows.sort_by("id")
            key, found = asked["id"].to_numpy(), rows["id"].to_numpy()
            scores = _matrix(asked["vector"], dims) @ _matrix(rows["vector"], dims).T
            fit = ((asked["label"].to_numpy()[:, None] == rows["label"].to_numpy()) == same_label) & (key[:, None] != found)
            low, high = (np.array(asked[c].to_pylist(), np.float64).reshape(len(key), -1) for c in ("low", "high"))
            parts = [empty]
            for w in range(low.shape[1]):
                line, column = best_in_window(scores, fit & (scores >= low[:, w, None]) & (scores <= high[:, w, None]), k)
                parts.append(pa.table({"anchor": key[line], "window": np.full(len(line), w, np.int32), "found": found[column], "score": scores[line, column]}))
            return pa.concat_tables(parts)

        sent = (asked.mapInArrow(routed, f"{_ROW}, low array<double>, high array<double>, tiles array<long>")
                .withColumn("lot", F.pmod(F.xxhash64("id"), F.lit(lots)).cast("long")).withColumn("tile", F.explode("tiles")).drop("tiles"))
        best = sent.groupBy("tile", "lot").cogroup(tiled.groupBy("tile", "lot")).applyInArrow(scored, "anchor long, window int, found long, score double")
        place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "found"))
        return best.withColumn("rank", place).where(F.col("rank") <= k)

    anywhere = anchors.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    near, _ = stage_to(spark, search(anywhere, True, positives).select("anchor", "rank", "found", "score"))
    # A positive below zero has no negatives: 80 % of its score is more than its score.
    windows = near.where("score >= 0").groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("w"))
    asked = anchors.join(windows, F.col("id") == F.col("anchor"))
    # Missing positives leave windows that nothing fits, so that every anchor has equally many.
    high = [F.coalesce(F.try_element_at("w", F.lit(i + 1))["score"], F.lit(float("-inf"))) for i in range(positives)]
    low = [F.coalesce(F.ceil(F.try_element_at("w", F.lit(i + 1))["score"] * least_percent / 100).cast("double"), F.lit(float("inf"))) for i in range(positives)]
    hard = search(asked.select("id", "label", "vector", F.array(*low).alias("low"), F.array(*high).alias("high")), False, negatives)
    hard = hard.select(F.col("anchor").alias("of"), (F.col("window") + 1).alias("which"), F.col("rank").alias("place"), F.col("found").alias("negative_id"), F.col("score").cast("long").alias("negative_score"))
    return (near.join(hard, (F.col("anchor") == F.col("of")) & (F.col("rank") == F.col("which")))
            .select(F.col("anchor").alias("anchor_id"), F.col("found").alias("positive_id"), F.col("place").alias("rank"),
                    "negative_id", F.col("score").cast("long").alias("positive_score"), "negative_score"))
