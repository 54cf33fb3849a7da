"""Hard negatives: vectors of another label that come nearly as close to an anchor as its own kind.

Anchors and vectors meet in blocks.  Within a block the vectors lie dimension by dimension,
and each anchor reads the dimensions in the order of its own magnitudes, largest first.
What the unread dimensions can still add lies between bounds from the block's smallest and
largest value of each, so ever fewer candidates stay until the rest are known exactly.

Components are whole numbers: 256 times the value, rounded down.  A missing component of a
vector shorter than others counts as 0.  Rows with a null label or vector, or with a null
or non-finite component, take no part; of rows that repeat an id, the smallest by label and
vector counts.  Scores beyond a long are cut to its range.  No anchors give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinlink.session import cut_lineage

#: Vectors and anchors that one task holds at a time.
BLOCK_ROWS, BLOCK_ANCHORS = 16_384, 4_096
#: Dimensions read between two looks at the bounds.
STEP = 8
_LONG = 2**63 - 1


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as columns of whole numbers: exact floats, or Python integers where a score might not fit."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    values = np.floor(256 * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    width = int(sizes.max(initial=0))
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return np.ascontiguousarray(out.T)


def _exact(*parts: np.ndarray) -> list[np.ndarray]:
    """The matrices with equal heights, in a type in which every score is exact."""
    height = max(len(p) for p in parts)
    parts = [np.pad(p, ((0, height - len(p)), (0, 0))) for p in parts]
    most = [float(np.abs(p).max(initial=0)) for p in parts]
    if most[0] * most[1] * height < 2**52:
        return parts
    return [np.array([[int(v) for v in row] for row in p], object).reshape(p.shape) for p in parts]


def scan(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, anchor: np.ndarray, candidates: np.ndarray,
         windows: list[tuple[float, float]], first: int) -> tuple[np.ndarray, np.ndarray]:
    """Candidates that can be among the ``first`` best of any window of scores, with their scores.

    ``low`` and ``high`` are the smallest and largest value of each dimension."""
    order = np.argsort(-np.abs(anchor.astype(np.float64)), kind="stable")
    ends = np.stack([anchor * low, anchor * high])[:, order]
    least, most = (np.append(np.cumsum(side[::-1])[::-1], 0) for side in (ends.min(axis=0), ends.max(axis=0)))
    score = np.zeros(len(candidates), vectors.dtype)
    for start in range(0, len(order), STEP):
        dims = order[start:start + STEP]
        part = vectors[dims]
        score = score + anchor[dims] @ (part if len(candidates) == part.shape[1] else part[:, candidates])
        left = min(start + STEP, len(order))
        worst, best = score + least[left], score + most[left]
        stays = np.zeros(len(candidates), bool)
        for lower, upper in windows:
            inside = worst[(worst >= lower) & (best <= upper)]
            if len(inside) > first:  # enough are surely inside: others must be able to beat the last of these
                lower = max(lower, np.partition(inside, len(inside) - first)[len(inside) - first] if inside.dtype != object else sorted(inside)[-first])
            stays |= (best >= lower) & (worst <= upper)
        if not stays.all():
            candidates, score = candidates[stays], score[stays]
    return candidates, score


def _grid(vectors: DataFrame, anchors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vectors and anchors with the numbers of the blocks in which they meet, each pair once."""
    rows, asked = (max(1, -(-t.count() // size)) for t, size in ((vectors, BLOCK_ROWS), (anchors, BLOCK_ANCHORS)))
    block = F.pmod(F.xxhash64("id"), F.lit(rows)).cast("int").alias("block")
    every = F.explode(F.sequence(F.lit(0), F.lit(asked - 1))).alias("side")
    side = F.pmod(F.xxhash64("id"), F.lit(asked)).cast("int").alias("side")
    return (vectors.select("*", block, every),
            anchors.select(*[F.col(c).alias(c) for c in anchors.columns], side).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(rows - 1)))))


def _meet(vectors: DataFrame, anchors: DataFrame, first: int, same_label: bool, share: tuple[int, int] = (0, 0)) -> DataFrame:
    """(anchor, window, id, score): for each anchor the best vectors of a block in each window of scores."""
    def run(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(rows) and len(asked):
            block, queries = _exact(_matrix(rows.column("vector")), _matrix(asked.column("vector")))
            low, high = block.min(axis=1), block.max(axis=1)
            ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
            own = asked.column("windows").to_pylist() if "windows" in asked.column_names else [None] * len(asked)
            for k, (anchor, label) in enumerate(zip(asked.column("id").to_pylist(), asked.column("label").to_pylist())):
                fits = (labels == label) & (ids != anchor) if same_label else labels != label
                # whole scores s with lower * positive <= 100 * s <= upper * positive
                windows = [(-np.inf, np.inf)] if own[k] is None else [(-(-share[0] * p // 100), share[1] * p // 100) for p in own[k]]
                at, scores = scan(block, low, high, queries[:, k], np.flatnonzero(fits), windows, first)
                for n, (lower, upper) in enumerate(windows):
                    inside = np.flatnonzero((scores >= lower) & (scores <= upper))
                    best = sorted(((-int(scores[i]), int(ids[at[i]])) for i in inside))[:first]
                    found.extend((anchor, n, i, max(-_LONG, min(_LONG, -s))) for s, i in best)
        columns = zip(*found) if found else ([],) * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                        names=["anchor", "window", "id", "score"])

    left, right = _grid(vectors, anchors)
    met = left.groupBy("block", "side").cogroup(right.groupBy("block", "side")).applyInArrow(run, "anchor long, window int, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return met.withColumn("rank", place).filter(F.col("rank") <= first)


def mine(table: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, share: tuple[int, int] = (50, 95),
         id_column: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its best ``positives`` of the same label, the best ``negatives``
    of other labels whose score is between the shares (in percent) of the positive's.

    ``is_anchor`` is a condition on the table's columns.  Equal scores go by id.  Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score."""
    value = F.col(f"`{vector}`").cast("array<double>")
    usable = F.col(f"`{label}`").isNotNull() & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.filter(usable & F.col(f"`{id_column}`").isNotNull()).select(
        F.col(f"`{id_column}`").cast("long").alias("id"), F.struct(F.col(f"`{label}`").alias("label"), value.alias("vector"), is_anchor.alias("asked")).alias("row"))
    rows = cut_lineage(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    vectors, anchors = rows.drop("asked"), rows.filter("asked").drop("asked")
    near = cut_lineage(_meet(vectors, anchors, positives, same_label=True))
    windows = near.groupBy("anchor").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda s: s["score"]).alias("windows"))
    found = _meet(vectors, anchors.join(windows.withColumnRenamed("anchor", "id"), "id"), negatives, same_label=False, share=share)
    positive = near.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
