"""Hard negatives for contrastive training: close vectors of another label.

Scores are whole numbers, so every machine ranks them alike.  Vectors lie in
blocks, column by column.  An anchor reads a block's columns in the order of its
own largest components.  After a few columns, the least and greatest value of
each unread column bound what a row can still score, and rows that can't matter
any more are left out of the rest of the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.sources.catalog import session_conf
from chatlake.sources.workspace import materialize

BLOCK_ROWS = 4096
GROUP_ROWS = 1024
COLUMNS_PER_STEP = 8
# Finds of a task that may wait before only the best of them are kept.
WAITING_ROWS = 1 << 19
# Larger components could lead to scores that don't fit a long.
LARGEST_COMPONENT = 1 << 18

_BLOCK = "part long, dims long, ids binary, labels binary, vectors binary"


def _blocks(rows: DataFrame, scale: int, size: int) -> DataFrame:
    """``rows(id, label, vector)`` in blocks of about ``size``.

    Vectors are stored column by column.  A part has one block for each length of
    vector that occurs in it.
    """
    parts = max(1, -(-rows.count() // size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, vectors = batch.columns
            lengths = vectors.value_lengths().to_numpy()
            for dims in np.unique(lengths):
                at = np.flatnonzero(lengths == dims)
                flat = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False)
                whole = np.floor(flat * scale).astype(np.int32).reshape(len(at), dims)
                yield pa.RecordBatch.from_pydict({
                    "part": [TaskContext.get().partitionId()], "dims": [int(dims)],
                    "ids": [ids.to_numpy()[at].tobytes()],
                    "labels": [labels.to_numpy()[at].tobytes()],
                    "vectors": [np.ascontiguousarray(whole.T).tobytes()]})

    return materialize(rows.repartition(parts).mapInArrow(run, _BLOCK))


def _unpack(row: dict, side: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and columns of a stored block."""
    ids = np.frombuffer(row[f"{side}ids"], np.int64)
    return (ids, np.frombuffer(row[f"{side}labels"], np.int64),
            np.frombuffer(row[f"{side}vectors"], np.int32).reshape(row["dims"], len(ids)))


def _exact_type(a: np.ndarray, b: np.ndarray):
    """The fastest number type that holds all sums of products of ``a`` and ``b`` exactly."""
    if not a.size or not b.size:
        return np.float64
    most = len(a) * int(np.abs(a, dtype=np.int64).max()) * int(np.abs(b, dtype=np.int64).max())
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


def scan(anchor: np.ndarray, columns: np.ndarray, low: np.ndarray, high: np.ndarray,
         rows: np.ndarray, needed: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` that are needed, and their scores.

    ``low`` and ``high`` bound each column.  ``needed(least, most)`` gets bounds of
    the rows' scores and tells which rows may still matter.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor[order] * low[order], anchor[order] * high[order]
    least, most = (np.append(np.cumsum(e[::-1])[::-1], 0)
                   for e in (np.minimum(*ends), np.maximum(*ends)))
    sums = np.zeros(len(rows), columns.dtype)
    for at in range(0, len(order), COLUMNS_PER_STEP):
        dims = order[at:at + COLUMNS_PER_STEP]
        part = columns[dims]
        sums = sums + anchor[dims] @ (part if len(rows) == part.shape[1] else part[:, rows])
        to = at + len(dims)
        keep = needed(sums + least[to], sums + most[to])
        if not keep.all():
            rows, sums = rows[keep], sums[keep]
        if not len(rows):
            break
    return rows, sums


def _greatest(values: np.ndarray, count: int):
    """The value that ``count`` values reach or exceed, or None if there are fewer."""
    return np.partition(values, -count)[-count] if len(values) >= count else None


def _among_best(count: int) -> Callable:
    def needed(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        bar = _greatest(least, count)
        return np.ones(len(most), bool) if bar is None else most >= bar
    return needed


def _best_in_windows(windows: list[tuple[int, int]], count: int) -> Callable:
    def needed(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        keep = np.zeros(len(most), bool)
        for low, high in windows:
            bar = _greatest(least[(least >= low) & (most <= high)], count)
            keep |= (most >= (low if bar is None else max(low, bar))) & (least <= high)
        return keep
    return needed


def _first(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the greatest scores, ties by the smaller id."""
    return np.lexsort((ids, -scores))[:count]


def _best_of_each(rows: list[np.ndarray], count: int) -> list[np.ndarray]:
    """The first ``count`` rows of each anchor and goal, from ``group, anchor, goal, id, score``."""
    _, anchors, goals, ids, scores = rows
    order = np.lexsort((ids, -scores, goals, anchors))
    rows = [column[order] for column in rows]
    _, anchors, goals, _, _ = rows
    starts = np.append(True, (np.diff(anchors) != 0) | (np.diff(goals) != 0))[:len(order)]
    places = np.arange(len(order))
    keep = places - np.maximum.accumulate(np.where(starts, places, 0)) < count
    return [column[keep] for column in rows]


def _compare(blocks: DataFrame, anchors: DataFrame, count: int, search: Callable) -> DataFrame:
    """``group, anchor, goal, id, score`` that ``search`` finds for each anchor.

    Tasks read the stored blocks and anchor groups in pairs, so neither is copied for
    the other, sent through the driver or shuffled.  A task keeps the first ``count``
    rows of each anchor and goal over all its blocks.
    """
    right = anchors.select(F.col("part").alias("group"), "dims", *[
        F.col(c).alias(f"a_{c}") for c in ("ids", "labels", "vectors")], "goals")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[np.ndarray] = [np.zeros(0, np.int64)] * 5
        out: list[list[np.ndarray]] = []
        waiting = 0
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                ids, labels, columns = _unpack(row)
                a_ids, a_labels, a_columns = _unpack(row, "a_")
                kind = _exact_type(columns, a_columns)
                columns, a_rows = columns.astype(kind), a_columns.T.astype(kind)
                wide = np.int64 if kind is np.int64 else np.float64
                low, high = ((f(columns, axis=1) if columns.size else np.zeros(len(columns)))
                             .astype(wide) for f in (np.min, np.max))
                goals: dict[int, list[int]] = {}
                for goal in row["goals"] or []:
                    goals.setdefault(goal["anchor"], []).append(goal["score"])
                for k, anchor in enumerate(a_rows):
                    same = labels == a_labels[k]
                    for goal, rows, scores in search(
                            same & (ids != a_ids[k]), ~same, goals.get(int(a_ids[k]), []), ids,
                            lambda rows, needed: scan(anchor, columns, low, high, rows, needed)):
                        out.append([np.full(len(rows), row["group"]),
                                    np.full(len(rows), a_ids[k]), np.full(len(rows), goal),
                                    ids[rows], scores.astype(np.int64)])
                        waiting += len(rows)
                if waiting > max(WAITING_ROWS, len(best[0])):
                    best = _best_of_each([np.concatenate(c) for c in zip(best, *out)], count)
                    out, waiting = [], 0
        best = _best_of_each([np.concatenate(c) for c in zip(best, *out)], count)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best],
                                         names=["group", "anchor", "goal", "id", "score"])

    # Blocks are large: hand the workers few at a time.
    with session_conf(blocks.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", "8"):
        return materialize(blocks.join(right.hint("shuffle_replicate_nl"), "dims").mapInArrow(
            run, "group long, anchor long, goal long, id long, score long"))


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5,
                        negatives: int = 5, least_percent: int = 80, scale: int = 256,
                        id_column: str = "vec_id", label_column: str = "label",
                        vector_column: str = "embedding") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product of two vectors whose components x became
    floor(scale * x).  Higher scores come first, then smaller ids.  An anchor's
    positives are its first ``positives`` rows of the same label.  For each of them
    come the first ``negatives`` rows of another label that score no more than the
    positive does and at least ``least_percent`` percent of it.

    ``anchors`` is a condition on the columns of ``vectors``.  Rows without an id,
    label or vector take no part, nor do those with a component that is NULL, not
    finite, or beyond 2**18 in size.  Of rows that share an id, the one with the
    smallest label and then vector stands for all.  Only vectors of equal length
    are compared.
    """
    values = F.col(vector_column).cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) <= LARGEST_COMPONENT))
    rows = (vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull()
                          & F.col(vector_column).isNotNull() & usable)
            .groupBy(F.col(id_column).cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(label_column).cast("long").alias("label"),
                                values.alias("vector"),
                                F.coalesce(anchors, F.lit(False)).alias("chosen"))).alias("row"))
            .select("id", "row.*"))
    rows = materialize(rows)
    blocks = _blocks(rows.select("id", "label", "vector"), scale, BLOCK_ROWS)
    groups = _blocks(rows.where("chosen").select("id", "label", "vector"), scale, GROUP_ROWS)
    no_goals = F.lit(None).cast("array<struct<anchor:bigint,score:bigint>>")

    def find_positives(same, other, goals, ids, look):
        found, scores = look(np.flatnonzero(same), _among_best(positives))
        best = _first(ids[found], scores, positives)
        yield 0, found[best], scores[best]

    def find_negatives(same, other, goals, ids, look):
        windows = {p: (-(-least_percent * p // 100), p) for p in goals if p >= 0}
        if windows:
            found, scores = look(np.flatnonzero(other),
                                 _best_in_windows(list(windows.values()), negatives))
            for goal, (low, high) in windows.items():
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                best = inside[_first(ids[found[inside]], scores[inside], negatives)]
                yield goal, found[best], scores[best]

    first = Window.partitionBy("anchor", "goal").orderBy(F.desc("score"), "id")
    near = materialize(
        _compare(blocks, groups.withColumn("goals", no_goals), positives, find_positives)
        .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= positives)
        .select(F.col("group").alias("part"), "anchor", F.col("id").alias("positive"), "score"))
    # Each group of anchors gets the scores of its own positives.  Stored, the groups lie in as
    # few partitions as before; each one is paired with every partition of blocks.
    goals = (near.select("part", "anchor", "score").distinct().groupBy("part")
             .agg(F.collect_list(F.struct("anchor", "score")).alias("goals")))
    found = (_compare(blocks, materialize(groups.join(goals, "part")), negatives, find_negatives)
             .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives))
    return (near.select("anchor", "positive", F.col("score").alias("goal"))
            .join(found, ["anchor", "goal"])
            .select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"),
                    F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                    F.col("goal").alias("positive_score"), F.col("score").alias("negative_score")))
