"""Mines hard negatives for contrastive training with Fagin's threshold algorithm.

An anchor's positives are the vectors of its own label that score highest with it. A hard negative has
another label, and its score is close to a positive's, yet not so close that its label may be wrong.

All vectors are dealt to blocks. A block has one list for each dimension, sorted by that component. For an
anchor, each list is read from the end that raises the score: from the top where the anchor's component is
positive, from the bottom where it is negative. Every vector met is scored in full. No vector that was not
met can score more than the components reached so far would together. Once that threshold is below the
last score that an answer needs, the answer is whole. A task holds one block and a few anchors; what blocks
find is merged by anchor.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creasebook.llm.shared import kept

#: Vectors in a block, and anchors that meet it at once.
BLOCK = 8192
ANCHORS = 1024
#: Vectors read from each list before the threshold is looked at; four times as many each time after.
FIRST_READ = 64

#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256

_POSITIVES = "anchor_id long, positive_id long, positive_score long"
_NEGATIVES = f"{_POSITIVES}, negative_id long, negative_score long"


class Lists(NamedTuple):
    """A block of vectors: their rows, and for each dimension the order of rows and their components in it."""

    rows: np.ndarray
    order: np.ndarray
    values: np.ndarray


def sorted_lists(rows: np.ndarray) -> Lists:
    """Sort the rows of a block by each component."""
    order = np.argsort(rows.T, axis=1, kind="stable")
    return Lists(rows, order, np.take_along_axis(rows.T, order, axis=1))


def search(lists: Lists, anchor: np.ndarray, allowed: np.ndarray, windows: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window (least and greatest score), the allowed rows within it that score highest, with their scores.

    Returns all rows that tie with the k-th, and may return more than `k`.
    """
    n = len(lists.rows)
    up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
    met = np.zeros(n, np.bool_)
    scores = np.full(n, -np.inf)
    depth, to = 0, min(n, FIRST_READ)
    while True:
        new = np.zeros(n, np.bool_)
        new[lists.order[up, n - to : n - depth]] = True
        new[lists.order[down, depth:to]] = True
        if to == n:
            new[:] = True
        new &= ~met
        met |= new
        new &= allowed
        scores[new] = lists.rows[new] @ anchor
        threshold = lists.values[up, n - to] @ anchor[up] + lists.values[down, to - 1] @ anchor[down]
        found, whole = [], True
        for least, greatest in windows:
            inside = np.flatnonzero((scores >= least) & (scores <= greatest) & (scores > -np.inf))
            last = np.partition(scores[inside], len(inside) - k)[len(inside) - k] if len(inside) >= k else -np.inf
            inside = inside[scores[inside] >= last]
            found.append((inside, scores[inside]))
            whole &= threshold < max(last, least)
        if whole or to == n:
            return found
        depth, to = to, min(n, to * 4)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order].astype(np.int64)


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _columns(parts: Iterable[tuple], ddl: str) -> pa.Table:
    names = [c.split()[0] for c in ddl.split(", ")]
    parts = list(zip(*parts, strict=True)) or [[]] * len(names)
    return pa.table({n: np.concatenate([np.zeros(0, np.int64), *p]) for n, p in zip(names, parts, strict=True)})


def _nearest(k: int):
    """The best `k` rows of a block that share an anchor's label."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        parts = []
        if len(rows) and len(anchors):
            lists, ids, labels = sorted_lists(_matrix(rows)), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            every = np.array([[-np.inf, np.inf]])
            for one, label, anchor in zip(anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors), strict=True):
                ((at, scores),) = search(lists, anchor, (labels == label) & (ids != one), every, k)
                found, scores = _best(ids[at], scores, k)
                parts.append((np.full(len(found), one), found, scores))
        return _columns(parts, _POSITIVES)

    return run


def _negatives(k: int, least: int, greatest: int):
    """The best `k` rows of a block with another label, for each positive of an anchor."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        parts = []
        if len(rows) and len(anchors):
            lists, ids, labels = sorted_lists(_matrix(rows)), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            positives = anchors["positives"].to_pylist()
            for one, label, anchor, near in zip(
                anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors), positives, strict=True
            ):
                windows = np.array([[-(-least * p["score"] // 100), greatest * p["score"] // 100] for p in near])
                for p, (at, scores) in zip(near, search(lists, anchor, labels != label, windows, k), strict=True):
                    found, scores = _best(ids[at], scores, k)
                    same = [np.full(len(found), x) for x in (one, p["id"], p["score"])]
                    parts.append((*same, found, scores))
        return _columns(parts, _NEGATIVES)

    return run


def _met(vectors: DataFrame, anchors: DataFrame, blocks: int, groups: int, found, ddl: str) -> DataFrame:
    """Bring each group of anchors together with each block of vectors."""

    def part(n: int, name: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(name)

    def every(n: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    keys = ["length", "block", "group"]
    rows = vectors.select("*", part(blocks, "block"), every(groups, "group"))
    asked = anchors.select("*", part(groups, "group"), every(blocks, "block"))
    return rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(found, ddl)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, greatest: int = 95
) -> DataFrame:
    """Hard negatives for the anchors among `vectors` (vec_id, label, embedding), which `is_anchor` picks.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score: for each anchor and each of its
    best `positives`, the `negatives` vectors of other labels that score highest among those with at least `least`
    and at most `greatest` percent of the positive's score; fewer where there are no more. Scores are inner products
    of components times 256, rounded down, and exact up to 2**53. Of equal scores, the smaller vec_id comes first.

    Vectors with a null id, label, embedding or component take no part, nor do those with an infinite component or
    NaN. Of rows that share a vec_id, the least counts. Vectors meet only others of their own length. An anchor
    without positives has no rows. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & (F.size("embedding") > 0)
    rows = vectors.where("vec_id is not null and label is not null and embedding is not null").where(sound)
    rows = rows.select(F.col("vec_id").cast("long"), is_anchor.alias("anchor"), F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector")).alias("v"))
    rows = rows.groupBy("vec_id").agg(F.min("v").alias("v"), F.max("anchor").alias("anchor"))
    rows = kept(rows.select("vec_id", "v.label", "v.vector", F.size("v.vector").alias("length"), "anchor"))
    size = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors")).first()
    blocks, groups = -(-size["rows"] // BLOCK) or 1, -(-size["anchors"] // ANCHORS) or 1
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    near = _met(rows, anchors, blocks, groups, _nearest(positives), _POSITIVES)
    best = F.array_sort(F.collect_list(F.struct((-F.col("positive_score")).alias("minus"), F.col("positive_id").alias("id"))))
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.slice(best, 1, positives).alias("near"))
    near = near.select("vec_id", F.transform("near", lambda p: F.struct((-p["minus"]).alias("score"), p["id"].alias("id"))).alias("positives"))
    anchors = kept(anchors.join(near, "vec_id"))

    hard = _met(rows, anchors, blocks, groups, _negatives(negatives, least, greatest), _NEGATIVES)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
