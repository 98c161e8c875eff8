"""Hard negatives for contrastive training, by exact inner-product search.

For an anchor vector, its positives are the highest-scoring rows of its own label.  A
positive's hard negatives are rows of other labels that score nearly as high as it,
but not higher.  Scores are integer inner products, so that results are exact.

The rows are stored in slabs of one coordinate (the first cut of sort-tile-recursive
packing).  A task reads its slab in batches and tiles each by two more coordinates into
the leaves of an R-tree.  A leaf's bounding box gives an interval for each coordinate,
and so for the inner product with an anchor.  Leaves are visited best first; an anchor
skips those whose interval misses its score windows or ends strictly below the k-th
score that it has already.  Boxes of evenly spread vectors of many dimensions are wide:
then little is skipped, and the search is a blocked matrix product.

Anchors are taken in blocks of bounded size, each of which is sent to all tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.common import parallelism, save
from demandcast.session import fresh_work_path

ANCHORS_AT_ONCE = 50_000
ANCHORS_PER_PRODUCT = 2048
LEAF_ROWS = 512
LOWEST = -(1 << 62)
FOUND = "anchor int, window int, score long, row_id long"


def integer_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """row_id, label and vector of the rows whose label and components are all known
    and finite; components become ``floor(scale * x)``.  Only vectors of the most
    frequent length take part."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = rows.select("row_id", "label", F.col("vector").cast("array<double>").alias("vector")).where(
        F.col("row_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    length = known.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return known.where(F.size("vector") == (length["n"] if length else 0)).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale)))


def tiles(vectors: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the leaves of a batch, tiled by the two coordinates that vary
    most."""
    by_spread = np.argsort(-vectors.std(axis=0))
    first, second = by_spread[0], by_spread[min(1, len(by_spread) - 1)]
    leaves = -(-len(vectors) // LEAF_ROWS)
    strip = -(-leaves // max(1, round(leaves ** 0.5))) * LEAF_ROWS
    order = np.argsort(vectors[:, first], kind="stable")
    out = []
    for at in range(0, len(order), strip):
        part = order[at:at + strip]
        part = part[np.argsort(vectors[part, second], kind="stable")]
        out += [part[i:i + LEAF_ROWS] for i in range(0, len(part), LEAF_ROWS)]
    return out


def product_type(left: np.ndarray, right: np.ndarray) -> type:
    """The fastest float type that holds all inner products exactly."""
    bound = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if bound >= 1 << 53:
        raise ValueError("vector components are too large for exact scores")
    return np.float32 if bound < 1 << 24 else np.float64


class Search:
    """The best ``k`` rows of every score window of a group of anchors.

    ``low`` and ``high`` (anchors x windows) bound the scores, both included; rows of
    the anchor's own label count if ``same_label``, else rows of other labels.
    """

    def __init__(self, ids, labels, vectors, low, high, k: int, same_label: bool):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.low, self.high, self.k, self.same_label = low, high, k, same_label
        self.kth = np.full(low.shape, LOWEST)
        self.found = np.empty((4, 0), np.int64)  # anchor, window, score, row_id
        self.new: list[np.ndarray] = []

    def needed(self) -> np.ndarray:
        """Least score of any use to each anchor."""
        open_windows = np.where(self.low <= self.high, np.maximum(self.low, self.kth), np.iinfo(np.int64).max)
        return open_windows.min(axis=1)

    def visit(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Search one batch of rows, best leaves first."""
        leaves = tiles(vectors)
        kind = product_type(self.vectors, vectors)
        anchors, rows = self.vectors.astype(kind), vectors.astype(kind)
        least = np.stack([rows[leaf].min(axis=0) for leaf in leaves], axis=1)
        most = np.stack([rows[leaf].max(axis=0) for leaf in leaves], axis=1)
        plus, minus = np.maximum(anchors, 0), np.minimum(anchors, 0)
        upper, lower = plus @ most + minus @ least, plus @ least + minus @ most
        queue = [(-float(upper[:, i].max()), i) for i in range(len(leaves))]
        heapq.heapify(queue)
        needed, highest = self.needed(), self.high.max(axis=1)
        while queue:
            leaf = heapq.heappop(queue)[1]
            open_ = np.flatnonzero((upper[:, leaf] >= needed) & (lower[:, leaf] <= highest))
            if not len(open_):
                continue
            at = leaves[leaf]
            scores = (anchors if len(open_) == len(anchors) else anchors[open_]) @ rows[at].T
            i, j = np.nonzero(scores >= needed[open_, None])
            who, score, row = open_[i], scores[i, j].astype(np.int64), at[j]
            fits = (self.labels[who] == labels[row]) == self.same_label
            fits &= self.ids[who] != ids[row]
            self.add(who[fits], score[fits], ids[row[fits]])
            if sum(x.shape[1] for x in self.new) > max(self.found.shape[1] // 4, 1 << 14):
                self.merge()
                needed = self.needed()
        self.merge()

    def add(self, who: np.ndarray, score: np.ndarray, row_ids: np.ndarray) -> None:
        for window in range(self.low.shape[1]):
            inside = (score >= np.maximum(self.low, self.kth)[who, window]) & (score <= self.high[who, window])
            if inside.any():
                self.new.append(np.stack([who[inside], np.full(inside.sum(), window), score[inside], row_ids[inside]]))

    def merge(self) -> None:
        """Keep the best ``k`` of each window: highest scores, then smallest ids."""
        if not self.new:
            return
        rows = np.concatenate([self.found, *self.new], axis=1)
        self.new = []
        group = rows[0] * self.low.shape[1] + rows[1]
        order = np.lexsort((rows[3], -rows[2], group))
        rows, group = rows[:, order], group[order]
        starts = np.searchsorted(group, group)
        rank = np.arange(len(group)) - starts
        self.found = rows[:, rank < self.k]
        last = rows[:, rank == self.k - 1]
        self.kth[last[0], last[1]] = last[2]


def best_rows(rows: DataFrame, anchors: pd.DataFrame, low: np.ndarray, high: np.ndarray, k: int,
              same_label: bool) -> DataFrame:
    """anchor and window (their numbers), rank, score and row_id of the best ``k`` rows
    of ``rows`` in each window of each anchor."""
    ids, labels = anchors["row_id"].to_numpy(), anchors["label"].to_numpy()
    vectors = np.stack(anchors["vector"].to_list())
    sent = rows.sparkSession.sparkContext.broadcast((ids, labels, vectors, low, high))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, labels, vectors, low, high = sent.value
        groups = [slice(i, i + ANCHORS_PER_PRODUCT) for i in range(0, len(ids), ANCHORS_PER_PRODUCT)]
        searches = [Search(ids[g], labels[g], vectors[g], low[g], high[g], k, same_label) for g in groups]
        for batch in batches:
            if len(batch):
                values = batch["row_id"].to_numpy(), batch["label"].to_numpy(), np.stack(batch["vector"].to_list())
                for one in searches:
                    one.visit(*values)
        for group, one in zip(groups, searches):
            anchor, window, score, row_id = one.found
            yield pd.DataFrame({"anchor": anchor + group.start, "window": window, "score": score, "row_id": row_id})

    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "row_id")
    found = rows.mapInPandas(search, FOUND).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= k)


def mine(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80,
         scale: int = 256, anchors_at_once: int = ANCHORS_AT_ONCE) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``rows`` has row_id (unique), label and vector; ``anchors`` has the row_id of the
    anchors.  Higher scores come first, ties by smaller id.  An anchor's positives are
    its first other rows of the same label; a positive's negatives are the first rows of
    other labels that score at least ``least_percent`` percent of it and at most as much.
    Rows whose label, vector or any component is null or not finite take no part, nor do
    anchors without such a row.  Without anchors or rows the result is empty.
    """
    spark = rows.sparkSession
    vectors = integer_vectors(rows, scale)
    # The id parts runs of equal vectors, which would otherwise all lie in one slab.
    slabs = save(vectors.repartitionByRange(parallelism(spark), F.col("vector")[0], "row_id"),
                 fresh_work_path(spark, "vectors"))
    chosen = slabs.join(anchors.select("row_id").distinct(), "row_id", "left_semi")
    blocks = -(-chosen.count() // anchors_at_once)
    target = fresh_work_path(spark, "hard-negatives")
    spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
                              "negative_score long").write.parquet(target)
    for number in range(blocks):
        block = chosen.where(F.pmod(F.xxhash64("row_id"), F.lit(blocks)) == number).toPandas()
        if not len(block):
            continue
        every = np.full((len(block), 1), 1 << 62)
        near = best_rows(slabs, block, -every, every, positives, True).toPandas()
        high, ids = np.full((2, len(block), positives), LOWEST)
        at = near["anchor"].to_numpy(), near["rank"].to_numpy() - 1
        high[at], ids[at] = near["score"], near["row_id"]
        # Least whole score that is at least the given share; a missing positive gets a window without scores.
        low = np.where(high == LOWEST, 0, -(-np.where(high == LOWEST, 0, high) * least_percent // 100))
        names = spark.createDataFrame(pd.DataFrame({
            "anchor": at[0], "window": at[1], "anchor_id": block["row_id"].to_numpy()[at[0]], "positive_id": ids[at],
            "positive_score": high[at]}), "anchor int, window int, anchor_id long, positive_id long, positive_score long")
        hard = best_rows(slabs, block, low, high, negatives, False).join(F.broadcast(names), ["anchor", "window"])
        hard.select("anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")).write.mode("append").parquet(target)
    return spark.read.parquet(target)
