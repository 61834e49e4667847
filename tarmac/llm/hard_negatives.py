"""Hard negatives for contrastive training, by threshold joins of anchors with all vectors.

Anchors are searched in blocks of bounded size, which every task gets whole,
so vectors are read in place and never shuffled.  Within a task, the first
dimensions of a batch of vectors serve as index.  Those behind them are left
out as long as their norms show that they alone can't reach a threshold.
Partial scores plus the norms of what is left out prune most pairs; only the
others are scored in full.  Thresholds start high and are lowered until the
windows of all anchors are full, then rise with what is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.batches import limit_batches
from tarmac.llm.paths import shared_folder

#: Bytes of the vectors of anchors that are searched at once.
BLOCK_BYTES = 16 << 20
#: Anchors compared with a batch of vectors in one matrix product, and pairs scored in full at once.
TILE, PAIRS = 512, 1 << 16
#: First thresholds, as shares of the largest possible score.
LADDER = (0.8, 0.6, 0.45, 0.3, 0.15, -np.inf)
#: Dimensions by which the index grows.
STEP = 4
FOUND = "window long, id long, score long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _matrix(column: pa.Array, width: int, scale: float) -> np.ndarray:
    """Vectors as rows of whole numbers; missing components at the end count as 0."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    values = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _rest(values: np.ndarray, depth: int) -> np.ndarray:
    """Norms of the dimensions from ``depth`` on, with a margin for rounding."""
    return np.sqrt(np.square(values[:, depth:]).sum(1)) * 1.0001


@dataclass
class Anchors:
    """A block of anchors and, in order of anchors, the windows of scores to fill for each.

    ``same`` tells whether partners have the anchor's label or another one.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    size: int
    same: bool

    def __post_init__(self) -> None:
        self.norms = _rest(self.vectors, 0)
        self.per_anchor = len(self.low) // max(len(self.ids), 1)


class Search:
    """The best partners so far for each window of a block of anchors."""

    def __init__(self, anchors: Anchors) -> None:
        self.anchors = anchors
        shape = (len(anchors.low), anchors.size)
        self.scores, self.ids = np.full(shape, -np.inf), np.full(shape, np.iinfo(np.int64).max)
        self.started = False

    def floors(self, some: np.ndarray) -> np.ndarray:
        """The least score of use to each anchor."""
        a = self.anchors
        useful = np.maximum(a.low, self.scores[:, -1])
        return np.where(a.low > a.high, np.inf, useful).reshape(-1, a.per_anchor)[some].min(1)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Compare a batch of vectors with all anchors."""
        a = self.anchors
        if a.same:
            for label in np.intersect1d(labels, a.labels):
                rows = labels == label
                self._compare(np.flatnonzero(a.labels == label), ids[rows], labels[rows], vectors[rows])
        else:
            self._compare(np.arange(len(a.ids)), ids, labels, vectors)
        self.started = True

    def _compare(self, some: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        rests = np.sqrt(np.cumsum(np.square(vectors)[:, ::-1], axis=1)[:, ::-1].max(0)) * 1.0001
        for k in range(0, len(some), TILE):
            tile = some[k : k + TILE]
            for share in LADDER[-1:] if self.started else LADDER:
                least = np.maximum(self.floors(tile), share * self.anchors.norms[tile] * rests[0])
                tile, least = tile[least < np.inf], least[least < np.inf]
                if not len(tile):
                    break
                for at, row, score in self._reaching(tile, vectors, least, rests):
                    self._keep(tile[at], ids[row], labels[row], score)
                tile = tile[least > self.floors(tile)]

    def _reaching(
        self, tile: np.ndarray, vectors: np.ndarray, least: np.ndarray, rests: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pairs of anchors of the tile and vectors whose score is ``least`` or more, and their scores."""
        own, width = self.anchors.vectors[tile], vectors.shape[1]
        longest = self.anchors.norms[tile].max()
        covered = np.flatnonzero(rests * longest < least.min())
        depth = min(width, -(-int(covered[0]) // STEP) * STEP) if len(covered) else width
        exact = np.float32 if longest * rests[0] < 1 << 24 else np.float64
        left = np.c_[own[:, :depth], _rest(own, depth)].astype(exact)
        right = np.c_[vectors[:, :depth], _rest(vectors, depth)].astype(exact)
        bound = left @ right.T
        # What is added for the dimensions left out is rounded, by less than this.
        at, row = np.nonzero(bound >= (least - (4 if depth < width else 0))[:, None])
        for k in range(0, len(at), PAIRS):
            i, j = at[k : k + PAIRS], row[k : k + PAIRS]
            score = np.einsum("ij,ij->i", own[i], vectors[j]) if depth < width else bound[i, j].astype(np.float64)
            reached = score >= least[i]
            yield i[reached], j[reached], score[reached]

    def _keep(self, anchor: np.ndarray, ids: np.ndarray, labels: np.ndarray, score: np.ndarray) -> None:
        a = self.anchors
        fits = (ids != a.ids[anchor]) & ((labels == a.labels[anchor]) == a.same)
        anchor, ids, score = anchor[fits], ids[fits], score[fits]
        for k in range(a.per_anchor):
            window = anchor * a.per_anchor + k
            last = self.scores[window, -1]
            better = (score > last) | ((score == last) & (ids < self.ids[window, -1]))
            better &= (score >= a.low[window]) & (score <= a.high[window])
            if better.any():
                self._merge(window[better], ids[better], score[better])

    def _merge(self, window: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        size, touched = self.anchors.size, np.unique(window)
        window = np.r_[window, np.repeat(touched, size)]
        ids, score = np.r_[ids, self.ids[touched].ravel()], np.r_[score, self.scores[touched].ravel()]
        order = np.lexsort((ids, -score, window))
        window, ids, score = window[order], ids[order], score[order]
        new = np.r_[True, (window[1:] != window[:-1]) | (ids[1:] != ids[:-1]) | (score[1:] != score[:-1])]
        window, ids, score = window[new], ids[new], score[new]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        kept = rank < size
        self.scores[touched], self.ids[touched] = -np.inf, np.iinfo(np.int64).max
        self.scores[window[kept], rank[kept]], self.ids[window[kept], rank[kept]] = score[kept], ids[kept]

    def found(self) -> Iterator[pa.RecordBatch]:
        window, rank = np.nonzero(np.isfinite(self.scores))
        columns = [window, self.ids[window, rank], self.scores[window, rank].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["window", "id", "score"])


def _search(rows: DataFrame, anchors: Anchors, order: np.ndarray, scale: float) -> DataFrame:
    """The best partners in all ``rows`` for each window of the anchors, with their ``rank`` from 1."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Search(shared.value)
        for batch in batches:
            if len(batch):
                vectors = _matrix(batch["vector"], len(order), scale)[:, order]
                best.add(batch["id"].to_numpy(), batch["label"].to_numpy(), vectors)
        yield from best.found()

    # Repeats of a row have the same rank, of which one is kept.
    rank = F.dense_rank().over(Window.partitionBy("window").orderBy(F.desc("score"), "id"))
    found = rows.mapInArrow(search, FOUND).withColumn("rank", rank)
    return found.where(F.col("rank") <= anchors.size).dropDuplicates(["window", "rank"])


def _mine(rows: DataFrame, asked: pa.Table, width: int, sizes: tuple[int, int], between: tuple[int, int], scale: float) -> DataFrame:
    """The negatives of one block of anchors."""
    ids, first = np.unique(asked["id"].to_numpy(), return_index=True)
    vectors = _matrix(asked["vector"], width, scale)[first]
    order = np.argsort(-np.square(vectors).sum(0), kind="stable")
    block = (ids, asked["label"].to_numpy()[first], np.ascontiguousarray(vectors[:, order]))
    every = np.full(len(ids), np.inf)
    near = _search(rows, Anchors(*block, -every, every, sizes[0], True), order, scale).toArrow()
    window = near["window"].to_numpy() * sizes[0] + near["rank"].to_numpy() - 1
    score = near["score"].to_numpy()
    low, high = np.full(len(ids) * sizes[0], np.inf), np.full(len(ids) * sizes[0], -np.inf)
    low[window], high[window] = -(-between[0] * score // 100), between[1] * score // 100
    pairs = pa.table(
        {
            "window": window,
            "anchor_id": ids[near["window"].to_numpy()],
            "positive_id": near["id"],
            "positive_score": near["score"],
        }
    )
    far = _search(rows, Anchors(*block, low, high, sizes[1], False), order, scale)
    return far.join(F.broadcast(rows.sparkSession.createDataFrame(pairs)), "window").select(
        "anchor_id",
        "positive_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def mine_negatives(
    rows: DataFrame,
    anchor: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    between: tuple[int, int] = (50, 95),
    scale: float = 256.0,
) -> DataFrame:
    """The hardest negatives for each anchor and each of its nearest positives.

    Components become ``floor(scale * x)``, and scores are inner products,
    exact up to 2 ** 53.  An anchor's positives are the ``positives`` rows of its
    label with the highest scores.  Negatives have another label and a score of
    ``between`` so many percent of the positive's; the first ``negatives`` are
    returned as ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Ties go to the smaller id.

    Rows with a null id, label or vector, or with a null or non-finite component, take
    no part.  Shorter vectors count as ending in zeros.  Exact repeats of a row
    count once, and no row is a partner of its own id.
    """
    spark = rows.sparkSession
    limit_batches(spark)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False))
    rows = rows.select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.col(vector).alias("vector"),
        anchor.alias("anchor"),
    ).where(whole)
    size = rows.agg(F.max(F.size("vector")).alias("width"), F.count_if("anchor").alias("n")).first()
    blocks = -(-size["n"] * (size["width"] or 0) * 8 // BLOCK_BYTES)
    path = shared_folder(spark, "negatives")
    spark.createDataFrame([], MINED).write.parquet(f"{path}/none")
    vectors = rows.drop("anchor")
    for k in range(blocks):
        block = rows.where("anchor").where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k)
        found = _mine(vectors, block.toArrow(), size["width"], (positives, negatives), between, scale)
        found.write.parquet(f"{path}/{k}")
    return spark.read.schema(MINED).parquet(f"{path}/none", *(f"{path}/{k}" for k in range(blocks)))
