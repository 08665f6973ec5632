"""Mine hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Anchors meet the candidates block by block, by the threshold algorithm.  A block
keeps one list of its rows for each dimension, sorted by their value there.  For an
anchor each list is read from the end that its sign favours, and the values
where reading stands give the highest score that a row not yet met can have.
Reading stops once this threshold lies strictly below what every window of the anchor
still needs: its lower limit, or the score of its last place if all are taken.
As needs only rise, the depth at which an anchor stops is looked up first, and the rows
down to it are scored at once: together with those of other anchors where
the lists name most of the block anyway, else row by row.

Needs carry over from block to block within a task, and a task returns its best
rows per window only.  Anchors are handled in sets of bounded size, each
broadcast; a larger query set takes more passes.  Scores are exact integers.

Rows with a null id, label or vector, with a component that is null or not finite, or with
another number of dimensions than most anchors, take no part.  Repeated rows count
once.  An id with several rows is an anchor with the smallest of them.  Ties go
to the smaller id.  An empty table, or one without anchors, gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldveil.llm.frames import stored

#: Components of the anchors that are broadcast at once.
ANCHOR_VALUES = 4_000_000
#: Scores that a task holds at once.
SCORES = 2_500_000
#: Vectors are scored as whole numbers, of this many to one.
SCALE = 256
FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def _rows(batch: pa.RecordBatch | pa.Table, dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, labels, scaled vectors) of the rows that take part."""
    vectors = batch.column("vector")
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    fits = pa.compute.fill_null(pa.compute.equal(pa.compute.list_value_length(vectors), dimensions), False)
    batch, vectors = batch.filter(fits), vectors.filter(fits)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
    finite = np.isfinite(values).all(axis=1)
    return (batch.column("id").to_numpy()[finite], batch.column("label").to_numpy()[finite],
            np.floor(SCALE * values[finite]))


class _Block:
    """Some candidates, with a list for each dimension sorted by the value there."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.lists = np.argsort(vectors, axis=0, kind="stable")
        # Depths to which lists are read, and the best values beyond each from either end.
        size = len(ids)
        self.depths = np.unique(np.minimum(size, np.append(0, 2 ** np.arange(size.bit_length() + 1))))
        beyond = np.sort(vectors, axis=0)
        inner = self.depths[:-1]
        self.highest, self.lowest = beyond[size - 1 - inner], beyond[inner]

    def stopping_depths(self, anchors: np.ndarray, needs: np.ndarray) -> np.ndarray:
        """How far each anchor reads until no row beyond can reach what it needs."""
        thresholds = np.maximum(anchors, 0) @ self.highest.T + np.minimum(anchors, 0) @ self.lowest.T
        # Thresholds fall with the depth; past the last row there is nothing left.
        return self.depths[(thresholds >= needs[:, None]).sum(axis=1)]

    def met(self, anchor: np.ndarray, depth: int) -> np.ndarray:
        """The rows that the lists name down to a depth, read from the end that the anchor's sign favours."""
        return np.unique(np.concatenate([self.lists[len(self.ids) - depth:, anchor > 0].ravel(),
                                         self.lists[:depth, anchor < 0].ravel()]))


class _Search:
    """Anchors with windows of scores, and the best rows met so far in each window.

    Window w of anchor a is number a * slots + w.  It takes scores from low to high.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray,
                 same_label: bool, places: int):
        self.ids, self.labels, self.vectors, self.same_label = ids, labels, vectors, same_label
        self.low, self.high = low, high
        self.scores = np.full((*low.shape, places), -np.inf, np.longdouble)
        self.found = np.zeros((*low.shape, places), np.int64)

    def add(self, block: _Block) -> None:
        # Sums of whole numbers are exact in 53 bits, or in the 64 of the wider type.
        largest = np.abs(block.vectors).max() * np.abs(self.vectors).max() * block.vectors.shape[1]
        exact = np.float64 if largest < 2 ** 53 else np.longdouble
        vectors, rows = self.vectors.astype(exact), block.vectors.astype(exact)
        step = max(1, SCORES // len(rows))
        needs = np.maximum(self.low, self.scores[:, :, -1]).min(axis=1)
        depths = block.stopping_depths(vectors, needs)
        few = depths * rows.shape[1] * 4 < len(rows)
        for anchor in np.flatnonzero(few & (depths > 0)):
            met = block.met(vectors[anchor], depths[anchor])
            self._take(np.array([anchor]), rows[met] @ vectors[anchor][:, None], block.ids[met], block.labels[met], needs)
        many = np.flatnonzero(~few)
        for start in range(0, len(many), step):
            anchors = many[start:start + step]
            self._take(anchors, rows @ vectors[anchors].T, block.ids, block.labels, needs)

    def _take(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, needs: np.ndarray) -> None:
        """Put rows into the windows of `anchors`; `scores` has a column for each anchor."""
        fits = (scores >= needs[anchors]) & ((labels[:, None] == self.labels[anchors]) == self.same_label)
        row, column = np.nonzero(fits & (ids[:, None] != self.ids[anchors]))
        anchor, score = anchors[column], scores[row, column]
        entry, slot = np.nonzero((score[:, None] >= np.maximum(self.low, self.scores[:, :, -1])[anchor])
                                 & (score[:, None] <= self.high[anchor]))
        if not len(entry):
            return
        slots, places = self.scores.shape[1:]
        window = anchor[entry] * slots + slot
        open_windows = np.unique(window)
        all_scores, all_found = self.scores.reshape(-1, places), self.found.reshape(-1, places)
        window = np.concatenate([window, np.repeat(open_windows, places)])
        score = np.concatenate([score[entry], all_scores[open_windows].ravel()])
        found = np.concatenate([ids[row[entry]], all_found[open_windows].ravel()])
        order = np.lexsort([found, -score, window])
        window, score, found = window[order], score[order], found[order]
        new = np.append(True, (window[1:] != window[:-1]) | (score[1:] != score[:-1]) | (found[1:] != found[:-1]))
        window, score, found = window[new], score[new], found[new]
        first = np.flatnonzero(np.append(True, window[1:] != window[:-1]))
        place = np.arange(len(window)) - np.repeat(first, np.diff(np.append(first, len(window))))
        kept = place < places
        all_scores[open_windows], all_found[open_windows] = -np.inf, 0
        all_scores[window[kept], place[kept]], all_found[window[kept], place[kept]] = score[kept], found[kept]


def _best(vectors: DataFrame, anchors: dict, same_label: bool, places: int) -> DataFrame:
    """The best `places` rows of every window, over all candidates."""
    sent = vectors.sparkSession.sparkContext.broadcast(anchors)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = sent.value
        search = _Search(asked["ids"], asked["labels"], asked["vectors"], asked["low"], asked["high"], same_label, places)
        for batch in batches:
            rows = _rows(batch, asked["vectors"].shape[1])
            if len(rows[0]):
                search.add(_Block(*rows))
        anchor, slot, place = np.nonzero(search.scores > -np.inf)
        columns = [asked["ids"][anchor], asked["positives"][anchor, slot], asked["high"][anchor, slot],
                   search.found[anchor, slot, place], search.scores[anchor, slot, place]]
        if same_label:
            columns[2] = np.zeros(len(anchor))
        yield pa.record_batch([pa.array(c.astype(np.int64)) for c in columns],
                              ["anchor_id", "positive_id", "positive_score", "id", "score"])

    # Equal rows share a rank, so a row that several tasks return counts once.
    ranked = vectors.mapInArrow(searched, FOUND).select(
        "*", F.expr("dense_rank() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, id)").alias("rank"))
    return ranked.where(F.col("rank") <= places).distinct()


def hard_negatives(vectors: DataFrame, is_anchor: Column, *, id_column: str = "vec_id", label_column: str = "label",
                   vector_column: str = "embedding", positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Every row for which `is_anchor` holds gets its first `positives` rows of the same label, and for each of these its
    first `negatives` rows of other labels that score from `least_percent` to 100 percent of it.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                          F.col(vector_column).alias("vector"), is_anchor.alias("is_anchor"))
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    anchors = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    sizes = anchors.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).where("size > 0")
    common = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    empty = rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                                  "positive_score long, negative_score long")
    if common is None:
        return empty
    sets = -(-common.n * common.size // ANCHOR_VALUES)
    results = []
    for number in range(sets):
        some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(sets)) == number)
        ids, labels, values = _rows(some.toArrow(), common.size)
        if not len(ids):
            continue
        order = np.argsort(ids)
        asked = {"ids": ids[order], "labels": labels[order], "vectors": values[order]}
        anywhere = np.full((len(ids), 1), np.inf)
        near = _best(rows, asked | {"low": -anywhere, "high": anywhere, "positives": np.zeros((len(ids), 1), np.int64)},
                     True, positives).toArrow()
        at, slot = np.searchsorted(asked["ids"], near["anchor_id"].to_numpy()), near["rank"].to_numpy() - 1
        # Windows without a positive stay closed: nothing scores infinity.
        low, high = np.full((2, len(ids), positives), np.inf, np.longdouble)
        score = near["score"].to_numpy()
        high[at, slot], low[at, slot] = score, [-(-least_percent * s // 100) for s in score.tolist()]
        partner = np.zeros((len(ids), positives), np.int64)
        partner[at, slot] = near["id"].to_numpy()
        found = _best(rows, asked | {"low": low, "high": high, "positives": partner}, False, negatives)
        results.append(stored(found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                                           "positive_score", F.col("score").alias("negative_score")), "hard-negatives"))
    return reduce(DataFrame.unionByName, results) if results else empty
