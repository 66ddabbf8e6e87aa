"""Mine hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Every vector is stored with a one-bit code: its signs after a rotation into more dimensions.
Stored beside it is the alignment, the cosine between the vector and its code.  A query's product
with a code takes a few popcounts.  The parts of query and vector that the code does not explain
are at right angles to it, so by the Cauchy-Schwarz inequality their product lies in an
interval around the estimate.  Rows whose interval cannot reach the best ones so far are passed
over; all others are scored exactly, in whole numbers.  Nothing is lost by it.

Anchors are taken in blocks of bounded size.  Each block meets all rows, in the tasks that read them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartshare.llm.fixed_point import fixed_point, lists, matrix
from chartshare.llm.staging import staged
from chartshare.session import run_dir

# Anchors that are sent to all tasks at a time.
BLOCK = 16_384
CODE_BITS = 256
_QUERY_BITS = 6
_ROTATION_SEED = 13
_NONE = np.iinfo(np.int64).min
_MOST = np.iinfo(np.int64).max


def rotation(size: int, bits: int = CODE_BITS) -> np.ndarray:
    """A fixed matrix that turns vectors of ``size`` numbers into at least ``bits``, keeping their products."""
    bits = -(-max(size, bits) // 64) * 64
    return np.linalg.qr(np.random.default_rng(_ROTATION_SEED).standard_normal((bits, max(size, 1))))[0]


class Codes(NamedTuple):
    """One-bit codes of some vectors, with what is needed to bound products with them."""

    words: np.ndarray
    alignment: np.ndarray
    #: Length of the code's part that lies among the rotated vectors.
    reach: np.ndarray
    norm: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, turn: np.ndarray) -> Codes:
        norm = np.linalg.norm(vectors.astype(np.float64), axis=1)
        turned = vectors / np.maximum(norm, 1)[:, None] @ turn.T
        positive = turned > 0
        reach = np.linalg.norm((2.0 * positive - 1) @ turn, axis=1)
        # The norm of a whole-number vector is 0 or at least 1.
        alignment = np.minimum(np.abs(turned).sum(axis=1) / np.maximum(reach, 1e-9), 1)
        words = np.packbits(positive, axis=1).view(np.uint64)
        return cls(words, alignment, np.maximum(reach, 1e-9), norm)


class Query:
    """A vector in the rotated space, rounded to a few bits for popcounts."""

    def __init__(self, vector: np.ndarray, turn: np.ndarray):
        self.norm = float(np.linalg.norm(vector.astype(np.float64)))
        turned = turn @ (vector / max(self.norm, 1))
        self.low = turned.min()
        self.step = max(float(np.ptp(turned)) / ((1 << _QUERY_BITS) - 1), 1e-12)
        level = np.round((turned - self.low) / self.step).astype(np.int64)
        rounded = self.low + self.step * level
        self.total, self.error = rounded.sum(), np.abs(turned - rounded).sum()
        bits = (level[None] >> np.arange(_QUERY_BITS)[:, None] & 1).astype(bool)
        self.planes = np.packbits(bits, axis=1).view(np.uint64)

    def bounds(self, codes: Codes, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The smallest and largest product that each coded vector can have with this one."""
        level = np.zeros(len(ones))
        for place, plane in enumerate(self.planes):
            level += np.bitwise_count(codes.words & plane).sum(axis=1, dtype=np.int64) << place
        estimate = (2 * (self.low * ones + self.step * level) - self.total) / codes.reach
        error = self.error / codes.reach + 1e-9
        least, most = np.maximum(estimate - error, -1), np.minimum(estimate + error, 1)
        aligned, rest = codes.alignment, np.sqrt(1 - codes.alignment**2)
        # Cosines of the sum and the difference of two angles, at the least favourable rounding.
        far, near = np.clip(-aligned, least, np.maximum(least, most)), np.clip(aligned, least, np.maximum(least, most))
        low = aligned * far - rest * np.sqrt(np.maximum(1 - far**2, 0))
        high = aligned * near + rest * np.sqrt(np.maximum(1 - near**2, 0))
        size = codes.norm * self.norm
        return (low - 1e-7) * size - 1, (high + 1e-7) * size + 1


class Anchors(NamedTuple):
    """One block of anchors.  Each has one or more ranges of scores, whose best rows are wanted."""

    ids: list
    labels: list
    vectors: np.ndarray
    least: np.ndarray
    most: np.ndarray


def _coded(turn: np.ndarray, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = Codes.of(matrix(batch.column(2), width), turn)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns, lists(codes.words.view(np.int64), pa.int64()),
                    pa.array(codes.alignment), pa.array(codes.reach), pa.array(codes.norm),
                ],
                names=[*batch.schema.names, "code", "alignment", "reach", "norm"],
            )

    return run


def _best_rows(anchors: Anchors, turn: np.ndarray, wanted: int, same_label: bool):
    """The ``wanted`` best rows of one task for each anchor and range: (anchor, range, id, score)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [Query(vector, turn) for vector in anchors.vectors]
        scores = np.full((*anchors.least.shape, wanted), _NONE)
        ids = np.zeros(scores.shape, dtype=np.int64)
        for batch in batches:
            row_ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            vectors = matrix(batch.column(2), anchors.vectors.shape[1])
            codes = Codes(
                matrix(batch.column(3), len(turn) // 64).view(np.uint64), *(batch.column(i).to_numpy() for i in (4, 5, 6))
            )
            ones = np.bitwise_count(codes.words).sum(axis=1, dtype=np.int64)
            for a, query in enumerate(queries):
                low, high = query.bounds(codes, ones)
                # A row as good as the last one kept may still win by its id.
                least = np.maximum(anchors.least[a], scores[a, :, -1])
                possible = np.zeros(len(low), dtype=bool)
                for t in np.flatnonzero(least <= anchors.most[a]):
                    possible |= (high >= least[t]) & (low <= anchors.most[a, t])
                possible &= ((labels == anchors.labels[a]) == same_label) & (row_ids != anchors.ids[a])
                rows = np.flatnonzero(possible)
                found = vectors[rows] @ anchors.vectors[a]
                for t in np.flatnonzero(least <= anchors.most[a]):
                    fits = np.flatnonzero((found >= least[t]) & (found <= anchors.most[a, t]))
                    if len(fits) > wanted:
                        fits = fits[found[fits] >= np.partition(found[fits], -wanted)[-wanted]]
                    if len(fits):
                        all_scores = np.concatenate([scores[a, t], found[fits]])
                        all_ids = np.concatenate([ids[a, t], row_ids[rows[fits]]])
                        order = np.lexsort((all_ids, ~all_scores))[:wanted]
                        scores[a, t], ids[a, t] = all_scores[order], all_ids[order]
        a, t, k = np.nonzero(scores != _NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a.astype(np.int32)), pa.array(t.astype(np.int32)), pa.array(ids[a, t, k]), pa.array(scores[a, t, k])],
            names=["anchor", "range", "id", "score"],
        )

    return run


def _search(rows: DataFrame, anchors: Anchors, turn: np.ndarray, wanted: int, same_label: bool) -> DataFrame:
    """The best rows of all tasks together: (anchor, range, id, score, rank)."""
    # Each task returns at most `wanted` rows for a range, so no group is larger than their number.
    best = rows.mapInArrow(_best_rows(anchors, turn, wanted, same_label), "anchor int, range int, id long, score long")
    order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    column: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    block: int = BLOCK,
) -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the product with the anchor, components counting as floor(``scale`` * x); higher ones come
    first, then smaller keys.  An anchor's positives are the best ``positives`` other rows with its label.
    For each, its hard negatives are the best ``negatives`` rows of other labels whose score lies between
    the two ``percent`` of the positive's score.  ``rank`` counts from 1.

    Rows take no part if the key, label or vector is null, or a component is null, NaN or infinite.  Shorter
    vectors count as filled up with zeros.  Rows that repeat a key count one by one, but never as
    partners of an anchor with that key.  A table without anchors returns no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(label).alias("label"), fixed_point(column, scale).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    ).dropna()
    width = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    filled = F.concat("vector", F.array_repeat(F.lit(0), F.lit(width) - F.size("vector"))).alias("vector")
    turn = rotation(width)
    kind = rows.schema["label"].dataType.simpleString()
    fields = f"id long, label {kind}, vector array<int>, asks boolean"
    # The search costs far more than reading, so all cores get a share of the rows.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    coded = staged(
        rows.select("id", "label", filled, "asks").repartition(parts)
        .mapInArrow(_coded(turn, width), f"{fields}, code array<long>, alignment double, reach double, norm double"),
        "vector-codes",
    )
    every = coded.select("id", "label", "vector", "code", "alignment", "reach", "norm")
    path = run_dir(spark, "hard-negatives")
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], result).write.parquet(path)
    asking = coded.where("asks").select("id", "label", "vector").toLocalIterator()
    while some := list(islice(asking, block)):
        ids, labels = [row.id for row in some], [row.label for row in some]
        points = np.array([row.vector for row in some], dtype=np.int64)
        anything = np.full((len(some), 1), _NONE + 1)
        first = _search(every, Anchors(ids, labels, points, anything, np.full_like(anything, _MOST)), turn, positives, True)
        scores = np.zeros((len(some), positives), dtype=np.int64)
        partners = np.zeros_like(scores)
        # Places without a positive keep an empty range.
        least, most = np.ones_like(scores), np.zeros_like(scores)
        for row in first.select("anchor", "rank", "id", "score").collect():
            at = row.anchor, row.rank - 1
            partners[at], scores[at] = row.id, row.score
            least[at], most[at] = -(-percent[0] * row.score // 100), percent[1] * row.score // 100
        found = _search(every, Anchors(ids, labels, points, least, most), turn, negatives, False)
        a, t = np.nonzero(least <= most)
        asked = spark.createDataFrame(
            list(zip(a.tolist(), t.tolist(), np.array(ids)[a].tolist(), partners[a, t].tolist(), scores[a, t].tolist())),
            "anchor int, range int, anchor_id long, positive_id long, positive_score long",
        )
        found.join(asked, ["anchor", "range"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(path)
    return spark.read.schema(result).parquet(path)
