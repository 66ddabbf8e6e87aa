"""Near-duplicate vectors by an exact range join in metric space.

On unit vectors, a cosine limit is a distance limit r.  Pivots cut the space into cells, each
vector being at home with its nearest pivot.  If a vector and a neighbour within r have
different homes, the straight line between them crosses the plane halfway between the two
pivots, so by the triangle inequality the vector lies within r of that plane.  Each vector
is therefore copied to the cells whose plane is that near, and the cells join independently.

Equal vectors are joined once, with their number.  A cell is compared in blocks of bounded
size.  Blocks return counts and one link for each vector, never pairs.

Vectors without any cluster structure lie near most planes: they are copied to most cells, and
the work grows with the square of their number.  Clustered vectors stay in few cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartshare.llm.components import with_component
from chartshare.llm.staging import staged

MIN_COSINE = 0.95
# Vectors on each side of one comparison.
BLOCK = 8192
MAX_PIVOTS = 1024
# Single precision finds candidates; this much below the limit, double precision decides.
_MARGIN = 1e-4
_ROWS_AT_A_TIME = 1024


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cells(pivots: dict[int, np.ndarray], reach: float):
    """Copy each vector to its home cell and to all cells in reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                centres = pivots.get(int(size))
                if centres is None:
                    row, cell, home = np.arange(part.num_rows), np.zeros(part.num_rows, int), np.ones(part.num_rows, bool)
                else:
                    near = _unit(_matrix(part.column(1), size)) @ centres.T
                    nearest = near.argmax(axis=1)
                    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))[nearest]
                    inside = near.max(axis=1, keepdims=True) - near <= reach * apart + 1e-9
                    inside[np.arange(len(nearest)), nearest] = True
                    row, cell = np.nonzero(inside)
                    home = cell == nearest[row]
                copies = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*copies.columns, pa.array(cell.astype(np.int32)), pa.array(home)],
                    names=["id", "vector", "copies", "cell", "home"],
                )

    return run


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 and links between ``a`` and ``b``, the smallest node each is connected with."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (label == before).all():
            return label


def _compare(min_cosine: float):
    """Links between the home vectors and all vectors of one block."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table["id"].to_numpy()
        asks = table["asks"].to_numpy()
        vectors = _matrix(table["vector"].chunk(0), int(table["size"][0].as_py()))
        units, copies = _unit(vectors), table["copies"].to_numpy()
        single = units.astype(np.float32)
        left, right = np.flatnonzero(asks), np.flatnonzero(~asks)
        counts = np.zeros(len(ids), dtype=np.int64)
        nodes, node = np.unique(ids, return_inverse=True)
        label = np.arange(len(nodes))
        for at in range(0, len(left), _ROWS_AT_A_TIME):
            some = left[at : at + _ROWS_AT_A_TIME]
            i, j = np.nonzero(single[some] @ single[right].T >= min_cosine - _MARGIN)
            i, j = some[i], right[j]
            other = ids[i] != ids[j]
            i, j = i[other], j[other]
            for k in range(0, len(i), 1 << 18):
                x, y = i[k : k + (1 << 18)], j[k : k + (1 << 18)]
                linked = np.einsum("ij,ij->i", units[x], units[y]) >= min_cosine
                x, y = x[linked], y[linked]
                np.add.at(counts, x, copies[y])
                # Earlier slices' labels are links too.
                label = smallest_reachable(
                    len(nodes), np.concatenate([node[x], np.arange(len(nodes))]), np.concatenate([node[y], label])
                )
        total = np.zeros(len(nodes), dtype=np.int64)
        np.add.at(total, node, counts)
        said = np.flatnonzero((total > 0) | (label != np.arange(len(nodes))))
        return pa.table({"id": nodes[said], "links": total[said], "root": nodes[label[said]]})

    return run


def linked_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    column: str = "embedding",
    min_cosine: float = MIN_COSINE,
    block: int = BLOCK,
) -> DataFrame:
    """Link all vectors whose cosine is at least ``min_cosine``: (key, n_links, component_id, kept).

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest key that
    links reach, and the vector with that key is ``kept``.  Vectors that are null, empty or zero, or hold
    a null, NaN or infinite number, link with nothing; so do vectors of different lengths.  Rows that
    repeat a key count as separate vectors for others, and each returns a row.  Other columns are ignored.
    """
    numbers = F.col(column).cast("array<double>")
    fine = F.coalesce(
        F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(numbers, lambda x: x != 0),
        F.lit(False),
    )
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.when(fine, F.col(column)).alias("vector"))
    # Two hashes with different beginnings stand for the vector in joins.
    same = [F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2")]
    distinct = staged(
        rows.where("vector is not null").groupBy(*same)
        .agg(F.min("id").alias("id"), F.first("vector").alias("vector"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    n = distinct.count()
    chosen = distinct.orderBy(F.xxhash64("id")).limit(min(MAX_PIVOTS, math.ceil(n / block))).select("vector").collect()
    by_size: dict[int, list] = {}
    for row in chosen if n > block else []:
        by_size.setdefault(len(row.vector), []).append(row.vector)
    pivots = {size: _unit(np.array(found, dtype=np.float64)) for size, found in by_size.items()}
    reach = math.sqrt(2 - 2 * min_cosine)
    kind = distinct.schema["vector"].dataType.simpleString()
    placed = distinct.select("id", "vector", "copies").mapInArrow(
        _cells(pivots, reach), f"id long, vector {kind}, copies long, cell int, home boolean"
    ).withColumn("size", F.size("vector"))
    # One row for each cell: how many blocks its home vectors and all its vectors make.
    parts = placed.groupBy("size", "cell").agg(
        F.ceil(F.count_if("home") / block).cast("int").alias("down"), F.ceil(F.count("*") / block).cast("int").alias("across")
    )
    placed = placed.join(F.broadcast(parts), ["size", "cell"])
    spot = F.xxhash64("id").bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")
    asking = placed.where("home").select(
        "id", "vector", "copies", "size", "cell", F.lit(True).alias("asks"),
        F.pmod(spot, "down").alias("i"), F.explode(F.sequence(F.lit(0), F.col("across") - 1)).alias("j"),
    )
    asked = placed.select(
        "id", "vector", "copies", "size", "cell", F.lit(False).alias("asks"),
        F.explode(F.sequence(F.lit(0), F.greatest("down", F.lit(1)) - 1)).alias("i"),
        F.pmod(spot, "across").alias("j"),
    )
    found = staged(
        asking.unionByName(asked).groupBy("size", "cell", "i", "j")
        .applyInArrow(_compare(min_cosine), "id long, links long, root long"),
        "vector-links",
    )
    links = found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = with_component(distinct.drop("vector").join(counts, "id", "left"), "id", links, "component_id").select(
        "h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return (
        rows.select("id", F.when(F.col("vector").isNotNull(), same[0]).alias("h1"), same[1])
        .join(known, ["h1", "h2"], "left")
        .select(
            F.col("id").alias(key),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(key) == F.col("component_id"))
    )
