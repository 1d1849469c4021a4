"""Clusters of vectors around centroids, with few-bit approximations of all vectors.

Vectors are integers.  Beside each one lie its cells: for every dimension a number of
a few bits that says between which two edges the component is.  For a set of
centroids, tables give the smallest and the largest squared distance that each cell
leaves open; their sums over the dimensions are an interval for each vector and centroid.
Only centroids whose interval overlaps the best one are compared with the vector
itself.  The edges come from a bounded sample; they decide how often a vector is
looked at, never the result.

Each round is one pass without a shuffle of vectors: a task returns one sum per
centroid.  All arithmetic is in 64-bit integers and exact, so the result does not
depend on how the rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.session import materialize

CELL_BITS = 6
SAMPLE_VECTORS = 20_000
# Vectors whose intervals a task works out together.
STEP_VECTORS = 1024


def largest_component(dimensions: int) -> int:
    """The largest component for which every squared distance fits in 64 bits."""
    return isqrt((2**63 - 1) // (4 * dimensions))


@dataclass
class Cells:
    """Edges of the cells of each dimension; values outside the sample's range have a cell at either end."""

    edges: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int = CELL_BITS) -> Cells:
        inner = (1 << bits) - 1
        shares = np.linspace(0, 1, inner)
        edges = np.floor(np.quantile(sample, shares, axis=0)).astype(np.int64) if len(sample) else np.zeros((1, sample.shape[1]), np.int64)
        edges[-1] += 1
        return cls([np.unique(column) for column in edges.T])

    def encode(self, rows: np.ndarray) -> np.ndarray:
        cells = [np.searchsorted(edges, column, side="right") for edges, column in zip(self.edges, rows.T, strict=True)]
        return np.stack(cells, axis=1).astype(np.uint8)

    def tables(self, centres: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Per dimension, the smallest and largest squared distance of each cell (row) and centroid (column)."""
        most = largest_component(len(self.edges))
        least, greatest = [], []
        for edges, column in zip(self.edges, centres.T, strict=True):
            low = np.concatenate([[-most], edges])[:, None] - column
            high = np.concatenate([edges - 1, [most]])[:, None] - column
            least.append(np.maximum(np.maximum(low, -high), 0) ** 2)
            greatest.append(np.maximum(np.abs(low), np.abs(high)) ** 2)
        return least, greatest


def nearest_centres(
    rows: np.ndarray, cells: np.ndarray, centres: np.ndarray, tables: tuple[list[np.ndarray], list[np.ndarray]]
) -> tuple[np.ndarray, int]:
    """Each row's nearest centroid, the first of equally near ones; and how many rows had to be looked at."""
    least, greatest = (sum(table[cells[:, i]] for i, table in enumerate(side)) for side in tables)
    overlapping = least <= greatest.min(1)[:, None]
    nearest = overlapping.argmax(1)
    open_rows = np.flatnonzero(overlapping.sum(1) > 1)
    looked_at = rows[open_rows]
    # The row's own square is the same for all centroids.
    exact = (centres * centres).sum(1) - 2 * (looked_at @ centres.T)
    exact[~overlapping[open_rows]] = np.iinfo(np.int64).max
    nearest[open_rows] = exact.argmin(1)
    return nearest, len(open_rows)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), STEP_VECTORS):
            yield batch.slice(start, STEP_VECTORS)


def _sums(assign: Callable, k: int, dimensions: int):
    """One row per centroid and dimension with members in this task; the count is in dimension -1."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, dimensions + 1), dtype=np.int64)
        for batch in _steps(batches):
            rows, nearest = assign(batch)
            np.add.at(totals[:, 1:], nearest, rows)
            totals[:, 0] += np.bincount(nearest, minlength=k)
        cluster, dimension = np.nonzero(np.repeat(totals[:, :1] > 0, dimensions + 1, axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster, pa.int32()), pa.array(dimension - 1, pa.int32()), pa.array(totals[cluster, dimension])],
            ["cluster", "dimension", "total"],
        )

    return sums


def cluster_vectors(
    vectors: DataFrame, k: int = 40, rounds: int = 5, scale: int = 256, dimensions: int = 64, seed: str = "2", bits: int = CELL_BITS
) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid)``: one row per clustered vector.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are not read.  A component
    x becomes ``floor(scale * x)``.  Vectors that are null, have another length than
    ``dimensions`` or a null, infinite or undefined component are left out, and so are
    those too large for exact distances in 64 bits (components beyond 189 million
    after scaling, for 64 dimensions).

    The first centroids are the ``k`` vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``.  Each of the ``rounds`` moves every centroid that has
    vectors to the floor of their mean; one without keeps its place.  ``cluster`` is the
    nearest centroid after that (the smaller number among equally near ones),
    ``distance`` the squared distance to it, ``cluster_inertia`` and ``inertia`` its sums over the
    cluster and over all.  Repeated rows are vectors of their own.  With fewer than ``k``
    vectors there are fewer centroids, and an empty table gives an empty result.
    """
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) * scale > largest_component(dimensions)))
    kept = vectors.where(F.coalesce((F.size("embedding") == dimensions) & finite, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(values, lambda x: x.cast("int")).alias("components")
    )
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(place.asc_nulls_last(), "components").limit(k).select("components").collect()
    centres = np.array([row.components for row in first], dtype=np.int64).reshape(-1, dimensions)

    n = kept.count()
    in_sample = F.pmod(F.xxhash64("vec_id", "components"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, SAMPLE_VECTORS / max(n, 1))) + 1
    sample = kept.where(in_sample).select("components").toArrow()["components"].combine_chunks()
    cells = Cells.fit(_matrix(sample, dimensions), bits)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _steps(batches):
            encoded = cells.encode(_matrix(batch.column("components"), dimensions))
            packed = pa.array([row.tobytes() for row in encoded], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, packed], [*batch.schema.names, "cells"])

    table = materialize(kept.mapInArrow(encode, "vec_id long, components array<int>, cells binary"))

    def assigner(centres: np.ndarray) -> Callable:
        tables = cells.tables(centres)

        def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            rows = _matrix(batch.column("components"), dimensions)
            encoded = np.frombuffer(b"".join(batch.column("cells").to_pylist()), dtype=np.uint8).reshape(-1, dimensions)
            return rows, nearest_centres(rows, encoded, centres, tables)[0]

        return assign

    for _ in range(rounds if len(centres) else 0):
        sums = table.mapInArrow(_sums(assigner(centres), len(centres), dimensions), "cluster int, dimension int, total long")
        sums = sums.groupBy("cluster", "dimension").agg(F.sum("total").alias("total")).toArrow()
        totals = np.zeros((len(centres), dimensions + 1), dtype=np.int64)
        totals[sums["cluster"].to_numpy(), sums["dimension"].to_numpy() + 1] = sums["total"].to_numpy()
        filled = totals[:, 0] > 0
        centres = centres.copy()
        centres[filled] = totals[filled, 1:] // totals[filled, :1]

    assign = assigner(centres)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _steps(batches):
            rows, nearest = assign(batch)
            distances = ((rows - centres[nearest]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(nearest, pa.int32()), pa.array(distances)], ["vec_id", "cluster", "distance"]
            )

    settled = materialize(table.mapInArrow(settle, "vec_id long, cluster int, distance long"))
    inertia = {row.cluster: row.inertia for row in settled.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    described = [(i, inertia.get(i, 0), sum(inertia.values()), centre.tolist()) for i, centre in enumerate(centres)]
    clusters = settled.sparkSession.createDataFrame(described, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # One row per centroid.
    return settled.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
