"""Near-duplicate vectors through product quantisation.

An index is fitted on a bounded sample: coarse centroids, each with a list of the
vectors nearest to it, and codebooks for what a centroid leaves of a vector, cut into
subspaces.  Every vector is in the index.

A vector is looked up in its own list and in every other that can hold a vector
within reach: one at distance d from it can be in another list only if the plane
between the two centroids is within d.  In a list, distances to all codes come
from tables, one entry per subspace, and a code is a candidate unless its
own error rules a link out.  So the search misses no link.  Candidates are
settled by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.operators.components import connected_components
from quotelens.session import materialize

SAMPLE_VECTORS = 20_000
SUBSPACES = 8
CODES = 64
# Vectors of one list that a task searches together.
PART_VECTORS = 4096
# Vectors that a task looks up in them.
ASKING_VECTORS = 16_384
# A vector is sent to every list that may hold a neighbour, so lists are few.
MOST_LISTS = 32
QUERY_ROWS = 256


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres * centres).sum(1) - 2 * rows @ centres.T, axis=1)


def centroids(rows: np.ndarray, k: int, rounds: int = 10, seed: int = 3) -> np.ndarray:
    """``k`` centres of ``rows`` at most, each the mean of the rows nearest to it."""
    distinct = np.unique(rows, axis=0)
    random = np.random.default_rng(seed)
    centres = distinct[random.permutation(len(distinct))[:k]].copy()
    for _ in range(rounds):
        nearest = _nearest(rows, centres)
        order = np.argsort(nearest, kind="stable")
        held, starts = np.unique(nearest[order], return_index=True)
        centres[held] = np.add.reduceat(rows[order], starts) / np.diff([*starts, len(rows)])[:, None]
    return centres


@dataclass
class VectorIndex:
    """Coarse ``centres`` and, per subspace, the codebook of what they leave."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, lists: int) -> VectorIndex:
        centres = centroids(rows, lists)
        left = _parts(rows - centres[_nearest(rows, centres)])
        books = [centroids(left[:, i], CODES) for i in range(SUBSPACES)]
        return cls(centres, np.stack([np.resize(book, (CODES, book.shape[1])) for book in books]))

    def encode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(lists, codes, errors)``: where each row goes, its code, and how far the code is from it."""
        lists = _nearest(rows, self.centres)
        left = _parts(rows - self.centres[lists])
        codes = np.stack([_nearest(left[:, i], self.codebooks[i]) for i in range(SUBSPACES)], axis=1)
        coded = np.stack([self.codebooks[i][codes[:, i]] for i in range(SUBSPACES)], axis=1)
        return lists, codes.astype(np.uint8), np.sqrt(((left - coded) ** 2).sum((1, 2)))

    def probes(self, rows: np.ndarray, lists: np.ndarray, reach: float) -> np.ndarray:
        """True for each row and list that can hold a vector within ``reach`` of the row."""
        squares = (self.centres**2).sum(1) - 2 * rows @ self.centres.T
        own = squares[np.arange(len(rows)), lists][:, None]
        apart = np.sqrt(np.maximum(((self.centres[lists][:, None] - self.centres[None]) ** 2).sum(2), 1e-30))
        found = (squares - own) <= 2 * apart * (reach + 1e-9)
        found[np.arange(len(rows)), lists] = True
        return found

    def distances(self, rows: np.ndarray, one_list: int, codes: np.ndarray) -> np.ndarray:
        """Distances between rows and the codes of a list, from a table per subspace."""
        left = _parts(rows - self.centres[one_list])
        squares = np.zeros((len(rows), len(codes)))
        for i in range(SUBSPACES):
            table = ((left[:, i, None] - self.codebooks[i][None]) ** 2).sum(2)
            squares += table[:, codes[:, i]]
        return np.sqrt(squares)


def _parts(rows: np.ndarray) -> np.ndarray:
    """The rows cut into ``SUBSPACES`` equal stretches, the last filled up with zeros."""
    width = -(-rows.shape[1] // SUBSPACES)
    padded = np.zeros((len(rows), width * SUBSPACES))
    padded[:, : rows.shape[1]] = rows
    return padded.reshape(len(rows), SUBSPACES, width)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # Scaled first, so that very large or small components do not overflow.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _connecting(linked: np.ndarray) -> list[tuple[int, int]]:
    """Few of the ``(row, column)`` links that connect the same rows and columns as all of them."""
    rows, columns = linked.any(1), linked.any(0)
    kept = []
    while rows.any():
        first = int(np.argmax(rows))
        rows[first] = False
        frontier = [first]
        while frontier:
            new = [(row, column) for row in frontier for column in np.flatnonzero(linked[row] & columns) if _take(columns, column)]
            kept += new
            frontier = []
            for _, column in new:
                for row in np.flatnonzero(linked[:, column] & rows):
                    rows[row] = False
                    kept.append((row, column))
                    frontier.append(row)
    return kept


def _take(waiting: np.ndarray, i: int) -> bool:
    taken = bool(waiting[i])
    waiting[i] = False
    return taken


def vector_duplicates(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``: one row per row of ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are not
    read.  Two vectors are linked if their labels and lengths are equal and their cosine
    is at least ``cosine``.  ``n_links`` counts the other vectors linked directly;
    ``component_id`` is the smallest ``vec_id`` that links reach, and ``kept`` marks
    the vector that has it.  Vectors without a label or without a direction (null,
    empty, zero, or with a null, infinite or undefined component) are linked with
    nothing.
    """
    # Single precision is moved as it is and compared in double.
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast(kind).alias("embedding")
    )
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(usable, F.lit(False))
    keyed = rows.withColumn("key", F.when(usable, F.xxhash64("label", "embedding")))

    # Equal vectors are searched for once.
    distinct = keyed.where("key IS NOT NULL").groupBy("key").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    distinct = materialize(distinct)
    found = distinct.limit(0).select("key", F.lit(None).cast("long").alias("other"), F.lit(0).cast("long").alias("n"))
    # Vectors of different models differ in length; each length has an index of its own.
    length = F.size("embedding")
    for size, n in distinct.groupBy(length).count().collect():
        found = found.unionByName(materialize(_search(distinct.where(length == size), n, cosine)))

    links = found.where("other IS NOT NULL").select(F.col("key").alias("a"), F.col("other").alias("b"))
    joined = connected_components(links).withColumnRenamed("node", "key")
    named = distinct.select("key", "first_id", "copies").join(joined, "key", "left")
    named = named.withColumn("component", F.coalesce("component", "key"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    counts = found.groupBy("key").agg(F.sum("n").alias("n"))
    named = named.join(smallest, "component").join(counts, "key", "left").select(
        "key", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return keyed.join(named, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _search(distinct: DataFrame, n: int, cosine: float) -> DataFrame:
    """``(key, other, n)``: link counts of vectors, in parts, and rows with ``other`` set that connect them."""
    share = min(1.0, SAMPLE_VECTORS / n)
    sample = distinct.where(F.pmod(F.col("key"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).select("embedding").toArrow()
    index = VectorIndex.fit(_matrix(sample["embedding"]), lists=int(np.clip(np.sqrt(n), 1, MOST_LISTS)))
    shared = distinct.sparkSession.sparkContext.broadcast(index)
    reach = float(np.sqrt(2 - 2 * cosine))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for whole in batches:
            for start in range(0, len(whole), QUERY_ROWS):
                batch = whole.slice(start, QUERY_ROWS)
                unit = _matrix(batch.column("embedding"))
                lists, codes, errors = index.encode(unit)
                probes = index.probes(unit, lists, reach)
                bounds = np.concatenate([[0], np.cumsum(probes.sum(1))])
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c) for c in ("key", "label", "copies", "embedding")),
                        pa.array(lists, pa.int32()),
                        pa.array([code.tobytes() for code in codes]),
                        pa.array(errors),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.nonzero(probes)[1], pa.int32())),
                    ],
                    ["key", "label", "copies", "embedding", "list", "code", "error", "probes"],
                )

    def search(group: pa.Table) -> pa.Table:
        index = shared.value
        stored = group.column("stored").to_numpy(zero_copy_only=False).astype(bool)
        keys, unit = group.column("key").to_numpy(), _matrix(group.column("embedding"))
        members = np.flatnonzero(stored)
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(members):
            own = group.take(pa.array(members))
            codes = np.frombuffer(b"".join(own["code"].to_pylist()), dtype=np.uint8).reshape(-1, SUBSPACES)
            errors, copies = own["error"].to_numpy(), own["copies"].to_numpy()
            asking = np.flatnonzero(~stored)
            for start in range(0, len(asking), QUERY_ROWS):
                rows = asking[start : start + QUERY_ROWS]
                near = index.distances(unit[rows], group["list"][0].as_py(), codes) <= reach + errors + 1e-6
                row, column = np.nonzero(near & (keys[rows][:, None] != keys[members][None]))
                exact = np.einsum("ij,ij->i", unit[rows[row]], unit[members[column]]) >= cosine
                linked = np.zeros(near.shape, dtype=bool)
                linked[row[exact], column[exact]] = True
                counts = linked @ copies
                some = np.flatnonzero(counts)
                out.append((keys[rows[some]], np.zeros(len(some), dtype=np.int64), counts[some]))
                ends = np.array(_connecting(linked), dtype=np.int64).reshape(-1, 2)
                out.append((keys[rows[ends[:, 0]]], keys[members[ends[:, 1]]], np.full(len(ends), -1)))
        key, other, count = (np.concatenate([o[i] for o in out]) if out else np.zeros(0, np.int64) for i in range(3))
        link = count < 0
        return pa.table({"key": key, "other": pa.array(other, mask=~link), "n": np.where(link, 0, count).astype(np.int64)})

    placed = materialize(
        distinct.select("key", "label", "copies", "embedding").mapInArrow(
            place,
            f"key long, label string, copies long, embedding {distinct.schema['embedding'].dataType.simpleString()}, list int, code binary, error double, probes array<int>",
        )
    )
    return _meetings(placed).groupBy("label", "list", "part", "asking_part").applyInArrow(search, "key long, other long, n long")


def _meetings(placed: DataFrame, stored_together: int = PART_VECTORS, asking_together: int = ASKING_VECTORS) -> DataFrame:
    """Stored and asking vectors, copied so that each asking one meets all of a list that it probes.

    Those with equal ``label``, ``list``, ``part`` and ``asking_part`` meet.  However
    common a label is, they are about ``stored_together`` and ``asking_together`` at most.
    """
    asked = placed.drop("list").withColumn("list", F.explode("probes"))
    stored_parts = placed.groupBy("label", "list").agg(F.ceil(F.count("*") / stored_together).cast("int").alias("parts"))
    asking_parts = asked.groupBy("label", "list").agg(F.ceil(F.count("*") / asking_together).cast("int").alias("asking_parts"))
    parts = stored_parts.join(asking_parts, ["label", "list"])
    common = ("label", "list", "part", "asking_part", "key", "copies", "embedding", "code", "error")
    stored = (
        placed.join(parts, ["label", "list"])
        .withColumn("part", F.pmod(F.xxhash64("key"), "parts").cast("int"))
        .withColumn("asking_part", F.explode(F.expr("sequence(0, asking_parts - 1)")))
        .select(*common, F.lit(True).alias("stored"))
    )
    asking = (
        asked.join(parts, ["label", "list"])
        .withColumn("asking_part", F.pmod(F.xxhash64("key"), "asking_parts").cast("int"))
        .withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
        .select(*common, F.lit(False).alias("stored"))
    )
    return stored.unionByName(asking)
