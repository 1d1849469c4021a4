"""Nearest neighbours by inner product through neighbour graphs.

Vectors are dealt out over blocks at random, and every block gets a graph of its own by
NN-descent.  Each vector starts with its nearest ones in random parts of the block.
Then, round by round, vectors that share a neighbour are introduced to each other: each
vector is a meeting place for those it lists and those that list it, and each guest takes
home the best it meets.  A pair that met before does not meet again.  The rounds end when
lists hardly change.

A query searches the graph of every block greedily: it starts at the best of a bounded
sample, looks at the neighbours of the best vectors found so far, and stops when none of
these is left to look at.  The best of all blocks are its answer.

Inner products become distances by one more component that gives all vectors the same
length.  Every vector travels once, to its block, and every query once per block; a graph
never leaves the task that builds it.  The number of blocks stays the same until they are full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Neighbours in each list, and guests of a meeting place that list it themselves.
NEIGHBOURS = 48
GUESTS = 48
# What a guest takes home from one meeting at most.
TAKEN = 8
# Blocks of a table, and vectors in a block before there are more of them.
BLOCKS = 12
BLOCK_VECTORS = 200_000
# Vectors among which the first neighbours are found.
START_VECTORS = 4096
# The graph is done when a round renews less than this share of the lists.
SETTLED = 0.05
ENTRY_VECTORS = 2048
# Vectors a query keeps in mind, and those it follows in each round.
MEMORY = 192
FOLLOWED = 16
# Queries that search a graph side by side.
QUERY_BLOCK = 128

FOUND = "query_id long, ids array<long>, scores array<double>"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _points(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to at most length one, with a last component that makes all lengths one."""
    largest = np.abs(vectors).max()
    scaled = vectors / largest
    scaled = (scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled, dtype=np.float64).max())).astype(np.float32)
    rest = np.sqrt(np.maximum(1 - (scaled * scaled).sum(1), 0))
    return np.concatenate([scaled, rest[:, None]], axis=1)


def _rank(owners: np.ndarray) -> np.ndarray:
    """The place of each entry among those of its owner; ``owners`` are in order."""
    return np.arange(len(owners)) - np.searchsorted(owners, owners)


class _Lists:
    """The neighbours of each point, best first; ``-1`` fills lists that are not full."""

    def __init__(self, n: int) -> None:
        shape = (n, min(NEIGHBOURS, n - 1))
        self.others = np.full(shape, -1, dtype=np.int32)
        self.scores = np.full(shape, -np.inf, dtype=np.float32)
        self.fresh = np.zeros(shape, dtype=bool)

    def renew(self, nodes: np.ndarray, others: np.ndarray, scores: np.ndarray) -> None:
        """Put the ``others`` that ``nodes`` met into their lists, where they are good enough."""
        met, (n, k) = np.unique(nodes), self.others.shape
        rows = np.concatenate([np.repeat(met, k), nodes]).astype(np.int64)
        others = np.concatenate([self.others[met].ravel(), others])
        scores = np.concatenate([self.scores[met].ravel(), scores])
        fresh = np.concatenate([self.fresh[met].ravel(), np.ones(len(nodes), dtype=bool)])
        # Of equal pairs the one already listed stays.
        _, kept = np.unique(rows * (n + 1) + others, return_index=True)
        kept = kept[others[kept] >= 0]
        kept = kept[np.lexsort((-scores[kept], rows[kept]))]
        rank = _rank(rows[kept])
        kept, rank = kept[rank < k], rank[rank < k]
        self.others[met], self.scores[met], self.fresh[met] = -1, -np.inf, False
        at = rows[kept], rank
        self.others[at], self.scores[at], self.fresh[at] = others[kept], scores[kept], fresh[kept]


def _nearest_within(points: np.ndarray, part: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(nodes, others, scores)``: the ``k`` nearest neighbours of each point within a part of them."""
    k = min(k, len(part) - 1)
    found, scores = np.zeros((len(part), k), dtype=np.int64), np.zeros((len(part), k), dtype=np.float32)
    for i in range(0, len(part) if k else 0, 512):
        alike = points[part[i : i + 512]] @ points[part].T
        alike[np.arange(len(alike)), np.arange(i, i + len(alike))] = -np.inf
        found[i : i + 512] = np.argpartition(-alike, k - 1, axis=1)[:, :k]
        scores[i : i + 512] = np.take_along_axis(alike, found[i : i + 512], axis=1)
    return np.repeat(part, k), part[found].ravel(), scores.ravel()


def _callers(others: np.ndarray, fresh: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """For each point those that list it, and whether they are new; of very many a random choice, new ones first."""
    n, k = others.shape
    order = np.lexsort((random.random(n * k, dtype=np.float32), ~fresh.ravel(), others.ravel()))
    order = order[np.count_nonzero(others < 0) :]
    hosts = others.ravel()[order]
    rank = _rank(hosts)
    order, hosts, rank = order[rank < GUESTS], hosts[rank < GUESTS], rank[rank < GUESTS]
    callers, new = np.full((n, GUESTS), -1, dtype=np.int32), np.zeros((n, GUESTS), dtype=bool)
    callers[hosts, rank], new[hosts, rank] = order // k, fresh.ravel()[order]
    return callers, new


def _seats(guests: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The guests of some places, each once and new ones first, and how many are new; ``-1`` is an empty seat."""
    old, empty = 1 << 32, 1 << 33
    once = np.sort(np.where(guests < 0, empty, 2 * guests.astype(np.int64) + ~fresh), axis=1)
    again = np.zeros(once.shape, dtype=bool)
    again[:, 1:] = once[:, 1:] // 2 == once[:, :-1] // 2
    seats = np.sort(np.where(again | (once == empty), empty, once // 2 + old * (once % 2)), axis=1)
    return np.where(seats == empty, -1, seats % old), np.count_nonzero(seats < old, axis=1)


def _introduced(seats: np.ndarray, new: np.ndarray, points: np.ndarray, worst: np.ndarray):
    """What guests take home from some places, at each of which the first ``new`` seats are new."""
    guests, most = points[seats], int(new.max())
    alike = guests[:, :most] @ guests.transpose(0, 2, 1)
    alike[np.arange(most) >= new[:, None]] = -np.inf
    alike[np.broadcast_to((seats < 0)[:, None], alike.shape)] = -np.inf
    alike[:, np.arange(most), np.arange(most)] = -np.inf
    return [_taken(alike, seats[:, :most], seats, worst), _taken(alike.transpose(0, 2, 1), seats, seats[:, :most], worst)]


def _taken(alike: np.ndarray, guests: np.ndarray, others: np.ndarray, worst: np.ndarray):
    """Of each guest (second axis), the best others (third axis) that are better than its worst neighbour."""
    at, one, two = np.nonzero(alike > worst[guests][:, :, None])
    score = alike[at, one, two]
    guest = at * guests.shape[1] + one
    order = np.lexsort((-score, guest))
    kept = order[_rank(guest[order]) < TAKEN]
    return guests[at[kept], one[kept]], others[at[kept], two[kept]], score[kept]


def neighbour_graph(points: np.ndarray) -> np.ndarray:
    """Lists of near neighbours of each point, best first; ``-1`` fills lists that are not full."""
    n, random = len(points), np.random.default_rng(len(points))
    lists, parts = _Lists(n), max(1, round(n / START_VECTORS))
    # Two ways to deal out the parts tie them all together.
    for _ in range(min(parts, 2)):
        for part in np.array_split(random.permutation(n), parts):
            lists.renew(*_nearest_within(points, part, NEIGHBOURS))
    lists.fresh[:] = lists.others >= 0
    while parts > 1:
        callers, calling = _callers(lists.others, lists.fresh, random)
        guests, fresh = np.concatenate([lists.others, callers], axis=1), np.concatenate([lists.fresh, calling], axis=1)
        lists.fresh[:] = False
        met: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for first in range(0, n, 16_384):
            seats, new = _seats(guests[first : first + 16_384], fresh[first : first + 16_384])
            busiest = np.argsort(-new, kind="stable")[: np.count_nonzero(new)]
            while len(busiest):
                step = max(1, 1_000_000 // (new[busiest[0]] * seats.shape[1]))
                met += _introduced(seats[busiest[:step]], new[busiest[:step]], points, lists.scores[:, -1])
                busiest = busiest[step:]
                if sum(len(part[0]) for part in met) > 2_000_000:
                    lists.renew(*map(np.concatenate, zip(*met, strict=True)))
                    met = []
        if met:
            lists.renew(*map(np.concatenate, zip(*met, strict=True)))
        if lists.fresh.mean() < SETTLED:
            break
    return lists.others


def search_graph(queries: np.ndarray, graph: np.ndarray, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The best points that a greedy search finds for each query, best first; ``-1`` fills short rows.

    A search starts at the best of ``entries``, which are some of the points.
    """
    n, rows = len(points), np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), n + 1), dtype=bool)
    # The last place stands for no point.
    seen[:, n] = True
    kept = np.full((len(queries), MEMORY), -1)
    scores = np.full(kept.shape, -np.inf, dtype=np.float32)
    followed = np.ones(kept.shape, dtype=bool)
    alike = queries @ points[entries].T
    best = min(FOLLOWED, len(entries))
    asked = entries[np.argpartition(-alike, best - 1, axis=1)[:, :best]]
    while True:
        wanted = (rows * (n + 1) + np.where(asked < 0, n, asked)).ravel()
        wanted = np.unique(wanted[~seen.ravel()[wanted]])
        seen.ravel()[wanted] = True
        query, node = np.divmod(wanted, n + 1)
        if len(wanted):
            rank = _rank(query)
            found = np.full((len(queries), int(rank.max()) + 1), -1)
            alike = np.full(found.shape, -np.inf, dtype=np.float32)
            found[query, rank], alike[query, rank] = node, np.einsum("ij,ij->i", points[node], queries[query])
            kept, scores = np.concatenate([kept, found], axis=1), np.concatenate([scores, alike], axis=1)
            followed = np.concatenate([followed, found < 0], axis=1)
            order = np.argsort(-scores, axis=1, kind="stable")[:, :MEMORY]
            kept, scores, followed = (np.take_along_axis(part, order, axis=1) for part in (kept, scores, followed))
        # Those beyond the first half of what a query keeps in mind are only held in reserve.
        following = ~followed[:, : MEMORY // 2]
        following &= np.cumsum(following, axis=1) <= FOLLOWED
        if not following.any():
            return kept
        followed[:, : MEMORY // 2] |= following
        open_places = np.argsort(~following, axis=1, kind="stable")[:, :FOLLOWED]
        nodes = np.where(np.take_along_axis(following, open_places, axis=1), np.take_along_axis(kept, open_places, axis=1), -1)
        asked = np.where(nodes[:, :, None] < 0, -1, graph[nodes]).reshape(len(queries), -1)


def _answers(k: int):
    """``(query_id, ids, scores)``: the ``k`` nearest vectors of a block that each query finds."""

    def answers(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(vectors) and len(queries):
            # Equal vectors are one point, also where their zeros differ in sign.
            known, ids = np.ascontiguousarray(_matrix(vectors["vector"]) + 0.0), vectors["vec_id"].to_numpy()
            _, first, node = np.unique(known.view(f"V{known[0].nbytes}").ravel(), return_index=True, return_inverse=True)
            known = known[first]
            # A query needs no more than its first k + 1 copies.
            copies = np.lexsort((ids, node))
            copies = copies[_rank(node[copies]) <= k]
            starts = np.searchsorted(node[copies], np.arange(len(known) + 1))
            points = _points(known)
            graph = neighbour_graph(points)
            entries = np.random.default_rng(0).permutation(len(points))[:ENTRY_VECTORS]
            asking, asked = queries["vec_id"].to_numpy(), _matrix(queries["vector"])
            for i in range(0, len(asked), QUERY_BLOCK):
                some = asked[i : i + QUERY_BLOCK].astype(np.float64)
                directions = np.pad(some / np.abs(some).max(1, keepdims=True), ((0, 0), (0, 1))).astype(np.float32)
                near = search_graph(directions, graph, points, entries)
                query, place = np.nonzero(near >= 0)
                near = near[query, place]
                scores = (known[near] * some[query]).sum(1)
                number = starts[near + 1] - starts[near]
                copy = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
                others = ids[copies[np.repeat(starts[near], number) + copy]]
                query, scores = np.repeat(query, number), np.repeat(scores, number)
                order = np.lexsort((others, -scores, query))
                order = order[others[order] != asking[i + query[order]]]
                order = order[_rank(query[order]) < k]
                found.append((i + query[order], others[order], scores[order]))
        query, others, scores = map(np.concatenate, zip(*found, strict=True))
        starts = np.flatnonzero(np.r_[True, query[1:] != query[:-1]]) if len(query) else np.zeros(0, np.int64)
        bounds = pa.array(np.r_[starts, len(query)], pa.int32())
        lists = [pa.ListArray.from_arrays(bounds, pa.array(part)) for part in (others, scores)]
        return pa.table([queries["vec_id"].take(pa.array(query[starts])), *lists], names=["query_id", "ids", "scores"])

    return answers


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found for each query, nearest first.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``; other columns are not read, and
    ids are unique within each.  ``score`` is the inner product of the two vectors in double precision; of equally
    near vectors the one with the smaller id comes first.  A vector with the query's
    own id is no candidate.  Vectors that are null, empty or zero or have a null,
    infinite or undefined component take no part, and only vectors of equal length
    are compared.  A query with fewer than ``k`` candidates returns them all; an empty table
    gives an empty result.
    """

    def usable(rows: DataFrame) -> DataFrame:
        finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        fit = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
        return rows.where(fit & F.col("vec_id").isNotNull()).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.size("embedding").alias("size"), F.col("embedding").alias("vector")
        )

    blocks = max(BLOCKS, -(-vectors.count() // BLOCK_VECTORS))
    # More partitions than blocks, so that few tasks get two of them.
    known = usable(vectors).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    known = known.repartition(8 * blocks, "block", "size").groupBy("block", "size")
    asking = usable(queries).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asking = asking.repartition(8 * blocks, "block", "size").groupBy("block", "size")
    found = known.cogroup(asking).applyInArrow(_answers(k), FOUND)

    pairs = found.repartition("query_id").select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("pair")).select(
        "query_id", F.col("pair.ids").alias("vec_id"), F.col("pair.scores").alias("score")
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
