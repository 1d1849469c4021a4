"""Near-duplicate documents by min-max hashing of word shingles.

1. Each text becomes its set of distinct five-word shingles.  Every hash
   permutation gives two signature values, the smallest and the largest
   shingle under it; for two sets each agrees with a chance equal to their
   similarity, so half the permutations are needed.
2. Equal sets are one.  Signatures are cut into bands; sets that share a band
   are candidates, joined into candidate groups through one set of each band
   value, never as all pairs.  A few bands go first: in them most sets of a large group
   find one to stand for them in all other bands.
3. Within a candidate group, links are confirmed on the full shingle sets.
   Large groups are cut into parts that many tasks share.

There are as many bands as it takes for two sets at the wanted similarity to share
one with a chance of 0.99995; more alike ones are surer.  At 0.85 these are 32
bands of 8 values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.llm.word_hashes import Words, mix, run_hashes, worded_slices
from quotelens.operators.components import connected_components, local_components
from quotelens.session import materialize

SHINGLE_WORDS = 5
# The chance that two sets at the wanted similarity share no band.
MISSED = 0.00005
MOST_BANDS = 64
# Bands that are searched first.
FIRST_BANDS = 4
# Sets of one candidate group that a task compares with each other, and those
# that all parts of a larger group have in common.
PART_SETS = 48
SHARED_SETS = 16
# Likewise for the shingles in them, as some texts are very long.
PART_SHINGLES = 2_000_000
# Documents with one and the same set are named by several tasks if they are more
# than this part of all documents.
COMMON_PART = 1000
# Links that a task joins by itself before all tasks search components together.
LOCAL_LINKS = 1_000_000


def band_shape(percent: int) -> tuple[int, int]:
    """How many bands to use for a similarity, and how many permutations in each.

    More permutations make fewer chance candidates; they are reduced where
    that would take too many bands.
    """
    for permutations in (4, 3, 2, 1):
        agree = (min(percent, 99) / 100) ** (2 * permutations)
        bands = math.ceil(math.log(MISSED) / math.log1p(-agree))
        if bands <= MOST_BANDS:
            break
    return bands, permutations


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """``(shingles, bounds)``: the distinct shingle hashes of each text, ascending.

    A text with fewer than ``size`` words has the whole of it as its only
    shingle; one without words has none.
    """
    first, hashes = words.windows(size)
    text = words.texts()[first]
    short = np.flatnonzero((words.counts() > 0) & (words.counts() < size))
    whole = run_hashes(words.hashes, words.bounds[short], words.bounds[short + 1])
    hashes, text = np.concatenate([hashes, whole]), np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(words.bounds)))


def band_keys(shingles: np.ndarray, bounds: np.ndarray, bands: int, permutations: int) -> np.ndarray:
    """One row per non-empty set: a hash of the signature values of each band."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    keys = np.zeros((len(starts), bands), dtype=np.uint64)
    multipliers = mix(np.arange(1, bands * permutations + 1, dtype=np.uint64)) | np.uint64(1)
    for i, multiplier in enumerate(multipliers):
        permuted = shingles * multiplier
        band = i // permutations
        for extreme in (np.minimum, np.maximum):
            keys[:, band] = mix(keys[:, band] * np.uint64(31) + extreme.reduceat(permuted, starts) + np.uint64(band))
    return keys


def _signatures(percent: int):
    n_bands, permutations = band_shape(percent)

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, words in worded_slices(batch.column("text"), fold_case=True):
                shingles, bounds = shingle_sets(words)
                sizes = np.diff(bounds)
                filled = sizes > 0
                sums = np.zeros(end - start, dtype=np.uint64)
                bands = np.zeros((end - start, n_bands), dtype=np.uint64)
                if filled.any():
                    sums[filled] = mix(np.add.reduceat(mix(shingles), bounds[:-1][filled]))
                    bands[filled] = band_keys(shingles, bounds, n_bands, permutations)
                ends = pa.array(np.arange(0, bands.size + 1, n_bands), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[start:end],
                        batch.column("text_key")[start:end],
                        pa.array(sizes, pa.int64()),
                        pa.array(sums.view(np.int64), mask=~filled),
                        pa.ListArray.from_arrays(ends, pa.array(bands.ravel().view(np.int64))),
                    ],
                    ["doc_id", "text_key", "n_shingles", "set_key", "bands"],
                )

    return signatures


def linked_sets(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which are connected by links of at least ``percent`` similarity.

    Sets are visited link by link; each is compared only with those not
    reached yet, so a group of near copies takes a few comparisons per set.
    """
    n = len(bounds) - 1
    sizes = np.diff(bounds)
    distinct, codes = np.unique(shingles, return_inverse=True)
    marked = np.zeros(len(distinct), dtype=bool)
    waiting = np.ones(n, dtype=bool)
    owners_left, codes_left = np.repeat(np.arange(n), sizes), codes
    links, frontier = [], []
    while frontier or waiting.any():
        if frontier:
            one = frontier.pop()
        else:
            one = int(np.argmax(waiting))
            waiting[one] = False
        own = codes[bounds[one] : bounds[one + 1]]
        marked[own] = True
        shared = np.bincount(owners_left[marked[codes_left]], minlength=n)
        marked[own] = False
        found = np.flatnonzero(waiting & (100 * shared >= percent * (sizes + sizes[one] - shared)))
        links += [(one, int(other)) for other in found]
        frontier += found.tolist()
        waiting[found] = False
        left = waiting[owners_left]
        owners_left, codes_left = owners_left[left], codes_left[left]
    return links


def _confirm(percent: int):
    def confirm(group: pa.Table) -> pa.Table:
        keys = group.column("set_key").to_numpy()
        _, firsts = np.unique(keys, return_index=True)
        group, keys = group.take(pa.array(firsts)), keys[firsts]
        parts, sizes = [], []
        for _, _, words in worded_slices(group.column("text").combine_chunks(), fold_case=True):
            shingles, bounds = shingle_sets(words)
            parts.append(shingles)
            sizes.append(np.diff(bounds))
        bounds = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        links = np.array(linked_sets(np.concatenate(parts), bounds, percent), dtype=np.int64).reshape(-1, 2)
        portions = group.column("portion").to_numpy()
        ends = np.sort(portions[links], axis=1)
        ends = np.unique(ends[ends[:, 0] != ends[:, 1]], axis=0)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    return confirm


def candidate_groups(sets: DataFrame) -> DataFrame:
    """``(node, component)`` for each of the ``sets`` (``set_key``, ``bands``) that shares a band with another one."""
    first = _band_links(sets.select("set_key", F.explode(F.slice("bands", 1, FIRST_BANDS)).alias("band")))
    leads = first.groupBy("b").agg(F.min("a").alias("lead")).withColumnRenamed("b", "set_key")
    led = materialize(sets.join(leads, "set_key", "left").select("set_key", F.coalesce("lead", "set_key").alias("lead"), "bands"))
    others = F.slice("bands", F.lit(FIRST_BANDS + 1), F.greatest(F.size("bands") - FIRST_BANDS, F.lit(0)))
    links = _band_links(led.select(F.col("lead").alias("set_key"), F.explode(others).alias("band")))
    # Those that lead others may follow another one themselves.
    following = led.where("lead != set_key").select("set_key", "lead")
    chains = following.join(following.select(F.col("lead").alias("set_key")).distinct(), "set_key", "left_semi")
    joined = linked_components(links.unionByName(chains.select(F.col("lead").alias("a"), F.col("set_key").alias("b"))))
    found = led.select("set_key", "lead").join(joined.withColumnRenamed("node", "lead"), "lead", "left")
    found = found.select(F.col("set_key").alias("node"), F.coalesce("component", "lead").alias("component"))
    # A group is named by one of its sets, so any other member tells that it has several.
    several = found.where("node != component").select("component").distinct()
    return found.join(several, "component", "left_semi").select("node", "component")


def _joined_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows = [], 0

    def joined() -> pa.RecordBatch:
        ends = [np.concatenate([batch.column(i).to_numpy() for batch in held]) for i in (0, 1)]
        node, smallest = local_components(*ends)
        other = node != smallest
        return pa.RecordBatch.from_arrays([pa.array(smallest[other]), pa.array(node[other])], ["a", "b"])

    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= LOCAL_LINKS:
            yield joined()
            held, rows = [], 0
    if rows:
        yield joined()


def linked_components(links: DataFrame) -> DataFrame:
    """``connected_components`` of links ``(a, b)``, after each task has joined up to a million of them.

    That leaves one link at most for each node and task, and fewer rounds.
    """
    links = materialize(links.select("a", "b"))
    tasks = links.count() // LOCAL_LINKS + 1
    return connected_components(links.coalesce(tasks).mapInArrow(_joined_links, "a long, b long"))


def _band_links(banded: DataFrame) -> DataFrame:
    """Links ``(a, b)`` from the smallest key of each band value to the others that have it."""
    shared = banded.groupBy("band").agg(F.min("set_key").alias("a"), F.max("set_key").alias("last")).where("a < last")
    return banded.join(shared, "band").where("set_key > a").select("a", F.col("set_key").alias("b")).distinct()


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """``(doc_id, text_key, n_shingles, component_id, kept)``: one row per row of ``documents``.

    ``documents`` has ``doc_id`` and ``text``; other columns are not read.
    Documents are linked when ``100 * shared >= percent * all`` over their two
    shingle sets.  ``component_id`` is the smallest ``doc_id`` that links reach
    and ``kept`` marks the document that has it.  A null or empty text, or one of
    white space, has no shingles and is linked with nothing.  Repeated rows
    are duplicates of each other; a null ``doc_id`` is taken as larger than any.
    ``text_key`` (a hash of the text) tells rows with the same ``doc_id`` apart.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    signatures = materialize(
        texts.mapInArrow(
            _signatures(percent), "doc_id long, text_key long, n_shingles long, set_key long, bands array<long>"
        )
    )
    sets = signatures.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"),
        F.min(F.struct("doc_id", "text_key")).alias("row"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands"),
        F.count("*").alias("copies"),
    )
    sets = materialize(sets)
    groups = materialize(candidate_groups(sets))
    linked = _linked_groups(texts, sets, groups, percent)
    named = (
        linked.join(sets.select(F.col("set_key").alias("node"), "first_id"), "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("component_id"))
    )
    names = linked.join(named, "component").select(F.col("node").alias("set_key"), "component_id")
    return _named_rows(signatures.drop("bands"), sets.select("set_key", "first_id", "copies"), names)


def _named_rows(rows: DataFrame, sets: DataFrame, names: DataFrame) -> DataFrame:
    """All rows with the ``component_id`` of their set, or the first ``doc_id`` of a set without links.

    Rows of a common set are dealt over several keys, and so are those without a
    set, which get their own ``doc_id``.
    """
    total = sets.agg(F.sum("copies").alias("n")).first()["n"] or 1
    sets = sets.withColumn("keys", F.ceil(F.col("copies") * COMMON_PART / total).cast("int"))
    # Fewer than COMMON_PART sets can have more than one key.
    common = F.broadcast(sets.where("keys > 1").select("set_key", "keys"))
    keys = F.when(F.col("set_key").isNull(), COMMON_PART).otherwise(F.coalesce("keys", F.lit(1)))
    dealt = rows.join(common, "set_key", "left").withColumn("key", F.pmod(F.xxhash64("doc_id"), keys).cast("int"))
    names = sets.join(names, "set_key", "left").select(
        "set_key",
        F.coalesce("component_id", "first_id").alias("component_id"),
        F.explode(F.expr("sequence(0, keys - 1)")).alias("key"),
    )
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        dealt.join(names, ["set_key", "key"], "left")
        .select("doc_id", "text_key", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _linked_groups(texts: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """``(node, component)`` of the sets in candidate groups, by links confirmed on full sets.

    A group larger than one part is cut into parts that have some sets in
    common; for near copies these connect the parts.  Sets that are still apart
    from the largest connected portion of such a group are then compared with
    all others of the group, part by part; only links between portions count.
    """
    members = materialize(
        groups.withColumnRenamed("node", "set_key").join(sets.select("set_key", "row", "n_shingles"), "set_key")
    )
    sizes = members.groupBy("component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    parts = F.ceil(F.greatest(F.col("n") / PART_SETS, F.col("shingles") / PART_SHINGLES)).cast("int")
    placed = members.join(sizes.withColumn("parts", parts), "component").select(
        "component",
        "set_key",
        "parts",
        F.pmod(F.xxhash64("set_key"), "parts").cast("int").alias("own"),
        (F.pmod(F.xxhash64("set_key", F.lit("shared")), "n") < SHARED_SETS).alias("common"),
        F.col("row.doc_id").alias("row_id"),
        F.col("row.text_key").alias("row_key"),
    )
    same_row = texts.doc_id.eqNullSafe(placed.row_id) & (texts.text_key == placed.row_key)
    rows = materialize(
        texts.join(placed, same_row).select("component", "set_key", "parts", "own", "common", "text")
    )

    every_part = F.sequence(F.lit(0), F.col("parts") - 1)
    first = rows.withColumn("part", F.explode(F.when(F.col("common"), every_part).otherwise(F.array("own"))))
    found = linked_components(_compare(first, percent, "component", "part"))

    large = rows.where("parts > 1").select("component", "set_key").distinct()
    reached = found.select(F.col("node").alias("set_key"), F.col("component").alias("portion"))
    portions = large.join(reached, "set_key", "left").select(
        "component", "set_key", F.coalesce("portion", "set_key").alias("portion")
    )
    counted = portions.groupBy("component", "portion").agg(F.count("*").alias("n"))
    largest = counted.groupBy("component").agg(F.max(F.struct("n", "portion")).alias("most"))
    apart = portions.join(largest, "component").where(F.col("portion") != F.col("most.portion"))
    apart = materialize(apart.select("component", "set_key"))
    if apart.isEmpty():
        return found

    slots = apart.groupBy("component").agg(F.ceil(F.count("*") / PART_SETS).cast("int").alias("slots"))
    rows = rows.join(portions.select("set_key", "portion"), "set_key")
    others = rows.join(slots, "component").select(
        "component", "set_key", "portion", "text", F.col("own").alias("part"), F.explode(F.expr("sequence(0, slots - 1)")).alias("slot")
    )
    ours = (
        rows.join(apart, ["component", "set_key"])
        .join(slots, "component")
        .select(
            "component",
            "set_key",
            "portion",
            "text",
            F.explode(every_part).alias("part"),
            F.pmod(F.xxhash64("set_key"), "slots").cast("int").alias("slot"),
        )
    )
    joined = linked_components(_compare(others.unionByName(ours), percent, "component", "part", "slot"))
    joined = joined.select(F.col("node").alias("portion"), F.col("component").alias("joined"))
    every = members.select("set_key").join(reached, "set_key", "left").withColumn("portion", F.coalesce("portion", "set_key"))
    return every.join(joined, "portion", "left").select(
        F.col("set_key").alias("node"), F.coalesce("joined", "portion").alias("component")
    )


def _compare(rows: DataFrame, percent: int, *together: str) -> DataFrame:
    """Links ``(a, b)`` among the sets that agree in the ``together`` columns, or among their portions if they have some."""
    portion = "portion" if "portion" in rows.columns else "set_key"
    rows = rows.select(F.xxhash64(*together).alias("task"), "set_key", F.col(portion).alias("portion"), "text")
    return rows.groupBy("task").applyInArrow(_confirm(percent), "a long, b long")
