"""Removal of word passages that occur more than once in a corpus.

Hashing every 35-word window and shuffling them all would move many times the
corpus.  Instead, windows of 15 words are hashed at cover positions only: those
whose place in the text, modulo 21, is in a difference cover.  Any two places
have cover positions at one same distance of at most 20 words after them, so two
equal 35-word windows hold an equal pair of these anchors at the same place.

1. Anchors are counted; those that occur more than once go into a Bloom filter of
   fixed size.
2. Each window around such an anchor is extended to its 35 words, hashed and
   counted exactly.  A false hit of the filter costs one more count, never a
   wrong removal.
3. Windows that turn out to occur once are sent back to their texts; all words
   of the other windows go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.llm.language_model import tally
from quotelens.llm.word_hashes import Words, mix, run_hashes, worded_slices

WINDOW_WORDS = 35
PERIOD = 21
COVER = (0, 1, 4, 14, 16)
ANCHOR_WORDS = WINDOW_WORDS - PERIOD + 1
# 32 MiB.  A fuller table lets more windows through to the exact count.
TABLE_BITS = 28
TABLE_PARTS = 256
TABLE_PROBES = 3

_IS_COVER = np.isin(np.arange(PERIOD), COVER)


def anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the windows at cover positions."""
    first, hashes = words.windows(ANCHOR_WORDS)
    at_cover = _IS_COVER[(first - words.bounds[words.texts()[first]]) % PERIOD]
    return first[at_cover], hashes[at_cover]


def _places(hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes and bits of the table that stand for each hash, all in the stretch of its first eight bits."""
    width = TABLE_BITS - 8
    stretch, mixed = hashes >> np.uint64(56) << np.uint64(width), mix(hashes)
    for i in range(TABLE_PROBES):
        place = stretch | (mixed >> np.uint64(i * width)) & np.uint64((1 << width) - 1)
        yield place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8)


def repeated_anchor_table(texts: DataFrame) -> np.ndarray:
    """A Bloom filter of the anchors that occur more than once.

    Each task builds its own stretch of the table, so no more than the table
    itself reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worded = (words for batch in batches for _, _, words in worded_slices(batch.column(0), fold_case=False))
        return tally(anchors(words)[1] for words in worded)

    size = 1 << (TABLE_BITS - 3)

    def stretch(key: tuple, group: pa.Table) -> pa.Table:
        bits = np.zeros(size // TABLE_PARTS, dtype=np.uint8)
        for place, bit in _places(group.column("key").to_numpy().view(np.uint64)):
            np.bitwise_or.at(bits, place % np.uint64(len(bits)), bit)
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "bits": [bits.tobytes()]})

    counts = texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    part = F.shiftrightunsigned("key", 56).cast("int")
    repeated = counts.where("n > 1").select(part.alias("part"), "key")
    built = repeated.groupBy("part").applyInArrow(stretch, "part int, bits binary")
    table = np.zeros((TABLE_PARTS, size // TABLE_PARTS), dtype=np.uint8)
    for row in built.collect():
        table[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return table.ravel()


def candidate_windows(words: Words, table: np.ndarray) -> np.ndarray:
    """First words of the 35-word windows that hold an anchor found in ``table``."""
    first, hashes = anchors(words)
    found = np.ones(len(first), dtype=bool)
    for place, bit in _places(hashes):
        found &= (table[place] & bit) != 0
    first = first[found]
    begin = words.bounds[words.texts()[first]]
    steps = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(steps, np.maximum(first - PERIOD + 1, begin), 1)
    np.add.at(steps, first + 1, -1)
    last = np.repeat(words.bounds[1:], words.counts()) - WINDOW_WORDS
    return np.flatnonzero((np.cumsum(steps[:-1]) > 0) & (np.arange(len(words.hashes)) <= last))


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)``: whole texts less every word in a repeated window.

    A window is 35 consecutive words of one document; it is repeated if the same
    words also start anywhere else, in the same document or another.  All
    windows are judged on the input.  The words left are joined by one space.
    One row per row of ``documents``, of which only ``doc_id`` and ``text`` are
    read; a null text has no words.  Rows that repeat a text repeat its windows.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    shared = texts.sparkSession.sparkContext.broadcast(repeated_anchor_table(texts))
    # Twenty bits of the text tell documents apart that share a doc_id.
    keyed = texts.withColumn("text_key", F.shiftleft(F.xxhash64("text"), 44))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, words in worded_slices(batch.column("text"), fold_case=False):
                first = candidate_windows(words, shared.value)
                if not len(first):
                    continue
                text = words.texts()[first]
                hashes = run_hashes(words.hashes, first, first + WINDOW_WORDS)
                place = (first - words.bounds[text]) | batch.column("text_key")[start:end].to_numpy()[text]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[start:end].take(pa.array(text)), pa.array(place), pa.array(hashes.view(np.int64))],
                    ["doc_id", "place", "window"],
                )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, words in worded_slices(batch.column("text"), fold_case=False):
                single = batch.column("single")[start:end]
                yield _kept(batch.column("doc_id")[start:end], single, words, candidate_windows(words, shared.value))

    def keep_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, words in worded_slices(batch.column("text"), fold_case=False):
                whole = np.ones(end - start, dtype=bool)
                whole[words.texts()[candidate_windows(words, shared.value)]] = False
                single = pa.nulls(end - start, pa.list_(pa.int64()))
                kept = _kept(batch.column("doc_id")[start:end], single, words, np.zeros(0, dtype=np.int64))
                yield kept.filter(pa.array(whole))

    @F.arrow_udf("boolean")
    def touched(column: pa.Array) -> pa.Array:
        found = np.zeros(len(column), dtype=bool)
        for start, _, words in worded_slices(column, fold_case=False):
            found[start + words.texts()[candidate_windows(words, shared.value)]] = True
        return pa.array(found)

    single = (
        keyed.mapInArrow(windows, "doc_id long, place long, window long")
        .groupBy("window")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min("place").alias("place"))
        .where("n = 1")
        .select(
            "doc_id",
            F.shiftleft(F.shiftright("place", 44), 44).alias("text_key"),
            F.col("place").bitwiseAND((1 << 44) - 1).alias("first"),
        )
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list("first").alias("single"))
        .withColumnsRenamed({"doc_id": "single_id", "text_key": "single_key"})
    )
    same = F.col("doc_id").eqNullSafe(F.col("single_id")) & (F.col("text_key") == F.col("single_key"))
    some = keyed.where(touched("text")).join(single, same, "left").select("doc_id", "text", "single")
    fields = "doc_id long, n_words long, n_removed long, text string"
    return some.mapInArrow(keep, fields).unionByName(texts.mapInArrow(keep_whole, fields))


def _kept(ids: pa.Array, single: pa.Array, words: Words, candidates: np.ndarray) -> pa.RecordBatch:
    """The texts without the words of candidate windows, save those windows that are ``single``."""
    repeated = np.zeros(len(words.hashes) + WINDOW_WORDS + 1, dtype=np.int64)
    repeated[candidates] = 1
    lengths = single.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    repeated[single.flatten().to_numpy(zero_copy_only=False) + np.repeat(words.bounds[:-1], lengths)] = 0
    starts = np.flatnonzero(repeated)
    steps = np.zeros(len(repeated), dtype=np.int64)
    steps[starts] += 1
    steps[starts + WINDOW_WORDS] -= 1
    kept = np.cumsum(steps)[: len(words.hashes)] == 0

    raw = words.data.tobytes()
    left = np.concatenate([[0], np.cumsum(kept)])[words.bounds]
    starts, ends = words.starts[kept].tolist(), words.ends[kept].tolist()
    texts = [
        b" ".join([raw[a:b] for a, b in zip(starts[i:j], ends[i:j], strict=True)])
        for i, j in zip(left[:-1].tolist(), left[1:].tolist(), strict=True)
    ]
    removed = words.counts() - np.diff(left)
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(words.counts()), pa.array(removed), pa.array(texts, pa.binary()).cast(pa.string())],
        ["doc_id", "n_words", "n_removed", "text"],
    )
