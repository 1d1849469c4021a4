"""Phrases whose words occur together more often than each part would suggest.

Phrases are counted in subtrees of a suffix tree that is cut off below the longest
phrase.  Every run of words within a piece of text is a path from the root.  No task
could hold the whole tree, so it is partitioned by the first words of its paths: they
are grouped until a group fits into memory, and each group's subtree is built on its
own.  Where two first words alone are too common for one group, the third one divides
them further.  How often a phrase occurs is the total of the leaves below it.

A task sends each of its different paths once, with a count, so repeated passages
cost little however often they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelens.llm.word_hashes import mix, run_hashes, slices, text_buffer
from quotelens.session import materialize

# Paths of a subtree that a task builds in memory, and those it collects before it sends them.
SUBTREE_PATHS = 2_000_000
SENT_PATHS = 1_000_000
# Likewise for words and their spelling.
SENT_WORDS = 200_000
# Groups of first words at least, so that there is work for many tasks.
LEAST_GROUPS = 512

_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTES[65:91] = _BYTES[97:123]
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[10, 11, 12, 13, *b".,;:!?"]] = True
_SEPARATORS = _BREAKS.copy()
_SEPARATORS[[9, 32]] = True


def _words(texts: pa.Array, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
    """``(keys, pieces, starts, ends, data)`` of the words of some texts.

    A key stands for a word and the language of its text; words of one piece have equal ``pieces``.
    """
    data, offsets = text_buffer(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SEPARATORS[data]
    at_text = np.zeros(len(data) + 1, dtype=bool)
    at_text[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | at_text))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | at_text))
    text = np.searchsorted(offsets, starts, side="right") - 1
    keys = mix(run_hashes(_BYTES[data], starts, ends) + mix(langs[text])) | np.uint64(1)
    return keys, np.cumsum(_BREAKS[data])[starts] + text, starts, ends, data.tobytes()


def _worded(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        langs = batch.column("lang_key").to_numpy().view(np.uint64)
        for start, end in slices(batch.column("text")):
            yield start, langs[start:end], batch, _words(batch.column("text")[start:end], langs[start:end])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(key, lang, word, n)`` with each word of a task a few times at most."""
    counts: dict[int, list] = {}

    def batch() -> pa.RecordBatch:
        lang, word, n = zip(*counts.values(), strict=True)
        keys = pa.array(np.fromiter(counts, dtype=np.uint64, count=len(counts)).view(np.int64))
        return pa.RecordBatch.from_arrays([keys, pa.array(lang), pa.array(word, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())], ["key", "lang", "word", "n"])

    for first_row, _, rows, (keys, _, starts, ends, data) in _worded(batches):
        distinct, first, n = np.unique(keys, return_index=True, return_counts=True)
        offsets = text_buffer(rows.column("text")[first_row:])[1]
        langs = rows.column("lang")[first_row:].take(pa.array(np.searchsorted(offsets, starts[first], side="right") - 1)).to_pylist()
        for key, lang, a, b, times in zip(distinct.tolist(), langs, starts[first].tolist(), ends[first].tolist(), n.tolist(), strict=True):
            if key in counts:
                counts[key][2] += times
            else:
                counts[key] = [lang, data[a:b].lower(), times]
        if len(counts) > SENT_WORDS:
            yield batch()
            counts.clear()
    if counts:
        yield batch()


def _runs(columns: list[np.ndarray]) -> np.ndarray:
    """Where a new combination of values begins in sorted columns."""
    new = np.zeros(len(columns[0]), dtype=bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _merged(paths: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Paths in order, each once, and their counts added up."""
    order = np.lexsort(paths[::-1])
    paths = [column[order] for column in paths]
    starts = _runs(paths)
    return [column[starts] for column in paths], np.add.reduceat(counts[order], starts) if len(starts) else counts


class _Groups:
    """Which group a path belongs to, and which pairs of first words are spread over several."""

    def __init__(self, common: np.ndarray, counts: np.ndarray, paths: int) -> None:
        order = np.argsort(common)
        self.common, self.counts = common[order], counts[order]
        self.number = max(LEAST_GROUPS, -(-paths // SUBTREE_PATHS))

    def parts(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """How many groups share the paths that begin with two words; the rarer one bounds how many paths these are."""
        least = np.full(len(one), np.iinfo(np.int64).max)
        for words in (one, two):
            place = np.searchsorted(self.common, words)
            found = np.append(self.common, 0)[place] == words
            least = np.minimum(least, np.where(found, np.append(self.counts, 0)[place], 1))
        return -(-least // SUBTREE_PATHS)

    def of(self, paths: list[np.ndarray]) -> np.ndarray:
        pair = mix(paths[0] * np.uint64(31) + paths[1])
        part = mix(paths[2]) % self.parts(paths[0], paths[1]).astype(np.uint64) if len(paths) > 2 else np.uint64(0)
        return ((pair + part) % np.uint64(self.number)).astype(np.int64)


def _send(groups: _Groups, depth: int):
    """The different paths of a task: one row per group with their words and counts."""

    def rows(held: list[list[np.ndarray]]) -> pa.RecordBatch:
        paths = [np.concatenate(column) for column in zip(*held, strict=True)]
        paths, counts = _merged(paths, np.ones(len(paths[0]), dtype=np.int64))
        group = groups.of(paths)
        order = np.argsort(group, kind="stable")
        starts = _runs([group[order]])
        bounds = [*starts.tolist(), len(order)]
        packed = [
            pa.array([column[order[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
            for column in [*paths, counts.astype(np.int32)]
        ]
        return pa.RecordBatch.from_arrays([pa.array(group[order[starts]]), *packed], ["group", *(f"word{i}" for i in range(depth)), "counts"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for _, _, _, (keys, pieces, *_) in _worded(batches):
            paths = [keys]
            for i in range(1, depth):
                word = np.zeros(len(keys), dtype=np.uint64)
                word[:-i] = np.where(pieces[i:] == pieces[:-i], keys[i:], 0)
                paths.append(word)
            # Single words are counted already.
            longer = paths[1] != 0
            held.append([column[longer] for column in paths])
            n += int(longer.sum())
            if n > SENT_PATHS:
                yield rows(held)
                held, n = [], 0
        if n:
            yield rows(held)

    return send


def _subtree(groups: _Groups, depth: int, least: int):
    """Phrases of one group of first words with their totals, ``least`` or more unless other groups add to them."""

    def subtree(table: pa.Table) -> pa.Table:
        paths = [np.frombuffer(b"".join(table[f"word{i}"].to_pylist()), dtype=np.uint64) for i in range(depth)]
        paths, counts = _merged(paths, np.frombuffer(b"".join(table["counts"].to_pylist()), dtype=np.int32).astype(np.int64))
        found = []
        for length in range(2, depth + 1):
            starts = _runs(paths[:length])
            totals = np.add.reduceat(counts, starts)
            words = np.stack([column[starts] for column in paths[:length]], axis=1)
            kept = (words[:, -1] != 0) & ((totals >= least) | ((length == 2) & (groups.parts(words[:, 0], words[:, 1]) > 1)))
            bounds = pa.array(np.arange(0, length * int(kept.sum()) + 1, length), pa.int32())
            found.append(pa.table({"words": pa.ListArray.from_arrays(bounds, pa.array(words[kept].ravel().view(np.int64))), "n": totals[kept]}))
        return pa.concat_tables(found)

    return subtree


def count_phrases(documents: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """``(words, phrases)``: every word as ``(key, lang, word, n)``, every phrase of 2 to ``longest`` words that
    occurs ``least`` times or more as ``(words, n)`` with its words' keys.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = documents.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(_count_words, "key long, lang string, word string, n long")
    words = materialize(counted.groupBy("key").agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("n").alias("n")))
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # At most one word for every SUBTREE_PATHS words of text.
    common = words.where(F.col("n") > SUBTREE_PATHS).select("key", "n").toArrow()
    groups = _Groups(common["key"].to_numpy().view(np.uint64), common["n"].to_numpy(), total)
    columns = ", ".join(f"word{i} binary" for i in range(longest))
    paths = texts.mapInArrow(_send(groups, longest), f"group long, {columns}, counts binary")
    phrases = paths.groupBy("group").applyInArrow(_subtree(groups, longest, least), "words array<long>, n long")
    return words, materialize(phrases.groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(14,0)")


def collocations(documents: DataFrame, least: int = 10, longest: int = 3, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the strongest phrases of each language.

    ``documents`` has ``text`` and ``lang``; other columns are not read.  Texts have A-Z lower-cased, are
    cut into pieces at ``. , ; : ! ?`` and line ends, and those into words at spaces and tabs.
    A phrase of 2 to ``longest`` words that occurs ``a >= least`` times is cut in two where
    ``1000000 * a * a / (l * r)`` is lowest (the first such place), ``l`` and ``r`` being how often its parts
    occur; that is its score, rounded down.  Phrases that lie in a longer one which occurs at least
    ``inside_percent`` % as often are dropped.  ``n`` counts the language's words.

    A null text has no words, a null language is ``und``, and repeated rows count
    again.  Ties in score go to the more frequent phrase, then to the first one in byte
    order.  Counts up to 10^14 are exact.  An empty table gives an empty result.
    """
    words, phrases = count_phrases(documents, least, longest)
    known = words.where(F.col("n") >= least)
    counts = phrases.unionByName(known.select(F.array("key").alias("words"), "n"))

    size = F.size("words")
    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select(
        "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right")
    )
    cuts = cuts.join(counts.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
    cuts = cuts.join(counts.select(F.col("words").alias("right"), F.col("n").alias("r")), "right")
    cuts = cuts.withColumns({"aa": _exact("a") * _exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), "lr": _exact("l") * _exact("r")})
    cut = F.struct(F.expr("aa div lr").alias("score"), "k", "l", "r")
    scored = cuts.groupBy("words").agg(F.first("a").alias("a"), F.min(cut).alias("cut")).select("words", "a", "cut.*")

    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda length: F.transform(F.sequence(F.lit(1), size - length + 1), lambda start: F.slice("words", start, length)),
        )
    )
    longer = phrases.where(size > 2).select(F.explode(inner).alias("words"), "n").groupBy("words").agg(F.max("n").alias("around"))
    free = scored.join(longer, "words", "left").where(F.coalesce(100 * F.col("around") < inside_percent * F.col("a"), F.lit(True)))

    # Ties at the end of the list need the words' spelling, so all of them stay for now.
    strongest = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    free = free.join(known.select(F.col("key").alias("first"), "lang"), F.col("first") == F.element_at("words", 1))
    high = free.withColumn("place", F.rank().over(strongest)).where(F.col("place") <= top).select("lang", "words", "a", "l", "r", "score")
    spelt = (
        high.select("*", F.posexplode("words").alias("i", "key"))
        .join(known.select("key", "word"), "key")
        .groupBy("lang", "words", "a", "l", "r", "score")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    )
    ranked = spelt.withColumn("rank", F.row_number().over(strongest.orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
