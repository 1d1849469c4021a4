"""Log-probabilities of texts under a bigram model kept in a Bloom filter.

The filter holds quantised logarithms of relative n-gram frequencies: an n-gram
of level 5 is stored as its five pairs (n-gram, 1) to (n-gram, 5).  Scoring asks
for level 1, 2, 3 and so on until an answer is no, and reads the frequency off
the last yes.

All words and word pairs of the training corpus are counted, and all have a say in the
score.  Those with a relative frequency of 2**-22 or more, no more than 2**22 words
and 2**22 pairs however large the corpus is, are in a filter of 16 MiB that is sent to
all workers.  Rarer pairs are in filters of their own, one for each part of the keys,
which grow in number and not in size; the texts' rare pairs are sent to the filter of
their part and come back as one sum for each text.  Rare words are joined with
their exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.llm.word_hashes import Words, mix, worded_slices
from quotelens.session import materialize

RARITY = 2.0**-22
LEVEL_BASE = 2.0**0.5
FILTER_BITS = 27
# Training tokens whose pairs share one filter of rare pairs, and its bits for each pair.
PART_TOKENS = 4_000_000
BITS_A_PAIR = 16
PROBES = 3
# The hash of the token after the last word of each text.
END = np.uint64(0x5851F42D4C957F2D)
# How much of a word's probability comes from the word before it.
PAIR_WEIGHT = 0.25


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with the end token after each text, and the bounds of the texts."""
    return np.insert(words.hashes, words.bounds[1:], END), words.bounds + np.arange(len(words.bounds))


def pair_keys(values: np.ndarray, parts: int) -> np.ndarray:
    """A key for each token but the first, standing for it and the token before it.

    The upper half of a key is its part, the lower half tells the pairs of one part apart;
    among millions about one in a thousand collides.
    """
    return mix(values[:-1] * np.uint64(3) + mix(values[1:])) % np.uint64(parts << 32)


def _places(keys: np.ndarray, level: np.ndarray | int, size: int) -> Iterator[np.ndarray]:
    hashed = mix(keys + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, dtype=np.uint64))
    step = (hashed >> np.uint64(32)) | np.uint64(1)
    for i in range(PROBES):
        yield (hashed + np.uint64(i) * step) & np.uint64(size - 1)


class FrequencyFilter:
    """A Bloom filter from integer keys to quantised frequencies of ``least`` or more."""

    def __init__(self, least: float, bits: np.ndarray | None = None) -> None:
        self.least = least
        self.bits = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8) if bits is None else bits

    def add(self, keys: np.ndarray, frequencies: np.ndarray) -> None:
        levels = 1 + np.floor(np.log(np.maximum(frequencies / self.least, 1)) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for place in _places(keys[levels >= level], level, 8 * len(self.bits)):
                np.bitwise_or.at(self.bits, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))

    def _holds(self, keys: np.ndarray, level: int) -> np.ndarray:
        held = np.ones(len(keys), dtype=bool)
        for place in _places(keys, level, 8 * len(self.bits)):
            bit = self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)
            held &= (bit & 1).astype(bool)
        return held

    def frequencies(self, keys: np.ndarray) -> np.ndarray:
        """The stored frequency of each key to within a level, 0 if there is none; rarely too high."""
        levels = np.zeros(len(keys), dtype=np.int64)
        asked, level = np.arange(len(keys)), 0
        while len(asked):
            level += 1
            asked = asked[self._holds(keys[asked], level)]
            levels[asked] = level
        return np.where(levels > 0, self.least * LEVEL_BASE ** (levels - 0.5), 0.0)


@dataclass
class LanguageModel:
    """What the workers get: the filter, and exact counts of frequent words for the plain score."""

    filter: FrequencyFilter
    frequent: np.ndarray
    counts: np.ndarray
    train_tokens: int
    vocabulary: int

    parts: int

    def log_probabilities(self, values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
        """log10 of each text's probability, by words alone and by words that follow others.

        Rare words count as unseen here.  The third result lists the pairs that are not among the
        frequent ones: ``token`` (the place of the second word), ``key``, ``odds`` (log2 of
        what one occurrence adds to the second word's probability, as a part of it), and
        ``rare``, whether that word is rare.
        """
        total = self.train_tokens + self.vocabulary + 1
        distinct, place = np.unique(values, return_inverse=True)
        stored = np.where(_positions(self.frequent, distinct)[1], self.filter.frequencies(mix(distinct)), 0)[place]
        alone = np.where(stored > 0, np.minimum(stored, 1) * self.train_tokens, 1) / total
        inside = np.ones(len(values), dtype=bool)
        inside[bounds[:-1]] = False
        followed = np.flatnonzero(inside)
        keys = pair_keys(values, self.parts)[followed - 1]
        pairs, pair_place = np.unique(keys, return_inverse=True)
        together = self.filter.frequencies(pairs)[pair_place]
        # A rare word before another counts as if it were just frequent enough.
        before = np.maximum(stored[followed - 1], self.filter.least)
        after = alone.copy()
        after[followed] = (1 - PAIR_WEIGHT) * alone[followed] + PAIR_WEIGHT * np.minimum(together / before, 1)
        asked = together == 0
        odds = PAIR_WEIGHT / (1 - PAIR_WEIGHT) / (before * max(self.train_tokens, 1) * alone[followed])
        rare = {
            "token": followed[asked],
            "key": keys[asked],
            "odds": np.log2(odds[asked]).astype(np.float16),
            "rare": stored[followed[asked]] == 0,
        }
        return np.add.reduceat(np.log10(alone), bounds[:-1]), np.add.reduceat(np.log10(after), bounds[:-1]), rare


def partial_counts(parts: Iterator[np.ndarray], size: int = 1_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct keys and numbers that add up to how often each key occurs in ``parts``."""
    keys, counts, held = [], [], 0
    for part in parts:
        keys.append(part)
        counts.append(np.ones(len(part), dtype=np.int64))
        held += len(part)
        if held > size:
            distinct, n = _summed(keys, counts)
            keys, counts, held = [distinct], [n], len(distinct)
            if held > size // 2:
                yield distinct, n
                keys, counts, held = [], [], 0
    if keys:
        yield _summed(keys, counts)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(place, weights=np.concatenate(counts), minlength=len(distinct)).astype(np.int64)


def tally(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """``partial_counts`` as ``(key, n)`` batches."""
    for distinct, n in partial_counts(parts):
        for i in range(0, len(distinct), 100_000):
            part = slice(i, i + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(distinct[part].view(np.int64)), pa.array(n[part])], ["key", "n"])


def _word_counts(texts: DataFrame) -> DataFrame:
    """``(key, n)``: how often each word occurs over all ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worded = (words for batch in batches for _, _, words in worded_slices(batch.column(0), fold_case=True))
        return tally(tokens(words)[0] for words in worded)

    return texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _by_part(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that has any of the ``keys``, with their places in ascending order."""
    part = (keys >> np.uint64(32)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    return zip(found.tolist(), np.split(order, starts[1:]), strict=True) if len(keys) else iter(())


def _joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int, dtype: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, size * np.dtype(dtype).itemsize, "zstd", asbytes=True), dtype)


def pair_filters(texts: DataFrame, parts: int, least: float) -> DataFrame:
    """``(part, bits, keys, counts)``: for each part of the pairs a filter of the rare ones, and the frequent ones as they are."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(words: Words) -> np.ndarray:
            values, bounds = tokens(words)
            inside = np.ones(len(values), dtype=bool)
            inside[bounds[:-1]] = False
            return pair_keys(values, parts)[inside[1:]]

        worded = (words for batch in batches for _, _, words in worded_slices(batch.column(0), fold_case=True))
        for distinct, n in partial_counts(map(pairs, worded)):
            # Equal counts side by side take next to no space in the shuffle.
            order = np.argsort(n, kind="stable")
            distinct, n = distinct[order], n[order].astype(np.uint32)
            rows = [(part, distinct[at].astype(np.uint32).tobytes(), n[at].tobytes()) for part, at in _by_part(distinct)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], ["part", "keys", "counts"])

    def build(part: pa.Table) -> pa.Table:
        keys, n = _summed([_joined(part["keys"], np.uint32)], [_joined(part["counts"], np.uint32)])
        rare = n < least
        size = 1 << max(int(rare.sum()) * BITS_A_PAIR, 64).bit_length()
        held = FrequencyFilter(1.0, np.zeros(size // 8, dtype=np.uint8))
        held.add(keys[rare].astype(np.uint64), n[rare])
        frequent = keys[~rare].astype(np.uint64) + np.uint64(part["part"][0].as_py() << 32)
        return pa.table(
            {
                "part": part["part"].slice(0, 1),
                "bits": [held.bits.tobytes()],
                "keys": [frequent.tobytes()],
                "counts": [n[~rare].tobytes()],
            }
        )

    found = texts.select("text").mapInArrow(blocks, "part long, keys binary, counts binary")
    return found.groupBy("part").applyInArrow(build, "part long, bits binary, keys binary, counts binary")


def _collected(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    found = counts.toArrow()
    keys = found["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], found["n"].to_numpy()[order]


def _positions(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is in ``sorted_keys``, and whether it is there at all."""
    if not len(sorted_keys):
        return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
    place = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return place, sorted_keys[place] == keys


def train(texts: DataFrame, rarity: float = RARITY) -> tuple[LanguageModel, DataFrame, DataFrame]:
    """A model of all ``texts`` (a column ``text``), the exact count of every word, and the filters of rare pairs.

    ``rarity`` is the relative frequency from which words and pairs are sent to all workers.
    """
    counts = materialize(_word_counts(texts))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    total = max(totals["tokens"], 1)
    frequent, frequent_counts = _collected(counts.where(F.col("n") >= total * rarity))
    parts = -(-total // PART_TOKENS)
    filters = materialize(pair_filters(texts, parts, total * rarity))
    pairs = filters.select("keys", "counts").toArrow()
    held = FrequencyFilter(rarity)
    held.add(mix(frequent), frequent_counts / total)
    held.add(_joined(pairs["keys"], np.uint64), _joined(pairs["counts"], np.int64) / total)
    model = LanguageModel(held, frequent, frequent_counts, totals["tokens"], totals["words"], parts)
    return model, counts, filters.select("part", "bits")


def _asked(rare: dict[str, np.ndarray], owners: np.ndarray, first: int) -> list[dict]:
    """The rare pairs of some texts, one entry for each part of the keys.

    All but the keys is packed: a text's pairs follow one another, and the odds have few values.
    """
    return [
        {
            "part": part,
            "first": first,
            "keys": rare["key"][at].astype(np.uint32).tobytes(),
            "odds": _packed(rare["odds"][at]),
            "rare": _packed(np.packbits(rare["rare"][at])),
            "steps": _packed(np.diff(owners[rare["token"][at]], prepend=0).astype(np.uint32)),
        }
        for part, at in _by_part(rare["key"])
    ]


TEXTS = (
    "row long, doc_id long, n_tokens long, n_frequent long, frequent_logs double, free double, bound double, rare array<long>"
)
_TEXT_TYPES = {
    "row": pa.int64(),
    "doc_id": pa.int64(),
    "n_tokens": pa.int64(),
    "n_frequent": pa.int64(),
    "frequent_logs": pa.float64(),
    "free": pa.float64(),
    "bound": pa.float64(),
    "rare": pa.list_(pa.int64()),
}
_TEXTS_TYPE = pa.list_(pa.struct(list(_TEXT_TYPES.items())))
# A run of texts is one row with the texts themselves, and one with questions for each part of the keys.
ASKED = f"part long, first long, keys binary, odds binary, rare binary, steps binary, texts array<struct<{TEXTS}>>"
_ASKED_TYPE = pa.schema(
    [("part", pa.int64()), ("first", pa.int64()), *((name, pa.binary()) for name in ("keys", "odds", "rare", "steps")), ("texts", _TEXTS_TYPE)]
)
ANSWERED = f"first long, steps binary, gains binary, texts array<struct<{TEXTS}>>"
_ANSWERED_TYPE = pa.schema([("first", pa.int64()), ("steps", pa.binary()), ("gains", pa.binary()), ("texts", _TEXTS_TYPE)])


def _answer(asked: pa.Table, filters: pa.Table) -> pa.Table:
    """``ANSWERED``: what the rare pairs of one part add to the log10 probability of each text; texts pass through."""
    answers = []
    if len(filters):
        held = FrequencyFilter(1.0, np.frombuffer(filters["bits"][0].as_py(), np.uint8))
        for one in asked.filter(pc.is_valid(asked["keys"])).drop_columns("texts").to_pylist():
            n = held.frequencies(np.frombuffer(one["keys"], np.uint32).astype(np.uint64))
            rare = np.unpackbits(_unpacked(one["rare"], -(-len(n) // 8), np.uint8), count=len(n)).astype(bool)
            # A rare word is at least as frequent as its pair, which its own count already tells.
            n /= np.where(rare, n + 1, 1)
            gain = np.log10(1 + n * np.exp2(_unpacked(one["odds"], len(n), np.float16).astype(float)))
            sums = np.bincount(np.cumsum(_unpacked(one["steps"], len(n), np.uint32)), weights=gain)
            texts = np.flatnonzero(sums)
            steps = _packed(np.diff(texts, prepend=0).astype(np.uint32))
            answers.append({"first": one["first"], "steps": steps, "gains": sums[texts].astype(np.float32).tobytes()})
    passed = asked.filter(pc.is_valid(asked["texts"]))
    passed = passed.append_column("gains", pa.nulls(len(passed), pa.binary())).select(_ANSWERED_TYPE.names).cast(_ANSWERED_TYPE)
    return pa.concat_tables([passed, pa.Table.from_pylist(answers, _ANSWERED_TYPE)])


def _with_gains(answers: pa.Table) -> pa.Table:
    """The texts of one run, with what all parts add for their rare pairs."""
    texts = pc.list_flatten(answers["texts"]).combine_chunks()
    gains = np.zeros(len(texts))
    for one in answers.filter(pc.is_valid(answers["gains"])).drop_columns("texts").to_pylist():
        gain = np.frombuffer(one["gains"], np.float32)
        gains[np.cumsum(_unpacked(one["steps"], len(gain), np.uint32))] += gain
    columns = {name: pc.struct_field(texts, name) for name in _TEXT_TYPES}
    return pa.table(columns | {"bound": pc.add(columns["bound"], pa.array(gains))})


def score(documents: DataFrame, model: LanguageModel, counts: DataFrame, filters: DataFrame) -> DataFrame:
    """Scores of whole texts by what ``train`` returned: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    One row per row of ``documents`` (``doc_id`` and ``text``, others are not
    read).  ``score`` is log10 of the text's probability under the model;
    ``base_score`` is the same under exact word counts with one added to each.
    A null or empty text is one end token.  With nothing to learn from, every
    word is equally unknown.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start, end, words in worded_slices(batch.column("text"), fold_case=True):
                values, bounds = tokens(words)
                place, frequent = _positions(model.frequent, values)
                logs = np.zeros(len(values))
                logs[frequent] = np.log10(model.counts[place[frequent]] + 1)
                rare = np.concatenate([[0], np.cumsum(~frequent)])[bounds]
                free, bound, pairs = model.log_probabilities(values, bounds)
                owners = np.repeat(np.arange(end - start), np.diff(bounds))
                columns = [
                    batch.column("row")[start:end],
                    batch.column("doc_id")[start:end],
                    pa.array(np.diff(bounds)),
                    pa.array(np.add.reduceat(frequent.astype(np.int64), bounds[:-1])),
                    pa.array(np.add.reduceat(logs, bounds[:-1])),
                    pa.array(free),
                    pa.array(bound),
                    pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(values[~frequent].view(np.int64))),
                ]
                texts = pa.StructArray.from_arrays(columns, fields=[pa.field(*field) for field in _TEXT_TYPES.items()])
                first = columns[0][0].as_py()
                asked = pa.Table.from_pylist([{"part": first % model.parts, "first": first}, *_asked(pairs, owners, first)], _ASKED_TYPE)
                # The first row holds the texts, the others none.
                places = pa.array([0, *[None] * (len(asked) - 1), end - start], pa.int32())
                held = pa.ListArray.from_arrays(places, texts).cast(_TEXTS_TYPE)
                yield from asked.set_column(6, _ASKED_TYPE.field("texts"), held).to_batches()

    rows = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    # As many tasks share a part as keep its questions about as many as its pairs; a token has about six bytes.
    asked_bytes = documents.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    slots = -(-asked_bytes // (6 * model.parts * PART_TOKENS)) or 1
    asked = rows.mapInArrow(scored, ASKED).withColumn("slot", F.pmod(F.xxhash64("first"), F.lit(slots)))
    answering = filters.select("part", "bits", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))).alias("slot"))
    answered = asked.groupBy("part", "slot").cogroup(answering.groupBy("part", "slot")).applyInArrow(_answer, ANSWERED)
    parts = materialize(answered.groupBy("first").applyInArrow(_with_gains, TEXTS))
    known = (
        parts.select("row", F.explode("rare").alias("key"))
        .join(counts, "key")
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    )
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    size = float(np.log10(model.train_tokens + model.vocabulary + 1))
    # Half of the belief is in words that follow each other freely, half in words
    # that also depend on the one before; the text shows which is right.
    likelier, other = F.greatest("free", "bound"), F.least("free", "bound")
    both = likelier + F.log10((1 + F.pow(F.lit(10.0), other - likelier)) / 2)
    return parts.join(known, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (F.col("frequent_logs") + rare_logs - F.col("n_tokens") * size).alias("base_score"),
        (both + rare_logs).alias("score"),
    )
