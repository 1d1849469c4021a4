"""Training documents that repeat passages of a benchmark.

Benchmark texts are cut into ten-word windows after normalising.  Their hashes are
sent to all workers, which look up every window of every document; a hit counts
only if the words themselves agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
# Up to this many benchmark windows go to every worker, at about 150 bytes each;
# more are joined by a shuffle instead.
MAX_BROADCAST_WINDOWS = 1_000_000

# Words of a text that are cut into windows at a time.
BLOCK_WORDS = 1000

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The same runs before lower-casing, to count words without it.
_RAW_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def normalised_words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of any other script, with A-Z as a-z."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lowered, F.lit(_WORD), F.lit(0))


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``(window, length, words, items)``: each distinct window, hashed and plain, and the items with it.

    An item with fewer words is one window; one without words has none.
    """
    items = benchmark.select("item_id", normalised_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("words"))
    return windows.groupBy("words").agg(F.collect_set("item_id").alias("items")).select(
        F.xxhash64("words").alias("window"), F.size("words").alias("length"), "words", "items"
    )


def document_windows(documents: DataFrame, lengths: list[int], size: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, text_key, place, found)``: the words at each place of each text, for each of the ``lengths``.

    Texts are first cut into blocks that overlap by a window, so a row never holds more
    than a block and the work grows with the length of a text, not with its square.
    """
    words = documents.select("doc_id", _text_key(), normalised_words(F.col("text")).alias("words"))
    firsts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(BLOCK_WORDS))
    blocks = words.select(
        "doc_id",
        "text_key",
        F.explode(
            F.transform(
                firsts, lambda i: F.struct(i.alias("first"), F.slice("words", i + 1, BLOCK_WORDS + size - 1).alias("words"))
            )
        ).alias("block"),
    )
    by_length = blocks.select(
        "doc_id",
        "text_key",
        F.col("block.first").alias("first"),
        F.col("block.words").alias("words"),
        F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("span"),
    )
    starts = F.sequence(F.lit(1), F.least(F.size("words") - F.col("span") + 1, F.lit(BLOCK_WORDS)))
    windows = F.transform(starts, lambda i: F.slice("words", i, F.col("span")))
    found = by_length.select(
        "doc_id",
        "text_key",
        "first",
        F.posexplode(F.when(F.size("words") >= F.col("span"), windows)).alias("offset", "found"),
    )
    return found.select("doc_id", "text_key", (F.col("first") + F.col("offset")).alias("place"), "found")


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, text_key, n_hit, items)`` for documents with benchmark windows.

    ``n_hit`` counts the words inside any hit window, ``items`` are the items hit.
    """
    windows = benchmark_windows(benchmark, size)
    # At most ``size`` different lengths.
    lengths = [row["length"] for row in windows.select("length").distinct().collect()]
    if windows.count() <= MAX_BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    found = document_windows(documents, lengths, size)
    same = (F.xxhash64(found["found"]) == windows["window"]) & (found["found"] == windows["words"])
    hits = found.join(windows, same).select("doc_id", "text_key", F.struct("place", F.col("length").alias("span")).alias("hit"), "items")
    return hits.groupBy("doc_id", "text_key").agg(
        _covered(F.array_sort(F.collect_set("hit"))).alias("n_hit"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")


def _covered(hits: Column) -> Column:
    """How many words lie in any of the ``(place, span)`` hits, which are in order."""
    zero = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n"))

    def add(state: Column, hit: Column) -> Column:
        end = hit["place"] + hit["span"]
        new = F.greatest(end - F.greatest(state["upto"], hit["place"]), F.lit(0))
        return F.struct(F.greatest(state["upto"], end).alias("upto"), (state["n"] + new).alias("n"))

    return F.aggregate(hits, zero, add, lambda state: state["n"])


def contamination(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, text_key, n_words, n_hit, items)``: one row per row of ``documents``.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are not read.  A null text has no words, and a null
    ``item_id`` is not listed.  ``items`` is empty for a clean document.
    """
    hits = benchmark_hits(documents, benchmark, size).withColumnsRenamed({"doc_id": "hit_id", "text_key": "hit_key"})
    counted = documents.select(
        "doc_id", _text_key(), F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_RAW_WORD)).cast("long").alias("n_words")
    )
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    return counted.join(hits, same, "left").select(
        "doc_id",
        "text_key",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<long>")).alias("items"),
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``documents``, all columns, that hold no benchmark window."""
    hits = benchmark_hits(documents, benchmark, size).select(
        F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")
    )
    same = documents["doc_id"].eqNullSafe(hits["hit_id"]) & (
        F.xxhash64(F.coalesce(documents["text"], F.lit(""))) == hits["hit_key"]
    )
    return documents.join(hits, same, "left_anti")
