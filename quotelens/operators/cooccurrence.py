"""Word co-occurrence: for every pair of words, the quotes holding both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions.text import DEFAULT_MIN_LENGTH, kept_words

# Word pairs that a task counts, on average.
PAIRS_PER_TASK = 2_000_000


def word_cooccurrence(
    df: DataFrame,
    text: str = "text",
    min_length: int = DEFAULT_MIN_LENGTH,
    chunk: int = 256,
) -> DataFrame:
    """``(w1, w2, quotes)``: records whose word set holds both words, ``w1 < w2``.

    A record with ``d`` distinct words has ``d (d - 1) / 2`` pairs, so a
    few very long quotes can hold most of the pairs of a whole table.  To
    keep them from landing in one task, each record's sorted word set is
    cut into chunks of ``chunk`` words; one row is made per pair of chunks
    (a chunk with itself included), those rows are spread round-robin over
    all tasks, and only then expanded.  No row expands into
    more than ``chunk * chunk`` pairs, and the rows moved stay small: about
    ``d * d / chunk`` words for a long record, its own words for a short
    one.  Most pairs are rare, so counting them before they move would save
    little; instead a word moves once with all words it is paired with in a
    chunk, in one string, and the task that owns the word makes and counts the
    pairs.  Every record counts, however long.
    """
    words = F.array_sort(F.array_distinct(kept_words(text, min_length)))
    # No filter on the set size: it would make the optimizer tokenize twice.
    # Empty or one-word sets give one chunk pair and no word pairs.
    sets = df.select(words.alias("ws"))
    pieces = F.greatest(F.ceil(F.size("ws") / F.lit(chunk)).cast("int"), F.lit(1))
    chunked = sets.select(
        F.transform(
            F.sequence(F.lit(0), pieces - 1),
            lambda k: F.slice("ws", k * chunk + 1, chunk),
        ).alias("chunks")
    )
    firsts = chunked.select("chunks", F.posexplode("chunks").alias("ci", "a"))
    chunk_pairs = firsts.select(
        "a",
        F.posexplode(F.slice("chunks", F.col("ci") + 1, F.size("chunks"))).alias("offset", "b"),
    )
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread_pairs = chunk_pairs.repartition(tasks)
    lefts = spread_pairs.select(
        "b", (F.col("offset") == 0).alias("same"), F.posexplode("a").alias("i", "w1")
    )
    # Within one chunk a word pairs with the words after it; across two
    # chunks with every word of the later chunk.
    later = F.when(F.col("same"), F.slice("b", F.col("i") + 2, F.size("b"))).otherwise(F.col("b"))
    size = F.size("ws").cast("bigint")
    total = sets.agg(F.sum(size * (size - 1) / 2)).first()[0] or 0
    owned = lefts.select("w1", F.array_join(later, " ").alias("others")).where("others != ''")
    # Sized by pairs, not by bytes: a few bytes here become a whole row there.
    owned = owned.repartition(max(tasks, int(total // PAIRS_PER_TASK) + 1), "w1")
    pairs = owned.select("w1", F.explode(F.split("others", " ")).alias("w2"))
    return pairs.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("quotes"))
