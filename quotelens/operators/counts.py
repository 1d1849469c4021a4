"""Counting operators: quotes per author, words per corpus and per author.

Every count is a hash aggregate with a map-side partial step, so a hot key
(an author with a third of all quotes, a word such as ``that``) costs one
partial row per task in the shuffle rather than one row per occurrence.
Counts are ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions.text import DEFAULT_MIN_LENGTH, kept_words
from quotelens.operators.words import author_words


def quote_counts(df: DataFrame, name: str = "name") -> DataFrame:
    """``(name, n)``: records per exact author name, null and empty texts included."""
    return df.groupBy(F.col(name).alias("name")).agg(F.count(F.lit(1)).alias("n"))


def word_counts(
    df: DataFrame, text: str = "text", min_length: int = DEFAULT_MIN_LENGTH
) -> DataFrame:
    """``(word, n)``: occurrences of each kept word over all records."""
    words = author_words(df, text=text, keep=(), min_length=min_length)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def author_word_counts(
    df: DataFrame,
    name: str = "name",
    text: str = "text",
    min_length: int = DEFAULT_MIN_LENGTH,
) -> DataFrame:
    """``(name, word, n)``: occurrences of each word per author, no zero rows."""
    words = author_words(
        df.withColumnRenamed(name, "name") if name != "name" else df,
        text=text,
        keep=("name",),
        min_length=min_length,
    )
    return count_pairs(words)


def count_pairs(pairs: DataFrame) -> DataFrame:
    """Count identical ``(name, word)`` rows into ``(name, word, n)``."""
    return pairs.groupBy("name", "word").agg(F.count(F.lit(1)).alias("n"))


def author_profiles(counts: DataFrame) -> DataFrame:
    """``(name, words)`` from ``(name, word, n)``: one row per author.

    ``words`` is ``array<struct<word, n>>`` sorted by word bytes.  Counting
    happens before collecting, so a row grows with the author's vocabulary,
    not with the number of quotes.  The first aggregate shuffles on
    ``(name, word)``, which spreads a prolific author over all tasks; only
    the already-counted pairs then move to one task per author.
    """
    return counts.groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct("word", "n"))).alias("words")
    )


def profile_entries(lines: DataFrame) -> DataFrame:
    """``(name, words)`` from ``(name, word, n)`` rows that are not summed.

    Used when resuming from a saved counts stage: a repeated stage line
    gives its entry twice.  Entries sort by word, then n.
    """
    return author_profiles(lines)


def word_quote_frequency(
    df: DataFrame, text: str = "text", min_length: int = DEFAULT_MIN_LENGTH
) -> DataFrame:
    """``(word, quotes, n)``: records holding each word, and its occurrences.

    Each record's words are sorted and marked where a new word starts, so
    one explode and one aggregate keyed by word give both numbers; no
    per-record id and no second shuffle are needed.
    """
    # The sorted array is a column of its own first: a lambda that named
    # the whole expression would re-run the regexes once per element.
    sorted_words = df.select(F.array_sort(kept_words(text, min_length)).alias("words"))
    arr = F.col("words")
    marked = F.transform(
        arr,
        lambda w, i: F.struct(
            w.alias("word"),
            # get() is 0-based and null before the start, so the first
            # element always starts a new word.
            F.coalesce(w != F.get(arr, i - 1), F.lit(True)).cast("int").alias("first"),
        ),
    )
    exploded = sorted_words.select(F.explode(marked).alias("e"))
    return exploded.groupBy(F.col("e.word").alias("word")).agg(
        F.sum("e.first").cast("bigint").alias("quotes"),
        F.count(F.lit(1)).alias("n"),
    )


def author_vocabulary_stats(
    df: DataFrame,
    name: str = "name",
    text: str = "text",
    min_length: int = DEFAULT_MIN_LENGTH,
) -> DataFrame:
    """Per author: ``quotes``, kept word ``occurrences``, ``distinct_words``, ``ratio``.

    Wordless authors are included with zero counts and a null ratio.  Both
    inputs of the final join are aggregated by name, so the join reuses
    that partitioning instead of shuffling again.
    """
    records = df.select(F.col(name).alias("name"), F.col(text).alias("text"))
    quotes = quote_counts(records).withColumnRenamed("n", "quotes")
    vocab = (
        author_word_counts(records, min_length=min_length)
        .groupBy("name")
        .agg(
            F.sum("n").alias("occurrences"),
            F.count(F.lit(1)).alias("distinct_words"),
        )
    )
    joined = quotes.join(vocab, "name", "left")
    occurrences = F.coalesce(F.col("occurrences"), F.lit(0)).cast("bigint")
    distinct = F.coalesce(F.col("distinct_words"), F.lit(0)).cast("bigint")
    return joined.select(
        "name",
        "quotes",
        occurrences.alias("occurrences"),
        distinct.alias("distinct_words"),
        F.when(occurrences > 0, distinct / occurrences)
        .otherwise(F.lit(None))
        .cast("double")
        .alias("ratio"),
    )


def word_author_index(counts: DataFrame) -> DataFrame:
    """Search index from ``(name, word, n)``: each word with every author using it.

    ``authors`` is ``array<struct<name, n>>`` sorted by n descending, then
    name bytes; ``n_authors`` is its length and ``n`` the sum of its counts.
    """
    entries = F.sort_array(
        F.collect_list(F.struct((-F.col("n")).alias("neg"), F.col("name"), F.col("n")))
    )
    grouped = counts.groupBy("word").agg(
        entries.alias("entries"),
        F.count(F.lit(1)).alias("n_authors"),
        F.sum("n").alias("n"),
    )
    return grouped.select(
        "word",
        "n_authors",
        "n",
        F.transform("entries", lambda e: F.struct(e["name"].alias("name"), e["n"].alias("n"))).alias(
            "authors"
        ),
    )


def vocabulary_growth(words: DataFrame, period: str = "period") -> DataFrame:
    """``(name, period, distinct_words, new_words)`` from ``(name, period, word)`` occurrences.

    ``new_words`` counts the words an author uses for the first time in that
    period.  Both numbers come from aggregates on ``(name, word)`` and
    ``(name, period, word)`` rows, never from an author's whole history in
    one place.
    """
    used = words.groupBy("name", period, "word").agg(F.lit(1).alias("one")).drop("one")
    first = used.groupBy("name", "word").agg(F.min(period).alias(period))
    distinct = used.groupBy("name", period).agg(F.count(F.lit(1)).alias("distinct_words"))
    new = first.groupBy("name", period).agg(F.count(F.lit(1)).alias("new_words"))
    joined = distinct.join(new, ["name", period], "left")
    return joined.select(
        "name",
        period,
        "distinct_words",
        F.coalesce(F.col("new_words"), F.lit(0)).cast("bigint").alias("new_words"),
    )
