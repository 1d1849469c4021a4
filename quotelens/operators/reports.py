"""Report operators: typed tables rendered as ``(key, value)`` text rows.

The layouts are those of :mod:`quotelens.functions.layout`.  Ordering is
done by the sink (or by :func:`sorted_report` when positions are needed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions.layout import (
    ENTRY_SEPARATOR,
    count_value,
    counts_stage_key,
    profile_entry,
    profile_key,
    render_profile,
)
from quotelens.functions.text import has_two_utf16_units
from quotelens.operators.counts import author_profiles
from quotelens.session import materialize


def format_counts(counts: DataFrame, key: str = "name", n: str = "n") -> DataFrame:
    """``key`` and `` : n``, the quote-count and word-count layout."""
    return counts.select(F.col(key).alias("key"), count_value(n).alias("value"))


def format_author_words(pairs: DataFrame) -> DataFrame:
    """``name`` and ``word``, the pairs-stage layout, one row per occurrence."""
    return pairs.select(F.col("name").alias("key"), F.col("word").alias("value"))


def format_author_word_counts(counts: DataFrame) -> DataFrame:
    """``name<TAB>word : `` and ``n``, the counts-stage layout."""
    return counts.select(
        counts_stage_key("name", "word").alias("key"), F.col("n").cast("string").alias("value")
    )


def format_profiles(counts: DataFrame, truncate_names: bool = False) -> DataFrame:
    """One profile line per author with the full name.

    ``key = name + '=>'``; ``value`` joins ``word : <TAB>n`` entries in word
    byte order with ``', '``.  ``truncate_names=True`` gives the cut keys
    of the compatibility layout instead (:func:`format_profiles_truncated`).
    """
    if truncate_names:
        return format_profiles_truncated(counts)
    profiles = author_profiles(counts)
    return profiles.select(profile_key("name").alias("key"), render_profile("words").alias("value"))


def format_profiles_truncated(counts: DataFrame) -> DataFrame:
    """Profile lines with cut keys, the compatibility layout.

    Each count is rendered as the counts-stage line ``name<TAB>word : <TAB>n``;
    ``head`` is that line up to its first tab and the entry is the rest.
    Counts whose head has under two UTF-16 units are skipped.  The key is the
    head without its last character, then ``=>``; names that coincide after
    the cut share one line, and their entries are listed, never summed.
    A name holding a tab leaks its tail into each of its entries.
    """
    line = F.concat(F.col("name"), F.lit("\t"), profile_entry("word", "n"))
    head = F.substring_index(line, "\t", 1)
    rows = counts.select(
        head.alias("head"),
        F.substring(line, F.length(head) + 2, F.length(line)).alias("entry"),
    )
    kept = rows.where(has_two_utf16_units(F.col("head")))
    keyed = kept.select(
        F.concat(F.left(F.col("head"), F.length("head") - 1), F.lit("=>")).alias("key"),
        "entry",
    )
    return keyed.groupBy("key").agg(
        F.array_join(F.sort_array(F.collect_list("entry")), ENTRY_SEPARATOR).alias("value")
    )


def sorted_report(report: DataFrame, key: str = "key") -> DataFrame:
    """``(pos, key, value)``: rows in ascending byte order of key, numbered from 1.

    Sorting is a range-partitioned sort across all tasks.  Positions are
    then computed without funnelling the rows into one task: each row gets
    a monotonically increasing id (partition index in the high bits), the
    sorted rows are materialized so they are computed once, the per-task
    row counts (one small row per task) become starting offsets, and
    ``pos = offset + row index within the task``.
    """
    ordered = report.orderBy(F.col(key).asc()).withColumn(
        "_id", F.monotonically_increasing_id()
    )
    ordered = materialize(ordered)
    part = F.shiftright(F.col("_id"), 33)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (
            F.sum("_rows").over(
                _unbounded_preceding_by("_part")
            )
            - F.col("_rows")
        ).alias("_offset"),
    )
    # One row per task of the sort: its size is bounded by the partition
    # count, not by the data, so broadcasting it is safe.
    joined = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    local_index = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return joined.select(
        (F.col("_offset") + local_index + 1).cast("bigint").alias("pos"),
        F.col(key).alias("key"),
        *[F.col(c) for c in report.columns if c != key],
    )


def _unbounded_preceding_by(order_col: str):
    from pyspark.sql import Window

    return Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
