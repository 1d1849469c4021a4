"""Merging new quote records into a saved per-author word-count table.

The saved table (:mod:`quotelens.streaming.saved_counts`) holds one row per author
and word after each merge: pairs it had get the new counts added, new pairs
appear.  A batch is merged once, however often a stopped run is started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelens.functions.text import DEFAULT_MIN_LENGTH
from quotelens.operators.counts import author_word_counts
from quotelens.operators.records import valid_records
from quotelens.streaming.saved_counts import fold_counts, read_counts, write_counts_batch

KEYS = ("name", "word")


def save_word_counts(counts: DataFrame, table_path: str, batch_id: str) -> None:
    """Add ``(name, word, n)`` rows to the table as batch ``batch_id``."""
    write_counts_batch(counts.select("name", "word", "n"), table_path, batch_id)
    fold_counts(counts.sparkSession, table_path, KEYS)


def read_word_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """``(name, word, n)``: the table's merged totals."""
    return read_counts(spark, table_path, KEYS)


def merge_author_word_counts(
    spark: SparkSession,
    records: DataFrame,
    table_path: str,
    batch_id: str,
    min_length: int = DEFAULT_MIN_LENGTH,
) -> DataFrame:
    """Count the words of ``records`` per author and merge them in as ``batch_id``."""
    counts = author_word_counts(valid_records(records), min_length=min_length)
    save_word_counts(counts, table_path, batch_id)
    return read_word_counts(spark, table_path)
