"""Counts kept current while quotes stream in (Structured Streaming).

Each stream reads its source incrementally; the source's progress lives
in the query's checkpoint folder, so a stopped query resumes where it
stopped, and a file source reads every new file exactly once.

The sink is a saved count table (:mod:`quotelens.streaming.saved_counts`).  When
Spark replays a micro-batch after a failure, its counts replace the earlier
attempt: every row is counted exactly once.  Several streams can write to one
table.  Run ``fold_counts`` on it from time to time to keep reads fast.

No streaming state store is involved.  Lateness does not matter (a row
thirty days late is simply counted in its own day in the batch that
carries it), nothing is ever evicted, and a micro-batch costs work in
proportion to the batch, never to the size of the result table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelens.functions.text import DEFAULT_MIN_LENGTH, is_valid_line
from quotelens.functions.time import utc_date
from quotelens.operators.lines import split_lines
from quotelens.operators.records import valid_records
from quotelens.operators.words import author_words
from quotelens.sources.folders import with_hidden_folders
from quotelens.streaming.saved_counts import write_counts_batch


def _count_sink(keys: Sequence[str], table_path: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        # The query's id is kept in its checkpoint; another stream has another one.
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        write_counts_batch(counts, table_path, f"{stream}-{batch_id}")

    return sink


def start_counting(
    rows: DataFrame,
    keys: Sequence[str],
    table_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a stream that counts ``rows`` by ``keys`` into a saved count table."""
    writer = (
        rows.writeStream.foreachBatch(_count_sink(keys, table_path))
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def quote_count_stream(
    records: DataFrame, table_path: str, checkpoint_path: str, **kwargs
) -> StreamingQuery:
    """Per-author quote counts from a stream of quote records."""
    rows = valid_records(records).select("name")
    return start_counting(rows, ["name"], table_path, checkpoint_path, **kwargs)


def author_word_count_stream(
    records: DataFrame,
    table_path: str,
    checkpoint_path: str,
    min_length: int = DEFAULT_MIN_LENGTH,
    **kwargs,
) -> StreamingQuery:
    """Per-author word counts from a stream of quote records."""
    rows = author_words(valid_records(records), min_length=min_length)
    return start_counting(rows, ["name", "word"], table_path, checkpoint_path, **kwargs)


def daily_word_count_stream(
    records: DataFrame,
    table_path: str,
    checkpoint_path: str,
    time_column: str = "captured_at",
    min_length: int = DEFAULT_MIN_LENGTH,
    **kwargs,
) -> StreamingQuery:
    """Word counts per UTC calendar day of capture, however late a row loads."""
    valid = valid_records(records).select(utc_date(time_column).alias("day"), "text")
    rows = author_words(valid, keep=("day",), min_length=min_length)
    return start_counting(rows, ["day", "word"], table_path, checkpoint_path, **kwargs)


def folder_word_count_stream(
    spark: SparkSession,
    folder: str,
    table_path: str,
    checkpoint_path: str,
    min_length: int = DEFAULT_MIN_LENGTH,
    max_files_per_trigger: int | None = None,
    levels: int = 12,
    **kwargs,
) -> StreamingQuery:
    """Corpus word counts from quote files landing in ``folder``, each file read once.

    Files are found at any depth; those whose base name starts with ``_``
    or ``.`` are never read.  Folders named like that are read if they are at most
    ``levels`` below ``folder``.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    # Spark would otherwise pass over files a week older than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    # One listing serves all batches until its files are read, not only the first few.
    reader = reader.option("maxCachedFiles", "1000000")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(with_hidden_folders(folder, levels)).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value")
    )
    visible = lines.where(~(F.col("file_name").startswith("_") | F.col("file_name").startswith(".")))
    valid = split_lines(visible.where(is_valid_line(F.col("value"))))
    rows = author_words(valid, keep=(), min_length=min_length)
    return start_counting(rows, ["word"], table_path, checkpoint_path, **kwargs)
