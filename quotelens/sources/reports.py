"""The text report sink: ``key<TAB>value`` lines, sorted by key, replacing the folder.

Writing uses Spark's text writer (the CSV writer would trim the leading
space of `` : n``).  Ordering is a range-partitioned sort, so part files
are each sorted and, taken in name order, concatenate to one sorted
report; ``single_file=True`` funnels the sorted rows into one task instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.functions.layout import report_line
from quotelens.sources.folders import qualified_root


class UnsafeOutputPath(ValueError):
    """The output folder equals, lies inside or contains a folder being read."""


def check_output_path(spark: SparkSession, output: str, inputs: Iterable[str]) -> None:
    """Refuse an output folder that equals, lies inside or contains any input folder.

    Overwriting deletes the output folder first, so writing over an input
    would destroy the data being read.
    """
    out = qualified_root(spark, output)
    for path in inputs:
        src = qualified_root(spark, path)
        if f"{out}/".startswith(f"{src}/") or f"{src}/".startswith(f"{out}/"):
            raise UnsafeOutputPath(f"output {output!r} and input {path!r} are the same or one holds the other")


def write_report(
    report: DataFrame,
    path: str,
    key: str = "key",
    value: str = "value",
    inputs: Iterable[str] = (),
    single_file: bool = False,
    sort: bool = True,
    order: Column | None = None,
) -> None:
    """Write ``key<TAB>value`` lines to ``path``, replacing whatever it held.

    Lines are in order of ``order``, by default of the key.

    A key or value holding LF or CR cannot be stored in this layout; such a
    row fails the write job with an error instead of splitting into two
    lines.  ``inputs`` are the folders the report was computed from; the
    output may be none of them, nor lie inside one or contain one.
    """
    spark = report.sparkSession
    check_output_path(spark, path, inputs)
    k, v = F.col(key), F.col(value)
    # Plain searches: a regular expression for each row takes longer than writing it.
    breaks = k.contains("\n") | k.contains("\r") | v.contains("\n") | v.contains("\r")
    line = F.when(
        breaks,
        F.raise_error(F.lit("a report key or value holds a line break and cannot be written")),
    ).otherwise(report_line(k, v))
    rows = report.select((k if order is None else order).alias("_key"), line.alias("value"))
    if sort:
        rows = (
            rows.repartition(1).sortWithinPartitions("_key")
            if single_file
            else rows.orderBy("_key")
        )
    rows.select("value").write.mode("overwrite").text(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """``(value)``: the lines of a written report, in no particular order."""
    return spark.read.text(path)


def split_report(lines: DataFrame, first_tab: bool = False) -> DataFrame:
    """``(key, value)`` from report lines.

    Count reports split at the last tab (a name may hold tabs); profile
    reports with cut keys split at the first tab (their values hold tabs).
    """
    v = F.col("value")
    if first_tab:
        key = F.substring_index(v, "\t", 1)
        rest = F.substring(v, F.length(key) + 2, F.length(v))
    else:
        rest = F.substring_index(v, "\t", -1)
        key = F.left(v, F.length(v) - F.length(rest) - 1)
    return lines.select(key.alias("key"), rest.alias("value"))
