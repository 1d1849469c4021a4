"""Operators on raw quote lines (``name<TAB>quote`` strings).

These are narrow transformations: projections and filters that Catalyst
fuses into the scan's code-generated stage, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions.text import (
    has_tab,
    has_two_utf16_units,
    name_before_last_tab,
    text_after_last_tab,
)


def split_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``name`` and ``text``: the parts before and after the last tab.

    A value with no tab gives ``name = ''`` and ``text = value``; a trailing
    tab gives ``text = ''``.  Nothing is trimmed.  Other columns are kept.
    """
    v = F.col(value)
    return df.withColumn("text", text_after_last_tab(v)).withColumn(
        "name", name_before_last_tab(v)
    )


def valid_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Split lines and keep the well-formed ones.

    A line is kept when it holds a tab and its name has at least two UTF-16
    code units.  Whitespace counts, so ``' X'`` passes; a single emoji
    passes; a single accented letter does not.
    """
    return split_lines(df, value).where(
        has_tab(F.col(value)) & has_two_utf16_units(F.col("name"))
    )


def rejected_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """The malformed lines that :func:`valid_lines` drops, with the reason.

    ``reason`` is ``no_tab`` or ``short_name`` (under two UTF-16 units before
    the last tab).  The value is kept unchanged.
    """
    v = F.col(value)
    name = name_before_last_tab(v)
    reason = (
        F.when(~has_tab(v), F.lit("no_tab"))
        .when(~has_two_utf16_units(name), F.lit("short_name"))
        .otherwise(F.lit(None).cast("string"))
    )
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())
