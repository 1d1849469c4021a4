"""Parsing saved stage lines back into typed rows.

A profile run keeps two stages on disk so a stopped run can resume:

* pairs stage: ``name<TAB>word``, one line per kept word occurrence;
* counts stage: ``name<TAB>word : <TAB>n``, one line per author and word.

A run that stops while writing leaves damaged lines (cut short, empty, a
missing count).  Damaged lines are dropped, never fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions.text import (
    DEFAULT_MIN_LENGTH,
    has_tab,
    has_two_utf16_units,
    name_before_last_tab,
    text_after_last_tab,
)

# What follows the name and a tab in a counts-stage line: lower-case word, " : ",
# tab, decimal count.  \z anchors at the very end, so a trailing line break
# does not pass.
_COUNTS_ENTRY = "^[a-z]+ : \\t[0-9]+\\z"


def parse_pairs_stage(
    lines: DataFrame, value: str = "value", min_length: int = DEFAULT_MIN_LENGTH
) -> DataFrame:
    """``(name, word)`` from pairs-stage lines; one row per good line.

    A line is good when it has a tab, a name of two or more UTF-16 units
    before the last tab and a word of ``min_length`` or more lower-case
    ASCII letters after it.  Words are not cleaned again.
    """
    v = F.col(value)
    name = name_before_last_tab(v)
    word = text_after_last_tab(v)
    word_ok = word.rlike("^[a-z]{%d,}\\z" % min_length)
    return lines.where(has_tab(v) & has_two_utf16_units(name) & word_ok).select(
        name.alias("name"), word.alias("word")
    )


def parse_counts_stage(lines: DataFrame, value: str = "value") -> DataFrame:
    """``(name, word, n)`` from counts-stage lines; one row per good line.

    ``n`` is read exactly as ``bigint``, also above 2^31; a count that does
    not fit in a bigint makes the line bad.  Repeated lines give repeated
    rows: entries are not summed here.
    """
    v = F.col(value)
    # Names may hold tabs, so the entry is cut off from the end; the regex sees nothing else.
    entry = F.substring_index(v, "\t", -2)
    name = F.left(v, F.length(v) - F.length(entry) - 1)
    parsed = lines.where(entry.rlike(_COUNTS_ENTRY) & (F.length(v) > F.length(entry))).select(
        name.alias("name"),
        F.substring_index(entry, " ", 1).alias("word"),
        F.substring_index(entry, "\t", -1).try_cast("bigint").alias("n"),
    )
    return parsed.where(F.col("n").isNotNull() & has_two_utf16_units(F.col("name")))
