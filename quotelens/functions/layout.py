"""Column expressions for the plain-text report layouts.

Reports are ``key<TAB>value`` lines.  The layouts below are fixed; every
space matters, and the sink writes exactly one tab between key and value.

==================  =============================  ==========================
table               key                            value
==================  =============================  ==========================
quote counts        name                           `` : `` + n
word counts         word                           `` : `` + n
pairs stage         name                           word
counts stage        name + tab + word + `` : ``    n
profile report      name + ``=>``                  ``word : <TAB>n`` entries
                                                   joined by ``, ``
==================  =============================  ==========================
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelens.functions.text import as_column

# Separator between a label and its count in the count reports.
COUNT_SEPARATOR = " : "
# Marker after the name in a profile line.
PROFILE_MARKER = "=>"
# Separator between the entries of a profile line.
ENTRY_SEPARATOR = ", "


def count_value(n: str | Column) -> Column:
    """`` : n`` as used by the quote-count and word-count reports."""
    return F.concat(F.lit(COUNT_SEPARATOR), as_column(n).cast("string"))


def counts_stage_key(name: str | Column, word: str | Column) -> Column:
    """``name<TAB>word : `` as used by the counts stage."""
    return F.concat(as_column(name), F.lit("\t"), as_column(word), F.lit(COUNT_SEPARATOR))


def profile_entry(word: str | Column, n: str | Column) -> Column:
    """``word : <TAB>n``, one entry of a profile line."""
    return F.concat(as_column(word), F.lit(COUNT_SEPARATOR + "\t"), as_column(n).cast("string"))


def profile_key(name: str | Column) -> Column:
    return F.concat(as_column(name), F.lit(PROFILE_MARKER))


def render_profile(words: str | Column) -> Column:
    """Join a sorted ``array<struct<word, n>>`` into one profile value."""
    return F.array_join(
        F.transform(as_column(words), lambda e: profile_entry(e["word"], e["n"])),
        ENTRY_SEPARATOR,
    )


def report_line(key: str | Column, value: str | Column) -> Column:
    return F.concat(as_column(key), F.lit("\t"), as_column(value))
