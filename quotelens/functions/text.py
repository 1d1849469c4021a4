"""Column expressions for the quote text rules.

A quote line is ``name<TAB>quote``.  It splits at its *last* tab, and it is
well formed when a tab is present and the name holds at least two UTF-16
code units.  A quote's text is cut into tokens at five separator characters
only; a token's word keeps nothing but its ASCII letters, lower-cased, and
words shorter than a minimum length (four letters by default) are dropped.

Everything here is a built-in Spark SQL expression, so the rules run inside
whole-stage code generation on the executors and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The token separators: space, tab, line feed, carriage return, form feed.
# Vertical tab and no-break space are not separators; they stay inside the
# token and cleaning deletes them, so their neighbours fuse into one word.
TOKEN_SEPARATORS = " \t\n\r\f"

DEFAULT_MIN_LENGTH = 4

_TOKEN_PATTERN = "[^ \\t\\n\\r\\f]+"
_NOT_ASCII_LETTER = "[^A-Za-z]"
# Everything but ASCII letters and the separators.  Java matches these ranges several times
# faster than the negated class, and this pattern runs over every text.
_NOT_LETTER_OR_SEPARATOR = "[\\x00-\\x08\\x0B\\x0E-\\x1F!-@\\[-`{-\\x{10FFFF}]+"


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_after_last_tab(value: str | Column) -> Column:
    """Everything after the last tab; the whole value when there is no tab."""
    return F.substring_index(as_column(value), "\t", -1)


def name_before_last_tab(value: str | Column) -> Column:
    """Everything before the last tab; '' when there is no tab.

    Earlier tabs stay in the name, and nothing is trimmed.
    """
    v = as_column(value)
    return F.left(v, F.length(v) - F.length(text_after_last_tab(v)) - 1)


def has_tab(value: str | Column) -> Column:
    return F.instr(as_column(value), "\t") > 0


def has_two_utf16_units(s: str | Column) -> Column:
    """True when the string holds two or more UTF-16 code units.

    Spark counts code points.  One code point is two UTF-16 units exactly
    when it lies outside the Basic Multilingual Plane, which is when its
    UTF-8 form takes four bytes.  Null stays null, so a filter drops it.
    """
    c = as_column(s)
    return (F.length(c) >= 2) | (F.octet_length(c) == 4)


def is_valid_line(value: str | Column) -> Column:
    """A line is valid when it has a tab and a name of two or more UTF-16 units."""
    v = as_column(value)
    return has_tab(v) & has_two_utf16_units(name_before_last_tab(v))


def tokens(text: str | Column) -> Column:
    """Array of the raw tokens of a text; null text gives null, so no rows."""
    return F.regexp_extract_all(as_column(text), F.lit(_TOKEN_PATTERN), 0)


def clean_token(token: str | Column) -> Column:
    """Delete every character but ASCII letters, then lower-case.

    Deleting first matters: the Kelvin sign and the dotted capital I would
    otherwise lower-case into ASCII letters.
    """
    return F.lower(F.regexp_replace(as_column(token), _NOT_ASCII_LETTER, ""))


def letters_and_separators(text: str | Column) -> Column:
    """The text with everything but ASCII letters and separators deleted.

    Each maximal run of letters in the result is exactly one token's
    cleaned word, in token order, so cleaning can run once per text rather
    than once per token.
    """
    return F.regexp_replace(as_column(text), _NOT_LETTER_OR_SEPARATOR, "")


def kept_words(text: str | Column, min_length: int = DEFAULT_MIN_LENGTH) -> Column:
    """Array of the kept words of a text, one entry per occurrence.

    Equal to tokenizing, cleaning each token and dropping words shorter than
    ``min_length``, done one after another.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    pattern = "[a-z]{%d,}" % min_length
    return F.regexp_extract_all(F.lower(letters_and_separators(text)), F.lit(pattern), 0)


def word_count_expr(text: str | Column, min_length: int = DEFAULT_MIN_LENGTH) -> Column:
    """Number of kept words in a text; 0 for null."""
    return array_size_or_zero(kept_words(text, min_length))


def array_size_or_zero(arr: Column) -> Column:
    """Size of an array as bigint, 0 when the array is null."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("bigint")
