"""Tokenizing and cleaning operators: text column in, one row per token or word out.

All of them are ``Generate`` (explode) over built-in array expressions, so
they stay narrow: no shuffle, and the arrays are built per row on the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions.text import (
    DEFAULT_MIN_LENGTH,
    array_size_or_zero,
    clean_token,
    kept_words,
    letters_and_separators,
    tokens,
)


def tokenize(
    df: DataFrame, text: str = "text", keep: Sequence[str] = ("name",)
) -> DataFrame:
    """One row per raw token: ``keep`` columns plus ``token``.

    Tokens are maximal runs of characters other than space, tab, LF, CR and
    form feed; they are neither cleaned nor lower-cased.  Empty tokens never
    appear, and null text gives no rows.
    """
    return df.select(*keep, F.explode(tokens(text)).alias("token"))


def normalize_tokens(df: DataFrame, token: str = "token") -> DataFrame:
    """Replace ``token`` with ``word``: its ASCII letters, lower-cased.

    A token that cleans to nothing is kept with ``word = ''``.
    """
    cols = [F.col(c) for c in df.columns if c != token]
    return df.select(*cols, clean_token(token).alias("word"))


def drop_short_words(
    df: DataFrame, word: str = "word", min_length: int = DEFAULT_MIN_LENGTH
) -> DataFrame:
    """Keep words of at least ``min_length`` characters; there is no stop-word list."""
    return df.where(F.length(F.col(word)) >= min_length)


def author_words(
    df: DataFrame,
    text: str = "text",
    keep: Sequence[str] = ("name",),
    min_length: int = DEFAULT_MIN_LENGTH,
) -> DataFrame:
    """One row per kept word occurrence: ``keep`` columns plus ``word``.

    Tokenizing, cleaning and dropping short words fused into one expression:
    the text is cleaned once, not once per token, which gives the same rows.
    """
    return df.select(*keep, F.explode(kept_words(text, min_length)).alias("word"))


def quote_word_stats(
    df: DataFrame,
    text: str = "text",
    keep: Sequence[str] = ("record_id",),
    min_length: int = DEFAULT_MIN_LENGTH,
) -> DataFrame:
    """Per record: its ``tokens``, kept ``words`` and ``distinct_words`` counts.

    All three are 0 for null or empty text.  No shuffle: the counts are
    array sizes computed row by row.
    """
    words = kept_words(text, min_length)
    return df.select(
        *keep,
        array_size_or_zero(tokens(text)).alias("tokens"),
        array_size_or_zero(words).alias("words"),
        array_size_or_zero(F.array_distinct(words)).alias("distinct_words"),
    )


def dropped_token_stats(
    df: DataFrame,
    name: str = "name",
    text: str = "text",
    min_length: int = DEFAULT_MIN_LENGTH,
) -> DataFrame:
    """Per author: how many tokens the cleaning rules keep or throw away.

    ``tokens`` = all tokens; ``kept`` = words of ``min_length`` or more
    letters; ``emptied`` = tokens with no ASCII letter; ``short`` = the
    rest.  ``tokens = kept + emptied + short`` always holds.

    Each record is measured with array sizes (a token with a letter is one
    run of letters after deletion), then summed per author with a partial
    aggregate, so a very prolific author costs one row per task, not one
    row per token, in the shuffle.
    """
    letters = letters_and_separators(text)
    per_record = df.select(
        F.col(name).alias("name"),
        array_size_or_zero(tokens(text)).alias("tokens"),
        array_size_or_zero(F.regexp_extract_all(letters, F.lit("[A-Za-z]+"), 0)).alias(
            "with_letters"
        ),
        array_size_or_zero(kept_words(text, min_length)).alias("kept"),
    )
    return per_record.groupBy("name").agg(
        F.sum("tokens").alias("tokens"),
        F.sum("kept").alias("kept"),
        F.sum(F.col("tokens") - F.col("with_letters")).alias("emptied"),
        F.sum(F.col("with_letters") - F.col("kept")).alias("short"),
    )
