"""Approximate statistics with bounded error and bounded memory per task.

* distinct words: HyperLogLog sketches (``hll_sketch_agg``, Apache
  DataSketches).  A group holds at most ``2^lg_k`` small registers, and far
  less while its cardinality is small (the sketch keeps exact coupons
  until it fills), so small groups stay essentially exact.  Tasks merge
  sketches, never words.
* quantiles of words per quote: Greenwald-Khanna summaries
  (``percentile_approx``), merged across tasks.
* heavy hitters: mergeable Misra-Gries summaries.  Each task keeps at most
  ``k`` counters, so only ``k`` rows per task reach the shuffle however
  long the tail of rare words is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions.text import DEFAULT_MIN_LENGTH, word_count_expr
from quotelens.operators.words import author_words


def approx_vocabulary_size(
    df: DataFrame, text: str = "text", lg_k: int = 18, min_length: int = DEFAULT_MIN_LENGTH
) -> DataFrame:
    """One row: ``distinct_words``, the estimated number of distinct kept words.

    ``lg_k = 18`` gives a relative standard error near 0.2% from a 128 KiB
    sketch, whatever the vocabulary size.
    """
    words = author_words(df, text=text, keep=(), min_length=min_length)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k))
    return words.agg(estimate.cast("double").alias("distinct_words"))


def approx_distinct_words_per_author(
    df: DataFrame,
    name: str = "name",
    text: str = "text",
    lg_k: int = 14,
    min_length: int = DEFAULT_MIN_LENGTH,
) -> DataFrame:
    """``(name, distinct_words)``: estimated vocabulary size of each author with a word.

    ``lg_k = 14`` bounds each author's sketch at 8 KiB with a relative
    standard error near 0.8%; the partial aggregate merges sketches per
    task, so a prolific author costs one sketch per task in the shuffle.
    """
    words = author_words(df, text=text, keep=(name,), min_length=min_length)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k))
    return words.groupBy(F.col(name).alias("name")).agg(
        estimate.cast("double").alias("distinct_words")
    )


def approx_words_per_quote_quantiles(
    df: DataFrame,
    name: str = "name",
    text: str = "text",
    accuracy: int = 1000,
    min_length: int = DEFAULT_MIN_LENGTH,
) -> DataFrame:
    """``(name, p50, p90)``: approximate median and 90th percentile of kept words per quote.

    The rank error is at most ``1 / accuracy`` of the author's quotes
    (0.1% by default), and each author's summary holds on the order of
    ``accuracy`` entries however many quotes the author has.  Every record
    counts; a null text has 0 words.
    """
    per_quote = df.select(F.col(name).alias("name"), word_count_expr(text, min_length).alias("k"))
    q = F.percentile_approx("k", [0.5, 0.9], accuracy)
    return per_quote.groupBy("name").agg(q.alias("q")).select(
        "name",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
    )


def heavy_hitters(
    words: DataFrame,
    support: float = 0.001,
    error: float = 0.0001,
    word: str = "word",
) -> DataFrame:
    """``(word, n)``: every word making up at least ``support`` of all occurrences.

    Spark's frequent-items sketch overcounts a word by at most ``3.5 / m`` of all
    occurrences, where ``m`` is the size of its table, a power of two of which three
    quarters are used.  ``m`` is chosen so that this is within ``error``: no word at
    ``support`` is missed and none below ``support - error`` is reported.
    """
    table = 1 << math.ceil(math.log2(3.5 / error))
    most = math.ceil(1 / (support - error))
    found = words.agg(
        F.call_function("approx_top_k", F.col(word), F.lit(most), F.lit(table * 3 // 4)).alias("top"), F.count(word).alias("total")
    ).select("total", F.explode("top").alias("top"))
    return found.where(F.col("top.count") >= support * F.col("total")).select(
        F.col("top.item").alias("word"), F.col("top.count").alias("n")
    )
