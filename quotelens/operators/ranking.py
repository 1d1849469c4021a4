"""Ranking operators: most used and most distinctive words.

Top-k per group is a ``row_number`` window followed by a rank filter;
Spark turns that filter into a per-task group limit before the shuffle
(``WindowGroupLimit``), so only k rows per author and task move.  The
global top-k is a ``TakeOrderedAndProject``: each task keeps its best k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.session import materialize

# Logarithms of scores that agree to this many decimals are equal.
TIE_DECIMALS = 12


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, word, n)``: the k most used words, ties by word bytes."""
    best = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc()))
    )
    return ranked.select(F.col("rank").cast("int"), "word", "n")


def top_words_per_author(counts: DataFrame, k: int = 10) -> DataFrame:
    """``(name, rank, word, n)``: each author's k most used words, ties by word bytes."""
    w = Window.partitionBy("name").orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("name", F.col("rank").cast("int"), "word", "n")


def distinctive_words(counts: DataFrame, k: int = 5) -> DataFrame:
    """``(name, rank, word, score)``: each author's k most distinctive words.

    ``score = n(a, w) / t(a) * ln(A / df(w))`` where ``t(a)`` is the author's
    kept word total, ``df(w)`` the number of authors using w and ``A`` the
    number of authors with a word.  Zero scores still rank; ties go to the
    smaller word.  ``A`` is a scalar subquery, evaluated once.  The counts
    feed three branches, so they are materialized once first.
    """
    counts = materialize(counts)
    totals = counts.groupBy("name").agg(F.sum("n").alias("t"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    authors = totals.select(F.count(F.lit(1))).scalar()
    scored = (
        counts.join(totals, "name")
        .join(spread, "word")
        .select(
            "name",
            "word",
            (F.col("n") / F.col("t") * F.log(authors / F.col("df"))).alias("score"),
        )
    )
    # Scores equal up to rounding are ties.
    level = F.when(F.col("score") > 0, F.round(F.log("score"), TIE_DECIMALS))
    w = Window.partitionBy("name").orderBy(level.desc_nulls_last(), F.col("word").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("name", F.col("rank").cast("int"), "word", "score")
