"""Ranked search: many requests answered at once with their most relevant texts (BM25)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions.text import DEFAULT_MIN_LENGTH, kept_words
from quotelens.session import materialize

# Scores are ranked by sums in these units, so that equally relevant texts tie whatever the order of addition.
_UNITS = 10**12


def search(
    texts: DataFrame,
    requests: DataFrame,
    top: int = 10,
    saturation: float = 1.2,
    length_weight: float = 0.75,
    min_length: int = DEFAULT_MIN_LENGTH,
) -> DataFrame:
    """``(request, rank, id, score)``: the ``top`` most relevant texts of each request, best first.

    ``texts`` has a unique ``id`` and ``text``; only texts with a kept word can be found, and they alone
    count for how rare a word is and how long a text is.  ``requests`` has one row per
    ``(request, word)``; repeated words count once.  A text scores the sum over the request's
    words of ``ln(1 + (N - d + 0.5) / (d + 0.5)) * f * (s + 1) / (f + s * (1 - w + w * L / A))``: N texts,
    d with the word, f times in this one, which has L words where A is the mean.  Ties go to the smaller id.

    Only words that someone asks for leave their texts.  A text meets all requests for a word in
    one row, so a common word is as many rows as texts hold it, which adaptive execution
    can split; ranks are cut to ``top`` within each task before texts of a request meet.
    """
    words = kept_words("text", min_length)
    sized = texts.select("id", words.alias("words")).where(F.size("words") > 0)
    totals = sized.agg(F.count("*").alias("texts"), F.avg(F.size("words")).alias("mean")).first()
    wanted = requests.select("request", "word").where(F.col("word").isNotNull()).distinct()
    asking = wanted.groupBy("word").agg(F.collect_list("request").alias("requests"))

    postings = (
        sized.select("id", F.size("words").alias("length"), F.explode("words").alias("word"))
        .join(wanted.select("word").distinct(), "word", "left_semi")
        .groupBy("id", "length", "word")
        .agg(F.count("*").alias("f"))
    )
    found = materialize(postings.join(asking, "word"))
    holders = found.groupBy("word").agg(F.count("*").alias("d"))

    rarity = F.log(1 + (F.lit(totals["texts"]) - F.col("d") + 0.5) / (F.col("d") + 0.5))
    longer = 1 - length_weight + length_weight * F.col("length") / F.lit(totals["mean"])
    score = rarity * F.col("f") * (saturation + 1) / (F.col("f") + saturation * longer)
    scored = (
        found.join(holders, "word")
        .select("id", F.explode("requests").alias("request"), score.alias("score"))
        .groupBy("request", "id")
        .agg(F.sum("score").alias("score"), F.sum(F.round(F.col("score") * _UNITS).cast("long")).alias("units"))
    )
    best = Window.partitionBy("request").orderBy(F.desc("units"), "id")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("request", "rank", "id", "score")
