"""A clean catalogue of quotes: repeated deliveries merged, copies that were cut short folded into the full quote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelens.operators.lines import valid_lines
from quotelens.sources.folders import read_lines
from quotelens.sources.reports import check_output_path

# A shorter text is too likely to begin another one by chance.
LEAST_CUT = 20


def catalogue(quotes: DataFrame, least_cut: int = LEAST_CUT) -> DataFrame:
    """``(name, text, copies, cut_copies)``: one row per full quote of each author.

    A text of at least ``least_cut`` characters is cut if a longer text of the same author begins
    with it; it folds into the first full one, in byte order, that does.  ``copies``
    counts the quote's own rows and ``cut_copies`` those of texts folded into it, so both add up to
    all rows.  ``quotes`` has ``name`` and ``text``; a null text is a quote of its own.

    In byte order the texts that begin with another one follow it directly, so one
    look ahead finds them.  Such texts share their first ``least_cut`` characters, which
    divides even the most quoted author's texts into small groups.
    """
    entries = quotes.groupBy("name", "text").agg(F.count("*").alias("n"))
    alike = Window.partitionBy("name", F.left("text", F.lit(least_cut))).orderBy("text")
    is_cut = (F.length("text") >= least_cut) & F.coalesce(F.lead("text").over(alike).startswith(F.col("text")), F.lit(False))
    marked = entries.withColumn("is_cut", F.coalesce(is_cut, F.lit(False)))
    onwards = alike.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = F.first(F.when(~F.col("is_cut"), F.col("text")), ignorenulls=True).over(onwards)
    return (
        marked.withColumn("full", full)
        .groupBy("name", F.col("full").alias("text"))
        .agg(
            F.sum(F.when(F.col("is_cut"), 0).otherwise(F.col("n"))).alias("copies"),
            F.sum(F.when(F.col("is_cut"), F.col("n")).otherwise(0)).alias("cut_copies"),
        )
    )


def write_catalogue(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Catalogue all valid lines of a folder of quote files as a table at ``output``, replacing an earlier one.

    ``output`` must not be the input folder, lie in it or hold it.
    """
    check_output_path(spark, output, [input_dir])
    catalogue(valid_lines(read_lines(spark, input_dir))).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)
