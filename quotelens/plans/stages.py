"""Reading the saved stages of an earlier profile run (``stage_*_lines`` tables).

Each stage table holds the lines of the stage files as read:
``(value, stage_file)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.operators import stages as S
from quotelens.operators.counts import count_pairs
from quotelens.plans.tables import table


def read_saved_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(name, word)`` for every good pairs-stage line."""
    return S.parse_pairs_stage(table(spark, base_dir, "stage_pair_lines").select("value"))


def read_saved_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(name, word, n)`` for every good counts-stage line."""
    return S.parse_counts_stage(table(spark, base_dir, "stage_count_lines").select("value"))


def stage_consistency_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(name, word, pairs_n, counts_n)`` wherever the two saved stages disagree.

    ``pairs_n`` counts the good pairs-stage lines of a name and word;
    ``counts_n`` sums the good counts-stage lines (a stage file written twice
    shows up as a doubled count).  Missing on one side is null.  An empty
    result means a stopped run may resume from either stage.
    """
    pairs = count_pairs(read_saved_pairs(spark, base_dir)).withColumnRenamed("n", "pairs_n")
    saved = read_saved_counts(spark, base_dir).groupBy("name", "word").agg(
        F.sum("n").alias("counts_n")
    )
    joined = pairs.join(saved, ["name", "word"], "full_outer")
    return joined.where(~F.col("pairs_n").eqNullSafe(F.col("counts_n"))).select(
        "name", "word", "pairs_n", "counts_n"
    )


# ---------------------------------------------------------------------------
# Plain-SQL statements of the results above.

READ_SAVED_PAIRS_SQL = """
WITH split AS (
  SELECT value,
         regexp_extract(value, '(?s)^(.*)\\t', 1) AS name,
         regexp_extract(value, '[^\\t]*$') AS word
  FROM stage_pair_lines
)
SELECT name, word FROM split
WHERE strpos(value, chr(9)) > 0
  AND (length(name) >= 2 OR strlen(name) = 4)
  AND regexp_full_match(word, '[a-z]{4,}')
"""

READ_SAVED_COUNTS_SQL = """
WITH parsed AS (
  SELECT regexp_extract(value, '(?s)^(.*)\\t([a-z]+) : \\t([0-9]+)$', 1) AS name,
         regexp_extract(value, '(?s)^(.*)\\t([a-z]+) : \\t([0-9]+)$', 2) AS word,
         TRY_CAST(regexp_extract(value, '(?s)^(.*)\\t([a-z]+) : \\t([0-9]+)$', 3) AS BIGINT) AS n,
         regexp_matches(value, '(?s)^(.*)\\t([a-z]+) : \\t([0-9]+)$') AS shape
  FROM stage_count_lines
)
SELECT name, word, n FROM parsed
WHERE shape AND n IS NOT NULL AND (length(name) >= 2 OR strlen(name) = 4)
"""

STAGE_CONSISTENCY_REPORT_SQL = """
WITH split AS (
  SELECT value,
         regexp_extract(value, '(?s)^(.*)\\t', 1) AS name,
         regexp_extract(value, '[^\\t]*$') AS word
  FROM stage_pair_lines
),
pairs AS (
  SELECT name, word, count(*) AS pairs_n FROM split
  WHERE strpos(value, chr(9)) > 0 AND (length(name) >= 2 OR strlen(name) = 4)
    AND regexp_full_match(word, '[a-z]{4,}')
  GROUP BY name, word
),
parsed AS (
  SELECT regexp_extract(value, '(?s)^(.*)\\t([a-z]+) : \\t([0-9]+)$', 1) AS name,
         regexp_extract(value, '(?s)^(.*)\\t([a-z]+) : \\t([0-9]+)$', 2) AS word,
         TRY_CAST(regexp_extract(value, '(?s)^(.*)\\t([a-z]+) : \\t([0-9]+)$', 3) AS BIGINT) AS n,
         regexp_matches(value, '(?s)^(.*)\\t([a-z]+) : \\t([0-9]+)$') AS shape
  FROM stage_count_lines
),
saved AS (
  SELECT name, word, CAST(sum(n) AS BIGINT) AS counts_n FROM parsed
  WHERE shape AND n IS NOT NULL AND (length(name) >= 2 OR strlen(name) = 4)
  GROUP BY name, word
)
SELECT coalesce(p.name, s.name) AS name, coalesce(p.word, s.word) AS word, p.pairs_n, s.counts_n
FROM pairs p FULL OUTER JOIN saved s ON p.name = s.name AND p.word = s.word
WHERE p.pairs_n IS DISTINCT FROM s.counts_n
"""
