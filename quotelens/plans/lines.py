"""Line-level checks over the raw quote lines (``quote_lines``) of a dataset folder.

``quote_lines`` holds every line of every input file as read:
``(file_id, offset, value)``.  A value splits at its last tab into name and
text; it is valid when it has a tab and a name of two or more UTF-16 units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelens.operators import duplicates as D
from quotelens.operators import lines as L
from quotelens.plans.tables import spread, table
from quotelens.session import shared_folder


def _lines(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    cols = columns or ("file_id", "offset", "value")
    return table(spark, base_dir, "quote_lines").select(*cols)


def split_quote_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line split at its last tab into name and text, nothing trimmed."""
    return L.split_lines(_lines(spark, base_dir)).select("file_id", "offset", "name", "text")


def valid_quote_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The well-formed lines, split into name and text."""
    return L.valid_lines(_lines(spark, base_dir)).select("file_id", "offset", "name", "text")


def rejected_quote_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The malformed lines with the reason each is dropped."""
    return L.rejected_lines(_lines(spark, base_dir))


def quarantine_rejected_lines(
    spark: SparkSession, base_dir: str, quarantine_path: str
) -> DataFrame:
    """Write the rejected lines to a Parquet quarantine table and read it back.

    The table at ``quarantine_path`` is replaced; the returned DataFrame
    reads what was written, so later steps see exactly the stored rows.
    """
    rejected_quote_lines(spark, base_dir).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def quarantined_quote_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rejected lines, stored in a new quarantine table under the shared checkpoint folder."""
    return quarantine_rejected_lines(spark, base_dir, shared_folder(spark, "quarantine"))


def repeated_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact (name, text) pairs on two or more valid lines, with copies and files."""
    valid = L.valid_lines(spread(_lines(spark, base_dir, "file_id", "value")))
    return D.repeated_quotes(valid)


def name_variant_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Author names that differ only in case or surrounding spaces."""
    valid = L.valid_lines(_lines(spark, base_dir, "value"))
    return D.name_variants(valid)


def near_duplicate_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per author, pairs of different quotes whose word sets nearly coincide."""
    valid = L.valid_lines(spread(_lines(spark, base_dir, "value")))
    return D.near_duplicate_quotes(valid.select("name", "text"))


def quote_reuse_across_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quote texts filed under two or more different authors, a sign of misattribution."""
    valid = L.valid_lines(spread(_lines(spark, base_dir, "file_id", "value")))
    return D.shared_quotes(valid.select("file_id", "name", "text"))


# ---------------------------------------------------------------------------
# Plain-SQL statements of the results above.

SPLIT_LINES_SQL = """
split AS (
  SELECT file_id, "offset", value,
         regexp_extract(value, '(?s)^(.*)\\t', 1) AS name,
         regexp_extract(value, '[^\\t]*$') AS text
  FROM quote_lines
),
valid AS (
  SELECT * FROM split
  WHERE strpos(value, chr(9)) > 0 AND (length(name) >= 2 OR strlen(name) = 4)
)
"""

SPLIT_QUOTE_LINES_SQL = "WITH " + SPLIT_LINES_SQL + 'SELECT file_id, "offset", name, text FROM split'

VALID_QUOTE_LINES_SQL = "WITH " + SPLIT_LINES_SQL + 'SELECT file_id, "offset", name, text FROM valid'

REJECTED_QUOTE_LINES_SQL = (
    "WITH "
    + SPLIT_LINES_SQL
    + """SELECT file_id, "offset", value,
       CASE WHEN strpos(value, chr(9)) = 0 THEN 'no_tab' ELSE 'short_name' END AS reason
FROM split
WHERE NOT (strpos(value, chr(9)) > 0 AND (length(name) >= 2 OR strlen(name) = 4))"""
)

REPEATED_QUOTES_SQL = (
    "WITH "
    + SPLIT_LINES_SQL
    + """SELECT name, text, count(*) AS copies, count(DISTINCT file_id) AS files
FROM valid GROUP BY name, text HAVING count(*) >= 2"""
)

NAME_VARIANT_REPORT_SQL = (
    "WITH "
    + SPLIT_LINES_SQL
    + """SELECT lower(trim(name, ' ')) AS folded,
       list(DISTINCT name ORDER BY name COLLATE C) AS variants,
       count(*) AS lines
FROM valid GROUP BY lower(trim(name, ' ')) HAVING count(DISTINCT name) >= 2"""
)

QUOTE_REUSE_ACROSS_AUTHORS_SQL = (
    "WITH "
    + SPLIT_LINES_SQL
    + """,
worded AS (
  SELECT * FROM valid
  WHERE len(regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z \\t\\n\\r\\f]', '', 'g')), '[a-z]{4,}')) >= 1
)
SELECT text, list(DISTINCT name ORDER BY name COLLATE C) AS authors, count(*) AS lines,
       count(DISTINCT file_id) AS files
FROM worded GROUP BY text HAVING count(DISTINCT name) >= 2"""
)

NEAR_DUPLICATE_QUOTES_SQL = (
    "WITH "
    + SPLIT_LINES_SQL
    + """,
entries AS (
  SELECT DISTINCT name, text,
         list_distinct(regexp_extract_all(
           lower(regexp_replace(text, '[^A-Za-z \\t\\n\\r\\f]', '', 'g')), '[a-z]{4,}')) AS words
  FROM valid
),
sets AS (SELECT * FROM entries WHERE len(words) >= 5),
scored AS (
  SELECT a.name, a.text AS text1, b.text AS text2,
         CAST(len(list_intersect(a.words, b.words)) AS DOUBLE)
           / (len(a.words) + len(b.words) - len(list_intersect(a.words, b.words))) AS jaccard
  FROM sets a JOIN sets b ON a.name = b.name AND a.text < b.text
)
SELECT name, text1, text2, jaccard FROM scored WHERE jaccard >= 0.8"""
)
