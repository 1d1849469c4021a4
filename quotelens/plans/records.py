"""Word statistics over a quote table (``quote_records``) in a dataset folder.

Every function takes ``(spark, base_dir)`` and returns a lazy DataFrame.
A record counts when its author is not null and has two or more UTF-16
code units; names stay exact bytes.  Every record counts, redelivered
copies again.  Words are the kept words of :mod:`quotelens.functions.text`.

The ``*_SQL`` constants state the same results in plain SQL over the
table, written independently (tokens split and cleaned one by one); the
tests compare each query with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.functions.text import has_two_utf16_units, kept_words
from quotelens.functions.time import utc_month, utc_wall_clock
from quotelens.operators import attribution as A
from quotelens.operators import cooccurrence as O
from quotelens.operators import counts as C
from quotelens.operators import ranking as R
from quotelens.operators import reports as P
from quotelens.operators import similarity as M
from quotelens.operators import sketches as K
from quotelens.operators import words as W
from quotelens.operators.duplicates import fold_name, variant_similarity
from quotelens.operators.records import valid_records
from quotelens.plans.tables import spread, table
from quotelens.session import materialize


def valid_quote_records(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    cols = columns or ("record_id", "name", "text")
    return valid_records(spread(table(spark, base_dir, "quote_records").select(*cols)))


def _pairs(spark, base_dir):
    return W.author_words(valid_quote_records(spark, base_dir, "name", "text"))


def _pair_counts(spark, base_dir):
    return C.count_pairs(_pairs(spark, base_dir))


def _word_counts(spark, base_dir):
    return C.word_counts(valid_quote_records(spark, base_dir, "text"))


def author_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per kept word occurrence with its author."""
    return _pairs(spark, base_dir)


def quote_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid records per author."""
    return C.quote_counts(valid_quote_records(spark, base_dir, "name"))


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each kept word over all authors."""
    return _word_counts(spark, base_dir)


def author_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each kept word per author."""
    return _pair_counts(spark, base_dir)


def author_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per author with a kept word: the sorted (word, n) profile."""
    return C.author_profiles(_pair_counts(spark, base_dir))


def tokenize_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per raw token of each valid record."""
    return W.tokenize(valid_quote_records(spark, base_dir), keep=("record_id", "name"))


def normalize_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw token cleaned to its lower-case ASCII letters, empty words kept."""
    return W.normalize_tokens(tokenize_quotes(spark, base_dir))


def drop_short_words(spark: SparkSession, base_dir: str, min_length: int = 4) -> DataFrame:
    """Cleaned words of at least ``min_length`` letters, one row per token."""
    return W.drop_short_words(normalize_tokens(spark, base_dir), min_length=min_length)


def quote_word_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per valid record: token, kept word and distinct word counts."""
    return W.quote_word_stats(valid_quote_records(spark, base_dir, "record_id", "name", "text"))


def dropped_token_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per author: tokens, kept words, tokens emptied by cleaning, words too short."""
    return W.dropped_token_stats(valid_quote_records(spark, base_dir, "name", "text"))


def sorted_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The word-count report in byte order of word, with each line's position."""
    return P.sorted_report(P.format_counts(_word_counts(spark, base_dir), key="word"))


def format_count_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quote counts in the report layout ``name`` / `` : n``."""
    return P.format_counts(quote_counts(spark, base_dir), key="name")


def format_author_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-author word counts in the counts-stage layout."""
    return P.format_author_word_counts(_pair_counts(spark, base_dir))


def format_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile line per author, full names."""
    return P.format_profiles(_pair_counts(spark, base_dir))


def format_profile_report_truncated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile lines with cut keys; names that coincide after the cut merge."""
    return P.format_profiles_truncated(_pair_counts(spark, base_dir))


def top_words(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k most used words over all records."""
    return R.top_words(_word_counts(spark, base_dir), k)


def top_words_per_author(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Each author's k most used words."""
    return R.top_words_per_author(_pair_counts(spark, base_dir), k)


def distinctive_words_per_author(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Each author's k most distinctive words by tf times inverse author frequency."""
    return R.distinctive_words(_pair_counts(spark, base_dir), k)


def author_vocabulary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per author: quotes, kept occurrences, distinct words and their ratio."""
    return C.author_vocabulary_stats(valid_quote_records(spark, base_dir, "name", "text"))


def word_author_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each word with every author using it, most frequent users first."""
    return C.word_author_index(_pair_counts(spark, base_dir))


def word_quote_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per word: records holding it and its occurrences."""
    return C.word_quote_frequency(valid_quote_records(spark, base_dir, "text"))


def word_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every pair of words, the records holding both."""
    return O.word_cooccurrence(valid_quote_records(spark, base_dir, "text"))


def approx_vocabulary_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct kept words over all records, within 2%."""
    return K.approx_vocabulary_size(valid_quote_records(spark, base_dir, "text"))


def approx_distinct_words_per_author(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated vocabulary size of each author, within 5%."""
    return K.approx_distinct_words_per_author(valid_quote_records(spark, base_dir, "name", "text"))


def approx_words_per_quote_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per author: approximate median and 90th percentile of kept words per record."""
    return K.approx_words_per_quote_quantiles(valid_quote_records(spark, base_dir, "name", "text"))


def heavy_hitter_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words making up at least one in a thousand kept occurrences, approximate counts."""
    words = W.author_words(valid_quote_records(spark, base_dir, "text"), keep=())
    return K.heavy_hitters(words, support=0.001, error=0.0001)


def author_profile_similarity(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Each author's k most alike other authors by cosine of word counts."""
    return M.top_similar_authors(_pair_counts(spark, base_dir), k)


def author_similarity_groups(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Authors linked by cosine similarity of at least ``threshold``, grouped transitively."""
    return M.similarity_groups(_pair_counts(spark, base_dir), threshold)


def author_attribution(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Predict the author of held-out records from the word use of the others.

    Records with at least one kept word take part.  Those whose
    ``record_id`` is a multiple of ``folds`` are held out (one row per
    record_id); the rest train a naive Bayes model over all words,
    labelled by name.
    """
    records = valid_quote_records(spark, base_dir, "record_id", "name", "text")
    worded = materialize(records.where(F.size(kept_words("text")) > 0))
    held_out = F.col("record_id") % folds == 0
    weights = A.train_naive_bayes(worded.where(~held_out))
    tests = worded.where(held_out).dropDuplicates(["record_id"])
    words = W.author_words(
        tests.select(F.col("record_id").cast("string").alias("quote"), "text"), keep=("quote",)
    )
    predicted = A.predict_authors(words, weights)
    return predicted.select(F.col("quote").cast("bigint").alias("record_id"), "name")


def word_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per kept word: when it was first captured (UTC wall clock) and by which author.

    Ties on the capture time go to the smaller name.  One aggregate keyed
    by word with a partial step, so a common word costs one row per task.
    """
    records = valid_quote_records(spark, base_dir, "name", "text", "captured_at")
    words = W.author_words(records, keep=("name", "captured_at"))
    first = words.groupBy("word").agg(
        F.min(F.struct("captured_at", "name")).alias("first"),
        F.count(F.lit(1)).alias("n"),
    )
    return first.select(
        "word",
        utc_wall_clock(F.col("first.captured_at")).alias("first_seen"),
        F.col("first.name").alias("first_author"),
        "n",
    )


def feed_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: how many rows arrive, and how many are invalid, empty, repeated or late.

    ``redelivered`` counts rows beyond the first of each record id;
    ``late_loads`` counts rows loaded more than a day after capture.
    """
    rows = spread(
        table(spark, base_dir, "quote_records").select(
            "record_id", "name", "text", "feed", "captured_at", "loaded_at"
        )
    )
    valid = F.col("name").isNotNull() & has_two_utf16_units(F.col("name"))
    late = F.unix_micros("loaded_at") - F.unix_micros("captured_at") > F.lit(86_400_000_000)
    return rows.groupBy("feed").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(valid, F.lit(1))).alias("valid"),
        F.count(F.when(F.col("name").isNull(), F.lit(1))).alias("null_names"),
        F.count(F.when(F.col("name").isNotNull() & ~valid, F.lit(1))).alias("short_names"),
        F.count(F.when(F.col("text").isNull(), F.lit(1))).alias("null_texts"),
        (F.count(F.lit(1)) - F.countDistinct("record_id")).alias("redelivered"),
        F.count(F.when(late, F.lit(1))).alias("late_loads"),
    )


def author_name_merge_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spellings of one author name (case, surrounding spaces) with evidence for merging.

    Per spelling: its quotes and the cosine similarity of its word counts
    with the other spellings' combined counts.  A high similarity supports
    filing the spellings under one author.
    """
    records = valid_quote_records(spark, base_dir, "name", "text")
    quotes = C.quote_counts(records).withColumnRenamed("n", "quotes")
    folded_quotes = quotes.select(fold_name(F.col("name")).alias("folded"), "name", "quotes")
    shared = folded_quotes.groupBy("folded").agg(F.count(F.lit(1)).alias("spellings")).where(
        F.col("spellings") >= 2
    )
    similarity = variant_similarity(_pair_counts(spark, base_dir))
    return (
        folded_quotes.join(shared, "folded", "left_semi")
        .join(similarity, ["folded", "name"], "left")
        .select(
            "folded",
            "name",
            "quotes",
            F.coalesce(F.col("similarity"), F.lit(0.0)).alias("similarity"),
        )
    )


def author_vocabulary_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per author and UTC month of capture: distinct words used and words new to the author."""
    records = valid_quote_records(spark, base_dir, "name", "text", "captured_at")
    words = W.author_words(
        records.withColumn("month", utc_month("captured_at")),
        keep=("name", "month"),
    )
    return C.vocabulary_growth(words, period="month")


# ---------------------------------------------------------------------------
# Plain-SQL statements of the results above.

VALID_RECORDS_SQL = """
valid AS (
  SELECT record_id, name, text, row_number() OVER () AS row_key
  FROM quote_records
  WHERE name IS NOT NULL AND (length(name) >= 2 OR strlen(name) = 4)
),
toks AS (
  SELECT row_key, record_id, name, unnest(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+')) AS token
  FROM valid
),
raw_tokens AS (SELECT * FROM toks WHERE token <> ''),
cleaned AS (
  SELECT row_key, record_id, name, token, lower(regexp_replace(token, '[^A-Za-z]', '', 'g')) AS word
  FROM raw_tokens
),
kept AS (SELECT row_key, record_id, name, word FROM cleaned WHERE length(word) >= 4),
pair_counts AS (SELECT name, word, count(*) AS n FROM kept GROUP BY name, word),
word_totals AS (SELECT word, count(*) AS n FROM kept GROUP BY word)
"""

AUTHOR_WORDS_SQL = "WITH " + VALID_RECORDS_SQL + "SELECT name, word FROM kept"

QUOTE_COUNTS_SQL = "WITH " + VALID_RECORDS_SQL + "SELECT name, count(*) AS n FROM valid GROUP BY name"

WORD_COUNTS_SQL = "WITH " + VALID_RECORDS_SQL + "SELECT word, n FROM word_totals"

AUTHOR_WORD_COUNTS_SQL = "WITH " + VALID_RECORDS_SQL + "SELECT name, word, n FROM pair_counts"

AUTHOR_PROFILES_SQL = (
    "WITH "
    + VALID_RECORDS_SQL
    + """SELECT name, list({'word': word, 'n': n} ORDER BY word) AS words
FROM pair_counts GROUP BY name"""
)

TOKENIZE_QUOTES_SQL = "WITH " + VALID_RECORDS_SQL + "SELECT record_id, name, token FROM raw_tokens"

NORMALIZE_TOKENS_SQL = "WITH " + VALID_RECORDS_SQL + "SELECT record_id, name, word FROM cleaned"

DROP_SHORT_WORDS_SQL = "WITH " + VALID_RECORDS_SQL + "SELECT record_id, name, word FROM kept"

QUOTE_WORD_STATS_SQL = (
    "WITH "
    + VALID_RECORDS_SQL
    + """,
tok_n AS (SELECT row_key, count(*) AS tokens FROM raw_tokens GROUP BY row_key),
word_n AS (SELECT row_key, count(*) AS words, count(DISTINCT word) AS distinct_words FROM kept GROUP BY row_key)
SELECT v.record_id, coalesce(t.tokens, 0) AS tokens, coalesce(w.words, 0) AS words,
       coalesce(w.distinct_words, 0) AS distinct_words
FROM valid v LEFT JOIN tok_n t USING (row_key) LEFT JOIN word_n w USING (row_key)"""
)

DROPPED_TOKEN_STATS_SQL = (
    "WITH "
    + VALID_RECORDS_SQL
    + """,
per_token AS (
  SELECT name, CASE WHEN length(word) >= 4 THEN 1 ELSE 0 END AS kept,
         CASE WHEN length(word) = 0 THEN 1 ELSE 0 END AS emptied,
         CASE WHEN length(word) BETWEEN 1 AND 3 THEN 1 ELSE 0 END AS short
  FROM cleaned
),
names AS (SELECT DISTINCT name FROM valid)
SELECT names.name, CAST(count(per_token.name) AS BIGINT) AS tokens,
       CAST(coalesce(sum(kept), 0) AS BIGINT) AS kept,
       CAST(coalesce(sum(emptied), 0) AS BIGINT) AS emptied,
       CAST(coalesce(sum(short), 0) AS BIGINT) AS short
FROM names LEFT JOIN per_token USING (name) GROUP BY names.name"""
)

SORTED_REPORT_SQL = (
    "WITH "
    + VALID_RECORDS_SQL
    + """SELECT row_number() OVER (ORDER BY word COLLATE C) AS pos, word AS key,
       ' : ' || CAST(n AS VARCHAR) AS value FROM word_totals"""
)

FORMAT_COUNT_REPORT_SQL = (
    "WITH "
    + VALID_RECORDS_SQL
    + "SELECT name AS key, ' : ' || CAST(count(*) AS VARCHAR) AS value FROM valid GROUP BY name"
)

FORMAT_AUTHOR_WORD_COUNTS_SQL = (
    "WITH "
    + VALID_RECORDS_SQL
    + "SELECT name || chr(9) || word || ' : ' AS key, CAST(n AS VARCHAR) AS value FROM pair_counts"
)

FORMAT_PROFILE_REPORT_SQL = (
    "WITH "
    + VALID_RECORDS_SQL
    + """SELECT name || '=>' AS key,
       string_agg(word || ' : ' || chr(9) || CAST(n AS VARCHAR), ', ' ORDER BY word COLLATE C) AS value
FROM pair_counts GROUP BY name"""
)

FORMAT_PROFILE_REPORT_TRUNCATED_SQL = (
    "WITH "
    + VALID_RECORDS_SQL
    + """,
lines AS (SELECT name || chr(9) || word || ' : ' || chr(9) || CAST(n AS VARCHAR) AS line FROM pair_counts),
parts AS (
  SELECT split_part(line, chr(9), 1) AS head,
         substr(line, length(split_part(line, chr(9), 1)) + 2) AS entry
  FROM lines
)
SELECT substr(head, 1, length(head) - 1) || '=>' AS key,
       string_agg(entry, ', ' ORDER BY entry COLLATE C) AS value
FROM parts WHERE length(head) >= 2 OR strlen(head) = 4
GROUP BY substr(head, 1, length(head) - 1)"""
)

TOP_WORDS_SQL = (
    "WITH "
    + VALID_RECORDS_SQL
    + """SELECT CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT row_number() OVER (ORDER BY n DESC, word COLLATE C) AS rank, word, n FROM word_totals
) WHERE rank <= 100"""
)

TOP_WORDS_PER_AUTHOR_SQL = (
    "WITH "
    + VALID_RECORDS_SQL
    + """SELECT name, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT name, word, n,
         row_number() OVER (PARTITION BY name ORDER BY n DESC, word COLLATE C) AS rank
  FROM pair_counts
) WHERE rank <= 10"""
)

AUTHOR_VOCABULARY_STATS_SQL = (
    "WITH "
    + VALID_RECORDS_SQL
    + """,
q AS (SELECT name, count(*) AS quotes FROM valid GROUP BY name),
v AS (SELECT name, CAST(sum(n) AS BIGINT) AS occurrences, count(*) AS distinct_words FROM pair_counts GROUP BY name)
SELECT q.name, q.quotes, coalesce(v.occurrences, 0) AS occurrences,
       coalesce(v.distinct_words, 0) AS distinct_words,
       CASE WHEN coalesce(v.occurrences, 0) > 0 THEN v.distinct_words / v.occurrences END AS ratio
FROM q LEFT JOIN v USING (name)"""
)

WORD_AUTHOR_INDEX_SQL = (
    "WITH "
    + VALID_RECORDS_SQL
    + """SELECT word, count(*) AS n_authors, CAST(sum(n) AS BIGINT) AS n,
       list({'name': name, 'n': n} ORDER BY n DESC, name COLLATE C) AS authors
FROM pair_counts GROUP BY word"""
)

WORD_QUOTE_FREQUENCY_SQL = (
    "WITH "
    + VALID_RECORDS_SQL
    + "SELECT word, count(DISTINCT row_key) AS quotes, count(*) AS n FROM kept GROUP BY word"
)

DISTINCTIVE_WORDS_PER_AUTHOR_SQL = (
    "WITH "
    + VALID_RECORDS_SQL
    + """,
t AS (SELECT name, sum(n) AS t FROM pair_counts GROUP BY name),
d AS (SELECT word, count(*) AS df FROM pair_counts GROUP BY word),
a AS (SELECT count(*) AS a FROM t),
s AS (
  SELECT p.name, p.word, p.n / t.t * ln(a.a / d.df) AS score
  FROM pair_counts p JOIN t USING (name) JOIN d USING (word), a
)
SELECT name, CAST(rank AS INTEGER) AS rank, word, score FROM (
  SELECT name, word, score,
         row_number() OVER (PARTITION BY name ORDER BY
           CASE WHEN score > 0 THEN round(ln(score), 12) END DESC NULLS LAST, word COLLATE C) AS rank
  FROM s
) WHERE rank <= 5"""
)

WORD_COOCCURRENCE_SQL = (
    "WITH "
    + VALID_RECORDS_SQL
    + """,
sets AS (SELECT DISTINCT row_key, word FROM kept)
SELECT a.word AS w1, b.word AS w2, count(*) AS quotes
FROM sets a JOIN sets b ON a.row_key = b.row_key AND a.word < b.word
GROUP BY a.word, b.word"""
)

WORD_FIRST_SEEN_SQL = """
WITH valid AS (
  SELECT name, text, captured_at FROM quote_records
  WHERE name IS NOT NULL AND (length(name) >= 2 OR strlen(name) = 4)
),
toks AS (SELECT name, captured_at, unnest(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+')) AS token FROM valid),
kept AS (
  SELECT name, captured_at, lower(regexp_replace(token, '[^A-Za-z]', '', 'g')) AS word FROM toks
  WHERE length(lower(regexp_replace(token, '[^A-Za-z]', '', 'g'))) >= 4
),
ranked AS (
  SELECT word, captured_at, name,
         row_number() OVER (PARTITION BY word ORDER BY captured_at, name COLLATE C) AS r,
         count(*) OVER (PARTITION BY word) AS n
  FROM kept
)
SELECT word, timezone('UTC', captured_at) AS first_seen, name AS first_author, n FROM ranked WHERE r = 1
"""

FEED_QUALITY_REPORT_SQL = """
SELECT feed,
       count(*) AS rows,
       count(*) FILTER (WHERE name IS NOT NULL AND (length(name) >= 2 OR strlen(name) = 4)) AS valid,
       count(*) FILTER (WHERE name IS NULL) AS null_names,
       count(*) FILTER (WHERE name IS NOT NULL AND NOT (length(name) >= 2 OR strlen(name) = 4)) AS short_names,
       count(*) FILTER (WHERE text IS NULL) AS null_texts,
       count(*) - count(DISTINCT record_id) AS redelivered,
       count(*) FILTER (WHERE loaded_at > captured_at + INTERVAL 1 DAY) AS late_loads
FROM quote_records GROUP BY feed
"""

AUTHOR_NAME_MERGE_CANDIDATES_SQL = (
    "WITH "
    + VALID_RECORDS_SQL
    + """,
q AS (SELECT name, lower(trim(name, ' ')) AS folded, count(*) AS quotes FROM valid GROUP BY name),
groups AS (SELECT folded FROM q GROUP BY folded HAVING count(*) >= 2),
pc AS (SELECT lower(trim(name, ' ')) AS folded, name, word, n FROM pair_counts),
g AS (SELECT folded, word, sum(n) AS g FROM pc GROUP BY folded, word),
gg AS (SELECT folded, sum(g * g) AS gg FROM g GROUP BY folded),
v AS (
  SELECT pc.folded, pc.name, sum(pc.n * g.g) AS vg, sum(pc.n * pc.n) AS vv
  FROM pc JOIN g USING (folded, word) GROUP BY pc.folded, pc.name
),
sim AS (
  SELECT v.folded, v.name,
         CASE WHEN gg.gg - 2 * v.vg + v.vv > 0
              THEN (v.vg - v.vv) / (sqrt(v.vv) * sqrt(gg.gg - 2 * v.vg + v.vv)) ELSE 0.0 END AS similarity
  FROM v JOIN gg USING (folded)
)
SELECT q.folded, q.name, q.quotes, CAST(coalesce(sim.similarity, 0.0) AS DOUBLE) AS similarity
FROM q JOIN groups USING (folded) LEFT JOIN sim ON sim.folded = q.folded AND sim.name = q.name"""
)

AUTHOR_VOCABULARY_GROWTH_SQL = """
WITH valid AS (
  SELECT name, text, CAST(date_trunc('month', timezone('UTC', captured_at)) AS DATE) AS month
  FROM quote_records
  WHERE name IS NOT NULL AND (length(name) >= 2 OR strlen(name) = 4)
),
toks AS (SELECT name, month, unnest(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+')) AS token FROM valid),
kept AS (
  SELECT DISTINCT name, month, lower(regexp_replace(token, '[^A-Za-z]', '', 'g')) AS word FROM toks
  WHERE length(lower(regexp_replace(token, '[^A-Za-z]', '', 'g'))) >= 4
),
first AS (SELECT name, word, min(month) AS month FROM kept GROUP BY name, word),
d AS (SELECT name, month, count(*) AS distinct_words FROM kept GROUP BY name, month),
f AS (SELECT name, month, count(*) AS new_words FROM first GROUP BY name, month)
SELECT d.name, d.month, d.distinct_words, coalesce(f.new_words, 0) AS new_words
FROM d LEFT JOIN f USING (name, month)
"""

AUTHOR_SIMILARITY_GROUPS_SQL = (
    "WITH RECURSIVE "
    + VALID_RECORDS_SQL
    + """,
norms AS (SELECT name, sqrt(sum(CAST(n AS DOUBLE) * n)) AS norm FROM pair_counts GROUP BY name),
dots AS (
  SELECT a.name AS a, b.name AS b, sum(CAST(a.n AS DOUBLE) * b.n) AS dot
  FROM pair_counts a JOIN pair_counts b ON a.word = b.word AND a.name < b.name
  GROUP BY a.name, b.name
),
edges AS (
  SELECT d.a, d.b FROM dots d JOIN norms na ON na.name = d.a JOIN norms nb ON nb.name = d.b
  WHERE d.dot / (na.norm * nb.norm) >= 0.5 - 1e-12
),
links AS (SELECT a AS src, b AS dst FROM edges UNION ALL SELECT b AS src, a AS dst FROM edges),
reach(name, grp) AS (
  SELECT name, name FROM norms
  UNION
  SELECT l.dst, r.grp FROM reach r JOIN links l ON l.src = r.name
)
SELECT name, min(grp COLLATE C) AS "group" FROM reach GROUP BY name"""
)
