"""Batch jobs over folders of ``name<TAB>quote`` text files.

* :func:`quote_count_job` - quotes per author, written as a sorted report.
* :func:`word_count_job` - words over all quotes, written as a sorted report.
* :func:`word_profile_job` - one word profile per author, built in three
  phases that each write a stage folder: pairs, counts, profiles.  The
  phases run one after another; a failing phase raises and the next one
  never starts.  Each phase reads the previous stage back from disk, so the
  lineage is cut at every stage and a stopped run can resume from either
  stage with :func:`resume_from_pairs` or :func:`resume_from_counts`.
* :func:`run_profiles` - the profile report as one plan, keeping the
  stages only when asked to.
* :func:`folder_audit` - per file: skipped or not, lines, valid and
  rejected lines, before any job runs.

Every writer replaces its output folder and refuses an output folder that
equals or lies inside a folder the job reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.functions.text import DEFAULT_MIN_LENGTH, is_valid_line
from quotelens.operators import counts as C
from quotelens.operators import reports as P
from quotelens.operators import words as W
from quotelens.operators.lines import valid_lines
from quotelens.operators.stages import parse_counts_stage, parse_pairs_stage
from quotelens.plans.tables import spread
from quotelens.sources.folders import list_files, read_lines
from quotelens.sources.reports import check_output_path, read_report, split_report, write_report


def _valid_quotes(spark: SparkSession, input_dir: str) -> DataFrame:
    return valid_lines(spread(read_lines(spark, input_dir)))


def _counts_from_report(spark: SparkSession, path: str, key: str) -> DataFrame:
    parts = split_report(read_report(spark, path))
    return parts.select(
        F.col("key").alias(key),
        F.substring(F.col("value"), 4, F.length("value")).cast("bigint").alias("n"),
    )


def quote_count_job(
    spark: SparkSession, input_dir: str, output_dir: str, single_file: bool = False
) -> DataFrame:
    """Count valid lines per exact author name and write ``name<TAB> : n`` lines.

    Returns ``(name, n)`` read back from the written report.
    """
    check_output_path(spark, output_dir, [input_dir])
    counts = C.quote_counts(_valid_quotes(spark, input_dir))
    write_report(
        P.format_counts(counts, key="name"), output_dir, inputs=[input_dir], single_file=single_file
    )
    return _counts_from_report(spark, output_dir, "name")


def word_count_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    min_length: int = DEFAULT_MIN_LENGTH,
    single_file: bool = False,
) -> DataFrame:
    """Count kept words over all valid quotes and write ``word<TAB> : n`` lines.

    Only quote texts give words, never names.  Returns ``(word, n)`` read
    back from the written report.
    """
    check_output_path(spark, output_dir, [input_dir])
    counts = C.word_counts(_valid_quotes(spark, input_dir), min_length=min_length)
    write_report(
        P.format_counts(counts, key="word"), output_dir, inputs=[input_dir], single_file=single_file
    )
    return _counts_from_report(spark, output_dir, "word")


def word_profile_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pairs_dir: str,
    counts_dir: str,
    truncate_names: bool = False,
    min_length: int = DEFAULT_MIN_LENGTH,
    single_file: bool = False,
) -> DataFrame:
    """Build one word profile per author in three phases with saved stages.

    1. pairs: one ``name<TAB>word`` line per kept word occurrence;
    2. counts: one ``name<TAB>word : <TAB>n`` line per author and word;
    3. profiles: one ``name=><TAB>word : <TAB>n, ...`` line per author,
       sorted by name.

    With ``truncate_names=True`` the profile keys are the cut keys of the
    compatibility layout (see
    :func:`quotelens.operators.reports.format_profiles_truncated`)
    and the result is ``(key, value)`` read back from the report; otherwise
    the result is ``(name, words)`` built from the saved counts stage.
    """
    outputs = [output_dir, pairs_dir, counts_dir]
    for out in outputs:
        check_output_path(spark, out, [input_dir])
    if len({*outputs}) != len(outputs):
        raise ValueError("the three output folders must differ")
    # Later phases read the earlier stages, so no output may lie inside one.
    check_output_path(spark, counts_dir, [pairs_dir])
    check_output_path(spark, output_dir, [pairs_dir, counts_dir])

    pairs = W.author_words(_valid_quotes(spark, input_dir), min_length=min_length)
    write_report(P.format_author_words(pairs), pairs_dir, inputs=[input_dir], sort=False)

    counts_stage_from_pairs(spark, pairs_dir, counts_dir, min_length=min_length)

    counts = read_counts_stage(spark, counts_dir)
    return _write_profiles(spark, counts, output_dir, counts_dir, truncate_names, single_file)


def run_profiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    stage_dir: str | None = None,
    truncate_names: bool = False,
    min_length: int = DEFAULT_MIN_LENGTH,
    single_file: bool = False,
) -> DataFrame:
    """Profile report from a quote folder, keeping the stages only on request.

    Without ``stage_dir`` the whole chain (scan, split, validate, words,
    counts, profiles, sorted write) is one plan with two shuffles and no
    intermediate files.  With ``stage_dir`` it runs the three phases of
    :func:`word_profile_job`, saving ``pairs`` and ``counts`` under it.
    Returns what :func:`word_profile_job` returns.
    """
    if stage_dir is not None:
        root = stage_dir.rstrip("/")
        return word_profile_job(
            spark, input_dir, output_dir, f"{root}/pairs", f"{root}/counts",
            truncate_names=truncate_names, min_length=min_length, single_file=single_file,
        )
    check_output_path(spark, output_dir, [input_dir])
    counts = C.count_pairs(W.author_words(_valid_quotes(spark, input_dir), min_length=min_length))
    report = P.format_profiles(counts, truncate_names=truncate_names)
    write_report(
        report, output_dir, inputs=[input_dir], single_file=single_file, order=_profile_order(truncate_names)
    )
    if truncate_names:
        return split_report(read_report(spark, output_dir), first_tab=True)
    return C.author_profiles(counts)


def read_pairs_stage(
    spark: SparkSession, pairs_dir: str, min_length: int = DEFAULT_MIN_LENGTH
) -> DataFrame:
    """``(name, word)`` from a saved pairs-stage folder; damaged lines are dropped."""
    return parse_pairs_stage(read_lines(spark, pairs_dir), min_length=min_length)


def read_counts_stage(spark: SparkSession, counts_dir: str) -> DataFrame:
    """``(name, word, n)`` from a saved counts-stage folder; damaged lines are dropped."""
    return parse_counts_stage(read_lines(spark, counts_dir))


def counts_stage_from_pairs(
    spark: SparkSession, pairs_dir: str, counts_dir: str, min_length: int = DEFAULT_MIN_LENGTH
) -> None:
    """Phase 2: count a saved pairs stage and write the counts stage."""
    counts = C.count_pairs(read_pairs_stage(spark, pairs_dir, min_length))
    write_report(P.format_author_word_counts(counts), counts_dir, inputs=[pairs_dir], sort=False)


def _profile_order(truncate_names: bool) -> Column | None:
    """Profiles are in order of names; cut names only exist as keys, with their ``=>``."""
    return None if truncate_names else F.expr("left(key, length(key) - 2)")


def _write_profiles(spark, counts, output_dir, counts_dir, truncate_names, single_file):
    if truncate_names:
        report = P.format_profiles_truncated(counts)
    else:
        report = P.format_profiles(counts)
    write_report(
        report, output_dir, inputs=[counts_dir], single_file=single_file, order=_profile_order(truncate_names)
    )
    if truncate_names:
        return split_report(read_report(spark, output_dir), first_tab=True)
    return C.profile_entries(read_counts_stage(spark, counts_dir))


def resume_from_pairs(
    spark: SparkSession,
    pairs_dir: str,
    counts_dir: str,
    output_dir: str,
    truncate_names: bool = False,
    min_length: int = DEFAULT_MIN_LENGTH,
    single_file: bool = False,
) -> DataFrame:
    """Restart a stopped profile run from its saved pairs stage.

    The pairs stage is read as it is (never rebuilt from quote input) and
    left untouched; damaged lines are dropped.  Writes the counts stage and
    the profile report, and returns the profiles.
    """
    check_output_path(spark, counts_dir, [pairs_dir])
    check_output_path(spark, output_dir, [pairs_dir, counts_dir])
    counts_stage_from_pairs(spark, pairs_dir, counts_dir, min_length=min_length)
    counts = read_counts_stage(spark, counts_dir)
    return _write_profiles(spark, counts, output_dir, counts_dir, truncate_names, single_file)


def resume_from_counts(
    spark: SparkSession,
    counts_dir: str,
    output_dir: str,
    truncate_names: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Restart a stopped profile run from its saved counts stage.

    Every good stage line is one profile entry: a line written twice gives
    its entry twice, and entries are not summed.
    """
    check_output_path(spark, output_dir, [counts_dir])
    counts = read_counts_stage(spark, counts_dir)
    return _write_profiles(spark, counts, output_dir, counts_dir, truncate_names, single_file)


def folder_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """``(path, skipped, lines, valid, rejected)`` for every file under a folder.

    A file whose base name starts with ``_`` or ``.`` is skipped and shows
    zero lines.  ``lines`` is what the jobs would read from the file.
    """
    per_file = (
        read_lines(spark, input_dir)
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(is_valid_line(F.col("value")), F.lit(1))).alias("valid"),
        )
    )
    files = list_files(spark, input_dir)
    joined = files.join(per_file, "path", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    valid = F.coalesce(F.col("valid"), F.lit(0)).cast("bigint")
    return joined.select(
        "path",
        "skipped",
        lines.alias("lines"),
        valid.alias("valid"),
        (lines - valid).alias("rejected"),
    )
