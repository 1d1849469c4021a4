"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from quotelens.operators.stages import parse_counts_stage
from quotelens.plans import lines, records


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scan_prunes_columns_and_pushes_the_name_filter(spark, small_dir):
    plan = plan_of(records.quote_counts(spark, small_dir))
    assert "ReadSchema: struct<name:string>" in plan
    assert "PushedFilters: [IsNotNull(name)]" in plan
    assert "partial_count" in plan


def test_profiles_count_before_collecting(spark, small_dir):
    plan = plan_of(records.author_profiles(spark, small_dir))
    # The formatted plan numbers operators from the scan upwards.
    counted = re.search(r"\((\d+)\) HashAggregate[^(]*\nInput[^\n]*\nKeys \[2\]: \[name#\d+, word#\d+\]", plan)
    collected = re.search(r"\((\d+)\) ObjectHashAggregate[^(]*\nInput[^\n]*\nKeys \[1\]: \[name#\d+\]", plan)
    assert counted and collected
    assert int(counted.group(1)) < int(collected.group(1))


def test_saved_counts_are_checked_without_scanning_the_name(spark):
    plan = plan_of(parse_counts_stage(spark.createDataFrame([("A B\tword : \t3",)], "value string")))
    assert "RLIKE" in plan
    assert ".*" not in plan


def test_texts_are_cleaned_without_a_negated_class(spark, small_dir):
    # Java takes several times longer to match one, and every text goes through this.
    plan = plan_of(records.author_words(spark, small_dir))
    assert "regexp_replace" in plan
    assert "[^" not in plan


def test_top_k_per_author_limits_before_the_shuffle(spark, small_dir):
    plan = plan_of(records.top_words_per_author(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_global_top_k_keeps_k_rows_per_task(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_of(records.top_words(spark, small_dir))


def test_long_quotes_are_spread_before_pairing(spark, small_dir):
    assert "RoundRobinPartitioning" in plan_of(records.word_cooccurrence(spark, small_dir))


def test_word_pairs_are_made_where_they_are_counted(spark, small_dir):
    plan = plan_of(records.word_cooccurrence(spark, small_dir))
    assert re.search(r"hashpartitioning\(w1#", plan) and not re.search(r"partitioning\([^)]*w2#", plan)


@pytest.mark.parametrize(
    "query",
    [
        records.author_words,
        records.word_counts,
        records.author_word_counts,
        records.format_profile_report,
        records.word_quote_frequency,
        records.dropped_token_stats,
        records.quote_word_stats,
        records.approx_distinct_words_per_author,
        lines.repeated_quotes,
        lines.name_variant_report,
    ],
)
def test_text_work_stays_in_the_jvm(spark, small_dir, query):
    plan = plan_of(query(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
