"""The quote line and word rules on hand-written edge cases and seeded random lines."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from quotelens.functions.text import letters_and_separators
from quotelens.operators import counts as C
from quotelens.operators import reports as P
from quotelens.operators import words as W
from quotelens.operators.lines import rejected_lines, split_lines, valid_lines

# Edge lines: each exercises one rule (last tab splits, UTF-16 name length,
# deletion of non-letters, the five separators, case kept in names).
EDGE_LINES = [
    "",
    "no tab here",
    "\tleading tab",
    "A\tshort name",
    "Al\t",
    "Al\tan old cat",
    "Al\tDon't twenty-five live...[We] 18th it's",
    "Bo\tx\tlast field wins",
    "Cy\ttrailing tab\t",
    " Al\tword",
    "al\tword",
    "Di\tcaf\xe9 na\xefve \xfcber",
    "Ed\tleft\x0bright left\xa0right form\ffeed",
    "Fi\t\u212aelvin \u0130stanbul",
    "\U0001f600\temoji name",
    "\xe9\tshort name",
    "Jon\tsame",
    "Joe\tsame",
    "Jon\tsame",
]


def edge_df(spark):
    return spark.createDataFrame([(v,) for v in EDGE_LINES], "value string")


def test_split_keeps_earlier_tabs_and_trims_nothing(spark):
    rows = split_lines(edge_df(spark)).select("value", "name", "text").collect()
    got = {r.value: (r.name, r.text) for r in rows}
    assert got["no tab here"] == ("", "no tab here")
    assert got["Bo\tx\tlast field wins"] == ("Bo\tx", "last field wins")
    assert got["Cy\ttrailing tab\t"] == ("Cy\ttrailing tab", "")
    assert got[" Al\tword"] == (" Al", "word")


def test_validity_counts_utf16_units(spark):
    valid = valid_lines(edge_df(spark))
    assert valid.count() == 14
    names = {r.name: r.n for r in C.quote_counts(valid).collect()}
    assert len(names) == 11
    assert names["Al"] == 3 and names["Jon"] == 2
    assert "\U0001f600" in names
    assert "\xe9" not in names and "A" not in names
    reasons = {r.value: r.reason for r in rejected_lines(edge_df(spark)).collect()}
    assert reasons == {
        "": "no_tab",
        "no tab here": "no_tab",
        "\tleading tab": "short_name",
        "A\tshort name": "short_name",
        "\xe9\tshort name": "short_name",
    }


def test_words_delete_non_letters_before_lower_casing(spark):
    pairs = W.author_words(valid_lines(edge_df(spark)))
    got = sorted((r.name, r.word) for r in pairs.collect())
    assert ("Al", "dont") in got and ("Al", "twentyfive") in got and ("Al", "livewe") in got
    assert ("Di", "nave") in got
    assert [w for n, w in got if n == "Ed"] == sorted(["leftright", "leftright", "form", "feed"])
    assert [w for n, w in got if n == "Fi"] == ["elvin", "stanbul"]
    assert len(got) == 20
    assert len({w for _, w in got}) == 16
    assert C.author_profiles(C.count_pairs(pairs)).count() == 10


def test_cleaning_deletes_every_other_character(spark):
    codes = [*range(0xD800), *range(0xE000, 0x110000, 37), 0x10FFFF]
    text = "".join(map(chr, codes))
    cleaned = spark.createDataFrame([(text,)], "text string").select(letters_and_separators("text")).first()[0]
    assert cleaned == re.sub("[^A-Za-z \\t\\n\\r\\f]", "", text)


def test_truncated_profiles_merge_and_leak_tabs(spark):
    counts = C.count_pairs(W.author_words(valid_lines(edge_df(spark))))
    got = {r.key: r.value for r in P.format_profiles_truncated(counts).collect()}
    assert len(got) == 9
    assert got["Jo=>"] == "same : \t1, same : \t2"
    assert got["B=>"] == "x\tfield : \t1, x\tlast : \t1, x\twins : \t1"


def test_full_name_profile_layout(spark):
    counts = C.count_pairs(W.author_words(valid_lines(edge_df(spark))))
    got = {r.key: r.value for r in P.format_profiles(counts).collect()}
    assert got["Ed=>"] == "feed : \t1, form : \t1, leftright : \t2"
    assert got["Bo\tx=>"] == "field : \t1, last : \t1, wins : \t1"


def test_null_and_multiline_records(spark):
    # Made-up records: a null name, a null text and a text with line breaks.
    df = spark.createDataFrame(
        [(1, None, "ghost words here"), (2, "Ann", None), (3, "Ann", "first line\r\nsecond\nthird")],
        "record_id long, name string, text string",
    )
    from quotelens.operators.records import valid_records

    valid = valid_records(df)
    assert {r.name: r.n for r in C.quote_counts(valid).collect()} == {"Ann": 2}
    words = sorted(r.word for r in W.author_words(valid).collect())
    assert words == ["first", "line", "second", "third"]
    stats = {r.record_id: (r.tokens, r.words, r.distinct_words) for r in W.quote_word_stats(valid).collect()}
    assert stats == {2: (0, 0, 0), 3: (4, 4, 4)}


# ---------------------------------------------------------------------------
# Seeded random lines against a plain-Python statement of the rules.

_ALPHABET = list("abcXYZ ") + [
    "\t", "\n", "\r", "\f", "\x0b", "\xa0", "'", "-", "1", "\xe9", "\u212a", "\u0130", "\U0001f600", ".",
]


def _model(value: str, min_length: int = 4):
    if "\t" not in value:
        return None
    cut = value.rindex("\t")
    name, text = value[:cut], value[cut + 1 :]
    if len(name.encode("utf-16-le")) // 2 < 2:
        return None
    tokens = [t for t in re.split("[ \t\n\r\f]+", text) if t]
    words = [re.sub("[^A-Za-z]", "", t).lower() for t in tokens]
    return name, tokens, words, [w for w in words if len(w) >= min_length]


def test_random_lines_match_the_plain_model(spark):
    rng = random.Random(7)
    values = ["".join(rng.choice(_ALPHABET) for _ in range(rng.randint(0, 40))) for _ in range(600)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, value string")
    valid = valid_lines(df)
    expected_valid = {i for i, v in enumerate(values) if _model(v) is not None}
    assert {r.id for r in valid.select("id").collect()} == expected_valid

    tokens = sorted((r.id, r.token) for r in W.tokenize(valid, keep=("id",)).collect())
    assert tokens == sorted((i, t) for i in expected_valid for t in _model(values[i])[1])

    normalized = W.normalize_tokens(W.tokenize(valid, keep=("id",)))
    assert sorted((r.id, r.word) for r in normalized.collect()) == sorted(
        (i, w) for i in expected_valid for w in _model(values[i])[2]
    )

    fused = sorted((r.id, r.word) for r in W.author_words(valid, keep=("id",)).collect())
    stepwise = sorted(
        (r.id, r.word) for r in W.drop_short_words(normalized).collect()
    )
    assert fused == stepwise == sorted(
        (i, w) for i in expected_valid for w in _model(values[i])[3]
    )


def test_min_length_is_a_parameter(spark):
    df = spark.createDataFrame([("Al\tab abc abcd",)], "value string")
    got = sorted(r.word for r in W.author_words(valid_lines(df), min_length=3).collect())
    assert got == ["abc", "abcd"]
    assert W.author_words(valid_lines(df), min_length=5).count() == 0


def test_dropped_token_stats_law(spark):
    df = split_lines(edge_df(spark)).where(F.col("name") != "")
    stats = W.dropped_token_stats(df).collect()
    for r in stats:
        assert r.tokens == r.kept + r.emptied + r.short
    al = next(r for r in stats if r.name == "Al")
    # "an old cat" -> 3 short; "Don't twenty-five live...[We] 18th it's" -> 3 kept, 2 short.
    assert (al.tokens, al.kept, al.emptied, al.short) == (8, 3, 0, 5)
