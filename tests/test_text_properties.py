"""Property tests: the text rules on arbitrary Unicode lines against a plain-Python statement."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quotelens.operators import words as W
from quotelens.operators.lines import rejected_lines, split_lines, valid_lines

_SPECIAL = [
    "\t", " ", "\n", "\r", "\f", "\x0b", "\xa0", "\u200b", "\u212a", "\u0130", "\U0001f600",
    "\xe9", "-", "'", "A", "z",
]
_lines = st.lists(
    st.text(alphabet=st.one_of(st.sampled_from(_SPECIAL), st.characters(codec="utf-8")), max_size=30),
    min_size=1,
    max_size=40,
)


def _expected(value: str):
    if "\t" not in value:
        return None
    cut = value.rindex("\t")
    name, text = value[:cut], value[cut + 1 :]
    if len(name.encode("utf-16-le")) < 4:
        return None
    words = [re.sub("[^A-Za-z]", "", t).lower() for t in re.split("[ \t\n\r\f]+", text) if t]
    return name, text, [w for w in words if len(w) >= 4]


@settings(max_examples=25, deadline=None)
@given(_lines)
def test_rules_match_the_plain_statement(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "id long, value string")
    split = {r.id: (r.name, r.text) for r in split_lines(df).collect()}
    for i, v in enumerate(values):
        if "\t" in v:
            cut = v.rindex("\t")
            assert split[i] == (v[:cut], v[cut + 1 :])
        else:
            assert split[i] == ("", v)
    expected = {i: _expected(v) for i, v in enumerate(values)}
    valid = {r.id for r in valid_lines(df).select("id").collect()}
    assert valid == {i for i, e in expected.items() if e is not None}
    rejected = {r.id for r in rejected_lines(df).select("id").collect()}
    assert rejected == set(range(len(values))) - valid
    words = sorted((r.id, r.word) for r in W.author_words(valid_lines(df), keep=("id",)).collect())
    assert words == sorted((i, w) for i, e in expected.items() if e for w in e[2])
