"""Approximate, similarity, duplicate and attribution queries against brute force."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pandas as pd

from compare import duck
from quotelens.operators.ranking import distinctive_words
from quotelens.operators import sketches as K
from quotelens.operators.duplicates import _likely_pairs, near_duplicate_quotes
from quotelens.operators.words import author_words
from quotelens.plans import lines, records


def _exact(base_dir, select):
    return duck(base_dir, "WITH " + records.VALID_RECORDS_SQL + select)[1]


def test_distinct_word_estimates_within_bounds(spark, mid_dir):
    (exact,) = _exact(mid_dir, "SELECT count(DISTINCT word) FROM kept")[0]
    (got,) = records.approx_vocabulary_size(spark, mid_dir).first()
    assert abs(got - exact) <= 0.02 * exact
    exact_by = dict(_exact(mid_dir, "SELECT name, count(DISTINCT word) FROM kept GROUP BY name"))
    got_by = {r.name: r.distinct_words for r in records.approx_distinct_words_per_author(spark, mid_dir).collect()}
    assert got_by.keys() == exact_by.keys()
    assert all(abs(got_by[n] - exact_by[n]) <= 0.05 * exact_by[n] for n in exact_by)


def test_quantiles_are_ranks_within_one_percent(spark, small_dir):
    per_name = _exact(
        small_dir,
        """, wc AS (SELECT v.row_key, v.name, count(k.word) AS k FROM valid v
                    LEFT JOIN kept k USING (row_key) GROUP BY v.row_key, v.name)
           SELECT name, list(k ORDER BY k) FROM wc GROUP BY name""",
    )
    got = {r.name: (r.p50, r.p90) for r in records.approx_words_per_quote_quantiles(spark, small_dir).collect()}
    assert got.keys() == {n for n, _ in per_name}
    for name, ks in per_name:
        m = len(ks)
        for q, value in zip((0.5, 0.9), got[name]):
            ranks = [i + 1 for i, x in enumerate(ks) if x == value]
            assert ranks and min(abs(r - q * m) for r in ranks) <= 0.01 * m + 1


def test_heavy_hitters_bounds_with_forced_shrinking(spark):
    rng = random.Random(3)
    # A skewed made-up vocabulary: a few very common words and a long tail.
    heavy = [f"word{c}" for c in "abcdefgh"]
    tail = [f"tail{i:05d}" for i in range(6000)]
    words = [rng.choice(heavy) if rng.random() < 0.3 else rng.choice(tail) for _ in range(60000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    exact = pd.Series(words).value_counts()
    total = len(words)
    support, error = 0.01, 0.002  # 1000 counters per task, fewer than the distinct words
    got = {r.word: r.n for r in K.heavy_hitters(df, support=support, error=error).collect()}
    must = set(exact[exact >= support * total].index)
    banned = set(exact[exact < (support - error) * total].index)
    assert must <= got.keys() and not (got.keys() & banned)
    assert all(abs(got[w] - exact[w]) <= error * total for w in got)


def test_heavy_hitter_query_bounds(spark, mid_dir):
    exact = dict(_exact(mid_dir, "SELECT word, n FROM word_totals"))
    total = sum(exact.values())
    got = {r.word: r.n for r in records.heavy_hitter_words(spark, mid_dir).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * total} <= got.keys()
    assert all(exact[w] >= 0.0009 * total and abs(got[w] - exact[w]) <= 0.0001 * total for w in got)


def _brute_similarity(counts: pd.DataFrame):
    names = sorted(counts.name.unique())
    words = sorted(counts.word.unique())
    x = np.zeros((len(names), len(words)))
    x[counts.name.map({n: i for i, n in enumerate(names)}), counts.word.map({w: i for i, w in enumerate(words)})] = counts.n
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return names, x @ x.T


def _made_up_counts(spark):
    rng = random.Random(11)
    rows = []
    for a in range(60):
        vocab = rng.sample(range(40), rng.randint(1, 12))
        rows += [(f"author{a:02d}", f"w{w:02d}", rng.randint(1, 5)) for w in vocab]
    # Two authors with identical profiles: an exact tie for everyone else.
    rows += [("twin1", "w01", 2), ("twin1", "w02", 1), ("twin2", "w01", 2), ("twin2", "w02", 1)]
    return spark.createDataFrame(rows, "name string, word string, n long")


def test_similarity_query_sf_small(spark, small_dir):
    pc = pd.DataFrame(_exact(small_dir, "SELECT name, word, n FROM pair_counts"), columns=["name", "word", "n"])
    names, sim = _brute_similarity(pc)
    got = records.author_profile_similarity(spark, small_dir).collect()
    for r in got:
        i, j = names.index(r.name), names.index(r.other)
        assert abs(sim[i, j] - r.similarity) < 1e-9
    assert len(got) == sum(min(5, int((sim[i] > 0).sum()) - 1) for i in range(len(names)))


def _words(text):
    return {w for w in (re.sub("[^A-Za-z]", "", t).lower() for t in re.split("[ \t\n\r\f]+", text)) if len(w) >= 4}


def test_near_duplicates_exact_at_the_boundary(spark):
    base = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(35)]
    rows = [
        ("Ann", " ".join(base)),
        ("Ann", " ".join(base[:28])),  # Jaccard exactly 0.8 with the first
        ("Ann", " ".join(base[:27])),  # 27/35 with the first: below 0.8
        ("Ann", " ".join(base[:28]) + "!"),  # same words as the second
        ("Bob", " ".join(base[:28])),  # another author: never paired with Ann
        ("Ann", "tiny four word text"),
    ]
    df = spark.createDataFrame(rows, "name string, text string")
    got = {(r.name, r.text1, r.text2): r.jaccard for r in near_duplicate_quotes(df).collect()}
    want = {}
    for (n1, t1), (n2, t2) in itertools.combinations(set(rows), 2):
        s1, s2 = _words(t1), _words(t2)
        if n1 == n2 and t1 != t2 and len(s1) >= 5 and len(s2) >= 5:
            j = len(s1 & s2) / len(s1 | s2)
            if j >= 0.8:
                a, b = sorted((t1, t2), key=lambda s: s.encode())
                want[(n1, a, b)] = j
    assert got.keys() == want.keys() and len(want) == 5
    assert all(abs(got[k] - want[k]) < 1e-15 for k in want)


def test_near_duplicates_with_a_catchphrase_in_many_quotes(spark):
    import random as _random

    rng = _random.Random(4)
    vocab = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(100)]
    # Made-up quotes: another author uses the shared vocabulary so often that
    # Ann's catchphrase is the rarest word of every one of her quotes.
    rows = [("Bob", " ".join(rng.sample(vocab, 12))) for _ in range(600)]
    for i in range(40):
        words = rng.sample(vocab, rng.randint(5, 9)) + ["quuxly", "zorblax"]
        rows.append(("Ann", " ".join(words)))
        if i % 4 == 0:
            rows.append(("Ann", " ".join(words[:-2] + words[-1:])))  # a cut copy
            rows.append(("Ann", " ".join(reversed(words)) + "!"))  # a re-punctuated copy
    df = spark.createDataFrame(rows, "name string, text string")
    want = set()
    for (n1, t1), (n2, t2) in itertools.combinations(set(rows), 2):
        s1, s2 = _words(t1), _words(t2)
        if n1 == n2 and t1 != t2 and len(s1) >= 5 and len(s2) >= 5 and len(s1 & s2) / len(s1 | s2) >= 0.8:
            want.add((n1, *sorted((t1, t2), key=lambda x: x.encode())))
    assert any(n == "Ann" for n, _, _ in want)
    for max_group in (1, 3, 1000):
        got = {(r.name, r.text1, r.text2) for r in near_duplicate_quotes(df, max_group=max_group).collect()}
        assert got == want


def test_near_duplicates_among_thousands_that_share_four_rare_words(spark):
    # Made-up quotes of one author: all hold the same four words and one of their own.
    own = ["".join(chr(97 + (i // 26**k) % 26) for k in range(4)) for i in range(3000)]
    rows = [("Ann", f"quuxly zorblax frobnitz plughly x{word} y{word} z{word}") for word in own]
    rows += [("Ann", f"{text}!") for _, text in rows[:5]]
    found = near_duplicate_quotes(spark.createDataFrame(rows, "name string, text string")).collect()
    assert {(r.text1, r.text2) for r in found} == {(text, f"{text}!") for _, text in rows[:5]}


def test_near_duplicate_search_tests_few_pairs_that_only_share_rare_words(spark):
    # Made-up quotes of one author: 45,150 pairs share four rare words, and one pair all its words.
    own = ["".join(chr(97 + (i // 26**k) % 26) for k in range(4)) for i in range(300)]
    rows = [("Ann", f"quuxly zorblax frobnitz plughly x{word} y{word} z{word}") for word in own]
    rows.append(("Ann", f"{rows[0][1]}!"))
    pairs = _likely_pairs(spark.createDataFrame(rows, "name string, text string"), 0.8, 5, 4, 1000)
    assert 1 <= pairs.count() < 4500


def test_near_duplicate_query_brute_force(spark, mid_dir):
    ql = pd.read_parquet(f"{mid_dir}/quote_lines.parquet")
    entries = set()
    for v in ql.value:
        if "\t" in v:
            cut = v.rindex("\t")
            if len(v[:cut].encode("utf-16-le")) >= 4:
                entries.add((v[:cut], v[cut + 1 :]))
    by_name = {}
    for name, text in entries:
        words = _words(text)
        if len(words) >= 5:
            by_name.setdefault(name, []).append((text, words))
    want = set()
    for name, items in by_name.items():
        for (t1, s1), (t2, s2) in itertools.combinations(items, 2):
            if len(s1 & s2) / len(s1 | s2) >= 0.8:
                want.add((name, *sorted((t1, t2), key=lambda s: s.encode())))
    got = {(r.name, r.text1, r.text2) for r in lines.near_duplicate_quotes(spark, mid_dir).collect()}
    assert got == want
    from quotelens.operators.lines import valid_lines
    from quotelens.plans.tables import table

    entries = valid_lines(table(spark, mid_dir, "quote_lines").select("value")).select("name", "text")
    small_groups = {(r.name, r.text1, r.text2) for r in near_duplicate_quotes(entries, max_group=2).collect()}
    assert small_groups == want


def test_equal_distinctive_scores_go_by_word(spark):
    # Made-up counts: a word used by 9 of 16 authors once and one used by 12 twice score the same.
    rows = [("a00", "zulu", 1), ("a00", "alfa", 2)]
    rows += [(f"a{i:02d}", "zulu", 1) for i in range(1, 9)] + [(f"a{i:02d}", "alfa", 1) for i in range(1, 12)]
    rows += [(f"a{i:02d}", "other", 1) for i in range(12, 16)]
    counts = spark.createDataFrame(rows, "name string, word string, n long")
    found = [r.word for r in distinctive_words(counts).where("name = 'a00'").orderBy("rank").collect()]
    assert found == ["alfa", "zulu"]


def test_attribution_query_quality(spark, mid_dir):
    rows = _exact(mid_dir, ", w AS (SELECT DISTINCT row_key FROM kept) SELECT v.record_id, v.name FROM valid v JOIN w USING (row_key)")
    test = {rid: name for rid, name in rows if rid % 5 == 0}
    train = pd.Series([name for rid, name in rows if rid % 5 != 0]).value_counts()
    got = {r.record_id: r.name for r in records.author_attribution(spark, mid_dir).collect()}
    assert got.keys() == test.keys()
    assert set(got.values()) <= set(train.index)
    accuracy = sum(got[r] == n for r, n in test.items()) / len(test)
    majority = sum(n == train.index[0] for n in test.values()) / len(test)
    assert accuracy >= 2 * majority


def test_spelling_similarity_against_the_rest(spark):
    from quotelens.operators.duplicates import variant_similarity

    # Made-up counts: three spellings of one author and one unrelated author.
    rows = [
        ("Ann Lee", "alpha", 3), ("Ann Lee", "beta", 1),
        ("ann lee", "alpha", 2), ("ann lee", "gamma", 2),
        (" Ann Lee", "beta", 4),
        ("Bob", "alpha", 1),
    ]
    counts = spark.createDataFrame(rows, "name string, word string, n long")
    got = {r.name: r.similarity for r in variant_similarity(counts).collect()}
    vectors = {}
    for name, word, n in rows:
        vectors.setdefault(name, {})[word] = n
    group = ["Ann Lee", "ann lee", " Ann Lee"]
    assert set(got) == set(group)
    for name in group:
        v = vectors[name]
        rest = {}
        for other in group:
            if other != name:
                for w, n in vectors[other].items():
                    rest[w] = rest.get(w, 0) + n
        dot = sum(n * rest.get(w, 0) for w, n in v.items())
        norm = (sum(n * n for n in v.values()) * sum(n * n for n in rest.values())) ** 0.5
        assert abs(got[name] - dot / norm) < 1e-12


def test_shared_quotes_across_authors(spark):
    from quotelens.operators.duplicates import shared_quotes

    # Made-up lines: one quote filed under two authors, in two files.
    rows = [
        (1, "Ann", "Words travel further than people"),
        (2, "Bob", "Words travel further than people"),
        (2, "Bob", "Words travel further than people"),
        (1, "Ann", "only ann says this"),
        (3, "Cy", "..."),
        (3, "Di", "..."),
        (3, "Ann", "Words travel further than people "),
    ]
    df = spark.createDataFrame(rows, "file_id long, name string, text string")
    got = [tuple(r) for r in shared_quotes(df).collect()]
    assert got == [("Words travel further than people", ["Ann", "Bob"], 3, 2)]


def test_cooccurrence_chunks_give_every_pair_once(spark):
    from quotelens.operators.cooccurrence import word_cooccurrence

    # Made-up records: a long one spanning several chunks, a copy, short ones.
    long_text = " ".join(f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(23))
    texts = [long_text, long_text, "alpha beta gamma", "beta beta alpha", "solo", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    want = {}
    for t in texts:
        ws = sorted(_words(t)) if t else []
        for i, a in enumerate(ws):
            for b in ws[i + 1 :]:
                want[(a, b)] = want.get((a, b), 0) + 1
    for chunk in (2, 5, 256):
        got = {(r.w1, r.w2): r.quotes for r in word_cooccurrence(df, chunk=chunk).collect()}
        assert got == want
