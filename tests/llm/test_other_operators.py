"""Operators on vectors, sources, pages and chat messages."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quotelens.llm.chat_format import as_threads, format_conversations, read_turns
from quotelens.llm.mixing import mix_sources
from quotelens.llm.url_rules import Rule, absolute, judge_pages, page_links
from quotelens.llm.vector_duplicates import _meetings, vector_duplicates


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 12))
    rows = np.concatenate([base, base[:60] + rng.normal(size=(60, 12)) * 0.25, np.repeat(base[:1], 40, 0) * 2, base[1:2]])
    labels = [int(i) for i in rng.integers(0, 2, len(rows))]
    table = [(i, [float(x) for x in row], label) for i, (row, label) in enumerate(zip(rows, labels, strict=True))]
    odd = [(900, None, 1), (901, [0.0] * 12, 1), (902, [float("nan")] * 12, 1), (903, table[0][1], None), (904, [], 1)]
    found = vector_duplicates(spark.createDataFrame(table + odd, "vec_id long, embedding array<double>, label int")).collect()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(linked, False)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(linked, group[None], len(rows)).min(1))
    want = [(i, int(linked[i].sum()), int(group[i])) for i in range(len(rows))] + [(o[0], 0, o[0]) for o in odd]
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == want


def test_vectors_of_every_length_are_linked(spark):
    rows = [(i, [1.0, float(i % 4 * 9)], "a") for i in range(12)] + [(i, [1.0, 0.0, 2.0], "a") for i in (20, 21)] + [(30, [3.0], "a")]
    found = vector_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found if r.vec_id >= 20} == {20: (1, 20), 21: (1, 20), 30: (0, 30)}


def test_vectors_of_a_common_label_meet_in_bounded_groups(spark):
    rows = [(i, "common", 1, [1.0], i % 2, b"", 0.0, [0, 1]) for i in range(600)]
    columns = "key long, label string, copies long, embedding array<double>, list int, code binary, error double, probes array<int>"
    met = _meetings(spark.createDataFrame(rows, columns), stored_together=50, asking_together=100).collect()
    groups = {}
    for r in met:
        groups.setdefault((r.list, r.part, r.asking_part), ([], []))[r.stored].append(r.key)
    assert max(len(asking) + len(stored) for asking, stored in groups.values()) < 2 * (50 + 100)
    pairs = [(a, b) for asking, stored in groups.values() for a in asking for b in stored]
    assert len(pairs) == len(set(pairs)) == 600 * 600


def test_mix_stays_within_a_block_of_its_target(spark):
    rows = [(i, "big" if i % 10 < 7 else "mid" if i % 10 < 9 else None, i) for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, SLOT long")
    weights = spark.createDataFrame([("big", 5.0), ("mid", 3.0), (None, 2.0)], "source string, weight double")
    mixed = mix_sources(documents, weights, slots=10, block_documents=4).orderBy("slot", "place").collect()
    assert sorted(r.doc_id for r in mixed) == list(range(3000))
    target, read = {"big": 0.5, "mid": 0.3, None: 0.2}, {"big": 0, "mid": 0, None: 0}
    for n, row in enumerate((r for r in mixed if r.on_target), start=1):
        read[row.source] += 1
        if n % 4 == 0:
            assert all(abs(read[s] - share * n) < 4 for s, share in target.items())
    assert sum(read.values()) > 1000


def test_mix_does_not_drift_from_uneven_shares(spark):
    documents = spark.range(60_000).selectExpr("id AS doc_id", "if(id % 3 = 0, 0, 1 + id % 19) AS source")
    mixed = mix_sources(documents, block_documents=1).where("on_target").orderBy("slot").select("source", "slot").toPandas()
    sizes = np.bincount([0 if i % 3 == 0 else 1 + i % 19 for i in range(60_000)])
    shares = np.sqrt(sizes) / np.sqrt(sizes).sum()
    assert len(mixed) > 10_000 and (mixed.slot == range(len(mixed))).all()
    for source, share in enumerate(shares):
        read = (mixed.source == source).cumsum()
        assert (abs(read - share * np.arange(1, len(mixed) + 1)) < 1 + 1e-6).all()


def test_relative_links_reach_the_page_they_mean(spark):
    url = "http://a.example/b/c/page.html?id=1#top"
    want = {
        "page2.html": "http://a.example/b/c/page2.html",
        "../d?x=../y": "http://a.example/b/d?x=../y",
        "../../../e/./f": "http://a.example/e/f",
        "?id=3": "http://a.example/b/c/page.html?id=3",
        "/g/../h": "http://a.example/h",
        "//i.example/j": "http://i.example/j",
        "https://k.example/l": "https://k.example/l",
        "": "",
    }
    asked = spark.createDataFrame([(url, target) for target in want], "url string, target string")
    assert {r.target: r.found for r in asked.select("target", absolute(F.col("url"), F.col("target")).alias("found")).collect()} == want
    pages = [(1, "http://bad.example", '<link rel="canonical" href="x.html">'), (2, "http://c.example/a/b", None), (3, "http://c.example/a/x", None)]
    links = spark.createDataFrame([("http://c.example/a/b", "x"), ("http://c.example/a/x", "http://bad.example/x.html")], "url string, target string")
    found = judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), [Rule("block", "bad.example", "")], links)
    assert {r.verdict for r in found.collect()} == {"block"}


def test_aliases_share_a_block_unless_allowed(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://Bad.example/x?y", None),
        (2, "https://one.example/a#top", link.format("http://bad.example/x?y")),
        (3, "https://two.example/", link.format("https://one.example/a")),
        (4, "https://good.example/a/b", link.format("https://one.example/a")),
        (5, "https://three.example/a", "<p>"),
        (6, None, None),
        (7, "no address", ""),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    block = Rule("block", "bad.example", "/")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_pages(table, [block]).collect()}
    assert found[1] == ("bad.example/", "block")
    assert [found[i] for i in (2, 3, 4)] == [(None, "block")] * 3
    assert [found[i] for i in (5, 6, 7)] == [(None, "allow")] * 3
    found = {r.page_id: r.verdict for r in judge_pages(table, [block, Rule("allow", "good.example", "/a/")]).collect()}
    assert [found[i] for i in (1, 2, 3, 4)] == ["block", "allow", "allow", "allow"]


def test_best_branch_of_a_reply_tree_reads_back(spark):
    # Made-up chat turns, one with the marks of the format in it.
    messages = [
        ("t", 1, None, 0.0, "user", "<turn x>&lt;</turn>\n"),
        ("t", 2, 1, 0.9, "assistant", "best </turn>"),
        ("t", 3, 1, 0.1, "assistant", "worse"),
        ("t", 4, 2, 0.8, "user", None),
        ("u", 5, 99, 0.0, "assistant", "alone"),
    ]
    table = spark.createDataFrame(messages, "tree string, message long, parent long, score double, role string, text string")
    found = {r.tree: r for r in format_conversations(table).collect()}
    assert read_turns(found["t"].formatted) == [("user", messages[0][5]), ("assistant", "best </turn>"), ("user", "")]
    assert [found["t"].formatted[s.start : s.end] for s in found["t"].mask] == ["best &lt;/turn>"]
    assert read_turns(found["u"].formatted) == [("assistant", "alone")]
    both = format_conversations(table, branches=2).where("tree = 't'")
    assert both.count() == 2


def test_long_threads_keep_their_order(spark):
    turns = [(7, i, "user" if i % 2 else "assistant", str(i)) for i in range(100)]
    table = spark.createDataFrame(turns[::-1], "conv_id long, turn long, role string, text string")
    (row,) = format_conversations(as_threads(table)).collect()
    assert [text for _, text in read_turns(row.formatted)] == [str(i) for i in range(100)]


def test_links_are_read_without_character_references(spark):
    html = '<link rel="canonical" href="/a?x=1&amp;y=&#34;&amp;lt;">'
    pages = spark.createDataFrame([("http://a.example/b", html)], "url string, html string")
    assert page_links(pages).first().target == 'http://a.example/a?x=1&y="&lt;'
