"""Operators on document texts against plain versions that compare everything with everything."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quotelens.llm import decontamination, language_model
from quotelens.llm import near_duplicates as near_duplicates_module
from quotelens.llm.decontamination import contamination
from quotelens.llm.near_duplicates import near_duplicates
from quotelens.llm.repeated_passages import without_repeated_passages
from quotelens.llm.secret_scan import ALL_RULES, redacted, required_trigrams, scan
from quotelens.llm.toxicity import toxicity_score, train
from quotelens.llm.word_hashes import split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, score double, kept string"


def made_up_texts() -> list[str | None]:
    """Random words, near and exact copies, a shared passage and odd texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(5, 150))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=50))
    for i in range(0, 30, 3):
        texts.append(f"{texts[i]} {passage}")
    for _ in range(150):
        copy = texts[0].split() + texts[1].split()
        copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    return [*texts, texts[2], texts[2].upper(), None, "", " \t\n", "one", "ONE", "one two", "é ü\x0bñ"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, 0.5, "x") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_all_pairs(documents, percent):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = [i for i, _ in rows]
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if one and group[a] != group[b] and 100 * len(one & other) >= percent * len(one | other):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_duplicates(documents, percent).collect()
    want = sorted((i, len(s), g) for (i, _), s, g in zip(rows, sets, group, strict=True))
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == want


def test_links_grow_no_faster_than_a_group_of_near_copies(spark, monkeypatch):
    rng = random.Random(8)
    counted = []
    search = near_duplicates_module.linked_components

    def counting(links):
        counted.append(links.count())
        return search(links)

    monkeypatch.setattr(near_duplicates_module, "linked_components", counting)
    totals = []
    for n in (300, 1200):
        base = [f"w{i}" for i in range(150)]
        rows = [(i, " ".join("new" if rng.random() < 0.015 else w for w in base)) for i in range(n)]
        counted.clear()
        near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=80).count()
        totals.append(sum(counted))
    assert totals[0] < 8 * 300 and totals[1] < 4.5 * totals[0]


def test_tasks_join_chains_and_stars():
    links = [(i + 1, i) for i in range(10, 500)] + [(1000, i) for i in range(1001, 1100)] + [(7, 7), (1050, 3)]
    order = random.Random(2).sample(links, len(links))
    node, smallest = near_duplicates_module.local_components(*map(np.array, zip(*order, strict=True)))
    want = {7: 7, 3: 3} | dict.fromkeys(range(10, 501), 10) | dict.fromkeys(range(1000, 1100), 3)
    assert dict(zip(node.tolist(), smallest.tolist(), strict=True)) == want


def test_repeated_passages_match_a_count_of_all_windows(documents):
    rows = [(r.doc_id, WORD.findall(r.text or "")) for r in documents.collect()]
    seen = Counter(tuple(w[i : i + 35]) for _, w in rows for i in range(len(w) - 34))
    want = []
    for doc_id, words in rows:
        kept = [True] * len(words)
        for i in range(len(words) - 34):
            if seen[tuple(words[i : i + 35])] > 1:
                kept[i : i + 35] = [False] * 35
        want.append((doc_id, len(words), kept.count(False), " ".join(w for w, k in zip(words, kept, strict=True) if k)))
    assert sorted(tuple(r) for r in without_repeated_passages(documents).collect()) == sorted(want)


def test_contamination_matches_a_plain_search(spark, documents):
    texts = made_up_texts()
    items = [(1, " ".join(texts[4].split()[:14])), (2, "one, two!"), (3, None), (4, "..."), (5, texts[4])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_hit, sorted(r["items"])) for r in contamination(documents, benchmark).collect()}
    by_text = {text: i for i, text in enumerate(texts)}
    assert found[4] == (len(texts[4].split()), [1, 5])
    assert found[by_text["one two"]] == (2, [2])
    assert found[by_text["one"]] == found[by_text[None]] == (0, [])
    assert contamination(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_windows_meet_across_blocks_of_a_long_text(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 7)
    rng = random.Random(3)
    words = [rng.choice("abc") for _ in range(3000)]
    items = [words[i : i + n] for i, n in ((0, 10), (95, 14), (1003, 12), (2990, 10), (50, 4))]
    hit = [False] * len(words)
    for item in items:
        size = min(len(item), 10)
        for window in (item[i : i + size] for i in range(len(item) - size + 1)):
            for i in range(len(words) - size + 1):
                if words[i : i + size] == window:
                    hit[i : i + size] = [True] * size
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    long = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    found = contamination(long, benchmark).first()
    assert (found["n_hit"], sorted(found["items"])) == (sum(hit), [0, 1, 2, 3, 4])


def test_language_model_prefers_seen_text(spark, documents):
    learnt = language_model.train(documents)
    asked = spark.createDataFrame([(1, made_up_texts()[0]), (2, "never seen before"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score(asked, *learnt).collect()}
    assert found[1].score > found[1].base_score
    assert (found[2].n_tokens, found[2].n_known) == (4, 1)
    assert (found[3].n_tokens, found[3].n_known) == (1, 1)


@pytest.mark.parametrize("rarity", [2.0**-22, 0.01])
def test_language_model_learns_rare_words_and_pairs(spark, documents, monkeypatch, rarity):
    monkeypatch.setattr(language_model, "PART_TOKENS", 5000)
    rare = [(1000, "zig zag mill", 0.5, "x"), (1001, "zug", 0.5, "x")]
    training = documents.unionByName(spark.createDataFrame(rare, SCHEMA))
    learnt = language_model.train(training, rarity)
    assert learnt[0].parts > 1
    texts = ["zig zag", "zag zig", "zig zug", "zig unseen", "unseen zig", None, *made_up_texts()[:20]]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score(asked, *learnt).collect()}
    # A pair that was seen once counts, and so does a word.
    assert found[0].score > found[1].score + 0.001
    assert found[2].score > found[3].score + 0.1
    counts = Counter()
    for row in training.select("text").collect():
        counts.update([*WORD.findall((row.text or "").lower()), None])
    total = sum(counts.values())
    for i, text in enumerate(texts):
        words = [*WORD.findall((text or "").lower()), None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert found[i].base_score == pytest.approx(base, abs=1e-6)
        assert found[i].n_known == sum(w in counts for w in words)
        assert found[i].score < 0


def test_rare_pairs_take_few_bytes(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PART_TOKENS", 10_000)
    rng = random.Random(5)
    texts = [" ".join(str(rng.randrange(3000)) for _ in range(200)) for _ in range(200)]
    documents = spark.createDataFrame([(text,) for text in texts], "text string")
    model, _, _ = language_model.train(documents, 0.0002)
    values, bounds = language_model.tokens(split_words(pa.array(texts), fold_case=True))
    _, _, rare = model.log_probabilities(values, bounds)
    asked = language_model._asked(rare, np.repeat(np.arange(len(texts)), np.diff(bounds)), 0)
    size = sum(len(value) for one in asked for value in one.values() if isinstance(value, bytes))
    assert len(asked) == model.parts > 1
    assert len(rare["key"]) > 30_000
    assert size < 8 * len(rare["key"])


def test_operators_take_empty_tables(documents):
    none = documents.limit(0)
    assert near_duplicates(none).count() == 0
    assert without_repeated_passages(none).count() == 0
    assert language_model.score(documents, *language_model.train(none)).where("n_known > 0").count() == 0


def test_secrets_follow_their_patterns():
    # Made-up credentials.
    texts = ['API_KEY = "abcdefghijkl"', "token: short", "AKIA" + "Q" * 14, "é 0123456789abcdef0", "", "x"]
    assert [[kind for kind, _, _ in found] for found in scan(texts)] == [["assign"], [], ["access"], ["hex"], [], []]
    assert scan(texts)[3] == [("hex", 2, 19)]
    assert required_trigrams("ab+c") == []
    assert required_trigrams("(abcd|xyz)1") == [[frozenset({"abc", "bcd", "cd1"}), frozenset({"xyz", "yz1"})]]


def test_private_keys_go_whole(spark):
    # Made-up keys.
    body = "\n".join("A1b2+/" * 10 for _ in range(4))
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    texts = [f"a {begin}\n{body}\nQQ==\n{end} b", f"a {begin}\n{body}\nQQ==\nThe next line stays.", f"{begin} only", None]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string")
    clean = [r.clean for r in rows.select("i", redacted(rows.text).alias("clean")).orderBy("i").collect()]
    assert clean == ["a [SECRET] b", "a [SECRET]\nThe next line stays.", "[SECRET] only", None]


def test_the_trigram_index_misses_nothing():
    rng = random.Random(3)
    # Made-up fragments of credentials.
    parts = ["token", "PASSWD", ":", "=", " ", '"', "AKIA", "Q1", "ghp_", "a" * 20, "0f" * 9, "xoxb-", "://u:p@", "-----BEGIN ", "PRIVATE KEY-----", "eyJ", "."]
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(3000)]
    for text, found in zip(texts, scan(texts), strict=True):
        full = [(m.start(), i, r.kind, m.end()) for i, r in enumerate(ALL_RULES) for m in r.regex.finditer(text) if len(m[r.group]) >= r.least]
        assert found == [(kind, start, stop) for start, _, kind, stop in sorted(full)]


def test_toxicity_finds_unseen_forms(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(300)]
    # Made-up insults that share a stem.
    insults = [f"grobnik{end}" for end in ("", "s", "er", "ish", "ly", "est", "ing", "ed")]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=40)
        if i % 4 == 0:
            text[rng.randrange(40)] = rng.choice(insults[:5] if i < 400 else insults[5:])
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame([*rows, (900, None, 0), (901, "", None)], "doc_id long, text string, toxic int")
    model = train(table.where("doc_id < 400").select("doc_id", "text"), table.select("doc_id", "toxic"))
    scored = table.select("doc_id", "toxic", toxicity_score(model, table.text).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    unseen = [(r.score >= 0.5) == (r.toxic == 1) for r in scored if 400 <= r.doc_id < 600]
    assert sum(unseen) / len(unseen) > 0.9
