"""Ranked search, the quote catalogue and the quote store against brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter

import pytest

from quotelens.operators.catalogue import catalogue, write_catalogue
from quotelens.operators.search import search
from quotelens.sources.reports import UnsafeOutputPath
from quotelens.streaming.quote_store import load_quotes, read_quotes, store_batch

RECORD = "record_id long, name string, text string, feed string, lang string, captured_at timestamp, loaded_at timestamp"


def test_search_matches_scores_of_all_texts(spark):
    rng = random.Random(4)
    vocabulary = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(6) for j in range(5)]
    texts = {i: ["common", *rng.choices(vocabulary, k=rng.randrange(20))] for i in range(400)}
    texts[400], texts[401] = texts[7], ["common"] * 5000
    requests = {r: set(rng.choices(vocabulary, k=4)) | {"common", "unknown"} for r in range(30)} | {30: {"unknown"}}
    rows = [(i, " ".join(words)) for i, words in texts.items()] + [(900, None), (901, ""), (902, "a b c 12")]
    asked = [(r, word) for r, words in requests.items() for word in words] + [(0, "common"), (31, None)]
    found = search(spark.createDataFrame(rows, "id long, text string"), spark.createDataFrame(asked, "request int, word string"), top=10)

    mean = sum(map(len, texts.values())) / len(texts)
    holders = Counter(word for words in texts.values() for word in set(words))
    want = []
    for request, words in requests.items():
        scores = []
        for i, text in texts.items():
            score = 0.0
            for word in words & set(text):
                rarity = math.log(1 + (len(texts) - holders[word] + 0.5) / (holders[word] + 0.5))
                score += rarity * 2.2 * text.count(word) / (text.count(word) + 0.3 + 0.9 * len(text) / mean)
            if score:
                scores.append((-round(score, 9), i, score))
        want += [(request, rank, i, score) for rank, (_, i, score) in enumerate(sorted(scores)[:10], start=1)]
    got = sorted(map(tuple, found.collect()))
    assert [row[:3] for row in got] == [row[:3] for row in want]
    assert [row[3] for row in got] == pytest.approx([row[3] for row in want], abs=1e-9)
    assert search(spark.createDataFrame([], "id long, text string"), spark.createDataFrame(asked, "request int, word string")).collect() == []


def test_catalogue_folds_cut_copies(spark):
    rng = random.Random(9)
    whole = ["".join(rng.choices("ab é", k=rng.randrange(15, 60))) for _ in range(60)]
    texts = [text[: rng.randrange(10, len(text) + 1)] if rng.random() < 0.5 else text for text in rng.choices(whole, k=900)]
    # A made-up cut text that begins two full quotes and a longer cut one.
    texts += ["x" * 20, "x" * 21, "x" * 21 + "b", "x" * 21 + "a", "x" * 19]
    rows = [(rng.choice(["Ann", "Ben"]), text) for text in texts]
    counts = Counter(rows)

    def longer(name, text):
        return [t for n, t in counts if n == name and len(t) > len(text) and t.startswith(text)] if len(text) >= 20 else []

    want = {row: [n, 0] for row, n in counts.items() if not longer(*row)}
    for (name, text), n in counts.items():
        if longer(name, text):
            full = min((t for t in longer(name, text) if (name, t) in want), key=str.encode)
            want[name, full][1] += n
    rows += [("Cy", None), ("Cy", None)]
    found = {(r.name, r.text): [r.copies, r.cut_copies] for r in catalogue(spark.createDataFrame(rows, "name string, text string")).collect()}
    assert found == want | {("Cy", None): [2, 0]}


def test_catalogue_is_never_written_over_its_input(spark, scratch_dir):
    with pytest.raises(UnsafeOutputPath):
        write_catalogue(spark, scratch_dir, os.path.join(scratch_dir, "out"))


def test_records_are_stored_once_across_batches_and_stops(spark, scratch_dir):
    source, store, checkpoint = (os.path.join(scratch_dir, x) for x in ("in", "store", "progress"))
    start = dt.datetime(2026, 1, 1)

    def record(i, loaded):
        name = None if i % 10 == 0 else "é" if i % 10 == 1 else f"Author {i % 7}"
        return (i, name, None if i % 5 == 2 else f"text {i}", "feed", None, start + dt.timedelta(hours=7 * i), start + dt.timedelta(days=loaded))

    def run(rows):
        spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(RECORD).option("maxFilesPerTrigger", 1).parquet(source)
        query = load_quotes(stream, store, checkpoint, available_now=True)
        query.awaitTermination()

    assert read_quotes(spark, store).count() == 0
    # Made-up deliveries: copies within a batch, in the next one and after a stop.
    run([record(i, 40) for i in [*range(60), 3, 3, 10]])
    run([record(i, 50 if i >= 60 else 40) for i in [*range(30, 90), 10]])
    quotes, quarantine = read_quotes(spark, store).collect(), read_quotes(spark, store, quarantine=True).collect()
    assert sorted(r.record_id for r in quotes) == [i for i in range(90) if i % 10 > 1]
    assert sorted((r.record_id, r.reason) for r in quarantine) == [(i, ["no_name", "short_name"][i % 10]) for i in range(90) if i % 10 < 2]
    assert {(r.record_id, r.text, r.day) for r in quotes} == {
        (i, record(i, 0)[2], record(i, 0)[5].date()) for i in range(90) if i % 10 > 1
    }

    # A batch that is replayed after a failure changes nothing, and neither does an empty one.
    batch = spark.createDataFrame([record(i, 60) for i in range(80, 100)], RECORD)
    for _ in range(2):
        store_batch(batch, store, "replayed")
        store_batch(batch.limit(0), store, "empty")
        assert read_quotes(spark, store).count() == 80
        assert read_quotes(spark, store, quarantine=True).count() == 20
