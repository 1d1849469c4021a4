"""Streaming counts: resume from the checkpoint, replayed batches, late rows, landing files."""

from __future__ import annotations

import datetime as dt
import os

from quotelens.plans.merge import merge_author_word_counts, read_word_counts, save_word_counts
from quotelens.session import LOOKUP_TASKS_SETTING, build_session
from quotelens.streaming import counts as S
from quotelens.streaming.saved_counts import fold_counts, read_counts, write_counts_batch

SCHEMA = "record_id long, name string, text string, captured_at timestamp, loaded_at timestamp"


def _records(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _run(query):
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def test_counts_resume_after_a_stop(spark, scratch_dir):
    source, table, ck = (os.path.join(scratch_dir, x) for x in ("in", "table", "ck"))
    day = dt.datetime(2026, 3, 1, 12)
    late = dt.datetime(2026, 1, 30, 23, 59)
    first = [(1, "Ann", "alpha beta gamma delta", day, day), (2, "Ann", None, day, day), (3, "X", "ignored name", day, day)]
    # Made-up second round: a copy of record 1 and a row captured a month before it loaded.
    second = [(1, "Ann", "alpha beta gamma delta", day, day), (4, "Bob", "alpha words", late, day)]
    schema = _records(spark, first).schema

    def start():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        return S.daily_word_count_stream(stream, table, ck)

    _records(spark, first).coalesce(1).write.mode("append").parquet(source)
    _run(start())
    _records(spark, second).coalesce(1).write.mode("append").parquet(source)
    _run(start())
    got = {(r.day.isoformat(), r.word): r.n for r in read_counts(spark, table, ["day", "word"]).collect()}
    assert got == {
        ("2026-03-01", "alpha"): 2,
        ("2026-03-01", "beta"): 2,
        ("2026-03-01", "gamma"): 2,
        ("2026-03-01", "delta"): 2,
        ("2026-01-30", "alpha"): 1,
        ("2026-01-30", "words"): 1,
    }

    quote_table, quote_ck = os.path.join(scratch_dir, "qt"), os.path.join(scratch_dir, "qck")
    stream = spark.readStream.schema(schema).parquet(source)
    _run(S.quote_count_stream(stream, quote_table, quote_ck))
    assert {r.name: r.n for r in read_counts(spark, quote_table, ["name"]).collect()} == {"Ann": 3, "Bob": 1}


def test_replayed_batch_replaces_its_counts(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    batch = spark.createDataFrame([("Ann", "word", 2)], "name string, word string, n long")
    save_word_counts(batch, table, "7")
    save_word_counts(batch, table, "7")
    save_word_counts(batch, table, "8")
    assert [tuple(r) for r in read_word_counts(spark, table).collect()] == [("Ann", "word", 4)]


def test_a_stopped_fold_changes_nothing(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")

    def batch(n):
        return spark.createDataFrame([("Ann", n), ("Bob", 1)], "name string, n long")

    def counted():
        return sorted(tuple(r) for r in read_counts(spark, table, ["name"]).collect())

    write_counts_batch(batch(1), table, "7")
    write_counts_batch(batch(2), table, "007")
    fold_counts(spark, table, ["name"])
    write_counts_batch(batch(4), table, "a/b=c d")
    # What a fold leaves if it stops before its last step.
    batch(100).write.parquet(f"{table}/totals-0")
    assert counted() == [("Ann", 7), ("Bob", 3)]
    fold_counts(spark, table, ["name"])
    write_counts_batch(batch(4), table, "a/b=c d")
    fold_counts(spark, table, ["name"])
    assert counted() == [("Ann", 7), ("Bob", 3)]
    assert sorted(tuple(r) for r in spark.read.parquet(f"{table}/totals-0").collect()) == [("Ann", 7), ("Bob", 3)]


def test_two_streams_add_to_one_table(spark, scratch_dir):
    table, day = os.path.join(scratch_dir, "table"), dt.datetime(2026, 3, 1)
    for stream, name in enumerate(("Ann", "Bob")):
        source = os.path.join(scratch_dir, f"in-{stream}")
        rows = _records(spark, [(stream, name, "alpha beta alpha", day, day)])
        rows.write.parquet(source)
        records = spark.readStream.schema(rows.schema).parquet(source)
        _run(S.author_word_count_stream(records, table, os.path.join(scratch_dir, f"ck-{stream}")))
        fold_counts(spark, table, ["name", "word"])
    assert sorted(tuple(r) for r in read_counts(spark, table, ["name", "word"]).collect()) == [
        ("Ann", "alpha", 2),
        ("Ann", "beta", 1),
        ("Bob", "alpha", 2),
        ("Bob", "beta", 1),
    ]


def test_merge_adds_and_inserts_once(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    saved = spark.createDataFrame([("Ann", "alpha", 5), ("Ann", "alpha", 1), ("Cy", "gone", 2)], "name string, word string, n long")
    save_word_counts(saved, table, "saved")
    records = spark.createDataFrame([("Ann", "alpha beta"), ("Bob", "beta beta")], "name string, text string")
    merge_author_word_counts(spark, records, table, "b1")
    result = merge_author_word_counts(spark, records, table, "b1")
    assert sorted(tuple(r) for r in result.collect()) == [
        ("Ann", "alpha", 7),
        ("Ann", "beta", 1),
        ("Bob", "beta", 2),
        ("Cy", "gone", 2),
    ]


def test_landing_folder_reads_each_file_once(spark, scratch_dir):
    landing, table, ck = (os.path.join(scratch_dir, x) for x in ("landing", "table", "ck"))
    os.makedirs(os.path.join(landing, "2026", "01"))

    def land(name, data):
        with open(os.path.join(landing, "2026", "01", name), "wb") as fh:
            fh.write(data)

    def start():
        return S.folder_word_count_stream(spark, landing, table, ck, max_files_per_trigger=1)

    land("a.txt", b"Ann\tfirst words here\n")
    land("_tmp-b.txt", b"Ann\thidden words\n")
    _run(start())
    land("c.txt", b"Bob\tmore words\r\nX\tshort name words\r\n")
    land(".c.txt.crc", b"Bob\tchecksum words\n")
    os.makedirs(os.path.join(landing, "2026", "_old", ".kept"))
    land("../_old/d.txt", b"Bob\tolder\n")
    land("../_old/.kept/e.txt", b"Bob\toldest\n")
    os.utime(os.path.join(landing, "2026", "_old", "d.txt"), (1_500_000_000, 1_500_000_000))
    _run(start())
    got = {r.word: r.n for r in read_counts(spark, table, ["word"]).collect()}
    assert got == {"first": 1, "words": 2, "here": 1, "more": 1, "older": 1, "oldest": 1}


def test_a_batch_of_many_small_files_is_looked_up_in_few_tasks(spark, scratch_dir):
    landing, table, ck = (os.path.join(scratch_dir, x) for x in ("landing", "table", "ck"))
    os.makedirs(landing)
    for i in range(100):
        with open(os.path.join(landing, f"{i}.txt"), "w") as file:
            file.write("Ann\twords\n")
    before = spark.conf.get(LOOKUP_TASKS_SETTING)
    try:
        query = S.folder_word_count_stream(build_session(), landing, table, ck)
        _run(query)
    finally:
        spark.conf.set(LOOKUP_TASKS_SETTING, before)
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(str(query.runId)) for stage in tracker.getJobInfo(job).stageIds]
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert tasks and max(tasks) <= 64
    assert [tuple(r) for r in read_counts(spark, table, ["word"]).collect()] == [("words", 100)]


def test_days_and_months_are_utc_whatever_the_session_zone(spark, small_dir):
    from quotelens.plans import records

    def snapshot():
        first = sorted(tuple(r) for r in records.word_first_seen(spark, small_dir).collect())
        growth = sorted(tuple(r) for r in records.author_vocabulary_growth(spark, small_dir).collect())
        return first, growth

    before = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert snapshot() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
