"""Folder scans, the report sink and the folder jobs on small hand-made folders."""

from __future__ import annotations

import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F

from quotelens.operators.stages import parse_counts_stage, parse_pairs_stage
from quotelens.plans import jobs
from quotelens.sources.folders import list_files, read_lines
from quotelens.sources.reports import UnsafeOutputPath, write_report


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


@pytest.fixture
def quote_dir(scratch_dir):
    root = os.path.join(scratch_dir, "in")
    _write(f"{root}/2026/01/a.txt", b"Al\tone two three four\nBo\tfive six seven eight\n")
    _write(f"{root}/2026/01/cr.txt", b"\xef\xbb\xbfAl\tnine tenth eleven\rCy\tx\t\r")
    _write(f"{root}/2026/02/crlf.txt", b"Bo\tlast words here\r\nno tab line\r\nDi\tfinal line")
    _write(f"{root}/2026/02/empty.txt", b"")
    _write(f"{root}/2026/02/blank_end.txt", b"Ed\tsome more words\n\n")
    _write(f"{root}/2026/03/z.txt.gz", gzip.compress(b"\xef\xbb\xbfAl\tgzipped quote words\n"))
    _write(f"{root}/2026/03/_SUCCESS", b"Zz\thidden marker words\n")
    _write(f"{root}/2026/03/_tmp=a.txt", b"Zz\thidden temporary words\n")
    _write(f"{root}/2026/03/.a.txt.crc", b"Zz\thidden checksum words\n")
    return root


def test_files_in_folders_named_like_markers_are_read(spark, scratch_dir):
    root = os.path.join(scratch_dir, "in")
    _write(f"{root}/_old/a.txt", b"Al\tone\n")
    _write(f"{root}/_old/deep/.kept/b+c d.txt", b"Al\ttwo\n")
    _write(f"{root}/x/y/_z/c.txt", b"Al\tthree\n")
    _write(f"{root}/x/y/_z/_SUCCESS", b"Al\tmarker\n")
    _write(f"{root}/x/d.txt._COPYING_", b"Al\tunfin")
    _write(f"{root}/_day=1/e.txt", b"Al\tfour\n")
    got = sorted(tuple(r) for r in read_lines(spark, root).collect())
    assert got == [
        ("_day=1/e.txt", "Al\tfour"),
        ("_old/a.txt", "Al\tone"),
        ("_old/deep/.kept/b+c d.txt", "Al\ttwo"),
        ("x/y/_z/c.txt", "Al\tthree"),
    ]
    assert sorted(tuple(r) for r in list_files(spark, root).collect()) == [
        ("_day=1/e.txt", False),
        ("_old/a.txt", False),
        ("_old/deep/.kept/b+c d.txt", False),
        ("x/d.txt._COPYING_", True),
        ("x/y/_z/_SUCCESS", True),
        ("x/y/_z/c.txt", False),
    ]


def test_scan_handles_line_ends_marks_gzip_and_hidden_files(spark, quote_dir):
    got = sorted((r.path, r.value) for r in read_lines(spark, quote_dir).collect())
    assert got == sorted(
        [
            ("2026/01/a.txt", "Al\tone two three four"),
            ("2026/01/a.txt", "Bo\tfive six seven eight"),
            ("2026/01/cr.txt", "Al\tnine tenth eleven"),
            ("2026/01/cr.txt", "Cy\tx\t"),
            ("2026/02/crlf.txt", "Bo\tlast words here"),
            ("2026/02/crlf.txt", "no tab line"),
            ("2026/02/crlf.txt", "Di\tfinal line"),
            ("2026/02/blank_end.txt", "Ed\tsome more words"),
            ("2026/02/blank_end.txt", ""),
            ("2026/03/z.txt.gz", "Al\tgzipped quote words"),
        ]
    )


def test_listing_and_audit_include_skipped_files(spark, quote_dir):
    listed = {r.path: r.skipped for r in list_files(spark, quote_dir).collect()}
    assert listed["2026/03/.a.txt.crc"] and listed["2026/03/_SUCCESS"] and listed["2026/03/_tmp=a.txt"]
    audit = {r.path: (r.skipped, r.lines, r.valid, r.rejected) for r in jobs.folder_audit(spark, quote_dir).collect()}
    assert audit["2026/02/crlf.txt"] == (False, 3, 2, 1)
    assert audit["2026/02/empty.txt"] == (False, 0, 0, 0)
    assert audit["2026/02/blank_end.txt"] == (False, 2, 1, 1)
    assert audit["2026/03/_SUCCESS"] == (True, 0, 0, 0)
    assert len(audit) == 9


def _report_lines(path):
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines.extend(fh.read().split("\n")[:-1])
    return lines


def test_quote_count_job_writes_sorted_report(spark, quote_dir, scratch_dir):
    out = os.path.join(scratch_dir, "qc")
    counts = {r.name: r.n for r in jobs.quote_count_job(spark, quote_dir, out).collect()}
    assert counts == {"Al": 3, "Bo": 2, "Cy\tx": 1, "Di": 1, "Ed": 1}
    assert _report_lines(out) == ["Al\t : 3", "Bo\t : 2", "Cy\tx\t : 1", "Di\t : 1", "Ed\t : 1"]


def test_word_count_job_and_rerun_replaces_output(spark, quote_dir, scratch_dir):
    out = os.path.join(scratch_dir, "wc")
    os.makedirs(out)
    _write(os.path.join(out, "stale.txt"), b"old\n")
    first = {r.word: r.n for r in jobs.word_count_job(spark, quote_dir, out).collect()}
    assert first["words"] == 3 and first["four"] == 1 and "hidden" not in first
    assert not os.path.exists(os.path.join(out, "stale.txt"))
    lines = _report_lines(out)
    assert lines == sorted(lines, key=lambda s: s.encode("utf-8"))
    jobs.word_count_job(spark, quote_dir, out)
    assert _report_lines(out) == lines


def test_output_inside_input_is_refused(spark, quote_dir):
    with pytest.raises(UnsafeOutputPath):
        jobs.quote_count_job(spark, quote_dir, os.path.join(quote_dir, "out"))
    with pytest.raises(UnsafeOutputPath):
        jobs.word_count_job(spark, quote_dir, quote_dir)
    assert os.path.exists(os.path.join(quote_dir, "2026/01/a.txt"))


def test_line_breaks_are_refused(spark, scratch_dir):
    df = spark.createDataFrame([("Al", "two\nlines")], "key string, value string")
    with pytest.raises(Exception, match="line break"):
        write_report(df, os.path.join(scratch_dir, "bad"))


def test_profile_job_writes_three_stages(spark, quote_dir, scratch_dir):
    out, pairs, counts = (os.path.join(scratch_dir, x) for x in ("cwc", "p1", "p2"))
    profiles = {r.name: [(e.word, e.n) for e in r.words] for r in jobs.word_profile_job(spark, quote_dir, out, pairs, counts).collect()}
    assert profiles["Al"] == [("eleven", 1), ("four", 1), ("gzipped", 1), ("nine", 1), ("quote", 1), ("tenth", 1), ("three", 1), ("words", 1)]
    assert sorted(_report_lines(pairs)).count("Bo\twords") == 1
    assert "Bo\tlast : \t1" in _report_lines(counts)
    report = _report_lines(out)
    assert report[0].startswith("Al=>\televen : \t1, four : \t1")
    assert [line.split("=>")[0] for line in report] == ["Al", "Bo", "Di", "Ed"]

    truncated = {r.key: r.value for r in jobs.word_profile_job(spark, quote_dir, out, pairs, counts, truncate_names=True).collect()}
    assert truncated["A=>"].startswith("eleven : \t1, four : \t1")


def test_resume_from_damaged_stages(spark, scratch_dir):
    pairs = os.path.join(scratch_dir, "pairs")
    # Made-up stage files, the second cut short by a stopped run.
    _write(f"{pairs}/part-r-00000", b"Al\tword\nAl\tword\nAl\tother\nA\tshort\n\nno tab\n")
    _write(f"{pairs}/part-r-00001", b"Bo\tfine\nBo\tcu")
    counts_dir = os.path.join(scratch_dir, "counts")
    out = os.path.join(scratch_dir, "out")
    got = {r.name: [(e.word, e.n) for e in r.words] for r in jobs.resume_from_pairs(spark, pairs, counts_dir, out).collect()}
    assert got == {"Al": [("other", 1), ("word", 2)], "Bo": [("fine", 1)]}
    assert sorted(_report_lines(counts_dir)) == ["Al\tother : \t1", "Al\tword : \t2", "Bo\tfine : \t1"]
    assert os.path.exists(f"{pairs}/part-r-00001")
    with pytest.raises(UnsafeOutputPath):
        jobs.resume_from_pairs(spark, pairs, os.path.join(pairs, "x"), out)

    saved = os.path.join(scratch_dir, "saved")
    _write(
        f"{saved}/part-r-00000",
        b"Al\tword : \t2\nAl\tword : \t2\nAl\tbig : \t3000000000\nAl\tover : \t99999999999999999999\n"
        b"Al\tbad :\t1\nAl\tmissing : \t\nX\ttiny : \t1\nAl\tcut : \t",
    )
    got = {r.name: [(e.word, e.n) for e in r.words] for r in jobs.resume_from_counts(spark, saved, out).collect()}
    assert got == {"Al": [("big", 3000000000), ("word", 2), ("word", 2)]}
    assert _report_lines(out) == ["Al=>\tbig : \t3000000000, word : \t2, word : \t2"]


def test_stage_parsers_keep_tabs_in_names(spark):
    lines = spark.createDataFrame(
        [("Bo\tx\tlast",), ("Bo\tx\tlast : \t4",), ("Al\tWord",), ("Al\tab",)], "value string"
    )
    assert sorted(tuple(r) for r in parse_pairs_stage(lines).collect()) == [("Bo\tx", "last")]
    assert [tuple(r) for r in parse_counts_stage(lines).collect()] == [("Bo\tx", "last", 4)]


def test_sorted_report_positions(spark):
    from quotelens.operators.reports import sorted_report

    keys = ["b", "B", "a", "\xe9", "z", "Z", "ab", "aa"]
    df = spark.createDataFrame([(k, f" : {i}") for i, k in enumerate(keys)], "key string, value string").repartition(3)
    got = [(r.pos, r.key) for r in sorted_report(df).orderBy("pos").collect()]
    expected = sorted(keys, key=lambda s: s.encode("utf-8"))
    assert got == list(enumerate(expected, start=1))


def test_results_do_not_depend_on_shuffle_partitions(spark, small_dir):
    from quotelens.plans import records

    def snapshot():
        return sorted(tuple(r) for r in records.author_word_counts(spark, small_dir).collect())

    before = snapshot()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert snapshot() == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_count_laws(spark, small_dir):
    from quotelens.plans import records

    pairs = records.author_words(spark, small_dir).count()
    words = records.word_counts(spark, small_dir).agg(F.sum("n")).first()[0]
    per_author = records.author_word_counts(spark, small_dir).agg(F.sum("n")).first()[0]
    profiles = records.author_profiles(spark, small_dir).select(F.explode("words")).agg(F.sum("col.n")).first()[0]
    assert pairs == words == per_author == profiles
    quotes = records.quote_counts(spark, small_dir).agg(F.sum("n")).first()[0]
    assert quotes == records.valid_quote_records(spark, small_dir).count()


def test_run_profiles_with_and_without_stages(spark, quote_dir, scratch_dir):
    fused = os.path.join(scratch_dir, "fused")
    staged = os.path.join(scratch_dir, "staged")
    jobs.run_profiles(spark, quote_dir, fused)
    jobs.run_profiles(spark, quote_dir, staged, stage_dir=os.path.join(scratch_dir, "stages"))
    assert _report_lines(fused) == _report_lines(staged)
    assert os.path.isdir(os.path.join(scratch_dir, "stages", "pairs"))
    cut = {r.key: r.value for r in jobs.run_profiles(spark, quote_dir, fused, truncate_names=True).collect()}
    assert sorted(cut) == ["A=>", "B=>", "D=>", "E=>"]


def test_quarantine_table_holds_the_rejected_lines(spark, small_dir, scratch_dir):
    from quotelens.plans import lines

    path = os.path.join(scratch_dir, "quarantine")
    stored = lines.quarantine_rejected_lines(spark, small_dir, path)
    expected = lines.rejected_quote_lines(spark, small_dir)
    assert sorted(tuple(r) for r in stored.collect()) == sorted(tuple(r) for r in expected.collect())
    assert stored.count() + lines.valid_quote_lines(spark, small_dir).count() == spark.read.parquet(
        os.path.join(small_dir, "quote_lines.parquet")
    ).count()


def test_command_line_runs_the_jobs(spark, quote_dir, scratch_dir):
    from quotelens.__main__ import main

    out = os.path.join(scratch_dir, "cli-qc")
    main(["--single-file", "quote-counts", quote_dir, out])
    assert _report_lines(out) == ["Al\t : 3", "Bo\t : 2", "Cy\tx\t : 1", "Di\t : 1", "Ed\t : 1"]
    profiles = os.path.join(scratch_dir, "cli-profiles")
    main(["profiles", quote_dir, profiles, "--stages", os.path.join(scratch_dir, "cli-stages"), "--truncate-names"])
    assert [line.split("\t")[0] for line in _report_lines(profiles)] == ["A=>", "B=>", "D=>", "E=>"]
    audit = os.path.join(scratch_dir, "cli-audit")
    main(["audit", quote_dir, audit])
    assert spark.read.parquet(audit).count() == 9


def test_quarantine_under_the_shared_folder(spark, small_dir):
    from quotelens.plans import lines

    stored = lines.quarantined_quote_lines(spark, small_dir)
    assert stored.count() == lines.rejected_quote_lines(spark, small_dir).count()
    shared = spark.sparkContext.getCheckpointDir().rstrip("/").rsplit("/", 1)[-1]
    assert f"/{shared}/quarantine-" in stored.inputFiles()[0]


def test_column_parameters_on_another_table(spark, small_dir):
    from quotelens.operators import counts as C
    from quotelens.operators import words as W

    turns = spark.read.parquet(os.path.join(small_dir, "conversations.parquet")).select("role", "text")
    by_role = C.author_word_counts(turns, name="role", text="text")
    fused = W.author_words(turns, text="text", keep=("role",)).groupBy("role").count()
    assert {r.name: r.n for r in by_role.groupBy("name").agg(F.sum("n").alias("n")).collect()} == {
        r.role: r["count"] for r in fused.collect()
    }
    assert C.quote_counts(turns, name="role").agg(F.sum("n")).first()[0] == turns.count()


def test_profiles_are_sorted_by_name_not_by_key(spark, scratch_dir):
    import os

    from quotelens.plans import jobs

    source = os.path.join(scratch_dir, "in")
    # Made-up quotes by people whose names begin alike.
    text = "\n".join(f"{name}\tword" for name in ("Ann-Marie", "Ann Lee", "Ann"))
    spark.createDataFrame([(text,)], "value string").write.text(source)
    folders = [os.path.join(scratch_dir, f) for f in ("out", "pairs", "counts")]

    def names():
        lines = spark.read.text(folders[0]).withColumn("at", F.monotonically_increasing_id()).orderBy("at").collect()
        return [line.value.split("=>")[0] for line in lines]

    jobs.word_profile_job(spark, source, *folders, single_file=True)
    assert names() == ["Ann", "Ann Lee", "Ann-Marie"]
    jobs.resume_from_counts(spark, folders[2], folders[0], single_file=True)
    assert names() == ["Ann", "Ann Lee", "Ann-Marie"]


def test_an_output_folder_may_not_hold_an_input(spark, scratch_dir):
    import os

    from quotelens.plans import jobs
    from quotelens.sources.reports import UnsafeOutputPath

    source = os.path.join(scratch_dir, "data", "in")
    spark.createDataFrame([("Ann Lee\tsome words",)], "value string").write.text(source)
    outer = os.path.join(scratch_dir, "data")
    for out in (outer, source, os.path.join(source, "out")):
        with pytest.raises(UnsafeOutputPath):
            jobs.quote_count_job(spark, source, out)
        with pytest.raises(UnsafeOutputPath):
            jobs.resume_from_counts(spark, source, out)
    assert spark.read.text(source).count() == 1
