"""Command line: run the folder jobs.

    python -m quotelens quote-counts IN OUT
    python -m quotelens word-counts IN OUT
    python -m quotelens profiles IN OUT [--stages DIR] [--truncate-names]
    python -m quotelens resume-from-pairs PAIRS COUNTS OUT [--truncate-names]
    python -m quotelens resume-from-counts COUNTS OUT [--truncate-names]
    python -m quotelens audit IN AUDIT_OUT

Paths may be any URI Spark can read and write.  ``--master`` picks the
Spark master when the job is not launched through ``spark-submit``.
"""

from __future__ import annotations

import argparse

from quotelens.plans import jobs
from quotelens.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quotelens", description=__doc__.split("\n\n")[0])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--min-length", type=int, default=4, help="shortest kept word")
    parser.add_argument("--single-file", action="store_true", help="write each report as one file")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("quote-counts", help="quotes per author")
    p.add_argument("input")
    p.add_argument("output")

    p = sub.add_parser("word-counts", help="words over all quotes")
    p.add_argument("input")
    p.add_argument("output")

    p = sub.add_parser("profiles", help="one word profile per author")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--stages", default=None, help="folder that keeps the pairs and counts stages")
    p.add_argument("--truncate-names", action="store_true", help="cut-key compatibility layout")

    p = sub.add_parser("resume-from-pairs", help="counts stage and profiles from a pairs stage")
    p.add_argument("pairs")
    p.add_argument("counts")
    p.add_argument("output")
    p.add_argument("--truncate-names", action="store_true")

    p = sub.add_parser("resume-from-counts", help="profiles from a counts stage")
    p.add_argument("counts")
    p.add_argument("output")
    p.add_argument("--truncate-names", action="store_true")

    p = sub.add_parser("audit", help="per file: skipped, lines, valid, rejected")
    p.add_argument("input")
    p.add_argument("output", help="folder for the audit table (Parquet)")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    if args.command == "quote-counts":
        jobs.quote_count_job(spark, args.input, args.output, single_file=args.single_file)
    elif args.command == "word-counts":
        jobs.word_count_job(
            spark, args.input, args.output, min_length=args.min_length, single_file=args.single_file
        )
    elif args.command == "profiles":
        jobs.run_profiles(
            spark,
            args.input,
            args.output,
            stage_dir=args.stages,
            truncate_names=args.truncate_names,
            min_length=args.min_length,
            single_file=args.single_file,
        )
    elif args.command == "resume-from-pairs":
        jobs.resume_from_pairs(
            spark,
            args.pairs,
            args.counts,
            args.output,
            truncate_names=args.truncate_names,
            min_length=args.min_length,
            single_file=args.single_file,
        )
    elif args.command == "resume-from-counts":
        jobs.resume_from_counts(
            spark, args.counts, args.output, truncate_names=args.truncate_names, single_file=args.single_file
        )
    elif args.command == "audit":
        from quotelens.sources.reports import check_output_path

        check_output_path(spark, args.output, [args.input])
        jobs.folder_audit(spark, args.input).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
