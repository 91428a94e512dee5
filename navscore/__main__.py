"""Command-line entry point for the batch jobs."""

from __future__ import annotations

import argparse
from dataclasses import replace

from pyspark.sql import SparkSession

from navscore.operators import scoring
from navscore.plans import jobs
from navscore.sources.params import parse_as_of


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="navscore")
    sub = parser.add_subparsers(dest="job", required=True)
    count = sub.add_parser("count-scores", help="score every stored client, save score lines, print the count")
    count.add_argument("--cells", required=True)
    source = count.add_mutually_exclusive_group(required=True)
    source.add_argument("--map-lines", help="Parquet table of numbered map lines")
    source.add_argument("--map-text", help="folder of text lines, as build-category-map saves it")
    count.add_argument("--out", required=True)
    standard = scoring.DEFAULT_PARAMS
    count.add_argument("--as-of", type=parse_as_of, default=standard.as_of, help="dd/MM/yyyy")
    for name in ("days", "weeks", "months"):
        count.add_argument(f"--{name}", type=int, default=getattr(standard, name))
    build = sub.add_parser("build-category-map", help="derive map lines from stored views")
    build.add_argument("--cells", required=True)
    build.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"navscore-{args.job}").getOrCreate()
    if args.job == "count-scores":
        cmap = jobs.map_of_text(spark, args.map_text) if args.map_text else jobs.map_of_table(spark, args.map_lines)
        params = replace(standard, as_of=args.as_of, days=args.days, weeks=args.weeks, months=args.months)
        row = jobs.count_scores(spark, args.cells, cmap, args.out, params).first()
        print(f"{row['n_scores']} scores, {row['n_chars']} characters")
    else:
        n = jobs.build_category_map(spark, args.cells, args.out).count()
        print(f"{n} map lines")


if __name__ == "__main__":
    main()
