"""Run a built-in report: `python -m thermofleet.llm REPORT --data DIR`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from thermofleet.llm import queries

REPORTS = (
    queries.toxicity_scores,
    queries.languages,
    queries.quality_scores,
    queries.repeated_byte_removal,
    queries.benchmark_contamination,
    queries.near_duplicate_groups,
    queries.source_mix,
    queries.language_model_scores,
    queries.nearest_embeddings,
    queries.copied_word_removal,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report, and show its result or write it to `--output`."""
    parser = argparse.ArgumentParser(prog="python -m thermofleet.llm")
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument("--output", help="new folder for the result as Parquet")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.config("spark.ui.enabled", "false")
    result = args.report(
        SparkSession.getActiveSession() or builder.getOrCreate(), args.data
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
