"""Command-line interface for the corpus jobs: ``python -m tillwatch.llm JOB --source FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillwatch.llm import queries
from tillwatch.session import get_or_create_session
from tillwatch.sources.scratch import scratch_scope

JOBS = (
    queries.line_dedup,
    queries.personal_data,
    queries.fingerprints,
    queries.simhash_groups,
    queries.token_counts,
    queries.main_texts,
    queries.byte_pair_round_trip,
    queries.url_verdicts,
    queries.benchmark_overlap,
    queries.quality_scores,
    queries.conversation_trie,
    queries.bpe_round_trip,
    queries.hard_negatives,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tillwatch.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        summary = inspect.getdoc(job).replace("`", "")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=summary
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--source",
            required=True,
            help="folder that holds <name>.parquet for each table",
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result, as Parquet"
        )
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
            arg_type = str if parameter.default is None else type(parameter.default)
            subparser.add_argument(
                f"--{name.replace('_', '-')}", type=arg_type, default=parameter.default
            )
    options = vars(parser.parse_args(argv))
    job, source, output = (options.pop(name) for name in ("job", "source", "output"))
    spark = spark or get_or_create_session(f"tillwatch {job.__name__}")
    with scratch_scope(spark):
        job(spark, source, **options).write.parquet(output)


if __name__ == "__main__":
    main()
