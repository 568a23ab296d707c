"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tillwatch import __doc__ as summary
from tillwatch.jobs import JOBS
from tillwatch.session import get_or_create_session
from tillwatch.sources.schemas import SCHEMAS
from tillwatch.sources.scratch import scratch_scope
from tillwatch.sources.store import write_table
from tillwatch.sources.tables import SourceError, resolve_table


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job_name, source_dir, table_overrides, output = (
        options.pop(option) for option in ("job", "source", "table", "output")
    )
    output_name = options.pop("output_name")
    if not source_dir and not table_overrides:
        parser.error("give --source, or --table for each table that the job reads")
    source = {
        table: resolve_table(source_dir, table) for table in SCHEMAS if source_dir
    } | dict(table_overrides)
    spark = spark or get_or_create_session(f"tillwatch {job_name}")
    with scratch_scope(spark):
        try:
            result = JOBS[job_name](spark, source, **options)
        except SourceError as error:
            parser.exit(1, f"{parser.prog}: {error}\n")
        if output or output_name:
            result = write_table(
                result, output, _get_job_summary(JOBS[job_name]), output_name
            )
        is_wide = len(result.columns) > 10
        result.show(1 if is_wide else 20, truncate=False, vertical=is_wide)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwatch", description=summary)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for job_name, job in JOBS.items():
        subparser = subparsers.add_parser(
            job_name,
            help=_get_job_summary(job),
            description=_get_job_description(job),
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.add_argument(
            "--source", help="folder that holds <name>.parquet for each table"
        )
        subparser.add_argument(
            "--table",
            action="append",
            default=[],
            type=_table,
            metavar="NAME=PATH",
            help="a table kept elsewhere",
        )
        subparser.add_argument(
            "--output", help="also store the returned rows as a table here"
        )
        subparser.add_argument(
            "--output-name",
            help="also publish the returned rows under this catalog name",
        )
        type_hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_option_kwargs(parameter, type_hints[parameter.name]),
            )
    return parser


def _build_option_kwargs(parameter: inspect.Parameter, type_hint: type) -> dict:
    if parameter.name.endswith("target"):
        return {"required": True, "help": "where the job stores this result"}
    if parameter.name.endswith("_name") and parameter.default is None:
        return {"help": "a catalog name under which SQL users read the stored table"}
    if type_hint is bool:
        return {
            "action": argparse.BooleanOptionalAction,
            "default": parameter.default,
            "help": "default: %(default)s",
        }
    if parameter.name == "run_date":
        return {
            "type": _parse_date,
            "default": datetime.now(UTC).date(),
            "help": "default: today in UTC",
        }
    value_type, *_ = get_args(type_hint) or (type_hint,)
    kwargs = {"type": _parse_date if value_type is date else value_type}
    if parameter.default is inspect.Parameter.empty:
        return kwargs | {"required": True}
    if get_origin(type_hint) is Sequence:
        default_text = " ".join(map(str, parameter.default)) or "none"
        return kwargs | {
            "nargs": "*",
            "default": parameter.default,
            "help": f"default: {default_text}",
        }
    return kwargs | {"default": parameter.default, "help": "default: %(default)s"}


def _parse_date(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"expected a date such as 2025-08-31, not {text!r}"
        ) from None


def _table(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH, with NAME one of {', '.join(SCHEMAS)}"
        )
    return name, path


def _get_job_description(job: Callable[..., DataFrame]) -> str:
    return inspect.getdoc(job).replace(":func:", "").replace("`", "")


def _get_job_summary(job: Callable[..., DataFrame]) -> str:
    return _get_job_description(job).splitlines()[0]
