"""Tests for the command-line interface."""

from datetime import date

import pytest

from tests.support import assert_matches_sql
from tillwatch.cli import build_parser, main
from tillwatch.features.sql import ITEM_TOTALS, repeatable_sample_sql
from tillwatch.jobs import JOBS
from tillwatch.sources.store import VersionedTable


def test_every_job_has_help(capsys):
    parser = build_parser()
    for args in ([], *([name] for name in JOBS)):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
    assert "--run-date" in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    command = "shopper_snapshot_backfill --target t --run-date 2025-01-31 --rebuild 2024-01-01 2024-02-01"
    options = build_parser().parse_args(command.split())
    assert (options.run_date, options.rebuild) == (
        date(2025, 1, 31),
        [date(2024, 1, 1), date(2024, 2, 1)],
    )
    options = build_parser().parse_args(
        "training_table --target t --months 6 --table-name capped".split()
    )
    assert (options.months, options.table_name) == (6, "capped")
    assert (
        build_parser()
        .parse_args(["fraud_feature_importance", "--no-known-labels"])
        .known_labels
        is False
    )


@pytest.mark.parametrize(
    "command",
    ["item_totals", "training_table --source s", "item_totals --table nothing=x"],
)
def test_incomplete_commands_are_rejected(command):
    with pytest.raises(SystemExit, match="2"):
        main(command.split())


def test_missing_table_is_reported_in_one_line(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["item_totals", "--source", str(tmp_path)], spark)
    assert capsys.readouterr().err.startswith("tillwatch: table order_items is missing")


def test_output_is_readable_after_scratch_cleanup(spark, awkward, tmp_path):
    main(
        [
            "label_sample_repeatable",
            "--source",
            awkward,
            "--cap",
            "5",
            "--output",
            str(tmp_path),
        ],
        spark,
    )
    assert_matches_sql(
        VersionedTable(spark, tmp_path).read(), repeatable_sample_sql(5), awkward
    )


def test_table_paths_can_be_specified_individually(spark, awkward, tmp_path):
    main(
        [
            "item_totals",
            "--table",
            f"order_items={awkward}/order_items.parquet",
            "--output",
            str(tmp_path),
        ],
        spark,
    )
    assert_matches_sql(VersionedTable(spark, tmp_path).read(), ITEM_TOTALS, awkward)


def test_output_can_be_registered_in_catalog(spark, awkward):
    main(["item_totals", "--source", awkward, "--output-name", "totals"], spark)
    assert_matches_sql(spark.table("totals"), ITEM_TOTALS, awkward)
