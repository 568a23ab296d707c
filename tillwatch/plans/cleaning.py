"""Rebuild the training table from cleaned sources and diff it against the existing table before replacing it."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.audits.codes import find_code_repairs, with_repaired_codes
from tillwatch.audits.deliveries import broken_rules
from tillwatch.domain import DEFAULT_RUN_DATE, DELIVERY_ID, TRAINING_MONTHS
from tillwatch.operators.differences import diff_tables
from tillwatch.plans.training import (
    TRAINING_SOURCES,
    build_training_table,
    describe_full_table,
)
from tillwatch.session import run_concurrently
from tillwatch.sources.scratch import materialize_with_cleanup, scratch_scope
from tillwatch.sources.store import VersionedTable, write_table
from tillwatch.sources.tables import Source, read_tables

# Sources whose duplicate rows affect a sum. The others have a unique id or are deduplicated during the build.
_SUMMED_SOURCES = ("deliveries", "batches", "wages")


def clean_sources(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Deduplicate the summed sources, drop deliveries that fail validation and repair label codes."""
    labels = with_repaired_codes(
        tables["fraud_labels"], find_code_repairs(tables["fraud_labels"])
    )
    cleaned = {
        **tables,
        "fraud_labels": labels,
        "deliveries": tables["deliveries"].filter(F.size(broken_rules()) == 0),
    }
    return cleaned | {name: cleaned[name].distinct() for name in _SUMMED_SOURCES}


def compare_training_tables(
    spark: SparkSession, old_path: str, new_path: str, changes_target: str | None = None
) -> DataFrame:
    """Diff any two stored delivery tables, write their unmatched rows and return the affected deliveries."""

    def write_diff() -> DataFrame:
        diff = diff_tables(
            VersionedTable(spark, old_path).read(),
            VersionedTable(spark, new_path).read(),
            DELIVERY_ID,
        )
        write_table(
            diff.rows,
            changes_target,
            f"The rows to remove from {old_path}, and to add, to get {new_path}.",
        )
        return diff.keys.withColumn(
            "changed_columns", F.array_join("changed_columns", ",")
        )

    return materialize_with_cleanup(spark, write_diff)


def training_table_diff(
    spark: SparkSession,
    source: Source,
    old_target: str | None = None,
    new_target: str | None = None,
    changes_target: str | None = None,
    *,
    rebuild: bool = True,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = TRAINING_MONTHS,
) -> DataFrame:
    """Write the full training table from both raw and cleaned sources, and return the deliveries whose rows differ.

    Cleaning drops duplicate rows and the deliveries that ``delivery_validation`` quarantines, and applies the repairs
    from ``label_code_repairs``. If ``rebuild`` is false, the existing tables at the two targets are compared instead.

    Equal rows are matched one to one, with a tolerance of 1e-9 for doubles. Unmatched rows are written with all columns
    plus ``row_change``, so applying the removals and additions to the old table yields the new one. For a delivery
    present in both tables, the result lists the columns whose set of values changed.
    """
    old = VersionedTable.at(spark, old_target, "training")
    new = VersionedTable.at(spark, new_target, "cleaned-training")
    if rebuild:
        tables = read_tables(spark, source, *TRAINING_SOURCES)
        description = describe_full_table(run_date, months)

        def write_cleaned_table() -> None:
            cleaned_df = build_training_table(clean_sources(tables), run_date, months)
            new.replace(cleaned_df, f"{description} Built from cleaned sources.")

        with scratch_scope(spark):
            run_concurrently(
                spark,
                lambda: old.replace(
                    build_training_table(tables, run_date, months), description
                ),
                write_cleaned_table,
            )
    return compare_training_tables(spark, old.path, new.path, changes_target)
