"""Snapshots of shopper history features as of fixed dates.

All shoppers in a snapshot share the same window boundaries, so no sort is needed. These are plain aggregations,
which Spark partially aggregates before the shuffle regardless of how many rows a shopper has.
"""

import uuid
from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.domain import CREATED_AT, DEFAULT_RUN_DATE, SHOPPER_ID
from tillwatch.functions.times import start_of_day, month_start
from tillwatch.history.shopper import (
    FEATURES,
    FEATURE_COLUMNS,
    LOOKBACKS,
    TWELVE_WEEKS,
    unpivot_by_lookback,
    read_history_base,
    drop_null_keys,
)
from tillwatch.operators.aggregates import Count
from tillwatch.operators.lookback import Lookback, get_feature_names, features_as_of
from tillwatch.sources.files import SharedPath
from tillwatch.sources.scratch import new_checkpoint_path
from tillwatch.sources.store import write_table
from tillwatch.sources.tables import Source, read_table

SNAPSHOT_DATE = "snapshot_date"
_SUCCESS_MARKER = "_SUCCESS"


def shopper_feature_snapshot(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table_name: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write every known shopper's 115 history features as of the run date, for scoring their next delivery.

    Returns the written rows, unpivoted to one row per lookback.
    """
    base_df = drop_null_keys(read_history_base(spark, source)).withColumn(
        SNAPSHOT_DATE, F.lit(run_date)
    )
    features = _compute_snapshots(base_df, LOOKBACKS)
    shoppers = (
        read_table(spark, source, "actors")
        .select(F.col("id").alias(SHOPPER_ID))
        .distinct()
    )
    count_columns = get_feature_names(
        LOOKBACKS, [feature for feature in FEATURES if isinstance(feature, Count)]
    )
    snapshot = (
        shoppers.join(features, SHOPPER_ID, "left")
        .select(SHOPPER_ID, *FEATURE_COLUMNS)
        .fillna(0, count_columns)
    )
    return unpivot_by_lookback(
        write_table(
            snapshot,
            target,
            f"Every shopper's history features as of {run_date}.",
            table_name,
        )
    )


def shopper_snapshot_backfill(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    rebuild: Sequence[date] = (),
    dates_per_pass: int = 36,
) -> DataFrame:
    """Backfill shoppers' 84-day features as of the first of each month, partitioned by ``snapshot_date``.

    Completed partitions are skipped unless listed in ``rebuild``, so an interrupted backfill resumes and a monthly run
    adds one partition. Each pass scans the base table once for up to ``dates_per_pass`` dates, and an interruption
    loses at most the current pass.
    """
    root = SharedPath(spark, target or new_checkpoint_path(spark, "snapshots"))
    dated_df = _explode_snapshot_dates(
        drop_null_keys(read_history_base(spark, source))
    ).filter(F.col(SNAPSHOT_DATE) <= run_date)
    # Safe to collect: there is at most one row per calendar month.
    dates = sorted(
        row[0] for row in dated_df.select(SNAPSHOT_DATE).distinct().collect()
    )
    pending_dates = sorted(
        {
            *rebuild,
            *(
                day
                for day in dates
                if not (root / f"{_folder(day)}/{_SUCCESS_MARKER}").exists()
            ),
        }
    )
    for date_batch in batched(pending_dates, dates_per_pass):
        _write_date_partitions(dated_df, date_batch, root)
    snapshots = _compute_snapshots(dated_df, [TWELVE_WEEKS])
    if not root.exists():
        return snapshots
    stored_df = spark.read.schema(snapshots.schema).parquet(str(root))
    return stored_df.select(*snapshots.columns).filter(F.col(SNAPSHOT_DATE) <= run_date)


def _compute_snapshots(df: DataFrame, lookbacks: Sequence[Lookback]) -> DataFrame:
    return features_as_of(
        df,
        key=SHOPPER_ID,
        time=CREATED_AT,
        as_of=SNAPSHOT_DATE,
        lookbacks=lookbacks,
        features=FEATURES,
    )


def _explode_snapshot_dates(base_df: DataFrame) -> DataFrame:
    """Explode each row into one row per month start whose 84-day lookback window could contain it."""
    max_months_ahead = TWELVE_WEEKS.days // 28
    month_starts = [
        F.add_months(month_start(CREATED_AT), offset + 1)
        for offset in range(max_months_ahead)
    ]
    return base_df.withColumn(SNAPSHOT_DATE, F.explode(F.array(*month_starts)))


def _folder(day: date) -> str:
    return f"{SNAPSHOT_DATE}={day}"


def _write_date_partitions(
    dated_df: DataFrame, dates: Sequence[date], root: SharedPath
) -> None:
    """Write the partitions to a staging directory, then move each into place. Old ones are kept in ``_replaced``."""
    # The time filter is pushed down to the scan, so a pass over a few dates skips the files of other months.
    in_range = F.col(CREATED_AT).between(
        start_of_day(min(dates)) - F.expr(TWELVE_WEEKS.interval),
        start_of_day(max(dates)),
    )
    snapshots = _compute_snapshots(
        dated_df.filter(in_range & F.col(SNAPSHOT_DATE).isin(*dates)), [TWELVE_WEEKS]
    )
    backup_dir = root / f"_replaced/{uuid.uuid4().hex}"
    with root.temporary_folder("_staging") as staging_dir:
        snapshots.hint("rebalance", SNAPSHOT_DATE).write.partitionBy(
            SNAPSHOT_DATE
        ).parquet(f"{staging_dir}/rows")
        for partition in map(_folder, dates):
            staged_path, final_path = (
                staging_dir / f"rows/{partition}",
                root / partition,
            )
            if final_path.exists():
                final_path.rename(backup_dir / partition)
            if staged_path.exists():
                staged_path.rename(final_path)
            (final_path / _SUCCESS_MARKER).create_text("")
