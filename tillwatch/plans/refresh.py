"""Incrementally refresh stored tables as labels arrive, writing only the changes.

Each table has a function that applies one increment, and a job that bootstraps the table as of an earlier
date and then brings it up to date.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.domain import (
    FRAUD_VECTOR,
    CREATED_AT,
    DEFAULT_RUN_DATE,
    DELIVERY_ID,
    LABELLED_AT,
    SHOPPER_ID,
    TRAINING_MONTHS,
)
from tillwatch.features.deliveries import filter_model_population
from tillwatch.features.labels import LABEL_COLUMNS, has_verdict, join_labels
from tillwatch.functions.columns import multiset_hash, named, quoted
from tillwatch.functions.times import descending_time_key, start_of_day
from tillwatch.history.shopper import (
    EIGHTEEN_MONTHS,
    HISTORY_KEY,
    build_history_features,
    unpivot_by_lookback,
    read_history_base,
)
from tillwatch.operators.aggregates import Count
from tillwatch.operators.joins import semi_join
from tillwatch.operators.lookback import lookback_features
from tillwatch.operators.tally import count_rows_by_key
from tillwatch.plans.history_table import HISTORY_TABLE_DESCRIPTION
from tillwatch.plans.training import (
    TRAINING_SOURCES,
    build_feature_rows,
    build_training_table,
    describe_full_table,
)
from tillwatch.session import run_concurrently
from tillwatch.sources.partitions import (
    partition_by_id_range,
    partition_by_month,
    month_sql,
    expand_months,
)
from tillwatch.sources.scratch import materialize, scratch_scope
from tillwatch.sources.store import REMOVED, VersionedTable
from tillwatch.sources.tables import Source, read_table, read_tables

VERDICT_KEY = (DELIVERY_ID, "data_source")

_CREATED_MONTH = f"{month_sql(CREATED_AT)} AS month"


def labelled_before(day: date) -> Column:
    """Return a predicate for rows labelled before the start of ``day``. Rows with a null label time always match."""
    return F.isnull(LABELLED_AT) | (F.col(LABELLED_AT) < start_of_day(day))


def split_loads_by_label_time(
    df: DataFrame, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Split rows into loads by label time: before the first cutoff, between consecutive cutoffs, and after the last."""
    cutoff_filters = [F.lit(False), *map(labelled_before, sorted(cutoffs)), F.lit(True)]
    return [
        df.filter(before_end & ~before_start)
        for before_start, before_end in pairwise(cutoff_filters)
    ]


def merge_training_table(
    table: VersionedTable,
    tables: Mapping[str, DataFrame],
    run_date: date,
    months: int = TRAINING_MONTHS,
) -> DataFrame:
    """Update a stored full training table to ``run_date`` and the current labels; return each delivery's merge action.

    The table's metadata holds a digest of each creation month's labels. Only months whose digest changed are read, and
    rows are rebuilt only for deliveries whose labels differ. A table without digests is compared in full, once.
    If a delivery's labels are unchanged, corrections in its other sources are not picked up until the next full build.
    """
    target_labels = _select_target_labels(tables, run_date, months)
    old_digests = table.mark()
    new_digests = _digest_by_month(target_labels)
    if isinstance(old_digests, dict):
        changed_months = [
            int(month)
            for month in old_digests | new_digests
            if old_digests.get(month) != new_digests.get(month)
        ]
        in_changed_month = F.expr(month_sql(CREATED_AT)).isin(*changed_months)
        stored_df = table.read(changed_months).filter(in_changed_month)
        target_labels = target_labels.filter(in_changed_month)
    else:
        stored_df = table.read()
    delivery_aggs = named(
        rows_before=F.sum("stored"), differs=F.expr("bool_or(stored = 0 OR wanted = 0)")
    )
    changed_keys = materialize(
        count_rows_by_key(
            [*LABEL_COLUMNS, CREATED_AT], stored=stored_df, wanted=target_labels
        )
        .groupBy(DELIVERY_ID)
        .agg(*delivery_aggs, F.max_by(CREATED_AT, "stored").alias(CREATED_AT))
        .filter("differs")
    )
    with scratch_scope(table.spark):
        deliveries = semi_join(
            filter_model_population(tables["deliveries"], run_date, months),
            changed_keys,
            [DELIVERY_ID],
        )
        tombstones = changed_keys.select(
            DELIVERY_ID, CREATED_AT, F.lit(True).alias(REMOVED)
        )
        changes = build_feature_rows(tables, deliveries, labelled=True).unionByName(
            tombstones, allowMissingColumns=True
        )
        upserted_df = table.upsert(
            changes,
            [DELIVERY_ID],
            describe_full_table(run_date, months),
            mark=new_digests,
        )
    action = F.expr(
        "CASE WHEN rows_before = 0 THEN 'insert' WHEN rows_after = 0 THEN 'delete' ELSE 'update' END"
    )
    counts = changed_keys.join(
        count_rows_by_key([DELIVERY_ID], rows_after=upserted_df), DELIVERY_ID, "left"
    ).fillna(0)
    return counts.select(
        DELIVERY_ID, action.alias("merge_action"), "rows_before", "rows_after"
    )


def training_table_merge(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table_name: str | None = None,
    earlier_run_date: date = date(2025, 7, 31),
    run_date: date = DEFAULT_RUN_DATE,
    months: int = TRAINING_MONTHS,
) -> DataFrame:
    """Merge new, relabelled and expired deliveries into the stored full training table, and return them.

    If no table exists at ``target`` yet, it is first bootstrapped as of ``earlier_run_date``, partitioned by
    creation month.
    """
    tables = read_tables(spark, source, *TRAINING_SOURCES)
    table = VersionedTable.at(
        spark, target, "training", table_name, partition_by_month(CREATED_AT)
    )
    if table.version() is None:
        initial_tables = tables | {
            "fraud_labels": tables["fraud_labels"].filter(
                labelled_before(earlier_run_date)
            )
        }
        initial_df, digests = run_concurrently(
            spark,
            lambda: build_training_table(initial_tables, earlier_run_date, months),
            lambda: _digest_by_month(
                _select_target_labels(initial_tables, earlier_run_date, months)
            ),
        )
        table.replace(
            initial_df, describe_full_table(earlier_run_date, months), digests
        )
    return merge_training_table(table, tables, run_date, months)


def merge_history_load(
    table: VersionedTable, load_df: DataFrame, number: int
) -> DataFrame:
    """Merge a numbered load of base rows into a stored history table, and recompute the later deliveries it affects.

    Loads are idempotent and may arrive in any order. Reusing a load number with different rows raises an error.
    ``last_load`` records the load that last wrote each row. Returns the rows written by this load.

    Base rows are also stored in ``<table>/base``, partitioned by creation month, because history features count
    duplicates that the table itself drops. ``<table>/months`` indexes each delivery's months. Together they let a
    load read only the months within its lookback windows.
    """
    base_table = VersionedTable(
        table.spark, f"{table.path}/base", partitioning=partition_by_month(CREATED_AT)
    )
    month_index = VersionedTable(
        table.spark,
        f"{table.path}/months",
        partitioning=partition_by_id_range(DELIVERY_ID),
    )
    if table.version() is not None and month_index.version() is None:
        raise ValueError(
            f"the table at {table.path} was not built from loads, so its base rows are unknown"
        )
    load_df = load_df.filter(F.isnotnull(DELIVERY_ID))
    merged_digests = table.mark() or {}
    load_digests = merged_digests | {
        str(number): load_df.agg(multiset_hash(*map(quoted, load_df.columns))).first()[
            0
        ]
    }
    if load_digests == merged_digests:
        return table.read().filter(F.col("last_load") == number)
    for received_number, digest in (base_table.mark() or {}).items():
        if received_number not in load_digests:
            raise ValueError(
                f"load {received_number} was interrupted and must be merged before load {number}"
            )
        if digest != load_digests[received_number]:
            raise ValueError(f"load {number} has already arrived with other rows")
    if base_table.mark() != load_digests:
        base_table.append(
            load_df,
            "Every base row merged into the history table, repeats included.",
            load_digests,
        )
    if month_index.mark() != load_digests:
        month_index.append(
            load_df.selectExpr(DELIVERY_ID, _CREATED_MONTH),
            "The creation months of each delivery.",
            load_digests,
        )
    with scratch_scope(table.spark):
        base_df, affected_df = (
            _find_rows_to_rebuild(base_table, month_index, load_df)
            if merged_digests
            else (load_df, None)
        )
        rebuilt_df = build_history_features(base_df, affected_df).withColumn(
            "last_load", F.lit(number)
        )
        return table.upsert(
            rebuilt_df, [DELIVERY_ID], HISTORY_TABLE_DESCRIPTION, load_digests
        )


def history_incremental_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table_name: str | None = None,
    cutoff: date = date(2025, 8, 1),
) -> DataFrame:
    """Write the history table for rows labelled before ``cutoff``, then merge the remaining rows as load 2.

    Loads that are already merged are skipped. Returns the stored rows, unpivoted to one row per lookback.
    """
    table = VersionedTable.at(spark, target, "history", table_name)
    for number, load_df in enumerate(
        split_loads_by_label_time(
            read_history_base(spark, source, LABELLED_AT), [cutoff]
        ),
        start=1,
    ):
        merge_history_load(table, load_df, number)
    unpivoted_df = unpivot_by_lookback(table.read())
    return unpivoted_df.select(*unpivoted_df.drop("last_load").columns, "last_load")


def history_next_load(
    spark: SparkSession,
    source: Source,
    target: str,
    *,
    number: int,
    table_name: str | None = None,
) -> DataFrame:
    """Merge all the source's base rows into the stored history table as load ``number``; return the written rows."""
    return merge_history_load(
        VersionedTable.at(spark, target, "history", table_name),
        read_history_base(spark, source),
        number,
    )


def upsert_verdicts(table: VersionedTable, labels: DataFrame) -> None:
    """Upsert a load of labels, keeping the latest verdict per delivery and label source.

    Ties on label time prefer fraud over non-fraud, then the alphabetically first code. Stored rows are ranked
    together with incoming labels, so loads are idempotent and may arrive in any order.
    """
    verdict_cols = ("is_fraud", FRAUD_VECTOR, LABELLED_AT)
    first_label_col = "first_label_at_pt"
    is_valid = F.isnotnull(DELIVERY_ID) & F.isnotnull("data_source") & has_verdict()
    candidates = labels.filter(is_valid).select(
        *VERDICT_KEY, *verdict_cols, F.col(LABELLED_AT).alias(first_label_col)
    )
    if table.version() is not None:
        candidates = candidates.unionByName(
            semi_join(table.read_parts_of(candidates), candidates, VERDICT_KEY)
        )
    sort_key = F.struct(
        F.isnull(LABELLED_AT),
        descending_time_key(LABELLED_AT),
        F.negative("is_fraud"),
        F.isnull(FRAUD_VECTOR),
        FRAUD_VECTOR,
    )
    latest_verdicts = (
        candidates.groupBy(*VERDICT_KEY)
        .agg(
            F.min_by(F.struct(*verdict_cols), sort_key).alias("winner"),
            F.min(first_label_col).alias(first_label_col),
        )
        .select(*VERDICT_KEY, "winner.*", first_label_col)
    )
    table.upsert(
        latest_verdicts,
        VERDICT_KEY,
        "The latest verdict on each delivery from each label source.",
    )


def current_label_upsert(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table_name: str | None = None,
    cutoffs: Sequence[date] = (date(2024, 1, 1), date(2025, 1, 1)),
) -> DataFrame:
    """Maintain a table of the latest verdict per delivery and label source by upserting labels in loads.

    The source may contain all labels or only new ones. If ``cutoffs`` is empty, they are applied as a single load.
    The table is range-partitioned by delivery id, and each load reads only the partitions it affects.
    """
    table = VersionedTable.at(
        spark, target, "verdicts", table_name, partition_by_id_range(DELIVERY_ID)
    )
    for load_df in split_loads_by_label_time(
        read_table(spark, source, "fraud_labels"), cutoffs
    ):
        upsert_verdicts(table, load_df)
    return table.read()


def _select_target_labels(
    tables: Mapping[str, DataFrame], run_date: date, months: int
) -> DataFrame:
    deliveries = filter_model_population(tables["deliveries"], run_date, months)
    return join_labels(
        deliveries.select(DELIVERY_ID, CREATED_AT), tables["fraud_labels"]
    )


def _digest_by_month(labels: DataFrame) -> dict[str, str]:
    digests = labels.groupBy(F.expr(_CREATED_MONTH)).agg(multiset_hash(*labels.columns))
    return {str(month): digest for month, digest in digests.collect()}


def _find_rows_to_rebuild(
    base_table: VersionedTable, month_index: VersionedTable, load_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the history needed to recompute the deliveries affected by a load, and all their base rows.

    A delivery is affected if it is in the load or if its longest lookback window contains a row from the load.
    """

    def collect_months(df: DataFrame, month_expr: str = _CREATED_MONTH) -> list[int]:
        return [month for (month,) in df.selectExpr(month_expr).distinct().collect()]

    later_df = base_table.read(
        expand_months(collect_months(load_df), after=EIGHTEEN_MONTHS.months)
    )
    candidates = materialize(
        semi_join(later_df.select(*HISTORY_KEY), load_df, [SHOPPER_ID])
    )
    counts = lookback_features(
        load_df,
        candidates,
        key=SHOPPER_ID,
        time=CREATED_AT,
        lookbacks=[EIGHTEEN_MONTHS],
        features=[Count("new")],
    )
    affected_ids = materialize(
        counts.filter(f"new_{EIGHTEEN_MONTHS.name} > 0")
        .select(DELIVERY_ID)
        .union(load_df.select(DELIVERY_ID))
    )
    months = collect_months(
        semi_join(month_index.read_parts_of(affected_ids), affected_ids, [DELIVERY_ID]),
        "month",
    )
    affected_df = materialize(
        semi_join(base_table.read(months), affected_ids, [DELIVERY_ID])
    )
    earlier_df = base_table.read(expand_months(months, before=EIGHTEEN_MONTHS.months))
    return materialize(semi_join(earlier_df, affected_df, [SHOPPER_ID])), affected_df
