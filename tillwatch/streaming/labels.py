"""Streaming join of deliveries with their late-arriving labels."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.domain import FRAUD_VECTOR, CREATED_AT, DELIVERY_ID, LABELLED_AT
from tillwatch.features.deliveries import is_main_storefront
from tillwatch.features.labels import filter_trusted_verdicts
from tillwatch.functions.times import pacific_to_utc
from tillwatch.operators.joins import lookup_join, semi_join, anti_join
from tillwatch.sources.partitions import partition_by_id_range
from tillwatch.sources.scratch import materialize, scratch_scope
from tillwatch.sources.store import REMOVED, VersionedTable
from tillwatch.sources.tables import Source
from tillwatch.streaming.runner import process_micro_batches, read_stream

# Labels created more than this long after their delivery was created are not joined.
MAX_LABEL_DELAY = timedelta(days=84)

_DEDUP_KEY = (DELIVERY_ID, LABELLED_AT, "is_fraud", FRAUD_VECTOR)


def stream_label_join(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    table_name: str | None = None,
) -> DataFrame:
    """Maintain a table of main-storefront deliveries joined with their labels, regardless of arrival order.

    A stream-stream outer join would delay an unlabelled delivery until the watermark passes, and drop later labels.
    Instead, each delivery is written immediately as a placeholder row with null labels, which its first match deletes.

    Deduplicated deliveries and labels are stored in ``<target>/seen``, partitioned by ID range. Each micro-batch is
    joined with the partitions it touches, which lets Spark split a skewed delivery ID; streaming state would not.
    """
    table = VersionedTable.at(spark, target, "delivery-labels", table_name)
    seen_table = VersionedTable(
        spark, f"{table.path}/seen", partitioning=partition_by_id_range(DELIVERY_ID)
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(spark):
            batch_df = materialize(batch_df.distinct())
            existing_df = batch_df.limit(0)
            if seen_table.version():
                existing_df = materialize(
                    semi_join(
                        seen_table.read_parts_of(batch_df), batch_df, [DELIVERY_ID]
                    )
                )
            seen_table.append(
                anti_join(batch_df, existing_df, batch_df.columns),
                "Every delivery and label that has arrived.",
            )
            changes_df = _compute_label_changes(batch_df, existing_df)
            table.upsert(
                changes_df,
                _DEDUP_KEY,
                "Deliveries with their labels, or with nulls while they have none.",
            )

    deliveries_df = (
        read_stream(spark, source, "deliveries")
        .filter(is_main_storefront())
        .select(DELIVERY_ID, CREATED_AT)
        .dropna()
    )
    labels_df = filter_trusted_verdicts(
        read_stream(spark, source, "fraud_labels")
    ).dropna(subset=[DELIVERY_ID, LABELLED_AT])
    return process_micro_batches(
        deliveries_df.unionByName(
            labels_df.select(*_DEDUP_KEY), allowMissingColumns=True
        ),
        table,
        write_batch,
    )


def _compute_label_changes(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the matches involving a micro-batch, plus a placeholder row or its tombstone for each affected delivery."""
    combined_df = batch_df.withColumn("is_new", F.lit(True)).union(
        existing_df.withColumn("is_new", F.lit(False))
    )
    deliveries_df = (
        combined_df.dropna(subset=CREATED_AT)
        .groupBy(DELIVERY_ID, CREATED_AT)
        .agg(F.max("is_new").alias("is_new_delivery"))
    )
    matches_df = (
        lookup_join(
            combined_df.filter(F.isnull(CREATED_AT)).drop(CREATED_AT),
            deliveries_df,
            DELIVERY_ID,
            "inner",
        )
        .filter("is_new OR is_new_delivery")
        .filter(
            pacific_to_utc(LABELLED_AT).between(
                F.col(CREATED_AT), F.col(CREATED_AT) + MAX_LABEL_DELAY
            )
        )
        .select(*batch_df.columns)
        .distinct()
    )
    affected_df = matches_df.unionByName(
        batch_df.select(DELIVERY_ID, CREATED_AT).dropna(), allowMissingColumns=True
    )
    placeholders_df = affected_df.groupBy(DELIVERY_ID, CREATED_AT).agg(
        (F.count(LABELLED_AT) > 0).alias(REMOVED)
    )
    return matches_df.unionByName(placeholders_df, allowMissingColumns=True)
