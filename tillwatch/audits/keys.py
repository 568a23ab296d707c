"""Audits of the source tables' join keys.

The audits union and aggregate the keys instead of joining, so hot keys are partially aggregated before any shuffle.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.domain import BATCH_ID, CREATED_AT, DELIVERY_ID, SHOPPER_ID
from tillwatch.features.deliveries import is_main_storefront
from tillwatch.features.labels import filter_trusted_verdicts
from tillwatch.functions.columns import named
from tillwatch.functions.times import month_start
from tillwatch.operators.hot_joins import HotKeys
from tillwatch.operators.joins import lookup_join, semi_join
from tillwatch.operators.tally import compute_summary_rows, count_rows_by_key
from tillwatch.plans.training import TRAINING_SOURCES
from tillwatch.sources.tables import Source, read_tables

# Tables where duplicate keys cause join fan-out or inflate counts, mapped to their key column.
AUDITED_KEYS = {
    "fraud_labels": DELIVERY_ID,
    "deliveries": DELIVERY_ID,
    "batches": BATCH_ID,
    "anomaly_features": DELIVERY_ID,
    "payments": DELIVERY_ID,
    "wages": DELIVERY_ID,
    "actors": "id",
    "history_base": DELIVERY_ID,
}

# Maps each child (table, column) to the parent (table, column) it references.
FOREIGN_KEYS = {
    ("fraud_labels", DELIVERY_ID): ("deliveries", DELIVERY_ID),
    ("order_items", DELIVERY_ID): ("deliveries", DELIVERY_ID),
    ("anomaly_features", DELIVERY_ID): ("deliveries", DELIVERY_ID),
    ("payments", DELIVERY_ID): ("deliveries", DELIVERY_ID),
    ("wages", DELIVERY_ID): ("deliveries", DELIVERY_ID),
    ("deliveries", BATCH_ID): ("batches", BATCH_ID),
    ("picking_sets", "id"): ("batches", BATCH_ID),
    ("batches", BATCH_ID): ("picking_sets", "id"),
    ("payments", SHOPPER_ID): ("actors", "id"),
}


def source_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null keys, duplicate rows and keys with conflicting rows for each table in ``AUDITED_KEYS``."""
    tables = read_tables(spark, source, *AUDITED_KEYS)
    row_count_dfs = (
        df.groupBy(*df.columns)
        .count()
        .select(*named(table_name=F.lit(name), key=AUDITED_KEYS[name], copies="count"))
        for name, df in tables.items()
    )
    # Add a zero-count placeholder row per table so that empty tables report zeros.
    placeholder_df = spark.range(1).select(
        F.explode(F.lit(list(tables))), F.lit(None), F.lit(0)
    )
    key_counts_df = (
        reduce(DataFrame.union, [*row_count_dfs, placeholder_df])
        .groupBy("table_name", "key")
        .agg(*named(copies=F.sum("copies"), variants=F.count_if(F.col("copies") > 0)))
    )
    has_key = F.isnotnull("key")
    aggregates = named(
        num_rows=F.sum("copies"),
        null_key_rows=F.sum(F.when(has_key, 0).otherwise(F.col("copies"))),
        repeated_rows=F.sum(F.col("copies") - F.col("variants")),
        distinct_keys=F.count("key"),
        conflicting_keys=F.count_if(has_key & (F.col("variants") > 1)),
        max_rows_per_key=F.max(F.when(has_key, F.col("copies")).otherwise(0)),
    )
    return key_counts_df.groupBy("table_name").agg(*aggregates)


def orphan_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """For each foreign key, count the rows a build would drop or leave unenriched because the parent row is missing."""
    tables = read_tables(spark, source, *TRAINING_SOURCES)
    count_aliases = {
        column: "_".join(column) for column in (*FOREIGN_KEYS, *FOREIGN_KEYS.values())
    }
    key_dfs = {
        alias: tables[table].select(column).toDF("key")
        for (table, column), alias in count_aliases.items()
    }
    aggregates = {}
    for child, parent in FOREIGN_KEYS.items():
        child_count = F.col(count_aliases[child])
        is_orphan = (
            F.isnotnull("key") & (child_count > 0) & (F.col(count_aliases[parent]) == 0)
        )
        aggregates[child] = named(
            child_table=F.lit(child[0]),
            child_column=F.lit(child[1]),
            num_rows=F.sum(child_count),
            null_rows=F.sum(F.when(F.isnull("key"), child_count)),
            orphan_rows=F.sum(F.when(is_orphan, child_count)),
            orphan_keys=F.count_if(is_orphan),
        )
    return compute_summary_rows(
        count_rows_by_key(["key"], **key_dfs), aggregates.values()
    )


def join_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deliveries that can fan out to multiple training rows, with their distinct row count per source."""
    tables = read_tables(
        spark,
        source,
        "deliveries",
        "fraud_labels",
        "batches",
        "anomaly_features",
        "payments",
    )
    delivery_counts_df = count_rows_by_key(
        [DELIVERY_ID],
        label_rows=filter_trusted_verdicts(tables["fraud_labels"]).distinct(),
        anomaly_rows=tables["anomaly_features"].distinct(),
        payment_rows=tables["payments"].distinct(),
    )
    batch_counts_df = count_rows_by_key(
        [BATCH_ID], batch_rows=tables["batches"].distinct()
    )
    count_columns = ("label_rows", "batch_rows", "anomaly_rows", "payment_rows")
    return (
        lookup_join(
            tables["deliveries"].select(DELIVERY_ID, BATCH_ID).distinct(),
            batch_counts_df,
            BATCH_ID,
        )
        .join(delivery_counts_df, DELIVERY_ID, "left")
        .select(DELIVERY_ID, *count_columns)
        .fillna(0)
        .withColumn(
            "max_rows",
            F.expr(" * ".join(f"greatest({column}, 1)" for column in count_columns)),
        )
        .filter("max_rows > 1")
    )


def enrichment_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the main-storefront deliveries each source covers, by month. Missing coverage results in null features."""
    tables = read_tables(spark, source, *TRAINING_SOURCES)
    delivery_counts_df = count_rows_by_key(
        [DELIVERY_ID],
        label=filter_trusted_verdicts(tables["fraud_labels"]),
        items=tables["order_items"],
        anomaly=tables["anomaly_features"],
        payment=tables["payments"],
        wages=tables["wages"],
        actor=semi_join(
            tables["payments"],
            tables["actors"].withColumnRenamed("id", SHOPPER_ID),
            [SHOPPER_ID],
        ),
    )
    # Picking sets join to deliveries through batches, so they only count when the batch row exists.
    picking_sets_df = tables["picking_sets"].withColumnRenamed("id", BATCH_ID)
    batch_counts_df = count_rows_by_key(
        [BATCH_ID], batch=tables["batches"], picking_set=picking_sets_df
    ).filter("batch > 0")
    deliveries_df = (
        tables["deliveries"]
        .filter(is_main_storefront())
        .withColumn("created_month", month_start(CREATED_AT))
    )
    count_columns = (
        "label",
        "items",
        "anomaly",
        "payment",
        "wages",
        "batch",
        "picking_set",
        "actor",
    )
    coverage_counts = {
        f"with_{column}": F.count_if(F.col(column) > 0) for column in count_columns
    }
    return (
        lookup_join(
            deliveries_df.select(DELIVERY_ID, BATCH_ID, "created_month").distinct(),
            batch_counts_df,
            BATCH_ID,
        )
        .join(delivery_counts_df, DELIVERY_ID, "left")
        .groupBy("created_month")
        .agg(*named(num_deliveries=F.count("*"), **coverage_counts))
    )


def shopper_mismatch_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find where joining on delivery ID alone attributes one shopper's tracking metrics to a different, paying shopper.

    These are the same pairs that the training table join would produce, so the output grows with the number of mismatches.
    """
    tables = read_tables(spark, source, "payments", "anomaly_features")
    paid_df, tracked_df = (
        df.select(DELIVERY_ID, SHOPPER_ID).dropna() for df in tables.values()
    )
    hot_keys = HotKeys.among(DELIVERY_ID, paid=paid_df, tracked=tracked_df)
    shopper_counts_df = count_rows_by_key(
        [DELIVERY_ID, SHOPPER_ID], paid=paid_df, tracked=tracked_df
    )
    payer_columns = named(
        paying_shopper_id=SHOPPER_ID, payer_is_tracked=F.col("tracked") > 0
    )
    join_inputs = {
        "paid": shopper_counts_df.filter("paid > 0").select(
            DELIVERY_ID, *payer_columns
        ),
        "tracked": hot_keys.distinct(tracked_df).withColumnRenamed(
            SHOPPER_ID, "tracked_shopper_id"
        ),
    }
    return (
        hot_keys.join(join_inputs, inner=["tracked"])
        .filter("paying_shopper_id <> tracked_shopper_id")
        .select(
            DELIVERY_ID, "paying_shopper_id", "tracked_shopper_id", "payer_is_tracked"
        )
    )
