"""Connected components, risk propagation and shortest paths on the graph of shoppers linked by shared deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.domain import DELIVERY_ID, SHOPPER_ID
from tillwatch.features.labels import filter_trusted_verdicts
from tillwatch.operators.components import connected_components
from tillwatch.operators.forests import subtree_totals
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.neighbours import Neighbourhood
from tillwatch.operators.paths import find_nearest_sources
from tillwatch.operators.tally import count_rows_by_key
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import Source, read_tables

_STEPS_PER_CHECKPOINT = 5


def load_shopper_assignments(spark: SparkSession, source: Source) -> DataFrame:
    """Load distinct (delivery, shopper) pairs from payment and tracking data, with a per-delivery ``fraud`` flag."""
    tables = read_tables(spark, source, "payments", "anomaly_features", "fraud_labels")
    assignments = (
        tables["payments"]
        .select(DELIVERY_ID, SHOPPER_ID)
        .union(tables["anomaly_features"].select(DELIVERY_ID, SHOPPER_ID))
    )
    fraud_deliveries = (
        filter_trusted_verdicts(tables["fraud_labels"])
        .filter("is_fraud = 1")
        .select(DELIVERY_ID, "is_fraud")
        .distinct()
    )
    flagged = lookup_join(
        assignments.dropna().distinct(), fraud_deliveries, DELIVERY_ID
    )
    return materialize(
        flagged.select(DELIVERY_ID, SHOPPER_ID, F.isnotnull("is_fraud").alias("fraud"))
    )


def shopper_handover_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group shoppers into connected components of the handover graph to detect possible fraud rings.

    The group id is the smallest shopper id in the group. The fraud count covers every member's deliveries,
    whether or not they were handed over.
    """
    assignments = load_shopper_assignments(spark, source)
    neighbourhood = Neighbourhood(assignments.select(DELIVERY_ID, SHOPPER_ID))
    members = connected_components(neighbourhood.spanning_links()).toDF(
        SHOPPER_ID, "group_id"
    )
    fraud_deliveries = (
        lookup_join(assignments.filter("fraud"), members, SHOPPER_ID, "inner")
        .select("group_id", DELIVERY_ID)
        .distinct()
    )
    group_counts = count_rows_by_key(
        ["group_id"], group_size=members, group_fraud_deliveries=fraud_deliveries
    )
    shoppers = (
        neighbourhood.degrees()
        .toDF(SHOPPER_ID, "num_neighbours")
        .join(members, SHOPPER_ID)
    )
    return lookup_join(shoppers, group_counts, "group_id").select(
        SHOPPER_ID, "num_neighbours", *group_counts.columns
    )


def handover_risk_propagation(
    spark: SparkSession, source: Source, *, steps: int = 10, own_weight: float = 0.5
) -> DataFrame:
    """Propagate known fraud rates through the handover graph so that shoppers close to offenders rank higher.

    Risk is initialised to each shopper's own fraud rate. Each iteration takes a weighted average of that rate and
    the mean risk of the shopper's neighbours.
    """
    assignments = load_shopper_assignments(spark, source)
    neighbourhood = Neighbourhood(assignments.select(DELIVERY_ID, SHOPPER_ID))
    own_rates = assignments.groupBy(SHOPPER_ID).agg(
        F.avg(F.col("fraud").cast("int")).alias("own_rate")
    )
    shoppers = materialize(
        own_rates.join(
            neighbourhood.degrees().toDF(SHOPPER_ID, "degree"), SHOPPER_ID, "left"
        )
    )
    connected = shoppers.filter("degree > 0")
    weighted_risk = own_weight * F.col("own_rate") + (1 - own_weight) * F.col(
        "total"
    ) / F.col("degree")
    # Sums over large cliques subtract the shopper's own term, so rounding error can push the risk outside [0, 1].
    clamped_risk = F.least(F.greatest(weighted_risk, F.lit(0.0)), F.lit(1.0)).alias(
        "risk"
    )
    risks = connected.select(SHOPPER_ID, F.col("own_rate").alias("risk"))
    for step in range(1, steps + 1):
        risks = connected.join(
            neighbourhood.sums(risks).toDF(SHOPPER_ID, "total"), SHOPPER_ID
        ).select(SHOPPER_ID, clamped_risk)
        # With large cliques each step reads the previous risks four times, so the plan would grow 4x per iteration.
        if neighbourhood.has_crowds or step % _STEPS_PER_CHECKPOINT == 0:
            risks = materialize(risks)
    risk = F.coalesce("risk", "own_rate").alias("risk")
    return shoppers.join(risks, SHOPPER_ID, "left").select(SHOPPER_ID, "own_rate", risk)


def handover_paths_to_fraud(
    spark: SparkSession, source: Source, *, min_cases: int = 2, min_share: float = 0.25
) -> DataFrame:
    """Find each shopper's shortest handover path to a known offender, for investigators to follow.

    An offender has at least ``min_cases`` fraud deliveries and a fraud rate of at least ``min_share``. Ties are broken
    by the smallest offender id, then the smallest next shopper id. Following ``next_shopper_id`` reaches that
    offender in ``hops`` steps. All three path columns are null if no offender is reachable.
    """
    return _find_paths_to_fraud(
        load_shopper_assignments(spark, source), min_cases, min_share
    ).drop("cases")


def handover_brokers(
    spark: SparkSession, source: Source, *, min_cases: int = 2, min_share: float = 0.25
) -> DataFrame:
    """Find the shoppers who connect the most other shoppers to an offender, to prioritise investigations.

    A shopper's descendants are those whose path in :func:`handover_paths_to_fraud` passes through or ends at that
    shopper. For each shopper who can reach an offender, ``num_behind`` counts their descendants and
    ``num_behind_with_fraud`` counts the descendants with a fraud delivery.
    """
    paths = _find_paths_to_fraud(
        load_shopper_assignments(spark, source), min_cases, min_share
    ).filter(F.isnotnull("hops"))
    node_weights = {
        "num_behind": F.lit(1).cast("long"),
        "num_behind_with_fraud": (F.col("cases") > 0).cast("long"),
    }
    totals = subtree_totals(
        paths.withColumns(node_weights),
        list(node_weights),
        node=SHOPPER_ID,
        parent="next_shopper_id",
    )
    descendant_counts = (
        (F.col(name) - weight).alias(name) for name, weight in node_weights.items()
    )
    return paths.join(totals, SHOPPER_ID).select(
        SHOPPER_ID, "hops", "nearest_offender_id", *descendant_counts
    )


def _find_paths_to_fraud(
    assignments: DataFrame, min_cases: int, min_share: float
) -> DataFrame:
    fraud_count = F.count_if("fraud")
    is_offender = (fraud_count >= min_cases) & (fraud_count >= min_share * F.count("*"))
    shoppers = materialize(
        assignments.groupBy(SHOPPER_ID).agg(
            fraud_count.alias("cases"), is_offender.alias("is_offender")
        )
    )
    paths = find_nearest_sources(
        assignments.select(DELIVERY_ID, SHOPPER_ID),
        shoppers.filter("is_offender").select(SHOPPER_ID),
    )
    paths = paths.toDF(SHOPPER_ID, "hops", "nearest_offender_id", "next_shopper_id")
    return shoppers.select(SHOPPER_ID, "cases").join(paths, SHOPPER_ID, "left")
