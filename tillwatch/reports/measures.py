"""Distribution, drift, correlation and class separation statistics for the 15 behaviour measures."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.domain import (
    FRAUD_VECTOR,
    CREATED_AT,
    DEFAULT_RUN_DATE,
    FRAUD_CLASSES,
    NON_FRAUD,
    MEASURE_COLUMNS,
    SHOPPER_ID,
)
from tillwatch.functions.columns import named
from tillwatch.functions.ratios import safe_ratio
from tillwatch.functions.times import start_of_day, month_start
from tillwatch.history.shopper import FOUR_WEEKS, YEAR, read_history_base
from tillwatch.operators.correlation import pairwise_correlations
from tillwatch.operators.lookback import GAP
from tillwatch.operators.ranks import exact_percentiles
from tillwatch.operators.running import RunningTotal, running_totals
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import Source

DECILES = range(10, 100, 10)
NULL_BIN = len(DECILES) + 1
# Lower bound on bin shares, because the population stability index (PSI) takes their logarithm.
MIN_BIN_SHARE = 1e-4


def unpivot_measures(base: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per input row and measure, with ``id_columns``, ``feature`` (the measure name) and ``value``."""
    return base.unpivot(list(id_columns), list(MEASURE_COLUMNS), "feature", "value")


def feature_profile_by_class(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the row count, null count, mean, standard deviation and range of each measure per class."""
    aggregations = named(
        num_rows=F.count("*"),
        num_nulls=F.count_if(F.isnull("value")),
        mean_value=F.avg("value"),
        stddev_value=F.stddev_samp("value"),
        min_value=F.min("value"),
        max_value=F.max("value"),
    )
    return (
        unpivot_measures(read_history_base(spark, source), FRAUD_VECTOR)
        .groupBy("feature", FRAUD_VECTOR)
        .agg(*aggregations)
    )


def shopper_behaviour_shift(
    spark: SparkSession, source: Source, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute the z-score of each shopper's last-28-day mean against the rest of the trailing year, per measure."""
    as_of = start_of_day(run_date)
    trailing_year = (
        read_history_base(spark, source)
        .filter(
            F.isnotnull(SHOPPER_ID)
            & F.col(CREATED_AT).between(as_of - F.expr(YEAR.interval), as_of - GAP)
        )
        .withColumn(
            "is_recent", F.col(CREATED_AT) >= as_of - F.expr(FOUR_WEEKS.interval)
        )
    )
    recent = F.when(F.col("is_recent"), F.col("value"))
    baseline = F.when(~F.col("is_recent"), F.col("value"))
    aggregations = named(
        recent_n=F.count(recent),
        baseline_n=F.count(baseline),
        recent_mean=F.avg(recent),
        baseline_mean=F.avg(baseline),
        shift=F.when(
            _has_multiple_values(baseline),
            safe_ratio(F.avg(recent) - F.avg(baseline), F.stddev_samp(baseline)),
        ),
    )
    values = unpivot_measures(trailing_year, SHOPPER_ID, "is_recent").filter(
        F.isnotnull("value")
    )
    return (
        values.groupBy(SHOPPER_ID, "feature")
        .agg(*aggregations)
        .filter("recent_n >= 1 AND baseline_n >= 2")
    )


def feature_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the population stability index of each measure and month against the full history.

    The bins are the measure's exact deciles over the full history, plus one bin for nulls.
    """
    base = (
        read_history_base(spark, source)
        .filter(F.isnotnull(CREATED_AT))
        .withColumn("created_month", month_start(CREATED_AT))
    )
    bin_counts = {
        f"bin{index}": F.expr(f"count_if(bin = {index})")
        for index in range(NULL_BIN + 1)
    }
    monthly = _bin_measures(base, "created_month").groupBy("measure", "created_month")
    monthly = monthly.agg(*named(num_rows=F.count("*"), **bin_counts))
    feature = F.lit(list(MEASURE_COLUMNS))[F.col("measure")]
    psi = sum(_bin_divergence(name) for name in bin_counts)
    return monthly.select(
        feature.alias("feature"), "created_month", "num_rows", psi.alias("psi")
    )


def _bin_measures(base: DataFrame, *id_columns: str) -> DataFrame:
    """Return one row per input row and ``measure`` (an index into ``MEASURE_COLUMNS``), with the value's ``bin``."""
    # Collects only one row per measure. An all-null measure never uses its bin edges, so placeholders are safe.
    deciles = exact_percentiles(
        unpivot_measures(base), ["feature"], "value", DECILES
    ).collect()
    bin_edges = dict.fromkeys(MEASURE_COLUMNS, (0.0,) * len(DECILES)) | {
        row.feature: row.percentiles for row in deciles
    }
    literals_by_decile = (
        ", ".join(f"{edge!r}D" for edge in edges) for edges in zip(*bin_edges.values())
    )
    bin_index_sql = " + ".join(
        f"INT(array({literals})[measure] < value)" for literals in literals_by_decile
    )
    values = base.select(
        *id_columns, F.posexplode(F.array(*MEASURE_COLUMNS)).alias("measure", "value")
    )
    return values.withColumn("bin", F.expr(f"coalesce({bin_index_sql}, {NULL_BIN})"))


def _bin_divergence(count_column: str) -> Column:
    """Return one bin's PSI term, comparing its share of the month's rows with its share across all months."""
    measure_window = Window.partitionBy("measure")
    min_share = F.lit(MIN_BIN_SHARE)
    actual = F.greatest(F.col(count_column) / F.col("num_rows"), min_share)
    expected = F.greatest(
        F.sum(count_column).over(measure_window)
        / F.sum("num_rows").over(measure_window),
        min_share,
    )
    return (actual - expected) * F.ln(actual / expected)


def feature_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures, over rows where both are non-null."""
    correlations = pairwise_correlations(
        read_history_base(spark, source), sorted(MEASURE_COLUMNS)
    )
    return correlations.withColumnsRenamed({"a": "feature_a", "b": "feature_b"})


def feature_separation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each measure's exact ROC AUC for separating each fraud class from non-fraud deliveries.

    The AUC is the share of (fraud, non-fraud) pairs in which the fraud value is larger, with ties counting as half.
    To avoid generating the pairs, each fraud value looks up the cumulative count of non-fraud values below it.
    """
    class_counts = {
        name: F.count_if(F.col(FRAUD_VECTOR) == name)
        for name in (NON_FRAUD, *FRAUD_CLASSES)
    }
    values = unpivot_measures(
        read_history_base(spark, source).filter(
            F.col(FRAUD_VECTOR).isin(*class_counts)
        ),
        FRAUD_VECTOR,
    )
    histogram = materialize(
        values.filter(F.isnotnull("value"))
        .groupBy("feature", "value")
        .agg(*named(**class_counts))
    )
    feature_class_pairs = (
        spark.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(MEASURE_COLUMNS))).alias("feature"))
        .withColumn(FRAUD_VECTOR, F.explode(F.lit(list(FRAUD_CLASSES))))
    )
    auc = safe_ratio("doubled_wins", 2.0 * F.col("num_fraud") * F.col("num_honest"))
    return (
        feature_class_pairs.join(
            _mann_whitney_u(histogram), ["feature", FRAUD_VECTOR], "left"
        )
        .join(
            histogram.groupBy("feature").agg(F.sum(NON_FRAUD).alias("num_honest")),
            "feature",
            "left",
        )
        .fillna(0)
        .select("feature", FRAUD_VECTOR, "num_fraud", "num_honest", auc.alias("auc"))
    )


def _mann_whitney_u(histogram: DataFrame) -> DataFrame:
    """Compute the sample size and doubled Mann-Whitney U statistic against non-fraud, per measure and fraud class.

    U is doubled so that ties stay integral, and summed as a decimal because pair counts can overflow 64 bits.
    """
    non_fraud = histogram.filter(F.col(NON_FRAUD) > 0).select(
        "feature", "value", F.col(NON_FRAUD).alias("honest")
    )
    fraud = histogram.filter(F.greatest(*FRAUD_CLASSES) > 0)
    cumulative_non_fraud = RunningTotal("beaten_or_tied", "sum", "coalesce(honest, 0)")
    aggregations = named(
        num_fraud=F.sum("cases"),
        doubled_wins=F.sum(F.col("per_case") * F.col("cases")).cast("double"),
    )
    return (
        running_totals(non_fraud, fraud, ["feature"], "value", [cumulative_non_fraud])
        .withColumn(
            "per_case",
            (2 * F.col(cumulative_non_fraud.name) - F.col(NON_FRAUD)).cast(
                "decimal(19, 0)"
            ),
        )
        .unpivot(["feature", "per_case"], list(FRAUD_CLASSES), FRAUD_VECTOR, "cases")
        .filter("cases > 0")
        .groupBy("feature", FRAUD_VECTOR)
        .agg(*aggregations)
    )


def _has_multiple_values(value: Column) -> Column:
    """Return an aggregate expression that is true if the group has more than one distinct value.

    Checking the variance is unreliable, because merging partial aggregates introduces floating-point error.
    """
    return F.min(value) < F.max(value)
