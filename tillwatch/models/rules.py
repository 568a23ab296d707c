"""Exhaustive search for two-condition alert rules that are easy for analysts to read and services to apply.

Each feature is binned at a few percentiles, so the number of examples a rule flags can be derived from the joint
histogram of its two features. Tasks compute partial histograms for all feature pairs in one pass. These are then
repartitioned by pair and merged, and only each pair's top rules are emitted. The shuffle size does not depend on the
number of examples.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillwatch.domain import FRAUD_VECTOR, DEFAULT_RUN_DATE, FRAUD_CLASSES
from tillwatch.models.classifier import DEFAULT_SPLIT_DATE, created_before
from tillwatch.operators.ranks import exact_percentiles
from tillwatch.plans.training import TRAINING_SOURCES, build_training_table
from tillwatch.sources.scratch import materialize, materialize_with_cleanup
from tillwatch.sources.tables import Source, read_tables

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

THRESHOLD_PERCENTILES = (1, 2, 5, 10, 25, 50, 75, 90, 95, 98, 99)
DECIMALS = 6

_CONDITION_COLUMNS = [
    f"{part}_{side}" for side in "ab" for part in ("feature", "op", "cut")
]
_COUNT_COLUMNS = [
    f"{period}_{count}"
    for period in ("train", "test")
    for count in ("flagged", "cases", "hits")
]
_RULE_COLUMN_TYPES = {"label": "string"} | dict(
    zip(_CONDITION_COLUMNS, ("string", "string", "double") * 2)
)
_RULE_COLUMN_TYPES |= {"train_f1": "double"} | dict.fromkeys(_COUNT_COLUMNS, "long")


def fraud_rule_search(
    spark: SparkSession,
    source: Source,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    split_date: date = DEFAULT_SPLIT_DATE,
    places: int = 10,
) -> DataFrame:
    """Find the best two-condition alert rules for each fraud class and evaluate them on later deliveries.

    A condition compares a numeric feature of the full training table with one of its percentiles. Rules are ranked by
    F1 score on deliveries created before ``split_date``, and include counts for both the train and test periods.
    """

    def search_rules() -> DataFrame:
        df = build_training_table(
            read_tables(spark, source, *TRAINING_SOURCES), run_date
        )
        numeric_cols = (
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        )
        features = [name for name in numeric_cols if not name.endswith("_id")]
        return find_best_rules(
            df,
            features,
            FRAUD_VECTOR,
            FRAUD_CLASSES,
            created_before(split_date),
            places,
        )

    return materialize_with_cleanup(spark, search_rules)


def find_best_rules(
    examples: DataFrame,
    features: Sequence[str],
    label_col: str,
    classes: Sequence[str],
    is_train: Column,
    places: int,
) -> DataFrame:
    """Return the top ``places`` rules on two distinct features for each of the ``classes`` with a training example.

    Features are rounded to six decimals, and nulls never match a condition. Unlabelled examples are excluded. Ties are
    broken by the first condition's feature, operator and threshold, then by the second's.
    """
    rounded_cols = (
        (F.round(F.col(name).cast("double"), DECIMALS) + 0.0).alias(name)
        for name in features
    )
    # Encode the period (train or test) and class as one group ID. Labels not in ``classes`` get class index 0.
    group_id = F.array_position(F.lit(list(classes)), F.col(label_col)) + F.when(
        is_train, 0
    ).otherwise(len(classes) + 1)
    examples = materialize(
        examples.filter(F.isnotnull(label_col)).select(
            group_id.alias("_group"), *rounded_cols
        )
    )
    train_values = examples.filter(F.col("_group") <= len(classes)).unpivot(
        [], list(features), "feature", "value"
    )
    percentiles = exact_percentiles(
        train_values, ["feature"], "value", THRESHOLD_PERCENTILES
    ).collect()
    grid = _ThresholdGrid(
        {row.feature: np.unique(row.percentiles) for row in sorted(percentiles)},
        classes,
        places,
    )

    num_partitions = int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rank_window = Window.partitionBy("label").orderBy(
        F.desc("train_f1"), *_CONDITION_COLUMNS
    )
    return (
        examples.coalesce(num_partitions)
        .mapInArrow(
            grid.histograms, "feature_a string, feature_b string, counts array<long>"
        )
        .repartition(num_partitions, "feature_a", "feature_b")
        .mapInArrow(
            grid.best_of_pairs, ", ".join(map(" ".join, _RULE_COLUMN_TYPES.items()))
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(
            F.col("label").alias(label_col),
            "place",
            *_CONDITION_COLUMNS,
            "train_f1",
            *_COUNT_COLUMNS,
        )
    )


@dataclass(frozen=True)
class _ThresholdGrid:
    """Ascending thresholds per feature, sorted by feature name. A value's bin is the number of thresholds below it."""

    cuts: Mapping[str, np.ndarray]
    classes: Sequence[str]
    places: int

    # One more bin than the maximum number of thresholds, plus a final bin for nulls.
    bins = len(THRESHOLD_PERCENTILES) + 2

    def histograms(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one partition's histogram for each feature pair, indexed by period, class and both features' bins."""
        names = list(self.cuts)
        hist_size = 2 * (len(self.classes) + 1) * self.bins**2
        totals = [
            np.zeros((num_pairs, hist_size), np.int64)
            for num_pairs in range(len(names) - 1, 0, -1)
        ]
        for batch in batches:
            bins = np.array(
                [self._bins_of(batch[name], self.cuts[name]) for name in names]
            )
            for i, counts in enumerate(totals):
                flat_idx = (
                    batch["_group"].to_numpy() * self.bins + bins[i]
                ) * self.bins + bins[i + 1 :]
                flat_idx += hist_size * np.arange(len(counts))[:, None]
                counts += np.bincount(flat_idx.ravel(), minlength=counts.size).reshape(
                    counts.shape
                )
        for i, counts in enumerate(totals):
            pairs = {"feature_a": [names[i]] * len(counts), "feature_b": names[i + 1 :]}
            yield pa.record_batch(pairs | {"counts": pa.array(list(counts))})

    def best_of_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Merge the partial histograms of each feature pair in a partition and yield its top rules per class."""
        totals = defaultdict(int)
        for batch in batches:
            for feature_a, feature_b, counts in zip(
                batch[0].to_pylist(), batch[1].to_pylist(), batch[2]
            ):
                totals[feature_a, feature_b] = (
                    totals[feature_a, feature_b] + counts.values.to_numpy()
                )
        for pair, counts in totals.items():
            yield self._best_of_pair(*pair, counts.reshape(2, -1, self.bins, self.bins))

    def _bins_of(self, values: pa.Array, thresholds: np.ndarray) -> np.ndarray:
        values = values.to_numpy(zero_copy_only=False)
        return np.where(
            np.isnan(values), self.bins - 1, np.searchsorted(thresholds, values)
        )

    def _passing_bins(self, feature: str) -> np.ndarray:
        """Return a 0/1 matrix of the bins that satisfy each condition, with the '<=' conditions first."""
        threshold_idx = np.arange(len(self.cuts[feature]))[:, None]
        bin_idx = np.arange(self.bins)
        return np.concatenate(
            [
                bin_idx <= threshold_idx,
                (bin_idx > threshold_idx) & (bin_idx < self.bins - 1),
            ]
        ).astype(np.int64)

    def _best_of_pair(
        self, feature_a: str, feature_b: str, counts: np.ndarray
    ) -> pa.RecordBatch:
        matches = (
            self._passing_bins(feature_a) @ counts @ self._passing_bins(feature_b).T
        ).reshape(*counts.shape[:2], -1)
        flagged = matches.sum(axis=1)
        class_counts = counts.sum(axis=(2, 3))
        train_classes = np.flatnonzero(class_counts[0, 1:]) + 1
        f1_scores = (
            2
            * matches[0, train_classes]
            / (flagged[0] + class_counts[0, train_classes, None])
        )
        top_rules = np.argsort(-f1_scores, kind="stable")[:, : self.places]
        class_idx = np.repeat(train_classes, top_rules.shape[1])
        rule_idx = top_rules.ravel()
        columns = [np.array(self.classes)[class_idx - 1]]
        for feature, condition_idx in zip(
            (feature_a, feature_b), np.divmod(rule_idx, 2 * len(self.cuts[feature_b]))
        ):
            is_above, threshold_idx = np.divmod(condition_idx, len(self.cuts[feature]))
            columns += [
                np.full(len(rule_idx), feature),
                np.where(is_above, ">", "<="),
                self.cuts[feature][threshold_idx],
            ]
        columns.append(np.take_along_axis(f1_scores, top_rules, axis=1).ravel())
        for period in (0, 1):
            columns += [
                flagged[period, rule_idx],
                class_counts[period, class_idx],
                matches[period, class_idx, rule_idx],
            ]
        return pa.record_batch(columns, list(_RULE_COLUMN_TYPES))
