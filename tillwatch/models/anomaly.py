"""Unsupervised anomaly detection for deliveries."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.domain import DELIVERY_ID, SHOPPER_ID
from tillwatch.sources.scratch import materialize
from tillwatch.sources.tables import Source, read_table

# Added to the correlation matrix's diagonal to keep scores stable when features are constant or collinear.
RIDGE = 1e-3


def delivery_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each delivery by the maximum Mahalanobis distance across its rows of tracking features.

    The distance also detects unusual combinations, such as a long drive in a short time. Features are
    asinh-transformed so that a few outliers do not dominate the scale, and missing values are imputed with the mean.
    """
    features_df = materialize(
        read_table(spark, source, "anomaly_features")
        .filter(F.isnotnull(DELIVERY_ID))
        .distinct()
    )
    feature_cols = features_df.drop(DELIVERY_ID, SHOPPER_ID).columns
    means = features_df.selectExpr(
        *(f"coalesce(avg(asinh({name})), 0D)" for name in feature_cols)
    ).first()
    deviations = (
        f"coalesce(asinh({name}) - {mean!r}D, 0D) AS {name}"
        for name, mean in zip(feature_cols, means)
    )
    centred_df = features_df.selectExpr(DELIVERY_ID, *deviations)
    covariances = centred_df.selectExpr(
        *(f"coalesce(avg({a} * {b}), 0D)" for a in feature_cols for b in feature_cols)
    ).first()
    whitened_exprs = (
        " + ".join(
            f"{weight!r}D * {name}" for weight, name in zip(weights, feature_cols)
        )
        for weights in _compute_whitening_matrix(
            np.reshape(covariances, (len(feature_cols), -1))
        ).tolist()
    )
    distance = F.sqrt(F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs)))
    return centred_df.groupBy(DELIVERY_ID).agg(
        F.count("*").alias("num_rows"), F.max(distance).alias("anomaly_score")
    )


def _compute_whitening_matrix(covariance: np.ndarray) -> np.ndarray:
    """Return the matrix that maps centred features to uncorrelated features with unit variance."""
    stddev = np.sqrt(np.diag(covariance))
    stddev[stddev < 1e-9] = 1.0
    correlation = covariance / np.outer(stddev, stddev) + RIDGE * np.eye(len(stddev))
    return np.linalg.inv(np.linalg.cholesky(correlation)) / stddev
