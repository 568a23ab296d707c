"""Proximal Newton solver that refines approximate multinomial regression fits on the full dataset in a few passes.

MLlib's optimizer scans the data a hundred times or more, and is only fast when it all fits in memory. A warm-started
proximal Newton method needs about three passes, and several fits can share each pass. The loss and gradient are always
computed on all rows, so the solver converges to the full-data optimum. Only the Hessian, which determines the step
direction, may be estimated from a sample.

The objective matches MLlib's: mean log loss plus an elastic net penalty on the weights of the standardized features.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Each step's active set contains the non-zero weights plus at most this many weights that are currently zero.
_MOST_NEW_WEIGHTS = 200
_MOST_INNER_STEPS = 5000


class Encoding(NamedTuple):
    """Feature encoder: ``features`` converts an Arrow batch of the ``inputs`` to a (features, examples) matrix."""

    inputs: list[Column]
    features: Callable[[pa.RecordBatch], np.ndarray]


def sum_over_batches(
    rows: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-length vectors that ``batch_fn`` returns for each Arrow batch. Return 0 if there are no rows."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"total": [sum(map(batch_fn, batches), np.zeros(1)).tobytes()]}
        )

    return (
        rows.mapInArrow(sum_partition, "total binary")
        .rdd.map(lambda row: np.frombuffer(row.total))
        .treeReduce(np.add)
    )


class FitState:
    """Optimizer state for one regression, fitted on the rows that match the ``member`` condition.

    ``weights`` has one row per class and one column per feature, plus a final column for the intercepts. The
    ``sampled`` condition selects a random sample of the ``member`` rows.
    """

    def __init__(
        self,
        regression: LogisticRegression,
        weights: np.ndarray,
        member: Column,
        sampled: Column,
    ):
        self.weights = weights
        self.member = member
        self.sampled = sampled
        self.trial = weights
        self.settled = self.overshot = False
        self._lasso = regression.getRegParam() * regression.getElasticNetParam()
        self._ridge = regression.getRegParam() - self._lasso
        self._tolerance = regression.getTol()
        self._penalized = np.broadcast_to(
            np.arange(weights.shape[1]) < weights.shape[1] - 1, weights.shape
        )
        self._objective = np.inf

    def weigh_trial(self, origin: np.ndarray, sums: np.ndarray) -> bool:
        """Accept the trial weights and select the next active set, or halve the step if the objective increased."""
        loss = sums[0]
        feature_sums = sums[1:].reshape(-1, len(origin))
        count = feature_sums[0, -1]
        mean_offset = feature_sums[0] / count
        mean_squares = feature_sums[1] / count
        gradient = feature_sums[2:] / count
        mean_offset[-1] = 0
        has_variance = mean_squares - mean_offset**2 > 1e-10 * mean_squares
        self.means = origin + mean_offset
        self.scales = np.sqrt(
            np.where(
                has_variance & self._penalized[0],
                (mean_squares - mean_offset**2) * count / (count - 1),
                1,
            )
        )
        std_weights = self.trial * self.scales
        std_weights[:, -1] += self.trial @ self.means
        objective = loss / count + self._penalty(std_weights)
        if objective > self._objective:
            self.trial, self.overshot = (self.trial + self.weights) / 2, True
            return False
        self.weights, self._standard, self._objective = (
            self.trial,
            std_weights,
            objective,
        )
        self._gradient = (
            (gradient - np.outer(gradient[:, -1], mean_offset))
            / self.scales
            * has_variance
        )
        is_active = (std_weights != 0) | ~self._penalized
        kkt_violations = np.where(
            is_active, 0, np.maximum(abs(self._gradient) - self._lasso, 0)
        ).ravel()
        candidates = np.argsort(-kkt_violations)[: np.count_nonzero(kkt_violations)]
        is_active.flat[candidates[:_MOST_NEW_WEIGHTS]] = True
        self.moving, self._left_out = (
            is_active.nonzero(),
            len(candidates) > _MOST_NEW_WEIGHTS,
        )
        return True

    def step(self, sums: np.ndarray) -> None:
        """Minimize the quadratic approximation to get the next trial. Stop if the predicted decrease is negligible."""
        start, gradient, penalized = (
            array[self.moving]
            for array in (self._standard, self._gradient, self._penalized)
        )
        # Damp the intercepts: a class missing from the sample has no curvature, so its step could blow up.
        hessian = sums[1:].reshape(len(start), -1) / sums[0] + np.diag(
            abs(gradient) * ~penalized
        )
        step_size = 1 / (np.linalg.norm(hessian) + self._ridge)
        # Accelerated proximal gradient descent with adaptive restart: reset the momentum when it points uphill.
        current = start
        lookahead = start
        momentum_steps = 0
        for _ in range(_MOST_INNER_STEPS):
            updated = lookahead - step_size * (
                gradient
                + hessian @ (lookahead - start)
                + self._ridge * penalized * lookahead
            )
            previous = current
            current = np.sign(updated) * np.maximum(
                abs(updated) - step_size * self._lasso * penalized, 0
            )
            if abs(current - lookahead).max() < 1e-8 * step_size:
                break
            momentum_steps = (
                0
                if (lookahead - current) @ (current - previous) > 0
                else momentum_steps + 1
            )
            lookahead = current + momentum_steps / (momentum_steps + 3) * (
                current - previous
            )
        std_weights = self._standard.copy()
        delta = current - start
        std_weights[self.moving] = current
        predicted_decrease = (
            self._penalty(self._standard)
            - self._penalty(std_weights)
            - delta @ (gradient + hessian @ delta / 2)
        )
        self.trial = std_weights / self.scales
        self.trial[:, -1] -= self.trial @ self.means
        if (
            predicted_decrease <= self._tolerance * self._objective
            and not self._left_out
        ):
            self.weights, self.settled = self.trial, True

    def model(self, spark: SparkSession) -> LogisticRegressionModel:
        """Return the weights as an MLlib model. Only ``fit`` can create one, so fit with bounds pinned to them."""
        num_classes, num_features = self.weights[:, :-1].shape
        weights = DenseMatrix(
            num_classes, num_features, self.weights[:, :-1].ravel("F")
        )
        intercepts = self.weights[:, -1]
        estimator = LogisticRegression(
            family="multinomial",
            maxIter=0,
            lowerBoundsOnCoefficients=weights,
            upperBoundsOnCoefficients=weights,
            lowerBoundsOnIntercepts=DenseVector(intercepts),
            upperBoundsOnIntercepts=DenseVector(intercepts),
        )
        dummy_features = array_to_vector(
            F.array_repeat(F.col("id").cast("double"), num_features)
        ).alias("features")
        return estimator.fit(
            spark.range(num_classes, numPartitions=1).select(
                F.col("id").alias("label"), dummy_features
            )
        )

    def _penalty(self, std_weights: np.ndarray) -> float:
        return (
            self._lasso * abs(std_weights[:, :-1]).sum()
            + self._ridge * (std_weights[:, :-1] ** 2).sum() / 2
        )


def run_until_converged(
    fits: Sequence[FitState],
    examples: DataFrame,
    sample: DataFrame,
    encoding: Encoding,
    max_passes: int,
) -> None:
    """Take Newton steps until every fit converges, for at most ``max_passes`` over ``examples``.

    The class is read from the ``label`` column. ``sample`` holds each fit's sampled rows, used to estimate its Hessian.
    Once a fit overshoots, it computes its Hessian from all rows instead.
    """
    # Shift the moments by one example to avoid catastrophic cancellation in the variance when a mean is large.
    first_batch = (
        examples.select("label", *encoding.inputs).limit(1).toArrow().to_batches()[0]
    )
    origin = np.append(encoding.features(first_batch)[:, 0], 0)
    for _ in range(max_passes):
        if not (pending_fits := [fit for fit in fits if not fit.settled]):
            return
        gradient_sums = _slopes(pending_fits, examples, encoding, origin)
        accepted_fits = [
            fit
            for fit, sums in zip(pending_fits, gradient_sums)
            if fit.weigh_trial(origin, sums)
        ]
        for rows, overshot in ((sample, False), (examples, True)):
            if fits_to_step := [
                fit for fit in accepted_fits if fit.overshot == overshot
            ]:
                for fit, sums in zip(
                    fits_to_step, _compute_hessians(fits_to_step, rows, encoding)
                ):
                    fit.step(sums)


def _add_membership_flags(
    rows: DataFrame, encoding: Encoding, members: Sequence[Column]
) -> DataFrame:
    flags = (
        member.eqNullSafe(True).alias(f"_member{index}")
        for index, member in enumerate(members)
    )
    return rows.filter(F.array_contains(F.array(*members), True)).select(
        *flags, "label", *encoding.inputs
    )


def _slopes(
    fits: Sequence[FitState], rows: DataFrame, encoding: Encoding, origin: np.ndarray
) -> list[np.ndarray]:
    """Sum the trial loss, first and second feature moments, and per-class gradient over each fit's rows."""
    trials = [fit.trial for fit in fits]
    encode = encoding.features
    stacked_weights = np.vstack(trials)
    offsets = np.cumsum([len(trial) for trial in trials])[:-1]

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        features, label_index = encode(batch), (
            batch["label"].to_numpy(),
            np.arange(batch.num_rows),
        )
        masks = np.array(
            [
                flag.to_numpy(zero_copy_only=False)
                for flag in batch.columns[: len(trials)]
            ],
            float,
        )
        losses, residuals = [], []
        for logits, mask in zip(
            np.split(
                stacked_weights[:, :-1] @ features + stacked_weights[:, -1:], offsets
            ),
            masks,
        ):
            # Clip the labels, since rows belonging to other fits may have classes that this fit lacks.
            clipped_index = np.minimum(label_index[0], len(logits) - 1), label_index[1]
            logits = logits - logits.max(axis=0)
            exp_logits = np.exp(logits)
            normalizer = exp_logits.sum(axis=0)
            losses.append([(np.log(normalizer) - logits[clipped_index]) @ mask])
            exp_logits[clipped_index] -= normalizer
            residuals.append(exp_logits * (mask / normalizer))

        def sum_weighted_features(factors: np.ndarray) -> np.ndarray:
            return np.column_stack([factors @ features.T, factors.sum(axis=1)])

        features -= origin[:-1, None]
        gradients = np.split(sum_weighted_features(np.vstack(residuals)), offsets)
        first_moments = sum_weighted_features(masks)
        features *= features
        return np.concatenate(
            [
                part
                for fit_sums in zip(
                    losses, first_moments, sum_weighted_features(masks), gradients
                )
                for part in fit_sums
            ],
            None,
        )

    sums = sum_over_batches(
        _add_membership_flags(rows, encoding, [fit.member for fit in fits]),
        compute_batch_sums,
    )
    if not np.isfinite(sums).all():
        raise ValueError("the features must not be NaN or infinite")
    return np.split(
        sums, np.cumsum([1 + 2 * len(origin) + trial.size for trial in trials])[:-1]
    )


def _compute_hessians(
    fits: Sequence[FitState], rows: DataFrame, encoding: Encoding
) -> list[np.ndarray]:
    """Return each fit's row count and the Hessian of its summed loss over the active standardized weights."""
    fit_params = [(fit.weights, fit.means, fit.scales, *fit.moving) for fit in fits]
    encode = encoding.features

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        features = np.vstack([encode(batch), np.ones(batch.num_rows)])
        parts = []
        for flag, (weights, means, scales, class_idx, feature_idx) in zip(
            batch.columns, fit_params
        ):
            row_idx = np.flatnonzero(flag.to_numpy(zero_copy_only=False))
            logits = (weights @ features).take(row_idx, axis=1)
            exp_logits = np.exp(logits - logits.max(axis=0))
            std_features = (
                features[feature_idx].take(row_idx, axis=1) - means[feature_idx, None]
            ) / scales[feature_idx, None]
            weighted = std_features * (exp_logits / exp_logits.sum(axis=0))[class_idx]
            hessian = -(weighted @ weighted.T)
            for block in (
                slice(*np.searchsorted(class_idx, [label, label + 1]))
                for label in range(len(weights))
            ):
                hessian[block, block] += weighted[block] @ std_features[block].T
            parts += [[len(row_idx)], hessian]
        return np.concatenate(parts, None)

    members = [fit.member if fit.overshot else fit.sampled for fit in fits]
    sums = sum_over_batches(
        _add_membership_flags(rows, encoding, members), compute_batch_sums
    )
    return np.split(sums, np.cumsum([1 + len(fit.moving[0]) ** 2 for fit in fits])[:-1])
