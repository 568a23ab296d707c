"""Content and metadata feature views for the quality classifier, and a linear classifier for either view.

A view is a set of hashed features. The content view covers the text's words, symbol sequences and word repetition
rates. The metadata view has no lexical features: it covers page columns, such as source and language, and structural
metrics: size, line and word length, character distribution and compression ratio.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tillwatch.llm.arrays import (
    IS_SPACE,
    IS_SYMBOL,
    IS_WORD,
    LOWERCASE_TABLE,
    flatten_lines,
    flatten_lists,
    hash_spans,
    offsets_to_parent_indices,
    find_runs,
)
from tillwatch.llm.optimize import minimize

_RATIO_THRESHOLDS = np.array(
    [0.01, 0.02, 0.05, 0.08, 0.12, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
)
_SIZE_THRESHOLDS = 2.0 ** np.arange(2, 20)
_WORD_LENGTH_THRESHOLDS = np.array([3, 4, 5, 6, 8, 10, 15, 30])
_LEVELS_PER_METRIC = 32

# Critical value of the G-test at p = 0.01.
_MIN_G_STATISTIC = 6.63


def content_view(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_lines(texts)
    data = LOWERCASE_TABLE[data]
    (word_rows, words), symbols = (
        _hash_runs(data, offsets, table) for table in (IS_WORD, IS_SYMBOL)
    )
    distinct_words = _deduplicate_features(word_rows, words)
    repeat_rows = word_rows[1:][
        (words[1:] == words[:-1]) & (word_rows[1:] == word_rows[:-1])
    ]
    num_words, num_distinct, num_repeats = (
        np.bincount(rows, minlength=len(texts))
        for rows in (word_rows, distinct_words[0], repeat_rows)
    )
    levels = _thermometer_encode(
        ((num_words - num_distinct) / (num_words + 1), _RATIO_THRESHOLDS),
        (num_repeats / (num_words + 1), _RATIO_THRESHOLDS),
    )
    return _to_feature_sets(
        len(texts), distinct_words, _deduplicate_features(*symbols), levels
    )


def metadata_view(texts: pa.Array, hashed_columns: pa.Array) -> pa.Array:
    data, offsets = flatten_lines(texts)
    pages = np.split(data, offsets[1:-1])
    size = np.diff(offsets)
    byte_counts = np.array([np.bincount(page, minlength=256) for page in pages])
    compressed_size = np.fromiter(
        map(len, map(zstandard.ZstdCompressor(level=1).compress, pages)), np.int64
    )
    char_classes = (
        IS_SYMBOL,
        slice(ord("A"), ord("Z") + 1),
        slice(ord("0"), ord("9") + 1),
    )
    levels = _thermometer_encode(
        (size, _SIZE_THRESHOLDS),
        (size / byte_counts[:, ord("\n")], _SIZE_THRESHOLDS),
        (size / byte_counts[:, IS_SPACE].sum(axis=1), _WORD_LENGTH_THRESHOLDS),
        (compressed_size / size, _RATIO_THRESHOLDS),
        *(
            (byte_counts[:, char_class].sum(axis=1) / size, _RATIO_THRESHOLDS)
            for char_class in char_classes
        ),
    )
    columns, column_offsets = flatten_lists(hashed_columns)
    return _to_feature_sets(
        len(texts),
        (offsets_to_parent_indices(column_offsets), columns.to_numpy()),
        levels,
    )


@dataclass(frozen=True)
class ViewClassifier:
    """Logistic regression on binary feature presence."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, views: pa.Array, labels: np.ndarray) -> ViewClassifier:
        """Fit on the features that are significantly associated with the label according to a G-test.

        Features are scaled by their log-count ratio (Wang and Manning, 2012), so that rare but discriminative words
        keep their weight under regularization, while the many neutral words in a long document contribute little.
        """
        values, offsets = flatten_lists(views)
        encoded, rows = values.dictionary_encode(), offsets_to_parent_indices(offsets)
        features = encoded.dictionary.to_numpy()
        feature_ids = encoded.indices.to_numpy()
        feature_counts = np.array(
            [
                np.bincount(feature_ids[mask[rows]], minlength=len(features))
                for mask in (labels, ~labels)
            ]
        )
        g_statistic, log_ratio = _compute_association_stats(
            feature_counts, np.array([[labels.sum()], [(~labels).sum()]])
        )
        selected = np.flatnonzero(g_statistic >= _MIN_G_STATISTIC)
        feature_to_column = np.full(len(features), -1, np.int32)
        feature_to_column[selected] = np.arange(len(selected))
        columns = feature_to_column[feature_ids]
        rows, columns, scale = (
            rows[columns >= 0],
            columns[columns >= 0].astype(np.int64),
            np.abs(log_ratio[selected]),
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            margins = (
                np.bincount(rows, (params[1:] * scale)[columns], len(labels))
                + params[0]
            )
            loss, errors = _log_loss(margins, labels)
            gradient = np.append(
                errors.sum(), np.bincount(columns, errors[rows], len(selected)) * scale
            )
            return loss + params @ params / 2, gradient + params

        best_params = minimize(objective, len(selected) + 1)
        return cls(features[selected], best_params[1:] * scale, best_params[0])

    def log_odds(self, views: pa.Array) -> np.ndarray:
        values, offsets = flatten_lists(views)
        indices = (
            pc.index_in(values, pa.array(self.features, pa.int32()))
            .fill_null(len(self.weights))
            .to_numpy()
        )
        return (
            np.bincount(
                offsets_to_parent_indices(offsets),
                np.append(self.weights, 0)[indices],
                len(views),
            )
            + self.bias
        )

    def calibrated(self, views: pa.Array, labels: np.ndarray) -> ViewClassifier:
        """Return a copy calibrated by Platt scaling on held-out rows. Fewer rows give a smaller adjustment."""
        margins = self.log_odds(views)

        def objective(delta: np.ndarray) -> tuple[float, np.ndarray]:
            loss, errors = _log_loss((1 + delta[0]) * margins + delta[1], labels)
            return (
                loss + delta @ delta / 2,
                np.array([errors @ margins, errors.sum()]) + delta,
            )

        scale_delta, shift = minimize(objective, 2)
        return replace(
            self,
            weights=(1 + scale_delta) * self.weights,
            bias=(1 + scale_delta) * self.bias + shift,
        )


def probability(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _log_loss(margins: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total log loss and its gradient with respect to the margins."""
    return (
        np.logaddexp(0, np.where(labels, -margins, margins)).sum(),
        probability(margins) - labels,
    )


def _compute_association_stats(
    feature_counts: np.ndarray, class_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each feature's G-statistic and log frequency ratio from its row counts in the two classes."""
    class_priors = (class_sizes + 1) / (class_sizes.sum() + 2)
    observed = (
        np.stack([feature_counts, np.maximum(class_sizes - feature_counts, 0)])
        + class_priors
    )
    log_ratios = np.log(observed / (observed.sum(axis=1, keepdims=True) * class_priors))
    return (
        2 * (observed * log_ratios).sum(axis=(0, 1)),
        log_ratios[0, 0] - log_ratios[0, 1],
    )


def _hash_runs(
    data: np.ndarray, offsets: np.ndarray, lookup_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = find_runs(lookup_table[data])
    return offsets_to_parent_indices(np.searchsorted(starts, offsets)), hash_spans(
        data, starts, ends
    ).astype(np.uint32)


def _deduplicate_features(
    rows: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << 32 | features)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs.astype(np.int32)


def _thermometer_encode(
    *metrics: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Emit one feature per threshold a metric meets, so that similar values share most of their features."""
    reached = [
        np.nonzero(values[:, None] >= thresholds) for values, thresholds in metrics
    ]
    features = [
        metric_index * _LEVELS_PER_METRIC + levels
        for metric_index, (_, levels) in enumerate(reached)
    ]
    return np.concatenate([rows for rows, _ in reached]), np.concatenate(features)


def _to_feature_sets(
    num_rows: int, *feature_groups: tuple[np.ndarray, np.ndarray]
) -> pa.Array:
    rows, features = map(np.concatenate, zip(*feature_groups))
    order = np.argsort(rows, kind="stable")
    return pa.ListArray.from_arrays(
        np.searchsorted(rows[order], range(num_rows + 1)),
        features[order].astype(np.int32),
    )
