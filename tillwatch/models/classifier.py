"""Multinomial logistic regression that predicts the seven classes from a feature table.

Elastic net regularization keeps the model stable for rare classes. Unlike a random forest, it does not depend on row
order, and each training pass is a single fixed-size aggregation. For large tables, MLlib only fits initial weights on
a sample, and :mod:`tillwatch.models.newton` then converges to the optimum over all rows in a few passes.
"""

import uuid
import warnings
from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tillwatch.domain import (
    BATCH_ID,
    FRAUD_VECTOR,
    CREATED_AT,
    DELIVERY_ID,
    FRAUD_CLASSES,
    NON_FRAUD,
    REGION_ID,
    SHOPPER_ID,
)
from tillwatch.functions.times import start_of_day
from tillwatch.models.newton import Encoding, FitState, run_until_converged
from tillwatch.session import run_concurrently
from tillwatch.sources.files import SharedPath
from tillwatch.sources.scratch import materialize, scratch_scope

CLASSES = (NON_FRAUD, *FRAUD_CLASSES)
PROBABILITIES = tuple(f"p_{name.replace('-', '_')}" for name in CLASSES)
DEFAULT_SPLIT_DATE = date(2025, 3, 1)

# Training stops when the loss changes by less than the tolerance. The iteration limit guards against non-convergence.
TOLERANCE = 1e-4
MAX_ITERATIONS = 500

# Above this many examples, warm-starting from a sample is cheaper than fitting directly on all rows.
MOST_DIRECT_ROWS = 50_000
# Sample sizes for the warm start and for the curvature estimate used by the Newton steps.
START_ROWS = 10_000
CURVATURE_ROWS = 100_000
_START_ITERATIONS = 40

# Hash buckets per string column. Each value, including null, is hashed twice so that full collisions are rare.
TEXT_SLOTS = 256
# Encoded terms are named <source column><separator><role>.
TERM_SEPARATOR = "__"

_NEVER_INPUTS = (DELIVERY_ID, BATCH_ID, SHOPPER_ID, REGION_ID, FRAUD_VECTOR)


def created_before(day: date) -> Column:
    return F.col(CREATED_AT) < start_of_day(day)


def with_label(table: DataFrame) -> DataFrame:
    """Keep rows with a known class and add its index in ``CLASSES`` as ``label``."""
    class_index = F.array_position(F.lit(list(CLASSES)), F.col(FRAUD_VECTOR)) - 1
    return table.filter(F.col(FRAUD_VECTOR).isin(*CLASSES)).withColumn(
        "label", class_index
    )


def fit_until_converged(
    regression: LogisticRegression, examples: DataFrame, max_iterations: int
) -> LogisticRegressionModel:
    """Fit to within ``TOLERANCE``, and warn if ``max_iterations`` is reached."""
    model = regression.setTol(TOLERANCE).setMaxIter(max_iterations).fit(examples)
    if model.summary.totalIterations >= max_iterations:
        _warn_not_converged(max_iterations)
    return model


def train(table: DataFrame, max_iterations: int = MAX_ITERATIONS) -> PipelineModel:
    """Train a classifier on all numeric and string columns of ``table`` except the ids and the target."""
    (model,) = train_per_subset(table, [F.lit(True)], max_iterations)
    return model


def train_per_subset(
    table: DataFrame, members: Sequence[Column], max_iterations: int = MAX_ITERATIONS
) -> list[PipelineModel]:
    """Train one model per filter condition in ``members``, as :func:`train` would on the matching rows.

    Large subsets share their table scans. The table is read several times, so materialize it if it is expensive to
    compute.
    """
    if not members:
        return []
    examples = with_label(table)
    inputs = table.drop(*_NEVER_INPUTS)
    sizes = np.zeros((len(members), len(CLASSES)), int)
    for label, *counts in (
        examples.groupBy("label").agg(*map(F.count_if, members)).collect()
    ):
        sizes[:, label] = counts
    if not sizes.any(axis=1).all():
        raise ValueError("there are no labelled deliveries to learn from")
    # Single-class subsets have nothing to optimize, so they are fitted directly regardless of size.
    large_subsets = [
        index
        for index, class_sizes in enumerate(sizes)
        if class_sizes.sum() > max(MOST_DIRECT_ROWS, class_sizes.max())
    ]
    models = {}
    if small_subsets := [
        index for index in range(len(members)) if index not in large_subsets
    ]:
        tasks = (
            partial(
                _fit_directly,
                examples.filter(members[index]),
                _build_encoders(inputs),
                max_iterations,
            )
            for index in small_subsets
        )
        models.update(zip(small_subsets, run_concurrently(table.sparkSession, *tasks)))
    if large_subsets:
        with scratch_scope(table.sparkSession):
            fitted = _fit_from_samples(
                examples,
                inputs,
                [members[index] for index in large_subsets],
                sizes[large_subsets],
                max_iterations,
            )
        models.update(zip(large_subsets, fitted))
    return [models[index] for index in range(len(members))]


def build_batch_encoding(assembler: VectorAssembler, slicer: VectorSlicer) -> Encoding:
    """Build a vectorized equivalent of the pipeline's row-wise feature stages for Arrow batches."""
    terms = _describe_terms(assembler)
    selected_terms = [terms[index] for index in slicer.getIndices()]
    input_exprs = {}
    for column, role, _ in selected_terms:
        input_exprs[column] = (
            _hash_slots_sql(column) if role == "slots" else f"DOUBLE({column})"
        )

    def encode_batch(batch: pa.RecordBatch) -> np.ndarray:
        matrix = np.empty((len(selected_terms), batch.num_rows))
        for feature, (column, role, slot) in zip(matrix, selected_terms):
            if role == "value":
                np.arcsinh(batch[column].fill_null(0).to_numpy(), out=feature)
            elif role == "missing":
                feature[:] = batch[column].is_null().to_numpy(zero_copy_only=False)
            else:
                slot_matches = batch[column].flatten().to_numpy() == slot
                np.add(slot_matches[::2], slot_matches[1::2], out=feature, dtype=float)
        return matrix

    return Encoding(
        [F.expr(f"{sql} AS {column}") for column, sql in input_exprs.items()],
        encode_batch,
    )


def get_input_columns(model: PipelineModel) -> list[str]:
    """Return the table columns that the model reads."""
    return list(dict.fromkeys(_get_term_columns(model)))


def get_encoded_columns(model: PipelineModel) -> list[str]:
    """Return the source column for each index of the model's feature vector."""
    columns = _get_term_columns(model)
    return [columns[index] for index in model.stages[-2].getIndices()]


def predict(model: PipelineModel, table: DataFrame) -> DataFrame:
    """Return each delivery's class probabilities, averaged over its rows, and the most probable class."""
    scored_df = model.transform(table).select(
        DELIVERY_ID, vector_to_array("probability").alias("chances")
    )
    # The probability vector omits trailing classes that were absent from the training data.
    means = [
        F.expr(f"avg(coalesce(get(chances, {index}), 0D)) AS {name}")
        for index, name in enumerate(PROBABILITIES)
    ]
    predicted_class = argmax_class(PROBABILITIES).alias("predicted_class")
    return (
        scored_df.groupBy(DELIVERY_ID)
        .agg(*means)
        .select(DELIVERY_ID, predicted_class, *PROBABILITIES)
    )


def argmax_class(probabilities: Sequence[str]) -> Column:
    """Return the class with the highest value among the ``probabilities`` columns."""
    class_names = F.lit(
        [CLASSES[PROBABILITIES.index(column)] for column in probabilities]
    )
    return F.element_at(
        class_names,
        F.array_position(F.array(*probabilities), F.greatest(*probabilities)).cast(
            "int"
        ),
    )


def save(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save the model as a new version in ``folder``. The version becomes visible only once fully written."""
    root = SharedPath(spark, folder)
    staging_path = root / f"_draft-{uuid.uuid4().hex}"
    model.save(str(staging_path))
    staging_path.rename(root / f"{max(_list_versions(root), default=0) + 1:06d}")


def load(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model version from ``folder``."""
    root = SharedPath(spark, folder)
    versions = _list_versions(root)
    if not versions:
        raise FileNotFoundError(f"no model has been stored at {folder}")
    return PipelineModel.load(str(root / f"{max(versions):06d}"))


def _list_versions(root: SharedPath) -> list[int]:
    return [int(name) for name in root.names() if name.isdigit()]


def _warn_not_converged(max_iterations: int) -> None:
    warnings.warn(
        f"the fit had not settled after {max_iterations} iterations",
        RuntimeWarning,
        stacklevel=3,
    )


def _build_regression() -> LogisticRegression:
    return LogisticRegression(
        family="multinomial", regParam=0.005, elasticNetParam=0.5, tol=TOLERANCE
    )


def _fit_directly(
    examples: DataFrame, encoders: list[Transformer], max_iterations: int
) -> PipelineModel:
    encoded_df = PipelineModel(encoders).transform(examples).select("label", "terms")
    # Drop all-zero features: most hash buckets are empty and would only slow down every iteration.
    active_indices = (
        encoded_df.agg(Summarizer.numNonZeros(F.col("terms")))
        .first()[0]
        .toArray()
        .nonzero()[0]
    )
    slicer = VectorSlicer(
        inputCol="terms", outputCol="features", indices=active_indices.tolist() or [0]
    )
    regression = fit_until_converged(
        _build_regression(), slicer.transform(encoded_df), max_iterations
    )
    return PipelineModel([*encoders, slicer, regression])


def _fit_from_samples(
    examples: DataFrame,
    inputs: DataFrame,
    members: Sequence[Column],
    sizes: np.ndarray,
    max_iterations: int,
) -> list[PipelineModel]:
    """Warm-start each model on a sample, then fit it on its full subset. ``sizes`` holds each subset's class counts."""
    spark = examples.sparkSession
    assembler = _build_encoders(inputs)[-1]
    slicer = VectorSlicer(
        inputCol="terms",
        outputCol="features",
        indices=_select_active_feature_indices(examples, assembler),
    )
    encoding = build_batch_encoding(assembler, slicer)

    def build_sample_filters(num_rows: int) -> list[Column]:
        return [
            condition & (F.col("_draw") < num_rows / int(class_sizes.sum()))
            for condition, class_sizes in zip(members, sizes)
        ]

    curvature_filters = build_sample_filters(CURVATURE_ROWS)
    sample = materialize(
        examples.withColumn("_draw", F.rand(0)).filter(
            F.array_contains(F.array(*curvature_filters), True)
        )
    )
    warm_start_samples = zip(map(sample.where, build_sample_filters(START_ROWS)), sizes)
    initial_weights = run_concurrently(
        spark,
        *(
            partial(_estimate_initial_weights, df, encoding, class_sizes)
            for df, class_sizes in warm_start_samples
        ),
    )
    fits = [
        FitState(_build_regression(), *args)
        for args in zip(initial_weights, members, curvature_filters)
    ]
    run_until_converged(fits, examples, sample, encoding, max_iterations)
    if not all(fit.settled for fit in fits):
        _warn_not_converged(max_iterations)
    regressions = run_concurrently(spark, *(partial(fit.model, spark) for fit in fits))
    return [
        PipelineModel([*_build_encoders(inputs), slicer, regression])
        for regression in regressions
    ]


def _select_active_feature_indices(
    examples: DataFrame, assembler: VectorAssembler
) -> list[int]:
    terms, active_slots = _describe_terms(assembler), set()
    if string_cols := dict.fromkeys(
        column for column, role, _ in terms if role == "slots"
    ):
        slots_sql = ", ".join(
            f"'{column}', {_hash_slots_sql(column)}" for column in string_cols
        )
        slots_df = (
            examples.select(*string_cols)
            .distinct()
            .selectExpr(f"explode(map({slots_sql}))")
        )
        active_slots = set(
            map(tuple, slots_df.select("key", F.explode("value")).distinct().collect())
        )
    return [
        index
        for index, (column, role, slot) in enumerate(terms)
        if role != "slots" or (column, slot) in active_slots
    ]


def _estimate_initial_weights(
    sample: DataFrame, encoding: Encoding, sizes: np.ndarray
) -> np.ndarray:
    """Estimate initial weights with MLlib. If the sample lacks a class, set only the intercepts, from ``sizes``."""
    encode = encoding.features

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"label": batch["label"], "features": list(encode(batch).T.copy())}
            )

    train_df = sample.select("label", *encoding.inputs).repartition(1)
    train_df = train_df.mapInArrow(encode_batches, "label long, features array<double>")
    initial_model = (
        _build_regression()
        .setMaxIter(_START_ITERATIONS)
        .fit(train_df.withColumn("features", array_to_vector("features")))
    )
    sizes = np.trim_zeros(sizes, "b")
    if sample.select("label").distinct().count() < np.count_nonzero(sizes):
        return np.column_stack(
            [np.zeros((len(sizes), initial_model.numFeatures)), np.log1p(sizes)]
        )
    return np.column_stack(
        [
            initial_model.coefficientMatrix.toArray(),
            initial_model.interceptVector.toArray(),
        ]
    )


def _describe_terms(assembler: VectorAssembler) -> list[tuple[str, str, int]]:
    """Return the source column, role and hash slot for each index of the ``terms`` vector."""
    name_parts = (name.rpartition(TERM_SEPARATOR) for name in assembler.getInputCols())
    return [
        (column, role, slot)
        for column, _, role in name_parts
        for slot in range(TEXT_SLOTS if role == "slots" else 1)
    ]


def _get_term_columns(model: PipelineModel) -> list[str]:
    return [column for column, _, _ in _describe_terms(model.stages[-3])]


def _hash_slots_sql(column: str) -> str:
    """Return SQL for a string column's two ``HashingTF`` slots. ``HashingTF`` uses the same hash as SQL ``hash``."""
    return f"array({', '.join(f'pmod(hash(xxhash64({seed}, {column})), {TEXT_SLOTS})' for seed in (0, 1))})"


def _build_encoders(inputs: DataFrame) -> list[Transformer]:
    """Build the stages that produce ``terms``. Numeric columns get an asinh transform and a missing-value indicator."""
    numeric_exprs, string_exprs, hashers = {}, {}, []
    for field in inputs.schema:
        prefix = f"{field.name}{TERM_SEPARATOR}"
        if isinstance(field.dataType, NumericType):
            numeric_exprs[f"{prefix}value"] = f"coalesce(asinh({field.name}), 0D)"
            numeric_exprs[f"{prefix}missing"] = f"DOUBLE({field.name} IS NULL)"
        elif isinstance(field.dataType, StringType):
            string_exprs[f"{prefix}marks"] = (
                f"array(xxhash64(0, {field.name}), xxhash64(1, {field.name}))"
            )
            hashers.append(
                HashingTF(
                    inputCol=f"{prefix}marks",
                    outputCol=f"{prefix}slots",
                    numFeatures=TEXT_SLOTS,
                )
            )
    select_list = ", ".join(
        f"{sql} AS {name}" for name, sql in (numeric_exprs | string_exprs).items()
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_exprs, *(hasher.getOutputCol() for hasher in hashers)],
        outputCol="terms",
    )
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        *hashers,
        assembler,
    ]
