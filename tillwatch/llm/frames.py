"""Column and DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable, Mapping
from itertools import count

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.sampling import take_lowest_draws

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 2 * 2**20


def sanitize_text(column: Column | str) -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null key from the id and text hash. It matches only for duplicates and sorts by id, nulls last."""
    return F.struct(
        F.isnull(id_column).alias("no_id"),
        F.col(id_column).alias("id"),
        F.xxhash64(sanitize_text(text_column)).alias("text"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than for each element in a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls ``function`` on Arrow batches.

    Processing a batch of text takes many times its size in memory, so this sets the session's batch size limit to
    2 MiB unless one is already configured.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(DEFAULT_BATCH_BYTES))

    def on_batch(*columns: pa.Array) -> pa.Array:
        return function(*columns)

    return F.arrow_udf(on_batch, result_type)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package along with its class definition, which executors may be unable to import."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def with_derived_columns(
    df: DataFrame, value: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Add the columns that ``derive`` builds from ``value``, evaluating ``value`` only once."""
    temp_name = _get_unused_column_prefix(df)
    return (
        df.withColumn(temp_name, value)
        .withColumns(dict(derive(F.col(temp_name))))
        .drop(temp_name)
    )


def with_lookup_columns(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    derive: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` and add the columns that ``derive`` builds from the matching row (null if unmatched).

    ``lookup_df`` must have a unique ``key`` column. The join is structured so that adaptive query execution can split
    skewed partitions caused by a hot key.
    """
    temp_name = _get_unused_column_prefix(df)
    right_df = lookup_df.select(
        F.col("key").alias(f"{temp_name}_found"),
        F.struct(*lookup_df.drop("key").columns).alias(temp_name),
    )
    left_key = F.col(f"{temp_name}_own")
    right_key = F.col(f"{temp_name}_found")
    joined_df = df.withColumn(f"{temp_name}_own", key).join(
        right_df,
        (left_key == right_key) & (F.hash(left_key) == F.hash(right_key)),
        "left",
    )
    return joined_df.withColumns(dict(derive(F.col(temp_name)))).drop(
        temp_name, f"{temp_name}_own", f"{temp_name}_found"
    )


def anti_join_keys(
    df: DataFrame, key: Column, excluded_keys: DataFrame, *, once: bool = False
) -> DataFrame:
    """Return rows whose key is not in the single-column ``excluded_keys``, deduplicating by key if ``once`` is set."""
    temp_name = _get_unused_column_prefix(df)
    keyed_df = df.withColumn(temp_name, key)
    return (
        (keyed_df.dropDuplicates([temp_name]) if once else keyed_df)
        .join(excluded_keys.toDF(temp_name), temp_name, "left_anti")
        .drop(temp_name)
    )


def deterministic_sample(df: DataFrame, key: Column, size: int) -> DataFrame:
    """Sample at most ``size`` rows by the hash of ``key``, so the result is independent of partitioning."""
    return take_lowest_draws(
        df, F.shiftrightunsigned(F.xxhash64(key), 11) / 2.0**53, size
    )


def _get_unused_column_prefix(df: DataFrame) -> str:
    """Return a prefix that no column name in ``df`` starts with."""
    existing_columns = [column.lower() for column in df.columns]
    candidates = (f"_spare{i}" for i in count())
    return next(
        prefix
        for prefix in candidates
        if not any(column.startswith(prefix) for column in existing_columns)
    )
