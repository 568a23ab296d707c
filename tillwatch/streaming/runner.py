"""Helpers for reading a source table as a stream and running a query until all available data is processed."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.sources.files import SharedPath
from tillwatch.sources.schemas import SCHEMAS
from tillwatch.sources.store import VersionedTable
from tillwatch.sources.tables import (
    Source,
    SourceError,
    resolve_table,
    open_table,
    read_table,
)

BATCH_BYTES_CONF_KEY = "spark.tillwatch.streamBatchBytes"
DEFAULT_BATCH_BYTES = 2**40
BACKLOG_BATCHES = 3

# State can be large, so keep it on disk in RocksDB and checkpoint only each micro-batch's changelog. A run
# ends after a few micro-batches, so unload the state stores on commit.
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
# A query copies the session config on start, so concurrent starts must not modify it at the same time.
_query_start_lock = Lock()


def read_stream(
    spark: SparkSession, source: Source, table_name: str, num_batches: int = 1
) -> DataFrame:
    """Read a table as a stream with its declared schema, from Parquet files or a streaming DataFrame in the source.

    Files are read oldest first. Each micro-batch reads up to about ``1 / num_batches`` of the existing data.
    """
    location = resolve_table(source, table_name)
    if isinstance(location, DataFrame):
        return read_table(spark, source, table_name)
    if VersionedTable(spark, location).version():
        raise SourceError(
            f"table {table_name}: a stream follows a folder that only gains files, not the target {location}"
        )
    path = SharedPath(spark, location)
    # Validate existing files, since the declared schema would silently read a missing column as nulls.
    schema = (
        SCHEMAS[table_name]
        if path.is_empty_folder()
        else open_table(spark, source, table_name).schema
    )
    if path.is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        location = f"{location[:-1]}[{location[-1]}]"
    batch_bytes = int(spark.conf.get(BATCH_BYTES_CONF_KEY, str(DEFAULT_BATCH_BYTES)))
    if num_batches > 1 and path.exists():
        batch_bytes = min(batch_bytes, path.size() // num_batches + 1)
    file_stream = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(location)
    )
    return read_table(spark, {table_name: file_stream}, table_name)


def replay_stream(
    spark: SparkSession,
    source: Source,
    table_name: str,
    target: VersionedTable,
    num_batches: int,
) -> DataFrame:
    """Read a table like :func:`read_stream`, for jobs whose event time must advance while processing a backlog.

    Micro-batches read whole files, so a single-file table is first split, in row order, into ``num_batches`` files
    under ``<target>/arrivals``. An interrupted run resumes from the same files.
    """
    if num_batches < 1:
        raise ValueError(f"a stream takes at least one batch, not {num_batches}")
    location = resolve_table(source, table_name)
    if isinstance(location, DataFrame) or not SharedPath(spark, location).is_file():
        return read_stream(spark, source, table_name, num_batches)
    arrivals_dir = SharedPath(spark, f"{target.path}/arrivals")
    if not (arrivals_dir / table_name).exists():
        source_df = open_table(spark, source, table_name)
        rows_per_batch = math.ceil(source_df.count() / num_batches)
        with arrivals_dir.temporary_folder("_dealing") as staging_dir:
            for batch_index in range(num_batches):
                in_batch = F.col("_metadata.row_index").between(
                    batch_index * rows_per_batch, (batch_index + 1) * rows_per_batch - 1
                )
                source_df.filter(in_batch).write.parquet(
                    str(staging_dir / table_name), mode="append"
                )
            (staging_dir / table_name).rename(arrivals_dir / table_name)
    return read_stream(
        spark, {table_name: str(arrivals_dir / table_name)}, table_name, num_batches
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows across the stream's entire history, without a watermark."""
    return deduplicate_arrow_batches(stream).distinct()


def deduplicate_arrow_batches(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Spark's streaming deduplication has no map-side combine, so a heavily duplicated row would skew a single task.
    """

    def drop_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    # The state store compares keys bitwise, so add 0.0 to normalize -0.0 to 0.0.
    normalized_doubles = {
        name: F.col(name) + 0.0 for name, dtype in stream.dtypes if dtype == "double"
    }
    return stream.withColumns(normalized_doubles).mapInArrow(
        drop_duplicates, stream.schema
    )


def process_micro_batches(
    stream: DataFrame,
    table: VersionedTable,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataFrame:
    """Call ``process_batch`` with each micro-batch since the last run and its ID, then return the table's contents.

    An interrupted micro-batch is replayed after a restart, so ``process_batch`` must be idempotent.
    """
    spark = table.spark
    empty_df = spark.createDataFrame([], stream.schema).limit(0)

    def process_in_table_session(batch_df: DataFrame, micro_batch_id: int) -> None:
        # The union moves the batch out of the stream's session, where AQE is disabled and cannot split skewed joins.
        process_batch(empty_df.union(batch_df), micro_batch_id)

    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_in_table_session)
        .trigger(availableNow=True)
    )
    with _query_start_lock, _with_conf_defaults(spark, _STATE_STORE_CONF):
        query = writer.option("checkpointLocation", f"{table.path}/_progress").start()
    query.awaitTermination()
    if table.version() is None:
        process_batch(empty_df, -1)
    return table.read()


def upsert_changes(
    aggregates: DataFrame,
    table: VersionedTable,
    key_cols: Sequence[str],
    description: str,
) -> DataFrame:
    """Run a streaming aggregation over all available data, upserting the rows that each micro-batch updates."""
    return process_micro_batches(
        aggregates,
        table,
        lambda updates_df, _: table.upsert(updates_df, key_cols, description),
        mode="update",
    )


@contextmanager
def _with_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)
