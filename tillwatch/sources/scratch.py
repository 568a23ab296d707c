"""Intermediate results, written to the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import is_local
from tillwatch.sources.files import SharedPath, create_writer

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
    return spark_context.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory. Jobs write their output to one when given no target."""
    return f"{get_checkpoint_dir(spark)}/tillwatch/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Send :func:`materialize` output within the block to a temporary directory that is deleted on exit."""
    with SharedPath(spark, f"{get_checkpoint_dir(spark)}/tillwatch").temporary_folder(
        "scratch"
    ) as scratch_dir:
        token = _current_scope.set(str(scratch_dir))
        try:
            yield
        finally:
            _current_scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage.

    The data is written as Parquet rather than checkpointed, so that later reads benefit from column pruning and
    Spark has accurate size statistics when it decides whether to broadcast.
    """
    return _write_and_reload(rows, _new_scratch_path(rows.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete any intermediate results that it materialized."""
    path = _new_scratch_path(spark)
    with scratch_scope(spark):
        return _write_and_reload(build_fn(), path)


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{_current_scope.get() or new_checkpoint_path(spark, 'scratch')}/{uuid.uuid4().hex}"


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    create_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
