"""Join each document to the next one by id, using range partitioning to avoid a global window."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.frames import sanitize_text
from tillwatch.operators.skew import MAX_SPLITS

_SAMPLES_PER_RANGE = 32
_RANGES_PER_CORE = 4
_BYTES_PER_EMPTY_ROW = 32


def join_next_document(
    docs: DataFrame,
    enrich: Callable[[DataFrame], DataFrame],
    *,
    range_bytes: int = 4 * 2**20
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the columns added by ``enrich``, plus the next document's values as ``next``.

    Documents are ordered by descending id, and the last wraps around to the first. Null ids sort last, and ties are
    broken by text. Texts are shuffled once, before ``enrich`` runs, into id-range partitions of about ``range_bytes``
    of text each. The partition size does not affect results. The default is small because fingerprinting takes about a
    second per MiB, and retrying a failed task should take only seconds.
    """
    docs = docs.select("doc_id", sanitize_text("text").alias("text"))
    sort_keys = [F.col("is_guest"), F.desc("doc_id"), F.col("text")]
    bounds = _sample_range_bounds(docs, range_bytes)
    partitioned_df = _partition_with_overlap(docs, bounds).repartitionById(
        len(bounds), "range"
    )
    enriched_df = enrich(partitioned_df.sortWithinPartitions("range", *sort_keys))
    output_columns = enriched_df.drop("range", "is_guest").columns
    next_doc = F.lead(F.struct(*output_columns)).over(
        Window.partitionBy("range").orderBy(*sort_keys)
    )
    return (
        enriched_df.withColumn("next", next_doc)
        .filter(~F.col("is_guest"))
        .select(*output_columns, "next")
    )


def _sample_range_bounds(docs: DataFrame, range_bytes: int) -> list[int | None]:
    """Return ascending upper bounds that split the documents into id ranges of roughly equal size in bytes.

    Every bound is an existing id, and the last is the maximum id. Bounds are taken from a sample weighted by document
    size. The number of ranges is capped at ``MAX_SPLITS``, which also limits the sample size.
    """
    row_bytes = F.octet_length("text") + _BYTES_PER_EMPTY_ROW
    total_bytes, max_id = docs.agg(F.sum(row_bytes), F.max("doc_id")).first()
    if max_id is None:
        return [None]
    min_ranges = _RANGES_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism
    stride = total_bytes / (
        _SAMPLES_PER_RANGE
        * min(max(math.ceil(total_bytes / range_bytes), min_ranges), MAX_SPLITS)
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    sample_df = docs.filter(F.isnotnull("doc_id") & (uniform_hash * stride < row_bytes))
    bounds, range_weight = {max_id}, 0.0
    for doc_id, weight in sorted(
        sample_df.groupBy("doc_id")
        .agg(F.sum(F.greatest(row_bytes / stride, F.lit(1.0))))
        .collect()
    ):
        full_ranges, range_weight = divmod(range_weight + weight, _SAMPLES_PER_RANGE)
        if full_ranges:
            bounds.add(doc_id)
    return sorted(bounds)


def _partition_with_overlap(docs: DataFrame, bounds: list[int | None]) -> DataFrame:
    """Assign documents to id ranges, giving each range an overlap row (``is_guest``) that follows its last document.

    The document at each range's upper bound is replicated into the next range, so no window has to span the table.
    """
    bounds_col = F.split(F.lit(",".join(map(str, bounds))), ",").try_cast("array<long>")
    primary = F.struct(F.col("own").alias("range"), F.lit(False).alias("is_guest"))
    overlap = F.struct(
        ((F.col("own") + 1) % len(bounds)).alias("range"), F.lit(True).alias("is_guest")
    )
    targets = F.when(
        F.get(bounds_col, "own").eqNullSafe(F.col("doc_id")), F.array(primary, overlap)
    ).otherwise(F.array(primary))
    assigned_df = docs.withColumn(
        "own", _bisect_left(bounds_col, len(bounds), F.col("doc_id"))
    )
    return assigned_df.select("doc_id", "text", F.inline(targets))


def _bisect_left(sorted_array: Column, size: int, value: Column) -> Column:
    """Return the leftmost insertion index of ``value`` in ``sorted_array``, using binary search."""
    steps = F.lit([2**power for power in reversed(range(size.bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda i, step: F.when(
            F.get(sorted_array, i + step - 1) < value, i + step
        ).otherwise(i),
    )
