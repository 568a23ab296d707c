"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

Spark range-partitions the vectors on their first coordinate, the top level of sort-tile-recursive (STR) packing, and
each partition is bulk-loaded into R-trees of bounded size. A search pairs every query block with every tree group. Each
task holds one block in memory and streams through its trees, so only its top ``k`` per query are shuffled. Scores are
integers, so results are exact and independent of partitioning.

Bounding boxes prune poorly in high dimensions, so two optimizations do not rely on them. Positives are searched in
trees packed by label first, where an anchor visits only the leaves with its own label. Each anchor is also shuffled and
scored only once for the score windows of all its positives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import named
from tillwatch.llm.arrays import flatten_lists, offsets_to_parent_indices
from tillwatch.llm.rtree import (
    LEAF_SIZE,
    Points,
    RTree,
    TopKSearch,
    compute_packing_order,
)
from tillwatch.sources.scratch import materialize

# Maximum absolute value of any score, including the score bounds of a bounding box.
SCORE_LIMIT = 2**62

_TREE_SCHEMA = (
    "ids array<long>, labels array<long>, coordinates binary, coordinate_type string"
)
_QUERIES_PER_DESCENT = 2_048


@dataclass(frozen=True)
class IndexConfig:
    """Maximum vector components per tree and, approximately, per query block. These sizes do not affect results."""

    tree_components: int = 2**21
    block_components: int = 2**23
    leaf_size: int = LEAF_SIZE


def quantize_embeddings(
    embeddings: DataFrame,
    scale: float = 256,
    *,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each valid ``id`` with its hashed ``label`` and its ``vector``, quantized as floor(scale * x).

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are deduplicated by
    id, keeping the smallest label and then the smallest vector. Components large enough to overflow 64-bit scores
    raise an error.
    """
    vector = F.col(vector_column).cast("array<double>")
    max_abs = F.coalesce(
        F.greatest(F.array_max(vector), -F.array_min(vector)), F.lit(0.0)
    )
    is_finite = F.array_contains(vector, float("nan")).eqNullSafe(False) & (
        max_abs < math.inf
    )
    in_range = F.pow(max_abs * scale + 1, 2) * F.size(vector) < SCORE_LIMIT
    overflow_error = F.raise_error(
        F.lit(
            f"an embedding is too large for whole-number scores at a scale of {scale}"
        )
    )
    quantized = F.when(
        in_range, F.transform(vector, lambda x: F.floor(x * scale))
    ).otherwise(overflow_error)
    return (
        embeddings.filter(
            F.isnotnull(id_column) & F.isnotnull(label_column) & is_finite
        )
        .select(
            F.col(id_column).cast("long").alias("id"),
            F.col(label_column).alias("label"),
            quantized.alias("vector"),
        )
        .groupBy("id")
        .agg(F.min(F.struct("label", "vector")).alias("row"))
        .select("id", F.xxhash64("row.label").alias("label"), "row.vector")
    )


class VectorIndex:
    """R-tree index over the output of :func:`quantize_embeddings`, materialized to shared storage as one row per tree.

    Packing ``by_label`` speeds up same-label searches. It does not affect the results of any search.
    """

    def __init__(
        self,
        points: DataFrame,
        packing: IndexConfig = IndexConfig(),
        *,
        by_label: bool = False,
    ):
        def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in _rebatch_by_components(batches, packing.tree_components):
                yield _serialize_tree(_to_points(chunk), packing.leaf_size, by_label)

        # Including the id lets duplicate vectors span multiple partitions, which avoids skew.
        sort_keys = *(["label"] if by_label else []), F.get("vector", 0), "id"
        sorted_df = (
            points.select("id", "label", "vector")
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        self.trees = materialize(sorted_df.mapInArrow(build_trees, _TREE_SCHEMA))
        self._count = self.trees.count()
        self._packing = packing

    def search(self, queries: DataFrame, k: int, *, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows in each score window of each query, excluding the query's own row.

        Matches have the query's label if ``same_label`` is set, and a different label otherwise. A query has the
        columns of :func:`quantize_embeddings` plus a list of ``windows``, each with a ``low`` and ``high`` score and a
        unique ``key`` of any type. The result has that key and each match's ``id``, ``score`` and 1-based ``rank``.
        Matches are ranked by descending score, then ascending id. ``queries`` is evaluated twice.
        """
        spark = queries.sparkSession
        leaf_size = self._packing.leaf_size
        num_components = (
            queries.agg(F.sum(F.size("vector") + 2 * k * F.size("windows"))).first()[0]
            or 1
        )
        num_blocks = math.ceil(num_components / self._packing.block_components)
        num_groups = max(
            min(
                math.ceil(
                    int(spark.conf.get("spark.sql.shuffle.partitions")) / num_blocks
                ),
                self._count,
            ),
            1,
        )

        def replicate_to_cells(
            df: DataFrame,
            struct_name: str,
            first_cell: Column,
            num_copies: int,
            step: int,
        ) -> DataFrame:
            cells = F.sequence(
                first_cell, first_cell + (num_copies - 1) * step, F.lit(step)
            )
            return df.select(
                F.explode(cells).alias("cell"), F.struct(*df.columns).alias(struct_name)
            )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _search_cell(batches, k, same_label, leaf_size)

        query_cells = replicate_to_cells(
            queries,
            "query",
            F.pmod(F.hash("id"), F.lit(num_blocks)) * num_groups,
            num_groups,
            1,
        )
        tree_cells = replicate_to_cells(
            self.trees,
            "tree",
            F.pmod(F.hash(F.get("ids", 0)), F.lit(num_groups)),
            num_blocks,
            num_groups,
        )
        result_schema = queries.selectExpr(
            "windows[0].key AS key", "id", "id AS score"
        ).schema.toNullable()
        rank_window = Window.partitionBy("key").orderBy(F.desc("score"), "id")
        return (
            query_cells.unionByName(tree_cells, allowMissingColumns=True)
            .repartitionById(num_blocks * num_groups, "cell")
            .sortWithinPartitions(F.isnull("query"))
            .mapInArrow(search_partition, result_schema)
            .withColumn("rank", F.row_number().over(rank_window))
            .filter(F.col("rank") <= k)
        )


def mine_hard_negatives(
    points: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 5,
    window_percent: tuple[int, int] = (80, 100),
    packing: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Build training triplets from the output of :func:`quantize_embeddings`, for each ``id`` matching ``is_anchor``.

    A row's score is its inner product with the anchor; shorter vectors are zero-padded. An anchor's ``positives`` are
    the top-scoring other rows with the same label. For each positive, the ``negatives`` are the top-scoring rows with a
    different label that fall within ``window_percent`` of its score, inclusive. Ties are broken by the smaller id.

    The result has ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. A pair with an empty window, such as one whose score is below zero, produces no rows.
    """
    if min(positives, negatives) < 1:
        raise ValueError("ask for at least one positive and one negative")
    points = materialize(points)
    anchors = points.filter(is_anchor)
    unbounded_window = F.array(
        F.struct(*named(key="id", low=F.lit(-SCORE_LIMIT), high=F.lit(SCORE_LIMIT)))
    )
    label_index = VectorIndex(points, packing, by_label=True)
    positive_pairs = label_index.search(
        anchors.withColumn("windows", unbounded_window), positives, same_label=True
    )

    def compute_score_bound(rounding_func: str, percent: int) -> Column:
        bound_sql = (
            f"{rounding_func}(CAST(score AS DECIMAL(20, 0)) * {percent:d} * 0.01)"
        )
        return F.expr(
            f"BIGINT(greatest(least({bound_sql}, {SCORE_LIMIT}), -{SCORE_LIMIT}))"
        )

    pair_key = F.struct(
        *named(anchor_id="key", positive_id="id", positive_score="score")
    )
    low = compute_score_bound("ceil", window_percent[0])
    high = compute_score_bound("floor", window_percent[1])
    windows = (
        positive_pairs.filter(low <= high)
        .groupBy("key")
        .agg(F.collect_list(F.struct(*named(key=pair_key, low=low, high=high))))
        .toDF("id", "windows")
    )
    queries = materialize(anchors.join(windows, "id"))
    return (
        VectorIndex(points, packing)
        .search(queries, negatives, same_label=False)
        .selectExpr(
            "key.anchor_id",
            "key.positive_id",
            "rank",
            "id AS negative_id",
            "key.positive_score",
            "score AS negative_score",
        )
    )


def _rebatch_by_components(
    batches: Iterator[pa.RecordBatch], max_components: int
) -> Iterator[pa.Table]:
    """Yield tables whose padded vector matrix has at most ``max_components`` entries, or else a single row."""
    pending, max_dim = None, 1
    for batch in batches:
        pending = (
            pa.table(batch)
            if pending is None
            else pa.concat_tables([pending, pa.table(batch)])
        )
        max_dim = batch["vector"].value_lengths().to_numpy().max(initial=max_dim)
        while len(pending) >= (num_rows := max(max_components // max_dim, 1)):
            yield pending.slice(0, num_rows)
            pending = pending.slice(num_rows)
    if pending:
        yield pending


def _to_points(table: pa.Table) -> Points:
    components, offsets = flatten_lists(table["vector"].combine_chunks())
    lengths = np.diff(offsets)
    vectors = np.zeros((len(table), lengths.max()), np.int64)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = components.to_numpy()
    return Points(table["id"].to_numpy(), table["label"].to_numpy(), vectors)


def _serialize_tree(points: Points, leaf_size: int, by_label: bool) -> pa.RecordBatch:
    """Serialize a tree as one row, storing its coordinates in the smallest integer dtype that fits them."""
    order = compute_packing_order(
        points.vectors, leaf_size, points.labels if by_label else None
    )
    dtype = np.min_scalar_type(-np.abs(points.vectors).max(initial=0) - 1)
    row = {"ids": points.ids[order], "labels": points.labels[order]}
    row |= {
        "coordinates": points.vectors[order].astype(dtype).tobytes(),
        "coordinate_type": dtype.str,
    }
    return pa.RecordBatch.from_pylist([row])


def _deserialize_tree(tree: pa.StructScalar, leaf_size: int) -> RTree:
    ids, labels = (tree[name].values.to_numpy() for name in ("ids", "labels"))
    coordinates = np.frombuffer(
        tree["coordinates"].as_buffer(), tree["coordinate_type"].as_py()
    )
    return RTree(
        Points(
            ids, labels, coordinates.reshape(len(ids), len(coordinates) // len(ids))
        ),
        leaf_size,
    )


def _search_cell(
    batches: Iterator[pa.RecordBatch], k: int, same_label: bool, leaf_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` matches per window within one cell. All query rows must precede the tree rows."""
    searches: list[tuple[pa.Array, TopKSearch]] = []
    for batch in batches:
        for queries in pa.Table.from_struct_array(
            batch["query"].drop_null()
        ).to_batches(_QUERIES_PER_DESCENT):
            if len(queries):
                windows, offsets = flatten_lists(queries["windows"])
                low = windows.field("low").to_numpy()
                high = windows.field("high").to_numpy()
                search = TopKSearch(
                    _to_points(pa.table(queries)),
                    low,
                    high,
                    k,
                    same_label,
                    offsets_to_parent_indices(offsets),
                )
                searches.append((windows.field("key"), search))
        for serialized_tree in batch["tree"].drop_null():
            tree = _deserialize_tree(serialized_tree, leaf_size)
            for _, search in searches:
                tree.explore(search)
    for keys, search in searches:
        window_indices, ids, scores = search.found()
        yield pa.record_batch(
            [keys.take(window_indices), ids, scores], ["key", "id", "score"]
        )
