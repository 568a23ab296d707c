"""Identify the documents that near-duplicate removal and decontamination will drop, using only Spark SQL.

Line deduplication keeps each repeated line in one document, and must not pick a document that a later step drops. It
runs without Python workers and so cannot call those two operators; this module reproduces their results.
"""

from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.contamination import WinnowingConfig
from tillwatch.llm.frames import document_key, let, sanitize_text
from tillwatch.llm.simhash import BITS, SimHash, assign_group_representatives
from tillwatch.sources.scratch import materialize

# Broadcast threshold for benchmark window hashes (8 bytes each). Larger sets use a shuffle join.
MAX_BROADCAST_WINDOWS = 10_000_000

_BENCHMARK_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_near_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ``key`` of each document ``drop_near_duplicates`` drops, with the key of its retained ``original``."""
    words = F.col("words")
    shingle_size = simhash.shingle_words
    starts = F.when(
        F.size(words) > 0,
        F.sequence(F.lit(1), F.greatest(F.size(words) - shingle_size + 1, F.lit(1))),
    )
    # Pack two per-bit counters into each sum, one in each half, to halve the work per shingle.
    half = BITS // 2
    sums = [
        F.sum(F.shiftrightunsigned("hash", bit).bitwiseAND(2**half + 1))
        for bit in range(half)
    ]
    bit_counts = [packed.bitwiseAND(2**half - 1) for packed in sums] + [
        F.shiftright(packed, half) for packed in sums
    ]
    bits = (
        F.shiftleft((count * 2 > F.count("*")).cast("long"), bit)
        for bit, count in enumerate(bit_counts)
    )
    fingerprint = F.aggregate(
        F.array(*bits), F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
    )
    fingerprints = materialize(
        docs.select(
            document_key(id_column, text_column).alias("key"),
            _words(text_column, r"\S+").alias("words"),
        )
        .select(
            "key",
            F.transform(
                starts, lambda start: _hash_ngram(words, start, shingle_size)
            ).alias("hashes"),
        )
        .select("key", F.explode_outer("hashes").alias("hash"))
        .groupBy("key")
        .agg(F.coalesce(fingerprint, F.lit(0)).alias("fingerprint"))
    )
    grouped = assign_group_representatives(
        fingerprints, simhash, partial(_build_bucket_edges, simhash.max_distance)
    )
    return materialize(
        grouped.filter(F.col("key") != F.col("first")).select(
            "key", F.col("first").alias("original")
        )
    )


def find_contaminated_docs(
    docs: DataFrame,
    benchmark_items: DataFrame,
    winnowing: WinnowingConfig = WinnowingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ``key`` of each document that ``drop_contaminated`` drops."""

    def hash_windows(words: Column, width: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - width + 1)
        return F.when(
            width.between(1, F.size(words)),
            F.transform(starts, lambda i: _hash_ngram(words, i, width)),
        )

    item_windows = materialize(
        benchmark_items.select(_words("text", _BENCHMARK_WORD).alias("words"))
        .withColumn("width", F.least(F.size("words"), F.lit(winnowing.window_words)))
        .select(
            "width",
            F.explode(hash_windows(F.col("words"), F.col("width"))).alias("window"),
        )
        .distinct()
    )
    count, widths = item_windows.agg(F.count("*"), F.collect_set("width")).first()

    def hash_all_windows(words: Column) -> Column:
        by_width = F.transform(
            F.lit(widths).cast("array<int>"), lambda width: hash_windows(words, width)
        )
        return F.flatten(F.array_compact(by_width))

    doc_windows = docs.select(
        document_key(id_column, text_column),
        let(_words(text_column, _BENCHMARK_WORD), hash_all_windows),
    )
    doc_windows = doc_windows.toDF("key", "windows").select(
        "key", F.explode_outer("windows").alias("window")
    )
    matches = doc_windows.join(
        F.broadcast(item_windows) if count <= MAX_BROADCAST_WINDOWS else item_windows,
        "window",
        "left_semi",
    )
    return materialize(matches.select("key").distinct())


def _words(text_column: str, pattern: str) -> Column:
    return F.regexp_extract_all(
        F.translate(sanitize_text(text_column), ascii_uppercase, ascii_lowercase),
        F.lit(pattern),
        0,
    )


def _hash_ngram(words: Column, start: Column, length: Column | int) -> Column:
    return F.xxhash64(F.concat_ws(" ", F.slice(words, start, length)))


def _build_bucket_edges(max_distance: int, members: Column) -> Column:
    """Build edges connecting a bucket's near-duplicates: from each member to its neighbours' smallest neighbours."""

    def is_neighbour(left: Column, right: Column) -> Column:
        return F.bit_count(left.bitwiseXOR(right)) <= max_distance

    def build_edges(roots: Column) -> Column:
        def build_member_edges(member: Column, root: Column) -> Column:
            neighbour_roots = F.array_distinct(
                F.filter(roots, lambda _, i: is_neighbour(member, members[i]))
            )
            edges = F.transform(
                neighbour_roots,
                lambda target: F.struct(member.alias("a"), target.alias("b")),
            )
            return F.when(member != root, edges).otherwise(F.array())

        return F.flatten(F.zip_with(members, roots, build_member_edges))

    return let(
        F.transform(
            members,
            lambda x: F.array_min(F.filter(members, lambda y: is_neighbour(x, y))),
        ),
        build_edges,
    )
