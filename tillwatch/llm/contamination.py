"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., "Winnowing", 2003).

Each window of words is fingerprinted by its k-gram with the lowest hash. A window shared by two texts selects the same
k-gram in both, so joining on fingerprints finds every shared window. Each candidate match is then expanded in both
directions to the surrounding windows, whose words are compared, so the result is exact despite hash collisions.

The corpus is scanned once and its full text is never shuffled: each fingerprint carries only a few words of context,
and a size-bounded Bloom filter drops nearly all fingerprints that would have no match in the join. A window shared by
many items, such as an instruction, is looked up once. Its items are attached only at the end, using a skew-aware join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import multiset_hash
from tillwatch.llm.arrays import (
    IS_WORD,
    LOWERCASE_TABLE,
    flatten_lines,
    hash_spans,
    offsets_to_parent_indices,
    find_runs,
    splitmix64,
)
from tillwatch.llm.frames import (
    make_arrow_udf,
    document_key,
    sanitize_text,
    with_lookup_columns,
    anti_join_keys,
)
from tillwatch.operators.hot_joins import HotKeys
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.scratch import materialize

# The Bloom filter uses 64 bits per benchmark fingerprint, clamped to between 512 KiB and 32 MiB.
_MIN_SIEVE_WORDS, _MAX_SIEVE_WORDS = 2**16, 2**22
_SIEVE_SHIFTS = (22, 28, 34)

_SEED_FIELDS = "fingerprint: long, width: int, context: string, positions: array<long>"
_SEED = pa.struct(
    {
        "fingerprint": pa.int64(),
        "width": pa.int32(),
        "context": pa.string(),
        "positions": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class WinnowingConfig:
    """Settings for matching passages of ``window_words`` words. Shorter items are matched in full.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. ``gram_words`` does not
    affect results: shorter k-grams produce fewer fingerprints, and longer ones fewer false-positive candidates.
    """

    window_words: int = 10
    gram_words: int = 6

    def __post_init__(self) -> None:
        if min(self.window_words, self.gram_words) < 1:
            raise ValueError("windows and k-grams need at least one word")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    winnowing: WinnowingConfig = WinnowingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Report each document's overlap with the benchmark ``items``, which have ``item_id`` and ``text`` columns.

    The result contains the id, ``n_words``, ``n_hit`` (the number of words inside a shared window), ``spans`` (their
    ``start`` and exclusive ``end`` as zero-based word offsets) and the sorted ``item_ids``. Null or wordless text has
    zero words and matches nothing. Duplicate items count once. An item with a null id contributes to ``n_hit`` and
    ``spans`` but is omitted from ``item_ids``.
    """
    doc_seeds, hits, cohorts = _scan(docs, items, winnowing, id_column, text_column)
    hits = materialize(hits)
    item_ids_by_key = (
        items_met(hits, cohorts)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return with_lookup_columns(
        doc_seeds.select("key", "n_words"),
        F.col("key"),
        _merged(hits).join(item_ids_by_key, "key"),
        lambda match: {
            "n_hit": F.coalesce(match["n_hit"], F.lit(0)).cast("long"),
            "spans": F.coalesce(match["spans"], F.array()),
            "item_ids": F.coalesce(match["item_ids"], F.array()),
        },
    ).select(F.col("key.id").alias(id_column), "n_words", "n_hit", "spans", "item_ids")


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    winnowing: WinnowingConfig = WinnowingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`find_contamination` finds no match."""
    _, hits, _ = _scan(docs, items, winnowing, id_column, text_column)
    return anti_join_keys(
        docs,
        document_key(id_column, text_column),
        materialize(hits.select("key").distinct()),
    )


def items_met(hits: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Join each document ``key`` to every ``item_id`` in each ``cohort`` of items that it matched."""
    sides = {"docs": hits.select("cohort", "key").distinct(), "items": cohorts}
    return HotKeys.among("cohort", **sides).join(sides, inner=["items"])


def _scan(
    docs: DataFrame,
    items: DataFrame,
    winnowing: WinnowingConfig,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's ``key``, ``n_words`` and ``seeds``, the hits, and the ``cohort`` to ``item_id`` mapping.

    A hit is a shared window from ``start`` to ``end``. Its cohort identifies the set of items containing that window.
    """

    def extract_seeds(
        df: DataFrame,
        key: Column,
        column: str,
        widths: Sequence[int],
        sieve: Broadcast | None,
    ) -> DataFrame:
        find_seeds = partial(_find_seeds, winnowing, widths, sieve)
        seeds_udf = make_arrow_udf(
            df.sparkSession,
            find_seeds,
            f"n_words long, seeds array<struct<{_SEED_FIELDS}>>",
        )
        return df.select(
            key.alias("key"), seeds_udf(sanitize_text(column)).alias("found")
        ).select("key", "found.*")

    all_widths = range(1, winnowing.window_words + 1)
    item_seeds = materialize(
        extract_seeds(items, F.col("item_id"), "text", all_widths, None).select(
            "key", F.inline("seeds")
        )
    )
    count, widths = item_seeds.agg(F.count("*"), F.collect_set("width")).first()
    key = document_key(id_column, text_column)
    doc_seeds = materialize(
        extract_seeds(
            docs, key, text_column, widths, _build_bloom_filter(item_seeds, count)
        )
    )

    item_windows = materialize(
        _expand_seeds_to_windows(item_seeds)
        .select("window", F.col("key").alias("item_id"))
        .distinct()
    )
    window_cohorts = materialize(
        item_windows.groupBy("window").agg(multiset_hash("item_id").alias("cohort"))
    )
    hits = (
        lookup_join(
            _expand_seeds_to_windows(doc_seeds.select("key", F.inline("seeds"))),
            window_cohorts,
            "window",
            "inner",
        )
        .withColumn("at", F.explode("positions"))
        .selectExpr(
            "key", "cohort", "at + offset AS start", "at + offset + width AS end"
        )
    )
    return (
        doc_seeds,
        hits,
        lookup_join(item_windows, window_cohorts, "window")
        .select("cohort", "item_id")
        .distinct(),
    )


def _expand_seeds_to_windows(seeds: DataFrame) -> DataFrame:
    """Explode each seed into every ``window`` (fingerprint plus words) around its k-gram, with its word ``offset``."""
    return (
        seeds.withColumn("context", F.split("context", " "))
        .withColumn(
            "offset",
            F.explode(F.sequence(F.lit(0), F.size("context") - F.col("width"))),
        )
        .withColumn(
            "window",
            F.concat_ws(
                " ", "fingerprint", F.slice("context", F.col("offset") + 1, "width")
            ),
        )
    )


def _merged(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent hits per ``key``, using a window function so that large groups can spill."""
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = F.col("start") > F.coalesce("reached", F.lit(-1))
    starts, previous_ends = (
        F.sort_array(F.collect_list(F.when(is_span_start, F.col(column))))
        for column in ("start", "reached")
    )
    spans = F.arrays_zip(starts, F.array_append(previous_ends, F.max("end")))
    return (
        hits.withColumn("reached", F.max("end").over(preceding_rows))
        .groupBy("key")
        .agg(
            F.sum(F.greatest("end", "reached") - F.greatest("start", "reached")).alias(
                "n_hit"
            ),
            spans.cast("array<struct<start: long, end: long>>").alias("spans"),
        )
    )


def _build_bloom_filter(seeds: DataFrame, count: int) -> Broadcast:
    """Build and broadcast a Bloom filter in which each fingerprint sets three bits of one 64-bit word."""
    size = min(max(1 << count.bit_length(), _MIN_SIEVE_WORDS), _MAX_SIEVE_WORDS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
        for shift in _SIEVE_SHIFTS
    )
    nonzero_words = (
        seeds.groupBy(F.col("fingerprint").bitwiseAND(size - 1))
        .agg(F.bit_or(F.expr(mask_sql)))
        .toArrow()
    )
    bloom_filter = np.zeros(size, np.int64)
    bloom_filter[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bloom_filter)


def _bloom_might_contain(sieve: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    words = sieve[fingerprints & (len(sieve) - 1)]
    return np.logical_and.reduce(
        [(words >> ((fingerprints >> shift) & 63)) & 1 for shift in _SIEVE_SHIFTS]
    )


def _find_seeds(
    winnowing: WinnowingConfig,
    widths: Sequence[int],
    sieve: Broadcast | None,
    texts: pa.Array,
) -> pa.Array:
    """Return each text's word count and seeds: fingerprints with their context words and context start positions.

    The context covers every window that can contain the k-gram. Benchmark items, which have no Bloom filter
    (``sieve``), are winnowed only at their own window width. Documents are winnowed at all ``widths``.
    """
    data, offsets = flatten_lines(texts)
    data = LOWERCASE_TABLE[data]
    starts, ends = find_runs(IS_WORD[data])
    word_offsets = np.searchsorted(starts, offsets)
    hashes = hash_spans(data, starts, ends)
    text_indices = offsets_to_parent_indices(word_offsets)
    word_counts = np.diff(word_offsets)
    words_remaining = word_offsets[1:][text_indices] - np.arange(len(starts))
    seeds = [defaultdict(list) for _ in word_counts]
    raw_bytes = data.tobytes()
    for width in widths:
        gram_size = min(width, winnowing.gram_words)
        is_window_start = words_remaining >= width
        if sieve is None:
            is_window_start &= (
                np.minimum(word_counts, winnowing.window_words)[text_indices] == width
            )
        positions, fingerprints = _winnow(hashes, is_window_start, width, gram_size)
        if sieve is not None:
            is_candidate = _bloom_might_contain(sieve.value, fingerprints)
            positions, fingerprints = (
                positions[is_candidate],
                fingerprints[is_candidate],
            )
        for position, fingerprint, text_index in zip(
            positions.tolist(), fingerprints.tolist(), text_indices[positions].tolist()
        ):
            low, high = max(
                position + gram_size - width, word_offsets[text_index]
            ), min(position + width, word_offsets[text_index + 1])
            words = [
                raw_bytes[start:end]
                for start, end in zip(
                    starts[low:high].tolist(), ends[low:high].tolist()
                )
            ]
            seeds[text_index][fingerprint, width, b" ".join(words)].append(
                low - word_offsets[text_index]
            )
    seed_lists = pa.array(
        [
            [(*seed, positions) for seed, positions in text_seeds.items()]
            for text_seeds in seeds
        ],
        pa.list_(_SEED),
    )
    return pa.StructArray.from_arrays(
        [pa.array(word_counts), seed_lists], ["n_words", "seeds"]
    )


def _winnow(
    hashes: np.ndarray, is_window_start: np.ndarray, width: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct positions and signed hashes of each window's minimum k-gram. Ties go to the rightmost."""
    count = len(hashes)
    padded = np.pad(hashes, (0, width))
    gram_hashes = np.zeros(count + width - gram_size, np.uint64)
    for offset in range(gram_size):
        gram_hashes = (
            gram_hashes * np.uint64(0x100000001B3)
            + padded[offset : offset + len(gram_hashes)]
        )
    gram_hashes = splitmix64(gram_hashes).view(np.int64)
    min_hashes = gram_hashes[:count]
    min_offsets = np.zeros(count, np.int64)
    for offset in range(1, width - gram_size + 1):
        min_hashes = np.minimum(min_hashes, gram_hashes[offset : offset + count])
        min_offsets = np.maximum(
            min_offsets, offset * (min_hashes == gram_hashes[offset : offset + count])
        )
    min_positions = np.flatnonzero(is_window_start) + min_offsets[is_window_start]
    positions = min_positions[np.diff(min_positions, prepend=-1) > 0]
    return positions, gram_hashes[positions]
