"""Fuzzy matching by Levenshtein distance: the fewest insertions, deletions and substitutions of single code points.

Blocking follows Li et al., "Pass-Join" (2011). If an entry is split into k + 1 segments, any k edits leave at least one
segment intact, with a bounded shift. An equi-join on segments therefore generates candidates with no false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.hot_joins import HotKeys
from tillwatch.sources.scratch import materialize


def edit_distance_join(
    texts_df: DataFrame, entries_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return the distinct ``text`` and ``entry`` pairs within ``max_distance``, with their ``distance``.

    Both inputs must have a single column and may be of any size. Nulls never match. Segments that are frequent on both
    sides are salted across tasks.
    """
    if max_distance < 0:
        raise ValueError("the distance must not be negative")
    max_edits = max_distance
    explode_parts = f"explode(sequence(0, {max_edits})) AS part"
    start, end = (
        f"({part} * size DIV {max_edits + 1})" for part in ("part", "(part + 1)")
    )

    def segment_hash_sql(column: str, shift: str) -> str:
        return f"xxhash64(size, part, substr({column}, {start} + {shift} + 1, {end} - {start})) AS segment"

    entry_parts_df = (
        entries_df.toDF("entry")
        .dropna()
        .distinct()
        .selectExpr("entry", "length(entry) AS size", explode_parts)
    )
    # At least one intact segment has no more edits than segments both before and after it, which bounds its shift.
    probes_df = (
        texts_df.toDF("text")
        .dropna()
        .distinct()
        .selectExpr("text", "length(text) AS length")
        .selectExpr(
            "*",
            f"explode(sequence(greatest(length - {max_edits}, 0), length + {max_edits})) AS size",
        )
        .selectExpr("*", explode_parts)
        .selectExpr("*", "explode(sequence(-part, part)) AS shift")
        .filter(
            f"abs(length - size - shift) <= {max_edits} - part AND {start} + shift >= 0 AND {end} + shift <= length"
        )
    )
    sides = {
        "texts": probes_df.selectExpr(segment_hash_sql("text", "shift"), "text"),
        "entries": entry_parts_df.selectExpr(segment_hash_sql("entry", "0"), "entry"),
    }
    candidates_df = HotKeys.among("segment", **sides).join(sides, inner=["entries"])
    distances_df = candidates_df.select(
        "text", "entry", F.levenshtein("text", "entry", max_edits).alias("distance")
    )
    return distances_df.filter("distance >= 0").distinct()


def find_nearest_entries(
    texts_df: DataFrame, dictionary: Sequence[str], blocking_distance: int = 2
) -> DataFrame:
    """Return each distinct non-null ``text`` with its nearest ``entry``, their ``distance`` and an ``is_tied`` flag.

    Ties go to the first entry in code point order. Texts within ``blocking_distance`` of an entry are resolved by
    :func:`edit_distance_join`, and only the rest are compared with every entry. ``blocking_distance`` therefore affects
    performance but not results.
    """
    if not dictionary:
        raise ValueError("the dictionary has no entries")
    texts_df = texts_df.toDF("text").dropna().distinct()
    entries_array = F.lit(sorted(set(dictionary)))
    matched_df = materialize(
        edit_distance_join(
            texts_df,
            texts_df.sparkSession.tvf.explode(entries_array),
            blocking_distance,
        )
    )
    fallback_pairs_df = texts_df.join(matched_df, "text", "left_anti").select(
        "text", F.explode(entries_array).alias("entry")
    )
    distances_df = matched_df.union(
        fallback_pairs_df.withColumn("distance", F.levenshtein("text", "entry"))
    )
    first_match = F.min(F.struct("distance", "entry"))
    last_match = F.max(F.struct(F.negative("distance"), "entry"))
    nearest_df = distances_df.groupBy("text").agg(
        first_match.alias("first"), last_match.alias("last")
    )
    return nearest_df.selectExpr(
        "text", "first.entry", "first.distance", "first.entry <> last.entry AS is_tied"
    )
