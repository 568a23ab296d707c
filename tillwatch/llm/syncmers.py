"""Document fingerprinting with closed syncmers (Edgar, "Syncmers are more sensitive than minimizers", 2021).

A k-mer is a sequence of ``k`` consecutive symbols. It is an anchor if its lowest-hashing s-mer (``s`` consecutive
symbols) is its first or last one. Selection depends only on the k-mer itself, so a passage has the same anchors
wherever it appears, and any ``k - s`` consecutive k-mers include at least one anchor. All operations are row-level
Spark SQL expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.frames import let, sanitize_text

# Thai, Chinese and Japanese are written without spaces, so each of their characters is treated as a word.
WORD_PATTERN = r"[^\s\x{0E00}-\x{0E7F}\x{2E80}-\x{9FFF}]++|\S"
CHARACTER_PATTERN = r"(?s)."


@dataclass(frozen=True)
class Syncmers:
    """Anchor selection settings. Text is tokenized by the Java regex ``symbols``, and unmatched text is ignored."""

    k: int = 8
    s: int = 2
    symbols: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError(
                f"s must be from 1 to k - 1, but k is {self.k} and s is {self.s}"
            )

    def anchors(self, text: Column | str) -> Column:
        """Return a text's fingerprint: the ``hash`` and zero-based symbol ``position`` of each anchor, in order.

        A text too short to have an anchor, including an empty or null one, gets a single anchor for all its symbols.
        If several s-mers tie for the lowest hash, the k-mer is an anchor as long as its first or last is among them.
        """

        def extract_anchors(symbols: Column) -> Column:
            starts = _positions(F.size(symbols) - self.s + 1)
            smer_hashes = F.transform(
                starts,
                lambda pos: F.xxhash64(*(symbols[pos + i] for i in range(self.s))),
            )
            fallback = F.array(_make_anchor(F.xxhash64(symbols), F.lit(0)))
            return let(
                let(smer_hashes, self._closed),
                lambda arr: F.when(F.size(arr) > 0, arr).otherwise(fallback),
            )

        return let(
            F.regexp_extract_all(sanitize_text(text), F.lit(self.symbols), 0),
            extract_anchors,
        )

    def _closed(self, smer_hashes: Column) -> Column:
        """Return the closed syncmers as anchors, given the hash of the s-mer starting at each position."""
        last = self.k - self.s

        def is_closed(pos: Column) -> Column:
            min_hash = F.least(*(smer_hashes[pos + i] for i in range(last + 1)))
            return F.least(smer_hashes[pos], smer_hashes[pos + last]) == min_hash

        def build_anchor(pos: Column) -> Column:
            return _make_anchor(
                F.xxhash64(
                    *(smer_hashes[pos + i] for i in (*range(0, last, self.s), last))
                ),
                pos,
            )

        return F.transform(
            F.filter(_positions(F.size(smer_hashes) - last), is_closed), build_anchor
        )


def fingerprint_documents(
    docs: DataFrame, syncmers: Syncmers = Syncmers(), *, text_column: str = "text"
) -> DataFrame:
    """Add an ``anchors`` column to ``docs``; see :meth:`Syncmers.anchors`. Identical texts get identical anchors."""
    return docs.withColumn("anchors", syncmers.anchors(text_column))


def matching_positions(anchors: Column, other: Column) -> Column:
    """Return each shared anchor's first ``position`` in ``anchors`` and first ``other_position`` in ``other``."""
    # Negated positions sort in reverse just before those of ``other``, making the two first occurrences adjacent.
    negated = F.transform(
        anchors, lambda anchor: _make_anchor(anchor["hash"], -1 - anchor["position"])
    )

    def extract_pairs(merged: Column) -> Column:
        def is_match(i: Column) -> Column:
            left, right = merged[i], merged[i + 1]
            return (
                (left["hash"] == right["hash"])
                & (left["position"] < 0)
                & (right["position"] >= 0)
            )

        def build_pair(i: Column) -> Column:
            position = -1 - merged[i]["position"]
            other_position = merged[i + 1]["position"]
            return F.struct(
                position.alias("position"), other_position.alias("other_position")
            )

        return F.transform(
            F.filter(_positions(F.size(merged) - 1), is_match), build_pair
        )

    has_overlap = F.arrays_overlap(anchors["hash"], other["hash"])
    return F.when(
        has_overlap, let(F.sort_array(F.concat(negated, other)), extract_pairs)
    ).otherwise(F.array())


def fingerprint_similarity(anchors: Column, other: Column) -> Column:
    """Return the fraction of two fingerprints' distinct anchors that align: 1 for identical texts, 0 for unrelated.

    A shared anchor aligns if its position is unchanged, or if another anchor has the same shift, as in a copied
    passage. An anchor with a unique nonzero shift is just a common phrase and does not count.
    """

    def count_aligned(shifts: Column) -> Column:
        def is_aligned(shift: Column, i: Column) -> Column:
            return (
                (shift == 0)
                | (shift == F.get(shifts, i - 1))
                | (shift == F.get(shifts, i + 1))
            )

        return F.size(F.filter(shifts, is_aligned))

    deltas = F.transform(
        matching_positions(anchors, other),
        lambda pair: pair["other_position"] - pair["position"],
    )
    return let(F.sort_array(deltas), count_aligned) / F.size(
        F.array_union(anchors["hash"], other["hash"])
    )


def fingerprint_digest(anchors: Column) -> Column:
    """Return the 32-character MD5 hex digest of the anchor hashes and positions, for quick equality checks."""
    return F.md5(
        F.concat(anchors["hash"].cast("string"), anchors["position"].cast("string"))
    )


def _make_anchor(hash_value: Column, position: Column) -> Column:
    return F.struct(hash_value.alias("hash"), position.alias("position"))


def _positions(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())
