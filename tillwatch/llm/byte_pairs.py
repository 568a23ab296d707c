"""Byte-level BPE encoding over overlapping chunks, and decoding.

Long texts are split into slightly overlapping chunks, which are pre-tokenized in parallel. A chunk may start mid-word,
but a pattern without lookbehind quickly resynchronizes: the later of two adjacent chunks is correct from the first
piece boundary they share, called the sync point (the ``seam`` column). Each chunk then encodes the pieces between its
two sync points. A text that fits in one chunk needs no alignment, so it is encoded map-side without a shuffle.
"""

import base64
from bisect import bisect_right
from collections.abc import Callable
from functools import cached_property, partial
from itertools import accumulate, pairwise
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    split_bytes,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
)
from tillwatch.llm.characters import LETTER, NUMBER, OTHER, SPACE, classify_by_pattern
from tillwatch.llm.frames import (
    make_arrow_udf,
    document_key,
    let,
    sanitize_text,
    with_lookup_columns,
)

# The pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Truncating a chunk can split its last piece in two, e.g. 'll becomes ' and l.
_UNSTABLE_PIECE_COUNT = 2
_MAX_CACHED_PIECES = 500_000

# One character per class that is stable across Unicode versions and not special-cased by any split pattern.
_CLASS_PLACEHOLDERS = {
    LETTER: "\u05d0",
    NUMBER: "\u0660",
    SPACE: "\u2003",
    OTHER: "\u00a7",
}


def _find_class_mismatches() -> dict[int, str]:
    """Map code points that ``regex`` and ``tiktoken`` classify differently to placeholders of the latter's class."""

    def match_with_tiktoken(pattern: str, text: str) -> str:
        ranks = {bytes([value]): value for value in range(256)}
        encoding = tiktoken.Encoding(
            "bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return encoding.decode(encoding.encode_ordinary(text))

    tiktoken_classes = classify_by_pattern(match_with_tiktoken)
    regex_classes = classify_by_pattern(
        lambda pattern, text: "".join(regex.findall(pattern, text))
    )
    return {
        code_point: _CLASS_PLACEHOLDERS[tiktoken_classes[code_point]]
        for code_point in np.flatnonzero(regex_classes != tiktoken_classes).tolist()
    }


class _MergeCache(dict):
    """A cache of each piece's token ids as packed 32-bit integers, computed on first access."""

    def __init__(self, ranks: dict[bytes, int]):
        self._merger = tiktoken.Encoding(
            "pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
        )

    def __missing__(self, piece: str) -> bytes:
        if len(self) > _MAX_CACHED_PIECES:
            self.clear()
        return self.setdefault(
            piece, np.array(self._merger.encode_ordinary(piece), np.int32).tobytes()
        )


class Vocabulary:
    """A BPE vocabulary defined by a rank file (one base64 token and its id per line) and a pre-tokenization pattern.

    The pattern must match every character and must not use lookbehind. Letters, numbers and whitespace are classified
    as in the ``tiktoken`` library. Special tokens are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str | PathLike, pattern: str = SPLIT_PATTERN
    ):
        self._content = spark.sparkContext.broadcast(Path(path).read_bytes())
        self._splitter = regex.compile(pattern)
        self._stand_ins = _find_class_mismatches()
        self._disputed = frozenset(map(chr, self._stand_ins))

    def boundaries(self, overlap: int, chunk_chars: int, chunks: pa.Array) -> pa.Array:
        """Return the piece start offsets in each chunk's leading (``head``) and trailing (``tail``) overlap."""
        overlap_starts = []
        for chunk in chunks.to_pylist():
            starts = lengths_to_offsets(
                np.fromiter(
                    map(len, self._pieces(chunk)[:-_UNSTABLE_PIECE_COUNT]), np.int64
                )
            )
            overlap_starts.append(
                (starts[starts < overlap], starts[starts >= chunk_chars] - chunk_chars)
            )
        return pa.array(
            overlap_starts,
            pa.struct({"head": pa.list_(pa.int64()), "tail": pa.list_(pa.int64())}),
        )

    def encode(self, texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        """Encode each text between the piece boundaries ``start`` and ``stop``, or to its end if ``stop`` is null."""
        encoded = []
        for text, start, stop in zip(
            texts.to_pylist(), starts.to_pylist(), stops.to_pylist()
        ):
            pieces = self._pieces(text, start)
            if stop is not None:
                pieces = pieces[
                    : bisect_right(list(accumulate(map(len, pieces))), stop - start)
                ]
            encoded.append(b"".join(map(self._merged.__getitem__, pieces)))
        offsets = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64) // 4)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), np.int32)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, list_offsets = flatten_lists(id_lists)
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("an id is null or not in the vocabulary")
        data, offsets = flatten_bytes(tokens)
        return split_bytes(data, offsets[list_offsets], pa.binary())

    def _pieces(self, text: str, start: int = 0) -> list[str]:
        if text.isascii() or self._disputed.isdisjoint(text):
            return self._splitter.findall(text, start, concurrent=False)
        lengths = map(
            len,
            self._splitter.findall(
                text.translate(self._stand_ins), start, concurrent=False
            ),
        )
        return [
            text[piece_start:piece_end]
            for piece_start, piece_end in pairwise(accumulate(lengths, initial=start))
        ]

    def _ranks(self) -> dict[bytes, int]:
        fields = self._content.value.split()
        return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))

    @cached_property
    def _merged(self) -> _MergeCache:
        return _MergeCache(self._ranks())

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self._ranks().items()}
        return pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    chunk_chars: int = 32_768,
    overlap: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``token_ids`` column encoding each text. Null or empty text yields an empty array.

    ``chunk_chars`` and ``overlap`` are measured in code points and do not affect the ids. If two adjacent chunks have
    no sync point, which requires a piece about as long as ``overlap``, the rest of that text is encoded in one pass.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError(
            f"the overlap must be from 1 to {chunk_chars}, but is {overlap}"
        )
    # Mark as nondeterministic, or Spark would re-encode the text for each downstream Python UDF that reads the ids.
    encode_udf = make_arrow_udf(
        docs.sparkSession, vocabulary.encode, "array<int>"
    ).asNondeterministic()
    boundaries_udf = make_arrow_udf(
        docs.sparkSession,
        partial(vocabulary.boundaries, overlap, chunk_chars),
        "head array<long>, tail array<long>",
    )
    text = sanitize_text(text_column)
    # Include the id in the join key to avoid skew: keying on text alone sends all copies of a long text to one task.
    key = document_key(id_column, text_column)
    is_long = F.length(text) > chunk_chars
    chunks = (
        docs.filter(is_long)
        .select(key.alias("key"), text.alias("text"))
        .select(
            "key",
            F.posexplode(_split_into_chunks(F.col("text"), chunk_chars, overlap)).alias(
                "number", "chunk"
            ),
        )
        .dropDuplicates(["key", "number"])
    )
    ids_by_key = _merge_chunk_ids(
        chunks.join(
            _align_chunk_boundaries(chunks, boundaries_udf, chunk_chars),
            ["key", "number"],
        ),
        encode_udf,
    )
    long_docs = with_lookup_columns(
        docs.filter(is_long), key, ids_by_key, lambda match: {"token_ids": match["ids"]}
    )
    return (
        docs.filter(~is_long)
        .withColumn("token_ids", _encode_whole_text(encode_udf, text))
        .union(long_docs)
    )


def decode_documents(
    df: DataFrame, vocabulary: Vocabulary, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` binary column. A null id list yields empty bytes, and an unknown id raises an error.

    Token bytes are concatenated without UTF-8 decoding, since a token may hold only part of a character.
    """
    return df.withColumn(
        "decoded",
        make_arrow_udf(df.sparkSession, vocabulary.decode, "binary")(ids_column),
    )


def _encode_whole_text(encode_udf: Callable[..., Column], text: Column) -> Column:
    return encode_udf(text, F.lit(0), F.lit(None).cast("int"))


def _split_into_chunks(text: Column, chunk_chars: int, overlap: int) -> Column:
    def add_overlap(chunks: Column) -> Column:
        return F.transform(
            chunks,
            lambda chunk, i: F.concat_ws(
                "", chunk, F.left(F.get(chunks, i + 1), F.lit(overlap))
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chunk_chars}}}+"), 0), add_overlap
    )


def _align_chunk_boundaries(
    chunks: DataFrame, boundaries_udf: Callable[..., Column], chunk_chars: int
) -> DataFrame:
    """Return each chunk's ``start`` and ``stop`` offsets and whether they align with piece boundaries (``in_step``).

    A sync point is only reliable if all earlier ones were found. After a missing one, chunks are split at their fixed,
    non-overlapping boundaries.
    """
    chunk_window = Window.partitionBy("key").orderBy("number")
    next_head = F.lead("head").over(chunk_window)
    sync_point = F.array_min(F.array_intersect("tail", next_head))
    return (
        chunks.select("key", "number", boundaries_udf("chunk").alias("found"))
        .select("key", "number", "found.*")
        .withColumns({"seam": sync_point, "is_last": next_head.isNull()})
        .withColumn(
            "in_step",
            F.bool_and(F.isnotnull("seam") | F.col("is_last")).over(chunk_window),
        )
        .withColumn("seam", F.when(F.col("in_step"), F.col("seam")).otherwise(0))
        .select(
            "key",
            "number",
            "in_step",
            F.lag("seam", 1, 0).over(chunk_window).alias("start"),
            (F.col("seam") + chunk_chars).alias("stop"),
        )
    )


def _merge_chunk_ids(chunks: DataFrame, encode_udf: Callable[..., Column]) -> DataFrame:
    """Return the ``ids`` of each text: those of its aligned chunks, followed by those of the unaligned remainder."""
    is_aligned = F.col("in_step")
    start = F.col("start")
    stop = F.col("stop")
    encoded = chunks.withColumns(
        {
            "ids": encode_udf(
                F.when(is_aligned, F.col("chunk")).otherwise(""), start, stop
            ),
            "rest": F.when(~is_aligned, F.substring("chunk", start + 1, stop - start)),
        }
    )
    grouped = encoded.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("number", "ids", "rest"))).alias("parts")
    )
    remainder_ids = _encode_whole_text(encode_udf, F.array_join("parts.rest", ""))
    return grouped.select(
        "key", F.concat(F.flatten("parts.ids"), remainder_ids).alias("ids")
    )
