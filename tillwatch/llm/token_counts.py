"""Cached token counting: each distinct text is tokenized once, within and across runs.

The cache is an append-only Parquet table of text SHA-256, tokenizer version and token count, partitioned by version.
Each row is valid independently of the others, so interrupted or concurrent runs cannot corrupt it.
"""

import hashlib
from collections.abc import Callable
from functools import cached_property, partial
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.arrays import split_bytes, flatten_bytes, lengths_to_offsets
from tillwatch.llm.frames import make_arrow_udf, sanitize_text
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.files import SharedPath
from tillwatch.sources.scratch import materialize, new_checkpoint_path

CACHE_SCHEMA = "digest binary, n_tokens long, tokenizer string"

_LIBRARIES = {".json": tokenizers, ".model": sentencepiece}
_MAX_CACHED_WORDS = 500_000


class TokenCounter:
    """Count tokens with the library matching the tokenizer file: tokenizers for .json, sentencepiece for .model.

    No special tokens are added, and truncation and padding are disabled. Special-token strings within a text get the
    library's default handling. ``version`` is a hash of the file content and the library name and version.
    """

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self._suffix = Path(path).suffix
        if self._suffix not in _LIBRARIES:
            raise ValueError(
                f"a tokenizer file ends in {' or '.join(_LIBRARIES)}, unlike {path}"
            )
        library = _LIBRARIES[self._suffix]
        content = Path(path).read_bytes()
        self.version = hashlib.sha256(
            f"{library.__name__} {library.__version__} ".encode() + content
        ).hexdigest()
        self._content = spark.sparkContext.broadcast(content)

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(self._count(texts), pa.int64())

    @cached_property
    def _count(self) -> Callable[[pa.Array], list[int] | np.ndarray]:
        if self._suffix == ".model":
            model = sentencepiece.SentencePieceProcessor(
                model_proto=self._content.value
            )
            return lambda texts: [len(model.encode(text)) for text in texts.to_pylist()]
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def count(text: str) -> int:
            return len(tokenizer.encode(text, add_special_tokens=False))

        if _splits_before_spaces(tokenizer):
            return partial(_count_by_words, count, {})
        return lambda texts: list(map(count, texts.to_pylist()))


def count_tokens(
    docs: DataFrame,
    tokenizer: str | PathLike,
    cache: str | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, UTF-8 ``n_bytes`` and ``n_tokens``, appending cache misses to the ``cache`` directory.

    If no cache is given, a new one is created in the shared directory. Normalization preserves token counts: null
    becomes an empty string with 0 tokens, and invalid bytes become U+FFFD. Ids may be null or duplicated, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    cache = cache or new_checkpoint_path(spark, "token-counts")
    counter = TokenCounter(spark, tokenizer)
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    ).withColumns(
        {"digest": F.unhex(F.sha2("text", 256)), "tokenizer": F.lit(counter.version)}
    )
    cache_key = ["digest", "tokenizer"]
    doc_keys = materialize(
        texts.select(
            "id", *cache_key, F.octet_length("text").cast("long").alias("n_bytes")
        )
    )
    misses = materialize(
        doc_keys.select(cache_key)
        .distinct()
        .join(_read_cache(spark, cache, counter), cache_key, "left_anti")
    )
    if not misses.isEmpty():
        # Deduplicate before the shuffle to avoid skew: even a heavily repeated text yields only one row per task.
        uncached_texts = texts.dropDuplicates(["digest"]).join(
            misses, "digest", "left_semi"
        )
        new_counts = uncached_texts.select(
            "digest", make_arrow_udf(spark, counter, "long")("text").alias("n_tokens")
        )
        new_counts.write.parquet(f"{cache}/tokenizer={counter.version}", mode="append")
    counts = (
        _read_cache(spark, cache, counter)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    return lookup_join(doc_keys, counts, "digest").select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens"
    )


def _read_cache(spark: SparkSession, cache: str, counter: TokenCounter) -> DataFrame:
    """Read a snapshot of this tokenizer's cache partition."""
    partition_path = SharedPath(spark, cache) / f"tokenizer={counter.version}"
    reader = spark.read.schema(CACHE_SCHEMA)
    return (
        reader.option("basePath", cache).parquet(str(partition_path))
        if partition_path.exists()
        else reader.parquet()
    )


def _splits_before_spaces(tokenizer: tokenizers.Tokenizer) -> bool:
    """Return whether a space after a visible character always starts a new token, as in a plain byte-level model."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(" " in token.content or token.rstrip for token in added_tokens)
    )


def _count_by_words(
    count: Callable[[str], int], known: dict[str, int], texts: pa.Array
) -> np.ndarray:
    """Sum per-word token counts for each text, tokenizing only words not already cached in ``known``."""
    if len(known) > _MAX_CACHED_WORDS:
        known.clear()
    data, offsets = flatten_bytes(texts)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
    )
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = split_bytes(data, word_offsets, pa.large_string()).dictionary_encode()
    counts = [
        known.get(word) or known.setdefault(word, count(word))
        for word in words.dictionary.to_pylist()
    ]
    return np.diff(
        lengths_to_offsets(np.array(counts, np.int64)[words.indices.to_numpy()])[
            np.searchsorted(word_offsets, offsets)
        ]
    )
