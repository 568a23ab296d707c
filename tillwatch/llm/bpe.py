"""BPE encoding and decoding from a JSON tokenizer file, producing the same ids as the ``tokenizers`` library.

The tokenizer tables are broadcast once and texts are encoded map-side, so there is no shuffle. Each Arrow batch is
pre-tokenized into words, merges are applied to the distinct words using rank arrays, and the resulting tokens are
gathered back into the original word order.
"""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tillwatch.llm.arrays import (
    split_bytes,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
)
from tillwatch.llm.characters import SPACE, classify_by_splitting, to_code_points
from tillwatch.llm.frames import make_arrow_udf, broadcast_with_code, sanitize_text
from tillwatch.llm.rank_arrays import MergeTable

# Suffixes that form a single word with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Bytes that a byte-level vocabulary maps to their own code point. The rest map, in order, to code points from 256 up.
_PRINTABLE_BYTES = (
    *range(ord("!"), ord("~") + 1),
    *range(ord("¡"), ord("¬") + 1),
    *range(ord("®"), ord("ÿ") + 1),
)


@dataclass(frozen=True)
class _TokenizerTables:
    classes: np.ndarray
    byte_ids: np.ndarray
    merges: MergeTable
    added: Mapping[bytes, int]
    tokens: pa.Array


class BpeTokenizer:
    """A byte-level BPE tokenizer loaded from a file.

    Files with a normalizer or any other step that would change the token ids are rejected.
    """

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self._tables = broadcast_with_code(spark, _load_tokenizer_tables(path))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. An added token that appears literally in a text maps to its own id."""
        tables: _TokenizerTables = self._tables.value
        data, offsets = flatten_bytes(texts)
        added_spans = _find_added_tokens(tables.added, data, offsets)
        is_word_start = _find_word_starts(
            data, np.concatenate([offsets, added_spans.ravel()]), tables.classes
        )
        for start, end in added_spans:
            is_word_start[start + 1 : end] = False
        boundaries = np.flatnonzero(is_word_start)
        words = split_bytes(data, boundaries, pa.large_binary()).dictionary_encode()
        word_bytes, word_offsets = flatten_bytes(words.dictionary)
        ids, id_offsets = tables.merges.apply(tables.byte_ids[word_bytes], word_offsets)

        added_ids = np.array(
            [tables.added[data[start:end].tobytes()] for start, end in added_spans],
            np.int32,
        )
        added_offsets = len(ids) + 1 + np.arange(len(added_spans))
        ids_by_word = pa.LargeListArray.from_arrays(
            np.append(id_offsets, added_offsets), np.append(ids, added_ids)
        )
        word_indices = words.indices.to_numpy().copy()
        word_indices[np.searchsorted(boundaries, added_spans[:, 0])] = len(
            words.dictionary
        ) + np.arange(len(added_spans))
        token_ids, token_offsets = flatten_lists(ids_by_word.take(word_indices))
        return pa.ListArray.from_arrays(
            token_offsets[np.searchsorted(boundaries, offsets)], token_ids
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        tokens = self._tables.value.tokens
        ids, list_offsets = flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        data, offsets = flatten_bytes(
            tokens.take(
                np.where((ids >= 0) & (ids < len(tokens)), ids, len(tokens) - 1)
            )
        )
        raw_texts = split_bytes(data, offsets[list_offsets], pa.binary())
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts.to_pylist()],
            pa.string(),
        )


def encode_texts(
    docs: DataFrame, tokenizer: BpeTokenizer, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column encoding each full text. Null or empty text yields an empty array.

    No start or end tokens are added, and there is no truncation or padding. Equal-rank merges within a word are applied
    leftmost first. Rows are encoded independently, so duplicate rows and null ids need no special handling.
    """
    # Mark as nondeterministic, or Spark would re-encode the text for each downstream Python UDF that reads the ids.
    encode_udf = make_arrow_udf(
        docs.sparkSession, tokenizer.encode, "array<int>"
    ).asNondeterministic()
    return docs.withColumn("token_ids", encode_udf(sanitize_text(text_column)))


def decode_texts(
    df: DataFrame, tokenizer: BpeTokenizer, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` text column, including special tokens. A null id list yields an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decode_udf = make_arrow_udf(df.sparkSession, tokenizer.decode, "string")
    return df.withColumn("decoded", decode_udf(F.col(ids_column)))


def _find_added_tokens(
    added_tokens: Mapping[bytes, int], data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the start and end offsets of added tokens, using leftmost-longest matching within each text."""
    raw_bytes, spans = data.tobytes(), []
    if present_tokens := sorted(
        (token for token in added_tokens if token in raw_bytes), key=len, reverse=True
    ):
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        spans = [
            match.span()
            for bounds in zip(offsets, offsets[1:])
            for match in pattern.finditer(raw_bytes, *bounds)
        ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _find_word_starts(
    data: np.ndarray, boundaries: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts over all bytes plus the end position. Words never cross the given ``boundaries``.

    A word is a contraction, or a run of letters, numbers or other characters with at most one leading space. A
    whitespace run followed by more text is split before its last character.
    """
    char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    code_points = to_code_points(data.tobytes().decode() + "\0\0\0")
    char_classes = classes[code_points]
    is_boundary = np.zeros(len(code_points), bool)
    is_space = char_classes == SPACE
    is_boundary[np.searchsorted(char_offsets, boundaries)] = True

    is_start = is_boundary.copy()
    is_start[1:] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_start[:-1] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1:]
    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        suffix_indices = apostrophes[:, None] + 1 + np.arange(len(suffix))
        matches = apostrophes[
            (
                (code_points[suffix_indices] == to_code_points(suffix))
                & ~is_boundary[suffix_indices]
            ).all(axis=1)
        ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

    byte_mask = np.zeros(len(data) + 1, bool)
    byte_mask[char_offsets] = is_start[: len(char_offsets)]
    return byte_mask


def _load_tokenizer_tables(path: str | PathLike) -> _TokenizerTables:
    config = json.loads(Path(path).read_bytes())
    if unsupported := _find_unsupported_steps(config):
        raise ValueError(
            f"{path} is not a plain byte-level BPE tokenizer: it has {', '.join(unsupported)}"
        )
    vocabulary = config["model"]["vocab"]
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = {value: value for value in _PRINTABLE_BYTES} | dict(
        enumerate(unprintable, 256)
    )
    byte_ids = np.array(
        [
            vocabulary[chr(code_point)]
            for code_point in sorted(byte_decoder, key=byte_decoder.get)
        ],
        np.int32,
    )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = np.array(
        [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs], np.int32
    ).reshape(-1, 3)
    added_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_token = {
        token_id: token.translate(byte_decoder).encode("latin-1", "replace")
        for token, token_id in vocabulary.items()
    }
    id_to_token |= {token_id: token for token, token_id in added_tokens.items()}
    # Append an empty sentinel token for unknown ids to map to.
    token_bytes = [
        id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 2)
    ]
    tokens = split_bytes(
        b"".join(token_bytes),
        lengths_to_offsets(np.array([len(token) for token in token_bytes])),
        pa.large_binary(),
    )
    return _TokenizerTables(
        classify_by_splitting(_get_word_spans),
        byte_ids,
        MergeTable(merges),
        added_tokens,
        tokens,
    )


def _find_unsupported_steps(config: Mapping) -> list[str]:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    steps = {
        "another model": model.get("type", "BPE") != "BPE",
        "a normaliser": config["normalizer"],
        "another pre-tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        **{option: model.get(option) for option in model_options},
        **{
            option: any(token[option] for token in config["added_tokens"])
            for option in token_options
        },
    }
    return [step for step, is_used in steps.items() if is_used]


def _get_word_spans(text: str) -> list[tuple[int, int]]:
    return [
        span for _, span in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]
