"""Test chunked byte-pair encoding against unchunked tiktoken encoding, including round-trip decoding."""

import base64
import random

import pyarrow as pa
import pytest
import tiktoken

from tests.llm.corpus import EDGE_CASE_ROWS, collect_rows, documents, sort_by_repr
from tests.support import plan_of
from tillwatch.llm.byte_pairs import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_documents,
    encode_documents,
)
from tillwatch.llm.characters import all_characters
from tillwatch.llm.queries import RANKS_FILE, encode_with_checksums, get_tokenizer_path

TEXT_FRAGMENTS = [
    *"  \u00a0\x1caé's😀",
    "  ",
    "\n\n",
    "the",
    "'ll",
    "12",
    "!!",
    "7" * 40,
    " " * 30,
]
# Splits digits into groups of three, so a chunk that starts inside a long number stays misaligned until it ends.
THREE_DIGIT_PATTERN = SPLIT_PATTERN.replace(r" ?\p{N}+", r"\p{N}{1,3}")


def build_reference_encoding(pattern: str) -> tiktoken.Encoding:
    lines = map(bytes.split, get_tokenizer_path(RANKS_FILE).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    ("pattern", "sizes"),
    [
        (SPLIT_PATTERN, {}),
        (SPLIT_PATTERN, {"chunk_chars": 50, "overlap": 50}),
        (THREE_DIGIT_PATTERN, {"chunk_chars": 16, "overlap": 12}),
    ],
    ids=["usual chunks", "small chunks", "chunks that often find no seam"],
)
def test_chunked_encoding_matches_reference_and_round_trips(spark, pattern, sizes):
    rng = random.Random(3)
    rows = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=doc_id)))
        for doc_id in range(150)
    ] + EDGE_CASE_ROWS
    vocabulary = Vocabulary(spark, get_tokenizer_path(RANKS_FILE), pattern)
    reference = build_reference_encoding(pattern)
    actual = collect_rows(
        decode_documents(
            encode_documents(documents(spark, rows), vocabulary, **sizes), vocabulary
        )
    )
    assert sort_by_repr((row["doc_id"], row["text"]) for row in actual) == sort_by_repr(
        rows
    )
    for row in actual:
        assert row["token_ids"] == reference.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_every_code_point_matches_reference_with_and_without_chunking(spark):
    chars = all_characters()
    texts = [
        "".join(f" {char}'s" for char in chars[start : start + 10_000])
        for start in range(0, len(chars), 10_000)
    ]
    vocabulary = Vocabulary(spark, get_tokenizer_path(RANKS_FILE))
    reference = build_reference_encoding(SPLIT_PATTERN)
    docs = documents(spark, enumerate(texts)).repartition(4)
    expected = reference.encode_ordinary_batch(texts)
    for chunk_chars in (50_000, 9_001):
        actual = (
            encode_documents(docs, vocabulary, chunk_chars=chunk_chars)
            .select("doc_id", "token_ids")
            .toArrow()
        )
        assert actual.sort_by("doc_id")["token_ids"].equals(
            pa.chunked_array([expected], actual["token_ids"].type)
        )


def test_empty_input_returns_no_rows(spark):
    assert encode_with_checksums(documents(spark, [])).isEmpty()


def test_token_ids_are_not_recomputed_for_each_consumer(spark):
    assert "on_batch(on_batch(" not in plan_of(
        encode_with_checksums(documents(spark, EDGE_CASE_ROWS))
    )


def test_encodes_whitespace_run_exceeding_regex_backtracking_limit(spark):
    vocabulary = Vocabulary(spark, get_tokenizer_path(RANKS_FILE))
    text = " " * 1_200_000 + "x"
    ids = vocabulary.encode(pa.array([text]), pa.array([0]), pa.array([None]))
    assert vocabulary.decode(ids).to_pylist() == [text.encode()]


def test_decode_concatenates_raw_bytes_and_rejects_unknown_ids(spark):
    vocabulary = Vocabulary(spark, get_tokenizer_path(RANKS_FILE))
    first, *rest = build_reference_encoding(SPLIT_PATTERN).encode_ordinary("😀")
    prefix, decoded_null, suffix = vocabulary.decode(
        pa.array([[first], None, rest])
    ).to_pylist()
    assert (prefix + suffix, decoded_null) == ("😀".encode(), b"") and prefix and suffix
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[10**6]]))
