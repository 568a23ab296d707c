"""Test rank-array BPE against the tokenizers library and a naive implementation that merges one pair at a time."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, collect_rows, documents, sort_by_repr
from tests.support import plan_of
from tillwatch.llm.arrays import lengths_to_offsets
from tillwatch.llm.bpe import BpeTokenizer, decode_texts, encode_texts
from tillwatch.llm.characters import all_characters
from tillwatch.llm.queries import TOKENIZER_FILE, get_tokenizer_path
from tillwatch.llm.rank_arrays import MAX_SCANNED_BYTES, MergeTable

# Synthetic fragments covering every branch of the split pattern, plus complete and partial special tokens.
TEXT_FRAGMENTS = [
    *"   \t\n\u00a0\x1c\x85''stlvredmaé1٣😀!\0",
    "'ll",
    "'re",
    "the",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER_FILE)))


@pytest.fixture(scope="module")
def tokenizer(spark) -> BpeTokenizer:
    return BpeTokenizer(spark, get_tokenizer_path(TOKENIZER_FILE))


def encode_with_reference(reference: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoded.ids
        for encoded in reference.encode_batch_fast(texts, add_special_tokens=False)
    ]


def test_edge_case_rows_match_reference_and_round_trip(spark, library, tokenizer):
    result = decode_texts(
        encode_texts(documents(spark, EDGE_CASE_ROWS), tokenizer), tokenizer
    )
    actual = collect_rows(result)
    texts = [row["text"] or "" for row in actual]
    assert sort_by_repr((row["doc_id"], row["text"]) for row in actual) == sort_by_repr(
        EDGE_CASE_ROWS
    )
    assert [row["token_ids"] for row in actual] == encode_with_reference(library, texts)
    assert [row["decoded"] for row in actual] == texts
    assert "Exchange" not in plan_of(result)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_empty_input_produces_no_tokens(spark, tokenizer, rows):
    actual = collect_rows(
        decode_texts(encode_texts(documents(spark, rows), tokenizer), tokenizer)
    )
    assert [(row["token_ids"], row["decoded"]) for row in actual] == [([], "")] * len(
        rows
    )


def test_pre_tokenization_matches_reference_and_respects_text_boundaries(
    library, tokenizer
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9))) for _ in range(30_000)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )


def test_character_class_matches_reference_for_every_code_point(library, tokenizer):
    # Whether the 's suffix is split off identifies symbols; the merges on either side distinguish letters from numbers.
    chars = all_characters()
    texts = [
        "".join(f" {char}'s" for char in chars[start : start + 4096])
        for start in range(0, len(chars), 4096)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )


def test_long_words_match_reference(library, tokenizer):
    rng = random.Random(2)
    sizes = (MAX_SCANNED_BYTES - 1, MAX_SCANNED_BYTES, MAX_SCANNED_BYTES + 1, 20_001)
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for size in sizes
        for alphabet in ("a", "=-", "01", "etaoinshé", " ")
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )


@pytest.mark.parametrize("seed", range(5))
def test_merge_table_applies_lowest_rank_first_and_breaks_ties_leftmost(seed):
    rng = random.Random(seed)
    merges = [
        (rng.randrange(merged_id), rng.randrange(merged_id), merged_id)
        for merged_id in range(3, 25)
    ]
    rng.shuffle(merges)
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}

    def apply_merges_naively(parts: list[int]) -> list[int]:
        while candidates := [
            (ranks[pair], pos)
            for pos, pair in enumerate(zip(parts, parts[1:]))
            if pair in ranks
        ]:
            rank, pos = min(candidates)
            parts = [*parts[:pos], merges[rank][2], *parts[pos + 2 :]]
        return parts

    words = [
        rng.choices(range(3), k=rng.choice([0, 1, 2, 5, 9, 30, 300]))
        for _ in range(100)
    ]
    symbols = np.array([symbol for word in words for symbol in word])
    tokens, offsets = MergeTable(np.array(merges)).apply(
        symbols, lengths_to_offsets(np.array([len(word) for word in words]))
    )
    assert [part.tolist() for part in np.split(tokens, offsets[1:-1])] == [
        apply_merges_naively(word) for word in words
    ]


def test_decoding_arbitrary_ids_matches_reference(library, tokenizer):
    rng = random.Random(3)
    id_lists = [
        rng.choices([*range(94, 256), 50256, 50257, 10**6, 995], k=rng.randrange(6))
        for _ in range(3000)
    ]
    assert tokenizer.decode(pa.array(id_lists)).to_pylist() == library.decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert tokenizer.decode(pa.array([None, [None, -1, 995]])).to_pylist() == [
        "",
        " world",
    ]


def test_rejects_tokenizer_with_unsupported_normalizer(spark, tmp_path):
    config = json.loads(get_tokenizer_path(TOKENIZER_FILE).read_bytes()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lower.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="a normaliser"):
        BpeTokenizer(spark, tmp_path / "lower.json")
