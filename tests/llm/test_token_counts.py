"""Tests that cached token counts match those of the tokenizer libraries."""

from collections.abc import Callable

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, collect_rows, documents, sort_by_repr
from tillwatch.llm.queries import TOKENIZER_FILE, get_tokenizer_path
from tillwatch.llm.token_counts import TokenCounter, count_tokens

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\x1c",
    "a",
    "Zé",
    "'s",
    "'",
    "1",
    "!",
    "😀",
    "<|endoftext|>",
    "<|end",
]


def get_reference_counter(filename: str) -> Callable[[str], int]:
    if filename.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(
            model_file=str(get_tokenizer_path(filename))
        )
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(filename)))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def test_counts_match_reference_for_tokenizers_sharing_a_cache(spark, tmp_path):
    for filename in (TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"):
        reference_counter = get_reference_counter(filename)
        actual = collect_rows(
            count_tokens(
                documents(spark, EDGE_CASE_ROWS),
                get_tokenizer_path(filename),
                str(tmp_path),
            )
        )
        assert sort_by_repr(tuple(row.values()) for row in actual) == sort_by_repr(
            (doc_id, len((text or "").encode()), reference_counter(text or ""))
            for doc_id, text in EDGE_CASE_ROWS
        )


def test_encodes_and_appends_only_distinct_cache_misses(spark, tmp_path):
    def get_token_counts(*texts: str) -> list[int]:
        counts_df = count_tokens(
            documents(spark, enumerate(texts)),
            get_tokenizer_path(TOKENIZER_FILE),
            str(tmp_path),
        )
        return [row.n_tokens for row in sorted(counts_df.collect())]

    assert get_token_counts() == []
    assert get_token_counts("one", "one", "one two") == [1, 1, 2]
    assert get_token_counts("one two", "one two three") == [2, 3]
    cache_files = set(tmp_path.rglob("*.parquet"))
    assert get_token_counts("one two three", "one") == [3, 1]
    assert set(tmp_path.rglob("*.parquet")) == cache_files
    assert sorted(
        row.n_tokens for row in spark.read.parquet(str(tmp_path)).collect()
    ) == [1, 2, 3]


def test_per_word_counts_match_whole_text_counts(spark):
    counter = TokenCounter(spark, get_tokenizer_path(TOKENIZER_FILE))
    reference_counter = get_reference_counter(TOKENIZER_FILE)

    @settings(deadline=None, max_examples=300, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_counts_match(texts: list[str]) -> None:
        assert counter(pa.array(texts)).to_pylist() == list(
            map(reference_counter, texts)
        )

    assert_counts_match()


def test_rejects_unsupported_tokenizer_file_extension(spark):
    with pytest.raises(ValueError, match=".json or .model"):
        TokenCounter(spark, "vocabulary.txt")
