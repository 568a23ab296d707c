"""PII detection that combines strict regex patterns with a conditional random field (CRF) over word shapes.

The patterns match well-formed values such as addresses and card numbers. The CRF learns the rest from a small labelled
table: national phone numbers, spelled-out addresses, names after a greeting, passwords. Each token is represented only
by its shape, such as "four digits, no preceding space", except for cue words that often occur near a labelled span.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Set
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    IS_SYMBOL,
    IS_WORD,
    split_bytes,
    flatten_lines,
    lengths_to_offsets,
)
from tillwatch.llm.crf import CONTEXT_RADIUS, LinearChainCrf, Sequences
from tillwatch.llm.frames import make_arrow_udf, deterministic_sample, sanitize_text
from tillwatch.llm.pii_patterns import find_base_spans

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, is_base: boolean>>"

_SPAN = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "is_base": pa.bool_()}
)
_HEX = re.compile(r"[0-9a-fA-F]+")
_UNKNOWN_ID = 1


def word_shape(token: str) -> str:
    """Return a token's character class and length bucket (exact length for numbers). Punctuation is returned as is."""
    if token.isdigit():
        return f"<digits {min(len(token), 20)}>"
    if token.isalpha():
        case = (
            "lower"
            if token.islower()
            else "title" if token.istitle() else "upper" if token.isupper() else "mixed"
        )
    elif len(token) == 1:
        return token
    else:
        case = (
            "hex" if _HEX.fullmatch(token) else "code" if token.isalnum() else "other"
        )
    return f"<{case} {min(len(token).bit_length(), 6)}>"


class TokenBatch:
    """A batch of texts tokenized into words and single punctuation marks, with one sequence per line."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_lines(texts)
        in_word, is_punct = IS_WORD[data], IS_SYMBOL[data]
        starts = np.flatnonzero(is_punct | in_word & ~np.roll(in_word, 1))
        ends = np.flatnonzero(is_punct | in_word & ~np.roll(in_word, -1)) + 1
        words = split_bytes(
            data[in_word | is_punct],
            lengths_to_offsets(ends - starts),
            pa.large_string(),
        ).dictionary_encode()
        self.words = words.dictionary.to_pylist()
        self.word_numbers = words.indices.to_numpy()
        self.is_glued = starts == np.roll(ends, 1)
        self.line_offsets = np.searchsorted(
            starts, np.append(0, np.flatnonzero(data == ord("\n")))
        )
        # Convert byte offsets to code point offsets, relative to the start of the batch.
        code_point_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
        self.starts, self.ends, self.text_offsets = map(
            code_point_offsets.take, (starts, ends, offsets)
        )

    def shapes(self, cues: Set[str]) -> list[str]:
        """Return the CRF feature for each distinct word: its lowercase form if it is a cue, otherwise its shape."""
        return [
            lower if (lower := word.lower()) in cues else word_shape(word)
            for word in self.words
        ]

    def sequences(self, cues: Set[str], shape_ids: dict[str, int]) -> Sequences:
        """Encode the lines as CRF sequences. Each shape has two symbols: with and without preceding whitespace."""
        word_shape_ids = np.array(
            [shape_ids.get(shape, _UNKNOWN_ID) for shape in self.shapes(cues)], np.int32
        )
        return Sequences(
            2 * word_shape_ids[self.word_numbers] + self.is_glued, self.line_offsets
        )


@dataclass(frozen=True)
class SpanTagger:
    """A fitted CRF with BIO labels: 0 is outside any span, ``2n + 1`` begins kind ``n`` and ``2n + 2`` continues it."""

    kinds: list[str]
    cues: frozenset[str]
    shape_numbers: dict[str, int]
    chain: LinearChainCrf

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
        """Yield the text index, kind, start and exclusive end of each predicted span."""
        tokens = TokenBatch(texts)
        labels = self.chain.viterbi(tokens.sequences(self.cues, self.shape_numbers))
        kind_ids = (labels - 1) // 2
        is_continuation = np.append(
            (labels % 2 == 0) & (kind_ids == np.roll(kind_ids, 1)), False
        )
        is_continuation[tokens.line_offsets] = False
        first_idx, last_idx = (
            np.flatnonzero((labels > 0) & ~mask)
            for mask in (is_continuation[:-1], is_continuation[1:])
        )
        for kind_id, start, end in zip(
            kind_ids[first_idx], tokens.starts[first_idx], tokens.ends[last_idx]
        ):
            text_idx = np.searchsorted(tokens.text_offsets, start, "right") - 1
            yield text_idx, self.kinds[kind_id], start - tokens.text_offsets[
                text_idx
            ], end - tokens.text_offsets[text_idx]


def fit_tagger(
    labelled: DataFrame,
    *,
    max_examples: int = 5_000,
    min_cue_count: int = 8,
    penalty: float = 0.1,
) -> SpanTagger:
    """Fit a CRF on up to ``max_examples`` rows, each a short ``text`` and its ``spans`` (``kind``, ``start``, ``end``).

    Offsets are in code points, with exclusive ends. A word is a cue if it occurs within three tokens of a span at least
    ``min_cue_count`` times. Null spans are ignored. If the table has no spans, the tagger predicts none.
    """
    examples = labelled.select(sanitize_text("text").alias("text"), "spans")
    sample = (
        deterministic_sample(examples, F.struct("text", "spans"), max_examples)
        .toArrow()
        .sort_by("text")
    )
    tokens = TokenBatch(sample["text"].combine_chunks())
    spans = [
        (span["kind"], offset + span["start"], offset + span["end"])
        for offset, text_spans in zip(tokens.text_offsets, sample["spans"].to_pylist())
        for span in text_spans or ()
        if span and None not in (span["kind"], span["start"], span["end"])
    ]
    kinds = sorted({kind for kind, _, _ in spans})
    labels = np.zeros(len(tokens.starts), np.int64)
    context_counts: Counter[str] = Counter()
    for kind, start, end in spans:
        first, stop = np.searchsorted(tokens.ends, start, "right"), np.searchsorted(
            tokens.starts, end
        )
        labels[first:stop] = (
            2 * kinds.index(kind) + 1 + (np.arange(first, stop) > first)
        )
        context_counts.update(
            tokens.words[word_id].lower()
            for word_id in tokens.word_numbers[
                max(first - CONTEXT_RADIUS, 0) : stop + CONTEXT_RADIUS
            ]
        )
    cues = frozenset(
        word
        for word, count in context_counts.items()
        if count >= min_cue_count and word.isalpha()
    )
    shape_ids = {
        shape: shape_id
        for shape_id, shape in enumerate(
            sorted(set(tokens.shapes(cues))), _UNKNOWN_ID + 1
        )
    }
    n_symbols = 2 * (len(shape_ids) + _UNKNOWN_ID + 1)
    crf = LinearChainCrf.fit(
        tokens.sequences(cues, shape_ids),
        labels,
        n_symbols,
        2 * len(kinds) + 1,
        penalty,
    )
    return SpanTagger(kinds, cues, shape_ids, crf)


def detect_pii(
    docs: DataFrame, tagger: SpanTagger, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``spans`` column listing the PII in each text: ``kind``, ``start``, ``end`` and ``is_base``.

    Offsets are in code points, with exclusive ends. Base spans (regex matches) come first and are always kept,
    followed by the CRF spans that overlap none of them. Each group is ordered by kind, then start. A null or empty
    text has no spans. Does not shuffle.
    """
    detect_udf = make_arrow_udf(
        docs.sparkSession, partial(_detect_spans_batch, tagger), SPANS_TYPE
    )
    return docs.withColumn("spans", detect_udf(sanitize_text(text_column)))


def _detect_spans_batch(tagger: SpanTagger, texts: pa.Array) -> pa.Array:
    predicted_spans: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
    for text_idx, kind, start, end in tagger.spans(texts):
        predicted_spans[text_idx].append((kind, start, end))
    return pa.array(
        map(_merge_spans, texts.to_pylist(), predicted_spans), pa.list_(_SPAN)
    )


def _merge_spans(
    text: str, learnt: list[tuple[str, int, int]]
) -> list[tuple[str, int, int, bool]]:
    spans, covered = [], np.zeros(len(text), bool)
    for kind, start, end in find_base_spans(text):
        spans.append((kind, start, end, True))
        covered[start:end] = True
    return spans + [
        (kind, start, end, False)
        for kind, start, end in sorted(learnt)
        if not covered[start:end].any()
    ]
