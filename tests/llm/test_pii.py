"""Tests for the CRF against brute-force enumeration and for PII detection on held-out lines. All data is synthetic."""

import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, collect_rows, documents, generate_text
from tests.support import frame
from tillwatch.llm.crf import LinearChainCrf, Sequences
from tillwatch.llm.optimize import minimize
from tillwatch.llm.pii import detect_pii, fit_tagger
from tillwatch.llm.pii_patterns import find_base_spans

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)
TEXT_FRAGMENTS = [
    *"a@.-+ (0é٣",
    "1.2",
    ".255",
    "256.",
    "b.c",
    "4111111111111111",
    "4111 ",
    "+49 30",
    "00000",
]
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def example(seed: int) -> tuple[str, list[tuple[str, int, int]]]:
    rng = random.Random(seed)
    kind, cue, value = rng.choice(
        [
            (
                "telephone",
                "",
                f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}",
            ),
            ("name", "Dear ", generate_text(2, -seed).title()),
            ("secret", "key=", f"{rng.getrandbits(96):024x}"),
            (None, "", f"version {rng.randint(1, 9)}.0 of {rng.randint(1990, 2030)}"),
            (None, "", generate_text(2, -seed).title()),
        ]
    )
    prefix = f"{generate_text(rng.randint(0, 6), seed)} {cue}"
    spans = [(kind, len(prefix), len(prefix + value))] if kind else []
    return f"{prefix}{value} {generate_text(rng.randint(0, 6), (seed, 1))}", spans


@pytest.fixture(scope="module")
def tagger(spark):
    edge_cases = [(None, None), ("", []), ("no kind", [(None, 0, 2), None])]
    return fit_tagger(
        frame(spark, LABELLED_SCHEMA, [*map(example, range(400)), *edge_cases])
    )


@settings(deadline=None, database=None)
@given(st.integers(0, 10**6))
def test_viterbi_and_log_partition_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    offsets = np.array([0, 3, 3, 4, 9, 11])
    sequences = Sequences(rng.integers(1, 5, 11), offsets)
    model = LinearChainCrf(rng.normal(size=(7, 5, 3)), 3 * rng.normal(size=(3, 3)))
    emission_scores = sum(
        weights[symbols] for weights, symbols in zip(model.emissions, sequences.windows)
    )
    best_labels, log_partition = [], 0
    for start, end in pairwise(offsets):
        paths = list(product(range(3), repeat=end - start))
        steps = (enumerate(pairwise((0, *path)), start) for path in paths)
        scores = [
            sum(emission_scores[i, b] + model.transitions[a, b] for i, (a, b) in path)
            for path in steps
        ]
        best_labels += paths[np.argmax(scores)]
        log_partition += np.logaddexp.reduce(np.array(scores, float))
    for chunk_length in (1, 2, 100):
        assert model.viterbi(sequences, chunk_length).tolist() == best_labels
    assert model.forward_backward(sequences)[0] == pytest.approx(log_partition)


def test_viterbi_breaks_ties_by_lowest_label():
    model = LinearChainCrf(
        np.broadcast_to([0.0, 1.0, 1.0], (7, 5, 3)), np.zeros((3, 3))
    )
    assert (
        model.viterbi(Sequences(np.ones(4, int), np.array([0, 4])), 3).tolist()
        == [1] * 4
    )


def test_minimize_converges_or_warns():
    scales = np.arange(1.0, 21.0)

    def quadratic_loss(weights):
        return 1 + scales @ (weights - 3) ** 2, 2 * scales * (weights - 3)

    np.testing.assert_allclose(
        minimize(quadratic_loss, 20, tolerance=1e-12), 3, atol=1e-4
    )
    with pytest.warns(RuntimeWarning, match="still improving"):
        minimize(quadratic_loss, 20, max_steps=2)


def test_minimize_backtracks_when_loss_underflows():
    def underflowing_loss(weights):
        if weights[0] > 12:
            return -np.inf, np.full(1, np.nan)
        return np.hypot(1, weights[0] - 10), (weights - 10) / np.hypot(1, weights - 10)

    assert minimize(underflowing_loss, 1) == pytest.approx([10], abs=0.01)


def test_detects_exact_held_out_spans_and_none_in_edge_case_rows(spark, tagger):
    held_out = {seed: example(seed) for seed in range(1000, 1300)}
    rows = [(seed, text) for seed, (text, _) in held_out.items()]
    actual = collect_rows(detect_pii(documents(spark, rows + EDGE_CASE_ROWS), tagger))
    assert len(actual) == len(held_out) + len(EDGE_CASE_ROWS)
    spans = {
        row["doc_id"]: [
            (span["kind"], span["start"], span["end"]) for span in row["spans"]
        ]
        for row in actual
    }
    assert (
        np.mean([spans[seed] == expected for seed, (_, expected) in held_out.items()])
        > 0.97
    )
    assert not any(row["spans"] for row in actual if row["doc_id"] not in held_out)


def test_keeps_base_spans_and_adds_only_non_overlapping_crf_spans(spark, tagger):
    text = "😀 é +1 (212) 555-0100 or\nshe (212) 555-0199 and ann@example.org"
    (row,) = collect_rows(detect_pii(documents(spark, [(1, text)]), tagger))
    assert [
        (span["kind"], text[span["start"] : span["end"]], span["is_base"])
        for span in row["spans"]
    ] == [
        ("email", "ann@example.org", True),
        ("phone", "+1 (212) 555-0100", True),
        ("telephone", "(212) 555-0199", False),
    ]


def test_detects_all_spans_in_very_long_line(tagger):
    line = "he (212) 555-0199 on " * 50_000
    assert [start for _, _, start, _ in tagger.spans(pa.array([line]))] == list(
        range(3, len(line), 21)
    )


def test_spans_are_independent_of_other_texts_in_batch(tagger):
    assert list(
        tagger.spans(pa.array(["he Dear", "Anble Enre on", "(212)", "555-0199"]))
    ) == [
        (i, *span)
        for i, text in enumerate(["he Dear", "Anble Enre on", "(212)", "555-0199"])
        for _, *span in tagger.spans(pa.array([text]))
    ]


def test_handles_empty_labels_and_documents(spark):
    untrained_tagger = fit_tagger(frame(spark, LABELLED_SCHEMA, []))
    assert list(untrained_tagger.spans(pa.array(["call (212) 555-0199", ""]))) == []
    assert detect_pii(documents(spark, []), untrained_tagger).isEmpty()


def is_valid_match(kind: str, matched_text: str) -> bool:
    digits = re.sub(r"\D", "", matched_text)
    luhn = sum(
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    return {
        "email": True,
        "card": 13 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


@settings(deadline=None, max_examples=1000, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)))
def test_base_spans_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert list(find_base_spans(text)) == [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]


def test_scans_very_long_character_runs_in_linear_time():
    text = f"{'a' * 500_000} @ {'7' * 500_000} {'0' * 5000}1.2.3.4"
    assert [kind for kind, _, _ in find_base_spans(text)] == ["ip"]
