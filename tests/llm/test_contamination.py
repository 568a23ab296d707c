"""Test winnowing-based contamination detection against a brute-force n-gram search."""

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_rows,
    documents,
    sort_by_repr,
    generate_text,
    words,
)
from tests.support import frame, largest_task_share
from tillwatch.llm import contamination
from tillwatch.llm.contamination import WinnowingConfig, find_contamination


def reference_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(
    doc_id: int | None, text: str | None, items: list[tuple]
) -> tuple:
    doc_words = reference_words(text)
    hits = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, reference_words(item_text)) for item_id, item_text in items
    ):
        width = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if item_words
        }
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + width]) in ngrams:
                hits.update(range(i, i + width))
                matched_item_ids.add(item_id)
    starts = sorted(i for i in hits if i - 1 not in hits)
    ends = sorted(i + 1 for i in hits if i + 1 not in hits)
    spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
    return doc_id, len(doc_words), len(hits), spans, sorted(matched_item_ids - {None})


@pytest.mark.parametrize("gram_words", [1, 6, 10])
def test_contamination_matches_brute_force(spark, gram_words):
    rng = random.Random(5)
    question = words(40, "question")

    def generate_repetitive_text(count: int) -> str:
        return " ".join(rng.choices("abc", [8, 2, 1], k=count))

    items = [
        (item_id, generate_repetitive_text(rng.choice([4, 7, 9, 10, 11, 25])))
        for item_id in range(12)
    ]
    items += [(100, " ".join(question))] * 2 + [
        (101, "TWO"),
        (102, None),
        (103, "?!"),
        (None, generate_text(30, "no id")),
    ]
    rows = [
        (doc_id, generate_repetitive_text(doc_id)) for doc_id in range(40)
    ] + EDGE_CASE_ROWS
    for size in (9, 10, 30):
        rows.append(
            (
                100 + size,
                f"{generate_text(5, size)} {', '.join(question[3 : 3 + size])}.\n{generate_text(5, 0)}",
            )
        )
    rows += enumerate(
        [
            " ".join(question[:5]),
            " ".join(question[5:10]),
            "-".join(question).replace("e", "E"),
        ],
        200,
    )
    benchmark = frame(spark, "item_id long, text string", items)
    result = find_contamination(
        documents(spark, rows), benchmark, WinnowingConfig(10, gram_words)
    )
    expected = [reference_contamination(*row, items) for row in rows]
    assert sort_by_repr(
        tuple(row.values()) for row in collect_rows(result)
    ) == sort_by_repr(expected)
    assert [
        n_hits
        for doc_id, _, n_hits, *_ in expected
        if doc_id in (109, 110, 130, 200, 202)
    ] == [0, 10, 30, 0, 40]


def test_fully_contaminated_long_text_yields_single_span(spark):
    benchmark = frame(spark, "item_id long, text string", [(1, "a " * 200)])
    result = find_contamination(documents(spark, [(1, "a " * 100_000)]), benchmark)
    assert result.collect() == [(1, 100_000, 100_000, [(0, 100_000)], [1])]


def test_instruction_shared_by_all_items_and_documents_does_not_skew_tasks(
    spark, cluster_like, monkeypatch
):
    instruction = generate_text(14, "instruction")
    task_shares = []
    original_items_met = contamination.items_met

    def items_met_spy(*args):
        task_shares.append(
            largest_task_share(original_items_met(*args).select("item_id"))
        )
        return original_items_met(*args)

    monkeypatch.setattr(contamination, "items_met", items_met_spy)
    items = frame(
        spark,
        "item_id long, text string",
        [(i, f"i{i} {instruction} q{i}") for i in range(100)],
    )
    result = find_contamination(
        documents(spark, [(i, f"d{i} {instruction} e{i}") for i in range(100)]), items
    )
    assert sorted(result.collect()) == [
        (i, 16, 14, [(1, 15)], list(range(100))) for i in range(100)
    ]
    assert task_shares[0] < 0.1


def test_empty_input_returns_no_rows(spark):
    assert find_contamination(
        documents(spark, []), frame(spark, "item_id long, text string", [(1, "a")])
    ).isEmpty()


def test_empty_benchmark_yields_no_matches(spark):
    result = find_contamination(
        documents(spark, [(1, "some words")]),
        frame(spark, "item_id long, text string", []),
    )
    assert result.collect() == [(1, 2, 0, [], [])]
