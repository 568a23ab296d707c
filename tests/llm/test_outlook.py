"""Tests that the SQL-only lookahead checks match the operators whose results they predict."""

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import frame
from tillwatch.llm import frames
from tillwatch.llm.contamination import find_contamination
from tillwatch.llm.outlook import find_contaminated_docs, find_near_duplicates
from tillwatch.llm.simhash import find_near_duplicate_groups


@pytest.fixture
def forbid_python(monkeypatch):
    return lambda: monkeypatch.delattr(frames.F, "arrow_udf")


def test_near_duplicates_match_simhash_groups(spark, forbid_python):
    rows, tokens = [], words(500, 0)
    for i in range(60):
        tokens[i * 7] = f"Edit{i}"
        rows += [
            (i * 37 % 60, "\t ".join(tokens)),
            (200 + i, generate_text(i % 6, i % 12)),
        ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    expected = {
        (doc_id, group_id)
        for doc_id, _, group_id in find_near_duplicate_groups(docs).collect()
        if doc_id != group_id
    }
    forbid_python()
    assert {
        (key.id, original.id) for key, original in find_near_duplicates(docs).collect()
    } == expected


def test_contaminated_docs_match_winnowing_results(spark, forbid_python):
    question = words(30, "question")
    rows = [
        (
            size,
            f"{generate_text(4, size)}, {'-'.join(question[5 : 5 + size]).replace('e', 'E')}!",
        )
        for size in (9, 10, 20)
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    benchmark_df = frame(
        spark,
        "item_id long, text string",
        enumerate([" ".join(question), "TWO, words", "é", "?", None]),
    )
    expected = {
        row.doc_id
        for row in find_contamination(docs, benchmark_df).collect()
        if row.n_hit
    }
    forbid_python()
    assert (
        {key.id for (key,) in find_contaminated_docs(docs, benchmark_df).collect()}
        == expected
        >= {10, 20, 2**63 - 1}
    )
    assert find_contaminated_docs(docs, benchmark_df.limit(0)).isEmpty()
