"""Tests for the corpus pipeline and its stages on a synthetic corpus with injected defects."""

import hashlib

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_rows,
    documents,
    sort_by_repr,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tillwatch.llm.queries import read_corpus_table
from tillwatch.sources.scratch import materialize

CLEAN_DOCS = {doc_id: generate_text(80, doc_id) for doc_id in range(200)}
JUNK_DOCS = {
    doc_id: generate_text(80, doc_id).upper().replace(" ", "!! ")
    for doc_id in range(200, 260)
}
TOXIC_DOCS = {
    doc_id: f"{generate_text(40, doc_id)} numbskull {generate_text(40, -doc_id)}"
    for doc_id in range(260, 320)
}
BENCHMARK_QUESTION = generate_text(25, "question")
INJECTED_DOCS = {
    400: CLEAN_DOCS[0],
    401: CLEAN_DOCS[1].replace(" ", "  ", 3),
    402: f"{generate_text(40, 402)} {BENCHMARK_QUESTION} {generate_text(10, 403)}",
    403: CLEAN_DOCS[2].replace(" ", "\n", 1),
    404: CLEAN_DOCS[3].replace(" ", " \n ", 3),
    **dict.fromkeys(range(410, 420), generate_text(80, "much copied")),
}
FOOTER = "\nAll rights are reserved"


def test_each_stage_removes_only_its_target_defects(spark, tmp_path):
    texts = (
        {doc_id: text + FOOTER * (doc_id >= 150) for doc_id, text in CLEAN_DOCS.items()}
        | JUNK_DOCS
        | TOXIC_DOCS
        | INJECTED_DOCS
    )
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
        ],
        labels=[
            (doc_id, int(doc_id not in JUNK_DOCS), int(doc_id in TOXIC_DOCS))
            for doc_id in range(0, 320, 2)
        ],
        benchmark=[(1, BENCHMARK_QUESTION)],
    )
    docs, remaining_ids, removed_by_stage = (
        with_conflicting_columns(read_corpus_table(spark, corpus_dir, "documents")),
        set(texts),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, input_dtypes = materialize(stage(spark, docs, corpus_dir)), docs.dtypes
        rows_by_id = {row["doc_id"]: row for row in collect_rows(docs)}
        assert docs.dtypes == input_dtypes and all(
            row["n_chars"] == len(row["text"]) for row in rows_by_id.values()
        )
        removed_by_stage.append(remaining_ids - set(rows_by_id))
        remaining_ids = set(rows_by_id)
    assert removed_by_stage == [
        {*JUNK_DOCS, *TOXIC_DOCS},
        set(),
        {400, 401, 403, 404, *range(411, 420)},
        {402},
    ]
    expected = CLEAN_DOCS | {150: CLEAN_DOCS[150] + FOOTER, 410: INJECTED_DOCS[410]}
    encoded = collect_rows(corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir))
    assert {row["doc_id"]: row["decoded_sha256"] for row in encoded} == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in expected.items()
    }


@pytest.fixture
def deduplicated(spark, tmp_path):
    """Return a function that runs texts, keyed by ID, through the three stages between quality filtering and encoding."""

    def run_stages(texts: dict[int, str]) -> dict[int, str]:
        docs, corpus_dir = documents(spark, texts.items()), write_corpus(
            tmp_path, benchmark=[(1, BENCHMARK_QUESTION)]
        )
        for _, stage in corpus_pipeline.STAGES[1:-1]:
            docs = materialize(stage(spark, docs, corpus_dir))
        return {row["doc_id"]: row["text"] for row in collect_rows(docs)}

    return run_stages


def generate_short_lines(count: int, seed: object) -> str:
    return "\n".join(generate_text(10, (seed, i)) for i in range(count))


def test_keeps_shared_passage_once_and_drops_duplicate_documents_entirely(deduplicated):
    passage = generate_text(51, "shared")
    original = f"{generate_text(900, 'body')}\n{generate_short_lines(5, 'end')}"
    texts = {
        doc_id: f"{generate_short_lines(4, doc_id)}\n{passage}" for doc_id in (1, 2)
    }
    texts |= {3: original, 4: original, 5: f"{original} again"}
    assert deduplicated(texts) == {
        1: texts[1],
        2: generate_short_lines(4, 2),
        3: original,
    }


def test_removes_exact_duplicate_of_first_templated_document(deduplicated):
    bodies = {doc_id: generate_short_lines(2, doc_id) for doc_id in range(5)}
    texts = {doc_id: text + FOOTER for doc_id, text in bodies.items()}
    assert deduplicated(texts | {9: texts[0]}) == bodies | {0: texts[0]}


def test_keeps_passage_once_when_its_first_document_is_near_duplicate_or_contaminated(
    deduplicated,
):
    body = generate_short_lines(900, "body")
    passage_a = generate_text(51, "one")
    passage_b = generate_text(51, "other")
    texts = {
        1: body,
        2: f"{body}\n{passage_a}",
        3: f"{generate_short_lines(9, 3)}\n{passage_a}",
        4: passage_a,
    }
    texts |= {
        5: f"{BENCHMARK_QUESTION}\n{passage_b}",
        6: f"{generate_short_lines(9, 6)}\n{passage_b}",
        7: f"{passage_b}\n{generate_short_lines(9, 7)}",
    }
    assert deduplicated(texts) == {
        1: body,
        3: texts[3],
        6: texts[6],
        7: generate_short_lines(9, 7),
    }


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["no documents", "odd rows"])
def test_removes_only_blank_and_duplicate_rows_without_labels_or_benchmark(
    spark, tmp_path, rows
):
    encoded = corpus_pipeline.run(spark, write_corpus(tmp_path, documents=rows))
    assert encoded.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    ]
    assert sort_by_repr(row.doc_id for row in encoded.collect()) == sort_by_repr(
        doc_id for doc_id, text in set(rows) if text and text.strip()
    )


def test_filter_stages_handle_edge_case_rows_and_labels(spark, tmp_path):
    labels = [(doc_id, 1, None) for doc_id, _ in EDGE_CASE_ROWS] + [(9002, None, None)]
    corpus_dir = write_corpus(
        tmp_path,
        documents=EDGE_CASE_ROWS,
        labels=labels,
        benchmark=[(1, "TWO words"), (None, None)],
    )
    docs = with_conflicting_columns(read_corpus_table(spark, corpus_dir, "documents"))

    def run_stage(stage) -> list[tuple]:
        return sort_by_repr(
            (row["doc_id"], row["text"])
            for row in collect_rows(stage(spark, docs, corpus_dir))
        )

    assert run_stage(corpus_pipeline.keep_good_documents) == sort_by_repr(
        EDGE_CASE_ROWS
    )
    assert run_stage(corpus_pipeline.keep_one_of_near_duplicates) == sort_by_repr(
        (doc_id, text)
        for doc_id, text in set(EDGE_CASE_ROWS)
        if doc_id == 9001 or (text and text.strip())
    )
    assert run_stage(corpus_pipeline.remove_benchmark_leaks) == sort_by_repr(
        EDGE_CASE_ROWS[:-1]
    )
