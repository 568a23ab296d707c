"""Test recurring line removal on handcrafted documents and against a brute-force pairwise comparison."""

import math
import random
from itertools import combinations

from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_rows,
    documents,
    sort_by_repr,
    generate_text,
    words,
)
from tests.support import plan_of
from tillwatch.llm.line_templates import drop_recurring_lines, find_recurring_templates
from tillwatch.operators.skew import MIN_HOT_ROWS_SETTING

PASSAGE_WORDS = words(60, "passage")


def page(doc_id: int) -> tuple[list[str], list[str]]:
    """Return all lines of a synthetic document and the subset that is not boilerplate."""
    name, place = words(2, doc_id)
    edited = [*PASSAGE_WORDS[:40], name, *PASSAGE_WORDS[41:]]
    content = [
        generate_text(12, ("own", doc_id)),
        "",
        f"In the {generate_text(5, ('start', doc_id))}",
        f"{doc_id} 17 {doc_id * 7}",
    ]
    recurring = [
        "All rights reserved." if doc_id % 2 else "  All   rights\treserved.\r",
        f"Request {doc_id * 1013} served at 10:0{doc_id} by node-{doc_id}",
        f"Posted by {name}{'x' * doc_id} in the forum for {place}{'y' * doc_id} with no replies",
        " ".join(edited),
    ]
    return [recurring[0], *content[:2], *recurring[1:], *content[2:]], content


def test_keeps_recurring_lines_only_in_first_document_and_preserves_edge_case_rows(
    spark,
):
    pages = [(doc_id, "\n".join(page(doc_id)[0])) for doc_id in range(6)]
    below_threshold = [(20 + i, "Seen in only four documents") for i in range(4)] * 2
    repeated_within_doc = [(30, "\n".join(["A chorus of one document"] * 9))]
    boilerplate_only = [(31, "All rights reserved.")]
    cleaned = drop_recurring_lines(
        documents(
            spark,
            pages
            + below_threshold
            + repeated_within_doc
            + boilerplate_only
            + EDGE_CASE_ROWS,
        )
    )
    unchanged = [pages[0], *below_threshold, *repeated_within_doc, *EDGE_CASE_ROWS]
    assert sort_by_repr(
        (r["doc_id"], r["text"], r["n_lines"], r["n_dropped"])
        for r in collect_rows(cleaned)
    ) == (
        sort_by_repr(
            [
                (doc_id, text or "", text.count("\n") + 1 if text else 0, 0)
                for doc_id, text in unchanged
            ]
            + [(doc_id, "\n".join(page(doc_id)[1]), 8, 4) for doc_id in range(1, 6)]
            + [(31, "", 1, 1)]
        )
    )
    assert "Python" not in plan_of(cleaned)


def test_templates_replace_variable_fields_with_wildcards(spark):
    pages = documents(
        spark, [(doc_id, "\n".join(page(doc_id)[0])) for doc_id in range(6)]
    )
    assert dict(find_recurring_templates(pages).collect()) == {
        "All rights reserved.": 6,
        "Request <*> served at <*> by <*>": 6,
        "Posted by <*> in the forum for <*> with no replies": 6,
        " ".join([*PASSAGE_WORDS[:40], "<*>", *PASSAGE_WORDS[41:]]): 6,
    }


def test_long_lines_match_above_similarity_threshold_regardless_of_edit_positions(
    spark,
):
    def make_variant(doc_id: int, positions: range) -> str:
        return " ".join(
            word + "x" * (doc_id + 1) * (pos in positions)
            for pos, word in enumerate(PASSAGE_WORDS)
        )

    similar = {doc_id: make_variant(doc_id, range(4, 60, 6)) for doc_id in range(5)}
    half_changed = {
        doc_id: make_variant(doc_id, range(2, 60, 2)) for doc_id in range(5, 10)
    }
    cleaned = collect_rows(
        drop_recurring_lines(documents(spark, (similar | half_changed).items()))
    )
    assert {row["doc_id"]: row["text"] for row in cleaned} == dict.fromkeys(
        similar, ""
    ) | {0: similar[0]} | half_changed


def test_two_document_threshold_applies_only_to_lines_over_fifty_tokens(spark):
    long = generate_text(51, "long")
    short = generate_text(50, "short")
    repeated = "\n".join([generate_text(60, "chorus")] * 2)
    rows = [
        (1, f"{long}\n{short}"),
        (3, short),
        (4, short),
        (5, repeated),
        (5, repeated),
    ]
    cleaned = collect_rows(
        drop_recurring_lines(documents(spark, [*rows, (2, f"{short}\n{long}")]))
    )
    assert sort_by_repr(
        (row["doc_id"], row["text"]) for row in cleaned
    ) == sort_by_repr([*rows, (2, short)])


def test_keep_first_false_drops_every_occurrence_of_frequent_line(spark):
    content_expr = "translate(md5(STRING(id)), '0123456789', 'ghijklmno ')"
    docs = spark.range(3000).selectExpr(
        "id AS doc_id",
        f"concat(IF(id % 3 = 0, 'Sign in\n', ''), {content_expr}) AS text",
    )
    cleaned = drop_recurring_lines(docs, keep_first=False)
    assert cleaned.agg(
        F.sum("n_dropped"),
        F.count_if(F.expr(f"text = {content_expr.replace('id', 'doc_id')}")),
    ).first() == (
        1000,
        3000,
    )


def test_deduplicates_variants_with_single_word_edits_at_different_positions(spark):
    notice = "This site uses cookies to improve your stay here and to count its visitors".split()
    lines = [
        " ".join([*original[:pos], f"{original[pos]}x", *original[pos + 1 :]])
        for original in (PASSAGE_WORDS, notice)
        for pos in range(2, len(original))
    ]
    cleaned = collect_rows(
        drop_recurring_lines(documents(spark, [*enumerate(lines), (5, lines[5])]))
    )
    assert {row["doc_id"]: row["text"] for row in cleaned if row["text"]} == {
        0: lines[0],
        58: lines[58],
    }
    assert {row["n_dropped"] for row in cleaned if not row["text"]} == {1}


def brute_force_dropped_ids(lines: list[list[str]]) -> set[int]:
    """Return the ids of single-line documents whose line is dropped when all pairs of lines are compared."""
    clusters = [{doc_id} for doc_id in range(len(lines))]
    for (i, left), (j, right) in combinations(enumerate(lines), 2):
        min_matches = min(max(math.ceil(len(left) * 3 / 5), 4), len(left))
        if (
            len(left) == len(right)
            and left[:2] == right[:2]
            and sum(map(str.__eq__, left, right)) >= min_matches
        ):
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    recurring_ids = (
        doc_id
        for doc_id, line in enumerate(lines)
        if len(clusters[doc_id]) >= (2 if len(line) > 50 else 5)
    )
    return {doc_id for doc_id in recurring_ids if doc_id != min(clusters[doc_id])}


def test_large_leaves_have_high_recall_and_same_result_with_skew_handling(
    spark, configure
):
    rng = random.Random(4)
    vocabulary = words(3000, "vocabulary")

    def sample_words(count: int) -> list[str]:
        return rng.choices(vocabulary, [1 / rank for rank in range(4, 3004)], k=count)

    lines = []
    for _ in range(400):
        original, edit_rate = sample_words(rng.choice([8, 18, 58])), rng.choice(
            [0.05, 0.15, 0.25]
        )
        for _ in range(rng.choice([1, 1, 1, 1, 1, 2, 6, 12])):
            word_pairs = zip(original, sample_words(len(original)))
            lines.append(
                [
                    "In",
                    "the",
                    *(
                        replacement if rng.random() < edit_rate else word
                        for word, replacement in word_pairs
                    ),
                ]
            )
    rng.shuffle(lines)
    docs = documents(spark, enumerate(map(" ".join, lines)))
    expected = brute_force_dropped_ids(lines)
    results = []
    for min_hot_rows in (10**6, 500):
        configure(MIN_HOT_ROWS_SETTING, min_hot_rows)
        results.append(
            {
                row["doc_id"]
                for row in collect_rows(drop_recurring_lines(docs))
                if row["n_dropped"]
            }
        )
    assert results[0] == results[1] <= expected
    assert len(results[0]) >= 0.9 * len(expected) > 400


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(documents(spark, [])).isEmpty()
