"""Tests for main text extraction on synthetic pages with various layouts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_rows, generate_text, with_conflicting_columns
from tests.support import frame
from tillwatch.llm import main_text
from tillwatch.llm.layouts import label_by_markup, augment_with_synthetic_layouts
from tillwatch.llm.main_text import (
    TokenWeights,
    best_stretch,
    extract_main_text,
    fit_weights,
    token_score,
)

PAGES_SCHEMA = "page_id long, html string"
HEAD_HTML = '<!DOCTYPE html><head><title>Site</title><style>p{margin:0}</style><script>var a = "</p>x";</script></head>'
LINKS_HTML = "".join(f'<li><a href="/?a>{i}">Section {i}</a>' for i in range(6))


def story(seed: int) -> tuple[str, str]:
    title = generate_text(4, (seed, 0))
    para1 = generate_text(40, (seed, 1))
    para2 = generate_text(25, (seed, 2))
    html = f"<h1>{title}</h1><p>\n {para1}  <b>bo</b>ld &amp; <a href=x>linked</a><p>{para2}&nbsp;&#233;</p><p>The end."
    return html, f"{title}\n{para1} bold & linked\n{para2} é\nThe end."


def marked_page(seed: int) -> str:
    return (
        f"{HEAD_HTML}<body><nav><ul>{LINKS_HTML}</ul></nav><!-- <p>old</p> --><div class=ad>{generate_text(12, seed)}</div>"
        f"<article>{story(seed)[0]}</article><footer>&copy; {generate_text(9, seed)}</footer>"
    )


def make_obfuscated_page(seed: int) -> str:
    return f'<div class="kq">{story(seed)[0]}</div><div class="zr"><p>{generate_text(90, -seed)}</p></div>'


def collect_extracted_texts(
    spark, weights: TokenWeights, pages: list[str | None]
) -> list[str]:
    pages_df = frame(
        spark,
        f"{PAGES_SCHEMA}, text string",
        [(*row, "old") for row in enumerate(pages)],
    )
    extracted_rows = collect_rows(
        extract_main_text(with_conflicting_columns(pages_df), weights)
    )
    return [
        row["text"] for row in sorted(extracted_rows, key=lambda row: row["page_id"])
    ]


@pytest.fixture(scope="module")
def weights(spark) -> TokenWeights:
    pages = [None, "<p>bare", *map(marked_page, range(30))]
    return fit_weights(
        augment_with_synthetic_layouts(
            label_by_markup(frame(spark, PAGES_SCHEMA, enumerate(pages)))
        )
    )


@settings(database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    sums = (
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[best_stretch(scores)]) == max(sums)


def test_max_subarray_returns_first_on_tie():
    assert best_stretch([-1, 2, 1, 0, -9, 3, -9, 1, 2]) == slice(1, 3)


def test_words_score_positive_and_tags_negative():
    assert all(
        token_score(probability, 1) > 0 > token_score(probability, None)
        for probability in (0, 0.3, 1)
    )
    assert token_score(0.99, 1) > 100 * token_score(0.01, 1)


@pytest.mark.parametrize("heading", ["h1", "h2"])
def test_extracts_article_regardless_of_wrapper_tag_or_class(spark, weights, heading):
    html, text = story(99)
    page = marked_page(99)
    pages = [
        page.replace("<body>", "<body><form method=post>") + "</form>",
        page.replace(
            "<article>", '<div class="content-sidebar-wrap"><article>'
        ).replace("<footer>", "</div><footer>"),
        page.replace("<article>", '<article class="post category-social">'),
        f'<nav>{LINKS_HTML}</nav><div class="content-sidebar-wrap">{html}<div class=sidebar>{generate_text(20, 1)}</div></div>',
        f"<form>{html}</form>",
    ]
    assert collect_extracted_texts(
        spark, weights, [page.replace("h1>", f"{heading}>") for page in pages]
    ) == [text] * len(pages)


def test_extraction_requires_both_fitted_weights_and_max_subarray(
    spark, weights, monkeypatch
):
    page = marked_page(99).replace(
        "<footer>",
        f"<article><h1>Next</h1><p>{generate_text(2, 1)}</p></article><footer>",
    )
    page = page.replace(
        "</article>", "</article><nav><a>Back</a></nav><div class=ad>Buy</div>", 1
    )
    assert collect_extracted_texts(spark, weights, [page]) == [story(99)[1]]
    assert collect_extracted_texts(spark, TokenWeights(), [page]) != [story(99)[1]]
    monkeypatch.setattr(main_text, "best_stretch", lambda scores: slice(None))
    assert collect_extracted_texts(spark, weights, [page]) != [story(99)[1]]


def test_extracts_only_article_from_held_out_layouts(spark, weights):
    html, text = story(99)
    boilerplate = generate_text(200, "chatter")
    split_index = html.index("<p>The end")
    inset = f"<aside>{boilerplate}</aside><form><label>Your address<input name=a></label><button>Go</button></form>"
    pages = [
        marked_page(99),
        marked_page(99).replace("<article>", "<ARTICLE class='post has-comments'>"),
        f"<header><h1>Site</h1></header><div id=cookie-notice><p>{boilerplate}</div><main>{html}</main><aside>{boilerplate}",
        f"<article>{html[:split_index]}{inset}<p hidden>unseen</p>{html[split_index:]}<div class=userComments><p>{boilerplate}</article>",
        f"<article>{html}</article><section id=comments><article><p>{boilerplate}</article></section>",
        f"<article><p>A short teaser</p></article><article>{html}</article><div><p>{boilerplate}</p></div>",
        f"<div><ul>{LINKS_HTML}</ul></div><div><div>{html}</div></div><div><ul>{LINKS_HTML}</ul></div><div>&copy; The site</div>",
    ]
    assert collect_extracted_texts(spark, weights, pages) == [text] * len(pages)


def test_handles_edge_case_pages(spark, weights):
    paragraphs = [generate_text(20, seed) for seed in range(5000)]
    cases = {
        None: "",
        "": "",
        f"{HEAD_HTML}<nav>{LINKS_HTML}</nav>": "",
        "just  text, 1 < 2": "just text, 1 < 2",
        "<p>one<br>two</p></div></span><script>never closed": "one\ntwo",
        f"&#{'9' * 5000}; &#{'0' * 5000}65;": "\ufffd A",
        '<p>cut off<a href="x': "cut off",
        "<div>" * 20_000 + "deep" + "</i>" * 20_000: "deep",
        f"<article><p>{'<p>'.join(paragraphs)}": "\n".join(paragraphs),
    }
    assert collect_extracted_texts(spark, weights, [*cases, ""]) == [
        *cases.values(),
        "",
    ]
    assert (
        collect_extracted_texts(
            spark,
            fit_weights(
                augment_with_synthetic_layouts(
                    label_by_markup(frame(spark, PAGES_SCHEMA, []))
                )
            ),
            [],
        )
        == []
    )


def test_learns_obfuscated_layout_from_labels(spark, weights):
    labelled_rows = [
        (make_obfuscated_page(seed), story(seed)[1]) for seed in range(60)
    ] + [(None, "x"), ("<p>x", None)]
    supervised_weights = fit_weights(
        frame(spark, "html string, text string", labelled_rows)
    )
    assert collect_extracted_texts(spark, weights, [make_obfuscated_page(99)]) != [
        story(99)[1]
    ]
    assert collect_extracted_texts(
        spark, supervised_weights, [make_obfuscated_page(99)]
    ) == [story(99)[1]]
