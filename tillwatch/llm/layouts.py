"""Training data for article extraction, generated without manual labelling.

Pages with an ``article`` element are labelled from their own markup. A model trained only on those would find only
marked-up articles, and would overfit to the few layouts of their sites. Each labelled text is therefore also embedded
in synthetic layouts with typical web boilerplate, where its position is known regardless of the markup.
"""

import random
import zlib
from collections import Counter
from functools import partial
from html import escape
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.frames import make_arrow_udf, deterministic_sample, sanitize_text
from tillwatch.llm.markup import extract_plain_text, read_page

# Tag names, and words in a class, id or role attribute, that usually indicate boilerplate.
BOILERPLATE_ELEMENTS = "nav menu footer aside form dialog button select template svg object video audio".split()
BOILERPLATE_WORDS = (
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination masthead footer contentinfo
    sidebar aside complementary related recommended share sharing social
    cookie cookies consent notice alert popup modal dialog newsletter subscribe signup login search
    comment comments reply replies hidden""".split()
)

# Class name words typical of article wrappers, and neutral words that can appear on any element.
WRAPPER_WORDS = (
    "content post entry story page layout main category tag has with without no".split()
)
NEUTRAL_WORDS = "wrap wrapper container box area inner left right top bottom site user list section".split()

_INLINE_TAGS = ("b", "i", "em", "strong", "span", "code")


def label_by_markup(
    pages: DataFrame,
    *,
    max_pages: int = 1_000,
    id_column: str = "page_id",
    html_column: str = "html",
) -> DataFrame:
    """Sample ``max_pages`` pages and return ``html`` and ``text`` for those with an ``article`` or ``main`` element."""
    html_df = pages.select(
        F.col(id_column).alias("id"), sanitize_text(html_column).alias("html")
    )
    sample_df = deterministic_sample(html_df, F.col("id"), max_pages).drop("id")
    extract_text_udf = make_arrow_udf(
        pages.sparkSession, _extract_semantic_texts, "string"
    ).asNondeterministic()
    return sample_df.withColumn("text", extract_text_udf("html")).filter(
        F.isnotnull("text")
    )


def augment_with_synthetic_layouts(
    labelled: DataFrame, *, count: int = 3_000
) -> DataFrame:
    """Return the labelled ``html`` and ``text`` plus about ``count`` synthetic pages, at least one per text."""
    labelled = labelled.select("html", "text").dropna()
    copies = max(count // max(labelled.count(), 1), 1)
    return_type = f"array<{labelled.schema.simpleString()}>"
    generate_pages_udf = make_arrow_udf(
        labelled.sparkSession, partial(_generate_synthetic_pages, copies), return_type
    )
    return labelled.union(
        labelled.select(F.inline(generate_pages_udf(sanitize_text("text"))))
    )


def _extract_semantic_texts(pages: pa.Array) -> pa.Array:
    return pa.array(map(_extract_semantic_text, pages.to_pylist()), pa.string())


def _extract_semantic_text(html: str) -> str | None:
    """Return the text of the ``article`` with the most words, falling back to ``main``, with boilerplate removed."""
    page = read_page(html)
    regions = {None: None}
    is_boilerplate = {None: False}
    word_counts = Counter()
    for element in page.elements:
        parent_region = regions[element.parent]
        starts_region = element.name in ("article", "main") and not (
            parent_region and parent_region.name == "article"
        )
        has_boilerplate_name = element.name in BOILERPLATE_ELEMENTS or any(
            word in BOILERPLATE_WORDS for word in element.labels
        )
        regions[element] = element if starts_region else parent_region
        is_boilerplate[element] = is_boilerplate[element.parent] or (
            has_boilerplate_name and not starts_region and not element.has_headline
        )
    for element, _, num_words in page.tokens:
        if num_words and regions[element] and not is_boilerplate[element]:
            word_counts[regions[element]] += num_words
    article = max(
        word_counts,
        key=lambda region: (region.name == "article", word_counts[region]),
        default=None,
    )
    return article and extract_plain_text(
        page.tokens, lambda node: regions[node] is article and not is_boilerplate[node]
    )


def _generate_synthetic_pages(copies: int, texts: pa.Array) -> pa.Array:
    pages = [
        [_SyntheticLayout(text, seed).page() for seed in range(copies)]
        for text in texts.to_pylist()
    ]
    return pa.array(
        pages, pa.list_(pa.struct({"html": pa.string(), "text": pa.string()}))
    )


class _SyntheticLayout:
    """Generates a random page around article excerpts, with boilerplate text sampled from the article's own words."""

    def __init__(self, text: str, seed: int):
        self._chance = random.Random(zlib.crc32(text.encode(), seed))
        lines = [line.split() for line in text.split("\n") if line.strip()]
        self._lines = [
            " ".join(words[: self._length()])
            for words in lines[: self._chance.randint(2, 9)]
        ]
        self._words = escape(" ".join(self._lines)).split() or ["text"]

    def page(self) -> tuple[str, str]:
        """Return the page's HTML and its article text. A small fraction of pages have no article."""
        lines = self._lines if self._odds(0.95) else []
        html = self._article(lines)
        for _ in range(self._pick(0, 0, 1, 2)):
            tag = self._pick("div", "div", "div", "main", "form", "section", "td")
            html = self._wrapper(tag, self._furnished(html))
        header_html = _wrap_in_tag(
            self._pick("h1", "div"), self._prose(2)
        ) + self._pick("", self._links())
        banner = self._pick(
            "",
            "",
            _wrap_in_tag("header", header_html),
            _wrap_in_tag("div", header_html, self._pick("header", "site-header")),
        )
        html = banner + self._furnished(html)
        return self._pick(
            html, _wrap_in_tag("html", self._wrapper("body", html))
        ), "\n".join(lines)

    def _article(self, lines: list[str]) -> str:
        if not lines or self._odds(0.03):
            return "<br>".join(map(escape, ["", *lines, ""]))
        title = _wrap_in_tag(self._pick("h1", "h1", "h1", "h2", "p"), escape(lines[0]))
        title = self._pick(
            title,
            title,
            title,
            _wrap_in_tag("header", title, self._pick("", "entry-header")),
        )
        body = "".join(
            self._block(line) + (self._furniture() if self._odds(0.15) else "")
            for line in lines[1:]
        )
        tag = self._pick("article", "article", "main", "div", "div", "section")
        content = title + (self._wrapper("div", body) if self._odds(0.25) else body)
        return (
            content
            if self._odds(0.05)
            else self._wrapper(tag, content) + self._pick("", "", self._unnamed(tag))
        )

    def _block(self, line: str) -> str:
        words = escape(line).split()
        if len(words) > 3:
            index = self._chance.randrange(len(words))
            words[index] = _wrap_in_tag(
                self._pick("a", "a", *_INLINE_TAGS), words[index]
            )
        html = (
            _wrap_in_tag(self._pick(*_INLINE_TAGS), " ".join(words))
            if self._odds(0.1)
            else " ".join(words)
        )
        for tag in self._pick(
            *["p"] * 12,
            "h2",
            "h3",
            "pre",
            "div",
            "p blockquote",
            "li ul",
            "td tr table",
        ).split():
            html = _wrap_in_tag(tag, html)
        return html

    def _furnished(self, html: str) -> str:
        before, after = (
            "".join(self._furniture() for _ in range(self._pick(0, 1, 2)))
            for _ in range(2)
        )
        return before + html + after

    def _furniture(self) -> str:
        filler = self._prose(self._length())
        inner_html = self._pick(
            filler,
            _wrap_in_tag("p", filler),
            _wrap_in_tag("article", _wrap_in_tag("p", filler)),
            self._links(),
        )
        if self._odds(0.1):
            return _wrap_in_tag("div", self._links())
        if self._odds(0.05):
            return f"<{(tag := self._pick('p', 'span'))} hidden>{filler}</{tag}>"
        if self._odds(0.35):
            tag = self._pick("aside", "nav", "footer", *BOILERPLATE_ELEMENTS)
            return _wrap_in_tag(
                tag,
                _wrap_in_tag("label", self._prose(4)) if tag == "form" else inner_html,
            )
        css_class = self._pick(*BOILERPLATE_WORDS) + self._pick(
            "", f"-{self._pick(*NEUTRAL_WORDS)}"
        )
        return _wrap_in_tag(self._pick("div", "div", "section"), inner_html, css_class)

    def _unnamed(self, article_tag: str) -> str:
        """Generate boilerplate identifiable only by position: a teaser, copyright line or text beside a marked-up article."""
        teaser = _wrap_in_tag("article", _wrap_in_tag("p", self._prose(6)))
        notice = _wrap_in_tag("div", self._prose(4))
        paragraph = _wrap_in_tag("div", _wrap_in_tag("p", self._prose(self._length())))
        return (
            self._pick(notice, teaser, paragraph)
            if article_tag in ("article", "main")
            else notice
        )

    def _wrapper(self, tag: str, html: str) -> str:
        """Wrap the article in an element whose class may contain a boilerplate word, as in "content-sidebar-wrap"."""
        wrapper_word = self._pick(*WRAPPER_WORDS)
        neutral_word = self._pick(*NEUTRAL_WORDS)
        return _wrap_in_tag(
            tag,
            html,
            self._pick(
                "",
                "",
                wrapper_word,
                neutral_word,
                *[f"{wrapper_word}-{self._pick(*BOILERPLATE_WORDS)}"] * 2,
            ),
        )

    def _links(self) -> str:
        links = (
            _wrap_in_tag("li", _wrap_in_tag("a", self._prose(self._pick(1, 2, 6))))
            for _ in range(self._pick(2, 4))
        )
        return _wrap_in_tag("ul", "".join(links))

    def _prose(self, num_words: int) -> str:
        # The trailing pilcrow prevents filler text from matching a line of the article.
        return (
            " ".join(self._chance.choices(self._words, k=num_words))
            + "\N{PILCROW SIGN}"
        )

    def _length(self) -> int:
        return round(2 ** self._chance.uniform(0, 8))

    def _pick(self, *choices: Any) -> Any:
        return self._chance.choice(choices)

    def _odds(self, probability: float) -> bool:
        return self._chance.random() < probability


def _wrap_in_tag(tag: str, html: str, css_class: str = "") -> str:
    return (
        f'<{tag} class="{css_class}">{html}</{tag}>'
        if css_class
        else f"<{tag}>{html}</{tag}>"
    )
