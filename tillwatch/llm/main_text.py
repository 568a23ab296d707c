"""Extract the article from a web page by maximum subsequence segmentation (Pasternack and Roth, 2009).

A model trained on labelled pages estimates the probability ``p`` that each word or tag is part of the article. A word
scores ``-log(1 - p)``, always positive, and a tag ``log(p)``, always negative. Paragraph words therefore score high and
menu words near zero, while tags carry a small penalty inside the article and a large one around it. A single pass finds
the span with the highest sum. Low-probability words within the span, such as an embedded advert, are filtered out.

Each element is modelled as a logistic gate, with a pass probability learned from its tag name, class and position in
the page. A word's probability is the product over all its enclosing gates. No tag is excluded by a hard-coded rule, so
a ``form`` that wraps the whole page can contain the article while a small one is rejected.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from functools import cache, partial
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillwatch.llm.arrays import flatten_lists, offsets_to_parent_indices
from tillwatch.llm.frames import make_arrow_udf, deterministic_sample, sanitize_text
from tillwatch.llm.markup import (
    BLOCKS,
    LIST_BLOCKS,
    PROSE_BLOCKS,
    Element,
    Page,
    extract_plain_text,
    read_page,
    iter_text_blocks,
)
from tillwatch.llm.optimize import minimize
from tillwatch.sources.scratch import materialize

_BOXES = BLOCKS - PROSE_BLOCKS - LIST_BLOCKS
_PATH_COUNTS = pa.list_(
    pa.struct(
        {"gates": pa.list_(pa.string()), "inside": pa.bool_(), "count": pa.int64()}
    )
)

# Bias term: the log odds of passing a gate with no known features.
_OPEN_GATE = 5.0
_LEAST_DOUBT = 0.001
# Being in the best span is evidence that a word belongs to the article, so the cutoff is well below 0.5.
_MIN_BELONGING = 0.2


@dataclass(frozen=True)
class TokenWeights:
    """Per-feature contributions to the log odds of passing a gate. With no weights, all page text is extracted."""

    of_features: Mapping[str, float] = field(default_factory=dict)

    def passing(self, gate: str) -> float:
        """Return the pass probability of a gate, given as a string of space-separated features."""
        log_odds = _OPEN_GATE + sum(
            self.of_features.get(feature, 0.0) for feature in gate.split()
        )
        return (1 + math.tanh(log_odds / 2)) / 2


def fit_weights(
    labelled: DataFrame, *, max_pages: int = 5_000, penalty: float = 0.05
) -> TokenWeights:
    """Fit weights on up to ``max_pages`` rows of ``html`` and article ``text``, which has one block per line.

    Spark counts how often each gate path falls inside or outside the article, and a weight is fitted for every feature
    on those paths. Rows containing nulls are ignored.
    """
    pages = materialize(labelled.select("html", "text").dropna())
    count_paths_udf = make_arrow_udf(
        pages.sparkSession,
        _count_feature_paths,
        from_arrow_type(_PATH_COUNTS).simpleString(),
    )
    path_counts = (
        deterministic_sample(pages, F.col("html"), max_pages)
        .repartition(pages.sparkSession.sparkContext.defaultParallelism)
        .select(F.inline(count_paths_udf(sanitize_text("html"), sanitize_text("text"))))
        .groupBy("gates", "inside")
        .agg(F.sum("count").alias("count"))
        .orderBy("gates", "inside")
    )
    return _fit_weights_from_counts(path_counts.toArrow(), penalty)


def extract_main_text(
    pages: DataFrame, weights: TokenWeights, *, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's article: one block per line, in order, with whitespace normalized.

    Null pages and pages without an article produce an empty string. If several spans tie, the first is used.
    This does not trigger a shuffle.
    """
    extract_udf = make_arrow_udf(
        pages.sparkSession, partial(_extract_main_text_batch, weights), "string"
    )
    return pages.withColumn("text", extract_udf(sanitize_text(html_column)))


def token_score(probability: float, num_words: int | None) -> float:
    """Return the score of a text run with ``num_words`` words, or of a tag if ``num_words`` is ``None``."""
    probability = min(max(probability, _LEAST_DOUBT), 1 - _LEAST_DOUBT)
    return (
        math.log(probability)
        if num_words is None
        else -num_words * math.log(1 - probability)
    )


def best_stretch(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum subarray (Kadane's algorithm) as a slice, which is empty if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, index + 1)
            best_sum = running_sum
    return best_span


def _extract_element_features(page: Page) -> dict[Element, str]:
    """Return each element's features. Tag and class features are conditioned on whether it contains the headline."""
    root, *elements = page.elements
    # Ancestors of an ``article`` or ``main`` element that contains the headline.
    article_ancestors = set()
    for element in reversed(elements):
        if element in article_ancestors or (
            element.name in ("article", "main") and element.has_headline
        ):
            article_ancestors.add(element.parent)

    def get_role(element: Element) -> str:
        if element.has_headline:
            return "story" if element.headline_depth <= 1 else "frame"
        return "bulk" if 2 * element.prose_words > root.prose_words else "side"

    def get_tag_category(element: Element) -> str:
        if element.name in ("article", "main", "header"):
            return element.name
        return "box" if element.name in _BOXES else "text"

    gates = {}
    roles = {
        element: f"{get_role(element)}:{get_tag_category(element)}"
        for element in page.elements
    }
    for element in elements:
        contexts = (
            ("headline",) if element.has_headline else ("away", get_role(element))
        )
        names = [f"<{element.name}", *(f".{label}" for label in element.labels)]
        transition = f"{'around' if element.parent in article_ancestors else roles[element.parent]}>{roles[element]}"
        gates[element] = " ".join(
            [transition, *(context + name for context in contexts for name in names)]
        )
    return gates


def _get_path_features(
    element: Element, gates: Mapping[Element, str]
) -> tuple[str, ...]:
    """Return the gate an element adds to its words' path, or nothing if it is the root or repeats its parent's gate."""
    return (
        (gates[element],)
        if element.parent and gates[element] != gates.get(element.parent)
        else ()
    )


def _get_block_feature(block: Element) -> str:
    """Return a word's final gate, built from the length and link density of its block."""
    length_bucket = (
        f"{block.name in PROSE_BLOCKS}:{min(block.own_words.bit_length(), 5)}"
    )
    return f"length:{length_bucket} links:{3 * block.own_link_words // max(block.own_words, 1)}:{block.name == 'h1'}"


def _get_tag_feature(gate: str) -> str:
    """Return a tag's only gate, which predicts whether it is inside the article given that its parent overlaps it."""
    return "/" + gate.replace(" ", " /")


def _extract_main_text_batch(weights: TokenWeights, pages: pa.Array) -> pa.Array:
    pass_probability = cache(weights.passing)

    def extract_article(page: Page) -> str:
        gates = _extract_element_features(page)
        path_probabilities = {None: 1.0}
        for element in page.elements:
            path_probabilities[element] = path_probabilities[
                element.parent
            ] * math.prod(map(pass_probability, _get_path_features(element, gates)))

        def get_article_probability(element: Element) -> float:
            return path_probabilities[element] * pass_probability(
                _get_block_feature(element.block)
            )

        def compute_score(element: Element, text: str | None, num_words: int) -> float:
            if text is None:
                return token_score(
                    pass_probability(_get_tag_feature(gates[element])), None
                )
            return token_score(get_article_probability(element), num_words)

        span_tokens = page.tokens[best_stretch(starmap(compute_score, page.tokens))]
        return extract_plain_text(
            span_tokens,
            lambda element: get_article_probability(element) >= _MIN_BELONGING,
        )

    return pa.array(
        (extract_article(read_page(html)) for html in pages.to_pylist()), pa.string()
    )


def _count_feature_paths(pages: pa.Array, articles: pa.Array) -> pa.Array:
    """Count each page's tokens, grouped by gate path and by whether they are inside the article."""
    counts_per_page = []
    for page, article in zip(map(read_page, pages.to_pylist()), articles.to_pylist()):
        gates, run_indices, counts = (
            _extract_element_features(page),
            _find_article_runs(page, article),
            Counter(),
        )
        span, paths = _find_article_span(page, run_indices), {None: ()}
        for element in page.elements:
            paths[element] = paths[element.parent] + _get_path_features(element, gates)
        overlapping_elements = {page.tokens[index].element for index in span}
        for element in reversed(page.elements[1:]):
            if element in overlapping_elements:
                overlapping_elements.add(element.parent)
        for index, (element, text, num_words) in enumerate(page.tokens):
            if num_words:
                counts[
                    (_get_block_feature(element.block), *paths[element]),
                    index in run_indices,
                ] += 1
            elif text is None and element.parent in overlapping_elements:
                counts[(_get_tag_feature(gates[element]),), index in span] += 1
        counts_per_page.append([(*key, count) for key, count in counts.items()])
    return pa.array(counts_per_page, _PATH_COUNTS)


def _find_article_span(page: Page, run_indices: Collection[int]) -> range:
    """Return the token range from the article's first text run to its last, including adjacent formatting tags."""
    if not run_indices:
        return range(0)
    bounds = []
    for index, step in ((min(run_indices), -1), (max(run_indices), 1)):
        while 0 <= index + step < len(page.tokens):
            element, _, num_words = page.tokens[index + step]
            if num_words or element.name in _BOXES:
                break
            index += step
        bounds.append(index)
    return range(bounds[0], bounds[1] + 1)


def _fit_weights_from_counts(path_counts: pa.Table, penalty: float) -> TokenWeights:
    """Fit weights to the path counts by maximum likelihood with L2 regularization."""
    if not len(path_counts):
        return TokenWeights()
    flat_gates, path_offsets = flatten_lists(path_counts["gates"].combine_chunks())
    gates = flat_gates.dictionary_encode()
    flat_features, gate_offsets = flatten_lists(pc.split_pattern(gates.dictionary, " "))
    features = flat_features.dictionary_encode()
    path_ids = offsets_to_parent_indices(path_offsets)
    gate_ids = gates.indices.to_numpy()
    feature_gate_ids = offsets_to_parent_indices(gate_offsets)
    feature_ids = features.indices.to_numpy()
    is_inside = path_counts["inside"].to_numpy()
    counts = path_counts["count"].to_numpy()

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_p_pass = -np.logaddexp(
            0, -_OPEN_GATE - np.bincount(feature_gate_ids, weights[feature_ids])
        )
        log_p_inside = np.minimum(np.bincount(path_ids, log_p_pass[gate_ids]), -1e-12)
        p_outside = -np.expm1(log_p_inside)
        path_grad = counts * np.where(is_inside, -1, np.exp(log_p_inside) / p_outside)
        gate_grad = np.bincount(gate_ids, path_grad[path_ids]) * -np.expm1(log_p_pass)
        loss = (
            -counts @ np.where(is_inside, log_p_inside, np.log(p_outside))
            + penalty / 2 * weights @ weights
        )
        return (
            loss,
            np.bincount(feature_ids, gate_grad[feature_gate_ids]) + penalty * weights,
        )

    fitted_weights = minimize(objective, len(features.dictionary))
    return TokenWeights(
        dict(zip(features.dictionary.to_pylist(), fitted_weights.tolist()))
    )


def _find_article_runs(page: Page, article: str) -> set[int]:
    """Return the token indices of the article's text runs, found by matching its lines to page blocks in order."""
    blocks_by_text = defaultdict(list)
    run_indices = set()
    position = 0
    for token_indices, text in iter_text_blocks(page.tokens, lambda _: True):
        blocks_by_text[text].append(token_indices)
    for line in article.split("\n"):
        matches = blocks_by_text[" ".join(line.split())]
        if (match_index := bisect_left(matches, [position])) < len(matches):
            run_indices.update(matches[match_index])
            position = matches[match_index][-1] + 1
    return run_indices
