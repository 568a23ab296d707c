"""Determine which code points a tokenizer library classifies as letters, numbers and whitespace.

Each library is built against its own Unicode version, so they disagree on thousands of recent characters. Probing the
library at runtime keeps token ids identical to its own, whichever version is installed.
"""

import sys
from collections.abc import Callable

import numpy as np

OTHER, LETTER, NUMBER, SPACE = range(4)

_CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
_CLASS_EXAMPLES = {LETTER: "a", NUMBER: "1", SPACE: "\t"}
_SURROGATES = range(0xD800, 0xE000)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def all_characters() -> str:
    """Return a string of all non-surrogate code points, in order."""
    return (
        np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
        .tobytes()
        .decode("utf-32-le")
    )


def classify_by_pattern(join_matches: Callable[[str, str], str]) -> np.ndarray:
    """Return the class of every code point, given a function that concatenates a pattern's matches in a text."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    text = all_characters()
    for char_class, pattern in _CLASS_PATTERNS.items():
        classes[to_code_points(join_matches(pattern, text))] = char_class
    return classes


def classify_by_splitting(
    get_spans: Callable[[str], list[tuple[int, int]]],
) -> np.ndarray:
    """Return the class of every code point, given a function that splits a text into runs of a single class.

    In order, the code points form only a few thousand runs. Each run takes the class of the example character that
    forms a single span with the run's first character.
    """
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    text = all_characters().replace(" ", "")
    for start, end in get_spans(text):
        matching_classes = (
            char_class
            for char_class, example in _CLASS_EXAMPLES.items()
            if len(get_spans(example + text[start])) == 1
        )
        classes[ord(text[start]) : ord(text[end - 1]) + 1] = next(
            matching_classes, OTHER
        )
    classes[ord(" ")] = SPACE
    return classes
