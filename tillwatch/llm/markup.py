"""Lenient HTML parser that converts a possibly malformed page into a flat sequence of tag and text tokens."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Tags grouped by layout role, based on the HTML standard.
PROSE_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote br figcaption".split())
LIST_BLOCKS = frozenset(
    "ul ol li dl dt dd table caption thead tbody tfoot tr td th figure".split()
)
CONTAINERS = frozenset(
    "html head body main article section div center address details summary fieldset hr".split()
)
BLOCKS = (
    PROSE_BLOCKS
    | LIST_BLOCKS
    | CONTAINERS
    | {"nav", "menu", "header", "footer", "aside", "form", "dialog"}
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Truncates long numeric character references: Python rejects integers with thousands of digits, and eight
# significant digits already exceed the Unicode range.
_LONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with statistics about its content.

    ``labels`` holds the words in its class, role and id. ``prose_words`` counts the non-link words in its subtree.
    For a block, ``own_words`` and ``own_link_words`` exclude nested blocks. ``headline_depth`` is the distance to the
    nearest ``h1`` in its subtree, or infinity if there is none.
    """

    name: str
    parent: Element | None = None
    outer_block: Element | None = None
    labels: tuple[str, ...] = ()
    in_link: bool = False
    prose_words: int = 0
    own_words: int = 0
    own_link_words: int = 0
    headline_depth: float = math.inf

    @property
    def block(self) -> Element:
        return self if self.name in BLOCKS else self.outer_block

    @property
    def has_headline(self) -> bool:
        return self.headline_depth < math.inf


class Token(NamedTuple):
    """A start or end tag of ``element``, or a decoded ``text`` node inside it."""

    element: Element
    text: str | None = None
    words: int = 0


class Page(NamedTuple):
    """A parsed page's elements and tokens. The first element is the root, and parents precede their children."""

    elements: list[Element]
    tokens: list[Token]


def read_page(html: str) -> Page:
    """Parse HTML into elements and tokens, skipping comments, scripts, styles, the title and unmatched end tags."""
    stack, open_tag_counts, position = [Element("body")], Counter(), 0
    page = Page(stack.copy(), [])

    def close_tag(name: str) -> None:
        while open_tag_counts[name]:
            page.tokens.append(Token(closed := stack.pop()))
            open_tag_counts[closed.name] -= 1
            if closed.name == name:
                return

    def add_text(end: int) -> None:
        if position < end:
            text, element = (
                unescape(_LONG_NUMBER.sub(r"&#\1", html[position:end])),
                stack[-1],
            )
            page.tokens.append(Token(element, text, n_words := len(text.split())))
            element.block.own_words += n_words
            element.block.own_link_words += n_words * element.in_link
            element.prose_words += n_words * (not element.in_link)

    for match in _MARKUP.finditer(html):
        add_text(match.start())
        position, name = match.end(), (match[3] or "").lower()
        if name and match[2] and name != "br":
            close_tag(name)
        elif name:
            if name in BLOCKS and name != "br":
                close_tag("p")
            if name == stack[-1].block.name and name in ("li", "dt", "dd", "td", "th"):
                close_tag(name)
            parent = stack[-1]
            element = Element(
                name,
                parent,
                parent.block,
                _parse_labels(name, match[4]),
                parent.in_link or name == "a",
            )
            page.elements.append(element)
            page.tokens.append(Token(element))
            if name not in _VOID_TAGS and not (match[4].endswith("/") and name != "a"):
                stack.append(element)
                open_tag_counts[name] += 1
    add_text(len(html))
    for element in reversed(page.elements[1:]):
        element.headline_depth = 0 if element.name == "h1" else element.headline_depth
        element.parent.headline_depth = min(
            element.parent.headline_depth, element.headline_depth + 1
        )
        element.parent.prose_words += element.prose_words
    return page


def iter_text_blocks(
    tokens: list[Token], predicate: Callable[[Element], bool]
) -> Iterator[tuple[list[int], str]]:
    """Yield each block's token indices and whitespace-normalized text, from elements matching ``predicate``."""
    indices = []
    for index, token in enumerate([*tokens, Token(Element("body"))]):
        if token.text is None and token.element.name in BLOCKS and indices:
            if text := " ".join("".join(tokens[i].text for i in indices).split()):
                yield indices, text
            indices = []
        elif token.text is not None and predicate(token.element):
            indices.append(index)


def extract_plain_text(
    tokens: list[Token], predicate: Callable[[Element], bool]
) -> str:
    return "\n".join(text for _, text in iter_text_blocks(tokens, predicate))


def _parse_labels(name: str, raw_attributes: str) -> tuple[str, ...]:
    if not raw_attributes:
        return ()
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE.findall(raw_attributes)
    }
    # Skip the id of a heading or paragraph, since it usually just repeats the text.
    names = " ".join(
        attributes.get(key, "")
        for key in ("class", "role", "" if name in PROSE_BLOCKS else "id")
    )
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    return tuple(
        sorted(
            {word.lower() for word in _NAME_WORD.findall(names + " hidden" * is_hidden)}
        )
    )
