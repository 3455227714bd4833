"""Parse HTML into text blocks and an element tree, with roles inferred from the markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# HTML tags grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe noscript script style textarea title".split()
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LANDMARK_TAGS = frozenset("aside dialog footer menu nav".split())
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Common keywords in class, id and role attributes. The regex stems also match inside longer words.
_BOILERPLATE_WORDS = frozenset(
    "ad ads alert aside byline complementary consent contentinfo copyright dialog disclaimer discussion foot gdpr "
    "legal login masthead meta modal newsletter notice pager pagination popup promo rail related replies reply "
    "responses search share sharing side signup social subscribe tags teaser toolbar topbar widget".split()
)
_BOILERPLATE_PATTERN = re.compile(
    "advert|banner|breadcrumb|comment(?!ary)|cookie|footer|menu|^nav|nav$|sidebar|sponsor"
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_LAYOUT_WORDS = frozenset("container layout page wrap wrapper".split())
# Keywords that reliably indicate promotional content, even on inline elements.
_PROMO_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement promo share sponsored".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.S,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)-\S*|[A-Z]?[a-z]+|[A-Z]+"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``names`` holds its class tokens. ``role`` is inferred from the markup: ``furniture``
    (boilerplate), ``header``, ``article``, ``content``, ``mixed`` (boilerplate that may wrap content), or empty.
    """

    tag: str
    parent: Element | None = None
    depth: int = 0
    role: str = ""
    names: frozenset[str] = frozenset()


class Block(NamedTuple):
    text: str
    element: Element
    link_share: float

    @property
    def plain_chars(self) -> float:
        return len(self.text) * (1 - self.link_share)

    @property
    def is_link(self) -> bool:
        return self.link_share > 0.8

    @property
    def is_heading(self) -> bool:
        return self.element.tag in _HEADING_TAGS

    @property
    def ends_sentence(self) -> bool:
        return self.text[-1] in '.!?。”"'

    @property
    def is_prose(self) -> bool:
        return (
            self.plain_chars >= (40 if self.ends_sentence else 100)
            and not self.is_heading
        )

    @property
    def is_label(self) -> bool:
        return len(self.text) < 60 and not self.ends_sentence and not self.is_heading


class _OpenTag(NamedTuple):
    """An open tag and the parser state within its scope."""

    tag: str
    element: Element
    linked: bool
    hidden: bool


def _tokenize_name(name: str) -> frozenset[str]:
    return frozenset(map(str.lower, _NAME_WORD_PATTERN.findall(name)))


def _infer_role(tag: str, tokens: frozenset[str]) -> str:
    if tag in LANDMARK_TAGS:
        return "furniture"
    if (
        tag == "form"
        or tokens & _BOILERPLATE_WORDS
        or any(map(_BOILERPLATE_PATTERN.search, tokens))
    ):
        return (
            "mixed"
            if tag in ("article", "form") or tokens & (_CONTENT_WORDS | _LAYOUT_WORDS)
            else "furniture"
        )
    if tag == "header" or ("header" in tokens and tag not in _HEADING_TAGS):
        return "furniture" if "site" in tokens else "header"
    return (
        "article"
        if tag == "article"
        else "content" if tag == "main" or tokens & _CONTENT_WORDS else ""
    )


def _classify_element(tag: str, attributes: str) -> tuple[str, frozenset[str], bool]:
    """Return an element's role, its class tokens, and whether to exclude its text."""
    if not attributes and "-" not in tag:
        return _infer_role(tag, frozenset()), frozenset(), tag in _IGNORED_TAGS
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    class_tokens = _tokenize_name(attrs.get("class", ""))
    id_tokens = _tokenize_name(attrs.get("id", ""))
    if tag in _HEADING_TAGS or (tag == "section" and len(id_tokens) > 1):
        # These ids are usually title slugs, such as "side-effects", rather than boilerplate markers.
        id_tokens -= _BOILERPLATE_WORDS
    tokens = (
        class_tokens
        | id_tokens
        | _tokenize_name(
            f"{attrs.get('role', '')} {attrs.get('itemprop', '')} {tag * ('-' in tag)}"
        )
    )
    tokens |= _tokenize_name(attrs.get("aria-label", "")) & _PROMO_WORDS
    is_hidden = (
        tag in _IGNORED_TAGS or "hidden" in attrs or attrs.get("aria-hidden") == "true"
    )
    is_inline_promo = tag not in _BLOCK_TAGS and not tokens.isdisjoint(_PROMO_WORDS)
    return (
        _infer_role(tag, tokens),
        class_tokens,
        is_hidden
        or is_inline_promo
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))),
    )


class Page:
    """A parsed HTML page. ``blocks`` holds the visible text, and ``elements`` lists parents before children.

    Parsing runs in linear time and tolerates unclosed and unmatched tags much as browsers do.
    """

    def __init__(self, source: str) -> None:
        self.elements, self.blocks = [Element("body")], []
        self._open = [_OpenTag("", self.elements[0], False, False)]
        self._open_tags = Counter()
        self._pieces, self._link_chars = [], 0
        position = 0
        while match := _MARKUP_PATTERN.search(source, position):
            self._add_text(source[position : match.start()])
            (closing, tag, attributes), position = match.groups(""), match.end()
            tag = tag.lower()
            if closing:
                self._close(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(source, position).start()
            elif tag not in ("", "html", "head", "body"):
                self._start(tag, attributes)
        self._add_text(source[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].hidden:
            self._pieces.append(html.unescape(text))
            self._link_chars += self._open[-1].linked and len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(
                    text, self._open[-1].element, min(1.0, self._link_chars / len(text))
                )
            )
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].element.tag, ()):
            self._close(self._open[-1].element.tag)
        parent, (role, class_tokens, is_hidden) = self._open[-1], _classify_element(
            tag, attributes
        )
        element = parent.element
        if tag in _BLOCK_TAGS or (role and "-" in tag):
            self._end_block()
            element = Element(tag, element, element.depth + 1, role, class_tokens)
            self.elements.append(element)
        elif tag == "br":
            self._add_text(" ")
        if tag not in _VOID_TAGS and not (is_hidden and attributes.endswith("/")):
            self._open.append(
                _OpenTag(
                    tag,
                    element,
                    parent.linked or tag == "a",
                    parent.hidden or is_hidden,
                )
            )
            self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(remaining, 0):
            if self._open[-1].element is not self._open[-2].element:
                self._end_block()
            self._open_tags[self._open.pop().tag] -= 1


def tree_distance(a: Element, b: Element) -> int:
    distance = 0
    while a is not b:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        distance += 1
    return distance
