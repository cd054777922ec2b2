"""Parse HTML pages into trees of block elements whose leaves are the text runs between block boundaries."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

# Block-level tags, grouped by the flag they set.
TAG_FLAGS = {
    "prose": "p pre blockquote",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "article": "article",
    "main": "main",
    "header": "header",
    "form": "form",
    "chrome_tag": "nav aside footer menu dialog",
    "box": "div section figure figcaption address center details summary fieldset legend hgroup",
}

# Tokens in class, id, role and itemprop attributes, grouped by the flag they set.
TOKEN_FLAGS = {
    "content_token": "article body content entry main post story text",
    "chrome_token": """
        breadcrumb breadcrumbs complementary contentinfo copyright foot footer masthead menu nav navbar navigation
        pager pagination rail search side sidebar toolbar topbar widget
    """,
    "header_token": "head header top",
    "aside_token": """
        ad ads advert advertisement adverts alert author banner byline consent cookie cookies dialog gdpr login meta
        modal newsletter notice popup promo recommended related share sharing signup social sponsor sponsored
        subscribe tags teaser
    """,
    "comment_token": "comment comments discussion replies reply respond responses thread",
}

FLAG_BITS = {
    name: 1 << bit for bit, name in enumerate(["text", *TAG_FLAGS, *TOKEN_FLAGS])
}

_BLOCK_TAG_BITS = {
    tag: FLAG_BITS[flag] for flag, tags in TAG_FLAGS.items() for tag in tags.split()
}
_TOKEN_BITS = {
    token: FLAG_BITS[flag]
    for flag, tokens in TOKEN_FLAGS.items()
    for token in tokens.split()
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORM_CONTROL_TAGS = set("button input select textarea".split())
_SKIPPED_TAGS = _FORM_CONTROL_TAGS | set(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_PAGE_LEVEL_TAGS = set("html head body".split())
_NAMING_ATTRIBUTES = set("class id role itemprop".split())

# Open elements that each start tag implicitly closes. Every block tag also closes an open paragraph.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes like "has-sidebar" or "category-social" describe an element's state or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with|without)[-_]\S*|\S*[-_](?:enabled|open)(?!\S))"
)
# Tokens also appear in compounds like "commentlist" or "topnav". Exclude most short ones to avoid false matches.
_COMPOUND_TOKEN_PARTS = "|".join(
    token for token in _TOKEN_BITS if len(token) > 5 or token in ("menu", "nav")
)
_COMPOUND_TOKEN_PATTERN = re.compile(
    f"^(?:ads|{_COMPOUND_TOKEN_PARTS})(?!ary)|(?:{_COMPOUND_TOKEN_PARTS})$"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# HTMLParser raises on character references with thousands of digits, and on marked sections that browsers skip.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
_MARKED_SECTION_PATTERN = re.compile(r"<!\[")


@dataclass(frozen=True)
class DomForest:
    """The nodes of a batch of pages in document order. The subtree of node ``i`` spans indices ``[i, end[i])``.

    A page's root is its own parent. Only leaves have ``texts``. ``controls`` counts a node's own form controls, and
    nodes with the same tag and attribute tokens have the same ``signature``.
    """

    texts: list[str]
    parent: np.ndarray
    end: np.ndarray
    depth: np.ndarray
    marks: np.ndarray
    signature: np.ndarray
    link_chars: np.ndarray
    controls: np.ndarray

    @classmethod
    def parse(cls, pages: Iterable[str]) -> DomForest:
        builder = _TreeBuilder()
        for html in pages:
            builder.add_page(html)
        return cls(builder.texts, *np.array(builder.nodes, np.int64).T.copy())

    @property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.depth == 0)

    def has(self, *flags: str) -> np.ndarray:
        return self.marks & sum(FLAG_BITS[flag] for flag in flags) > 0

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to its root."""
        ancestors = np.where(mask, np.arange(len(mask)), self.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def within(self, mask: np.ndarray) -> np.ndarray:
        return mask[self.nearest(mask)]

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes whose score is positive and the highest on their page."""
        page_ids = np.cumsum(self.depth == 0) - 1
        return (scores > 0) & (
            scores == np.maximum.reduceat(scores, self.roots)[page_ids]
        )

    def page_texts(self, mask: np.ndarray) -> list[str]:
        """Return each page's text blocks selected by ``mask``, joined with blank lines."""
        blocks = np.flatnonzero(mask & self.has("text"))
        blocks_by_page = np.split(blocks, np.searchsorted(blocks, self.roots[1:]))
        return [
            "\n\n".join([self.texts[block] for block in page.tolist()])
            for page in blocks_by_page
        ]


class _TreeBuilder(HTMLParser):
    """Builds the rows of a :class:`DomForest`. Like a browser, it tolerates missing and unmatched end tags.

    A single ``<br>`` is treated as whitespace; two in a row end a block.
    """

    _END, _CONTROL_COUNT = 1, 6

    def __init__(self):
        super().__init__()
        self.texts, self.nodes, self._kinds = [], [], {}

    def add_page(self, html: str) -> None:
        self.reset()
        # Stack of open elements as (tag, node) pairs. The node is None for skipped elements.
        self._open, self._open_tags = [], Counter()
        self._run, self._run_link_chars, self._link_level, self._follows_break = (
            [],
            0,
            0,
            False,
        )
        self._push("html", self._add_node(0, 0))
        self.feed(
            _MARKED_SECTION_PATTERN.sub(
                "<! [",
                _OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")),
            )
        )
        # Flush trailing text. Unterminated tags and comments are dropped; close() would take quadratic time.
        self.feed(" ")
        while self._open:
            self._pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        node = self._open[-1][1]
        if tag in _FORM_CONTROL_TAGS and node is not None:
            self.nodes[node][self._CONTROL_COUNT] += 1
        # Treat a custom element as a block unless it appears inside a text run.
        is_block = tag in _BLOCK_TAG_BITS or "-" in tag and not self._run
        if is_block:
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLICIT_CLOSE_RULES.get(tag, ()):
                self._pop()

        if node is not None and (tag == "hr" or tag == "br" and self._follows_break):
            self._end_run()
        elif tag == "br":
            self.handle_data(" ")
            self._follows_break = True
        elif tag in _VOID_TAGS or tag in _PAGE_LEVEL_TAGS:
            return
        elif (
            self._open[-1][1] is None
            or tag in _SKIPPED_TAGS
            or attrs
            and _is_hidden(attrs)
        ):
            self._push(tag, None)
        elif is_block:
            self._end_run()
            self._push(tag, self._add_node(*self._marks_and_signature(tag, attrs)))
        elif tag == "a":
            self._link_level = (
                len(self._open) if any(name == "href" for name, _ in attrs) else 0
            )

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag] and tag != "html":
            while self._pop() != tag:
                pass
        elif tag == "a":
            self._link_level = 0
        elif tag == "p" and self._open[-1][1] is not None:
            self._end_run()

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] is not None and (self._run or not data.isspace()):
            self._run.append(data)
            self._follows_break = self._follows_break and data.isspace()
            if self._link_level:
                self._run_link_chars += len(data.strip())

    def _marks_and_signature(
        self, tag: str, attrs: list[tuple[str, str | None]]
    ) -> tuple[int, int]:
        attr_text = " ".join(
            [value for name, value in attrs if value and name in _NAMING_ATTRIBUTES]
        )
        cache_key = (
            tag,
            *_NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", attr_text)),
        )
        if cache_key not in self._kinds:
            tokens = [
                token
                for word in map(str.lower, cache_key[1:])
                for token in (word, *_COMPOUND_TOKEN_PATTERN.findall(word))
            ]
            flags = {
                _BLOCK_TAG_BITS.get(tag, FLAG_BITS["box"]),
                *(_TOKEN_BITS.get(token, 0) for token in tokens),
            }
            self._kinds[cache_key] = sum(flags), len(self._kinds) + 1
        return self._kinds[cache_key]

    def _add_node(
        self, flags: int, signature: int, text: str = "", link_chars: int = 0
    ) -> int:
        node = len(self.nodes)
        parent = self._open[-1][1] if self._open else node
        self.nodes.append(
            [parent, node + 1, len(self._open), flags, signature, link_chars, 0]
        )
        self.texts.append(text)
        return node

    def _end_run(self) -> None:
        if self._run:
            text = " ".join("".join(self._run).split())
            if text:
                self._add_node(
                    FLAG_BITS["text"], 0, text, min(self._run_link_chars, len(text))
                )
            self._run, self._run_link_chars = [], 0

    def _push(self, tag: str, node: int | None) -> None:
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag, node = self._open[-1]
        if node is not None:
            self._end_run()
            self.nodes[node][self._END] = len(self.nodes)
        self._open.pop()
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_level:
            self._link_level = 0
        return tag


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(
        name == "hidden"
        or name == "style"
        and _HIDDEN_STYLE_PATTERN.search(value or "")
        for name, value in attrs
    )
