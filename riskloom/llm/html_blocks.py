"""Parse HTML into trees of block elements whose leaves are the visible text runs.

The standard library's parser raises errors or takes quadratic time on some malformed markup, so tags are matched with
a single non-backtracking regex. Missing and unmatched end tags are tolerated, as in a browser.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from itertools import batched
from typing import NamedTuple

# Block elements grouped by semantic kind. All other elements are inline.
_TAGS_BY_KIND = {
    "text": "",
    "page": "",
    "article": "article",
    "main": "main",
    "section": "section",
    "box": "div center details hgroup address",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 summary",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "quote": "blockquote pre figure figcaption",
    "header": "header",
    "footer": "footer",
    "menu": "nav menu",
    "aside": "aside dialog",
    "form": "form fieldset search",
}
KINDS = list(_TAGS_BY_KIND)
_KIND_BY_TAG = {
    tag: kind
    for kind, tags in enumerate(_TAGS_BY_KIND.values())
    for tag in tags.split()
}
_TEXT, _PAGE, _BOX = map(KINDS.index, ("text", "page", "box"))

# ARIA roles and their equivalent HTML tags.
_TAG_BY_ROLE = {
    "article": "article",
    "main": "main",
    "banner": "header",
    "contentinfo": "footer",
    "navigation": "nav",
    "complementary": "aside",
    "dialog": "dialog",
    "alert": "dialog",
    "form": "form",
    "search": "search",
}

# Bit flags. The first three come from words in an element's class or id; TITLE_HINT marks text matching the page title.
CONTENT_HINT = 1
CLUTTER_HINT = 2
HEADER_HINT = 4
TITLE_HINT = 8
_HINT_WORDS = {
    CONTENT_HINT: "article body content entry main post prose story text",
    CLUTTER_HINT: """ad ads adsense advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment
        comments consent cookie cookies copyright discussion disqus foot footer gdpr login menu modal nav navbar
        navigation newsletter notice pager pagination popup promo recommended related replies reply responses share
        sharing side sidebar signup social sponsor sponsored subscribe tags toolbar widget""",
    HEADER_HINT: "head header masthead top topbar",
}
_HINT_BY_WORD = {
    word: hint for hint, words in _HINT_WORDS.items() for word in words.split()
}

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_TEXT_BLOCK_TAGS = frozenset(
    "p pre li dt dd td th blockquote h1 h2 h3 h4 h5 h6".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
}

# Deeper elements are flattened into siblings to bound the depth of message passing. No text is lost.
_MAX_DEPTH = 256

# Compare only a prefix, because titles are often truncated or followed by the site name.
_TITLE_COMPARISON_LIMIT = 30

_MARKUP = re.compile(
    r"""<(?:
      !--.*?(?:-->|\Z)
    | (script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>])[^>]*+>?(.*?)(?:</\1[^>]*+>?|\Z)
    | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# A name such as `has-sidebar` describes what an element contains, not what it is.
_LAYOUT_MODIFIER = re.compile(r"\b(?:has|with|without|no)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Node(NamedTuple):
    """A block element, or a text run with its total and link character counts."""

    parent: int
    depth: int
    kind: int
    hints: int = 0
    chars: int = 0
    link_chars: int = 0


class _OpenElement(NamedTuple):
    """An unclosed element, the node its text attaches to, and whether that text is link text or hidden."""

    tag: str
    node: int
    is_link: bool
    is_unshown: bool


class Blocks:
    """Parsed pages: `nodes` in document order, each page starting with its root, and `texts`, one per text run."""

    def __init__(self, pages: Iterable[str]) -> None:
        self.nodes: list[Node] = []
        self.texts: list[str] = []
        self._open: list[_OpenElement] = []
        self._n_open: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_chars = 0
        self._title = ""
        self._known_attributes: dict[str, tuple[int | None, int, bool]] = {}
        for page in pages:
            self._read(page)

    def _read(self, page: str) -> None:
        self._open = [_OpenElement("", len(self.nodes), False, False)]
        self._n_open.clear()
        self.nodes.append(Node(-1, 0, _PAGE))
        self._title = ""
        leading_text, *tokens = _MARKUP.split(page.removeprefix("\ufeff"))
        self._add_text(leading_text)
        for raw_tag, raw_text, slash, tag, attributes, text in batched(
            tokens, _MARKUP.groups + 1
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_tag and raw_tag.lower() == "title":
                self._title = (
                    self._title
                    or " ".join(_unescape(raw_text).split())[:_TITLE_COMPARISON_LIMIT]
                )
            if text:
                self._add_text(text)
        self._end_run()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            if tag in ("br", "hr"):
                self._end_run()
            return
        if attributes not in self._known_attributes:
            self._known_attributes[attributes] = _parse_attributes(attributes)
        role_kind, hints, is_hidden = self._known_attributes[attributes]
        kind = role_kind or _KIND_BY_TAG.get(tag)
        skip_text = is_hidden or tag in _IGNORED_TAGS
        if (
            kind is None
            and hints & CLUTTER_HINT
            and self._open[-1].tag not in _TEXT_BLOCK_TAGS
        ):
            kind = _BOX

        if kind:
            self._end_run()
            self._end("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._open[-1].tag)
            node = self._add_node(kind, hints)
        elif tag == "a" or (
            (skip_text or self._n_open[tag]) and not attributes.endswith("/")
        ):
            node = self._open[-1].node
        else:
            return
        parent = self._open[-1]
        self._open.append(
            _OpenElement(
                tag, node, parent.is_link or tag == "a", parent.is_unshown or skip_text
            )
        )
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        open_count = self._n_open[tag]
        while open_count and self._n_open[tag] == open_count:
            if self._open[-1].node != self._open[-2].node:
                self._end_run()
            self._n_open[self._open.pop().tag] -= 1

    def _add_text(self, text: str) -> None:
        if not self._open[-1].is_unshown:
            self._run.append(_unescape(text))
            self._link_chars += self._open[-1].is_link * len(text)

    def _end_run(self) -> None:
        if text := self._run and " ".join("".join(self._run).split()):
            is_title = 0 < len(self._title) <= 2 * len(text) and self._title.startswith(
                text[:_TITLE_COMPARISON_LIMIT]
            )
            self._add_node(
                _TEXT,
                TITLE_HINT * is_title,
                len(text),
                min(self._link_chars, len(text)),
            )
            self.texts.append(text)
        self._run, self._link_chars = [], 0

    def _add_node(self, *fields: int) -> int:
        parent = self._open[min(len(self._open) - 1, _MAX_DEPTH)].node
        self.nodes.append(Node(parent, self.nodes[parent].depth + 1, *fields))
        return len(self.nodes) - 1


def _unescape(text: str) -> str:
    return html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(attributes: str) -> tuple[int | None, int, bool]:
    """Return the kind implied by an element's ARIA role, its hint flags, and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values.get(attribute, "") for attribute in ("class", "id", "itemprop")
    )
    words = _NAME_WORD.findall(_LAYOUT_MODIFIER.sub("", names))
    hints = sum({_HINT_BY_WORD.get(word.lower(), 0) for word in words})
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    is_hidden |= bool(_HIDDEN_STYLE.search(values.get("style", "")))
    return _KIND_BY_TAG.get(_TAG_BY_ROLE.get(values.get("role"))), hints, is_hidden
