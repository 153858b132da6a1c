"""Synthetic labelled pages in common web layouts, for training a content model without annotated data.

The model uses page structure rather than wording, so the text is random filler. Each section is marked by a semantic
tag, a class name, or nothing, so the model learns to use markup hints without depending on them.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable

# Maps each page section to its semantic tag (if any) and common class names.
_PARTS = {
    "article": ("article", "post entry-content story article-body content main-text"),
    "main": (
        "main",
        "main content page-body container wrapper page inner content-sidebar-wrap",
    ),
    "title": ("header", "entry-header post-title article-head"),
    "header": ("header", "header masthead site-header topbar"),
    "menu": ("nav", "menu navbar breadcrumbs main-nav pagination"),
    "sidebar": ("aside", "sidebar widget related-posts side-content"),
    "notice": ("dialog", "cookie-notice consent alert newsletter"),
    "advert": ("", "ad advert sponsored-content promo banner"),
    "share": ("", "share social tags related"),
    "comments": ("", "comments post-comments discussion responses"),
    "comment": ("article", "comment comment-body reply post"),
    "footer": ("footer", "footer site-footer copyright"),
}
_BY_ELEMENT, _BY_NAME, _UNMARKED = range(3)


def generate_labelled_pages(count: int, seed: int) -> list[tuple[str, str]]:
    """Generate `count` synthetic (HTML, main text) pairs."""
    return [
        _PageGenerator(random.Random(f"{seed}/{index}")).page()
        for index in range(count)
    ]


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self._chance = rng
        self._style = rng.choice(
            (_BY_ELEMENT, _BY_ELEMENT, _BY_NAME, _BY_NAME, _UNMARKED)
        )
        self._paragraph_tag = self._chance.choice(("p", "p", "p", "p", "div"))
        self._main_text: list[str] = []

    def page(self) -> tuple[str, str]:
        if self._sometimes(0.06):
            body = self._main(200) if self._sometimes(0.3) else self._article()
        else:
            is_boilerplate_only = self._style != _UNMARKED and self._sometimes(0.06)
            article = (
                ""
                if is_boilerplate_only
                else self._part("article", self._article(), omitted=0.1)
            )
            article += self._some(self._share, self._advert, self._comments, self._form)
            columns = [
                self._part("main", self._some(self._menu) + article, omitted=0.5),
                self._some(self._sidebar),
            ]
            self._chance.shuffle(columns)
            if self._sometimes(0.15):
                columns = [
                    "<table><tr>",
                    *(f"<td>{column}</td>" for column in columns),
                    "</tr></table>",
                ]
            top = self._some(
                self._notice, self._header, self._menu, self._advert, each=0.55
            )
            bottom = self._some(self._comments, each=0.3) + self._some(
                self._footer, each=0.85
            )
            body = (
                top
                + self._wrapped("".join(columns))
                + bottom
                + self._some(self._notice)
            )
        body = f"<form>{body}</form>" if self._sometimes(0.03) else body
        title = (
            self._main_text[0] if self._main_text and self._sometimes(0.6) else "Site"
        )
        return f"<html><title>{title}</title><body>{body}</body></html>", "\n".join(
            self._main_text
        )

    def _article(self) -> str:
        level = self._chance.choice("1111112")
        title = f"<h{level}>{self._main(14)}</h{level}>" if self._sometimes(0.9) else ""
        title = title and self._part("title", title, omitted=0.75)
        max_words = self._chance.choice(
            (3, 8, 60, 150, 300, 1000)
            if self._style != _UNMARKED
            else (30, 100, 150, 300)
        )
        # Simulate content with many short lines, such as poetry.
        blocks = [
            self._paragraph(max_words)
            for _ in range(40 if max_words < 10 and self._sometimes(0.3) else 1)
        ]
        for _ in range(self._chance.choice((0, 1, 2, 3, 5, 8, 14))):
            blocks.append(
                self._insert() if self._sometimes(0.13) else self._block(max_words)
            )
        footer = (
            self._some(self._share, self._footer, self._comments, each=0.2)
            if self._style != _UNMARKED
            else ""
        )
        body = "".join(blocks)
        return (
            title
            + (
                f'<div class="article-body">{body}</div>'
                if self._sometimes(0.15)
                else body
            )
            + footer
        )

    def _block(self, max_words: int) -> str:
        match self._chance.randrange(16):
            case 0 | 1:
                return f"<h2>{self._main(8)}</h2>"
            case 2:
                return f"<ul>{self._several(lambda: f'<li>{self._main(20, linked=0.15)}</li>')}</ul>"
            case 3:
                return f"<table>{self._several(lambda: f'<tr><td>{self._main(3)}<td>{self._main(8)}</tr>')}</table>"
            case 4:
                return f"<blockquote>{self._paragraph(60) if self._sometimes(0.5) else self._main(60)}</blockquote>"
            case 5:
                return f"<section><h2>{self._main(8)}</h2>{self._several(lambda: self._paragraph(max_words))}</section>"
            case 6:
                return f"<div>{self._paragraph(max_words) if self._sometimes(0.5) else self._main(max_words)}</div>"
            case 7:
                return f"{self._main(max_words)}<br>"
        return self._paragraph(max_words)

    def _insert(self) -> str:
        """Generate in-article boilerplate. Unmarked prose is excluded because it is indistinguishable from content."""
        marked_generators = (
            self._advert,
            self._advert,
            self._sidebar,
            self._notice,
            self._menu,
        ) * (self._style != _UNMARKED)
        return self._chance.choice((self._share, self._form, *marked_generators))()

    def _paragraph(self, max_words: int) -> str:
        return f"<{self._paragraph_tag}>{self._main(max_words, linked=0.25)}</{self._paragraph_tag}>"

    def _header(self) -> str:
        template = self._chance.choice(
            ("<h1>{}</h1>", "<h1><a>{}</a></h1>", "<a>{}</a>", "<div>{}</div>", "{}")
        )
        tagline = f"<p>{self._words(20)}</p>" if self._sometimes(0.4) else ""
        return self._part(
            "header",
            template.format(self._words(4))
            + tagline
            + self._some(self._menu, self._form),
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _share(self) -> str:
        return self._part("share", self._heading() + self._links(8))

    def _sidebar(self) -> str:
        prose = self._prose(90) if self._sometimes(0.6) else ""
        links = "" if prose and self._sometimes(0.5) else self._links(9)
        return self._part("sidebar", self._heading() + prose + links)

    def _notice(self) -> str:
        return self._part(
            "notice",
            self._prose(45)
            + (f"<a>{self._words(2)}</a>" if self._sometimes(0.5) else ""),
        )

    def _advert(self) -> str:
        return self._part(
            "advert",
            f"<a>{self._words(12)}</a>" if self._sometimes(0.3) else self._prose(40),
        )

    def _comments(self) -> str:
        use_markup_hints = self._sometimes(0.5)

        def generate_comment() -> str:
            author = self._chance.choice(
                ("<b>{}</b>", "<a>{}</a>", "<h4>{}</h4>", "")
            ).format(self._words(3))
            body = author + self._prose(120)
            return (
                self._part("comment", body, omitted=0.15)
                if use_markup_hints
                else f"<div>{body}</div>"
            )

        return self._part(
            "comments",
            self._heading() + self._several(generate_comment) + self._some(self._form),
        )

    def _form(self) -> str:
        return f"<form>{self._heading()}{self._prose(25)}<label>{self._words(3)}</label><input></form>"

    def _footer(self) -> str:
        return self._part(
            "footer", self._prose(50) + (self._links(3) if self._sometimes(0.5) else "")
        )

    def _links(self, max_words: int) -> str:
        if self._sometimes(0.6):
            return f"<ul>{self._several(lambda: f'<li><a>{self._words(max_words)}</a></li>')}</ul>"
        separator = self._chance.choice((" ", " | ", "<br>"))
        return self._several(lambda: f"<a>{self._words(max_words)}</a>{separator}")

    def _heading(self) -> str:
        return f"<h3>{self._words(3)}</h3>" if self._sometimes(0.5) else ""

    def _prose(self, max_words: int) -> str:
        return (
            f"<p>{self._words(max_words)}</p>"
            if self._sometimes(0.6)
            else self._words(max_words)
        )

    def _part(self, section: str, inner_html: str, omitted: float = 0.0) -> str:
        tag, class_names = _PARTS[section]
        if self._sometimes(omitted):
            return inner_html
        if self._style == _UNMARKED:
            return f"<div>{inner_html}</div>"
        class_attr = f' class="{self._chance.choice(class_names.split())}"'
        if self._style == _BY_ELEMENT and tag and self._sometimes(0.85):
            return f"<{tag}{class_attr if self._sometimes(0.3) else ''}>{inner_html}</{tag}>"
        tag = self._chance.choice(
            ("div", "div", "div", "section", "div" if "<" in inner_html else "p")
        )
        return f"<{tag}{class_attr}>{inner_html}</{tag}>"

    def _wrapped(self, inner_html: str) -> str:
        return f"<div>{inner_html}</div>" if self._sometimes(0.5) else inner_html

    def _main(self, max_words: int, linked: float = 0.0) -> str:
        """Generate and record a main text block. With probability `linked`, its leading words may become link text."""
        self._main_text.append(self._words(max_words))
        words = self._main_text[-1].split()
        n_linked = (
            self._chance.randint(0, min(len(words) * 2 // 3, 12))
            if self._sometimes(linked)
            else 0
        )
        return f"<a>{' '.join(words[:n_linked])}</a> {' '.join(words[n_linked:])}"

    def _words(self, max_words: int) -> str:
        n_words = self._chance.randint(
            1, min(max_words, 4) if self._sometimes(0.15) else max_words
        )
        vocabulary = [
            "".join(self._chance.choices(string.ascii_lowercase, k=size))
            for size in (4, 5, 6)
        ]
        return " ".join(self._chance.choices(vocabulary, k=n_words))

    def _some(self, *generators: Callable[[], str], each: float = 0.4) -> str:
        return "".join(generate() for generate in generators if self._sometimes(each))

    def _several(self, generate: Callable[[], str]) -> str:
        return "".join(generate() for _ in range(self._chance.randint(1, 5)))

    def _sometimes(self, probability: float) -> bool:
        return self._chance.random() < probability
