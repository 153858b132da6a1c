"""Main text extraction from web pages using a graphical model over their DOM trees.

Each block is classified as frame (an ancestor of the article), content, or clutter (boilerplate). A block's state
depends on its own features and on its parent's state: a short line is content inside the article but not outside it.
Message passing scores all blocks of a page jointly and gives each text node its probability of being content.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length, lit

from riskloom.llm.arrays import decode_texts, iter_text_batches
from riskloom.llm.grouping import SEED, seeded_sample
from riskloom.llm.html_blocks import (
    CLUTTER_HINT,
    CONTENT_HINT,
    HEADER_HINT,
    KINDS,
    TITLE_HINT,
    Blocks,
    Node,
)
from riskloom.llm.page_layouts import generate_labelled_pages
from riskloom.llm.tree_crf import Forest, fit_weights, state_marginals

FRAME, CONTENT, CLUTTER = STATES = range(3)

_L2_PENALTY = 0.2
_TRAINING_STEPS = 100
_BATCH_BYTES = 2**21

# Paragraphs are not independent evidence: uncapped, a slight bias across thousands would outweigh the article's features.
_MAX_VOTES = 100


def train_content_model(
    pages: DataFrame,
    html_column: str = "html",
    label_column: str | None = None,
    max_pages: int = 200,
    max_page_chars: int = 200_000,
    n_synthetic_pages: int = 600,
) -> np.ndarray:
    """Fit the model weights on a bounded sample of `pages` plus synthetic pages in common layouts.

    The sample is seeded and has at most `max_pages` distinct pages of at most `max_page_chars` each. `label_column`
    holds a page's main text, one block per line. If it is omitted, pages with exactly one `article` element are labelled
    from their markup. Unlabelled pages are ignored. The synthetic pages allow training even on an empty DataFrame.
    """
    label = col(label_column) if label_column else lit("")
    candidates = pages.select(
        col(html_column).alias("html"), label.alias("label")
    ).filter(col("label").isNotNull())
    sample = seeded_sample(
        candidates.filter(length("html") <= max_page_chars),
        max_pages,
        candidates.count(),
    ).collect()
    examples = (
        [tuple(row) for row in sample]
        if label_column
        else label_by_markup([row.html for row in sample])
    )
    return fit_content_model(
        [*examples, *generate_labelled_pages(n_synthetic_pages, SEED)]
    )


def extract_main_text(
    pages: DataFrame,
    model: np.ndarray,
    html_column: str = "html",
    min_probability: float = 0.5,
) -> DataFrame:
    """Add a `text` column with all blocks of each page whose content probability exceeds `min_probability`, one per line.

    Character references are decoded, and whitespace within a block is collapsed. A line break ends a block.
    Scripts, styles, form controls and hidden elements are excluded. Malformed HTML is parsed as in a browser.
    Null, empty and boilerplate-only pages yield an empty string. All input rows are preserved, including duplicates.
    No shuffle is needed, and an existing `text` column is overwritten.
    """

    @arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        results = (
            extract_main_text_batch(decode_texts(chunk), model, min_probability)
            for chunk in iter_text_batches(batch, _BATCH_BYTES)
        )
        return pa.concat_arrays([pa.array(texts, pa.string()) for texts in results])

    return pages.withColumn("text", extract(html_column))


def fit_content_model(examples: Sequence[tuple[str, str]]) -> np.ndarray:
    """Fit the model weights on (HTML, main text) pairs."""
    if not examples:
        raise ValueError("a content model needs labelled pages")
    trees = _PageTrees([page for page, _ in examples])
    content_lines = [
        {" ".join(line.split()) for line in text.splitlines()} for _, text in examples
    ]
    is_content = np.zeros(len(trees.page), bool)
    is_content[
        [
            node
            for node, text in trees.texts.items()
            if text in content_lines[trees.page[node]]
        ]
    ] = True
    return fit_weights(
        trees.forest,
        trees.features(),
        trees.states(is_content),
        len(STATES),
        _L2_PENALTY,
        _TRAINING_STEPS,
    )


def extract_main_text_batch(
    pages: Sequence[str], model: np.ndarray, min_probability: float = 0.5
) -> list[str]:
    """Extract the main text of each page in an in-memory batch; see `extract_main_text`."""
    trees = _PageTrees(pages)
    return trees.joined(
        state_marginals(trees.forest, trees.features(), model, _MAX_VOTES)[CONTENT]
        > min_probability
    )


def label_by_markup(pages: Sequence[str]) -> list[tuple[str, str]]:
    """Pair each page that has exactly one non-boilerplate article with that article's text, minus marked boilerplate."""
    trees = _PageTrees(pages)
    is_boilerplate = trees.forest.inherited(
        trees.are("menu", "aside", "footer", "form") | trees.hinted(CLUTTER_HINT)
    )
    is_article = trees.are("article") & ~is_boilerplate
    texts = trees.joined(trees.forest.inherited(is_article) & ~is_boilerplate)
    return [
        (pages[page], texts[page])
        for page in np.flatnonzero(np.bincount(trees.page[is_article]) == 1)
    ]


class _PageTrees:
    """The block trees of a batch of pages, stored as arrays with one entry per node."""

    def __init__(self, pages: Sequence[str]) -> None:
        blocks = Blocks(pages)
        table = np.fromiter(chain.from_iterable(blocks.nodes), np.int64).reshape(
            -1, len(Node._fields)
        )
        self._nodes = _prune_redundant_nodes(Node(*table.T))
        self.texts = dict(
            zip(np.flatnonzero(self._nodes.chars).tolist(), blocks.texts, strict=True)
        )
        self.forest = Forest(self._nodes.parent, self._nodes.depth)
        self._roots = np.flatnonzero(self._nodes.parent < 0)
        self.page = np.cumsum(self._nodes.parent < 0) - 1

    def are(self, *kinds: str) -> np.ndarray:
        return np.isin(KINDS, kinds)[self._nodes.kind]

    def hinted(self, hint: int) -> np.ndarray:
        return self._nodes.hints & hint > 0

    def joined(self, keep_mask: np.ndarray) -> list[str]:
        """Join each page's selected text nodes with newlines, in document order."""
        lines: list[list[str]] = [[] for _ in self._roots]
        text_nodes = np.flatnonzero(keep_mask & self.are("text"))
        for node, page in zip(
            text_nodes.tolist(), self.page[text_nodes].tolist(), strict=True
        ):
            lines[page].append(self.texts[node])
        return list(map("\n".join, lines))

    def states(self, is_content: np.ndarray) -> np.ndarray:
        """Label each node. The article is the innermost container of all content, and its ancestors are the frame."""
        n_content = self.forest.subtree_sums(is_content)
        has_all_content = (n_content == self._of_page(n_content)) & ~self.are(
            "text", "paragraph", "headline", "heading"
        )
        return np.select(
            [n_content == 0, self.forest.subtree_sums(has_all_content) > 1],
            [CLUTTER, FRAME],
            CONTENT,
        )

    def features(self) -> np.ndarray:
        """Build the feature matrix, one column per node: kind, markup hints, subtree text statistics and page context."""
        nodes = self._nodes
        subtree_sums = self.forest.subtree_sums
        chars = subtree_sums(nodes.chars)
        n_text_nodes = subtree_sums(self.are("text"))
        prose_chars = subtree_sums(nodes.chars - nodes.link_chars)
        link_density = (chars - prose_chars) / np.maximum(chars, 1)
        has_headline = subtree_sums(self.are("headline") & (link_density < 0.5)) > 0
        is_boilerplate = self.are("menu", "aside", "footer", "form") | self.hinted(
            CLUTTER_HINT
        )
        is_candidate = ~self.forest.inherited(is_boilerplate & ~has_headline)
        has_title = (
            subtree_sums(self.hinted(TITLE_HINT) & (link_density < 0.5) & is_candidate)
            > 0
        )
        candidate_chars = subtree_sums((nodes.chars - nodes.link_chars) * is_candidate)

        # A page's core is the container whose direct paragraphs hold the most non-link text outside marked boilerplate.
        is_paragraph = (
            self.are("text", "paragraph", "quote")
            | (self.are("box") & (n_text_nodes == 1))
        ) & ~is_boilerplate
        direct_chars = np.bincount(
            nodes.parent[is_paragraph], prose_chars[is_paragraph], len(prose_chars)
        )
        direct_chars = (
            direct_chars
            * ~(is_paragraph | self.are("headline", "heading"))
            * np.where(is_candidate, 1, 0.01)
        )
        core = np.lexsort((-direct_chars, self.page))[self._roots][self.page]
        is_core = np.arange(len(core)) == core
        has_core = subtree_sums(is_core) > 0
        is_in_core = self.forest.inherited(is_core)
        is_outside_core = ~has_core & ~is_in_core
        is_header = self.are("header") | self.hinted(HEADER_HINT)

        features = [
            np.ones(len(chars)),
            *(nodes.kind == kind for kind in range(len(KINDS))),
            self.hinted(CONTENT_HINT),
            self.hinted(CLUTTER_HINT),
            is_boilerplate,
            is_boilerplate & has_headline,
            is_header,
            is_header & has_headline,
            is_header
            & self.forest.inherited(
                self.are("article", "main") | self.hinted(CONTENT_HINT)
            ),
            chars == 0,
            chars / (chars + 30),
            chars / (chars + 300),
            n_text_nodes / (n_text_nodes + 4),
            prose_chars / (prose_chars + 100 * n_text_nodes + 1),
            is_paragraph,
            is_candidate,
            candidate_chars / np.maximum(self._of_page(candidate_chars), 1),
            link_density,
            link_density > 0.7,
            prose_chars / np.maximum(self._of_page(prose_chars), 1),
            direct_chars / np.maximum(direct_chars[core], 1),
            is_core,
            has_core,
            is_in_core,
            is_outside_core & (np.arange(len(core)) < core),
            is_outside_core & (np.arange(len(core)) > core),
            has_headline,
            has_headline & (direct_chars > 0),
            has_title,
            has_title & has_headline,
            has_headline & ~has_title & self._of_page(has_title),
            ~has_headline & self._of_page(has_headline),
            subtree_sums(self.are("article") & is_candidate) > self.are("article"),
            subtree_sums(self.are("form")) > 0,
        ]
        return np.array(features, float)

    def _of_page(self, values: np.ndarray) -> np.ndarray:
        return values[self._roots][self.page]


def _prune_redundant_nodes(nodes: Node) -> Node:
    """Remove elements with no text, and wrapper boxes that have no hints and the same text as their parent.

    A page can contain any number of these, and each would otherwise count as evidence.
    """
    forest = Forest(nodes.parent, nodes.depth)
    chars = forest.subtree_sums(nodes.chars)
    is_wrapper = (
        (nodes.kind == KINDS.index("box"))
        & (nodes.hints == 0)
        & (chars == chars[nodes.parent])
    )
    keep_mask = ((chars > 0) & ~is_wrapper) | (nodes.parent < 0)
    parent = nodes.parent.copy()
    depth = nodes.depth.copy()
    for level in forest.levels[1:]:
        parent[level] = np.where(
            keep_mask[parent[level]], parent[level], parent[parent[level]]
        )
        depth[level] = depth[parent[level]] + 1
    new_index = np.append(np.cumsum(keep_mask) - 1, -1)
    return Node(
        *(
            column[keep_mask]
            for column in nodes._replace(parent=new_index[parent], depth=depth)
        )
    )
