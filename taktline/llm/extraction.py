"""Extract the main text of web pages, using per-host voting to locate the content.

The first pass scores the containers of every page, and each page votes for the generalised tag-and-class path of its
best container. Spark counts votes per host relative to the number of pages containing the path, so a host may have
several layouts. The second pass extracts each page's text from the winning path, even if the page's own scores favour
another container, as when comments outweigh a short article. Paths with identical text across a host's distinct pages
are treated as template boilerplate and excluded. Pages are not shuffled as long as the winning paths fit in a
broadcast; otherwise large hosts are salted.
"""

from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from functools import cached_property
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from taktline.llm.markup import Block, Element, Outline
from taktline.llm.tasks import (
    Columns,
    derive_columns,
    map_batches,
    settle,
    sanitize_text,
)
from taktline.operators.joins import lookup

# Fraction of a container's score propagated to its parent. Content tags are part of the text flow and propagate in full.
_CHILD_SCORE_WEIGHT = 0.6
_CONTENT_TAGS = ("p", "ul", "ol", "dl", "table", "blockquote", "figure")
# Score multiplier for text in a container that is marked as an article or directly contains the title.
_ARTICLE_BONUS = 3.0
# Minimum votes for a winning path, as a count and as a fraction of the pages that contain the path.
_MIN_VOTES, _MIN_SUPPORT = 2, 0.4
_MIN_TEMPLATE_PAGES = 4


class Page:
    """A parsed page whose containers are scored by their non-link text plus the discounted scores of their children."""

    def __init__(self, html: str, template_paths: Collection[int] = ()):
        outline = Outline(html)
        self.blocks = outline.blocks
        self.elements = outline.elements
        self.furniture: set[Element] = set()
        for element in self.elements[1:]:
            is_boilerplate = element.look.furniture and not self._wraps_page(element)
            if (
                is_boilerplate
                or element.parent in self.furniture
                or element.path in template_paths
            ):
                self.furniture.add(element)
        self._own_text = {
            element: 0.0 for element in self.elements if element not in self.furniture
        }
        for block in self.blocks:
            if block.element in self._own_text:
                self._own_text[block.element] += max(
                    len(block.text) - 1.5 * block.link_chars, 0
                )
        self.scores = self._own_text.copy()
        for element in reversed(self.scores):
            if element.parent:
                self.scores[element.parent] += self.scores[element] * (
                    element.tag in _CONTENT_TAGS or _CHILD_SCORE_WEIGHT
                )

    @cached_property
    def _paragraph_chars_before(self) -> list[int]:
        return [
            0,
            *accumulate(len(block.text) * (block.tag == "p") for block in self.blocks),
        ]

    @cached_property
    def _titles_before(self) -> list[int]:
        return [0, *accumulate(block.tag == "h1" for block in self.blocks)]

    @cached_property
    def _main(self) -> Element | None:
        return next(
            (element for element in self.elements if element.tag == "main"), None
        )

    def _wraps_page(self, element: Element) -> bool:
        """Return whether the element wraps the main content and so is not boilerplate, regardless of its name.

        A wrapper contains ``<main>``, or contains the title and either is an article or has most of the paragraph text.
        """
        if element.tag not in ("div", "form", "main", "section", "article"):
            return False
        if (
            self._main
            and element.first <= self._main.first < self._main.stop <= element.stop
        ):
            return True
        chars = self._paragraph_chars_before
        titles = self._titles_before
        has_most_text = 2 * (chars[element.stop] - chars[element.first]) > chars[-1]
        return titles[element.stop] > titles[element.first] and (
            has_most_text or element.tag == "article"
        )

    def _merit(self, element: Element) -> float:
        if element.look.article:
            return _ARTICLE_BONUS * self.scores[element]
        return self.scores[element] + (_ARTICLE_BONUS - 1) * self._own_text[element] * (
            element in self._titled
        )

    @cached_property
    def _titled(self) -> set[Element]:
        return {block.element for block in self.blocks if block.tag == "h1"}

    def best(self) -> Element | None:
        """Return the top-scoring container after bonuses, or its enclosing article. Return None if it scores zero."""
        best = max(self.scores, key=self._merit)
        ancestor = best
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        return (ancestor or best) if self.scores[best] else None

    def ballots(self) -> Iterator[tuple[int, bool, int, int]]:
        """Yield each path, whether the page votes for it, a checksum of its text and a checksum of the page's text."""
        hashes = (
            xxh32_intdigest(block.text.encode()) * (block.element in self.scores)
            for block in self.blocks
        )
        prefix_sums = [0, *accumulate(hashes)]
        best = self.best()
        checksums = Counter()
        for element in self.scores:
            checksums[element.path] += (
                prefix_sums[element.stop] - prefix_sums[element.first]
            )
        for path, checksum in checksums.items():
            yield path, bool(best) and path == best.path, checksum, prefix_sums[-1]

    def main_text(self, winning_paths: Sequence[int] = ()) -> str:
        """Return the text under the first winning path found on the page, falling back to its best container."""
        paths = {element.path for element in self.scores}
        path = next((path for path in winning_paths if path in paths), None)
        matches = (element for element in self.scores if element.path == path)
        container = max(matches, key=self._merit, default=None) or self.best()
        return (
            "\n\n".join(block.text for block in self._article(container))
            if container
            else ""
        )

    def _article(self, container: Element) -> list[Block]:
        """Return the container's blocks, including matching siblings of a split article and the preceding title."""
        is_split = container.tag != "article" and (
            container.look.classes or container.tag == "section"
        )
        siblings = (
            part
            for part in self.scores
            if part.parent is container.parent and part.look == container.look
        )
        parts = list(siblings) if is_split else [container]
        blocks = [
            block
            for part in parts
            for block in self.blocks[part.first : part.stop]
            if self._belongs(block, part)
        ]
        if blocks and not any(block.tag == "h1" for block in blocks):
            preceding = self.blocks[: parts[0].first]
            return [
                block
                for block in preceding
                if block.tag == "h1" and self.scores.get(block.element)
            ][-1:] + blocks
        return blocks

    def _belongs(self, block: Block, part: Element) -> bool:
        """Return False for boilerplate and link-only containers, except for the title in the article's own header."""
        if block.element in self.scores:
            is_flow = (
                block.element is part
                or block.element.tag in ("p", "td", "blockquote")
                or block.tag == "h1"
            )
            return is_flow or self.scores[block.element] > 0
        return (
            block.tag == "h1"
            and part.parent is not None
            and block.element.parent in self.scores
        )


def extract_host(url_col: str = "url") -> Column:
    """Return the lowercase host without user info or port, or an empty string if the URL has no host."""
    pattern = (
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    )
    return F.coalesce(F.lower(F.regexp_extract(url_col, pattern, 1)), F.lit("")).alias(
        "host"
    )


def host_paths(pages: DataFrame, min_fraction: float = 0.01) -> DataFrame:
    """Return the content paths (``winners``, by descending support) and ``template`` paths of each ``host``.

    A winning path needs at least ``min_fraction`` of the host's votes, and ties go to the smaller hash. A template path
    has identical text on every page that contains it, and appears on at least four pages and ``min_fraction`` of the
    host's pages. These thresholds bound the size of both lists.
    """

    def emit_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rows = zip(batch["host"].to_pylist(), batch["html"].to_pylist())
            if votes := [
                (host, *vote) for host, html in rows for vote in Page(html).ballots()
            ]:
                yield list(zip(*votes))

    pages_with_host = pages.select(extract_host(), sanitize_text("html")).where(
        "host != ''"
    )
    votes = map_batches(
        pages_with_host,
        emit_votes,
        "host string, path long, chosen boolean, content long, page long",
    )
    is_static_expr = "min(content) = max(content) AND max(content) > 0 AND min(page) < max(page) AS unchanging"
    aggs = (
        F.count_if("chosen").alias("votes"),
        F.count("*").alias("pages"),
        F.expr(is_static_expr),
    )
    paths = settle(votes.groupBy("host", "path").agg(*aggs))
    path_stats = lookup(
        paths, paths.groupBy("host").agg(F.sum("votes").alias("voters")), ["host"]
    ).withColumn(
        "fixed",
        F.expr(
            f"unchanging AND pages >= greatest({_MIN_TEMPLATE_PAGES}, {min_fraction} * voters)"
        ),
    )
    vote_threshold = (
        f"greatest({_MIN_VOTES}, {_MIN_SUPPORT} * pages, {min_fraction} * voters)"
    )
    winner_expr = f"if(NOT fixed AND votes >= {vote_threshold}, struct(-votes / pages AS place, path), NULL)"
    return path_stats.groupBy("host").agg(
        F.expr(f"sort_array(collect_list({winner_expr})).path AS winners"),
        F.expr("collect_list(if(fixed, path, NULL)) AS template"),
    )


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, the extracted article ``text`` and its length ``n_chars`` for each input row.

    ``paths`` is the output of ``host_paths`` and is computed from ``pages`` by default. Character references are
    decoded, whitespace within a block is collapsed to one space, and blocks are separated by a blank line. Null or
    boilerplate-only ``html`` yields empty text. A page with no host, or with none of its host's winning paths, falls
    back to its own best container. Duplicate rows each cast a vote and each produce an output row.
    """

    def extract_text(
        htmls: pa.Array, winners: pa.Array, templates: pa.Array
    ) -> Columns:
        rows = zip(htmls.to_pylist(), winners.to_pylist(), templates.to_pylist())
        return [
            [
                Page(html, set(template or ())).main_text(paths or ())
                for html, paths, template in rows
            ]
        ]

    paths = settle(host_paths(pages)) if paths is None else paths
    joined = lookup(
        pages.select("page_id", "url", "html", extract_host()), paths, ["host"], "left"
    )
    texts = derive_columns(
        joined,
        ["page_id", "url"],
        [sanitize_text("html"), "winners", "template"],
        extract_text,
        "text string",
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))
