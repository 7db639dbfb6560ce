"""Main text extraction from web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: content extraction via tag ratios" (2010). Per-line ratios
are smoothed and split into a dense and a sparse cluster. Links and lines marked up as boilerplate
(menus, ads, comments, etc.) count as markup rather than text.

Dense lines are used to select a whole container as the content region, which preserves an
article's short paragraphs. The initial region is the headline's nearest ancestor with enough dense
text or, if there is no headline, the container that maximizes dense text minus sparse text. Unless
the article is explicitly marked up, the region is then expanded to cover the rest of its prose.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.html_lines import HEADING_TAGS, Box, Line, parse_lines
from reelmart.llm.text import iter_chunks, sanitize_text

SMOOTHING_SIGMA = 1.0
MAX_LINK_DENSITY = 0.6
# Minimum article length, chosen to exceed a site tagline or an article's lead paragraph.
ARTICLE_CHARS = 300
# Maximum length of a comment byline (author name and date).
BYLINE_CHARS = 50
# Minimum number of lines in a menu.
MENU_LINES = 3
_PAGE_TAGS = {"", "body"}
_CONTENT_TAGS = {"main", "section"}
_COMMENT_HEADING = re.compile(
    r"(\d+ |reader |user |leave an? )?"
    r"(comments?|repl(y|ies)|responses?|kommentare?|commentaires?|comentarios?)( \(\d+\))?:?",
    re.IGNORECASE,
)


def _is_link_list(line: Line) -> bool:
    return line.link_chars > MAX_LINK_DENSITY * len(line.text)


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted mean of each value and its neighbours."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    sums, weights = (
        np.convolve(terms, kernel) for terms in (values, np.ones(len(values)))
    )
    return (sums / weights)[radius:-radius]


def upper_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Split values into two clusters at the optimal threshold and return a mask of the upper one.

    The lower centroid is fixed at 0, so a page containing only prose is not split.
    """
    sorted_values = np.sort(values)[::-1]
    split_scores = sorted_values.cumsum() ** 2 / np.arange(1, len(values) + 1)
    return values >= sorted_values[split_scores.argmax()]


def _is_boilerplate(line: Line) -> bool:
    """Check for boilerplate markup, exempting elements with a headline and article-length prose."""
    return line.frame is not None and line.frame.prose < ARTICLE_CHARS


def _detect_comment_lines(lines: Sequence[Line], boxes: Sequence[Box]) -> np.ndarray:
    """Flag unmarked comment lines, found under a comments heading or in siblings with bylines."""

    def has_byline(box: Box) -> bool:
        first, second = lines[box.start : box.start + 2]
        is_generic_block = box.tag != "td" and first.block in (
            "article",
            "div",
            "section",
        )
        return is_generic_block and len(first.text) <= BYLINE_CHARS < len(second.text)

    h1_counts = np.append(0, np.cumsum([line.block == "h1" for line in lines]))
    candidates = [box for box in boxes if 0 < box.start < box.end - 1]
    candidates = [
        box for box in candidates if 0 < h1_counts[box.start] == h1_counts[box.end]
    ]
    posts = [*filter(has_byline, candidates)]
    posts_per_parent = Counter(box.parent for box in posts)
    threads = [
        box for box in candidates if _COMMENT_HEADING.fullmatch(lines[box.start].text)
    ]
    is_comment = np.zeros(len(lines), bool)
    for box in threads + [box for box in posts if posts_per_parent[box.parent] > 1]:
        is_comment[box.start : box.end] = True
    return is_comment


class _Page:
    """A parsed page with prefix sums of dense prose length and of dense minus sparse length."""

    def __init__(self, lines: Sequence[Line], boxes: Sequence[Box], sigma: float):
        self.lines, self.boxes = lines, boxes
        self.is_frame = np.array(
            [*map(_is_boilerplate, lines)]
        ) | _detect_comment_lines(lines, boxes)
        line_lengths = np.array([len(line.text) for line in lines])
        is_link = np.array([*map(_is_link_list, lines)])
        is_prose = ~self.is_frame & ~is_link
        prose_lengths = (line_lengths - [line.link_chars for line in lines]) * is_prose
        ratios = np.log1p(prose_lengths / np.maximum([line.tags for line in lines], 1))
        is_dense = upper_cluster_mask(smooth(ratios, sigma) * is_prose)
        self._dense = np.append(0, (prose_lengths * is_dense).cumsum())
        self._gains = np.append(
            0,
            np.where(is_dense, prose_lengths, -line_lengths * ~self.is_frame).cumsum(),
        )
        self._links = np.append(0, (is_link & ~self.is_frame).cumsum())
        self._dense_places = np.flatnonzero(prose_lengths * is_dense)
        self.enough = max(1, min(ARTICLE_CHARS, self._dense[-1] / 3))

    def dense(self, box: Box, start: int = 0) -> int:
        return self._dense[box.end] - self._dense[max(start, box.start)]

    def gain(self, box: Box) -> int:
        return self._gains[box.end] - self._gains[box.start]

    def has_menu(self, start: int, end: int) -> bool:
        return self._links[end] - self._links[start] >= MENU_LINES

    def is_menu(self, box: Box) -> bool:
        """Return whether a box is mostly links, with at most a title's length of prose."""
        num_link_lines = self._links[box.end] - self._links[box.start]
        return (
            2 * num_link_lines > box.end - box.start and self.dense(box) <= BYLINE_CHARS
        )

    def is_layout(self, box: Box, start: int) -> bool:
        """Return whether a box wraps site layout as well as the article beginning at ``start``."""
        is_wrapper = box.tag not in _CONTENT_TAGS and self.has_menu(box.start, start)
        return box.tag in _PAGE_TAGS or is_wrapper

    def goes_on(self, box: Box, start: int, from_index: int) -> bool:
        """Return whether the article at ``start`` continues in ``box`` from ``from_index`` onward.

        All dense prose counts, except short snippets without a content tag that are in a layout
        container or next to a menu.
        """
        if self.dense(box, from_index) >= self.enough:
            return True
        lo, hi = np.searchsorted(self._dense_places, [from_index, box.end])
        for container in {self.lines[index].box for index in self._dense_places[lo:hi]}:
            is_near_menu = container is not box and self.has_menu(
                container.start, container.end
            )
            is_aside = is_near_menu or self.is_layout(box, start)
            if {box.tag, container.tag} & _CONTENT_TAGS or not is_aside:
                return True
        return False

    def widened(self, region: Box, headline: int | None) -> Box:
        """Expand ``region`` to the outermost ancestor that adds article content."""
        inner, start = region, headline or 0
        while outer := inner.parent:
            inner_chars = self.dense(inner, start)
            if inner.tag == "main" and 2 * inner_chars >= self.dense(
                self.boxes[0], start
            ):
                break
            adds_enough_text = self.dense(outer, start) - inner_chars >= self.enough
            if (
                adds_enough_text
                or headline is not None
                and self.goes_on(outer, start, inner.end)
            ):
                region = outer
            inner = outer
        return region

    def headline(self) -> int | None:
        """Return the line index of the first ``h1`` with enough prose before the next, or None."""
        h1_indices = [
            index for index, line in enumerate(self.lines) if line.block == "h1"
        ]
        h1_indices = [index for index in h1_indices if not self.is_frame[index]]
        for index, end in zip(h1_indices, [*h1_indices[1:], len(self.lines)]):
            if self._dense[end] - self._dense[index] >= self.enough:
                return index
        return None

    def region(self) -> tuple[Box, int]:
        """Return the article's container and the index of its first line."""
        candidates = [box for box in self.boxes if self.dense(box)]
        headline = self.headline()
        if headline is None:
            # Iterate in reverse so that ties go to the innermost container, which comes last.
            region = max(reversed(candidates), key=self.gain)
        else:
            region = self.lines[headline].box
            while (
                region.tag != "article" and self.dense(region, headline) < self.enough
            ):
                region = region.parent
        articles = [box for box in candidates if box.tag == "article"]
        for box in sorted(articles, key=self.dense, reverse=True):
            overlaps = box.start < region.end and region.start < box.end
            if overlaps and 2 * self.dense(box) >= self.dense(region):
                return box, box.start - (headline == box.start - 1)
        if region.tag != "article":
            region = self.widened(region, headline)
        return region, region.start if headline is None else headline

    def places(self, region: Box, start: int) -> Iterator[int]:
        """Yield the region's line indices, beginning at ``start``.

        Unless the region is an ``<article>``, menus that follow its own prose are skipped.
        Iteration stops at such a menu, or at a sparse layout box, only if the article does not
        continue after it.
        """
        direct_indices = (
            index
            for index in range(start, region.end)
            if self.lines[index].box is region
        )
        prose_indices = (
            index
            for index in direct_indices
            if len(self.lines[index].text) > BYLINE_CHARS
        )
        last_prose_index = max(prose_indices, default=start)
        dense_threshold = self._dense[start] + self.enough
        cursor, end = start, region.end
        for box in self.boxes if region.tag != "article" else ():
            is_after_prose = (
                last_prose_index < box.start < end
                and self._dense[box.start] >= dense_threshold
            )
            is_sparse = box.end - box.start >= MENU_LINES and self.gain(box) < 0
            if not (is_after_prose and is_sparse and box.parent.start <= start):
                continue
            is_menu = self.is_menu(box)
            is_end_candidate = is_menu or self.is_layout(region, start)
            if is_end_candidate and not self.goes_on(
                region, start, box.end if is_menu else box.start
            ):
                end = box.start
            elif is_menu:
                yield from range(cursor, box.start)
                cursor = box.end
        yield from range(cursor, end)


def extract_article_text(html: str, sigma: float = SMOOTHING_SIGMA) -> str:
    """Extract the article from an HTML page as newline-separated text blocks."""
    lines, boxes = parse_lines(html)
    if not lines or not (page := _Page(lines, boxes, sigma)).dense(boxes[0]):
        return ""
    region, start = page.region()

    def is_article_line(index: int) -> bool:
        line = lines[index]
        if page.is_frame[index]:
            is_title = line.frame and line.frame.is_header and line.block == "h1"
            return is_title and region.tag not in _PAGE_TAGS
        is_form = line.form and (
            line.form.start > region.start or line.form.end < region.end
        )
        is_menu = (
            _is_link_list(line) and line.block != "p" and line.block not in HEADING_TAGS
        )
        return not (is_form or is_menu)

    line_indices = filter(is_article_line, page.places(region, start))
    return "\n".join(lines[index].text for index in line_indices)


def extract_main_text(
    pages: DataFrame,
    keep_columns: Sequence[str] = ("page_id", "url"),
    sigma: float = SMOOTHING_SIGMA,
) -> DataFrame:
    """Return ``keep_columns``, the main ``text`` extracted from ``html``, and its ``n_chars``.

    Character references are decoded, and whitespace within a block is collapsed to one space.
    Null pages and pages without prose produce an empty string. Malformed HTML is parsed on a
    best-effort basis, with no limit on page length or nesting depth. Rows are processed
    independently, without a shuffle.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, 2**20):
            texts = [
                extract_article_text(html, sigma) for html in chunk["text"].to_pylist()
            ]
            yield chunk.set_column(
                len(keep_columns), "text", pa.array(texts, chunk["text"].type)
            )

    sanitized = pages.select(*keep_columns, sanitize_text("html"))
    texts = sanitized.mapInArrow(extract, sanitized.schema.toNullable())
    return texts.withColumn("n_chars", F.length("text").cast("long"))
