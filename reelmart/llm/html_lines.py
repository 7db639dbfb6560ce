"""Parse a page into lines of text with the standard library's event-driven HTML parser.

A line is the text a browser would render as one block, regardless of line breaks in the source.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that can contain a whole article.
CONTAINER_TAGS = {"article", "body", "center", "div", "form", "main", "section", "td"}
BLOCK_TAGS = {
    *HEADING_TAGS,
    *CONTAINER_TAGS,
    *"address aside blockquote br caption dd details dialog dl dt fieldset figcaption".split(),
    *"figure footer header hr html legend li menu nav ol p pre summary table tbody".split(),
    *"tfoot th thead tr ul".split(),
}
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose text is not rendered as prose.
IGNORED_TAGS = {
    *"audio button canvas datalist iframe noscript object script select style".split(),
    *"svg template textarea title video".split(),
}
# Tags, ARIA roles and class or id keywords that mark boilerplate around an article.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
BOILERPLATE_ROLES = {
    *"alert alertdialog banner complementary contentinfo dialog form menu menubar".split(),
    *"navigation search".split(),
}
BOILERPLATE_WORDS = {
    *"ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments".split(),
    *"consent cookie cookies copyright footer masthead menu nav navbar navigation".split(),
    *"newsletter notice pagination popup promo related replies reply share sidebar social".split(),
    *"sponsor sponsored subscribe widget".split(),
}
_ARTICLE_WORDS = {"article", "content", "entry", "post", "story"}
# Names such as "has-sidebar" describe the page layout, not the element's own role.
_LAYOUT_NAME = re.compile(
    r"(?<!\S)(?:\S{1,40}[-_])?(?:has|no|with|without)[-_]\S+", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass(eq=False, slots=True)
class Box:
    """A container element and its line range, from ``start`` to ``end`` (exclusive)."""

    tag: str
    parent: "Box | None"
    start: int
    end: int = 0


@dataclass(eq=False, slots=True)
class BoilerplateElement:
    """An element marked as boilerplate; ``prose`` counts non-link characters after its ``h1``."""

    is_header: bool
    has_headline: bool = False
    prose: int = 0


class Line(NamedTuple):
    """A block's text, the count of ``tags`` since the previous line, and its enclosing elements."""

    text: str
    tags: int
    link_chars: int
    frame: BoilerplateElement | None
    block: str
    box: Box
    form: Box | None


class _Scope(NamedTuple):
    tag: str
    block: str
    box: Box
    form: Box | None = None
    is_unseen: bool = False
    frame: BoilerplateElement | None = None
    is_link: bool = False


def _is_hidden(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return bool(_HIDDEN_STYLE.search(attributes.get("style", "")))


def _extract_name_words(attributes: dict[str, str]) -> set[str]:
    names = _LAYOUT_NAME.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    return {word.lower() for word in _NAME_WORD.findall(names)}


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.boxes = [Box("", None, 0)]
        self._scopes = [_Scope("", "", self.boxes[0])]
        self._open = Counter()
        self._parts = []
        self._tags = 0
        self._link_chars = 0

    def _frame(self, tag: str, attributes: dict[str, str]) -> BoilerplateElement | None:
        if tag in ("html", "body", "main"):
            return None
        words = _extract_name_words(attributes) if attributes else set()
        # Treat a nested <article> as a comment on the outer one.
        is_boilerplate = tag in BOILERPLATE_TAGS or tag == "article" and self._open[tag]
        if (
            is_boilerplate
            or attributes.get("role") in BOILERPLATE_ROLES
            or words & BOILERPLATE_WORDS
        ):
            return BoilerplateElement(is_header=False)
        in_article = (
            self._open["article"] or self._open["main"] or words & _ARTICLE_WORDS
        )
        return (
            BoilerplateElement(is_header=True)
            if "header" in {tag, *words} and not in_article
            else None
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            while (block := self._scopes[-1].block) in _IMPLIED_END_TAGS.get(
                tag, ()
            ) or (block == "p" and tag != "br"):
                self._close(block)
            self._end_line()
        self._tags += 1
        if tag in VOID_TAGS:
            return
        parent = self._scopes[-1]
        attributes = {name: value or "" for name, value in attrs}
        boilerplate = self._frame(tag, attributes)
        box = parent.box
        if tag in CONTAINER_TAGS:
            box = Box(
                "main" if attributes.get("role") == "main" else tag,
                box,
                len(self.lines),
            )
            self.boxes.append(box)
        is_ignored = (
            tag in IGNORED_TAGS
            or _is_hidden(attributes)
            or bool(boilerplate)
            and tag not in BLOCK_TAGS
        )
        scope = _Scope(
            tag,
            tag if tag in BLOCK_TAGS else parent.block,
            box,
            box if tag == "form" else parent.form,
            parent.is_unseen or is_ignored,
            boilerplate or parent.frame,
            parent.is_link or tag == "a" and "href" in attributes,
        )
        self._scopes.append(scope)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        scope = self._scopes[-1]
        if not scope.is_unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) * scope.is_link

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do, where the base class would raise an error."""
        return self.parse_bogus_comment(start, report)

    def _close(self, tag: str) -> None:
        while self._scopes:
            scope = self._scopes[-1]
            if scope.tag == scope.block:
                self._end_line()
                scope.box.end = len(self.lines)
            self._open[self._scopes.pop().tag] -= 1
            if scope.tag == tag:
                return

    def _end_line(self) -> None:
        scope = self._scopes[-1]
        if scope.is_unseen:
            return
        if text := " ".join("".join(self._parts).split()):
            if boilerplate := scope.frame:
                boilerplate.prose += (
                    len(text) - self._link_chars
                ) * boilerplate.has_headline
                boilerplate.has_headline |= scope.block == "h1"
            context = boilerplate, scope.block, scope.box, scope.form
            self.lines.append(Line(text, self._tags, self._link_chars, *context))
            self._tags = 0
        self._parts, self._link_chars = [], 0

    def close(self) -> None:
        super().close()
        self._close("")


def parse_lines(html: str) -> tuple[list[Line], list[Box]]:
    """Return a page's lines and its containers in pre-order, starting with the page root."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines, parser.boxes
