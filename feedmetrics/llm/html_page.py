"""Parse a web page into text blocks and a tree of scored containers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags grouped by their effect on text structure.
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_CONTAINER_TAGS = _name_set("article center div main section table td")
_BLOCK_TAGS = (_HEADING_TAGS | _CONTAINER_TAGS) | _name_set(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
    "form header hgroup hr li menu nav ol p pre summary tbody tfoot th thead tr ul"
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IMPLIED_TAGS = _name_set("html head body tbody")

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_BY = {
    "li": _name_set("li"),
    "dt": _name_set("dt dd"),
    "dd": _name_set("dt dd"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}

# Tags, roles and class/id keywords that distinguish boilerplate from main content.
_NON_CONTENT_TAGS = _name_set(
    "aside audio button canvas dialog footer iframe menu nav noscript object script select style "
    "svg template textarea title video"
)
_NON_CONTENT_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
_BOILERPLATE_WORDS = _name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "consent cookie cookies footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related share sidebar social sponsor sponsored subscribe"
)
_COMMENT_WORDS = _name_set("comment commentlist comments disqus replies respond")
_ARTICLE_WORDS = _name_set("article content entry main post story")
_MODIFIER = re.compile(
    r"(has|with|no|is|tag|category)[-_]|.*[-_](open|closed|enabled|with[-_].*)$"
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
# Allow a numeric suffix, as in comment12. Limit short words to one digit to avoid matching hashes.
_NAME_WORD = re.compile(
    r"(?<![a-z0-9])(?:[a-z]{3,}(?=\d*(?![a-z0-9]))|[a-z]+(?=\d?(?![a-z0-9])))"
)
_COMMENT = re.compile(r"<!--(?:-?>|.*?--(?:!|\s*)>)", re.DOTALL)
# int() rejects strings with thousands of digits. Eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# The fraction of a container's score propagated to its parent, which favours the innermost
# container, and the score multiplier for an article nested in boilerplate.
_PASSED_UP, _WITHIN_FURNITURE = 0.85, 0.1

# Outside a marked article, sibling containers with different classes are separate page regions.
# They propagate a smaller fraction, so their parent rarely outscores the largest region.
_REGION_PROPAGATION_FACTOR = 1 / 3


class ContentLocator(NamedTuple):
    """An article's DOM location: a path such as /div/article.post, and marks such as 1:col-8.

    Each mark is a depth:class pair for a path segment. Marks disambiguate elements sharing a path.
    """

    path: str
    marks: Collection[str] = ()


class ElementKind(Enum):
    PLAIN = auto()
    ARTICLE = auto()  # marked as the main content
    HEADER = auto()  # only its headings can belong to an article
    FURNITURE = auto()  # boilerplate: excluded from an article, but may wrap one
    FOREIGN = auto()  # non-content: never contains article text


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    step: str
    kind: ElementKind
    parent: Element | None
    classes: frozenset[str] = frozenset()
    in_furniture: bool = False
    in_marked: bool = False
    article: Element | None = None
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    score: float = 0.0

    @property
    def is_left_out(self) -> bool:
        is_menu = (
            self.links >= 3 and self.link_chars > 0.8 * self.chars and self.tag != "p"
        )
        return is_menu or self.kind is ElementKind.FURNITURE

    @property
    def place(self) -> ContentLocator:
        """This element's locator: its path from the body, with every class on the path as a mark."""
        path_nodes, element = [], self
        while element.parent:
            path_nodes.append(element)
            element = element.parent
        path_nodes.reverse()
        marks = [
            mark
            for depth, node in enumerate(path_nodes, 1)
            for mark in node.marks(depth)
        ]
        return ContentLocator("/" + "/".join(node.step for node in path_nodes), marks)

    def marks(self, depth: int) -> list[str]:
        return [f"{depth}:{name}" for name in self.classes]


class Page:
    """A parsed page: its block elements (parents first) and its text blocks in document order."""

    def __init__(self, html: str) -> None:
        parser = _TextBlockParser()
        parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
        parser.close()
        self._elements = parser.elements
        self._blocks = parser.blocks
        region_scores = defaultdict(Counter)
        for element in reversed(self._elements):
            if child_scores := region_scores.pop(element, None):
                factor = (
                    _REGION_PROPAGATION_FACTOR if len(child_scores) > 1 else _PASSED_UP
                )
                element.score += child_scores.total() * factor
            if (parent := element.parent) and not element.is_left_out:
                parent.chars += element.chars
                parent.link_chars += element.link_chars
                parent.links += element.links
                if element.tag not in _CONTAINER_TAGS:
                    parent.score += element.score
                elif element.in_marked:
                    parent.score += element.score * _PASSED_UP
                elif element.score > 0:
                    region_scores[parent][element.classes] += element.score

    def best_container(self) -> Element | None:
        """Return the best article container based on this page alone, or None if it has no content."""
        best = max(self._elements, key=_content_score)
        return (
            (best.article or self._leading_article(best) or best)
            if _content_score(best) > 0
            else None
        )

    def main_text(self, locators: Sequence[ContentLocator] = ()) -> str:
        """Return the first non-empty text at `locators`, using the best container if none match."""
        matches = [containers for containers in map(self._at, locators) if containers]
        if not matches and (best := self.best_container()):
            matches = [self._at(best.place)]
        return next(filter(None, map(self._text_in, matches)), "")

    def _at(self, locator: ContentLocator) -> list[Element]:
        """Return the containers at the locator's path that match the most marks."""
        segments = locator.path.split("/")[1:] if locator.path != "/" else []
        marks = set(locator.marks)
        depths = {self._elements[0]: 0}
        mark_counts = Counter()
        for element in self._elements:
            depth = depths.get(element.parent, len(segments))
            if depth < len(segments) and element.step == segments[depth]:
                depths[element] = depth + 1
                matched_marks = marks.intersection(element.marks(depth + 1))
                mark_counts[element] = mark_counts[element.parent] + len(matched_marks)
        matches = [
            e
            for e, depth in depths.items()
            if depth == len(segments) and not e.is_left_out
        ]
        max_count = max((mark_counts[element] for element in matches), default=0)
        matches = [element for element in matches if mark_counts[element] == max_count]
        # A bare div or td is too generic to select all matching siblings, so keep only the best.
        return (
            [max(matches, key=_content_score)]
            if matches and matches[0].step in ("div", "td")
            else matches
        )

    def _leading_article(self, container: Element) -> Element | None:
        """Return the article element that holds over half of the container's text, if any."""
        articles = (
            element
            for element in self._inside([container])
            if element.article is element
        )
        return next(
            (article for article in articles if 2 * article.chars > container.chars),
            None,
        )

    def _inside(self, containers: list[Element]) -> set[Element]:
        included = set(containers)
        for element in self._elements:
            if element.parent in included and not element.is_left_out:
                included.add(element)
        return included

    def _text_in(self, containers: list[Element]) -> str:
        included = self._inside(containers)
        return "\n\n".join(
            text for element, text in self._blocks if element in included
        )


def _content_score(element: Element) -> float:
    if element.parent and (element.tag not in _CONTAINER_TAGS or element.is_left_out):
        return 0.0
    if element.kind is not ElementKind.ARTICLE:
        return 0.0 if element.in_furniture else element.score
    return 2 * element.score * (_WITHIN_FURNITURE if element.in_furniture else 1)


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, classes: str, name: str, role: str
) -> tuple[ElementKind, str]:
    """Return an element's kind and path segment (its tag plus first digit-free class or id)."""
    names = _CAMEL_CASE_BOUNDARY.sub("-", f"{classes} {name}").lower().split()
    names = [n for n in names if not _MODIFIER.match(n)]
    stable_name = next((n for n in names if re.fullmatch(r"[a-z_-]+", n)), None)
    segment = f"{tag}.{stable_name}" if stable_name else tag
    words = set(_NAME_WORD.findall(" ".join(names)))
    if tag in _HEADING_TAGS:
        # Ignore a heading's id, which only repeats its text.
        words = set(re.findall(r"[a-z]+", classes.lower())) - {"header"}
    if tag in _NON_CONTENT_TAGS or role in _NON_CONTENT_ROLES or words & _COMMENT_WORDS:
        return ElementKind.FOREIGN, segment
    if tag == "form" or words & _BOILERPLATE_WORDS:
        return (
            ElementKind.FURNITURE if tag in _BLOCK_TAGS else ElementKind.FOREIGN
        ), segment
    if tag == "header" or "header" in words:
        return ElementKind.HEADER, segment
    if {tag, role} & {"article", "main"} or words & _ARTICLE_WORDS:
        return ElementKind.ARTICLE, segment
    return ElementKind.PLAIN, segment


@lru_cache(maxsize=4096)
def _region_classes(tag: str, classes: str, name: str) -> frozenset[str]:
    """Return all non-modifier classes, including those with digits.

    Falls back to the id, except on a section, where the id is just its title.
    """
    names = classes.lower().split() or (
        [] if tag == "section" else name.lower().split()
    )
    return frozenset(n for n in names if not _MODIFIER.match(n))


@dataclass(slots=True)
class _OpenTag:
    """An open tag and the state it inherits from its ancestors."""

    tag: str
    block: Element
    is_foreign: bool = False
    in_link: bool = False
    in_header: bool = False


class _TextBlockParser(HTMLParser):
    """Collects text blocks, implicitly closing unclosed tags as browsers do."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body", "", ElementKind.PLAIN, None)]
        self.blocks: list[tuple[Element, str]] = []
        self._open = [_OpenTag("", self.elements[0])]
        self._open_tags = Counter()
        self._pending: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
            if not self._open[-1].is_foreign:
                self._end_block()
        elif tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            return

        parent, attributes = self._open[-1], dict(attrs)
        classes = attributes.get("class") or ""
        element_id = attributes.get("id") or ""
        kind, segment = _classify_element(
            tag, classes, element_id, attributes.get("role") or ""
        )
        is_non_content = (
            parent.is_foreign or kind is ElementKind.FOREIGN or _is_hidden(attributes)
        )
        open_tag = _OpenTag(
            tag, parent.block, is_non_content, parent.in_link, parent.in_header
        )
        if tag in _BLOCK_TAGS:
            open_tag.block = self._new_element(tag, segment, kind, parent.block)
            open_tag.in_header |= open_tag.block.kind is ElementKind.HEADER
            if not open_tag.block.in_marked:
                open_tag.block.classes = _region_classes(tag, classes, element_id)
        elif tag == "a" and "href" in attributes and not is_non_content:
            open_tag.in_link = True
            parent.block.links += 1
        self._open.append(open_tag)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            innermost = self._open[-1]
            if innermost.tag in _BLOCK_TAGS:
                if (
                    tag not in _BLOCK_TAGS
                    and tag not in _NON_CONTENT_TAGS
                    and tag != "a"
                ):
                    return
                if not innermost.is_foreign:
                    self._end_block()
            self._open_tags[self._open.pop().tag] -= 1
            if innermost.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        innermost = self._open[-1]
        if not innermost.is_foreign and (
            not innermost.in_header or innermost.block.tag in _HEADING_TAGS
        ):
            self._pending.append(data)
            if innermost.in_link:
                innermost.block.link_chars += len(" ".join(data.split()))

    def parse_comment(self, i: int, report: bool = True) -> int:
        """Skip a comment. Unlike browsers, the base class does not terminate one at <!--> or --!>."""
        comment = _COMMENT.match(self.rawdata, i)
        return comment.end() if comment else -1

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse <![...]> as a comment, as browsers do. The base class fails on unknown keywords."""
        return self.parse_bogus_comment(i)

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which is unused."""
        return j

    def close(self) -> None:
        """Discard an unterminated tag or comment, as browsers do.

        The base class would rescan for its end from every subsequent "<", taking quadratic time.
        """
        if self.rawdata.startswith("<") and self.rawdata != "<":
            self.rawdata = ""
        super().close()
        self._end_block()

    def _new_element(
        self, tag: str, segment: str, kind: ElementKind, parent: Element
    ) -> Element:
        if kind is ElementKind.HEADER and not (
            parent.article or parent.kind is ElementKind.ARTICLE
        ):
            kind = ElementKind.FURNITURE
        element = Element(tag, segment, kind, parent)
        element.in_furniture = parent.in_furniture or kind is ElementKind.FURNITURE
        element.in_marked = parent.in_marked or kind is ElementKind.ARTICLE
        if kind is not ElementKind.FURNITURE:
            element.article = parent.article or (element if tag == "article" else None)
        self.elements.append(element)
        return element

    def _end_implied(self, tag: str) -> None:
        tags_to_close = _IMPLICITLY_CLOSED_BY.get(tag, ())
        while True:
            innermost = self._open[-1]
            block_tag = innermost.block.tag
            if innermost.is_foreign and innermost.tag not in _BLOCK_TAGS:
                return
            if not (
                block_tag == "p"
                or block_tag in tags_to_close
                or (block_tag in _HEADING_TAGS and tag != "div")
            ):
                return
            self.handle_endtag(block_tag)

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            block = self._open[-1].block
            block.chars += len(text)
            block.score = block.chars - 0.9 * block.link_chars
            self.blocks.append((block, text))
        self._pending.clear()


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(style and _HIDDEN_STYLE.search(style))
    )
