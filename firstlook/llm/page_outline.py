"""Fault-tolerant HTML parser that extracts the containers and text blocks of a page."""

from __future__ import annotations

import functools
import itertools
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from firstlook.llm.element_names import (
    CONTENT_WORDS,
    PASSAGE_WORDS,
    NameClassification,
    classify_element_names,
)

# HTML tags grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article center div form main section td".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        """address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure
    footer header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead tr
    ul""".split()
    )
)
CODE_TAGS = frozenset("code pre samp".split())
FORMATTING_TAGS = frozenset("b big em font i s small strike strong tt u".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe menu nav noscript object script select style
    svg template textarea title video""".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_TRUNCATED_TAG_PATTERN = re.compile(r"<[/!a-zA-Z][^<>]*\Z")
# Fraction of a container's score that propagates to its parent container.
_DECAY = 0.7
_CONTENT_BONUS, _HEADLINE_BONUS = 1.5, 2.0
# The headline bonus applies to ancestor containers up to the first with this fraction of the text.
_HEADED_SHARE = 0.25
# Boilerplate scores start at this fraction of the text length and saturate at this many characters.
_FURNITURE_SHARE, _FURNITURE_CHARS = 1 / 3, 150
# Typical lengths in characters: maximum for a byline and a lead, minimum for a paragraph.
_BYLINE_CHARS = 50
_PARAGRAPH_CHARS = 100
_LEAD_CHARS = 400
_MIN_MENU_LINKS = 3
_INDEXED_TAGS = CONTAINER_TAGS | {"table", "tr"}
_NAME_CACHE_SIZE = 4096


@dataclass(eq=False, slots=True)
class _Element:
    """A node of the parsed page, with its text statistics.

    ``step`` is its path segment. ``block``, ``container`` and ``article`` may refer to the element
    itself. ``hidden`` elements never contribute text. ``furniture`` marks boilerplate, which is
    excluded from ancestor containers but can still be, or contain, the main text. Counts other than
    ``own_chars`` include all descendants. ``prose`` counts characters outside links and headings,
    and ``opening`` is the element that holds the first text.
    """

    tag: str
    parent: _Element | None
    step: str = "body"
    naming: NameClassification = NameClassification()
    block: _Element | None = None
    container: _Element | None = None
    article: _Element | None = None
    opening: _Element | None = None
    hidden: bool = False
    furniture: bool = False
    furniture_depth: int = 0
    in_code: bool = False
    in_link: bool = False
    in_content: bool = False
    in_header: bool = False
    has_headline: bool = False
    has_title: bool = False
    has_story: bool = False
    own_chars: int = 0
    chars: int = 0
    prose: int = 0
    link_chars: int = 0
    links: int = 0
    paragraphs: int = 0
    digest: int = 0

    @property
    def is_content(self) -> bool:
        return self.tag in CONTENT_WORDS or self.naming.content

    @property
    def is_byline(self) -> bool:
        """Whether this is article header metadata, i.e. neither a heading nor a lead paragraph."""
        return (
            self.in_header
            and self.block.tag != "p"
            and self.block.tag not in HEADING_TAGS
        )


class CandidateContainer(NamedTuple):
    """A non-empty container, identified by the CRC-32 of its path.

    For descendants of the page's top-scoring container, ``digest`` is a hash of the text and
    ``share`` is its fraction of the top-scoring container's text.
    """

    checksum: int
    digest: int | None
    share: float | None


class PageOutline(HTMLParser):
    """A parsed page whose containers are addressed by tag and class paths, e.g. ``body>div.post``.

    Siblings with the same tag and classes are disambiguated by index, e.g. ``div[2]``, unless their
    names mark them as passages of a single text. The sibling with the headline uses ``div:has(h1)``
    instead, so its path is stable regardless of how many siblings precede it.
    """

    def __init__(
        self,
        html: str,
        naming_of: Callable[..., NameClassification] = classify_element_names,
    ) -> None:
        super().__init__()
        self._naming_of = naming_of
        root = _Element("body", None)
        root.block = root
        self._elements = [root]
        self._current = root
        self._open = defaultdict(list)
        self._runs: list[tuple[int, _Element, str]] = []
        self._block_number = 0
        # HTMLParser raises on unknown marked sections and overlong numeric character references.
        # Browsers treat the former as comments and the latter as the replacement character.
        html = _OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.replace("<![", "<!-["))
        self.feed(_TRUNCATED_TAG_PATTERN.sub("", html))
        if not self.rawdata.startswith("<!--"):
            self.close()
        self._measure()
        self._mark_furniture()
        self._mark_comments()
        self._number_siblings()

    def _close_through(self, element: _Element) -> None:
        while self._current is not element.parent:
            self._open[self._current.tag].pop()
            self._current = self._current.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._block_number += 1
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while tag != "br" and (self._current.block.tag in ("p", *tags_to_close)):
                self._close_through(self._current.block)
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        parent = self._current
        element = _Element(
            tag, parent, tag, hidden=parent.hidden or tag in NON_CONTENT_TAGS
        )
        element.block = (
            element if tag in BLOCK_TAGS or tag in NON_CONTENT_TAGS else parent.block
        )
        element.in_link, element.links = parent.in_link or tag == "a", int(tag == "a")
        element.container = element if tag in CONTAINER_TAGS else parent.container
        element.in_code = parent.in_code or parent.tag in CODE_TAGS
        if attrs:
            self._read_attributes(element, dict(attrs))
        self._elements.append(element)
        self._open[tag].append(element)
        self._current = element

    def _read_attributes(self, element: _Element, attrs: dict[str, str | None]) -> None:
        if "hidden" in attrs or attrs.get("aria-hidden") == "true":
            element.hidden = True
        if _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""):
            element.hidden = True
        # Classes and ids on inline elements or inside code blocks are only used for styling.
        if element.block is element and not element.in_code:
            # Ignore heading ids, which are generated from the heading text.
            element_id = None if element.tag in HEADING_TAGS else attrs.get("id")
            element.naming = self._naming_of(
                attrs.get("class"), element_id, attrs.get("role")
            )
            element.step += element.naming.classes

    def handle_endtag(self, tag: str) -> None:
        self._block_number += tag in BLOCK_TAGS
        if not self._open[tag]:
            return
        element = self._open[tag][-1]
        # As in browsers, a formatting end tag does not close a container opened inside it.
        if tag not in FORMATTING_TAGS or element.container is self._current.container:
            self._close_through(element)

    def handle_data(self, data: str) -> None:
        element = self._current
        if not element.hidden:
            self._runs.append((self._block_number, element, data))
            if text := data.strip():
                element.own_chars += len(text)
                element.digest += zlib.crc32(text.encode(errors="replace"))
                ancestor = element
                while ancestor and not ancestor.opening:
                    ancestor.opening, ancestor = element, ancestor.parent

    def _measure(self) -> None:
        for element in reversed(self._elements):
            tag = element.block.tag
            non_link_chars = 0 if element.in_link else element.own_chars
            element.chars += element.own_chars
            element.link_chars += element.own_chars - non_link_chars
            element.prose += 0 if tag in HEADING_TAGS else non_link_chars
            element.paragraphs += (
                element.tag == "p" and element.prose >= _PARAGRAPH_CHARS
            )
            element.has_headline |= tag == "h1" and element.own_chars > 0
            element.has_title |= tag in ("h1", "h2") and non_link_chars > 0
            element.has_story |= element.prose > 0 and (
                element.tag == "main"
                or (element.is_content and element.has_title)
                or (element.has_headline and element.prose >= _PARAGRAPH_CHARS)
            )
            if (parent := element.parent) and element.chars:
                parent.chars += element.chars
                parent.prose += element.prose
                parent.link_chars += element.link_chars
                parent.links += element.links
                parent.paragraphs += element.paragraphs
                parent.digest += element.digest
                parent.has_headline |= element.has_headline
                parent.has_title |= element.has_title
                parent.has_story |= element.has_story

    def _mark_furniture(self) -> None:
        """Flag boilerplate such as menus, ads and forms, unless it contains article content."""
        for element in self._elements[1:]:
            tag = element.tag
            naming = element.naming
            parent = element.parent
            element.in_content = parent.in_content or element.is_content
            is_header = tag == "header" or naming.header
            if element.block is element and not element.has_story:
                link_density = element.link_chars / max(element.chars, 1)
                is_menu = element.links >= _MIN_MENU_LINKS and link_density >= 0.8
                element.furniture = (
                    tag == "form"
                    or naming.furniture
                    or (naming.hints_at_furniture and link_density >= 0.4)
                    or (is_menu and tag != "p" and not parent.article)
                    or (is_header and not element.in_content)
                )
            parent_article = None if element.furniture else parent.article
            element.article = parent_article or (element if tag == "article" else None)
            opens_header = is_header and element.in_content and element.paragraphs < 2
            element.in_header = parent.in_header or opens_header

    def _mark_comments(self) -> None:
        """Flag unlabelled user comments after the headline's text container as boilerplate.

        Comments are detected as siblings with the same tag and classes that each have a byline.
        Bylines are not required after a long lead. After a complete article, any container without
        a leading heading or a content name counts as a comment.
        """
        with_headline = (
            node
            for node in reversed(self._elements)
            if node.has_headline and node.prose
        )
        article = next(
            (
                node
                for node in with_headline
                if node.tag in CONTAINER_TAGS and not node.furniture
            ),
            None,
        )
        if not article or article.in_header:
            return
        article = article.article or article
        is_complete = article.prose > _LEAD_CHARS and (
            article.paragraphs > 1 or article.tag == "article"
        )
        article_elements = {article}
        sibling_groups = defaultdict(list)
        for element in self._elements[self._elements.index(article) + 1 :]:
            is_continuation = element.tag != "article" and (
                element.is_content
                or element.naming.passage
                or (element.opening and element.opening.block.tag in HEADING_TAGS)
            )
            if element.parent in article_elements or is_continuation:
                article_elements.add(element)
            elif element.prose and element.tag in CONTAINER_TAGS:
                element.furniture |= is_complete
                sibling_groups[element.parent, element.step].append(element)

        def has_byline(node: _Element) -> bool:
            return node.opening.own_chars <= min(_BYLINE_CHARS, node.chars - 1) and (
                node.opening.block is node or node.opening.block.chars <= _BYLINE_CHARS
            )

        for siblings in sibling_groups.values():
            exceeds_thresholds = (
                len(siblings) > 2 and article.prose > 2 * _PARAGRAPH_CHARS
            )
            if exceeds_thresholds or (
                len(siblings) > 1 and all(map(has_byline, siblings))
            ):
                for sibling in siblings:
                    sibling.furniture = True

    def _number_siblings(self) -> None:
        sibling_groups = defaultdict(list)
        for element in self._elements:
            if element.tag in _INDEXED_TAGS and not element.hidden:
                sibling_groups[element.parent.block, element.step].append(element)
        for siblings in sibling_groups.values():
            is_passage = siblings[0].tag in PASSAGE_WORDS or siblings[0].naming.passage
            counts = {True: 0, False: 0}
            # Sort boilerplate last so content keeps its index whether or not a menu precedes it.
            for element in sorted(siblings, key=lambda node: node.furniture):
                has_h1 = element.has_headline and not is_passage
                counts[has_h1] = (
                    1 if is_passage and not element.furniture else counts[has_h1] + 1
                )
                element.step += ":has(h1)" if has_h1 and len(siblings) > 1 else ""
                element.step += f"[{counts[has_h1]}]" if counts[has_h1] > 1 else ""

    @staticmethod
    def _path(element: _Element | None) -> str:
        segments = []
        while element:
            segments += [element.step] if element.block is element else []
            element = element.parent
        return ">".join(reversed(segments))

    def _checksums(self) -> dict[_Element, int]:
        """Return the CRC-32 of the path of the body and of each container.

        Each checksum is computed incrementally from its parent's, because the total length of the
        paths is quadratic in depth.
        """
        root, *descendants = self._elements
        crcs = {root: zlib.crc32(root.step.encode())}
        for element in descendants:
            if element.block is element and not element.hidden:
                crcs[element] = zlib.crc32(
                    f">{element.step}".encode(), crcs[element.parent.block]
                )
        return {
            node: crc
            for node, crc in crcs.items()
            if node is root or node.tag in CONTAINER_TAGS
        }

    def _best(self) -> _Element | None:
        """Return the top-scoring container, based on non-link text length discounted by depth.

        A container inside an ``article`` element scores on behalf of the whole article.
        """
        text_lengths = {}
        for element in self._elements:
            parent = element.parent
            element.furniture_depth = element.furniture + (
                parent.furniture_depth if parent else 0
            )
            text_lengths[element] = (
                0 if element.in_link or element.is_byline else element.own_chars
            )
        headline_cutoff = _HEADED_SHARE * sum(
            size for node, size in text_lengths.items() if not node.furniture_depth
        )
        weighted_lengths = dict(text_lengths)
        headline_ancestors = set()
        scores = Counter()
        for element in reversed(self._elements):
            is_container = element.tag in CONTAINER_TAGS or element.parent is None
            has_headline = element in headline_ancestors or (
                element.tag == "h1" and element.has_headline
            )
            if (parent := element.parent) and not element.furniture:
                text_lengths[parent] += text_lengths[element]
                weighted_lengths[parent] += weighted_lengths[element] * (
                    _DECAY if is_container else 1
                )
                if has_headline and not (
                    is_container and text_lengths[element] >= headline_cutoff
                ):
                    headline_ancestors.add(parent)
            if is_container and weighted_lengths[element]:
                score = weighted_lengths[element] + _BYLINE_CHARS * (
                    element.has_story and has_headline
                )
                score *= _HEADLINE_BONUS**has_headline
                score *= _CONTENT_BONUS ** (element.in_content + bool(element.article))
                for _ in range(min(element.furniture_depth, 8)):
                    score = 1 / (
                        1 / (_FURNITURE_SHARE * score + 1e-9) + 1 / _FURNITURE_CHARS
                    )
                candidate = element.article or element
                scores[candidate] = max(scores[candidate], score)
        return max(scores, key=scores.get, default=None)

    def ballot(
        self,
    ) -> tuple[str | None, int | None, list[CandidateContainer], list[int]]:
        """Return the best path, its text digest, the candidates and empty containers' checksums."""
        best, checksums = self._best(), self._checksums()
        best_subtree, stats_by_checksum = {best}, {}
        for element in self._elements:
            if (
                is_descendant := element.parent is not None
                and element.parent in best_subtree
            ):
                best_subtree.add(element)
            if element.chars and element in checksums:
                # Passages share a path, so no single passage's stats can represent that path.
                is_unique_descendant = (
                    is_descendant and checksums[element] not in stats_by_checksum
                )
                stats = (
                    (element.digest, element.chars / best.chars)
                    if is_unique_descendant
                    else (None, None)
                )
                stats_by_checksum[checksums[element]] = stats
        empty_checksums = sorted(set(checksums.values()).difference(stats_by_checksum))
        candidates = [
            CandidateContainer(checksum, *stats)
            for checksum, stats in stats_by_checksum.items()
        ]
        return (
            self._path(best) or None,
            best and best.digest,
            candidates,
            empty_checksums,
        )

    def _inside(self, path: str, excluded: Collection[int] = ()) -> set[_Element]:
        """Return the containers at ``path`` and their non-boilerplate descendants.

        The containers themselves are included even if they are flagged as boilerplate.
        """
        segments = path.split(">")
        checksums = self._checksums() if excluded else {}
        root, *descendants = self._elements
        # Number of path segments matched at each element, or 0 once it diverges from the path.
        match_depths = {root: 1}
        for element in descendants:
            depth = match_depths[element.parent]
            if depth == len(segments):
                depth = (
                    0
                    if element.furniture or checksums.get(element) in excluded
                    else depth
                )
            elif depth and element.block is element:
                depth = depth + 1 if element.step == segments[depth] else 0
            match_depths[element] = depth
        matched = (
            element for element, depth in match_depths.items() if depth == len(segments)
        )
        return {
            element for element in matched if not (element.hidden or element.is_byline)
        }

    def text_at(self, path: str, excluded: Collection[int] = ()) -> str:
        """Return the text of all containers at ``path``, one block per line, without boilerplate.

        ``excluded`` holds the checksums of additional containers to omit.
        """
        elements = self._inside(path, excluded)
        runs = (
            (block, text) for block, element, text in self._runs if element in elements
        )
        blocks = itertools.groupby(runs, lambda run: run[0])
        lines = (
            " ".join("".join(text for _, text in block).split()) for _, block in blocks
        )
        return "\n".join(filter(None, lines))

    def main_text(
        self, paths: Sequence[str], excluded: Collection[int] = ()
    ) -> tuple[str, str | None]:
        """Return ``(text, path)`` for the first of ``paths`` with text, else for the best path.

        If none has text but one matches a container labelled as content, return empty text instead
        of falling back to the best path.
        """
        for path in paths:
            if text := self.text_at(path, excluded):
                return text, path
        for path in paths:
            if any(element.in_content for element in self._inside(path)):
                return "", path
        path = self._path(self._best())
        return (self.text_at(path, excluded), path) if path else ("", None)


def make_page_parser() -> Callable[[str], PageOutline]:
    """Create a per-task page parser that caches element name classifications."""
    # A module-level cache would be pickled by reference, and executors may not have this package.
    cached_classifier = functools.lru_cache(_NAME_CACHE_SIZE)(classify_element_names)
    return functools.partial(PageOutline, naming_of=cached_classifier)
