"""Split a web page into blocks of visible text, each labelled with a region inferred from its markup."""

import re
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from nearpass.llm.html_names import (
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    NON_TEXT_TAGS,
    Region,
    describe,
    name_parts,
)

# HTML tags, grouped by how they affect block splitting.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes"
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
    "a": "a",
}

# Some sites wrap the whole page in a form. Real forms contain little text.
_MAX_FORM_CHARS = 500
MIN_PROSE_CHARS = 120

_LINK_SEPARATORS = " \t\r\n\xa0|/>»·•-,"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|({_RAW_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    rf"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)


@dataclass(slots=True, eq=False)
class Element:
    """A DOM node. ``size`` is the number of non-link characters in the blocks it contains."""

    tag: str
    parent: "Element | None"
    claim: Region = Region.UNMARKED
    is_unseen: bool = False
    topic: tuple[str, ...] = ()
    is_vague: bool = False
    in_link: bool = False
    attributes: str = ""
    size: int = 0
    holds_landmark: bool = False
    has_control: bool = False
    region: Region = Region.UNMARKED


class Block(NamedTuple):
    """Text between two block boundaries, with its enclosing block-level element."""

    text: str
    link_share: float
    element: Element
    region: Region

    @property
    def is_link(self) -> bool:
        """Whether the block is mostly link text and is not a full paragraph of prose."""
        return self.link_share > 0.7 and not self.is_paragraph

    @property
    def is_paragraph(self) -> bool:
        """Whether this is a ``p`` block that is longer than ``MIN_PROSE_CHARS`` and ends a sentence."""
        return (
            self.element.tag == "p"
            and len(self.text) > MIN_PROSE_CHARS
            and self.ends_sentence
        )

    @property
    def is_heading(self) -> bool:
        """Whether the element is one of h1 to h6."""
        return self.element.tag in HEADING_TAGS

    @property
    def ends_sentence(self) -> bool:
        """Whether the text ends with terminal punctuation or a closing quote."""
        return self.text[-1] in '.!?"”。'


def split_blocks(html: str) -> list[Block]:
    """Return the page's blocks in order, with entities decoded and whitespace collapsed. Tolerates malformed HTML."""
    parser = _BlockParser()
    leading_text, *parts = _MARKUP.split(html)
    parser.add_text(leading_text)
    for slash, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


class _BlockParser:
    """Parser that tracks open elements and implicitly closes those with an omitted end tag."""

    def __init__(self):
        root = Element("", None)
        self._elements = [root]
        self._current = root
        self._holders = [root]
        self._open_counts: dict[str, int] = {}
        self._blocks: list[tuple[str, float, Element]] = []
        self._pieces: list[str] = []
        self._linked = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        if not self._current.is_unseen:
            self._pieces.append(text := _decode_entities(text) if "&" in text else text)
            if self._current.in_link:
                self._linked += len(text.strip())
            elif self._linked and not text.strip(_LINK_SEPARATORS):
                self._linked += min(len(text), len(" | "))
            self._after_break = self._after_break and text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._break_line()
            return
        # Treat a custom element as block-level if its tag or attributes indicate a page region.
        is_block = tag in _BLOCK_TAGS or (
            "-" in tag and describe(tag, attributes).claim != Region.UNMARKED
        )
        if is_block:
            if self._holders[-1].tag == "p":
                self.close("p")
            while self._holders[-1].tag in _IMPLIED_END_TAGS.get(tag, "").split():
                self.close(self._holders[-1].tag)
            self._end_block()
        elif tag in _IMPLIED_END_TAGS:
            self.close(tag)
        elif tag in ("button", "input", "select") and not self._current.is_unseen:
            self._holders[-1].has_control = True
        if tag in _VOID_TAGS or (tag in NON_TEXT_TAGS and attributes.endswith("/")):
            return

        parent = self._current
        hint, is_hidden, topic, is_vague = describe(tag, attributes)
        in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
        self._current = Element(
            tag,
            parent,
            hint,
            is_hidden or parent.is_unseen,
            topic,
            is_vague,
            in_link,
            attributes,
        )
        self._elements.append(self._current)
        self._open_counts[tag] = self._open_counts.get(tag, 0) + 1
        if is_block:
            self._holders.append(self._current)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_counts.get(tag):
            closed, self._current = self._current, self._current.parent
            self._open_counts[closed.tag] -= 1
            if closed is self._holders[-1]:
                self._end_block()
                self._holders.pop()
            if closed.tag == tag:
                break

    def finish(self) -> list[Block]:
        self._end_block()
        root, *elements = self._elements
        for element in reversed(elements):
            element.parent.size += element.size
            element.parent.holds_landmark |= element.holds_landmark or element.tag in (
                "main",
                "h1",
            )
        for text, _, node in self._blocks:
            if (
                node.tag in HEADING_TAGS
                and node.parent.topic
                and node.parent.topic == name_parts(text)
            ):
                node.parent.claim = Region.UNMARKED
        self._settle_regions()
        if all(
            node.region >= Region.DOUBTFUL
            for _, link_density, node in self._blocks
            if link_density < 1
        ):
            self._take_first_article_for_landmark()
            self._settle_regions()
        return [
            Block(text, link_density, node, node.region)
            for text, link_density, node in self._blocks
        ]

    def _settle_regions(self) -> None:
        root, *elements = self._elements
        for element in elements:
            element.region = _resolve_region(element, root.size)

    def _take_first_article_for_landmark(self) -> None:
        """Use the first article as a landmark. If the whole page is excluded, a wrapper has a misleading name."""
        articles = (
            node
            for node in self._elements
            if node.tag == "article" and node.claim == Region.ARTICLE
        )
        element, ancestors = next(articles, None), []
        while element:
            ancestors.append(element)
            element = element.parent
        if BOILERPLATE_TAGS.isdisjoint(element.tag for element in ancestors):
            for element in ancestors:
                element.holds_landmark = True

    def _break_line(self) -> None:
        """Treat a single line break as whitespace, and end the block on two consecutive breaks."""
        if self._after_break:
            self._end_block()
        self._pieces.append(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._linked, len(text))
                self._blocks.append((text, link_chars / len(text), self._holders[-1]))
                self._holders[-1].size += len(text) - link_chars
            self._pieces, self._linked = [], 0


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Numeric references too long to be a code point become the replacement character."""
    return unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )


def _resolve_region(element: Element, page_size: int) -> Region:
    """Resolve an element's region from its own region hint and its parent's resolved region."""
    hint = element.claim
    parent_region = element.parent.region
    if element.tag == "form" and element.size > max(0.9 * page_size, _MAX_FORM_CHARS):
        return parent_region
    if (
        element.is_vague
        and parent_region in (Region.MAIN, Region.ARTICLE)
        and 2 * element.size > page_size
    ):
        return parent_region
    if hint >= Region.DOUBTFUL and element.holds_landmark:
        # This is either a page-level wrapper or the part of an article that contains its title.
        if 2 * element.size > page_size:
            return parent_region
        if parent_region in (Region.MAIN, Region.ARTICLE):
            return Region.DOUBTFUL
    if element.tag == "header" and parent_region == Region.ARTICLE:
        return Region.DOUBTFUL
    is_title = element.tag == "h1" or (
        element.tag in HEADING_TAGS and element.parent.tag == "header"
    )
    if parent_region == Region.DOUBTFUL and is_title:
        grandparent_region = element.parent.parent.region
        return (
            grandparent_region
            if grandparent_region in (Region.MAIN, Region.ARTICLE)
            else parent_region
        )
    return max(hint, parent_region)
