"""Locate a page's main content from its DOM structure, even without semantic markup."""

import re
from collections import defaultdict
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate

from nearpass.llm.html_blocks import MIN_PROSE_CHARS, Block, Element
from nearpass.llm.html_names import Region

_CONTAINER_TAGS = ("article", "div", "main", "td")
_ENTRY_TAGS = ("article", "div", "li", "section")
# Headings of comment sections (in English, German, Spanish and French) and related-article lists.
_LISTING_HEADING = re.compile(
    r"((\d+ |reader |user )?(comments|responses|replies|kommentare|comentarios|commentaires)( ?\(\d+\))?"
    r"|(1|one) (comment|response|reply|kommentar|comentario|commentaire)"
    r"|(\d+|one) (thoughts? on|comments? on|responses? to) [\"“].*"
    r"|(leave|add|post) a (comment|reply)"
    r"|related (articles|posts|stories)|you (may|might) also like) ?:?",
    re.IGNORECASE,
)
# Boilerplate phrases in footers, side boxes, adverts, cookie notices and related-article links.
_COPYRIGHT = re.compile(
    r"(©|copyright\W+\d{4}).{0,150}|.{0,60}all rights reserved\.?", re.IGNORECASE
)
_BOX_HEADING = re.compile(
    r"about (us|me|the author|this (site|blog))|newsletter|subscribe|follow us",
    re.IGNORECASE,
)
_ADVERT_LABEL = re.compile(
    r"advert(isement)?|sponsored( content)?|anzeige|werbung|publicidad|publicité",
    re.IGNORECASE,
)
_COOKIE_NOTICE = re.compile(
    r"(we use|(this|our) (web ?)?site uses) cookies\b.{0,250}", re.IGNORECASE
)
_RELATED_LINK_PREFIX = re.compile(
    r"(read (also|more|next)|(see|also) (also|read)|related) ?:", re.IGNORECASE
)
_BODY_SHARE, _TITLED_BODY_SHARE = 0.7, 0.25
_MAX_ENTRY_BLOCKS = 6
_MAX_LABEL_CHARS, _MAX_PROMPT_CHARS = 60, 250


class Placement(Enum):
    """A block's role in the layout. ``LISTING`` is a list of comments or teasers; ``PROMPT`` is a call to action."""

    UNKNOWN = auto()
    TITLE = auto()
    BODY = auto()
    OUTSIDE = auto()
    LISTING = auto()
    PROMPT = auto()


@dataclass(slots=True)
class _Span:
    """A half-open range ``[first, stop)`` of block indices."""

    first: int
    stop: int


def classify_placements(blocks: list[Block]) -> list[Placement]:
    """Classify each block of a page. Blocks default to ``UNKNOWN`` if no container is identified as the body."""
    spans = _spans(blocks)
    listing_flags = _flag_listing_blocks(blocks, spans)
    weights = [
        0 if in_listing else _content_weight(block)
        for block, in_listing in zip(blocks, listing_flags)
    ]
    cum_weights = list(accumulate(weights, initial=0))
    content_shares = {
        element: (cum_weights[span.stop] - cum_weights[span.first])
        / max(cum_weights[-1], 1)
        for element, span in spans.items()
        if element.tag in _CONTAINER_TAGS and span.stop - span.first > 1
    }
    body = _find_titled_body(blocks, spans, content_shares) or _find_dominant_body(
        spans, content_shares
    )
    placements = [
        (
            Placement.OUTSIDE
            if body or _COPYRIGHT.fullmatch(block.text)
            else Placement.UNKNOWN
        )
        for block in blocks
    ]
    if body:
        placements[body.first : body.stop] = [Placement.BODY] * (body.stop - body.first)
    title_candidates = (
        range(body.stop)
        if body
        else [i for i, block in enumerate(blocks[1:]) if block.is_paragraph]
    )
    if h1_indices := [i for i in title_candidates if blocks[i].element.tag == "h1"]:
        placements[h1_indices[-1]] = Placement.TITLE
    for element, span in spans.items():
        is_minor = (
            2 * (cum_weights[span.stop] - cum_weights[span.first]) < cum_weights[-1]
        )
        is_prompt_candidate = element.has_control or _is_advert_label(
            blocks[span.first]
        )
        if (
            is_prompt_candidate
            and is_minor
            and _is_call_to_action(element, blocks, span)
        ):
            placements[span.first : span.stop] = [Placement.PROMPT] * (
                span.stop - span.first
            )
        elif (
            is_minor
            and _is_side_box(element, blocks[span.first])
            and placements[span.first] == Placement.UNKNOWN
        ):
            placements[span.first : span.stop] = [Placement.OUTSIDE] * (
                span.stop - span.first
            )
    placements = [
        Placement.PROMPT if _is_boilerplate_phrase(block) else placement
        for block, placement in zip(blocks, placements)
    ]
    return [
        Placement.LISTING if in_listing else placement
        for placement, in_listing in zip(placements, listing_flags)
    ]


def _content_weight(block: Block) -> float:
    """Return the block's non-link character count, boosted in content regions and zero in likely boilerplate."""
    return (
        len(block.text)
        * (1 - block.link_share)
        * (1 + 2 * block.region)
        * (block.region < Region.DOUBTFUL)
    )


def _spans(blocks: list[Block]) -> dict[Element, _Span]:
    """Map each element that contains blocks to its span, with ancestors ordered before descendants."""
    spans: dict[Element, _Span] = {}
    for i, block in enumerate(blocks):
        element, unseen = block.element, []
        while element and element not in spans:
            unseen.append(element)
            element = element.parent
        spans.update((node, _Span(i, i)) for node in reversed(unseen))
        spans[block.element].stop = i + 1
    for element, span in reversed(spans.items()):
        if element.parent:
            spans[element.parent].stop = max(spans[element.parent].stop, span.stop)
    return spans


def _find_titled_body(
    blocks: list[Block],
    spans: dict[Element, _Span],
    content_shares: dict[Element, float],
) -> _Span | None:
    """Find the innermost container that starts with a title and either has enough text or is an article/main tag.

    The span is extended over later siblings that look like further sections, even past an advert or a figure.
    """
    container = None
    for element, share in content_shares.items():
        leading_blocks = blocks[spans[element].first : spans[element].first + 2]
        has_title = any(
            block.element.tag == "h1" and _content_weight(block)
            for block in leading_blocks
        )
        if has_title and (
            share > _TITLED_BODY_SHARE or element.tag in ("article", "main")
        ):
            container = element
    if container is None:
        return None
    while container.tag != "article" and container.parent.region == Region.ARTICLE:
        container = container.parent
    body = _Span(spans[container].first, spans[container].stop)
    cursor = body.stop
    for element, span in spans.items():
        if span.first == cursor and element.parent is container.parent:
            sibling_blocks = blocks[span.first : span.stop]
            if (
                element.tag == "figure"
                or _is_advert_label(sibling_blocks[0])
                or not any(map(_content_weight, sibling_blocks))
            ):
                cursor = span.stop
            elif _is_section(element, sibling_blocks, container):
                cursor = body.stop = span.stop
    return body


def _is_section(element: Element, blocks: list[Block], first_section: Element) -> bool:
    """Return whether an element has prose, has no link blocks, and starts with a child ``h2`` or two child ``p`` tags.

    One paragraph is enough in the page's main region, or if the element's attributes match the first section's.
    """
    leading_tags = [
        block.element.tag for block in blocks[:2] if block.element.parent is element
    ]
    has_content_markup = (
        element.region == Region.MAIN
        or element.attributes == first_section.attributes != ""
    )
    is_continuation = (
        has_content_markup
        and blocks[0].is_paragraph
        and blocks[0].element.parent is element
    )
    has_section_start = (
        leading_tags[:1] == ["h2"] or leading_tags == ["p", "p"] or is_continuation
    )
    has_prose = any(len(block.text) > MIN_PROSE_CHARS for block in blocks)
    is_boilerplate = _is_side_box(element, blocks[0]) or any(
        block.is_link for block in blocks
    )
    return has_section_start and has_prose and not is_boilerplate


def _is_side_box(element: Element, first_block: Block) -> bool:
    """Return whether an element starts with a subheading such as "About us"."""
    is_child_subheading = (
        first_block.is_heading
        and first_block.element.tag != "h1"
        and first_block.element.parent is element
    )
    return is_child_subheading and bool(_BOX_HEADING.fullmatch(first_block.text))


def _find_dominant_body(
    spans: dict[Element, _Span], content_shares: dict[Element, float]
) -> _Span | None:
    """Find the innermost container with most of the text, stopping at an article so that it is kept whole."""
    body = None
    for element, share in content_shares.items():
        if share > _BODY_SHARE:
            body = spans[element]
            if element.region == Region.ARTICLE:
                break
    return body


def _flag_listing_blocks(
    blocks: list[Block], spans: dict[Element, _Span]
) -> list[bool]:
    """Flag the blocks that belong to a comment or teaser listing after the start of the content.

    A listing starts with a heading such as "3 comments", or consists of similar siblings that each have text plus
    a link or a label such as a name or date. An article nested in another article is treated as a comment.
    """
    first_prose = next(
        (
            i
            for i, block in enumerate(blocks)
            if _content_weight(block) > MIN_PROSE_CHARS
        ),
        len(blocks),
    )
    first_title = next(
        (
            i
            for i, block in enumerate(blocks)
            if block.element.tag == "h1" and _content_weight(block)
        ),
        None,
    )
    last_prose = _last_sibling_paragraph(blocks, first_prose)
    siblings = defaultdict(list)
    listings = []
    in_article = set()
    for element, span in spans.items():
        if element.parent in in_article or (
            element.tag == "article" and span.first <= first_prose < span.stop
        ):
            in_article.add(element)
        if (
            element.tag not in _ENTRY_TAGS
            or element.holds_landmark
            or span.first <= first_prose
        ):
            continue
        if element.tag == "article" and element.parent in in_article:
            listings.append(span)
            in_article.remove(element)
        elif 1 < span.stop - span.first <= _MAX_ENTRY_BLOCKS:
            is_prose_list_item = element.tag == "li" and span.stop <= last_prose
            if _is_listing_entry(blocks[span.first : span.stop], is_prose_list_item):
                siblings[element.parent, element.tag].append(span)
    listings += [
        span for entries in siblings.values() if len(entries) > 1 for span in entries
    ]
    content_start = (
        first_prose if first_title is None else min(first_title + 1, first_prose)
    )
    for i in range(content_start + 1, len(blocks)):
        if blocks[i].is_heading and _LISTING_HEADING.fullmatch(blocks[i].text):
            listings.append(_Span(i, spans[blocks[i].element.parent].stop))

    listing_flags = [False] * len(blocks)
    for span in listings:
        listing_flags[span.first : span.stop] = [True] * (span.stop - span.first)
    return listing_flags


def _last_sibling_paragraph(blocks: list[Block], start: int) -> int:
    """Return the index of the last sibling paragraph after ``blocks[start]``, or ``start`` if there is none."""
    sibling_indices = (
        i
        for i in range(start, len(blocks))
        if blocks[i].element.parent is blocks[start].element.parent
    )
    return max((i for i in sibling_indices if blocks[i].is_paragraph), default=start)


def _is_listing_entry(blocks: list[Block], is_prose_list_item: bool) -> bool:
    """Return whether blocks look like a comment or teaser. Labels in prose lists may name steps, so are ignored."""
    first_block = blocks[0]
    is_label = len(first_block.text) <= _MAX_LABEL_CHARS and not (
        first_block.is_heading or first_block.ends_sentence
    )
    has_entry_marker = (
        (is_label and not is_prose_list_item)
        or first_block.is_link
        or blocks[-1].is_link
    )
    return has_entry_marker and any(block.ends_sentence for block in blocks)


def _is_advert_label(block: Block) -> bool:
    """Return whether a block is just an advert label. In a heading, list or table, the same word is content."""
    return block.element.tag in ("div", "p") and bool(
        _ADVERT_LABEL.fullmatch(block.text)
    )


def _is_boilerplate_phrase(block: Block) -> bool:
    """Return whether a block is an advert label, a related-article link, or a cookie notice outside the article."""
    is_related_link = block.link_share > 0.4 and _RELATED_LINK_PREFIX.match(block.text)
    is_cookie_notice = block.region != Region.ARTICLE and _COOKIE_NOTICE.fullmatch(
        block.text
    )
    return bool(is_related_link or is_cookie_notice) or _is_advert_label(block)


def _is_call_to_action(element: Element, blocks: list[Block], span: _Span) -> bool:
    """Return whether a container with a form control or advert has little text and no code, caption or table cell."""
    is_small = (
        element.size <= _MAX_PROMPT_CHARS
        and span.stop - span.first <= _MAX_ENTRY_BLOCKS
    )
    if element.tag not in ("div", "section") or element.holds_landmark or not is_small:
        return False
    return all(
        block.element.tag not in ("figcaption", "pre", "td")
        for block in blocks[span.first : span.stop]
    )
