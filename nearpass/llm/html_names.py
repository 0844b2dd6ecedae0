"""Infer an HTML element's page region and visibility from its tag name and attributes."""

import re
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple


class Region(IntEnum):
    """The page region indicated by an element's tag, role, id or class."""

    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2
    DOUBTFUL = 3
    BOILERPLATE = 4


# HTML tags, grouped by the type of content they indicate.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_SEMANTIC_TAGS = frozenset("article h1 main th thead tr".split())

# Keywords commonly used in roles, ids and classes to identify page regions.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle adsense advert adverts advertisement advertising alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion
    disqus foot footer gdpr login masthead menu modal nav navigation newsletter notice pager pagination popup
    promo recommended related replies reply respond responses search share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
_AMBIGUOUS_WORDS = frozenset(
    "aside bottom byline head header legal links meta rail side tags teaser top".split()
)
_ARTICLE_WORDS = frozenset("article articlebody entry post story".split())
_MAIN_WORDS = frozenset("content main".split())
# Modifiers mark a name as a state or style ("has" in "has-sidebar"). Fillers add no meaning ("box" in "adbox").
_MODIFIER_WORDS = frozenset(
    "align border category closed disabled enabled has is margin no open pad padding tag with without".split()
)
_FILLER_WORDS = frozenset(
    """area articles bar block box buttons container form item left links list main page panel posts reader right
    section site slot stories sub this top unit user wrap wrapper""".split()
)
_SCREEN_READER_CLASSES = frozenset("screen-reader-text sr-only visually-hidden".split())

_NAMING_ATTRIBUTES = (
    "role",
    "class",
    "itemprop",
    "data-component",
    "data-role",
    "data-testid",
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_FILLER = f"(?:{'|'.join(sorted(_FILLER_WORDS))})?"
_BOILERPLATE_WORD = re.compile(
    f"{_FILLER}(?:{'|'.join(sorted(_BOILERPLATE_WORDS))}){_FILLER}"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class TagInfo(NamedTuple):
    """A start tag's region hint (``claim``) and whether its content is treated as hidden.

    ``topic`` holds the words of an id like "binary-search". If they match the element's own heading, the id is a
    link anchor and does not indicate a region. ``is_vague`` is set if the hint depends only on the keyword
    "widget", which page builders apply to every container.
    """

    claim: Region
    is_unseen: bool = False
    topic: tuple[str, ...] = ()
    is_vague: bool = False


def name_parts(name: str) -> tuple[str, ...]:
    """Split a name into lowercase words on non-letter characters and camelCase boundaries."""
    return tuple(part.lower() for part in _NAME_PART.findall(name))


@lru_cache(maxsize=4096)
def describe(tag: str, attribute_text: str) -> TagInfo:
    """Classify a start tag, given its lowercase name and raw attribute text."""
    if tag in ("html", "body"):
        return TagInfo(Region.UNMARKED)
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    names = _get_element_names(tag, attributes)
    element_id = attributes.get("id", "")
    keywords = _extract_keywords([*names, element_id])
    hint = _infer_region(tag, keywords)
    hint_without_id = _infer_region(tag, _extract_keywords(names))
    is_vague = (
        "widget" in keywords
        and _infer_region(tag, keywords - {"widget"}) < Region.DOUBTFUL
    )
    has_topic_id = hint > max(
        hint_without_id, Region.ARTICLE
    ) and not _is_only_boilerplate(element_id)
    if has_topic_id and (tag in HEADING_TAGS or tag == "span"):
        hint = hint_without_id

    is_aria_hidden = attributes.get("aria-hidden") == "true"
    if is_aria_hidden and tag == "div":
        # This may be a page-level wrapper behind a modal dialog.
        hint, is_aria_hidden = Region.BOILERPLATE, False
    is_hidden = (
        is_aria_hidden
        or "hidden" in attributes
        or not _SCREEN_READER_CLASSES.isdisjoint(names)
    )
    is_inline_boilerplate = (
        hint == Region.BOILERPLATE
        and tag in ("span", "ins")
        and "comment" not in keywords
    )
    is_css_hidden = bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    is_excluded = (
        tag in NON_TEXT_TAGS or is_hidden or is_inline_boilerplate or is_css_hidden
    )
    return TagInfo(
        hint, is_excluded, name_parts(element_id) if has_topic_id else (), is_vague
    )


def _get_element_names(tag: str, attributes: dict[str, str]) -> list[str]:
    """Return an element's names, excluding its id. Labels are free text, so only pure boilerplate labels count."""
    names = " ".join(attributes.get(name, "") for name in _NAMING_ATTRIBUTES).split()
    labels = (
        attributes.get("aria-label", ""),
        attributes.get("itemtype", "").rpartition("/")[2],
    )
    names += filter(_is_only_boilerplate, labels)
    if "-" in tag:
        names.append(tag)
    if not attributes.keys().isdisjoint(
        ("data-ad", "data-ad-client", "data-ad-slot", "data-ad-unit")
    ):
        names.append("ad")
    return names


def _extract_keywords(names: list[str]) -> set[str]:
    return {
        word
        for parts in map(name_parts, names)
        if _MODIFIER_WORDS.isdisjoint(parts)
        for word in parts
    }


def _is_only_boilerplate(name: str) -> bool:
    keywords = set(name_parts(name)) - _FILLER_WORDS
    return bool(keywords) and all(map(_BOILERPLATE_WORD.fullmatch, keywords))


def _infer_region(tag: str, keywords: set[str]) -> Region:
    if tag in BOILERPLATE_TAGS or any(map(_BOILERPLATE_WORD.fullmatch, keywords)):
        return Region.BOILERPLATE
    if keywords & _AMBIGUOUS_WORDS and tag not in _SEMANTIC_TAGS:
        return Region.DOUBTFUL
    if tag == "article" or keywords & _ARTICLE_WORDS:
        return Region.ARTICLE
    return Region.MAIN if tag == "main" or keywords & _MAIN_WORDS else Region.UNMARKED
