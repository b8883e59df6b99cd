"""Infer the role of an HTML element from its tag name and attributes."""

from __future__ import annotations

import re
from functools import reduce
from operator import or_
from typing import NamedTuple


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
UNRENDERED_TAGS = _name_set(
    "iframe noembed noframes noscript script style svg template textarea title"
)
FORM_CONTROL_TAGS = _name_set("button input label select textarea")
BLOCK_TAGS = _name_set(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol option p pre search section summary table tbody
    td tfoot th thead tr ul"""
)

# Each start tag implicitly closes an open element in the first tuple, unless one in the second was opened after it.
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    "option": (("option",), ("select",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}

TEXT_NODE_TAG = "#text"
TAG_CATEGORIES = {
    "text": _name_set(TEXT_NODE_TAG),
    "paragraph": _name_set("p blockquote pre"),
    "title": _name_set("h1"),
    "heading": _name_set("h2 h3 h4 h5 h6"),
    "list": _name_set("dl ol ul"),
    "item": _name_set("dd dt li"),
    "table": _name_set("caption table tbody td tfoot th thead tr"),
    "figure": _name_set("figcaption figure"),
    "division": _name_set("center div section"),
}

# Maps each hint to a regex matched against tag names and tokens from class, id and role attributes.
HINTS = {
    "article": "article",
    "main": "main(?:content|text)?",
    "content": "(?:article|post|entry|story)(?:body|content|text)|content|entry|post|story|prose|body|text",
    "header": "(?:site|page)?header|masthead|banner|topbar|top|hdr|head|logo|brand(?:ing)?",
    "menu": r"\w*nav(?:bar|i|igation)?|\w*menu\w*|(?:bread)?crumbs?|pagination|pager|toolbar|toc|skip|tabs",
    "footer": r"\w*footer\w*|(?:site|page)?foot|ftr|contentinfo|copyright|colophon|legal|bottom|imprint",
    "sidebar": (
        r"aside|\w*sidebar\w*|side(?:col)?|complementary|widgets?|related\w*|recomm\w+|popular|trending|rail|teasers?"
        "|more"
    ),
    "advert": r"ads?|adv|ad(?:box|slot|unit|sense|sbygoogle|vert\w*)|sponsor\w*|promo\w*|affiliate|cta",
    "notice": (
        r"cookie\w*|consent|gdpr|noti(?:ce|f\w+)|alert(?:dialog)?|dialog|modal|popup|overlay|paywall|disclaimer"
        "|announcements?"
    ),
    "comment": (
        "(?:user|reader|post)?comments?(?:list|box|area|section|body|form)?|cmts?|disqus|discussion|repl(?:y|ies)"
        "|respon(?:d|ses?)|feedback|thread|reactions"
    ),
    "social": r"shar(?:e|ing)|sharebar|social\w*|follow|tags",
    "form": r"form|fieldset|search\w*|login|signup|subscri\w+|newsletter|button|btn|label|select",
    "hidden": "hidden|sr",
}

# Position and layout modifiers that do not change the meaning of a name such as "left-sidebar-box".
QUALIFIERS = _name_set(
    """area articles bar block box buttons col column container desktop global icons inline inner item items left link
    links list mobile only outer page panel posts primary reader region right secondary section site slot sticky stories
    unit user visually wrap wrapper"""
)
# These identify form controls only as tag names. In attribute values they are as likely to mean a caption or a style.
_CONTROL_TAGS = _name_set("label select")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")

_HINT_PATTERNS = [re.compile(pattern) for pattern in HINTS.values()]
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def hint_mask(*names: str) -> int:
    """Return the bitmask for the named hints."""
    return sum(1 << list(HINTS).index(name) for name in names)


BOILERPLATE_MASK = hint_mask(
    "menu",
    "footer",
    "sidebar",
    "advert",
    "notice",
    "comment",
    "social",
    "form",
    "hidden",
)
# On inline elements, names such as "comment" or "more" are as likely to indicate styling as boilerplate.
INLINE_BOILERPLATE_MASK = hint_mask(
    "menu", "advert", "notice", "social", "form", "hidden"
)
_BOILERPLATE_OR_HEADER_MASK = BOILERPLATE_MASK | hint_mask("header")


class ElementTraits(NamedTuple):
    """An element's hint bitmasks, class names and optional ``data-main`` label.

    A name is a strong boilerplate hint only if it matches in full. A partial match, as in "binary-search" or
    "acme-sidebar", is a weak hint stored in ``faint``, which the model weighs against the node's position and content.
    """

    hints: int
    faint: int
    classes: str
    is_main: bool | None


def parse_element_traits(tag: str, attributes: str) -> ElementTraits:
    """Parse an element's traits from its tag name and raw attribute string."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = [
        (source, name)
        for source in _NAMING_ATTRIBUTES
        for name in attrs.get(source, "").split()
    ]
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    hints = hint_mask("hidden") * bool(is_hidden)
    weak_hints = 0
    for source, name in [
        ("tag", tag),
        *names,
        ("aria-label", attrs.get("aria-label", "")),
    ]:
        token_hints = {
            token: _match_hints(token)
            for token in map(str.lower, _NAME_PART_PATTERN.findall(name))
        }
        matched_bits = reduce(or_, token_hints.values(), 0)
        # A heading's id is an anchor that repeats its topic.
        is_heading_anchor = (
            source == "id"
            and tag in TAG_CATEGORIES["title"] | TAG_CATEGORIES["heading"]
        )
        is_full_match = all(
            bits or token in QUALIFIERS for token, bits in token_hints.items()
        )
        is_strong = (
            is_full_match
            and not is_heading_anchor
            and (source == "tag" or _CONTROL_TAGS.isdisjoint(token_hints))
        )
        weak_bits = 0 if is_strong else matched_bits & _BOILERPLATE_OR_HEADER_MASK
        hints = hints | matched_bits & ~weak_bits
        weak_hints = weak_hints | weak_bits
    return ElementTraits(
        hints,
        weak_hints,
        attrs.get("class", ""),
        attrs["data-main"] != "no" if "data-main" in attrs else None,
    )


def _match_hints(token: str) -> int:
    return sum(
        1 << bit
        for bit, pattern in enumerate(_HINT_PATTERNS)
        if pattern.fullmatch(token)
    )
