"""Parse HTML into a tree of block elements and visible text blocks, recovering from malformed markup as browsers do."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements whose direct text forms a paragraph. Text directly in any other block is an anonymous child paragraph.
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p pre li dt dd figcaption caption summary address".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | set(
    "html body main article section div blockquote center figure details fieldset hgroup ul ol dl "
    "table thead tbody tfoot tr td th nav header footer aside form menu dialog".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "title script style noscript template svg canvas iframe object audio video button select textarea".split()
)
_BOILERPLATE_TAGS = set("nav header footer aside menu dialog".split())
_BOILERPLATE_ROLES = set(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu form".split()
)
# Class and id keywords that indicate boilerplate and main content, respectively.
_BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert announcement aside banner breadcrumb "
    "breadcrumbs comment comments consent cookie cookies copyright disclaimer discussion disqus foot footer gdpr "
    "header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo rail "
    "recommended related replies reply respond responses share sharing side sidebar signup social sponsor sponsored "
    "subscribe teaser toolbar topbar widget".split()
)
_CONTENT_KEYWORDS = set("article blog body content entry main post story text".split())
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "a": ({"a"}, set()),
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_MODIFIER_PATTERN = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``own_points`` is the part of its score (``points``) that comes from direct child paragraphs.

    ``suspect`` is the nearest ancestor, or the element itself, whose tag, class or id suggests boilerplate.
    """

    tag: str
    parent: Element | None = None
    classes: str = ""
    likely: bool = False
    suspect: Element | None = None
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0
    own_points: float = 0.0


class TextBlock(NamedTuple):
    element: Element
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements. Inside an article's header, only headings are visible."""

    tag: str
    element: Element
    visible: bool = True
    in_title: bool = False


def _tokenize_names(names: str) -> set[str]:
    return {
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(_MODIFIER_PATTERN.sub("", names))
    }


def _is_excluded(tag: str, attributes: dict[str, str]) -> bool:
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES
    )
    return (
        is_hidden
        or is_boilerplate
        or tag in _INVISIBLE_TAGS
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )


class PageTree(HTMLParser):
    """A parsed HTML page. ``elements`` lists parents before their children; ``blocks`` is in document order."""

    def __init__(self, html: str):
        super().__init__()
        self.elements, self.blocks = [Element("html")], []
        self._open = [_OpenElement("", self.elements[0])]
        self._open_tags = Counter()
        self._parts = []
        self._link_chars = 0
        self._after_break = False
        # Outside SVG and MathML a marked section is a comment; some versions of the parser reject it.
        self.feed(html.replace("<![", "<!-["))
        # Skip close() if the page is truncated inside a tag or comment, so the fragment is not emitted as text.
        if not self.rawdata.startswith("<"):
            self.close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                TextBlock(
                    self._open[-1].element, text, min(self._link_chars, len(text))
                )
            )
        self._parts, self._link_chars = [], 0

    def _end_nearest(self, tags: set[str], boundary_tags: set[str]) -> None:
        if any(self._open_tags[tag] for tag in tags):
            nearest_tag = next(
                entry.tag
                for entry in reversed(self._open)
                if entry.tag in tags or entry.tag in boundary_tags
            )
            if nearest_tag in tags:
                self._pop_through(nearest_tag)

    def _pop_through(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS or tag == "hr" or (tag == "br" and self._after_break):
            self._end_nearest({"p"}, _INVISIBLE_TAGS)
            if self._open[-1].visible:
                self._end_block()
        if tag == "br":
            self.handle_data(" ")
            self._after_break = True
        if tag in _VOID_TAGS:
            return
        if tag in _IMPLIED_END_TAGS:
            self._end_nearest(*_IMPLIED_END_TAGS[tag])
        self._open.append(
            self._opened(tag, {name: value or "" for name, value in attrs})
        )
        self._open_tags[tag] += 1

    def _names(self, tag: str, attributes: dict[str, str]) -> set[str]:
        """Return class and id tokens, ignoring those in code (syntax highlighting) and heading ids (topic slugs)."""
        if (
            not attributes
            or self._open_tags["pre"]
            or (self._open_tags["code"] and tag not in _BLOCK_TAGS)
        ):
            return set()
        class_tokens, id_tokens = (
            _tokenize_names(attributes.get(name, "")) for name in ("class", "id")
        )
        in_heading = tag in HEADING_TAGS or self._open[-1].element.tag in HEADING_TAGS
        return class_tokens if in_heading else class_tokens | id_tokens

    def _opened(self, tag: str, attributes: dict[str, str]) -> _OpenElement:
        (_, element, visible, in_title), tokens = self._open[-1], self._names(
            tag, attributes
        )
        in_article = self._open_tags["article"] > 0
        # Per the HTML standard, a nested article is a comment on the enclosing one.
        likely_boilerplate = tag == "form" or (tag == "article" and in_article)
        likely_boilerplate |= tag not in (
            "html",
            "body",
            "main",
        ) and not _BOILERPLATE_KEYWORDS.isdisjoint(tokens)
        if (
            visible
            and in_article
            and (tag == "header" or tokens & _BOILERPLATE_KEYWORDS == {"header"})
        ):
            return _OpenElement(
                tag, element, visible=tag in HEADING_TAGS, in_title=True
            )
        if _is_excluded(tag, attributes) or (
            likely_boilerplate and tag not in _BLOCK_TAGS
        ):
            return _OpenElement(tag, element, visible=False)
        if tag in _BLOCK_TAGS:
            likely_content = (
                tag in ("article", "main")
                or attributes.get("role") == "main"
                or not _CONTENT_KEYWORDS.isdisjoint(tokens)
            )
            element = Element(
                tag,
                element,
                attributes.get("class", ""),
                likely_content,
                element.suspect,
            )
            element.suspect = element if likely_boilerplate else element.suspect
            self.elements.append(element)
        return _OpenElement(
            tag, element, visible or (in_title and tag in HEADING_TAGS), in_title
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS:
            self._end_nearest(HEADING_TAGS, set())
        elif tag in _BLOCK_TAGS or tag in _INVISIBLE_TAGS or tag == "a":
            self._end_nearest({tag}, set())
        else:
            self._end_nearest({tag}, _BLOCK_TAGS)

    def handle_data(self, data: str) -> None:
        if self._open[-1].visible:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0
            self._after_break &= data.isspace()
