"""A lenient, single-pass HTML parser that splits a page into text blocks in linear time on any input."""

import html
import re
from collections import defaultdict
from collections.abc import Container, Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple


class Zone(IntEnum):
    """A block's classification by its enclosing markup, from hidden or boilerplate (``FURNITURE``) to definite content."""

    UNSEEN = 0
    FURNITURE = 1
    FORM = 2
    PAGE = 3
    HINTED = 4
    MAIN = 5
    ARTICLE = 6


@dataclass(frozen=True, eq=False, slots=True)
class Region:
    """An element that defines a zone. ``number`` is its id, and ``outer`` is the nearest enclosing region."""

    number: int
    outer: "Region | None" = None

    def numbers(self) -> Iterator[int]:
        region = self
        while region:
            yield region.number
            region = region.outer


class Block(NamedTuple):
    """A block of text. ``parent`` is the id of its element's parent, used to identify siblings.

    ``depth`` counts its ancestor elements, and ``shared_depth`` those it shares with the previous block.
    ``article`` is the id of the outermost enclosing article element, if any.
    """

    text: str
    tag: str
    zone: Zone
    parent: int
    link_density: float
    depth: int
    shared_depth: int
    region: Region
    article: int


# HTML elements grouped by layout and parsing rules.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}

# Zones implied by tags and ARIA roles.
_TAG_ZONES = {
    **dict.fromkeys(
        "audio button canvas datalist object select svg template video".split(),
        Zone.UNSEEN,
    ),
    **dict.fromkeys("aside dialog footer header menu nav".split(), Zone.FURNITURE),
    "form": Zone.FORM,
    "main": Zone.MAIN,
    "article": Zone.ARTICLE,
}
_ROLE_ZONES = {
    **dict.fromkeys(
        "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split(),
        Zone.FURNITURE,
    ),
    "form": Zone.FORM,
    "main": Zone.MAIN,
    "article": Zone.ARTICLE,
}

# Words in a class or id that usually indicate boilerplate, main content, or just a property of the page.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies copyright discussion foot footer gdpr header login masthead menu
    modal nav navbar navigation newsletter notice overlay pager pagination popup promo recommended related replies
    reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_MODIFIER_WORDS = frozenset("category has is no tag with without".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Python rejects very long digit strings when parsing integers. Eight digits already exceed the Unicode range.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def parse_blocks(page: str, wrapper_ids: Container[int] = ()) -> list[Block]:
    """Return the page's visible blocks in order, with character references decoded and whitespace collapsed.

    Elements in ``wrapper_ids`` are not classified as boilerplate, regardless of their markup.
    """
    parser, pos = _BlockParser(wrapper_ids), 0
    while match := _MARKUP.search(page, pos):
        parser.add_text(page[pos : match.start()])
        pos = match.end()
        tag = (match["tag"] or "").lower()
        if match["end"]:
            parser.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = (
                pos
                if match["attributes"].endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(page, pos).end()
            )
        elif tag:
            parser.open(tag, match["attributes"], pos)
    parser.add_text(page[pos:])
    parser.end_block()
    return parser.blocks


class _Element(NamedTuple):
    """An open element. ``block`` is the depth of the nearest block element, which may be this one."""

    tag: str
    number: int
    zone: Zone
    block: int
    in_link: bool
    region: Region
    article: int


class _BlockParser:
    def __init__(self, wrapper_ids: Container[int]):
        self.blocks: list[Block] = []
        self._wrappers = wrapper_ids
        self._stack = [_Element("", 0, Zone.PAGE, 0, False, Region(0), 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._texts: list[tuple[str, _Element]] = []
        self._after_break = False
        self._shared_depth = 0

    def add_text(self, text: str) -> None:
        if text and self._stack[-1].zone != Zone.UNSEEN:
            decoded = (
                html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._texts.append((decoded, self._stack[-1]))
            self._after_break &= text.isspace()

    def open(self, tag: str, attributes: str, element_id: int) -> None:
        if tag == "br":
            self._break_line()
        elif tag == "a":
            self.close("a")
        elif tag in _BLOCK_TAGS:
            self.end_block()
            self.close("p")
            if (
                sibling_tag := self._stack[self._stack[-1].block].tag
            ) in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self.close(sibling_tag)
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        parent, depth = self._stack[-1], len(self._stack)
        block_depth = depth if tag in _BLOCK_TAGS else parent.block
        in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
        element_zone = _classify_element(
            tag, attributes, in_article=parent.zone == Zone.ARTICLE
        )
        if element_zone < Zone.PAGE and element_id in self._wrappers:
            element_zone = max(Zone.PAGE, _TAG_ZONES.get(tag, Zone.PAGE))
        zone = _resolve_nested_zone(parent.zone, element_zone)
        region = (
            parent.region
            if element_zone == Zone.PAGE
            else Region(element_id, parent.region)
        )
        article_id = parent.article or (element_id if zone == Zone.ARTICLE else 0)
        self._stack.append(
            _Element(tag, element_id, zone, block_depth, in_link, region, article_id)
        )
        self._depths[tag].append(depth)

    def close(self, tag: str) -> None:
        """Close the element and any unclosed descendants. An inline end tag cannot close a block."""
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        if tag in _BLOCK_TAGS:
            self.end_block()
        elif depth < self._stack[-1].block and self._stack[depth].zone != Zone.UNSEEN:
            return
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()
        self._shared_depth = min(self._shared_depth, depth)

    def end_block(self) -> None:
        fragments, self._texts = self._texts, []
        if fragments and (
            text := " ".join("".join(part for part, _ in fragments).split())
        ):
            link_text = " ".join(
                "".join(part for part, element in fragments if element.in_link).split()
            )
            zone = max(element.zone for part, element in fragments if part.strip())
            depth = self._stack[-1].block
            parent_depth = self._stack[max(depth - 1, 0)].block
            current = self._stack[depth]
            parent_id = self._stack[parent_depth].number
            link_density = len(link_text) / len(text)
            self.blocks.append(
                Block(
                    text,
                    current.tag,
                    zone,
                    parent_id,
                    link_density,
                    parent_depth + 1,
                    self._shared_depth,
                    current.region,
                    current.article,
                )
            )
            self._shared_depth = len(self._stack)

    def _break_line(self) -> None:
        """Treat a single line break as whitespace, and end the block on two consecutive breaks."""
        if self._after_break:
            self.end_block()
        self.add_text(" ")
        self._after_break = True


def _resolve_nested_zone(parent_zone: Zone, element_zone: Zone) -> Zone:
    """Return an element's effective zone. Boilerplate zones are inherited, except by main-content containers."""
    if element_zone == Zone.PAGE or parent_zone == Zone.UNSEEN:
        return parent_zone
    if element_zone == Zone.FORM and parent_zone > Zone.PAGE:
        return Zone.FURNITURE
    if (
        element_zone == Zone.MAIN
        or (element_zone == Zone.ARTICLE and parent_zone == Zone.FORM)
        or min(element_zone, parent_zone) >= Zone.PAGE
    ):
        return max(element_zone, parent_zone)
    return min(element_zone, parent_zone)


def _classify_element(tag: str, attributes: str, in_article: bool) -> Zone:
    """Infer a zone from the tag and attributes. An article's header holds its headline, so it is not boilerplate."""
    zone = (
        Zone.PAGE if in_article and tag == "header" else _TAG_ZONES.get(tag, Zone.PAGE)
    )
    if not attributes or tag in ("html", "body", "main") or zone == Zone.UNSEEN:
        return zone
    parsed_attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in parsed_attrs or _HIDDEN_STYLE.search(parsed_attrs.get("style", "")):
        return Zone.UNSEEN
    words = set()
    for name in f"{parsed_attrs.get('class', '')} {parsed_attrs.get('id', '')}".split():
        parts = [part.lower() for part in _NAME_WORD.findall(name)]
        words.update(parts if _MODIFIER_WORDS.isdisjoint(parts) else ())
    if in_article or words & _CONTENT_WORDS - {"main", "content"}:
        words.discard("header")
    zone = _ROLE_ZONES.get(parsed_attrs.get("role", "").lower(), zone)
    if words & _BOILERPLATE_WORDS and zone != Zone.MAIN:
        return Zone.FURNITURE
    return Zone.HINTED if zone == Zone.PAGE and words & _CONTENT_WORDS else zone
