"""Parse HTML into layout elements and text blocks, classifying elements by tag, class, id and role."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Element labels inferred from markup: no signal, article content, possible boilerplate and definite boilerplate.
PLAIN, CONTENT, SUSPECT, FURNITURE = range(4)

# Tags, and keywords in classes, ids and roles, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus footer gdpr masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Keywords that indicate article content.
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
# Keywords that only describe shape or position, and are ignored when classifying a name.
LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box buttons container inner item items left link links list outer panel posts
    right section slot top unit wrap wrapper""".split()
)

# Modifier classes such as has-sidebar and tag-social do not describe the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*"
)

HEADING_RANKS = {f"h{rank}": rank for rank in range(1, 7)}
# Tags grouped by purpose. Containers are always layout elements; lists and tables only outside an article.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section".split()
)
LIST_AND_TABLE_TAGS = frozenset("dl ol table td th tr ul".split())
TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li p pre summary".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that a start tag implicitly closes. Every block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_BLOCK_TAGS = CONTAINER_TAGS | LIST_AND_TABLE_TAGS | TEXT_BLOCK_TAGS
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | [!?/][^>]*+ (?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


def classify_element_names(names: str) -> int:
    """Classify an element by its classes, id and role.

    A compound name is classified by its last significant word: ``post-footer`` and ``ad-slot`` are boilerplate
    (`FURNITURE`), while ``related-work`` is only `SUSPECT`. Conflicting names also result in `SUSPECT`.
    """
    labels = set()
    for name in _MODIFIER_CLASS_PATTERN.sub("", names).split():
        words = re.findall("[a-z]+", name)
        significant_words = [
            word
            for word in words
            if word not in LAYOUT_WORDS and word not in ARTICLE_WORDS
        ]
        if not BOILERPLATE_WORDS.isdisjoint(significant_words):
            labels.add(
                FURNITURE if significant_words[-1] in BOILERPLATE_WORDS else SUSPECT
            )
        elif not ARTICLE_WORDS.isdisjoint(words) and significant_words in (
            [],
            ["header"],
        ):
            labels.add(CONTENT)
    return SUSPECT if {CONTENT, FURNITURE} <= labels else max(labels, default=PLAIN)


@dataclass(slots=True)
class Element:
    """A layout element. `names` holds its lowercased class, id and role, and `style` lists its child tags."""

    tag: str
    names: str
    meaning: int
    parent: int
    in_article: bool
    style: list[str] = field(default_factory=list)


class Block(NamedTuple):
    """A run of text between block boundaries.

    :param element: the index of the enclosing element.
    :param lead: the number of characters before the first tag within the text.
    :param heading: the heading rank, or 0 if the block is not a heading.
    """

    element: int
    text: str
    link_characters: int
    lead: int
    heading: int


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into elements (parents first, with the body at index 0) and text blocks in document order.

    Runs in linear time, even on malformed HTML.
    """
    parser = _PageParser()
    parts = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes.lower())
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.elements, parser.blocks


class _OpenTag(NamedTuple):
    """An open tag and the parser state for its text. `block` is the stack depth of the innermost open block."""

    tag: str
    element: int
    block: int
    linked: bool
    hidden: bool


class _PageParser:
    def __init__(self):
        self.elements = [Element("body", "", PLAIN, -1, False)]
        self.blocks: list[Block] = []
        self._open = [_OpenTag("body", 0, 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_characters = 0

    def add_text(self, text: str) -> None:
        current_tag = self._open[-1]
        if not current_tag.hidden:
            self._pieces.append(unescape(text))
            if current_tag.linked:
                self._link_characters += len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                current_tag = self._open[-1]
                lead_length = len(next(filter(None, map(str.strip, self._pieces))))
                heading = HEADING_RANKS.get(self._open[current_tag.block].tag, 0)
                self.blocks.append(
                    Block(
                        current_tag.element,
                        text,
                        min(self._link_characters, len(text)),
                        lead_length,
                        heading,
                    )
                )
            self._pieces, self._link_characters = [], 0

    def start(self, tag: str, attribute_text: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if (is_block or tag in ("br", "hr")) and not self._open[-1].hidden:
            self.end_block()
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or (tag in SKIPPED_TAGS and attribute_text.endswith("/"))
        ):
            return
        while is_block and (innermost := self._open[self._open[-1].block].tag) in (
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.end(innermost)
        if tag == "a":
            self.end(tag)

        _, element, block, linked, hidden = self._open[-1]
        attributes = {
            name: "".join(value) for name, *value in _ATTRIBUTE.findall(attribute_text)
        }
        hidden = hidden or tag in SKIPPED_TAGS or "hidden" in attributes
        hidden = hidden or (
            "style" in attributes and bool(_INVISIBLE_STYLE.search(attributes["style"]))
        )
        # A headline may link to its own page, so links inside an h1 do not count as link text.
        linked = linked or (
            tag == "a" and "href" in attributes and not self._depths["h1"]
        )
        if is_block:
            block = len(self._open)
            element = element if hidden else self._place(tag, attributes, element)
        self._depths[tag].append(len(self._open))
        self._open.append(_OpenTag(tag, element, block, linked, hidden))

    def end(self, tag: str) -> None:
        """Close a tag and its open descendants. Unmatched end tags are ignored, and inline ones never close a block."""
        depths = self._depths[tag]
        if tag in _BLOCK_TAGS and not (depths and self._open[depths[-1]].hidden):
            self.end_block()
        if depths and (
            tag in _BLOCK_TAGS
            or tag in SKIPPED_TAGS
            or depths[-1] > self._open[-1].block
        ):
            depth = depths[-1]
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def _place(self, tag: str, attributes: dict[str, str], parent: int) -> int:
        """Add an element for a block tag and return its index, or return `parent` if the tag is a plain text block."""
        parent_element = self.elements[parent]
        parent_element.style.append(tag)
        names = " ".join(
            [attributes[name] for name in ("class", "id", "role") if name in attributes]
        )
        label = (
            FURNITURE
            if tag in BOILERPLATE_TAGS
            else classify_element_names(names) if names else PLAIN
        )
        is_layout = tag in LIST_AND_TABLE_TAGS or tag == "h1" or (tag == "li" and names)
        is_boilerplate = label == FURNITURE and tag not in HEADING_RANKS
        if (
            tag in CONTAINER_TAGS
            or is_boilerplate
            or (is_layout and not parent_element.in_article)
        ):
            label = PLAIN if tag in HEADING_RANKS else label
            self.elements.append(
                Element(
                    tag,
                    names,
                    label,
                    parent,
                    parent_element.in_article or tag == "article",
                )
            )
            return len(self.elements) - 1
        return parent
