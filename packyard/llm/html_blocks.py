"""Parse a web page into a sequence of leaf text blocks, each with its position in the DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

BLOCK_TAGS = """
    html body main article section div header footer nav aside form fieldset dialog details summary
    address center h1 h2 h3 h4 h5 h6 hgroup p pre blockquote figure figcaption ul ol menu li dl dt
    dd table caption thead tbody tfoot tr th td legend
""".split()

# Keywords found in tag names, classes, ids and roles, grouped by the page section they indicate.
SECTION_KEYWORDS = {
    "content": "article articlebody main content post entry story prose",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toc"
    " topnav subnav tabs skip",
    "header": "header masthead topbar logo branding hdr",
    "footer": "footer foot contentinfo copyright legal colophon imprint ftr",
    "sidebar": "aside sidebar side complementary widget widgets rail related recommended popular"
    " trending teaser",
    "notice": "cookie cookies consent gdpr notice alert alertdialog dialog modal popup overlay"
    " disclaimer paywall",
    "advert": "ad ads advert adverts advertisement advertising adslot adsbygoogle sponsor sponsored"
    " promo promotion banner",
    "form": "form button label newsletter subscribe signup login search",
    "comments": "comment comments commentlist reply replies respond responses discussion feedback",
    "tools": "share sharing social tags byline meta toolbar",
    "hidden": "hidden",
}

PATH_TOKENS = (*BLOCK_TAGS, *(f"part:{section}" for section in SECTION_KEYWORDS))

# Sets of path tokens are stored as bitmasks, with one bit per token.
_TOKEN_BITS = {token: 1 << index for index, token in enumerate(PATH_TOKENS)}
_KEYWORD_BITS = {
    word: _TOKEN_BITS[f"part:{section}"]
    for section in SECTION_KEYWORDS
    for word in SECTION_KEYWORDS[section].split()
}
CONTENT_MASK = _TOKEN_BITS["part:content"]
BOILERPLATE_MASK = sum(set(_KEYWORD_BITS.values())) - CONTENT_MASK

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = frozenset("""
    script style title template noscript iframe object svg canvas audio video select textarea
    """.split())

# Any block-level start tag implicitly closes an open <p>. These also close the listed tags.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead", "caption"),
}
_NAMING_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop"])


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element with its path tokens and aggregate statistics for its subtree.

    `own` is the bitmask of the element's own tokens, and `path` also includes its ancestors'.
    `block`, `named` and `furniture` refer to the nearest block-level, section-labelled and
    boilerplate element respectively, which may be the element itself.
    """

    tag: str
    parent: "Element | None"
    depth: int = 0
    own: int = 0
    path: int = 0
    in_link: bool = False
    unseen: bool = False
    block: "Element | None" = None
    named: "Element | None" = None
    furniture: "Element | None" = None
    characters: int = 0
    has_headline: bool = False
    levels_to_headline: int = 0


@dataclass(slots=True)
class Block:
    """A run of text that contains no block-level tags.

    `path` is the bitmask of the path tokens common to all of its text. `closed` is the number of
    the previous block's enclosing elements that were closed before this block started.
    """

    text: str
    element: Element
    path: int
    link_share: float
    closed: int


@dataclass(slots=True)
class Page:
    """A page's title and its visible text blocks, in document order."""

    title: str
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Split a page into blocks, with character references decoded and whitespace collapsed.

    Malformed markup is repaired much as in a browser. Unterminated tags and comments are dropped.
    """
    parser = _BlockParser()
    parser.feed(html)
    return parser.finish()


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._current = Element("", None)
        self._current.block = self._current
        self._elements = [self._current]
        self._open = Counter()
        self._title, self._blocks = "", []
        self._pieces: list[tuple[str, Element]] = []
        self._shallowest = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag in _TOKEN_BITS and not self._current.unseen:
            self._end_block()
            while self._current.block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._current.block.tag)

        parent = self._current
        token_mask = _tokens(tag, _join_naming_attributes(attrs))
        element = Element(
            tag,
            parent,
            parent.depth + (tag in _TOKEN_BITS),
            token_mask,
            parent.path | token_mask,
        )
        element.in_link = parent.in_link or tag == "a"
        element.unseen = parent.unseen or tag in _INVISIBLE_TAGS
        element.block = element if tag in _TOKEN_BITS else parent.block
        element.named = (
            element if token_mask & (CONTENT_MASK | BOILERPLATE_MASK) else parent.named
        )
        element.furniture = (
            element if token_mask & BOILERPLATE_MASK else parent.furniture
        )
        element.has_headline = tag == "h1"
        self._elements.append(element)
        self._open[tag] += 1
        self._current = element

    def handle_endtag(self, tag: str) -> None:
        if tag in _TOKEN_BITS and not self._current.unseen:
            self._end_block()
        if not self._open[tag]:
            return
        # An inline end tag does not close block-level elements that were opened inside it.
        closes_blocks = tag in _TOKEN_BITS or tag in _INVISIBLE_TAGS
        while closes_blocks or self._current.tag not in _TOKEN_BITS:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break
        self._shallowest = min(self._shallowest, self._current.depth)

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._pieces.append((data, self._current))
        elif self._current.tag == "title" and not self._title:
            self._title = " ".join(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse as a bogus comment. HTML has no marked sections, and the base class can raise."""
        return self.parse_bogus_comment(i, report)

    def finish(self) -> Page:
        """Flush buffered input, aggregate each element's subtree statistics and return the page."""
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            self.close()
        self._end_block()
        for element in reversed(self._elements[1:]):
            element.parent.characters += element.characters
            element.parent.has_headline |= element.has_headline
        for element in self._elements[1:]:
            if not element.has_headline:
                element.levels_to_headline = element.parent.levels_to_headline + (
                    element.tag in _TOKEN_BITS
                )
        return Page(self._title, self._blocks)

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        raw_text = "".join(data for data, _ in fragments)
        if not (text := " ".join(raw_text.split())):
            return
        path_mask, link_chars = -1, 0
        for data, element in fragments:
            path_mask &= -1 if data.isspace() else element.path
            link_chars += len(data) * element.in_link
        num_closed = (
            self._blocks[-1].element.depth - self._shallowest if self._blocks else 0
        )
        block_element = fragments[0][1].block
        block_element.characters += len(text)
        self._blocks.append(
            Block(
                text, block_element, path_mask, link_chars / len(raw_text), num_closed
            )
        )
        self._shallowest = block_element.depth


def _join_naming_attributes(attributes: list[tuple[str, str | None]]) -> str:
    names = []
    for name, value in attributes:
        if name in _NAMING_ATTRIBUTES and value:
            names.append(value)
        elif (
            name == "hidden"
            or name == "style"
            and re.search(r"display:\s*none", value or "")
        ):
            names.append("hidden")
    return " ".join(names)


@lru_cache(maxsize=4096)
def _tokens(tag: str, names: str) -> int:
    """Return the path token bitmask for a tag and its naming attribute values.

    Names on <html> and <body>, and modifiers such as `has-sidebar`, are ignored because they do
    not describe the element itself.
    """
    names = (
        ""
        if tag in ("html", "body")
        else re.sub(r"\b(has|with|no|tag|category)-\S+", "", names)
    )
    token_mask = _TOKEN_BITS.get(tag, 0)
    for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", f"{tag} {names}"):
        token_mask |= _KEYWORD_BITS.get(word.lower(), 0)
    return token_mask
