"""Parse an HTML page into text blocks, each linked to its element in the DOM tree.

Malformed markup is handled roughly as in browsers: end tags may be missing or unmatched, and the page may be
truncated at any point. Parsing takes linear time in the page length for any input.
"""

import html
import re
from dataclasses import dataclass, field

# Elements whose content is neither parsed as markup nor rendered as text.
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maps each tag to the start tags that implicitly close it when they appear directly inside it.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}
# Any block-level start tag implicitly closes these elements. Inline controls do not.
CLOSED_BY_BLOCK_TAGS = frozenset({"p", "head"})
INLINE_CONTROL_TAGS = frozenset(
    "audio button canvas label math object select svg video".split()
)

# Tags, ARIA roles and class/id keywords used to classify elements.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist label object option select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright disclaimer discussion disqus foot footer gdpr header legal login "
    "masthead menu modal nav navbar navigation newsletter notice overlay pager pagination popup promo recommended "
    "related replies reply respond search share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
CONTENT_TAGS = frozenset({"article", "main"})
CONTENT_KEYWORDS = frozenset("article body content entry main post story text".split())

# Element categories, ordered from most to least likely to be main content.
CONTENT, NEUTRAL, NAMED_CHROME, CHROME, UNSHOWN = range(5)

# Elements that nest deeper than this become siblings, as they do in browsers.
MAX_DEPTH = 256

MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
          |!--(?:-?>|.*?(?:--!?>|\Z))
          |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Python cannot parse integers with thousands of digits, and eight digits already exceed the largest code point.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*+(\d{0,8})\d*+(?<=\d{9})")


@dataclass(eq=False)
class Element:
    """A DOM element. ``own_prose`` counts the characters directly inside it, excluding links and headings."""

    tag: str
    parent: "Element | None" = None
    depth: int = 0
    claim: int = NEUTRAL
    attributes: str = ""
    own_prose: int = 0

    def is_twin_of(self, other: "Element") -> bool:
        """Return whether both are siblings with the same tag and class. Only sections can match without a class."""
        if self.parent is not other.parent or self.tag != other.tag:
            return False
        own_class, other_class = (
            _parse_attributes(element.attributes).get("class")
            for element in (self, other)
        )
        return own_class == other_class and bool(own_class or self.tag == "section")


@dataclass
class Block:
    text: str
    element: Element
    link_chars: int


@dataclass
class Page:
    """Elements and text blocks in document order, so parents precede their children."""

    elements: list[Element] = field(default_factory=lambda: [Element("")])
    blocks: list[Block] = field(default_factory=list)


def read_page(markup: str) -> Page:
    """Parse HTML into a ``Page``, decoding character references and collapsing whitespace in each block."""
    parser, position = _PageParser(), 0
    while match := MARKUP_PATTERN.search(markup, position):
        if match.start() > position:
            parser.add_text(markup[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            parser.end(tag)
        elif tag not in RAW_TEXT_TAGS:
            parser.begin(tag, attributes)
        elif not attributes.endswith("/"):
            position = RAW_END_TAG_PATTERNS[tag].search(markup, position).end()
    parser.add_text(markup[position:])
    parser.end_block()
    return parser.page


def classify_element(tag: str, attributes: str) -> int:
    """Return an element's category based only on its start tag."""
    attrs = _parse_attributes(attributes)
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    if tag in ("html", "body"):
        return NEUTRAL
    if is_hidden or tag in NON_TEXT_TAGS:
        return UNSHOWN
    if tag in BOILERPLATE_TAGS or attrs.get("role") in BOILERPLATE_ROLES:
        return CHROME
    # Ignore heading ids, which usually just repeat the heading text.
    class_and_id = (
        f"{attrs.get('class', '')} {'' if tag in HEADING_TAGS else attrs.get('id', '')}"
    )
    tokens = set(map(str.lower, NAME_TOKEN_PATTERN.findall(class_and_id)))
    if tokens & BOILERPLATE_KEYWORDS and tag != "main":
        return NAMED_CHROME
    return (
        CONTENT
        if tag in CONTENT_TAGS
        or attrs.get("role") in CONTENT_TAGS
        or tokens & CONTENT_KEYWORDS
        else NEUTRAL
    )


def _parse_attributes(attributes: str) -> dict[str, str]:
    return (
        {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
        }
        if attributes
        else {}
    )


class _PageParser:
    def __init__(self):
        self.page = Page()
        self.current = self.page.elements[0]
        self.n_open: dict[str, int] = {}
        self.inline: dict[str, list[bool]] = {}
        self.pieces: list[str] = []
        self.link_chars = 0
        self.link_holder: Element | None = None

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                OVERLONG_CHAR_REF_PATTERN.sub(r"&#0\1", text) if "&#" in text else text
            )
        self.pieces.append(text)
        if self.link_holder:
            self.link_chars += len(text.strip())

    def begin(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            self._separate(tag)
        elif tag in INLINE_TAGS:
            self._begin_inline(tag, attributes)
        else:
            self.end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(self.current.tag, ()) or (
                self.current.tag in CLOSED_BY_BLOCK_TAGS
                and tag not in INLINE_CONTROL_TAGS
            ):
                self._close(self.current)
            if not (tag in INLINE_CONTROL_TAGS and attributes.endswith("/")):
                self._open(tag, classify_element(tag, attributes), attributes)

    def end(self, tag: str) -> None:
        if tag in VOID_TAGS:
            self._separate(tag)
        elif tag in INLINE_TAGS:
            self.link_holder = None if tag == "a" else self.link_holder
            if self.inline.get(tag) and self.inline[tag].pop() and self.n_open[tag]:
                self._close_last(tag)
        elif self.n_open.get(tag) and tag not in ("body", "html"):
            self._close_last(tag)
        else:
            self.end_block()

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                link_chars = min(self.link_chars, len(text))
                self.page.blocks.append(Block(text, self.current, link_chars))
                self.current.own_prose += (
                    0 if self.current.tag in HEADING_TAGS else len(text) - link_chars
                )
            self.pieces, self.link_chars = [], 0

    def _separate(self, tag: str) -> None:
        if tag in ("br", "hr"):
            self.pieces.append(" ")

    def _begin_inline(self, tag: str, attributes: str) -> None:
        """Split the block only at boilerplate or hidden elements, ignoring syntax-highlighting classes in code."""
        category = classify_element(tag, attributes) if attributes else NEUTRAL
        if splits_block := category > (
            NAMED_CHROME
            if self.n_open.get("pre") or self.inline.get("code")
            else NEUTRAL
        ):
            self.end_block()
            self._open(tag, category, attributes)
        self.inline.setdefault(tag, []).append(splits_block)
        if tag == "a" and "href" in attributes.lower():
            self.link_holder = self.current

    def _open(self, tag: str, category: int, attributes: str) -> None:
        if self.current.depth == MAX_DEPTH:
            self._close(self.current)
        self.current = Element(
            tag, self.current, self.current.depth + 1, category, attributes
        )
        self.page.elements.append(self.current)
        self.n_open[tag] = self.n_open.get(tag, 0) + 1

    def _close_last(self, tag: str) -> None:
        self.end_block()
        while self._close(self.current).tag != tag:
            pass

    def _close(self, element: Element) -> Element:
        self.n_open[element.tag] -= 1
        self.current = element.parent
        if self.link_holder is element:
            self.link_holder = None
        return element
