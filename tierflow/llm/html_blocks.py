"""Split an HTML page into text blocks annotated with metadata from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tag categories: block-level, void (no end tag), and hidden (not rendered as text).
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Elements that group blocks. Lists, blockquotes and tables with text-only cells belong to the enclosing container.
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header html main nav section td".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}

# Tags and class/id/role keywords that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment commentlist
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr header login
    masthead menu modal nav navbar navigation newsletter notice pagination paywall popup promo recommended related
    replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar trending
    widget""".split()
)

# Classes such as "has-sidebar" or "tag-advertising" describe related content, not the element's own role.
_QUALIFIER = re.compile(r"(?<![^\s_-])(?:category|has|no|tag|with|without)[_-]\S*")

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its flags and subtree metadata. `content` is "article" or "main" inside those regions."""

    tag: str
    parent: "Element | None"
    container: "Element | None" = None
    is_unseen: bool = False
    is_link: bool = False
    is_furniture: bool = False
    is_header: bool = False
    content: str | None = None
    holds_title: bool = False
    holds_main: bool = False
    chars: int = 0
    blocks: range = range(0)


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, with its innermost enclosing block-level element.

    `is_headline` marks the heading that also appears in the page's `<title>`, if any.
    """

    number: int
    text: str
    link_chars: int
    element: Element
    is_headline: bool = False


def parse_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order. Malformed markup is handled much as in a browser."""
    parser = _BlockParser()
    parser.feed(html)
    parser.finish()
    return parser.blocks


class _BlockParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "iframe")

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = self._page = Element("", None)
        self._open_tags: Counter[str] = Counter()
        self._open_blocks = [self._page]
        self._elements: list[Element] = []
        self._title_pieces: list[str] = []
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def finish(self) -> None:
        """Close any open elements, then propagate the boilerplate flag from parents to children."""
        if not self.rawdata.startswith("<"):
            self.close()
        self._end_block()
        while self._open.parent:
            self._pop()
        self._page.blocks = range(len(self.blocks))
        self._mark_headline()
        has_titled_article = any(
            element.tag == "article" and element.holds_title
            for element in self._elements
        )
        for element in self._elements:
            # A layout wrapper is often named after its sidebar, and some sites put the whole page in a form.
            has_most_text = 2 * element.chars > self._page.chars
            is_content_header = element.is_header and bool(element.content)
            is_wrapper = (
                element.holds_main
                or element.holds_title
                and (has_most_text or is_content_header)
            )
            element.is_furniture = (
                element.parent.is_furniture or element.is_furniture and not is_wrapper
            )
            # Articles nested in or next to the titled article are comments and teasers.
            element.is_furniture |= (
                has_titled_article
                and element.tag == "article"
                and not element.holds_title
            )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            if not self._open.is_unseen:
                self._end_block()
            while self._open_blocks[-1].tag == "p" or self._open_blocks[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._open_blocks[-1].tag)
        if tag == "br":
            self._line_break()
        elif tag not in _VOID_TAGS:
            self._open = _build_element(tag, dict(attrs), self._open)
            self._open.blocks = range(len(self.blocks), len(self.blocks))
            self._elements.append(self._open)
            self._open_tags[tag] += 1
            if tag in _BLOCK_TAGS:
                self._open_blocks.append(self._open)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._open.tag == "title":
            self._title_pieces.append(data)
        elif not self._open.is_unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open.is_link else 0
            self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base method raises on most such sections."""
        return self.parse_bogus_comment(i, report)

    def _mark_headline(self) -> None:
        """Flag the longest heading found in the page title. The site name may also match, but is usually shorter."""
        title = _collapse_whitespace("".join(self._title_pieces))
        headings = (block for block in self.blocks if block.element.tag in HEADING_TAGS)
        candidates = [
            block
            for block in headings
            if 3 * len(block.text) >= len(title) and block.text in title
        ]
        if headline := min(
            candidates,
            key=lambda block: (-len(block.text), block.element.tag),
            default=None,
        ):
            headline.is_headline, element = True, headline.element
            while element:
                element.holds_title, element = True, element.parent

    def _line_break(self) -> None:
        """Treat a single `<br>` as whitespace and two consecutive ones as a block boundary."""
        if self._after_break:
            self._end_block()
        self._pieces.append(" ")
        self._after_break = True

    def _pop(self) -> str:
        element = self._open
        if element is self._open_blocks[-1]:
            if not element.is_unseen:
                self._end_block()
            self._open_blocks.pop()
        element.blocks = range(element.blocks.start, len(self.blocks))
        self._open = element.parent
        self._open_tags[element.tag] -= 1
        self._open.chars += element.chars
        self._open.holds_title |= element.holds_title
        element.holds_main |= element.tag == "article" and element.holds_title
        self._open.holds_main |= element.holds_main
        return element.tag

    def _end_block(self) -> None:
        if self._pieces:
            text = _collapse_whitespace("".join(self._pieces))
            if text and not text.isspace():
                self.blocks.append(
                    Block(
                        len(self.blocks), text, self._link_chars, self._open_blocks[-1]
                    )
                )
                self._open_blocks[-1].chars += len(text)
            self._pieces, self._link_chars, self._after_break = [], 0, False


def _collapse_whitespace(text: str) -> str:
    """Trim `text` and collapse each run of ASCII whitespace to a single space."""
    return b" ".join(text.encode().split()).decode()


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> Element:
    boilerplate_hints = _BOILERPLATE_TAGS & {tag}
    is_hidden = parent.is_unseen or tag in _HIDDEN_TAGS
    is_article = (
        parent.content == "article"
        or tag == "article"
        or attributes.get("itemprop") == "articleBody"
    )
    is_main = tag == "main" or attributes.get("role") == "main"
    if attributes and tag not in ("html", "body"):
        names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        boilerplate_hints |= _BOILERPLATE_WORDS.intersection(
            map(str.lower, _NAME_WORD.findall(_QUALIFIER.sub("", names)))
        )
        is_hidden |= "hidden" in attributes or bool(
            _INVISIBLE_STYLE.search(attributes.get("style") or "")
        )
    if is_article:
        boilerplate_hints -= {"header"}
    return Element(
        tag,
        parent,
        container=(
            parent if parent.tag in _CONTAINER_TAGS else parent.container or parent
        ),
        # Inline boilerplate, such as a share button, is dropped from the surrounding text.
        is_unseen=is_hidden or bool(boilerplate_hints) and tag not in _BLOCK_TAGS,
        is_link=parent.is_link or tag == "a" and "href" in attributes,
        is_furniture=bool(boilerplate_hints),
        is_header=boilerplate_hints == {"header"},
        content="article" if is_article else "main" if is_main else parent.content,
        holds_title=tag == "h1",
        holds_main=is_main,
    )
