"""Extracts lines of text from the events of the standard library's HTML parser.

Pages are often served without line breaks, so a line is what a browser would render as one block.
Each line records the number of tags leading up to it and its enclosing block element. No full DOM
tree is built: inline elements are not stored, and blocks only reference their range of lines.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple, Self

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements used for page layout rather than text structure.
LAYOUT_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section td".split()
)
_BLOCK_TAGS = (
    HEADING_TAGS
    | LAYOUT_TAGS
    | frozenset(
        """address blockquote caption dd details dl dt fieldset figcaption figure hgroup legend li
        ol p pre summary table tbody tfoot th thead tr ul""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Elements whose content is not rendered as text.
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object option script select
    style svg template textarea title video""".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# Boilerplate indicators: tags, ARIA roles, and class or id tokens.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disqus foot footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply
    share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Inline elements that can hold an advert, and the class or id tokens that identify one. Other names
# are unreliable inline: a span named "comment" is just as likely to be part of a code listing.
_INLINE_ADVERT_TAGS = frozenset(("ins", "span"))
_ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement promo sponsored".split()
)
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names like "has-sidebar" and "post-header" contain boilerplate tokens but are false positives.
_IGNORED_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S+|(?:article|entry|post|story)[-_]*header",
    re.IGNORECASE,
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# The parser raises on overlong decimal character references and on unknown marked sections.
_LONG_NUMERIC_CHARREF = re.compile(r"&#([0-9]{9,})")
_MARKED_SECTION = re.compile(r"<!\[(?!CDATA\[)")
_CHUNK_CHARS = 2**16


@dataclass(slots=True, eq=False)
class Block:
    """A block element spanning lines [first, end).

    `is_furniture` flags boilerplate. `is_doubtful` is set when the only evidence for that is a
    partial name match, as in "post comments-open".
    """

    tag: str
    classes: str = ""
    parent: Self | None = field(default=None, repr=False)
    first: int = 0
    end: int = 0
    is_furniture: bool = False
    is_article: bool = False
    in_content: bool = False
    is_doubtful: bool = False
    has_blocks: bool = False


class Line(NamedTuple):
    text: str
    link_chars: int
    tags: int
    block: Block


class Page(NamedTuple):
    """A page's lines and non-empty blocks, in document order. The first block is the body."""

    lines: list[Line]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse `html` in chunks. Accepts any input, including badly nested or truncated markup."""
    html = _LONG_NUMERIC_CHARREF.sub(
        lambda match: f"&#0{match[1].lstrip('0')[:8]}", html
    )
    html = _MARKED_SECTION.sub("<! [", html)
    parser = _LineParser()
    for start in range(0, len(html), _CHUNK_CHARS):
        parser.feed(html[start : start + _CHUNK_CHARS])
    return parser.finish()


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._block = Block("body")
        self._page = Page([], [self._block])
        self._open: list[tuple[str, bool, bool]] = []
        self._depths: Counter[str] = Counter()
        self._hiding = 0
        self._pieces: list[str] = []
        self._link_chars = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            self._tags = 0
            return
        if tag in _BLOCK_TAGS:
            if self._block.tag in _INLINE_ADVERT_TAGS and self._block.parent.tag == "p":
                self._close("p")
            while self._block.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close(self._block.tag)
        elif tag in ("a", "option"):
            self._close(tag)
        attr_map = {name: value or "" for name, value in attrs}
        is_hidden = tag in _SKIPPED_TAGS or (bool(attr_map) and _is_hidden(attr_map))
        is_block = tag in _BLOCK_TAGS or _is_inline_boilerplate(tag, attr_map)
        if is_block or tag in _BREAK_TAGS:
            self._end_line()
        self._tags += not self._hiding
        if tag in _VOID_TAGS or (tag == "a" and "href" not in attr_map):
            return
        if is_block:
            self._block.has_blocks = True
            self._block = _new_block(tag, attr_map, self._block, len(self._page.lines))
            self._page.blocks.append(self._block)
        self._open.append((tag, is_hidden, is_block))
        self._depths[tag] += 1
        self._hiding += is_hidden

    def handle_endtag(self, tag: str) -> None:
        if tag in ("br", "p"):
            self._end_line()
        self._close(tag)
        self._tags += not self._hiding

    def handle_data(self, data: str) -> None:
        if not self._hiding:
            self._pieces.append(data)
            if self._depths.get("a"):
                self._link_chars += len(data.strip())

    def finish(self) -> Page:
        self.close()
        while self._open:
            self._close(self._open[-1][0])
        self._end_line()
        lines, (body, *blocks) = self._page
        body.end = len(lines)
        return Page(
            lines, [body, *(block for block in blocks if block.first < block.end)]
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag`, if any, along with its open descendants."""
        closed_tag = None
        while closed_tag != tag and self._depths.get(tag):
            closed_tag, is_hidden, is_block = self._open.pop()
            if is_block:
                self._end_line()
                self._block.end = len(self._page.lines)
                self._block = self._block.parent
            self._depths[closed_tag] -= 1
            self._hiding -= is_hidden

    def _end_line(self) -> None:
        if self._hiding or not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            self._page.lines.append(
                Line(text, link_chars, max(self._tags, 1), self._block)
            )
            self._tags = 0
        self._pieces, self._link_chars = [], 0


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or (
        "style" in attrs and bool(_HIDING_STYLE.search(attrs["style"]))
    )


def _is_inline_boilerplate(tag: str, attrs: dict[str, str]) -> bool:
    """Check for an inline advert or a custom boilerplate element such as <site-footer>."""
    if "-" in tag:
        names = _names(tag, {})
        return "header" in names or not names.isdisjoint(_BOILERPLATE_NAMES)
    return tag in _INLINE_ADVERT_TAGS and not _names(tag, attrs).isdisjoint(
        _ADVERT_NAMES
    )


def _names(tag: str, attrs: dict[str, str]) -> set[str]:
    """Return an element's lowercase name tokens. Multi-word ARIA labels are skipped as prose."""
    identifiers = [attrs[name] for name in ("class", "id", "itemprop") if name in attrs]
    if "-" in tag:
        identifiers.append(tag)
    if attrs.get("aria-label", "").isalpha():
        identifiers.append(attrs["aria-label"])
    if not identifiers:
        return set()
    return set(
        map(
            str.lower,
            _NAME_TOKEN.findall(_IGNORED_NAME_PATTERN.sub("", " ".join(identifiers))),
        )
    )


def _new_block(
    tag: str, attrs: dict[str, str], parent: Block, first_line: int
) -> Block:
    role = attrs.get("role", "").lower()
    names = _names(tag, attrs)
    is_main = "main" in (tag, role)
    is_article = "article" in (tag, role) or attrs.get("itemprop") == "articleBody"
    is_page_header = (tag == "header" or "header" in names) and not parent.in_content
    flagged_by_markup = (
        is_page_header
        or tag in _BOILERPLATE_TAGS
        or tag in _INLINE_ADVERT_TAGS
        or role in _BOILERPLATE_ROLES
    )
    flagged_by_name = tag not in HEADING_TAGS and not names.isdisjoint(
        _BOILERPLATE_NAMES
    )
    return Block(
        *(tag, attrs.get("class", ""), parent, first_line, first_line),
        is_furniture=not is_main and (flagged_by_markup or flagged_by_name),
        is_article=is_article,
        in_content=parent.in_content or is_main or is_article,
        is_doubtful=flagged_by_name
        and not flagged_by_markup
        and not names <= _BOILERPLATE_NAMES,
    )
