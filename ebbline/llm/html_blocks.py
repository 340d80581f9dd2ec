"""Parse possibly malformed HTML into text blocks and the tree of block elements that contains them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that divide a page into regions, and those that only structure body text.
LAYOUT_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section td".split()
)
TEXT_BLOCK_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup legend li ol p pre summary table tbody tfoot th "
    "thead tr ul".split()
)
# Elements whose content is not readable page text, and void elements, which have no content.
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe label noscript object script select style svg template textarea title "
    "video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Tags, ARIA roles and words in class names or ids that indicate boilerplate around the main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adsbygoogle adsense adslot adv alert aside banner byline consent copyright discussion disqus foot "
    "gdpr legal login masthead modal nav pager pagination paywall popup promo replies reply respond responses "
    "share sharing side signup social tags toolbar topbar trending widget".split()
)
# Words that indicate boilerplate even as substrings, as in commentlist or mainmenu.
BOILERPLATE_WORD_PATTERN = re.compile(
    "advert|breadcrumb|comment(?!ary)|cookie|disclaimer|footer|menu|navbar|navigation|newsletter|notice|recommend|"
    "related|sidebar|sponsor|subscribe(?!r)"
)
# Prefixes of class names that describe an element's state or topic, such as has-sidebar or tag-cookies.
_QUALIFIERS = frozenset("category has is no tag with without".split())

# Open elements that each start tag implicitly closes, since their end tags may be omitted.
_TAGS_CLOSED_BY_CELL = frozenset(["p", "td", "th"])
_IMPLIED_END_TAGS = {
    "li": frozenset(["p", "li"]),
    **dict.fromkeys(["dd", "dt"], frozenset(["p", "dd", "dt"])),
    **dict.fromkeys(["td", "th"], _TAGS_CLOSED_BY_CELL),
    "tr": _TAGS_CLOSED_BY_CELL | {"tr"},
    **dict.fromkeys(
        ["tbody", "tfoot"], _TAGS_CLOSED_BY_CELL | {"tr", "tbody", "thead"}
    ),
    **dict.fromkeys(["p", *HEADINGS], HEADINGS | {"p"}),
}
# Keep mixed letters and digits as one token, so a generated name such as c3ad9f is not classified as an ad.
_NAME_WORD = re.compile(r"[0-9]*(?:[A-Z]?[a-z]+|[A-Z]+)(?:[0-9]+[a-zA-Z]+)*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_NUMBER = re.compile(r"&#([0-9]{9,})")
_MARKUP_START = re.compile(r"<[a-zA-Z/!?]")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``words`` holds its class, id and role tokens; ``parent`` indexes into ``Page.elements``."""

    tag: str
    words: tuple[str, ...]
    furniture: bool
    parent: int


class Block(NamedTuple):
    """A run of text between block boundaries, with its element's index and the number of characters inside links."""

    element: int
    text: str
    linked: int


@dataclass
class Page:
    """Elements and blocks in document order. The first element is the root."""

    elements: list[Element] = field(
        default_factory=lambda: [Element("body", (), False, 0)]
    )
    blocks: list[Block] = field(default_factory=list)
    title: str = ""


def parse_page(html: str) -> Page:
    """Parse a page, decoding character references and collapsing whitespace within each block."""
    parser = _PageParser()
    # Truncate long numeric references: int() rejects thousands of digits, and eight already exceed any code point.
    parser.feed(_LONG_NUMBER.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", html))
    return parser.finish()


class _OpenTag(NamedTuple):
    """An open tag and the parser state for the text inside it."""

    tag: str
    element: int
    unread: bool
    linked: bool


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._page = Page()
        self._open = [_OpenTag("", 0, False, False)]
        self._open_tags = Counter()
        self._parts, self._linked = [], 0

    def finish(self) -> Page:
        """Finish parsing and return the page, discarding any truncated trailing tag or comment."""
        if not _MARKUP_START.match(self.rawdata):
            self.close()
        self._end_block()
        return self._page

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a comment, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag == "body":
                self.handle_endtag("title")
            elif tag in ("br", "hr") and not self._open[-1].unread:
                self._end_block()
            return
        # Treat a custom element, such as cookie-banner, as a block if its tag name indicates boilerplate.
        is_custom_boilerplate = "-" in tag and _is_boilerplate(
            "div", tuple(tag.split("-"))
        )
        is_block = tag in LAYOUT_TAGS or tag in TEXT_BLOCK_TAGS or is_custom_boilerplate
        if is_block:
            while (
                enclosing := self._page.elements[self._open[-1].element].tag
            ) in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self.handle_endtag(enclosing)
        elif tag == "a" and self._open[-1].tag == "a":
            self.handle_endtag("a")

        attributes = {name: value or "" for name, value in attrs}
        _, element_index, skip_text, in_link = self._open[-1]
        if (tag if is_block else self._page.elements[element_index].tag) in HEADINGS:
            attributes = _without_anchors(attributes)
        words = _name_words(attributes)
        is_boilerplate = (
            is_custom_boilerplate
            or attributes.get("role") in BOILERPLATE_ROLES
            or _is_boilerplate(tag, words)
        )
        if is_block:
            if not skip_text:
                self._end_block()
            self._page.elements.append(
                Element(tag, words, is_boilerplate, element_index)
            )
            element_index = len(self._page.elements) - 1
        elif is_boilerplate and not (self._open_tags["pre"] or self._open_tags["code"]):
            skip_text = True
        skip_text = skip_text or tag in SKIPPED_TAGS or _is_hidden(attributes)
        self._open.append(
            _OpenTag(
                tag,
                element_index,
                skip_text,
                in_link or (tag == "a" and "href" in attributes),
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            current, parent = self._open[-1], self._open[-2]
            if current.element != parent.element and not current.unread:
                self._end_block()
            self._open_tags[self._open.pop().tag] -= 1
            if current.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if not current.unread:
            self._parts.append(data)
            self._linked += len(data.strip()) if current.linked else 0
        elif current.tag == "title" and not self._page.title:
            self._page.title = " ".join(data.split())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self._page.blocks.append(
                Block(self._open[-1].element, text, min(self._linked, len(text)))
            )
        self._parts, self._linked = [], 0


def _without_anchors(attributes: dict[str, str]) -> dict[str, str]:
    """Drop the ``id`` and any fragment-only ``href`` from the attributes of a heading or a tag inside one.

    A heading's id only repeats its text, as in related-work, and a link to it does not lead anywhere else.
    """
    anchor_attrs = (
        ("id", "href") if attributes.get("href", "").startswith("#") else ("id",)
    )
    return {
        name: value for name, value in attributes.items() if name not in anchor_attrs
    }


def _name_words(attributes: dict[str, str]) -> tuple[str, ...]:
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    split_names = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names
    )
    return tuple(
        sorted(
            {
                word
                for words in split_names
                if words and words[0] not in _QUALIFIERS
                for word in words
            }
        )
    )


def _is_boilerplate(tag: str, words: tuple[str, ...]) -> bool:
    if tag in BOILERPLATE_TAGS or (tag in LAYOUT_TAGS and "header" in words):
        return True
    return any(
        word in BOILERPLATE_WORDS or BOILERPLATE_WORD_PATTERN.search(word)
        for word in words
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = _INVISIBLE_STYLE.search(attributes.get("style", ""))
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(hidden_by_style)
    )
