"""Parse possibly malformed HTML into block-level elements and text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from tripcast.llm.kernels.page_marks import (
    ADVERT_WORDS,
    BOILERPLATE_WORDS,
    extract_name_words,
)

# Text above this link density is treated as a navigation menu.
MAX_LINK_DENSITY = 0.6

# Elements with no readable content.
_IGNORED_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
# Elements that have no content and no end tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Inline formatting elements. Pages often open them in one block and close them in another.
_FORMATTING_TAGS = set("b big em font i s small strong u".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
# Elements that contain or structure prose.
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Elements that start a new text block: prose elements and layout containers.
_BLOCK_TAGS = PROSE_TAGS | set(
    "address article aside center dialog div fieldset footer form header hr legend main menu nav "
    "section".split()
)
# Maps a start tag to the elements it implicitly closes when they are the innermost open blocks.
# Any block-level tag closes a "p".
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Element:
    """A block-level element spanning the text blocks in ``[start, end)``.

    ``words`` holds the tokens from its tag and naming attributes. Elements are listed in document
    order, so a parent precedes its children.
    """

    tag: str
    attributes: dict[str, str]
    words: frozenset[str]
    parent: int
    start: int = 0
    end: int = 0


@dataclass(slots=True)
class TextBlock:
    """Contiguous text directly inside a block-level element, with its link character count."""

    number: int
    element: int
    text: str
    link_chars: int

    @property
    def plain_chars(self) -> int:
        """The number of characters outside links."""
        return len(self.text) - self.link_chars

    @property
    def is_link(self) -> bool:
        """Whether the link density exceeds ``MAX_LINK_DENSITY``."""
        return self.link_chars > MAX_LINK_DENSITY * len(self.text)


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return a page's elements, root first, and its visible text blocks."""
    parser = _PageParser()
    # Browsers treat marked sections as comments, but HTMLParser may reject them.
    parser.feed(html.replace("<![", "<!_"))
    parser.close()
    return parser.elements, parser.blocks


class _OpenTag(NamedTuple):
    """An open tag, its innermost block element, and whether its content is ignored or a link."""

    tag: str
    element: int
    is_unread: bool
    is_link: bool


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("", {}, frozenset(), 0)]
        self.blocks = []
        self._open = [_OpenTag("", 0, False, False)]
        self._n_open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._after_break = False
        self._has_text = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br" and not self._open[-1].is_unread:
            # A single <br> is whitespace; two in a row start a new paragraph.
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        if tag == self._open[-1].tag == "a":
            self.handle_endtag("a")
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        if tag not in _VOID_TAGS and (attrs or tag not in _FORMATTING_TAGS):
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        while self._n_open[tag] and self._leave() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append(data)
            if not data.isspace():
                self._after_break, self._has_text = False, True
            if self._open[-1].is_link:
                self._link_chars += len(data.strip())

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._leave()
        self._end_block()
        self.elements[0].end = len(self.blocks)

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        _, element_idx, is_ignored, is_link = self._open[-1]
        words = extract_name_words(tag, attributes)
        parent_tag = self.elements[element_idx].tag
        # Outside prose, treat custom elements and inline boilerplate elements as containers.
        is_standalone = not self._has_text and parent_tag not in PROSE_TAGS
        is_block_like = "-" in tag or not BOILERPLATE_WORDS.isdisjoint(words)
        is_root = tag in ("html", "body")
        if (
            tag in _BLOCK_TAGS
            or tag in _IGNORED_TAGS
            or (is_standalone and is_block_like and not is_root)
        ):
            self.elements.append(
                Element(tag, attributes, words, element_idx, len(self.blocks))
            )
            element_idx = len(self.elements) - 1
        elif not is_root:
            is_ignored |= not ADVERT_WORDS.isdisjoint(words)
        # Keep a hidden <html> or <body>, since scripts are expected to unhide it.
        is_ignored |= tag in _IGNORED_TAGS or (_is_hidden(attributes) and not is_root)
        if tag == "a":
            is_heading_anchor = parent_tag in HEADING_TAGS and attributes.get(
                "href", ""
            ).startswith("#")
            is_link = (
                "name" not in attributes
                if "href" not in attributes
                else not is_heading_anchor
            )
        self._open.append(_OpenTag(tag, element_idx, is_ignored, is_link))
        self._n_open[tag] += 1

    def _leave(self) -> str:
        tag, element_idx, *_ = self._open[-1]
        if element_idx != self._open[-2].element:
            self._end_block()
            self.elements[element_idx].end = len(self.blocks)
        self._open.pop()
        self._n_open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        _, element_idx, is_ignored, _ = self._open[-1]
        if not is_ignored:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(
                    TextBlock(len(self.blocks), element_idx, text, link_chars)
                )
            self._pieces, self._link_chars, self._has_text = [], 0, False

    def _end_implied(self, tag: str) -> None:
        self._end_block()
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            innermost := self.elements[self._open[-1].element].tag
        ) == "p" or innermost in tags_to_close:
            self.handle_endtag(innermost)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
