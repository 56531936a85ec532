"""Parse an HTML page into text blocks attached to a tree of block-level elements."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from itertools import takewhile
from typing import NamedTuple

from sectorpulse.llm.html_markup import END, START, parse_attributes, tokenize_html

# HTML elements by their role in a page.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr th td figure figcaption".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside center details dialog div fieldset footer form header hgroup hr main menu nav section "
    "summary".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)

# Class and id tokens that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Tokens after these qualifiers describe an element's contents or topic rather than its role, as in `has-sidebar`.
_QUALIFIERS = frozenset("category has no tag with without".split())

# Open elements that each start tag implicitly closes, in addition to `p`.
_IMPLIED_ENDS = {
    "li": ("li",),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("th", "td"), ("th", "td")),
    "tr": ("tr", "th", "td"),
}

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, slots=True)
class Box:
    """A block-level element spanning the text blocks from ``start`` (inclusive) to ``end`` (exclusive).

    ``is_furniture`` flags boilerplate by tag, class or id. The flag is cleared for page wrappers, which contain the
    title and most of the page's text.
    """

    parent: "Box | None"
    tag: str
    classes: str = ""
    identifier: str = ""
    marks_article: bool = False
    in_article: bool = False
    is_furniture: bool = False
    has_title: bool = False
    characters: int = 0
    start: int = 0
    end: int = 0


class Block(NamedTuple):
    """The text between two block boundaries, with the number of characters inside links."""

    box: Box
    text: str
    linked: int

    @property
    def is_link(self) -> bool:
        """Whether the block is mostly link text and is neither a paragraph nor a heading."""
        return (
            2 * self.linked > len(self.text)
            and self.box.tag != "p"
            and self.box.tag not in HEADINGS
        )


class _Element(NamedTuple):
    tag: str
    box: Box
    block_depth: int
    unread: bool
    in_link: bool


def parse_blocks(html: str) -> tuple[list[Block], list[Box]]:
    """Return the text blocks in document order, and the root and all non-empty boxes with parents first.

    Hidden elements, non-text content and elements marked as boilerplate are excluded.
    """
    parser = _BlockParser()
    parser.read(html)
    root, *boxes = parser.boxes
    for box in reversed(boxes):
        box.parent.characters += box.characters
        box.parent.has_title |= box.has_title or box.tag in ("h1", "main")
    for box in boxes:
        wraps_page = box.has_title and 2 * box.characters > root.characters
        box.is_furniture = box.parent.is_furniture or (
            box.is_furniture and not wraps_page
        )

    blocks = [block for block in parser.blocks if not block.box.is_furniture]
    for idx, block in enumerate(blocks):
        box = block.box
        while box and not box.end:
            box.start, box.end = idx, idx + 1
            box = box.parent
        block.box.end = idx + 1
    for box in reversed(boxes):
        box.parent.end = max(box.parent.end, box.end)
    return blocks, [root, *(box for box in boxes if box.end)]


@lru_cache(maxsize=1024)
def _extract_name_tokens(names: str) -> frozenset[str]:
    """Split class names and ids into lowercase tokens, truncating each name at its first qualifier."""
    tokenized = (
        map(str.lower, _NAME_TOKEN_PATTERN.findall(name)) for name in names.split()
    )
    return frozenset(
        token
        for tokens in tokenized
        for token in takewhile(lambda token: token not in _QUALIFIERS, tokens)
    )


class _BlockParser:
    def __init__(self) -> None:
        self.boxes = [Box(None, "")]
        self.blocks: list[Block] = []
        self._open = [_Element("", self.boxes[0], 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._linked = 0
        self._after_break = False

    def read(self, html: str) -> None:
        """Parse a page, appending to ``boxes`` and ``blocks``."""
        for token_type, content, attributes in tokenize_html(html):
            if token_type == START:
                self._start_tag(
                    content, parse_attributes(attributes) if attributes else {}
                )
            elif token_type == END:
                self._end_tag(content)
            else:
                self._add_text(content)
        self._end_block()

    def _start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            tags_to_close = ("p", *_IMPLIED_ENDS.get(tag, ()))
            while self._open[depth := self._open[-1].block_depth].tag in tags_to_close:
                self._close_from(depth)
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self._text.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._open.append(self._element(tag, attributes))
            self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if self._open_tags[tag]:
            depth = len(self._open) - 1
            while self._open[depth].tag != tag:
                depth -= 1
            self._close_from(depth)
        elif tag == "p":
            self._end_block()

    def _add_text(self, data: str) -> None:
        element = self._open[-1]
        if not element.unread:
            self._text.append(data)
            self._linked += len(data.strip()) if element.in_link else 0
            self._after_break &= data.isspace()

    def _end_block(self) -> None:
        """Flush the text buffered since the last boundary into a block."""
        if not self._text:
            return
        if text := " ".join("".join(self._text).split()):
            box = self._open[-1].box
            box.characters += len(text)
            self.blocks.append(Block(box, text, min(self._linked, len(text))))
        self._text, self._linked = [], 0

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        _, parent, block_depth, is_ignored, in_link = self._open[-1]
        classes = attributes.get("class", "")
        identifier = attributes.get("id", "")
        role = attributes.get("role")
        is_boilerplate = tag == "form"
        if attributes:
            tokens = _extract_name_tokens(f"{classes} {identifier}")
            is_boilerplate |= not tokens.isdisjoint(_BOILERPLATE_KEYWORDS) or (
                "header" in tokens and not parent.in_article
            )
            # Avoid false positives: heading ids repeat the heading text, and highlighted code uses classes like `comment`.
            is_boilerplate &= (
                not (tag in HEADINGS and not classes) and parent.tag != "pre"
            )
            is_ignored |= (
                "hidden" in attributes or attributes.get("aria-hidden") == "true"
            )
            is_ignored |= bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
            )
        is_ignored |= (
            tag in _IGNORED_TAGS
            or tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
        )
        if tag not in _BLOCK_TAGS:
            return _Element(
                tag,
                parent,
                block_depth,
                is_ignored or is_boilerplate,
                in_link or "href" in attributes,
            )

        is_ignored |= tag == "header" and not parent.in_article
        is_article = tag in ("article", "main") or role in ("article", "main")
        self.boxes.append(
            Box(
                parent,
                tag,
                classes,
                identifier,
                is_article,
                is_article or parent.in_article,
                is_boilerplate,
            )
        )
        return _Element(tag, self.boxes[-1], len(self._open), is_ignored, in_link)

    def _close_from(self, depth: int) -> None:
        if self._open[-1].block_depth >= depth:
            self._end_block()
        while len(self._open) > depth:
            self._open_tags[self._open.pop().tag] -= 1
