"""Compute each page block's path of tags and class or id names from the root.

Tags and names alone often cannot distinguish an article from boilerplate, so two kinds of element get separate paths:
the story container, which holds the paragraphs after the headline, and thread entries, such as reader comments.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import accumulate

from sectorpulse.llm.html_blocks import HEADINGS, PROSE_TAGS, Block, Box

_SENTENCE_ENDS = tuple('.!?…。！？؟।"”»')
_STORY_PARAGRAPHS, _ENTRY_PARAGRAPHS = 2, 2
_BYLINE_CHARACTERS = 60
# Short lines in these elements are part of an article's structure, not bylines.
_NON_BYLINE_TAGS = frozenset("h1 h2 h3 pre dt dd th td caption figcaption".split())
_DIGITS = re.compile(r"\d+")


@dataclass(eq=False, slots=True)
class TagPath:
    """A node below ``parent`` in the tag path tree. ``elements`` counts the elements that share this path.

    ``article`` is the innermost path marked as content, including this one.
    """

    parent: "TagPath | None"
    tag: str
    article: "TagPath | None" = None
    in_story: bool = False
    in_thread: bool = False
    elements: int = 0
    children: dict = field(default_factory=dict)


def build_tag_paths(
    blocks: list[Block], boxes: list[Box]
) -> tuple[list[TagPath], list[TagPath]]:
    """Return the path of each block, and all paths ordered with parents before their children."""
    outline = _PageOutline(blocks, boxes)
    story = outline.story()
    entries = outline.thread_entries()
    paths = [TagPath(None, "", in_story=story is boxes[0], elements=1)]

    def get_or_create_child(parent: TagPath, tag: str, *traits: object) -> TagPath:
        if (tag, traits) not in parent.children:
            paths.append(
                TagPath(parent, tag, parent.article, parent.in_story, parent.in_thread)
            )
            parent.children[tag, traits] = paths[-1]
        return parent.children[tag, traits]

    path_by_box = {boxes[0]: paths[0]}
    for box in boxes[1:]:
        is_entry = box in entries
        # Digits in class or id names are just sequence numbers on paragraphs, but they distinguish layout columns.
        is_paragraph = box.end - box.start == 1 and blocks[box.start].box is box
        name = box.classes if is_entry else box.classes or box.identifier
        name = _DIGITS.sub("", name) if is_paragraph else name
        path = path_by_box[box] = get_or_create_child(
            path_by_box[box.parent], box.tag, name, box is story, is_entry
        )
        path.elements += 1
        path.in_story |= box is story
        path.in_thread |= is_entry
        if box.marks_article and not path.in_thread:
            path.article = path
    return [
        (
            get_or_create_child(path_by_box[block.box], "a")
            if block.is_link
            else path_by_box[block.box]
        )
        for block in blocks
    ], paths


class _PageOutline:
    """An index of a page's headline, paragraphs and repeated sibling elements."""

    def __init__(self, blocks: list[Block], boxes: list[Box]) -> None:
        self._blocks, self._root = blocks, boxes[0]
        self._paragraphs_before = list(
            accumulate(map(_is_paragraph, blocks), initial=0)
        )
        # Use the longest h1 as the headline. The site name may also be an h1, but it is shorter.
        h1_indices = (
            index for index, block in enumerate(blocks) if block.box.tag == "h1"
        )
        self._headline = max(
            h1_indices, key=lambda index: len(blocks[index].text), default=None
        )
        self._alike = defaultdict(list)
        for box in boxes[1:]:
            self._alike[box.parent, box.tag, box.classes].append(box)

    def story(self) -> Box:
        """Return the smallest self-contained element with the first paragraphs after the headline, or else the root."""
        if self._headline is None or not self._paragraphs(
            self._headline, len(self._blocks)
        ):
            return self._root
        box = self._blocks[
            bisect_right(
                self._paragraphs_before, self._paragraphs_before[self._headline]
            )
            - 1
        ].box
        while box.parent and (
            self._paragraphs(self._headline, box.end) < _STORY_PARAGRAPHS
            or self._is_part(box)
        ):
            box = box.parent
        return box

    def thread_entries(self) -> set[Box]:
        """Return repeated siblings after the article's first paragraph, where most are short texts with a byline."""
        entries = set()
        for (_, tag, _), siblings in self._alike.items():
            if len(siblings) > 1 and tag in ("article", "div", "li", "section"):
                candidates = (
                    box
                    for box in siblings
                    if self._paragraphs(self._headline or 0, box.start) > 0
                )
                boxes_with_byline = [box for box in candidates if self._has_byline(box)]
                short_count = sum(
                    0 < self._paragraphs(box.start, box.end) <= _ENTRY_PARAGRAPHS
                    for box in boxes_with_byline
                )
                if 2 * short_count > len(siblings):
                    entries.update(boxes_with_byline)
        return entries

    def _paragraphs(self, start: int, end: int) -> int:
        return self._paragraphs_before[end] - self._paragraphs_before[start]

    def _is_part(self, box: Box) -> bool:
        """Return whether an element is part of a longer text, or has a matching sibling that continues it."""
        if box.tag in PROSE_TAGS or box.tag == "section" or box.parent.tag == "article":
            return True
        siblings = (
            sibling
            for sibling in self._alike[box.parent, box.tag, box.classes]
            if sibling is not box
        )
        return any(
            box.classes or self._blocks[sibling.start].box.tag == "h2"
            for sibling in siblings
        )

    def _has_byline(self, box: Box) -> bool:
        return any(
            len(block.text) <= _BYLINE_CHARACTERS
            and block.box.tag not in _NON_BYLINE_TAGS
            and not _is_paragraph(block)
            for block in (self._blocks[box.start], self._blocks[box.end - 1])
            if block.box.tag != "li" or block.box is box
        )


def _is_paragraph(block: Block) -> bool:
    return block.text.endswith(_SENTENCE_ENDS) and block.box.tag not in HEADINGS
