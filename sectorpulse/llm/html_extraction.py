"""Extract the main content of an HTML page using tag-path ratios (Wu et al., CIKM 2013).

Article paragraphs share a tag path from the root and have high text and punctuation counts, both in total and per
block. Menus, teasers and small print have different paths and low counts. These features are fused into one score per
path, smoothed to cover the article's headings, lists and tables, and thresholded at a fraction of the page's top score.

Pages are processed independently, so no shuffle is needed.
"""

import math
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column

from sectorpulse.llm.batches import map_texts
from sectorpulse.llm.html_blocks import HEADINGS, PROSE_TAGS, Block, parse_blocks
from sectorpulse.llm.tag_paths import TagPath, build_tag_paths

_MAX_CHUNK_BYTES = 2**22
_PUNCTUATION = re.compile("[.,;:!?。、，；：！？،؟।]")

# Minimum character count and score weight for paths outside the article, on pages that mark one explicitly.
_RIVAL_CHARACTERS, _RIVAL_WEIGHT = 1000, 0.02
# Score weights for paths in a comment thread and for paths outside the element where the article body starts.
_THREAD_WEIGHT, _OUTSIDE_WEIGHT = 0.2, 0.5
# Score decay factors for a child paragraph, list or table, for any other child, and for paths outside the
# top-scoring path's container.
_INTO_PROSE = 0.95
_INTO_OTHER = 0.15
_ELSEWHERE = 0.4
# Maximum distance between a heading and the content it introduces, in blocks and in tree levels.
_HEADING_BLOCKS, _HEADING_STEPS = 3, 2


def extract_main_text(html: Column, threshold: float = 0.25) -> Column:
    """Extract the article text of each full page, one block per line in document order, with whitespace collapsed.

    Character references are decoded. Null pages and pages without content return an empty string. Malformed markup is
    parsed on a best-effort basis, and truncated tags and comments are dropped. Paths are kept if their smoothed score
    is at least ``threshold`` times the top score.
    """

    def extract_batch(pages: pa.Array) -> list[str]:
        return [extract_article(page, threshold) for page in pages.to_pylist()]

    return map_texts(html, extract_batch, pa.string(), _MAX_CHUNK_BYTES)


def extract_article(html: str, threshold: float = 0.25) -> str:
    """Extract the article text of a single page."""
    blocks, boxes = parse_blocks(html)
    block_paths, paths = build_tag_paths(blocks, boxes)
    scores = _compute_fused_ratios(blocks, block_paths)
    cutoff = threshold * max(scores.values(), default=0)
    if not cutoff:
        return ""
    smoothed = _smooth_scores(scores, paths)
    keep_mask = _apply_context_rules(
        [smoothed[path] >= cutoff for path in block_paths],
        block_paths,
        max(scores, key=scores.get),
    )
    return "\n".join(
        block.text for block, is_kept in zip(blocks, keep_mask, strict=True) if is_kept
    )


def _apply_context_rules(
    meets_cutoff: list[bool], block_paths: list[TagPath], best_path: TagPath
) -> list[bool]:
    """Keep threads that are followed by more article text, and keep or drop headings along with their content."""
    keep_mask = list(meets_cutoff)
    article_continues = False
    for idx in reversed(range(len(block_paths))):
        path, lookahead = block_paths[idx], range(
            idx + 1, min(idx + 1 + _HEADING_BLOCKS, len(block_paths))
        )
        article_continues |= path is best_path
        if path.in_thread:
            keep_mask[idx] |= article_continues and path.tag != "a"
        elif path.tag in HEADINGS and lookahead:
            if path.tag != "h1" and block_paths[idx + 1].in_thread:
                keep_mask[idx] = False
            keep_mask[idx] |= any(
                keep_mask[next_idx] and _is_heading_for(path, block_paths[next_idx])
                for next_idx in lookahead
            )
    return keep_mask


def _compute_fused_ratios(
    blocks: list[Block], block_paths: list[TagPath]
) -> dict[TagPath, float]:
    """Score paths by non-link text and punctuation, each as the geometric mean of its total and per-block average.

    In threads and outside the article body, totals are per element, so comments cannot outscore the article by volume.
    """
    blocks_by_path = defaultdict(list)
    for block, path in zip(blocks, block_paths, strict=True):
        blocks_by_path[path].append(block)
    has_article = any(
        block.linked < len(block.text)
        for path in blocks_by_path
        if path.article
        for block in blocks_by_path[path]
    )
    scores = {}
    for path, path_blocks in blocks_by_path.items():
        char_count = sum(len(block.text) - block.linked for block in path_blocks)
        punctuation_count = sum(
            len(_PUNCTUATION.findall(block.text)) for block in path_blocks
        )
        weight = (
            _THREAD_WEIGHT
            if path.in_thread
            else 1 if path.in_story else _OUTSIDE_WEIGHT
        )
        normalizer = math.sqrt(
            len(path_blocks)
            * (
                min(path.parent.elements, len(path_blocks))
                if weight < 1 and path.parent
                else 1
            )
        )
        scores[path] = (
            weight
            * char_count
            / normalizer
            * math.sqrt(1 + punctuation_count / normalizer)
        )
        if has_article and not path.article:
            scores[path] *= _RIVAL_WEIGHT if char_count >= _RIVAL_CHARACTERS else 0
    return scores


def _smooth_scores(
    scores: dict[TagPath, float], paths: list[TagPath]
) -> dict[TagPath, float]:
    """Propagate each path's score up to its prose container, then down to the descendants with decay."""
    containers: dict[TagPath, TagPath] = {}
    for path in paths:
        inside_prose = (
            path.parent
            and (path.tag in PROSE_TAGS or path.tag == "section")
            and not _is_layout_cell(path)
        )
        containers[path] = containers[path.parent] if inside_prose else path
    best_path = max(scores, key=scores.get)
    best_subtree = {best_path.article or containers[best_path]}
    for path in paths:
        if path.parent in best_subtree:
            best_subtree.add(path)

    smoothed = dict.fromkeys(paths, 0.0)
    for path, score in scores.items():
        for target in (path, containers[path], path.article or path):
            smoothed[target] = max(
                smoothed[target], score * (1 if path in best_subtree else _ELSEWHERE)
            )
    for path in paths[1:]:
        decay = (
            _INTO_OTHER
            if containers[path] is path or (path.in_thread and not path.in_story)
            else _INTO_PROSE
        )
        smoothed[path] = max(smoothed[path], decay * smoothed[path.parent])
    return smoothed


def _is_layout_cell(path: TagPath) -> bool:
    """Return whether the path is a table cell with child paragraphs, as in table-based page layouts."""
    return path.tag == "td" and any(
        child.tag == "p" for child in path.children.values()
    )


def _is_heading_for(heading: TagPath, content: TagPath) -> bool:
    """Return whether a heading and subsequent content share a nearby ancestor other than the root."""
    return not _ancestors(heading, _HEADING_STEPS).isdisjoint(
        _ancestors(content, _HEADING_STEPS + 1)
    )


def _ancestors(path: TagPath, max_levels: int) -> set[TagPath]:
    ancestors = set()
    while (
        len(ancestors) < max_levels
        and path.parent
        and path.parent.parent
        and path is not path.article
    ):
        ancestors.add(path := path.parent)
    return ancestors
