"""Extract a page's main content using tag-path ratios (Wu, Li, Hu and Wu, 2013).

Content is long, punctuated text that shares a path from the root, while boilerplate is short and
spread over many paths. Text length and punctuation are aggregated per path and fused into one
score, which is smoothed over the DOM tree and in document order, then thresholded at a fraction of
the maximum score.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from itertools import compress, takewhile

from tripcast.llm.kernels.page_blocks import (
    HEADING_TAGS,
    MAX_LINK_DENSITY,
    TextBlock,
    Element,
)
from tripcast.llm.kernels.page_parts import (
    ElementContext,
    build_element_contexts,
    remove_boilerplate,
)

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؛؟।]")

# Score multipliers for blocks in an article, a story container (introduced by a headline) and the
# page's declared main region, and the penalty for blocks before the first story container.
_IN_ARTICLE = 6.0
_IN_STORY = 4.0
_IN_MAIN = 4.0
_BEFORE_STORY = 0.1
# Fraction of a score that propagates to a nested container outside an article.
_WRAPPER_PENALTY = 0.2
# A headline inherits the highest score among this many following blocks.
_MAX_HEADLINE_DISTANCE = 3


@dataclass(slots=True)
class _PathTotals:
    chars: int = 0
    link_chars: int = 0
    marks: int = 0
    parents: set[int] = field(default_factory=set)

    def fused(self) -> float:
        """Return the geometric mean of total and per-parent text and punctuation counts.

        Link text is excluded and lowers the score. Per-parent counts favor article paragraphs,
        which share a parent, over comments and teasers, which each have their own.
        """
        plain_chars = self.chars - self.link_chars
        n_punct = self.marks + 1
        text_ratio = plain_chars / len(self.parents)
        punct_ratio = n_punct / len(self.parents)
        return (
            (plain_chars * text_ratio * n_punct * punct_ratio) ** 0.25
            * plain_chars
            / self.chars
        )


def select_content_blocks(
    elements: list[Element], blocks: list[TextBlock], min_score_ratio: float
) -> list[TextBlock]:
    """Return blocks whose smoothed path score is at least ``min_score_ratio`` times the maximum."""
    contexts = build_element_contexts(elements, blocks)
    blocks = remove_boilerplate(elements, contexts, blocks)
    scores = _path_scores(elements, contexts, blocks)
    if not any(scores):
        return []
    containers = _find_containers(elements, contexts, blocks)
    min_score = min_score_ratio * max(scores)
    smoothed = _smooth_along_tree(elements, contexts, containers, blocks, scores)
    _smooth_in_page_order(elements, contexts, containers, blocks, scores, smoothed)
    menu_mask = _flag_menu_blocks(elements, blocks)
    selected = [
        block
        for block, score, in_menu in zip(blocks, smoothed, menu_mask)
        if score >= min_score and not in_menu
    ]
    while len(selected) > 1 and _is_heading_with_content(elements, selected[-1]):
        selected.pop()
    return selected


def _path_scores(
    elements: list[Element], contexts: list[ElementContext], blocks: list[TextBlock]
) -> list[float]:
    """Return each block's fused tag-path score, weighted by its page region."""
    block_contexts = [contexts[block.element] for block in blocks]
    totals_by_path = defaultdict(_PathTotals)
    for block, ctx in zip(blocks, block_contexts):
        totals = totals_by_path[ctx.path]
        totals.chars += len(block.text)
        totals.link_chars += block.link_chars
        totals.marks += len(_PUNCTUATION.findall(block.text))
        totals.parents.add(elements[block.element].parent)
    score_by_path = {path: totals.fused() for path, totals in totals_by_path.items()}

    weights = [
        _IN_ARTICLE**ctx.in_article * _IN_MAIN**ctx.in_main for ctx in block_contexts
    ]
    story_start = next((idx for idx, ctx in enumerate(block_contexts) if ctx.story), 0)
    weights[:story_start] = [
        weight if weight > 1 else _BEFORE_STORY for weight in weights[:story_start]
    ]
    return [
        score_by_path[ctx.path] * weight * _IN_STORY ** bool(ctx.story)
        for ctx, weight in zip(block_contexts, weights)
    ]


def _find_containers(
    elements: list[Element], contexts: list[ElementContext], blocks: list[TextBlock]
) -> list[int]:
    """Map each paragraph-like element to its container's index, and any other to its own index."""
    text_elements = {block.element for block in blocks}
    sibling_counts = Counter(
        (elements[idx].parent, contexts[idx].path) for idx in text_elements
    )
    containers = list(range(len(elements)))
    for idx, (element, ctx) in enumerate(zip(elements, contexts)):
        is_story_section = element.tag == "section" and contexts[element.parent].story
        # Sibling containers that share a tag path and directly contain text count as paragraphs.
        if (
            ctx.is_prose
            or is_story_section
            or sibling_counts[element.parent, ctx.path] > 1
        ):
            containers[idx] = containers[element.parent]
    return containers


def _smooth_along_tree(
    elements: list[Element],
    contexts: list[ElementContext],
    containers: list[int],
    blocks: list[TextBlock],
    scores: list[float],
) -> list[float]:
    """Propagate paragraph scores to sibling headings, lists, tables and quotes."""
    text_elements = {block.element for block in blocks}
    element_scores = [0.0] * len(elements)
    for block, score in zip(blocks, scores):
        element_scores[containers[block.element]] = max(
            element_scores[containers[block.element]], score
        )

    # All sections of an article share its highest score.
    for idx in range(len(elements) - 1, 0, -1):
        if contexts[parent := elements[idx].parent].in_article:
            element_scores[parent] = max(element_scores[parent], element_scores[idx])
    for idx, element in enumerate(elements):
        is_section = contexts[element.parent].in_article and idx not in text_elements
        decay = 1 if containers[idx] != idx or is_section else _WRAPPER_PENALTY
        element_scores[idx] = max(
            element_scores[idx], decay * element_scores[element.parent]
        )
    return [element_scores[block.element] for block in blocks]


def _smooth_in_page_order(
    elements: list[Element],
    contexts: list[ElementContext],
    containers: list[int],
    blocks: list[TextBlock],
    scores: list[float],
    smoothed: list[float],
) -> None:
    """Boost ``smoothed`` in place for headlines and body prose.

    The body runs from the start of the story to the last container on the top-scoring path.
    Paragraphs that are nested deeper than the top-scoring ones, or lack closing punctuation, are
    treated as asides and not boosted.
    """
    max_score = max(scores)
    tags = [elements[block.element].tag for block in blocks]
    top_blocks = list(compress(blocks, (score == max_score for score in scores)))
    top_ctx = contexts[top_blocks[0].element]
    start = elements[top_ctx.story or containers[top_blocks[0].element]].start
    end = elements[containers[top_blocks[-1].element]].end
    for idx, block in enumerate(blocks):
        ctx = contexts[block.element]
        is_body_text = ctx.depth <= top_ctx.depth and _PUNCTUATION.search(
            block.text[-2:]
        )
        if (
            start <= block.number < end
            and ctx.is_prose
            and (tags[idx] != "p" or is_body_text)
        ):
            smoothed[idx] = max_score

    for idx in (idx for idx, tag in enumerate(tags) if tag == "h1"):
        lookahead = range(len(blocks))[idx + 1 : idx + 1 + _MAX_HEADLINE_DISTANCE]
        neighbors = takewhile(lambda other_idx: tags[other_idx] != "h1", lookahead)
        smoothed[idx] = max(smoothed[other_idx] for other_idx in (idx, *neighbors))


def _flag_menu_blocks(elements: list[Element], blocks: list[TextBlock]) -> list[bool]:
    """Flag blocks with links whose same-tag sibling group is mostly links, excluding headlines."""
    group_keys = [
        (elements[block.element].tag, elements[block.element].parent)
        for block in blocks
    ]
    excess_link_chars = defaultdict(float)
    for key, block in zip(group_keys, blocks):
        excess_link_chars[key] += block.link_chars - MAX_LINK_DENSITY * len(block.text)
    return [
        excess_link_chars[key] > 0 and block.link_chars > 0 and key[0] != "h1"
        for key, block in zip(group_keys, blocks)
    ]


def _is_heading_with_content(elements: list[Element], block: TextBlock) -> bool:
    """Check whether a block is a heading followed by more text within its parent element."""
    element = elements[block.element]
    return element.tag in HEADING_TAGS and element.end < elements[element.parent].end
