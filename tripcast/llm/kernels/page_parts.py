"""Determine each element's tag path and page region, and remove boilerplate."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, compress, pairwise

from tripcast.llm.kernels import page_marks
from tripcast.llm.kernels.page_blocks import (
    HEADING_TAGS,
    PROSE_TAGS,
    TextBlock,
    Element,
)

# Title ranks for a container, from the weakest to the strongest signal of main content.
_HEADING, _HEADLINE, _DECLARED_STORY = 1, 2, 3
# In ambiguous cases, a container with boilerplate markers counts as a content wrapper only if its
# text exceeds the page's unmarked text by this factor.
_DOMINANCE_RATIO = 4
# Maximum length of the author or date label at the start of a comment.
_LABEL_CHARS = 60
# Minimum fraction of the parent's text that comments or teasers must cover to form a listing.
_LIST_SHARE = 0.8


@dataclass(slots=True)
class ElementContext:
    """An element's tag path, container nesting depth and enclosing page regions.

    ``story`` is the index of the innermost enclosing container introduced by a headline, or 0.
    ``is_furniture`` flags boilerplate.
    """

    path: int = 0
    depth: int = 0
    story: int = 0
    is_prose: bool = False
    is_furniture: bool = False
    in_story_header: bool = False
    in_article: bool = False
    in_main: bool = False


def build_element_contexts(
    elements: list[Element], blocks: list[TextBlock]
) -> list[ElementContext]:
    """Return the context of each element, in document order."""
    markers = _find_boilerplate_markers(elements, blocks)
    stories = _find_story_containers(elements, blocks)
    contexts, path_ids = [ElementContext()], {}
    for idx, element in enumerate(elements[1:], 1):
        parent_ctx = contexts[element.parent]
        tag = element.tag
        attributes = element.attributes
        # Treat a table cell with more than two blocks as a layout container.
        is_prose = tag in PROSE_TAGS and not (
            tag == "td" and element.end - element.start > 2
        )
        qualifier = is_prose or tuple(
            (attributes.get("class") or attributes.get("id", "")).split()[:1]
        )
        ctx = ElementContext(
            path=path_ids.setdefault(
                (parent_ctx.path, tag, qualifier), len(path_ids) + 1
            ),
            depth=parent_ctx.depth + (not is_prose and tag != "section"),
            story=idx if idx in stories else parent_ctx.story,
            is_prose=is_prose,
            in_article=parent_ctx.in_article or _is_article(element),
            in_main=parent_ctx.in_main or _is_main(element),
        )
        # Headings in a story header are content; everything in the site header is boilerplate.
        in_content = not parent_ctx.is_furniture and (
            parent_ctx.in_article or parent_ctx.in_main or parent_ctx.story > 0
        )
        is_header = markers[idx] == {"header"} and (
            in_content or parent_ctx.in_story_header
        )
        ctx.in_story_header = is_header or (
            parent_ctx.in_story_header and not markers[idx]
        )
        is_title = ctx.in_story_header and tag in HEADING_TAGS
        ctx.is_furniture = (
            parent_ctx.is_furniture or bool(markers[idx])
        ) and not is_title
        contexts.append(ctx)
    return contexts


def remove_boilerplate(
    elements: list[Element], contexts: list[ElementContext], blocks: list[TextBlock]
) -> list[TextBlock]:
    """Drop boilerplate blocks, plus any comments and teasers after the first paragraph."""
    keep_mask = [not contexts[block.element].is_furniture for block in blocks]
    candidates = list(compress(blocks, keep_mask))
    headline_idx = next(
        (block.number for block in candidates if elements[block.element].tag == "h1"), 0
    )
    paragraph_indices = (
        block.number
        for block in candidates
        if block.plain_chars > _LABEL_CHARS
        and elements[block.element].tag not in HEADING_TAGS
    )
    first_paragraph_idx = next(
        (idx for idx in paragraph_indices if idx >= headline_idx), len(blocks)
    )
    drop_ranges = [
        *_find_listing_ranges(elements, contexts, blocks, keep_mask),
        *_find_appendix_ranges(elements, blocks),
    ]
    for start, end in drop_ranges:
        if start > first_paragraph_idx:
            keep_mask[start:end] = [False] * (end - start)
    return list(compress(blocks, keep_mask))


def _find_listing_ranges(
    elements: list[Element],
    contexts: list[ElementContext],
    blocks: list[TextBlock],
    keep_mask: list[bool],
) -> Iterator[tuple[int, int]]:
    """Yield the block ranges of sibling containers that form a comment or teaser listing.

    Each sibling must be a secondary article or start with a label, such as an author name or link.
    """
    chars = _sum_per_element(
        elements, (block.plain_chars * keep for block, keep in zip(blocks, keep_mask))
    )
    n_headlines = _sum_per_element(
        elements, (elements[block.element].tag == "h1" for block in blocks)
    )

    def is_listing_entry(idx: int) -> bool:
        container, ctx = elements[idx], contexts[idx]
        if container.tag == "article" or container.end - container.start < 2:
            return container.tag == "article"
        first, second = blocks[container.start : container.start + 2]
        label = elements[first.element]
        body = elements[second.element]
        if ctx.story or ctx.in_article:
            # Sections of the story itself may start with a short paragraph or a linked heading.
            has_same_markup = (label.tag, label.attributes) == (
                body.tag,
                body.attributes,
            )
            if has_same_markup or container.tag == "section":
                return False
        is_short = len(first.text) <= _LABEL_CHARS and not first.text.endswith(
            (".", "!", "?")
        )
        return not first.plain_chars or (
            is_short and (label.tag == "p" or label.tag not in PROSE_TAGS)
        )

    sibling_groups = defaultdict(list)
    for idx, element in enumerate(elements[1:], 1):
        if chars[idx] and not contexts[idx].is_prose and not n_headlines[idx]:
            sibling_groups[element.parent, element.tag].append(idx)
    for (parent, tag), siblings in sibling_groups.items():
        covers_parent = (
            sum(chars[sibling] for sibling in siblings) >= _LIST_SHARE * chars[parent]
        )
        if (
            len(siblings) > 1
            and (covers_parent or tag == "article")
            and all(map(is_listing_entry, siblings))
        ):
            yield from (
                (elements[sibling].start, elements[sibling].end) for sibling in siblings
            )


def _find_appendix_ranges(
    elements: list[Element], blocks: list[TextBlock]
) -> Iterator[tuple[int, int]]:
    """Yield block ranges spanning a heading like "3 comments" and the next container or list."""
    for block, next_block in pairwise(blocks):
        heading = elements[block.element]
        next_element = elements[next_block.element]
        if (
            heading.tag not in HEADING_TAGS
            or not page_marks.APPENDIX_HEADING_PATTERN.fullmatch(block.text)
        ):
            continue
        while next_element.parent > heading.parent:
            next_element = elements[next_element.parent]
        # Plain paragraphs under such a heading are a section of the main content.
        if next_element.parent == heading.parent and next_element.tag != "p":
            yield block.number, next_element.end


def _find_boilerplate_markers(
    elements: list[Element], blocks: list[TextBlock]
) -> list[frozenset[str]]:
    """Return each element's boilerplate keywords; wrappers of the main content get an empty set."""
    markers = [_get_element_markers(element, blocks) for element in elements]
    # Text counts towards an ancestor only if there is no marked element between them.
    chars = [0] * len(elements)
    n_blocks = [0] * len(elements)
    for block in blocks:
        chars[block.element] += block.plain_chars
        n_blocks[block.element] += block.plain_chars > 0
    title_ranks = [
        _HEADLINE if elem.tag == "h1" else _HEADING * (elem.tag in HEADING_TAGS)
        for elem in elements
    ]
    has_story = [elem.tag == "h1" or _is_article(elem) for elem in elements]
    for idx in range(len(elements) - 1, 0, -1):
        element = elements[idx]
        if _is_main(element) or (
            _is_article(element) and title_ranks[idx] == _HEADLINE
        ):
            title_ranks[idx] = _DECLARED_STORY
        title_ranks[element.parent] = max(title_ranks[element.parent], title_ranks[idx])
        if not markers[idx]:
            chars[element.parent] += chars[idx]
            n_blocks[element.parent] += n_blocks[idx]
            has_story[element.parent] |= has_story[idx]

    def is_content_wrapper(idx: int) -> bool:
        element = elements[idx]
        has_text = n_blocks[idx] > 2 or element.end - element.start == len(blocks) > 2
        if element.tag in page_marks.BOILERPLATE_TAGS:
            # A boilerplate tag wraps the content only when its end tag is missing.
            return title_ranks[idx] == _DECLARED_STORY and not has_story[0]
        if title_ranks[idx] == _DECLARED_STORY or (
            title_ranks[idx] == _HEADLINE and has_text
        ):
            return chars[idx] > chars[0] * _DOMINANCE_RATIO ** has_story[0]
        is_candidate = (
            has_text and title_ranks[idx] and element.words & page_marks.WRAPPER_WORDS
        )
        return (
            bool(is_candidate)
            and not has_story[0]
            and chars[idx] > chars[0] * _DOMINANCE_RATIO
        )

    wrappers = filter(is_content_wrapper, compress(range(len(markers)), markers))
    idx = max(wrappers, key=chars.__getitem__, default=0)
    while idx:
        markers[idx], idx = frozenset(), elements[idx].parent
    return markers


def _get_element_markers(element: Element, blocks: list[TextBlock]) -> frozenset[str]:
    """Return the boilerplate keywords in an element's tag and naming attributes.

    Headings, and section ids that repeat the heading, are ignored because they name the topic.
    """
    if element.tag in HEADING_TAGS or element.start == element.end:
        return frozenset()
    slug = element.attributes.get("id", "").split("-")
    if (
        element.tag == "section"
        and slug[1:]
        and slug == blocks[element.start].text.lower().split()
    ):
        return element.words.difference(slug) & page_marks.BOILERPLATE_WORDS
    return element.words & page_marks.BOILERPLATE_WORDS


def _find_story_containers(
    elements: list[Element], blocks: list[TextBlock]
) -> set[int]:
    """Return the index of each headline's nearest ancestor that is mostly non-headline text.

    Containers holding most of the page's menu links are skipped: they represent the whole page,
    and their headline is the site name.
    """
    chars = _sum_per_element(elements, (block.plain_chars for block in blocks))
    link_chars = _sum_per_element(
        elements, (block.link_chars * block.is_link for block in blocks)
    )
    stories, headline_lengths = set(), {}
    for idx in range(len(elements) - 1, 0, -1):
        headline_length = (
            chars[idx] if elements[idx].tag == "h1" else headline_lengths.get(idx)
        )
        if headline_length and chars[idx] <= 2 * headline_length:
            headline_lengths[elements[idx].parent] = headline_length
        elif headline_length and 2 * link_chars[idx] <= link_chars[0]:
            stories.add(idx)
    return stories


def _sum_per_element(elements: list[Element], block_values: Iterable[int]) -> list[int]:
    prefix_sums = [0, *accumulate(block_values)]
    return [
        prefix_sums[element.end] - prefix_sums[element.start] for element in elements
    ]


def _is_article(element: Element) -> bool:
    return (
        element.tag == "article" or element.attributes.get("itemprop") == "articleBody"
    )


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"
