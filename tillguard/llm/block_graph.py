"""Block graph for main-content extraction: per-block features and edges between blocks likely to share a label."""

import math
import statistics
from collections import Counter
from typing import NamedTuple

from tillguard.llm.page_blocks import (
    CHROME,
    CONTENT,
    HEADING_TAGS,
    NAMED_CHROME,
    NEUTRAL,
    UNSHOWN,
    Element,
    Page,
)

FEATURES = ("length", "link_share", "ends_sentence", "is_heading", "in_body")

# Tags for text structure rather than page layout. A block's container is its nearest enclosing element not in this set.
TEXT_TAGS = HEADING_TAGS | set(
    "blockquote dd dl dt figcaption figure hgroup li ol p pre ul".split()
)

# Block lengths in characters: where content and boilerplate are equally likely, and where the length feature is capped.
MIDDLING_CHARS, LONG_CHARS = 40, 200

# Score multiplier for the container of the first prose after the headline, used when selecting the body.
LEAD_FACTOR = 4

# Penalties, in log-odds, for giving different labels to adjacent blocks and to consecutive blocks in one container.
# The adjacency penalty decays with the tree distance between the two containers.
ADJACENCY, PROXIMITY = 1.5, 1.0

# Weight multiplier for edges between blocks that are both marked up as content.
CONTENT_FACTOR = 2


class BlockGraph(NamedTuple):
    """Per-block ``FEATURES`` and markup labels (``marks``: 1 content, -1 boilerplate, 0 neutral), with weighted edges."""

    features: list[tuple[float, ...]]
    marks: list[int]
    edges: list[tuple[int, int, float]]


def build_block_graph(page: Page) -> BlockGraph:
    labels, containers = _label_elements(page), {}
    for element in page.elements:
        containers[element] = (
            containers[element.parent] if element.tag in TEXT_TAGS else element
        )
    body = _find_body_elements(page, labels, containers)
    # Avoid penalising short blocks when the body consists of short lines, such as a poem or a list.
    lengths = [
        len(block.text)
        for block in page.blocks
        if block.element in body and labels[block.element] >= 0
    ]
    baseline_chars = min(
        MIDDLING_CHARS, statistics.median_low(lengths or [MIDDLING_CHARS])
    )
    features = [
        (
            math.log(
                min(len(block.text), LONG_CHARS)
                / (baseline_chars if block.element in body else MIDDLING_CHARS)
            ),
            block.link_chars / len(block.text),
            block.text.rstrip("\"')]”’»")[-1:] in tuple(".!?…。！？"),
            block.element.tag in HEADING_TAGS,
            block.element in body,
        )
        for block in page.blocks
    ]
    block_labels = [labels[block.element] for block in page.blocks]
    return BlockGraph(
        features,
        block_labels,
        _build_edges(
            [containers[block.element] for block in page.blocks], block_labels
        ),
    )


def _label_elements(page: Page) -> dict[Element, int]:
    """Label each element from its markup as content (1), boilerplate (-1) or neutral (0).

    Descendants of boilerplate inherit its label, even articles, which are often comments or teasers. Boilerplate
    markup is ignored in two cases: wrappers around the headline and most of the page's prose, such as a form or
    an element with class 'has-sidebar', and article headers.
    """
    prose_chars = Counter({element: element.own_prose for element in page.elements})
    with_h1_or_main = {
        element for element in page.elements if element.tag in ("h1", "main")
    }
    with_content = {element for element in page.elements if element.claim == CONTENT}
    for element in reversed(page.elements):
        prose_chars[element.parent] += prose_chars[element]
        for ancestors in (with_h1_or_main, with_content):
            if element in ancestors:
                ancestors.add(element.parent)

    labels = {None: 0}
    for element in page.elements:
        hint = element.claim
        inherited = labels[element.parent]
        if NEUTRAL < hint < UNSHOWN:
            may_wrap = (
                hint == NAMED_CHROME or element.tag == "form" or element in with_content
            )
            is_wrapper = (
                may_wrap
                and element in with_h1_or_main
                and 2 * prose_chars[element] > prose_chars[None]
            )
            is_article_header = (
                inherited > 0
                and element in with_h1_or_main
                and (hint < CHROME or element.tag == "header")
            )
            hint = NEUTRAL if is_wrapper or is_article_header else hint
        labels[element] = -1 if hint > NEUTRAL else inherited or int(hint == CONTENT)
    return labels


def _find_body_elements(
    page: Page, labels: dict[Element, int], containers: dict[Element, Element]
) -> set[Element]:
    """Return the headline and the subtrees of the main container and its matching containers (``is_twin_of``).

    The main container has the most non-boilerplate prose. Each container adds half its weight to its parent, so the
    parent is selected when the text is split across many sections.
    """
    weights, headline, lead = Counter(), None, None
    for element in (element for element in page.elements if labels[element] >= 0):
        if element.tag == "h1" and lead is None:
            headline = element
        elif element.own_prose:
            weights[containers[element]] += element.own_prose * (1 + labels[element])
            if headline and lead is None and element.own_prose > 2 * MIDDLING_CHARS:
                lead = containers[element]
    if not weights:
        return {headline}
    totals = Counter(weights)
    for container, weight in weights.items():
        totals[container.parent or container] += weight / 2
    main_container = max(
        totals,
        key=lambda container: totals[container]
        * (LEAD_FACTOR if container is lead else 1),
    )
    body = {main_container, *filter(main_container.is_twin_of, weights)}
    for element in page.elements:
        if element.parent in body:
            body.add(element)
    return body | {headline}


def _build_edges(
    containers: list[Element], labels: list[int]
) -> list[tuple[int, int, float]]:
    """Build weighted edges between blocks, skipping boilerplate so that an advert does not split the text around it."""
    edges, previous, last_by_container = [], None, {}
    for block, container in enumerate(containers):
        if labels[block] >= 0:
            if previous is not None:
                edges.append(
                    (
                        previous,
                        block,
                        ADJACENCY
                        / (1 + _tree_distance(containers[previous], container)),
                    )
                )
            if container in last_by_container:
                edges.append((last_by_container[container], block, PROXIMITY))
            previous = last_by_container[container] = block
    return [
        (src, dst, cost * CONTENT_FACTOR if labels[src] and labels[dst] else cost)
        for src, dst, cost in edges
    ]


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance
