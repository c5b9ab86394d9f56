"""Main-content extraction that removes the DOM subtrees repeated across a site's pages."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Collection
from itertools import accumulate, compress

from playledger.llm.outline import Element, Outline, is_hidden

BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset("""
    ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disqus footer
    gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo related replies reply share sharing sidebar social sponsor sponsored subscribe widget
    """.split())

# Modifier classes such as "has-sidebar" or "tag-cookies" do not indicate the element's own role.
MODIFIER_CLASS_PATTERN = re.compile(r"\S*\b(?:has|with|without|no|tag|category)[-_]\S*")
IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Tags used for page layout rather than text structure.
CONTAINER_TAGS = frozenset(["", "center", "div", "main", "section", "td"])

# Score multiplier for the container that holds the first text after the title.
TITLE_BONUS = 4


def main_blocks(
    page: Outline, recurring: Collection[int], everywhere: Collection[int]
) -> tuple[list[str], int]:
    """Return the text blocks of a page's article and the number of template blocks removed.

    Args:
        recurring: Hashes of the subtrees that appear on many pages of the site.
        everywhere: Hashes of the subtrees that appear on nearly all pages. These count as template
            even inside the article text.
    """
    template_mask = _build_block_mask(
        page, [e for e in page.elements if e.subtree_hash in recurring]
    )
    boilerplate_mask = _build_block_mask(page, _find_boilerplate_elements(page))
    # Recurring blocks keep a small score so the article of a heavily duplicated page is still found.
    block_scores = [
        (
            0
            if is_boilerplate
            else (max(len(text) - link_length, 0) + 1) / (1000 if is_template else 1)
        )
        for text, link_length, is_template, is_boilerplate in zip(
            page.blocks, page.linked, template_mask, boilerplate_mask
        )
    ]
    article_elements = _find_marked_elements(
        page, block_scores, lambda element: element.tag == "article"
    )
    if not article_elements:
        article_elements = _find_marked_elements(page, block_scores, _is_main)
        if any(template_mask):
            article_elements = (
                _find_content_containers(
                    page,
                    block_scores,
                    template_mask,
                    article_elements or page.elements[:1],
                )
                or article_elements
            )
    if article_elements:
        article_mask = _build_block_mask(page, article_elements)
        template_mask = _refine_template_mask(
            page, recurring, everywhere, article_mask, template_mask
        )
    else:
        article_mask = [
            2 * link_length <= len(text)
            for text, link_length in zip(page.blocks, page.linked)
        ]
    keep_mask = (
        in_article and not (is_template or is_boilerplate)
        for in_article, is_template, is_boilerplate in zip(
            article_mask, template_mask, boilerplate_mask
        )
    )
    return list(compress(page.blocks, keep_mask)), sum(template_mask)


def _build_block_mask(page: Outline, elements: list[Element]) -> list[bool]:
    """Return a mask of the blocks inside any of ``elements``, which must be in document order."""
    mask: list[bool] = []
    for element in elements:
        mask += [False] * (element.first - len(mask))
        mask += [True] * (element.end - len(mask))
    return mask + [False] * (len(page.blocks) - len(mask))


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _get_boilerplate_names(element: Element) -> set[str]:
    names = {element.tag} & BOILERPLATE_TAGS
    if attributes := element.attributes:
        labels = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        words = IDENTIFIER_WORD_PATTERN.findall(MODIFIER_CLASS_PATTERN.sub("", labels))
        names |= BOILERPLATE_KEYWORDS.intersection(map(str.lower, words))
        if is_hidden(attributes):
            names.add("hidden")
    return names


def _find_boilerplate_elements(page: Outline) -> list[Element]:
    """Return the elements marked as boilerplate, excluding article headers and page wrappers."""
    cumulative_lengths = list(accumulate(map(len, page.blocks), initial=0))
    wraps_content = [False] * len(page.elements)
    for index, element in reversed(list(enumerate(page.elements))[1:]):
        if wraps_content[index] or element.tag == "h1" or _is_main(element):
            wraps_content[element.parent] = True
    boilerplate = []
    in_article = [False] * len(page.elements)
    for index, element in enumerate(page.elements[1:], 1):
        parent_in_article = in_article[element.parent]
        in_article[index] = (
            parent_in_article or element.tag == "article" or _is_main(element)
        )
        names = _get_boilerplate_names(element)
        if names and not (parent_in_article and names == {"header"}):
            has_most_text = (
                2
                * (cumulative_lengths[element.end] - cumulative_lengths[element.first])
                > cumulative_lengths[-1]
            )
            if not (has_most_text and wraps_content[index] and element.tag != "header"):
                boilerplate.append(element)
    return boilerplate


def _find_marked_elements(
    page: Outline, block_scores: list[float], predicate: Callable
) -> list[Element]:
    """Return the non-empty elements matching ``predicate``, skipping much smaller ones (teasers)."""
    cumulative_scores = list(accumulate(block_scores, initial=0))
    candidates = [
        (e, cumulative_scores[e.end] - cumulative_scores[e.first])
        for e in page.elements
        if predicate(e)
    ]
    max_score = max((score for _, score in candidates), default=0)
    return [element for element, score in candidates if 4 * score > max_score]


def _find_content_containers(
    page: Outline,
    block_scores: list[float],
    template_mask: list[bool],
    search_roots: list[Element],
) -> list[Element]:
    """Return the container with the most page-specific text, its matching siblings, and the title.

    Other containers in the template hold comments, teasers and adverts. No container is found if
    the paragraphs sit directly under the page root, next to the template. If all the text of such
    a page recurs, it is treated as a duplicate page rather than as template.
    """
    container_indices: list[int] = []
    for index, element in enumerate(page.elements):
        is_container = element.tag in CONTAINER_TAGS and element.end - element.first > 1
        container_indices.append(
            index if is_container or not index else container_indices[element.parent]
        )
    container_scores: Counter[int] = Counter()
    title = post_title_index = None
    for owner, score in compress(
        zip(page.owners, block_scores), _build_block_mask(page, search_roots)
    ):
        if title is None and page.elements[owner].tag == "h1" and score >= 1:
            title = page.elements[owner]
        elif score:
            container_scores[container_indices[owner]] += score
            post_title_index = (
                container_indices[owner]
                if title and post_title_index is None
                else post_title_index
            )
    if post_title_index is not None:
        container_scores[post_title_index] *= TITLE_BONUS
    if not (best_index := max(container_scores, key=container_scores.get, default=0)):
        return (
            []
            if any(
                score and not is_template
                for score, is_template in zip(block_scores, template_mask)
            )
            else search_roots
        )
    best_container = page.elements[best_index]

    def is_continuation(element: Element) -> bool:
        is_matching_sibling = (element.parent, element.path_hash) == (
            best_container.parent,
            best_container.path_hash,
        )
        return is_matching_sibling and not any(
            template_mask[element.first : element.end]
        )

    return [
        e
        for e in page.elements
        if e is title or e is best_container or is_continuation(e)
    ]


def _refine_template_mask(
    page: Outline,
    recurring: Collection[int],
    everywhere: Collection[int],
    article_mask: list[bool],
    template_mask: list[bool],
) -> list[bool]:
    """Narrow ``template_mask`` inside the article, where text may recur as a quote or duplicate.

    Within the article, only subtrees in ``everywhere`` and recurring insets remain template. An
    inset is a ``div`` or an element with a class whose DOM path never holds page-specific text.
    """
    content_paths = {
        e.path_hash for e in page.elements if e.subtree_hash not in recurring
    }
    inset_hashes = {
        e.subtree_hash
        for e in page.elements
        if e.path_hash not in content_paths
        and (e.tag == "div" or "class" in e.attributes)
    }
    article_lengths = [
        len(text) * in_article for text, in_article in zip(page.blocks, article_mask)
    ]
    for hashes_to_remove in (inset_hashes.union(everywhere), everywhere, ()):
        refined_mask = _build_block_mask(
            page, [e for e in page.elements if e.subtree_hash in hashes_to_remove]
        )
        # If most of the article recurs, the pages are duplicates or revisions of it, so remove less.
        if 2 * sum(compress(article_lengths, refined_mask)) <= sum(article_lengths):
            break
    return [
        refined if in_article else original
        for in_article, refined, original in zip(
            article_mask, refined_mask, template_mask
        )
    ]
