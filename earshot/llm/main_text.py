"""Main content extraction: select a page's article nodes using the site's wrapper."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import takewhile

from earshot.llm.markup import (
    ARTICLE_KEYWORDS,
    COMMENT_KEYWORDS,
    CONTAINER_TAGS,
    BOILERPLATE_TAGS,
    BOILERPLATE_KEYWORDS,
    HEADINGS,
)
from earshot.llm.wrappers import TEXT, Pattern, align

PROSE_TAGS = HEADINGS | {"p", "pre", "blockquote"}

# Subheadings after which an element contains only comments or teasers.
APPENDIX_HEADING = re.compile(
    r"(\d+ )?(reader |user )?(comments|replies|comentarios|commentaires|kommentare)[\W\d]*"
    r"|1 (comment|reply)|leave a (comment|reply)|related (articles|posts|stories)",
    re.IGNORECASE,
)

# Text that is identical on at least this many pages is treated as template text...
MIN_TEMPLATE_PAGES = 3
# ...unless it makes up nearly the whole page, in which case the pages are duplicates.
MAX_TEMPLATE_SHARE = 0.95


def extract_main_text(page: Pattern, wrapper: Pattern | None) -> str:
    """Return the text blocks of the page's article, one per line. Mutates ``page``.

    Each text node inherits the site-wide statistics of its wrapper slot, so a short article is
    found at the site's usual article position and a long advert is not mistaken for one. Nodes
    missing from the wrapper are scored on their own statistics.
    """
    if wrapper:
        _copy_wrapper_stats(page, wrapper)
    _remove_boilerplate(page, _text_weight(page), inside_article=False)
    _clear_template_text(page)
    return "\n".join(_extract_text_blocks(_find_article(page)))


def _copy_wrapper_stats(page: Pattern, wrapper: Pattern) -> None:
    page.literal, page.pages = wrapper.literal, wrapper.pages
    page.chars, page.linked_chars = wrapper.chars, wrapper.linked_chars
    page.repeated |= wrapper.repeated
    for page_node, wrapper_node in align(page.parts, wrapper.parts):
        if page_node and wrapper_node:
            _copy_wrapper_stats(page_node, wrapper_node)


def _text_weight(pattern: Pattern) -> float:
    """Return the subtree's average number of non-link characters per page."""
    return sum((node.chars - node.linked_chars) / node.pages for node in pattern.walk())


def _is_template_text(node: Pattern) -> bool:
    return node.literal is not None and node.pages >= MIN_TEMPLATE_PAGES


def _has_variable_text(pattern: Pattern) -> bool:
    """Return whether any text in the subtree is known to vary across pages."""
    return any(
        node.blocks and node.literal is None and node.pages > 1
        for node in pattern.walk()
    )


def _extract_text_blocks(roots: list[Pattern]) -> list[str]:
    indexed_blocks = (
        block for root in roots for node in root.walk() for block in node.blocks
    )
    return [text for _, text in sorted(indexed_blocks)]


def _filled(pattern: Pattern) -> list[Pattern]:
    return [child for child in pattern.parts if _text_weight(child) > 0]


def _has_text_in_tags(pattern: Pattern, *tags: str) -> bool:
    return any(map(_text_weight, _find_by_tags(pattern, *tags)))


def _find_by_tags(pattern: Pattern, *tags: str) -> list[Pattern]:
    return [node for node in pattern.walk() if node.tag in tags]


def _remove_boilerplate(
    pattern: Pattern, page_weight: float, inside_article: bool
) -> None:
    """Remove boilerplate in place, but keep headlines and any element that wraps the article."""
    retained = []
    for child in takewhile(
        lambda child: not _is_appendix_heading(child), pattern.parts
    ):
        tag, *keywords = [""] if child.is_group else child.label.split(".")
        if tag in BOILERPLATE_TAGS or not BOILERPLATE_KEYWORDS.isdisjoint(keywords):
            may_wrap_article = (
                COMMENT_KEYWORDS.isdisjoint(keywords) and tag in CONTAINER_TAGS
            )
            min_share = 0.5 if _find_by_tags(child, "h1", "main", "article") else 0.9
            if not (may_wrap_article and _text_weight(child) > min_share * page_weight):
                is_header = "header" in (tag, *keywords)
                retained += [
                    h
                    for h in _find_by_tags(child, "h1")
                    if inside_article or is_header and _has_variable_text(h)
                ]
                continue
        _remove_boilerplate(
            child,
            page_weight,
            inside_article or not ARTICLE_KEYWORDS.isdisjoint((tag, *keywords)),
        )
        retained.append(child)
    pattern.parts = retained


def _is_appendix_heading(pattern: Pattern) -> bool:
    blocks = (
        _extract_text_blocks([pattern])
        if pattern.tag in HEADINGS and pattern.tag != "h1"
        else []
    )
    return bool(blocks) and all(map(APPENDIX_HEADING.fullmatch, blocks))


def _clear_template_text(page: Pattern) -> None:
    """Clear link-heavy text such as menus and, unless the pages are duplicates, template text.

    Prose inside an ``<article>`` is kept, except for template paragraphs distinguished by a class.
    """
    text_nodes = list(_iter_text_nodes(page, inside_article=False))
    has_static_headline = _has_text_in_tags(page, "h1") and not any(
        map(_has_variable_text, _find_by_tags(page, "h1", "h2"))
    )
    max_share = 0.5 if has_static_headline else MAX_TEMPLATE_SHARE
    are_duplicates = _template_text_ratio(node for node, _ in text_nodes) > max_share
    articles_differ = (
        _template_text_ratio(node for node, prose_parent in text_nodes if prose_parent)
        < 0.5
    )
    for node, prose_parent in text_nodes:
        if prose_parent:
            is_labelled_paragraph = prose_parent.label.startswith("p.")
            is_template = (
                is_labelled_paragraph and articles_differ and _is_template_text(node)
            )
        else:
            is_template = (
                2 * node.linked_chars > node.chars
                or _is_template_text(node)
                and not are_duplicates
            )
        if is_template:
            node.chars, node.linked_chars, node.blocks = 0, 0, []


def _template_text_ratio(text_nodes: Iterable[Pattern]) -> float:
    weights = [(_text_weight(node), _is_template_text(node)) for node in text_nodes]
    return sum(w for w, is_template in weights if is_template) / (
        sum(w for w, _ in weights) or 1
    )


def _iter_text_nodes(
    pattern: Pattern, inside_article: bool
) -> Iterator[tuple[Pattern, Pattern | None]]:
    """Yield each text node with its parent if that is a prose tag in an ``<article>``, else None."""
    for child in pattern.parts:
        if child.label == TEXT:
            yield child, (
                pattern if inside_article and pattern.tag in PROSE_TAGS else None
            )
        else:
            yield from _iter_text_nodes(child, inside_article or child.tag == "article")


def _find_article(page: Pattern) -> list[Pattern]:
    """Return the best ``<article>`` element.

    Fall back to the main prose if there is none, or if it is only a teaser or comment next to the
    page's headline.
    """
    articles = _find_by_tags(page, "article")
    if not articles:
        return _find_main_prose(page)
    best = max(
        articles,
        key=lambda article: (bool(_find_by_tags(article, "h1")), _text_weight(article)),
    )
    if (
        _find_by_tags(best, "h1")
        or _has_text_in_tags(best, "h2")
        and not best.repeated
        or not _has_text_in_tags(page, "h1")
    ):
        return [best]
    main_prose = _find_main_prose(page)
    contains_article = any(
        node is best for root in main_prose if root is not best for node in root.walk()
    )
    has_direct_paragraphs = any(child.tag == "p" for child in _filled(main_prose[-1]))
    return [best] if contains_article and not has_direct_paragraphs else main_prose


def _find_main_prose(page: Pattern) -> list[Pattern]:
    """Return the innermost container with most prose, its matching siblings and leading headings."""
    current, headings = (
        max(_find_by_tags(page, "main"), key=_text_weight, default=page),
        [],
    )
    while True:
        children = _filled(current)
        titles = list(takewhile(_is_title, children))
        body_nodes = children[len(titles) :]
        best = _select_main_container(body_nodes) if current.tag != "article" else None
        if best is None:
            return (
                _trim_surrounding_containers(children)
                if current is page
                else [*headings, current]
            )
        headings += titles
        if _filled(best)[0].tag in ("h1", "h2"):
            headings = [
                title
                for title in headings
                if title.tag in HEADINGS or _has_variable_text(title)
            ]
        elif headings and "." in best.label:
            matching_siblings = [
                node for node in body_nodes if node.outline == best.outline
            ]
            if len(matching_siblings) > 1:
                return headings + matching_siblings
        current = best


def _select_main_container(nodes: list[Pattern]) -> Pattern | None:
    """Return the single container in ``nodes`` that holds the article, or None."""
    if not nodes or any(
        node.tag in PROSE_TAGS - HEADINGS or node.is_group for node in nodes
    ):
        return None
    if with_headline := [node for node in nodes if _has_text_in_tags(node, "h1")]:
        best = max(with_headline, key=_text_weight)
        min_weight = 0.25 * sum(map(_weight_outside_records, nodes))
    else:
        best = max(nodes, key=_text_weight)
        min_weight = 0.5 * sum(map(_text_weight, nodes))
    return (
        best
        if best.tag in CONTAINER_TAGS and _text_weight(best) >= min_weight
        else None
    )


def _weight_outside_records(pattern: Pattern) -> float:
    """Return the text weight excluding records such as comments.

    A record is a repeated element that starts with something other than prose, such as a byline.
    """
    if (
        pattern.repeated
        and len(pattern.parts) > 1
        and pattern.parts[0].tag not in PROSE_TAGS
    ):
        return 0
    return (
        sum(map(_weight_outside_records, pattern.parts))
        if pattern.parts
        else _text_weight(pattern)
    )


def _trim_surrounding_containers(nodes: list[Pattern]) -> list[Pattern]:
    """Drop leading and trailing non-article divs when the page has top-level paragraphs."""
    if not any(node.tag == "p" for node in nodes):
        return nodes
    content_indices = [
        i
        for i, node in enumerate(nodes)
        if node.tag != "div" or _has_text_in_tags(node, "h1", "p")
    ]
    return nodes[content_indices[0] : content_indices[-1] + 1]


def _is_title(pattern: Pattern) -> bool:
    return 2 * sum(map(_text_weight, _find_by_tags(pattern, *HEADINGS))) > _text_weight(
        pattern
    )
