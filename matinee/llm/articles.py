"""Article extraction from a page, using its site's wrapper (the inferred page template).

The wrapper gives the typical amount of prose at each template node: none if its text is the same on
every page, and little if it is mostly links. The article is the element in which that prose is
concentrated. Static text and elements marked as boilerplate are removed from it.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

from matinee.llm.markup import HEADINGS, is_marked_boilerplate
from matinee.llm.wrappers import TEXT, Part, match_children

# Matches the heading of a comment thread, with an optional comment count.
_THREAD_TITLE = re.compile(
    r"[\W\d]*(?:comments?|repl(?:y|ies)|responses?)[\W\d]*", re.IGNORECASE
)

# Tags and names that mark an element as the article or its body text.
_CONTENT_TAGS = frozenset(("article", "main"))
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_PROSE_TAGS = frozenset(("p", "pre", "blockquote")) | HEADINGS
# Repeated elements with these tags and multiple children are records, such as comments or teasers.
_RECORD_TAGS = frozenset(("article", "div", "li"))

# Text must be identical on at least this many pages to count as part of the template.
_MIN_BOILERPLATE_PAGES = 3
# Share of the total weight required to descend into a child, inside and outside marked content.
_DOMINANT_SHARE = 0.6
_LEADING_SHARE = 1 / 3
# Multiplies a container's weight once for a headline and once for a content marker.
_CONTENT_BONUS = 4
_MENU_LINK_SHARE = 0.7


@dataclass(eq=False)
class _Region:
    """A page node, annotated with features derived from the matching wrapper node."""

    part: Part
    children: list["_Region"] = field(default_factory=list)
    prose: float = 0.0
    is_fixed: bool = False
    is_all_links: bool = False
    is_furniture: bool = False
    is_records: bool = False
    has_headline: bool = False
    has_content: bool = False

    @property
    def weight(self) -> float:
        n_signals = self.has_headline + self.has_content
        return 0.0 if self.is_furniture else self.prose * _CONTENT_BONUS**n_signals


def extract_article_blocks(page: Part, wrapper: Part | None) -> list[str]:
    """Return the article's text blocks in document order.

    Scoring falls back to the page's own statistics where the wrapper does not cover it, or if it
    has no variable text, as on a site whose pages are all duplicates.
    """
    root = _score_region(page, wrapper, (wrapper or page).n_pages)
    if not root.prose:
        root = _score_region(page, None, 1)
    article = _find_article(root)
    article.children = [
        child
        for child in article.children
        if not _is_unmarked_boilerplate(child, article)
    ]
    return [text for _, text in sorted(_blocks(article))]


def _score_region(part: Part, wrapper_part: Part | None, n_site_pages: int) -> _Region:
    template = wrapper_part or part
    if part.symbol == TEXT:
        is_fixed = (
            _is_on_most_pages(template, n_site_pages) and template.digest is not None
        )
        prose = max(template.n_chars - 2 * template.n_linked, 0) / template.n_pages
        is_all_links = template.n_linked >= _MENU_LINK_SHARE * template.n_chars
        return _Region(part, [], 0.0 if is_fixed else prose, is_fixed, is_all_links)

    pairs = match_children(wrapper_part, part.children)
    children = [
        _score_region(page_child, wrapper_child, n_site_pages)
        for wrapper_child, page_child in pairs
    ]
    content_children = [child for child in children if not child.is_furniture]
    prose = sum(child.prose for child in content_children)
    is_fixed = all(child.is_fixed for child in children)
    if part.tag == "h1" and not is_fixed and _is_on_most_pages(template, n_site_pages):
        # An h1 that varies across pages is a headline, not a logo, so count it even if it is a link.
        prose = max(prose, 1.0)
    is_record = _is_record(part, template)
    region = _Region(
        part,
        children,
        # Average over repeats so that a list of records scores the same as a single record.
        prose * template.n_pages / template.n_times if is_record else prose,
        is_fixed=is_fixed,
        is_all_links=all(child.is_all_links for child in children),
        is_records=is_record or all(child.is_records for child in children),
        has_headline=(part.tag == "h1" and prose > 0)
        or any(c.has_headline for c in content_children),
        has_content=_is_marked_content(part)
        or any(child.has_content for child in content_children),
    )
    if is_marked_boilerplate(part.tag, part.names):
        region.is_furniture = not _wraps_article(region, content_children)
    return region


def _find_article(region: _Region) -> _Region:
    """Descend while one container dominates and no heading or paragraph would be excluded."""
    while region.part.tag != "article" and region.children:
        best = max(region.children, key=lambda child: child.weight)
        siblings = [
            child for child in region.children if child is not best and child.weight
        ]
        min_share = (
            _DOMINANT_SHARE if _is_marked_content(region.part) else _LEADING_SHARE
        )
        is_dominant = best.weight > min_share * sum(
            child.weight for child in region.children
        )
        excluded = [c for c in siblings if c.part.tag in _PROSE_TAGS or c.has_headline]
        if _is_marked_content(region.part):
            excluded += (
                c for c in region.children if c.is_furniture and _is_title_box(c)
            )
        is_complete = best.has_headline and (
            best.part.tag in _CONTENT_TAGS
            or best.prose > sum(child.prose for child in excluded)
        )
        if not is_dominant or not _is_container(best) or (excluded and not is_complete):
            break
        region = best
    return region


def _blocks(region: _Region) -> Iterator[tuple[int, str]]:
    if not region.is_fixed:
        yield from region.part.blocks
    for child in region.children:
        if child.is_furniture:
            if _is_header(child.part) and region.part.tag != "page":
                # Keep the headings in the article's own header, as they are part of its text.
                yield from (
                    block
                    for heading in _iter_headings(child)
                    for block in _blocks(heading)
                )
        elif child.part.tag == "h1" and region.part.tag == "article":
            # Keep the headline even if it is identical across all of the site's articles.
            yield from (block for part in child.part.walk() for block in part.blocks)
        else:
            yield from _blocks(child)


def _iter_headings(header: _Region) -> Iterator[_Region]:
    """Yield a header's headings, recursing into children that contain the headline."""
    for child in header.children:
        if child.part.tag in HEADINGS:
            yield child
        elif child.has_headline:
            yield from _iter_headings(child)


def _wraps_article(region: _Region, content_children: list[_Region]) -> bool:
    """Whether an element marked as boilerplate wraps the article, e.g. class="with-sidebar"."""
    has_paragraphs = any(
        child.prose and child.part.tag == "p" for child in content_children
    )
    has_body = any(c.has_content for c in content_children) or (
        has_paragraphs and not _is_header(region.part)
    )
    return region.part.tag == "main" or (region.has_headline and has_body)


def _is_unmarked_boilerplate(region: _Region, article: _Region) -> bool:
    """Whether an unmarked region of the article is a menu, isolated text, comments or teasers."""
    if region.part.tag in _PROSE_TAGS or region.has_headline:
        return False
    if region.is_all_links:
        return article.part.tag != "article"
    if article.part.tag == "page" and _is_text_only_div(region):
        return (
            any(map(_has_paragraphs, article.children))
            and 2 * region.prose < article.prose
        )
    title, *entries = region.children or [region]
    if title.part.tag not in HEADINGS:
        siblings = (child for child in article.children if child is not region)
        return _is_comment_thread(region) and any(map(_has_paragraphs, siblings))
    if any(
        _THREAD_TITLE.fullmatch(text)
        for part in title.part.walk()
        for _, text in part.blocks
    ):
        is_widget = not region.part.repeats_from
    else:
        is_widget = title.is_fixed
    is_listing = all(e.is_records or e.is_all_links or e.is_furniture for e in entries)
    return is_widget and is_listing and article.prose > region.prose


def _is_comment_thread(region: _Region) -> bool:
    """Whether the region consists of records that all have the same link, such as "Reply"."""
    if not region.is_records:
        return False
    has_action_link = any(
        child.is_fixed and child.is_all_links for child in region.children
    )
    return has_action_link or all(map(_is_comment_thread, region.children))


def _is_text_only_div(region: _Region) -> bool:
    return region.part.tag == "div" and all(
        child.part.tag == TEXT for child in region.children
    )


def _has_paragraphs(region: _Region) -> bool:
    if not region.weight:
        return False
    return region.part.tag == "p" or any(map(_has_paragraphs, region.children))


def _is_on_most_pages(template: Part, n_site_pages: int) -> bool:
    return template.n_pages >= max(_MIN_BOILERPLATE_PAGES, n_site_pages / 2)


def _is_container(region: _Region) -> bool:
    """Whether the region could be a whole article, as opposed to a single paragraph or headline."""
    tag = region.part.tag
    return tag != TEXT and tag not in _PROSE_TAGS and _has_body(region)


def _has_body(region: _Region) -> bool:
    if region.is_furniture or region.part.tag in HEADINGS:
        return False
    return any(map(_has_body, region.children)) if region.children else region.prose > 0


def _is_record(part: Part, template: Part) -> bool:
    return (
        bool(template.repeats_from)
        and len(part.children) > 1
        and part.tag in _RECORD_TAGS
    )


def _is_marked_content(part: Part) -> bool:
    return part.tag in _CONTENT_TAGS or not _CONTENT_NAMES.isdisjoint(part.names)


def _is_title_box(region: _Region) -> bool:
    return region.has_headline and _is_header(region.part)


def _is_header(part: Part) -> bool:
    return part.tag == "header" or "header" in part.names
