"""Lenient HTML tokenizer that produces a well-nested stream of block tags and text from any input.

Inline tags are stripped and their content is merged into the surrounding text. Scripts, styles,
comments, other non-visible content and inline ads are dropped.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Elements that begin a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p"
    " pre search section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose content is excluded from the page text.
_SKIPPED_TAGS = "audio|button|iframe|noscript|object|script|select|style|svg|template|textarea|title|video"
_BREAKS = frozenset(("br", "hr", "body", "html"))

# Class, id or role keywords that mark an ad or hidden element, and the inline elements that are
# dropped when they carry one.
AD_OR_HIDDEN_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising hidden sponsored".split()
)
_MARKABLE_INLINES = frozenset(("a", "ins", "small", "span"))
# Modifier classes such as "has-sidebar" or "comments-open" describe state, not what an element is.
_MODIFIER_CLASS = re.compile(
    r"(?:has|with|without|no|tag|category)[-_].*|.*[-_](?:enabled|disabled|open|closed)",
    re.IGNORECASE,
)

# Tags and class, id or role keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_NAMES = AD_OR_HIDDEN_NAMES | frozenset(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies footer gdpr header masthead menu modal nav navigation newsletter notice pager"
    " pagination popup promo related replies reply share sharing sidebar signup social sponsor"
    " subscribe widget".split()
)
# A boilerplate keyword with an optional layout prefix or suffix, e.g. "topnav" or "commentlist".
_BOILERPLATE_NAME = re.compile(
    rf"(?:main|page|side|site|sub|top|user)?(?:{'|'.join(sorted(BOILERPLATE_NAMES))})"
    "(?:area|bar|block|box|container|form|links|list|section|slot|unit|wrap|wrapper)?"
)

# For each start tag: the open elements it implicitly closes, and the ancestors that stop the search.
_CELLS = frozenset(("td", "th"))
_IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": (_CELLS, {"table"}),
    "th": (_CELLS, {"table"}),
}
# Past _MAX_DEPTH, non-boilerplate containers over _MAX_LEVELS levels are flattened to block breaks.
_MAX_DEPTH = 100
_MAX_LEVELS = 32

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:(?P<unseen>{_SKIPPED_TAGS})(?![\w-]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=unseen)\b[^>]*+>|\Z)"
    rf"|(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|!--.*?(?:-->|\Z)|[!?][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Short numbers distinguish classes, e.g. "col2". Longer ones, and those in ids, are just counters.
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CLASS_PART = re.compile(rf"{_NAME_PART.pattern}|(?<![0-9])[0-9]{{1,2}}(?![0-9])")
_NOT_DISPLAYED = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#0*+[0-9]{8,}+;?")


class StartTag(NamedTuple):
    """A start tag with the words from its class, id and role, plus "hidden" if not displayed."""

    tag: str
    names: tuple[str, ...]


class Text(NamedTuple):
    """A block of text and the number of its characters that are inside links."""

    text: str
    n_linked: int


class EndTag(NamedTuple):
    """The end of the innermost open element."""


Token = StartTag | Text | EndTag


def tokenize(page: str) -> Iterator[Token]:
    """Tokenize an HTML page, inserting missing end tags and ignoring unmatched ones."""
    depth = 0
    deep_tokens: list[Token] = []
    for token in _tokenize_nested(page):
        depth += isinstance(token, StartTag)
        if depth > _MAX_DEPTH:
            deep_tokens.append(token)
        else:
            yield token
        depth -= isinstance(token, EndTag)
        if deep_tokens and depth == _MAX_DEPTH:
            yield from _limit_depth(deep_tokens)
            deep_tokens = []


def is_marked_boilerplate(tag: str, names: Iterable[str]) -> bool:
    """Return whether an element's tag or any of its names marks it as boilerplate."""
    return tag in BOILERPLATE_TAGS or any(map(_BOILERPLATE_NAME.fullmatch, names))


def _limit_depth(tokens: list[Token]) -> Iterator[Token]:
    """Limit an element's nesting depth, keeping text inside its nearest boilerplate ancestor.

    If the boilerplate elements themselves nest too deeply, the outer one is closed before the inner
    one and reopened after it.
    """
    deep_indices = _find_deep_subtrees(tokens)
    boilerplate_flags: list[bool] = []
    boilerplate_stack: list[StartTag] = []
    for i, token in enumerate(tokens):
        if i not in deep_indices:
            yield token
        elif isinstance(token, StartTag):
            boilerplate_flags.append(is_marked_boilerplate(*token))
            if boilerplate_flags[-1]:
                if len(boilerplate_stack) >= _MAX_LEVELS:
                    yield EndTag()
                boilerplate_stack.append(token)
                yield token
        elif boilerplate_flags.pop():
            boilerplate_stack.pop()
            yield token
            if len(boilerplate_stack) >= _MAX_LEVELS:
                yield boilerplate_stack[-1]


def _find_deep_subtrees(tokens: list[Token]) -> set[int]:
    """Return the start and end token indices of elements whose height exceeds ``_MAX_LEVELS``."""
    deep_indices: set[int] = set()
    starts, heights = [], [0]
    for i, token in enumerate(tokens):
        if isinstance(token, StartTag):
            starts.append(i)
            heights.append(0)
        elif isinstance(token, EndTag):
            start, height = starts.pop(), heights.pop()
            heights[-1] = max(heights[-1], height + 1)
            if height > _MAX_LEVELS:
                deep_indices.update((start, i))
    return deep_indices


def _tokenize_nested(page: str) -> Iterator[Token]:
    """Tokenize an HTML page without limiting the nesting depth."""
    open_tags: list[str] = []
    depths: dict[str, list[int]] = defaultdict(list)
    fragments: list[str] = []
    skip_stack: list[str] = []
    pos, n_linked, in_link = 0, 0, False
    for markup in _MARKUP.finditer(page):
        if markup.start() > pos and not skip_stack:
            fragments.append(_decode_entities(page[pos : markup.start()]))
            n_linked += len(fragments[-1]) if in_link else 0
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        is_end = bool(markup["slash"])
        if tag in skip_stack and is_end:
            skip_stack.pop()
        elif tag in skip_stack or (
            not skip_stack and _is_ad_or_hidden_inline(tag, markup["attributes"])
        ):
            skip_stack.append(tag)
        if tag == "a":
            in_link = not is_end and "href" in markup["attributes"].lower()
        elif tag in BLOCKS or tag in _BREAKS:
            if fragments:
                yield from _emit_text_block(fragments, n_linked)
                fragments, n_linked = [], 0
            if tag in BLOCKS:
                skip_stack.clear()
                for _ in range(_count_closed_elements(open_tags, depths, tag, is_end)):
                    depths[open_tags.pop()].pop()
                    yield EndTag()
                if not is_end:
                    depths[tag].append(len(open_tags))
                    open_tags.append(tag)
                    yield StartTag(
                        tag,
                        (
                            _extract_names(markup["attributes"])
                            if markup["attributes"]
                            else ()
                        ),
                    )
    yield from _emit_text_block(
        fragments if skip_stack else [*fragments, _decode_entities(page[pos:])],
        n_linked,
    )
    yield from (EndTag() for _ in open_tags)


def _count_closed_elements(
    open_tags: list[str], depths: dict[str, list[int]], tag: str, is_end: bool
) -> int:
    """Count the open elements a tag closes. ``depths`` maps tags to indices in ``open_tags``."""
    if is_end and open_tags and open_tags[-1] == tag:
        return 1
    if is_end:
        closed_tags = HEADINGS if tag in HEADINGS else {tag}
        scope_tags = ()
    else:
        closed_tags, scope_tags = _IMPLIED_ENDS.get(tag, ((), ()))
    if closed_tags and (
        depth := _innermost_depth(depths, closed_tags)
    ) > _innermost_depth(depths, scope_tags):
        return len(open_tags) - depth
    in_text_only_element = bool(open_tags) and (
        open_tags[-1] == "p" or open_tags[-1] in HEADINGS
    )
    return int(in_text_only_element and not is_end)


def _innermost_depth(depths: dict[str, list[int]], tags: Iterable[str]) -> int:
    return max((depths[tag][-1] for tag in tags if depths[tag]), default=-1)


def _emit_text_block(fragments: list[str], n_linked: int) -> Iterator[Text]:
    if text := " ".join("".join(fragments).split()):
        yield Text(text, min(n_linked, len(text)))


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_OVERSIZED_CHAR_REFERENCE.sub("�", text)) if "&" in text else text
    )


def _is_ad_or_hidden_inline(tag: str, attributes: str) -> bool:
    has_content = tag in _MARKABLE_INLINES and not attributes.endswith("/")
    return has_content and not AD_OR_HIDDEN_NAMES.isdisjoint(_extract_names(attributes))


def _extract_names(attributes: str) -> tuple[str, ...]:
    names = []
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role"):
            identifiers = " ".join(
                word for word in value.split() if not _MODIFIER_CLASS.fullmatch(word)
            )
            parts = (_CLASS_PART if name == "class" else _NAME_PART).findall(
                identifiers
            )
            names += (part.lower() for part in parts)
        elif name == "hidden" or (name == "style" and _NOT_DISPLAYED.search(value)):
            names.append("hidden")
    return tuple(names)
