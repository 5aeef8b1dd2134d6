"""Wrapper induction: union-free regular expressions that describe all pages of a site.

A single page is a wrapper of fixed texts. Aligning two wrappers resolves their mismatches
(Crescenzi, Mecca and Merialdo, 2001): differing text becomes a data field, a part present in only
one becomes optional, and consecutive occurrences of a part become a repeated group. For example::

    <article><h1>#text</h1>(<h2>#text</h2>)?(<p>#text</p>)+<div>Share this</div></article>

Wrappers align with other wrappers just as with pages, so partial results for a site can be merged.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from zlib import crc32

from matinee.llm.markup import StartTag, Text, Token

TEXT = "#text"
MAX_PARTS = 2000

# Non-semantic container elements. Unnamed ones are distinguished by their first child.
_PLAIN_CONTAINERS = frozenset(("div", "section", "table", "tr", "td"))
_LONGEST_GROUP = 4
_LONGEST_SYMBOL = 200


@dataclass(eq=False)
class Part:
    """A node of a wrapper tree: an element with its children, or a text node.

    ``repeats_from`` lists the first symbols of the repeated groups that end with this part. A text
    node has a ``digest`` of its content as long as that content is constant. The counts cover all
    occurrences. Only parts of a single page have ``blocks``, their texts with their indices in page
    order.
    """

    symbol: str
    children: list["Part"] = field(default_factory=list)
    is_optional: bool = False
    repeats_from: Sequence[str] = ()
    digest: int | None = None
    n_pages: int = 1
    n_times: int = 1
    n_chars: int = 0
    n_linked: int = 0
    blocks: list[tuple[int, str]] = field(default_factory=list)

    @property
    def tag(self) -> str:
        return self.symbol.partition(">")[0].partition(".")[0]

    @property
    def names(self) -> list[str]:
        return self.symbol.partition(">")[0].split(".")[1:]

    @property
    def stem(self) -> str:
        return ".".join([self.tag, *self.names[:1]]) if self.names else self.symbol

    def walk(self) -> Iterator["Part"]:
        yield self
        for child in self.children:
            yield from child.walk()

    def to_plain(self) -> list:
        """Convert the wrapper to JSON-serializable nested lists."""
        counts = [self.n_pages, self.n_times, self.n_chars, self.n_linked]
        children = [child.to_plain() for child in self.children]
        structure = [self.symbol, children, self.is_optional, self.repeats_from]
        return [*structure, self.digest, *counts]

    @classmethod
    def from_plain(cls, serialized: list) -> "Part":
        symbol, children, *rest = serialized
        return cls(symbol, [cls.from_plain(child) for child in children], *rest)

    def expression(self) -> str:
        """Render the children as a regular expression, with ``#fixed`` for each fixed text."""
        terms: list[tuple[str, str]] = []
        for child in self.children:
            if child.symbol == TEXT:
                term = TEXT if child.digest is None else "#fixed"
            else:
                term = f"<{child.symbol.partition('>')[0]}>{child.expression()}</{child.tag}>"
            terms.append((child.symbol, f"({term})?" if child.is_optional else term))
            group_starts = {
                symbol: i
                for i, (symbol, _) in enumerate(terms)
                if symbol in child.repeats_from
            }
            for start in sorted(group_starts.values(), reverse=True):
                group = "".join(term for _, term in terms[start:])
                terms[start:] = [(terms[start][0], f"({group})+")]
        return "".join(term for _, term in terms)


def build_page_wrapper(tokens: Iterable[Token]) -> Part:
    """Build the wrapper for a single page, omitting elements that contain no text."""
    stack = [Part("page")]
    for index, token in enumerate(tokens):
        if isinstance(token, Text):
            text = Part(TEXT, n_chars=len(token.text), n_linked=token.n_linked)
            text.digest, text.blocks = crc32(token.text.encode()), [(index, token.text)]
            _append_and_merge_repeats(stack[-1].children, text)
        elif isinstance(token, StartTag):
            stack.append(Part(".".join((token.tag, *token.names))[:_LONGEST_SYMBOL]))
        elif (element := stack.pop()).children:
            if element.symbol in _PLAIN_CONTAINERS:
                element.symbol += f">{element.children[0].tag}"
            _append_and_merge_repeats(stack[-1].children, element)
    return stack[0]


def align(
    left: list[Part], right: list[Part], by_stem: bool = False
) -> Iterator[tuple[Part | None, Part | None]]:
    """Align two sequences in order, pairing each unmatched part with None.

    Where symbols differ, fall back to the tag and first name, as further names often vary by page.
    """
    symbols = [
        [part.stem if by_stem else part.symbol for part in side]
        for side in (left, right)
    ]
    if symbols[0] == symbols[1]:
        yield from zip(left, right)
        return
    for opcode, left_start, left_end, right_start, right_end in SequenceMatcher(
        None, *symbols
    ).get_opcodes():
        if opcode == "equal":
            yield from zip(left[left_start:left_end], right[right_start:right_end])
        elif opcode == "replace" and not by_stem:
            yield from align(
                left[left_start:left_end], right[right_start:right_end], by_stem=True
            )
        else:
            yield from ((part, None) for part in left[left_start:left_end])
            yield from ((None, part) for part in right[right_start:right_end])


def match_children(
    wrapper: Part | None, parts: list[Part]
) -> Iterator[tuple[Part | None, Part]]:
    """Yield ``(match, part)`` for each page part, where ``match`` is a ``wrapper`` child or None."""
    return (
        pair for pair in align(wrapper.children if wrapper else [], parts) if pair[1]
    )


def paths(part: Part, path: int = 0) -> set[int]:
    """Return a hash of the stem path to each descendant. Only parts with equal paths can align."""
    path_hashes = set()
    for child in part.children:
        path_hashes.add(child_path := _path(path, child.symbol))
        if child.children:
            path_hashes |= paths(child, child_path)
    return path_hashes


def forget(part: Part, excluded_paths: set[int], path: int = 0) -> None:
    """Remove the descendants whose path hash (see ``paths``) is in ``excluded_paths``."""
    part.children = [
        child
        for child in part.children
        if _path(path, child.symbol) not in excluded_paths
    ]
    for child in part.children:
        forget(child, excluded_paths, _path(path, child.symbol))


def scale_counts(wrapper: Part, factor: int) -> None:
    """Scale a wrapper's counts in place, as if each of its pages occurred ``factor`` times."""
    for part in wrapper.walk():
        part.n_pages *= factor
        part.n_times *= factor
        part.n_chars *= factor
        part.n_linked *= factor


def generalize(wrapper: Part, other: Part, same_page: bool = False) -> None:
    """Generalize ``wrapper`` in place to also cover ``other``, which must not be reused."""
    wrapper.is_optional |= other.is_optional
    wrapper.repeats_from = sorted({*wrapper.repeats_from, *other.repeats_from})
    wrapper.digest = wrapper.digest if wrapper.digest == other.digest else None
    wrapper.n_times += other.n_times
    wrapper.n_chars += other.n_chars
    wrapper.n_linked += other.n_linked
    if same_page:
        wrapper.blocks += other.blocks
    else:
        wrapper.n_pages += other.n_pages
    if wrapper.children or other.children:
        pairs = list(align(wrapper.children, other.children))
        wrapper.children = [left or right for left, right in pairs]
        for left, right in pairs:
            if left and right:
                generalize(left, right, same_page)
            else:
                (left or right).is_optional = True


def prune(wrapper: Part, max_parts: int = MAX_PARTS) -> None:
    """Cap a wrapper's size by dropping its rarest parts, which fall back to per-page statistics."""
    by_support = sorted(wrapper.walk(), key=lambda part: -part.n_pages)
    pruned_parts = set(by_support[max_parts:])
    for part in by_support[:max_parts]:
        part.children = [child for child in part.children if child not in pruned_parts]
        part.blocks = []


@lru_cache(1 << 14)
def _path(parent: int, symbol: str) -> int:
    hash_input = f"{parent} {Part(symbol).stem}".encode()
    return int.from_bytes(blake2b(hash_input, digest_size=8).digest(), signed=True)


def _append_and_merge_repeats(parts: list[Part], part: Part) -> None:
    """Append a part, then merge any trailing tandem repeat into a repeated group."""
    parts.append(part)
    for length in range(1, min(_LONGEST_GROUP, len(parts) // 2) + 1):
        group, suffix = parts[-2 * length : -length], parts[-length:]
        if all(left.symbol == right.symbol for left, right in zip(group, suffix)):
            for left, right in zip(group, suffix):
                generalize(left, right, same_page=True)
            group[-1].repeats_from = sorted({*group[-1].repeats_from, group[0].symbol})
            del parts[-length:]
            return
