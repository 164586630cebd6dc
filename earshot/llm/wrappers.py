"""Wrapper induction using union-free regular expressions over page token streams.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner" (VLDB 2001). A wrapper is initialized from one
page and aligned with the others. Mismatched texts become a slot, recurring tags become a repeated
group, and tags missing from one side become optional. Two wrappers merge in the same way, so
subsets of a site's pages can be processed independently.

Many sites use the same tag for their menu, article and footer. Siblings with duplicate labels are
disambiguated by their descendant tags, so only structurally similar ones count as repeats.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Container, Iterable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

from earshot.llm import markup

TEXT = "#text"
MAX_GROUP_SIZE = 4


@dataclass(slots=True)
class Pattern:
    """A wrapper tree node (an element, group of elements, or text) with occurrence statistics."""

    label: str
    parts: list[Pattern] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    literal: int | None = (
        None  # checksum of the text shared by all pages; None for a slot
    )
    pages: int = 1
    chars: int = 0
    linked_chars: int = 0
    blocks: list[tuple[int, str]] = field(
        default_factory=list
    )  # (position, text) for one page

    @classmethod
    def of_page(cls, page: str) -> Pattern:
        """Build the most specific pattern for one page, collapsing repeats within the page."""
        stack = [cls("body")]
        for position, (kind, content, linked_chars) in enumerate(markup.tokens(page)):
            if kind == markup.OPEN:
                stack.append(cls(content))
            elif kind == markup.CLOSE:
                element = stack.pop()
                element.parts = _fold_repeats(element.parts)
                stack[-1].parts.append(element)
            else:
                text = cls(
                    TEXT,
                    literal=zlib.crc32(content.encode()),
                    blocks=[(position, content)],
                )
                text.chars, text.linked_chars = len(content), linked_chars
                stack[-1].parts.append(text)
        stack[0].parts = _fold_repeats(stack[0].parts)
        return stack[0]

    @classmethod
    def loads(cls, data: bytes) -> Pattern:
        def deserialize(label: str, parts: list, *attrs: int | None) -> Pattern:
            return cls(label, [deserialize(*part) for part in parts], *attrs)

        return deserialize(*json.loads(zlib.decompress(data)))

    def dumps(self) -> bytes:
        def serialize(p: Pattern) -> list:
            attrs = p.optional, p.repeated, p.literal, p.pages, p.chars, p.linked_chars
            return [p.label, [serialize(part) for part in p.parts], *attrs]

        return zlib.compress(json.dumps(serialize(self)).encode())

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]

    @property
    def is_group(self) -> bool:
        return self.label.startswith("(")

    @property
    def outline(self) -> str:
        """A structural signature: the label followed by the sorted, distinct descendant tags."""
        tags = {
            part.tag for part in self.walk() if part is not self and not part.is_group
        }
        return " ".join([self.label, *sorted(tags)])

    def __str__(self) -> str:
        body = "".join(map(str, self.parts))
        if self.label == TEXT:
            body = "#slot" if self.literal is None else TEXT
        elif not self.is_group:
            body = f"<{self.label}>{body}</{self.tag}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body

    def walk(self) -> Iterator[Pattern]:
        """Iterate over this pattern and its descendants in breadth-first order."""
        nodes = [self]
        for pattern in nodes:
            nodes += pattern.parts
        return iter(nodes)

    def absorb(self, other: Pattern, same_page: bool = False) -> None:
        """Merge ``other`` into this pattern so that it matches both. Do not reuse ``other``."""
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.chars += other.chars
        self.linked_chars += other.linked_chars
        if same_page:
            self.literal = self.literal and zlib.crc32(
                b"%d" % other.literal, self.literal
            )
            self.blocks += other.blocks
        else:
            self.literal = self.literal if self.literal == other.literal else None
            self.pages += other.pages
        merged = []
        for left, right in align(self.parts, other.parts):
            if left and right:
                left.absorb(right, same_page)
            else:
                (left or right).optional = True
            merged.append(left or right)
        self.parts = merged


def induce_wrapper(patterns: Iterable[Pattern]) -> Pattern:
    """Merge page patterns or wrappers into a single wrapper. The input must not be empty.

    The wrapper stores no text but keeps statistics for every node, however rare, so it grows with
    the number of distinct layouts.
    """
    patterns = map(_strip_texts, patterns)
    wrapper = next(patterns)
    for pattern in patterns:
        wrapper.absorb(pattern)
    return wrapper


def _strip_texts(pattern: Pattern) -> Pattern:
    for part in pattern.walk():
        part.blocks.clear()
    return pattern


Alignment = list[tuple[Pattern | None, Pattern | None]]


def align(left: list[Pattern], right: list[Pattern]) -> Alignment:
    """Align two pattern sequences by label, in order, pairing unmatched patterns with ``None``."""
    if _labels(left) == _labels(right):
        return list(zip(left, right))
    left, right = _apply_model_groups(left, right), _apply_model_groups(right, left)
    return _pair_patterns(
        left, right, _find_duplicate_labels(left) | _find_duplicate_labels(right)
    )


def _pair_patterns(
    left: list[Pattern], right: list[Pattern], duplicates: set[str]
) -> Alignment:
    """Pair patterns, matching duplicate labels by structure first and then by label in the gaps."""
    pairs: Alignment = []
    matcher = SequenceMatcher(
        None, _labels(left, duplicates), _labels(right, duplicates)
    )
    for opcode, i1, i2, j1, j2 in matcher.get_opcodes():
        if opcode == "equal":
            pairs += zip(left[i1:i2], right[j1:j2])
        elif opcode == "replace" and duplicates:
            pairs += _pair_patterns(left[i1:i2], right[j1:j2], set())
        else:
            pairs += [(p, None) for p in left[i1:i2]] + [
                (None, p) for p in right[j1:j2]
            ]
    return pairs


def _labels(patterns: list[Pattern], duplicates: Container[str] = ()) -> list[str]:
    return [p.outline if p.label in duplicates else p.label for p in patterns]


def _find_duplicate_labels(patterns: list[Pattern]) -> set[str]:
    """Return the labels shared by more than one container element."""
    counts = Counter(
        pattern.label for pattern in patterns if pattern.tag in markup.CONTAINER_TAGS
    )
    return {label for label, count in counts.items() if count > 1}


def _make_group(members: list[Pattern]) -> Pattern:
    pages = max(member.pages for member in members)
    optional = all(member.optional for member in members)
    return Pattern(f"({' '.join(_labels(members))})", members, optional, pages=pages)


def _apply_model_groups(patterns: list[Pattern], model: list[Pattern]) -> list[Pattern]:
    """Wrap each sequence that matches a repeated group of ``model`` in a group node."""
    groups = {tuple(_labels(pattern.parts)) for pattern in model if pattern.is_group}
    grouped, labels, pos = [], _labels(patterns), 0
    while pos < len(patterns):
        widths = range(min(MAX_GROUP_SIZE, len(patterns) - pos), 1, -1)
        width = next((w for w in widths if tuple(labels[pos : pos + w]) in groups), 1)
        grouped.append(
            _make_group(patterns[pos : pos + width]) if width > 1 else patterns[pos]
        )
        pos += width
    return grouped


def _fold_repeats(patterns: list[Pattern]) -> list[Pattern]:
    """Collapse consecutive repeats of up to ``MAX_GROUP_SIZE`` labels into repeated patterns."""
    for width in range(1, MAX_GROUP_SIZE + 1):
        if len(patterns) < 2 * width:
            break
        folded, labels, pos = [], _labels(patterns, _find_duplicate_labels(patterns)), 0
        while pos < len(patterns):
            end = pos + width
            while labels[end : end + width] == labels[pos : pos + width]:
                end += width
            if end == pos + width:
                folded.append(patterns[pos])
                pos += 1
                continue
            runs = [patterns[start : start + width] for start in range(pos, end, width)]
            first, *others = [_make_group(run) if width > 1 else run[0] for run in runs]
            for other in others:
                first.absorb(other, same_page=True)
            first.repeated = True
            folded.append(first)
            pos = end
        patterns = folded
    return patterns
