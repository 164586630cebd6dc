"""Tokenize HTML, even if malformed, into a well-nested stream of block tags and text."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

OPEN, CLOSE, TEXT = "open", "close", "text"

# Beyond this depth, an element separates text blocks but emits no tokens if its tag and each of its
# semantic keywords are already open ``MAX_TAG_REPEATS`` times past the limit. This bounds the
# nesting depth of the token stream.
MAX_DEPTH = 60
MAX_TAG_REPEATS = 2

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header li main menu nav ol p pre section summary table td th "
    "tr ul".split()
)
CONTAINER_TAGS = frozenset("article center div form main section table td tr".split())
BREAK_TAGS = frozenset("body br head hr html".split())

# Tags and class name keywords that indicate article content.
ARTICLE_KEYWORDS = frozenset("article entry main post story".split())

# Tags and class name keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
COMMENT_KEYWORDS = frozenset(
    "comment comments discussion replies reply respond responses".split()
)
BOILERPLATE_KEYWORDS = COMMENT_KEYWORDS | frozenset(
    "[hidden] ad ads advert advertisement banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies footer header masthead menu nav navbar navigation newsletter "
    "notice pagination popup promo related share sidebar social sponsor sponsored subscribe "
    "widget".split()
)

SEMANTIC_KEYWORDS = ARTICLE_KEYWORDS | BOILERPLATE_KEYWORDS

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Matches comments, elements that never contain prose, tags, and declarations.
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|svg|iframe|button|select)(?![\w-])"
    r"[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|[!?][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE,
)
_NAME_ATTRIBUTE_RE = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_RE = re.compile(
    r"""(?i)\shidden(?![\w-])|display\s*:\s*none|aria-hidden=["']?true"""
)

# Python refuses to parse integers with thousands of digits; no code point needs more than seven.
_NUMERIC_ENTITY_RE = re.compile(r"&#0*(\d{1,8})\d*")


def tokens(page: str) -> Iterator[tuple[str, str, int]]:
    """Yield the type, content and link character count of each token.

    A start tag's content is its label: the tag name followed by the words in its class, id and
    role, joined by dots. Text content has entities decoded and whitespace collapsed. Inline tags
    emit no tokens.
    """
    stack = _OpenElementStack()
    text_buffer: list[str] = []
    linked_chars, in_link, hidden_tag = 0, False, None
    parts = [*_MARKUP_RE.split(page), None, "/", "html", ""]
    for text, is_end, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text and not hidden_tag:
            text_buffer.append(_decode_entities(text))
            linked_chars += len(text_buffer[-1].strip()) if in_link else 0
        tag = tag and tag.lower()
        if tag not in BLOCK_TAGS and tag not in BREAK_TAGS:
            if tag == "a":
                in_link = not is_end
            if is_end and tag == hidden_tag:
                hidden_tag = None
            elif tag in ("a", "span") and attributes and _HIDDEN_RE.search(attributes):
                hidden_tag = hidden_tag or tag
            continue

        if block := " ".join("".join(text_buffer).split()):
            yield TEXT, block, min(linked_chars, len(block))
        text_buffer = []
        linked_chars = 0
        hidden_tag = None
        in_link = in_link and not is_end
        if is_end and stack.tags[tag]:
            remaining = stack.tags[tag] - 1
            while stack.tags[tag] > remaining:
                yield from stack.close()
        elif not is_end and tag in BLOCK_TAGS:
            while stack.elements and _is_implicitly_closed(stack.elements[-1][0], tag):
                yield from stack.close()
            yield from stack.open(tag, _build_element_label(tag, attributes))
    while stack.elements:
        yield from stack.close()


class _OpenElementStack:
    """Tracks open elements, including suppressed ones, so each end tag matches its start tag."""

    def __init__(self) -> None:
        self.elements: list[tuple[str, list[str] | None]] = (
            []
        )  # tag and markers (None if suppressed)
        self.tags: Counter[str] = Counter()
        self.deep_marks: Counter[str] = Counter()

    def open(self, tag: str, label: str) -> Iterator[tuple[str, str, int]]:
        markers = []
        if len(self.elements) >= MAX_DEPTH:
            markers = [
                f"<{tag}>",
                *SEMANTIC_KEYWORDS.intersection(label.split(".")[1:]),
            ]
            if all(self.deep_marks[marker] >= MAX_TAG_REPEATS for marker in markers):
                markers = None
            else:
                self.deep_marks.update(markers)
        self.elements.append((tag, markers))
        self.tags[tag] += 1
        if markers is not None:
            yield OPEN, label, 0

    def close(self) -> Iterator[tuple[str, str, int]]:
        tag, markers = self.elements.pop()
        self.tags[tag] -= 1
        if markers:
            self.deep_marks.subtract(markers)
        if markers is not None:
            yield CLOSE, tag, 0


def _is_implicitly_closed(current_tag: str, new_tag: str) -> bool:
    return (
        current_tag == "p"
        or current_tag in HEADINGS
        or current_tag in IMPLIED_END_TAGS.get(new_tag, ())
    )


def _decode_entities(text: str) -> str:
    return html.unescape(_NUMERIC_ENTITY_RE.sub(r"&#\1", text)) if "&" in text else text


def _build_element_label(tag: str, attributes: str) -> str:
    """Build a dot-separated label from the tag and the words in its class, id and role.

    Digits are dropped because they tend to identify the page rather than the element's purpose.
    """
    if not attributes:
        return tag
    words = {
        word.lower()
        for word in _NAME_WORD_RE.findall(
            " ".join(_NAME_ATTRIBUTE_RE.findall(attributes))
        )
    }
    if _HIDDEN_RE.search(attributes):
        words.add("[hidden]")
    return ".".join([tag, *sorted(words)])
