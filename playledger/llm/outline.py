"""Parse an HTML page into flat lists of block elements and the text blocks they contain."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

# Elements that start a new text block. All others are inline and contribute only their text.
BLOCK_TAGS = frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul
    """.split())

# Elements whose content is always excluded from the page text.
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)

# Inline elements whose content is also excluded when they are hidden.
INLINE_TAGS = frozenset(
    "a b em font i ins label small span strong sub sup time u".split()
)

# Maps each tag with an optional end tag to the open elements it implicitly closes and the
# containers that bound the search for them.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

DIGITS_PATTERN = re.compile(r"\d+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
MARKUP_START_PATTERN = re.compile(r"<[a-zA-Z/!?]")
COMMENT_START_PATTERN = re.compile(r"<!--(?!-?>)")

# Truncates long numeric character references. Eight digits already exceed the Unicode range, and
# Python refuses to parse integers with thousands of digits.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """A block element spanning the text blocks from ``first`` to ``end`` (exclusive)."""

    tag: str
    attributes: dict[str, str | None]
    parent: int
    path_hash: int
    first: int
    end: int = 0
    subtree_hash: int = 0


@dataclass(slots=True)
class Outline:
    """A page's elements in document order, root first, and its text blocks.

    For each block, ``owners`` holds its parent element's index and ``linked`` its link text length.
    """

    elements: list[Element] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    owners: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)


def outline_page(html: str, host: str) -> Outline:
    """Parse HTML, even if malformed. Unclosed elements end with their parent or the page.

    A subtree's hash covers the host, the path of tags and classes from the root, and all descendant
    text, so the same line hashes differently in a footer and in an article. A truncated tag or
    comment at the end of the page is dropped.
    """
    if truncated_markup := MARKUP_START_PATTERN.search(html, html.rfind(">") + 1):
        html = html[: truncated_markup.start()]
    html = LONG_CHAR_REF_PATTERN.sub(r"&#\1", html)
    parser = _OutlineParser(host)
    # The standard parser rejects some marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    return parser.outline


def is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


class _OutlineParser(HTMLParser):
    def __init__(self, host: str):
        super().__init__()
        self.outline = Outline([Element("", {}, -1, xxhash.xxh64_intdigest(host), 0)])
        self._open = [(0, xxhash.xxh64(host))]
        self._open_tags: dict[str, list[int]] = defaultdict(list, {"": [0]})
        self._silent: list[str] = []
        self._silent_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._linked = 0

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if self._silent:
            if tag in IGNORED_TAGS or tag in BLOCK_TAGS or tag == self._silent[0]:
                self._begin_silent(tag)
        elif tag in BLOCK_TAGS:
            self._end_block()
            self._end_implied(tag)
            self._begin(tag, dict(attributes))
        elif tag in IGNORED_TAGS or (
            tag in INLINE_TAGS and is_hidden(dict(attributes))
        ):
            self._begin_silent(tag)
        elif tag == "a":
            self._in_link = True
        elif tag in ("br", "hr"):
            self._end_block()

    def handle_endtag(self, tag: str) -> None:
        if self._silent and self._silent_tags[tag]:
            while (inner_tag := self._silent.pop()) != tag:
                self._silent_tags[inner_tag] -= 1
            self._silent_tags[tag] -= 1
        elif tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            self._silent.clear()
            self._silent_tags.clear()
            self._end_through(tag)
        elif tag in ("p", "br") and not self._silent:
            # Browsers insert a line break for these end tags even without a matching start tag.
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._silent:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._in_link else 0

    def close(self) -> None:
        if not COMMENT_START_PATTERN.match(self.rawdata):
            super().close()
        self._end_through("")

    def _begin_silent(self, tag: str) -> None:
        self._silent.append(tag)
        self._silent_tags[tag] += 1

    def _begin(self, tag: str, attributes: dict[str, str | None]) -> None:
        elements = self.outline.elements
        parent = self._open[-1][0]
        selector = (
            f"{tag}.{DIGITS_PATTERN.sub('', attributes.get('class') or '')}"
            if attributes
            else f"{tag}."
        )
        path_hash = xxhash.xxh64_intdigest(selector, elements[parent].path_hash)
        self._open.append((len(elements), xxhash.xxh64(seed=path_hash)))
        self._open_tags[tag].append(len(elements))
        elements.append(
            Element(tag, attributes, parent, path_hash, len(self.outline.blocks))
        )

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element_index, hasher = self._open[-1]
            hasher.update(f"{text}\n")
            self.outline.blocks.append(text)
            self.outline.owners.append(element_index)
            self.outline.linked.append(self._linked)
        self._pieces, self._linked = [], 0

    def _end_implied(self, tag: str) -> None:
        if self._open_tags["p"]:
            self._end_through("p")
        if tag in IMPLIED_END_TAGS:
            tags_to_close, containers = IMPLIED_END_TAGS[tag]
            innermost = max(
                tags_to_close | containers, key=lambda name: self._open_tags[name][-1:]
            )
            if innermost in tags_to_close and self._open_tags[innermost]:
                self._end_through(innermost)

    def _end_through(self, tag: str) -> None:
        self._end_block()
        self._in_link = False
        while self._open:
            index, hasher = self._open.pop()
            element = self.outline.elements[index]
            element.end, element.subtree_hash = (
                len(self.outline.blocks),
                hasher.intdigest() >> 1,
            )
            self._open_tags[element.tag].pop()
            if self._open and element.end > element.first:
                self._open[-1][1].update(hasher.digest())
            if element.tag == tag:
                return
