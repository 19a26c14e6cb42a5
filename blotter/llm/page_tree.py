"""Parse a web page into an element tree and a list of visible text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by rendering and nesting behaviour.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | set("address caption dd dt figcaption li p pre summary".split())
BLOCKS = PARAGRAPHS | set(
    """article aside blockquote center details dialog div dl fieldset figure footer form header
    hgroup hr main menu nav ol section table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style
    svg template textarea title video""".split()
)
_IMPLIED_TAGS = frozenset("body head html".split())
# Maps a start tag to (tags it closes, scope tags). An open element is closed implicitly unless
# a scope tag is still open inside it.
_AUTO_CLOSE_RULES = {
    "a": (("a",), ()),
    "li": (("li",), ("menu", "ol", "ul")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_PARAGRAPH_SCOPE_TAGS = ("button", "noscript", "object", "template")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TAG_START = re.compile(r"<[A-Za-z/!?]")
# Numeric character references far outside the Unicode range, which can be too long for `int()`.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{1000,};?")


@dataclass(eq=False)
class Element:
    """An HTML element in the parsed tree.

    `labels` holds its `class` and `itemprop` values, and `anchor` its `id`. `block` is the element
    itself if it is block-level, otherwise its nearest block-level ancestor.
    """

    tag: str
    parent: Element | None = None
    labels: str = ""
    role: str = ""
    hidden: bool = False
    in_link: bool = False
    in_code: bool = False
    anchor: str = ""
    block: Element | None = None


def parse_page(html: str) -> tuple[list[Element], list[list[tuple[Element, str]]]]:
    """Parse HTML and return its elements in pre-order (root first) and each block's text runs."""
    builder = _TreeBuilder()
    builder.feed(_preprocess_html(html))
    builder.close()
    return builder.elements, [runs for runs in builder.blocks if runs]


def _preprocess_html(html: str) -> str:
    """Normalise markup that would make Python's parser fail or take quadratic time.

    As in browsers, an unterminated comment or tag consumes the remaining input, and `<![` starts
    a comment.
    """
    comment_start = html.find("<!--", html.rfind("-->") + 1)
    if comment_start > max(html.rfind("</script"), html.rfind("</style")):
        html = html[:comment_start]
    if unclosed_tag := _TAG_START.search(html, html.rfind(">") + 1):
        html = html[: unclosed_tag.start()]
    return _OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html).replace(
        "<![", "<! ["
    )


class _TreeBuilder(HTMLParser):
    """HTML parser that handles missing and unmatched end tags as browsers do.

    Runs in linear time regardless of nesting depth.
    """

    def __init__(self):
        super().__init__()
        root = Element("body")
        root.block = root
        self.elements, self.blocks = [root], [[]]
        self._open = [root]
        self._depths = defaultdict(list)

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._end_implied(("p",), _PARAGRAPH_SCOPE_TAGS)
        if tag in _AUTO_CLOSE_RULES:
            self._end_implied(*_AUTO_CLOSE_RULES[tag])
        parent = self._open[-1]
        if (tag in BLOCKS or tag == "br") and not parent.hidden:
            self._end_block()
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            return
        attributes = defaultdict(str, ((name, value or "") for name, value in attrs))
        is_hidden = (
            tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or attributes["aria-hidden"] == "true"
        )
        element = Element(
            tag,
            parent,
            labels=f"{attributes['class']} {attributes['itemprop']}".strip(),
            role=attributes["role"].lower(),
            hidden=parent.hidden
            or is_hidden
            or bool(_HIDDEN_STYLE.search(attributes["style"])),
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            in_code=parent.in_code or tag in ("code", "pre"),
            anchor=attributes["id"],
        )
        element.block = element if tag in BLOCKS else parent.block
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        self.elements.append(element)

    def handle_endtag(self, tag):
        depth = self._innermost(HEADINGS if tag in HEADINGS else (tag,))
        if not depth:
            if tag in ("p", "br"):
                self._end_block()
        elif tag in BLOCKS or tag in _HIDDEN_TAGS or tag == "a" or "-" in tag:
            self._close(depth)
        elif self._open[depth].block is self._open[-1].block:
            self._close(depth)

    def handle_data(self, data):
        if not self._open[-1].hidden:
            self.blocks[-1].append((self._open[-1], data))

    def _innermost(self, tags) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _end_implied(self, tags_to_close, scope_tags):
        if (depth := self._innermost(tags_to_close)) and depth > self._innermost(
            scope_tags
        ):
            self._close(depth)

    def _close(self, depth: int):
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            if element.block is element and not element.parent.hidden:
                self._end_block()

    def _end_block(self):
        if self.blocks[-1]:
            self.blocks.append([])
