"""Parse an HTML page into a tree of block elements and text runs."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# In a labelled page, text is main content if its nearest ancestor with this attribute sets it to "1".
LABEL_ATTRIBUTE = "data-main"

# Block-level tags, grouped by semantic role. Kind 0 is reserved for text runs.
BLOCK_KINDS = {
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "passage": "blockquote pre figure figcaption details summary",
    "item": "li dt dd",
    "list": "ul ol dl",
    "cell": "td th caption",
    "table": "table thead tbody tfoot tr",
    "box": "div center html body",
    "section": "section",
    "article": "article",
    "main": "main",
    "header": "header",
    "form": "form fieldset legend",
    "furniture": "nav menu aside footer dialog address",
}
TAG_TO_KIND = {
    tag: kind
    for kind, tags in enumerate(BLOCK_KINDS.values(), 1)
    for tag in tags.split()
}

BREAK_TAGS = {"br", "hr"}
VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = set(
    "script style title template noscript svg iframe select textarea button".split()
)

# Maps a start tag to the tags it implicitly closes when one of them is the innermost open block.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}

# On these tags, the id is usually a link anchor that describes the topic, not the element's role.
ANCHOR_TAGS = set("section h1 h2 h3 h4 h5 h6".split())

# int() rejects strings with thousands of digits. Such a reference is not a valid code point anyway.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,}")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ElementIdentifiers(NamedTuple):
    """An element's identifying attributes. For ``ANCHOR_TAGS``, the id is stored in ``anchor``."""

    classes: str = ""
    id: str = ""
    anchor: str = ""
    role: str = ""


EMPTY_IDENTIFIERS = ElementIdentifiers()


@dataclass(slots=True)
class Node:
    """A block element or a text run. Counts are aggregated over the node's subtree."""

    parent: int
    kind: int = 0
    names: ElementIdentifiers = EMPTY_IDENTIFIERS
    text: str = ""
    is_main: bool = False
    chars: int = 0
    link_chars: int = 0
    paragraph_chars: int = 0
    stops: int = 0
    tags: int = 0
    controls: int = 0
    runs: int = 0
    titles: int = 0
    children: list[int] = field(default_factory=list)


def parse_page(html: str) -> list[Node]:
    """Return the nodes that contain text, in document order. The first node, if any, is the root."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHAR_REF_PATTERN.sub("&#0", html))
    builder.close()
    builder.end_run()
    nodes = builder.nodes
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        parent.is_main |= node.is_main
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        node.paragraph_chars = (
            node.chars if node.kind == TAG_TO_KIND["p"] else node.paragraph_chars
        )
        parent.paragraph_chars += node.paragraph_chars
        parent.stops += node.stops
        parent.tags += node.tags
        parent.controls += node.controls
        parent.runs += node.runs
        parent.titles += node.titles
    non_empty_nodes, index_map = [], {-1: -1}
    for index, node in enumerate(nodes):
        if node.chars:
            index_map[index], node.parent = len(non_empty_nodes), index_map[node.parent]
            if non_empty_nodes:
                non_empty_nodes[node.parent].children.append(len(non_empty_nodes))
            non_empty_nodes.append(node)
    return non_empty_nodes


@dataclass(slots=True)
class _OpenElement:
    """An element on the parser stack, with the state that its text inherits.

    ``inline`` holds the identifiers of the block's outermost inline element that has any.
    """

    tag: str
    block: int = 0
    block_tag: str = ""
    is_shown: bool = True
    is_link: bool = False
    is_main: bool = False
    inline: ElementIdentifiers = EMPTY_IDENTIFIERS


class _TreeBuilder(HTMLParser):
    """An HTML parser that tolerates unclosed and unmatched tags and builds the tree without recursion."""

    def __init__(self):
        super().__init__()
        self.nodes = [Node(-1, TAG_TO_KIND["html"])]
        self.stack = [_OpenElement("")]
        self.open_tags = Counter()
        self.pieces = []
        self.holders = []
        self.link_chars = 0

    def handle_starttag(self, tag, attrs):
        if tag in TAG_TO_KIND or tag == "hr":
            self.end_run()
            while (
                block_tag := self.stack[-1].block_tag
            ) == "p" or block_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block_tag)
        parent = self.stack[-1]
        self.nodes[parent.block].tags += 1
        self.nodes[parent.block].controls += tag in (
            "input",
            "button",
            "select",
            "textarea",
        )
        if tag in BREAK_TAGS:
            self.handle_data(" ")
        elif tag not in VOID_TAGS:
            self._open(tag, {name: value or "" for name, value in attrs}, parent)

    def _open(self, tag: str, attributes: dict[str, str], parent: _OpenElement) -> None:
        is_hidden = tag in NON_RENDERED_TAGS or "hidden" in attributes
        is_hidden = is_hidden or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        element = _OpenElement(
            tag,
            parent.block,
            "" if tag in NON_RENDERED_TAGS else parent.block_tag,
            parent.is_shown and not is_hidden,
            parent.is_link or tag == "a",
            attributes.get(LABEL_ATTRIBUTE, "1" if parent.is_main else "0") == "1",
        )
        identifiers = (
            _extract_identifiers(tag, attributes)
            if attributes or "-" in tag
            else EMPTY_IDENTIFIERS
        )
        if tag in TAG_TO_KIND:
            element.block, element.block_tag = len(self.nodes), tag
            identifiers = (
                parent.inline if identifiers == EMPTY_IDENTIFIERS else identifiers
            )
            self.nodes.append(
                Node(parent.block, TAG_TO_KIND[tag], identifiers, titles=tag == "h1")
            )
        else:
            element.inline = (
                identifiers if parent.inline == EMPTY_IDENTIFIERS else parent.inline
            )
        self.stack.append(element)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag in ("p", "br") and not self.open_tags[tag]:
            self.handle_data(" ")
        closed_tag = None
        while self.open_tags[tag] and closed_tag != tag:
            if self.stack[-1].block != self.stack[-2].block:
                self.end_run()
            closed_tag = self.stack.pop().tag
            self.open_tags[closed_tag] -= 1

    def handle_data(self, data):
        if self.stack[-1].is_shown:
            self.pieces.append(data)
            if visible_chars := len(data.strip()):
                self.holders.append(self.stack[-1])
                self.link_chars += visible_chars * self.stack[-1].is_link

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_run(self) -> None:
        """Flush the buffered text into a text run node.

        Inline elements never split a run, but a run can inherit the identifiers of one that spans it.
        """
        if text := " ".join("".join(self.pieces).split()):
            run = Node(self.stack[-1].block, text=text, chars=len(text), runs=1)
            run.is_main = any(element.is_main for element in self.holders)
            identifiers = {element.inline for element in self.holders}
            if (
                len(identifiers) == 1
                and self.nodes[run.parent].kind >= TAG_TO_KIND["div"]
            ):
                (run.names,) = identifiers
            run.link_chars = min(self.link_chars, len(text))
            run.stops = text.count(".") + text.count(",")
            self.nodes.append(run)
        self.pieces, self.holders, self.link_chars = [], [], 0


def _extract_identifiers(tag: str, attributes: dict[str, str]) -> ElementIdentifiers:
    """Return an element's identifiers, treating a custom element's tag name as a class.

    ``html`` and ``body`` are ignored because page-wide identifiers cannot distinguish between nodes.
    """
    if tag in ("html", "body"):
        return EMPTY_IDENTIFIERS
    classes = attributes.get("class", "")
    element_id = attributes.get("id", "")
    return ElementIdentifiers(
        f"{tag} {classes}" if "-" in tag else classes,
        *(("", element_id) if tag in ANCHOR_TAGS else (element_id, "")),
        attributes.get("role") or attributes.get("itemprop", ""),
    )
