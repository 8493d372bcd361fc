"""Parse possibly malformed HTML into a well-nested tree of block elements and text nodes.

Inline tags are stripped and their content is merged into the surrounding text. Comments, scripts,
styles and similar elements are skipped. Unclosed elements are closed implicitly, and unmatched end
tags are ignored.
"""

import html
import re
from dataclasses import dataclass, field
from functools import lru_cache

TEXT_TAG = "#text"

_BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section select summary table tbody td tfoot th thead tr ul""".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# Elements nested deeper than this become siblings, which keeps their text and bounds recursion.
_MAX_DEPTH = 60

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|template|noscript|iframe|svg)(?=[\s/>])
        (?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | [!?][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAMING_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""",
    re.IGNORECASE,
)
_NAME = re.compile(r"[a-z]+(?:[-_]+[a-z]+)*")


@dataclass(slots=True, eq=False)
class Node:
    """An element or text node. `label` is the key used to match it against a page template."""

    tag: str
    label: str
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0


def parse(page: str) -> Node:
    """Parse a page and return its root node, decoding entities and collapsing whitespace."""
    stack, text_parts = [Node("page", "page")], []
    position, in_link, link_chars = 0, False, 0

    def flush_text() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_parts).split()):
            stack[-1].children.append(
                Node(TEXT_TAG, TEXT_TAG, [], text, min(link_chars, len(text)))
            )
        text_parts.clear()
        link_chars = 0

    for match in _MARKUP.finditer(page):
        if match.start() > position:
            text_parts.append(html.unescape(page[position : match.start()]))
            link_chars += in_link * len(text_parts[-1])
        position = match.end()
        _, is_end_tag, tag_name, attributes = match.groups()
        tag = tag_name and tag_name.lower()
        if tag == "a":
            in_link = not is_end_tag
        elif tag == "br":
            text_parts.append(" ")
        elif tag in _BLOCK_TAGS:
            if text_parts:
                flush_text()
            if is_end_tag:
                in_link = False
                _close_element(stack, tag)
            else:
                _open_element(stack, tag, attributes)
    text_parts.append(html.unescape(page[position:]))
    flush_text()
    return stack[0]


def _open_element(stack: list[Node], tag: str, attributes: str) -> None:
    while (
        stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)) or len(stack) > _MAX_DEPTH
    ):
        stack.pop()
    if tag == "hr":
        return
    parent = stack[-1]
    node = Node(tag, _build_label(tag, attributes) if attributes else tag)
    if parent.label in ("div", "td") and not parent.children:
        # Disambiguate unnamed containers by the tag of their first child.
        parent.label += f">{tag}"
    parent.children.append(node)
    stack.append(node)


def _close_element(stack: list[Node], tag: str) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag == tag:
            del stack[depth:]
            return


@lru_cache(maxsize=1024)
def _build_label(tag: str, attributes: str) -> str:
    """Join the tag with its class, id and role names, dropping digits since they vary by page."""
    values = " ".join("".join(value) for value in _NAMING_ATTRIBUTE.findall(attributes))
    return ".".join([tag, *sorted(set(_NAME.findall(values.lower())))])
