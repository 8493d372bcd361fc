"""Extract article text from the slots (variable text blocks) that a wrapper identifies in a page."""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

from tarnhouse.llm.html_tokens import TEXT_TAG, Node
from tarnhouse.llm.wrappers import Term

# Boilerplate elements, which are not article content even if their text varies between pages.
# They are matched by tag or by a keyword in their class, id or role.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu nav navbar
    navigation newsletter notice popup promo related share sidebar social sponsor sponsored
    subscribe""".split()
)
# Elements that structure the text within an article. Any other element may contain an article.
_PROSE_TAGS = frozenset(
    """blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre summary
    table tbody tfoot th thead tr ul""".split()
)
# Template text must be identical on at least this many pages, and on at least half of the host's.
_TEMPLATE_PAGES = 4


@dataclass(slots=True)
class _Block:
    """A text node with its wrapper term and ancestor elements, outermost first."""

    node: Node
    term: Term
    ancestors: tuple[tuple[Node, Term], ...]
    furniture_depth: int


def extract_article_text(page: Node, wrapper: Term) -> str:
    """Return the article's text blocks in document order, one per line.

    The article is the element whose own slots hold the most non-link text, averaged over the host,
    so a short article is still preferred to a long sidebar on the same page. Template literals,
    boilerplate and link lists inside it are excluded, and a headline just outside it is included.
    """
    blocks = list(_iter_blocks(page, wrapper, (), 0))
    min_occurrences = max(_TEMPLATE_PAGES, wrapper.occurrences / 2)
    slots = [
        b
        for b in blocks
        if b.term.literal is None or b.term.occurrences < min_occurrences
    ]
    # If all of a host's pages are duplicates, even the article is literal, so use every block.
    if not any(b.term.own_chars and not b.furniture_depth for b in slots):
        slots = blocks
    article = _find_article([block for block in slots if not block.furniture_depth])
    article_slots = [
        b for b in slots if any(node is article for node, _ in b.ancestors)
    ]
    body = [
        block
        for block in article_slots
        if not block.furniture_depth and not _is_menu_entry(block)
    ]
    if not body:
        return ""
    headline = _find_headline(blocks, slots, body, article)
    return "\n".join(block.node.text for block in [*headline, *body])


def _iter_blocks(
    node: Node, term: Term, ancestors: tuple, boilerplate_depth: int
) -> Iterator[_Block]:
    """Yield text blocks matched to wrapper terms, building a new term for any unmatched node."""
    ancestors = (*ancestors, (node, term))
    child_terms = term.children()
    _, wrapper = ancestors[0]
    for child in node.children:
        child_term = child_terms.get(child.label) or Term.of_page(child)
        if child.tag == TEXT_TAG:
            yield _Block(child, child_term, ancestors, boilerplate_depth)
            continue
        is_boilerplate = _has_boilerplate_label(
            child.label
        ) and not _is_layout_container(child_term, wrapper)
        # Descend into one level of boilerplate, because a header may contain the headline.
        if boilerplate_depth + is_boilerplate <= 1 and child.tag != "nav":
            yield from _iter_blocks(
                child, child_term, ancestors, boilerplate_depth + is_boilerplate
            )


def _is_layout_container(term: Term, wrapper: Term) -> bool:
    """Check whether an element contains an h1 or main element and most of the wrapper's text.

    Such an element encloses the article, regardless of its label.
    """
    descendants = list(term.descendants())
    if not any(t.label.partition(".")[0] in ("h1", "main") for t in descendants):
        return False
    total_chars = sum(t.own_chars for t in wrapper.descendants())
    return 2 * sum(t.own_chars for t in descendants) > total_chars


def _is_menu_entry(block: _Block) -> bool:
    return not block.term.own_chars and block.ancestors[-1][0].tag in ("li", "div")


def _find_article(slots: list[_Block]) -> Node | None:
    """Return the element enclosing the slots with the most text per container occurrence."""
    scores: dict[Term, float] = defaultdict(float)
    paths: dict[Term, tuple] = {}
    for block in {block.term: block for block in reversed(slots)}.values():
        path = block.ancestors
        while path[-1][0].tag in _PROSE_TAGS or path[-1][0].label == "td":
            path = path[:-1]
        container = path[-1][1]
        paths[container] = path
        scores[container] += block.term.own_chars / container.occurrences
    if not any(scores.values()):
        return None
    nodes = [node for node, _ in paths[max(reversed(scores), key=scores.get)]]
    for node in reversed(nodes):
        if node.tag == "article":
            return node
    # If the article is split across siblings with the same label, use their parent.
    while (
        len(nodes) > 1
        and sum(c.label == nodes[-1].label for c in nodes[-2].children) > 1
    ):
        nodes.pop()
    return nodes[-1]


def _find_headline(
    blocks: list[_Block], slots: list[_Block], body: list[_Block], article: Node
) -> list[_Block]:
    """Find the last h1 block before the body, unless the body already has one.

    A heading outside the article qualifies only if it is a slot.
    """
    if any(_is_top_heading(block) for block in body):
        return []
    slot_nodes = {block.node for block in slots}
    headline = []
    for block in blocks:
        if block is body[0]:
            break
        in_article = any(node is article for node, _ in block.ancestors)
        is_content_slot = block.node in slot_nodes and not block.furniture_depth
        if _is_top_heading(block) and (
            in_article or is_content_slot or block.term.literal is None
        ):
            headline = [block]
    return headline


def _is_top_heading(block: _Block) -> bool:
    return block.ancestors[-1][0].tag == "h1"


@lru_cache(maxsize=4096)
def _has_boilerplate_label(label: str) -> bool:
    tag = label.partition(".")[0]
    return tag in _BOILERPLATE_TAGS or (
        tag != "main" and bool(boilerplate_words(label))
    )


def boilerplate_words(label: str) -> frozenset[str]:
    """Return the keywords in a label's names that mark the element as boilerplate."""
    _, *names = label.split(".")
    # A name like "has-sidebar" describes the layout, not the element.
    words = (
        word
        for name in names
        if not name.startswith(("has-", "with-", "no-", "tag-", "category-"))
        for word in re.split("[-_]+", name)
    )
    return _BOILERPLATE_NAMES.intersection(words)
