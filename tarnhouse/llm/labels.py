"""Generic labels for elements whose names change from page to page, such as heading ids.

A generic label keeps the tag, the names common to most pages, and any boilerplate keywords.
A numeric suffix keeps siblings with different original labels distinct within their page.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Set

from tarnhouse.llm.html_tokens import Node
from tarnhouse.llm.main_text import boilerplate_words
from tarnhouse.llm.wrappers import Term

_GENERIC_LABEL_SUFFIX = ".*"


def iter_labels_and_names(node: Node) -> Iterator[str]:
    """Yield the label and dot-prefixed names of every named descendant of `node`."""
    for child in node.children:
        if "." in child.label:
            yield child.label
            yield from _label_names(child.label)
        if child.children:
            yield from iter_labels_and_names(child)


def get_retained_labels(wrapper: Term) -> set[str] | None:
    """Return the labels and names retained in a wrapper, or None if it has no generic labels."""
    labels = {term.label for term in wrapper.descendants()}
    generic = {label for label in labels if _GENERIC_LABEL_SUFFIX in label}
    return (labels - generic).union(*map(_label_names, generic)) if generic else None


def generalise_rare_labels(page: Node, retained_labels: Set[str]) -> None:
    """Assign a generic label, in place, to each named element not in `retained_labels`."""
    stack = [[page]]
    while stack:
        children_by_label = defaultdict(list)
        prefix_counts = Counter()
        for parent in stack.pop():
            for child in parent.children:
                children_by_label[child.label].append(child)
        stack += children_by_label.values()
        for label, nodes in children_by_label.items():
            if "." in label and label not in retained_labels:
                names = {
                    name[1:] for name in _label_names(label) if name in retained_labels
                }
                prefix = ".".join(
                    [nodes[0].tag, *sorted(names | boilerplate_words(label))]
                )
                prefix_counts[prefix] += 1
                for node in nodes:
                    node.label = (
                        f"{prefix}{_GENERIC_LABEL_SUFFIX}{prefix_counts[prefix]}"
                    )


def _label_names(label: str) -> list[str]:
    return [f".{name}" for name in label.split(".")[1:]]
