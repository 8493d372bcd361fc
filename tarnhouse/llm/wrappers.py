"""Wrapper induction: infer union-free regular expressions that describe a host's pages.

Each page starts as a wrapper that matches only itself. Aligning two wrappers produces one that
matches the pages of both (Crescenzi et al., VLDB 2001). Mismatches are resolved in three ways:

- text nodes that differ become a slot,
- nodes present on only one side become optional,
- labels that recur among siblings become a repeated group.

Labels are unique among siblings, so a wrapper's size depends on the template rather than the number
of pages, and matching a page requires no backtracking.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import xxhash

from tarnhouse.llm.html_tokens import TEXT_TAG, Node


@dataclass(slots=True, eq=False)
class Term:
    """An element or text node. `literal` is the text's hash if it is constant, otherwise None.

    `own_chars` is the number of non-link characters across all `occurrences` of a text node.
    """

    label: str
    groups: list["Group"]
    literal: int | None
    occurrences: int
    own_chars: int

    @classmethod
    def of_page(cls, node: Node) -> Self:
        """Build the wrapper for a single page, generalising only repeated siblings."""
        if node.tag == TEXT_TAG:
            text_hash = xxhash.xxh3_64_intdigest(node.text.encode())
            return cls(TEXT_TAG, [], text_hash, 1, len(node.text) - node.link_chars)
        groups = [Group({child.label: cls.of_page(child)}) for child in node.children]
        return cls(node.label, _collapse_repeats(groups), None, 1, 0)

    @classmethod
    def from_json(cls, json_str: str) -> Self:
        """Deserialize a term from the output of `to_json`."""

        def decode_term(label: str, groups: list, *fields: int | None) -> Self:
            decoded_groups = [
                Group({member[0]: decode_term(*member) for member in members}, *flags)
                for members, *flags in groups
            ]
            return cls(label, decoded_groups, *fields)

        return decode_term(*json.loads(json_str))

    def to_json(self) -> str:
        """Serialize to compact JSON for storage and shuffles."""

        def encode(obj: Term | Group) -> list:
            if isinstance(obj, Group):
                return [list(obj.terms.values()), obj.optional, obj.repeated]
            return [obj.label, obj.groups, obj.literal, obj.occurrences, obj.own_chars]

        return json.dumps(self, default=encode, separators=(",", ":"))

    def __str__(self) -> str:
        if self.label == TEXT_TAG:
            return "#slot" if self.literal is None else "#literal"
        return f"<{self.label}>{''.join(map(str, self.groups))}</>"

    def children(self) -> dict[str, "Term"]:
        """Return the direct child terms, keyed by label."""
        return {
            label: term for group in self.groups for label, term in group.terms.items()
        }

    def descendants(self) -> Iterator["Term"]:
        """Yield this term and all of its descendants in pre-order."""
        yield self
        for group in self.groups:
            for term in group.terms.values():
                yield from term.descendants()

    def generalise(self, other: Self) -> None:
        """Extend this term to also match the pages of `other`, taking ownership of its groups."""
        self.occurrences += other.occurrences
        self.own_chars += other.own_chars
        if self.literal != other.literal:
            self.literal = None
        if self.groups or other.groups:
            self.groups = _collapse_repeats(_align(self.groups, other.groups))


@dataclass(slots=True, eq=False)
class Group:
    """A single term, or multiple terms that are each optional within a repetition."""

    terms: dict[str, Term]
    optional: bool = False
    repeated: bool = False

    def __str__(self) -> str:
        is_single = len(self.terms) == 1
        body = "".join(
            str(term) if is_single else f"({term})?" for term in self.terms.values()
        )
        if self.repeated:
            return f"({body}){'*' if self.optional else '+'}"
        return f"({body})?" if self.optional else body

    def absorb(self, other: Self) -> None:
        """Merge `other` into this group, generalising the terms present in both."""
        self.optional |= other.optional
        self.repeated |= other.repeated
        for label, term in other.terms.items():
            if label in self.terms:
                self.terms[label].generalise(term)
            else:
                self.terms[label] = term


def _align(left: list[Group], right: list[Group]) -> list[Group]:
    """Align two group sequences by label, merging matches and marking unmatched groups optional."""
    index_by_label = {
        label: index for index, group in enumerate(left) for label in group.terms
    }
    aligned, cursor = [], 0
    for group in right:
        matches = [
            index
            for label in group.terms
            if (index := index_by_label.get(label, -1)) >= cursor
        ]
        if not matches:
            aligned += _mark_optional([group])
            continue
        index = min(matches)
        left[index].absorb(group)
        aligned += [*_mark_optional(left[cursor:index]), left[index]]
        cursor = index + 1
    return aligned + _mark_optional(left[cursor:])


def _mark_optional(groups: list[Group]) -> list[Group]:
    for group in groups:
        group.optional = True
    return groups


def _collapse_repeats(groups: list[Group]) -> list[Group]:
    """Collapse each span from a label's first to last occurrence into one repeated group."""
    if len(groups) < 2:
        return groups
    last_index = {
        label: index for index, group in enumerate(groups) for label in group.terms
    }
    collapsed, span_end = [], -1
    for index, group in enumerate(groups):
        if index <= span_end:
            collapsed[-1].absorb(group)
            collapsed[-1].repeated = True
        else:
            collapsed.append(group)
        span_end = max(span_end, *map(last_index.get, group.terms))
    return collapsed
