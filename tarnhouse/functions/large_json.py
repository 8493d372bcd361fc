"""Fallback parser for lines that exceed the size limits of Spark's JSON reader.

Spark limits nesting depth and the length of numbers, keys and strings. This parser has no limits.
"""

import json
import re

_TOKEN = re.compile(
    r"""[ \t\r\n]*+(
        "(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"
      | -?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?
      | true | false | null | [\[\]{}:,]
    )""",
    re.VERBOSE,
)
_CLOSING_BRACKETS = {"{": "}", "[": "]"}


def parse_top_level_members(line: str) -> dict[str, str] | None:
    """Map each key to its last value's first token. Return None unless `line` is one JSON object."""
    members, bracket_stack, key = {}, [], ""
    position, expected, can_close = 0, "object", False
    while match := _TOKEN.match(line, position):
        token, position = match[1], match.end()
        if can_close and bracket_stack and token == bracket_stack[-1]:
            bracket_stack.pop()
            expected = ","
        elif token == expected and bracket_stack:
            expected = "key" if (token, bracket_stack[-1]) == (",", "}") else "value"
            can_close = False
        elif expected == "key" and token[0] == '"':
            key, expected, can_close = token, ":", False
        elif (expected == "value" and token not in "]}:,") or (expected, token) == (
            "object",
            "{",
        ):
            if len(bracket_stack) == 1:
                members[unescape_string(key)] = token
            if token in _CLOSING_BRACKETS:
                bracket_stack.append(_CLOSING_BRACKETS[token])
            expected = {"{": "key", "[": "value"}.get(token, ",")
            can_close = True
        else:
            return None
    is_complete = (
        expected == "," and not bracket_stack and not line[position:].strip(" \t\r\n")
    )
    return members if is_complete else None


def unescape_string(token: str) -> str:
    """Decode a JSON string token. Unpaired surrogates cannot be stored and are replaced with '?'."""
    return json.loads(token).encode("utf-8", "replace").decode()
