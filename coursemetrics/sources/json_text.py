"""Parse JSON of any size and depth in Python, one value at a time, to avoid materialising large values."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import Any

# Both are well within the limits of Python's JSON parser.
_DEPTH_AT_ONCE, _INTEGER_CHARACTERS = 200, 100

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)
_WHITESPACE = re.compile(r"[ \t\n\r]*")
_SEPARATOR = re.compile(r"[ \t\n\r,:]*")

# Maps a value's first character to its JSON type; any other character starts a number.
TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


class JsonText:
    """A JSON document with values addressed by start offset. Raises ``ValueError`` unless it is exactly one value."""

    def __init__(self, text: str):
        self._text = text
        self._builder = json.JSONDecoder(
            parse_int=_parse_integer, parse_constant=_reject_constant
        )
        self._checker = json.JSONDecoder(
            parse_int=len,
            parse_float=len,
            parse_constant=_reject_constant,
            object_pairs_hook=len,
        )
        self.root = _WHITESPACE.match(text).end()
        if not _WHITESPACE.fullmatch(text, self._read(self._checker, self.root)[1]):
            raise ValueError("there is more than one value")

    def type_of(self, offset: int | None) -> str | None:
        return (
            None
            if offset is None
            else TYPE_BY_FIRST_CHAR.get(self._text[offset], "number")
        )

    def value(self, offset: int | None) -> Any:
        """Decode the value at ``offset``. Content nested hundreds of levels deep may be replaced by a placeholder."""
        return None if offset is None else self._read(self._builder, offset)[0]

    def elements(self, offset: int | None) -> Iterator[int]:
        """Iterate over the offsets of an array's elements; empty for any other type."""
        return self._parts(offset) if self.type_of(offset) == "array" else iter(())

    def members(self, offset: int | None) -> dict[str, int]:
        """Map an object's keys to their value offsets, keeping the last duplicate key; empty for any other type."""
        offsets = self._parts(offset) if self.type_of(offset) == "object" else iter(())
        return {
            self.value(key_offset): value_offset
            for key_offset, value_offset in zip(offsets, offsets)
        }

    def _parts(self, offset: int) -> Iterator[int]:
        end = offset + 1
        while self._text[offset := _SEPARATOR.match(self._text, end).end()] not in "]}":
            yield offset
            end = self._read(self._checker, offset)[1]

    def _read(self, decoder: json.JSONDecoder, offset: int) -> tuple[Any, int]:
        try:
            return decoder.raw_decode(self._text, offset)
        except RecursionError:
            pruned_text, end = self._shallow(offset)
            return decoder.decode(pruned_text), end

    def _shallow(self, offset: int) -> tuple[str, int]:
        """Validate a value's deeply nested subtrees, innermost first, and replace each with a placeholder array."""
        text, stack, depth = self._text, [[]], 0
        for token in _STRING_OR_BRACKET.finditer(text, offset):
            first_char = text[token.start()]
            depth += first_char in "[{"
            if depth % _DEPTH_AT_ONCE == 0 and first_char in "[{":
                stack[-1].append(text[offset : token.start()])
                stack.append([])
                offset = token.start()
            elif depth % _DEPTH_AT_ONCE == 0 and first_char in "]}":
                self._checker.decode("".join(stack.pop()) + text[offset : token.end()])
                stack[-1].append("[0]")
                offset = token.end()
            depth -= first_char in "]}"
            if not depth:
                return "".join(stack[0]) + text[offset : token.end()], token.end()
        raise ValueError("the brackets do not match")


def _parse_integer(text: str) -> int | float:
    return int(text) if len(text) <= _INTEGER_CHARACTERS else float(text)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
