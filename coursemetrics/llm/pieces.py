r"""Batched pre-tokenisation: split texts into the pieces within which byte-level BPE applies merges.

The splits match the regular expression that ships with these vocabularies::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Regex engines disagree on what counts as a letter or a number because they target different Unicode
versions. This module uses the Unicode 16.0 character classes, as the tokenizers and tiktoken libraries do.
"""

from __future__ import annotations

import sys
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from coursemetrics.llm.frames import text_or_empty
from coursemetrics.llm.ragged import build_binary_array, flatten_bytes

# Letters and numbers added in Unicode 15.0 to 16.0, which older supported Python versions lack, and all whitespace.
_NEW_LETTERS = """
    1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 1123F-11240 11380-11389 1138B 1138E
    11390-113B5 113B7 113D1 113D3 11BC0-11BE0 11F02 11F04-11F10 11F12-11F33 1342F 13441-13446 13460-143FA 16100-1611D
    16D40-16D6C 18CFF 1B132 1B155 1DF25-1DF2A 1E030-1E06D 1E4D0-1E4EB 1E5D0-1E5ED 1E5F0 2B739 2EBF0-2EE5D 31350-323AF"""
_NEW_NUMBERS = """
    10D40-10D49 116D0-116E3 11BF0-11BF9 11F50-11F59 16130-16139 16D70-16D79 1CCF0-1CCF9 1D2C0-1D2D3 1E4F0-1E4F9
    1E5F1-1E5FA"""
_WHITE_SPACE = "0009-000D 0020 0085 00A0 1680 2000-200A 2028-2029 202F 205F 3000"

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def _build_char_class_ranges() -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode the character classes, returning the first code point and the class of each run."""
    major_categories = np.fromiter(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1))), "S1"
    )
    char_classes = np.full(len(major_categories), _OTHER, np.int8)
    char_classes[major_categories == b"L"], char_classes[major_categories == b"N"] = (
        _LETTER,
        _NUMBER,
    )
    for char_class, ranges in (
        (_LETTER, _NEW_LETTERS),
        (_NUMBER, _NEW_NUMBERS),
        (_SPACE, _WHITE_SPACE),
    ):
        for first, _, last in (span.partition("-") for span in ranges.split()):
            char_classes[int(first, 16) : int(last or first, 16) + 1] = char_class
    starts = np.flatnonzero(np.diff(char_classes, prepend=-1))
    return starts, char_classes[starts]


# Computed on the driver so that all executors use the same character classes.
_RUN_STARTS, _RUN_KINDS = _build_char_class_ranges()


def valid_utf8_bytes() -> Column:
    """Return ``text`` as valid UTF-8 bytes for ``pretokenise``: null becomes empty, invalid bytes become U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).cast("binary")


def pretokenise(texts: pa.Array) -> pa.ListArray:
    """Split each UTF-8 text into pieces that concatenate back to the original."""
    data, offsets = flatten_bytes(texts)
    padded = np.append(data, np.zeros(3, np.uint8))
    is_text_boundary = np.zeros(len(padded), bool)
    is_text_boundary[offsets] = True
    char_classes = _classify_bytes(padded)

    is_split = is_text_boundary.copy()
    is_split[1:] |= char_classes[1:] != char_classes[:-1]
    # Split the last whitespace character before a word from its run. A plain space becomes the word's prefix.
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == _SPACE) & is_split[1:] & ~is_text_boundary[1:]
    )
    is_split[last_spaces[padded[last_spaces] == ord(" ")] + 1] = False
    for _ in range(2):
        last_spaces -= padded[last_spaces] & 0xC0 == 0x80
    is_split[last_spaces] = True

    apostrophes = np.flatnonzero(is_split & (padded == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[
                (padded[matches + step] == letter) & ~is_text_boundary[matches + step]
            ]
        is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True

    starts = np.flatnonzero(is_split[: len(data) + 1])
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(starts, offsets), pa.int32()),
        build_binary_array(data, starts),
    )


def _classify_bytes(padded: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    char_classes = _classify_code_points(np.arange(256))[padded]
    is_multibyte = padded >= 0x80
    code_points = np.frombuffer(
        padded[is_multibyte].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    char_classes[is_multibyte] = np.repeat(
        _classify_code_points(code_points),
        2 + (code_points >= 0x800) + (code_points >= 0x10000),
    )
    return char_classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    return _RUN_KINDS[np.searchsorted(_RUN_STARTS, code_points, "right") - 1]
