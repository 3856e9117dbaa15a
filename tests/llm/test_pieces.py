"""Check that pre-tokenisation matches how the tokenizer libraries apply the split pattern."""

import random
import sys
from itertools import compress

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from coursemetrics.llm.pieces import pretokenise

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHARACTERS = "".join(
    chr(code_point)
    for code_point in range(sys.maxunicode + 1)
    if not 0xD800 <= code_point < 0xE000
)


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(0)
    fragments = [
        *"aerlv''s  1\n\t!.é練🧪\xa0\x85\x1c　́²٣\x00",
        "'ll",
        "'T",
        "'re",
        "the",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(count)]


def generate_code_point_texts() -> list[str]:
    """Generate texts that place each code point before a contraction and next to a letter, a digit and a space."""
    return [
        "".join(f"a{c}1{c} {c}'s" for c in CHARACTERS[start : start + 1000])
        for start in range(0, len(CHARACTERS), 1000)
    ]


def test_pretokens_do_not_cross_text_boundaries():
    splitter = Split(Regex(PATTERN), "isolated")
    texts = generate_edge_case_texts(20_000)
    for text, pieces in zip(
        texts, pretokenise(pa.array(["not asked for", *texts])[1:]), strict=True
    ):
        assert pieces.values.cast("string").to_pylist() == [
            piece for piece, _ in splitter.pre_tokenize_str(text)
        ]


@pytest.mark.parametrize(
    "pattern, member", [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\t")]
)
def test_character_classes_match_tiktoken(pattern, member):
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    is_same_class = (
        pretokenise(pa.array([member + character for character in CHARACTERS]))
        .value_lengths()
        .to_numpy()
        == 1
    )
    assert "".join(compress(CHARACTERS, is_same_class)) == encoding.decode(
        encoding.encode_ordinary(CHARACTERS)
    )


def test_handles_empty_batches_and_empty_texts():
    assert pretokenise(pa.array([], pa.binary())).to_pylist() == []
    assert pretokenise(pa.array([b"", b""])).to_pylist() == [[], []]
