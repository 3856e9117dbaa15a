"""Byte-level BPE encoding and decoding, with a vocabulary in the JSON format of the tokenizers library."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemetrics.llm.frames import (
    release_memory,
    use_small_batches,
    text_or_empty,
    with_struct_fields,
)
from coursemetrics.llm.merge_trees import MergeTable, merge_pieces
from coursemetrics.llm.pieces import pretokenise, valid_utf8_bytes
from coursemetrics.llm.ragged import (
    flatten_bytes,
    concat_into_lists,
    list_lengths,
    build_list_array,
    lengths_to_offsets,
)

# A round trip uses many times its input size in memory, so batches are processed in chunks of about this size.
_ROUND_TRIP_BYTES = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: the bytes of each token id, the id of each byte, the merges by rank, and the added tokens."""

    spellings: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    added: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load the vocabulary on the driver; executors receive it with their tasks."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _validate_byte_level_bpe(config)
        ids = config["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        added = {
            token["content"]: token["id"] for token in config.get("added_tokens", [])
        }
        bytes_by_id = {token_id: text.encode() for text, token_id in added.items()}
        bytes_by_id |= {
            ids[text]: bytes(map(alphabet.index, text))
            for text in ids
            if text not in added
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            np.int64,
        )
        token_bytes = pa.array(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)], pa.binary()
        )
        return cls(
            token_bytes,
            np.array([ids[char] for char in alphabet]),
            merges.reshape(-1, 3),
            added,
        )


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the token ``ids`` of each full text and their count ``n_tokens``. Null or empty text has no tokens.

    No BOS or EOS token is inserted, but an added token that occurs in the text is encoded as its own id.
    Among equal pairs, the leftmost merges first. All rows are preserved, and existing columns with these
    names are overwritten. There is no shuffle, and each distinct piece is merged once per batch.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = MergeTable(vocabulary.merges)
        for texts in batches:
            yield _encode(texts, vocabulary, table)

    use_small_batches(docs.sparkSession)
    encoded = docs.withColumn(
        "ids", F.arrow_udf(encode, "array<int>")(valid_utf8_bytes())
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


def with_round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``with_token_ids`` columns plus ``round_trip``: whether the ids decode to the original text.

    Encoding and decoding share one UDF, so a task needs one Python worker rather than two,
    and decoded text never leaves the worker.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = MergeTable(vocabulary.merges)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _encode_and_verify(chunk, vocabulary, table)
                    for chunk in _parts(texts)
                ]
            )
        release_memory()

    use_small_batches(docs.sparkSession)
    encoded = with_struct_fields(
        docs,
        F.arrow_udf(encode, "struct<ids: array<int>, round_trip: boolean>")(
            valid_utf8_bytes()
        ),
    )
    return encoded.withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "round_trip": F.col("round_trip") & F.is_valid_utf8(text_or_empty()),
        }
    )


def decode_text(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode ``ids`` to text, including added tokens. A null list decodes to null.

    Null and unknown ids are skipped, and invalid UTF-8 sequences are replaced with U+FFFD.
    """
    token_bytes = vocabulary.spellings

    def decode(id_lists: pa.Array) -> pa.Array:
        texts = ids_to_bytes(id_lists, token_bytes).to_pylist()
        return pa.array(
            [None if text is None else text.decode(errors="replace") for text in texts],
            pa.string(),
        )

    use_small_batches(SparkSession.active())
    return F.arrow_udf(decode, "string")(ids)


def ids_to_bytes(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    """Decode each list of ``ids`` to bytes, skipping null and unknown ids. A null list decodes to null."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(token_bytes)))
    joined = pc.binary_join(
        build_list_array(token_bytes.take(valid_ids).fill_null(b""), list_lengths(ids)),
        b"",
    )
    return pc.if_else(ids.is_valid(), joined, None)


def _parts(texts: pa.Array) -> list[pa.Array]:
    """Split ``texts`` into one or more chunks of whole texts that end in the same ``_ROUND_TRIP_BYTES`` block."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        // _ROUND_TRIP_BYTES
    )
    return [
        texts[start:end]
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
        )
    ]


def _encode_and_verify(
    texts: pa.Array, vocabulary: Vocabulary, table: MergeTable
) -> pa.StructArray:
    ids = _encode(texts, vocabulary, table)
    return pa.StructArray.from_arrays(
        [ids, pc.equal(ids_to_bytes(ids, vocabulary.spellings), texts)],
        ["ids", "round_trip"],
    )


def _encode(texts: pa.Array, vocabulary: Vocabulary, table: MergeTable) -> pa.Array:
    """Dictionary-encode the pieces of a batch, merge each distinct piece once, and reassemble each text's token ids."""
    added = {text.encode(): index for index, text in enumerate(vocabulary.added)}
    pattern = re.compile(
        b"(%b)" % b"|".join(map(re.escape, sorted(added, key=len, reverse=True)))
    )
    splits = [
        pattern.split(text) if any(token in text for token in added) else [text]
        for text in texts.to_pylist()
    ]
    pieces = pretokenise(
        pa.array([segment for parts in splits for segment in parts[::2]], pa.binary())
    )
    distinct = pieces.values.dictionary_encode()
    data, offsets = flatten_bytes(distinct.dictionary)
    tokens, lengths = merge_pieces(vocabulary.byte_ids[data], np.diff(offsets), table)
    tokens = np.concatenate(
        [np.fromiter(vocabulary.added.values(), np.int64), tokens]
    ).astype(np.int32)
    lookup = build_list_array(
        tokens, np.concatenate([np.ones(len(added), np.int64), lengths])
    )

    # Every segment except the last one in a text is followed by an added token.
    next_added = np.array(
        [added.get(token, -1) for parts in splits for token in (*parts[1::2], None)],
        np.int32,
    )
    positions = lengths_to_offsets(list_lengths(pieces))[1:][next_added >= 0]
    id_lists = lookup.take(
        np.insert(
            distinct.indices.to_numpy() + len(added),
            positions,
            next_added[next_added >= 0],
        )
    )
    segments = concat_into_lists(id_lists, list_lengths(pieces) + (next_added >= 0))
    return concat_into_lists(segments, [len(parts) // 2 + 1 for parts in splits])


def _build_byte_alphabet() -> str:
    """Map each byte to its Latin-1 character if that is visible, else to the next unused code point from U+0100."""
    unused = count(0x100)
    return "".join(
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(unused))
        for byte in range(256)
    )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pretokeniser = config.get("pre_tokenizer") or {}
    options = [
        config.get("normalizer"),
        pretokeniser.get("add_prefix_space"),
        not pretokeniser.get("use_regex", True),
    ]
    options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in config.get("added_tokens", []):
        options += map(token.get, ("single_word", "lstrip", "rstrip"))
    if (
        model.get("type") != "BPE"
        or pretokeniser.get("type") != "ByteLevel"
        or any(options)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normaliser, prefix space, affixes or dropout"
        )
