"""Fuzzy matching of license templates using n-gram diagonal voting.

Each word n-gram in a text is joined to its occurrences in the templates. A hit votes for a diagonal: its
position in the text minus its offset in the template. An exact match puts all its votes on one diagonal,
and each inserted or deleted word shifts the remaining votes to an adjacent one. Bands of nearby diagonals
with enough votes are then verified against the template word by word.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemetrics.llm.frames import (
    make_batched_udf,
    text_bytes,
    text_digest,
    text_or_empty,
    join_lookup,
)
from coursemetrics.llm.license_templates import TEMPLATES, LicenseTemplate
from coursemetrics.llm.sequences import ALPHANUMERIC, lcs_length, word_hashes

# Limits the size of the template index, which is broadcast.
MAX_TEMPLATE_WORDS = 1_000_000

_SPANS_SCHEMA = "array<struct<first_word: long, last_word: long, similarity: double>>"


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    min_similarity: float = 0.8,
    max_gap: int = 8,
) -> DataFrame:
    """Add a ``licenses`` array of ``(first_word, last_word, similarity, template, label)``, sorted by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0; matching is
    case-insensitive for A-Z. Similarity is the length of the longest common word subsequence of the span
    and the template, divided by the length of the longer one. Matching parts of a span are at most
    ``max_gap`` words apart. Every match of every template is reported, including overlapping ones. Null
    texts and texts with no match get an empty array. An existing ``licenses`` column is overwritten.

    Texts are scanned in full, but only hits are shuffled. Hits from identical texts are deduplicated
    first, so each duplicate row lists every match once.
    """
    wordings = [_hash_words(template.text.encode()).tolist() for template in templates]
    if not all(wordings) or not 0 < sum(map(len, wordings)) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"each template needs a word, and all together between 1 and {MAX_TEMPLATE_WORDS}"
        )
    rows = []
    for number, (template, words) in enumerate(zip(templates, wordings)):
        size = min(ngram_size, len(words))
        max_edits = int(len(words) - min_similarity * len(words) + 1e-9)
        # A single edit invalidates at most n of the n-grams.
        min_votes = max(len(words) - size + 1 - size * max_edits, 1)
        rows.append(
            (
                number,
                template.name,
                template.label,
                words,
                size,
                min(max_edits, max_gap),
                min_votes,
            )
        )
    templates_df = docs.sparkSession.createDataFrame(
        rows,
        "number int, template string, label string, words array<long>, size int, drift int, min_votes int",
    )

    hits = _find_ngram_hits(
        docs,
        templates_df,
        sorted({min(ngram_size, len(words)) for words in wordings}),
        max_gap,
    )
    bands = (
        _merge_diagonal_bands(hits)
        .join(F.broadcast(templates_df.drop("words")), "number")
        .filter("votes >= min_votes")
    )
    verify_udf = make_batched_udf(
        partial(_verify_spans, wordings, min_similarity, max_gap), _SPANS_SCHEMA
    )
    spans = bands.select(
        "digest", "template", "label", F.inline(verify_udf("number", "size", "hits"))
    )
    match = F.struct("first_word", "last_word", "similarity", "template", "label")
    matches = spans.groupBy("digest").agg(
        F.sort_array(F.collect_list(match)).alias("licenses")
    )
    return join_lookup(
        docs,
        text_digest(),
        matches,
        "digest",
        lambda row: {"licenses": F.coalesce(row["licenses"], F.array())},
    )


def word_count() -> Column:
    """Count the words in ``text``, using the same tokenisation as the license scan."""
    return F.regexp_count(
        text_or_empty(), F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")
    ).cast("long")


def _hash_words(data: bytes) -> np.ndarray:
    return word_hashes(data.translate(ALPHANUMERIC)).view(np.int64)


def _explode_ngrams(df: DataFrame, position_col: str) -> DataFrame:
    """Explode ``words`` into one row per n-gram of length ``size``, with its hash and start position."""
    starts = F.expr("if(size(words) < size, array(), sequence(0, size(words) - size))")
    exploded = df.withColumn(position_col, F.explode(starts))
    return exploded.withColumn(
        "gram", F.xxhash64(F.slice("words", F.col(position_col) + 1, F.col("size")))
    )


def _find_ngram_hits(
    docs: DataFrame, templates_df: DataFrame, ngram_sizes: list[int], max_gap: int
) -> DataFrame:
    """Join the n-grams of each text to the template n-gram index.

    Each hit includes the words up to the furthest possible next hit, so spans can be verified without
    joining back to the texts.
    """
    texts = docs.select(
        text_digest().alias("digest"),
        make_batched_udf(_hash_words, "array<long>")(text_bytes()).alias("words"),
    )
    text_ngrams = _explode_ngrams(
        texts.withColumn("size", F.explode(F.lit(ngram_sizes))), "position"
    )
    template_ngrams = _explode_ngrams(templates_df, "offset").select(
        "gram", "number", "drift", "offset"
    )
    return text_ngrams.join(F.broadcast(template_ngrams), "gram").selectExpr(
        "digest",
        "number",
        "drift",
        "position - offset AS diagonal",
        f"struct(position, offset, slice(words, position + 1, size + {max_gap}) AS words) AS hit",
    )


def _merge_diagonal_bands(hits: DataFrame) -> DataFrame:
    """Group diagonals within the template's ``drift`` of each other into bands and sum each band's votes."""
    diagonals = hits.groupBy("digest", "number", "drift", "diagonal").agg(
        F.collect_set("hit").alias("hits")
    )
    window = Window.partitionBy("digest", "number").orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col("drift")
    banded = diagonals.withColumn("apart", is_new_band).withColumn(
        "band", F.count_if("apart").over(window)
    )
    return banded.groupBy("digest", "number", "band").agg(
        F.sum(F.size("hits")).alias("votes"),
        F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"),
    )


def _verify_spans(
    wordings: list[list[int]],
    min_similarity: float,
    max_gap: int,
    number: int,
    size: int,
    hits: list[dict],
) -> list[tuple[int, int, float]]:
    """Chain a band's hits that advance in both text and template, and return the spans meeting ``min_similarity``."""
    template_words = wordings[number]
    max_step = size + max_gap
    chain_lengths = [1] * len(hits)
    predecessors = [None] * len(hits)
    for i, hit in enumerate(hits):
        for j in range(i - 1, -1, -1):
            step = hit["position"] - hits[j]["position"]
            if step > max_step:
                break
            if (
                step
                and 0 < hit["offset"] - hits[j]["offset"] <= max_step
                and chain_lengths[j] >= chain_lengths[i]
            ):
                chain_lengths[i], predecessors[i] = chain_lengths[j] + 1, j

    spans, visited = [], set()
    for i in sorted(range(len(hits)), key=chain_lengths.__getitem__, reverse=True):
        chain = []
        while i is not None and i not in visited:
            visited.add(i)
            chain.insert(0, hits[i])
            i = predecessors[i]
        if chain:
            words = [
                word
                for a, b in pairwise(chain)
                for word in a["words"][: b["position"] - a["position"]]
            ]
            words += chain[-1]["words"][:size]
            similarity = lcs_length(template_words, words) / max(
                len(template_words), len(words)
            )
            if similarity >= min_similarity:
                spans.append(
                    (
                        chain[0]["position"],
                        chain[0]["position"] + len(words) - 1,
                        similarity,
                    )
                )
    return spans
