"""Tests for hard negative mining, using a brute-force reference that sorts all rows for each anchor."""

import math
import random
from itertools import count, islice

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coursemetrics.llm.hard_negatives import (
    MiningConfig,
    mine_hard_negatives,
    encode_pair_key,
    sweep,
)
from tests.comparing import assert_rows

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.string()}
)


def make_embeddings_df(spark, rows: list[tuple]):
    table = pa.Table.from_pylist(
        [dict(zip(EMBEDDING_SCHEMA.names, row)) for row in rows], EMBEDDING_SCHEMA
    )
    for name in (
        "number",
        "size",
        "part",
        "list",
        "score",
        "id",
        "rank",
        "keys",
        "x",
        "anchor_id",
        "with.dot",
    ):
        table = table.append_column(
            name, pa.array(["bystander"] * len(rows), pa.string())
        )
    return spark.createDataFrame(table)


def reference_hard_negatives(
    rows: list[tuple], anchor_modulus: int, config: MiningConfig
) -> list[tuple]:
    valid_rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triples = []
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if row[0] % anchor_modulus == 0
    ):
        scored = sorted(
            (-sum(map(math.prod, zip(anchor, vector))), vec_id, label)
            for vec_id, vector, label in valid_rows
        )
        scored = [
            (-negated_score, vec_id, label)
            for negated_score, vec_id, label in scored
            if abs(negated_score) < 2**63
        ]
        positives = [
            row[:2] for row in scored if row[2] == anchor_label and row[1] != anchor_id
        ]
        for positive_score, positive_id in positives[: config.positives]:
            candidates = [
                (negative_score, negative_id)
                for negative_score, negative_id, label in scored
                if label != anchor_label
                and config.min_percent * positive_score
                <= 100 * negative_score
                <= config.max_percent * positive_score
            ]
            for rank, (negative_score, negative_id) in enumerate(
                candidates[: config.negatives], 1
            ):
                triples.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    return triples


@pytest.mark.parametrize(
    "mining, block_components",
    [(MiningConfig(), 1 << 21), (MiningConfig(2, 7, 0, 100, scale=2), 1500)],
)
def test_triples_match_brute_force(spark, mining, block_components):
    rng = random.Random(0)
    rows = [
        (n, [rng.uniform(-1, 1) for _ in range(4)], rng.choice("aabcd"))
        for n in range(-100, 300)
    ]
    rows += [(n, rows[0][1], rng.choice("ab")) for n in range(301, 900, 3)]
    rows += [
        *rows[:30],
        *rows[200:400],
        (10, [0.5, 0.5, 0.0, 0.0], "b"),
        (None, [1.0] * 4, "a"),
    ]
    edge_case_vectors = [
        None,
        [],
        [0.0] * 4,
        [0.9],
        [0.1] * 9,
        [1.0, None],
        [math.nan],
        [1.0, -math.inf],
        [3e6, 1e-3],
        [1e300, 0.5],
    ]
    rows += [
        (1000 + 10 * n, vector, "a") for n, vector in enumerate(edge_case_vectors)
    ] + [(2000, [1.0] * 4, None)]
    rows += [
        (3000, [1.0, 0.0], "opposed"),
        (3001, [-1.0, 0.0], "opposed"),
        (3010, [1.0], "alone"),
    ]
    embeddings_df = make_embeddings_df(spark, rows).repartition(5)
    actual_df = mine_hard_negatives(
        embeddings_df, F.col("vec_id") % 10 == 0, mining, block_components
    )
    assert_rows(actual_df, reference_hard_negatives(rows, 10, mining))


def test_merges_negatives_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (n, [rng.gauss(0, 0.02) for _ in range(8)], rng.choice("abc"))
        for n in range(3000)
    ]
    actual_df = mine_hard_negatives(
        make_embeddings_df(spark, rows).repartition(16), F.col("vec_id") % 100 == 0
    )
    assert_rows(actual_df, reference_hard_negatives(rows, 100, MiningConfig()))
    assert actual_df.count() == 30 * 5 * 3


@pytest.mark.parametrize(
    "rows",
    [[], [(0, None, "a")], [(0, [1.0], "a")], [(0, [1.0], "a"), (1, [1.0], "a")]],
)
def test_returns_no_triples_when_anchor_positive_or_negative_is_missing(spark, rows):
    actual_df = mine_hard_negatives(make_embeddings_df(spark, rows), F.lit(True))
    assert actual_df.isEmpty() and actual_df.columns[:4] == [
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
    ]


def test_keys_sort_by_anchor_then_descending_score_then_role_then_id():
    boundary_values = [-(2**63) + 1, -1, 0, 1, 2**63 - 1]
    keys = [
        encode_pair_key(n, 7, s, role, i)
        for n in (0, 256)
        for s in boundary_values[::-1]
        for role in (0, 1)
        for i in boundary_values
    ]
    assert keys == sorted(set(keys))


def test_sweep_yields_triples_before_consuming_all_keys_for_an_anchor():
    infinite_keys = (encode_pair_key(0, 7, 100 - n, n > 0, n) for n in count())
    assert list(islice(sweep(MiningConfig(), infinite_keys), 3)) == [
        (7, 0, rank, 4 + rank, 100, 96 - rank) for rank in (1, 2, 3)
    ]


def test_rejects_max_percent_above_100():
    with pytest.raises(ValueError, match="percentages"):
        MiningConfig(max_percent=101)
