import random
from itertools import combinations

import numpy as np
import pytest

from coursemetrics.llm import queries
from coursemetrics.llm.minhash import MinHash
from coursemetrics.llm.near_duplicates import drop_near_duplicates, with_components
from coursemetrics.llm.stars import find_components
from coursemetrics.llm.statements import SHINGLE_COMPONENTS_SQL
from coursemetrics.storage.workspace import staging
from tests.building import make_df
from tests.comparing import assert_rows, assert_same_table, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_in_input_order,
    generate_text,
)


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{n}" for n in range(start, end))


def reference_duplicate_groups(
    texts: list[str | None], shingle_size: int = 5
) -> list[tuple[int, int]]:
    """Return each text's distinct word shingle count and the lowest text index in its connected component."""
    word_lists = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in word_lists
    ]
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 5 * n_shared >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return list(zip(map(len, shingle_sets), component_ids))


@pytest.mark.parametrize("tile_texts, size", [(6, 5), (1024, 5), (1024, 4)])
def test_components_match_brute_force_even_with_split_buckets(spark, tile_texts, size):
    rng = random.Random(0)

    def replace_random_words(text: str, n_edits: int) -> str:
        words = text.split()
        for i in rng.sample(range(len(words)), n_edits):
            words[i] = f"edit{rng.randrange(3)}"
        return " ".join(words)

    outliers = [replace_random_words(generate_text(120), 3) for _ in range(8)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "TWICE\ttold",
            make_numbered_words(0, 44),
            make_numbered_words(0, 54),
            make_numbered_words(100, 143),
            make_numbered_words(100, 153),
        ),
        *(make_numbered_words(1000 + 8 * step, 1100 + 8 * step) for step in range(9)),
        *(
            replace_random_words(generate_text(120), rng.randint(0, 2))
            for _ in range(60)
        ),
        *outliers,
        *(replace_random_words(text, 1) for text in outliers),
        *(
            f"{generate_text(60, 1)} {generate_text(rng.randint(3, 30), seed)}"
            for seed in range(2, 50)
        ),
        *(generate_text(170_000, 7) + suffix for suffix in ("", " and a little more")),
    ]
    rng.shuffle(texts)
    rows = collect_in_input_order(
        with_components(make_documents_df(spark, texts), MinHash(size), tile_texts),
        len(texts),
    )
    assert [
        (row["n_shingles"], row["component_id"]) for row in rows
    ] == reference_duplicate_groups(texts, size)
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in rows)


def test_near_duplicate_query_matches_reference_sql(spark, small_data):
    assert_same_table(
        queries.near_duplicate_groups(spark, small_data),
        run_sql(small_data, SHINGLE_COMPONENTS_SQL),
    )


def test_keeps_one_row_per_component_with_duplicate_and_null_ids(spark):
    text_a = generate_text(100)
    text_b = generate_text(100, 1)
    null_id_text = generate_text(100, 2)
    expected = [
        (3, text_a + " more"),
        (3, text_b),
        (None, null_id_text),
        (8, None),
        (8, None),
        (9, ""),
    ]
    ids, texts = zip(
        *expected,
        (None, text_a),
        (5, text_a),
        (3, text_a + " more"),
        (None, null_id_text),
        (4, text_b),
    )
    docs = make_documents_df(spark, texts, ids)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_pairs_at_jaccard_threshold_share_lsh_band_and_pass_verification():
    minhash = MinHash()
    for start in range(0, 200_000, 100):
        pair = (
            make_numbered_words(start, start + 44).encode(),
            make_numbered_words(start, start + 54).encode(),
        )
        assert np.intersect1d(*(minhash.sketch(text)[1] for text in pair)).size
        verification_data = zip(*map(minhash.evidence, pair))
        assert list(
            minhash.spanning_links(*verification_data, np.arange(2), np.ones(2, bool))
        ) == [(0, 1)]


@pytest.mark.parametrize("count", [125, 500])
def test_avoids_all_pairs_comparison_for_templated_pages(monkeypatch, count):
    rng = random.Random(0)
    minhash = MinHash()
    comparisons = []
    pages = [
        f"{generate_text(200)} {generate_text(rng.choice([20, *range(32, 60)]), seed)}"
        for seed in range(1, count + 1)
    ]
    monkeypatch.setattr(
        minhash,
        "confirms",
        lambda *shingle_sets: comparisons.append(shingle_sets)
        or MinHash.confirms(minhash, *shingle_sets),
    )
    verification_data = zip(*(minhash.evidence(page.encode()) for page in pages))
    edges = list(
        minhash.spanning_links(
            *verification_data, np.arange(count), np.ones(count, bool)
        )
    )
    assert (
        0
        < len(edges)
        == count
        - len({component_id for _, component_id in reference_duplicate_groups(pages)})
    )
    assert len(comparisons) <= 2 * count + len(edges)


def test_find_components_handles_long_path_and_high_degree_node(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, node) for node in range(100, 900)),
        (1000, 1000),
    ]
    with staging(spark) as stage:
        actual = dict(
            find_components(
                make_df(spark, "first bigint, second bigint", edges * 2), stage
            ).collect()
        )
    assert actual == dict.fromkeys(path, 0) | dict.fromkeys(range(100, 900), 100)
