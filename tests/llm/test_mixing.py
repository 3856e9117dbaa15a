import random
from collections import Counter

import pytest

from coursemetrics.llm import mixing
from coursemetrics.llm.prefix_sums import with_sums_before
from coursemetrics.storage.workspace import staging
from tests.building import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_in_input_order,
    generate_text,
)


def reference_mixture_targets(sizes: dict, weights: dict, total: float) -> dict:
    """Compute per-source targets by repeatedly capping them at 3x the source size and redistributing the excess."""
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        targets = {
            s: (total - sum(capped_targets.values()))
            * weight
            / sum(uncapped_weights.values())
            for s, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


def test_mix_meets_word_count_targets_exactly(spark):
    rng = random.Random(0)
    doc_counts = {"B": 2, "a": 150, "b": 9, "é": 25, "🧪": 8, None: 30}
    rows = [
        (generate_text(rng.randint(1, 60), rng.random()), source)
        for source, n in doc_counts.items()
        for _ in range(n)
    ]
    rows += [(text, "b") for text in EDGE_CASE_TEXTS[:4]] + [
        (None, "wordless"),
        (generate_text(20_000), "a"),
    ]
    rows += [("the very same row, again and again", "repeats")] * 2000
    texts, sources = zip(*rows)
    docs = make_documents_df(
        spark,
        texts,
        [None if source == "repeats" else n for n, source in enumerate(sources)],
        sources,
    )
    sizes = Counter()
    for text, source in rows:
        sizes[source] += len((text or "").split())
    weights = dict(
        zip(["B", "a", "b", "repeats", "wordless", "é", "🧪", None], [5, 2, 1] * 3)
    )
    targets = reference_mixture_targets(sizes, weights, sizes.total())

    sized_df = mixing.with_sizes(docs)
    allocated_df = mixing.with_allocated_words(
        sized_df,
        mixing.plan_mix(sized_df, mixing.assign_cyclic_weights(docs, (5, 2, 1))),
    )
    allocated_words = Counter()
    output_words = Counter()
    truncated_counts = Counter()
    allocated_rows = collect_in_input_order(allocated_df, len(rows))
    for row in allocated_rows:
        assert (
            row["target"] == pytest.approx(targets[row["source"]])
            and row["source_size"] == sizes[row["source"]]
        )
        assert 0 <= row["taken"] <= 3 * row["size"]
        allocated_words[row["source"]] += row["taken"]
    assert allocated_words == Counter(
        {source: round(target) for source, target in targets.items()}
    )

    for source, target in targets.items():
        sorted_rows = sorted(
            (row["draw"], -row["taken"], row["size"])
            for row in allocated_rows
            if row["source"] == source
        )
        remaining = round(target)
        expected = [0] * len(sorted_rows)
        for i, (_, _, size) in 3 * list(enumerate(sorted_rows)):
            expected[i] += min(size, remaining)
            remaining -= min(size, remaining)
        assert expected == [
            -negated_allocation for _, negated_allocation, _ in sorted_rows
        ]

    for row in mixing.expand_mix(allocated_df).toArrow().to_pylist():
        assert texts[row["row"]].startswith(row["text"])
        output_words[row["source"]] += len(row["text"].split())
        truncated_counts[row["source"]] += row["text"] != texts[row["row"]]
    assert output_words == allocated_words and max(truncated_counts.values()) == 1


def test_allocation_skips_unweighted_sources_and_is_independent_of_partitioning(spark):
    sized_df = mixing.with_sizes(
        make_documents_df(spark, [generate_text(10, seed) for seed in range(90)])
    )
    weights_df = make_df(
        spark,
        "source string, weight double",
        [("web", 1.0), ("books", 0.0), ("absent", 9.0)],
    )
    plan_df = mixing.plan_mix(sized_df, weights_df, share=0.25)
    first, second = (
        collect_in_input_order(mixing.with_allocated_words(df, plan_df), 90)
        for df in (sized_df, sized_df.repartition(3))
    )
    assert first == second
    assert Counter(row["taken"] for row in first if row["source"] == "web") == {
        10: 22,
        5: 1,
        0: 7,
    }
    assert sum(row["taken"] for row in first) == 225


def test_duplicates_at_cutoff_are_allocated_deterministically_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = session.range(4000).selectExpr(
        "7L AS doc_id",
        "'one two three' AS text",
        "string(NULL) AS source",
        "map(1, id) AS turn",
        "id AS size_before",
    )
    sized_df = mixing.with_sizes(duplicates_df)
    plan_df = mixing.plan_mix(
        sized_df,
        make_df(session, "source string, weight double", [(None, 1.0)]),
        share=1.5001,
    )
    runs = [
        mixing.with_allocated_words(df, plan_df)
        for df in (sized_df, sized_df.repartition(3))
    ]
    first, second = (dict(run.select("size_before", "taken").collect()) for run in runs)
    assert first == second and Counter(first.values()) == {6: 2000, 4: 1, 3: 1999}
    # Each task that processed duplicates wrote its own file.
    assert len(set(runs[0].inputFiles()) - set(plan_df.inputFiles())) > 2


def test_input_is_scanned_once_without_duplicates_at_cutoff(spark):
    docs = make_documents_df(spark, [generate_text(10, seed) for seed in range(30)])
    sized_df = mixing.with_sizes(docs.select("doc_id", "text", "source"))
    plan_df = mixing.plan_mix(
        sized_df,
        make_df(spark, "source string, weight double", [("web", 1.0)]),
        share=0.25,
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    allocated_rows = mixing.with_allocated_words(
        sized_df.mapInArrow(count_rows, sized_df.schema), plan_df
    ).collect()
    assert len(allocated_rows) == rows_read.value == 30


def test_prefix_sums_accumulate_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).selectExpr(
        "id", "if(id < 2000, NULL, 1) AS side", "id AS amount"
    )
    with staging(session) as stage:
        actual = (
            with_sums_before(df, ["side"], ["id"], ["amount"], stage)
            .select("id", "amount_before")
            .collect()
        )
    assert dict(actual) == {
        n: sum(range(0 if n < 2000 else 2000, n)) for n in range(3000)
    }
