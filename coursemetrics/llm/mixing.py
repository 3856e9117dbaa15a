"""Mixing sources to target weights, exact to the word, with built-in operators only.

Each source is read in a hash-random order, epoch after epoch, until its budget is spent. Prefix sums
find the document in which that happens. Given that one cut per source, every document knows its own
share, so texts are never sorted::

    sized = with_sizes(docs)
    mixed = mixed_rows(with_taken(sized, plan_mix(sized, weights)))
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemetrics.llm.frames import (
    WORD_PATTERN,
    lean_staging,
    unique_column_name,
    text_or_empty,
    join_lookup,
)
from coursemetrics.llm.prefix_sums import with_sums_before
from coursemetrics.operators.joins import lookup_join
from coursemetrics.storage.workspace import Stage, materialise


def with_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with their ``size`` in words (0 without text) and a ``draw`` that depends on seed, id and text only."""
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    return docs.withColumns(
        {"size": size, "draw": F.xxhash64(F.lit(seed), "doc_id", text_or_empty())}
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """``(source, weight)``: the ``pattern`` dealt out again and again to the sources by code point, null last."""
    sources = (
        docs.select("source")
        .distinct()
        .withColumns({"unnamed": F.isnull("source"), "sources": F.lit(1)})
    )
    weight = F.lit([float(weight) for weight in pattern])[
        (F.col("sources_before") % len(pattern)).cast("int")
    ]
    with lean_staging(docs.sparkSession) as stage:
        numbered = with_sums_before(
            sources, [], ["unnamed", "source"], ["sources"], stage
        )
        return materialise(numbered.select("source", weight.alias("weight")))


def plan_mix(
    sized: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """One row per source: its ``source_size``, its ``target`` and where its reading stops.

    The sources divide ``share`` times the size of the corpus by their ``(source, weight)``. A target
    stops at ``max_epochs`` times the source's size, and the excess goes to the others by weight. Null
    is a source like any other; one without a positive weight gets nothing, and repeated weights add up.

    The budget is the rounded target. It pays for some whole ``epochs``, then for the documents whose
    draw is below ``last_draw``, and then for ``last_words`` of the document with that draw. These words
    are ``contested`` if that document has several rows.
    """
    with lean_staging(sized.sparkSession) as stage:
        draws = stage(
            sized.groupBy("source", "draw").agg(
                F.sum("size").alias("size"), F.count("*").alias("copies")
            )
        )
        sizes = draws.groupBy("source").agg(F.sum("size").alias("source_size"))
        budget = F.round("target").cast("long")
        budgets = stage(
            _allocate_targets(sizes, weights, share, max_epochs, stage)
            .withColumn("budget", budget)
            .withColumn("epochs", F.expr("budget div greatest(source_size, 1)"))
            .withColumn("rest", F.expr("budget - epochs * source_size"))
        )
        summed = with_sums_before(draws, ["source"], ["draw"], ["size"], stage)
        cuts = (
            lookup_join(summed, budgets, ["source"])
            .filter("size_before <= rest AND rest < size_before + size")
            .withColumn("last_words", F.expr("rest - size_before"))
            .selectExpr(
                "source",
                "draw AS last_draw",
                "last_words",
                "copies > 1 AND last_words > 0 AS contested",
            )
        )
        return materialise(
            lookup_join(budgets.drop("budget", "rest"), cuts, ["source"], "left")
        )


def with_allocated_words(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``sized`` with ``source_size``, ``target`` and the words ``taken`` from each row, repeats counted.

    Repeated rows have the same draw. If the cut falls among them they are served one after another,
    so the source's total stays exact; only then is ``sized`` read twice. Nothing is taken from a row
    without words, and the three columns replace any of their names.
    """
    name = unique_column_name(sized, "plan")
    before = unique_column_name(sized, "size_before")
    rows = join_lookup(
        sized, F.col("source"), plan, "source", lambda match: {name: match}
    )
    source = F.col(name)
    size = F.col("size")
    draw = F.col("draw")
    queued = rows.withColumn(before, F.lit(0))
    if not plan.filter("contested").isEmpty():
        rivals = draw.eqNullSafe(source["last_draw"]) & source["contested"]
        queued = queued.filter(~rivals).union(
            _with_word_offsets(rows.filter(rivals), before)
        )

    left = F.greatest(F.least(source["last_words"] - F.col(before), size), F.lit(0))
    last_epoch = (
        F.when(draw < source["last_draw"], size)
        .when(draw == source["last_draw"], left)
        .otherwise(0)
    )
    results = {"source_size": source["source_size"], "target": source["target"]}
    return queued.withColumns(
        results | {"taken": source["epochs"] * size + last_epoch}
    ).drop(name, before)


def expand_mix(taken: DataFrame) -> DataFrame:
    """The mix itself: each row once for every ``epoch`` that takes words from it, so none without words.

    The one copy per source in which the budget runs out has its ``text`` and ``size`` cut after that word.
    """
    epochs = F.expr(
        "if(taken > 0, sequence(0, cast((taken - 1) div size AS int)), array())"
    )
    rows = taken.withColumn("epoch", F.explode(epochs))
    words = F.least(F.col("size"), F.col("taken") - F.col("epoch") * F.col("size"))
    spaced_words = F.regexp_extract_all(
        "text", F.lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    opening = F.concat_ws("", F.slice(spaced_words, 1, words.cast("int")))
    return rows.withColumns(
        {
            "text": F.when(words < F.col("size"), opening).otherwise(F.col("text")),
            "size": words,
        }
    )


def _with_word_offsets(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with the words of their source's earlier rows in a last column ``name``, however many are equal.

    They line up by a hash of all their columns, so chance orders only rows that cannot be told apart.
    """
    packed = rows.select("source", "size", F.struct("*").alias("row"))
    order = {
        "content": F.xxhash64(F.col("row").cast("string")),
        "turn": F.monotonically_increasing_id(),
    }
    with lean_staging(rows.sparkSession) as stage:
        summed = with_sums_before(
            stage(packed.withColumns(order)), ["source"], list(order), ["size"], stage
        )
        return materialise(summed.select("row", "size_before")).select(
            "row.*", F.col("size_before").alias(name)
        )


def _allocate_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int, stage: Stage
) -> DataFrame:
    """Resharing the excess ends with every source at its limit or at one common level per unit of weight.

    Sources fill up in the order of limit over weight. Supposing any number of the first to be full
    gives a level that is too low unless the number is right, so the true level is the highest.
    """
    positive = weights.filter("weight > 0 AND NOT isnan(weight)")
    summed = positive.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = stage(
        lookup_join(sizes, summed, ["source"], "left").withColumn(
            "room", F.col("source_size") * max_epochs
        )
    )
    size, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    filling = sources.filter("weight IS NOT NULL").withColumn(
        "full_at", F.expr("room / weight")
    )
    ordered = with_sums_before(
        filling, [], ["full_at", "source"], ["room", "weight"], stage
    )
    open_weight = F.greatest(F.lit(weight) - F.col("weight_before"), F.col("weight"))
    level = ordered.agg(
        F.max((F.lit(share * (size or 0)) - F.col("room_before")) / open_weight)
    ).first()[0]
    target = F.least(
        F.col("room").cast("double"), F.coalesce("weight", F.lit(0.0)) * (level or 0.0)
    )
    return sources.select("source", "source_size", target.alias("target"))
