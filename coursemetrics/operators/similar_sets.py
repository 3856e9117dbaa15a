"""Set similarity self-join that uses prefix filtering to avoid comparing every pair with a common element."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.operators.joins import lookup_join
from coursemetrics.operators.ordered import with_preceding_aggregates
from coursemetrics.storage.workspace import materialise

_EPSILON = 1e-9

# The join on element is salted, with one bucket per this many sets containing the element.
_SETS_PER_BUCKET = 1000


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Find the pairs of sets whose Jaccard similarity is at least ``threshold``.

    Takes ``(set, element)`` rows and returns ``(set_a, set_b, size_a, size_b, overlap)``.

    With elements sorted by ascending frequency, two such sets must share an element in their prefixes
    (Xiao et al. 2008, "Efficient similarity joins for near duplicate detection"). Generating candidates
    from prefixes alone misses no pair and skips the elements that occur in nearly all sets. Candidates
    are verified with theta sketches, which are exact up to 4096 elements and approximate above that.
    """
    members = materialise(members.select("set", "element").distinct())
    sets = materialise(
        members.groupBy("set").agg(
            F.count("*").alias("size"),
            F.theta_sketch_agg(F.xxhash64("element")).alias("sketch"),
        )
    )
    with_frequency = lookup_join(
        members, members.groupBy("element").count(), ["element"]
    ).withColumn("hash", F.xxhash64("element"))
    ranked = with_preceding_aggregates(
        with_frequency,
        ["set"],
        ["count", "hash", "element"],
        F.expr("count * 256 + (hash >> 56)"),
        {"before": F.lit(1)},
    )
    # ``left`` counts this element and those after it: an upper bound on the intersection if this is the first match.
    prefixes = materialise(
        ranked.filter("count > 1")
        .join(sets.select("set", "size"), "set")
        .selectExpr(
            "element",
            "size",
            "set",
            "size - before AS left",
            f"ceil(count / {_SETS_PER_BUCKET}) AS lanes",
        )
        .filter(f"left >= {threshold} * size - {_EPSILON}")
    )
    min_overlap_ratio = threshold / (1 + threshold)
    smaller = prefixes.filter(f"left >= {2 * min_overlap_ratio} * size - {_EPSILON}")
    larger = prefixes.withColumn("lane", F.expr("explode(sequence(0L, lanes - 1))"))
    candidates = (
        smaller.withColumn("lane", F.expr("pmod(xxhash64(set), lanes)"))
        .alias("s")
        .join(larger.alias("l"), ["element", "lane"])
        .filter(
            f"(s.size, s.set) < (l.size, l.set) AND least(s.left, l.left) >= {min_overlap_ratio} * (s.size + l.size) - {_EPSILON}"
        )
        .selectExpr("least(s.set, l.set) AS set_a", "greatest(s.set, l.set) AS set_b")
        .distinct()
    )
    return (
        candidates.join(sets.toDF("set_a", "size_a", "sketch_a"), "set_a")
        .join(sets.toDF("set_b", "size_b", "sketch_b"), "set_b")
        .withColumn(
            "shared",
            F.expr(
                "least(theta_sketch_estimate(theta_intersection(sketch_a, sketch_b)), size_a, size_b)"
            ),
        )
        .selectExpr(
            "set_a",
            "set_b",
            "size_a",
            "size_b",
            "shared / (size_a + size_b - shared) AS overlap",
        )
        .filter(F.col("overlap") >= threshold)
    )
