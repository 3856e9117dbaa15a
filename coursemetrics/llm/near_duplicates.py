"""Near-duplicate document clustering using MinHash LSH, exact pair verification and connected components.

Identical texts are deduplicated into one node. Nodes in an LSH bucket are compared in tiles of bounded size,
which emit spanning edges rather than all pairs. An oversized bucket is split across tiles that share a pivot;
nodes left outside the bucket's largest component are then compared with the whole bucket. No bucket is
truncated and no match within one is lost, yet a very large cluster of near duplicates takes linear work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemetrics.llm.frames import (
    WORD_PATTERN,
    make_batched_udf,
    lean_staging,
    text_bytes,
    text_digest,
    text_or_empty,
    join_lookup,
)
from coursemetrics.llm.keys import count_keys, bloom_prefilter
from coursemetrics.llm.minhash import MinHash
from coursemetrics.llm.stars import find_components
from coursemetrics.operators.joins import lookup_join, semi_join
from coursemetrics.session import shuffle_partitions
from coursemetrics.storage.workspace import Stage, materialise, stage_and_observe

# Soft limit on texts per tile. A long text counts once for every _SHINGLES_PER_TEXT shingles.
TILE_TEXTS = 1024
_SHINGLES_PER_TEXT = 4096

# Tiles shrink to half the average number of texts per shuffle partition, but not below this.
_MIN_TILE_TEXTS = 64


def with_components(
    docs: DataFrame, minhash: MinHash | None = None, tile_texts: int = TILE_TEXTS
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the minimum ``doc_id`` in the connected component) and ``kept``.

    ``kept`` is true where ``doc_id`` equals ``component_id``, so duplicates of a kept row are also kept. A text
    shorter than one shingle counts as a single shingle; a null text or one with no words has none and
    matches nothing. The similarity threshold is inclusive. A null id represents a component only if it
    has no other id. Matches are verified on the full shingle sets of both texts. Existing columns with
    the same names are overwritten.
    """

    def build_columns(match: Column) -> dict[str, Column]:
        min_id = F.when(match["n_shingles"] > 0, match["component_id"]).otherwise(
            F.col("doc_id")
        )
        return {
            "n_shingles": match["n_shingles"],
            "component_id": min_id,
            "kept": min_id.eqNullSafe(F.col("doc_id")),
        }

    return join_lookup(
        docs,
        text_digest(),
        _cluster_texts(docs, minhash or MinHash(), tile_texts),
        "digest",
        build_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash | None = None, tile_texts: int = TILE_TEXTS
) -> DataFrame:
    """Keep exactly one row per cluster, choosing the minimum ``doc_id``, plus all rows with no words."""
    canonical = _cluster_texts(docs, minhash or MinHash(), tile_texts).filter("leads")
    has_words = text_or_empty().rlike(WORD_PATTERN)
    rows = docs.filter(has_words).select(
        text_digest().alias("digest"), "doc_id", F.struct("*").alias("row")
    )
    deduplicated = rows.groupBy("digest").agg(
        F.expr("min_by(row, struct(isnull(doc_id), doc_id)) AS row")
    )
    return (
        deduplicated.join(canonical, "digest")
        .select("row.*")
        .union(docs.filter(~has_words))
    )


def _cluster_texts(docs: DataFrame, minhash: MinHash, tile_texts: int) -> DataFrame:
    """Return ``n_shingles`` and ``component_id`` per text ``digest``; ``leads`` flags each cluster's canonical text."""
    sketch = make_batched_udf(
        minhash.sketch, "struct<n_shingles: long, buckets: array<long>>"
    )(text_bytes())
    sketches = docs.select(
        text_digest().alias("digest"), "doc_id", sketch.alias("sketch")
    )
    distinct = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")
    )
    with lean_staging(docs.sparkSession) as stage:
        texts = stage(
            distinct.select(
                "digest",
                "doc_id",
                "sketch.*",
                F.monotonically_increasing_id().alias("node"),
            )
        )
        members = _assign_blocks(_find_candidate_buckets(texts), tile_texts, stage)
        candidates = stage(
            semi_join(
                texts.select("digest", "node"),
                members.select("node").distinct(),
                ["node"],
            )
        )
        features = stage(_compute_signatures_and_shingles(docs, candidates, minhash))
        components = find_components(
            _find_similar_pairs(_build_pivot_tiles(members), features, minhash), stage
        )
        if not members.filter("blocks > 1").isEmpty():
            components = _link_unmatched_members(
                members.filter("blocks > 1"), components, features, minhash, stage
            )

        nodes = lookup_join(texts.drop("buckets"), components, ["node"], "left")
        nodes = nodes.withColumn("component", F.coalesce("component", "node"))
        canonical = nodes.groupBy("component").agg(
            F.expr("min(struct(isnull(doc_id), doc_id, digest)) AS leader")
        )
        return materialise(
            lookup_join(nodes, canonical, ["component"]).selectExpr(
                "digest",
                "n_shingles",
                "leader.doc_id AS component_id",
                "leader.digest = digest AS leads",
            )
        )


def _find_candidate_buckets(texts: DataFrame) -> DataFrame:
    """Return members of non-singleton buckets, with the bucket's ``pivot``, ``total`` weight and ``smallest`` set size.

    Near duplicates collide in most bands, so buckets with identical members are deduplicated.
    """
    weight = F.greatest(F.col("n_shingles") / _SHINGLES_PER_TEXT, F.lit(1.0))
    members = texts.select(
        "node",
        "n_shingles",
        weight.alias("weight"),
        F.explode("buckets").alias("bucket"),
    )
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.expr("bit_xor(xxhash64(node)) AS makeup"),
        F.expr("min_by(node, xxhash64(node, bucket)) AS pivot"),
        F.expr("sum(weight) AS total"),
        F.expr("min(n_shingles) AS smallest"),
    )
    min_bucket = F.expr("min(struct(bucket, pivot, total, smallest)) AS one")
    distinct_buckets = (
        buckets.filter("size > 1").groupBy("size", "makeup").agg(min_bucket)
    )
    return lookup_join(members, distinct_buckets.select("one.*"), ["bucket"])


def _assign_blocks(members: DataFrame, tile_texts: int, stage: Stage) -> DataFrame:
    """Hash-partition each bucket into ``blocks`` and add each member's ``load`` as a fraction of a tile."""
    members, total_weight = stage_and_observe(stage, members, F.sum("weight"))
    tile_size = min(
        tile_texts,
        max(
            (total_weight or 0) // (2 * shuffle_partitions(members.sparkSession)),
            _MIN_TILE_TEXTS,
        ),
    )
    with_load = members.withColumns(
        {
            "load": F.col("weight") / tile_size,
            "blocks": F.ceil(F.col("total") / tile_size),
        }
    )
    return with_load.withColumn("block", F.expr("pmod(xxhash64(bucket, node), blocks)"))


def _compute_signatures_and_shingles(
    docs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute each candidate node's signature and full shingle set. Only texts that share a bucket need them."""
    texts = docs.select(text_digest().alias("digest"), text_bytes().alias("data"))
    texts = bloom_prefilter(texts, candidates, "digest").dropDuplicates(["digest"])
    features = make_batched_udf(
        minhash.evidence, "struct<signature: binary, shingles: binary>"
    )("data")
    return (
        texts.join(candidates, "digest")
        .select("node", features.alias("evidence"))
        .select("node", "evidence.*")
    )


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per bucket block, replicating the pivot to each so near duplicates connect across blocks."""
    return members.selectExpr(
        "bucket",
        "explode(if(node = pivot, sequence(0L, blocks - 1), array(block))) AS block",
        "0L AS lane",
        "node",
        "node AS component",
        "true AS probes",
    )


def _link_unmatched_members(
    split_members: DataFrame,
    components: DataFrame,
    features: DataFrame,
    minhash: MinHash,
    stage: Stage,
) -> DataFrame:
    """Update ``components`` by comparing members outside a bucket's largest component with all its blocks."""
    members = lookup_join(split_members, components, ["node"], "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    members = stage(members)
    sizes = members.groupBy("bucket", "component").count()
    largest = sizes.groupBy("bucket").agg(
        F.expr("max(struct(count, component)).component AS largest")
    )
    unmatched = stage(
        lookup_join(members, largest, ["bucket"]).filter("component != largest")
    )
    if unmatched.isEmpty():
        return components

    candidates = semi_join(features, members.select("node").distinct(), ["node"])
    eligible = _filter_by_shingle_overlap(
        semi_join(features, unmatched.select("node").distinct(), ["node"]),
        candidates,
        minhash,
    )
    unmatched = stage(
        lookup_join(unmatched, eligible, ["node"]).filter("smallest <= largest_partner")
    )
    if unmatched.isEmpty():
        return components
    lane_counts = unmatched.groupBy("bucket").agg(F.expr("ceil(sum(load)) AS lanes"))
    probe_side = lookup_join(unmatched, lane_counts, ["bucket"]).selectExpr(
        "bucket",
        "explode(sequence(0L, blocks - 1)) AS block",
        "pmod(xxhash64(node), lanes) AS lane",
        "node",
        "component",
        "true AS probes",
    )
    build_side = lookup_join(members, lane_counts, ["bucket"]).selectExpr(
        "bucket",
        "block",
        "explode(sequence(0L, lanes - 1)) AS lane",
        "node",
        "component",
        "false AS probes",
    )
    return find_components(
        _find_similar_pairs(probe_side.union(build_side), features, minhash).union(
            components
        ),
        stage,
    )


def _filter_by_shingle_overlap(
    unmatched: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep unmatched nodes that share at least the threshold fraction of their shingles with other candidates.

    The shared shingles must also offset those a match adds to the union, which gives ``largest_partner``,
    an upper bound on the match's set size. The filter loses no matches, and it prunes buckets whose
    members share only a common passage or template.
    """
    counts = count_keys(
        candidates.select("shingles"), lambda packed: [_unpack_shingles(packed)]
    )
    shingles = unmatched.select(
        "node",
        F.explode(make_batched_udf(_unpack_shingles, "array<long>")("shingles")).alias(
            "key"
        ),
    )
    numerator, denominator = minhash.threshold.as_integer_ratio()
    can_match = F.expr(
        f"count_if(count > 1) * {denominator} >= count(*) * {numerator} AS enough"
    )
    max_size = F.expr(
        f"count_if(count > 1) * {denominator + numerator} DIV {numerator} - count(*) AS largest_partner"
    )
    return (
        lookup_join(shingles, counts, ["key"])
        .groupBy("node")
        .agg(can_match, max_size)
        .filter("enough")
    )


def _unpack_shingles(shingles: bytes) -> np.ndarray:
    return np.frombuffer(shingles, np.int64)


def _find_similar_pairs(
    tiles: DataFrame, features: DataFrame, minhash: MinHash
) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        packed = tile["signature"].to_pylist(), tile["shingles"].to_pylist()
        index_pairs = list(
            minhash.spanning_links(
                *packed, tile["component"].to_numpy(), tile["probes"].to_numpy()
            )
        )
        edges = tile["node"].to_numpy()[np.array(index_pairs, np.int64).reshape(-1, 2)]
        return pa.table({"first": edges[:, 0], "second": edges[:, 1]})

    joined = lookup_join(tiles, features, ["node"])
    return joined.groupBy("bucket", "block", "lane").applyInArrow(
        find_tile_edges, "first long, second long"
    )
