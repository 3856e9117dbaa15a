"""Weighted PageRank, with one graph per group.

Teleportation and the rank of dangling nodes are distributed uniformly over a graph's nodes. Both only
scale the result, so it is enough to initialise every node to 1, propagate the damped residual
(the ``fresh`` column) until it is negligible, and normalise once at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.operators.groups import (
    MAX_ROWS_PER_TASK,
    index_nodes,
    solve_per_group,
)
from coursemetrics.operators.joins import lookup_join
from coursemetrics.storage.workspace import Stage, stage_and_observe

# Large graphs run this many iterations per job, shuffling the links only once, before each extrapolation.
_ITERATIONS_PER_JOB = 8
_RESIDUAL_COLUMNS = [f"fresh_{i}" for i in range(_ITERATIONS_PER_JOB + 1)]


def pagerank(
    links: DataFrame,
    keys: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Compute each node's ``rank``, weighted out-degree (``sent``) and weighted in-degree (``received``).

    ``links`` has columns ``(keys, source, target, weight)``, with string node IDs. Iteration stops once
    no rank grows by more than ``tolerance`` times its value.
    """
    solver_args = (list(keys), damping, tolerance)
    result_schema = "node string, sent bigint, received bigint, rank double"
    return solve_per_group(
        links,
        keys,
        partial(_solve_local, *solver_args),
        partial(_solve_distributed, *solver_args),
        result_schema,
        max_rows,
    )


def _solve_local(
    keys: list[str], damping: float, tolerance: float, links: pd.DataFrame
) -> pd.DataFrame:
    nodes, source, target = index_nodes(links, keys)
    weight = links["weight"].to_numpy()
    out_weight, in_weight = (
        np.bincount(endpoint, weight, len(nodes)).astype(np.int64)
        for endpoint in (source, target)
    )
    transition_weight = damping * weight / out_weight[source]
    rank = residual = np.ones(len(nodes))
    while (residual > tolerance * rank).any():
        residual = np.bincount(target, transition_weight * residual[source], len(nodes))
        rank = rank + residual
    nodes = nodes.assign(sent=out_weight, received=in_weight, rank=rank)
    return nodes.assign(rank=rank / nodes.groupby(keys)["rank"].transform("sum"))


def _solve_distributed(
    keys: list[str], damping: float, tolerance: float, links: DataFrame, stage: Stage
) -> DataFrame:
    node_keys = [*keys, "node"]
    endpoints = links.selectExpr(
        *keys,
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, sent, received)",
    )
    degrees = stage(
        endpoints.groupBy(*node_keys).agg(
            F.sum("sent").alias("sent"), F.sum("received").alias("received")
        )
    )
    outgoing = links.withColumnRenamed("source", "node").join(degrees, node_keys)
    # Add a zero-weight self-loop per node to carry its state between iterations.
    transitions = stage(
        outgoing.selectExpr(
            *node_keys,
            "target",
            f"double({damping}) * weight / sent AS share",
            "0D AS kept",
        ).union(degrees.selectExpr(*node_keys, "node", "0D", "1D"))
    )
    convergence_metrics = F.struct(
        F.bool_or(F.abs("fresh") > F.abs("rank") * tolerance), F.sum(F.abs("fresh"))
    )
    state = degrees.selectExpr(*node_keys, "0D AS rank", "1D AS fresh")
    unconverged = True
    while unconverged:
        iterates, baseline_norm = stage_and_observe(
            stage,
            _run_iterations(transitions, state, keys),
            F.sum(F.abs(_RESIDUAL_COLUMNS[-1])),
        )
        state, (unconverged, residual_norm) = stage_and_observe(
            stage, _extrapolate_gmres(iterates, keys), convergence_metrics
        )
        if not residual_norm <= baseline_norm:
            fallback = iterates.selectExpr(
                *node_keys,
                f"rank + {' + '.join(_RESIDUAL_COLUMNS[:-1])} AS rank",
                f"{_RESIDUAL_COLUMNS[-1]} AS fresh",
            )
            state, (unconverged, _) = stage_and_observe(
                stage, fallback, convergence_metrics
            )
    totals = state.groupBy(*keys).agg(F.expr("sum(rank + fresh) AS total"))
    ranked = lookup_join(degrees.join(state, node_keys), totals, keys)
    return ranked.selectExpr(
        *node_keys, "sent", "received", "(rank + fresh) / total AS rank"
    )


def _run_iterations(
    transitions: DataFrame, state: DataFrame, keys: list[str]
) -> DataFrame:
    """Return each node's residual after every iteration, and its ``rank`` before those residuals are added."""
    node_keys = [*keys, "node"]
    state = state.withColumnRenamed("fresh", _RESIDUAL_COLUMNS[0])
    for i in range(_ITERATIONS_PER_JOB):
        carried_cols = (
            F.expr(f"sum(kept * {name}) AS {name}")
            for name in ["rank", *_RESIDUAL_COLUMNS[: i + 1]]
        )
        next_residual = F.expr(
            f"sum(share * {_RESIDUAL_COLUMNS[i]}) AS {_RESIDUAL_COLUMNS[i + 1]}"
        )
        state = (
            transitions.join(state, node_keys)
            .groupBy(*keys, F.col("target").alias("node"))
            .agg(*carried_cols, next_residual)
        )
    return state


def _extrapolate_gmres(iterates: DataFrame, keys: list[str]) -> DataFrame:
    """Extrapolate the state with the linear combination of iterations that minimises the squared residual.

    This is restarted GMRES; see Saad and Schultz (1986). The update is exact for any weights, so poor
    weights only slow convergence.
    """
    deltas = [f"({before} - {after})" for before, after in pairwise(_RESIDUAL_COLUMNS)]
    dot_products = F.array(
        *(
            F.expr(f"sum({delta} * {other})")
            for delta in deltas
            for other in [*deltas, _RESIDUAL_COLUMNS[0]]
        )
    )

    def solve_least_squares(flat_systems: pd.Series) -> pd.Series:
        systems = (np.reshape(flat, (len(deltas), -1)) for flat in flat_systems)
        return pd.Series(
            [
                np.linalg.lstsq(system[:, :-1], system[:, -1], rcond=1e-14)[0]
                for system in systems
            ]
        )

    weights = iterates.groupBy(*keys).agg(
        F.pandas_udf(solve_least_squares, "array<double>")(dot_products).alias(
            "weights"
        )
    )

    def build_weighted_sum(terms: Sequence[str]) -> str:
        return " + ".join(f"weights[{i}] * {term}" for i, term in enumerate(terms))

    return lookup_join(iterates, weights, keys).selectExpr(
        *keys,
        "node",
        f"rank + {build_weighted_sum(_RESIDUAL_COLUMNS[:-1])} AS rank",
        f"{_RESIDUAL_COLUMNS[0]} - ({build_weighted_sum(deltas)}) AS fresh",
    )
