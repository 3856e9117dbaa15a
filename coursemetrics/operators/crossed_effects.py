"""Distributed ridge regression on two crossed factors of any cardinality, such as students and quizzes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.operators.joins import lookup_join
from coursemetrics.storage.workspace import materialise, stage_and_observe, staging


def fit_item_effects(
    observations: DataFrame,
    item_keys: Sequence[str],
    person_col: str,
    value_col: str,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Return each item's observation count ``n``, ``raw_mean``, and ``adjusted_mean`` for an average person.

    The model is ``value = overall mean + person effect + item effect``, fitted by least squares with
    an L2 ``penalty`` on the effects. Given the item effects, the optimal person effects are shrunken
    means, which leaves a diagonally dominant system in the item effects alone. Its row sums
    (``margin``) bound both the spectrum, which enables Chebyshev iteration, and the remaining error,
    which guarantees that each result is within ``tolerance`` of the exact solution.
    """
    item_keys = list(item_keys)
    with staging(observations.sparkSession) as stage:
        df, overall_mean = stage_and_observe(
            stage,
            observations.selectExpr(*item_keys, person_col, f"{value_col} AS value"),
            F.avg("value"),
        )
        mean = F.lit(overall_mean or 0.0)

        def sum_person_effects(contributions: DataFrame) -> DataFrame:
            """Compute each person's shrunken mean ``contribution`` and sum it over each item's observations."""
            shrunken_mean = F.sum("contribution") / (F.count("*") + penalty)
            person_effects = contributions.groupBy(person_col).agg(
                shrunken_mean.alias("shrunken")
            )
            return (
                lookup_join(df, person_effects, [person_col])
                .groupBy(*item_keys)
                .agg(F.sum("shrunken").alias("passed_back"))
            )

        state, eigenvalue_lower_bound = stage_and_observe(
            stage,
            df.groupBy(*item_keys)
            .agg(F.count("*").alias("n"), F.avg("value").alias("raw_mean"))
            .join(
                sum_person_effects(df.withColumn("contribution", F.lit(1.0))), item_keys
            )
            .selectExpr(
                *item_keys,
                "n",
                "raw_mean",
                f"n + {penalty} - passed_back AS margin",
                "0D AS effect",
                "0D AS step",
            ),
            F.min(F.col("margin") / (F.col("n") + penalty)),
        )
        residual = F.col("n") * (F.col("raw_mean") - mean) - F.expr(
            f"passed_back + (n + {penalty}) * effect"
        )
        correction = F.expr(f"residual / (n + {penalty})")
        for momentum, step_size in _chebyshev_weights(eigenvalue_lower_bound or 0.5):
            partial_residuals = lookup_join(df, state, item_keys).withColumn(
                "contribution", F.expr("value - effect") - mean
            )
            evaluated = (
                state.join(sum_person_effects(partial_residuals), item_keys)
                .withColumn("residual", residual)
                .drop("passed_back")
            )
            evaluated, error_bound = stage_and_observe(
                stage, evaluated, F.expr("zeroifnull(max(abs(residual) / margin))")
            )
            if error_bound <= tolerance:
                adjusted_mean = (mean + F.col("effect") + correction).alias(
                    "adjusted_mean"
                )
                return materialise(
                    evaluated.select(*item_keys, "n", "raw_mean", adjusted_mean)
                )
            updated = evaluated.withColumn(
                "step", momentum * F.col("step") + step_size * correction
            )
            state = updated.withColumn("effect", F.expr("effect + step")).drop(
                "residual"
            )


def _chebyshev_weights(lower_bound: float):
    """Yield ``(momentum, step_size)`` pairs indefinitely for eigenvalues between ``lower_bound`` and 1."""
    centre = (1 + lower_bound) / 2
    radius = (1 - lower_bound) / 2
    ratio = radius / centre
    yield 0.0, 1 / centre
    while True:
        prev_ratio = ratio
        ratio = 1 / (2 * centre / radius - ratio)
        yield ratio * prev_ratio, 2 * ratio / radius
