"""Interpretable logistic regression: each scaled numeric feature's effect on the odds of a problem.

The coefficients are the output here, and several features are nearly collinear. Gradient methods
need hundreds of passes over the data to converge on those; Newton's method needs about ten, each
of which aggregates the data into one small matrix.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from ordersentry.columns import TARGET
from ordersentry.functions.sql import (
    aggregate,
    posexplode_cells,
    literal_at,
    alias_expressions,
    quoted,
)
from ordersentry.kernels.logistic import LOSS_TERMS_SCHEMA, loss_terms
from ordersentry.operators.sampling import CLASSES, balanced_weight_expr
from ordersentry.sources.storage import create_local_dataframe

_MAX_ITERATIONS = 100
_STEP_TOLERANCE = 1e-4
_LOSS_PRECISION = 1e-12


def _minimise_loss(design_df: DataFrame, penalised: np.ndarray) -> np.ndarray:
    """Minimise the logistic loss plus half the squared L2 norm of the penalised coefficients."""
    num_coefs = len(penalised)

    def compute_loss_and_step(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        partial_df = design_df.mapInArrow(
            lambda batches: loss_terms(batches, coefs), LOSS_TERMS_SCHEMA
        )
        sums = (
            aggregate(partial_df.groupBy("term"), {"value": "sum(value)"})
            .toArrow()
            .sort_by("term")
        )
        (loss,), gradient, hessian = np.split(
            sums["value"].to_numpy(), [1, 1 + num_coefs]
        )
        penalised_hessian = hessian.reshape(num_coefs, num_coefs) + np.diag(penalised)
        newton_step = -np.linalg.solve(penalised_hessian, gradient + penalised * coefs)
        return loss + penalised @ coefs**2 / 2, newton_step

    best_coefs = np.zeros(num_coefs)
    best_loss, step = compute_loss_and_step(best_coefs)
    for _ in range(_MAX_ITERATIONS):
        loss, next_step = compute_loss_and_step(best_coefs + step)
        if loss > best_loss * (1 + _LOSS_PRECISION):
            step = step / 2
            continue
        best_coefs = best_coefs + step
        best_loss = loss
        step = next_step
        if np.abs(step).max() < _STEP_TOLERANCE:
            return best_coefs + step
    raise RuntimeError(f"The logistic fit did not converge in {_MAX_ITERATIONS} passes")


def compute_feature_effects(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's coefficient, odds ratio and importance in a class-balanced ridge model.

    Importance is the mean absolute contribution to the log-odds, and is null for the unpenalised
    intercept. Null inputs are treated as 0. The result is empty unless both classes are present.
    """
    feature_exprs = {name: f"coalesce(double({quoted(name)}), 0D)" for name in features}
    class_count_exprs = [f"count_if({TARGET} = {label})" for label in CLASSES]
    mean_exprs = [f"avg({expr})" for expr in feature_exprs.values()]
    negative_count, positive_count, *means = df.selectExpr(
        *class_count_exprs, *mean_exprs
    ).first()
    if not negative_count or not positive_count:
        schema = "term string, coefficient double, odds_ratio double, importance double"
        return create_local_dataframe(df.sparkSession, [], schema)

    terms = {**feature_exprs, "intercept": "1D"}
    weight = balanced_weight_expr(TARGET, {0: negative_count, 1: positive_count})
    design_df = df.selectExpr(TARGET, f"{weight} AS _weight", *alias_expressions(terms))
    fitted_coefs = _minimise_loss(
        design_df, penalised=np.array([1.0] * len(features) + [0.0])
    )

    coefficient = literal_at(fitted_coefs.tolist(), "slot", "double")
    deviation = f"abs(value - {literal_at([*means, None], 'slot', 'double')})"
    effect_exprs = {
        "term": literal_at(terms, "slot"),
        "coefficient": coefficient,
        "odds_ratio": f"exp({coefficient})",
        "importance": f"abs({coefficient}) * avg({deviation})",
    }
    unpivoted_df = df.selectExpr(posexplode_cells(terms.values(), "double"))
    return aggregate(unpivoted_df.groupBy("slot"), effect_exprs).drop("slot")
