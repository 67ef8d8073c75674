"""L2-regularized logistic regression on a few standardized features, using Newton's method.

The objective is the summed log loss plus half the sum of squared coefficients; the intercept is not
penalized. An extremely active account makes the volume features almost collinear, and MLlib's
L-BFGS then takes about fifty passes over the players. With so few features the exact Hessian is
cheap: the fit converges in under ten passes, which all cross-validation folds share.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from playtally.models.blocks import packed
from playtally.models.scaling import Scaling, fit_scalings

log = logging.getLogger(__name__)


class SingleClassError(ValueError):
    """Raised when the training data does not contain both classes."""


@dataclass(frozen=True)
class LogisticModel:
    """Coefficients for standardized features, with the scaling used to fit them."""

    scaling: Scaling
    coefficients: list[float]
    intercept: float
    converged: bool
    passes: int

    def probability(self) -> Column:
        """Return the probability of label 1 as an expression over the unscaled feature columns."""
        terms = zip(self.coefficients, self.scaling.z_scores())
        margin = " + ".join(f"{weight!r}D * {z_score}" for weight, z_score in terms)
        return expr(f"1 / (1 + exp(-({margin} + {self.intercept!r}D)))")

    def to_document(self) -> dict[str, Any]:
        """Return the model as a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> "LogisticModel":
        """Deserialize a model from the output of ``to_document``."""
        return cls(**{**document, "scaling": Scaling(**document["scaling"])})


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    subsets: Sequence[str],
    max_passes: int = 100,
    tolerance: float = 1e-6,
) -> list[LogisticModel]:
    """Fit one model of the binary ``label`` column per row subset, given as a SQL predicate.

    Rows outside a subset influence neither its scaling nor its coefficients.
    """
    solvers, scalings = [], []
    for index, moments in enumerate(fit_scalings(df, [*features, "label"], subsets)):
        if moments.deviations[-1] == 0:
            raise SingleClassError(
                "the training rows must hold both churned and retained players"
            )
        scalings.append(
            Scaling(list(features), moments.means[:-1], moments.deviations[:-1])
        )
        log_odds = np.log(moments.means[-1] / (1 - moments.means[-1]))
        solvers.append(
            _NewtonSearch(index, np.append(np.zeros(len(features)), log_odds))
        )

    subset_flags = [
        f"IF({subset}, 1, 0) AS subset_{index}" for index, subset in enumerate(subsets)
    ]
    with packed(df.selectExpr(*features, "label", *subset_flags)) as blocks:
        while active := [
            s for s in solvers if not s.converged and s.passes < max_passes
        ]:
            trials = [
                (
                    s.subset,
                    scalings[s.subset].means,
                    scalings[s.subset].divisors,
                    s.trial,
                )
                for s in active
            ]
            sums = blocks.total(partial(_loss_and_derivatives, trials=trials))
            for solver, solver_sums in zip(active, np.split(sums, len(active))):
                solver.advance(solver_sums, tolerance)

    if not all(solver.converged for solver in solvers):
        log.warning("logistic regression did not converge in %d passes", max_passes)
    return [
        LogisticModel(
            scaling, s.trial[:-1].tolist(), float(s.trial[-1]), s.converged, s.passes
        )
        for scaling, s in zip(scalings, solvers)
    ]


class _NewtonSearch:
    """Newton solver that halves the step when the loss increases. The last weight is the intercept."""

    def __init__(self, subset: int, start: np.ndarray) -> None:
        self.subset = subset
        self.best = self.trial = start
        self.best_loss = np.inf
        self.converged = False
        self.passes = 0

    def advance(self, sums: np.ndarray, tolerance: float) -> None:
        """Update the trial weights, given their unpenalized loss, gradient and Hessian."""
        num_weights = len(self.trial)
        penalty_mask = np.append(np.ones(num_weights - 1), 0.0)
        loss = sums[0] + penalty_mask @ self.trial**2 / 2
        self.passes += 1
        # Near the optimum the loss changes by less than its own rounding error.
        if loss > self.best_loss * (1 + 1e-10):
            self.trial = (self.best + self.trial) / 2
            return
        gradient = sums[1 : num_weights + 1] + penalty_mask * self.trial
        hessian = sums[num_weights + 1 :].reshape(num_weights, num_weights) + np.diag(
            penalty_mask
        )
        step = np.linalg.solve(hessian, gradient)
        self.best, self.best_loss, self.trial = self.trial, loss, self.trial - step
        self.converged = bool(np.abs(step).max() < tolerance)


def _loss_and_derivatives(block: np.ndarray, trials: list[tuple]) -> np.ndarray:
    sums = []
    for subset, means, divisors, weights in trials:
        num_features = len(means)
        rows = block[: num_features + 1, block[num_features + 1 + subset] == 1]
        x = np.column_stack(
            [(rows[:num_features].T - means) / divisors, np.ones(rows.shape[1])]
        )
        label, margin = rows[num_features], x @ weights
        softplus = np.logaddexp(0, margin)
        p_pos = np.exp(margin - softplus)
        p_neg = np.exp(-softplus)
        hessian = (x.T * p_pos * p_neg) @ x
        sums += [
            [np.sum(softplus - label * margin)],
            (p_pos - label) @ x,
            hessian.ravel(),
        ]
    return np.concatenate(sums)
