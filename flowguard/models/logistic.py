"""Logistic regression by Newton's method, fitting several configurations in shared data passes.

Spark ML's solver standardises every input to unit variance. A uniform L2 penalty then becomes very
large for rare categories, and the solver converges slowly. Newton's method is scale-invariant and
converges in about ten passes, each of which sums partial results from the tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.functions.records import attack_probability, is_attack
from flowguard.models.base import ModelError
from flowguard.models.blocks import (
    DENSE_INPUTS,
    FOLD,
    JOINED_WEIGHT,
    CATEGORY_SLICE,
    TARGET,
    pack,
    scale,
    term_inputs,
    unpack_blocks,
)
from flowguard.models.categories import (
    Categories,
    category_counts,
    collect_categories,
    model_terms,
)
from flowguard.models.detectors import LinearDetector
from flowguard.models.matrices import BIAS, Scaling
from flowguard.models.registry import FitResult
from flowguard.models.scaler import Scaler
from flowguard.models.wide import WideLinearDetector, category_term, with_joined_weight
from flowguard.schema import CATEGORICAL
from flowguard.sources.storage import cached, materialize
from flowguard.tasks import ship_module_to_executors, sum_over_batches

ship_module_to_executors(__name__)

# Rarer terms beyond this limit use a diagonal Hessian approximation. That may take more passes but
# reaches the same minimum, and stops the Hessian matrix from growing with the vocabulary.
DENSE_TERMS = 256
MAX_PASSES = 200


@dataclass(frozen=True)
class LogisticProblem:
    """Minimise the mean log loss plus `penalty` / 2 times the squared weights, excluding the bias.

    Terms with a `prior` weight are instead regularised towards it, with strength `prior_penalty`.
    """

    scaler: Scaler
    penalty: float
    held_out_fold: int | None = None
    prior: Mapping[str, float] = field(default_factory=dict)
    prior_penalty: float = 0.0

    def __post_init__(self):
        if self.penalty <= 0:
            raise ValueError(f"the penalty must be positive, got {self.penalty}")


def solve(
    records: DataFrame,
    categories: Categories,
    problems: Sequence[LogisticProblem],
    tolerance: float,
) -> list[FitResult]:
    """Fit on complete records until the expected relative improvement is at most `tolerance`.

    Problems with a held-out fold require a `fold` column in `records`.
    """
    terms = model_terms(categories)
    states = [_SearchState(problem, terms, tolerance) for problem in problems]
    with cached(
        pack(records.withColumn("target", is_attack().cast("int")), terms)
    ) as blocks_df:
        while active_states := [state for state in states if not state.converged]:
            trials = [state.trial() for state in active_states]
            shape = (len(trials), sum(_part_sizes(len(terms))))
            sums = sum_over_batches(
                blocks_df, partial(_evaluate_trials, trials=trials), shape
            )
            for state, trial_sums in zip(active_states, sums):
                state.advance(trial_sums)
    return [state.result() for state in states]


def solve_wide(
    records: DataFrame, problem: LogisticProblem, tolerance: float
) -> FitResult:
    """Like `solve`, but for any category cardinality and one problem without a prior or fold."""
    frequent_df = (
        category_counts(records).orderBy(F.desc("count"), "value").limit(DENSE_TERMS)
    )
    terms = model_terms(collect_categories(frequent_df))
    state = _SearchState(problem, terms, tolerance)
    rare_terms = _JoinedTerms(records, terms, problem.penalty)
    records = records.withColumn("target", is_attack().cast("int"))
    while not state.converged:
        trial = state.trial()
        with cached(with_joined_weight(records, rare_terms.tried())) as joined_df:
            evaluate_fn = partial(_evaluate_trials, trials=[trial])
            [sums] = sum_over_batches(
                pack(joined_df, terms), evaluate_fn, (1, sum(_part_sizes(len(terms))))
            )
            inline_model = LinearDetector(
                problem.scaler, dict(zip(terms, trial.weights.tolist()))
            )
            proposed_df, cost, gain = rare_terms.propose(joined_df, inline_model)
        rare_terms.settle(proposed_df if state.advance(sums, cost, gain) else None)
    fit = state.result()
    return replace(
        fit,
        detector=WideLinearDetector(
            fit.detector, rare_terms.table.select("term", "weight")
        ),
    )


class _JoinedTerms:
    """A table of each rare term's `weight` and `step`; both default to 0 for missing terms."""

    def __init__(self, records: DataFrame, inline_terms: Sequence[str], penalty: float):
        self.other_terms = inline_terms
        self.penalty = penalty
        empty_df = records.sparkSession.range(0)
        self.table = empty_df.selectExpr("'' AS term", "0D AS weight", "0D AS step")

    def tried(self) -> DataFrame:
        return self.table.selectExpr("term", "weight + step AS weight")

    def propose(
        self, joined_df: DataFrame, inline_model: LinearDetector
    ) -> tuple[DataFrame, float, float]:
        """Return the table to use if the trial is accepted, its L2 cost and its expected gain."""
        term = F.explode(F.array(*map(category_term, CATEGORICAL))).alias("term")
        probability = attack_probability(
            inline_model.raw_margin() + F.col("joined_weight")
        )
        num_records = joined_df.count()
        proposed_df = materialize(
            joined_df.withColumn("chance", probability)
            .select(term, "chance", "target")
            .filter(~F.col("term").isin(self.other_terms))
            .groupBy("term")
            .agg(
                (F.expr("sum(chance - target)") / num_records).alias("slope"),
                (
                    F.expr("sum(chance * (1 - chance))") / num_records + self.penalty
                ).alias("curvature"),
            )
            .join(self.tried(), "term", "left")
            .fillna(0.0)
            .withColumn(
                "step",
                -(F.col("slope") + self.penalty * F.col("weight")) / F.col("curvature"),
            )
        )
        totals_df = proposed_df.selectExpr(
            "sum(weight * weight)", "sum(curvature * step * step)"
        )
        squared_norm, gain = totals_df.first()
        return proposed_df, self.penalty * (squared_norm or 0) / 2, (gain or 0) / 2

    def settle(self, accepted_df: DataFrame | None) -> None:
        half_step_df = self.table.withColumn("step", F.col("step") / 2)
        self.table = half_step_df if accepted_df is None else accepted_df


class _Trial(NamedTuple):
    weights: np.ndarray
    scaling: Scaling
    held_out_fold: int | None


class _SearchState:
    """Optimiser state for one problem: the best weights so far and the next step to try."""

    def __init__(
        self, problem: LogisticProblem, terms: Sequence[str], tolerance: float
    ):
        self.problem = problem
        self.terms = terms
        self.tolerance = tolerance
        self.penalties = np.array(
            [0.0 if term == BIAS else problem.penalty for term in terms]
        )
        self.penalties[[term in problem.prior for term in terms]] = (
            problem.prior_penalty
        )
        self.weights = self.prior = np.array(
            [problem.prior.get(term, 0.0) for term in terms]
        )
        self.step = np.zeros(len(terms))
        self.objective = np.inf
        self.passes = 0
        self.converged = False

    def trial(self) -> _Trial:
        problem = self.problem
        return _Trial(
            self.weights + self.step, problem.scaler.scaling(), problem.held_out_fold
        )

    def advance(
        self, sums: np.ndarray, extra_cost: float = 0.0, extra_gain: float = 0.0
    ) -> bool:
        """Accept the trial and compute the next Newton step, or backtrack by halving the step.

        Joined terms add `extra_cost` to the objective and `extra_gain` to its expected decrease.
        """
        num_records, num_attacks = sums[:2]
        if not 0 < num_attacks < num_records and not self.problem.prior:
            raise ModelError("the training records lack one of the two classes")
        self.passes += 1
        if self.passes > MAX_PASSES:
            raise ModelError(f"the fit has not converged after {MAX_PASSES} passes")

        offsets = np.cumsum(_part_sizes(len(self.terms)))
        (_, _, loss), gradient, hessian, rare_diagonal = np.split(
            sums / num_records, offsets[:-1]
        )
        trial_weights = self.weights + self.step
        objective = (
            loss + self.penalties @ (trial_weights - self.prior) ** 2 / 2 + extra_cost
        )
        if not objective <= self.objective:
            self.step /= 2
            return False

        self.weights, self.objective = trial_weights, objective
        num_dense = len(self.terms) - len(rare_diagonal)
        gradient = gradient + self.penalties * (trial_weights - self.prior)
        hessian = hessian.reshape(num_dense, num_dense) + np.diag(
            self.penalties[:num_dense]
        )
        dense_step = np.linalg.solve(hessian, gradient[:num_dense])
        rare_step = gradient[num_dense:] / (rare_diagonal + self.problem.penalty)
        self.step = -np.concatenate([dense_step, rare_step])
        self.converged = (
            extra_gain - gradient @ self.step / 2 <= self.tolerance * objective
        )
        return True

    def result(self) -> FitResult:
        detector = LinearDetector(
            self.problem.scaler, dict(zip(self.terms, self.weights.tolist()))
        )
        return FitResult(detector, self.passes, float(self.objective))


def _part_sizes(num_terms: int) -> list[int]:
    """Return the lengths of the segments concatenated in a trial's vector of sums.

    In order: the record count, attack count and loss; the gradient; the Hessian of the dense
    terms; and the Hessian diagonal of the rare terms.
    """
    num_dense = min(num_terms, DENSE_TERMS)
    return [3, num_terms, num_dense * num_dense, num_terms - num_dense]


def _evaluate_trials(packed: pa.RecordBatch, trials: Sequence[_Trial]) -> np.ndarray:
    num_terms = len(trials[0].weights)
    sums = np.zeros((len(trials), sum(_part_sizes(num_terms))))
    for block in unpack_blocks(packed):
        block = block.take(np.lexsort(block[CATEGORY_SLICE]), axis=1)
        groups = groupby(
            zip(trials, sums), lambda pair: (pair[0].scaling, pair[0].held_out_fold)
        )
        for (scaling, fold), group in groups:
            train_block = (
                block
                if fold is None
                else np.compress(block[FOLD] != fold, block, axis=1)
            )
            runs = _CategoryRuns(scale(train_block, scaling), num_terms)
            for trial, trial_sums in group:
                runs.measure(trial.weights, trial_sums)
    return sums


class _CategoryRuns:
    """A scaled block, grouped into runs of consecutive records with identical categories.

    Category indicators are multiplied by per-run sums rather than by individual records, so the
    cost per record is not quadratic in the vocabulary size.
    """

    def __init__(self, block: np.ndarray, num_terms: int):
        self.terms = num_terms
        self.dense = min(num_terms, DENSE_TERMS)
        self.target = block[TARGET]
        self.joined_weight = block[JOINED_WEIGHT]
        self.inputs = term_inputs(block, DENSE_INPUTS)
        category_indices = block[CATEGORY_SLICE].astype(int)
        self.starts = np.flatnonzero(np.diff(category_indices, prepend=-1).any(axis=0))
        self.lengths = np.diff(self.starts, append=len(self.target))
        self.places = category_indices[:, self.starts]
        # Indices of the dense categories in this block, and a category-by-run indicator matrix.
        self.met = np.unique(self.places[self.places < self.dense])
        self.members = (
            (self.met[:, None, None] == self.places).any(axis=1).astype(float)
        )

    def measure(self, weights: np.ndarray, sums: np.ndarray) -> None:
        """Add this block's counts, loss, gradient and Hessian to a trial's `sums` in place."""
        offsets = np.cumsum(_part_sizes(self.terms))
        totals, gradient, hessian, rare_diagonal = np.split(sums, offsets[:-1])
        hessian = hessian.reshape(self.dense, self.dense)
        inputs = self.inputs
        target = self.target
        indices = self.met
        indicators = self.members

        margins = weights[:DENSE_INPUTS] @ inputs + self.joined_weight
        margins += np.append(weights, 0)[self.places].sum(axis=0).repeat(self.lengths)
        probs = (1 + np.tanh(margins / 2)) / 2
        residuals = probs - target
        weighted_inputs = inputs * (probs * (1 - probs))
        totals += (
            len(target),
            target.sum(),
            np.sum(np.logaddexp(0, margins) - target * margins),
        )
        gradient[:DENSE_INPUTS] += inputs @ residuals
        gradient += self._per_term(np.add.reduceat(residuals, self.starts))

        # The first input is the bias, so the first row holds each run's sum of p * (1 - p).
        run_sums = np.add.reduceat(weighted_inputs, self.starts, axis=1)
        cross_terms = indicators @ run_sums.T
        hessian[:DENSE_INPUTS, :DENSE_INPUTS] += weighted_inputs @ inputs.T
        hessian[indices, :DENSE_INPUTS] += cross_terms
        hessian[:DENSE_INPUTS, indices] += cross_terms.T
        hessian[np.ix_(indices, indices)] += (indicators * run_sums[0]) @ indicators.T
        rare_diagonal += self._per_term(run_sums[0])[self.dense :]

    def _per_term(self, run_sums: np.ndarray) -> np.ndarray:
        values = np.tile(run_sums, len(self.places))
        return np.bincount(self.places.ravel(), values, self.terms)[: self.terms]
