"""Test the loss, gradient and Hessian of one Newton iteration against a NumPy reference."""

import numpy as np
import pytest

from flowguard.models import blocks, logistic
from flowguard.models.categories import model_terms
from tests.rows import (
    is_complete,
    random_records,
    make_records_df,
    fit_scaler,
    term_inputs,
)


def test_newton_sums_are_exact_without_full_one_hot_encoding(spark, monkeypatch):
    services = [f"port {number}" for number in range(logistic.DENSE_TERMS)]
    values = [*services, None, "unknown", *services[:2] * 20]
    records = [
        row
        | {
            "service": values[n % len(values)],
            "flag": "SF",
            "hot": n % 3,
            "land": n % 2,
        }
        for n, row in enumerate(filter(is_complete, random_records(900)))
    ]
    terms = model_terms(
        {"service": services, "flag": ["SF"], "protocol_type": ["tcp", "udp"]}
    )
    examples = make_records_df(spark, records).selectExpr(
        "*", "hot AS fold", "land AS target"
    )
    batches = blocks.pack(examples.coalesce(1), terms).toArrow().to_batches()
    scaler = fit_scaler(records)
    rng = np.random.default_rng(0)
    trials = [
        logistic._Trial(rng.normal(0, 0.2, len(terms)), scaler.scaling(), fold)
        for fold in (0, 0, 1, None)
    ]
    widths = []

    def spy_term_inputs(block, width):
        widths.append(width)
        return blocks.term_inputs(block, width)

    monkeypatch.setattr(logistic, "term_inputs", spy_term_inputs)
    sums = sum(logistic._evaluate_trials(batch, trials) for batch in batches)

    encoded = [term_inputs(row, scaler) for row in records]
    num_dense = logistic.DENSE_TERMS
    for trial, actual in zip(trials, sums):
        train_idx = [
            n for n, row in enumerate(records) if row["hot"] != trial.held_out_fold
        ]
        inputs = np.array(
            [[encoded[n].get(term, 0) for n in train_idx] for term in terms], float
        )
        target = np.array([records[n]["land"] for n in train_idx])
        probs = 1 / (1 + np.exp(-trial.weights @ inputs))
        hessian = (inputs * probs * (1 - probs)) @ inputs.T
        expected = [
            [
                len(train_idx),
                target.sum(),
                -np.log(np.where(target, probs, 1 - probs)).sum(),
            ],
            inputs @ (probs - target),
            hessian[:num_dense, :num_dense].ravel(),
            hessian.diagonal()[num_dense:],
        ]
        assert actual == pytest.approx(np.concatenate(expected), rel=1e-9, abs=1e-9)
    assert set(widths) == {blocks.DENSE_INPUTS}
