"""Influence against the same equations solved with a full matrix."""

import numpy as np
import pytest

from rxlake.plans.influence import provider_influence, rx_provider_influence


def test_scores_solve_the_equations(spark):
    random = np.random.default_rng(5)
    visits = {(int(u), int(p)) for u, p in zip(random.integers(0, 60, 220), random.zipf(1.5, 220) % 25)}
    visits |= {(100, 900), (101, 901), (101, 902)}  # one without links, and two apart from the rest
    rows = [*visits, *list(visits)[:40]]
    patients = {}
    for patient, provider in visits:
        patients.setdefault(patient, set()).add(provider)
    weights = np.zeros((903, 903))
    for some in patients.values():
        for p in some:
            for q in some - {p}:
                weights[p, q] += 1
    linked = np.flatnonzero(weights.sum(axis=0))
    matrix = weights[np.ix_(linked, linked)]
    expected = np.linalg.solve(np.eye(len(linked)) - 0.85 * matrix / matrix.sum(axis=0), np.full(len(linked), 0.15 / len(linked)))
    got = {r.provider_id: r for r in provider_influence(spark.createDataFrame(rows, "patient_id long, provider_id long")).collect()}
    assert sorted(got) == linked.tolist()
    for provider, score in zip(linked.tolist(), expected):
        r = got[provider]
        assert r.influence == pytest.approx(score, rel=1e-5)
        assert r.patients == sum(provider in some for some in patients.values())
        assert r.shared_patients == sum(provider in some and len(some) > 1 for some in patients.values())


def test_influences_add_up_to_one(spark, sf001):
    assert sum(r.influence for r in rx_provider_influence(spark, sf001).collect()) == pytest.approx(1, abs=1e-6)
    assert provider_influence(spark.createDataFrame([], "patient_id long, provider_id long")).count() == 0
