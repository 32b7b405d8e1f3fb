"""Trained click models: storing, loading, and the mathematics of one epoch."""

import numpy as np
import pytest

from sponsorlab.operators import deepfm as DF
from sponsorlab.sources.runs import store_run, stored_run


def test_a_single_last_row_is_trained_on():
    spec = DF.Spec([("a", 3)], 1, dim=2, hidden=(4,), dropout=0.0)
    seen = []
    forward = DF.forward
    try:
        DF.forward = lambda p, spec, idx, *rest: (seen.append(len(idx)), forward(p, spec, idx, *rest))[1]
        for rows in (9, 8, 1):
            DF.adam_steps(DF.init_params(spec), spec, np.zeros((rows, 1), int), np.ones((rows, 1)), np.ones(rows), 0.01, 4,
                          np.random.default_rng(1))
    finally:
        DF.forward = forward
    assert seen == [4, 5, 4, 4, 1]


def test_steps_keep_the_precision_of_the_weights():
    spec = DF.Spec([("a", 3)], 1, dim=2, hidden=(4,), dropout=0.5)
    params = {name: value.astype(np.float32) for name, value in DF.init_params(spec).items()}
    logit, *_ = DF.forward(dict(params), spec, np.zeros((6, 1), int), np.ones((6, 1), np.float32), True, np.random.default_rng(1))
    DF.adam_steps(params, spec, np.zeros((6, 1), int), np.ones((6, 1), np.float32), np.ones(6, np.float32), 0.01, 4, np.random.default_rng(1))
    assert logit.dtype == np.float32 and {value.dtype for value in params.values()} == {np.dtype(np.float32)}


def test_gradients_match_small_changes_of_the_weights():
    spec, rng = DF.Spec([("a", 5), ("b", 4)], 2, dim=3, hidden=(6, 5), dropout=0.0), np.random.default_rng(5)
    idx = np.stack([rng.integers(0, 5, 9), 5 + rng.integers(0, 4, 9)], axis=1)
    dense, clicks = rng.normal(size=(9, 2)), np.arange(9) % 2
    params = DF.init_params(spec)

    def loss(name, cell, change):
        moved = {k: v.copy() for k, v in params.items()}
        moved[name].flat[cell] += change
        chance = DF.sigmoid(DF.forward(moved, spec, idx, dense, True)[0])
        return -np.mean(clicks * np.log(chance) + (1 - clicks) * np.log(1 - chance))

    logit, cache, *_ = DF.forward(dict(params), spec, idx, dense, True)
    gradients = DF.backward(params, spec, cache, (DF.sigmoid(logit) - clicks) / 9, dense)
    for name, gradient in gradients.items():
        slopes = [(loss(name, cell, 1e-6) - loss(name, cell, -1e-6)) / 2e-6 for cell in range(params[name].size)]
        assert np.ravel(gradient) == pytest.approx(slopes, abs=1e-7)


def test_steps_in_pieces_follow_adam(monkeypatch):
    monkeypatch.setattr(DF, "STEP_NUMBERS", 7)
    spec, rng = DF.Spec([("a", 5), ("b", 4)], 2, dim=3, hidden=(6, 5), dropout=0.0), np.random.default_rng(5)
    idx = np.stack([rng.integers(0, 5, 9), 5 + rng.integers(0, 4, 9)], axis=1)
    dense, clicks = rng.normal(size=(9, 2)), np.arange(9) % 2
    plain, stepped = DF.init_params(spec), DF.init_params(spec)
    DF.adam_steps(stepped, spec, idx, dense, clicks, 0.01, 3, np.random.default_rng(1))
    m, v = ({k: np.zeros_like(w) for k, w in plain.items()} for _ in range(2))
    order = np.random.default_rng(1).permutation(9)
    for t, rows in enumerate((order[:3], order[3:6], order[6:]), 1):
        logit, cache, *_ = DF.forward(plain, spec, idx[rows], dense[rows], True)
        for k, g in DF.backward(plain, spec, cache, (DF.sigmoid(logit) - clicks[rows]) / 3, dense[rows]).items():
            g = g.reshape(plain[k].shape)
            m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
            plain[k] = plain[k] - 0.01 * m[k] / (1 - 0.9 ** t) / (np.sqrt(v[k] / (1 - 0.999 ** t)) + 1e-8)
    assert all(stepped[k] == pytest.approx(plain[k], abs=1e-9) for k in plain)


def test_dropout_leaves_its_share_of_units():
    left = DF._kept((999, 101), 0.3, np.random.default_rng(1))
    assert left.shape == (999, 101) and left.mean() == pytest.approx(0.7, abs=0.01)


def test_weights_are_averaged_by_rows_over_shards(spark, monkeypatch):
    monkeypatch.setattr(DF, "BLOCK_NUMBERS", 7)
    spec = DF.Spec([("a", 5)], 1, dim=2, hidden=(3,), dropout=0.0)
    rows = spark.createDataFrame([(i, i % 5, float(i), float(i % 2)) for i in range(50)], "impression_id long, i0 long, d0 double, label double")
    params = DF.init_params(spec)
    # With a learning rate of 0 every shard returns what it was given, except for its batch statistics.
    averaged, loss = DF.train_epoch(rows.repartition(3), spec, params, 0.0, 8, 1)
    assert set(averaged) == set(params) and loss > 0
    for name in params:
        assert averaged[name].shape == params[name].shape
        if not name.startswith("r"):
            assert averaged[name] == pytest.approx(params[name])


def test_runs_are_made_once_and_replaced_when_stored_again(spark, tmp_path):
    made = []
    make = lambda folder: (made.append(folder), spark.range(len(made)).write.parquet(folder))
    first = stored_run(spark, "job", str(tmp_path), make)
    assert stored_run(spark, "job", f"{tmp_path}/", make) == first and made == [first]
    second = store_run(spark, "job", str(tmp_path), make)
    assert stored_run(spark, "job", str(tmp_path), make) == second != first
    assert stored_run(spark, "job", "elsewhere", make) not in (first, second)
