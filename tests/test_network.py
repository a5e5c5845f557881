import tracemalloc
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from faresift.learners import network
from faresift.learners.backprop import LOSSES, OPTIMIZERS, LocalTrainer, apply_gradients
from faresift.learners.blocks import Block
from faresift.learners.models import NetworkModel, forward_margin, sigmoid
from faresift.learners.network import EmbeddingNetwork, Network
from faresift.learners.stacking import StackedEnsemble
from faresift.operators.dealing import ShardOffset
from faresift.plans.preparation import prepare
from faresift.queries import scoring, training
from faresift.runtime import create_small_dataframe
from faresift.schema import TICKET_SPEC
from faresift.sources.folders import Folder
from tests import brute_force
from tests.tables import TOY_SPEC, read, write_toy_tickets


def make_toy_batch(size=16):
    rng = np.random.default_rng(0)
    codes = rng.integers((7, 3), size=(size, 2))
    numeric = rng.normal(size=(size, 2))
    return codes, numeric, ((codes[:, 0] % 2 == 0) & (numeric[:, 0] > -0.5)).astype(int)


@pytest.mark.parametrize("batch_norm", [False, True])
@pytest.mark.parametrize("activation", ["relu", "tanh", "sigmoid"])
@pytest.mark.parametrize("kind", LOSSES)
def test_gradients_match_finite_differences(activation, batch_norm, kind):
    arch = Network((5, 4), activation, batch_norm=batch_norm, loss=kind).architecture(
        (7, 3), 2
    )
    rng = np.random.default_rng(9)
    batch = make_toy_batch()
    parameters = {
        name: p + rng.normal(0, 0.1, p.shape) for name, p in arch.initial(1).items()
    }

    def evaluate():
        return arch.gradients(parameters, batch, np.random.default_rng(2))

    loss, gradients, rows = evaluate()
    for name, gradient in gradients.items():
        for idx in np.ndindex(gradient.shape):
            param_idx = (0, rows[idx[0]], idx[1]) if name == "embeddings" else (0, *idx)
            parameters[name][param_idx] += 1e-7
            numerical_gradient = (evaluate()[0] - loss) / 1e-7 / len(batch[0])
            parameters[name][param_idx] -= 1e-7
            assert gradient[idx] == pytest.approx(numerical_gradient, abs=1e-5)


@pytest.mark.parametrize("optimizer", OPTIMIZERS)
def test_each_optimizer_fits_network_that_scores_with_batch_norm_folded(optimizer):
    arch = Network((16,), dropout=0.0, first_dropout=0.0, batch_norm=True).architecture(
        (7, 3), 2
    )
    parameters = arch.initial(1)
    batch = make_toy_batch(200)
    rng = np.random.default_rng(0)
    for step in range(1, 600):
        _, gradients, rows = arch.gradients(parameters, batch, rng)
        learning_rate = 0.01 if optimizer == "adam" else 0.5
        apply_gradients(parameters, gradients, rows, optimizer, learning_rate, step)
    margin = forward_margin(
        arch.inputs(parameters, *batch[:2]), arch.layers(parameters), "relu"
    )
    assert ((margin > 0) == batch[2]).mean() > 0.95


def test_training_resumes_from_last_epoch_checkpoint(spark, tmp_path):
    data = prepare(spark, write_toy_tickets(tmp_path), tmp_path, spec=TOY_SPEC).data
    learner = EmbeddingNetwork(units=(8,), epochs=4, batch_size=16, sync_steps=8)
    checkpoint_dir = Folder(spark, tmp_path)
    table = data.rows.toArrow()
    uninterrupted = learner.fit(data, checkpoint_dir / "whole")
    replace(learner, epochs=2).fit(data, checkpoint_dir / "stopped")
    resumed = learner.fit(data, checkpoint_dir / "stopped")
    assert np.array_equal(resumed.model.score(table), uninterrupted.model.score(table))
    history = resumed.tables["loss_history"].collect()
    assert history == uninterrupted.tables["loss_history"].collect()
    assert history[-1].train_loss < history[0].train_loss
    assert uninterrupted.model.embeddings["colour"][1].shape == (9, 4)


def test_sync_round_reads_rows_once_and_averages_embeddings_over_updating_blocks():
    learner = Network((4,), batch_size=2)
    arch = learner.architecture([5000], 0)
    initial = arch.initial(1)

    def train_block(*codes):
        inputs = (np.c_[list(codes)], np.empty((3, 0)))
        copies = {"copies": np.ones(3, int)}
        block = Block(
            inputs, np.array([0, 1, 1]), copies, {"copies": ShardOffset(0, 6)}
        )
        broadcast = SimpleNamespace(value=initial)
        return dict(
            network._train_local_steps(learner, arch, broadcast, (0, 0, 1), block)
        )

    def average_embeddings(*updates):
        keys = {key for update in updates for key in update}
        sums = {
            key: network._sum_updates([u[key] for u in updates if key in u])
            for key in keys
        }
        return network._average_parameters(sums, initial)["embeddings"][0]

    first = train_block(0, 1, 4999)
    second = train_block(1, 2, 2)
    assert first["loss"][1] == 3 and first[0].rows.tolist() == [0, 1]
    merged = average_embeddings(first, second)
    per_block = (average_embeddings(first), average_embeddings(second))
    unchanged = initial["embeddings"][0, 3]
    expected = [
        per_block[0][0],
        (per_block[0][1] + per_block[1][1]) / 2,
        per_block[1][2],
        unchanged,
    ]
    assert np.allclose(merged[:4], expected, rtol=0, atol=1e-7)
    assert not np.allclose(
        merged[4999], initial["embeddings"][0, 4999], rtol=0, atol=1e-5
    )


@pytest.mark.parametrize("every", [1, 10])
def test_combiner_flags_only_majority_fraud_vote_patterns(spark, tmp_path, every):
    # Synthetic (ticket count, fraud count) for each vote pattern.
    counts = {(0, 0, 0): (16_000, 300), (0, 1, 0): (600, 150), (1, 1, 0): (800, 520)}
    rows = [
        (*votes, int(i < n_fraud))
        for votes, (n, n_fraud) in counts.items()
        for i in range(0, n, every)
    ]
    schema = "row_id bigint, a int, b int, c int, fraud int, copies int"
    votes_df = create_small_dataframe(
        spark, [(i, *row, 1) for i, row in enumerate(rows)], schema
    )
    combiner = StackedEnsemble().combiner
    checkpoint_dir = Folder(spark, tmp_path)
    arch, parameters, _ = combiner.train(
        votes_df, len(rows), {}, ["a", "b", "c"], checkpoint_dir
    )
    scores = sigmoid(
        forward_margin(np.array(list(counts)), arch.layers(parameters), "relu")
    )
    assert scores[0] < 0.1 < scores[1] < 0.5 < scores[2]
    # The random 10% validation holdout shifts the fraud rates, so smaller samples need more tolerance.
    assert np.allclose(
        scores, [n_fraud / n for n, n_fraud in counts.values()], atol=0.01 * every**0.5
    )


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_saved_network_matches_reference_forward_pass(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    tickets, embedded_features = read(data_dir), []
    for name in TICKET_SPEC.categorical:
        embeddings = read(data_dir, "net_embeddings").query("feature == @name")
        vectors, zeros = (
            dict(zip(embeddings.category, embeddings.embedding)),
            0 * embeddings.embedding.iloc[0],
        )
        embedded_features.append([vectors.get(value, zeros) for value in tickets[name]])
    activations = np.hstack([*embedded_features, brute_force.standardise(tickets)])
    for _, layer in (
        read(data_dir, "net_units").sort_values("unit_no").groupby("layer_no")
    ):
        pre_activations = (
            activations @ np.vstack(layer.weights).T + layer.bias.to_numpy()
        )
        activations = np.maximum(pre_activations, 0)
    scores = (
        scoring.score_saved_network(spark, data_dir)
        .toPandas()
        .set_index("row_id")
        .score
    )
    assert np.allclose(
        scores[tickets.row_id], sigmoid(pre_activations[:, 0]), rtol=0, atol=1e-12
    )


def test_learned_embeddings_cover_every_category(spark, awkward):
    vectors = training.learned_category_embeddings(spark, awkward).toPandas()
    tickets = read(awkward)
    assert set(vectors.feature) == set(TICKET_SPEC.categorical)
    for name, group in vectors.groupby("feature"):
        assert set(group.category) == set(tickets[name])
        assert np.vstack(group.embedding).shape == (len(group), max(1, len(group) // 2))


@pytest.mark.parametrize("optimizer", OPTIMIZERS)
def test_fused_update_matches_per_layer_updates(optimizer):
    arch = Network((300, 200), batch_norm=True).architecture((7, 3), 2)
    codes, numeric, labels = make_toy_batch()
    batch = (codes, np.float32(numeric), np.int8(labels))
    parameters = arch.initial(1)
    trainer = LocalTrainer(arch, parameters, optimizer, 0.01)
    for step in range(1, 4):
        loss, gradients, rows = arch.gradients(
            parameters, batch, np.random.default_rng(step)
        )
        apply_gradients(parameters, gradients, rows, optimizer, 0.01, step)
        assert trainer.step(batch, np.random.default_rng(step), step) == loss
    assert all(
        np.array_equal(trainer.parameters[name], parameters[name])
        for name in parameters
    )


def test_adam_moments_never_become_subnormal_with_zero_gradients():
    parameters = {
        "embeddings": np.empty((3, 0, 0)),
        "biases0": np.ones((3, 1), np.float32),
    }
    gradients = {"biases0": np.zeros(1, np.float32)}
    no_rows = np.empty(0, int)
    for step in range(1, 1200):
        apply_gradients(parameters, gradients, no_rows, "adam", 0.001, step)
        assert not 0 < parameters["biases0"][1, 0] < np.finfo(np.float32).tiny


def test_sparse_embedding_updates_accumulate_in_place():
    def make_update(*rows):
        states = np.ones((3, len(rows), 2), np.float32)
        weights = np.ones((len(rows), 1))
        return network._SparseEmbeddingUpdate(np.array(rows), states, weights)

    first = make_update(2048, 2050)
    partial_sum = network._sum_updates([first, make_update(2050)])
    total = network._sum_updates([partial_sum, make_update(2049, 2050)])
    assert total.states is partial_sum.states and first.weights.sum() == 2
    assert total.rows[:3].tolist() == [2048, 2049, 2050]
    assert total.states[0, :3, 0].tolist() == [1, 1, 3] and total.weights.sum() == 5


def test_batch_scoring_does_not_copy_embedding_table():
    vectors = np.random.default_rng(0).normal(size=(20_000, 50))
    embeddings = {"desk": (list(map(str, range(len(vectors)))), vectors)}
    model = NetworkModel(embeddings, (), [(np.ones((50, 1)), np.zeros(1))])
    batch = pa.table({"desk": [7, None, -1]})
    tracemalloc.start()
    scores, (_, peak_bytes) = model.score(batch), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        np.allclose(scores, [sigmoid(vectors[7].sum()), 0.5, 0.5])
        and peak_bytes < vectors.nbytes / 8
    )
