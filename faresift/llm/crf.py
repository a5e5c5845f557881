"""A skip-chain conditional random field (Sutton and McCallum, 2004) with loopy belief propagation.

Tokens from many documents are concatenated into one sequence. Chain edges link adjacent tokens and
skip edges link distant mentions of the same word. This creates cycles, so marginals are estimated
by iterative sum-product message passing. Message and belief arrays have one row per label and one
column per token or edge.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from faresift.llm.fitting import softmax

ROUNDS = 4


class Graph(NamedTuple):
    """Token features and edges for a batch of documents.

    `features` has one row of weight indices per template; `firsts` holds document start offsets.
    Skip edge i links `hubs[i]`, a word's first mention, to `spokes[i]`, a later mention. Edges that
    share a hub are contiguous, and each token is the spoke of at most one edge.
    """

    features: np.ndarray
    firsts: np.ndarray
    hubs: np.ndarray
    spokes: np.ndarray


class _Beliefs(NamedTuple):
    """Token marginals and, per edge type, each endpoint's belief excluding the other's message."""

    tokens: np.ndarray
    chain: tuple[np.ndarray, np.ndarray]
    skip: tuple[np.ndarray, np.ndarray]


class SkipChainCrf(NamedTuple):
    """Log potentials: `unary` has shape (feature, label), `chain` and `skip` (label, label)."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def blank(cls, n_features: int, n_labels: int) -> SkipChainCrf:
        return cls(np.zeros((n_features, n_labels)), *np.zeros((2, n_labels, n_labels)))

    def marginals(self, graph: Graph) -> np.ndarray:
        return self._propagate(graph).tokens

    def gradients(self, graph: Graph, labels: np.ndarray) -> SkipChainCrf:
        """Return the Bethe negative log-likelihood gradient: expected minus observed counts."""
        beliefs = self._propagate(graph)
        one_hot = np.eye(len(self.chain))[:, labels]
        n_templates = len(graph.features)
        features = graph.features.ravel()
        errors = beliefs.tokens - one_hot
        unary_grad = [
            np.bincount(features, np.tile(e, n_templates), len(self.unary))
            for e in errors
        ]
        chain_edges = np.delete(np.arange(len(labels) - 1), graph.firsts[1:] - 1)
        chain_grad = _expected_pair_counts(
            self.chain, *(belief[:, chain_edges] for belief in beliefs.chain)
        )
        chain_grad -= one_hot[:, chain_edges] @ one_hot[:, chain_edges + 1].T
        skip_grad = (
            _expected_pair_counts(self.skip, *beliefs.skip)
            - one_hot[:, graph.hubs] @ one_hot[:, graph.spokes].T
        )
        return SkipChainCrf(np.transpose(unary_grad), chain_grad, skip_grad)

    def _propagate(self, graph: Graph) -> _Beliefs:
        scores = self.unary.take(graph.features[0], axis=0)
        for template in graph.features[1:]:
            scores += self.unary.take(template, axis=0)
        unary_probs = softmax(np.ascontiguousarray(scores.T), axis=0)
        chain_potential = np.exp(self.chain)
        skip_potential = np.exp(self.skip)
        hubs = graph.hubs
        spokes = graph.spokes
        doc_starts = graph.firsts
        is_new_hub = np.diff(hubs, prepend=-1) != 0
        hub_starts = np.flatnonzero(is_new_hub)
        hub_index = np.cumsum(is_new_hub) - 1

        skip_beliefs = unary_probs.copy()
        forward_msgs = np.ones_like(unary_probs)
        backward_msgs = np.ones_like(unary_probs)

        def compute_chain_beliefs(tokens: np.ndarray) -> np.ndarray:
            return (
                unary_probs[:, tokens]
                * forward_msgs[:, tokens]
                * backward_msgs[:, tokens]
            )

        for _ in range(ROUNDS):
            left_beliefs = (skip_beliefs * forward_msgs)[:, :-1]
            right_beliefs = (skip_beliefs * backward_msgs)[:, 1:]
            forward_msgs[:, 1:] = _normalise(chain_potential.T @ left_beliefs)
            backward_msgs[:, :-1] = _normalise(chain_potential @ right_beliefs)
            forward_msgs[:, doc_starts] = backward_msgs[:, doc_starts - 1] = 1

            spoke_beliefs = compute_chain_beliefs(spokes)
            log_msgs_to_hub = np.log(_normalise(skip_potential @ spoke_beliefs))
            hub_log_sums = np.add.reduceat(log_msgs_to_hub, hub_starts, axis=1)
            hub_beliefs = compute_chain_beliefs(hubs) * softmax(
                hub_log_sums[:, hub_index] - log_msgs_to_hub, axis=0
            )
            skip_beliefs[:, spokes] = unary_probs[:, spokes] * _normalise(
                skip_potential.T @ hub_beliefs
            )
            skip_beliefs[:, hubs[hub_starts]] = unary_probs[
                :, hubs[hub_starts]
            ] * softmax(hub_log_sums, axis=0)
        marginals = _normalise(skip_beliefs * forward_msgs * backward_msgs)
        return _Beliefs(
            marginals, (left_beliefs, right_beliefs), (hub_beliefs, spoke_beliefs)
        )


def _normalise(weights: np.ndarray) -> np.ndarray:
    weights *= 1 / weights.sum(axis=0)
    return weights


def _expected_pair_counts(
    log_potential: np.ndarray, src_beliefs: np.ndarray, dst_beliefs: np.ndarray
) -> np.ndarray:
    """Return the expected number of edges for each pair of labels."""
    potential = np.exp(log_potential)
    normalizers = (src_beliefs * (potential @ dst_beliefs)).sum(axis=0)
    return potential * ((src_beliefs / normalizers) @ dst_beliefs.T)
