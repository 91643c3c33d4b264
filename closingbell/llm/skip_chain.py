"""A skip-chain conditional random field (Sutton and McCallum, 2004).

Tokens are nodes with hashed features. Chain edges connect adjacent tokens, and skip edges connect
similar tokens at any distance. The resulting graph has cycles, so both training and inference
estimate the marginals with loopy belief propagation.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closingbell.llm.descent import minimize_with_adam
from closingbell.llm.words import sorted_distinct

_MAX_SWEEPS = 50
_TOLERANCE = 0.02
_MIN_TEXTS = 10
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Graph:
    """A token graph in which each node has a row in `features` and a text index in `owners`.

    `edges` has one array per edge type, holding the earlier and later endpoints. Within an edge
    type, a node appears at most once on each side.
    """

    features: np.ndarray
    owners: np.ndarray
    edges: tuple[np.ndarray, ...]


@dataclass(frozen=True)
class SkipChainCRF:
    """CRF log potentials: unary by feature and label, pairwise by edge type and endpoint labels.

    `by_feature` has a row for each of the sorted `features`, plus a final row for unknown features.
    """

    features: np.ndarray
    by_feature: np.ndarray
    by_edge: np.ndarray

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label at each node."""
        return _softmax(self._propagate(_index_features(graph, self.features))[0]).T

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return log beliefs by label and node, and messages in both directions per edge type.

        A node resends messages only after its belief changes, so converged regions are skipped
        and each text's result is independent of the other texts in the graph.
        """
        beliefs = sum(
            self.by_feature.take(rows, axis=0) for rows in graph.features.T
        ).T.copy()
        messages = [
            np.zeros((2, len(beliefs), endpoints.shape[1]), beliefs.dtype)
            for endpoints in graph.edges
        ]
        is_active = np.ones(len(graph.owners), bool)
        for _ in range(_MAX_SWEEPS):
            changed = np.zeros_like(is_active)
            for endpoints, incoming, log_potentials in zip(
                graph.edges, messages, self.by_edge
            ):
                for source, target, potentials in (
                    (0, 1, np.exp(log_potentials).T),
                    (1, 0, np.exp(log_potentials)),
                ):
                    active_edges = np.flatnonzero(is_active[endpoints[source]])
                    cavity = (
                        beliefs[:, endpoints[source, active_edges]]
                        - incoming[source][:, active_edges]
                    )
                    new_messages = np.log(potentials @ _softmax(cavity))
                    delta = new_messages - incoming[target][:, active_edges]
                    incoming[target][:, active_edges] = new_messages
                    beliefs[:, endpoints[target, active_edges]] += delta
                    changed[endpoints[target, active_edges]] |= (
                        np.abs(delta).max(axis=0) > _TOLERANCE
                    )
            if not changed.any():
                break
            is_active = changed
        return beliefs, messages

    def _slopes(
        self, graph: Graph, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the negative log-likelihood: expected minus observed counts."""
        beliefs, messages = self._propagate(graph)
        residuals = _softmax(beliefs)
        residuals[labels, np.arange(len(labels))] -= 1
        feature_ids = graph.features.ravel()
        features_per_node = graph.features.shape[1]
        feature_grads = [
            np.bincount(
                feature_ids, row.repeat(features_per_node), len(self.by_feature)
            )
            for row in residuals
        ]
        edge_grads = []
        for endpoints, incoming, log_potentials in zip(
            graph.edges, messages, self.by_edge
        ):
            left_probs, right_probs = (
                _softmax(beliefs[:, endpoints[side]] - incoming[side])
                for side in (0, 1)
            )
            potentials = np.exp(log_potentials)
            normalizers = (left_probs * (potentials @ right_probs)).sum(axis=0)
            expected = (left_probs / normalizers) @ right_probs.T * potentials
            np.subtract.at(expected, tuple(labels[endpoints]), 1)
            edge_grads.append(expected)
        return np.column_stack(feature_grads), np.array(edge_grads)


def fit_crf(graph: Graph, labels: np.ndarray, n_labels: int) -> SkipChainCRF:
    """Fit a CRF by L2-regularised maximum likelihood, ignoring features seen in very few texts."""
    unique_features, feature_ids = np.unique(graph.features, return_inverse=True)
    text_feature_ids = (
        sorted_distinct((graph.owners[:, None] << 32 | feature_ids).ravel())
        & 0xFFFFFFFF
    )
    features = unique_features[
        np.bincount(text_feature_ids, minlength=len(unique_features)) >= _MIN_TEXTS
    ]
    graph, n_edge_rows = _index_features(graph, features), len(graph.edges) * n_labels

    def unpack_weights(weights: np.ndarray) -> SkipChainCRF:
        edge_weights = weights[:n_edge_rows].reshape(-1, n_labels, n_labels)
        return SkipChainCRF(features, weights[n_edge_rows:], edge_weights)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        feature_grads, edge_grads = unpack_weights(weights)._slopes(graph, labels)
        feature_grads[-1] = 0
        return (
            np.vstack([edge_grads.reshape(-1, n_labels), feature_grads])
            + _L2_PENALTY * weights
        )

    initial_weights = np.zeros((n_edge_rows + len(features) + 1, n_labels), np.float32)
    return unpack_weights(
        minimize_with_adam(compute_gradient, initial_weights, steps=60, rate=0.4)
    )


def _index_features(graph: Graph, features: np.ndarray) -> Graph:
    """Return the graph with each feature replaced by its row index in `SkipChainCRF.by_feature`."""
    rows = pc.index_in(graph.features.ravel("F"), pa.array(features)).fill_null(
        len(features)
    )
    return replace(
        graph, features=rows.to_numpy().reshape(graph.features.shape, order="F")
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits = np.ascontiguousarray(logits)
    weights = np.exp(logits - logits.max(axis=0))
    return weights / weights.sum(axis=0)
