"""Tree-structured conditional random field (CRF) with exact inference by sum-product message passing.

Each node takes one of a small number of states. The edge potential between a node and its parent is a table over both
states and is log-linear in the node's features. Roots have a virtual parent fixed in state 0. Multiple trees are
processed as a batch, level by level.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 10


class Forest:
    """A set of trees defined by each node's `parent` index (-1 for roots) and `depth`."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray) -> None:
        self.parent = parent
        self.levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of `values` over each node and its descendants."""
        sums = values.astype(float)
        for nodes in self.levels[:0:-1]:
            np.add.at(sums, self.parent[nodes], sums[nodes])
        return sums

    def inherited(self, flags: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is flagged."""
        flags = flags.copy()
        for nodes in self.levels[1:]:
            flags[nodes] |= flags[self.parent[nodes]]
        return flags


def edge_marginals(
    forest: Forest, log_potentials: np.ndarray, max_votes: float = np.inf
) -> tuple[np.ndarray, float]:
    """Return the edge marginals, indexed by (parent state, node state, node), and the log partition function.

    The upward pass marginalises out each node's state and sends its parent the subtree's weight for each parent state.
    The downward pass multiplies the resulting conditionals by the parent's marginal to get joint probabilities.

    If a node has more than `max_votes` children, their messages are scaled to a total weight of `max_votes`. Otherwise
    the result is exact.
    """
    n_states = len(log_potentials)
    # The last column is the virtual parent of all roots, addressed by parent index -1.
    child_messages = np.zeros((n_states, len(forest.parent) + 1))
    message_weights = np.minimum(
        max_votes / np.bincount(forest.parent + 1)[forest.parent + 1], 1
    )
    message_weights[forest.parent < 0] = 1
    conditionals = []
    for nodes in reversed(forest.levels):
        scores = log_potentials.take(nodes, axis=2) + child_messages.take(nodes, axis=1)
        max_scores = scores.max(axis=1, keepdims=True)
        weights = np.exp(scores - max_scores)
        totals = weights.sum(axis=1, keepdims=True)
        conditionals.append(weights / totals)
        for state, message in enumerate((max_scores + np.log(totals))[:, 0]):
            np.add.at(
                child_messages[state],
                forest.parent[nodes],
                message * message_weights[nodes],
            )

    marginals = np.zeros_like(child_messages)
    joint = np.empty_like(log_potentials)
    marginals[0, -1] = 1
    for nodes in forest.levels:
        level_joint = joint[:, :, nodes] = (
            marginals.take(forest.parent[nodes], axis=1)[:, None] * conditionals.pop()
        )
        marginals[:, nodes] = level_joint.sum(axis=0)
    return joint, child_messages[0, -1]


def state_marginals(
    forest: Forest, features: np.ndarray, weights: np.ndarray, max_votes: float = np.inf
) -> np.ndarray:
    """Return marginal probabilities indexed by (state, node). `features` has one column per node."""
    return edge_marginals(forest, weights @ features, max_votes)[0].sum(axis=0)


def fit_weights(
    forest: Forest,
    features: np.ndarray,
    states: np.ndarray,
    n_states: int,
    l2_penalty: float,
    max_steps: int,
) -> np.ndarray:
    """Fit weights, indexed by (parent state, node state, feature), by L2-regularised maximum likelihood."""
    shape = (n_states, n_states, len(features))
    observed = np.zeros((n_states, n_states, len(states)))
    observed[np.append(states, 0)[forest.parent], states, np.arange(len(states))] = 1
    observed = (observed @ features.T).ravel()

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        joint, log_partition = edge_marginals(forest, weights.reshape(shape) @ features)
        loss = log_partition - observed @ weights + l2_penalty * weights @ weights / 2
        return loss, (joint @ features.T).ravel() - observed + l2_penalty * weights

    return _minimize_lbfgs(
        compute_loss_and_gradient, np.zeros(len(observed)), max_steps
    ).reshape(shape)


def _minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. `loss_fn` must be strictly convex and return (loss, gradient)."""
    loss, gradient = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        step, grad_delta = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
        for step, grad_delta in history:
            direction = (
                direction
                + (alphas.pop() - grad_delta @ direction / (step @ grad_delta)) * step
            )
        while (trial := loss_fn(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params
