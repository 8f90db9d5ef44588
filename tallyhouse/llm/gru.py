"""A bidirectional GRU for per-byte classification, trained with backpropagation through time.

Inputs are arrays of shape (seq_len, batch_size): each time step advances many independent sequences together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The symbol used to right-pad sequences. Its embedding stays zero, so the backward hidden state is still zero when it
# reaches the last byte.
PADDING = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))


class Network(NamedTuple):
    """GRU weights. `embedding` and `recurrent` are indexed by direction, then by gate (reset, update, candidate)."""

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class _Step(NamedTuple):
    state: np.ndarray
    previous: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    proposal: np.ndarray
    carried: np.ndarray


def init_network(hidden_size: int, n_classes: int, rng: np.random.Generator) -> Network:
    """Initialize a network with small random weights."""
    embedding = rng.normal(0, 0.3, (2, 3, PADDING + 1, hidden_size))
    embedding[:, :, PADDING] = 0
    recurrent = rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size))
    output = rng.normal(0, hidden_size**-0.5, (2, n_classes, hidden_size))
    return Network(
        *(
            weights.astype(np.float32)
            for weights in (embedding, recurrent, output, np.zeros((n_classes, 1)))
        )
    )


def _forward_steps(
    network: Network, direction: int, symbols: np.ndarray
) -> Iterator[_Step]:
    embedding = network.embedding[direction]
    recurrent = network.recurrent[direction]
    state = np.zeros((symbols.shape[1], recurrent.shape[-1]), recurrent.dtype)
    for step_symbols in symbols[_DIRECTIONS[direction]]:
        input_proj = embedding.take(step_symbols, axis=1)
        hidden_proj = state @ recurrent
        reset, update = 0.5 + 0.5 * np.tanh(0.5 * (input_proj[:2] + hidden_proj[:2]))
        candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
        state, prev_state = candidate + update * (state - candidate), state
        yield _Step(state, prev_state, reset, update, candidate, hidden_proj[2])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def predict(network: Network, symbols: np.ndarray) -> np.ndarray:
    """Return class probabilities with shape (seq_len, n_classes, batch_size)."""
    logits = np.tile(network.bias, (len(symbols), 1, symbols.shape[1]))
    for direction, order in enumerate(_DIRECTIONS):
        for step_logits, step in zip(
            logits[order], _forward_steps(network, direction, symbols), strict=True
        ):
            step_logits += network.output[direction] @ step.state.T
    return _softmax(logits)


def compute_gradients(
    network: Network, symbols: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients of the mean cross-entropy over non-padding positions. `labels` has one class per sequence."""
    steps = [
        list(_forward_steps(network, direction, symbols)) for direction in range(2)
    ]
    states = [
        np.stack([step.state for step in steps[i]])[order]
        for i, order in enumerate(_DIRECTIONS)
    ]
    grad_logits = _softmax(
        network.bias + sum(network.output[i] @ states[i].mT for i in range(2))
    )
    grad_logits[:, labels, np.arange(len(labels))] -= 1
    loss_mask = symbols != PADDING
    grad_logits *= loss_mask[:, None] / loss_mask.sum()

    grads = Network(*map(np.zeros_like, network))
    grads.bias[:, 0] = grad_logits.sum(axis=(0, 2))
    for direction, order in enumerate(_DIRECTIONS):
        grads.output[direction] = (grad_logits @ states[direction]).sum(axis=0)
        grad_output = (grad_logits.mT @ network.output[direction])[order]
        grad_input, grad_recurrent = _backprop_through_time(
            steps[direction], grad_output, network.recurrent[direction]
        )
        grads.recurrent[direction] = grad_recurrent
        for gate, unit in np.ndindex(3, grad_input.shape[-1]):
            grad_by_symbol = np.bincount(
                symbols[order].ravel(),
                grad_input[:, gate, :, unit].ravel(),
                PADDING + 1,
            )
            grads.embedding[direction, gate, :, unit] = grad_by_symbol
    grads.embedding[:, :, PADDING] = 0
    return grads


def _backprop_through_time(
    steps: list[_Step], grad_output: np.ndarray, recurrent: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through one direction, returning the gradients for each step's embedded input and `recurrent`."""
    grad_input = np.empty((len(steps), 3, *grad_output.shape[1:]), recurrent.dtype)
    grad_recurrent = np.zeros_like(recurrent)
    grad_state = 0
    for t, (_, prev_state, reset, update, candidate, hidden_proj) in reversed(
        list(enumerate(steps))
    ):
        grad_state = grad_state + grad_output[t]
        grad_input[t, 2] = grad_state * (1 - update) * (1 - candidate**2)
        grad_input[t, 1] = grad_state * (prev_state - candidate) * update * (1 - update)
        grad_input[t, 0] = grad_input[t, 2] * hidden_proj * reset * (1 - reset)
        grad_hidden_proj = grad_input[t].copy()
        grad_hidden_proj[2] *= reset
        grad_recurrent += prev_state.T @ grad_hidden_proj
        grad_state = grad_state * update + (grad_hidden_proj @ recurrent.mT).sum(axis=0)
    return grad_input, grad_recurrent


def train(
    network: Network,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    n_steps: int,
    learning_rate: float = 0.03,
) -> None:
    """Train in place with Adam, using one (symbols, labels) batch per step and linear learning rate decay to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        grads = compute_gradients(network, *next(batches))
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
