"""A bidirectional GRU (Cho et al., 2014) for per-byte classification.

    reset, update = clip(E[byte] + U h, 0, 1)
    candidate     = softsign(E[byte] + reset * (U h))
    h             = h + update * (candidate - h)

Each gate has its own slice of `E` and `U`. Clipping and softsign replace the usual sigmoid and tanh
activations, whose exponentials would dominate the runtime. Sequences are stored as array columns
and padded with `PAD`, which preserves a zero hidden state, so padding does not affect predictions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

PAD = 256
_ADAM_BETAS = 0.9, 0.99
_GRADIENT_CLIP_THRESHOLD = 1.0


class Weights(NamedTuple):
    """GRU parameters. Gate order is reset, update, candidate; direction order is forward, backward.

    `embedding` is `[gate, direction, symbol, unit]`, `recurrent` is `[gate, direction, unit, unit]`
    and `output` is `[direction, class, unit]`.
    """

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def init_weights(hidden_size: int, n_classes: int, rng: np.random.Generator) -> Weights:
    """Initialize small random weights, biasing the update gates to retain the hidden state."""
    gate_inits = [(0.5, 0.1), (0.25, 0.1), (0, 0.5)]
    embedding = np.array(
        [rng.normal(*mean_std, (2, PAD + 1, hidden_size)) for mean_std in gate_inits]
    )
    embedding[:, :, PAD] = 0
    recurrent = rng.normal(0, 0.3 / hidden_size**0.5, (3, 2, hidden_size, hidden_size))
    output = rng.normal(0, 1 / hidden_size**0.5, (2, n_classes, hidden_size))
    params = embedding, recurrent, output, np.zeros((n_classes, 1))
    return Weights(*(param.astype(np.float32) for param in params))


def predict_probabilities(weights: Weights, sequences: np.ndarray) -> np.ndarray:
    """Return class probabilities `[step, class, sequence]` for input symbols `[step, sequence]`."""
    seq_len, batch_size = sequences.shape
    logits = np.zeros((seq_len, len(weights.bias), batch_size), weights.bias.dtype)
    state = np.zeros((2, batch_size, weights.output.shape[2]), logits.dtype)
    for step, indices in enumerate(_embedding_indices(sequences)):
        state = _gru_step(weights, state, indices)[0]
        forward, backward = weights.output @ state.mT
        logits[step] += forward
        logits[seq_len - 1 - step] += backward
    return _softmax(logits + weights.bias)


def compute_loss_and_gradients(
    weights: Weights, sequences: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Compute mean cross-entropy over non-padding positions and backpropagate through time."""
    hidden_size = weights.output.shape[2]
    batch_size = len(labels)
    inputs = _embedding_indices(sequences)
    cache = [(np.zeros((2, batch_size, hidden_size), weights.bias.dtype),)]
    for indices in inputs:
        cache.append(_gru_step(weights, cache[-1][0], indices))
    states = np.stack([step[0] for step in cache])
    outputs = weights.output @ states[1:].mT
    d_logits = _softmax(outputs[:, 0] + outputs[::-1, 1] + weights.bias)
    loss_weights = ((sequences != PAD) / np.count_nonzero(sequences != PAD)).astype(
        states.dtype
    )
    loss = -np.sum(
        loss_weights * np.log(d_logits[:, labels, np.arange(batch_size)] + 1e-30)
    )
    d_logits[:, labels, np.arange(batch_size)] -= 1
    d_logits *= loss_weights[:, None]

    d_outputs = _stack_bidirectional(d_logits)
    d_states = d_outputs.mT @ weights.output
    d_embedded = np.empty((len(inputs), 3, 2, batch_size, hidden_size), states.dtype)
    d_hidden_proj = np.empty_like(d_embedded)
    d_state_next = 0
    for step in reversed(range(len(inputs))):
        _, gates, candidate_proj, candidate = cache[step + 1]
        d_state, (reset, update), d_preact = (
            d_states[step] + d_state_next,
            gates,
            d_embedded[step],
        )
        d_preact[2] = d_state * update * (1 - np.abs(candidate)) ** 2
        d_preact[1] = d_state * (candidate - states[step])
        d_preact[0] = d_preact[2] * candidate_proj
        d_preact[:2] *= (gates > 0) & (gates < 1)
        d_hidden_proj[step] = d_preact
        d_hidden_proj[step, 2] *= reset
        d_state_next = d_state * (1 - update) + (
            d_hidden_proj[step] @ weights.recurrent.mT
        ).sum(axis=0)

    indices = inputs[:, None] + 2 * (PAD + 1) * np.arange(3)[:, None, None]
    flat_indices = indices[..., None] * hidden_size + np.arange(hidden_size)
    d_embedding = np.bincount(
        flat_indices.ravel(), d_embedded.ravel(), weights.embedding.size
    )
    d_embedding = d_embedding.reshape(weights.embedding.shape).astype(states.dtype)
    d_embedding[:, :, PAD] = 0
    return float(loss), Weights(
        d_embedding,
        (states[:-1, None].mT @ d_hidden_proj).sum(axis=0),
        (d_outputs @ states[1:]).sum(axis=0),
        d_logits.sum(axis=(0, 2))[:, None],
    )


def train(
    weights: Weights,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    n_steps: int,
    learning_rate: float,
) -> None:
    """Train the weights in place with Adam, gradient clipping and linear learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    beta1, beta2 = _ADAM_BETAS
    for step in range(n_steps):
        _, gradients = compute_loss_and_gradients(weights, *next_batch())
        norm = sum(float(np.sum(gradient**2)) for gradient in gradients) ** 0.5
        step_size = (
            learning_rate * (1 - step / n_steps) * (1 - beta2 ** (step + 1)) ** 0.5
        )
        for param, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            gradient /= max(norm / _GRADIENT_CLIP_THRESHOLD, 1)
            m += (1 - beta1) * (gradient - m)
            v += (1 - beta2) * (gradient**2 - v)
            param -= step_size / (1 - beta1 ** (step + 1)) * m / (np.sqrt(v) + 1e-8)


def _stack_bidirectional(sequences: np.ndarray) -> np.ndarray:
    return np.stack([sequences, sequences[::-1]], axis=1)


def _embedding_indices(sequences: np.ndarray) -> np.ndarray:
    """Return `[step, direction, sequence]` indices into the two directions' stacked embeddings."""
    return _stack_bidirectional(sequences) + np.array([[0], [PAD + 1]])


def _gru_step(
    weights: Weights, state: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the next state `[direction, sequence, unit]` and intermediates for backpropagation."""
    preact = weights.embedding.reshape(3, 2 * (PAD + 1), -1).take(indices, axis=1)
    hidden_proj = state @ weights.recurrent
    gates, candidate = preact[:2], preact[2]
    gates += hidden_proj[:2]
    gates.clip(0, 1, out=gates)
    buffer = gates[0] * hidden_proj[2]
    candidate += buffer
    candidate /= np.add(np.abs(candidate, out=buffer), 1, out=buffer)
    np.subtract(candidate, state, out=buffer)
    buffer *= gates[1]
    return np.add(state, buffer, out=buffer), gates, hidden_proj[2], candidate


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits
