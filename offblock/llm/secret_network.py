"""Character-level CNN (Zhang, Zhao and LeCun 2015) that classifies a candidate secret using its context.

Characters inside and outside the candidate have separate embeddings, followed by one convolution with ReLU.
Activations are mean-pooled over the candidate to capture its randomness, and max-pooled over the full input
to detect indicative names nearby. A hidden layer combines the two. Inputs are concatenated, so none is
padded or truncated to a fixed length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from offblock.llm import arrays
from offblock.llm.secret_rules import Candidate

BATCH_SIZE = 64

_VOCAB_SIZE = 128
_EMBEDDING_DIM = 12
_KERNEL_SIZE = 5
_NUM_FILTERS = 32
_HIDDEN_DIM = 16
_LEARNING_RATE = 0.01
_POSITIONS_PER_BATCH = 64 * 1024
_SEGMENT_LENGTH = 4096
_SEGMENT_OVERLAP = 128


class Layers(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


@dataclass(frozen=True)
class CharacterNetwork:
    layers: Layers

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "CharacterNetwork":
        def init_weights(fan_in: int, *output_dims: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims))

        embedding = rng.normal(0, 0.3, (2 * _VOCAB_SIZE, _EMBEDDING_DIM))
        for char_id in range(2 * _VOCAB_SIZE):
            char = chr(char_id % _VOCAB_SIZE)
            embedding[char_id, :4] = (
                char.islower(),
                char.isupper(),
                char.isdigit(),
                char_id >= _VOCAB_SIZE,
            )
        convolution = init_weights(
            _KERNEL_SIZE * _EMBEDDING_DIM, _NUM_FILTERS
        ), np.zeros(_NUM_FILTERS)
        dense = (
            init_weights(2 * _NUM_FILTERS, _HIDDEN_DIM),
            np.zeros(_HIDDEN_DIM),
            init_weights(_HIDDEN_DIM),
            np.zeros(1),
        )
        return cls(
            Layers(
                *(
                    layer.astype(np.float32)
                    for layer in (embedding, *convolution, *dense)
                )
            )
        )

    def weights(self) -> np.ndarray:
        """Return all parameters as a flat vector."""
        return _flatten_layers(self.layers)

    def with_weights(self, weights: np.ndarray) -> "CharacterNetwork":
        """Return a network with the same architecture whose layers are views of ``weights``."""
        parts = np.split(weights, np.cumsum([layer.size for layer in self.layers])[:-1])
        return CharacterNetwork(
            Layers(
                *(part.reshape(layer.shape) for part, layer in zip(parts, self.layers))
            )
        )

    def logits(self, examples: Sequence[Candidate]) -> np.ndarray:
        """Return one logit per candidate. Very long candidates, such as encoded files, use their max segment logit."""
        segmented = [_split_into_segments(example) for example in examples]
        segments = [segment for parts in segmented for segment in parts]
        lengths = np.array([sum(map(len, segment)) for segment in segments], np.int64)
        logits = [
            _ForwardPass(self.layers, segments[batch]).logits
            for batch in arrays.portions(lengths, _POSITIONS_PER_BATCH)
        ]
        segment_offsets = arrays.lengths_to_offsets(
            np.array(list(map(len, segmented)), np.int64)
        )[:-1]
        return np.maximum.reduceat(
            np.concatenate([np.zeros(0), *logits]), segment_offsets
        )

    def gradients(self, examples: Sequence[Candidate], labels: np.ndarray) -> Layers:
        """Return per-layer gradients of the mean log loss, using each long candidate's highest-scoring segment."""
        top_segments = [
            parts[self.logits(parts).argmax() if len(parts) > 1 else 0]
            for parts in map(_split_into_segments, examples)
        ]
        lengths = np.array(
            [sum(map(len, segment)) for segment in top_segments], np.int64
        )
        batches = arrays.portions(lengths, _POSITIONS_PER_BATCH)
        batch_weights = [len(labels[batch]) / len(labels) for batch in batches]
        batch_grads = [
            _ForwardPass(self.layers, top_segments[batch]).backward(labels[batch])
            for batch in batches
        ]
        return Layers(
            *(
                sum(weight * grad for weight, grad in zip(batch_weights, grads))
                for grads in zip(*batch_grads)
            )
        )


def run_adam_period(
    network: CharacterNetwork,
    state: np.ndarray,
    examples: Sequence[Candidate],
    labels: np.ndarray,
    min_steps: int,
    period: int,
    n_periods: int,
) -> np.ndarray:
    """Run one training period of Adam (Kingma and Ba 2015) on the log loss, using every example at least once.

    ``state`` and the return value hold flat weights for ``network`` and the first and second moment estimates.
    The learning rate decays linearly to zero over ``n_periods``.
    """
    rng = np.random.default_rng(period)
    n_steps = max(min_steps, -(-len(examples) // BATCH_SIZE))
    weights, first_moment, second_moment = state = state.copy()
    network = network.with_weights(weights)
    batches = np.resize(rng.permutation(len(examples)), (n_steps, BATCH_SIZE))
    for step, batch in enumerate(batches, period * n_steps + 1):
        gradient = _flatten_layers(
            network.gradients([examples[i] for i in batch], labels[batch])
        )
        lr = (
            _LEARNING_RATE
            * (1 - (step - 1) / (n_steps * n_periods))
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        weights -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return state


def _flatten_layers(layers: Layers) -> np.ndarray:
    return np.concatenate([layer.ravel() for layer in layers])


def _split_into_segments(example: Candidate) -> list[Candidate]:
    starts = range(
        0,
        max(len(example.value) - _SEGMENT_OVERLAP, 1),
        _SEGMENT_LENGTH - _SEGMENT_OVERLAP,
    )
    return [
        example._replace(value=example.value[start : start + _SEGMENT_LENGTH])
        for start in starts
    ]


class _ForwardPass:
    """A forward pass that caches the intermediate values needed for backpropagation."""

    def __init__(self, layers: Layers, examples: Sequence[Candidate]):
        self.layers = layers
        part_lengths = np.array(
            [
                (len(e.before), len(e.value), len(e.after), _KERNEL_SIZE - 1)
                for e in examples
            ]
        )
        padding = "\0" * (_KERNEL_SIZE - 1)
        text = "".join(f"{e.before}{e.value}{e.after}{padding}" for e in examples)
        is_value = arrays.lengths_to_segment_ids(part_lengths.ravel()) % 4 == 1
        char_ids = (
            np.frombuffer(text.encode("ascii", "replace"), np.uint8)
            + _VOCAB_SIZE * is_value
        )

        self.lengths = part_lengths[:, :3].sum(axis=1)
        starts = arrays.lengths_to_offsets(self.lengths)[:-1]
        positions = arrays.concat_ranges(
            arrays.lengths_to_offsets(part_lengths.sum(axis=1))[:-1], self.lengths
        )
        self.symbols = char_ids[positions[:, None] + np.arange(_KERNEL_SIZE)]
        self.windows = layers.embedding.take(self.symbols, axis=0).reshape(
            len(positions), -1
        )
        self.active = np.maximum(self.windows @ layers.filters + layers.filter_bias, 0)
        self.shares = (
            is_value[positions] / np.repeat(part_lengths[:, 1], self.lengths)
        ).astype(self.active.dtype)[:, None]
        self.peaks = np.maximum.reduceat(self.active, starts)
        self.pooled = np.hstack(
            [np.add.reduceat(self.active * self.shares, starts), self.peaks]
        )
        self.hidden = np.tanh(self.pooled @ layers.hidden + layers.hidden_bias)
        self.logits = self.hidden @ layers.output + layers.output_bias

    def backward(self, labels: np.ndarray) -> Layers:
        grad_logits = ((arrays.sigmoid(self.logits) - labels) / len(labels)).astype(
            self.logits.dtype
        )
        grad_hidden = np.outer(grad_logits, self.layers.output) * (1 - self.hidden**2)
        grad_mean, grad_max = np.hsplit(grad_hidden @ self.layers.hidden.T, 2)
        is_max = self.active == np.repeat(self.peaks, self.lengths, axis=0)
        grad_max /= np.add.reduceat(
            is_max, arrays.lengths_to_offsets(self.lengths)[:-1], dtype=grad_max.dtype
        )
        grad_mean, grad_max = (
            np.repeat(grad, self.lengths, axis=0) for grad in (grad_mean, grad_max)
        )
        grad_conv = (grad_mean * self.shares + grad_max * is_max) * (self.active > 0)
        grad_inputs = (grad_conv @ self.layers.filters.T).reshape(-1, _EMBEDDING_DIM)
        grad_embedding = [
            np.bincount(self.symbols.ravel(), column, 2 * _VOCAB_SIZE)
            for column in grad_inputs.T
        ]
        return Layers(
            np.stack(grad_embedding, axis=1),
            self.windows.T @ grad_conv,
            grad_conv.sum(axis=0),
            self.pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            self.hidden.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )
