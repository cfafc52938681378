"""A gated-attention network that scores bags of passages, trained on bag-level labels.

Each passage is encoded by a dense layer. A gated attention head assigns passage weights that sum to
one per bag, and a logistic unit scores the weighted sum of the encodings (Ilse, Tomczak and
Welling, "Attention-based deep multiple instance learning", 2018). This lets the network learn that
a single bad passage makes a long text low quality, without passage-level labels.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from tallywick.llm.arrays import lengths_to_offsets
from tallywick.llm.passages import Bags

_ENCODING_SIZE, _ATTENTION_SIZE = 32, 16
_BAGS_PER_BATCH = 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1e-3
# Standard Adam decay rates for the first and second moments, and epsilon to avoid division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8
# Limits how much standardization can amplify features with near-zero variance in training.
_MIN_FEATURE_SCALE = 0.1


class Weights(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, num_features: int, rng: np.random.Generator) -> Self:
        """Initialize random hidden layers and a zero output layer, so every bag scores 0.5."""

        def init_layer(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        return cls(
            encoder=init_layer(num_features, _ENCODING_SIZE),
            encoder_bias=np.zeros(_ENCODING_SIZE),
            content=init_layer(_ENCODING_SIZE, _ATTENTION_SIZE),
            gate=init_layer(_ENCODING_SIZE, _ATTENTION_SIZE),
            attention=init_layer(_ATTENTION_SIZE),
            output=np.zeros(_ENCODING_SIZE),
            output_bias=np.zeros(1),
        )


class ForwardPass:
    """A forward pass of the network, with `scores` per bag and `attention` per passage."""

    def __init__(self, weights: Weights, bags: Bags) -> None:
        self._weights, self._bags = weights, bags
        self._starts = lengths_to_offsets(bags.sizes)[:-1]
        self._encoded = np.tanh(bags.features @ weights.encoder + weights.encoder_bias)
        self._content = np.tanh(self._encoded @ weights.content)
        self._gate = _sigmoid(self._encoded @ weights.gate)
        logits = (self._content * self._gate) @ weights.attention
        logits = np.exp(
            logits - self._per_passage(np.maximum.reduceat(logits, self._starts))
        )
        self.attention = logits / self._per_passage(self._per_bag(logits))
        self._pooled = self._per_bag(self.attention[:, None] * self._encoded)
        self.scores = _sigmoid(self._pooled @ weights.output + weights.output_bias)

    def gradients(self, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss between the scores and `labels`."""
        weights = self._weights
        encoded = self._encoded
        content = self._content
        gate = self._gate
        grad_output = (self.scores - labels) / len(labels)
        grad_passage = self._per_passage(grad_output) * self.attention
        grad_logits = grad_passage * (
            (encoded - self._per_passage(self._pooled)) @ weights.output
        )
        grad_product = np.outer(grad_logits, weights.attention)
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = np.outer(grad_passage, weights.output)
        grad_encoded += grad_content @ weights.content.T + grad_gate @ weights.gate.T
        grad_encoder = grad_encoded * (1 - encoded**2)
        return Weights(
            encoder=self._bags.features.T @ grad_encoder,
            encoder_bias=grad_encoder.sum(axis=0),
            content=encoded.T @ grad_content,
            gate=encoded.T @ grad_gate,
            attention=grad_logits @ (content * gate),
            output=grad_output @ self._pooled,
            output_bias=grad_output.sum(keepdims=True),
        )

    def _per_bag(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._starts)

    def _per_passage(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, self._bags.sizes, axis=0)


@dataclass(frozen=True)
class AttentionNetwork:
    """Network weights, with the mean (`centre`) and scale (`spread`) that standardize features."""

    weights: Weights
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(cls, bags: Bags, labels: np.ndarray, num_steps: int, seed: int) -> Self:
        """Train with Adam on random mini-batches, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        num_features = bags.features.shape[1]
        weights = Weights.initial(num_features, rng)
        if not len(labels):
            return cls(weights, np.zeros(num_features), np.ones(num_features))
        scale = bags.features.std(axis=0) + _MIN_FEATURE_SCALE
        network = cls(weights, bags.features.mean(axis=0, dtype=np.float64), scale)
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
        for step in range(1, num_steps + 1):
            batch_indices = rng.integers(len(labels), size=_BAGS_PER_BATCH)
            gradients = network.apply(bags.take(batch_indices)).gradients(
                labels[batch_indices]
            )
            bias_correction = np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
            step_size = _LEARNING_RATE * (1 - (step - 1) / num_steps) * bias_correction
            for param, gradient, (first_moment, second_moment) in zip(
                weights, gradients, moments
            ):
                gradient += _WEIGHT_DECAY * param
                first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
                second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
        return network

    def apply(self, bags: Bags) -> ForwardPass:
        return ForwardPass(
            self.weights, Bags((bags.features - self.centre) / self.spread, bags.sizes)
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
