"""Gated attention pooling over bags of instances, trained on bag-level labels only.

The model follows Ilse et al., "Attention-based deep multiple instance learning", 2018::

    h = tanh(W x + b)                            each instance
    a = softmax(w . (tanh(V h) * sigmoid(U h)))  over the instances of a bag
    score = sigmoid(c . sum(a h) + d)
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wellcast.functions.numbers import SEED
from wellcast.llm.arrays import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and Adam optimizer hyperparameters."""

    hidden_units: int = 32
    attention_units: int = 16
    steps: int = 800
    bags_per_step: int = 64
    rate: float = 0.01
    weight_decay: float = 1e-4
    seed: int = SEED


class Activations(NamedTuple):
    """Forward pass outputs. The first four have one row per instance, the last two one per bag."""

    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Gated attention network with named ``weights``. ``centre`` is subtracted from its inputs."""

    centre: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> "AttentionModel":
        """Fit by minimising bag-level log loss. With no bags, the model always predicts 0.5."""
        rng = np.random.default_rng(config.seed)
        hidden_units = config.hidden_units
        attention_units = config.attention_units

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape).astype(instances.dtype)

        model = cls(
            instances.sum(axis=0) / max(len(instances), 1),
            {
                "embed": init_weights(instances.shape[1], hidden_units),
                "embed_bias": np.zeros(hidden_units, instances.dtype),
                "content": init_weights(hidden_units, attention_units),
                "gate": init_weights(hidden_units, attention_units),
                "attend": init_weights(attention_units),
                "score": np.zeros(hidden_units, instances.dtype),
                "score_bias": np.zeros(1, instances.dtype),
            },
        )
        bag_offsets = lengths_to_offsets(bag_sizes)
        moment1 = dict.fromkeys(model.weights, 0)
        moment2 = dict.fromkeys(model.weights, 0)
        for step in range(1, config.steps + 1 if len(labels) else 0):
            bag_ids = rng.integers(len(labels), size=config.bags_per_step)
            batch = instances[concat_ranges(bag_offsets[bag_ids], bag_sizes[bag_ids])]
            lr = config.rate * min(1, 2 * (1 - step / config.steps))
            lr *= (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for name, grad in model.gradients(
                batch, bag_sizes[bag_ids], labels[bag_ids]
            ).items():
                grad = grad + config.weight_decay * model.weights[name]
                moment1[name] = 0.9 * moment1[name] + 0.1 * grad
                moment2[name] = 0.999 * moment2[name] + 0.001 * grad**2
                model.weights[name] -= (
                    lr * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
                )
        return model

    def forward(self, instances: np.ndarray, bag_sizes: np.ndarray) -> Activations:
        """Run the forward pass. Each bag must be non-empty and its instances contiguous."""
        weights = self.weights
        bag_offsets = lengths_to_offsets(bag_sizes)[:-1]
        hidden = np.tanh(
            (instances - self.centre) @ weights["embed"] + weights["embed_bias"]
        )
        content = np.tanh(hidden @ weights["content"])
        gate = _sigmoid(hidden @ weights["gate"])
        logits = (content * gate) @ weights["attend"]
        attention = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, bag_offsets), bag_sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, bag_offsets), bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * hidden, bag_offsets)
        scores = _sigmoid(pooled @ weights["score"] + weights["score_bias"])
        return Activations(hidden, content, gate, attention, pooled, scores)

    def gradients(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean bag-level log loss with respect to each weight."""
        weights = self.weights
        hidden, content, gate, attention, pooled, scores = self.forward(
            instances, bag_sizes
        )
        d_score = ((scores - labels) / len(labels)).astype(instances.dtype)
        d_instance = attention * np.repeat(d_score, bag_sizes)
        d_logit = d_instance * (
            (hidden - np.repeat(pooled, bag_sizes, axis=0)) @ weights["score"]
        )
        d_product = np.outer(d_logit, weights["attend"])
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_hidden = np.outer(d_instance, weights["score"])
        d_hidden += d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_embedding = d_hidden * (1 - hidden**2)
        return {
            "embed": (instances - self.centre).T @ d_embedding,
            "embed_bias": d_embedding.sum(axis=0),
            "content": hidden.T @ d_content,
            "gate": hidden.T @ d_gate,
            "attend": (content * gate).T @ d_logit,
            "score": pooled.T @ d_score,
            "score_bias": d_score.sum(keepdims=True),
        }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
