"""Attention-based multiple instance learning (MIL) classifier for bags of vectors.

See Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018). Each
instance passes through a single-layer encoder. Gated attention pools a bag's encodings into a
weighted sum, which is then scored. Labels are per bag, not per instance.
"""

import math
from dataclasses import dataclass

import numpy as np

from playledger.llm.ragged import Ragged

Parameters = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Layer sizes and training hyperparameters for AdamW (Adam with decoupled weight decay)."""

    encoding_size: int = 32
    attention_size: int = 16
    steps: int = 1200
    bags_per_step: int = 48
    # Budget for total vectors processed. Bags are never truncated, so large bags mean fewer steps.
    vector_budget: int = 2_000_000
    learning_rate: float = 0.01
    weight_decay: float = 0.1
    seed: int = 0

    def schedule(self, bags: Ragged) -> tuple[int, int]:
        """Return the step count and the batch size, which is capped at the number of bags."""
        if not len(bags):
            return 0, 0
        batch_size = min(self.bags_per_step, len(bags))
        max_steps = math.ceil(self.vector_budget / (batch_size * bags.lengths.mean()))
        return min(self.steps, max_steps), batch_size


@dataclass(frozen=True)
class _Activations:
    encodings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Network parameters and the mean vector used to centre the inputs."""

    parameters: Parameters
    centre: np.ndarray

    @classmethod
    def fit(
        cls, bags: Ragged, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
    ) -> "AttentionModel":
        """Train on non-empty bags labelled 0 or 1. With no bags, the model always predicts 0.5."""
        rng = np.random.default_rng(config.seed)

        def init_weights(fan_in: int, *output_dims: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims))

        params = {
            "encoder": init_weights(bags.values.shape[1], config.encoding_size),
            "encoder_bias": np.zeros(config.encoding_size),
            "content": init_weights(config.encoding_size, config.attention_size),
            "gate": init_weights(config.encoding_size, config.attention_size),
            "focus": init_weights(config.attention_size),
            "output": np.zeros(config.encoding_size),
            "output_bias": np.zeros(1),
        }
        model = cls(
            params, bags.values.sum(axis=0, dtype=float) / max(len(bags.values), 1)
        )
        first_moment = dict.fromkeys(params, 0.0)
        second_moment = dict.fromkeys(params, 0.0)
        num_steps, batch_size = config.schedule(bags)
        for step in range(1, num_steps + 1):
            batch_idx = rng.choice(len(bags), batch_size, replace=False)
            learning_rate = config.learning_rate * (1 - (step - 1) / num_steps)
            for name, grad in model.gradients(
                bags.take(batch_idx), labels[batch_idx]
            ).items():
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
                second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
                denom = np.sqrt(second_moment[name] / (1 - 0.999**step)) + 1e-8
                update = first_moment[name] / (1 - 0.9**step) / denom
                params[name] -= learning_rate * (
                    update + config.weight_decay * params[name]
                )
        return model

    def predict(self, bags: Ragged) -> tuple[np.ndarray, Ragged]:
        """Return each bag's positive-class probability and per-instance attention weights."""
        state = self._forward(bags)
        return state.scores, Ragged(state.attention, bags.offsets)

    def gradients(self, bags: Ragged, labels: np.ndarray) -> Parameters:
        """Compute the gradient of the mean cross-entropy loss with respect to each parameter."""
        params = self.parameters
        state = self._forward(bags)
        bag_idx = bags.owners()
        error = (state.scores - labels) / len(labels)
        weighted_error = error[bag_idx] * state.attention
        d_logits = weighted_error * (
            (state.encodings - state.pooled[bag_idx]) @ params["output"]
        )
        d_gated = np.outer(d_logits, params["focus"])
        d_content = d_gated * state.gate * (1 - state.content**2)
        d_gate = d_gated * state.content * state.gate * (1 - state.gate)
        d_encoding = (
            np.outer(weighted_error, params["output"])
            + d_content @ params["content"].T
            + d_gate @ params["gate"].T
        ) * (1 - state.encodings**2)
        return {
            "encoder": (bags.values - self.centre).T @ d_encoding,
            "encoder_bias": d_encoding.sum(axis=0),
            "content": state.encodings.T @ d_content,
            "gate": state.encodings.T @ d_gate,
            "focus": d_logits @ (state.content * state.gate),
            "output": error @ state.pooled,
            "output_bias": error.sum(keepdims=True),
        }

    def _forward(self, bags: Ragged) -> _Activations:
        params = self.parameters
        bag_idx = bags.owners()
        starts = bags.offsets[:-1]
        encodings = np.tanh(
            (bags.values - self.centre) @ params["encoder"] + params["encoder_bias"]
        )
        content = np.tanh(encodings @ params["content"])
        gate = _sigmoid(encodings @ params["gate"])
        logits = (content * gate) @ params["focus"]
        attention = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_idx])
        attention /= np.add.reduceat(attention, starts)[bag_idx]
        pooled = np.add.reduceat(attention[:, None] * encodings, starts)
        scores = _sigmoid(pooled @ params["output"] + params["output_bias"])
        return _Activations(encodings, content, gate, attention, pooled, scores)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
