"""A small bidirectional gated recurrent unit (GRU) network for byte-level sequence labelling.

Batches are laid out as (step, feature, sequence), so each gate is one contiguous block and a step
costs two matrix products for the whole batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# The symbol that pads a sequence after its last byte. It has no label.
PAD_ID = 256


class _StepActivations(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


class GRUDirection(NamedTuple):
    """The weights for one GRU direction, or their gradients.

    A step's inputs are the rows [state, byte embedding, 1, reset state]. ``gates`` maps all but the
    last block to the reset and update gates; ``proposal`` maps all but the first to the candidate
    hidden state.
    """

    embedding: np.ndarray
    gates: np.ndarray
    proposal: np.ndarray
    output: np.ndarray

    def steps(self, symbols: np.ndarray) -> Iterator[_StepActivations]:
        """Yield activations from a zero initial state. Each step overwrites the same buffers."""
        hidden = len(self.proposal)
        batch_size = symbols.shape[1]
        sizes = (self.gates.shape[1] + hidden, 2 * hidden, hidden, hidden)
        step = _StepActivations(
            *(np.zeros((size, batch_size), self.gates.dtype) for size in sizes)
        )
        inputs, gates, proposal, state = step
        inputs[-hidden - 1] = 1
        gate_weights = -2 * self.gates
        proposal_weights = -2 * self.proposal
        for step_symbols in symbols:
            inputs[:hidden] = state
            self.embedding.take(
                step_symbols, axis=1, out=inputs[hidden : -hidden - 1], mode="clip"
            )
            _scaled_neg_sigmoid_inplace(
                np.matmul(gate_weights, inputs[:-hidden], out=gates), 1
            )
            np.multiply(gates[:hidden], state, out=inputs[-hidden:])
            # Compute tanh via the sigmoid; np.tanh takes twice as long on many processors.
            _scaled_neg_sigmoid_inplace(
                np.matmul(proposal_weights, inputs[hidden:], out=proposal), 2
            )
            proposal -= 1
            state -= proposal
            state *= gates[hidden:]
            state += proposal
            yield step

    def gradients(
        self,
        symbols: np.ndarray,
        activations: list[_StepActivations],
        d_logits: np.ndarray,
    ) -> GRUDirection:
        """Backpropagate the logit gradients through time."""
        hidden = len(self.proposal)
        grads = GRUDirection(*map(np.zeros_like, self))
        d_state = np.zeros_like(activations[0].state)
        d_embedded = np.empty((len(self.embedding), *symbols.shape), d_state.dtype)
        for t in reversed(range(len(activations))):
            inputs, gates, proposal, state = activations[t]
            h_prev = inputs[:hidden]
            reset = gates[:hidden]
            update = gates[hidden:]
            grads.output[...] += d_logits[t] @ state.T
            d_state += self.output.T @ d_logits[t]

            d_proposal = d_state * (1 - update) * (1 - proposal**2)
            grads.proposal[...] += d_proposal @ inputs[hidden:].T
            d_proposal_inputs = self.proposal.T @ d_proposal
            d_reset_state = d_proposal_inputs[-hidden:]

            d_gates = np.concatenate(
                [d_reset_state * h_prev, d_state * (h_prev - proposal)]
            )
            d_gates *= 2 * gates * (1 - gates)
            grads.gates[...] += d_gates @ inputs[:-hidden].T
            d_gate_inputs = self.gates.T @ d_gates

            d_embedded[:, t] = (
                d_gate_inputs[hidden:-1] + d_proposal_inputs[: -hidden - 1]
            )
            d_state = d_state * update + d_reset_state * reset + d_gate_inputs[:hidden]
        for row, values in zip(grads.embedding, d_embedded):
            row += np.bincount(symbols.ravel(), values.ravel(), PAD_ID + 1)
        return grads


@dataclass(frozen=True)
class BiGRU:
    """A bidirectional GRU that sums the forward and backward logits at every position."""

    forward: GRUDirection
    backward: GRUDirection

    @classmethod
    def random(
        cls, labels: int, hidden: int, embedded: int, rng: np.random.Generator
    ) -> BiGRU:
        """Create a network with randomly initialized weights."""

        def init_weights(rows: int, columns: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, (rows, columns)).astype(np.float32)

        def init_direction() -> GRUDirection:
            input_size = hidden + embedded + 1
            return GRUDirection(
                init_weights(embedded, PAD_ID + 1, 0.5),
                init_weights(2 * hidden, input_size, 0.5 * input_size**-0.5),
                init_weights(hidden, input_size, input_size**-0.5),
                init_weights(labels, hidden, hidden**-0.5),
            )

        return cls(init_direction(), init_direction())

    def weights(self) -> list[np.ndarray]:
        """Return all weight arrays, in the same order as `gradients`."""
        return [*self.forward, *self.backward]

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Map symbols of shape (step, sequence) to probabilities as (step, label, sequence)."""
        return self._read_out(
            self.forward.steps(symbols), self.backward.steps(symbols[::-1])
        )

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean per-byte cross-entropy against each sequence's label."""
        fwd_steps, bwd_steps = (
            [_StepActivations(*map(np.copy, step)) for step in steps]
            for steps in (
                self.forward.steps(symbols),
                self.backward.steps(symbols[::-1]),
            )
        )
        d_logits = self._read_out(fwd_steps, bwd_steps)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        is_byte = symbols != PAD_ID
        d_logits *= (is_byte / is_byte.sum())[:, None]
        return [
            *self.forward.gradients(symbols, fwd_steps, d_logits),
            *self.backward.gradients(symbols[::-1], bwd_steps, d_logits[::-1]),
        ]

    def train(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], rates: np.ndarray
    ) -> None:
        """Take one Adam step for each learning rate, clipping the global gradient norm to 1."""
        moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in self.weights()
        ]
        for step, (rate, batch) in enumerate(zip(rates, batches), 1):
            grads = self.gradients(*batch)
            grad_norm = np.sqrt(sum((grad**2).sum() for grad in grads))
            bias_corrected_rate = rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for param, grad, (exp_avg, exp_avg_sq) in zip(
                self.weights(), grads, moments
            ):
                grad /= max(1, grad_norm)
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
                param -= bias_corrected_rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)

    def _read_out(
        self,
        fwd_steps: Iterable[_StepActivations],
        bwd_steps: Iterable[_StepActivations],
    ) -> np.ndarray:
        logits = np.stack([self.forward.output @ step.state for step in fwd_steps])
        for step_logits, step in zip(logits[::-1], bwd_steps):
            step_logits += self.backward.output @ step.state
            step_logits -= step_logits.max(axis=0)
            np.exp(step_logits, out=step_logits)
            step_logits /= step_logits.sum(axis=0)
        return logits


def _scaled_neg_sigmoid_inplace(values: np.ndarray, scale: int) -> None:
    """Replace each x with ``scale / (1 + exp(x))`` in place."""
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    np.divide(scale, values, out=values)
