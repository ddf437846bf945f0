"""A single-layer causal self-attention language model in NumPy, small enough to score a full corpus.

It predicts the next token with a two-level hierarchical softmax: first a group, then a token in it
(Goodman, "Classes for Fast Maximum Entropy Training", 2001). Frequent tokens are in small groups.

In float32, the softmax exponential is approximated linearly between powers of two (Schraudolph,
"A Fast, Compact Approximation of the Exponential Function", 1999). This changes a probability by at
most 6%. Training uses the same approximation, and the probabilities still sum to one.
"""

from collections.abc import Iterable, Iterator
from math import ceil, log, sqrt
from typing import NamedTuple

import numpy as np

from lendmart.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)

# Beginning-of-sequence token. It maps to the last row of the embedding matrix.
START_TOKEN = -1

Weights = dict[str, np.ndarray]

# Logits are scaled to `_PER_NAT * logit + _ONE`. Cast to int, that is the float32 bits of exp(logit).
_PER_NAT, _ONE = 2**23 / log(2), 127.0 * 2**23
_MAX_NATS = 40
_LOWEST = _ONE - _MAX_NATS * _PER_NAT
_HIGHEST = _ONE + _MAX_NATS * _PER_NAT

# Windows per batch for attention and for scoring, chosen so that the arrays fit in the CPU cache.
_ATTENDING_WINDOWS, _SCORED_WINDOWS = 64, 1536

# Logits per matrix product. BLAS multiplies small matrices without copying them, and about twice
# as fast, provided that the right operand has contiguous rows.
_TILE_LOGITS = 52_000


class Windows(NamedTuple):
    """Context windows: `inputs`, next-token `targets`, the loss mask `counted`, and `text` index."""

    inputs: np.ndarray
    targets: np.ndarray
    counted: np.ndarray
    text: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Windows":
        return Windows(*(column[rows] for column in self))


def make_sliding_windows(
    tokens: np.ndarray, lengths: np.ndarray, context_size: int, stride: int
) -> Windows:
    """Split texts into sliding windows. Each token is scored once; overlaps only provide context."""
    overlap = context_size - stride
    windows_per_text = np.maximum(-(-(lengths - overlap) // stride), 1)
    text_ids = lengths_to_run_ids(windows_per_text)
    offsets = concat_ranges(0, windows_per_text)[:, None] * stride
    positions = np.arange(context_size)
    loss_mask = (positions < lengths[text_ids, None] - offsets) & (
        (offsets == 0) | (positions >= overlap)
    )
    text_starts = lengths_to_offsets(lengths)[:-1]
    stream = np.pad(np.insert(tokens, text_starts, START_TOKEN), (0, context_size + 1))
    rows = np.lib.stride_tricks.sliding_window_view(stream, context_size + 1)
    rows = rows[text_starts[text_ids] + text_ids + offsets[:, 0]]
    return Windows(rows[:, :-1], rows[:, 1:], loss_mask, text_ids)


def compute_group_bounds(token_counts: np.ndarray) -> np.ndarray:
    """Return group boundaries with equal sums of sqrt(count), the cheapest split (Mikolov et al., 2011)."""
    cumulative_mass = lengths_to_offsets(np.ceil(np.sqrt(token_counts)))
    num_groups = ceil(sqrt(len(token_counts)) / 2)
    return np.unique(
        np.searchsorted(
            cumulative_mass, np.linspace(0, cumulative_mass[-1], num_groups + 1)
        )
    )


def init_weights(
    token_counts: np.ndarray, hidden_size: int, context_size: int, seed: int
) -> Weights:
    """Initialize random weights whose predictions approximate the unigram distribution."""
    rng = np.random.default_rng(seed)
    bounds = compute_group_bounds(token_counts)
    group_counts = np.add.reduceat(token_counts, bounds[:-1])
    group_sizes = np.diff(bounds)

    def init_output_layer(priors: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [rng.normal(0, 0.05, (len(priors), hidden_size)), np.log(priors)]
        )

    weights = {
        "embedding": rng.normal(0, 0.3, (len(token_counts) + 1, hidden_size)),
        "query": rng.normal(0, 0.1, (hidden_size, hidden_size)),
        "value": rng.normal(0, hidden_size**-0.5, (hidden_size, hidden_size)),
        "distance": -0.1 * np.arange(context_size),
        "group": init_output_layer(group_counts / group_counts.mean()),
        "member": init_output_layer(
            token_counts / np.repeat(group_counts / group_sizes, group_sizes)
        ),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """Evaluates the model on a batch of windows."""

    def __init__(self, weights: Weights, bounds: np.ndarray, windows: Windows):
        self._weights, self._windows = weights, windows
        positions = np.arange(windows.inputs.shape[1])
        self._distance = np.abs(positions[:, None] - positions)
        self._bias = (weights["distance"] * _PER_NAT + _ONE)[self._distance]
        self._bias[positions[:, None] < positions] = -np.inf
        self._output = _HierarchicalSoftmax(weights, bounds)

    def log10_probabilities(self) -> np.ndarray:
        """Return the total log10 probability of each window's unmasked targets."""
        # Batch each text's first window separately from the later ones, which can skip the overlap.
        order = np.argsort(self._windows.counted[:, 0], kind="stable")
        window_log_probs = np.zeros(len(order))
        for rows in _pieces(order, _SCORED_WINDOWS):
            targets = _Targets(self._windows.take(rows))
            hidden = self._hidden(self._attend(targets), targets)
            log_probs = np.log(self._output.chances(hidden, targets))
            window_log_probs[rows] = np.bincount(
                targets.places // targets.per_window, log_probs, len(rows)
            )
        return window_log_probs / log(10)

    def gradients(self) -> Weights:
        """Return the gradients of the summed cross-entropy loss."""
        weights = self._weights
        targets = _Targets(self._windows)
        grads = {}
        attentions = list(self._attend(targets))
        hidden = self._hidden(attentions, targets)
        grads["group"], grads["member"], d_hidden = self._output.gradients(
            hidden, targets
        )

        # Masked positions index the last row of `d_hidden`, which is all zeros.
        rows = np.full((len(targets.inputs), targets.per_window), len(targets.places))
        rows.ravel()[targets.places] = np.arange(len(targets.places))
        batch_grads = (
            attention.gradients(d_hidden.take(batch_rows, axis=0))
            for attention, batch_rows in zip(
                attentions, _pieces(rows, _ATTENDING_WINDOWS)
            )
        )
        d_embedded, d_query, d_value, d_bias = zip(*batch_grads)

        grads["query"], grads["value"] = sum(d_query), sum(d_value)
        grads["distance"] = np.bincount(
            self._distance[targets.skipped :].ravel(), sum(d_bias)
        )
        grads["embedding"] = _sum_by_token(
            targets.inputs.ravel(),
            np.concatenate(d_embedded),
            len(weights["embedding"]),
        )
        return grads

    def _attend(self, targets: "_Targets") -> Iterator["_Attention"]:
        for inputs in _pieces(targets.inputs, _ATTENDING_WINDOWS):
            yield _Attention(self._weights, self._bias, inputs, targets.skipped)

    def _hidden(
        self, attentions: Iterable["_Attention"], targets: "_Targets"
    ) -> np.ndarray:
        """Return the hidden state at each position, with a 1 appended for the output layer's bias."""
        layer = self._weights["group"]
        hidden = np.empty(
            (len(targets.inputs), targets.per_window, layer.shape[1]), layer.dtype
        )
        for attention, batch in zip(attentions, _pieces(hidden, _ATTENDING_WINDOWS)):
            batch[..., :-1], batch[..., -1] = attention.states, 1
        return _flatten_to_2d(hidden)


class _Targets:
    """Unmasked targets sorted by token ID, so that targets in a group share one matrix product.

    `places` holds their flat indices, excluding the first `skipped` columns, which have no targets.
    """

    def __init__(self, windows: Windows):
        self.inputs = windows.inputs
        self.skipped = int(windows.counted.any(axis=0).argmax())
        loss_mask = windows.counted[:, self.skipped :]
        self.per_window = loss_mask.shape[1]
        indices = np.flatnonzero(loss_mask)
        tokens = windows.targets[:, self.skipped :].take(indices)
        order = np.argsort(tokens, kind="stable")
        self.places = indices.take(order)
        self.units = tokens.take(order)


class _Attention:
    """Masked self-attention over a batch of windows. Computes `states` from `query_start` onward.

    The value projection is applied after the weighted sum of the keys, so one transposed copy of
    the keys serves both the scores and their gradients.
    """

    def __init__(
        self, weights: Weights, bias: np.ndarray, inputs: np.ndarray, query_start: int
    ):
        self._weights = weights
        self._asking = np.s_[:, query_start:]
        self._keys = weights["embedding"].take(inputs, axis=0)
        self._turned_keys = _transpose(self._keys)
        self._askers = np.ascontiguousarray(self._keys[self._asking])
        self._queries = _matmul(self._askers, weights["query"] * _PER_NAT)
        self._odds = self._queries @ self._turned_keys
        self._odds += bias[query_start:]
        _exponentiate_in_place(self._odds.clip(0, _HIGHEST, out=self._odds).ravel())
        self._shares = 1 / (_row_sums(self._odds) + 1e-25)
        self._mixed = self._odds @ self._keys
        self._mixed *= self._shares
        self.states = _matmul(self._mixed, weights["value"])
        self.states += self._askers
        self.states.clip(-1, 1, out=self.states)

    def gradients(self, d_states: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return gradients for the input embeddings, the query and value matrices, and the bias."""
        d_states *= np.abs(self.states) < 1
        d_value = _flatten_to_2d(self._mixed).T @ _flatten_to_2d(d_states)
        d_weighted = _matmul(d_states, _transpose(self._weights["value"]))
        d_weighted *= self._shares
        d_scores = d_weighted @ self._turned_keys
        d_scores -= np.einsum("wpf,wpf->wp", d_weighted, self._mixed)[..., None]
        d_scores *= self._odds
        d_queries = d_scores @ self._keys
        d_bias = d_scores.sum(axis=0).ravel()

        d_embedded = d_scores.mT @ self._queries
        d_embedded *= 1 / _PER_NAT
        d_embedded += self._odds.mT @ d_weighted
        d_states += _matmul(d_queries, _transpose(self._weights["query"]))
        d_embedded[self._asking] += d_states
        return (
            _flatten_to_2d(d_embedded),
            _flatten_to_2d(self._askers).T @ _flatten_to_2d(d_queries),
            d_value,
            d_bias,
        )


class _HierarchicalSoftmax:
    """Two-level softmax, computed in tiles of targets that belong to the same group.

    Each group has a stacked weight matrix: the rows for all groups, then the rows for its members.
    One product thus gives the logits of both levels, which are consumed while still in cache.
    """

    def __init__(self, weights: Weights, bounds: np.ndarray):
        self._bounds = bounds
        self._groups = len(bounds) - 1
        stack_sizes = self._groups + np.diff(bounds)
        self._stacks = list(_iter_slices(lengths_to_offsets(stack_sizes)))
        self._matrix = np.concatenate(
            [
                rows
                for members in _iter_slices(bounds)
                for rows in (weights["group"], weights["member"][members])
            ]
        )
        self._layer = self._matrix * _PER_NAT
        self._layer[:, -1] += _ONE
        # Hidden states are in [-1, 1], so logits only need clipping when the weights are large.
        self._may_overflow = _row_sums(np.abs(self._matrix)).max() > _MAX_NATS
        self._steps = np.zeros((2, stack_sizes.max()), self._matrix.dtype)
        self._steps[0, : self._groups] = self._steps[1, self._groups :] = 1

    def chances(self, hidden: np.ndarray, targets: _Targets) -> np.ndarray:
        """Return the probability of each target."""
        numerators, denominators = np.empty((2, 2, len(targets.units)), hidden.dtype)
        for group, tile, target_indices in self._tiles(targets.units):
            exp_logits = self._odds(group, hidden.take(targets.places[tile], axis=0))
            np.matmul(
                self._steps[:, : len(exp_logits)], exp_logits, out=denominators[:, tile]
            )
            numerators[0, tile], numerators[1, tile] = exp_logits[
                group
            ], exp_logits.take(target_indices)
        return np.multiply(*(numerators / denominators), dtype=float)

    def gradients(
        self, hidden: np.ndarray, targets: _Targets
    ) -> tuple[np.ndarray, ...]:
        """Return gradients for the group layer, member layer and target states (plus a zero row)."""
        hidden = hidden.take(targets.places, axis=0)
        num_groups = self._groups
        d_matrix = np.zeros_like(self._matrix)
        d_hidden = np.empty((len(hidden) + 1, hidden.shape[1] - 1), hidden.dtype)
        d_hidden[-1] = 0
        for group, tile, target_indices in self._tiles(targets.units):
            states, stack = hidden[tile], self._stacks[group]
            d_logits = self._odds(group, states)
            level_masks = self._steps[:, : len(d_logits)]
            d_logits *= level_masks.T @ np.reciprocal(level_masks @ d_logits)
            d_logits[group] -= 1
            d_logits.ravel()[target_indices] -= 1
            d_matrix[stack] += d_logits @ states
            np.matmul(d_logits.T, self._matrix[stack, :-1], out=d_hidden[tile])
        d_stacks = [d_matrix[stack] for stack in self._stacks]
        d_member = np.concatenate([d_stack[num_groups:] for d_stack in d_stacks])
        return sum(d_stack[:num_groups] for d_stack in d_stacks), d_member, d_hidden

    def _tiles(self, tokens: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Yield each tile's group, its slice of the sorted `tokens`, and their flat logit indices."""
        starts, groups = [], []
        for group, group_slice in enumerate(
            _iter_slices(np.searchsorted(tokens, self._bounds))
        ):
            stack = self._stacks[group]
            tile_starts = range(
                group_slice.start,
                group_slice.stop,
                max(1, _TILE_LOGITS // (stack.stop - stack.start)),
            )
            starts += tile_starts
            groups += [group] * len(tile_starts)
        tile_bounds = np.array([*starts, len(tokens)])
        lengths = np.diff(tile_bounds)
        target_indices = concat_ranges(
            (self._groups - self._bounds[groups]) * lengths, lengths
        )
        target_indices += tokens * lengths.repeat(lengths)
        return (
            (group, tile, target_indices[tile])
            for group, tile in zip(groups, _iter_slices(tile_bounds))
        )

    def _odds(self, group: int, states: np.ndarray) -> np.ndarray:
        """Return exponentiated logits, with shape (rows in the group's stack, number of states)."""
        logits = self._layer[self._stacks[group]] @ _transpose(states)
        if self._may_overflow:
            logits.clip(_LOWEST, _HIGHEST, out=logits)
        _exponentiate_in_place(logits.ravel())
        return logits


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates a copy of the weights."""

    def __init__(self, weights: Weights, learning_rate: float):
        self.weights = {name: values.copy() for name, values in weights.items()}
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }
        self._rate, self._steps = learning_rate, 0

    def step(self, gradients: Weights) -> None:
        """Apply one update. Moments are decaying sums (10x and 100x the means); the factors cancel."""
        self._steps += 1
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment *= 0.9
            first_moment += gradient
            update = np.square(gradient)
            second_moment *= 0.99
            second_moment += update
            np.sqrt(second_moment, out=update)
            update += 0.01
            np.divide(first_moment, update, out=update)
            update *= step_size
            self.weights[name] -= update


def _pieces(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _iter_slices(bounds: np.ndarray) -> Iterator[slice]:
    return map(slice, bounds.tolist(), bounds[1:].tolist())


def _transpose(matrices: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrices.mT)


def _flatten_to_2d(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _matmul(values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_flatten_to_2d(values) @ matrix).reshape(values.shape)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum the last axis with a matrix product, which is much faster than `sum` on a short axis."""
    return (_flatten_to_2d(values) @ np.ones(values.shape[-1], values.dtype)).reshape(
        *values.shape[:-1], 1
    )


def _sum_by_token(tokens: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    order = np.argsort(tokens, kind="stable")
    tokens = tokens.take(order)
    rows = rows.take(order, axis=0)
    starts = np.flatnonzero(run_start_mask(tokens))
    # NumPy reduces column by column; viewing the data as complex sums two columns at a time.
    packed_rows = (
        rows if rows.shape[1] % 2 else rows.view(np.result_type(rows, np.complex64))
    )
    sums = np.zeros((size, rows.shape[1]), rows.dtype)
    sums[tokens[starts]] = np.add.reduceat(packed_rows, starts).view(rows.dtype)
    return sums


def _exponentiate_in_place(logits: np.ndarray) -> None:
    """Exponentiate a flat array of scaled logits, which must be between 0 and `_HIGHEST`."""
    if logits.dtype == np.float32:
        np.copyto(logits.view(np.int32), logits, casting="unsafe")
    else:
        np.exp((logits - _ONE) / _PER_NAT, out=logits)
