"""NumPy implementation of a single-layer causal self-attention language model, for use inside Spark tasks.

The output layer is a class-based softmax (Goodman, "Classes for Fast Maximum Entropy Training", 2001): the model
predicts the next token's class from the context, then splits the class probability among its tokens by corpus
frequency. Probabilities still sum to one over the whole vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_WINDOWS_PER_BATCH = 128
_MAX_LOGIT = 30.0


@dataclass(frozen=True)
class AttentionConfig:
    """Model hyperparameters.

    Each window has ``window`` input tokens. The next token is predicted at the last ``stride`` positions, and the
    earlier positions overlap the previous window.
    """

    window: int = 32
    stride: int = 24
    width: int = 16
    classes: int = 32

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError("The stride must be from 1 to the window's length.")


class SingleHeadAttention:
    """Single-head attention with a residual connection. The query and key projections are merged into one matrix.

    All trainable parameters are rows of ``weights``, whose last column holds each row's accumulated squared gradients.
    """

    def __init__(
        self,
        config: AttentionConfig,
        token_classes: np.ndarray,
        frequencies: np.ndarray,
        weights: np.ndarray,
    ):
        self.shape = config
        self._class_of = token_classes
        self._log_frequency = np.log(frequencies)
        self._class_mass = np.bincount(
            token_classes, frequencies, config.classes
        ).astype(np.float32)
        self._mask = np.tri(config.window, dtype=np.float32)[-config.stride :]
        self._rows = weights[:, :-1].astype(np.float32)
        self._energy = weights[:, -1].astype(np.float32)
        matrices = np.split(
            self._rows,
            np.cumsum([len(token_classes), config.window, config.width, config.width]),
        )
        self._embedding, self._position, self._query, self._value, self._output = (
            matrices
        )

    @staticmethod
    def initial_weights(config: AttentionConfig, vocab_size: int) -> np.ndarray:
        """Return random weights with a zeroed output layer, so the untrained model predicts the corpus frequencies."""
        num_rows = vocab_size + config.window + 2 * config.width + config.classes
        weights = np.random.default_rng(0).normal(
            0, 0.5 * config.width**-0.5, (num_rows, config.width + 1)
        )
        weights[-config.classes :], weights[:, -1] = 0, 1
        return weights

    @property
    def weights(self) -> np.ndarray:
        return np.column_stack([self._rows, self._energy])

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log-probabilities of each window's last ``stride`` tokens, given the preceding tokens."""
        targets = windows[:, -self.shape.stride :]
        exp_logits = self._forward(windows)[-1]
        lift = exp_logits.take(self._cells(self._class_of.take(targets))) / self._total(
            exp_logits
        )
        return self._log_frequency.take(targets) + np.log(lift)

    def gradient(
        self, windows: np.ndarray, loss_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the masked negative log-likelihood as (weight row indices, row gradients)."""
        classes = self._class_of.take(windows[:, -self.shape.stride :])
        class_mass = self._class_mass
        (
            inputs,
            keys,
            query_inputs,
            query,
            attention,
            attention_sum,
            context,
            hidden,
            exp_logits,
        ) = self._forward(windows)
        normalizer = self._total(exp_logits)
        # After this update the logit gradient is scale * exp_logits * class_mass. Both factors are applied to smaller matrices.
        exp_logits.ravel()[self._cells(classes)] -= normalizer / class_mass.take(
            classes
        )
        scale = np.repeat(loss_mask / normalizer, self.shape.width).reshape(
            hidden.shape
        )
        d_hidden = exp_logits @ (class_mass[:, None] * self._output)
        d_hidden *= scale
        hidden *= scale
        d_output = class_mass[:, None] * _sum_outer_products(exp_logits, hidden)

        d_context = _project(d_hidden, self._value.T)
        d_context /= attention_sum
        d_scores = d_context @ keys
        d_scores -= _row_sums(d_context * context, self.shape.window)
        d_scores *= attention
        d_query = d_scores @ inputs
        d_inputs = d_scores.mT @ query
        d_inputs += attention.mT @ d_context
        d_query_inputs = _project(d_query, self._query.T)
        d_query_inputs += d_hidden
        d_inputs[:, -self.shape.stride :] += d_query_inputs

        token_ids, d_embedding = _sum_by_id(
            windows[:, :-1], d_inputs, len(self._embedding)
        )
        row_indices = np.concatenate(
            [token_ids, np.arange(len(self._embedding), len(self._rows))]
        )
        dense_grads = [
            d_inputs.sum(axis=0),
            _sum_outer_products(query_inputs, d_query),
            _sum_outer_products(context, d_hidden),
            d_output,
        ]
        return row_indices, np.concatenate([d_embedding, *dense_grads])

    def learn(
        self, windows: np.ndarray, loss_mask: np.ndarray, learning_rate: float
    ) -> None:
        """Apply one Adagrad update."""
        row_indices, gradient = self.gradient(windows, loss_mask)
        self._energy[row_indices] = accumulator = (
            self._energy[row_indices]
            + _row_sums(gradient * gradient, 1)[:, 0] / self.shape.width
        )
        gradient *= (learning_rate / np.sqrt(accumulator))[:, None]
        self._rows[row_indices] = self._rows.take(row_indices, axis=0) - gradient

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the forward-pass activations. Attention is normalized after the weighted sum, which is cheaper."""
        inputs = self._embedding.take(windows[:, :-1], axis=0)
        inputs += self._position
        keys = inputs.mT.copy()
        query_inputs = inputs[:, -self.shape.stride :].copy()
        query = _project(query_inputs, self._query)
        attention = _clipped_exp(query @ keys)
        attention *= self._mask
        context = attention @ inputs
        attention_sum = _row_sums(attention, self.shape.width)
        context /= attention_sum
        hidden = _project(context, self._value)
        hidden += query_inputs
        exp_logits = _clipped_exp(hidden @ self._output.T.copy())
        return (
            inputs,
            keys,
            query_inputs,
            query,
            attention,
            attention_sum,
            context,
            hidden,
            exp_logits,
        )

    def _total(self, exp_logits: np.ndarray) -> np.ndarray:
        return (exp_logits.reshape(-1, self.shape.classes) @ self._class_mass).reshape(
            exp_logits.shape[:-1]
        )

    def _cells(self, classes: np.ndarray) -> np.ndarray:
        """Return the index of each target's class in the flattened ``exp_logits`` array."""
        return (
            np.arange(0, classes.size * self.shape.classes, self.shape.classes).reshape(
                classes.shape
            )
            + classes
        )


def iter_window_batches(
    offsets: np.ndarray,
    token_ids: np.ndarray,
    config: AttentionConfig,
    start_id: int,
    shuffle: bool = False,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of overlapping windows over tokenized documents, so that every token is scored exactly once.

    Each batch holds the windows' document indices, their token ids, and a mask marking which of the last ``stride``
    tokens are not padding. Documents are padded with ``start_id`` on both sides, so no window spans two documents.
    """
    lengths = np.diff(offsets)
    left_pad = config.window + 1 - config.stride
    window_counts = -(-lengths // config.stride)
    doc_indices = np.repeat(np.arange(len(lengths)), window_counts)
    window_offsets = np.cumsum(window_counts) - window_counts
    starts = np.arange(len(doc_indices)) * config.stride + doc_indices * left_pad
    remaining = (
        lengths[doc_indices]
        - (np.arange(len(doc_indices)) - window_offsets[doc_indices]) * config.stride
    )

    padded = np.full(
        len(doc_indices) * config.stride + len(lengths) * left_pad,
        start_id,
        token_ids.dtype,
    )
    shift = (
        window_offsets * config.stride
        + np.arange(1, len(lengths) + 1) * left_pad
        - offsets[:-1]
    )
    padded[np.arange(len(token_ids)) + np.repeat(shift, lengths)] = token_ids
    windows = sliding_window_view(padded, config.window + 1)
    order = (
        np.random.default_rng(len(token_ids)).permutation(len(doc_indices))
        if shuffle
        else np.arange(len(doc_indices))
    )
    for batch in np.array_split(order, -(-len(order) // _WINDOWS_PER_BATCH)):
        yield doc_indices[batch], windows[starts[batch]].astype(np.intp), np.arange(
            config.stride
        ) < remaining[batch, None]


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    if max(logits.max(), -logits.min()) > _MAX_LOGIT:
        logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
    return np.exp(logits, out=logits)


def _project(vectors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (vectors.reshape(-1, len(matrix)) @ np.ascontiguousarray(matrix)).reshape(
        vectors.shape
    )


def _row_sums(values: np.ndarray, repeats: int) -> np.ndarray:
    """Sum along the last axis, repeating each sum ``repeats`` times. On a short axis, matmul is faster than broadcasting."""
    return values @ np.ones((values.shape[-1], repeats), np.float32)


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.reshape(-1, left.shape[-1]).T @ right.reshape(-1, right.shape[-1])


def _sum_by_id(
    ids: np.ndarray, vectors: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    ids = ids.astype(np.min_scalar_type(vocab_size)).ravel()
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    group_starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    return ids[group_starts], np.add.reduceat(
        vectors.reshape(len(ids), -1).take(order, axis=0), group_starts
    )
