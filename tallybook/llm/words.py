"""Arrow helpers for splitting text into words and running expensive work once per distinct word, not per occurrence."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 4 << 20
_WORDS_PER_CALL = 8192
_MEMO_WORDS = 400_000
_MAX_CACHED_WORD_BYTES = 48


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks whose ``column`` holds a few megabytes, or one large value. Values are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // _CHUNK_BYTES, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_binary(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Pack each segment of ``values`` into one binary value, which Spark transfers far more cheaply than an array."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def unpack_binary(packed: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values packed by ``pack_binary``."""
    packed = packed.cast(pa.binary())
    byte_offsets = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset :][
        : len(packed) + 1
    ]
    values = np.frombuffer(packed.buffers()[2], np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return (byte_offsets - byte_offsets[0]) // values.itemsize, values


def drop_empty_words(words: pa.ListArray) -> pa.ListArray:
    non_empty = pc.binary_length(words.values).to_numpy() > 0
    offsets = words.offsets.to_numpy()
    return to_list_array(
        offsets - np.searchsorted(np.flatnonzero(~non_empty), offsets),
        words.values.filter(non_empty),
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into non-empty words on ASCII whitespace. A null text yields an empty list."""
    return drop_empty_words(
        pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    )


def split_before_spaces(texts: pa.Array) -> pa.ListArray:
    """Split each text before every run of spaces, preserving all characters. A null text yields an empty list."""
    offsets, data = unpack_binary(texts.fill_null(""), "u1")
    is_space = data == ord(" ")
    is_boundary = np.append(is_space, True)
    is_boundary[1:-1] &= ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_list_array(
        np.searchsorted(boundaries, offsets),
        pack_binary(boundaries, data).view(pa.string()),
    )


def concat_by_text(words: pa.ListArray, per_word: pa.ListArray) -> pa.ListArray:
    """Concatenate the per-word lists into one list per text."""
    return to_list_array(
        per_word.offsets.to_numpy()[words.offsets.to_numpy()], per_word.values
    )


def segment_sum(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` along the first axis. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


class WordCache:
    """Memoises ``compute``, a function from an array of words to an array of results, calling it only on cache misses.

    The cache holds a bounded number of short words and evicts the least frequently used. Caching never changes a result.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)
        self._uses = np.zeros(0, np.int64)

    def __call__(self, words: pa.Array) -> pa.Array:
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        distinct_words = encoded.dictionary
        indices = encoded.indices[num_cached:]
        batch_starts = range(num_cached, len(distinct_words), _WORDS_PER_CALL)
        new_results = [
            self._compute(distinct_words.slice(start, _WORDS_PER_CALL))
            for start in batch_starts
        ]
        results = pa.concat_arrays([self._results, *new_results])

        counts = np.bincount(indices.to_numpy(), minlength=len(distinct_words))
        counts[:num_cached] += self._uses
        keep_mask = (
            pc.binary_length(distinct_words).to_numpy() <= _MAX_CACHED_WORD_BYTES
        )
        keep_mask[
            np.argsort(
                ~np.minimum(counts * keep_mask, 255).astype(np.uint8), kind="stable"
            )[_MEMO_WORDS:]
        ] = False
        self._words, self._results, self._uses = (
            distinct_words.filter(keep_mask),
            results.filter(keep_mask),
            counts[keep_mask],
        )
        return results.take(indices)
