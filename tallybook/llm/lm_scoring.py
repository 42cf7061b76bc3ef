"""Train a causal self-attention model on the subword ids of a full corpus, and score texts with it.

Training runs for one epoch, split into a few rounds of federated averaging (McMahan et al., 2017). In each round,
all tasks start from the same weights and train on their own partition, and Spark averages their updates. The weights
and scores therefore vary slightly with the input partitioning.

Texts are scored without truncation. Duplicate rows get the same score, empty input produces empty output, and other
columns pass through unless their names collide with an output column.
"""

from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from tiktoken import Encoding

from tallybook.llm.attention import (
    SingleHeadAttention,
    AttentionConfig,
    iter_window_batches,
)
from tallybook.llm.frames import map_column, cache_per_worker, read_tokenizer_file
from tallybook.llm.words import (
    WordCache,
    pack_binary,
    iter_chunks,
    unpack_binary,
    concat_by_text,
    split_before_spaces,
)
from tallybook.scratch import write_table

# Standard byte-level BPE pre-tokenization, but whitespace is matched one character at a time to avoid backtracking.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
)
_TOKEN_ID_DTYPE = "<u2"
_SMOOTHING = 0.1


@dataclass(frozen=True)
class AttentionModel:
    shape: AttentionConfig
    start_id: int
    class_of: np.ndarray
    frequency: np.ndarray
    weights: np.ndarray

    def share(self, df: DataFrame) -> Broadcast:
        return df.sparkSession.sparkContext.broadcast(
            (self.class_of, self.frequency, self.weights)
        )


def tokenize(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Materialise a table that replaces ``text`` with ``subwords``: byte-level BPE ids and an EOS id, two bytes each.

    The EOS id is the first id not used by the tiktoken rank file. Null or empty text encodes to just the EOS id.
    """
    ranks = _read_ranks(ranks_path)
    get_encoder = cache_per_worker(docs.sparkSession, _build_word_encoder, ranks)
    eos_id = len(ranks)

    def encode_texts(texts: pa.Array) -> list[pa.Array]:
        words = split_before_spaces(texts)
        token_ids = concat_by_text(words, get_encoder()(words.values))
        offsets = token_ids.offsets.to_numpy()
        return [
            pack_binary(
                offsets + np.arange(len(offsets)),
                np.insert(token_ids.values.to_numpy(), offsets[1:], eos_id),
            )
        ]

    return write_table(map_column(docs, "text", encode_texts, "subwords binary"))


def train(
    tokenized_df: DataFrame,
    shape: AttentionConfig = AttentionConfig(),
    num_rounds: int = 3,
    rate: float = 0.2,
    ranks_path: str | None = None,
) -> AttentionModel:
    """Train on every row, including duplicates. With empty input, all token ids remain equally likely."""
    ranks = _read_ranks(ranks_path)
    frequency = _compute_token_frequencies(tokenized_df, len(ranks) + 1)
    # Classes are equal-frequency bins of the lexicographically sorted vocabulary, so the context predicts the next
    # subword's prefix.
    sorted_ids = [len(ranks), *(ranks[token] for token in sorted(ranks))]
    token_classes = np.empty(len(frequency), np.intp)
    token_classes[sorted_ids] = (
        np.cumsum(frequency[sorted_ids]) - frequency[sorted_ids] / 2
    ) * shape.classes
    model = AttentionModel(
        shape,
        len(ranks),
        token_classes,
        frequency,
        SingleHeadAttention.initial_weights(shape, len(frequency)),
    )

    for round_idx in range(num_rounds):
        round_df = tokenized_df.filter(
            pmod(xxhash64("doc_id"), lit(num_rounds)) == round_idx
        ).select("subwords")
        train_func = partial(
            _train_partition, shape, model.start_id, model.share(tokenized_df), rate
        )
        deltas_df = round_df.mapInArrow(
            train_func, "row bigint, ids bigint, change array<double>"
        )
        sum_exprs = [F.sum(col("change")[dim]) for dim in range(shape.width + 1)]
        row_idx, token_counts, *delta_sums = (
            deltas_df.groupBy("row").agg(F.sum("ids"), *sum_exprs).toArrow().columns
        )
        weights = model.weights.copy()
        weights[row_idx.to_numpy()] += (
            np.column_stack(delta_sums) / token_counts.to_numpy()[:, None]
        )
        model = replace(model, weights=weights)
    return model


def score(tokenized_df: DataFrame, model: AttentionModel) -> DataFrame:
    """Replace ``subwords`` with ``score``, the sequence's log10 probability, and ``n_subwords``, its token count."""
    shape = model.shape
    start_id = model.start_id
    shared = model.share(tokenized_df)

    def score_batch(subwords: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        attention = SingleHeadAttention(shape, *shared.value)
        log_likelihoods = np.zeros(len(subwords))
        offsets, token_ids = unpack_binary(subwords, _TOKEN_ID_DTYPE)
        for text_idx, windows, target_mask in iter_window_batches(
            offsets, token_ids, shape, start_id
        ):
            np.add.at(
                log_likelihoods,
                text_idx,
                np.einsum(
                    "ij,ij->i", attention.log_probabilities(windows), target_mask
                ),
            )
        return log_likelihoods / np.log(10), np.diff(offsets).astype(np.int64)

    return map_column(
        tokenized_df, "subwords", score_batch, "score double, n_subwords bigint"
    )


def _read_ranks(path: str | None) -> dict[bytes, int]:
    lines = read_tokenizer_file(path, "byte_bpe_multi_50k.tiktoken").splitlines()
    if len(lines) >= 1 << 16:
        raise ValueError("The vocabulary must have fewer than 65,536 subwords.")
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _build_word_encoder(ranks: dict[bytes, int]) -> WordCache:
    encode = Encoding(
        "subwords",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    ).encode_ordinary

    def encode_words(words: pa.Array) -> pa.Array:
        return pa.array(
            list(map(encode, words.to_numpy(zero_copy_only=False))),
            pa.list_(pa.uint16()),
        )

    return WordCache(encode_words)


def _compute_token_frequencies(tokenized_df: DataFrame, vocab_size: int) -> np.ndarray:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in iter_chunks(batches, "subwords"):
            counts += np.bincount(
                unpack_binary(chunk["subwords"], _TOKEN_ID_DTYPE)[1],
                minlength=vocab_size,
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts_df = tokenized_df.select("subwords").mapInArrow(
        count_tokens, "id bigint, uses bigint"
    )
    token_ids, counts = partial_counts_df.groupBy("id").sum("uses").toArrow().columns
    smoothed = (
        np.bincount(token_ids.to_numpy(), counts.to_numpy(), vocab_size) + _SMOOTHING
    )
    return smoothed / smoothed.sum()


def _train_partition(
    shape: AttentionConfig,
    start_id: int,
    shared: Broadcast,
    rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield the delta of each updated weight row, scaled by the partition's token count."""
    attention = SingleHeadAttention(shape, *shared.value)
    num_tokens = 0
    initial_weights = attention.weights
    for chunk in iter_chunks(batches, "subwords"):
        offsets, token_ids = unpack_binary(chunk["subwords"], _TOKEN_ID_DTYPE)
        num_tokens += len(token_ids)
        for _, windows, target_mask in iter_window_batches(
            offsets, token_ids, shape, start_id, shuffle=True
        ):
            attention.learn(windows, target_mask, rate)
    deltas = (attention.weights - initial_weights).astype(np.float64) * num_tokens
    row_idx = np.flatnonzero(deltas.any(axis=1))
    delta_vectors = pa.array(list(deltas[row_idx]), pa.list_(pa.float64()))
    yield pa.record_batch(
        {
            "row": row_idx,
            "ids": np.full(len(row_idx), num_tokens),
            "change": delta_vectors,
        }
    )
