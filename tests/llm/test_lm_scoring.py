import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tallybook.llm import lm_scoring, word_baseline
from tallybook.llm.attention import (
    SingleHeadAttention,
    AttentionConfig,
    iter_window_batches,
)
from tallybook.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows

SMALL = AttentionConfig(window=6, stride=4, width=5, classes=3)
IDS = 9
WEIGHTS = np.random.default_rng(8).normal(
    0, 0.5, SingleHeadAttention.initial_weights(SMALL, IDS).shape
)
WINDOWS = np.random.default_rng(9).integers(IDS, size=(3, SMALL.window + 1))


def _small_model(weights: np.ndarray = WEIGHTS) -> SingleHeadAttention:
    return SingleHeadAttention(
        SMALL, np.arange(IDS) % SMALL.classes, np.arange(1, IDS + 1) / 45, weights
    )


def test_next_token_probabilities_sum_to_one():
    windows = np.column_stack([np.tile(WINDOWS[0, :-1], (IDS, 1)), np.arange(IDS)])
    assert np.exp(
        _small_model().log_probabilities(windows)[:, -1]
    ).sum() == pytest.approx(1)


def test_attention_is_causal_and_uses_all_preceding_tokens():
    original_log_probs = _small_model().log_probabilities(WINDOWS)
    for position in range(SMALL.window + 1):
        perturbed = WINDOWS.copy()
        perturbed[:, position] = (perturbed[:, position] + 1) % IDS
        differs = (
            _small_model().log_probabilities(perturbed) != original_log_probs
        ).any(axis=0)
        assert (
            differs.tolist()
            == [target >= position for target in range(SMALL.window + 1)][
                -SMALL.stride :
            ]
        )


def test_gradient_matches_finite_differences():
    loss_mask = np.arange(SMALL.stride) < np.array([[4], [2], [1]])
    gradient = np.zeros((len(WEIGHTS), SMALL.width))
    row_indices, values = _small_model().gradient(WINDOWS, loss_mask)
    gradient[row_indices] = values
    for index in np.ndindex(gradient.shape):
        delta = np.zeros_like(WEIGHTS)
        delta[index] = 0.01
        lower, upper = (
            _small_model(WEIGHTS + sign * delta)
            .log_probabilities(WINDOWS)[loss_mask]
            .sum()
            for sign in (-1, 1)
        )
        assert gradient[index] == pytest.approx(
            (lower - upper) / 0.02, abs=2e-3, rel=2e-3
        )


@pytest.mark.parametrize("shape", [SMALL, AttentionConfig(4, 4), AttentionConfig(5, 1)])
def test_windows_score_each_token_once_without_crossing_document_boundaries(shape):
    offsets = np.cumsum([0, 1, 4, 5, 700, 3])
    scored_ids = []
    for doc_indices, windows, loss_masks in iter_window_batches(
        offsets, np.arange(offsets[-1]), shape, -1, shuffle=True
    ):
        for doc_index, window, loss_mask in zip(doc_indices, windows, loss_masks):
            scored_ids += window[-shape.stride :][loss_mask].tolist()
            expected = (
                np.arange(-shape.window - 1, 0) + shape.stride + window[-shape.stride]
            )
            in_document = (offsets[doc_index] <= expected) & (
                expected < offsets[doc_index + 1]
            )
            assert window.tolist() == np.where(in_document, expected, -1).tolist()
    assert sorted(scored_ids) == list(range(offsets[-1]))


def test_attention_learns_dependencies_beyond_previous_token():
    config = AttentionConfig(8, 4, 16, 8)
    rng = np.random.default_rng(10)
    model = SingleHeadAttention(
        config,
        np.arange(8),
        np.full(8, 1 / 8),
        SingleHeadAttention.initial_weights(config, 8),
    )
    for _ in range(400):
        windows = np.tile(rng.integers(8, size=(64, 3)), 3)
        pre_update_score = model.log_probabilities(windows).mean()
        model.learn(windows, np.ones((64, 4), bool), 0.2)
    assert pre_update_score > math.log(0.8)


def test_model_beats_unigram_baseline_on_held_out_texts_and_scores_scrambled_texts_lower(
    spark,
):
    texts = list(dict.fromkeys(doc["text"] for doc in read_sample_rows()))
    model = lm_scoring.train(
        lm_scoring.tokenize(documents(spark, enumerate(texts[50:])))
    )
    scrambled = [
        "".join(random.Random(1).sample(text, len(text))) for text in texts[:50]
    ]
    tokenized = lm_scoring.tokenize(
        with_conflicting_columns(
            documents(spark, enumerate(texts[:50] + scrambled)), "score"
        )
    )
    scores = np.array(rows(lm_scoring.score(tokenized, model), "doc_id", "score"))[:, 1]
    token_ids = np.frombuffer(
        b"".join(
            token_bytes for _, token_bytes in rows(tokenized, "doc_id", "subwords")[:50]
        ),
        "<u2",
    )
    assert scores[:50].sum() > 0.9 * np.log10(model.frequency[token_ids]).sum()
    assert (scores[:50] > scores[50:]).all()


def _baseline_scores(train_texts, texts) -> list[tuple]:
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    counts_by_text = [[counts[token] for token in tokenize(text)] for text in texts]
    return [
        (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(
                sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
            ),
        )
        for token_counts in counts_by_text
    ]


@pytest.mark.parametrize("max_common", [0, 100])
def test_baseline_scores_are_independent_of_common_word_limit(spark, max_common):
    texts = [doc["text"] for doc in read_sample_rows(scale="sf0.001")[:60]] + [None, ""]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)), "n_known")
    counts = word_baseline.count_words(docs.filter("doc_id >= 10"), max_common)
    assert max_common / 2 <= len(counts.common) <= max_common
    actual = rows(
        word_baseline.score(docs, counts), "doc_id", "n_tokens", "n_known", "base_score"
    )
    assert [row[1:] for row in actual] == _baseline_scores(texts[10:], texts)


def test_edge_case_rows_get_baseline_and_model_scores(spark, tmp_path):
    input_rows = sorted(
        [*EDGE_CASE_ROWS, *((n, f"Same only{n}") for n in range(60, 90))],
        key=lambda row: (row[0] is not None, row),
    )
    held_out = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, _ in input_rows
    ]
    train_texts = [
        text for (_, text), is_held_out in zip(input_rows, held_out) if not is_held_out
    ]
    actual = rows(
        language_model_scores(spark, write_corpus(tmp_path, documents=input_rows))
    )
    assert [row[:2] for row in actual] == [
        (doc_id, is_held_out) for (doc_id, _), is_held_out in zip(input_rows, held_out)
    ]
    assert [(row[2], row[3], row[5]) for row in actual] == _baseline_scores(
        train_texts, [text for _, text in input_rows]
    )
    assert {row[4] for row in actual} == {sum(row[2] for row in actual if not row[1])}
    assert any(held_out) and all(
        -math.inf < score < 0 and n_subwords >= 1 for *_, score, n_subwords in actual
    )
