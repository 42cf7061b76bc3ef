"""Tests for the toxicity classifier. Made-up nonsense words stand in for toxic terms."""

import random
import zlib

import numpy as np
import pytest

from tallybook.llm import toxicity
from tallybook.llm.queries import toxicity_scores
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows


def _generate_texts(count: int, toxic_every: int) -> list[tuple]:
    rng = random.Random(count)
    non_toxic_texts = [
        " ".join(f"w{rng.randrange(300)}" for _ in range(30)) for _ in range(count)
    ]
    return [
        (
            doc_id,
            (
                text
                if doc_id % toxic_every
                else f"{text} {rng.choice(['Blorf!', 'snarg'])}"
            ),
        )
        for doc_id, text in enumerate(non_toxic_texts)
    ]


def test_detects_toxic_texts_in_unlabelled_data(spark):
    toxic = documents(spark, _generate_texts(60, 1))
    unlabelled = documents(spark, _generate_texts(500, 5))
    model = toxicity.train(
        with_conflicting_columns(toxic),
        unlabelled.union(documents(spark, EDGE_CASE_ROWS)),
        prior=0.2,
    )
    assert all(
        (score >= 0.3) == (doc_id % 5 == 0)
        for doc_id, score in rows(toxicity.score(unlabelled, model), "doc_id", "score")
    )

    edge_case_docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (99, f"{LONG_TEXT} «SNARG»")]), "score"
    )
    *non_toxic_rows, (_, toxic_suffix_score) = rows(
        toxicity.score(edge_case_docs, model), "doc_id", "score"
    )
    assert len(non_toxic_rows) == len(EDGE_CASE_ROWS) and all(
        0 < score < 0.1 for _, score in non_toxic_rows
    )
    assert toxic_suffix_score > 0.9


def test_negative_class_risk_stays_non_negative():
    """With one feature per row, the uncorrected risk estimate would fall to -prior."""
    indices = np.arange(200)
    is_positive = np.arange(200) < 50
    weights = toxicity.fit_positive_unlabelled(
        indices, indices, np.ones(200), 200, is_positive, prior=0.3
    )
    scores = 1 / (1 + np.exp(-weights[:-1] - weights[-1]))
    assert scores[~is_positive].mean() - 0.3 * scores[is_positive].mean() > -0.02


def test_scores_fall_back_to_prior_without_toxic_examples(spark):
    docs = documents(spark, EDGE_CASE_ROWS[:4])
    assert (
        rows(toxicity.score(docs, toxicity.train(docs.limit(0), docs, 0.1)), "score")
        == [(pytest.approx(0.1),)] * 4
    )


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    labels = read_sample_rows("labels", "sf0.1")
    held_out_labels = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if row["doc_id"] in held_out_labels else row
        for row in labels
    ]
    predictions = rows(
        toxicity_scores(
            spark,
            write_corpus(
                tmp_path,
                documents=read_sample_rows(scale="sf0.1"),
                labels=flipped_labels,
            ),
        )
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for *_, score, predicted in predictions
    )
    y_true, y_pred = np.array(
        [
            (held_out_labels[doc_id], predicted)
            for doc_id, is_held_out, _, predicted in predictions
            if is_held_out and doc_id in held_out_labels
        ]
    ).T
    assert len(y_true) == len(held_out_labels)
    assert 2 * (y_true @ y_pred) / (y_true.sum() + y_pred.sum()) >= 0.95
