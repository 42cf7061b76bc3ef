import itertools
import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallybook.llm import language_id
from tallybook.llm.language_id import SegmentationLattice, PieceMatcher
from tallybook.llm.queries import predicted_languages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows

PIECES = ["\t", " ", "a", "b", " a", "ab", "ba", "aba", " abab"]


def _segmentations(text: str) -> list[list[int]]:
    prefix_matches = [
        (piece_id, text[len(piece) :])
        for piece_id, piece in enumerate(PIECES)
        if text.startswith(piece)
    ]
    return (
        [
            [piece_id, *rest]
            for piece_id, suffix in prefix_matches
            for rest in _segmentations(suffix)
        ]
        if text
        else [[]]
    )


def test_forward_backward_sums_over_all_segmentations():
    piece_probs = np.random.default_rng(7).dirichlet(np.ones(len(PIECES)))
    words = ["ababab", "b", "a?ba"]
    counts = [2, 1, 5]
    word_probs = []
    expected_counts = np.zeros(len(PIECES))
    for word, count in zip(words, counts):
        paths = _segmentations(" " + word.replace("?", "\t"))
        word_probs.append(sum(math.prod(piece_probs[path]) for path in paths))
        for path in paths:
            np.add.at(
                expected_counts,
                path,
                count * math.prod(piece_probs[path]) / word_probs[-1],
            )

    lattice = SegmentationLattice(PieceMatcher(PIECES), pa.array(words))
    log_probs = np.log(piece_probs)[lattice.piece]
    assert np.exp(lattice.forward(log_probs)[0]) == pytest.approx(word_probs)
    assert np.bincount(
        lattice.piece, lattice.expected_uses(log_probs, np.array(counts))
    ) == pytest.approx(expected_counts)


def test_predicts_held_out_languages_without_label_leakage(spark, tmp_path):
    true_langs = {doc["doc_id"]: doc["lang"] for doc in read_sample_rows()}
    held_out_ids = {
        doc_id for doc_id in true_langs if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    docs = [
        doc | {"lang": "hidden"} if doc["doc_id"] in held_out_ids else doc
        for doc in read_sample_rows()
    ]
    predictions = rows(
        predicted_languages(spark, write_corpus(tmp_path, documents=docs))
    )
    assert {
        doc_id for doc_id, is_held_out, *_ in predictions if is_held_out
    } == held_out_ids
    assert (
        np.mean(
            [
                lang == true_langs[doc_id]
                for doc_id, is_held_out, lang, _ in predictions
                if is_held_out
            ]
        )
        >= 0.99
    )
    assert all(
        lang != "hidden" and 0.25 <= score <= 1 for *_, lang, score in predictions
    )


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_first_language(
    spark,
):
    train_rows = [
        (doc_id, text, lang)
        for (doc_id, text), lang in itertools.product(
            EDGE_CASE_ROWS[:5], ("b", "a", None)
        )
    ]
    model = language_id.train(
        with_conflicting_columns(documents(spark, [*train_rows, (None, " ", "silent")]))
    )
    assert model.languages == ["a", "b"]

    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "score", "lang_pred"
    )
    predictions = rows(language_id.identify_language(docs, model), "lang_pred", "score")
    assert (
        predictions
        == [("a", pytest.approx(0.5))] * (len(EDGE_CASE_ROWS) - 4) + [("und", 0)] * 4
    )
    assert rows(language_id.filter_by_confidence(docs, model)) == rows(
        docs.filter("nvl(doc_id, 4) >= 4")
    )
    assert language_id.filter_by_confidence(docs, model, min_score=0.6).isEmpty()


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = documents(spark, [(1, "words"), (2, "42")])
    model = language_id.train(docs)
    assert (
        rows(language_id.identify_language(docs, model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert rows(language_id.filter_by_confidence(docs, model), "doc_id") == [(1,)]


def test_filter_drops_unknown_scripts_and_noise_but_keeps_unseen_and_mixed_script_documents(
    spark,
):
    sample = read_sample_rows()
    model = language_id.train(documents(spark, sample[200:]))
    # The last entry is synthetic gibberish.
    unsupported_texts = [
        "Это текст о погоде и о жизни. " * 40,
        "这是一段关于天气的文字。" * 40,
        "qzxv jkqw xqzt wvvk " * 40,
    ]
    longest_text = max((doc["text"] for doc in sample[:200]), key=len)
    supported_texts = [
        *(doc["text"] for doc in sample[:200]),
        f"{longest_text} {unsupported_texts[0]}",
        "The committee met again yesterday.",
    ]
    docs = with_conflicting_columns(
        documents(spark, enumerate([*supported_texts, *unsupported_texts])),
        "familiarity",
    )
    assert rows(
        language_id.filter_by_confidence(docs, model, min_score=0), "doc_id"
    ) == [(n,) for n in range(len(supported_texts))]
