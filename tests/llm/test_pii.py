"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from tallybook.llm import pii
from tallybook.llm.queries import personal_data
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import get_query_plan, rows


def _digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def _is_card(text: str) -> bool:
    luhn_terms = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(_digits(text)))
    )
    return (
        16 <= len(_digits(text)) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(_digits(text)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def classifier(spark):
    return pii.train(with_conflicting_columns(documents(spark, read_sample_rows())))


def test_base_spans_match_reference_regexes_without_python_udfs_or_shuffles(
    spark, tmp_path
):
    rng = random.Random(12)
    fragments = [
        "4539 1488 0343 6467",
        "4539148803436467",
        "+1 (555) 010",
        "a@b.c",
        "1.2.3",
        "0255",
        "256",
        "🍜",
        *" .-_@+0é\n",
    ]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(1500)] + [
        "a@b.c_d@e.f",
        None,
        "",
    ]
    texts += [doc["text"] for doc in read_sample_rows(scale="sf0.001")]
    result = personal_data(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    assert not re.search("Python|Arrow|Pandas|Exchange|RDD", get_query_plan(result))
    for text, (_, *counts, digest, spans) in zip(texts, rows(result), strict=True):
        spans_by_type = [
            [
                f"{pii_type}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for pii_type, (pattern, is_valid) in BASE_PII_RULES.items()
        ]
        base_spans = [span for type_spans in spans_by_type for span in type_spans]
        assert counts == list(map(len, spans_by_type)), text
        assert digest == hashlib.sha256(",".join(base_spans).encode()).hexdigest(), text
        assert [span for span in spans.split(",") if span in base_spans] == base_spans


def test_classifier_redacts_pii_and_leaves_lookalikes_unchanged(spark, classifier):
    expected_redactions = {
        "🍜 write to ann [at] example [dot] org or bob@example.com.": "🍜 write to [EMAIL] or [EMAIL].",
        'token = "3f9a1c77e0b24d5586aa90c1d2e3f4a5"': 'token = "[SECRET]"',
        "Call (415) 555-0132, SSN 219-09-9999": "Call [PHONE], SSN [SSN]",
        "Yesterday Maria Exampel met Dr. Beispiel": "Yesterday [NAME] met Dr. [NAME]",
        "amex 3782 822463 10005": "amex [CARD]",
        "4539148803436467 4539148803436467": "[CARD] [CARD]",
        "+1 (415) 555-0132 203.0.113.200": "[PHONE] [IP]",
        "a +1 203.0.113.200 b": "a [PHONE] b",
    }
    non_pii_texts = [
        "commit 3f9a1c77e0b24d5586aa90c1d2e3f4a5",
        "order 9807915762804491",
        "v 1.2.3.999",
        "Apache License 2.0",
    ]
    non_pii_texts += ["key = xxxxxxxxxxxxxxxxxxxx0", "serial 000-12-3456"]
    docs = documents(spark, enumerate([*expected_redactions, *non_pii_texts]))
    assert [
        text for _, text in rows(pii.redact(docs, classifier), "doc_id", "text")
    ] == [*expected_redactions.values(), *non_pii_texts]


def test_redaction_handles_edge_case_rows_long_character_runs_and_many_spans(
    spark, classifier
):
    long_runs = [
        "1 " * 100_000,
        "9" * 200_000,
        "a" * 200_000 + "@",
        "+1" + "(" * 200_000,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *enumerate(long_runs, 100)]), "spans"
    )
    assert rows(pii.redact(docs, classifier)) == rows(docs)
    assert rows(pii.find_spans(docs, classifier), "spans") == [([],)] * docs.count()

    pii_heavy_docs = documents(
        spark, [(1, "é a@b.org" * 5000), (2, "a@b" + ".c" * 50_000)]
    )
    assert rows(pii.redact(pii_heavy_docs, classifier), "text") == [
        ("[EMAIL]",),
        ("é [EMAIL]" * 5000,),
    ]


def test_estimates_reliabilities_from_votes_without_labels():
    rng = np.random.default_rng(13)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.65])
    votes = rng.choice([-1, 1], (50_000, 1)) * np.where(
        rng.random((50_000, 4)) < true_reliabilities, 1, -1
    )
    patterns, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    assert pii.estimate_reliabilities(patterns, counts)[0] == pytest.approx(
        true_reliabilities, abs=0.02
    )
