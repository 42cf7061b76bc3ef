"""Tests for the corpus pipeline stages. The email address is synthetic."""

import pytest

import corpus_pipeline
from tallybook.scratch import write_table
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)
from tests.support import rows

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark):
    texts = [
        "the cat sat on the mat",
        "123 456",
        "the cat  sat on the mat",
        LONG_TEXT,
        f"{LONG_TEXT} more",
        "ask a@b.org",
    ]
    docs = documents(
        spark,
        [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)],
    )
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = write_table(stage(spark, docs, ""))
        doc_ids_by_stage.append([doc_id for (doc_id,) in rows(docs, "doc_id")])
    assert doc_ids_by_stage == [[0, 2, 3, 4, 5], [2, 3, 4, 5], [2, 3, 5], [2, 3, 5]]
    assert rows(docs)[::2] == [
        (2, texts[2], "en", "web", 23),
        (5, "ask [EMAIL]", "en", "web", 11),
    ]
    packed = STAGES["best_fit_packing"](spark, docs, "")
    assert rows(packed.filter("piece = 0"), "doc_id", "length") == [
        (2, 7),
        (3, 4096),
        (5, 5),
    ]


@pytest.mark.parametrize(
    ("name", "kept"),
    [("language_id", 9), ("exact_dedup", 8), ("simhash_near_dedup", 8), ("pii", 13)],
)
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, name, kept):
    docs = with_conflicting_columns(
        documents(
            spark, [(*row, "en" if row[0] == 50 else None) for row in EDGE_CASE_ROWS]
        )
    )
    result = STAGES[name](spark, docs, "")
    assert result.dtypes == docs.dtypes
    actual = rows(result)
    assert len(actual) == kept and set(actual) <= set(rows(docs))


def test_packing_stage_includes_all_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "offset")
    assert rows(
        STAGES["best_fit_packing"](spark, docs, "").filter("piece = 0"), "doc_id"
    ) == rows(docs, "doc_id")
