import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tallybook.llm.queries import near_copies
from tallybook.llm.simhash import (
    find_near_duplicate_edges,
    build_covering_masks,
    drop_near_duplicates,
    label_near_duplicates,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import data_folder, make_df, get_query_plan, rows, session_settings


def _reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64(shingle, seed=42).intdigest():064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def _connected_components(num_nodes: int, edges) -> list[int]:
    labels = np.arange(num_nodes)
    for src, dst in edges:
        labels[labels == max(labels[src], labels[dst])] = min(labels[src], labels[dst])
    return labels.tolist()


def _brute_force_clusters(fingerprints: list[int], radius: int = 4) -> list[int]:
    bits = np.array(fingerprints, np.uint64)
    return _connected_components(
        len(fingerprints), np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= radius)
    )


def test_masks_cover_every_four_bit_difference():
    masks = np.array(build_covering_masks(4)).view(np.uint64)
    flips = np.array(
        [
            sum(bits)
            for bits in itertools.combinations(
                [1 << position for position in range(64)], 4
            )
        ],
        np.uint64,
    )
    assert (flips[:, None] & masks == 0).any(axis=1).all()
    assert len(masks) == 31 and np.bitwise_count(masks).min() >= 32


def test_sample_document_clusters_match_brute_force(spark):
    docs = sorted(read_sample_rows(), key=lambda doc: doc["doc_id"])
    fingerprints = [_reference_simhash(doc["text"]) for doc in docs]
    component_ids = [
        docs[root]["doc_id"] for root in _brute_force_clusters(fingerprints)
    ]
    expected = [
        (doc["doc_id"], f"{fingerprint:016x}", component_id)
        for doc, fingerprint, component_id in zip(docs, fingerprints, component_ids)
    ]
    assert rows(near_copies(spark, data_folder("sf0.01"))) == expected
    assert len(set(component_ids)) < len(set(fingerprints))


@pytest.mark.parametrize(("radius", "bucket_size"), [(4, 1024), (4, 40), (2, 8)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, radius, bucket_size
):
    rng = random.Random(2)
    centres = [rng.getrandbits(63) for _ in range(2)]
    flips = (
        sum(1 << position for position in rng.sample(range(45), rng.randint(2, 7)))
        for _ in range(1500)
    )
    fingerprints = sorted({rng.choice(centres) ^ flip for flip in flips})
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
    ):
        edges = rows(
            find_near_duplicate_edges(
                make_df(spark, "fingerprint bigint", zip(fingerprints)),
                radius,
                bucket_size,
            )
        )
    assert _connected_components(
        len(fingerprints), np.searchsorted(fingerprints, edges)
    ) == _brute_force_clusters(fingerprints, radius)


def test_labels_edge_case_rows_and_keeps_one_row_per_component(spark):
    input_rows = [*EDGE_CASE_ROWS, (60, LONG_TEXT.upper() + " and a little more")]
    docs = with_conflicting_columns(documents(spark, input_rows))
    component_ids = [0, 0, 0, 3, 4, 5, 6, 7, 7, None, 7, 50, 50, 6]
    labelled = Counter(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in rows(label_near_duplicates(docs))
    )
    assert labelled == Counter(
        (doc_id, _reference_simhash(text), component_id)
        for (doc_id, text), component_id in zip(input_rows, component_ids)
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "name") == [
        (doc_id, "name") for doc_id in (None, 0, 3, 4, 5, 6, 7, 50)
    ]


def test_repeated_rows_are_partially_deduplicated_before_shuffle(spark):
    docs = documents(
        spark, [(None, "the same nameless row")] * 500 + [(1, "another text")]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated = drop_near_duplicates(docs)
        assert "row_number(), 1, Partial" in get_query_plan(deduplicated)
        assert rows(deduplicated, "doc_id") == [(None,), (1,)]
