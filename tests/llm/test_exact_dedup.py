import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tallybook.llm.exact_dedup import (
    _compute_fingerprints,
    _misra_gries,
    drop_duplicates,
    find_frequent_digests,
    label_duplicates,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import rows

SKEWED_ROWS = [
    (100 + n, "a  b"[: 2 + n % 2] + "c" if n % 3 == 0 else f"text {n % 70}")
    for n in range(600)
]
ROWS = [
    *EDGE_CASE_ROWS,
    *SKEWED_ROWS,
    (900, "t\vw\fi\rc e"),
    (901, "Twice"),
    (902, "twi\xa0ce"),
]


def _brute_force_dedup(docs) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in docs:
        digest = hashlib.sha256(b"".join((text or "").encode().split())).hexdigest()
        groups[digest].append((-len(text or ""), doc_id is None, doc_id))
    return Counter(
        (doc_id, min(group)[2], len(group), rank == 0, digest)
        for digest, group in groups.items()
        for rank, (*_, doc_id) in enumerate(sorted(group))
    )


@pytest.mark.parametrize("counters", [1, 8, 8192])
def test_dedup_result_is_independent_of_sketch_size(spark, counters):
    docs = with_conflicting_columns(documents(spark, ROWS), "kept")
    expected = _brute_force_dedup(ROWS)
    assert Counter(rows(label_duplicates(docs, counters))) == expected
    deduplicated = drop_duplicates(docs, counters)
    assert deduplicated.columns == docs.columns
    assert Counter(rows(deduplicated, "doc_id", "digest")) == Counter(
        (row[0], "digest") for row in expected if row[3]
    )


def test_finds_only_frequent_digests_with_their_canonical_rows_and_counts(spark):
    frequent_digests = find_frequent_digests(
        _compute_fingerprints(documents(spark, SKEWED_ROWS)), counters=8
    )
    assert rows(frequent_digests.select("winner.doc_id", "copies")) == [(103, 200)]


def test_misra_gries_bounds_summary_size_and_undercount():
    rng = random.Random(1)
    stream = [str(int(rng.paretovariate(0.6))).encode() for _ in range(5000)]
    batches = (
        pa.record_batch({"digest": stream[start : start + 50]})
        for start in range(0, 5000, 50)
    )
    summary = dict(rows(pa.Table.from_batches(_misra_gries(9, batches))))
    assert len(summary) <= 9
    assert all(
        0 <= count - summary.get(digest, 0) <= 500
        for digest, count in Counter(stream).items()
    )
