import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallybook.llm.frames import read_tokenizer_file
from tallybook.llm.packing import (
    assemble_sequences,
    best_two_fit,
    chunk_documents,
    pack_sequences,
)
from tallybook.llm.queries import packed_pieces
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import data_folder, make_df, rows


def _split_into_chunks(docs, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(None, "word_bpe_49k.json"))
    chunks = []
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for index, chunk in enumerate(itertools.batched(token_ids, capacity)):
            chunks.append(
                (
                    doc_id,
                    index,
                    index * capacity,
                    len(chunk),
                    np.array(chunk, "<u4").tobytes(),
                )
            )
    return chunks


def _sequence_lengths(packed, capacity: int) -> list[int]:
    """Return the length of each sequence, asserting that none has gaps or exceeds the capacity."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in rows(packed, "sequence_id", "offset", "length"):
        assert offset == lengths[sequence_id] <= capacity - length
        lengths[sequence_id] += length
    return list(lengths.values())


def _reference_best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        bin_items = []
        for length in list(remaining):
            if sum(bin_items) + length <= capacity:
                bin_items.append(remaining.pop(remaining.index(length)))
        pairs = [
            pair
            for pair in itertools.combinations(remaining, 2)
            if bin_items[-1] < sum(pair) <= capacity - sum(bin_items[:-1])
        ]
        if len(bin_items) > 1 and pairs:
            remaining = sorted([*remaining, bin_items.pop()], reverse=True)
            bin_items += [
                remaining.pop(remaining.index(length)) for length in max(pairs, key=sum)
            ]
        bins.append(bin_items)
    return bins


def test_best_two_fit_swaps_shortest_chunk_for_a_pair_to_save_a_bin():
    lengths = [4, 4, 3, 3, 3, 3]
    assert [
        [lengths[index] for index in bin_items]
        for bin_items in best_two_fit(lengths, 10)
    ] == [[4, 3, 3], [4, 3, 3]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_best_two_fit_matches_reference_implementation(lengths):
    bins = best_two_fit(lengths, 30)
    assert sorted(index for bin_items in bins for index in bin_items) == list(
        range(len(lengths))
    )
    assert [
        [lengths[index] for index in bin_items] for bin_items in bins
    ] == _reference_best_two_fit(lengths, 30)


def test_best_two_fit_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 10"):
        best_two_fit([11], 10)


def test_sample_documents_pack_into_near_optimal_sequence_count(spark):
    packed = packed_pieces(spark, data_folder("sf0.01")).toArrow()
    chunks = _split_into_chunks(
        [(doc["doc_id"], doc["text"]) for doc in read_sample_rows()], 4096
    )
    assert [row[:5] for row in rows(packed)] == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    )
    lengths = _sequence_lengths(packed, 4096)
    assert len(lengths) <= sum(lengths) / 4096 + 2


def test_multi_group_packing_round_trips_edge_case_rows(spark):
    input_rows = [
        *EDGE_CASE_ROWS,
        (70, "Don't é ́ ΟΔΟΣ <|endoftext|>'s"),
        (71, "a " * 127),
        (72, "a " * 128),
    ]
    chunks = chunk_documents(
        with_conflicting_columns(documents(spark, input_rows), "piece", "length"), 128
    )
    packed = pack_sequences(
        with_conflicting_columns(chunks, "offset", "sequence_id"), 128, group_pieces=500
    )
    assert Counter(rows(packed, *chunks.columns)) == Counter(
        _split_into_chunks(input_rows, 128)
    )
    _sequence_lengths(packed, 128)
    unpacked = [
        (doc_id, token_bytes[4 * start : 4 * end])
        for _, doc_ids, offsets, token_bytes in rows(assemble_sequences(packed))
        for doc_id, (start, end) in zip(doc_ids, itertools.pairwise([*offsets, 128]))
    ]
    assert Counter(unpacked) == Counter(
        (chunk[0], chunk[4]) for chunk in _split_into_chunks(input_rows, 128)
    )


def test_skewed_doc_id_does_not_create_oversized_groups(spark):
    chunks = spark.range(6000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "0 AS piece", "5L AS length"
    )
    packed = pack_sequences(
        with_conflicting_columns(chunks, "crowded"), 10, group_pieces=200
    ).toArrow()
    group_sizes = Counter(
        sequence_id % 30 for (sequence_id,) in rows(packed, "sequence_id")
    )
    assert group_sizes.total() == 6000 and max(group_sizes.values()) <= 400
    assert len(_sequence_lengths(packed, 10)) <= 3000 + 15


@pytest.mark.parametrize(("lengths", "fewest"), [([5], 300), ([3], 200), ([7, 2], 300)])
def test_repacks_underfilled_sequences_across_groups(spark, lengths, fewest):
    input_rows = [(n, 0, lengths[n % len(lengths)]) for n in range(600)]
    chunks = make_df(spark, "doc_id bigint, piece int, length bigint", input_rows)
    chunks = with_conflicting_columns(chunks, "order", "place", "slot", "filled")
    packed = pack_sequences(chunks, 10, group_pieces=20).toArrow()
    assert packed.column_names == [*chunks.columns, "sequence_id", "offset"]
    assert [row[:-2] for row in rows(packed)] == rows(chunks)
    assert len(_sequence_lengths(packed, 10)) == fewest
