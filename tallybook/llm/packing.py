"""Packing documents into training sequences by best-two-fit (Friesen and Langston, 1991).

A sequence is filled greedily with the longest pieces that fit. Its shortest piece then gives way to the two
unpacked pieces that fill the widened gap most tightly, if they fill more of it. An empty table gives no sequences.
"""

import os
from bisect import bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from tallybook.llm.frames import (
    rename_columns_by_position,
    cache_per_worker,
    unique_column_name,
    read_tokenizer_file,
)
from tallybook.llm.words import (
    WordCache,
    pack_binary,
    iter_chunks,
    concat_by_text,
    sizes_to_offsets,
    split_words,
)
from tallybook.operators.joins import broadcast_if_small, null_safe_join
from tallybook.operators.ranking import add_global_row_number
from tallybook.scratch import write_table

MAX_SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1


def chunk_documents(
    docs: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: each text's token ids and ``end_id``, cut every ``capacity`` ids.

    ``ids`` holds them as little-endian 32-bit numbers. The tokenizer must be one that drops white space, like the
    default ``word_bpe_49k.json``. A null or empty text is just ``end_id``, each repeated row gets its own pieces,
    and other columns are ignored.
    """
    definition = read_tokenizer_file(tokenizer_path, "word_bpe_49k.json")
    if Tokenizer.from_buffer(definition).encode(" \n", add_special_tokens=False).ids:
        raise ValueError("Packing needs a tokenizer that drops white space.")
    encoder = cache_per_worker(docs.sparkSession, _build_word_encoder, definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = split_words(chunk["text"])
            yield _split_into_pieces(
                chunk["doc_id"],
                concat_by_text(words, encoder()(words.values)),
                capacity,
                end_id,
            )

    texts = docs.select(col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


def pack_sequences(
    pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, group_pieces: int = 16_384
) -> DataFrame:
    """Give each ``(doc_id, piece, length)`` row a ``sequence_id`` and a gapless ``offset`` in that sequence.

    Pieces are dealt by hash into groups of about ``group_pieces``, which therefore have the same mix of lengths, and
    each is packed by itself. They are then packed again together, so there are never more sequences than best-two-fit
    needs for all pieces at once. Equal lengths are taken in order of id. Further columns travel along, except that
    ``sequence_id`` and ``offset`` are replaced. Lengths must be from 1 to ``capacity``.
    """
    # A group numbers its sequences from its own number on, in steps of the number of groups.
    dealt, groups = _deal(pieces.drop("sequence_id", "offset"), group_pieces)
    names = dealt.columns
    numbered = rename_columns_by_position(dealt)
    packed = numbered.groupBy(numbered.columns[-1]).applyInArrow(
        lambda group: _pack_group(group.rename_columns(names), capacity, groups),
        dealt.withColumn("offset", lit(None).cast("bigint")).schema,
    )
    return _repack_across_groups(write_table(packed), capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, doc_ids, offsets, ids)``: the packed pieces of each sequence joined in their order."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            aggregate(
                "parts.ids", lit(b""), lambda joined, ids: concat(joined, ids)
            ).alias("ids"),
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bins of indexes into ``lengths``."""
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")
    waiting = defaultdict(list)
    for index in reversed(range(len(lengths))):
        waiting[lengths[index]].append(index)
    layouts = _compute_bin_layouts(Counter(lengths), capacity)
    return [
        [waiting[length].pop() for length in content]
        for content, repeats in layouts
        for _ in range(repeats)
    ]


def _compute_bin_layouts(
    counts: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Best-two-fit on the number of pieces of each length: a bin's lengths, and how many bins in a row have them.

    A layout repeats until one of its lengths runs short, so the work depends on the capacity and not on the counts.
    """
    unpacked, layouts = _PendingPieces(counts), []
    while unpacked.lengths:
        content, gap, replaced = [], capacity, 0
        while length := unpacked.longest_within(gap):
            content.append(unpacked.take(length))
            gap -= length
        if gap and len(content) > 1:
            pair = unpacked.tightest_pair(gap + content[-1])
            if sum(pair) > content[-1]:
                replaced = content.pop()
                content.extend(map(unpacked.take, pair))
        layouts.append((content, 1 + unpacked.take_repeatedly(content)))
        if replaced:
            unpacked.put(replaced)
    return layouts


class _PendingPieces:
    """Waiting pieces by length. There are no more ``lengths`` than the capacity, however many pieces wait."""

    def __init__(self, counts: Mapping[int, int]):
        self.lengths = sorted(counts)
        self._waiting = dict(counts)

    def put(self, length: int) -> None:
        if not self._waiting[length]:
            insort(self.lengths, length)
        self._waiting[length] += 1

    def take(self, length: int, copies: int = 1) -> int:
        self._waiting[length] -= copies
        if copies and not self._waiting[length]:
            self.lengths.remove(length)
        return length

    def take_repeatedly(self, content: Sequence[int]) -> int:
        """Take pieces of all these lengths as often as there are enough, and tell how often."""
        needed = Counter(content)
        times = min(
            self._waiting[length] // copies for length, copies in needed.items()
        )
        for length, copies in needed.items():
            self.take(length, times * copies)
        return times

    def longest_within(self, gap: int) -> int:
        fitting = bisect_right(self.lengths, gap)
        return self.lengths[fitting - 1] if fitting else 0

    def tightest_pair(self, gap: int) -> tuple[int, ...]:
        """The lengths of the two pieces with the greatest sum within ``gap``; none if no two fit."""
        best, filled = (), 0
        low, high = 0, bisect_right(self.lengths, gap) - 1
        while low <= high and filled < gap:
            short = self.lengths[low]
            long = self.lengths[high]
            if short + long > gap:
                high = bisect_right(self.lengths, gap - short) - 1
                continue
            if short + long > filled and (low < high or self._waiting[short] > 1):
                best, filled = (long, short), short + long
            low += 1
        return best


def _build_word_encoder(definition: bytes) -> WordCache:
    # A task has one core, and the tokenizer would start a thread for each of the machine's.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(words: pa.Array) -> pa.Array:
        encodings = tokenizer.encode_batch_fast(
            words.to_numpy(zero_copy_only=False).tolist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    return WordCache(encode)


def _split_into_pieces(
    doc_ids: pa.Array, tokens: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids = np.insert(tokens.values.to_numpy(), tokens.offsets.to_numpy()[1:], end_id)
    sizes = tokens.value_lengths().to_numpy() + 1
    counts = -(-sizes // capacity)
    owner = np.repeat(np.arange(len(sizes)), counts)
    piece = np.arange(len(owner)) - sizes_to_offsets(counts)[owner]
    length = np.minimum(capacity, sizes[owner] - piece * capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(owner),
            "piece": piece.astype(np.int32),
            "start": piece * capacity,
            "length": length,
            "ids": pack_binary(sizes_to_offsets(length), ids),
        }
    )


def _deal(pieces: DataFrame, group_pieces: int) -> tuple[DataFrame, int]:
    """The pieces with their group as a last column ``sequence_id``, and the number of groups.

    A null or much repeated id would crowd a group, so the pieces of such a group are dealt again one by one.
    """

    def group_of(*key: str) -> Column:
        return pmod(xxhash64(*key), lit(groups))

    row = unique_column_name(pieces, "row")
    crowded = unique_column_name(pieces, "crowded")
    pieces = write_table(pieces.withColumn(row, monotonically_increasing_id()))
    groups = max(1, ceil(pieces.count() / group_pieces))
    dealt = pieces.withColumn("sequence_id", group_of("doc_id", "piece", "length"))
    crowds = (
        dealt.groupBy("sequence_id")
        .agg((count("*") > 2 * group_pieces).alias(crowded))
        .filter(crowded)
    )
    marked = null_safe_join(dealt, broadcast_if_small(crowds), ["sequence_id"], "left")
    evened = when(col(crowded), group_of(row)).otherwise(col("sequence_id"))
    return marked.withColumn("sequence_id", evened).drop(row, crowded), groups


def _pack_group(group: pa.Table, capacity: int, groups: int) -> pa.Table:
    group = group.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
    bins = best_two_fit(group["length"].to_numpy().tolist(), capacity)
    group = group.take(np.concatenate(bins))
    sizes = [len(content) for content in bins]
    number = np.repeat(np.arange(len(bins)), sizes)
    before = sizes_to_offsets(group["length"].to_numpy())
    return (
        group.drop_columns("sequence_id")
        .append_column(
            "sequence_id", [group["sequence_id"].to_numpy() + number * groups]
        )
        .append_column(
            "offset", [before[:-1] - before[sizes_to_offsets(sizes)[number]]]
        )
    )


def _repack_across_groups(packed: DataFrame, capacity: int) -> DataFrame:
    """Pack the underfilled sequences once more, or all of them, whichever saves more sequences.

    Full sequences may hold the short pieces that another group lacked. A plan is made from the count of each length
    alone, so any number of pieces can take part.
    """

    def plan(kept: DataFrame) -> tuple:
        loose = null_safe_join(packed, kept, ["sequence_id"], "left_anti")
        counts = dict(loose.groupBy("length").count().collect())
        layouts = _compute_bin_layouts(counts, capacity)
        return (
            kept.count() + sum(repeats for _, repeats in layouts),
            kept,
            loose,
            counts,
            layouts,
        )

    sequences = write_table(
        packed.groupBy("sequence_id").agg(F.sum("length").alias("filled"))
    )
    full = sequences.filter(col("filled") == capacity).select("sequence_id")
    needed, kept, loose, counts, layouts = min(
        plan(full), plan(full.limit(0)), key=itemgetter(0)
    )
    if needed >= sequences.count():
        return packed

    order, place, slot_name = (
        unique_column_name(packed, name) for name in ("order", "place", "slot")
    )
    keyed = loose.withColumn(
        order, struct("length", "doc_id", "piece", "sequence_id", "offset")
    )
    first_id = packed.agg(F.max("sequence_id")).first()[0] + 1
    slots = packed.sparkSession.createDataFrame(
        _build_slot_table(layouts, counts, first_id)
    )
    slot = col(slot_name)
    nth = col(place) - slot["place"]
    fits = (
        (col("length") == slot["length"])
        & (nth >= 0)
        & (nth < slot["copies"] * slot["repeats"])
    )
    moved = (
        add_global_row_number(keyed, order, place)
        .join(broadcast(slots.select(struct("*").alias(slot_name))), fits)
        .withColumn("sequence_id", slot["sequence_id"] + floor(nth / slot["copies"]))
        .withColumn("offset", slot["offset"] + nth % slot["copies"] * slot["length"])
    )
    return null_safe_join(packed, kept, ["sequence_id"], "left_semi").union(
        moved.drop(order, place, slot_name)
    )


def _build_slot_table(
    layouts: Sequence[tuple[list[int], int]],
    counts: Mapping[int, int],
    sequence_id: int,
) -> pa.Table:
    """Where pieces go that are numbered from 1 in order of length.

    Those from ``place`` on fill ``repeats`` sequences from ``sequence_id`` on, ``copies`` in each from ``offset`` on.
    """
    lengths, slots = sorted(counts), []
    places = dict(
        zip(lengths, accumulate((counts[length] for length in lengths), initial=1))
    )
    for content, repeats in layouts:
        offset = 0
        for length, equals in groupby(content):
            copies = len(list(equals))
            slots.append((length, places[length], copies, repeats, sequence_id, offset))
            places[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats
    return pa.table(
        list(np.array(slots).T),
        names=["length", "place", "copies", "repeats", "sequence_id", "offset"],
    )
