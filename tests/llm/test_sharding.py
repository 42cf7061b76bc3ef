import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from tallybook.llm.sharding import assign_shards, write_shards
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import get_query_plan, rows


def _texts_by_shard(sharded) -> dict[int, list]:
    """Group texts by shard in slot order, asserting that each shard's slots are contiguous from zero."""
    shards = defaultdict(list)
    for shard, slot, text in rows(sharded, "shard", "slot", "text"):
        assert slot == len(shards[shard])
        shards[shard].append(text)
    return shards


def test_shard_byte_sizes_are_balanced_with_many_duplicate_texts(spark):
    rng = random.Random(3)
    texts = [
        "é" * 10 if n % 3 == 0 else f"{n} " * rng.randint(0, 6) for n in range(30_000)
    ]
    sharded = assign_shards(
        documents(spark, enumerate(texts)), 16, tolerance=0.001, task_bytes=10_000
    )
    assert get_query_plan(sharded).count("Exchange") == 1
    shards = _texts_by_shard(sharded)
    sizes = [
        sum(len(text.encode()) + 1 for text in shards[shard]) for shard in range(16)
    ]
    assert all(abs(size / (sum(sizes) / 16) - 1) <= 0.002 for size in sizes)
    assert Counter(
        text for shard_texts in shards.values() for text in shard_texts
    ) == Counter(texts)


def test_written_shards_are_sorted_by_key_with_long_common_prefixes(spark, tmp_path):
    texts = [
        None,
        "",
        *(f"https://example.org/{'a' * (n % 7)}{n or ''}" for n in range(500)),
    ]
    write_shards(
        assign_shards(documents(spark, enumerate(texts)), 4, key=col("text")),
        str(tmp_path / "shards"),
    )
    shards = [
        pq.read_table(tmp_path / "shards" / f"shard={shard}")["text"].to_pylist()
        for shard in range(4)
    ]
    assert [text for shard_texts in shards for text in shard_texts] == [
        None,
        *sorted(texts[1:]),
    ]
    sizes = [sum(len(text or "") + 1 for text in shard_texts) for shard_texts in shards]
    assert max(sizes) - min(sizes) <= 2 * 30


def test_assigns_all_edge_case_rows_with_more_shards_than_rows(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "shard", "slot")
    sharded = assign_shards(docs, 16)
    assert sharded.columns == docs.columns
    assert set(_texts_by_shard(sharded)) <= set(range(16))
    assert rows(sharded, "doc_id", "text", "task") == rows(
        docs, "doc_id", "text", "task"
    )
