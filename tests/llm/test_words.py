import pyarrow as pa
import pyarrow.compute as pc

from tallybook.llm import words
from tallybook.llm.frames import sample_per_class
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import rows


def test_splits_words_on_ascii_whitespace_only():
    actual = words.split_words(pa.array(["skipped", *EDGE_CASE_TEXTS])[1:]).to_pylist()
    assert actual == [
        [word.decode() for word in (text or "").encode().split()]
        for text in EDGE_CASE_TEXTS
    ]


def test_chunking_does_not_split_rows(monkeypatch):
    monkeypatch.setattr(words, "_CHUNK_BYTES", 10)
    chunks = list(words.iter_chunks([pa.record_batch({"text": EDGE_CASE_TEXTS})]))
    assert len(chunks) > 3
    assert [
        text for chunk in chunks for text in chunk["text"].to_pylist()
    ] == EDGE_CASE_TEXTS


def test_full_cache_retains_most_frequent_words(monkeypatch):
    monkeypatch.setattr(words, "_MEMO_WORDS", 2)
    cache_misses = []
    cache = words.WordCache(
        lambda batch: cache_misses.extend(batch.to_pylist()) or pc.utf8_upper(batch)
    )
    for keys in ("abbccc", "cbad", ""):
        assert cache(pa.array(keys, pa.string())).to_pylist() == list(keys.upper())
    assert cache_misses == list("abcad")


def test_sample_per_class_caps_large_classes_and_keeps_small_classes(spark):
    docs = documents(
        spark,
        [
            (n, "", "rare" if n < 5 else "common" if n % 9 else None)
            for n in range(3000)
        ],
    )
    sizes = dict(rows(sample_per_class(docs, "lang", 100).groupBy("lang").count()))
    assert (
        sizes.keys() == {"rare", "common"}
        and sizes["rare"] == 5
        and 70 <= sizes["common"] <= 100
    )
