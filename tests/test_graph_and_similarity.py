"""Compare the graph and similarity operators with brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallybook.operators import cooccurrence, graph
from tallybook.operators.edits import find_single_edit_edges
from tallybook.operators.ranking import add_global_row_number
from tallybook.operators.similarity import find_similar_sets
from tallybook.reports.dishes import find_top_competitors, get_search_impressions
from tallybook.reports.estimates import approx_similar_terms
from tallybook.reports.searches import (
    nearest_popular_term,
    search_refinements,
    term_importance,
)
from tallybook.reports.spelling import typo_groups, unaccented_term_map
from tallybook.sources.tables import read_table
from tests.support import data_folder, make_df, format_log_time, rows, session_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_folder):
    return odd_folder if request.param == "odd" else data_folder("sf0.001")


def _connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def _one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def _shortest_paths(edges, goals) -> dict:
    paths = {goal: (0, goal) for goal in goals}
    for hops in itertools.count(1):
        frontier = sorted(
            (paths[dst][1], src)
            for src, dst in edges
            if dst in paths and src not in paths
        )
        if not frontier:
            return paths
        paths |= {src: (hops, goal) for goal, src in reversed(frontier)}


def test_term_importance(spark, data_dir):
    edges = rows(
        search_refinements(spark, data_dir), "from_term", "to_term", "refinements"
    )
    terms = {term for edge in edges for term in edge[:2]}
    out_weights = Counter()
    for src, _, weight in edges:
        out_weights[src] += weight
    scores = dict.fromkeys(terms, 1 / len(terms))
    for _ in range(20):
        contributions = dict.fromkeys(
            terms,
            sum(scores[term] for term in terms if not out_weights[term]) / len(terms),
        )
        for src, dst, weight in edges:
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            term: 0.15 / len(terms) + 0.85 * contributions[term] for term in terms
        }
    assert dict(rows(term_importance(spark, data_dir))) == pytest.approx(
        scores, rel=1e-11
    )


def test_nearest_popular_term(spark, data_dir):
    edges = rows(
        search_refinements(spark, data_dir), "from_term", "to_term", "refinements"
    )
    in_weights = Counter(dst for _, dst, weight in edges for _ in range(weight))
    paths = _shortest_paths(
        [edge[:2] for edge in edges],
        sorted(in_weights, key=lambda term: (-in_weights[term], term))[:20],
    )
    terms = sorted({term for edge in edges for term in edge[:2]})
    assert rows(nearest_popular_term(spark, data_dir)) == [
        (term, *paths.get(term, (None, None))) for term in terms
    ]


def test_shortest_paths_have_no_hop_limit(spark):
    edges = [(n + 1, n) for n in range(12)] + [
        (0, 12),
        (5, 20),
        (30, 31),
        (31, 30),
        (40, 0),
        (40, 20),
    ]
    result_df = graph.find_nearest_goal(
        make_df(spark, "source int, target int", edges),
        make_df(spark, "node int", [(0,), (20,)]),
    )
    paths = _shortest_paths(edges, [0, 20])
    assert rows(result_df) == [
        (node, *paths.get(node, (None, None))) for node in [*range(13), 20, 30, 31, 40]
    ]


def test_connected_components_span_partitions(spark):
    ids = random.Random(4).sample(range(10**12), 400)
    edges = [
        *itertools.pairwise(ids[:200]),
        *((ids[200], spoke) for spoke in ids[201:340]),
    ]
    edges += zip(ids[340::2], ids[341::2])
    with session_settings(spark, NO_COALESCE_CONF):
        actual = rows(
            graph.connected_components(
                make_df(spark, "node bigint, root bigint", edges)
            )
        )
    assert actual == sorted(
        (node, min(group))
        for node, group in _connected_components(ids, edges).items()
        if node != min(group)
    )


def test_finds_single_edits_at_any_position_in_long_strings(spark):
    rng = random.Random(6)
    texts = {
        "".join(letters)
        for size in (1, 2, 3)
        for letters in itertools.product("a🍜", repeat=size)
    }
    for size, pos in [
        (size, pos)
        for size in (64, 65, 128, 200)
        for pos in (0, 1, 63, 64, 65, 127, 128, size - 1, size)
    ]:
        for replacement, num_removed in [
            ("é", 0),
            ("é", 1),
            ("", 1),
            ("éé", 2),
            ("", 2),
        ]:
            text = "".join(rng.choices("abcd", k=size))
            texts |= {text, text[:pos] + replacement + text[pos + num_removed :]}
    texts = dict(enumerate(sorted(texts)))
    edges = rows(
        find_single_edit_edges(
            make_df(spark, "node bigint, text string", texts.items())
        )
    )
    expected = [
        (a, b)
        for a, b in itertools.combinations(texts, 2)
        if _one_edit_apart(texts[a], texts[b])
    ]
    assert _connected_components(texts, edges) == _connected_components(texts, expected)


def test_typo_groups(spark, data_dir):
    record_counts = dict(
        rows(unaccented_term_map(spark, data_dir), "folded", "records")
    )
    pairs = itertools.combinations(
        [term for term in record_counts if len(term) >= 5], 2
    )
    groups = _connected_components(
        record_counts, [pair for pair in pairs if _one_edit_apart(*pair)]
    )
    assert rows(typo_groups(spark, data_dir)) == [
        (
            term,
            min(group, key=lambda member: (-record_counts[member], member)),
            len(group),
            sum(map(record_counts.get, group)),
        )
        for term, group in groups.items()
    ]


def _assert_partners(actual: list[tuple], members: list[tuple]) -> None:
    sets = defaultdict(set)
    for name, item in members:
        sets[name].add(item)
    sets = {name: items for name, items in sets.items() if len(items) >= 5}
    jaccard = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in itertools.permutations(sets, 2)
    }
    matched_names = {name for name, _, _ in actual}
    assert len(matched_names) == len(actual)
    assert all(
        similarity == jaccard[name, other] >= 0.5 for name, other, similarity in actual
    )
    assert matched_names >= {
        name for (name, _), similarity in jaccard.items() if similarity == 1
    }
    assert len(matched_names) >= 0.9 * len(
        {name for (name, _), similarity in jaccard.items() if similarity >= 0.5}
    )


def test_similar_terms(spark):
    members = rows(
        get_search_impressions(read_table(spark, data_folder("sf0.01"), "impressions"))
    )
    _assert_partners(rows(approx_similar_terms(spark, data_folder("sf0.01"))), members)


def test_similar_sets_at_threshold_with_dense_clusters_and_hot_item(spark):
    sets = {
        f"edge{start}": [0, *range(start, start + 5)]
        for n in range(1, 150)
        for start in (100 * n, 100 * n + 2)
    }
    sets |= {f"equal{n}": range(-9, 0) for n in range(50)}
    sets |= {f"near{n}": [*range(-29, -20), -100 - n] for n in range(80)}
    members = [
        (name, item)
        for name, items in (sets | {"small": range(-9, -5)}).items()
        for item in items
    ]
    _assert_partners(
        rows(find_similar_sets(make_df(spark, "name string, item bigint", members), 5)),
        members,
    )


def test_similar_sets_when_all_sets_share_two_items(spark):
    rng = random.Random(11)
    sets = {
        f"set{n}": {0, 1, *rng.sample(range(2, 40), rng.randint(3, 9))}
        for n in range(300)
    }
    members = [(name, item) for name, items in sets.items() for item in items]
    _assert_partners(
        rows(find_similar_sets(make_df(spark, "name string, item bigint", members), 5)),
        members,
    )


def test_similar_sets_finds_single_match_among_many_candidates(spark):
    sets = {
        f"set{n}": [-1, -2, -3, n // 2, 1000 + n // 2, 2000 + n, 3000 + n]
        for n in range(600)
    }
    members = [(name, item) for name, items in sets.items() for item in items]
    _assert_partners(
        rows(find_similar_sets(make_df(spark, "name string, item bigint", members), 5)),
        members,
    )


def test_similar_sets_matches_thousands_of_supersets_to_common_subset(spark):
    spokes = {
        f"spoke{n}": [*range(-6, 0), *range(4 * n, 4 * n + 4)] for n in range(3000)
    }
    members = [
        (name, item)
        for name, items in (spokes | {"hub": range(-6, 0)}).items()
        for item in items
    ]
    hub_row, *spoke_rows = rows(
        find_similar_sets(make_df(spark, "name string, item bigint", members), 5)
    )
    assert len(spoke_rows) == len(spokes)
    assert spoke_rows == sorted((name, "hub", 0.6) for name in spokes)
    assert hub_row[::2] == ("hub", 0.6) and hub_row[1] in spokes


def test_similar_sets_has_full_recall_without_neighbour_candidates(spark, monkeypatch):
    empty_pairs_df = make_df(
        spark, "name string, size bigint, other string, other_size bigint", []
    )
    monkeypatch.setattr(
        "tallybook.operators.similarity._neighbours", lambda df: empty_pairs_df
    )
    monkeypatch.setattr("tallybook.operators.similarity._SETS_PER_BLOCK", 7)
    rng = random.Random(12)
    sets = {
        f"set{n}": {0, *rng.sample(range(1, 40), rng.randint(3, 14))}
        for n in range(300)
    }
    sets |= {
        "half": set(range(100, 105)),
        "whole": set(range(100, 110)),
        "twin": set(range(100, 110)),
    }
    members = [(name, item) for name, items in sets.items() for item in items]
    actual = rows(
        find_similar_sets(make_df(spark, "name string, item bigint", members), 5)
    )
    _assert_partners(actual, members)
    pairs = itertools.permutations(
        [name for name, items in sets.items() if len(items) >= 5], 2
    )
    assert {row[0] for row in actual} == {
        a for a, b in pairs if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])
    }


def _assert_top_partners(spark, baskets: list[set[int]]) -> None:
    members = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    incidence = np.zeros((len(baskets), max(map(max, baskets)) + 1))
    incidence[tuple(zip(*members))] = 1
    pair_counts = (incidence.T @ incidence).astype(int)
    item_counts = incidence.sum(axis=0)
    np.fill_diagonal(pair_counts, 0)
    expected = [
        (
            item,
            rank,
            other,
            counts[other],
            counts[other] / (item_counts[item] + item_counts[other] - counts[other]),
        )
        for item, counts in enumerate(pair_counts)
        for rank, other in zip((1, 2, 3), np.argsort(-counts, kind="stable"))
        if counts[other] >= 2
    ]
    assert (
        rows(
            cooccurrence.top_cooccurring_items(
                make_df(spark, "basket int, item bigint", members), 3, 2
            )
        )
        == expected
    )


def test_top_cooccurring_items_with_sharded_items_and_sliced_baskets(
    spark, monkeypatch
):
    for name, value in {
        "TALLIES_PER_TILE": 400,
        "BASKETS_PER_SHARE": 20,
        "ITEMS_PER_SLICE": 10,
    }.items():
        monkeypatch.setattr(cooccurrence, name, value)
    rng = random.Random(8)
    baskets = [set(range(90)), set(range(30, 120)), set(range(0, 120, 3))]
    _assert_top_partners(
        spark,
        baskets + [{0, *rng.sample(range(70), rng.randint(0, 6))} for _ in range(150)],
    )


def test_top_cooccurring_items_with_many_large_baskets(spark):
    probabilities = np.random.default_rng(3).permutation(
        np.minimum(1, 500 / np.arange(1, 2001))
    )
    incidence = np.random.default_rng(4).random((250, 2000)) < probabilities
    baskets = [set(np.flatnonzero(row).tolist()) for row in incidence]
    _assert_top_partners(
        spark, baskets + baskets[:20] * 3 + [set(range(1500, 2700))] * 2
    )


@pytest.mark.parametrize("limit", [1, 3, 100])
def test_top_cooccurring_items_with_duplicate_rows_and_null_basket_key(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(cooccurrence, "ITEMS_PER_SLICE", limit)
    baskets = {
        None: [1, 2, 1, 2],
        "a": [2, 1],
        "b": [1, 2, 3],
        "c": [3, 4, 4],
        "d": [3, 3],
    }
    members = [(basket, item) for basket, items in baskets.items() for item in items]
    actual = rows(
        cooccurrence.top_cooccurring_items(
            make_df(spark, "basket string, item bigint", members), 3, 2
        )
    )
    assert actual == [(1, 1, 2, 3, 1.0), (2, 1, 1, 3, 1.0)]


def test_top_competitors_with_duplicate_and_incomplete_records(spark):
    base_key = {"fluentd_time": format_log_time(0), "track_id": "t"}
    list_keys = [
        base_key,
        base_key,
        base_key | {"page_id": ""},
        base_key | {"block_id": ""},
    ]
    list_keys += [
        base_key | invalid
        for invalid in ({"track_id": ""}, {"track_id": None}, {"fluentd_time": None})
    ]
    records = [
        key | {"parent_dish_id": dish} for key in list_keys for dish in (1, 2, None)
    ]
    records += [base_key | {"search_term": "", "parent_dish_id": 1}, {}]
    assert rows(find_top_competitors(make_df(spark, "impressions", records))) == [
        (1, 1, 2, 3, 0.75),
        (2, 1, 1, 3, 0.75),
    ]
    assert rows(find_top_competitors(make_df(spark, "impressions", []))) == []


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    keys = random.Random(9).sample(range(10_000), 500)
    with session_settings(spark, NO_COALESCE_CONF):
        actual = rows(
            add_global_row_number(make_df(spark, "key int", zip(keys)), "key", "place"),
            "place",
            "key",
        )
    assert actual == list(enumerate(sorted(keys), 1))
