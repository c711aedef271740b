"""Test SimHash fingerprints, the trie join and near-duplicate groups against a brute-force pairwise reference."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from spendcast.llm import frames, queries
from spendcast.llm.components import connected_components
from spendcast.llm.simhash import drop_near_duplicates, near_duplicate_groups
from spendcast.llm.trie_join import hamming_links
from spendcast.session import create_literal_df
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    documents,
    lower,
    make_edge_case_documents,
    prose,
    split_words,
)


def fingerprint(text):
    words = split_words(lower(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def find_pairs_within_distance(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def compute_expected_rows(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    component_by_node = find_connected_components(
        values, find_pairs_within_distance(values, 2)
    )
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in component_by_node[value]
        ]
        yield doc_id, value, min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        ), len(member_ids)


@pytest.mark.parametrize(
    ("distance", "max_node_size"), [(1, 1000), (2, 1000), (2, 40), (5, 1000)]
)
def test_trie_join_finds_each_pair_within_hamming_distance_once(
    spark, distance, max_node_size
):
    rng, values = random.Random(distance), [0, 2**64 - 1, 2**63]
    values += [rng.getrandbits(64) for _ in range(150)] + [
        rng.getrandbits(56) for _ in range(30)
    ]
    for _ in range(500):
        values.append(
            rng.choice(values[:200])
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints_df = create_literal_df(
        spark, [(signed(value),) for value in set(values)], "fingerprint long"
    )
    actual = hamming_links(
        fingerprints_df, distance, max_node_size=max_node_size
    ).collect()
    expected = find_pairs_within_distance(set(values), distance)
    assert sorted(map(sorted, actual)) == sorted(
        sorted(map(signed, pair)) for pair in expected
    )


@pytest.mark.parametrize("max_leftover_links", [0, 1000])
def test_connected_components_handles_chain_and_star_graphs(spark, max_leftover_links):
    edges = [
        *pairwise(range(-10, 12)),
        *((500, leaf) for leaf in range(400, 600)),
        (900, 901),
        (901, 900),
    ]
    actual = connected_components(
        create_literal_df(spark, edges, "a long, b long"), max_leftover_links
    ).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert (
        len(actual) == len(expected)
        and len({component for _, component in actual}) == 3
    )
    assert all(component in expected[node] for node, component in actual)


def test_edge_case_groups_match_brute_force(spark):
    rows = [
        *make_edge_case_documents(),
        *((200 + i, prose(7, 2000 + 5 * i, 10**6)) for i in range(30)),
    ]
    expected = [
        (doc_id, signed(value), *rest)
        for doc_id, value, *rest in compute_expected_rows(rows)
    ]
    groups_df = near_duplicate_groups(documents(spark, rows))
    assert_same_rows(
        groups_df.select("doc_id", "fingerprint", "component_id", "group_size"),
        expected,
    )


def test_skewed_duplicate_group_is_split_when_groups_are_not_broadcast(
    spark, large_table_plans, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    rows = [(doc_id, prose(max(doc_id, 900), 30)) for doc_id in range(1000)]
    groups_df = near_duplicate_groups(documents(spark, rows))
    expected = [(doc_id, *rest) for doc_id, _, *rest in compute_expected_rows(rows)]
    assert_same_rows(groups_df.select("doc_id", "component_id", "group_size"), expected)
    assert (
        max(
            size
            for _, size in groups_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 600
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = prose(1, 3000, 10**6)
    near_duplicates = [
        (5, long_text),
        (3, f"{long_text} more"),
        (3, f"{long_text} more"),
        (None, long_text),
    ]
    rows = [*near_duplicates, (7, None), (8, ""), (None, "a"), (3, "b")]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(3, f"{long_text} more"), (7, None), (None, "a"), (3, "b")],
    )
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, larger_dir, corpus_rows):
    expected = [
        (doc_id, f"{value:016x}", *rest)
        for doc_id, value, *rest in compute_expected_rows(corpus_rows)
    ]
    assert_same_rows(queries.simhash_groups(spark, larger_dir), expected)
