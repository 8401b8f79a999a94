"""Tests for SimHash fingerprints, edges and connected components against brute force."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df
from tests.support.building import create_df
from tests.support.comparing import assert_rows
from tierline.llm import components, queries, simhash


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_connected_components(edges):
    groups = {}
    for left, right in edges:
        if left not in groups or right not in groups[left]:
            merged = groups.get(left, frozenset([left])) | groups.get(
                right, frozenset([right])
            )
            groups.update(dict.fromkeys(merged, merged))
    return groups


def brute_force_groups(fingerprints, max_distance):
    fingerprints = np.array(list(set(fingerprints)), np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    return find_connected_components(fingerprints[np.argwhere(adjacency)].tolist())


def expected_rows(rows):
    hashed = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = brute_force_groups([value for _, value in hashed], 4)
    ids = defaultdict(list)
    for doc_id, value in hashed:
        ids[groups[value]] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, value, min(ids[groups[value]], default=None))
        for doc_id, value in hashed
    ]


def group_by_root(rows):
    members = defaultdict(set)
    for node, root in rows:
        members[root].add(node)
    return set(map(frozenset, members.values()))


@pytest.mark.parametrize("distance", [1, 4])
def test_clustering_matches_brute_force_with_skewed_segments(spark, distance):
    rng, fingerprints = random.Random(distance), {0, 1, 2**63, 2**64 - 1, 2**64 - 2}
    for i in range(700):
        flipped_bits = rng.sample(range(64), distance + i % 2)
        fingerprints |= {
            base := rng.getrandbits(64),
            base ^ sum(1 << bit for bit in flipped_bits),
        }
    fingerprints |= {
        rng.getrandbits(22 if distance == 4 else 11) << 21 for _ in range(300)
    }
    signed = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    clusters_df = simhash.cluster_fingerprints(
        create_df(spark, "fingerprint bigint", zip(signed)), distance, block_size=16
    )
    expected = {
        group
        for group in brute_force_groups(fingerprints, distance).values()
        if len(group) > 1
    }
    assert (
        group_by_root((node % 2**64, root) for node, root in clusters_df.collect())
        == expected
    )


def test_merges_chain_and_star_graphs_across_small_tasks(spark):
    chain_edges = [(n, n + 1) for n in range(400)]
    hub_edges = [(1000, 1001 + n) for n in range(300)]
    edges = [*chain_edges, *hub_edges, (5000, 5001), (-7, 200)]
    stars = [row for left, right in edges for row in ((left, right), (right, right))]
    merged = components.merge_stars(
        create_df(spark, "node bigint, root bigint", stars), 200
    ).collect()
    assert len(merged) == len(find_connected_components(edges))
    assert group_by_root(merged) == set(find_connected_components(edges).values())


def test_local_stars_bounds_batch_size_and_preserves_connectivity(monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    edges = np.random.default_rng(0).integers(-900, 900, (40, 2, 30))
    stars = list(components.local_stars(map(tuple, edges)))
    assert len(stars) > 3 and max(len(nodes) for nodes, _ in stars) <= 300
    actual = find_connected_components(np.hstack(stars).T.tolist())
    assert actual == find_connected_components(np.hstack(edges).T.tolist())


def test_groups_edge_case_rows(odd_docs):
    grouped = simhash.find_groups(odd_docs).collect()
    rows = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in grouped]
    assert_rows(rows, expected_rows(EDGE_CASE_ROWS))


def test_deduplicate_keeps_one_row_per_group_under_skew(spark, odd_docs):
    extra_rows = [(1000 + n, "The  SAME four words") for n in range(600)] + [
        (99, f"{LONG_TEXT} end")
    ]
    docs = odd_docs.unionByName(
        create_documents_df(spark, extra_rows), allowMissingColumns=True
    )
    deduped_df = simhash.deduplicate(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = {
        row[:2]
        for row in expected_rows(EDGE_CASE_ROWS + extra_rows)
        if row[0] == row[2]
    }
    assert_rows(
        [(row.doc_id, fingerprint(row.text)) for row in deduped_df.collect()], expected
    )
    assert 99 not in dict(expected)


def test_deduplicate_handles_empty_input(no_docs):
    assert simhash.deduplicate(no_docs).collect() == []


def test_sample_matches_brute_force(spark, sample_dir, sample_docs):
    expected = expected_rows(sample_docs.select("doc_id", "text").collect())
    expected_hex = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    ]
    assert_rows(queries.near_duplicate_groups(spark, sample_dir), expected_hex)
