"""Test SimHash fingerprints, near-duplicate pairs and groups against a brute-force reference."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyward.llm.documents import WORD_PATTERN
from tallyward.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tallyward.llm.vantage_trees import VantagePointTree
from tallyward.schemas import BIGINT
from tallyward.session import settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_unchanged,
    documents,
    id_order,
    generate_text,
)
from tests.support import in_order, table, collect_sorted_tuples, values

ROWS = [
    *EDGE_CASE_ROWS,
    *[
        (n, f"{generate_text(n % 3, 500)} {generate_text(n, n // 3)}")
        for n in range(60)
    ],
    (100, generate_text(0, 500).replace("ka", "KA")),
    (101, generate_text(101, 61_000)),
]


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def compute_reference_fingerprint(text):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            (2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes))
            << bit
            for bit in range(64)
        )
    )


@pytest.fixture(scope="module")
def groups_by_loop():
    fingerprints = [compute_reference_fingerprint(text) for _, text in ROWS]
    labels = list(range(len(ROWS)))
    for a, b in combinations(range(len(ROWS)), 2):
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    min_id_by_group = {
        group: min(
            (row[0] for row, label in zip(ROWS, labels) if label == group), key=id_order
        )
        for group in labels
    }
    return in_order(
        (row[0], fingerprint, min_id_by_group[label])
        for row, fingerprint, label in zip(ROWS, fingerprints, labels)
    )


def test_groups_match_all_pairs_reference(spark, groups_by_loop):
    assert (
        collect_sorted_tuples(near_duplicate_groups(documents(spark, ROWS)))
        == groups_by_loop
    )


def test_keeps_one_row_per_group(spark, groups_by_loop):
    docs = documents(spark, ROWS)
    deduped_df = drop_near_duplicates(docs)
    assert values(deduped_df, "doc_id") == sorted(
        doc_id for doc_id, _, min_id in set(groups_by_loop) if doc_id == min_id
    )
    assert_clashing_columns_unchanged(deduped_df, docs)


@pytest.mark.parametrize("max_distance", [2, 5])
def test_finds_each_pair_exactly_once_across_shard_boundaries(spark, max_distance):
    rng = Random(0)
    centres = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(60)]]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 5), rng.randint(0, 3)))
        for _ in range(1_500)
    )
    fingerprints = sorted(
        {
            to_signed_int64(rng.choice(centres[:1] * 30 + centres) ^ mask)
            for mask in flip_masks
        }
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        actual = collect_sorted_tuples(
            find_near_duplicate_pairs(
                table(spark, zip(fingerprints), fingerprint=BIGINT),
                max_distance,
                shard_size=40,
            )
        )
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert sorted(tuple(sorted(pair)) for pair in actual) == expected


def test_vantage_point_tree_search_prunes_most_leaves():
    points = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    point_indices, _ = VantagePointTree.fit(points, 10).reach(points, 2)
    assert len(point_indices) / len(points) < 0.05 * 2**10


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
