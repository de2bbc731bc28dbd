"""Near-duplicate detection using SimHash (Charikar, 2002), with exact range search in vantage-point trees.

Fingerprints are deduplicated first. A tree fitted on a bounded sample then assigns each fingerprint a primary shard,
and replicates it (flagged ``visiting``) to higher-numbered shards whose boundary is within range. Each shard indexes
its own fingerprints in a local tree and queries it with both those and the replicas. The sample affects only the
partitioning, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyward.llm.arrays import concat_ranges, find_run_starts
from tallyward.llm.documents import (
    DOCUMENT_KEY,
    ROW,
    TEXT,
    bounded_sample,
    add_document_keys,
    deduplicate_documents,
)
from tallyward.llm.vantage_trees import HASH_BITS, VantagePointTree, hamming_distance
from tallyward.operators.components import connected_components
from tallyward.operators.skew import repartition_if_small, lookup_join
from tallyward.staging import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

SHARD_SIZE = 100_000
# The partitioning tree is fitted on at most this many fingerprints, with at least 16 per shard.
MAX_SAMPLE_SIZE = 1 << 21
_SAMPLES_PER_SHARD = 128
_LEAF_SIZE = 16
_QUERY_BLOCK_SIZE = 1_024
_VOTE_BLOCK_SIZE = 60_000


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the lowest id in its near-duplicate group).

    Groups are the connected components formed by linking fingerprints that differ in at most ``max_distance`` bits.
    Null and empty texts have fingerprint zero, which is matched like any other. Duplicate rows get the same result,
    and a group with only null ids has a null ``component_id``. Other columns are ignored.
    """
    fingerprints, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    component_ids = stage(
        groups.groupBy("component").agg(F.min("first")["doc_id"].alias("component_id")),
        "groups",
    )
    labelled = lookup_join(
        groups, component_ids, "component", row_id="fingerprint"
    ).select("fingerprint", "component_id")
    return lookup_join(fingerprints, labelled, "fingerprint", row_id="row_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the lowest-id row of each of the ``near_duplicate_groups``, unchanged and only once even if duplicated."""
    _, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    canonical_keys = (
        groups.groupBy("component").agg(F.min("first").alias("first")).select("first.*")
    )
    return (
        deduplicate_documents(add_document_keys(docs))
        .join(canonical_keys, DOCUMENT_KEY, "left_semi")
        .select(f"{ROW}.*")
    )


def compute_simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash as a signed 64-bit integer: each bit is set if over half of the XXH64 shingle hashes set it.

    Only ASCII letters are lower-cased, and a shingle's words are joined by spaces. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """

    def hash_text(raw: bytes) -> int:
        words = raw.lower().split()
        shingles = map(
            b" ".join,
            zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
        )
        hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
        bit_counts = np.zeros(HASH_BITS, np.int64)
        num_shingles = 0
        while len(block := np.fromiter(islice(hashes, _VOTE_BLOCK_SIZE), "<u8")):
            bits = np.unpackbits(block.view(np.uint8), bitorder="little")
            bit_counts += bits.reshape(-1, HASH_BITS).sum(axis=0, dtype=np.uint16)
            num_shingles += len(block)
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles, bitorder="little"),
            "little",
            signed=True,
        )

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hash_text(value.as_py() or b"") for value in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    *,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Given distinct ``fingerprint`` values, return each pair ``a``, ``b`` within ``max_distance`` bits exactly once.

    Each fingerprint has a bounded number of neighbours (2,080 within two bits), so the output is at most linear in
    the input size.
    """
    spark = fingerprints.sparkSession
    fingerprints = fingerprints.select("fingerprint")
    num_shards = min(
        max(fingerprints.count() / shard_size, spark.sparkContext.defaultParallelism),
        MAX_SAMPLE_SIZE // 16,
    )
    depth = math.ceil(math.log2(num_shards))
    sample = bounded_sample(
        fingerprints, min(_SAMPLES_PER_SHARD << depth, MAX_SAMPLE_SIZE), "fingerprint"
    )
    tree = VantagePointTree.fit(sample.toArrow()["fingerprint"].to_numpy(), depth)

    def route_to_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy()
            point_indices, target_shards = tree.reach(points, max_distance)
            primary_shards = tree.home(points)[point_indices]
            routed = pa.record_batch(
                {
                    "shard": target_shards,
                    "visiting": target_shards != primary_shards,
                    "fingerprint": points[point_indices],
                }
            )
            yield routed.filter(target_shards >= primary_shards)

    routed = fingerprints.mapInArrow(
        route_to_shards, "shard long, visiting boolean, fingerprint long"
    )
    sorted_shards = routed.repartition("shard").sortWithinPartitions(
        "shard", "visiting"
    )
    return sorted_shards.mapInArrow(
        lambda batches: _search_shards(batches, max_distance), "a long, b long"
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints, and the distinct ones with their ``first`` document and ``component``."""
    texts = repartition_if_small(add_document_keys(docs).drop(ROW))
    fingerprints = texts.select(
        *DOCUMENT_KEY,
        "doc_id",
        compute_simhash(F.col(TEXT), shingle_words).alias("fingerprint"),
    )
    fingerprints = stage(
        fingerprints.withColumn("row_id", F.monotonically_increasing_id()),
        "fingerprints",
    )
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*DOCUMENT_KEY, "doc_id")).alias("first")
        ),
        "fingerprints",
    )
    components = connected_components(
        find_near_duplicate_pairs(distinct, max_distance)
    ).toDF("fingerprint", "component")
    groups = distinct.join(components, "fingerprint", "left")
    return fingerprints, groups.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def _search_shards(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield matching pairs, indexing one shard in memory at a time and streaming its replicas as queries."""
    indexed_shard = None
    for (shard, is_replica), runs in groupby(
        _iter_shard_runs(batches), key=lambda run: run[0]
    ):
        queries = (points for _, points in runs)
        if not is_replica:
            indexed_points = np.concatenate(list(queries))
            tree = VantagePointTree.fit(
                indexed_points, (len(indexed_points) // _LEAF_SIZE).bit_length()
            )
            indexed_points, leaf_offsets = tree.sort_into_leaves(indexed_points)
            indexed_shard, queries = shard, [indexed_points]
        elif shard != indexed_shard:
            continue
        for points in queries:
            for block in np.split(
                points, range(_QUERY_BLOCK_SIZE, len(points), _QUERY_BLOCK_SIZE)
            ):
                query_indices, leaves = tree.reach(block, max_distance)
                leaf_sizes = leaf_offsets[leaves + 1] - leaf_offsets[leaves]
                a = np.repeat(block[query_indices], leaf_sizes)
                b = indexed_points[concat_ranges(leaf_offsets[leaves], leaf_sizes)]
                is_match = (hamming_distance(a, b) <= max_distance) & (
                    is_replica or a < b
                )
                yield pa.record_batch({"a": a[is_match], "b": b[is_match]})


def _iter_shard_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], np.ndarray]]:
    for batch in batches:
        shards, is_replica, points = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        starts = find_run_starts(2 * shards + is_replica)
        for start, run in zip(starts, np.split(points, starts[1:])):
            yield (int(shards[start]), bool(is_replica[start])), run
