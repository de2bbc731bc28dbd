"""Approximate nearest neighbour search using an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is a sorted array of hashes, one per vector, where each bit is the sign of a random projection. A query
finds its longest matching prefix in every tree, then shortens the prefix in all trees together, computing distances
to the new candidates at each level. It stops once a vector as close as its k-th best would have been found with the
target probability (Aumüller et al., 2019). The recall guarantee therefore holds on any data; only the cost varies.

Vectors are partitioned by id into shards of bounded size, each with its own forest, and queries are replicated to all
shards in blocks. Large numbers of identical vectors therefore do not cause skew.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.draws import RowRandomGenerator
from tallyward.functions.numbers import finite
from tallyward.llm.arrays import concat_ranges
from tallyward.operators.ordering import top_n_per_group

HASH_BITS = 48
MIN_SHARDS = 4

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    recall: float = 0.92,
    trees: int = 64,
    shard_rows: int = 20_000,
    block_queries: int = 50_000,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest ``vectors``: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. The score is the Euclidean distance
    in double precision, and ties go to the lower id. Each true neighbour is found with a probability of at least
    ``recall``; at 1 the search is exhaustive. A query never matches its own id or a vector of a different dimension.
    Rows with a null id are dropped, as are vectors that are null, empty or all zero or that contain a null or
    non-finite value. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_shards = max(math.ceil(vectors.count() / shard_rows), MIN_SHARDS)
    num_blocks = max(math.ceil(queries.count() / block_queries), 1)

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        deduplicated = df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        partitioned = deduplicated.withColumns(
            {
                "dimensions": F.size("embedding"),
                partition_col: RowRandomGenerator(seed, "vec_id")
                .integer(partition_col, 0, num_partitions - 1)
                .cast("int"),
            }
        )
        return partitioned.withColumn(
            replica_col, _explode_range(num_replicas)
        ).groupBy("dimensions", "shard", "block")

    def search_shard(vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
        if not vector_table.num_rows or not query_table.num_rows:
            return _NEIGHBOUR_SCHEMA.empty_table()
        vector_table = vector_table.sort_by("vec_id")
        forest = PrefixForest(
            vector_table["vec_id"].to_numpy(),
            _to_embedding_matrix(vector_table),
            trees,
            seed,
        )
        query_ids = query_table["vec_id"].to_numpy()
        ids, scores = zip(
            *[
                forest.search(query, query_id, k, recall)
                for query_id, query in zip(query_ids, _to_embedding_matrix(query_table))
            ]
        )
        repeated_query_ids = np.repeat(
            query_ids, [len(neighbour_ids) for neighbour_ids in ids]
        )
        return pa.table(
            [repeated_query_ids, np.concatenate(ids), np.concatenate(scores)],
            schema=_NEIGHBOUR_SCHEMA,
        )

    cogrouped = partition_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    ).cogroup(
        partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
    )
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    nearest = top_n_per_group(candidates, ["query_id"], ["score", "vec_id"], k, "rank")
    return nearest.select("query_id", "rank", "vec_id", "score")


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours that appear in ``approximate``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        approximate.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    num_hits, num_expected = joined.agg(F.count("hit"), F.count("*")).first()
    return num_hits / num_expected if num_expected else 1.0


class PrefixForest:
    """LSH forest for one shard. All trees share one sorted array, with each hash prefixed by its tree index."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._centre = vectors.mean(axis=0)
        self._planes = np.random.default_rng(seed).standard_normal(
            (trees, vectors.shape[1], HASH_BITS)
        )
        self._tree_numbers = np.arange(trees) << HASH_BITS
        centred = vectors - self._centre
        radii = np.linalg.norm(centred, axis=1)
        self._radii = radii.min(), radii.max()
        keys = (
            self._tree_numbers[:, None]
            | [_pack_sign_bits(centred @ planes) for planes in self._planes]
        ).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._rows = order % len(vectors)

    def search(
        self, query: np.ndarray, query_id: int, k: int, recall: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the approximate ``k`` nearest vectors, excluding ``query_id``."""
        centred = query - self._centre
        keys = self._tree_numbers | _pack_sign_bits(centred @ self._planes)
        radius = float(np.linalg.norm(centred))
        low = high = np.searchsorted(self._keys, keys)
        unvisited = self._ids != query_id
        top_rows = np.empty(0, np.int64)
        top_distances = np.empty(0)
        for depth in range(self._longest_match(keys, low), -1, -1):
            span = 1 << (HASH_BITS - depth)
            prefixes = keys & -span
            new_low, new_high = np.searchsorted(self._keys, [prefixes, prefixes + span])
            new_positions = concat_ranges(
                np.concatenate([new_low, high]),
                np.concatenate([low - new_low, new_high - high]),
            )
            low, high = new_low, new_high
            if len(new_positions):
                is_candidate = np.zeros_like(unvisited)
                is_candidate[self._rows[new_positions]] = True
                top_rows, top_distances = self._nearest(
                    query,
                    np.flatnonzero(is_candidate & unvisited),
                    top_rows,
                    top_distances,
                    k,
                )
                unvisited &= ~is_candidate
            if len(top_rows) == k:
                miss_probability = (
                    1 - self._bit_agreement(radius, float(top_distances[-1])) ** depth
                ) ** len(keys)
                if miss_probability < 1 - recall:
                    break
        return self._ids[top_rows], top_distances

    def _longest_match(self, keys: np.ndarray, insertion_points: np.ndarray) -> int:
        """Return the longest matching prefix length in any tree. The best match is adjacent to an insertion point."""
        adjacent_keys = self._keys[
            np.clip([insertion_points - 1, insertion_points], 0, len(self._keys) - 1)
        ]
        return HASH_BITS - int((adjacent_keys ^ keys).min()).bit_length()

    def _nearest(
        self,
        query: np.ndarray,
        rows: np.ndarray,
        top_rows: np.ndarray,
        top_distances: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        deltas = self._vectors[rows]
        deltas -= query
        distances = np.sqrt(np.square(deltas, out=deltas).sum(axis=1))
        within_bound = distances <= (
            top_distances[-1] if len(top_rows) == k else np.inf
        )
        rows = np.concatenate([top_rows, rows[within_bound]])
        distances = np.concatenate([top_distances, distances[within_bound]])
        order = np.lexsort([self._ids[rows], distances])[:k]
        return rows[order], distances[order]

    def _bit_agreement(self, radius: float, distance: float) -> float:
        """Return a lower bound on the per-bit collision probability for a vector within ``distance`` of the query.

        The probability decreases with the angle between the two centred vectors. That angle is largest where a line
        from the centre is tangent to the ball around the query, or as close to that as the indexed radii allow.
        """
        tangent = math.sqrt(max(radius * radius - distance * distance, 0))
        neighbour_radius = min(max(tangent, self._radii[0]), self._radii[1])
        if not 0 < radius * neighbour_radius < math.inf:
            return 0.0
        cosine = (
            radius * radius + neighbour_radius * neighbour_radius - distance * distance
        ) / (2 * radius * neighbour_radius)
        return 1 - math.acos(min(max(cosine, -1), 1)) / math.pi


def _pack_sign_bits(projections: np.ndarray) -> np.ndarray:
    return (projections > 0) @ (1 << np.arange(HASH_BITS))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    embedding = F.col("embedding")
    is_valid = F.forall(embedding, lambda value: finite(value).isNotNull()) & F.exists(
        embedding, lambda value: value != 0
    )
    return df.select(F.col("vec_id").cast("long"), embedding).filter(
        F.col("vec_id").isNotNull() & is_valid
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(table.num_rows, -1)
    )
