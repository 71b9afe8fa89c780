"""Nearest neighbour search by inner product, using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

A vector's hash code is the sign bits of its coordinates under learned rotations, split into substrings.
Each index shard has one hash table per substring. Two codes within Hamming distance r differ by at most
r // SUBSTRINGS bits in some substring, so probing the tables to that distance retrieves every code
within r. Candidates are reranked using their original vectors, and the per-shard top k are merged.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, xxhash64

from tallystream.llm.expressions import quoted
from tallystream.llm.tasks import unflatten_bytes, flatten_bytes, lengths_to_offsets
from tallystream.operators.ordered import top_per_group
from tallystream.scratch import materialize

SUBSTRINGS = 20
SUBSTRING_BITS = 12
CODE_BITS = SUBSTRINGS * SUBSTRING_BITS

_ROTATION_STEPS = 10
_KEYS = np.arange(1 << SUBSTRING_BITS)
_MASKS_BY_DISTANCE = [
    _KEYS[np.bitwise_count(_KEYS) == distance] for distance in range(SUBSTRING_BITS + 1)
]
_UNSEEN_DISTANCE = CODE_BITS + 1
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class HashIndex:
    """An index of a table's valid vectors and their hash codes.

    A row is skipped, both as a candidate and as a query, if its id is null or its vector is null, zero
    or has a null or non-finite component. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. Missing components are 0. Other columns are ignored; an empty table gives no results.
    """

    rows: DataFrame
    """Indexed rows with columns (id, vector, code)."""

    size: int
    rotation: np.ndarray

    shard_rows: int
    """Approximate number of indexed rows, and of queries, that a task holds in memory at once."""

    @classmethod
    def build(
        cls,
        df: DataFrame,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        fit_rows: int = 4096,
        shard_rows: int = 32_768,
    ) -> "HashIndex":
        """Fit the rotations on at most `fit_rows` rows, sampled by id hash, and index all valid rows."""
        vectors = _prepare_vectors(df, id_column, vector_column)
        size, width = vectors.selectExpr(
            "count(*)", "coalesce(max(size(vector)), 1)"
        ).first()
        sample = vectors.orderBy(xxhash64("id")).limit(fit_rows).toArrow()
        rotation = fit_rotation(_to_matrix(sample["vector"], width))
        encoded = vectors.mapInArrow(
            partial(_add_hash_codes, rotation),
            "id BIGINT, vector ARRAY<DOUBLE>, code BINARY",
        )
        return cls(encoded, size, rotation, shard_rows)

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        confidence: float = 0.95,
    ) -> DataFrame:
        """Return each query's approximate top `k` as (query_id, rank, vec_id, score), excluding its own id.

        Scores are exact and ties are broken by ascending id. Each query expands its search radius until
        a row scoring as high as its k-th result would fall within it with probability `confidence`.
        Higher-scoring rows are more likely to be found.
        """
        shard_factory = partial(
            _HashedShard, self.rotation, NormalDist().inv_cdf(confidence)
        )
        return self._best_of_shards(
            _prepare_vectors(queries, id_column, vector_column), k, shard_factory
        )

    def search_exactly(
        self,
        queries: DataFrame,
        k: int,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Run a brute-force `search`, as ground truth for measuring recall."""
        return self._best_of_shards(
            _prepare_vectors(queries, id_column, vector_column),
            k,
            partial(_Shard, len(self.rotation)),
        )

    def _best_of_shards(
        self, queries: DataFrame, k: int, shard_factory: Callable
    ) -> DataFrame:
        """Search each (shard, query block) pair in a cogroup of bounded size and merge the top `k` per query."""
        if k < 1:
            raise ValueError("Ask for at least one neighbour.")
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        num_shards = max(1, math.ceil(self.size / self.shard_rows))
        num_blocks = max(
            math.ceil(queries.count() / self.shard_rows),
            math.ceil(parallelism / num_shards),
        )

        def replicate_and_group(
            df: DataFrame,
            bucket_column: str,
            num_buckets: int,
            replica_column: str,
            num_replicas: int,
        ):
            bucketed = df.withColumn(
                bucket_column, pmod(F.hash("id"), lit(num_buckets))
            )
            replicated = bucketed.withColumn(
                replica_column, expr(f"explode(sequence(0, {num_replicas - 1}))")
            )
            # Each group is compute-heavy for its size, so Spark must not coalesce small partitions.
            return replicated.repartition(
                2 * num_shards * num_blocks, "shard", "block"
            ).groupBy("shard", "block")

        def search_group(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
            return (
                shard_factory(index_rows, k).answer(query_rows)
                if len(index_rows) and len(query_rows)
                else _RESULT_SCHEMA.empty_table()
            )

        cogrouped = replicate_and_group(
            self.rows, "shard", num_shards, "block", num_blocks
        ).cogroup(
            replicate_and_group(queries, "block", num_blocks, "shard", num_shards)
        )
        candidates = cogrouped.applyInArrow(
            search_group, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
        )
        ranked = top_per_group(
            candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return ranked.select("query_id", col("rank").cast("int"), "vec_id", "score")


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if `exact` is empty."""
    joined = exact.join(
        retrieved.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.selectExpr("coalesce(try_divide(count(hit), count(*)), 1D)").first()[
        0
    ]


def fit_rotation(sample: np.ndarray, seed: int = 0) -> np.ndarray:
    """Fit CODE_BITS projection directions by iterative quantization (Gong and Lazebnik, 2011).

    Each rotation aligns the sample with the hypercube's vertices, so that few coordinates are near zero.
    It yields one bit per dimension; independently initialized rotations are concatenated to fill the code.
    """
    width = sample.shape[1]
    normalized = _l2_normalize(sample)
    centred = normalized - normalized.sum(axis=0) / max(len(sample), 1)
    rng = np.random.default_rng(seed)
    rotations = []
    for bit_offset in range(0, CODE_BITS, width):
        rotation = np.linalg.qr(
            rng.standard_normal((width, min(width, CODE_BITS - bit_offset)))
        )[0]
        for _ in range(_ROTATION_STEPS):
            # Adding the current rotation stabilizes the directions that the sample leaves unconstrained.
            u, _, vt = np.linalg.svd(
                centred.T @ np.sign(centred @ rotation) + rotation, full_matrices=False
            )
            rotation = u @ vt
        rotations.append(rotation)
    return np.hstack(rotations)


def encode(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Return each vector's hash code as one integer per substring."""
    bits = (_l2_normalize(vectors) @ rotation > 0).reshape(
        len(vectors), SUBSTRINGS, SUBSTRING_BITS
    )
    return (bits @ (1 << np.arange(SUBSTRING_BITS))).astype("<u2")


class SubstringTables:
    """One hash table per code substring, mapping substring values to row indices."""

    def __init__(self, codes: np.ndarray):
        buckets = (codes + (np.arange(SUBSTRINGS) << SUBSTRING_BITS)).ravel()
        self._rows = np.argsort(buckets, kind="stable") // SUBSTRINGS
        self._counts = np.bincount(buckets, minlength=SUBSTRINGS << SUBSTRING_BITS)
        self._starts = lengths_to_offsets(self._counts)

    def probe(self, code: np.ndarray, searched_radius: int, radius: int) -> np.ndarray:
        """Expand a search from `searched_radius` (initially -1) to `radius` and return candidate row indices.

        The result may contain duplicates. Each radius step probes one table at one more bit of distance.
        A code not retrieved by step r exceeds the probed distance in every table, so its total Hamming
        distance exceeds r.
        """
        steps = (
            divmod(step, SUBSTRINGS) for step in range(searched_radius + 1, radius + 1)
        )
        buckets = np.concatenate(
            [
                _MASKS_BY_DISTANCE[distance]
                ^ (table << SUBSTRING_BITS | int(code[table]))
                for distance, table in steps
            ]
        )
        counts = self._counts[buckets]
        offsets = lengths_to_offsets(counts)
        return self._rows[
            np.repeat(self._starts[buckets] - offsets[:-1], counts)
            + np.arange(offsets[-1])
        ]


class _Shard:
    """An index shard held in a task's memory and searched by brute force."""

    def __init__(self, width: int, rows: pa.Table, k: int):
        rows = rows.sort_by("id")
        self._rows = rows.filter(
            _rank_duplicates(_to_matrix(rows["vector"], width)) <= k
        )
        self._ids = self._rows["id"].to_numpy()
        self._vectors = _to_matrix(self._rows["vector"], width)
        self._k = k

    def answer(self, queries: pa.Table) -> pa.Table:
        query_ids = queries["id"].to_numpy()
        rows, scores = zip(
            *map(
                self._nearest,
                query_ids,
                _to_matrix(queries["vector"], self._vectors.shape[1]),
            )
        )
        columns = [
            np.repeat(query_ids, list(map(len, rows))),
            self._ids[np.concatenate(rows)],
            np.concatenate(scores),
        ]
        return pa.table(columns, schema=_RESULT_SCHEMA)

    def _nearest(
        self, query_id: int, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._rerank(query_id, query, np.arange(len(self._ids)))

    def _rerank(
        self, query_id: int, query: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = rows[self._ids[rows] != query_id]
        # Unlike a matrix product, this rounds identically for equal vectors regardless of row position.
        scores = (self._vectors[rows] * query).sum(axis=1)
        top_k = np.lexsort((rows, -scores))[: self._k]
        return rows[top_k], scores[top_k]


class _HashedShard(_Shard):
    def __init__(self, rotation: np.ndarray, z_score: float, rows: pa.Table, k: int):
        super().__init__(len(rotation), rows, k)
        codes = (
            flatten_bytes(self._rows["code"].combine_chunks())[0]
            .view("<u2")
            .reshape(-1, SUBSTRINGS)
        )
        self._tables = SubstringTables(codes)
        self._code_words = codes.view(np.uint64).T.copy()
        self._longest = np.linalg.norm(self._vectors, axis=1).max()
        self._rotation = rotation
        self._deviations = z_score

    def _nearest(
        self, query_id: int, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        (code,) = encode(query[None], self._rotation)
        distances = np.full(len(self._ids), _UNSEEN_DISTANCE, np.uint8)
        top_rows = np.arange(0)
        searched_radius = -1
        target_radius = CODE_BITS
        while searched_radius < target_radius:
            radius = min(target_radius, searched_radius + SUBSTRINGS)
            is_candidate = np.zeros(len(distances), bool)
            is_candidate[self._tables.probe(code, searched_radius, radius)] = True
            new_rows = np.flatnonzero(is_candidate & (distances == _UNSEEN_DISTANCE))
            differing_bits = (
                self._code_words.take(new_rows, axis=1) ^ code.view(np.uint64)[:, None]
            )
            distances[new_rows] = np.bitwise_count(differing_bits).sum(
                axis=0, dtype=np.uint8
            )
            rows_in_range = np.flatnonzero(
                (distances > searched_radius) & (distances <= radius)
            )
            top_rows, scores = self._rerank(
                query_id, query, np.concatenate([top_rows, rows_in_range])
            )
            searched_radius = radius
            if len(top_rows) == self._k:
                target_radius = self._radius_for(scores[-1], np.linalg.norm(query))
        return top_rows, scores

    def _radius_for(self, score: float, query_norm: float) -> int:
        """Return the Hamming radius needed to find rows scoring at least `score` with the configured confidence.

        The score bounds a row's angle to the query, and each bit differs with probability angle / pi.
        """
        if not (0 < score < math.inf and 0 < query_norm * self._longest < math.inf):
            return CODE_BITS
        flip_probability = (
            math.acos(min(score / (query_norm * self._longest), 1)) / math.pi
        )
        stddev = math.sqrt(CODE_BITS * flip_probability * (1 - flip_probability))
        return min(
            math.ceil(CODE_BITS * flip_probability + self._deviations * stddev),
            CODE_BITS,
        )


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    rows = df.selectExpr(
        f"bigint({quoted(id_column)}) AS id",
        f"CAST({quoted(vector_column)} AS ARRAY<DOUBLE>) AS vector",
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_rows = rows.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    return materialize(valid_rows.groupBy("id").agg(F.min("vector").alias("vector")))


def _add_hash_codes(rotation: np.ndarray, batches):
    for batch in batches:
        codes = encode(_to_matrix(batch["vector"], len(rotation)), rotation).view(
            np.uint8
        )
        packed = unflatten_bytes(
            codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
        )
        yield batch.append_column("code", packed.cast(pa.binary()))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(
        axis=1, keepdims=True, initial=np.finfo(float).tiny
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _rank_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Return each vector's zero-based rank among its duplicates.

    Ties go to earlier rows, so a duplicate with rank greater than k can never be a search result.
    """
    keys = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.itemsize * vectors.shape[1]}")
        .ravel()
    )
    _, groups, counts = np.unique(keys, return_inverse=True, return_counts=True)
    order = np.argsort(groups, kind="stable")
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order)) - lengths_to_offsets(counts)[groups[order]]
    return ranks
