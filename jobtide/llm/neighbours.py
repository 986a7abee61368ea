"""Exact nearest-neighbour search by inner product, using a block matrix join on 8-bit codes.

Queries and corpus are each partitioned into blocks, and each UDF call processes one pair of blocks
(a *cell*). Vectors are quantised to 8-bit integers, and multiplying two quantised tiles gives
approximate scores with known error bounds. Only pairs whose upper bound reaches the k-th best lower
bound are rescored from the original vectors, and a heap per query merges the per-block top k.

The bounds always hold, so the result matches a brute-force search: recall is 1. The cost is
O(queries * corpus), parallelised over the block pairs. Each vector is replicated to every block of
the other side, so block size grows with the inputs, up to what fits in a task's memory. Nothing is
broadcast.

Edge cases: rows are dropped if the id is null or the vector is null, empty, zero, or has a null or
non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest vector.
Only vectors of the same dimension are compared. Ties go to the lower id. Empty input gives an empty
result.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.arrays import to_list_array, offsets
from jobtide.operators.skew import get_shuffle_partitions

BLOCK_ROWS = 2**16

_BLOCK_COMPONENTS = 2**22
_CELLS_PER_TASK = 4
_TILE_QUERIES, _TILE_CANDIDATES = 32, 4096
_COMPONENTS_PER_BATCH = 2**20
_QUERIES_PER_BATCH = 1024
_LARGEST_CODE = 127
# Safety margin, well above the relative float64 rounding error in the bounds and scores.
_EPSILON = 1e-9

_CELL_KEYS = ("length", "query_block", "corpus_block")
_TOP_K_SCHEMA = "query_id long, ids array<long>, scores array<double>"


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_self: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), neighbour id and ``score`` for each query's top k.

    Ids must be integers. ``exclude_self`` skips the corpus row with the same id as the query.
    The score is the inner product in double precision, summed from the first component to the last.
    ``block_rows`` caps the mean block size and does not affect the result.
    """
    if k < 1:
        raise ValueError(f"at least one neighbour must be asked for, not {k}")
    num_blocks = _block_counts(queries, corpus, vector_column, block_rows)

    def group_by_cell(rows: DataFrame, block_key: str, other_key: str) -> DataFrame:
        replicated = _select_valid_vectors(rows, id_column, vector_column).select(
            "*",
            F.size("vector").alias("length"),
            F.pmod(F.xxhash64("id"), F.lit(num_blocks[block_key]))
            .cast("int")
            .alias(block_key),
            F.explode(F.sequence(F.lit(0), F.lit(num_blocks[other_key] - 1))).alias(
                other_key
            ),
        )
        # Fix the partition count: Spark would size partitions by bytes rather than compute cost.
        return replicated.repartition(
            get_shuffle_partitions(rows), *_CELL_KEYS
        ).groupBy(*_CELL_KEYS)

    def search_cell(asked: pa.Table, offered: pa.Table) -> pa.Table:
        return _search_block(asked, offered, k, exclude_self)

    top_k = (
        group_by_cell(queries, "query_block", "corpus_block")
        .cogroup(group_by_cell(corpus, "corpus_block", "query_block"))
        .applyInArrow(search_cell, _TOP_K_SCHEMA)
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(partial(_merge_blocks, k), _TOP_K_SCHEMA)
    )
    return top_k.select("query_id", "scores", F.posexplode("ids")).select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        F.col("col").alias(id_column),
        F.get("scores", "pos").alias("score"),
    )


def _block_counts(
    queries: DataFrame, corpus: DataFrame, vector_column: str, block_rows: int
) -> dict[str, int]:
    """Choose the number of query blocks and corpus blocks.

    Using the same block size on both sides minimises replication for a given number of cells.
    """
    aggregates = (F.count("*"), F.avg(F.array_size(vector_column)))
    counts, dims = zip(
        *(df.agg(*aggregates).first() for df in (queries, corpus)), strict=True
    )
    target_size = math.sqrt(
        math.prod(counts) / (_CELLS_PER_TASK * get_shuffle_partitions(corpus))
    )
    max_rows_in_memory = _BLOCK_COMPONENTS / max(dim or 1 for dim in dims)
    size = min(max(target_size, _TILE_CANDIDATES), max_rows_in_memory, block_rows)
    num_query_blocks, num_corpus_blocks = (
        max(math.ceil(count / size), 1) for count in counts
    )
    return {"query_block": num_query_blocks, "corpus_block": num_corpus_blocks}


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    valid = vectors.filter(F.isnotnull("id") & is_finite & is_nonzero)
    return valid.groupBy("id").agg(F.min("vector").alias("vector"))


class _QuantisedVectors(NamedTuple):
    """Vectors approximated as ``codes * scales``. ``errors`` holds the norm of each residual."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray
    norms: np.ndarray


class _Pairs(NamedTuple):
    """Pairs of query and corpus row indices, with their exact scores."""

    query: np.ndarray
    candidate: np.ndarray
    score: np.ndarray

    def take(self, rows: np.ndarray) -> "_Pairs":
        return _Pairs(*(column[rows] for column in self))


_NO_PAIRS = _Pairs(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


def _quantise(vectors: np.ndarray) -> _QuantisedVectors:
    scales = np.abs(vectors).max(axis=1) / _LARGEST_CODE
    scaled = vectors / scales[:, None]
    codes = np.rint(scaled).astype(np.int8)
    norms = np.linalg.norm(scaled, axis=1) * scales
    errors = np.linalg.norm(scaled - codes, axis=1) * scales + _EPSILON * norms
    # BLAS has no integer matmul, so use a float type that represents these integer sums exactly.
    dtype = np.float32 if vectors.shape[1] * _LARGEST_CODE**2 < 2**24 else np.float64
    return _QuantisedVectors(codes.astype(dtype), scales, errors, norms)


def _search_block(
    asked: pa.Table, offered: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Return the top k of corpus block ``offered`` for each query in ``asked``, best first."""
    if not (asked.num_rows and offered.num_rows):
        return _as_lists(_NO_PAIRS.query, *_NO_PAIRS)
    # Fetch one extra candidate, since the results may include a self-match.
    fetch_k = k + 1
    query_ids, queries = _to_matrix(asked)
    ids, corpus = _cap_duplicate_vectors(*_to_matrix(offered), fetch_k)
    tiles = {
        start: _quantise(corpus[start : start + _TILE_CANDIDATES])
        for start in range(0, len(corpus), _TILE_CANDIDATES)
    }
    results = []
    for start in range(0, len(queries), _TILE_QUERIES):
        top_k = _search_tiles(
            queries[start : start + _TILE_QUERIES], corpus, tiles, fetch_k
        )
        if exclude_self:
            top_k = top_k.take(query_ids[start + top_k.query] != ids[top_k.candidate])
        top_k = top_k.take(_rank_within_group(top_k.query) < k)
        results.append((start + top_k.query, ids[top_k.candidate], top_k.score))
    return _as_lists(query_ids, *map(np.concatenate, zip(*results, strict=True)))


def _search_tiles(
    queries: np.ndarray, corpus: np.ndarray, tiles: dict[int, _QuantisedVectors], k: int
) -> _Pairs:
    """Return each query's sorted top k, using scores from earlier tiles to prune later ones."""
    quantised = _quantise(queries)
    thresholds = np.full(len(queries), -np.inf)
    top_k = _NO_PAIRS
    for start, tile in tiles.items():
        query, column = _prune_candidates(quantised, tile, thresholds, k)
        new = _Pairs(
            query,
            start + column,
            _inner_products(queries, corpus, query, start + column),
        )
        top_k = _Pairs(*map(np.concatenate, zip(top_k, new, strict=True)))
        top_k = top_k.take(np.lexsort((top_k.candidate, -top_k.score, top_k.query)))
        ranks = _rank_within_group(top_k.query)
        kth_best = top_k.take(ranks == k - 1)
        top_k = top_k.take(ranks < k)
        thresholds[kth_best.query] = kth_best.score
    return top_k


def _prune_candidates(
    queries: _QuantisedVectors, tile: _QuantisedVectors, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose upper bound reaches their query's score threshold.

    If too many remain, a pair must also reach the k-th best lower bound within the tile. Scores
    and bounds are expressed in units of each query's quantisation scale.
    """
    # Bound the error by applying Cauchy-Schwarz to q.x - q'.x' = (q - q').x + q'.(x - x').
    factors = (
        np.stack([queries.errors, queries.norms + queries.errors]) / queries.scales
    )
    error_bounds = factors.T @ np.stack([tile.norms, tile.errors])
    upper_bounds = (queries.codes @ tile.codes.T) * tile.scales
    upper_bounds += error_bounds
    is_candidate = upper_bounds >= (thresholds / queries.scales)[:, None]
    if np.count_nonzero(is_candidate) > 3 * k * len(thresholds):
        lower_bounds = -2 * error_bounds + upper_bounds
        lower_bounds.partition(-k, axis=1)
        is_candidate &= upper_bounds >= lower_bounds[:, [-k]]
    return np.divmod(np.flatnonzero(is_candidate), is_candidate.shape[1])


def _rank_within_group(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its group of equal keys."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def _to_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors as rows of a float64 matrix."""
    rows = rows.sort_by("id")
    values = rows["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return rows["id"].to_numpy(), values.reshape(rows.num_rows, -1)


def _cap_duplicate_vectors(ids: np.ndarray, vectors: np.ndarray, most: int) -> tuple:
    """Keep only the ``most`` lowest ids per distinct vector, since ties go to the lower id."""
    as_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    group_ids = np.unique(as_bytes, return_inverse=True)[1]
    order = np.argsort(group_ids, kind="stable")
    keep_idx = np.sort(order[_rank_within_group(group_ids[order]) < most])
    return ids[keep_idx], vectors[keep_idx]


def _inner_products(
    queries: np.ndarray, corpus: np.ndarray, query: np.ndarray, candidate: np.ndarray
) -> np.ndarray:
    """Compute inner products in a fixed summation order, so identical vectors tie across blocks."""
    scores = np.empty(len(query))
    batch_size = max(_COMPONENTS_PER_BATCH // corpus.shape[1], 1)
    for start in range(0, len(query), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.cumsum(
            queries[query[batch]] * corpus[candidate[batch]], axis=1
        )[:, -1]
    return scores


def _as_lists(
    query_ids: np.ndarray, query: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    row_offsets = offsets(np.bincount(query, minlength=len(query_ids)))
    columns = {
        "query_id": query_ids,
        "ids": to_list_array(row_offsets, ids),
        "scores": to_list_array(row_offsets, scores),
    }
    return pa.table(columns)


def _merge_blocks(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge per-block results into one row per query. Each query's rows must be contiguous."""
    rows = (row for batch in batches for row in batch.to_pylist())
    merged = (
        _merge_top_k(query_id, blocks, k)
        for query_id, blocks in groupby(rows, itemgetter("query_id"))
    )
    types = {
        "query_id": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
    while batch_rows := list(islice(merged, _QUERIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, pa.schema(types))


def _merge_top_k(query_id: int, blocks: Iterator[dict], k: int) -> dict:
    """Merge one query's per-block results, keeping the running top k in a min-heap."""
    heap: list[tuple[float, int]] = []
    for block in blocks:
        for score, neighbour_id in zip(block["scores"], block["ids"], strict=True):
            entry = (score, -neighbour_id)
            if len(heap) < k:
                heapq.heappush(heap, entry)
            elif heapq.heappushpop(heap, entry) is entry:
                break
    heap.sort(reverse=True)
    ids = [-negated_id for _, negated_id in heap]
    scores = [score for score, _ in heap]
    return {"query_id": query_id, "ids": ids, "scores": scores}
