"""Test nearest neighbour search against a brute-force reference."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from jobtide.llm import neighbours, queries
from jobtide.llm.neighbours import nearest_neighbours
from tests.comparing import assert_same_rows
from tests.llm.corpus import table, collect_tuples

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def brute_force_neighbours(
    vectors: np.ndarray, query_ids: range, k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = np.cumsum(
            vectors.astype(float) * vectors[query_id].astype(float), axis=1
        )[:, -1]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return results


@pytest.mark.parametrize(("length", "block_rows"), [(12, 50), (1100, 4096)])
def test_matches_brute_force_with_duplicates_near_ties_and_mixed_scales(
    spark, length, block_rows
):
    random = np.random.default_rng(length)
    vectors = random.normal(size=(450, length)).astype(np.float32)
    vectors[:150] = vectors[0] * 2
    vectors[150:220] = vectors[150] * 2 + random.normal(size=(70, length)) * 1e-4
    vectors[220:230] *= np.logspace(-30, 30, 10)[:, None]
    vectors[230:260, 0] *= 300
    vectors = random.permutation(vectors)
    corpus_df = table(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    result_df = nearest_neighbours(
        corpus_df.filter("vec_id % 3 = 0"), corpus_df, 30, block_rows=block_rows
    )
    assert sorted(collect_tuples(result_df)) == brute_force_neighbours(
        vectors, range(0, 450, 3), 30
    )


@pytest.mark.parametrize("k", [1, 7, 40])
def test_matches_brute_force_when_later_tiles_score_higher(spark, monkeypatch, k):
    monkeypatch.setattr(neighbours, "_TILE_CANDIDATES", 25)
    random = np.random.default_rng(k)
    vectors = (random.normal(size=(1500, 6)) * np.linspace(1, 9, 1500)[:, None]).astype(
        np.float32
    )
    vectors[::4] = np.sign(vectors[::4]) * 8
    corpus_df = table(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    result_df = nearest_neighbours(corpus_df.filter("vec_id % 3 = 0"), corpus_df, k)
    assert sorted(collect_tuples(result_df)) == brute_force_neighbours(
        vectors, range(0, 1500, 3), k
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (11, [2.0, 1.0]),
        (11, [2.0, 1.0]),
        (12, [2.0, -5.0]),
        (12, [3.0, 0.0]),
    ]
    corpus_df = table(
        spark,
        EMBEDDING_SCHEMA,
        [*enumerate(invalid_vectors), *valid_rows, (None, [9.0, 9.0]), (13, [1.0])],
    )
    assert sorted(collect_tuples(nearest_neighbours(corpus_df, corpus_df, 5))) == [
        (10, 1, 11, 2.0),
        (10, 2, 12, 2.0),
        (11, 1, 10, 2.0),
        (11, 2, 12, -1.0),
        (12, 1, 10, 2.0),
        (12, 2, 11, -1.0),
    ]


def test_handles_self_matches_and_empty_inputs(spark):
    single_row_df = table(spark, EMBEDDING_SCHEMA, [(1, [3.0])])
    empty_df = table(spark, EMBEDDING_SCHEMA, [])
    assert collect_tuples(
        nearest_neighbours(single_row_df, single_row_df, 2, exclude_self=False)
    ) == [(1, 1, 1, 9.0)]
    assert collect_tuples(nearest_neighbours(single_row_df, empty_df, 2)) == []
    assert collect_tuples(nearest_neighbours(empty_df, single_row_df, 2)) == []


def test_matches_sql_on_sample_embeddings(spark, archives):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{archives['realistic']}/embeddings.parquet'"
        )
        expected = connection.sql(queries.NEAREST_VECTORS_SQL).to_arrow_table()
    assert_same_rows(
        queries.nearest_vectors(spark, archives["realistic"]).toArrow(), expected
    )
