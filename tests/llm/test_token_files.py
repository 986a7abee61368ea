"""Round-trip tests for token files and their Elias-Fano index."""

import zlib
from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.llm import elias_fano, queries
from jobtide.llm.token_files import (
    TokenFile,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    read_rows,
    tokenizer_file,
    collect_tuples,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.one_of(st.integers(0, 9), st.integers(0, 2**64 - 1))),
    st.integers(1, 90),
    st.data(),
)
def test_elias_fano_round_trips_any_slice_of_sorted_values(base_values, repeats, data):
    values = sorted(base_values * repeats)
    decoder = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.uint64)))
    start, end = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert decoder.values(0, len(decoder)).tolist() == values
    assert decoder.values(start, end).tolist() == values[start:end]


def test_offsets_use_near_minimal_space_and_support_random_access():
    offsets = np.cumsum(np.random.default_rng(0).geometric(1 / 1000, 5120))
    encoded = elias_fano.encode(offsets)
    decoder = elias_fano.EliasFano(encoded)
    assert 8 * len(encoded) / len(offsets) < np.log2(1000) + 2.3
    assert [
        decoder.values(index, index + 1)[0] for index in range(len(offsets))
    ] == offsets.tolist()
    with pytest.raises(IndexError):
        decoder.values(0, len(offsets) + 1)
    with pytest.raises(ValueError, match="descend"):
        elias_fano.encode(offsets[::-1])


@pytest.mark.parametrize(("end_id", "dtype"), [(2, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip_across_multiple_files(
    spark, tmp_path, ids_of, end_id, dtype
):
    rng, folder = Random(10), tmp_path / "a corpus"
    rows = make_edge_case_rows() + [
        (doc_id, make_random_text(rng, 30) + "<|endoftext|>#")
        for doc_id in range(200, 0, -1)
    ]
    write_token_files(
        documents(spark, rows), str(folder), tokenizer_file(), end_id, file_tokens=2000
    )
    # Simulate a partial file left by a task whose executor was lost.
    (folder / "0000000-00000-lost.tokens").write_bytes(b"half a file")
    actual = read_token_files(spark, str(folder)).orderBy("start").collect()
    expected = [(row[0], (*ids_of(row[1]), end_id)) for row in rows]
    assert Counter((row["doc_id"], tuple(row["ids"])) for row in actual) == Counter(
        expected
    )
    assert [row["doc_id"] for row in actual] == [
        None,
        *sorted(row[0] for row in rows if row[0]),
    ]
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(row["n_tokens"] for row in actual[:-1]),
    ]

    manifest = read_manifest(spark, str(folder)).orderBy("start").collect()
    all_sequences = []
    for entry in manifest:
        with pa.OSFile(str(folder / entry["file"])) as file:
            file_sequences = [ids.tolist() for ids in TokenFile(file)]
        assert np.memmap(
            folder / entry["file"], dtype, "r", shape=entry["tokens"]
        ).tolist() == sum(file_sequences, [])
        all_sequences += file_sequences
    assert len(manifest) > 5
    assert all_sequences == [row["ids"] for row in actual]


def test_empty_table_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_file(), 2)
    assert collect_tuples(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), tokenizer_file(), 2)


def test_rejects_truncated_file():
    with pytest.raises(ValueError, match="no complete token file"):
        TokenFile(pa.BufferReader(bytes(100)))


def test_sample_corpus_index_matches_reference(spark, archives, ids_of):
    expected, start = [], 0
    for row in sorted(
        read_rows(archives["realistic"], "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*ids_of(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(collect_tuples(queries.token_file_index(spark, archives["realistic"])))
        == expected
    )
