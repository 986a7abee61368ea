"""Test BPE encoding and decoding against the tokenizers library."""

import json
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.llm import bpe, pieces, queries
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    read_rows,
    tokenizer_file,
    collect_tuples,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85 　'strevmldS1²!=é漢😀",
    "  ",
    "'re",
    "'ll",
    "<|endoftext|>",
    "<|",
    "aaa",
]

texts = st.lists(
    st.one_of(st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)),
    max_size=5,
)
examples = settings(max_examples=500, deadline=None, derandomize=True, database=None)


@pytest.fixture(scope="module")
def library() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def encoder() -> pieces.TextEncoder:
    """Return an encoder with a small piece cache, so that eviction is also tested."""
    definition = pieces.read_definition(tokenizer_file())
    return pieces.TextEncoder(
        bpe.MergeTable(definition).encode, pieces.added_tokens(definition), 50
    )


@pytest.fixture(scope="module")
def decoder() -> bpe.Decoder:
    return bpe.Decoder(pieces.read_definition(tokenizer_file()))


def encode_with_library(library, batch: list) -> list[list[int]]:
    return [library.encode(text or "", add_special_tokens=False).ids for text in batch]


@examples
@given(batch=texts)
def test_encode_matches_library_and_round_trips(library, encoder, decoder, batch):
    ids = encoder.encode(pa.array(batch, pa.string()))
    assert ids.to_pylist() == encode_with_library(library, batch)
    assert decoder.decode(ids).to_pylist() == batch


@examples
@given(ids=st.lists(st.one_of(st.integers(90, 260), st.integers(0, 50_300))))
def test_decode_matches_library(library, decoder, ids):
    decoded = decoder.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_pre_tokenizer_matches_library_across_code_points(library, encoder):
    batch = [
        "".join(
            f"a{chr(code_point)}1"
            for code_point in range(0x34000)
            if not 0xD800 <= code_point < 0xE000
        )
    ]
    actual, _ = pieces.PreTokenizer({}).split(batch)
    expected = library.pre_tokenizer.pre_tokenize_str(batch[0])
    assert [len(piece) for piece in actual.to_pylist()] == [
        len(piece) for piece, _ in expected
    ]


def test_encodes_very_long_words(library, encoder):
    random = Random(5)
    batch = [
        make_random_text(random, 30_000).replace(" ", ""),
        "".join(random.choices("ACGT", k=50_000)),
        "".join(random.choice("-=*_.") * random.randrange(400) for _ in range(200)),
        "".join(
            random.choice(["a", "o", "ha", "ÃÂ"]) * random.randrange(300)
            for _ in range(200)
        ),
        "0" * 10_001,
    ]
    assert encoder.encode(pa.array(batch)).to_pylist() == encode_with_library(
        library, batch
    )


def test_rejects_unsupported_tokenizer(tmp_path):
    definition = pieces.read_definition(tokenizer_file()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "other.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="no plain byte-level"):
        pieces.read_definition(str(tmp_path / "other.json"))


def test_column_functions_handle_edge_cases_and_empty_input(spark, library):
    tokenizer = bpe.Tokenizer(spark, tokenizer_file())
    encoded_df = documents(spark, make_edge_case_rows()).withColumn(
        "ids", tokenizer.encode("text")
    )
    actual = collect_tuples(
        encoded_df.withColumn("back", tokenizer.decode("ids")), "text", "ids", "back"
    )
    assert actual == [
        (row[1], *encode_with_library(library, [row[1]]), row[1] or "")
        for row in make_edge_case_rows()
    ]
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([None, -5, 64, 10**6],)], "ids array<int>"
    )
    assert collect_tuples(invalid_ids_df.select(tokenizer.decode("ids"))) == [
        ("",),
        ("a",),
    ]
    assert collect_tuples(documents(spark, []).select(tokenizer.encode("text"))) == []


def test_token_digests_match_library_on_sample_corpus(spark, archives, library):
    rows = read_rows(archives["realistic"], "documents")
    expected = []
    for row, ids in zip(
        rows, encode_with_library(library, [row["text"] for row in rows]), strict=True
    ):
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(
        collect_tuples(queries.token_digests(spark, archives["realistic"]))
    ) == sorted(expected)
