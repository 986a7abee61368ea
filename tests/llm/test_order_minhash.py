"""Test Order MinHash signatures against a reference implementation, and their similarity scores."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from jobtide.llm.arrays import mix64
from jobtide.llm.order_minhash import kmer_hashes, signature, similarity
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    collect_tuples,
)


def reference_signature(text: str, tuple_length: int, entries: int) -> bytes:
    """Compute a signature naively, sorting all occurrence-numbered k-mers in each entry's order."""
    kmers = kmer_hashes(text, 4)
    occurrences = Counter()
    numbered_kmers = []
    for kmer in kmers.tolist():
        numbered_kmers.append(kmer + occurrences[kmer])
        occurrences[kmer] += 1
    hashes = mix64(np.array(numbered_kmers, np.uint64)) >> 32 << 32
    values = []
    for entry in range(entries):
        value = np.array([entry * 2**64 // entries], np.uint64)
        for position in sorted(
            np.argsort(hashes - value, kind="stable")[:tuple_length]
        ):
            value = mix64(value + kmers[position])
        values.append(value)
    return np.concatenate(values).astype(">u2").tobytes()


def compute_similarities(spark, pairs: list[tuple], **options) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "one string, other string").coalesce(1)
    signatures_df = pairs_df.select(
        *(signature(name, **options).alias(name) for name in pairs_df.columns)
    )
    return [
        value
        for (value,) in collect_tuples(signatures_df.select(similarity("one", "other")))
    ]


def test_signatures_match_reference_implementation(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "abab" * 30),
        (2, make_random_text(Random(6), 200)),
    ]
    actual = collect_tuples(documents(spark, rows).select(signature("text", 4, 3, 8)))
    assert actual == [(reference_signature(row[1] or "", 3, 8),) for row in rows]
    assert collect_tuples(documents(spark, []).select(signature("text"))) == []


def test_similarity_decreases_with_edit_rate(spark):
    random = Random(7)
    text = make_random_text(random, 2000)
    edited_texts = [
        "".join("#" if random.random() < rate else c for c in text)
        for rate in (0, 0.005, 0.03, 0.3)
    ]
    unedited, light, moderate, heavy = compute_similarities(
        spark, [(text, edited) for edited in edited_texts]
    )
    assert 1 == unedited > light > 0.7 > moderate > 0.2 > heavy


def test_similarity_is_sensitive_to_order_and_repetition(spark):
    first = make_random_text(Random(8), 1000)
    second = make_random_text(Random(9), 1000)
    pairs = [(first + second, second + first), (first, first * 4)]
    multiset_similarities = compute_similarities(
        spark, pairs, tuple_length=1, entries=512
    )
    assert multiset_similarities == pytest.approx([1, 0.25], abs=0.06)
    assert compute_similarities(spark, pairs[:1], entries=512) == pytest.approx(
        [0.5], abs=0.08
    )


def test_distinguishes_short_texts(spark):
    assert compute_similarities(
        spark, [(None, ""), ("", "a"), ("a", "b"), ("\0", "")]
    ) == [1, 0, 0, 0]
