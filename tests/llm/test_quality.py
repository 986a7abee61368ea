"""Tests for n-gram importance weights and importance resampling."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from jobtide.llm import quality, queries
from jobtide.llm.labels import sample_labelled_examples
from tests.llm.corpus import (
    documents,
    preserves_extra_columns,
    make_edge_case_rows,
    collect_tuples,
)

ZERO_WEIGHT_MODEL = quality.ImportanceModel(np.zeros(8))


def ngrams(text: str) -> list:
    tokens = text.split()
    return tokens + [
        () if left == right else (left, right) for left, right in pairwise(tokens)
    ]


def test_weights_match_ngram_count_log_ratios(spark):
    target = ["the cat sat . the dog sat"] * 90
    raw = target + ["buy !! buy !! now"] * 40 + ["cat cat cat dog dog"] * 30
    target_counts, raw_counts = (
        Counter(gram for text in texts for gram in ngrams(text))
        for texts in (target, raw)
    )
    scale = target_counts.total() / raw_counts.total()
    test_texts = ["the cat sat", "buy !! now", "unseen unseen", "sat", ""]
    expected = [
        sum(
            math.log((target_counts[gram] + 50) / (raw_counts[gram] * scale + 50))
            for gram in ngrams(text)
        )
        for text in test_texts
    ]
    model = quality.fit(
        documents(spark, enumerate(target)), documents(spark, enumerate(raw))
    )
    scored_rows = (
        quality.draw(documents(spark, enumerate(test_texts)), model, 0)
        .orderBy("doc_id")
        .collect()
    )
    assert [row["log_weight"] for row in scored_rows] == pytest.approx(expected)
    assert expected[0] > 0 > expected[2] > expected[1]
    assert not any(row["keep"] for row in scored_rows)


def test_sampling_selects_top_k_in_proportion_to_weights(spark):
    # With a single bucket, a one-token text has three times the weight of an empty text.
    model = quality.ImportanceModel(np.log([3.0]))
    corpus = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'word', '') AS text"
    )
    scored_pdf = quality.draw(corpus, model, 0.025).toPandas()
    sampled_pdf = scored_pdf[scored_pdf["keep"]]
    assert set(sampled_pdf["doc_id"]) == set(
        scored_pdf.nlargest(1000, "sampling_key")["doc_id"]
    )
    assert (sampled_pdf["doc_id"] % 2 == 0).mean() == pytest.approx(0.75, abs=0.04)
    resampled_df = quality.resample(corpus.repartition(5), model, 0.025)
    assert {doc_id for (doc_id,) in collect_tuples(resampled_df, "doc_id")} == set(
        sampled_pdf["doc_id"]
    )


def test_empty_target_gives_uniform_weights_and_preserves_edge_case_rows(spark):
    corpus = documents(spark, make_edge_case_rows())
    model = quality.fit(documents(spark, []), corpus)
    sampled_df = quality.resample(corpus, model, 1.0)
    assert not model.log_ratios.any()
    assert Counter(collect_tuples(sampled_df, "doc_id", "text", "source")) == Counter(
        make_edge_case_rows()
    )
    assert preserves_extra_columns(sampled_df)


def test_duplicate_rows_are_sampled_together(spark):
    assert (
        quality.resample(
            documents(spark, [(1, "same")] * 4), ZERO_WEIGHT_MODEL, 0.5
        ).count()
        == 4
    )


def test_empty_tables(spark):
    assert quality.draw(documents(spark, []), ZERO_WEIGHT_MODEL, 0.5).isEmpty()
    assert (
        quality.estimate_keep_fraction(
            spark.createDataFrame([(None,)], "good int"), "good"
        )
        == 1
    )


def test_selects_high_quality_held_out_documents(spark, archives):
    corpus, labels = (
        queries.read_table(spark, archives["realistic"], name)
        for name in ("documents", "labels")
    )
    train_labels = labels.where("doc_id % 3 > 0")
    model = quality.fit(
        sample_labelled_examples(corpus, train_labels.where("quality = 1"), "quality"),
        corpus,
    )
    scored_df = quality.draw(
        corpus, model, quality.estimate_keep_fraction(train_labels, "quality")
    )
    confusion_matrix = Counter(
        collect_tuples(
            scored_df.join(labels.where("doc_id % 3 = 0"), "doc_id"), "quality", "keep"
        )
    )
    assert confusion_matrix[1, True] > 30 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]
