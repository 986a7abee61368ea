"""Tests for ordinal regression parameter recovery and severity grading of held-out documents."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from jobtide.llm import ordinal, queries, toxicity
from jobtide.llm.labels import sample_labelled_examples
from jobtide.llm.tokens import Tokens, template_keys
from tests.conftest import sample_folder
from tests.llm.corpus import (
    documents,
    preserves_extra_columns,
    make_edge_case_rows,
    make_random_text,
    collect_tuples,
)

# Synthetic placeholders for insults of severity grades 1, 2 and 3.
INSULTS = ("", "grumph", "snargle", "vrozzik")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(2)
    return [
        (
            doc_id,
            f"{make_random_text(rng, 20)} {INSULTS[doc_id % 4].title()}! {make_random_text(rng, 20)}",
        )
        for doc_id in range(600)
    ]


@pytest.fixture(scope="module")
def model(spark, rows) -> toxicity.SeverityModel:
    train_labels = [(doc_id, 10 * (doc_id % 4)) for doc_id in range(400)]
    labels = spark.createDataFrame(
        [*train_labels, (-1, 0), (-2, 0), (-4, None), (None, 10)],
        "doc_id long, level int",
    )
    return toxicity.fit(
        sample_labelled_examples(
            documents(spark, rows + make_edge_case_rows()), labels, "level"
        )
    )


def test_regression_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.random((6000, 4)) < 0.4
    weights = np.array([3.0, 1.5, 0.5, 0.0])
    thresholds = np.array([0.5, 2.0, 4.0])
    grades = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=6000))
    features = ordinal.SparseRows(*np.nonzero(dense), np.ones(dense.sum()), dense.shape)
    fitted = ordinal.fit(features, grades, 3, penalty=0.5)
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.15)


def test_token_hash_is_independent_of_position():
    tokens = Tokens(pa.array(["Été, été!! étés", None, "", "x ÉTÉ"]))
    hashes = tokens.hashes()
    prefix_hashes = tokens.hashes(3)
    assert tokens.rows.tolist() == [0, 0, 0, 0, 0, 3, 3]
    assert tokens.is_word.tolist() == [True, False, True, False, True, True, True]
    assert hashes[0] == hashes[2] == hashes[6] == Tokens(pa.array(["été"])).hashes()[0]
    assert len(set(hashes)) == 5
    assert prefix_hashes[0] == prefix_hashes[4] != hashes[0]


def test_template_keys_group_most_near_duplicates_and_separate_unrelated_texts():
    rng = Random(12)
    original = make_random_text(rng, 1000)
    near_duplicates = [f"{make_random_text(rng, 3)} {original}" for _ in range(100)]
    unrelated_texts = [make_random_text(rng, 200) for _ in range(100)]
    assert len(template_keys(pa.array(near_duplicates)).unique()) < 5
    assert len(template_keys(pa.array([None, "a", *unrelated_texts])).unique()) == 102


def test_predicts_grades_of_held_out_documents(spark, rows, model):
    assert len(model.thresholds) == 3
    assert (np.diff(model.thresholds) > 0).all()
    for row in toxicity.with_severity(documents(spark, rows[400:]), model).collect():
        assert (row["grade"], row["toxic"]) == (
            row["doc_id"] % 4,
            row["doc_id"] % 4 > 0,
        )
        assert row["expected_severity"] == pytest.approx(row["grade"], abs=0.2)


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_suffix(spark, model):
    toxic_suffix_row = (1, make_random_text(Random(3), 70_000) + " vrozzik")
    filtered_df = toxicity.drop_toxic(
        documents(spark, [*make_edge_case_rows(), toxic_suffix_row]), model
    )
    assert Counter(collect_tuples(filtered_df, "doc_id", "text", "source")) == Counter(
        make_edge_case_rows()
    )
    assert preserves_extra_columns(filtered_df)
    assert toxicity.with_severity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("examples", [[], [("fine", 0), ("", 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, rows, examples):
    trivial_model = toxicity.fit(
        spark.createDataFrame(examples, "text string, label int"), True
    )
    scored_df = toxicity.with_severity(documents(spark, rows), trivial_model)
    assert set(collect_tuples(scored_df, "expected_severity", "grade", "toxic")) == {
        (0.0, 0, False)
    }


def test_predicts_base_rate_without_informative_features(spark):
    examples = [("a", 1), ("b", 0), ("c", 0), ("", 0)]
    model = toxicity.fit(
        spark.createDataFrame(examples, "text string, label int"), True
    )
    scored_row = toxicity.with_severity(documents(spark, [(1, "a")]), model).first()
    assert scored_row["toxic_probability"] == pytest.approx(0.25, abs=0.01)


def test_labelled_sample_respects_size_limit(spark, rows):
    labels = spark.range(600).selectExpr("id AS doc_id", "1 AS toxic")
    examples = sample_labelled_examples(
        documents(spark, rows), labels.union(labels), "toxic", 25
    )
    assert examples.count() == 25


def test_fit_respects_max_examples_with_duplicate_doc_ids(spark, rows, monkeypatch):
    collected_counts = []
    original_collect = toxicity._collect_features

    def collect_spy(*args) -> tuple:
        features, labels = original_collect(*args)
        collected_counts.append(len(labels))
        return features, labels

    monkeypatch.setattr(toxicity, "_collect_features", collect_spy)
    corpus = documents(spark, [(doc_id % 4, text) for doc_id, text in rows])
    labels = spark.range(4).selectExpr("id AS doc_id", "id AS level")
    model = toxicity.fit(
        sample_labelled_examples(corpus, labels, "level"), max_examples=400
    )
    assert collected_counts == [400]
    scored_df = toxicity.with_severity(corpus, model)
    assert set(collect_tuples(scored_df, "doc_id", "grade")) == {
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
    }


def test_classifies_held_out_sample_documents(spark):
    corpus, labels = (
        queries.read_table(spark, sample_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = toxicity.fit(
        sample_labelled_examples(corpus, labels.filter("doc_id % 4 > 0"), "toxic"), True
    )
    held_out_df = corpus.join(
        labels.filter("doc_id % 4 = 0").withColumnRenamed("toxic", "truth"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_tuples(toxicity.with_severity(held_out_df, model), "truth", "toxic")
    )
    assert len(model.thresholds) == 2
    assert confusion_matrix[1, True] > 9 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 99 * confusion_matrix[0, True]
