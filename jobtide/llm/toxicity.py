"""Score text toxicity with ordinal regression on hashed words and word prefixes.

Grade 0 is clean, and each higher grade is more severe. All grades share one set of weights. Weights
are non-negative, so harmless words cannot offset an insult. Feature values grow with term frequency
and decay slowly with text length, because longer texts contain more matches by chance.

Edge cases: null and empty texts have no features and get the minimum score. Long texts are not
truncated. Rows are scored independently, so duplicates get identical results. A model trained
without toxic examples classifies everything as clean. Empty input produces an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm import ordinal
from jobtide.llm.arrays import to_list_array, offsets, make_text_udf, iter_text_slices
from jobtide.llm.labels import MAX_EXAMPLES
from jobtide.llm.tokens import Tokens, template_keys
from jobtide.session import materialize

PENALTY = 0.5
MAX_PROBABILITY = 0.5

_BUCKET_BITS = 22
_PREFIX_LENGTHS = (4, 6)
_TYPICAL_WORD_COUNT = 300

# Feature selection thresholds: toxic example count, toxic-to-clean rate ratio, and z-score.
# Regularisation would zero out nearly all features that fall below them.
_MIN_EXAMPLES = 2
_MIN_RATIO = 2
_MIN_EXCESS = 3.3


@dataclass(frozen=True)
class SeverityModel:
    """Fitted model: sorted hash buckets, their non-zero weights, and the grade thresholds."""

    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def fit(
    examples: DataFrame,
    split_top_grade: bool = False,
    penalty: float = PENALTY,
    max_examples: int = MAX_EXAMPLES,
) -> SeverityModel:
    """Fit a model on ``text`` and ``label`` columns, e.g. from ``sample_labelled_examples``.

    Labels of zero or less are clean, and the distinct positive labels map to grades 1, 2 and so on.
    ``split_top_grade`` is intended for binary labels: after an initial fit, top-grade examples that
    score above that grade's median move to a new, higher grade and the model is refitted.

    Near-duplicates are removed, or every word of a frequently copied text would appear toxic.
    Weights are fitted on the driver, so larger inputs are downsampled by hash to ``max_examples``.
    """
    labelled_df = examples.select("text", "label").dropna()
    keyed_df = labelled_df.withColumn(
        "template", make_text_udf(template_keys, "long")("text")
    )
    deduplicated_df = materialize(
        keyed_df.groupBy("template", "label").agg(F.min("text").alias("text"))
    )
    examples = _sample_examples(deduplicated_df, max_examples)
    toxic_count, total_count = examples.agg(
        F.count_if(F.col("label") > 0), F.count("*")
    ).first()
    if not toxic_count:
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.array([np.inf]))
    buckets = _select_informative_buckets(examples, toxic_count / total_count)
    features, labels = _collect_features(examples, buckets)
    grades = np.searchsorted(np.unique(labels[labels > 0]), labels, side="right")
    weights, thresholds = ordinal.fit(features, grades, grades.max(), penalty)
    if split_top_grade:
        scores = ordinal.scores(features, weights)
        is_top_grade = grades == grades.max()
        grades = grades + (is_top_grade & (scores > np.median(scores[is_top_grade])))
        weights, thresholds = ordinal.fit(features, grades, grades.max(), penalty)
    return SeverityModel(buckets[weights > 0], weights[weights > 0], thresholds)


def with_severity(
    documents: DataFrame,
    model: SeverityModel,
    max_probability: float = MAX_PROBABILITY,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add ``expected_severity``, ``grade``, ``toxic_probability`` and ``toxic`` columns.

    ``grade`` is the median of the predicted grade distribution. A row is ``toxic`` if the
    probability of a grade above 0 exceeds ``max_probability``.
    """
    probabilities = _exceedance_probabilities(model, text_column)
    return documents.withColumns(
        {
            "expected_severity": sum(probabilities),
            "grade": sum(
                (probability > 0.5).cast("int") for probability in probabilities
            ),
            "toxic_probability": probabilities[0],
            "toxic": probabilities[0] > max_probability,
        }
    )


def drop_toxic(
    documents: DataFrame,
    model: SeverityModel,
    max_probability: float = MAX_PROBABILITY,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Drop rows that ``with_severity`` would flag as toxic, without adding columns or shuffling."""
    return documents.filter(
        _exceedance_probabilities(model, text_column)[0] <= max_probability
    )


def _exceedance_probabilities(model: SeverityModel, text_column: str) -> list[Column]:
    """Return ``P(grade > k)`` for each grade ``k`` except the highest."""
    score = make_text_udf(
        partial(_score_texts, model.buckets, model.weights), "double"
    )(text_column)
    return [
        1 / (1 + F.exp(threshold - score)) for threshold in model.thresholds.tolist()
    ]


def _sample_examples(examples: DataFrame, count: int) -> DataFrame:
    """Sample up to ``count`` examples deterministically by hash, sorting only their keys."""
    if examples.count() <= count:
        return examples
    sample_key = F.struct(
        F.xxhash64("template", "label").alias("hash"), "template", "label"
    )
    sampled_keys_df = (
        examples.select(sample_key.alias("key")).orderBy("key").limit(count)
    )
    return examples.join(
        F.broadcast(sampled_keys_df), sample_key == F.col("key"), "left_semi"
    )


def _select_informative_buckets(examples: DataFrame, toxic_rate: float) -> np.ndarray:
    """Return the sorted buckets that are significantly overrepresented in toxic examples."""
    partial_counts_df = examples.mapInArrow(
        _count_examples, "bucket long, toxic long, total long"
    )
    bucket_counts_df = partial_counts_df.groupBy("bucket").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )
    toxic_count = F.col("toxic")
    total_count = F.col("total")
    expected_count = total_count * toxic_rate
    margin = _MIN_EXCESS * F.sqrt(expected_count * (1 - toxic_rate))
    meets_min_ratio = (
        toxic_count * (1 - toxic_rate)
        >= _MIN_RATIO * (total_count - toxic_count) * toxic_rate
    )
    informative_df = bucket_counts_df.filter(
        (toxic_count >= _MIN_EXAMPLES)
        & meets_min_ratio
        & (toxic_count > expected_count + margin)
    )
    return np.sort(informative_df.select("bucket").toArrow()["bucket"].to_numpy())


def _collect_features(
    examples: DataFrame, buckets: np.ndarray
) -> tuple[ordinal.SparseRows, np.ndarray]:
    """Collect features and labels to the driver, in an order independent of partitioning."""
    features_udf = make_text_udf(
        partial(_feature_lists, buckets), "array<struct<no: int, value: float>>"
    )
    sort_key = F.xxhash64("text", "label").alias("order")
    table = examples.select(
        sort_key, "label", features_udf("text").alias("entries")
    ).toArrow()
    table = table.sort_by("order")
    rows = table["entries"].combine_chunks()
    columns, values = (field.to_numpy() for field in rows.flatten().flatten())
    shape = (len(rows), len(buckets))
    features = ordinal.SparseRows(
        rows.value_parent_indices().to_numpy(), columns, values, shape
    )
    return features, table["label"].to_numpy()


def _count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each bucket's toxic and total document frequency within one partition."""
    toxic_counts, total_counts = np.zeros((2, 2**_BUCKET_BITS), np.int64)
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            rows, buckets, _ = _hash_terms(batch["text"][row_slice])
            rows, buckets, _ = _count_row_buckets(rows, buckets)
            np.add.at(total_counts, buckets, 1)
            np.add.at(
                toxic_counts, buckets[batch["label"][row_slice].to_numpy()[rows] > 0], 1
            )
    seen_buckets = np.flatnonzero(total_counts)
    yield pa.record_batch(
        {
            "bucket": seen_buckets,
            "toxic": toxic_counts[seen_buckets],
            "total": total_counts[seen_buckets],
        }
    )


def _score_texts(buckets: np.ndarray, weights: np.ndarray, texts: pa.Array) -> pa.Array:
    return pa.array(ordinal.scores(_extract_features(buckets, texts), weights))


def _feature_lists(buckets: np.ndarray, texts: pa.Array) -> pa.Array:
    rows, columns, values, _ = _extract_features(buckets, texts)
    fields = [columns.astype(np.int32), values.astype(np.float32)]
    entries = pa.StructArray.from_arrays(fields, ["no", "value"])
    return to_list_array(offsets(np.bincount(rows, minlength=len(texts))), entries)


def _extract_features(buckets: np.ndarray, texts: pa.Array) -> ordinal.SparseRows:
    """Build a sparse feature matrix with one row per text and one column per given bucket."""
    rows, term_buckets, word_counts = _hash_terms(texts)
    # Prefilter on the low 16 bits: a small table rejects nearly all terms with one lookup each.
    candidate_indices = np.flatnonzero(
        np.isin(term_buckets & 0xFFFF, buckets & 0xFFFF, kind="table")
    )
    matched_indices = candidate_indices[
        np.isin(term_buckets[candidate_indices], buckets, kind="sort")
    ]
    rows, term_buckets, term_counts = _count_row_buckets(
        rows[matched_indices], term_buckets[matched_indices]
    )
    values = (
        np.sqrt(term_counts) * (1 + word_counts[rows] / _TYPICAL_WORD_COUNT) ** -0.25
    )
    shape = (len(texts), len(buckets))
    return ordinal.SparseRows(
        rows, np.searchsorted(buckets, term_buckets), values, shape
    )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the row index and bucket of every word and prefix, plus each row's word count."""
    tokens = Tokens(texts)
    rows = [tokens.rows[tokens.is_word]]
    hashes = [tokens.hashes()[tokens.is_word]]
    for prefix_length in _PREFIX_LENGTHS:
        has_prefix = tokens.is_word & (tokens.lengths >= prefix_length)
        rows.append(tokens.rows[has_prefix])
        hashes.append(tokens.hashes(prefix_length)[has_prefix])
    buckets = (np.concatenate(hashes) >> (64 - _BUCKET_BITS)).view(np.int64)
    return np.concatenate(rows), buckets, np.bincount(rows[0], minlength=len(texts))


def _count_row_buckets(rows: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct (row, bucket) pairs and their counts, sorted by row and then bucket."""
    pairs, counts = np.unique(rows << _BUCKET_BITS | buckets, return_counts=True)
    return pairs >> _BUCKET_BITS, pairs & (2**_BUCKET_BITS - 1), counts
