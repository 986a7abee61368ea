"""Select documents that resemble high-quality text, using importance resampling.

Two generative models, one of the *target* text and one of the *raw* corpus, treat a text as a bag
of hashed unigrams and bigrams. A document's importance weight is the ratio of its probabilities
under the two. Adding Gumbel noise to the log weights and keeping the top k samples k documents
without replacement, in proportion to their weights. See Xie et al., "Data Selection for Language
Models via Importance Resampling" (2023).

All bigrams of two identical tokens hash to the same bucket, so the models also learn the rate of
immediate token repetition.

Edge cases: null and empty texts have log weight zero. Long texts are not truncated. The noise is a
hash of the id and the text, so sampling is deterministic and null ids need no special handling.
Duplicate rows are kept or dropped together, which is the only way a sample can exceed k. Without
target text all weights are equal. An empty table gives an empty result.

Text is never shuffled: the corpus is scanned to count n-grams, to find the k-th largest sampling
key, and to filter on that threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.arrays import mix64, make_text_udf, iter_text_slices
from jobtide.llm.ordering import with_exclusive_prefix_sum
from jobtide.llm.tokens import Tokens
from jobtide.session import materialize

BUCKETS = 2**15
SEED = 0

# Additive smoothing for both models: a per-bucket pseudocount, on the scale of the target counts.
_PRIOR_COUNT = 50


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target probability to raw probability for each hash bucket."""

    log_ratios: np.ndarray


def fit(
    target: DataFrame,
    raw: DataFrame,
    buckets: int = BUCKETS,
    *,
    text_column: str = "text",
) -> ImportanceModel:
    """Fit an importance model from the n-gram counts of all target and raw texts."""
    target_counts, raw_counts = (
        _bucket_counts(df.select(text_column), buckets) for df in (target, raw)
    )
    expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return ImportanceModel(
        np.log((target_counts + _PRIOR_COUNT) / (expected + _PRIOR_COUNT))
    )


def estimate_keep_fraction(labels: DataFrame, label_column: str) -> float:
    """Return the fraction of positive labels plus two standard errors, or 1 if there are no labels.

    The margin favors recall: sampling error in the labels admits a little low-quality text instead
    of dropping good text.
    """
    num_positive, num_labels = labels.agg(
        F.count_if(F.col(label_column) > 0), F.count(label_column)
    ).first()
    if not num_labels:
        return 1.0
    fraction = num_positive / num_labels
    return min(fraction + 2 * math.sqrt(fraction * (1 - fraction) / num_labels), 1.0)


def draw(
    documents: DataFrame,
    model: ImportanceModel,
    fraction: float,
    seed: int = SEED,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``log_weight``, Gumbel-perturbed ``sampling_key`` and ``keep`` flag.

    The sample size is ``fraction`` of the row count, rounded to the nearest integer.
    """
    log_weight, key = _weight_and_key(model, seed, id_column, text_column)
    keys = materialize(documents.select(id_column, log_weight, key))
    return keys.withColumn(
        "keep", F.col("sampling_key") >= _find_key_threshold(keys, fraction)
    )


def resample(
    documents: DataFrame,
    model: ImportanceModel,
    fraction: float,
    seed: int = SEED,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Filter the documents to the rows selected by ``draw``, leaving their columns unchanged."""
    _, key = _weight_and_key(model, seed, id_column, text_column)
    return documents.filter(
        key >= _find_key_threshold(materialize(documents.select(key)), fraction)
    )


def _weight_and_key(
    model: ImportanceModel, seed: int, id_column: str, text_column: str
) -> tuple[Column, Column]:
    log_weight = make_text_udf(partial(_log_weights, model.log_ratios), "double")(
        text_column
    )
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column, text_column), 12)
    gumbel = -F.log(-F.log((bits + 0.5) / 2**52))
    return log_weight.alias("log_weight"), (log_weight + gumbel).alias("sampling_key")


def _find_key_threshold(keys: DataFrame, fraction: float) -> float:
    """Return the exact k-th largest key. Ranking is distributed because k grows with the corpus."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share to keep must lie between 0 and 1, not {fraction}")
    if not (sample_size := round(fraction * keys.count())):
        return math.inf
    order_by = [F.desc("sampling_key")]
    ranked = with_exclusive_prefix_sum(
        keys.select("sampling_key"), order_by, F.lit(1), "place"
    )
    return ranked.filter(F.col("place") == sample_size - 1).collect()[0]["sampling_key"]


def _bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, buckets), "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(totals["bucket"].to_numpy(), totals["count"].to_numpy(), buckets)


def _count_ngrams(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for text_slice in iter_text_slices(batch[0]):
            np.add.at(counts, _hash_ngrams(batch[0][text_slice], buckets)[1], 1)
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonzero_buckets, "count": counts[nonzero_buckets]})


def _log_weights(log_ratios: np.ndarray, texts: pa.Array) -> pa.Array:
    row_indices, bucket_ids = _hash_ngrams(texts, len(log_ratios))
    return pa.array(
        np.bincount(row_indices, log_ratios[bucket_ids], len(texts)), pa.float64()
    )


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram."""
    tokens = Tokens(texts)
    unigrams = tokens.hashes()
    same_row = tokens.rows[1:] == tokens.rows[:-1]
    # The difference is zero for any two equal tokens, so all such bigrams share a bucket.
    bigrams = mix64(np.diff(unigrams)[same_row])
    bucket_ids = (np.concatenate([unigrams, bigrams]) >> 32) * buckets >> 32
    return np.concatenate([tokens.rows, tokens.rows[1:][same_row]]), bucket_ids.view(
        np.int64
    )
