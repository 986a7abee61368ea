"""Labelled examples for the classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_EXAMPLES = 40_000


def sample_labelled_examples(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int = MAX_EXAMPLES,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_examples`` labelled ids, sampled by hash.

    The limit keeps the labels small enough to broadcast, so no text is shuffled. Rows with a null
    label, id or text are dropped, and an id with multiple labels gets the highest one.
    """
    valid = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label")
    ).dropna()
    deduplicated = valid.groupBy("id").agg(F.max("label").alias("label"))
    # Hashes are uniform, so the lowest fall well below this cutoff and tasks need not send the rest.
    num_ids = valid.agg(F.approx_count_distinct("id")).first()[0]
    below_cutoff = F.xxhash64("id") / 2.0**64 + 0.5 <= (2 * max_examples + 100) / max(
        num_ids, 1
    )
    sampled = (
        deduplicated.filter(below_cutoff)
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    return (
        texts.join(F.broadcast(sampled), "id")
        .filter(F.isnotnull("text"))
        .select("text", "label")
    )
