"""Discover task and skill themes by clustering offer descriptions, without a predefined taxonomy.

Descriptions are mostly boilerplate, so only *informative* words are used: those with a low document
frequency that are not dominated by one repeated sentence. Offers are over-clustered on these words
so that small occupations can form their own clusters, and similar clusters are then merged into
themes. Feature hashing avoids a vocabulary cutoff that would drop rare words.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.models.tokens import words
from jobtide.operators import agency, board
from jobtide.operators.joins import join_lookup, prevent_broadcast
from jobtide.operators.stacking import union_feeds
from jobtide.session import materialize

CLUSTERS = 48
HASHED_FEATURES = 2**14
NO_THEME = 0
NUM_TOP_TERMS = 8

# Maximum document frequency: words in more than this fraction of offers are uninformative.
COMMON_WORD_SHARE = 0.08

# A word is boilerplate if one sentence accounts for more than this fraction of its occurrences.
BOILERPLATE_SHARE = 0.5

# Merge clusters if the Bhattacharyya coefficient of their word distributions is at least this.
THEME_MERGE_THRESHOLD = 0.55

_MAX_ITERATIONS = 8


def skill_themes(
    agency_lines: DataFrame, board_lines: DataFrame, num_clusters: int = CLUSTERS
) -> DataFrame:
    """Return each theme's top terms and offer counts, in total and per feed.

    Each offer is counted once. Offers with no informative words are assigned to ``NO_THEME``.
    """
    feed = F.col("feed")
    return (
        offer_themes(agency_lines, board_lines, num_clusters)
        .groupBy("theme_id", "top_terms")
        .agg(
            F.count("*").alias("nombre_offres"),
            F.count_if(feed == "agency").alias("from_agency"),
            F.count_if(feed == "board").alias("from_board"),
        )
    )


def offer_themes(
    agency_lines: DataFrame, board_lines: DataFrame, num_clusters: int = CLUSTERS
) -> DataFrame:
    """Return ``feed``, ``offer_id``, ``theme_id`` and the theme's ``top_terms`` for every offer."""
    texts_df = union_feeds(
        agency.deduplicate_offers(agency_lines, "description"),
        board.distinct_offers(board_lines, "description"),
    )
    texts_df = materialize(texts_df.select("feed", "offer_id", "description"))
    offer_words_df = texts_df.select(
        "feed", "offer_id", F.explode(words("description", 3)).alias("word")
    )
    informative_df = join_lookup(
        offer_words_df,
        _extract_informative_words(texts_df, offer_words_df),
        ["word"],
        "left_semi",
    )
    bag_of_words_df = informative_df.groupBy("feed", "offer_id").agg(
        F.collect_list("word").alias("words")
    )
    assignments_df = _with_theme(materialize(bag_of_words_df), num_clusters)
    # The top terms are safe to broadcast: there is at most one row per cluster.
    labelled_df = assignments_df.drop("words").join(
        F.broadcast(_top_terms(assignments_df)), "theme_id"
    )
    offers_df = texts_df.drop("description").join(
        prevent_broadcast(labelled_df), ["feed", "offer_id"], "left"
    )
    return offers_df.fillna({"theme_id": NO_THEME})


def _with_theme(bag_of_words_df: DataFrame, num_clusters: int) -> DataFrame:
    """Cluster offers by their ``words`` column and add ``theme_id``."""
    if bag_of_words_df.isEmpty():
        return bag_of_words_df.withColumn("theme_id", F.lit(NO_THEME))
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=HASHED_FEATURES
    )
    features_df = Normalizer(inputCol="counts", outputCol="features").transform(
        hashing_tf.transform(bag_of_words_df)
    )
    model = KMeans(k=num_clusters, maxIter=_MAX_ITERATIONS, seed=1).fit(features_df)
    cluster_to_theme = dict(
        _merge_clusters(np.array(model.clusterCenters()), model.summary.clusterSizes)
    )
    theme_id = F.lit(
        [cluster_to_theme[cluster] for cluster in sorted(cluster_to_theme)]
    )[F.col("prediction")]
    return materialize(
        model.transform(features_df).select(
            *bag_of_words_df.columns, theme_id.alias("theme_id")
        )
    )


def _extract_informative_words(
    texts_df: DataFrame, offer_words_df: DataFrame
) -> DataFrame:
    """Return the words that contain a letter and are neither too common nor boilerplate.

    Sentences that differ only in their numbers are treated as identical.
    """
    normalized_text = F.regexp_replace(F.lower("description"), r"\p{Nd}+", "0")
    sentence = F.explode(
        F.array_distinct(F.split(normalized_text, r"[.!?…\r\n]\s*"))
    ).alias("sentence")
    non_boilerplate_df = (
        texts_df.select(sentence)
        .groupBy("sentence")
        .count()
        .select("count", F.explode(words("sentence", 1)).alias("pattern"))
        .groupBy("pattern")
        .agg((F.max("count") / F.sum("count")).alias("phrase_share"))
        .filter(F.col("phrase_share") <= BOILERPLATE_SHARE)
    )
    is_uncommon = F.col("count") <= COMMON_WORD_SHARE * texts_df.count()
    uncommon_words_df = (
        offer_words_df.groupBy("word")
        .count()
        .filter(is_uncommon & F.col("word").rlike(r"\p{L}"))
    )
    word_patterns_df = uncommon_words_df.withColumn(
        "pattern", F.regexp_replace("word", r"\p{Nd}+", "0")
    )
    return materialize(
        word_patterns_df.join(
            prevent_broadcast(non_boilerplate_df), "pattern", "left_semi"
        ).select("word")
    )


def _merge_clusters(
    centroids: np.ndarray, cluster_sizes: list[int]
) -> Iterator[tuple[int, int]]:
    """Merge clusters agglomeratively and yield (cluster, theme id) pairs.

    The most similar pair is merged until no pair reaches ``THEME_MERGE_THRESHOLD``. Clusters that
    share at least half of their top terms also qualify for merging.
    """
    groups = [[cluster] for cluster in range(len(centroids))]
    term_weights = centroids * np.maximum(cluster_sizes[: len(centroids)], 1)[:, None]
    while True:
        sqrt_probs = np.sqrt(term_weights / term_weights.sum(axis=1, keepdims=True))
        is_top_term = (
            term_weights
            > np.partition(term_weights, -NUM_TOP_TERMS - 1, axis=1)[
                :, [-NUM_TOP_TERMS - 1]
            ]
        )
        top_term_overlap = is_top_term.astype(float) @ is_top_term.T
        similarity = np.triu(
            sqrt_probs @ sqrt_probs.T + (2 * top_term_overlap >= NUM_TOP_TERMS), 1
        )
        if similarity.max() < THEME_MERGE_THRESHOLD:
            break
        target_index, source_index = np.unravel_index(
            similarity.argmax(), similarity.shape
        )
        groups[target_index] += groups.pop(source_index)
        term_weights[target_index] += term_weights[source_index]
        term_weights = np.delete(term_weights, source_index, axis=0)
    for theme_id, group in enumerate(groups, NO_THEME + 1):
        yield from ((cluster, theme_id) for cluster in group)


def _top_terms(assignments_df: DataFrame) -> DataFrame:
    """Return each theme's top words by document frequency, as a comma-separated string."""
    word_counts_df = (
        assignments_df.select("theme_id", F.explode("words").alias("word"))
        .groupBy("theme_id", "word")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("theme_id").orderBy(F.desc("count"), "word")
    )
    top_terms_df = word_counts_df.withColumn("place", rank).filter(
        F.col("place") <= NUM_TOP_TERMS
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_terms_df.groupBy("theme_id").agg(
        F.array_join(sorted_terms, ", ").alias("top_terms")
    )
