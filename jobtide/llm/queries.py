"""Queries that run the operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html). The SQL
constants are DuckDB reference queries that the tests compare with the Spark results.
"""

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm import (
    bpe,
    mixing,
    neighbours,
    quality,
    sharding,
    simhash,
    token_files,
    toxicity,
    url_filter,
)
from jobtide.llm.labels import sample_labelled_examples
from jobtide.session import new_working_path

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

NEIGHBOURS = 20
QUERY_STRIDE = 20

SOURCE_WEIGHTS = (5, 2, 1)
# The mix config is held in memory, so source columns with more distinct values are rejected.
MAX_SOURCES = 100_000

URL_RULES = (
    (url_filter.BLOCK, "net", "/"),
    (url_filter.ALLOW, "example.net", "/en/"),
    (url_filter.BLOCK, "example.com", "/de/"),
    (url_filter.ALLOW, "org", "/fr/"),
)

SHARDS = 8

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which can be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the lowest id in its near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def train_severity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Train a three-grade model (clean, mild, severe) on the documents with a ``toxic`` label."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit(
        sample_labelled_examples(documents, labels, "toxic"), split_top_grade=True
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 2), grade and toxicity flag."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.with_severity(texts, train_severity_model(spark, data_dir)).drop(
        "text"
    )


NEAREST_VECTORS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_inner_product(query.vector, other.vector) AS score
    FROM usable AS query JOIN usable AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.nearest_neighbours(queries, embeddings, NEIGHBOURS)


def build_mix_config(documents: DataFrame) -> mixing.MixConfig:
    """Assign the repeating weights 5, 2, 1 to the sources in code-point order, with null last."""
    sources = documents.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    names = [row["source"] for row in sources.take(MAX_SOURCES + 1)]
    if len(names) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources; group them first")
    return mixing.MixConfig(
        dict(zip(names, cycle(SOURCE_WEIGHTS))), share=1.0, max_epochs=3
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a weighted mix the size of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    return mixing.Mix(documents, build_mix_config(documents)).taken()


def train_quality_model(
    spark: SparkSession, data_dir: str, raw: DataFrame
) -> tuple[quality.ImportanceModel, float]:
    """Fit an importance model targeting good documents, and return it with the fraction to keep."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    target = sample_labelled_examples(
        documents, labels.filter("quality > 0"), "quality"
    )
    return quality.fit(target, raw), quality.estimate_keep_fraction(labels, "quality")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log importance weight and whether resampling selects it."""
    documents = read_table(spark, data_dir, "documents")
    return quality.draw(documents, *train_quality_model(spark, data_dir, documents))


URL_RULES_SQL = """
WITH rules (host, path, action) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, parts.host, parts.path, rules.host || rules.path AS rule
FROM parts LEFT JOIN rules
  ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on its URL or one of its aliases."""
    rules = url_filter.build_rule_table(spark, URL_RULES)
    return url_filter.classify_pages(read_table(spark, data_dir, "pages"), rules)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight size-balanced shards and return each document's location."""
    output = new_working_path(spark, "shards")
    store = sharding.SlotMapStore(spark, f"{output}/maps")
    sharding.write_shards(
        read_table(spark, data_dir, "documents"), store, SHARDS, f"{output}/data"
    )
    return sharding.read_shards(spark, f"{output}/data").select(
        "doc_id",
        sharding.record_size("text").alias("size"),
        F.crc32(F.ifnull("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its ids and decoded text."""
    tokenizer = bpe.Tokenizer(spark, tokenizer_path(tokenizer_dir))
    round_trip = tokenizer.encode_and_decode("text").alias("coded")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", round_trip)
        .select(
            "doc_id",
            F.size("coded.ids").cast("long").alias("n_tokens"),
            F.sha2(F.btrim(F.to_json("coded.ids"), F.lit("[]")), 256).alias(
                "ids_sha256"
            ),
            F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's start offset, token count and checksum."""
    output = new_working_path(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        documents, output, tokenizer_path(tokenizer_dir), END_ID
    )
    stored = token_files.read_token_files(spark, output, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
