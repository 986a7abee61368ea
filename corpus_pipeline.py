"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the table directory, whose
labelled documents train the two classifiers. All stages but the last preserve their input columns.
Extra columns pass through regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm import bpe, mixing, quality, queries, simhash, toxicity
from jobtide.session import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample towards high-quality text, retaining the same fraction as is labelled high quality.

    Null and empty texts get a neutral weight. Duplicate rows are kept or dropped together.
    """
    return quality.resample(docs, *queries.train_quality_model(spark, sf_dir, docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents more likely toxic than not. Null and empty texts get the lowest score."""
    return toxicity.drop_toxic(docs, queries.train_severity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping one row with the lowest id.

    Null, empty and blank texts form a single group.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reweight the sources, including the null source, and drop texts with no words.

    A document yields one row per epoch that samples it, with its original id and the sampled words.
    """
    mixed = mixing.Mix(docs, queries.build_mix_config(docs)).documents()
    return mixed.withColumn("n_chars", F.char_length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, treating null text as empty.

    ``decodes_to_text`` indicates whether decoding the ids reproduces the original text.
    """
    round_trip = bpe.Tokenizer(spark, queries.tokenizer_path()).encode_and_decode(
        "text"
    )
    token_columns = {
        "token_ids": round_trip["ids"],
        "n_tokens": F.size(round_trip["ids"]).cast("long"),
        "decodes_to_text": round_trip["decoded"] == F.ifnull("text", F.lit("")),
    }
    return docs.withColumns(token_columns).drop("text")


STAGES = [
    ("quality", filter_by_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
