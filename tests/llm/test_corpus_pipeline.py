"""End-to-end tests that the corpus pipeline's output reflects every stage."""

from collections import Counter
from random import Random

import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    preserves_extra_columns,
    make_edge_case_rows,
    make_random_text,
    tokenizer_file,
    words,
)


def write_tables(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    corpus_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    corpus_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_filters_deduplicates_mixes_and_tokenizes(spark, tmp_path):
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file())
    random = Random(11)
    clean = [make_random_text(random, 200) for _ in range(200)]
    # Synthetic markers: "grumph" represents an insult, and the symbols represent spam.
    toxic = [
        f"{make_random_text(random, 100)} grumph {make_random_text(random, 100)}"
        for _ in range(40)
    ]
    spam = [make_random_text(random, 200).replace(" ", " $$$ ") for _ in range(100)]
    texts = [
        *clean,
        *toxic,
        *(text.upper().replace("É", "é") for text in clean[:20]),
        *spam,
    ]
    rows = [(doc_id, text, "ab"[doc_id % 2]) for doc_id, text in enumerate(texts)]
    labels = [
        (doc_id, int(doc_id < 260), int(200 <= doc_id < 240)) for doc_id in range(360)
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        rows + make_edge_case_rows(),
        [*labels, (-1, None, None), (-7, 1, 0)],
    )

    result_df = corpus_pipeline.run(spark, data_dir)
    result_rows = result_df.collect()
    word_counts = Counter()
    doc_ids = {row["doc_id"] for row in result_rows}
    assert doc_ids >= set(range(1, 200, 2))
    assert not doc_ids & set(range(200, 260))
    assert len(doc_ids & set(range(260, 360))) < 25
    for row in result_rows:
        text = tokenizer.decode(row["token_ids"], skip_special_tokens=False)
        assert (row["decodes_to_text"], row["n_chars"]) == (True, len(text))
        assert row["n_tokens"] == len(row["token_ids"])
        word_counts[row["source"]] += len(words(text))
    assert word_counts["a"] / word_counts["b"] == pytest.approx(5 / 2, rel=0.001)
    assert preserves_extra_columns(result_df)


def test_empty_input_produces_empty_output(spark, tmp_path):
    tokenizer_file()
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
