"""Tests that task code can be unpickled on executors without this package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from jobtide.llm import (
    bpe,
    gray_index,
    mixing,
    neighbours,
    order_minhash,
    pieces,
    quality,
    simhash,
    token_files,
    tokens,
    toxicity,
)

EXECUTOR_CALLABLES = (
    bpe.Decoder,
    bpe.MergeTable,
    gray_index._link_blocks,
    mixing._Schedule,
    neighbours._merge_blocks,
    neighbours._search_block,
    order_minhash._compute_signatures,
    pieces.TextEncoder,
    quality._count_ngrams,
    quality._log_weights,
    simhash._compute_fingerprints,
    token_files.HuggingFaceBpeModel,
    token_files._read_files,
    token_files._write_partition,
    tokens.template_keys,
    toxicity._count_examples,
    toxicity._feature_lists,
    toxicity._score_texts,
)


def test_executor_callables_unpickle_without_the_package():
    script = "import pickle, sys; sys.modules['jobtide'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(EXECUTOR_CALLABLES),
        check=True,
    )
