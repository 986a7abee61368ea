"""Store a tokenised corpus as binary files that a trainer can memory-map.

File layout, in order:

1. the concatenated token ids of all documents, as 2- or 4-byte little-endian integers;
2. the document boundaries in that array, Elias-Fano encoded;
3. the document ids relative to the minimum id, also Elias-Fano encoded;
4. a footer with the size of each section.

The index takes about 2 bytes per document, compared with 16 for plain offset and id tables. The
``manifest`` table in the same folder lists the files in order, each with its global token offset.

Each task attempt writes uniquely named files, and Spark only commits the manifest rows of a
successful attempt. Files orphaned by failed attempts are not in the manifest and are never read.

Edge cases: null and empty texts become documents containing only the end-of-document token. A
document is never split across files. Duplicate rows are all written. Documents with the same id are
ordered by text hash, and null ids sort first. Empty input produces an empty manifest.
"""

import struct
import uuid
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.fs
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.llm import elias_fano, pieces
from jobtide.llm.arrays import (
    to_binary_array,
    to_list_array,
    offsets,
    cache_per_worker,
    runs,
    iter_text_slices,
)
from jobtide.operators.skew import get_shuffle_partitions
from jobtide.session import materialize
from jobtide.sources.filesystem import FileSystem

FILE_TOKENS = 2**27

_FILE_DOCUMENTS = 2**19
_TOKEN_BATCH_SIZE = 2**20

_MAGIC = b"TOKENEF1"
# Section sizes in bytes (tokens, boundaries, document ids), min document id, bytes per token, magic.
_FOOTER = "<QIIqB8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)

_MANIFEST_ARROW_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "first_id": pa.int64(),
        "last_id": pa.int64(),
        "documents": pa.int64(),
        "tokens": pa.int64(),
    }
)
_MANIFEST_SCHEMA = (
    "file string, first_id long, last_id long, documents long, tokens long"
)

EncodedBatch = tuple[pa.Array, pa.ListArray]
"""Document ids and the corresponding token ids for one batch."""


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Encode documents with the tokenizers library and write them to a new folder in id order.

    ``end_id`` is appended to every document. Document ids must be integers. A task rolls over to a
    new file once the current one reaches ``file_tokens``. The folder must be on a filesystem that
    Arrow can write to.
    """
    spark = documents.sparkSession
    fs = FileSystem(spark, folder)
    if fs.names(folder):
        raise FileExistsError(folder)
    definition = pieces.read_definition(tokenizer_path)
    added_tokens = pieces.added_tokens(definition)
    encoder = cache_per_worker(
        spark,
        pieces.TextEncoder(HuggingFaceBpeModel(tokenizer_path).encode, added_tokens),
    )
    max_token_id = max(
        end_id, *added_tokens.values(), *definition["model"]["vocab"].values()
    )
    end_token = np.array(end_id, "<u2" if max_token_id < 2**16 else "<u4")
    fs.make_folder(folder)
    write_partition = partial(
        _write_partition, _arrow_uri(spark, folder), encoder, end_token, file_tokens
    )
    texts_df = documents.select(F.col(id_column).cast("long"), text_column).toDF(
        "id", "text"
    )
    sort_keys = ("id", F.xxhash64("text"))
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    manifest_df = materialize(sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA))
    # File names sort in document order. The unpartitioned window only handles one row per file.
    start_offset = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    manifest_df.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``first_id``, ``last_id``, ``documents``, ``tokens`` and ``start`` for each ``file``."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed`` is set, a binary value of little-endian uint32 integers.
    """
    manifest_df = read_manifest(spark, folder).select("file", "start")
    num_partitions = max(
        min(manifest_df.count(), get_shuffle_partitions(manifest_df)), 1
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    read_partition = partial(_read_files, _arrow_uri(spark, folder), packed)
    return manifest_df.repartition(num_partitions).mapInArrow(read_partition, schema)


class TokenFile:
    """Random-access reader for an open token file. Only the encoded index is held in memory."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(_FOOTER_BYTES, max(file.size() - _FOOTER_BYTES, 0))
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_MAGIC):
            raise ValueError("this is no complete token file")
        *section_sizes, self._lowest_id, bytes_per_token, _ = struct.unpack(
            _FOOTER, footer
        )
        token_bytes, boundary_bytes, doc_id_bytes = section_sizes
        index = file.read_at(boundary_bytes + doc_id_bytes, token_bytes)
        self._boundaries = elias_fano.EliasFano(index[:boundary_bytes])
        self._names = elias_fano.EliasFano(index[boundary_bytes:])
        self._file = file
        self._type = np.dtype(f"<u{bytes_per_token}")

    def __len__(self) -> int:
        return len(self._boundaries) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index``."""
        return self.tokens(*self.boundaries(index, index + 1).tolist())

    def boundaries(self, start: int, end: int) -> np.ndarray:
        """Return the start offsets of documents ``[start, end)`` and the end offset of the last."""
        return self._boundaries.values(start, end + 1).astype(np.int64)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at offsets ``[start, stop)``."""
        bytes_per_token = self._type.itemsize
        return np.frombuffer(
            self._file.read_at(
                (stop - start) * bytes_per_token, start * bytes_per_token
            ),
            self._type,
        )

    def document_ids(self) -> pa.Array:
        """Return the document ids in file order, including nulls."""
        non_null_ids = (
            self._names.values(0, len(self._names)).view(np.int64) + self._lowest_id
        )
        return pa.concat_arrays(
            [
                pa.nulls(len(self) - len(non_null_ids), pa.int64()),
                pa.array(non_null_ids),
            ]
        )


class HuggingFaceBpeModel:
    """BPE model loaded from a tokenizer file and backed by the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self._definition = file.read()
        self._byte_characters = pieces.byte_characters()

    @cached_property
    def _model(self) -> tokenizers.models.Model:
        return tokenizers.Tokenizer.from_str(self._definition).model

    def encode(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode each word as a list of token ids."""
        byte_level_words = (
            word.decode("latin-1").translate(self._byte_characters)
            for word in words.to_pylist()
        )
        token_ids, token_counts = [], []
        for tokens in map(self._model.tokenize, byte_level_words):
            token_ids += [token.id for token in tokens]
            token_counts.append(len(tokens))
        return to_list_array(offsets(token_counts), np.array(token_ids, np.int32))


def _arrow_uri(spark: SparkSession, folder: str) -> str:
    return FileSystem(spark, folder).uri(folder).replace("s3a://", "s3://", 1)


def _write_partition(
    uri: str,
    encoder: Callable[[], pieces.TextEncoder],
    end: np.ndarray,
    file_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, folder = pyarrow.fs.FileSystem.from_uri(uri)
    encoded_batches = (
        (batch["id"][row_slice], encoder().encode(batch["text"][row_slice]))
        for batch in batches
        for row_slice in iter_text_slices(
            batch["text"], min(pieces.SLICE_BYTES, file_tokens)
        )
    )
    for file_index, first_batch in zip(count(), encoded_batches):
        file_name = f"{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex}.tokens"
        with fs.open_output_stream(f"{folder}/{file_name}") as stream:
            file_stats = _write_file(
                stream, chain([first_batch], encoded_batches), end, file_tokens
            )
        yield pa.RecordBatch.from_pylist(
            [file_stats | {"file": file_name}], _MANIFEST_ARROW_SCHEMA
        )


def _write_file(
    stream: pa.NativeFile,
    encoded_batches: Iterator[EncodedBatch],
    end: np.ndarray,
    file_tokens: int,
) -> dict:
    """Write batches until the input ends or the file is full, then append the index and footer."""
    doc_id_chunks = []
    length_chunks = []
    num_documents = 0
    num_tokens = 0
    for doc_ids, token_ids in encoded_batches:
        terminated_ids = np.insert(
            token_ids.values.to_numpy().astype(end.dtype),
            token_ids.offsets.to_numpy()[1:],
            end,
        )
        stream.write(terminated_ids)
        doc_id_chunks.append(doc_ids.drop_null().to_numpy().copy())
        length_chunks.append(token_ids.value_lengths().to_numpy() + 1)
        num_documents = num_documents + len(token_ids)
        num_tokens = num_tokens + len(terminated_ids)
        if num_tokens >= file_tokens or num_documents >= _FILE_DOCUMENTS:
            break
    non_null_ids = np.concatenate(doc_id_chunks)
    first_id, last_id = (
        non_null_ids[[0, -1]].tolist() if len(non_null_ids) else (None, None)
    )
    encoded_boundaries = elias_fano.encode(offsets(np.concatenate(length_chunks)))
    encoded_doc_ids = elias_fano.encode(
        (non_null_ids - non_null_ids[:1]).view(np.uint64)
    )
    section_sizes = (
        num_tokens * end.itemsize,
        len(encoded_boundaries),
        len(encoded_doc_ids),
    )
    stream.write(
        encoded_boundaries
        + encoded_doc_ids
        + struct.pack(_FOOTER, *section_sizes, first_id or 0, end.itemsize, _MAGIC)
    )
    return {
        "first_id": first_id,
        "last_id": last_id,
        "documents": num_documents,
        "tokens": num_tokens,
    }


def _read_files(
    uri: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = pyarrow.fs.FileSystem.from_uri(uri)
    for manifest_row in (row for batch in batches for row in batch.to_pylist()):
        with fs.open_input_file(f"{folder}/{manifest_row['file']}") as input_file:
            token_file = TokenFile(input_file)
            doc_ids, boundaries = token_file.document_ids(), token_file.boundaries(
                0, len(token_file)
            )
            for row_slice in runs(np.diff(boundaries), _TOKEN_BATCH_SIZE):
                batch_boundaries = boundaries[row_slice.start : row_slice.stop + 1]
                token_ids = token_file.tokens(
                    batch_boundaries[0], batch_boundaries[-1]
                ).astype("<i4")
                local_offsets = batch_boundaries - batch_boundaries[0]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[row_slice],
                        "start": manifest_row["start"] + batch_boundaries[:-1],
                        "n_tokens": np.diff(batch_boundaries),
                        "ids": (
                            to_binary_array(local_offsets * 4, token_ids)
                            if packed
                            else to_list_array(local_offsets, token_ids)
                        ),
                    }
                )
