"""Compact storage for a tokenized corpus, with random access to any token during training.

A directory contains ``*.dac`` files and a Parquet ``manifest`` that lists them in order. Each task
attempt writes unique file names and only files in the manifest are read, so a lost executor leaves
at worst an orphaned file. The file layout is little-endian::

    b"DACTOK01", u64 document count
    for each document: i64 doc_id, u8 null flag for the id, u32 token count
    the token ids of all documents in the file, encoded by ``addressable_codes``
"""

import struct
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cartwake.llm import addressable_codes
from cartwake.llm.arrays import to_binary_column, changes, lengths_to_offsets
from cartwake.llm.documents import select_texts
from cartwake.llm.tokenizing import get_encoder, broadcast_tokenizer
from cartwake.llm.workers import (
    Batches,
    map_and_write_batches,
    map_batches,
    split_batches_by_size,
)
from cartwake.plans.lineage import broadcast_if_small
from cartwake.plans.ranking import rank_globally
from cartwake.sources.files import HadoopFileSystem

_MAGIC = b"DACTOK01"
_HEADER = struct.Struct("<8sQ")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])
_TOKENS_PER_READ = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 2**23,
) -> "TokenFiles":
    """Tokenize full texts, append ``end_id`` to each and write them in ascending ``doc_id`` order.

    A file is closed once it reaches ``file_tokens`` tokens, and documents never span files. A null
    or empty text is stored as just ``end_id``. Null ids sort first. Duplicate rows are preserved,
    and ties on id are ordered by text. Empty input produces an empty manifest. Raises
    ``FileExistsError`` if ``folder`` already has a manifest.
    """
    spark = docs.sparkSession
    fs = HadoopFileSystem(spark, folder)
    folder = fs.absolute(folder)
    if fs.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def write_partition(batches: Batches) -> Batches:
        encoder = get_encoder(tokenizer.value)
        encoded = (
            (batch["doc_id"].to_pylist(), *encoder.encode(batch["text"], end_id))
            for batch in split_batches_by_size(batches, file_tokens)
        )
        for file_index, (doc_ids, token_ids, lengths) in enumerate(
            _iter_file_batches(encoded, file_tokens)
        ):
            name = f"{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex}.dac"
            size = _write_file(f"{folder}/{name}", doc_ids, token_ids, lengths)
            row = {
                "file": name,
                "n_docs": len(doc_ids),
                "n_tokens": len(token_ids),
                "n_bytes": size,
            }
            yield pa.RecordBatch.from_pylist([row])

    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    schema = "file string, n_docs long, n_tokens long, n_bytes long"
    written_files = map_and_write_batches(sorted_docs, write_partition, schema)
    start = expr("running_weight - n_tokens").cast("long").alias("start")
    manifest = rank_globally(written_files, ["file"], "n_tokens").select(
        *written_files.columns, start
    )
    manifest.hint("rebalance").write.parquet(f"{folder}/manifest")
    return TokenFiles(spark, folder)


class TokenFiles:
    """Reader for a directory written by ``write_token_files``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = HadoopFileSystem(spark, folder).absolute(folder)
        self.manifest = spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its global ``start`` offset, ``n_tokens`` and ``ids``."""
        folder = self.folder

        def read_files(batches: Batches) -> Batches:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with open_token_file(f"{folder}/{entry['file']}") as (
                    documents,
                    tokens,
                ):
                    yield from _iter_document_batches(documents, tokens, entry["start"])

        partitioned_manifest = self.manifest.repartition(max(self.manifest.count(), 1))
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(partitioned_manifest, read_files, schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position``, dropping any out of range."""
        folder = self.folder

        def read_tokens(batches: Batches) -> Batches:
            for batch in batches:
                file_starts, token_positions = (
                    batch["start"].to_numpy(),
                    batch["position"].to_numpy(),
                )
                for low, high in pairwise(
                    [*np.flatnonzero(changes(file_starts)), len(batch)]
                ):
                    with open_token_file(f"{folder}/{batch['file'][low]}") as (
                        _,
                        tokens,
                    ):
                        token_ids = [
                            tokens[int(pos - file_starts[low])]
                            for pos in token_positions[low:high]
                        ]
                    yield pa.record_batch(
                        {"position": token_positions[low:high], "token_id": token_ids}
                    )

        # Join files to positions on fixed-size bins of token offsets to avoid a range join.
        bin_size = _TOKENS_PER_READ
        bins_expr = f"explode(sequence(start DIV {bin_size}, (start + n_tokens - 1) DIV {bin_size}))"
        file_bins = self.manifest.selectExpr(
            "file", "start", "n_tokens", f"{bins_expr} AS stretch"
        )
        distinct_positions = positions.select(col("position").cast("long")).distinct()
        candidates = distinct_positions.withColumn(
            "stretch", expr(f"position DIV {bin_size}")
        )
        candidates = candidates.join(broadcast_if_small(file_bins), "stretch")
        matches = candidates.filter("position >= start AND position < start + n_tokens")
        schema = "position long, token_id long"
        return map_batches(
            matches.sortWithinPartitions("position"), read_tokens, schema
        )


@contextmanager
def open_token_file(
    path: str,
) -> Iterator[tuple[np.ndarray, addressable_codes.AddressableCodes]]:
    """Open a token file and yield its document table and token ids. Does not require Spark."""
    fs, fs_path = _resolve_file_system(path)
    with fs.open_input_file(fs_path) as file:
        magic, n_docs = _HEADER.unpack(file.read(_HEADER.size))
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a token file")
        documents = np.frombuffer(
            file.read(n_docs * _DOCUMENT_DTYPE.itemsize), _DOCUMENT_DTYPE
        )
        codes_offset = file.tell()

        def read(offset: int, size: int) -> bytes:
            data = file.read_at(size, codes_offset + offset)
            if len(data) < size:
                raise EOFError(f"{path} is cut short")
            return data

        yield documents, addressable_codes.AddressableCodes(read)


def _iter_file_batches(encoded: Iterator[tuple], file_tokens: int) -> Iterator[tuple]:
    """Buffer document ids, token ids and lengths, yielding one combined batch per output file."""
    doc_ids, token_ids, lengths = [], [], []
    for batch_doc_ids, batch_token_ids, batch_lengths in encoded:
        doc_ids += batch_doc_ids
        token_ids.append(batch_token_ids)
        lengths += batch_lengths.tolist()
        if sum(map(len, token_ids)) >= file_tokens:
            yield doc_ids, np.concatenate(token_ids), lengths
            doc_ids, token_ids, lengths = [], [], []
    if doc_ids:
        yield doc_ids, np.concatenate(token_ids), lengths


def _write_file(
    path: str, doc_ids: list[int | None], token_ids: np.ndarray, lengths: list[int]
) -> int:
    rows = [
        (doc_id or 0, doc_id is None, length)
        for doc_id, length in zip(doc_ids, lengths)
    ]
    fs, fs_path = _resolve_file_system(path)
    fs.create_dir(fs_path.rpartition("/")[0])
    with fs.open_output_stream(fs_path) as file:
        file.write(_HEADER.pack(_MAGIC, len(rows)))
        file.write(np.array(rows, _DOCUMENT_DTYPE).tobytes())
        file.write(addressable_codes.encode(token_ids))
        return file.tell()


def _iter_document_batches(
    documents: np.ndarray, tokens: addressable_codes.AddressableCodes, file_start: int
) -> Batches:
    offsets = lengths_to_offsets(documents["n_tokens"])
    batch_starts = np.flatnonzero(changes(offsets[:-1] // _TOKENS_PER_READ))
    for low, high in pairwise([*batch_starts, len(documents)]):
        batch_docs = documents[low:high]
        bounds = offsets[low : high + 1]
        token_ids = tokens.between(int(bounds[0]), int(bounds[-1]))
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    batch_docs["doc_id"].copy(), mask=batch_docs["is_null"].copy()
                ),
                "start": file_start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": to_binary_column(token_ids, bounds - bounds[0]),
            }
        )


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to an Arrow filesystem and path.

    Hadoop URIs are unescaped and use ``s3a://``, while Arrow expects escaped URIs and ``s3://``.
    """
    if path.startswith("/"):
        return FileSystem.from_uri(path)
    return FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))
