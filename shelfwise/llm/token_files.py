"""Read and write a tokenised corpus as compact binary shards that a trainer can load with numpy.

Token ids are remapped to their frequency rank, so the 256 most frequent take a single data byte in
the ``varbytes`` variable-length encoding. All integers are little-endian. Directory layout::

    ids_by_rank.bin   uint32 token ids, most frequent first
    shards/*.bin      concatenated frames
    manifest/         Parquet: each shard's file_name, n_documents, n_tokens and start

Frame layout::

    "SWTK", then uint64 counts of documents, tokens and data bytes
    per document: int64 doc_id, bool null flag for doc_id, uint32 token count
    the control bytes, then the data bytes

Each task attempt writes shards under unique names. The manifest is written last and lists only
shards from successful attempts, so a lost executor at worst leaves orphan files that are never
read. The directory must be on a file system accessible to both Spark and PyArrow.
"""

import struct
import uuid
from collections.abc import Iterator
from contextlib import closing
from itertools import groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from shelfwise.llm import varbytes
from shelfwise.llm.arrays import to_binary_array, flatten_binary, lengths_to_offsets
from shelfwise.llm.blocks import (
    Batches,
    select_id_and_text,
    iter_blocks,
    map_batches,
    map_blocks,
)
from shelfwise.llm.encoder import get_encoder
from shelfwise.llm.staging import Workspace
from shelfwise.llm.vocabulary import Vocabulary, tokenizer_for
from shelfwise.operators.ordering import with_running_totals
from shelfwise.sources.hadoop import get_file_system, hadoop_path

_MAGIC = b"SWTK"
_HEADER = struct.Struct("<4sQQQ")
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")]
)
_RANKING_FILE = "ids_by_rank.bin"
_MANIFEST_SCHEMA = "file_name string, n_documents long, n_tokens long, start long"


def write_token_files(
    documents: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
    end_id: int,
    shard_tokens: int = 2**27,
) -> None:
    """Tokenise documents and write them in ``doc_id`` order to a new directory on shared storage.

    ``end_id`` is appended to each document and is the only token of a null or empty text. Null ids
    sort first, ties are broken by text hash, and duplicate rows are preserved. Token ids with equal
    frequency rank in ascending order. Shards roll over after reaching ``shard_tokens``, but a
    document is never split across shards. Extra columns are ignored and empty input produces no
    shards. Raises ``FileExistsError`` if ``output_dir`` already contains token files.
    """
    spark = documents.sparkSession
    vocab_size = max(tokenizer_for(vocabulary).size, end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)
    with Workspace(spark) as workspace:
        tokenised = workspace.store(
            _tokenise_in_order(documents, vocabulary, end_id, id_dtype)
        )
        ids_by_rank = _rank_ids_by_frequency(tokenised, vocab_size, id_dtype)
        _create_folder(spark, output_dir, ids_by_rank)
        ranks = np.argsort(ids_by_rank).astype(np.uint32)
        uri = _qualified_uri(spark, output_dir)
        shards = workspace.store(
            _write_shards(tokenised, uri, ranks, id_dtype, shard_tokens)
        )
        with_offsets = with_running_totals(shards, [], ["place"], tokens="n_tokens")
        start = col("tokens_before").alias("start")
        manifest = with_offsets.select("file_name", "n_documents", "n_tokens", start)
        manifest.write.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read token files as one row per document: ``doc_id``, ``start``, ``n_tokens``, ``token_ids``.

    ``start`` is the document's token offset in the corpus. ``token_ids`` holds the original
    tokenizer ids, packed as little-endian uint32.
    """
    uri = _qualified_uri(spark, input_dir)

    def read_shards(batches: Batches) -> Batches:
        fs, root = FileSystem.from_uri(uri)
        with fs.open_input_stream(f"{root}/{_RANKING_FILE}") as stream:
            ids_by_rank = np.frombuffer(stream.read(), "<u4")
        for shard in (row for batch in batches for row in batch.to_pylist()):
            start = shard["start"]
            with fs.open_input_stream(f"{root}/shards/{shard['file_name']}") as stream:
                for doc_ids, ids, offsets in read_frames(stream, ids_by_rank):
                    columns = [doc_ids, start + offsets[:-1], np.diff(offsets)]
                    names = ["doc_id", "start", "n_tokens", "token_ids"]
                    yield pa.record_batch(
                        [*columns, to_binary_array(ids, offsets)], names
                    )
                    start += len(ids)
            if start != shard["start"] + shard["n_tokens"]:
                raise ValueError(f"{shard['file_name']} does not match the manifest")

    shards = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    repartitioned = shards.repartition(max(shards.count(), 1))
    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    return map_batches(repartitioned, read_shards, schema)


def read_frames(
    shard: BinaryIO, ids_by_rank: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, token ids and per-document token offsets of each frame."""

    def read_array(count: int, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(shard.read(count * dtype.itemsize), dtype, count)

    while header := shard.read(_HEADER.size):
        magic, n_documents, n_tokens, data_size = _HEADER.unpack(header)
        if magic != _MAGIC:
            raise ValueError("This is not a token shard")
        documents = read_array(n_documents, _DOCUMENT_DTYPE)
        control = read_array(varbytes.control_size(n_tokens), np.dtype("u1"))
        ranks = varbytes.decode(
            control, read_array(data_size, np.dtype("u1")), n_tokens
        )
        doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["id_is_null"].copy()
        )
        yield doc_ids, ids_by_rank.take(ranks), lengths_to_offsets(
            documents["n_tokens"]
        )


def _encode_frame(doc_ids: pa.Array, ranks: np.ndarray, lengths: np.ndarray) -> bytes:
    documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    documents["doc_id"] = doc_ids.fill_null(0)
    documents["id_is_null"] = doc_ids.is_null()
    documents["n_tokens"] = lengths
    control, data = varbytes.encode(ranks)
    header = _HEADER.pack(_MAGIC, len(documents), len(ranks), len(data))
    return b"".join([header, documents, control, data])


def _tokenise_in_order(
    documents: DataFrame, vocabulary: Vocabulary, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Sort and tokenise documents into ``ids``; ``place`` is consecutive per range partition."""

    def tokenise(block: pa.RecordBatch) -> dict:
        ids, offsets = get_encoder(vocabulary).encode(block["text"], end_id)
        packed = to_binary_array(ids.astype(id_dtype), offsets)
        return {"place": block["place"], "doc_id": block["doc_id"], "ids": packed}

    order = ["doc_id", xxhash64("text")]
    ordered = (
        select_id_and_text(documents)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    indexed = ordered.withColumn("place", monotonically_increasing_id())
    return map_blocks(indexed, tokenise, "place long, doc_id long, ids binary")


def _rank_ids_by_frequency(
    tokenised: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    def count_ids(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for block in iter_blocks(batches, "ids"):
            counts += np.bincount(
                flatten_binary(block["ids"])[0].view(id_dtype), minlength=vocab_size
            )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "uses": counts[seen_ids]})

    partial_counts = map_batches(
        tokenised.select("ids"), count_ids, "id long, uses long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return np.argsort(-frequencies, kind="stable").astype("<u4")


def _write_shards(
    tokenised: DataFrame,
    uri: str,
    ranks: np.ndarray,
    id_dtype: np.dtype,
    shard_tokens: int,
) -> DataFrame:
    def write_partition(batches: Batches) -> Batches:
        fs, root = FileSystem.from_uri(uri)
        keyed_blocks = _split_by_shard(
            iter_blocks(batches, "ids"), shard_tokens * id_dtype.itemsize
        )
        for shard_key, blocks in groupby(keyed_blocks, itemgetter(0)):
            file_name = f"{shard_key:016x}-{uuid.uuid4().hex}.bin"
            shard = {
                "file_name": file_name,
                "place": shard_key,
                "n_documents": 0,
                "n_tokens": 0,
            }
            with fs.open_output_stream(f"{root}/shards/{file_name}") as stream:
                for _, block in blocks:
                    data, offsets = flatten_binary(block["ids"])
                    ids, lengths = (
                        data.view(id_dtype),
                        np.diff(offsets) // id_dtype.itemsize,
                    )
                    stream.write(
                        _encode_frame(block["doc_id"], ranks.take(ids), lengths)
                    )
                    shard["n_documents"] += len(block)
                    shard["n_tokens"] += len(ids)
            yield pa.RecordBatch.from_pylist([shard])

    schema = "file_name string, place long, n_documents long, n_tokens long"
    return map_batches(tokenised, write_partition, schema)


def _split_by_shard(
    blocks: Batches, shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield runs of consecutive documents, keyed by the first ``place`` in their shard."""
    shard_key, next_position, size = 0, None, 0
    for block in blocks:
        positions = block["place"].to_numpy()
        run_starts = np.flatnonzero(np.diff(positions) != 1) + 1
        for start, end in pairwise([0, *run_starts, len(positions)]):
            if positions[start] != next_position or size >= shard_bytes:
                shard_key, size = int(positions[start]), 0
            run = block.slice(start, end - start)
            next_position = positions[end - 1] + 1
            size = size + run["ids"].total_values_length
            yield shard_key, run


def _create_folder(spark: SparkSession, path: str, ids_by_rank: np.ndarray) -> None:
    fs = get_file_system(spark, path)
    ranking_path = hadoop_path(spark, f"{path}/{_RANKING_FILE}")
    if fs.exists(ranking_path):
        raise FileExistsError(f"{path} already holds token files")
    with closing(fs.create(ranking_path, False)) as stream:
        stream.write(ids_by_rank.tobytes())
    fs.mkdirs(hadoop_path(spark, f"{path}/shards"))


def _qualified_uri(spark: SparkSession, path: str) -> str:
    qualified = get_file_system(spark, path).makeQualified(hadoop_path(spark, path))
    return qualified.toUri().toASCIIString()
