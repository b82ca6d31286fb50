"""Bin packing of documents into training sequences, splitting only those too long for one."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from shelfwise.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    span_indices,
)
from shelfwise.llm.bins import best_fit_decreasing, refine_packing
from shelfwise.llm.blocks import select_id_and_text, map_blocks
from shelfwise.llm.encoder import get_encoder
from shelfwise.llm.staging import materialise
from shelfwise.llm.vocabulary import Vocabulary
from shelfwise.operators.ordering import with_row_number
from shelfwise.sources.shipping import ship_library

_PIECE_ROW_COL = "_piece_row"


def chunk_documents(
    documents: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise documents, append ``end_id``, and split those longer than ``capacity`` into pieces.

    Each output row has ``doc_id``, ``piece`` (its index), ``start`` (its token offset in the
    document), ``length`` and ``token_ids`` (little-endian uint32 values as bytes). Only the first
    piece of a document can be shorter than ``capacity``.

    A null or empty text yields one piece containing only ``end_id``. Rows with a null id and
    duplicate rows are processed normally. Other columns are ignored, and empty input returns no rows.
    """

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        token_ids, offsets = get_encoder(vocabulary).encode(batch["text"], end_id)
        piece_counts = -(-np.diff(offsets) // capacity)
        doc_indices = offsets_to_parent_indices(lengths_to_offsets(piece_counts))
        piece_indices = span_indices(np.zeros_like(piece_counts), piece_counts)
        bounds = np.append(
            0,
            offsets[doc_indices + 1]
            - capacity * (piece_counts[doc_indices] - 1 - piece_indices),
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": bounds[:-1] - offsets[doc_indices],
            "length": np.diff(bounds),
            "token_ids": to_binary_array(token_ids.astype("<u4", copy=False), bounds),
        }

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_blocks(select_id_and_text(documents), chunk_batch, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int, group_size: int = 50_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Pieces are sorted by length and assigned round-robin to groups of at most ``group_size``. All
    groups therefore have the same length distribution, and packing them independently costs about
    one extra sequence per group. Packing uses only the lengths; all other columns are joined back
    afterwards. Ties in length are broken by ``doc_id`` and ``piece``, and duplicate rows are packed
    once per occurrence.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        lengths = group["length"].to_pylist()
        if max(lengths) > capacity:
            raise ValueError(
                f"A piece of {max(lengths)} tokens does not fit into {capacity}"
            )
        sequences = refine_packing(
            best_fit_decreasing(lengths, capacity), lengths, capacity
        )
        packed = group.take(np.concatenate(sequences))
        bounds = lengths_to_offsets([len(sequence) for sequence in sequences])
        first_indices = bounds[offsets_to_parent_indices(bounds)]
        token_offsets = lengths_to_offsets(packed["length"].to_numpy())
        sequence_ids = packed["place"].take(first_indices)
        offsets = token_offsets[:-1] - token_offsets[first_indices]
        return pa.table(
            {
                _PIECE_ROW_COL: packed[_PIECE_ROW_COL],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    ship_library(pieces.sparkSession)
    unassigned = pieces.drop("sequence_id", "offset")
    indexed = materialise(
        unassigned.withColumn(_PIECE_ROW_COL, monotonically_increasing_id())
    )
    group_count = max(math.ceil(indexed.count() / group_size), 1)

    lengths = indexed.select(_PIECE_ROW_COL, "doc_id", "piece", "length")
    ranked = with_row_number(
        lengths, [], [desc("length"), "doc_id", "piece", _PIECE_ROW_COL]
    )
    with_group = ranked.withColumn("group", (col("place") % group_count).cast("int"))
    groups = (
        with_group.drop("doc_id", "piece")
        .repartitionById(group_count, "group")
        .groupBy("group")
    )
    assignments = groups.applyInArrow(
        pack_group, f"{_PIECE_ROW_COL} long, sequence_id long, offset long"
    )
    return indexed.join(assignments.hint("shuffle_hash"), _PIECE_ROW_COL).drop(
        _PIECE_ROW_COL
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``token_ids``, ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, tokens: concat(acc, tokens)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
