"""Per-document token counts for sizing a training run and finding oversized documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length

from shelfwise.llm.arrays import segment_sums
from shelfwise.llm.blocks import balanced_ranges, select_id_and_text
from shelfwise.llm.vocabulary import Tokenizer, Vocabulary, tokenizer_for
from shelfwise.sources.shipping import ship_library


def count_tokens(
    documents: DataFrame,
    vocabulary: Vocabulary,
    limit: int = 4096,
    batch_bytes: int = 2**18,
    segment_bytes: int = 512,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` flag.

    ``over_limit`` is true when ``n_tokens`` exceeds ``limit``. Counts match the tokenizer's,
    excluding BOS and EOS tokens. Texts longer than ``segment_bytes`` are split at boundaries that
    preserve the count, and the segments are encoded in batches of about ``batch_bytes``, so memory
    for token ids does not grow with text length. A span with no safe split point is encoded whole.
    Only counts are returned to the JVM, and no shuffle is needed.

    Null and empty texts have 0 bytes and 0 tokens. Rows with a null id and duplicate rows are
    counted normally, other columns are ignored, and empty input returns no rows.
    """

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        tokenizer = tokenizer_for(vocabulary)
        counts = np.zeros(len(texts), np.int64)
        for lo, hi in balanced_ranges(pc.binary_length(texts).to_numpy(), batch_bytes):
            counts[lo:hi] = _count(tokenizer, texts[lo:hi], batch_bytes, segment_bytes)
        return pa.array(counts)

    ship_library(documents.sparkSession)
    document_counts = select_id_and_text(documents).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        token_count("text").alias("n_tokens"),
    )
    return document_counts.withColumn("over_limit", col("n_tokens") > limit)


def _count(
    tokenizer: Tokenizer, texts: pa.Array, batch_bytes: int, segment_bytes: int
) -> np.ndarray:
    segments = tokenizer.split(texts, segment_bytes)
    buffer = memoryview(segments.data)
    spans = np.column_stack([segments.starts, segments.starts + segments.lengths])
    counts = np.zeros(len(spans), np.int64)
    for lo, hi in balanced_ranges(segments.lengths, batch_bytes):
        batch = [
            str(buffer[start:end], "utf-8") for start, end in spans[lo:hi].tolist()
        ]
        counts[lo:hi] = tokenizer.count(batch)
    return segment_sums(counts, segments.offsets)
