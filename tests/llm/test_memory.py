"""Tests for worker-side caching across tasks and Arrow batch size limits."""

import weakref

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit, repeat

from shelfwise.llm.blocks import map_batches
from shelfwise.llm.memory import resident
from shelfwise.llm.staging import materialise


def test_cached_table_is_reused_until_evicted():
    first_ref = weakref.ref(resident(np.zeros, 3))
    assert resident(np.zeros, 3) is first_ref()
    resident(np.ones, 3)
    assert first_ref() is None


def test_materialise_limits_batch_size_and_restores_session_config(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    texts_df = spark.range(200, numPartitions=1).select(repeat(lit("x"), 100_000))
    max_bytes = max(
        row.size
        for row in materialise(
            map_batches(texts_df, get_batch_sizes, "size long")
        ).collect()
    )
    assert max_bytes < 5 * 2**20
    assert spark.conf.get(conf_key) == original_value
