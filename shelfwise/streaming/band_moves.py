"""Compute product count deltas per price band from a stream of updates.

Each product's latest scrape and its band are kept in Spark's state store, which looks up only the
products in a batch. The cost of a batch therefore scales with its size, not the catalogue's.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    lit,
    timestamp_diff,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfwise.functions import products as rules
from shelfwise.operators.updates import has_key_and_timestamp
from shelfwise.sources.shipping import ship_library

_LISTING_STATE_SCHEMA = "scraped_micros long, update_id long, price_segment string"
_DELTA_SCHEMA = "price_segment string, product_count long"
_BAND_LABELS = [*(label for _, label in rules.PRICE_BANDS), rules.TOP_PRICE_BAND]
_MIN_UPDATE_ID = -(2**63)


def compute_price_band_deltas(updates_df: DataFrame) -> DataFrame:
    """Emit a ``product_count`` of 1 for the band a product enters and -1 for the one it leaves."""
    ship_library(updates_df.sparkSession)
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    listings_df = updates_df.where(has_key_and_timestamp()).select(
        "asin",
        timestamp_diff("MICROSECOND", epoch, col("scraped_at")).alias("scraped_micros"),
        coalesce("update_id", lit(_MIN_UPDATE_ID)).alias("update_id"),
        (array_position(lit(_BAND_LABELS), rules.price_segment()) - 1).alias("band"),
    )
    latest_df = listings_df.mapInArrow(_keep_latest_per_product, listings_df.schema)
    # Spark builds a pandas Series per product and column, so pack the three values into one column.
    listing = array("scraped_micros", "update_id", "band").alias("listing")
    by_product = latest_df.select("asin", listing).groupBy("asin")
    no_timeout = GroupStateTimeout.NoTimeout
    return by_product.applyInPandasWithState(
        _update_product_state,
        _DELTA_SCHEMA,
        _LISTING_STATE_SCHEMA,
        "update",
        no_timeout,
    )


def _keep_latest_per_product(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep each product's latest listing per Arrow batch, so hot keys do not skew the shuffle."""
    for batch in batches:
        sorted_batch = batch.sort_by(
            [("scraped_micros", "descending"), ("update_id", "descending")]
        )
        _, latest_indices = np.unique(
            sorted_batch["asin"].dictionary_encode().indices, return_index=True
        )
        yield sorted_batch.take(latest_indices)


def _update_product_state(
    _: tuple, parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    listings = (
        listing.tolist() for pdf in parts for _, listing in pdf.to_numpy().tolist()
    )
    scraped_micros, update_id, band_index = max(listings)
    previous_state = state.getOption
    if previous_state and (scraped_micros, update_id) <= previous_state[:2]:
        return
    new_band = _BAND_LABELS[band_index]
    old_band = previous_state[2] if previous_state else None
    state.update((scraped_micros, update_id, new_band))
    if new_band != old_band:
        yield _build_delta_rows(new_band, old_band)


@cache
def _build_delta_rows(entered: str, left: str | None) -> pd.DataFrame:
    """Build the delta rows for a band change. Cached, since pandas DataFrames are slow to build."""
    rows = [(entered, 1), (left, -1)] if left else [(entered, 1)]
    return pd.DataFrame(rows, columns=["price_segment", "product_count"])
