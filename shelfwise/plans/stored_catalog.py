"""Persistent product catalogue that supports upserts from later scrapes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from shelfwise.operators.cleaning import keep_first
from shelfwise.operators.updates import (
    RECENCY_COLUMNS,
    to_baseline_listings,
    has_key_and_timestamp,
    get_latest_listings,
    filter_newer_listings,
)
from shelfwise.sources.incremental import UpsertTable
from shelfwise.sources.schemas import PRODUCTS_SCHEMA
from shelfwise.sources.scratch import checkpoint, staged

_COLUMNS = (*PRODUCTS_SCHEMA, *RECENCY_COLUMNS, "change_kind")


class StoredCatalog:
    """A table of one listing per product, with its source scrape and ``change_kind``.

    ``change_kind`` is 'unchanged', 'updated' or 'inserted', relative to the initial load. A merge
    reads only the stored keys and timestamps, and writes only inserted or updated listings.
    Merges are atomic and idempotent: replaying one publishes no new version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._table = UpsertTable(spark, f"{root}/table", "asin")
        self._quarantine = UpsertTable(spark, f"{root}/quarantine", "update_id")

    @classmethod
    def create(cls, products: DataFrame, root: str) -> "StoredCatalog":
        """Create a catalogue from ``products``. Any update supersedes these baseline listings."""
        catalog = cls(products.sparkSession, root)
        baseline = to_baseline_listings(products).withColumn(
            "change_kind", lit("unchanged")
        )
        with catalog._table.creating(baseline.select(*_COLUMNS)):
            return catalog

    def exists(self) -> bool:
        """Return whether a catalogue has been created under this root."""
        return self._table.output.latest() is not None

    def read(self) -> DataFrame:
        """Return the current listing for each product."""
        return self._table.read().drop("update_id")

    def merge(self, updates: DataFrame) -> None:
        """Upsert the latest update for each product, unless the stored listing is newer."""
        self._set_aside(updates.filter(~has_key_and_timestamp()))
        existing = self._table.read().select("asin", *RECENCY_COLUMNS, "change_kind")
        change_kind = when(col("old.change_kind") != "inserted", "updated").otherwise(
            "inserted"
        )
        with staged(
            get_latest_listings(updates.select(*PRODUCTS_SCHEMA, *RECENCY_COLUMNS))
        ) as latest:
            upserts = filter_newer_listings(latest, existing).withColumn(
                "change_kind", change_kind
            )
            with staged(upserts.select(*_COLUMNS)) as changes:
                _add_if_not_empty(self._table, changes)

    def append_new(self, updates: DataFrame) -> DataFrame:
        """Insert the earliest received listing of each new product and return the inserted rows."""
        valid_updates = updates.filter(col("asin").isNotNull())
        deduplicated = keep_first(valid_updates, struct("received_at", "update_id"))
        new_listings = checkpoint(
            deduplicated.join(self._table.read().select("asin"), "asin", "left_anti")
        )
        self._set_aside(updates.filter(col("asin").isNull()))
        inserts = new_listings.withColumn("change_kind", lit("inserted"))
        _add_if_not_empty(self._table, inserts.select(*_COLUMNS))
        return new_listings.select(*PRODUCTS_SCHEMA, "update_id")

    def quarantine(self) -> DataFrame:
        """Return the deduplicated invalid updates rejected by ``merge`` or ``append_new``."""
        return self._quarantine.read()

    def _set_aside(self, rejects: DataFrame) -> None:
        if self._quarantine.output.latest() is None:
            self._quarantine.add(rejects.distinct())
        else:
            new_rejects = rejects.distinct().join(
                self.quarantine(), "update_id", "left_anti"
            )
            _add_if_not_empty(self._quarantine, checkpoint(new_rejects))


def _add_if_not_empty(table: UpsertTable, df: DataFrame) -> None:
    if not df.isEmpty():
        table.add(df)
