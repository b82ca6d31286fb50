"""Reports maintained incrementally from the update feed by applying deltas."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from shelfwise.functions import products as rules
from shelfwise.functions.numbers import (
    null_to_zero,
    whole_sum,
    sum_as_decimal,
    widen_to_decimal,
)
from shelfwise.operators.joins import join_null_safe
from shelfwise.operators.updates import (
    RECENCY_COLUMNS,
    to_baseline_listings,
    get_latest_listings,
    filter_newer_listings,
)
from shelfwise.session import cached
from shelfwise.sources.incremental import UpsertTable
from shelfwise.sources.outputs import Output, Version
from shelfwise.sources.schemas import to_ddl

log = logging.getLogger(__name__)


class ListingTotals:
    """Incrementally maintained sums of ``amounts`` by ``group`` over each product's latest listing.

    Per-product contributions are stored alongside the totals. A newer listing retracts the old
    contribution and adds its own; stale or duplicate listings are ignored. Contributions and
    totals are published atomically, so they stay consistent if a run is interrupted. Amounts are
    integers, so retractions are exact.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        group: Sequence[str],
        amounts: Sequence[str],
    ):
        self._spark = spark
        self._contributions = UpsertTable(spark, root, "asin")
        self._group = group
        self._amounts = amounts

    def exists(self) -> bool:
        """Return whether any totals have been published."""
        return self._contributions.output.latest() is not None

    def start_from(self, listings: DataFrame) -> None:
        """Initialise the totals from ``listings``, which must have one row per product."""
        with self._contributions.creating(listings) as draft:
            self._write_totals(listings, draft)

    def apply(self, listings: DataFrame) -> None:
        """Apply a batch of listings to the totals.

        Requires ``asin``, ``scraped_at``, ``update_id`` and the group and amount columns.
        """
        with cached(get_latest_listings(listings)) as latest_listings:
            # count() materialises the cache, so the joins are planned with accurate size stats.
            log.info("Applying the listings of %d products", latest_listings.count())
            if self.exists():
                self._replace(latest_listings)
            else:
                self.start_from(latest_listings)

    def read(self) -> DataFrame:
        """Return the current totals as decimals, omitting groups whose amounts are all zero."""
        version = self._contributions.output.current()
        return self._spark.read.schema(version.notes["totals"]).parquet(
            version.path("totals")
        )

    def _replace(self, latest_listings: DataFrame) -> None:
        with cached(
            filter_newer_listings(latest_listings, self._contributions.read())
        ) as changes:
            retractions = changes.filter(col("old").isNotNull()).select(
                *[f"old.{name}" for name in self._group],
                *[
                    (-widen_to_decimal(f"old.{name}")).alias(name)
                    for name in self._amounts
                ],
            )
            additions = changes.select(*retractions.columns)
            totals_with_deltas = (
                self.read().unionByName(retractions).unionByName(additions)
            )
            with self._contributions.adding(changes.drop("old")) as draft:
                self._write_totals(totals_with_deltas, draft)

    def _write_totals(self, df: DataFrame, draft: Version) -> None:
        sum_exprs = [sum_as_decimal(name).alias(name) for name in self._amounts]
        is_all_zero = array(*self._amounts) == lit([0] * len(self._amounts))
        totals = df.groupBy(*self._group).agg(*sum_exprs).filter(~is_all_zero)
        totals.write.parquet(draft.path("totals"))
        draft.notes["totals"] = to_ddl(dict(totals.dtypes))


class CategoryReport:
    """Per-category product count, best sellers, rating and demand, with changes from baseline."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._initial = Output(spark, f"{root}/initial")
        # Count products per rating so the average needs no floating-point running sum.
        self._totals = ListingTotals(
            spark,
            f"{root}/current",
            group=["category_name", "stars"],
            amounts=["products", "bestsellers", "units", "products_with_units"],
        )

    @classmethod
    def create(cls, products: DataFrame, root: str) -> "CategoryReport":
        """Create the baseline report from ``products``. Call again to resume an interrupted run."""
        report = cls(products.sparkSession, root)
        report._initial.require_empty()
        if not report._totals.exists():
            report._totals.start_from(_contributions(to_baseline_listings(products)))
        with report._initial.publish() as draft:
            report._figures().write.parquet(draft.path("report"))
        return report

    def apply(self, updates: DataFrame) -> None:
        """Apply ``updates`` incrementally, changing only the updated products' contributions."""
        self._totals.apply(_contributions(updates))

    def read(self) -> DataFrame:
        """Return one row per category that has products now or had any in the baseline.

        Unit totals and unit changes that overflow a 64-bit integer are null.
        """
        baseline = self._spark.read.parquet(
            self._initial.current().path("report")
        ).select(
            "category_name",
            col("product_count").alias("initial_products"),
            col("total_units").alias("initial_units"),
        )
        unit_change = null_to_zero("total_units") - null_to_zero("initial_units")
        return join_null_safe(
            self._figures(), baseline, ["category_name"], "full"
        ).select(
            "category_name",
            null_to_zero("product_count").alias("product_count"),
            null_to_zero("bestseller_count").alias("bestseller_count"),
            "avg_rating",
            col("total_units").try_cast("bigint").alias("total_units"),
            (null_to_zero("product_count") - null_to_zero("initial_products")).alias(
                "product_change"
            ),
            unit_change.try_cast("bigint").alias("unit_change"),
        )

    def _figures(self) -> DataFrame:
        rated_count = F.sum(when(col("stars").isNotNull(), col("products")))
        return (
            self._totals.read()
            .groupBy("category_name")
            .agg(
                whole_sum("products").alias("product_count"),
                whole_sum("bestsellers").alias("bestseller_count"),
                (F.sum(col("stars") * col("products")) / rated_count).alias(
                    "avg_rating"
                ),
                when(F.sum("products_with_units") > 0, F.sum("units")).alias(
                    "total_units"
                ),
            )
        )


def _contributions(listings: DataFrame) -> DataFrame:
    return listings.select(
        "asin",
        *RECENCY_COLUMNS,
        "category_name",
        "stars",
        lit(1).alias("products"),
        null_to_zero(rules.is_bestseller().cast("int")).alias("bestsellers"),
        null_to_zero("bought_in_last_month").alias("units"),
        col("bought_in_last_month")
        .isNotNull()
        .cast("int")
        .alias("products_with_units"),
    )
