"""Streaming jobs for product updates. Late rows are always processed; redeliveries are ignored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.functions import products as rules
from shelfwise.ml.features import FEATURES, with_features
from shelfwise.ml.scoring import score
from shelfwise.operators.updates import has_key_and_timestamp
from shelfwise.plans.modelling import load_model, train_and_publish_random_forest
from shelfwise.sources.outputs import Output
from shelfwise.sources.snapshots import AdditiveSnapshot
from shelfwise.streaming.band_moves import compute_price_band_deltas
from shelfwise.streaming.base import StreamingJob, TableJob, deduplicate_stream

_SCORES_SCHEMA = "update_id bigint, asin string, probability double, prediction int"


class PriceDistribution(TableJob):
    """Maintains the product count per price band as products move between bands."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark, root, AdditiveSnapshot(spark, f"{root}/table", ["price_segment"])
        )

    def read(self) -> DataFrame:
        return super().read().filter(col("product_count") > 0)

    def _on_stream(self, stream: DataFrame) -> DataFrame:
        return compute_price_band_deltas(stream)

    def _on_batch(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("price_segment").agg(
            F.sum("product_count").alias("product_count")
        )


class DailyCategoryStats(TableJob):
    """Maintains metrics per scrape date and category; late rows count towards their scrape date."""

    _KEYS = ("scrape_date", "category_name")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark, root, AdditiveSnapshot(spark, f"{root}/table", self._KEYS)
        )

    def read(self) -> DataFrame:
        totals_df = super().read()
        return totals_df.select(
            *self._KEYS,
            "update_count",
            "bestseller_updates",
            try_divide("stars_sum", "stars_count").alias("avg_rating"),
            try_divide("price_sum", "price_count").alias("avg_price"),
        )

    def _on_stream(self, stream: DataFrame) -> DataFrame:
        scrape_date = col("scraped_at").cast("date").alias("scrape_date")
        updates_df = stream.filter(has_key_and_timestamp()).select(
            "update_id",
            scrape_date,
            "category_name",
            "is_best_seller",
            "stars",
            "price",
        )
        return deduplicate_stream(updates_df, "update_id")

    def _on_batch(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*self._KEYS).agg(
            count("*").alias("update_count"),
            count_if(rules.is_bestseller()).alias("bestseller_updates"),
            F.sum("stars").alias("stars_sum"),
            count("stars").alias("stars_count"),
            F.sum("price").alias("price_sum"),
            count("price").alias("price_count"),
        )


class UpdateScorer(StreamingJob):
    """Scores each incoming update once, always using the model saved under the job's root."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        # The file sink's metadata log would hide the rows of a table already published at its path.
        Output(spark, f"{root}/table").require_empty()
        self._saved_model = Output(spark, f"{root}/model")

    def train_once(self, products_df: DataFrame) -> None:
        """Train and save the random forest, unless a model already exists under this root."""
        if self._saved_model.latest() is None:
            train_and_publish_random_forest(products_df, self._saved_model.root)

    def read(self) -> DataFrame:
        return self.spark.read.schema(_SCORES_SCHEMA).parquet(f"{self.root}/table")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        model = load_model(self.spark, self._saved_model.root)
        updates_df = with_features(stream).select("update_id", "asin", *FEATURES)
        scores_df = score(model, deduplicate_stream(updates_df, "update_id")).drop(
            *FEATURES
        )
        return scores_df.writeStream.format("parquet").option(
            "path", f"{self.root}/table"
        )
