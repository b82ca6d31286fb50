"""Streaming jobs that process scraped rows and products."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.cleaning import finish_cleaning, first_scrapes
from shelfwise.operators.words import compute_word_counts
from shelfwise.sources.incremental import UpsertTable, AdditiveTable
from shelfwise.streaming.base import TableJob


class CleanedCatalog(TableJob):
    """Maintains each product's first scraped row, typed and cleaned, even if it arrives late.

    The mean used to impute missing ratings changes with every batch. It is applied at read time,
    so a batch never has to rewrite products that it does not contain.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, UpsertTable(spark, f"{root}/table", "asin"))

    def read(self) -> DataFrame:
        return finish_cleaning(super().read())

    def _on_stream(self, stream: DataFrame) -> DataFrame:
        return first_scrapes(stream, "row_id")


class TitleWordCounts(TableJob):
    """Maintains word counts over the titles of all products received so far.

    Most words occur only once, so the vocabulary grows with the catalogue. Each batch is counted
    independently and added to the table, which avoids a second copy in Spark's state store.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, AdditiveTable(spark, f"{root}/table", ["word"]))

    def _on_batch(self, batch_df: DataFrame) -> DataFrame:
        return compute_word_counts(batch_df)
