"""Tokenisation and word frequency queries on the titles in ``products``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import words
from shelfwise.queries import sql
from shelfwise.sources.tables import read_table

log = logging.getLogger(__name__)


def title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode titles into one row per lowercase word and log the total word count."""
    products_df = read_table(spark, data_dir, "products")
    log.info("The titles hold %d words", words.count_total_words(products_df))
    return words.title_words(products_df)


TITLE_WORDS_SQL = f"""
    SELECT asin, generate_subscripts(words, 1)::INT AS word_index, unnest(words) AS word
    FROM (SELECT asin, {sql.split_words("title")} AS words FROM products)"""

WORD_COUNTS_SQL = (
    f"SELECT word, count(*) AS word_count FROM ({TITLE_WORDS_SQL}) GROUP BY 1"
)


def top_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent title words."""
    return words.commonest_words(read_table(spark, data_dir, "products"))


TOP_TITLE_WORDS_SQL = f"""
    SELECT word, row_number() OVER (ORDER BY word_count DESC, word)::INT AS place, word_count
    FROM ({WORD_COUNTS_SQL}) QUALIFY place <= 10"""


def top_words_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent title words in each category."""
    return words.get_top_words_per_category(read_table(spark, data_dir, "products"))


TOP_WORDS_PER_CATEGORY_SQL = f"""
    SELECT category_name, word,
           row_number() OVER (
               PARTITION BY category_name ORDER BY count(*) DESC, word)::INT AS place,
           count(*) AS word_count
    FROM (SELECT category_name, unnest({sql.split_words("title")}) AS word FROM products)
    GROUP BY 1, 2 QUALIFY place <= 10"""


def bestseller_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best-seller rate and lift of each word that appears in a best seller's title."""
    return words.compute_bestseller_word_lift(read_table(spark, data_dir, "products"))


BESTSELLER_TITLE_WORDS_SQL = f"""
    SELECT word, count(*) AS product_count, sum(is_best_seller)::BIGINT AS bestseller_count,
           avg(is_best_seller) AS bestseller_rate,
           avg(is_best_seller) / (SELECT avg(is_best_seller) FROM products) AS lift
    FROM (SELECT DISTINCT asin, is_best_seller, unnest({sql.split_words("title")}) AS word FROM products)
    WHERE is_best_seller IS NOT NULL GROUP BY 1 HAVING max(is_best_seller) = 1"""
