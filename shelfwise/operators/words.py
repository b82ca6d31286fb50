"""Word statistics for product titles. Counts are aggregated map-side before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    desc,
    explode,
    posexplode,
    split,
)

from shelfwise.functions import products as rules
from shelfwise.functions.text import count_words, split_words
from shelfwise.operators.ordering import get_top_n, get_top_n_per_group


def title_words(products: DataFrame) -> DataFrame:
    """Explode titles into one row per word, with a 1-based ``word_index``."""
    occurrences = products.select(
        "asin", posexplode(split_words("title")).alias("offset", "word")
    )
    return occurrences.select("asin", (col("offset") + 1).alias("word_index"), "word")


def count_total_words(products: DataFrame) -> int:
    """Count the words across all titles."""
    return products.agg(F.sum(count_words("title"))).first()[0] or 0


def compute_word_counts(products: DataFrame, *group_by: str) -> DataFrame:
    """Count occurrences of each title word, overall or per ``group_by``.

    Titles are first split on plain spaces, which is cheap, and the tokens are counted. Only the
    distinct tokens are then lowercased and split on other whitespace.
    """
    tokens = products.select(*group_by, explode(split("title", " ")).alias("piece"))
    token_counts = tokens.groupBy(*group_by, "piece").count()
    occurrences = token_counts.select(
        *group_by, "count", explode(split_words("piece")).alias("word")
    )
    return occurrences.groupBy(*group_by, "word").agg(
        F.sum("count").alias("word_count")
    )


def commonest_words(products: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent title words, breaking ties lexicographically."""
    top_words = get_top_n(
        compute_word_counts(products), [desc("word_count"), "word"], n
    )
    return top_words.select("word", "place", "word_count")


def get_top_words_per_category(products: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent title words per category, breaking ties lexicographically."""
    counts = compute_word_counts(products, "category_name")
    top_words = get_top_n_per_group(
        counts, ["category_name"], [desc("word_count"), "word"], n
    )
    return top_words.select("category_name", "word", "place", "word_count")


def compute_bestseller_word_lift(products: DataFrame) -> DataFrame:
    """Compute the lift over the overall best-seller rate for each word in a best-seller title."""
    label = rules.is_bestseller().cast("int").alias("badge")
    labelled = products.filter(rules.is_labelled()).select("title", label)
    title_words = labelled.select(
        "badge", explode(array_distinct(split_words("title"))).alias("word")
    )
    counts = title_words.groupBy("word").agg(
        count("*").alias("product_count"), F.sum("badge").alias("bestseller_count")
    )
    word_rate = col("bestseller_count") / col("product_count")
    overall_rate = labelled.agg(avg("badge")).scalar()
    return counts.filter(col("bestseller_count") > 0).withColumns(
        {"bestseller_rate": word_rate, "lift": word_rate / overall_rate}
    )
