"""Category indexing and one-hot encoding."""

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit, when

from shelfwise.operators.joins import join_lookup
from shelfwise.operators.ordering import with_running_totals
from shelfwise.sources.scratch import checkpoint


def encode_categories(products: DataFrame) -> DataFrame:
    """Add ``category_index``, ``slot_count`` and the sparse one-hot ``category_vector``.

    Categories of labelled products are indexed from 0 by descending frequency. Null and unseen
    categories share the last index. Category names are never collected to the driver.
    """
    counts = checkpoint(
        products.groupBy("category_name").agg(
            count("*").alias("products"), count("is_best_seller").alias("labelled")
        )
    )
    is_known = col("category_name").isNotNull() & (col("labelled") > 0)
    known_count = counts.filter(is_known).count()
    ranked = with_running_totals(
        counts, [], [desc("labelled"), "category_name"], known=is_known.cast("int")
    )
    index = when(is_known, col("known_before").cast("int")).otherwise(known_count)
    # Declaring the cardinality saves the encoder a scan and reserves the last index even if unused.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": known_count + 1}}
    category_lookup = ranked.select(
        "category_name",
        "products",
        index.alias("category_index", metadata=metadata),
        lit(known_count + 1).alias("slot_count"),
    )
    indexed = join_lookup(
        products, category_lookup, ["category_name"], weight="products"
    )
    encoder = OneHotEncoder(
        inputCol="category_index", outputCol="category_vector", dropLast=False
    )
    return encoder.fit(indexed).transform(indexed)
