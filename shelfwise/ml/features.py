"""The five numeric product features, with exact median imputation and standardisation."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    stddev_samp,
    struct,
    when,
)

from shelfwise.functions import products as rules
from shelfwise.operators.ordering import compute_exact_quantiles
from shelfwise.sources.scratch import checkpoint

# Model inputs, in feature vector order.
FEATURES = ("stars", "reviews", "price", "bought_in_last_month", "discount_percent")

_MAX_SAFE_MAGNITUDE = 1e100


class EmptyFeatureError(ValueError):
    """Raised when one or more features have no non-null values in the training data."""

    def __init__(self, features: Iterable[str]):
        super().__init__(
            f"No labelled training row has a value for: {', '.join(features)}"
        )


def with_features(products: DataFrame) -> DataFrame:
    """Return the products with all features and ``label`` as doubles; missing values stay null.

    Unlike the catalogue discount, the discount feature is 0 unless the list price is positive.
    """
    discount = when(col("list_price") > 0, rules.discount_percent()).otherwise(0.0)
    return products.withColumns(
        {
            "reviews": col("reviews").cast("double"),
            "bought_in_last_month": col("bought_in_last_month").cast("double"),
            "discount_percent": discount,
            "label": col("is_best_seller").cast("double"),
        }
    )


def labelled_examples(products: DataFrame) -> DataFrame:
    """Apply ``with_features`` to the products with a non-null best-seller label."""
    return with_features(products.filter(rules.is_labelled()))


def class_profile(products: DataFrame) -> DataFrame:
    """Compute the count, share and feature means of best sellers and non-best sellers."""
    class_stats = checkpoint(
        labelled_examples(products)
        .groupBy("is_best_seller")
        .agg(
            count("*").alias("product_count"),
            avg("stars").alias("avg_stars"),
            avg("reviews").alias("avg_reviews"),
            avg("price").alias("avg_price"),
            avg("bought_in_last_month").alias("avg_bought"),
            avg("discount_percent").alias("avg_discount_percent"),
        )
    )
    label_col, count_col, *mean_cols = class_stats.columns
    share = col(count_col) / class_stats.agg(F.sum(count_col)).scalar()
    return class_stats.select(
        label_col, count_col, share.alias("class_share"), *mean_cols
    )


def feature_quantiles(
    examples: DataFrame,
    probabilities: Sequence[float],
    features: Sequence[str] = FEATURES,
) -> dict[str, list[float]]:
    """Compute exact quantiles at ``probabilities`` for each feature with non-null values."""
    values = examples.select(posexplode(array(*features)).alias("position", "value"))
    rows = compute_exact_quantiles(
        values, ["position"], "value", probabilities
    ).collect()
    return {features[position]: quantiles for position, quantiles in sorted(rows)}


def exact_medians(examples: DataFrame) -> dict[str, float]:
    """Compute the exact lower median of each feature with non-null values."""
    return {
        name: median for name, (median,) in feature_quantiles(examples, [0.5]).items()
    }


def overflow_scale_factor(min_value: float, max_value: float) -> float:
    """Return a factor that keeps squares of values in this range from overflowing; 1 if unneeded.

    A misplaced code such as ``3e250`` parses as a number. Standardisation cancels out the factor.
    """
    max_abs = max(abs(min_value), abs(max_value))
    return 1.0 if max_abs <= _MAX_SAFE_MAGNITUDE else _MAX_SAFE_MAGNITUDE / max_abs / 2


def standardise_columns(
    df: DataFrame, columns: Mapping[str, Column]
) -> dict[str, Column]:
    """Build z-score expressions from the mean and sample stddev over ``df``; 0 if constant."""
    agg_funcs = (F.min, F.max, avg, stddev_samp)
    summaries = [
        struct(*[func(column) for func in agg_funcs]) for column in columns.values()
    ]
    result = {}
    for (name, column), summary in zip(columns.items(), df.agg(*summaries).first()):
        min_value, max_value, mean, stddev = summary
        if min_value == max_value or stddev == 0:
            result[name] = lit(0.0)
        elif (factor := overflow_scale_factor(min_value, max_value)) < 1:
            result |= standardise_columns(df, {name: column * factor})
        else:
            result[name] = (column - mean) / stddev
    return result


def impute_features(products: DataFrame) -> DataFrame:
    """Apply ``with_features`` and impute nulls with the exact medians of the labelled products."""
    return with_features(products).fillna(exact_medians(labelled_examples(products)))


def standardised_features_expr(examples: DataFrame) -> Column:
    """Build a feature array, imputed and standardised using statistics from ``examples``."""
    medians = exact_medians(examples)
    validate_features_present(FEATURES, medians)
    imputed = {name: coalesce(name, lit(medians[name])) for name in FEATURES}
    return array(*standardise_columns(examples, imputed).values())


def with_feature_vectors(products: DataFrame) -> DataFrame:
    """Add a ``features`` array, imputed and standardised using labelled product statistics."""
    vector = standardised_features_expr(labelled_examples(products))
    return with_features(products).withColumn("features", vector)


def validate_features_present(features: Sequence[str], present: Iterable[str]) -> None:
    """Raise ``EmptyFeatureError`` listing any ``features`` missing from ``present``."""
    missing = [name for name in features if name not in present]
    if missing:
        raise EmptyFeatureError(missing)
