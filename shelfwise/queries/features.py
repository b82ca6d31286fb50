"""Feature engineering and baseline queries on ``products`` for the best-seller model."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfwise.ml import encoding, features, metrics, splits
from shelfwise.ml.features import FEATURES
from shelfwise.operators.correlations import compute_pairwise_correlations
from shelfwise.queries import sql
from shelfwise.sources.tables import read_table

log = logging.getLogger(__name__)


def ml_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled feature table without imputing missing values."""
    examples = features.labelled_examples(read_table(spark, data_dir, "products"))
    return examples.drop("title", "category_name", "is_best_seller")


ML_DATASET_SQL = f"""
    SELECT asin, stars, reviews, price, list_price, bought_in_last_month, discount_percent, label
    FROM {sql.LABELLED_EXAMPLES} WHERE label IS NOT NULL"""


def bestseller_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance and the five feature means for best sellers and other products."""
    return features.class_profile(read_table(spark, data_dir, "products"))


BESTSELLER_VS_REST_SQL = f"""
    SELECT is_best_seller, count(*) AS product_count,
           count(*) / sum(count(*)) OVER () AS class_share, avg(stars) AS avg_stars,
           avg(reviews) AS avg_reviews, avg(price) AS avg_price,
           avg(bought_in_last_month) AS avg_bought, avg(discount_percent) AS avg_discount_percent
    FROM {sql.LABELLED_EXAMPLES} WHERE label IS NOT NULL GROUP BY 1"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between product metrics.

    Covers popularity, price, price gap, demand, reviews, rating and the best-seller flag.
    """
    return compute_pairwise_correlations(read_table(spark, data_dir, "products"))


FEATURE_CORRELATIONS_SQL = f"""
    WITH cells AS (
        FROM (SELECT asin, bought_in_last_month::DOUBLE AS bought_in_last_month,
                     is_best_seller::DOUBLE AS is_best_seller, reviews * stars AS popularity_score,
                     price, list_price - price AS price_diff, reviews::DOUBLE AS reviews, stars
              FROM {sql.with_null_row_if_empty("products")})
        UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (asin)))))
    SELECT a.measure AS measure_a, b.measure AS measure_b, count(a.value + b.value) AS pair_count,
           if(isfinite(corr(a.value, b.value)), corr(a.value, b.value), NULL) AS correlation
    FROM cells a JOIN cells b ON a.asin IS NOT DISTINCT FROM b.asin AND a.measure < b.measure
    GROUP BY 1, 2"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled products to a deterministic 80/20 train/test split and log both sizes."""
    split_df = splits.with_split(
        features.labelled_examples(read_table(spark, data_dir, "products"))
    )
    sizes = splits.split_sizes(split_df).first()
    log.info("%d training rows and %d test rows", sizes.train_rows, sizes.test_rows)
    return split_df.select("asin", "is_best_seller", "data_split")


def impute_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing feature values for all products with the labelled products' exact medians."""
    imputed = features.impute_features(read_table(spark, data_dir, "products"))
    return imputed.select("asin", *FEATURES)


_FILLED = (
    "coalesce({0}, quantile_disc({0}, 0.5) FILTER (label IS NOT NULL) OVER ()) AS {0}"
)
_SCALED = """coalesce(({0} - avg({0}) FILTER (label IS NOT NULL) OVER ())
    / nullif(stddev_samp({0}) FILTER (label IS NOT NULL) OVER (), 0), 0)"""

IMPUTE_FEATURE_MEDIANS_SQL = f"""
    SELECT asin, {", ".join(map(_FILLED.format, FEATURES))} FROM {sql.LABELLED_EXAMPLES}"""


def scaled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each product's five imputed and standardised features into a vector."""
    vectors = features.with_feature_vectors(read_table(spark, data_dir, "products"))
    return vectors.select("asin", "features")


SCALED_FEATURE_VECTORS_SQL = f"""
    SELECT asin, [{", ".join(map(_SCALED.format, FEATURES))}] AS features
    FROM (SELECT asin, label, {", ".join(map(_FILLED.format, FEATURES))} FROM {sql.LABELLED_EXAMPLES})"""


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot encoding index of each product's category."""
    encoded = encoding.encode_categories(read_table(spark, data_dir, "products"))
    return encoded.select("asin", "category_name", "category_index", "slot_count")


ENCODE_CATEGORIES_SQL = """
    WITH known AS (
        SELECT category_name, row_number() OVER (ORDER BY count(*) DESC, category_name) - 1 AS slot
        FROM products WHERE is_best_seller IS NOT NULL AND category_name IS NOT NULL GROUP BY 1)
    SELECT asin, category_name, coalesce(slot, (SELECT count(*) FROM known))::INT AS category_index,
           (SELECT count(*) + 1 FROM known)::INT AS slot_count
    FROM products LEFT JOIN known USING (category_name)"""


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each feature as a univariate best-seller predictor."""
    return metrics.feature_baselines(read_table(spark, data_dir, "products"))


FEATURE_AUC_SQL = f"""
    WITH ranked AS (
        SELECT feature, if(value IS NULL, NULL, label) AS label,
               rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST)
                   + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mean_rank
        FROM {sql.with_null_row_if_empty(f"({ML_DATASET_SQL})")}
        UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(FEATURES)})))
    SELECT feature, count(*) FILTER (label = 1) AS positives,
           count(*) FILTER (label = 0) AS negatives,
           (sum(mean_rank) FILTER (label = 1) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM ranked GROUP BY 1"""


def top_rated_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted F1 for two rule-based baselines to compare models against."""
    return metrics.rule_baselines(read_table(spark, data_dir, "products"))


TOP_RATED_RULE_METRICS_SQL = """
    WITH verdicts AS (
        SELECT rule_name, is_best_seller AS label,
               coalesce(rule_name = 'top_rated' AND stars >= 4.5 AND reviews >= 100, false) AS yes
        FROM unnest(['never', 'top_rated']) rules(rule_name) LEFT JOIN products ON true)
    SELECT rule_name, count(*) FILTER (yes AND label = 1) AS tp,
           count(*) FILTER (yes AND label = 0) AS fp, count(*) FILTER (NOT yes AND label = 0) AS tn,
           count(*) FILTER (NOT yes AND label = 1) AS fn,
           (tp + tn) / nullif(count(label), 0) AS accuracy,
           ((tp + fn) * 2 * tp / greatest(2 * tp + fp + fn, 1)
               + (tn + fp) * 2 * tn / greatest(2 * tn + fp + fn, 1)) / nullif(count(label), 0) AS f1
    FROM verdicts GROUP BY 1"""
