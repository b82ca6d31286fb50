"""Test the best-seller models on held-out data and against brute-force references."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from shelfwise.ml.encoding import encode_categories
from shelfwise.ml.features import (
    FEATURES,
    feature_quantiles,
    labelled_examples,
    with_feature_vectors,
)
from shelfwise.plans.modelling import (
    assess_forest,
    load_model,
    train_and_publish_random_forest,
)
from tests.helpers import (
    add_parquet_files,
    assert_same_rows,
    create_df,
    get_published_path,
    settings,
    table,
    collect_tuples,
)
from tests.learnable import (
    accuracy_and_f1,
    auc,
    best_single_feature_auc,
    filter_labelled,
    generate_learnable_products,
)

PRODUCTS = generate_learnable_products()
LABELLED_PRODUCTS = filter_labelled(PRODUCTS)
PRODUCTS_BY_ASIN = {product["asin"]: product for product in PRODUCTS}
BASELINE_AUC = best_single_feature_auc(LABELLED_PRODUCTS)
UNSEEN_PRODUCTS = filter_labelled(generate_learnable_products(seed=12))


@pytest.fixture(scope="module")
def catalog_dir(tmp_path_factory):
    return add_parquet_files(
        tmp_path_factory.mktemp("learnable"), "products", PRODUCTS, files=3
    )


@pytest.fixture
def forest_events(monkeypatch):
    """Record the start and end of each random forest fit, in order, with its features column."""
    original_fit = RandomForestClassifier.fit
    events = []

    def fit_and_record(classifier, df):
        events.append(("start", classifier.getFeaturesCol()))
        model = original_fit(classifier, df)
        events.append(("end", classifier.getFeaturesCol()))
        return model

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_and_record)
    return events


def held_out_auc(predictions):
    test_rows = [row for row in predictions if row.data_split == "test"]
    return auc([row.label for row in test_rows], [row.probability for row in test_rows])


def assert_valid_predictions(predictions):
    expected = [
        (product["asin"], product["is_best_seller"]) for product in LABELLED_PRODUCTS
    ]
    assert_same_rows([(row.asin, row.label) for row in predictions], expected)
    assert all(0 <= row.probability <= 1 for row in predictions)
    assert all(row.prediction == (row.probability > 0.5) for row in predictions)
    assert (
        len({row.probability for row in predictions if row.asin.startswith("TWIN")})
        == 1
    )


def assert_valid_metrics(metrics, labelled_count):
    confusion_counts = metrics.tp, metrics.fp, metrics.tn, metrics.fn
    assert metrics.labelled_rows == labelled_count
    assert abs(sum(confusion_counts) - labelled_count / 5) <= 2 * math.sqrt(
        labelled_count
    )
    assert (metrics.accuracy, metrics.f1) == pytest.approx(
        accuracy_and_f1(*confusion_counts)
    )
    assert metrics.auc > BASELINE_AUC


class TestFeaturePreparation:

    def test_quantiles_are_exact_from_minimum_to_maximum(self, spark):
        values = [0.0] * 400 + [float(n * n % 701) for n in range(601)]
        probabilities = [0, 0.5, 0.9, 1]
        df = create_df(
            spark,
            "a double, unknown double",
            [(value, None) for value in [*values, None]],
        )
        expected = np.quantile(values, probabilities, method="inverted_cdf").tolist()
        assert feature_quantiles(df, probabilities, ["a", "unknown"]) == {"a": expected}

    def test_one_hot_vector_matches_category_index(self, spark):
        products = [*PRODUCTS[:80], {"asin": "NEW", "category_name": "Never labelled"}]
        rows = encode_categories(table(spark, "products", products)).collect()
        assert len(rows) == len(products)
        for row in rows:
            assert list(row.category_vector) == list(
                np.eye(row.slot_count)[row.category_index]
            )


class TestModelEvaluation:

    def test_publishes_all_evaluation_results(self, spark, output):
        results = assess_forest(table(spark, "products", PRODUCTS[:200]), output)
        expected_counts = {"metrics": 1, "importances": 5, "sample_predictions": 10}
        for name, expected_count in expected_counts.items():
            published_rows = spark.read.parquet(
                str(get_published_path(spark, output, name))
            ).collect()
            assert len(published_rows) == expected_count
            assert published_rows == results[name].collect()
