"""A small synthetic catalogue with a learnable bestseller label, and brute-force model metrics."""

import math
import random
import statistics

import numpy as np

from shelfwise.ml.features import FEATURES

# Each category's contribution to the log-odds of being a bestseller.
CATEGORY_EFFECTS = {"Kitchen": 0.0, "Toys": 1.5, "toys": -1.5, "": 0.5, None: -0.5}


def generate_learnable_products(count=1500, seed=11):
    """Generate products whose label depends on features and category, with nulls and edge cases."""
    rng = random.Random(seed)

    def generate_product(index):
        stars = round(rng.uniform(1, 5), 1)
        reviews = int(rng.expovariate(1 / 80))
        price = round(rng.uniform(-1, 120), 2)
        units_sold = rng.choice([0, 0, 0, 50, 100, 200])
        category = rng.choice(["Kitchen", *CATEGORY_EFFECTS])
        log_odds = 1.2 * (stars - 4) + reviews / 100 + units_sold / 70 - price / 40
        is_bestseller = rng.random() < 1 / (
            1 + math.exp(-log_odds - CATEGORY_EFFECTS[category])
        )
        values = {
            "stars": stars,
            "reviews": reviews,
            "price": price,
            "list_price": rng.choice([0.0, price, price + 10]),
            "bought_in_last_month": units_sold,
            "is_best_seller": int(is_bestseller),
        }
        non_null_values = {
            name: value for name, value in values.items() if rng.random() > 0.03
        }
        return {"asin": f"P{index:05}", "category_name": category, **non_null_values}

    products = [generate_product(index) for index in range(count)]
    feature_duplicates = [
        {**products[0], "asin": f"TWIN{n}", "is_best_seller": n % 2} for n in range(6)
    ]
    return [
        *products,
        *feature_duplicates,
        {"asin": "", "is_best_seller": 0},
        {"asin": "NOTHING KNOWN"},
    ]


def filter_labelled(products):
    return [
        product for product in products if product.get("is_best_seller") is not None
    ]


def feature_values(product):
    """Return a product's five feature values, with None for missing values."""
    price = product.get("price")
    list_price = product.get("list_price") or 0
    discount = 0.0
    if list_price > 0:
        discount = None if price is None else (list_price - price) / list_price * 100
    return [*[product.get(name) for name in FEATURES[:-1]], discount]


def build_imputed_feature_matrix(products):
    """Build the feature matrix, imputing missing values with each column's lower median."""
    matrix = np.array([feature_values(product) for product in products], dtype=float)
    medians = [statistics.median_low(column[~np.isnan(column)]) for column in matrix.T]
    return np.where(np.isnan(matrix), medians, matrix)


def auc(labels, scores):
    """Compute ROC AUC over all positive-negative pairs, treating a score of None as 0."""
    labels, scores = np.array(labels), np.array(
        [score or 0 for score in scores], dtype=float
    )
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def best_single_feature_auc(products):
    labels = [product["is_best_seller"] for product in products]
    return max(auc(labels, column) for column in zip(*map(feature_values, products)))


def accuracy_and_f1(tp, fp, tn, fn):
    total = tp + fp + tn + fn
    positive_f1, negative_f1 = (
        2 * correct / max(2 * correct + fp + fn, 1) for correct in (tp, tn)
    )
    return (tp + tn) / total, (
        (tp + fn) * positive_f1 + (tn + fp) * negative_f1
    ) / total
